"""Secrets against plain regular expressions. All credentials here are made up for the test."""

import hashlib
import random
import re
import string

from strata.llm import secret_scan

ASSIGN = re.compile(r"""((?:[pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY]))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")


def known(text):
    text = text or ""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(found)


def made_up_texts():
    draw = random.Random(3)
    parts = ["password", "token", "API_KEY", "apikey", "secret", ":", "=", " ", '"', "'", "abc", "abcdef", "é", "AKIA", "ABCD1234EFGH5678", "0123456789ab", "deadbeef", "\n", ".", "漢"]
    return ["", None, "token=token:abcdefgh", "Token = 'x1y2z3' password:abc"] + ["".join(draw.choices(parts, k=draw.randint(1, 14))) for _ in range(800)]


def test_known_forms_equal_plain_expressions(spark):
    texts = made_up_texts()
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = secret_scan.scan(rows).collect()
    assert {r.doc_id: [tuple(x) for x in r.secrets if x.kind < 3] for r in found} == {i: known(x) for i, x in enumerate(texts)}


def test_random_strings_are_found_and_words_are_not(spark):
    draw = random.Random(8)
    words = ["".join(draw.choices(["th", "er", "ing", "on", "tion", "ou", "le", "an"], k=12)) for _ in range(400)]
    words += ["some-long-hyphenated-compound-word", "a_function_name_with_words", "https//example/path/to/some/page", "=" * 40, "Z" * 30]
    keys = ["".join(draw.choices(string.ascii_letters + string.digits + "+/", k=draw.choice([32, 40, 64]))) for _ in range(60)]
    rows = spark.createDataFrame([(i, f"é {x} end") for i, x in enumerate(words + keys)], "doc_id long, text string")
    found = {r.doc_id: [(x.begin, x.end) for x in r.secrets] for r in secret_scan.scan(rows).collect()}
    assert [w for i, w in enumerate(words) if found[i]] == []
    hits = [i for i in range(len(keys)) if found[len(words) + i] == [(2, 2 + len(keys[i]))]]
    assert len(hits) >= 55


def test_random_strings_of_one_case_are_found(spark):
    draw = random.Random(9)
    words = ["".join(draw.choices(["th", "er", "ing", "on", "tion", "ou", "le", "an"], k=draw.choice([12, 30]))) for _ in range(200)]
    keys = ["".join(draw.choices(letters, k=120)) for letters in (string.ascii_lowercase, string.ascii_uppercase, string.ascii_uppercase + "234567") for _ in range(20)]
    rows = spark.createDataFrame(list(enumerate(words + keys)), "doc_id long, text string")
    found = {r.doc_id for r in secret_scan.scan(rows).where("size(secrets) > 0").collect()}
    assert not found & set(range(len(words)))
    assert all(len(found & set(range(a, a + 20))) >= 17 for a in range(len(words), len(words) + len(keys), 20))


def test_masking_keeps_all_else(spark):
    rows = [(1, 'é token = "deadbeefdeadbeefdeadbeef" x', 9, "s"), (2, "nothing here", 12, None), (3, None, None, "t"), (1, "", 0, "s")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long, secrets string")
    found = secret_scan.masked(docs)
    assert found.columns == docs.columns
    assert sorted(map(str, found.collect())) == sorted(map(str, [docs.first().__class__(doc_id=1, text='é [secret]" x', n_chars=13, secrets="s"), *docs.collect()[1:]]))
    assert secret_scan.masked(docs.limit(0)).count() == 0


def test_given_documents(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    names = secret_scan.KINDS
    want = {}
    for r in spark.read.parquet(f"{folder}/documents.parquet").collect():
        spans = known(r.text)
        listed = ",".join(f"{names[k]}:{a}:{b}" for a, k, b in spans)
        want[r.doc_id] = [sum(k == i for _, k, _ in spans) for i in range(3)] + [hashlib.sha256(listed.encode()).hexdigest()]
    found = secret_scan.scan_documents(spark, folder).collect()
    assert {r.doc_id: [r.n_assign, r.n_access, r.n_hex, r.base_sha256] for r in found} == want
