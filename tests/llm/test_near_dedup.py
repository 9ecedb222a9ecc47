"""Near-duplicate groups against comparing all pairs, on texts made up for the test."""

import random
import re

from strata.llm import near_dedup
from strata.operators import components


def shingle_set(text):
    text = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows, alike):
    sets = [shingle_set(text) for _, text in rows]
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(rows)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= alike * (len(sets[i]) + len(sets[j]) - both):
                root[max(find(i), find(j), key=lambda x: rows[x][0])] = min(find(i), find(j), key=lambda x: rows[x][0])
    return {(doc, len(sets[i]), rows[find(i)][0], find(i) == i) for i, (doc, _) in enumerate(rows)}


def made_up_documents():
    draw = random.Random(4)
    vocabulary = [f"w{i}" for i in range(500)]
    texts = ["", None, " \n", "one", "One", "one two", "a b c d", "a b c d e", "É a b c d e f"]
    for _ in range(40):
        base = draw.choices(vocabulary, k=draw.choice([6, 30, 200]))
        for _ in range(draw.choice([1, 2, 12])):
            copy = list(base)
            for _ in range(draw.randint(0, 3)):
                copy[draw.randrange(len(copy))] = draw.choice(vocabulary)
            texts.append(draw.choice([" ", "  ", "\n"]).join(copy))
            base = draw.choice([base, copy])
    draw.shuffle(texts)
    return [(i * 3 + 1, x) for i, x in enumerate(texts)]


def test_groups_equal_all_pairs(spark):
    rows = made_up_documents()
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for alike in (80, 85):
        found = {tuple(r) for r in near_dedup.group(docs, alike).collect()}
        assert found == brute_force(rows, alike)


def test_pairs_in_a_large_family_with_a_common_body_are_found(spark):
    # 80 shingles of each made-up text are the body's and 10 its own, so any two are 80 % alike; two of a pair share 3 more.
    body = " ".join(f"b{i}" for i in range(84))
    rows = []
    for i in range(3000):
        own = [f"p{i // 2}x{j}" if i < 1200 and j < 3 else f"t{i}x{j}" for j in range(10)]
        rows.append((i, f"{body} {' '.join(own)}"))
    found = near_dedup.group(spark.createDataFrame(rows, "doc_id long, text string"), 85).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i - i % 2 if i < 1200 else i for i in range(3000)}


def test_groups_of_given_documents_equal_all_pairs(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").select("doc_id", "text")
    assert {tuple(r) for r in near_dedup.group_documents(spark, f"{data_dir}/sf0.001").collect()} == brute_force([tuple(r) for r in docs.collect()], 85)


def test_one_row_of_each_group_stays_with_its_columns(spark):
    rows = [(1, "a b c d e f", "x"), (1, "a b c d e f", "x"), (2, "A b c d e f", "y"), (None, "a b c d e f", "z"), (3, None, None), (4, "", "w")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, id string")
    found = near_dedup.one_of_each(docs)
    assert found.columns == docs.columns
    assert sorted(found.collect(), key=str) == sorted([r for i, r in enumerate(docs.collect()) if i not in (1, 2)], key=str)
    assert near_dedup.one_of_each(docs.limit(0)).count() == 0


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(1, 40)]
    star = [(100, i) for i in range(101, 160)]
    found = components.connected(spark.createDataFrame(chain[::-1] + star + [(7, 7), (5, 4)], "a long, b long")).collect()
    assert {tuple(r) for r in found} == {(i, 1) for i in range(1, 41)} | {(i, 100) for i in range(100, 160)}
    assert len(found) == 100


def test_a_family_takes_a_few_comparisons_a_text(spark, monkeypatch):
    """A thousand copies of one made-up text, with up to four words changed in each."""
    draw, compared = random.Random(8), []
    base = [f"w{draw.randrange(5000)}" for _ in range(200)]
    rows = []
    for i in range(1000):
        copy = list(base)
        for _ in range(draw.randint(0, 4)):
            copy[draw.randrange(200)] = f"x{draw.randrange(10**6)}"
        rows.append((i, " ".join(copy)))
    real = near_dedup._confirmed
    monkeypatch.setattr(near_dedup, "_confirmed", lambda pairs, *rest: compared.append(pairs.count()) or real(pairs, *rest))
    found = {r.doc_id: r.component_id for r in near_dedup.group(spark.createDataFrame(rows, "doc_id long, text string"), 85).collect()}
    assert found == {doc: component for doc, _, component, _ in brute_force(rows, 85)}
    assert sum(compared) < 10 * len(rows), compared
