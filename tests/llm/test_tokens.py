"""Encoding, token files and token counts against the tokenizers library on rows made up for the tests."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from strata.llm import huffman, prefix_bpe, token_counts, token_files, vocabulary
from pyspark.sql import functions as F

ODD = ["", " ", "\n\n a", "don't  we'll 'tis ''s", "<|endoftext|> x<|endoftext|>", "a" * 3000, "é漢字😀 ß  x", "12345 67", "aaaaaaab" * 40, None, "x\n", "\n"]


@pytest.fixture(scope="module")
def path():
    return vocabulary.default_path()


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(5)
    parts = ["'s", "'re", "'", " ", "  ", "\n", "\t", "the", "ing", "Qx", "é", "漢", "7", "42", "!", "...", " ", "😀", "<|endo", "<|endoftext|>"]
    return [x or "" for x in ODD] + ["".join(draw.choices(parts, k=draw.randint(0, 25))) for _ in range(3000)]


def test_encoders_equal_the_library(path, library, texts):
    want = [library.encode(x, add_special_tokens=False).ids for x in texts]
    assert prefix_bpe.encoder(path)(pa.array(texts)).to_pylist() == want
    assert vocabulary.library_encoder(path)(pa.array(texts)).to_pylist() == want


def test_decoding_equals_the_library(path, library, texts):
    draw = random.Random(6)
    lists = [library.encode(x, add_special_tokens=False).ids for x in texts[:200]] + [[draw.randrange(50257) for _ in range(9)] for _ in range(300)]
    want = [library.decode(x, skip_special_tokens=False) for x in lists]
    assert prefix_bpe.decode_ids(pa.array(lists, pa.list_(pa.int32())), path).to_pylist() == want


def test_documents_keep_their_rows_and_columns(spark, path):
    docs = spark.createDataFrame([(1, "a b", "old"), (1, "a b", "old"), (None, None, None)], "doc_id long, text string, ids string")
    rows = prefix_bpe.encode_documents(docs, path).collect()
    assert sorted((r.doc_id or 0, len(r.ids)) for r in rows) == [(0, 0), (1, 2), (1, 2)]
    assert prefix_bpe.encode_documents(docs.limit(0), path).count() == 0


def test_code_lengths_are_best_and_limited():
    fibonacci = [1, 1]
    while len(fibonacci) < 40:
        fibonacci.append(sum(fibonacci[-2:]))
    lengths = huffman.code_lengths(np.array(fibonacci))
    assert lengths.max() == huffman.LONGEST and sum(2.0 ** -int(x) for x in lengths) == 1
    assert huffman.code_lengths(np.array([5, 0, 9, 4, 2])).tolist() == [2, 0, 1, 3, 3]
    assert huffman.code_lengths(np.array([0, 7])).tolist() == [0, 1]


@pytest.mark.parametrize("symbols", [1, 2, 3000])
def test_packed_lists_come_back(symbols):
    draw = np.random.default_rng(3)
    sizes = np.array([0, 1, 256, 257, 5000, 0, 3])
    ids = np.minimum(draw.geometric(0.01, sizes.sum()) - 1, symbols - 1)
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    code = huffman.Code(huffman.code_lengths(np.bincount(ids, minlength=symbols)))
    assert (code.unpack(*code.pack(ids, bounds), sizes) == ids).all()


def test_token_files_round_trip_in_order(spark, scratch, monkeypatch):
    monkeypatch.setattr(token_files, "ROWS_PER_FILE", 30)
    draw = random.Random(7)
    want = {i: [draw.randrange(900) for _ in range(draw.choice([0, 1, 300]))] + [2] for i in range(0, 300, 3)}
    items = list(want.items())
    draw.shuffle(items)
    packed = [(k, bytearray(np.array(x, "<i4").tobytes())) for k, x in items]
    spark.createDataFrame(packed, "doc_id long, ids binary").write.parquet(f"{scratch}/plain")
    token_files.write(spark.read.parquet(f"{scratch}/plain"), f"{scratch}/packed")
    rows = token_files.with_starts(token_files.read(spark, f"{scratch}/packed")).orderBy("start").collect()
    assert {r.key: np.frombuffer(r.ids, "<i4").tolist() for r in rows} == want and len({r.part for r in rows}) > 2
    assert [r.key for r in rows] == sorted(want)
    assert [r.start for r in rows] == np.cumsum([0, *(len(want[k]) for k in sorted(want))])[:-1].tolist()


def test_empty_token_files(spark, scratch):
    token_files.write(spark.createDataFrame([], "doc_id long, ids binary"), scratch + "/none")
    assert token_files.with_starts(token_files.read(spark, scratch + "/none")).count() == 0


def test_stored_tokens_equal_the_library(spark, data_dir, library):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").orderBy("doc_id").collect()
    start, want = 0, []
    for d in docs:
        ids = library.encode(d.text or "", add_special_tokens=False).ids + [2]
        want.append((d.doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert sorted(map(tuple, token_files.stored_tokens(spark, f"{data_dir}/sf0.001").collect())) == want


def test_every_token_counts_for_the_first_section_that_it_touches(spark, path, library):
    rows = spark.createDataFrame([(i, x) for i, x in enumerate(ODD)], "doc_id long, text string")
    found = rows.withColumn("lines", token_counts.line_spans(F.col("text"))).withColumn(
        "n", token_counts.count_tokens(F.col("text"), F.col("lines.begins"), F.col("lines.ends"), path)).collect()
    for r in found:
        text = r.text or ""
        ends = np.cumsum([len(x) + 1 for x in text.split("\n")])
        ends[-1] -= 1
        assert r.lines.ends == ends.tolist() and r.lines.begins == [0, *ends[:-1].tolist()]
        want, at, sizes = [0] * len(ends), 0, vocabulary.token_bytes(path)
        place = [i for i, c in enumerate(text) for _ in c.encode()]
        for token in library.encode(text, add_special_tokens=False).ids:
            want[next(k for k, end in enumerate(ends) if end > place[at])] += 1
            at += len(sizes[token])
        assert r.n.by_section == want and r.n.n_tokens == sum(want)


def test_tokens_outside_all_sections_count_for_none(spark, path):
    row = spark.createDataFrame([("one two three", [4], [7])], "text string, a array<long>, b array<long>")
    found = row.select(token_counts.count_tokens(F.col("text"), F.col("a"), F.col("b"), path).alias("n")).first().n
    assert (found.n_tokens, found.by_section) == (3, [1])
