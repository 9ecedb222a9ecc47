"""Shards, numbers and mixtures on rows made up for the test."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from strata.llm import mixing, numbering, sharding


def test_one_more_shard_takes_rows_only_into_itself(spark):
    keys = spark.range(20_000).withColumn("id", F.when(F.col("id") > 0, F.col("id")))
    rows = keys.select("id", *(sharding.shard_of(F.col("id"), n).alias(f"s{n}") for n in (1, 16, 17, 200))).collect()
    assert {r.s1 for r in rows} == {0}
    assert all(r.s17 in (r.s16, 16) for r in rows) and 1000 < sum(r.s17 == 16 for r in rows) < 1400
    counts = Counter(r.s16 for r in rows)
    assert sorted(counts) == list(range(16)) and max(counts.values()) < 1.15 * min(counts.values())
    assert len({r.s200 for r in rows}) == 200


@pytest.mark.parametrize("at_once", [100_000, 60])
def test_numbers_have_no_gaps_whatever_the_slices(spark, monkeypatch, at_once):
    monkeypatch.setattr(numbering, "AT_ONCE", at_once)
    rows = spark.range(1000).select("id", (F.col("id") % 3 == 0).cast("string").alias("g"))
    rows = rows.union(rows.where("id < 9")).union(spark.sql("select null, 'x' union all select null, 'x'"))
    found = numbering.numbered(rows, "g", F.col("id"), "n").collect()
    by_group = defaultdict(list)
    for r in found:
        by_group[r.g].append(r.n)
    assert {g: sorted(x) == list(range(len(x))) for g, x in by_group.items()} == {"true": True, "false": True, "x": True}
    order = [r.id for r in sorted(found, key=lambda r: (r.g, r.n))]
    monkeypatch.setattr(numbering, "AT_ONCE", 333)
    assert order == [r.id for r in sorted(numbering.numbered(rows, "g", F.col("id"), "n").collect(), key=lambda r: (r.g, r.n))]


def test_given_documents_are_sharded_whole(spark, data_dir):
    rows = sharding.shard_documents(spark, f"{data_dir}/sf0.001").collect()
    docs = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").collect()}
    assert {r.doc_id: r.size for r in rows} == {k: len(x.encode()) + 1 for k, x in docs.items()}
    for shard in range(16):
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))


def test_every_source_stays_within_a_block_of_its_share(spark):
    sizes = {"a": 4000, "b": 300, "c": 2500, "": 700}
    docs = spark.createDataFrame([(i, s or None, "x") for s, n in sizes.items() for i in range(n)], "doc_id long, source string, mixed string")
    weights = spark.createDataFrame([("a", 5.0), ("b", 0.7), ("c", 3.1), (None, 1.2), ("unused", 9.0)], "source string, weight double")
    rows = sorted((r.mixed for r in mixing.mix(docs, weights, block=4).collect()), key=lambda r: r.position)
    assert [r.position for r in rows] == list(range(sum(sizes.values())))
    share = {"a": 0.5, "b": 0.07, "c": 0.31, "": 0.12}
    sent, blocks = Counter(), sorted({(r.slot, r.source) for r in rows})
    assert len({slot for slot, _ in blocks}) == len(blocks)
    for slot, source in blocks:
        sent[source] += 1
        if max(sent[s] * 4 - n for s, n in sizes.items()) >= 0:
            break  # a source has run out
        assert all(abs(sent[s] - share[s] * (slot + 1)) < 1 for s in share)
    assert sent["a"] > 400 or sent["b"] >= 75


def test_weights_hold_over_many_rounds_and_small_sources(spark):
    share = {"a": 0.50047, "b": 0.49913, "c": 0.0004}
    sizes = spark.createDataFrame([(s, 20_000, w) for s, w in share.items()], "source string, documents long, weight double")
    rows = sorted(mixing.schedule(sizes, block=1).where("slot < 39000").collect(), key=lambda r: r.slot)
    assert [r.first for r in rows] == list(range(39_000))
    sent = Counter()
    for r in rows:
        assert r.number == sent[r.source]
        sent[r.source] += 1
        assert all(abs(sent[s] - share[s] * (r.slot + 1)) < 2 for s in share)


def test_mixed_order_keeps_rows_and_columns(spark, scratch, monkeypatch):
    monkeypatch.setattr(mixing, "ROWS_PER_FILE", 100)
    docs = spark.createDataFrame([(i % 990, "abc"[i % 3 * (i % 2)], i, "p") for i in range(1000)], "doc_id long, source string, n long, place string")
    mixing.in_mixed_order(docs).write.parquet(f"{scratch}/out")
    back = spark.read.parquet(f"{scratch}/out")
    assert back.columns == docs.columns and back.exceptAll(docs).isEmpty() and back.count() == 1000
    files = back.groupBy(F.input_file_name().alias("f")).agg(F.countDistinct("source").alias("n")).collect()
    assert len(files) == 10 and min(r.n for r in files[:7]) >= 1
    assert mixing.in_mixed_order(docs.limit(0)).count() == 0
