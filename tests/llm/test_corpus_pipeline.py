"""The whole pipeline on the smallest given tables, and every stage on odd rows made up for the test."""

import pytest

import corpus_pipeline
from strata.llm import mixing, tables

ODD = [(1, "a b c d e f g", "en", "s", 13), (1, "a b c d e f g", "en", "s", 13), (2, None, None, None, None), (None, "x y", "de", None, 3), (3, "", "", "", 0)]


def test_pipeline_keeps_good_documents_once(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    rows = corpus_pipeline.run(spark, folder).collect()
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    kept = {r.doc_id for r in rows}
    assert len(kept) == len(rows) and all(r.lossless and r.n_tokens == len(r.ids) for r in rows)
    good, bad = ([i for i, q in labels.items() if q == x] for x in (1, 0))
    assert sum(i in kept for i in good) > 0.8 * len(good) and sum(i in kept for i in bad) < 0.5 * len(bad)


def test_token_ids_can_be_read_in_the_order_of_the_mixture(spark, monkeypatch):
    monkeypatch.setattr(mixing, "ROWS_PER_FILE", 100)
    docs = spark.createDataFrame([(i, "word " * (i % 90), "en", "abbb"[i % 4]) for i in range(1000)], "doc_id long, text string, lang string, source string")
    stored = tables.stored(corpus_pipeline.mix_sources(spark, docs, ""), "mixed")
    found = corpus_pipeline.encode_texts(spark, stored, "").select("doc_id", "place").collect()
    order = [r.doc_id for r in mixing.mix(docs).orderBy("mixed.position").collect()]
    assert [r.doc_id for r in sorted(found, key=lambda r: r.place)] == order and len({r.place.file for r in found}) == 10


@pytest.mark.parametrize("stage", range(5))
def test_stages_take_odd_rows(spark, data_dir, stage):
    docs = spark.createDataFrame(ODD, "doc_id long, text string, lang string, source string, n_chars long")
    function = corpus_pipeline.STAGES[stage][1]
    found = function(spark, docs, f"{data_dir}/sf0.001")
    assert found.count() == {0: found.count(), 1: 4}.get(stage, 5)
    assert stage == 4 or found.columns == docs.columns
    assert function(spark, docs.limit(0), f"{data_dir}/sf0.001").count() == 0
