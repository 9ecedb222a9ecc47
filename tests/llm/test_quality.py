"""The classifier by held-out accuracy, and the rules' cut-offs against exact binomial chances."""

import math
import random
import zlib

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from strata.llm import quality_model, quality_rules


def test_scores_of_held_out_documents(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality")
    rows = quality_model.score_documents(spark, folder).join(labels, "doc_id").where("held_out").collect()
    good, bad = ([r for r in rows if r.quality == x] for x in (1, 0))
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in rows)
    assert sum(r.predicted for r in good) > 0.97 * len(good) and sum(r.predicted for r in bad) < 0.1 * len(bad)


def test_no_labels_give_one_score(spark):
    docs = spark.createDataFrame([(1, "a b", 1), (None, None, 2)], "doc_id long, text string, score long")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert quality_model.good_documents(docs, labels).collect() == docs.collect()


def test_pooled_neighbours_never_fall():
    assert quality_model._never_falling([0.0, 0.5, 0.2, 0.9], [1, 1, 2, 1]).tolist() == pytest.approx([0, 0.3, 0.3, 0.9])


def test_cutoffs_keep_the_exact_bound():
    draw = random.Random(1)
    for _ in range(30):
        n = draw.choice([50, 400, 3000])
        rejected = {0: n}
        for step in range(1, 101):
            rejected[step] = draw.choice([0, 0, 0, 1, draw.randint(0, 4)])
            rejected[0] -= rejected[step]
        best = None
        for step in range(100, 0, -1):
            k = sum(v for s, v in rejected.items() if s >= step)
            if sum(math.comb(n, i) * 0.02 ** i * 0.98 ** (n - i) for i in range(k + 1)) > 0.01:
                break
            best = step
        assert quality_rules.lowest_cutoff(rejected, n, 0.02, 0.01) == best


def test_rules_tell_junk_in_every_language(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality")
    langs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    rows = quality_rules.judge_documents(spark, folder).join(labels, "doc_id").join(langs, "doc_id")
    held_out = rows.where(~F.col("base_failed") & (quality_rules.fold(F.col("doc_id")) == 0))
    kept = {(r.lang, r.quality): (r.n, r.kept) for r in held_out.groupBy("lang", "quality").agg(
        F.count("*").alias("n"), F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    good = [x for (_, quality), x in kept.items() if quality == 1]
    assert sum(n * share for n, share in good) > 0.97 * sum(n for n, _ in good)
    assert {lang for lang, _ in kept} >= {"en", "de", "fr", "es"}
    assert all(share < 0.4 for (_, quality), (_, share) in kept.items() if quality == 0)


def made_up_statistics(symbols, words=100):
    return Row(n_words=words, word_chars=500, n_symbols=symbols, n_lines=4, n_dup_lines=0, n_repeat_words=0, n_upper=10, n_marks=10)


def test_cutoffs_equal_a_plain_computation(spark):
    draw = random.Random(5)
    fold = lambda i: zlib.crc32(str(i).encode()) % 5
    rows = [(i, draw.choice(["aa", "aa", "bb", None]), made_up_statistics(draw.choice([0] * 60 + [1, 2, 3, 8, 30]))) for i in range(3000)]
    rows += [rows[0], (3000, "rare", made_up_statistics(90)), (3001, "aa", made_up_statistics(0, words=3)), (None, "aa", made_up_statistics(40))]
    labels = [(i, 1) for i in range(3000)] + [(7, 1), (9999, 1), (None, 1), (3000, None)]
    schema = "doc_id long, lang string, statistics struct<" + ", ".join(f"{x}: long" for x in rows[0][2].__fields__) + ">"
    docs = spark.createDataFrame(rows, schema).withColumns({"kept": F.lit("old"), "stratum": F.lit(1), "usual": F.lit(2)})
    labels = spark.createDataFrame(labels, "doc_id long, quality int")

    cutoffs = {}
    for lang in ("aa", "bb", None):
        # The id that stands twice counts twice.
        own = [(i, s.n_symbols / s.n_words) for i, l, s in rows if l == lang and i is not None and i < 3000 and fold(i)]
        first = sorted(min(v, 1) for i, v in own if fold(i) == 1)
        at = 0.99 * (len(first) - 1)
        low = first[int(at)]
        usual = max(low + (first[min(int(at) + 1, len(first) - 1)] - low) * (at - int(at)), 0.01)
        # All texts have the same capitals and marks, so those are at their usual limits.
        rest = [max(v / usual, 1.0) for i, v in own if fold(i) != 1]
        best = None
        for step in range(100, 0, -1):
            k = sum(min(math.floor(x * 10), 100) >= step for x in rest)
            if sum(math.comb(len(rest), j) * 0.03 ** j * 0.97 ** (len(rest) - j) for j in range(k + 1)) > 0.05 / 3:
                break
            best = step
        cutoffs[lang] = (usual, best)
    assert all(best for _, best in cutoffs.values())

    def keeps(lang, s):
        usual, best = cutoffs.get(lang, (1, 101))
        return s.n_words >= 10 and math.floor(max(s.n_symbols / s.n_words / usual, 1.0) * 10) < best

    found = quality_rules.judge(docs, labels)
    assert set(found.columns) == {*docs.columns, "base_failed"}
    assert sorted((str(r.doc_id), r.kept) for r in found.collect()) == sorted((str(i), keeps(lang, s)) for i, lang, s in rows)
    assert quality_rules.judge(docs.limit(0), labels).count() == 0
    assert quality_rules.judge(docs, labels.limit(0)).where("kept = base_failed").count() == 0
