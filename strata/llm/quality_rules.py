"""Quality rules whose cut-offs are chosen so that good documents are seldom rejected.

Fixed rules reject a text with under ten words, or with over a fifth of its words in repeated
five-word windows. The other rules compare a text's share of symbols, capitals, punctuation,
repeated lines and repeated words with what is usual for good documents of its stratum (a language).
A text is rejected if any of them is too many times the usual limit; how many is the stratum's cut-off.

Labelled documents set both. One fold of them gives the usual limits. The others test the cut-offs one after
the other, from the laxest down: each step adds rejected texts to those of all rules together, and holds while an
exact binomial test shows that no more than `risk` of all good documents are rejected. The first one that
fails ends the search, so a stratum is one test, and the error rate is divided by the number of strata that
have enough labelled documents to show anything. The rest get no cut-off.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import tables, words

#: The largest share of a stratum's good documents that all rules but the fixed ones may reject together.
RISK = 0.03
#: The chance that the cut-off of any stratum breaks that.
ERROR = 0.05
#: Cut-offs are tenths of the usual limit, up to ten times as much; all beyond share the last step.
STEPS = 100
#: The usual limit is the value that so many good documents don't exceed, and LEAST at least.
USUAL = 0.99
LEAST = 0.01


def _shares(s: Column) -> dict[str, Column]:
    """The rules' values for a struct of word statistics."""
    share = lambda a, b: F.coalesce(a / F.nullif(b, F.lit(0)), F.lit(0.0))
    return {
        "symbols": share(s["n_symbols"], s["n_words"]),
        "capitals": share(s["n_upper"], s["word_chars"]),
        "marks": share(s["n_marks"], s["word_chars"]),
        "lines": share(s["n_dup_lines"], s["n_lines"]),
        "repeats": share(s["n_repeat_words"], s["n_words"]),
    }


def base_failed(s: Column) -> Column:
    """Whether the fixed rules reject a text with these statistics."""
    return (s["n_words"] < 10) | (100 * s["n_repeat_words"] > 20 * s["n_words"])


def _step(s: Column, usual: Column) -> Column:
    """How many tenths of the usual limit a text reaches, by the rule that it breaks most; null without a limit."""
    worst = F.greatest(*(value / usual[name] for name, value in _shares(s).items()))
    return F.least(F.floor(worst * 10), F.lit(STEPS)).cast("int")


def lowest_cutoff(rejected: dict[int, int], total: int, risk: float, error: float) -> int | None:
    """The lowest step from which on a rule may reject; `rejected` counts good documents by step.

    With k of n good documents rejected, the share is below `risk` with confidence 1 - `error` exactly if
    a binomial(n, risk) variable is at most k with a probability of `error` at most.
    """
    best, k, summed, chance, i = None, 0, 0.0, total * math.log1p(-risk), 0
    for step in range(STEPS, 0, -1):
        k += rejected.get(step, 0)
        while i <= min(k, total):
            summed += math.exp(chance)
            if i < total:
                chance += math.log((total - i) / (i + 1)) + math.log(risk) - math.log1p(-risk)
            i += 1
        if summed > error:
            break
        best = step
    return best


def tested_strata(sizes: dict[str, int], risk: float, error: float) -> list[str]:
    """The strata with enough good documents for a cut-off if the error is divided among just these."""
    ranked = sorted(sizes, key=lambda x: (-sizes[x], x))
    enough = [m for m, x in enumerate(ranked, 1) if sizes[x] * math.log1p(-risk) <= math.log(error / m)]
    return ranked[:max(enough, default=0)]


def choose_cutoffs(good: DataFrame, stratum: str, statistics: str, key: str, risk: float = RISK, error: float = ERROR) -> DataFrame:
    """A row for each stratum with a cut-off: stratum, the rules' `usual` limits and `cutoff`, from good documents alone.

    What reaches the driver is a count for each stratum and step, however many documents there are.
    """
    # Thousandths keep the exact percentile's table of values small.
    limits = [F.greatest(F.percentile(F.round(F.least(v, F.lit(1.0)), 3), F.lit(USUAL)), F.lit(LEAST)).alias(name)
              for name, v in _shares(F.col(statistics)).items()]
    first = fold(F.col(key)) == 1
    usual = tables.stored(good.where(first).groupBy(F.col(stratum).alias("stratum")).agg(F.struct(*limits).alias("usual")), "usual-limits")
    steps = good.where(~first).select(F.col(stratum).alias("stratum"), F.col(statistics).alias("s")).join(F.broadcast(usual), "stratum")
    by_stratum: dict[str, dict[int, int]] = {}
    for name, step, n in steps.groupBy("stratum", _step(F.col("s"), F.col("usual")).alias("step")).count().collect():
        by_stratum.setdefault(name, {})[step] = n
    sizes = {name: sum(rejected.values()) for name, rejected in by_stratum.items()}
    tested = tested_strata(sizes, risk, error)
    found = [(name, lowest_cutoff(by_stratum[name], sizes[name], risk, error / len(tested))) for name in tested]
    return usual.join(F.broadcast(good.sparkSession.createDataFrame(found, "stratum string, cutoff int")), "stratum").where("cutoff is not null")


def judge(docs: DataFrame, labels: DataFrame, risk: float = RISK, error: float = ERROR) -> DataFrame:
    """Adds base_failed and kept to rows with doc_id, lang and `statistics` of their text.

    `labels` has doc_id and quality (1: good). Four fifths of the labelled documents, by their id's CRC-32,
    choose the limits and cut-offs; the others are left for measuring. An empty text fails the fixed rules; a null
    language is a stratum of its own; labels without a document or a value are passed over.
    Every row stays, repeated ones too; columns named base_failed or kept are replaced.
    """
    stratum, label, rule = (tables.fresh(x, docs) for x in ("stratum", "label", "rule"))
    columns = [c for c in docs.columns if c not in ("base_failed", "kept")]
    docs = tables.stored(docs.withColumn(stratum, F.coalesce("lang", F.lit(""))), "quality-rules")
    marks = labels.where((F.col("quality") == 1) & (fold(F.col("doc_id")) != 0)).select(F.col("doc_id").alias(label)).distinct()
    good = docs.join(marks, F.col("doc_id") == F.col(label)).where(~base_failed(F.col("statistics")))
    rules = choose_cutoffs(good, stratum, "statistics", "doc_id", risk, error).select(F.struct("*").alias(rule))
    failed = base_failed(F.col("statistics"))
    rejected = F.coalesce(_step(F.col("statistics"), F.col(f"{rule}.usual")) >= F.col(f"{rule}.cutoff"), F.lit(False))
    judged = docs.join(F.broadcast(rules), F.col(stratum) == F.col(f"{rule}.stratum"), "left")
    return judged.select(*columns, failed.alias("base_failed"), (~failed & ~rejected).alias("kept"))


def fold(doc_id: Column) -> Column:
    """One of five folds, from the CRC-32 of the id as text; a null id is in fold 0."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 5


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's word counts, whether the fixed rules reject it, and whether it is kept."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang", words.statistics(F.col("text")).alias("statistics"))
    counts = [f"statistics.{x}" for x in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    return judge(docs, spark.read.parquet(f"{folder}/labels.parquet")).select("doc_id", *counts, "base_failed", "kept")
