"""A quality classifier: ridge regression on random Fourier features of document statistics.

Random cosines of the standardised statistics approximate a Gaussian kernel, so a linear fit on them
draws curved borders. Its normal equations are sums over documents: every task adds up its own, and one
small matrix is solved. Isotonic regression on labelled documents that the fit has not seen turns the
raw scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import tables, words
from strata.llm.quality_rules import fold

FEATURES = 10
COSINES = 256
#: The Gaussian kernel's width, in standard deviations of a statistic.
WIDTH = 3.0
RIDGE = 1.0
#: Raw scores are calibrated on this grid, from -0.5 to 1.5.
GRID = 1000
#: A document with at least this score is predicted to be good.
CUTOFF = 0.3


def features(s: Column) -> Column:
    """What the classifier sees of a struct of word statistics; all 0 for an empty text."""
    share = lambda a, b: F.coalesce(s[a] / F.nullif(s[b], F.lit(0)), F.lit(0.0))
    return F.array(F.log1p(s["n_words"]), share("word_chars", "n_words"), share("n_words", "n_lines") / 100,
                   share("n_symbols", "n_words"), share("n_dup_lines", "n_lines"), share("n_repeat_words", "n_words"),
                   share("n_distinct_words", "n_words"), share("n_upper", "word_chars"), share("n_digits", "word_chars"),
                   share("n_marks", "word_chars"))


@dataclass
class Model:
    """Standardisation, cosines, weights and the calibration's points."""

    mean: np.ndarray
    scale: np.ndarray
    turn: np.ndarray
    shift: np.ndarray
    weights: np.ndarray
    raw: np.ndarray
    good: np.ndarray

    def expand(self, x: np.ndarray) -> np.ndarray:
        """The random cosines of rows of features, and a constant."""
        z = np.clip((x - self.mean) / self.scale, -8, 8)
        return np.column_stack([np.cos(z @ self.turn + self.shift) * np.sqrt(2 / len(self.shift)), np.ones(len(x))])

    def raw_scores(self, x: np.ndarray) -> np.ndarray:
        return np.clip(self.expand(x) @ self.weights, -0.5, 1.5)

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Chances of label 1; where the calibration is flat, the raw score still decides the order."""
        raw = self.raw_scores(x)
        return 0.999 * np.interp(raw, self.raw, self.good) + 0.001 * (raw + 0.5) / 2


def _matrix(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def _apply(x: Column, model: Model, raw: bool = False) -> Column:
    @F.arrow_udf("double")
    def score(lists: pa.Array) -> pa.Array:
        if not len(lists):
            return pa.array([], pa.float64())
        parts = [_matrix(lists.slice(i, 4096)) for i in range(0, len(lists), 4096)]
        return pa.array(np.concatenate([(model.raw_scores if raw else model.scores)(part) for part in parts]))

    return score(x)


def _normal_equations(rows: DataFrame, model: Model) -> np.ndarray:
    """The sum of z'z over all rows (x, label), where z is the cosines, the constant and the label."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((COSINES + 2, COSINES + 2))
        for batch in batches:
            for i in range(0, batch.num_rows, 4096):
                part = batch.slice(i, 4096)
                z = np.column_stack([model.expand(_matrix(part.column(0))), part.column(1).to_numpy()])
                total += z.T @ z
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], ["sums"])

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((COSINES + 2) ** 2)
        for batch in batches:
            for raw in batch.column(0):
                total += np.frombuffer(raw.as_py())
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], ["sums"])

    sums = rows.select("x", "label").mapInArrow(add_up, "sums binary").repartition(8).mapInArrow(join, "sums binary")
    return sum(np.frombuffer(r.sums) for r in sums.collect()).reshape(COSINES + 2, COSINES + 2)


def _never_falling(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The closest sequence that never falls: neighbours that do are pooled."""
    pools: list[list[float]] = []
    for value, weight in zip(values, weights):
        pools.append([value, weight, 1])
        while len(pools) > 1 and pools[-2][0] >= pools[-1][0]:
            v, w, n = pools.pop()
            last = pools[-1]
            pools[-1] = [(last[0] * last[1] + v * w) / (last[1] + w), last[1] + w, last[2] + n]
    return np.repeat([p[0] for p in pools], [int(p[2]) for p in pools])


def fit(rows: DataFrame, seed: int = 7) -> Model:
    """Learns from rows of x (features), label (0 or 1) and part (0: calibration, otherwise fit).

    Without rows of both parts every score is 0.5, since nothing is known.
    """
    size = FEATURES
    moments = rows.select(*(f(F.col("x")[i]).alias(f"{n}{i}") for i in range(size) for n, f in (("m", F.avg), ("s", F.stddev_pop)))).first()
    mean = np.array([moments[f"m{i}"] or 0.0 for i in range(size)])
    scale = np.array([max(moments[f"s{i}"] or 0.0, 1e-6) for i in range(size)])
    draw = np.random.default_rng(seed)
    model = Model(mean, scale, draw.normal(0, 1 / WIDTH, (size, COSINES)), draw.uniform(0, 2 * np.pi, COSINES),
                  np.zeros(COSINES + 1), np.array([0.0]), np.array([0.5]))
    sums = _normal_equations(rows.where("part != 0"), model)
    model.weights = np.linalg.solve(sums[:-1, :-1] + RIDGE * np.eye(COSINES + 1), sums[:-1, -1])
    cell = F.round((_apply(F.col("x"), model, raw=True) + 0.5) / 2 * GRID).alias("cell")
    cells = rows.where("part = 0").select(cell, "label").groupBy("cell").agg(F.count("*").alias("n"), F.avg("label").alias("good")).orderBy("cell").collect()
    if cells:
        model.raw = np.array([c.cell for c in cells]) / GRID * 2 - 0.5
        model.good = _never_falling(np.array([c.good for c in cells]), np.array([c.n for c in cells]))
    return model


def score(docs: DataFrame, labels: DataFrame, x: str = "features") -> DataFrame:
    """Replaces the column `x`, the documents' features, by `score`, the chance that a text is good.

    `labels` has doc_id and quality (1: good). Documents in fold 0 of five teach nothing, so that they can
    measure the scores; fold 1 calibrates. Labels without a document or a value are passed over.
    """
    mark = tables.fresh("label", docs, labels)
    docs = tables.stored(docs, "quality-model")
    marks = labels.where(F.col("quality").isNotNull() & (fold(F.col("doc_id")) != 0)).groupBy("doc_id").agg(F.max("quality").cast("double").alias(mark))
    part = F.when(fold(F.col("doc_id")) == 1, 0).otherwise(1)
    known = tables.stored(docs.select("doc_id", x).join(marks, "doc_id").select(F.col(x).alias("x"), F.col(mark).alias("label"), part.alias("part")), "labelled")
    return docs.withColumn("score", _apply(F.col(x), fit(known))).drop(x)


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's chance of being good, the prediction from it, and whether its label was held out.

    A null text counts as empty and is scored like any other.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    seen = docs.select("doc_id", features(words.statistics(F.col("text"))).alias("features"))
    return score(seen, spark.read.parquet(f"{folder}/labels.parquet")).select(
        "doc_id", (fold(F.col("doc_id")) == 0).alias("held_out"), "score", (F.col("score") >= CUTOFF).cast("int").alias("predicted"))


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows whose text is predicted to be good, with their columns as they are; a null text counts as empty."""
    columns = docs.columns
    x, own = tables.fresh("features", docs), tables.fresh("own_score", docs)
    held = docs.withColumnRenamed("score", own).withColumn(x, features(words.statistics(F.col("text"))))
    kept = score(held, labels, x).where(F.col("score") >= CUTOFF).drop("score")
    return kept.withColumnRenamed(own, "score").select(*columns)
