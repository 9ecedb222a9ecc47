"""Nearest neighbours by cosine: inverted lists whose vectors are scanned only as far as needed.

Vectors are scaled to length 1, turned at random and stored in the list of their nearest centre. A query
looks into its nearest lists. There, distances grow by one block of columns at a time. After a random turn,
the part of a distance in the first columns tells the whole within a known error, so a test drops a candidate
as soon as it is very likely farther than the nearest ones so far. What is left is measured on the original
vectors in double precision.

Lists are cut into chunks and a list's queries into blocks; each pair of these is one group, so that neither a
crowded list nor a popular one makes a long task.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm import tables

#: Vectors that the centres are fitted on; every vector is indexed.
SAMPLE = 20_000
#: Lists, and how many of them a query looks into. Vectors without clusters need most lists for a high recall.
LISTS, PROBED = 32, 27
CHUNK, QUERIES = 4096, 512
COLUMNS = 16
#: The test's width; larger keeps more candidates.
DOUBT = 2.1


def fit_centres(sample: np.ndarray, lists: int, rounds: int = 8, seed: int = 5) -> np.ndarray:
    """Directions that each stand for a part of the sample, by spherical k-means."""
    centres = sample[np.random.default_rng(seed).permutation(len(sample))[:lists]].copy()
    for _ in range(rounds):
        nearest = np.argmax(sample @ centres.T, axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, sample)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(length > 0, sums / np.maximum(length, 1e-30), centres)
    return centres


def _rows(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Equally long lists as a matrix."""
    held = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return held.flatten().to_numpy(zero_copy_only=False).reshape(len(held), -1)


def _unit(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(axis=1, keepdims=True)  # so that squares neither vanish nor overflow
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _turn(size: int, seed: int = 9) -> np.ndarray:
    """A random rotation."""
    return np.linalg.qr(np.random.default_rng(seed).normal(size=(size, size)))[0]


def _place(vector: Column, centres: np.ndarray, probed: int) -> Column:
    """The turned vector, and its nearest lists, the very nearest first."""
    turn = _turn(centres.shape[1])

    @F.arrow_udf("turned array<float>, lists array<int>")
    def run(vectors: pa.Array) -> pa.Array:
        if not len(vectors):
            return pa.array([], pa.struct([("turned", pa.list_(pa.float32())), ("lists", pa.list_(pa.int32()))]))
        x = _unit(_rows(vectors))
        near = np.argsort(-(x @ centres.T), axis=1, kind="stable")[:, :probed].astype(np.int32)
        as_lists = lambda m: pa.ListArray.from_arrays(pa.array(np.arange(len(m) + 1, dtype=np.int32) * m.shape[1]), pa.array(m.ravel()))
        return pa.StructArray.from_arrays([as_lists((x @ turn).astype(np.float32)), as_lists(near)], ["turned", "lists"])

    return run(vector)


def nearest_of(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, turned: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of places (query, candidate) that can be among the k nearest; all arrays but the ids are turned vectors."""
    size = turned.shape[1]
    far = np.zeros((len(queries), len(turned)), np.float32)
    far[query_ids[:, None] == ids[None, :]] = np.inf
    part = slice(0, COLUMNS)
    far += (queries[:, part] ** 2).sum(1)[:, None] + (turned[:, part] ** 2).sum(1)[None, :] - 2 * queries[:, part] @ turned[:, part].T
    # The whole distances of the candidates that look best bound the k-th nearest from above.
    some = min(4 * k, len(turned))
    best = np.argpartition(far, some - 1, axis=1)[:, :some]
    whole = ((turned[best] - queries[:, None, :]) ** 2).sum(2)
    whole[~np.isfinite(np.take_along_axis(far, best, axis=1))] = np.inf
    limit = np.partition(whole, min(k, some) - 1, axis=1)[:, min(k, some) - 1] if some >= k else np.full(len(queries), np.inf)
    limit = limit * (1 + 1e-5) + 1e-6
    seen = min(COLUMNS, size)
    bound = lambda q: limit[q] * seen / size * (1 + DOUBT / math.sqrt(seen)) ** 2 if seen < size else limit[q]
    query, candidate = np.nonzero((far <= bound(np.arange(len(queries)))[:, None]) & np.isfinite(far))
    so_far = far[query, candidate]
    while seen < size:
        part = slice(seen, seen + COLUMNS)
        so_far = so_far + ((turned[candidate, part] - queries[query, part]) ** 2).sum(1)
        seen = min(seen + COLUMNS, size)
        kept = so_far <= bound(query)
        query, candidate, so_far = query[kept], candidate[kept], so_far[kept]
    return query, candidate


def _search(k: int):
    kind = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])

    def run(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        if not vectors.num_rows or not queries.num_rows:
            return kind.empty_table()
        asked, ids = queries["vec_id"].to_numpy(), vectors["vec_id"].to_numpy()
        query, candidate = nearest_of(asked, _rows(queries["turned"]), ids, _rows(vectors["turned"]), k)
        left, right = _unit(_rows(queries["vector"])), _unit(_rows(vectors["vector"]))
        score = np.concatenate([np.zeros(0), *((left[query[i:i + CHUNK]] * right[candidate[i:i + CHUNK]]).sum(1) for i in range(0, len(query), CHUNK))])
        found = pd.DataFrame({"query_id": asked[query], "vec_id": ids[candidate], "score": score})
        found = found.sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True]).groupby("query_id").head(k)
        return pa.Table.from_pandas(found, kind, preserve_index=False)

    return run


def nearest(vectors: DataFrame, asks: Column, k: int = 5, lists: int = LISTS, probed: int = PROBED) -> DataFrame:
    """For every row of `vectors` (vec_id, embedding) where `asks` holds, its k nearest others by cosine.

    Returns query_id, rank (from 1), vec_id and score; ties go to the smaller vec_id. Rows without vec_id, and
    vectors that are null, zero, of another length than most or with a null or non-finite component, take no
    part. With k others or fewer, all of them are returned.
    """
    value = F.col("embedding").cast("array<double>")
    sound = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(value, lambda x: x != 0)
    rows = vectors.where("vec_id is not null and embedding is not null").where(sound).select("vec_id", value.alias("vector"), F.coalesce(asks, F.lit(False)).alias("asks"))
    width = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if width is None:
        return vectors.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    rows = rows.where(F.size("vector") == width.n)
    sample = _unit(_rows(rows.orderBy(F.xxhash64("vec_id")).limit(SAMPLE).select("vector").toArrow()["vector"]))
    centres = fit_centres(sample, lists)
    index = tables.stored(rows.withColumn("place", _place(F.col("vector"), centres, len(centres))).select("vec_id", "vector", "asks", "place.*"), "vector-index")

    # One row a list: how many chunks its vectors take. A query goes on beyond `probed` lists until it has met enough others.
    held = {r.list: r.n for r in index.groupBy(F.col("lists")[0].alias("list")).agg(F.count("*").alias("n")).collect()}
    sizes = [held.get(i, 0) for i in range(len(centres))]
    chunks = F.array(*(F.lit(-(-n // CHUNK)) for n in sizes))
    met = lambda i: F.aggregate(F.slice("lists", F.lit(1), i), F.lit(0).cast("bigint"), lambda n, x: n + F.get(F.array(*(F.lit(n).cast("bigint") for n in sizes)), x))
    into = F.filter("lists", lambda x, i: (i < probed) | (met(i) < 20 * (k + 1)))
    asked = index.where("asks").select("vec_id", "vector", "turned", F.explode(into).alias("list"))
    wanted = {r.list: r.n for r in asked.groupBy("list").agg(F.count("*").alias("n")).collect()}
    blocks = F.array(*(F.lit(-(-wanted.get(i, 0) // QUERIES)) for i in range(len(centres))))
    among = lambda n, seed: F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.greatest(n, F.lit(1))).cast("int")
    upto = lambda n: F.filter(F.sequence(F.lit(0), n), lambda x: x < n)
    own = F.col("lists")[0]
    left = index.select("vec_id", "vector", "turned", own.alias("list"), among(F.get(chunks, own), 1).alias("chunk"), F.explode(upto(F.get(blocks, own))).alias("block"))
    right = asked.select("*", among(F.get(blocks, F.col("list")), 2).alias("block"), F.explode(upto(F.get(chunks, F.col("list")))).alias("chunk"))
    key = ["list", "chunk", "block"]
    found = left.groupBy(*key).cogroup(right.groupBy(*key)).applyInArrow(_search(k), "query_id bigint, vec_id bigint, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector."""
    return nearest(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("vec_id") % 50 == 0)
