"""The largest inner products, found exactly by a best-first search of metric trees.

An inner product isn't a distance. But if every stored vector gets one more component that brings all of them to the same length,
and every query a zero there, then the largest inner products are the smallest distances.

The tree's top nodes are vectors chosen from a sample; every vector belongs to the nearest of them. Below, its vectors lie in pages around a
centre each. A page knows how far its vectors reach (the covering radius) and its distance to the node (the parent distance), and keeps
each vector's distance to the centre. By the triangle inequality these distances alone exclude pages and vectors that can't be near enough,
without measuring them; a search opens the nearest page first.

A query first searches its own node. What it finds there bounds the distance that matters, so that it needs to visit only the nodes
that reach within it. Nodes of many vectors are cut into parts and their queries into blocks, so no task grows with a node.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm import tables

#: Vectors that the nodes are chosen from; every vector is stored in the trees.
SAMPLE, NODES = 5000, 16
#: Vectors in a part of a node and in a page, and queries in a block.
PART, PAGE, QUERIES = 8192, 256, 2048
#: Larger components could leave the numbers that doubles hold exactly.
LARGEST = 2 ** 20
PAGES = "node int, part int, centre array<double>, radius double, to_node double, ids array<bigint>, vectors array<double>, to_centre array<double>"
FOUND = "query_id bigint, vec_id bigint, score bigint"
_FOUND = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])


def _matrix(lists) -> np.ndarray:
    held = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return held.flatten().to_numpy(zero_copy_only=False).reshape(len(held), -1)


def _far(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """The distance from each row of x to y, or between all rows of both."""
    if y.ndim == 1:
        return np.sqrt(((x - y) ** 2).sum(1))
    return np.sqrt(np.maximum((x ** 2).sum(1)[:, None] + (y ** 2).sum(1)[None, :] - 2 * x @ y.T, 0))


def choose_nodes(sample: np.ndarray, nodes: int) -> np.ndarray:
    """Vectors of the sample that lie far from each other: the next is always the one farthest from those before it."""
    chosen = [0]
    nearest = _far(sample, sample[0])
    while len(chosen) < min(nodes, len(sample)) and nearest.max() > 0:
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, _far(sample, sample[chosen[-1]]))
    return sample[chosen]


def _placed(vector: Column, nodes: np.ndarray) -> Column:
    """The distances from each vector to all nodes."""

    @F.arrow_udf("array<double>")
    def run(vectors: pa.Array) -> pa.Array:
        far = _far(_matrix(vectors), nodes) if len(vectors) else np.zeros((0, len(nodes)))
        return pa.ListArray.from_arrays(pa.array(np.arange(len(far) + 1, dtype=np.int32) * len(nodes)), pa.array(far.ravel()))

    return run(vector)


def _split(x: np.ndarray) -> list[np.ndarray]:
    """Rows of x in pages: those near each other together, by halving around two vectors that lie far apart."""
    todo, pages = [np.arange(len(x))], []
    while todo:
        rows = todo.pop()
        if len(rows) <= PAGE:
            pages.append(rows)
            continue
        left = x[rows[_far(x[rows], x[rows[0]]).argmax()]]
        right = x[rows[_far(x[rows], left).argmax()]]
        order = rows[np.argsort(_far(x[rows], left) - _far(x[rows], right), kind="stable")]
        todo += [order[:len(order) // 2], order[len(order) // 2:]]
    return pages


def _pages(nodes: np.ndarray):
    """Lays one part of a node out in pages."""

    def run(key: tuple, rows: pa.Table) -> pa.Table:
        x, ids = _matrix(rows["vector"]), rows["vec_id"].to_numpy()
        node, part = (k.as_py() for k in key)
        found = []
        for members in _split(x):
            held = x[members]
            centre = held[_far(held, held.mean(0)).argmin()]
            to_centre = _far(held, centre)
            order = np.argsort(to_centre, kind="stable")
            found.append((node, part, centre, to_centre.max(), _far(centre[None], nodes[node])[0], ids[members][order], held[order].ravel(), to_centre[order]))
        names = ["node", "part", "centre", "radius", "to_node", "ids", "vectors", "to_centre"]
        kinds = [pa.int32(), pa.int32(), pa.list_(pa.float64()), pa.float64(), pa.float64(), pa.list_(pa.int64()), pa.list_(pa.float64()), pa.list_(pa.float64())]
        return pa.table([pa.array(x, t) for x, t in zip(zip(*found), kinds)], names=names)

    return run


class _Page:
    def __init__(self, row: dict):
        self.centre, self.radius, self.to_node = np.array(row["centre"]), row["radius"], row["to_node"]
        self.ids, self.to_centre = np.array(row["ids"]), np.array(row["to_centre"])
        self.vectors = np.array(row["vectors"]).reshape(len(self.ids), -1)


def best_first(query: np.ndarray, own: int, to_node: float, limit: float, length: float, pages: list[_Page], k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k best ids and scores in some pages, none of them farther than `limit`; equal scores go to the smaller id.

    `length` is the squared length that all stored vectors have. A page waits in a heap by what its parent distance tells, is measured
    when it comes up, and is opened when it comes up again.
    """
    ids, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
    # Distances are rounded, so they exclude only what is farther by more than that.
    blur = 1e-7 * (1 + math.sqrt(length) + math.sqrt(query @ query))
    waiting = [(abs(to_node - page.to_node) - page.radius, i, -1.0) for i, page in enumerate(pages)]
    heapq.heapify(waiting)
    while waiting:
        low, i, far = heapq.heappop(waiting)
        if low > limit + blur:
            break
        page = pages[i]
        if far < 0:
            far = float(np.sqrt(((page.centre - query) ** 2).sum()))
            heapq.heappush(waiting, (max(low, far - page.radius), i, far))
            continue
        first, last = np.searchsorted(page.to_centre, [far - limit - blur, far + limit + blur])
        found = (page.vectors[first:last] @ query).astype(np.int64)
        ids, scores = np.append(ids, page.ids[first:last]), np.append(scores, found)
        held = ids != own
        if len(ids) > 4 * k:
            held &= scores >= np.partition(scores, -k - 1)[-k - 1]
        ids, scores = ids[held], scores[held]
        order = np.lexsort([ids, -scores])[:k]
        ids, scores = ids[order], scores[order]
        if len(ids) == k:
            limit = min(limit, math.sqrt(max(query @ query + length - 2 * int(scores[-1]), 0)))
    return ids, scores


def _search(k: int, length: float):
    def run(pages: pa.Table, asks: pa.Table) -> pa.Table:
        if not pages.num_rows or not asks.num_rows:
            return _FOUND.empty_table()
        held = [_Page(r) for r in pages.to_pylist()]
        ids, queries = asks["vec_id"].to_numpy(), _matrix(asks["query"])
        found = [best_first(q, own, far, limit, length, held, k) for q, own, far, limit in zip(queries, ids, asks["far"].to_numpy(), asks["reach"].to_numpy())]
        return pa.table([np.repeat(ids, [len(x) for x, _ in found]), np.concatenate([x for x, _ in found]), np.concatenate([s for _, s in found])], schema=_FOUND)

    return run


def largest(vectors: DataFrame, asks: Column, k: int = 20, nodes: int = NODES) -> DataFrame:
    """For every row of `vectors` (vec_id, embedding of whole numbers) where `asks` holds, its k largest inner products with the others.

    Returns query_id, rank (from 1), vec_id and score; equal scores go to the smaller vec_id. With k others or fewer, all are returned. Rows
    without vec_id take no part, nor do vectors that are null, empty, of another length than most, or that hold a null, a non-finite
    component or one beyond LARGEST. A repeated vec_id is never its own neighbour.
    """
    value = F.col("embedding").cast("array<double>")
    sound = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) <= LARGEST)) & (F.size(value) > 0)
    rows = vectors.where("vec_id is not null and embedding is not null").where(sound).select(
        F.col("vec_id").cast("bigint"), value.alias("query"), F.coalesce(asks, F.lit(False)).alias("asks"))
    squared = F.aggregate("query", F.lit(0.0), lambda s, x: s + x * x)
    width = rows.groupBy(F.size("query").alias("n")).agg(F.count("*").alias("rows"), F.max(squared).alias("length")).orderBy(F.desc("rows"), "n").first()
    if width is None:
        return vectors.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score bigint")
    query, stored = (lambda last: F.concat("query", F.array(last)) for _ in range(2))
    rows = rows.where(F.size("query") == width.n).select("vec_id", "asks", query(F.lit(0.0)).alias("query"), stored(F.sqrt(width.length - squared)).alias("vector"))
    tops = choose_nodes(_matrix(rows.orderBy(F.xxhash64("vec_id")).limit(SAMPLE).select("vector").toArrow()["vector"]), nodes)

    nearest = lambda far: F.array_position(far, F.array_min(far)).cast("int") - 1
    placed = rows.withColumn("far", _placed(F.col("vector"), tops)).withColumn("node", nearest(F.col("far")))
    placed = tables.stored(placed.select("vec_id", "vector", "node", F.array_min("far").alias("far")), "placed-vectors")
    sizes = {r.node: r for r in placed.groupBy("node").agg(F.count("*").alias("n"), F.max("far").alias("radius")).collect()}  # one row a node
    each = lambda what: F.array(*(F.lit(what(sizes[i]) if i in sizes else what(None)) for i in range(len(tops))))
    parts, radius = each(lambda r: -(-r.n // PART) if r else 0), each(lambda r: r.radius if r else -math.inf)
    among = lambda n, seed: F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.greatest(n, F.lit(1))).cast("int")
    pages = tables.stored(placed.withColumn("part", among(F.get(parts, F.col("node")), 1)).groupBy("node", "part").applyInArrow(_pages(tops), PAGES), "metric-pages")
    asked = rows.where("asks").withColumn("fars", _placed(F.col("query"), tops)).select("vec_id", "query", "fars", nearest(F.col("fars")).alias("home"))
    asked = tables.stored(asked, "metric-queries")

    def visit(asks: DataFrame) -> DataFrame:
        """Searches the nodes that `asks` (with node and reach) names."""
        n_asks = {r.node: r.n for r in asks.groupBy("node").agg(F.count("*").alias("n")).collect()}  # one row a node
        blocks = F.array(*(F.lit(-(-n_asks.get(i, 0) // QUERIES)) for i in range(len(tops))))
        upto = lambda n: F.explode(F.filter(F.sequence(F.lit(0), n), lambda x: x < n))
        left = pages.select("*", upto(F.get(blocks, F.col("node"))).alias("block"))
        right = asks.select("vec_id", "query", "reach", "node", F.get("fars", F.col("node")).alias("far"), among(F.get(blocks, F.col("node")), 2).alias("block"), upto(F.get(parts, F.col("node"))).alias("part"))
        key = ["node", "part", "block"]
        return tables.stored(left.groupBy(*key).cogroup(right.groupBy(*key)).applyInArrow(_search(k, width.length), FOUND), "products")

    at_home = visit(asked.withColumn("node", F.col("home")).withColumn("reach", F.lit(math.inf)))
    order = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    last = at_home.withColumn("rank", order).where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").alias("last"))
    own = F.aggregate("query", F.lit(0.0), lambda s, x: s + x * x)
    reach = F.when(F.col("last").isNull(), math.inf).otherwise(F.sqrt(F.greatest(own + width.length - 2 * F.col("last"), F.lit(0.0))))
    near = F.filter(F.sequence(F.lit(0), F.lit(len(tops) - 1)), lambda i: (i != F.col("home")) & (F.get("fars", i) - F.get(radius, i) <= F.col("reach") * (1 + 1e-7) + 1e-6))
    away = visit(asked.join(last, "vec_id", "left").withColumn("reach", reach).withColumn("node", F.explode(near)))
    return at_home.union(away).withColumn("rank", order).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def largest_products(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty largest inner products of every twentieth vector, in 64ths."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    whole = F.transform("embedding", lambda x: F.when(F.isnan(x) | (F.abs(x) == math.inf), x.cast("double")).otherwise(F.floor(64 * x.cast("double")).cast("double")))
    return largest(vectors.select("vec_id", whole.alias("embedding")), F.col("vec_id") % 20 == 0)
