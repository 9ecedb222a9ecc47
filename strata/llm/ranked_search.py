"""Ranked lexical search over compressed posting lists, with bounds that spare most of the decompression.

The index cuts the documents into shards. In a shard they are ordered by length, so that the documents of a block are
about equally long and a block's largest score for a term is known closely from its highest count and its shortest document.

Each shard answers a query block by block, the most promising block first. The lists whose largest scores together don't
reach the k-th best score so far can't bring a new document in: only the others, the essential lists, name candidates.
What a candidate can still gain from the non-essential lists is bounded by their maxima in this block; it is dropped as
soon as that isn't enough, and a list is decompressed only while candidates are left. At last the shards' best are merged.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm import pieces, tables
from strata.llm.terms import LETTERS_AND_DIGITS, Terms, as_binary, changes, pack, unpack

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Bytes of text in a shard, and documents in a block.
SHARD_BYTES, BLOCK = 16 << 20, 1024
#: Queries that a shard answers at once.
QUERIES = 512
INDEX = "shard bigint, term string, n_docs bigint, n_terms bigint, blocks binary, postings binary"
_ARROW = pa.schema([("shard", pa.int64()), ("term", pa.string()), ("n_docs", pa.int64()), ("n_terms", pa.int64()), ("blocks", pa.binary()), ("postings", pa.binary())])


def _shard(number: int, ids: np.ndarray, found: Terms) -> pa.RecordBatch:
    """One row a term; the row of the empty term holds the documents' lengths and ids instead."""
    order = np.argsort(found.counts, kind="stable")
    order = order[found.counts[order] > 0]
    place = np.zeros(len(ids), np.int64)
    place[order] = np.arange(len(order))
    lengths = found.counts[order]
    code, doc, times = found.postings(place)
    in_blocks = changes(code, doc // BLOCK)
    before = np.roll(doc, 1) % BLOCK
    before[in_blocks] = 0
    data, ends = pack(np.stack([doc % BLOCK - before, times], 1).ravel())
    ends = ends[1::2]
    last = np.append(in_blocks[1:], len(doc)) - 1
    blocks = np.stack([doc[in_blocks] // BLOCK, np.diff(ends[last], prepend=0), np.maximum.reduceat(times, in_blocks), lengths[doc[in_blocks]]], 1)
    by_term = changes(code)
    upto = np.append(by_term[1:], len(code))
    block_ends = np.searchsorted(in_blocks, upto) * blocks.shape[1] * 8
    as_bytes = lambda x: np.ascontiguousarray(x, "<i8").view(np.uint8).ravel()
    return pa.RecordBatch.from_arrays([
        pa.array(np.full(len(by_term) + 1, number)),
        pa.concat_arrays([pa.array([""]), found.known]),
        pa.array(np.append(len(order), upto - by_term)),
        pa.array(np.append(lengths.sum(), np.add.reduceat(times, by_term))),
        pa.concat_arrays([pa.array([as_bytes(lengths).tobytes()], pa.binary()), as_binary(as_bytes(blocks), block_ends)]),
        pa.concat_arrays([pa.array([as_bytes(ids[order]).tobytes()], pa.binary()), as_binary(data, ends[upto - 1])]),
    ], schema=_ARROW)


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Gathers documents until a shard is full."""
    held, size = [], 0

    def full() -> Iterator[pa.RecordBatch]:
        ids, texts, places = (pa.concat_arrays([part[x] for part in held]) for x in ("doc_id", "text", "place"))
        found = Terms(texts, LETTERS_AND_DIGITS)
        if len(found.codes):
            # No other shard has the place of this one's first document.
            yield _shard(places[0].as_py(), ids.to_numpy(), found)

    for batch in batches:
        for start, stop in pieces.text_slices(batch["text"], SHARD_BYTES):
            held.append(batch.slice(start, stop - start))
            size += pieces.raw_bytes(held[-1]["text"])[1][-1]
            if size >= SHARD_BYTES // 2:
                yield from full()
                held, size = [], 0
    if held:
        yield from full()


def index(docs: DataFrame) -> DataFrame:
    """Posting lists of all terms of `docs` (doc_id, text), stored in the shared folder.

    Texts without a term, null ones included, are in no list and don't count as documents; rows without doc_id are left out.
    """
    rows = docs.where("doc_id is not null").select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text"), F.monotonically_increasing_id().alias("place"))
    return tables.stored(rows.mapInArrow(_shards, INDEX), "posting-lists")


class _List:
    """One term's postings in a shard."""

    def __init__(self, blocks: bytes, postings: bytes, penalty: np.ndarray, shortest: callable, n_blocks: int):
        self.blocks, size, most, least = np.frombuffer(blocks, "<i8").reshape(-1, 4).T
        self.data, self.ends = np.frombuffer(postings, np.uint8), np.cumsum(size)
        self.size, self.penalty, self.open = size, penalty, {}
        #: The largest gain in each block of the shard.
        self.bounds = np.zeros(n_blocks, np.int64)
        self.bounds[self.blocks] = gain(most, shortest(least))

    def read(self, block: int) -> tuple[np.ndarray, np.ndarray]:
        """The documents of a block that hold the term, and what each gains."""
        if block not in self.open:
            i = np.searchsorted(self.blocks, block)
            gaps, times = unpack(self.data[self.ends[i] - self.size[i]:self.ends[i]]).reshape(-1, 2).T
            docs = np.cumsum(gaps)
            self.open[block] = docs, gain(times, self.penalty[block * BLOCK + docs])
        return self.open[block]


def gain(times: np.ndarray, penalty: np.ndarray) -> np.ndarray:
    """What a term of weight 1 adds to a document's score: it rises with the term's count there and falls with the length."""
    return 1_000_000_000 * times // (1000 * times + penalty)


def penalties(n_docs: int, n_terms: int) -> callable:
    """How lengths count against documents, relative to the mean."""
    return lambda lengths: 8 * (25 + 75 * lengths * n_docs // n_terms)


def best_of(lists: list[_List], weights: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids and scores of a shard's k best documents; equal scores go to the smaller id."""
    bounds = np.stack([x.bounds for x in lists]) * weights[:, None]
    highest = bounds.max(1)
    weakest = np.argsort(highest, kind="stable")
    together = np.cumsum(highest[weakest])
    best_ids, best, least = np.zeros(0, np.int64), np.zeros(0, np.int64), 1
    whole = bounds.sum(0)
    for block in np.argsort(-whole, kind="stable"):
        if whole[block] < least:
            break
        optional = np.searchsorted(together, least)
        score = np.zeros(BLOCK, np.int64)
        for i in weakest[optional:]:
            if bounds[i, block]:
                docs, gains = lists[i].read(block)
                score[docs] += weights[i] * gains
        docs = np.flatnonzero(score)
        rest = weakest[:optional]
        rest = rest[bounds[rest, block] > 0]
        rest = rest[np.argsort(-bounds[rest, block], kind="stable")]
        left = bounds[rest, block].sum()
        for i in rest:
            docs = docs[score[docs] + left >= least]
            if not len(docs):
                break
            held, gains = lists[i].read(block)
            score[held] += weights[i] * gains
            left -= bounds[i, block]
        docs = docs[score[docs] >= least]
        best_ids, best = np.append(best_ids, ids[block * BLOCK + docs]), np.append(best, score[docs])
        order = np.lexsort([best_ids, -best])[:k]
        best_ids, best = best_ids[order], best[order]
        if len(best) == k:
            least = best[-1]
    return best_ids, best


def _search(k: int, n_docs: int, n_terms: int):
    kind = pa.schema([("item_id", pa.int64()), ("doc_id", pa.int64()), ("score", pa.int64())])
    lengths_to_penalty = penalties(n_docs, n_terms)

    def run(rows: pa.Table) -> pa.Table:
        rows = rows.to_pylist()
        docs = next(r for r in rows if r["term"] == "")
        penalty, ids = lengths_to_penalty(np.frombuffer(docs["blocks"], "<i8")), np.frombuffer(docs["postings"], "<i8")
        asked: dict[int, list] = {}
        for r in rows:
            if r["term"]:
                postings = _List(r["blocks"], r["postings"], penalty, lengths_to_penalty, -(-len(ids) // BLOCK))
                for item in r["asks"]:
                    asked.setdefault(item["item_id"], []).append((postings, item["weight"]))
        found = [(item, *best_of([x for x, _ in lists], np.array([w for _, w in lists]), ids, k)) for item, lists in asked.items()]
        if not found:
            return kind.empty_table()
        return pa.table([np.repeat([x[0] for x in found], [len(x[1]) for x in found]), np.concatenate([x[1] for x in found]), np.concatenate([x[2] for x in found])], schema=kind)

    return run


def search(lists: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The k documents of an `index` that score highest for each of `items` (item_id, text): item_id, rank (from 1), doc_id and score.

    Every occurrence of a term in an item counts. Equal scores go to the smaller doc_id; documents that share no term of weight with
    the item aren't returned. An item without terms or without id has no rows; repeated rows count once, and different texts of one
    item_id are taken as one text.
    """
    spark = lists.sparkSession
    whole = lists.where("term = ''").agg(F.sum("n_docs"), F.sum("n_terms")).first()
    n_docs, n_terms = int(whole[0] or 0), int(whole[1] or 0)
    if not n_docs:
        return spark.createDataFrame([], "item_id bigint, rank int, doc_id bigint, score bigint")
    texts = items.where("item_id is not null").select(F.col("item_id").cast("bigint"), "text").distinct()
    used = texts.select("item_id", F.explode(F.regexp_extract_all(F.translate("text", UPPER, LOWER), F.lit(TERM), F.lit(0))).alias("term"))
    # Small tables read back from files: Spark knows their size and so whether to broadcast them.
    used = tables.stored(used.groupBy("item_id", "term").agg(F.count("*").alias("times")), "query-terms")
    held = lists.join(used.select("term").distinct(), "term").groupBy("term").agg(F.sum("n_docs").alias("n_docs"))
    weight = F.floor(1000 * F.log((2.0 * n_docs + 2) / (2 * F.col("n_docs") + 1)))
    parts = math.ceil(used.select("item_id").distinct().count() / QUERIES)
    asks = (used.join(held, "term").withColumn("weight", weight * F.col("times")).where("weight > 0")
            .groupBy(F.pmod(F.xxhash64("item_id"), F.lit(max(1, parts))).alias("part"), "term").agg(F.collect_list(F.struct("item_id", "weight")).alias("asks")))
    asks = tables.stored(asks, "query-weights")
    every = asks.select("part").distinct().select("part", F.lit("").alias("term"), F.array().cast(asks.schema["asks"].dataType).alias("asks"))
    asked = lists.select("shard", "term", "blocks", "postings").join(tables.stored(asks.unionByName(every), "query-lists"), "term")
    found = asked.groupBy("shard", "part").applyInArrow(_search(k, n_docs, n_terms), "item_id bigint, doc_id bigint, score bigint")
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def rank_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best, to find where a benchmark leaked into a corpus."""
    return search(index(spark.read.parquet(f"{folder}/documents.parquet")), spark.read.parquet(f"{folder}/benchmark.parquet"))
