"""Near-duplicate documents by circulant MinHash, with every link confirmed on the full sets.

A document's set holds its five-word shingles. One random permutation scatters them over a circle of
slots; a second one, turned by one slot for each coordinate, ranks them, and the lowest rank of a set is
that coordinate. So two permutations give the whole signature. Sets that agree on all coordinates of one
band share a bucket.

No bucket is compared all against all, and none is gathered in one task. Texts with equal sets are one
class from the start. Each bucket names a leader from the middle of its family, every set is compared in full with
the leader that it shares most buckets with, and links are joined to components. Buckets that still hold several
components name other leaders, until a round finds little. What buckets still hold apart is split by rare
shingles: two sets that are alike share one among the rarest of each, so comparing all that do misses nothing,
however many texts have a common body.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm import pieces, tables, words
from strata.operators import components

#: With these, two sets with a similarity of 0.8 miss each other with a chance of 3 in a million.
BANDS, ROWS = 32, 5
SLOTS = 1 << 22
#: Shingles that more sets hold are told apart by how many do.
SMALL = 64
#: Leaders of a bucket after the first round.
LEADERS = 8
#: The search through leaders ends when fewer in a hundred of the compared sets are alike to one.
WORTH = 20
#: Shingles whose ranks are looked up at once.
AT_ONCE = 1 << 14
#: In hundredths: the smallest share of two sets' union that they must have in common.
ALIKE = 80


@lru_cache(maxsize=1)
def _permutations() -> tuple[np.ndarray, np.ndarray]:
    """The scattering permutation, and for each slot the ranks that it has in all coordinates."""
    draw = np.random.default_rng(11)
    scatter, ranks = (draw.permutation(SLOTS).astype(np.uint32) for _ in range(2))
    size = BANDS * ROWS
    return scatter, np.lib.stride_tricks.sliding_window_view(np.concatenate([ranks, ranks[:size]]), size)


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's distinct shingles, and where each text's begin (with the end).

    A text with one to four words has one shingle, the whole sequence; without words it has none.
    """
    found = words.Words(texts, lower=True)
    _, windows = found.windows()
    counts = np.where(found.counts >= words.WINDOW, found.counts - words.WINDOW + 1, np.minimum(found.counts, 1))
    bounds = np.concatenate([[0], np.cumsum(counts)])
    short = np.flatnonzero((found.counts > 0) & (found.counts < words.WINDOW))
    whole = found.counts[short].astype(np.uint64)
    for i in range(words.WINDOW - 1):
        longer = found.counts[short] > i
        whole[longer] += found.hashes[found.before[short[longer]] + i] * words.ORDER[i]
    hashes, by_window = np.empty(bounds[-1], np.uint64), np.ones(bounds[-1], bool)
    by_window[bounds[short]] = False
    hashes[by_window], hashes[~by_window] = windows, words.mix(whole)
    owner = np.repeat(np.arange(len(counts)), counts).astype(np.uint64)
    kept = ~pd.Series(hashes ^ words.mix(owner + np.uint64(1))).duplicated().to_numpy()
    return hashes[kept], np.concatenate([[0], np.cumsum(kept)])[bounds]


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(20)) % np.uint64(SLOTS)


def buckets(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The bucket of each set in each band; no set is empty."""
    scatter, ranks = _permutations()
    lowest = np.full((len(bounds) - 1, BANDS * ROWS), SLOTS, np.uint32)
    slots = scatter[_slots(hashes)]
    for start in range(0, len(slots), AT_ONCE):
        stop = min(start + AT_ONCE, len(slots))
        first, last = np.searchsorted(bounds, [start, stop - 1], side="right") - 1
        cuts = np.maximum(bounds[first:last + 1], start) - start
        part = np.minimum.reduceat(ranks[slots[start:stop]], cuts, axis=0)
        np.minimum(lowest[first:last + 1], part, out=lowest[first:last + 1])
    bands = lowest.reshape(-1, BANDS, ROWS).astype(np.uint64)
    total = np.arange(BANDS, dtype=np.uint64) + np.zeros((len(bands), 1), np.uint64)
    for i in range(ROWS):
        total = words.mix(total * words.ORDER[0] + bands[:, :, i])
    return total.astype(np.int64)


def _signature(text: Column) -> Column:
    """The set's size, two sums that tell sets apart, and its buckets."""

    @F.arrow_udf("size bigint, one bigint, two bigint, buckets array<bigint>")
    def run(texts: pa.Array) -> pa.Array:
        parts = [[np.zeros(0, np.int64)] for _ in range(3)] + [[pa.array([], pa.list_(pa.int64()))]]
        for a, b in pieces.text_slices(texts):
            hashes, bounds = shingles(texts.slice(a, b - a))
            size = np.diff(bounds)
            for part, seed in zip(parts[1:3], words.ORDER):
                part.append(words.sums(words.mix(hashes ^ seed), bounds).astype(np.int64))
            found = buckets(hashes, np.unique(bounds)) if len(hashes) else np.zeros(0, np.int64)
            ends = np.concatenate([[0], np.cumsum((size > 0) * BANDS)])
            parts[0].append(size)
            parts[3].append(pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(found.ravel())))
        columns = [pa.array(np.concatenate(x).astype(np.int64)) for x in parts[:3]] + [pa.concat_arrays(parts[3])]
        return pa.StructArray.from_arrays(columns, ["size", "one", "two", "buckets"])

    return run(F.coalesce(text, F.lit("")))


def _alike(one: Column, two: Column, alike: int) -> Column:
    """Whether the full sets of two texts have `alike` hundredths of their union in common."""

    @F.arrow_udf("boolean")
    def run(ones: pa.Array, twos: pa.Array) -> pa.Array:
        done = [np.zeros(0, bool)]
        for a, b in pieces.text_slices(ones):
            for c, d in pieces.text_slices(twos.slice(a, b - a)):
                left, at = shingles(ones.slice(a + c, d - c))
                right, upto = shingles(twos.slice(a + c, d - c))
                row = words.mix(np.arange(1, d - c + 1, dtype=np.uint64))
                tagged = np.concatenate([left ^ np.repeat(row, np.diff(at)), right ^ np.repeat(row, np.diff(upto))])
                common = words.count_true(pd.Series(tagged).duplicated().to_numpy()[len(left):], upto)
                done.append(100 * common >= alike * (np.diff(at) + np.diff(upto) - common))
        return pa.array(np.concatenate(done))

    return run(one, two)


def _confirmed(pairs: DataFrame, texts: DataFrame, alike: int) -> DataFrame:
    """The pairs (a, b) whose full sets are alike enough. Many pairs may share b, few share a."""
    leading = texts.join(tables.stored(pairs.select(F.col("b").alias("id")).distinct(), "ids"), "id", "left_semi")
    both = pairs.select("a", "b").join(texts.toDF("a", "one"), "a").join(leading.toDF("b", "two"), "b")
    return both.where(_alike(F.col("one"), F.col("two"), alike)).select("a", "b").distinct()


def _leaders(rows: DataFrame, turn: int) -> DataFrame:
    """The leaders of each bucket of `rows` (bucket, id, size, crowd, part, joined) that holds several parts: one in the first turn, then `LEADERS`.

    They come from the part that has most sets already, so that the sets still outside are compared with it and not all others. Of these they are the ones
    whose buckets are most crowded: they lie in the middle of their family. Several may seem to, which is why one is not enough for all.
    """
    order = [F.desc("joined"), F.desc("crowd"), F.xxhash64("id", F.lit(turn))]
    mixed = rows.groupBy("bucket").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low != high").select("bucket")
    first = rows.join(mixed, "bucket", "left_semi").withColumn("turn", F.row_number().over(Window.partitionBy("bucket").orderBy(*order)))
    return first.where(F.col("turn") <= (LEADERS if turn else 1)).select("bucket", F.col("id").alias("leader"), F.col("size").alias("its_size"), F.col("part").alias("its_part"))


def _pairs(rows: DataFrame, led: DataFrame, alike: int, most: int) -> DataFrame:
    """Each set of `rows` with `most` of its buckets' leaders that are in other parts, those that it shares most buckets with: low, high and b, the leader.

    Sets whose sizes differ too much to be alike make no pair.
    """
    near = 100 * F.least("size", "its_size") >= alike * F.greatest("size", "its_size")
    pairs = rows.join(led, "bucket").where((F.col("part") != F.col("its_part")) & near).groupBy("id", "leader").agg(F.count("*").alias("shared"))
    rank = F.row_number().over(Window.partitionBy("id").orderBy(F.desc("shared"), F.xxhash64("leader")))
    return pairs.withColumn("rank", rank).where(F.col("rank") <= most).groupBy(F.least("id", "leader").alias("low"), F.greatest("id", "leader").alias("high")).agg(F.min("leader").alias("b"))


def _frequencies(texts: DataFrame) -> np.ndarray:
    """How many sets hold a shingle in each slot, or 0 for up to `SMALL`; `texts` has one column without nulls."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SLOTS, np.int64)
        for batch in batches:
            for a, b in pieces.text_slices(batch.column(0)):
                slots, n = np.unique(_slots(shingles(batch.column(0).slice(a, b - a))[0]), return_counts=True)
                total[slots] += n
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["slot", "n"])

    often = texts.mapInArrow(count, "slot bigint, n bigint").groupBy("slot").agg(F.sum("n").alias("n")).where(F.col("n") > SMALL).toArrow()
    found = np.zeros(SLOTS, np.uint32)
    found[often["slot"].to_numpy()] = np.minimum(often["n"].to_numpy(), np.iinfo(np.uint32).max)
    return found


def _rarest(text: Column, often: np.ndarray, alike: int) -> Column:
    """Each set's size and its rarest shingles with their places in the order of rarity, which is the same for all sets.

    There are so many that a set that is alike must hold one of them.
    """

    @F.arrow_udf("size bigint, rare array<struct<shingle bigint, at bigint>>")
    def run(texts: pa.Array) -> pa.Array:
        sizes, counts, hashes, places = ([np.zeros(0, np.int64)] for _ in range(4))
        for a, b in pieces.text_slices(texts):
            found, bounds = shingles(texts.slice(a, b - a))
            size = np.diff(bounds)
            order = np.lexsort((found, often[_slots(found)], np.repeat(np.arange(len(size)), size)))
            at = np.arange(len(found)) - np.repeat(bounds[:-1], size)
            most = np.where(size > 0, size + (-alike * size) // 100 + 1, 0)
            kept = at < np.repeat(most, size)
            for part, values in zip((sizes, counts, hashes, places), (size, most, found[order][kept].astype(np.int64), at[kept])):
                part.append(values)
        ends = np.concatenate([[0], np.cumsum(np.concatenate(counts))]).astype(np.int32)
        rare = pa.StructArray.from_arrays([pa.array(np.concatenate(x).astype(np.int64)) for x in (hashes, places)], ["shingle", "at"])
        return pa.StructArray.from_arrays([pa.array(np.concatenate(sizes).astype(np.int64)), pa.ListArray.from_arrays(pa.array(ends), rare)], ["size", "rare"])

    return run(text)


def _apart(rows: DataFrame, texts: DataFrame, alike: int) -> DataFrame | None:
    """All pairs (low, high, b) in different parts that may be alike, of the sets in those buckets of `rows` that hold several parts.

    Sets that are alike have c shingles in common, a number that follows from their sizes. So the rarest common one
    has c - 1 others after it in both sets. In each shingle's group, members of its largest part aren't paired with each other.
    """
    mixed = rows.groupBy("bucket").agg(F.min("part").alias("lowest"), F.max("part").alias("highest")).where("lowest != highest")
    left = tables.stored(rows.join(mixed, "bucket", "left_semi").select("id", "part").distinct(), "apart")
    if left.isEmpty():
        return None
    held = texts.join(left, "id")
    rare = held.select("id", "part", F.xxhash64("text").alias("copy"), _rarest(F.col("text"), _frequencies(held.select("text")), alike).alias("s"))
    rare = tables.stored(rare.select("id", "part", "copy", "s.size", F.inline("s.rare")), "rare")
    # The smaller set of a pair has at least this many shingles from the common one on.
    first = (100 + alike) * (F.col("size") - F.col("at")) >= 2 * alike * F.col("size")
    groups = rare.groupBy("shingle", "part").agg(F.count("*").alias("n"), F.max(first).alias("first")).groupBy("shingle").agg(
        F.max_by("part", F.struct("n", "part")).alias("main"), F.count("*").alias("parts"), F.max("first").alias("first")).where("parts > 1 and first")
    rare = tables.stored(rare.join(groups.select("shingle", "main"), "shingle").withColumn("main", F.col("part") == F.col("main")), "split")
    one, two = (rows.select("shingle", *(F.col(x).alias(f"{x}_{n}") for x in ("id", "part", "copy", "size", "at", "main")))
                for n, rows in ((1, rare.where(first)), (2, rare)))
    needed = alike * (F.col("size_1") + F.col("size_2"))
    after = F.least(F.col("size_1") - F.col("at_1"), F.col("size_2") - F.col("at_2"))
    fits = (F.struct("size_1", "id_1") < F.struct("size_2", "id_2")) & (F.col("part_1") != F.col("part_2")) & ((100 + alike) * after >= needed)
    both = one.where("not main_1").join(two, "shingle").where(fits).union(one.where("main_1").join(two.where("not main_2"), "shingle").where(fits))
    pairs = both.groupBy("id_1", "copy_1", "size_1", "id_2", "copy_2", "size_2").agg(
        F.count("*").alias("n"), F.max("at_1").alias("at_1"), F.max("at_2").alias("at_2")).where((100 + alike) * (F.col("n") - 1 + after) >= needed)
    return pairs.select(F.least("id_1", "id_2").alias("low"), F.greatest("id_1", "id_2").alias("high"), F.col("id_2").alias("b")).distinct()


def _link(members: DataFrame, texts: DataFrame, alike: int) -> DataFrame | None:
    """Components of alike sets from `members` (bucket, id, size, crowd: the sets in its buckets); None if nothing is alike.

    In each round every set outside its buckets' largest part is compared with a few leaders, so a family of any size takes a few comparisons a
    set. When few of them find anything more, all sets that may be alike and aren't linked yet are compared. No pair is compared twice.
    """
    parts, tried, turn = None, None, 0

    def joined(pairs: DataFrame) -> int:
        """Compares pairs that are new, joins what is alike, and returns how many of a hundred sets were."""
        nonlocal parts, tried
        if tried is not None:
            pairs = pairs.join(tried, ["low", "high"], "left_anti")
        pairs = tables.stored(pairs.withColumn("a", F.when(F.col("b") == F.col("low"), F.col("high")).otherwise(F.col("low"))), "pairs")
        compared = pairs.select("a").distinct().count()
        if not compared:
            return 0
        tried = pairs.select("low", "high") if tried is None else tried.union(pairs.select("low", "high"))
        new = tables.stored(_confirmed(pairs, texts, alike), "alike")
        found = new.select("a").distinct().count()
        if found:
            parts = tables.stored(components.connected(new if parts is None else new.union(parts)), "components")
        return 100 * found // compared

    def placed() -> DataFrame:
        if parts is None:
            return members.withColumn("part", F.col("id")).withColumn("joined", F.lit(1).cast("bigint"))
        sizes = parts.groupBy("component").agg(F.count("*").alias("joined"))
        known = parts.join(sizes, "component").select("id", F.col("component").alias("known"), "joined")
        return members.join(known, "id", "left").withColumn("part", F.coalesce("known", "id")).withColumn("joined", F.coalesce("joined", F.lit(1)))

    while joined(_pairs(placed(), _leaders(placed(), turn), alike, LEADERS if turn else 1)) >= WORTH:
        turn += 1
    pairs = _apart(placed(), texts, alike)
    if pairs is not None:
        joined(pairs)
    return parts


def group(docs: DataFrame, alike: int = ALIKE) -> DataFrame:
    """One row for each row of `docs` (doc_id, text): doc_id, n_shingles, component_id and kept.

    Documents are linked if their sets have `alike` hundredths of their union in common; component_id is the
    smallest doc_id that links lead to, and kept marks that document. A text without words is linked with
    nothing. A row without doc_id is linked with nothing either, has no component and is kept. Rows that
    share a doc_id count as linked.
    """
    docs = docs.select(F.col("doc_id").alias("id"), "text")
    marked = tables.stored(docs.select("id", _signature(F.col("text")).alias("s")).select("id", "s.*"), "signatures")
    same = ["one", "two", "size"]
    classes = tables.stored(marked.where("size > 0").groupBy(*same).agg(F.min("id").alias("id")).where("id is not null"), "classes")
    placed = marked.join(classes, ["id", *same], "left_semi").select("id", "size", F.explode("buckets").alias("bucket"))
    shared = placed.groupBy("bucket").agg(F.min("id").alias("low"), F.max("id").alias("high"), F.count("*").alias("n")).where("low != high").select("bucket", "n")
    shared = tables.stored(placed.join(shared, "bucket"), "shared-buckets")
    members = tables.stored(shared.drop("n").join(shared.groupBy("id").agg(F.sum("n").alias("crowd")), "id"), "members")
    # Ids in a table of their own: Spark knows its size before it plans the join, and shuffles the texts only if it is too large to broadcast.
    texts = docs.where("text is not null").join(tables.stored(members.select("id").distinct(), "ids"), "id", "left_semi")
    if not marked.groupBy("id").count().where("id is not null and count > 1").isEmpty():
        texts = texts.distinct()
    parts = _link(members, tables.stored(texts, "texts"), alike)
    if parts is not None:
        classes = classes.join(parts, "id", "left")
    else:
        classes = classes.withColumn("component", F.lit(None).cast("bigint"))
    classes = classes.select(*same, F.coalesce("component", "id").alias("component"))
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return marked.drop("buckets").join(classes, same, "left").select(
        F.col("id").alias("doc_id"), F.col("size").alias("n_shingles"), component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))


def group_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document: texts that share 85 of 100 shingles, directly or through others."""
    return group(spark.read.parquet(f"{folder}/documents.parquet"), alike=85)


def one_of_each(docs: DataFrame, alike: int = ALIKE) -> DataFrame:
    """The documents without near duplicates of others: of each group, the one with the smallest doc_id stays.

    Of rows that are equal in doc_id and text one stays; rows without doc_id all stay. Columns stay as they are.
    """
    verdicts = tables.stored(group(docs, alike), "near-duplicates")
    dropped = tables.stored(verdicts.where("not kept").select("doc_id").distinct(), "ids")
    kept = docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
    repeated = verdicts.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id")
    if repeated.isEmpty():
        return kept
    return kept.join(repeated, "doc_id", "left_anti").select(*docs.columns).union(
        kept.join(repeated, "doc_id", "left_semi").select(*docs.columns).dropDuplicates(["doc_id", "text"]))
