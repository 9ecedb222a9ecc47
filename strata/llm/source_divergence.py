"""How the vocabularies of a corpus's sources differ, from one pass over the texts.

Every task counts terms in memory until a block is full and then writes it out as a run: a list for each term, sorted by term, that
tells how often each source uses it. Spark deals the runs out by a hash of the term and merges them in order, so that the lists of one
term meet in a row and add up to its frequencies.

Two sources are compared over all terms of their language, of which most are in neither or in only one of them. So each pair starts
from the value for two unused terms, is corrected by how often one source uses how many terms, and then by the terms that both use.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm import numbering, pieces, tables
from strata.llm.terms import LETTERS, Terms, as_binary, changes, pack, unpack

#: Bytes of text counted at once, and counts that a task holds before it writes a run.
SLICE_BYTES, RUN_ROWS = 8 << 20, 2_000_000
#: Sums of pairs of sources that a task holds before it passes them on.
PAIRS = 1_000_000
RUN = "lang string, term string, n_docs bigint, uses binary"
USES = "lang string, term string, source_no bigint, n bigint, in_lang bigint"
SHARED = "lang string, left_no bigint, right_no bigint, value bigint"
ONE = 1_000_000_000


def _count(batch: pa.RecordBatch, start: int, stop: int) -> pa.Table:
    """How often each source uses each term in some texts, and in how many of them."""
    found = Terms(batch["text"].slice(start, stop - start), LETTERS)
    groups = pa.Table.from_batches([batch.select(["lang", "source_no"]).slice(start, stop - start)]).to_pandas()
    group = groups.groupby(["lang", "source_no"], sort=False).ngroup().to_numpy()
    first = np.unique(group, return_index=True)[1]
    term, doc, times = found.postings()
    width = len(first)
    key = term * width + group[doc]
    order = np.argsort(key, kind="stable")
    key = key[order]
    new = changes(key)
    if not len(new):
        return pa.table({"lang": pa.array([], pa.string()), "term": pa.array([], pa.string()), "source_no": pa.array([], pa.int64()), "n": pa.array([], pa.int64()), "n_docs": pa.array([], pa.int64())})
    row = first[key[new] % width]
    return pa.table({"lang": batch["lang"].slice(start, stop - start).take(pa.array(row)), "term": found.known.take(pa.array(key[new] // width)),
                     "source_no": groups["source_no"].to_numpy()[row], "n": np.add.reduceat(times[order], new), "n_docs": np.diff(np.append(new, len(key)))})


def _run(counts: list[pa.Table]) -> Iterator[pa.RecordBatch]:
    """One block's lists in the order of their terms."""
    rows = pa.concat_tables(counts).group_by(["lang", "term", "source_no"], use_threads=False).aggregate([("n", "sum"), ("n_docs", "sum")])
    rows = rows.sort_by([("term", "ascending"), ("lang", "ascending"), ("source_no", "ascending")]).combine_chunks()
    if not len(rows):
        return
    lang, term = (rows[x].chunk(0) for x in ("lang", "term"))
    new = changes(*(x.dictionary_encode().indices.to_numpy() for x in (lang, term)))
    data, ends = pack(np.stack([rows["source_no"].to_numpy(), rows["n_sum"].to_numpy()], 1).ravel())
    upto = np.append(new[1:], len(rows))
    lists = pa.RecordBatch.from_arrays([lang.take(pa.array(new)), term.take(pa.array(new)), pa.array(np.add.reduceat(rows["n_docs_sum"].to_numpy(), new)), as_binary(data, ends[2 * upto - 1])],
                                       names=["lang", "term", "n_docs", "uses"])
    for at in range(0, len(lists), 50_000):
        yield lists.slice(at, 50_000)


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    block, size = [], 0
    for batch in batches:
        for start, stop in pieces.text_slices(batch["text"], SLICE_BYTES):
            block.append(_count(batch, start, stop))
            size += len(block[-1])
            if size >= RUN_ROWS:
                yield from _run(block)
                block, size = [], 0
    if block:
        yield from _run(block)


def _merge(least_docs: int):
    """Adds up the lists of each term; those of one term follow each other, in one batch or several."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.schema([("lang", pa.string()), ("term", pa.string()), ("source_no", pa.int64()), ("n", pa.int64()), ("in_lang", pa.int64())])

        def summed(rows: pd.DataFrame) -> pd.DataFrame:
            return rows.groupby(["lang", "term", "source_no"], sort=False, as_index=False).sum()

        def kept(rows: pd.DataFrame) -> pa.RecordBatch:
            by_term = rows.groupby(["lang", "term"], sort=False)
            rows = rows.assign(in_lang=by_term["n"].transform("sum"))[by_term["n_docs"].transform("sum") >= least_docs]
            return pa.RecordBatch.from_pandas(rows[kind.names], kind, preserve_index=False)

        open_term = None
        for batch in batches:
            if not len(batch):
                continue
            uses = batch["uses"]
            data, bounds = pieces.raw_bytes(uses)
            numbers = unpack(data).reshape(-1, 2)
            size = np.diff(np.searchsorted(np.flatnonzero(data < 128), bounds)) // 2
            row = np.repeat(np.arange(len(batch)), size)
            # A list's documents are counted once, with its first source.
            n_docs = np.zeros(len(row), np.int64)
            n_docs[np.cumsum(size) - size] = batch["n_docs"].to_numpy()
            lang, term = (batch[x].to_pandas().to_numpy() for x in ("lang", "term"))
            rows = pd.DataFrame({"lang": lang[row], "term": term[row], "source_no": numbers[:, 0], "n": numbers[:, 1], "n_docs": n_docs})
            rows = summed(rows if open_term is None else pd.concat([open_term, rows]))
            last = (rows["lang"] == lang[-1]) & (rows["term"] == term[-1])
            open_term = rows[last]
            yield kept(rows[~last])
        if open_term is not None:
            yield kept(open_term)

    return run


def frequencies(docs: DataFrame, least_docs: int) -> DataFrame:
    """Uses `n` of each term that `least_docs` texts of its language hold, by source, and `in_lang` by the language; `docs` has lang, source_no and text."""
    runs = docs.mapInArrow(_runs, RUN)
    merged = runs.repartition("lang", "term").sortWithinPartitions("lang", "term").mapInArrow(_merge(least_docs), USES)
    return tables.stored(merged, "term-frequencies")


def share(n: Column, total: Column) -> Column:
    """The smoothed share of a term in billionths, exactly; `total` counts all uses and two more for each term."""
    return F.lit(1).cast("bigint") + F.call_function("div", F.lit(ONE).cast("decimal(10,0)") * (n + 2).cast("decimal(19,0)"), F.greatest(total, F.lit(1)).cast("decimal(19,0)"))


def apart(p: Column, q: Column) -> Column:
    """How much two shares differ."""
    return F.call_function("div", (p - q) * (p - q), p + q)


def _apart(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) * (p - q) // (p + q)


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What the terms that two sources share add to their difference, beyond what each of them adds alone."""
    names = ["lang", "left_no", "right_no"]
    held, open_term = [], None

    def corrections(rows: pd.DataFrame) -> pd.DataFrame:
        term = np.zeros(len(rows), np.int64)
        term[changes(rows["lang"].to_numpy(), rows["term"].to_numpy())] = 1
        term = np.cumsum(term)
        lang, source, p, unused = (rows[x].to_numpy() for x in ("lang", "source_no", "p", "unused"))
        found = [pd.DataFrame({x: [] for x in names} | {"value": np.zeros(0, np.int64)})]
        step = 1
        # Rows of one term follow each other, so each step pairs every source with the one so many places on.
        while len(left := np.flatnonzero(term[step:] == term[:-step])):
            right = left + step
            value = _apart(p[left], p[right]) - _apart(p[left], unused[right]) - _apart(unused[left], p[right]) + _apart(unused[left], unused[right])
            found.append(pd.DataFrame({"lang": lang[left], "left_no": source[left], "right_no": source[right], "value": value}).groupby(names, as_index=False).sum())
            step += 1
        return pd.concat(found[1:] or found).groupby(names, as_index=False).sum()

    def passed_on() -> pa.RecordBatch:
        rows = pd.concat(held).groupby(names, as_index=False).sum()
        return pa.RecordBatch.from_pandas(rows, pa.schema([("lang", pa.string()), ("left_no", pa.int64()), ("right_no", pa.int64()), ("value", pa.int64())]), preserve_index=False)

    for batch in batches:
        if not len(batch):
            continue
        rows = batch.to_pandas()
        rows = rows if open_term is None else pd.concat([open_term, rows])
        last = ((rows["lang"] == rows["lang"].iloc[-1]) & (rows["term"] == rows["term"].iloc[-1])).to_numpy()
        open_term = rows[last]
        held.append(corrections(rows[~last]))
        if sum(map(len, held)) > PAIRS:
            yield passed_on()
            held.clear()
    if open_term is not None:
        held.append(corrections(open_term))
        yield passed_on()


def audit(docs: DataFrame, least_docs: int = 10, terms: int = 10) -> DataFrame:
    """Compares the sources of each language in `docs` (text, lang, source): lang, source, part, item, value and rank.

    Part `pair` has a row for every other source of the language, the most different first; part `term` has the terms that a source
    uses most above their share in the language, `terms` at most. Only terms in `least_docs` texts of the language count. Nulls in text,
    lang and source are read as empty; a source without terms is compared like any other. Equal values go by the item's UTF-8 bytes.
    """
    empty = lambda name: F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
    docs = docs.select(empty("lang"), empty("source"), empty("text"))
    sources = tables.stored(numbering.numbered(docs.select("lang", "source").distinct(), "lang", F.col("source"), "source_no"), "sources")
    uses = frequencies(docs.join(sources, ["lang", "source"]).select("lang", "source_no", "text"), least_docs)

    known = uses.select("lang", "term", "in_lang").distinct().groupBy("lang").agg(F.count("*").alias("n_terms"), F.sum("in_lang").alias("lang_uses"))
    used = uses.groupBy("lang", "source_no").agg(F.sum("n").alias("n_uses"))
    sources = sources.join(known, "lang", "left").join(used, ["lang", "source_no"], "left").na.fill(0, ["n_terms", "lang_uses", "n_uses"])
    total = lambda n: F.col(n) + 2 * F.col("n_terms")
    sources = tables.stored(sources.select("lang", "source_no", "source", "n_terms", total("n_uses").alias("total"), total("lang_uses").alias("lang_total"),
                                           share(F.lit(0), total("n_uses")).alias("unused")), "sources")
    shares = tables.stored(uses.join(sources, ["lang", "source_no"]).select("lang", "source_no", "term", "unused", share(F.col("n"), F.col("total")).alias("p"),
                                                                            share(F.col("in_lang"), F.col("lang_total")).alias("q")), "term-shares")

    # A difference is the same from both sides, so each pair is added up once.
    pair = ["lang", F.least("source_no", "right_no").alias("left_no"), F.greatest("source_no", "right_no").alias("right_no")]
    other = sources.select("lang", F.col("source_no").alias("right_no"), F.col("unused").alias("right_unused"))
    neither = apart(F.col("unused"), F.col("right_unused"))
    unused = sources.join(other, "lang").where("source_no < right_no").select(*pair, (F.col("n_terms") * neither).alias("value"))
    alike = shares.groupBy("lang", "source_no", "unused", "p").agg(F.count("*").alias("n"))
    alone = alike.join(other, "lang").where("source_no != right_no").groupBy(*pair).agg(F.sum(F.col("n") * (apart(F.col("p"), F.col("right_unused")) - neither)).alias("value"))
    in_order = shares.select("lang", "term", "source_no", "p", "unused").repartition("lang", "term").sortWithinPartitions("lang", "term", "source_no")
    values = unused.unionByName(alone).unionByName(in_order.mapInArrow(_shared, SHARED)).groupBy("lang", "left_no", "right_no").agg(F.sum("value").alias("value"))
    side = lambda one, other: F.struct(F.col(one).alias("source_no"), F.col(other).alias("item_no"))
    sides = F.array(side("left_no", "right_no"), side("right_no", "left_no"))
    item = sources.select("lang", F.col("source_no").alias("item_no"), F.col("source").alias("item"))
    values = values.select("lang", "value", F.inline(sides)).join(item, ["lang", "item_no"]).select("lang", "source_no", F.lit("pair").alias("part"), "item", "value")
    above = shares.where("p > q").select("lang", "source_no", F.lit("term").alias("part"), F.col("term").alias("item"), apart(F.col("p"), F.col("q")).alias("value"))

    rank = F.row_number().over(Window.partitionBy("lang", "source_no").orderBy(F.desc("value"), "item"))
    ranked = values.withColumn("rank", rank).unionByName(above.withColumn("rank", rank).where(F.col("rank") <= terms))
    return ranked.join(sources.select("lang", "source_no", "source"), ["lang", "source_no"]).select("lang", "source", "part", "item", "value", "rank")


def compare_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How the sources of the documents differ in their words."""
    return audit(spark.read.parquet(f"{folder}/documents.parquet"))
