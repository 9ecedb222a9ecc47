"""Token counts of the sections of a document that is encoded whole.

Encoding each section by itself gives other tokens at the borders than the model sees. Here the whole
text is encoded once, every token is mapped to the characters that it covers, and those spans are joined
to the sections' spans. A token that crosses a border counts for the first section that it touches; one
that touches none counts for no section.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import pieces, vocabulary


@lru_cache(maxsize=2)
def _token_sizes(path: str) -> np.ndarray:
    """The number of bytes of each id."""
    return np.array([len(x) for x in vocabulary.token_bytes(path)], np.int64)


def _attribute(texts: pa.Array, begins: pa.Array, ends: pa.Array, path: str) -> tuple[np.ndarray, pa.Array]:
    """Each text's number of tokens, and for each of its sections the tokens that count for it.

    Token and section spans are placed on one line, text after text, and merged by binary search.
    """
    data, bounds = pieces.raw_bytes(texts)
    ids = vocabulary.library_encoder(path)(texts)
    n_tokens = pc.list_value_length(ids).to_numpy().astype(np.int64)
    character = np.cumsum((data & 0xC0) != 0x80) - 1  # of each byte
    byte_ends = np.cumsum(_token_sizes(path)[ids.flatten().to_numpy()])
    token_begins = character[np.concatenate([[0], byte_ends[:-1]]).astype(np.int64)[:len(byte_ends)]]
    token_ends = character[byte_ends - 1] + 1
    n_sections = pc.list_value_length(begins).to_numpy().astype(np.int64)
    base = np.concatenate([[0], character + 1])[bounds[:-1]]
    moved = np.repeat(base, n_sections)
    section_begins, section_ends = begins.flatten().to_numpy() + moved, ends.flatten().to_numpy() + moved
    first = np.searchsorted(section_ends, token_begins, side="right")
    inside = first < len(section_ends)
    inside[inside] = section_begins[first[inside]] < token_ends[inside]
    counts = np.bincount(first[inside], minlength=len(section_ends)).astype(np.int64)
    offsets = np.concatenate([[0], np.cumsum(n_sections)]).astype(np.int32)
    return n_tokens, pa.ListArray.from_arrays(pa.array(offsets), pa.array(counts))


def count_tokens(text: Column, begins: Column, ends: Column, path: str) -> Column:
    """A struct of the text's number of tokens, `n_tokens`, and an array of those of its sections, `by_section`.

    Section i covers the characters from begins[i] to ends[i] (exclusive); sections are in order, don't
    overlap and lie inside the text. A null text counts as empty; null arrays mean no sections.
    """

    @F.arrow_udf("struct<n_tokens: bigint, by_section: array<bigint>>")
    def run(texts: pa.Array, starts: pa.Array, stops: pa.Array) -> pa.Array:
        totals, lists = [np.zeros(0, np.int64)], [pa.array([], pa.list_(pa.int64()))]
        for a, b in pieces.text_slices(texts):
            total, counts = _attribute(*(x.slice(a, b - a) for x in (texts, starts, stops)), path)
            totals.append(total)
            lists.append(counts)
        return pa.StructArray.from_arrays([pa.array(np.concatenate(totals)), pa.concat_arrays(lists)], ["n_tokens", "by_section"])

    none = F.array().cast("array<bigint>")
    return run(F.coalesce(text, F.lit("")), F.coalesce(begins.cast("array<bigint>"), none), F.coalesce(ends.cast("array<bigint>"), none))


def line_spans(text: Column) -> Column:
    """A struct of arrays, `begins` and `ends`: the characters that each line covers, its line break included.

    A text has one line more than line breaks; the last one may be empty.
    """

    @F.arrow_udf("struct<begins: array<bigint>, ends: array<bigint>>")
    def run(texts: pa.Array) -> pa.Array:
        found = {"begins": [pa.array([], pa.list_(pa.int64()))], "ends": [pa.array([], pa.list_(pa.int64()))]}
        for a, b in pieces.text_slices(texts):
            data, bounds = pieces.raw_bytes(texts.slice(a, b - a))
            characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
            breaks = np.flatnonzero(data == 0x0A) + 1
            before = np.searchsorted(breaks, bounds, side="right")  # a break at the end of a text opens its last line
            offsets = pa.array((before - before[0] + np.arange(b - a + 1)).astype(np.int32))
            base = np.repeat(characters[bounds[:-1]], np.diff(before) + 1)
            for name, edge in (("begins", bounds[:-1]), ("ends", bounds[1:])):
                place = before[:-1] if name == "begins" else before[1:]
                found[name].append(pa.ListArray.from_arrays(offsets, pa.array(characters[np.insert(breaks, place, edge)] - base)))
        return pa.StructArray.from_arrays([pa.concat_arrays(x) for x in found.values()], list(found))

    return run(F.coalesce(text, F.lit("")))


def line_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every line of every document, as the whole document is encoded.

    One row for each line: its number from 0, the characters that it covers (line break included) and its
    tokens; beside them the document's total, which the lines' counts add up to. An empty or null text has
    one empty line.
    """
    path = vocabulary.default_path()
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    counted = docs.withColumn("lines", line_spans(F.col("text"))).select(
        "doc_id", "lines", count_tokens(F.col("text"), F.col("lines.begins"), F.col("lines.ends"), path).alias("tokens"))
    rows = F.arrays_zip(F.col("lines.begins").alias("begin"), F.col("lines.ends").alias("end"), F.col("tokens.by_section").alias("n_tokens"))
    return counted.select("doc_id", F.col("tokens.n_tokens").alias("doc_tokens"), F.posexplode(rows).alias("line", "found")).select(
        "doc_id", F.col("line").cast("long").alias("line"), F.col("found.begin").alias("begin_char"),
        F.col("found.end").alias("end_char"), F.col("found.n_tokens").alias("n_tokens"), "doc_tokens")
