"""Token ids in compressed files, in document order.

Format: a Parquet table with one row a document. `payload` holds its ids in a canonical Huffman code
made from the counts of all ids, `checkpoints` the bit offset of every 256th id, so that a reader can
start there, `n_tokens` their number. The folders `part=0`, `part=1`, ... hold ascending ranges of
the key, each in ascending order. A second table, `codes`, lists each id's code length, from which the
canonical code follows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata import session
from strata.llm import huffman, vocabulary

#: Documents in one file, about.
ROWS_PER_FILE = 20_000
#: The id that closes a document.
END_ID = 2
#: Ids that are packed or unpacked at once, about.
AT_ONCE = 2 << 20


def _ids(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All ids in a row, and the bounds of each row's."""
    ends = np.concatenate([[0], np.cumsum(pc.binary_length(packed).to_numpy().astype(np.int64))])
    first = np.frombuffer(packed.buffers()[1], np.int32)[packed.offset]
    data = packed.buffers()[2]
    return np.frombuffer(data, "<i4", ends[-1] // 4, first) if ends[-1] else np.zeros(0, np.int32), ends // 4


def _parts(packed: pa.Array) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Ranges of rows with about AT_ONCE ids, with the bounds of each row's and the ids."""
    ids, ends = _ids(packed)
    start = 0
    while start < len(packed):
        stop = max(start + 1, int(np.searchsorted(ends, ends[start] + AT_ONCE, side="right")) - 1)
        yield packed.slice(start, stop - start), ends[start:stop + 1] - ends[start], ids[ends[start]:ends[stop]]
        start = stop


def id_counts(tokens: DataFrame, ids: str = "ids") -> DataFrame:
    """How often each id occurs in all rows."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            found = np.bincount(_ids(batch.column(0))[0])
            if len(found) > len(total):
                total, found = found, total
            total[:len(found)] += found
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(total[used])], ["id", "n"])

    return tokens.select(ids).mapInArrow(count, "id int, n bigint").groupBy("id").agg(F.sum("n").alias("n"))


def _pack(ids: Column, lengths: bytes) -> Column:
    kind = "struct<payload: binary, checkpoints: array<bigint>>"

    @F.arrow_udf(kind)
    def pack(lists: pa.Array) -> pa.Array:
        code = huffman.Code(np.frombuffer(lengths, np.uint8))
        payloads, marks = [pa.array([], pa.binary())], [pa.array([], pa.list_(pa.int64()))]
        for part, bounds, symbols in _parts(lists):
            data, first, checkpoints, at = code.pack(symbols, bounds)
            payloads.append(pa.Array.from_buffers(pa.binary(), len(part), [
                None, pa.py_buffer(first.astype(np.int32)), pa.py_buffer(data.tobytes())]))
            marks.append(pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), pa.array(checkpoints)))
        return pa.StructArray.from_arrays([pa.concat_arrays(payloads), pa.concat_arrays(marks)], ["payload", "checkpoints"])

    return pack(ids)


def _unpack(payload: Column, checkpoints: Column, n_tokens: Column, lengths: bytes) -> Column:
    @F.arrow_udf("binary")
    def unpack(payloads: pa.Array, marks: pa.Array, counts: pa.Array) -> pa.Array:
        code = huffman.Code(np.frombuffer(lengths, np.uint8))
        sizes = counts.to_numpy()
        ends, start = np.concatenate([[0], np.cumsum(sizes)]), 0
        done = [pa.array([], pa.binary())]
        while start < len(payloads):
            stop = max(start + 1, int(np.searchsorted(ends, ends[start] + AT_ONCE, side="right")) - 1)
            held, at = payloads.slice(start, stop - start), marks.slice(start, stop - start)
            first = np.concatenate([[0], np.cumsum(pc.binary_length(held).to_numpy().astype(np.int64))])
            begins = np.concatenate([[0], np.cumsum(pc.list_value_length(at).to_numpy().astype(np.int64))])
            data = np.frombuffer(b"".join(held.to_pylist()), np.uint8)
            symbols = code.unpack(data, first, at.flatten().to_numpy(), begins, sizes[start:stop])
            done.append(pa.Array.from_buffers(pa.binary(), stop - start, [
                None, pa.py_buffer(((ends[start:stop + 1] - ends[start]) * 4).astype(np.int32)), pa.py_buffer(symbols.astype("<i4"))]))
            start = stop
        return pa.concat_arrays(done)

    return unpack(payload, checkpoints, n_tokens)


def write(tokens: DataFrame, path: str, key: str = "doc_id", ids: str = "ids") -> None:
    """Writes every row's ids at `path` in ascending order of `key`; rows without a key come first.

    Ids are little-endian 32-bit integers in a row. `tokens` is read three times, so pass a stored table. A
    null counts as no ids. The key's range
    is cut at approximate quantiles, so files are of about equal length.
    """
    spark = tokens.sparkSession
    tokens = tokens.select(F.col(key).alias("key"), F.coalesce(ids, F.lit(b"")).alias("ids"))
    counts = id_counts(tokens).collect()  # one row an id of the vocabulary at most
    total = np.zeros(max([0, *(r.id for r in counts)]) + 1, np.int64)
    total[[r.id for r in counts]] = [r.n for r in counts]
    lengths = huffman.code_lengths(total)
    spark.createDataFrame([(bytearray(lengths.tobytes()),)], "lengths binary").coalesce(1).write.parquet(f"{path}/codes")
    files = max(1, math.ceil(tokens.count() / ROWS_PER_FILE))
    cuts = [i / files for i in range(1, files)]
    bounds = (tokens.agg(F.percentile_approx("key", cuts, 100 * files).alias("x")).first().x or []) if cuts else []
    part = F.size(F.filter(F.array(*map(F.lit, sorted(set(bounds)))), lambda x: x < F.col("key"))) if bounds else F.lit(0)
    (tokens.withColumn("part", F.when(F.col("key").isNull(), 0).otherwise(part))
     .withColumn("packed", _pack(F.col("ids"), lengths.tobytes()))
     .select("part", "key", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "packed.*")
     .repartition(files, "part").sortWithinPartitions("part", "key", "n_tokens")
     .write.partitionBy("part").option("compression", "none").parquet(f"{path}/tokens"))


def read(spark: SparkSession, path: str, key_type: str = "bigint") -> DataFrame:
    """The files' rows: part, row (place in the part), key, n_tokens and ids, as given to write(); none if no row was written."""
    lengths = bytes(spark.read.parquet(f"{path}/codes").first().lengths)
    kinds = f"key {key_type}, n_tokens bigint, payload binary, checkpoints array<bigint>, part int"
    rows = spark.read.schema(kinds).parquet(f"{path}/tokens").select("*", F.col("_metadata.row_index").alias("row"))
    ids = _unpack(F.col("payload"), F.col("checkpoints"), F.col("n_tokens"), lengths)
    return rows.select("part", "row", "key", "n_tokens", ids.alias("ids"))


def with_starts(rows: DataFrame) -> DataFrame:
    """Adds `start`, the number of ids in all documents before, to rows that have part, row and n_tokens.

    Each file is summed up by itself and moved by the sum of the files before it. Leave out columns
    that aren't needed first: the rows are shuffled.
    """
    before = rows.groupBy("part").agg(F.sum("n_tokens").alias("n")).select(
        "part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    earlier = Window.partitionBy("part").orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    here = F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0))
    return rows.withColumn("here", here).join(before, "part").withColumn("start", F.col("before") + F.col("here")).drop("before", "here")


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the ids of all documents to compressed files, each document closed by id 2, reads the files
    back, and returns where each document's ids start, their number and their CRC-32.

    A null text counts as empty and so has the closing id alone.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    ids = vocabulary.packed_column(F.col("text"), vocabulary.default_path(), END_ID)
    path = session.new_scratch_path(spark, "tokens")
    docs.select("doc_id", ids.alias("ids")).write.option("compression", "zstd").parquet(f"{path}/plain")
    write(spark.read.parquet(f"{path}/plain"), f"{path}/packed")
    rows = read(spark, f"{path}/packed").withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return with_starts(rows).select(F.col("key").alias("doc_id"), "start", "n_tokens", "ids_crc32")
