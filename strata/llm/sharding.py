"""Shards by jump consistent hashing, with DataFrame functions alone.

A key jumps through ever larger shard numbers; where it would next land beyond the last shard, it
stays. With one more shard the jumps are the same, so a key either stays or moves to the new shard, and
no table of shards is kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.numbering import numbered

SHARDS = 16
#: A key jumps about ln(shards) times. Stopping after so many jumps keeps the rule for added shards.
MOST_JUMPS = 64


def shard_of(key: Column, shards: int) -> Column:
    """The shard of a key, from 0 to shards - 1; null keys share one shard."""
    last = F.lit(shards).cast("double")

    def jump(at: Column, turn: Column) -> Column:
        draw = (F.shiftrightunsigned(F.xxhash64(key, turn), 11) + 1) / F.lit(2.0 ** 53)
        land = F.floor(F.least((at["next"] + 1) / draw, last)).cast("bigint")
        return F.when(at["next"] < shards, F.struct(at["next"].alias("here"), land.alias("next"))).otherwise(at)

    zero = F.lit(0).cast("bigint")
    turns = F.sequence(F.lit(1), F.lit(min(shards, MOST_JUMPS)))
    return F.aggregate(turns, F.struct(zero.alias("here"), zero.alias("next")), jump, lambda at: at["here"]).cast("int")


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard of 16, its slot there, and its shard if there were 17.

    The doc_id and the number of shards alone decide (law `key`). size is the text's length in UTF-8 plus 1
    and text_crc32 its unsigned CRC-32; a null text counts as empty. Slots run from 0 without gaps.
    """
    text = F.coalesce("text", F.lit(""))
    docs = spark.read.parquet(f"{folder}/documents.parquet").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"), shard_of(F.col("doc_id"), SHARDS).alias("shard"))
    placed = numbered(docs, "shard", F.struct("doc_id", "text_crc32"), "slot")
    return placed.select("doc_id", "size", "text_crc32", "law", "shard", F.col("slot").cast("long").alias("slot"),
                         shard_of(F.col("doc_id"), SHARDS + 1).alias("grown_shard"))
