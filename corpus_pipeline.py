"""Prepares a corpus for language-model training: from raw documents to token ids.

`STAGES` lists the steps in order. Each takes the session, the documents that the step before it kept,
and the folder of the source tables; all but the last return documents with the same columns.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import mixing, near_dedup, prefix_bpe, quality_model, secret_scan, tables, vocabulary


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops the documents that the quality classifier, trained on the labels, rejects; so also empty texts if those are labelled bad."""
    tables.take_small_batches(spark)
    return quality_model.good_documents(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group whose texts share four fifths of their five-word shingles."""
    tables.take_small_batches(spark)
    return near_dedup.one_of_each(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replaces secrets in the texts by a mask; every document stays."""
    return secret_scan.masked(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Lays the documents out so that every stretch holds the sources at their target weights; every document stays."""
    return mixing.in_mixed_order(docs)


def _place(docs: DataFrame) -> Column:
    """Where each row of stored documents lies: part number, file and row, which sort in the order of writing; null if they aren't in files."""
    file, row = F.col("_metadata.file_name"), F.col("_metadata.row_index")
    place = F.struct(F.regexp_extract(file, r"^part-(\d+)", 1).try_cast("bigint").alias("part"), file.alias("file"), row.alias("row"))
    try:
        docs.select(place)
    except AnalysisException:
        return F.lit(None).cast("struct<part: bigint, file: string, row: bigint>")
    return place


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replaces each text by its token ids; `lossless` tells whether decoding them gives the text back.

    Sorting by `place` gives the order in which the documents were laid out, so that of the mixture.
    """
    path = vocabulary.default_path()
    tables.take_small_batches(spark)
    coded = docs.select("doc_id", "lang", "source", _place(docs).alias("place"), prefix_bpe.encode_checked(F.col("text"), path).alias("coded"))
    return coded.select("doc_id", "lang", "source", F.size("coded.ids").cast("long").alias("n_tokens"), "coded.ids", "coded.lossless", "place")


STAGES = [
    ("quality_classifier", keep_good),
    ("near_duplicates", drop_near_duplicates),
    ("secret_scan", mask_secrets),
    ("source_mixture", mix_sources),
    ("token_ids", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Takes all documents through every stage; each one's result is stored before the next one reads it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = tables.stored(stage(spark, docs, folder), name)
    return STAGES[-1][1](spark, docs, folder)
