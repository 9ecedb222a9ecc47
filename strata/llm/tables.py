"""Intermediate tables in the session's shared folder, and names for added columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.session import stored as stored

#: Bytes that go to Python at once.
BATCH_BYTES = 4 << 20


def fresh(name: str, *frames: DataFrame) -> str:
    """`name`, with underscores until no frame has such a column, in whatever case."""
    taken = {c.lower() for frame in frames for c in frame.columns}
    while name.lower() in taken:
        name += "_"
    return name


def take_small_batches(spark: SparkSession) -> None:
    """Bounds the batches that go to Python by their bytes. Texts differ so much in length that a number of rows bounds nothing."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
