"""Session-level settings every job relies on, and where a job may put its scratch output."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession


def use_utc(spark: SparkSession) -> None:
    """Event times are UTC instants; dates and months must be read in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by the session's checkpoint directory.

    Jobs that need scratch tables (model files, warehouses built for a report) write below it, so
    the files are visible to every executor and survive the loss of any one of them.
    """
    base = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        raise RuntimeError("no shared folder: set spark.checkpoint.dir or SparkContext.setCheckpointDir")
    return base.rstrip("/")


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, never-used folder path below the shared folder."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def stored(rows: DataFrame, name: str) -> DataFrame:
    """Writes rows once to the shared folder and reads them from there, so that a lost executor costs no work."""
    path = new_scratch_path(rows.sparkSession, name)
    rows.write.option("compression", "zstd").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def utc_now() -> dt.datetime:
    """The current instant as an aware UTC datetime, to the microsecond."""
    return dt.datetime.now(dt.timezone.utc)


def as_utc(value: dt.datetime | str | None) -> dt.datetime | None:
    """Parse an ISO time (date or date-time) as an aware UTC datetime; no offset means UTC.

    Aware values keep literals exact whatever the driver machine's local time zone is.
    """
    if value is None:
        return None
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if value.tzinfo is None:
        return value.replace(tzinfo=dt.timezone.utc)
    return value.astimezone(dt.timezone.utc)


def keep_stream_state_on_disk(spark: SparkSession) -> None:
    """State without an end to its lifetime grows with the keys seen, so it belongs on disk, not in the heap."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass",
                   "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
