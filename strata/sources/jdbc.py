"""Relational sources over JDBC: parallel, partitioned increments with the cut-off pushed down.

The event time cuts ``[since, upper)`` into ``num_partitions`` strides. Spark runs one query per
stride, each with the cut-off in its ``WHERE`` clause, so the database only returns the increment and no single connection carries it all.
Dimensions are read whole, the growing ones in strides of the time their rows were made.

Times are stored as UTC and come over as text. A driver's own time objects pass through the time zone of the
JVM that reads them, which would shift them and lose the hour that summer time skips. A list may be stored as
JSON text where a database has no lists.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.operators import ingest
from strata.session import as_utc
from strata.tables import BY_NAME, TableSpec


#: The time that cuts each growing dimension into strides; the others are small.
MADE_AT = {"users": "registered_at", "games": "created_at"}
AS_TEXT = "_as_text"


def _bound(value: dt.datetime) -> str:
    return value.astimezone(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S.%f")


def _span(reader: DataFrameReader, table: str, column: str) -> tuple[dt.datetime | None, dt.datetime | None]:
    """The first and last time in a column, found by the database."""
    text = lambda f: f'CAST({f}("{column}") AS VARCHAR(40)) AS "{f}"'
    row = reader.option("query", f"SELECT {text('min')}, {text('max')} FROM {table}").load().first()
    return as_utc(row[0]), as_utc(row[1])


def _strides(column: str, low: dt.datetime, high: dt.datetime, parts: int) -> list[str]:
    """Conditions that cut the rows by a time in even stretches; rows before, after and without a time belong to the outer ones."""
    cuts = [_bound(low + (high - low) * i / parts) for i in range(1, parts)]
    upto = [f""""{column}" < '{cut}'""" for cut in cuts]
    upto, since = [*upto, "1 = 1"], ["1 = 1", *(f""""{column}" >= '{cut}'""" for cut in cuts)]
    upto[0] = f"""({upto[0]} OR "{column}" IS NULL)"""
    return [f"{a} AND {b}" for a, b in zip(since, upto)]


def _instant(text: Column) -> Column:
    """A time written out by the database, which names its offset or else means UTC."""
    return F.when(text.rlike(r":\d\d(\.\d+)?[+-]\d\d(:?\d\d)?$"), text).otherwise(F.concat(text, F.lit("Z"))).cast("timestamp")


def _declared(field: T.StructField, stored: T.StructType) -> Column:
    """A column as its table declares it."""
    if isinstance(field.dataType, T.TimestampType):
        return _instant(F.col(field.name + AS_TEXT)).alias(field.name)
    if field.name in stored.names and isinstance(field.dataType, T.ArrayType) and isinstance(stored[field.name].dataType, T.StringType):
        return F.from_json(F.col(field.name), field.dataType).alias(field.name)
    return F.col(field.name).cast(field.dataType).alias(field.name)


def read_table_jdbc(spark: SparkSession, url: str, table: str, spec: TableSpec | str,
                    since: dt.datetime | None, upper: dt.datetime | None, num_partitions: int,
                    properties: dict[str, str] | None = None, fetch_size: int = 10_000) -> DataFrame:
    """The rows of ``table`` at or after ``since``, read in ``num_partitions`` parallel queries.

    Without ``since`` all timed rows are read. Dimensions are always read whole. ``since`` and ``upper``
    also set the strides; where one is missing, the database is asked for the column's own bound.
    """
    spec = BY_NAME[spec] if isinstance(spec, str) else spec

    def reader() -> DataFrameReader:
        return spark.read.format("jdbc").options(url=url, fetchsize=fetch_size, preferTimestampNTZ="true", **(properties or {}))

    times = [f.name for f in spec.source.fields if isinstance(f.dataType, T.TimestampType)]
    texts = "".join(f', CAST("{c}" AS VARCHAR(40)) AS "{c}{AS_TEXT}"' for c in times)
    column, parts = spec.event_time or MADE_AT.get(spec.name), ["1 = 1"]
    if column is not None:
        low, high = (since, upper) if spec.is_fact else (None, None)
        if low is None or high is None:
            first, last = _span(reader(), table, column)
            low, high = low or first, high or last
        if low is not None and high is not None and low < high:
            parts = _strides(column, low, high, num_partitions)
    df = reader().jdbc(url, f"(SELECT t.*{texts} FROM {table} t) q", predicates=parts)
    if spec.is_fact:
        at = F.col(spec.event_time)
        # Compared as the database stores it, so that the database can apply it.
        cut_off = None if since is None else F.lit(_bound(since) if isinstance(df.schema[spec.event_time].dataType, T.TimestampNTZType) else _bound(since) + "Z")
        df = df.where(at.isNotNull() if since is None else at >= cut_off.cast(df.schema[spec.event_time].dataType))
    return df.select([_declared(f, df.schema) for f in spec.source.fields])


class Database:
    """The seven tables of a database, each read on request, in place of the extracts of a folder.

    Events are read from ``since`` on; ``schema`` is put before the tables' names if they need one.
    """

    def __init__(self, spark: SparkSession, url: str, since: dt.datetime | None = None, upper: dt.datetime | None = None,
                 num_partitions: int = 16, properties: dict[str, str] | None = None, schema: str | None = None):
        self.spark, self.url, self.since, self.upper = spark, url, since, upper
        self.num_partitions, self.properties, self.schema = num_partitions, properties, schema

    def __getitem__(self, table: str) -> DataFrame:
        name = f"{self.schema}.{table}" if self.schema else table
        return read_table_jdbc(self.spark, self.url, name, table, self.since, self.upper, self.num_partitions, self.properties)


def staged_increment_jdbc(spark: SparkSession, url: str, table: str, spec: TableSpec | str,
                          since: dt.datetime, upper: dt.datetime, num_partitions: int,
                          properties: dict[str, str] | None = None) -> DataFrame:
    """The staged batch of one fact table, read from a database instead of an extract file."""
    spec = BY_NAME[spec] if isinstance(spec, str) else spec
    return ingest.STAGE[spec.name](read_table_jdbc(spark, url, table, spec, since, upper, num_partitions,
                                                   properties))
