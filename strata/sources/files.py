"""File sources: the seven extracts read against their declared columns and types.

Extracts are Parquet files named after their table (``<folder>/<table>.parquet``). The footer schema
of every part file is checked against the declaration before any data is read: a missing column or a
type that cannot be read as declared stops the job with an error that names table and column.
Extra columns are ignored, and the data is read with the declared schema, never an inferred one.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.tables import ALL_TABLES, BY_NAME, TableSpec


class SchemaMismatch(ValueError):
    """An extract lacks a declared column or holds it in an incompatible type."""


def table_path(folder: str, table: str) -> str:
    return f"{folder.rstrip('/')}/{table}.parquet"


_NUMERIC_ORDER = [T.ByteType, T.ShortType, T.IntegerType, T.LongType]


def _readable_as(found: T.DataType, declared: T.DataType) -> bool:
    """Whether a stored type can be read losslessly as the declared one."""
    if found == declared:
        return True
    if isinstance(declared, T.StringType) and isinstance(found, (T.StringType, T.VarcharType, T.CharType)):
        return True
    kinds = [type(found), type(declared)]
    if all(k in _NUMERIC_ORDER for k in kinds):
        return _NUMERIC_ORDER.index(kinds[0]) <= _NUMERIC_ORDER.index(kinds[1])
    if isinstance(found, T.DecimalType) and isinstance(declared, T.DecimalType):
        return (found.scale <= declared.scale
                and found.precision - found.scale <= declared.precision - declared.scale)
    if isinstance(declared, T.TimestampType) and isinstance(found, (T.TimestampType, T.TimestampNTZType)):
        return True
    if isinstance(found, T.ArrayType) and isinstance(declared, T.ArrayType):
        return _readable_as(found.elementType, declared.elementType)
    return False


def check_declared(spec: TableSpec, found: T.StructType) -> None:
    by_name = {f.name: f.dataType for f in found.fields}
    for field in spec.source.fields:
        if field.name not in by_name:
            raise SchemaMismatch(f"{spec.name}.{field.name}: declared column is missing from the extract")
        if not _readable_as(by_name[field.name], field.dataType):
            raise SchemaMismatch(
                f"{spec.name}.{field.name}: stored as {by_name[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}")


def _as_declared(name: str, found: T.DataType, declared: T.DataType) -> Column:
    c = F.col(name)
    if found == declared:
        return c
    if isinstance(found, T.TimestampNTZType):
        # A wall-clock time without zone in an extract is read as UTC.
        return F.to_utc_timestamp(c.cast("timestamp"), "UTC").alias(name)
    return c.cast(declared).alias(name)


def _part_schemas(df: DataFrame) -> list[T.StructType]:
    """The different schemas in the footers of all files that ``df`` reads; threads read the footers at once."""
    session = df.sparkSession._jsparkSession
    formats = df.sparkSession._jvm.org.apache.spark.sql.execution.datasources.parquet
    conf = session.sessionState().newHadoopConf()
    files = df._jdf.queryExecution().analyzed().relation().location().allFiles()
    reader = getattr(getattr(formats, "ParquetFileFormat$"), "MODULE$")
    footers = reader.readParquetFootersInParallel(conf, files, False)
    converter = formats.ParquetToSparkSchemaConverter(session.sessionState().conf())
    found = {reader.readSchemaFromFooter(footers.apply(i), converter).json() for i in range(footers.size())}
    return [T.StructType.fromJson(json.loads(x)) for x in sorted(found)]


def read_extract(spark: SparkSession, folder: str, table: str | TableSpec, file: str | None = None) -> DataFrame:
    """Read one extract with its declared columns, in declared order, checked first.

    ``file`` names the extract if it isn't called like its table, as with a later export of the same table.
    """
    spec = BY_NAME[table] if isinstance(table, str) else table
    path = table_path(folder, file or spec.name)
    extract = spark.read.parquet(path)  # footer metadata only
    found = extract.schema
    for schema in [found, *_part_schemas(extract)]:
        check_declared(spec, schema)
    stored = {f.name: f.dataType for f in found.fields}
    file_schema = T.StructType([T.StructField(f.name, stored[f.name], True) for f in spec.source.fields])
    df = spark.read.schema(file_schema).parquet(path)
    return df.select([_as_declared(f.name, stored[f.name], f.dataType) for f in spec.source.fields])


class Extracts:
    """The seven extracts of one export folder, each read on first use."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._cache:
            self._cache[table] = read_extract(self.spark, self.folder, table)
        return self._cache[table]

    def __getattr__(self, table: str) -> DataFrame:
        if table in BY_NAME:
            return self[table]
        raise AttributeError(table)


def increment(df: DataFrame, event_time: str, since: dt.datetime | None) -> DataFrame:
    """Rows whose event time is at or after ``since`` (inclusive, no upper bound).

    NULL event times never qualify. With ``since`` None every timed row qualifies (a full load).
    The comparison is a plain column predicate, so Parquet scans push it down to row groups.
    """
    if since is None:
        return df.where(F.col(event_time).isNotNull())
    return df.where(F.col(event_time) >= F.lit(since).cast("timestamp"))


def typed_source_read(spark: SparkSession, folder: str) -> DataFrame:
    """One row per extract: rows read with the declared schema, and the declared column names.

    Every table is checked before anything is counted, so one bad extract fails the whole job.
    Counts come from Parquet footers, without decoding any column.
    """
    frames = [(spec, read_extract(spark, folder, spec)) for spec in ALL_TABLES]
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(spec.name).alias("table_name"), "rows",
            F.array(*[F.lit(c) for c in spec.columns]).alias("columns"))
        for spec, df in frames
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
