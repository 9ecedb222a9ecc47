"""Warehouse storage: the ``tmp``, ``raw`` and ``mart`` layers as Parquet folders under one root.

Layout::

    <root>/tmp/<table>/                        staging: the last batch, replaced by every run
    <root>/raw/<table>/_load_id=<load>/        append-only history, one folder per load
    <root>/mart/<mart>/version=<v>/_month=<yyyymm>/   one full rebuild per version
    <root>/mart_versions/                      which version of each mart is current
    <root>/load_log/                           rows that every run wrote to each table

Rules that make runs safe to repeat or restart:

* Every load gets an id of its own and writes only its own ``_load_id`` folder, so no load can touch
  an earlier one. A run that is repeated appends again; readers take each key's current version.
* A compaction lists the loads that it replaces. Reads skip those and no others.
* No write ever targets a path the same job reads.
* Every note (a line of the load log, a mart's current version, a compaction) is a small file in a folder
  of its own, so that notes can be added at once from several threads or streams.
* A mart rebuild goes to a new version folder, and becomes current only after its files are
  committed, by appending one row to ``mart_versions``. Readers therefore see the previous or the
  new mart, never a half-written one, and a stopped run needs no clean-up before it is repeated.

Row counts for the audit are read back from the committed files (Parquet footers), so they are
exact even when a job is retried, and no data passes through the driver.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from strata.functions import columns as C
from strata.operators import ingest, marts
from strata.tables import ALL_TABLES, LOAD_ID, MARTS, MONTH, TableSpec, staged_schema
from strata.session import utc_now

# One row per committed mart version; ``month`` is NULL for a full rebuild, else the one month
# that a partial rebuild replaced. ``build`` groups the versions written by one mart stage.
REGISTRY_SCHEMA = T.StructType([
    T.StructField("mart", T.StringType()),
    T.StructField("version", T.StringType()),
    T.StructField("run_ts", T.TimestampType()),
    T.StructField("committed_at", T.TimestampType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("build", T.StringType()),
])

# The raw loads a mart stage read: one row per build, table and load.
INPUTS_SCHEMA = T.StructType([
    T.StructField("build", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("load_id", T.StringType()),
])


# The loads that each compacted load stands for.
COMPACTIONS_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("load_id", T.StringType()),
    T.StructField("replaced", T.StringType()),
    T.StructField("committed_at", T.TimestampType()),
])

# What one run wrote to one table; ``since`` is NULL for a run without a cut-off.
LOG_SCHEMA = T.StructType([
    T.StructField("run_ts", T.TimestampType()),
    T.StructField("since", T.TimestampType()),
    T.StructField("layer", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("rows_written", T.LongType()),
])

_ARROW = {"string": pa.string(), "timestamp": pa.timestamp("us", "UTC"), "integer": pa.int32(), "long": pa.int64()}

MAX_RECORDS_PER_FILE = 5_000_000
COMPACTED = "compacted-"
#: Ids are hexadecimal text, which Spark's default codec leaves at its full size. Parquet stores an id that comes again as a number, but by default
#: only while the different ids fit into 1 MB.
WRITE_OPTIONS = {"compression": "zstd", "parquet.dictionary.page.size": str(32 << 20)}


def new_load_id(run_ts: dt.datetime) -> str:
    """An id that no other load has, even one with the same run time."""
    return f"{run_ts.strftime('%Y%m%dT%H%M%S%fZ')}-{uuid.uuid4().hex[:12]}"


@dataclass(frozen=True)
class TableLoad:
    table: str
    load_id: str
    tmp_rows: int | None
    raw_rows: int


class Warehouse:
    """One warehouse root and the reads and writes of its three layers."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._loads: dict[str, list[str]] | None = None

    def pinned(self) -> Warehouse:
        """The same warehouse with its raw loads fixed: loads that land later are not seen."""
        view = Warehouse(self.spark, self.root)
        view._loads = {spec.name: [] for spec in ALL_TABLES} if self._loads is None else self._loads
        if self._loads is None:
            done = self._compactions()
            loads = [self._stored_raw(spec, done).select(F.lit(spec.name), LOAD_ID).distinct() for spec in ALL_TABLES]
            for table, load in sorted(reduce(DataFrame.union, loads).collect()):
                view._loads[table].append(load)
        return view

    # ---- paths
    def tmp_path(self, table: str) -> str:
        return f"{self.root}/tmp/{table}"

    def raw_path(self, table: str) -> str:
        return f"{self.root}/raw/{table}"

    def raw_load_path(self, table: str, load_id: str) -> str:
        return f"{self.raw_path(table)}/{LOAD_ID}={load_id}"

    def mart_path(self, mart: str, version: str) -> str:
        return f"{self.root}/mart/{mart}/version={version}"

    @property
    def registry_path(self) -> str:
        return f"{self.root}/mart_versions"

    @property
    def inputs_path(self) -> str:
        return f"{self.root}/mart_inputs"

    @property
    def load_log_path(self) -> str:
        return f"{self.root}/load_log"

    @property
    def compactions_path(self) -> str:
        return f"{self.root}/raw_compactions"

    # ---- helpers
    def _read(self, path: str, schema: T.StructType, base: bool = False) -> DataFrame | None:
        """Read a folder with a declared schema, or None when nothing has been written there yet."""
        reader = self.spark.read.schema(schema)
        if base:
            reader = reader.option("basePath", path)
        try:
            return reader.parquet(path)
        except AnalysisException as err:
            if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
                return None
            raise

    def _count(self, path: str, schema: T.StructType) -> int:
        return self.spark.read.schema(schema).parquet(path).count()

    def _add_note(self, path: str, rows: list[tuple], schema: T.StructType) -> None:
        # An Arrow table stays in the JVM once it is there; plain rows would start Python workers for every note.
        kinds = pa.schema([(f.name, _ARROW[f.dataType.typeName()]) for f in schema.fields])
        notes = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], kinds)
        self.spark.createDataFrame(notes, schema).coalesce(1).write.parquet(f"{path}/note-{uuid.uuid4().hex}")

    def _notes(self, path: str, schema: T.StructType) -> DataFrame:
        try:
            return self.spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(path)
        except AnalysisException as err:
            if "PATH_NOT_FOUND" in str(err):
                return self.spark.createDataFrame([], schema)
            raise

    # ---- tmp
    def stage(self, spec: TableSpec, batch: DataFrame) -> int:
        """Replace ``tmp.<table>`` with the batch; an empty batch still empties it."""
        path = self.tmp_path(spec.name)
        batch.write.mode("overwrite").options(**WRITE_OPTIONS).parquet(path)
        return self._count(path, staged_schema(spec))

    def read_tmp(self, spec: TableSpec) -> DataFrame:
        return self.spark.read.schema(staged_schema(spec)).parquet(self.tmp_path(spec.name))

    def staged_rows(self, spec: TableSpec) -> DataFrame:
        """The last staged batch; empty if there was none yet."""
        found = self._read(self.tmp_path(spec.name), staged_schema(spec))
        return self.spark.createDataFrame([], staged_schema(spec)) if found is None else found

    # ---- raw
    def append_raw(self, spec: TableSpec, rows: DataFrame, load_id: str) -> int:
        """Write one load of ``raw.<table>``; only a replay of the same stream batch reuses an id."""
        path = self.raw_load_path(spec.name, load_id)
        rows.select([f.name for f in spec.raw.fields]).write.mode("overwrite").options(**WRITE_OPTIONS).parquet(path)
        return self._count(path, spec.raw)

    def read_raw(self, spec: TableSpec, with_load_id: bool = False) -> DataFrame:
        """All loads of ``raw.<table>`` that still matter.

        Loads that a compaction replaced stay on disk but are pruned by a filter on the ``_load_id``
        partition column, so their files are never read again. A compacted load counts only once it is
        registered.
        """
        df = self._stored_raw(spec, self._compactions() if self._loads is None else None)
        return df if with_load_id else df.drop(LOAD_ID)

    def _compactions(self) -> list[Row]:
        return self._notes(self.compactions_path, COMPACTIONS_SCHEMA).select("table_name", "load_id", "replaced").collect()

    def _stored_raw(self, spec: TableSpec, compactions: list[Row] | None) -> DataFrame:
        schema = T.StructType(spec.raw.fields + [T.StructField(LOAD_ID, T.StringType())])
        df = self._read(self.raw_path(spec.name), schema, base=True)
        if df is None:
            return self.spark.createDataFrame([], schema)
        if self._loads is not None:
            return df.where(F.col(LOAD_ID).isin(self._loads[spec.name]))
        mine = [r for r in compactions if r.table_name == spec.name]
        ready, replaced = {r.load_id for r in mine}, {r.replaced for r in mine}
        return df.where((~F.col(LOAD_ID).startswith(COMPACTED) | F.col(LOAD_ID).isin(sorted(ready)))
                        & ~F.col(LOAD_ID).isin(sorted(replaced - {None})))

    def compact_raw(self, spec: TableSpec) -> str:
        """Write the current version of every key as one new load that replaces the loads it was made from.

        Rows keep their own ``_loaded_at``, so version order and every mart stay exactly the same. Nothing is
        deleted, and a load that lands meanwhile or later is read as before, whatever its run time.
        """
        from strata.operators.versions import current_events, latest_by_key

        loads = self.load_ids(spec)
        raw = self.read_raw(spec, with_load_id=True).where(F.col(LOAD_ID).isin(loads)).drop(LOAD_ID)
        load_id = f"{COMPACTED}{uuid.uuid4().hex[:12]}"
        rows, cached = current_events(raw, spec.name) if spec.is_fact else (latest_by_key(raw, spec.name), None)
        self.append_raw(spec, rows, load_id)
        if cached is not None:
            cached.unpersist()
        rows = [(spec.name, load_id, load, utc_now()) for load in loads]
        self._add_note(self.compactions_path, rows or [(spec.name, load_id, None, utc_now())], COMPACTIONS_SCHEMA)
        return load_id

    def read_raw_load(self, spec: TableSpec, load_id: str) -> DataFrame:
        return self.spark.read.schema(spec.raw).parquet(self.raw_load_path(spec.name, load_id))

    def load_table(self, spec: TableSpec, source: DataFrame, since: dt.datetime | None,
                   run_ts: dt.datetime) -> TableLoad:
        """Load one table the way the run does: dimensions straight to raw, facts through tmp. Both writes are logged."""
        return self.load_batch(spec, ingest.batch(spec, source, since), since, run_ts)

    def load_batch(self, spec: TableSpec, batch: DataFrame, since: dt.datetime | None, run_ts: dt.datetime) -> TableLoad:
        """Load rows that are in loaded form already."""
        load_id, staged = new_load_id(run_ts), None
        if spec.is_fact:
            staged = self.stage(spec, batch)
            self.log_write(run_ts, since, "tmp", spec.name, staged)
            batch = self.read_tmp(spec)
        n = self.append_raw(spec, ingest.stamp(batch, run_ts), load_id)
        self.log_write(run_ts, since, "raw", spec.name, n)
        return TableLoad(spec.name, load_id, staged, n)

    def started_at(self, process: str) -> dt.datetime:
        """When a lasting process was first started; the first call decides."""
        kind = "process string, at timestamp"
        path = f"{self.root}/processes"
        known = self._notes(path, T.StructType.fromDDL(kind)).where(F.col("process") == process)
        if known.isEmpty():
            self._add_note(path, [(process, utc_now())], T.StructType.fromDDL(kind))
            known = self._notes(path, T.StructType.fromDDL(kind)).where(F.col("process") == process)
        # As microseconds, since a collected timestamp would be shifted to the driver's own time zone.
        return dt.datetime.fromtimestamp(0, dt.timezone.utc) + dt.timedelta(microseconds=known.agg(F.min(F.unix_micros("at"))).first()[0])

    def log_write(self, run_ts: dt.datetime, since: dt.datetime | None, layer: str, table: str, rows: int) -> None:
        """Log one finished write, an empty one included; earlier lines never change."""
        self._add_note(self.load_log_path, [(run_ts, since, layer, table, rows)], LOG_SCHEMA)

    def read_load_log(self) -> DataFrame:
        """One row per run, layer and table: run_ts, since, layer, table_name and rows_written."""
        return self._notes(self.load_log_path, LOG_SCHEMA)

    def table_rows(self, layer: str, spec: TableSpec) -> int:
        """Rows currently held by ``tmp.<table>`` or ``raw.<table>`` (0 if never written)."""
        if layer == "tmp":
            return self.staged_rows(spec).count()
        return self.read_raw(spec).count()

    # ---- mart
    def write_mart(self, mart: str, df: DataFrame, run_ts: dt.datetime) -> str:
        """Write a full rebuild as a new version, then make it current. Returns the version."""
        version = self.write_mart_files(mart, df, run_ts)
        self.register_mart(mart, version, run_ts)
        return version

    def write_mart_files(self, mart: str, df: DataFrame, run_ts: dt.datetime, by_month: bool = False) -> str:
        """Write a full rebuild into a new version folder; readers do not see it yet.

        With ``by_month`` the rows of a month are together already; otherwise they are brought together here.
        """
        schema, date_col = MARTS[mart]
        version = new_load_id(run_ts)
        path = self.mart_path(mart, version)
        # A month's rows lie together, so that the number of files follows that of the rows. The date order gives
        # Parquet statistics that let date filters skip row groups inside a month.
        rows = df if by_month else marts.by_month(df, date_col)
        (rows.withColumn(MONTH, C.month_key(date_col)).sortWithinPartitions(MONTH, date_col)
            .write.options(maxRecordsPerFile=MAX_RECORDS_PER_FILE, **WRITE_OPTIONS)
            .partitionBy(MONTH).parquet(path))
        return version

    def register_mart(self, mart: str, version: str, run_ts: dt.datetime,
                      months: list[int] | None = None, build: str | None = None) -> None:
        """Make a written version current by appending registry rows.

        Without ``months`` the version replaces the whole mart; with them it replaces just those
        months (a month it holds no rows for becomes empty).
        """
        now = utc_now()
        rows = [(mart, version, run_ts, now, m, build) for m in (months if months is not None else [None])]
        self._add_note(self.registry_path, rows, REGISTRY_SCHEMA)

    def record_inputs(self, build: str) -> None:
        """Remember the loads that a mart stage reads through this pinned view."""
        rows = [(build, table, load) for table, loads in self._loads.items() for load in loads]
        self._add_note(self.inputs_path, rows, INPUTS_SCHEMA)

    def last_build(self, mart: str) -> str | None:
        """The mart stage that wrote the current contents of a mart."""
        row = self._notes(self.registry_path, REGISTRY_SCHEMA).where(F.col("mart") == mart).orderBy(F.desc("committed_at")).select("build").first()
        return row.build if row else None

    def last_inputs(self, mart: str) -> dict[str, list[str]] | None:
        """The loads per table that the current contents of a mart were built from; None if unknown."""
        build = self.last_build(mart)
        if build is None:
            return None
        loads: dict[str, list[str]] = {}
        for table, load in self._notes(self.inputs_path, INPUTS_SCHEMA).where(F.col("build") == build).select("table_name", "load_id").collect():
            loads.setdefault(table, []).append(load)
        return loads

    def copy_notes_to(self, other: Warehouse) -> None:
        """Take the load log, the compactions and the inputs of the marts to another warehouse."""
        for name, schema in (("load_log_path", LOG_SCHEMA), ("compactions_path", COMPACTIONS_SCHEMA), ("inputs_path", INPUTS_SCHEMA)):
            self._notes(getattr(self, name), schema).coalesce(1).write.parquet(f"{getattr(other, name)}/note-{uuid.uuid4().hex}")

    def load_ids(self, spec: TableSpec) -> list[str]:
        """The loads of a raw table that reads see (one row per load comes back, not the data)."""
        if self._loads is not None:
            return self._loads[spec.name]
        return sorted(r[0] for r in self.read_raw(spec, with_load_id=True).select(LOAD_ID).distinct().collect())

    def mart_layout(self, mart: str, run_ts: dt.datetime | None = None) -> tuple[str | None, dict[int, str]]:
        """The full version of a mart and the months later partial rebuilds replaced: now, or as the run of ``run_ts`` left them."""
        reg = self._notes(self.registry_path, REGISTRY_SCHEMA).where(F.col("mart") == mart)
        if run_ts is not None:
            asked = C.run_time(run_ts)
            if self.read_load_log().where((F.col("layer") == "mart") & (F.col("table_name") == mart) & (F.col("run_ts") == asked)).isEmpty():
                raise LookupError(f"no run of {run_ts.isoformat()} has built {mart}")
            # A run that found nothing to rebuild left the mart as the run before it.
            latest = lambda runs: F.max(F.when(runs, F.col("committed_at")))
            left = reg.agg(F.coalesce(latest(F.col("run_ts") == asked), latest(F.col("run_ts") < asked)).alias("left_at"))
            reg = reg.join(F.broadcast(left), F.col("committed_at") <= F.col("left_at"))
        rows = reg.orderBy("committed_at", "version").select("version", "month").collect()
        full, months = None, {}
        for version, month in rows:
            if month is None:
                full, months = version, {}
            else:
                months[month] = version
        return full, months

    def read_mart(self, mart: str, with_month: bool = False, run_ts: dt.datetime | None = None) -> DataFrame:
        """The contents of a mart, now or as the run of ``run_ts`` left it; ``_month`` is its partition column.

        Months replaced by partial rebuilds are read from their newest version and every other
        month from the last full version; each read is pruned to its months by the partition filter.
        """
        schema, _ = MARTS[mart]
        full, months = self.mart_layout(mart, run_ts)
        cols = T.StructType(schema.fields + [T.StructField(MONTH, T.IntegerType())])
        parts = []
        if full is not None:
            df = self._read(self.mart_path(mart, full), cols, base=True)
            if df is not None:
                parts.append(df.where(~F.col(MONTH).isin(list(months))) if months else df)
        by_version: dict[str, list[int]] = {}
        for month, version in months.items():
            by_version.setdefault(version, []).append(month)
        for version, ms in sorted(by_version.items()):
            df = self._read(self.mart_path(mart, version), cols, base=True)
            if df is not None:
                parts.append(df.where(F.col(MONTH).isin(ms)))
        if not parts:
            df = self.spark.createDataFrame([], cols)
        else:
            df = parts[0]
            for p in parts[1:]:
                df = df.unionByName(p)
        return df if with_month else df.drop(MONTH)

    def mart_month_rows(self, mart: str) -> DataFrame:
        return (self.read_mart(mart, with_month=True).groupBy(MONTH).count()
                .select(F.lit(mart).alias("mart"), F.col(MONTH).alias("month"),
                        F.col("count").alias("rows")))
