"""The warehouse after one full load, as DataFrames, without writing anything.

Reports are defined over the marts. For a report over "everything exported so far" there is no
need to materialise the layers first: this view composes the same steps the pipeline runs
(full-history raw rows, current version per key, mart joins) into one plan that Catalyst
optimises end to end, pruning every column the report does not use.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from strata.operators import ingest
from strata.operators.joins import JoinPolicy
from strata.operators.marts import BUILDERS
from strata.operators.versions import latest_by_key
from strata.session import as_utc, use_utc, utc_now
from strata.sources.files import Extracts
from strata.tables import BY_NAME


class LazyTables(dict):
    """A table-name -> DataFrame mapping that builds each table on first use only."""

    def __init__(self, build, bounds: "LazyTables | None" = None):
        super().__init__()
        self._build = build
        self._bounds = bounds

    def bound(self, name: str) -> DataFrame:
        """A DataFrame with at least as many rows as ``self[name]`` that is cheap to count."""
        return self._bounds[name] if self._bounds is not None else self[name]

    def __missing__(self, name: str) -> DataFrame:
        if name not in BY_NAME:
            raise KeyError(name)
        self[name] = df = self._build(name)
        return df


class FullLoad:
    """Raw, current and mart tables of a warehouse fed once with all of ``source_dir``."""

    def __init__(self, spark: SparkSession, source_dir: str, run_ts: dt.datetime | str | None = None,
                 policy: JoinPolicy = JoinPolicy()):
        use_utc(spark)
        self.spark = spark
        self.extracts = Extracts(spark, source_dir)
        self.run_ts = as_utc(run_ts) or utc_now()
        self.policy = policy
        self._marts: dict[str, DataFrame] = {}

    @cached_property
    def raw(self) -> "LazyTables":
        return LazyTables(lambda name: ingest.raw_rows(BY_NAME[name], self.extracts[name], None,
                                                       self.run_ts))

    @cached_property
    def current(self) -> "LazyTables":
        return LazyTables(lambda name: latest_by_key(self.raw[name], name), bounds=self.raw)

    def mart(self, name: str) -> DataFrame:
        if name not in self._marts:
            self._marts[name] = BUILDERS[name](self.current, self.run_ts, self.policy)
        return self._marts[name]

    @property
    def fact_purchases(self) -> DataFrame:
        return self.mart("fact_purchases")

    @property
    def fact_reviews(self) -> DataFrame:
        return self.mart("fact_reviews")

    @property
    def fact_sessions(self) -> DataFrame:
        return self.mart("fact_sessions")


class StoredMarts:
    """The same tables read from a built warehouse: current marts and raw collapsed per key."""

    def __init__(self, spark: SparkSession, warehouse: str):
        from strata.plans.warehouse import Warehouse

        use_utc(spark)
        self.spark = spark
        self.warehouse = Warehouse(spark, warehouse)

    @cached_property
    def current(self) -> "LazyTables":
        return current_of(self.warehouse)

    def mart(self, name: str) -> DataFrame:
        return self.warehouse.read_mart(name)

    @property
    def fact_purchases(self) -> DataFrame:
        return self.mart("fact_purchases")

    @property
    def fact_reviews(self) -> DataFrame:
        return self.mart("fact_reviews")

    @property
    def fact_sessions(self) -> DataFrame:
        return self.mart("fact_sessions")


def current_of(wh) -> "LazyTables":
    """Every raw table of a warehouse collapsed to its current version per id, built on first use."""
    raw = LazyTables(lambda name: wh.read_raw(BY_NAME[name]))
    return LazyTables(lambda name: latest_by_key(raw[name], name), bounds=raw)


def marts_of(spark: SparkSession, source_dir: str, warehouse: str | None = None):
    """Marts and current tables: read from ``warehouse`` when given, else the full-load view of
    ``source_dir`` computed without writing."""
    return StoredMarts(spark, warehouse) if warehouse else FullLoad(spark, source_dir)
