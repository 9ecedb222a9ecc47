"""The runs: source extracts to ``raw``, ``raw`` to the marts, or both.

One run fixes one ``run_ts`` (UTC) for every row it stamps and one inclusive cut-off ``since``
(default: seven days before ``run_ts``). Dimensions are copied whole on every run; facts are taken
from the cut-off on, staged in ``tmp`` and appended to ``raw``. The mart stage rebuilds every mart
from all of ``raw``, current version per key, and ignores the cut-off.
"""

from __future__ import annotations

import argparse
import datetime as dt
from concurrent.futures import ThreadPoolExecutor, wait
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions import columns as C
from strata.operators.versions import current_events, latest_by_key

from strata.operators.marts import BUILDERS, developer_names, game_attributes, genre_names, user_attributes
from strata.operators.joins import JoinPolicy
from strata.plans.warehouse import Warehouse, new_load_id
from strata.session import as_utc, new_scratch_path, use_utc, utc_now
from strata.sources.files import Extracts
from strata.sources.jdbc import Database
from strata.plans.views import current_of
from strata.tables import ALL_TABLES, BY_NAME, DIMENSIONS, LOAD_ID, MARTS, MONTH, TableSpec

STEPS = ("raw", "mart", "all")
PARALLEL_LOADS = 4  # independent table loads submitted at once
LOOKBACK = dt.timedelta(days=7)
ALL_HISTORY = "all"  # a cut-off before every event: the initial (or a complete re-) load

AUDIT_SCHEMA = T.StructType([
    T.StructField("layer", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("rows_written", T.LongType()),
    T.StructField("run_ts", T.TimestampType()),
])

def resolve_since(since: dt.datetime | str | None, run_ts: dt.datetime) -> dt.datetime | None:
    """The inclusive cut-off: the given ISO time, ``ALL_HISTORY`` (None: every timed row), or
    by default seven days before the run."""
    if since == ALL_HISTORY:
        return None
    return as_utc(since) if since is not None else run_ts - LOOKBACK


def _concurrently(tasks: list, parallel: int) -> list:
    """Run independent Spark jobs from a few driver threads, so small jobs share the cluster.

    Results come back in task order; the first failure is raised after every task has finished.
    """
    if parallel <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=parallel) as pool:
        futures = [pool.submit(t) for t in tasks]
        wait(futures)
    return [f.result() for f in futures]


def source_tables(spark: SparkSession, source: str, since: dt.datetime | None, run_ts: dt.datetime) -> Extracts | Database:
    """The source's tables: those of a database if ``source`` is a ``jdbc:`` URL, else the extracts of a folder."""
    return Database(spark, source, since, run_ts) if source.startswith("jdbc:") else Extracts(spark, source)


def raw_stage(spark: SparkSession, extracts: Extracts | Database | dict[str, DataFrame], wh: Warehouse, since: dt.datetime | None,
              run_ts: dt.datetime, parallel: int = PARALLEL_LOADS, specs: tuple[TableSpec, ...] = ALL_TABLES) -> list[tuple]:
    """Load the four dimensions and the three event tables, or only ``specs``; returns the audit rows.

    The loads write separate folders and are independent, so they run concurrently. Each is
    repeatable on its own, so a run stopped part-way is completed by running it again; the log holds
    the tables that it had finished.
    """
    sources = {spec.name: extracts[spec.name] for spec in specs}  # a bad schema raises before any write
    loads = _concurrently([lambda spec=spec: wh.load_table(spec, sources[spec.name], since, run_ts)
                           for spec in specs], parallel)
    audit = []
    for spec, load in zip(specs, loads):
        if load.tmp_rows is not None:
            audit.append(("tmp", spec.name, load.tmp_rows, run_ts))
        audit.append(("raw", spec.name, load.raw_rows, run_ts))
    return audit


def current_raw(wh: Warehouse) -> dict[str, DataFrame]:
    """Every raw table collapsed to its current version per id, each built on first use."""
    return current_of(wh)


def mart_stage(wh: Warehouse, run_ts: dt.datetime, policy: JoinPolicy = JoinPolicy(),
               parallel: int = PARALLEL_LOADS, since: dt.datetime | None = None) -> dict[str, str]:
    """Rebuild the three marts from all of raw; returns the new version of each. ``since`` is only logged.

    The three rebuilds write separate version folders concurrently; each becomes current only
    when its registry row is appended, which happens after all are written.
    """
    build, view = new_load_id(run_ts), wh.pinned()
    view.record_inputs(build)
    current = current_raw(view)
    names = list(MARTS)
    tables = [MART_FACT[name] for name in names]
    events = _concurrently([lambda t=t: current_events(view.read_raw(BY_NAME[t]), t) for t in tables], parallel)
    current.update({table: rows for table, (rows, _) in zip(tables, events)})
    users = current["users"] = current["users"].select("id", "country").persist()  # all three marts look users up
    frames = [BUILDERS[name](current, run_ts, policy, stored=True) for name in names]
    versions = _concurrently([lambda n=n, f=f: wh.write_mart_files(n, f, run_ts, by_month=True)
                              for n, f in zip(names, frames)], parallel)
    for cached in (users, *(repeated for _, repeated in events)):
        cached.unpersist()

    def publish(name: str, version: str) -> None:
        wh.register_mart(name, version, run_ts, build=build)
        wh.log_write(run_ts, since, "mart", name, wh.read_mart(name).count())

    _concurrently([lambda n=n, v=v: publish(n, v) for n, v in zip(names, versions)], parallel)
    return dict(zip(names, versions))


MART_FACT = {"fact_purchases": "purchases", "fact_reviews": "reviews", "fact_sessions": "game_sessions"}


def _attributes_changed(old: DataFrame, new: DataFrame, key: str = "id") -> DataFrame:
    """Keys whose attribute row differs between two one-row-per-key tables (or exists in one only)."""
    cols = [c for c in new.columns if c != key]
    o = old.select(F.col(key).alias("k"), F.struct(*cols).alias("a"))
    n = new.select(F.col(key).alias("k"), F.struct(*cols).alias("b"))
    j = o.join(n, "k", "full_outer")
    return j.where(~F.col("a").eqNullSafe(F.col("b"))).select("k")


def _changed_attributes(old: dict[str, DataFrame], new: dict[str, DataFrame], policy: JoinPolicy) -> dict[str, DataFrame]:
    """The users and games whose mart attributes differ between two sets of current tables; none that stayed the same are listed."""
    def attributes(current: dict[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
        return (user_attributes(current["users"]),
                game_attributes(current["games"], genre_names(current["genres"]), developer_names(current["developers"]), policy))

    changed = {}
    for key, before, after in zip(("user_id", "game_id"), attributes(old), attributes(new)):
        keys = _attributes_changed(before, after).withColumnRenamed("k", key).persist()
        if not keys.isEmpty():
            changed[key] = keys
    return changed


def affected_months(wh: Warehouse, before: dict[str, dict[str, list[str]]],
                    policy: JoinPolicy = JoinPolicy()) -> dict[str, list[int]]:
    """Months of each mart whose rows can differ from the mart built from the loads in ``before``.

    A month is affected when any version of a fact loaded since then falls in it (old or new
    versions, found through the fact ids), or when one of its current rows, read from the stored
    mart, refers to a user or game whose attributes changed. Every other month is unchanged. The
    dimensions are compared only if some were loaded, and the mart is read only if some attributes changed.
    """
    raw = {spec.name: wh.read_raw(spec, with_load_id=True) for spec in ALL_TABLES}
    now, parts, compared = {spec.name: wh.load_ids(spec) for spec in ALL_TABLES}, [], {}
    for mart, loads in before.items():
        table = MART_FACT[mart]
        news = sorted(set(now[table]) - set(loads.get(table, [])))
        if news:
            events = C.pack_keys(raw[table], ["id"])
            changed_ids = events.where(F.col(LOAD_ID).isin(news)).select("id").distinct()
            fact_months = events.join(changed_ids, "id", "left_semi").select(C.month_key(BY_NAME[table].event_time).alias(MONTH))
            parts.append(fact_months.select(F.lit(mart).alias("mart"), MONTH))
        built_from = tuple(tuple(sorted(loads.get(spec.name, []))) for spec in DIMENSIONS)
        if built_from == tuple(tuple(now[spec.name]) for spec in DIMENSIONS):
            continue
        if built_from not in compared:
            old = {spec.name: latest_by_key(raw[spec.name].where(F.col(LOAD_ID).isin(list(ids))).drop(LOAD_ID), spec.name)
                   for spec, ids in zip(DIMENSIONS, built_from)}
            compared[built_from] = _changed_attributes(old, current_raw(wh), policy)
        for key, keys in compared[built_from].items():
            parts.append(wh.read_mart(mart, with_month=True).join(keys, key, "left_semi").select(F.lit(mart).alias("mart"), MONTH))
    out: dict[str, list[int]] = {mart: [] for mart in before}
    if parts:
        # one job for all marts; at most one row per mart and calendar month reaches the driver
        for mart, month in reduce(DataFrame.unionByName, parts).where(F.col(MONTH).isNotNull()).distinct().collect():
            out[mart].append(month)
    for keys in (keys for found in compared.values() for keys in found.values()):
        keys.unpersist()
    return {mart: sorted(ms) for mart, ms in out.items()}


def mart_stage_incremental(wh: Warehouse, run_ts: dt.datetime, policy: JoinPolicy = JoinPolicy(),
                           parallel: int = PARALLEL_LOADS, marts: tuple[str, ...] = tuple(MARTS),
                           since: dt.datetime | None = None) -> dict[str, list[int]]:
    """Rebuild only the months of each mart that the loads since its own last build can change.

    Gives the same mart contents as a full rebuild (months left alone keep their earlier
    ``_updated_at``). The loads are fixed once at the start, and each mart remembers those that it was
    built from, so a stage that stops part-way is completed by the next one. A mart without an earlier
    build is built whole. Returns the months rebuilt per mart, none for a whole mart. ``since`` is only logged.
    """
    use_utc(wh.spark)
    build, view = new_load_id(run_ts), wh.pinned()
    before = {mart: wh.last_inputs(mart) for mart in marts}
    months = affected_months(view, {mart: loads for mart, loads in before.items() if loads is not None}, policy)
    view.record_inputs(build)
    tasks, names, cached = [], [], []
    for mart in marts:
        current = current_raw(view)
        if mart in months and not months[mart]:
            continue
        spec = BY_NAME[MART_FACT[mart]]
        events, repeated = current_events(view.read_raw(spec), spec.name)
        current[spec.name] = events.where(C.month_key(spec.event_time).isin(months[mart])) if mart in months else events
        frame = BUILDERS[mart](current, run_ts, policy, stored=True)
        tasks.append(lambda m=mart, f=frame: wh.write_mart_files(m, f, run_ts, by_month=True))
        names.append(mart)
        cached.append(repeated)
    written = dict(zip(names, _concurrently(tasks, parallel)))
    for repeated in cached:
        repeated.unpersist()

    def publish(mart: str) -> None:
        if mart in written:
            wh.register_mart(mart, written[mart], run_ts, months=months.get(mart), build=build)
        wh.log_write(run_ts, since, "mart", mart, wh.read_mart(mart).count())

    _concurrently([lambda m=m: publish(m) for m in marts], parallel)
    return {mart: months.get(mart, []) for mart in marts}


def _audit_frame(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, AUDIT_SCHEMA)


def _warehouse(spark: SparkSession, warehouse: str | None) -> Warehouse:
    return Warehouse(spark, warehouse or new_scratch_path(spark, "warehouse"))


def raw_load_run(spark: SparkSession, source_dir: str, since: dt.datetime | str | None = None,
                 run_ts: dt.datetime | str | None = None, warehouse: str | None = None) -> DataFrame:
    """Copy the four dimensions whole and the three event tables from ``since`` into raw.

    Returns one audit row per table and layer written: dimensions in raw, events in tmp and raw.
    """
    use_utc(spark)
    run_ts = as_utc(run_ts) or utc_now()
    rows = raw_stage(spark, Extracts(spark, source_dir), _warehouse(spark, warehouse),
                     resolve_since(since, run_ts), run_ts)
    return _audit_frame(spark, rows)


def mart_build_run(spark: SparkSession, source_dir: str | None = None,
                   run_ts: dt.datetime | str | None = None, warehouse: str | None = None) -> DataFrame:
    """Rebuild the marts from raw and report rows per mart and calendar month.

    Given no warehouse, a new one is first filled by a full load of ``source_dir``.
    """
    use_utc(spark)
    run_ts = as_utc(run_ts) or utc_now()
    wh = _warehouse(spark, warehouse)
    if warehouse is None:
        if source_dir is None:
            raise ValueError("a warehouse or a source folder is required")
        raw_stage(spark, Extracts(spark, source_dir), wh, None, run_ts)
    mart_stage(wh, run_ts)
    out = None
    for name in MARTS:
        part = wh.mart_month_rows(name)
        out = part if out is None else out.unionByName(part)
    return out


def run(spark: SparkSession, source_dir: str, warehouse: str, step: str = "all",
        since: dt.datetime | str | None = None, run_ts: dt.datetime | str | None = None,
        policy: JoinPolicy = JoinPolicy(), incremental: bool = False) -> DataFrame:
    """Run one step (``raw``, ``mart`` or ``all``) and report what each layer received.

    ``source_dir`` is a folder of extracts or the ``jdbc:`` URL of the shop's database. With
    ``incremental`` the mart stage rebuilds only the months the new loads can change.
    """
    if step not in STEPS:
        raise ValueError(f"step must be one of {', '.join(STEPS)}, not {step!r}")
    use_utc(spark)
    run_ts = as_utc(run_ts) or utc_now()
    wh, cut_off = Warehouse(spark, warehouse), resolve_since(since, run_ts)
    audit: list[tuple] = []
    if step in ("raw", "all"):
        audit += raw_stage(spark, source_tables(spark, source_dir, cut_off, run_ts), wh, cut_off, run_ts)
    if step in ("mart", "all"):
        if incremental:
            mart_stage_incremental(wh, run_ts, policy, since=cut_off)
        else:
            mart_stage(wh, run_ts, policy, since=cut_off)
        for name in MARTS:
            audit.append(("mart", name, wh.read_mart(name).count(), run_ts))
    return _audit_frame(spark, audit)


def full_run(spark: SparkSession, source_dir: str, step: str = "all",
             since: dt.datetime | str | None = None, run_ts: dt.datetime | str | None = None,
             warehouse: str | None = None) -> DataFrame:
    """The entry point: ``run`` into the given warehouse, or into a new one below the shared folder."""
    if step not in STEPS:
        raise ValueError(f"step must be one of {', '.join(STEPS)}, not {step!r}")
    return run(spark, source_dir, _warehouse(spark, warehouse).root, step, since, run_ts)


def compact(spark: SparkSession, warehouse: str, tables: tuple[str, ...] | None = None) -> DataFrame:
    """Compact raw tables (all by default): one current-version load each, older loads pruned.

    Dimension snapshots make raw grow by a full copy per run; compacting now and then keeps the
    mart stage's version collapse proportional to the data, not to the number of runs.
    """
    use_utc(spark)
    wh = Warehouse(spark, warehouse)
    done = []
    for name in tables or tuple(BY_NAME):
        spec = BY_NAME[name]
        load_id = wh.compact_raw(spec)
        done.append((name, load_id, wh.read_raw(spec).count()))
    return spark.createDataFrame(done, "table_name string, load_id string, rows bigint")


def parse_args(argv: list[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="strata", description="Load shop extracts into the warehouse.")
    parser.add_argument("--step", choices=STEPS, default="all")
    parser.add_argument("--since", default=None,
                        help="inclusive ISO cut-off, read as UTC; default: seven days before the run")
    parser.add_argument("--source", required=True, help="folder holding <table>.parquet extracts, or a jdbc: URL")
    parser.add_argument("--warehouse", required=True, help="warehouse root folder")
    parser.add_argument("--incremental", action="store_true",
                        help="rebuild only the mart months that the new loads can change")
    return parser.parse_args(argv)


def main(argv: list[str] | None = None) -> None:
    args = parse_args(argv)
    spark = SparkSession.builder.appName("strata").getOrCreate()
    report = run(spark, args.source, args.warehouse, args.step, args.since, incremental=args.incremental)
    report.show(truncate=False)
