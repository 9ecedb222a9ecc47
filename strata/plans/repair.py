"""Loads the events that increments missed.

An increment takes events by their own time. An event that reaches the source after the run that should have taken it,
or a session that closes after it was loaded open, stays as it was in raw. A repair compares raw with the whole source by id and
loads what differs; the marts then follow. It can run at any time and as often as wanted: what one repair loaded, the next finds in place.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions import columns as C
from strata.operators import ingest
from strata.operators.joins import JoinPolicy
from strata.operators.versions import latest_by_key
from strata.plans.pipeline import PARALLEL_LOADS, _concurrently, mart_stage_incremental
from strata.plans.warehouse import Warehouse
from strata.session import as_utc, use_utc, utc_now
from strata.tables import FACTS, GAME_SESSIONS, TableSpec

REPAIR = "repair"
MISSING, OUTDATED = "missing", "outdated"


def missed_events(spec: TableSpec, events: DataFrame, raw: DataFrame) -> DataFrame:
    """The events, in loaded form, that ``raw`` lacks or holds in another state; ``repair`` tells which.

    Only sessions change after they were made. For the other events the ids alone are compared, so nothing else of either side is read
    or shuffled until it is known what is missing. Copies count once. Events without an id can't be recognised and are left out.
    """
    ids = C.text_keys(events)
    events, raw = C.pack_keys(events.where(F.col("id").isNotNull()), ids), C.pack_keys(raw, ids)
    if spec is not GAME_SESSIONS:
        missing = events.select("id").distinct().join(raw.select("id").distinct(), "id", "left_anti")
        return C.unpack_keys(latest_by_key(events.join(missing, "id", "left_semi"), spec.name), ids).withColumn(REPAIR, F.lit(MISSING))
    state = F.struct(*[c for c in events.columns if c != "id"])
    held = latest_by_key(raw, spec.name).select("id", state.alias("_held"))
    compared = latest_by_key(events, spec.name).join(held, "id", "left")
    found = compared.where(F.col("_held").isNull() | (F.col("_held") != state)) \
        .withColumn(REPAIR, F.when(F.col("_held").isNull(), MISSING).otherwise(OUTDATED)).drop("_held")
    return C.unpack_keys(found, ids)


def repair_events(wh: Warehouse, source: Mapping[str, DataFrame], run_ts: dt.datetime | str | None = None,
                  policy: JoinPolicy = JoinPolicy(), parallel: int = PARALLEL_LOADS) -> DataFrame:
    """Load every missed event of ``source`` (all of its events, by table name) and bring the marts up to date.

    Returns one row per event table and month of the event with ``missing`` (ids that raw lacked) and ``outdated`` (ids in another state).
    """
    use_utc(wh.spark)
    run_ts = as_utc(run_ts) or utc_now()

    def load(spec: TableSpec) -> list[tuple]:
        found = missed_events(spec, ingest.batch(spec, source[spec.name], None), wh.read_raw(spec))
        wh.load_batch(spec, found, None, run_ts)
        # The staged batch still says what each row repairs. One row a month comes back.
        staged = wh.spark.read.parquet(wh.tmp_path(spec.name)).groupBy(C.month_key(spec.event_time).alias("month"))
        counts = staged.agg(F.count_if(F.col(REPAIR) == MISSING).alias(MISSING), F.count_if(F.col(REPAIR) == OUTDATED).alias(OUTDATED))
        return [(spec.name, *row) for row in counts.collect()]

    rows = [row for found in _concurrently([lambda s=spec: load(s) for spec in FACTS], parallel) for row in found]
    mart_stage_incremental(wh, run_ts, policy, parallel)
    return wh.spark.createDataFrame(rows, "table_name string, month int, missing bigint, outdated bigint")
