"""Raw layers that only grow, and mart stages that are stopped and run again."""

import datetime as dt
import uuid

import pytest

from helpers import ts, write_extracts
from strata.plans import pipeline
from strata.plans.warehouse import Warehouse
from strata.sources.files import Extracts, SchemaMismatch
from strata.sources.jdbc import Database
from strata.tables import GAME_SESSIONS, PURCHASES
from test_rules import RUN, shop

MARTS = ("fact_purchases", "fact_reviews", "fact_sessions")


def contents(wh):
    return {m: sorted(map(str, wh.read_mart(m).drop("_updated_at").collect())) for m in MARTS}


def test_loads_never_replace_or_hide_each_other(spark, scratch):
    folder, wh = write_extracts(spark, f"{scratch}/src", shop()), Warehouse(spark, f"{scratch}/wh")
    pipeline.run(spark, folder, wh.root, "raw", "2024-01-01", RUN)
    pipeline.run(spark, folder, wh.root, "raw", "2024-03-01", RUN)
    assert wh.read_raw(PURCHASES).count() == 4 + 2
    wh.append_raw(GAME_SESSIONS, wh.read_raw(GAME_SESSIONS), "sessions-stream-0000000000")
    pipeline.compact(spark, wh.root)
    assert wh.read_raw(PURCHASES).count() == 3 and wh.read_raw(GAME_SESSIONS).count() == 1
    pipeline.run(spark, folder, wh.root, "raw", "2024-01-01", RUN - dt.timedelta(days=9))
    assert wh.read_raw(PURCHASES).count() == 3 + 4 and wh.read_raw(GAME_SESSIONS).count() == 2
    pipeline.compact(spark, wh.root)
    assert wh.read_raw(PURCHASES).count() == 3


@pytest.mark.parametrize("incremental", [False, True])
@pytest.mark.parametrize("stop", ["write_mart_files", "register_mart"])
def test_a_stopped_mart_stage_is_completed_by_the_next(spark, scratch, monkeypatch, incremental, stop):
    first = shop()
    later = first | {"users": [(*u[:3], "PT", *u[4:]) for u in first["users"]]}
    root = f"{scratch}/wh"
    pipeline.run(spark, write_extracts(spark, f"{scratch}/a", first), root, "all", "2024-01-01", RUN)
    folder, calls = write_extracts(spark, f"{scratch}/b", later), []
    real = getattr(Warehouse, stop)

    def failing(self, mart, *args, **kwargs):
        calls.append(mart)
        if len(calls) == 2:
            raise OSError("stopped")
        return real(self, mart, *args, **kwargs)

    monkeypatch.setattr(Warehouse, stop, failing)
    with pytest.raises(OSError):
        pipeline.run(spark, folder, root, "all", "2024-01-01", RUN + dt.timedelta(days=1), incremental=incremental)
    monkeypatch.undo()
    pipeline.run(spark, folder, root, "mart", run_ts=RUN + dt.timedelta(days=2), incremental=incremental)
    found = contents(Warehouse(spark, root))
    pipeline.run(spark, folder, f"{scratch}/whole", "all", "2024-01-01", RUN)
    assert found == contents(Warehouse(spark, f"{scratch}/whole")) and "PT" in str(found["fact_sessions"])


def test_a_bad_extract_stops_the_run_before_any_write(spark, scratch):
    folder = write_extracts(spark, scratch, shop())
    spark.createDataFrame([("x",)], "id string").write.mode("overwrite").parquet(f"{folder}/reviews.parquet")
    with pytest.raises(SchemaMismatch):
        pipeline.run(spark, folder, f"{scratch}/wh", "raw", "2024-01-01", ts("2026-01-05 03:00:00"))
    assert Warehouse(spark, f"{scratch}/wh").read_raw(PURCHASES).count() == 0


def test_a_run_from_a_database_equals_one_from_files_and_logs_its_loads(spark, scratch):
    folder = write_extracts(spark, f"{scratch}/src", shop())
    files, url = Extracts(spark, folder), f"jdbc:derby:memory:w{uuid.uuid4().hex[:8]};create=true"
    names = ("genres", "developers", "users", "purchases", "reviews", "game_sessions")
    for name in names:
        files[name].write.format("jdbc").options(url=url, dbtable=name).save()
    since = ts("2024-03-01 00:00:00")
    for start in (None, since):
        one, two = Warehouse(spark, f"{scratch}/files-{start is None}"), Warehouse(spark, f"{scratch}/database-{start is None}")
        database = Database(spark, url, start, RUN, 3)
        # This embedded database has no arrays, so games, which list their platforms, come from a file.
        tables = {name: database[name] for name in names} | {"games": files["games"]}
        want = pipeline.raw_stage(spark, files, one, start, RUN)
        assert pipeline.raw_stage(spark, tables, two, start, RUN) == want
        pipeline.mart_stage(one, RUN)
        pipeline.mart_stage(two, RUN)
        assert contents(one) == contents(two)
        logged = sorted((r.layer, r.table_name, r.rows_written) for r in two.read_load_log().collect())
        assert logged == sorted([w[:3] for w in want] + [("mart", m, len(rows)) for m, rows in contents(two).items()])
