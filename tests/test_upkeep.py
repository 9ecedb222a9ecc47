"""Keeping a warehouse right over time: the load log, repairs, erased accounts, live marts and loads from a database.

All rows are made up for the tests.
"""

import datetime as dt
import glob
import uuid

import pytest
from pyspark.sql import functions as F

from helpers import ts, write_extracts
from strata.plans import pipeline
from strata.plans.erasure import deleted_accounts, erase_accounts
from strata.plans.repair import repair_events
from strata.plans.warehouse import Warehouse
from strata.sources.files import Extracts
from strata.sources.jdbc import Database
from strata.streaming import live
from strata.tables import ALL_TABLES, DIMENSIONS, GAME_SESSIONS, PURCHASES, USERS
from test_rules import G1, RUN, U1, U2, shop
from test_warehouse import contents

DAY = dt.timedelta(days=1)
START = ts("2024-05-01 10:00:00")


def written(wh):
    return {(r.run_ts, r.layer, r.table_name): (r.since, r.rows_written)
            for r in wh.read_load_log().select(F.date_format("run_ts", "dd").alias("run_ts"), F.date_format("since", "yyyy-MM-dd").alias("since"), "layer", "table_name", "rows_written").collect()}


def test_every_write_is_logged_and_a_stopped_run_leaves_its_finished_tables(spark, scratch, monkeypatch):
    folder, wh = write_extracts(spark, f"{scratch}/src", shop()), Warehouse(spark, f"{scratch}/wh")
    pipeline.run(spark, folder, wh.root, "all", "2024-01-01", RUN)
    first = written(wh)
    assert len(first) == wh.read_load_log().count() == 13
    assert first["05", "raw", "purchases"] == ("2024-01-01", 4) and first["05", "mart", "fact_purchases"] == ("2024-01-01", 3)
    real = Warehouse.append_raw

    def failing(self, spec, *args):
        if spec.name == "reviews":
            raise OSError("stopped")
        return real(self, spec, *args)

    monkeypatch.setattr(Warehouse, "append_raw", failing)
    with pytest.raises(OSError):
        pipeline.run(spark, folder, wh.root, "all", "2025-01-01", RUN + DAY)
    monkeypatch.undo()
    second = {k[1:]: v for k, v in written(wh).items() if k[0] == "06"}
    assert ("tmp", "reviews") in second and ("raw", "reviews") not in second and not any(layer == "mart" for layer, _ in second)
    assert second["raw", "purchases"] == ("2025-01-01", 0) and {k: v for k, v in written(wh).items() if k[0] == "05"} == first
    for spec in ALL_TABLES:
        held = {r[0]: r[1] for r in wh.read_raw(spec).groupBy(F.date_format("_loaded_at", "dd")).count().collect()}
        assert held.get("05", 0) == first["05", "raw", spec.name][1]


def sale(number, user=U1, at=START, price=None):
    return (f"AB{number:06d}-0000-4000-8000-000000000000", user, G1, price, 0, "USD", at)


def session(number, end, start=START, user=U1):
    return (f"cd{number:06d}-0000-4000-8000-000000000000", user, G1, start, end)


def test_repair_loads_what_is_missing_or_changed_and_nothing_else(spark, scratch):
    open_then = shop([sale(1)], [session(1, None), session(2, START + DAY), session(3, None)])
    now = shop([sale(1), sale(1), sale(2, at=START - 300 * DAY), sale(2, at=START - 300 * DAY), sale(3, at=ts("2025-12-30 00:00:00"))],
               [session(1, None), session(1, START + DAY), session(2, START + DAY), session(3, None), session(4, None, START - 40 * DAY)])
    wh = Warehouse(spark, f"{scratch}/wh")
    pipeline.run(spark, write_extracts(spark, f"{scratch}/a", open_then), wh.root, "all", "all", RUN)
    source = Extracts(spark, write_extracts(spark, f"{scratch}/b", now))
    found = sorted(tuple(r) for r in repair_events(wh, source, RUN + DAY).collect())
    assert found == [("game_sessions", 202403, 1, 0), ("game_sessions", 202405, 0, 1), ("purchases", 202307, 1, 0), ("purchases", 202512, 1, 0)]
    pipeline.run(spark, source.folder, f"{scratch}/whole", "all", "all", RUN)
    assert contents(wh) == contents(Warehouse(spark, f"{scratch}/whole"))
    rows = wh.read_raw(GAME_SESSIONS).count()
    assert repair_events(wh, source, RUN + 2 * DAY).count() == 0 and wh.read_raw(GAME_SESSIONS).count() == rows


def everything_in(folder):
    """The text of all values in all data files, in lower case."""
    import pyarrow.parquet as pq
    return "\n".join(str(pq.ParquetFile(f).read().to_pylist()) for f in glob.glob(f"{folder}/**/*.parquet", recursive=True)).lower()


def test_erased_accounts_leave_no_trace_but_their_events(spark, scratch):
    before = shop([sale(1, U2.upper()), sale(2, U1)], [session(1, None, user=U2)])
    folder, wh = write_extracts(spark, f"{scratch}/src", before), Warehouse(spark, f"{scratch}/wh")
    pipeline.run(spark, folder, wh.root, "all", "2024-01-01", RUN)
    pipeline.run(spark, folder, wh.root, "all", "2024-02-15", RUN + DAY)
    users = Extracts(spark, folder)["users"]
    gone = deleted_accounts(users, users.where(F.lower("id") != U2))
    assert [r.id for r in gone.collect()] == [U2]
    report = {r[:2]: r[2:] for r in map(tuple, erase_accounts(wh, gone, f"{scratch}/new", RUN + 2 * DAY).collect())}
    assert report["raw", "users"] == (2, 2) and report["raw", "purchases"] == (4, 11) and report["tmp", "purchases"] == (2, 5)
    assert report["mart", "fact_purchases"] == (2, 5) and report["mart", "fact_sessions"] == (1, 2) and report["mart", "fact_reviews"] == (0, 0)
    assert U2 in everything_in(wh.root) and U2 not in everything_in(f"{scratch}/new") and U1 in everything_in(f"{scratch}/new")
    new = Warehouse(spark, f"{scratch}/new")
    total = lambda w: w.read_mart("fact_purchases").agg(F.sum("price_paid"), F.count("*")).first()
    assert total(new) == total(wh) and new.read_load_log().count() == wh.read_load_log().count()
    erased = contents(new)
    pipeline.mart_stage(new, RUN + 3 * DAY)
    assert contents(new) == erased
    assert pipeline.mart_stage_incremental(new, RUN + 4 * DAY) == {"fact_purchases": [], "fact_reviews": [], "fact_sessions": []}
    again = erase_accounts(new, gone, f"{scratch}/newer", RUN + 5 * DAY).collect()
    assert len(again) == 10 and all(r.changed == 0 for r in again)
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        erase_accounts(wh, gone, f"{scratch}/new")


def test_live_marts_equal_one_load_whatever_the_files(spark, scratch):
    whole = shop([sale(1), sale(2, at=START - 300 * DAY), sale(3, U2)], [session(1, START + DAY), session(1, None), session(2, None), session(2, START + DAY / 2)])
    moved = whole | {"users": [(*u[:3], "PT", *u[4:]) for u in whole["users"]]}
    wh, events = Warehouse(spark, f"{scratch}/wh"), ("purchases", "game_sessions")
    files = {name: Extracts(spark, write_extracts(spark, f"{scratch}/{name}", side)) for name, side in (("first", whole), ("later", moved))}
    pipeline.raw_stage(spark, files["first"], wh, None, RUN, specs=DIMENSIONS)

    def land(part):
        for name in events:
            rows = whole[name][part]
            for i, row in enumerate(rows):
                spark.createDataFrame([row], files["first"][name].schema).coalesce(1).write.parquet(f"{scratch}/landing/{name}/{part.start}-{i}")
        for query in live.start_live_marts(spark, {name: f"{scratch}/landing/{name}/*" for name in events}, wh.root, f"{scratch}/progress"):
            query.awaitTermination()

    land(slice(0, 4))
    assert wh.read_mart("fact_purchases").where("user_country = 'US'").count() == 1
    pipeline.raw_stage(spark, files["later"], wh, None, RUN + DAY, specs=(USERS,))
    land(slice(4, None))
    assert wh.read_raw(PURCHASES).count() == len(whole["purchases"]) and wh.read_raw(GAME_SESSIONS).count() == len(whole["game_sessions"])
    pipeline.run(spark, files["later"].folder, f"{scratch}/whole", "all", "all", RUN)
    want = contents(Warehouse(spark, f"{scratch}/whole"))
    assert {m: x for m, x in contents(wh).items() if m != "fact_reviews"} == {m: x for m, x in want.items() if m != "fact_reviews"}


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_a_database_gives_the_same_raw_tables_in_any_time_zone(spark, scratch, zone):
    """Among the times are some that New York's clocks show twice. One that they skip isn't: this embedded database itself writes it an hour later."""
    odd_times = [ts("2024-03-10 07:00:00.123456"), ts("2024-11-03 01:30:00"), ts("2024-11-03 05:30:00"), ts("2024-11-03 06:30:00.000001")]
    rows = shop([sale(i, at=at) for i, at in enumerate(odd_times, 1)], [session(i, at + DAY / 24, at) for i, at in enumerate(odd_times, 1)])
    rows["users"].append(("6", " Ünï 漢字 ", "", "", None, odd_times[0]))
    files, url = Extracts(spark, write_extracts(spark, f"{scratch}/src", rows)), f"jdbc:derby:memory:w{uuid.uuid4().hex[:8]};create=true"
    for spec in ALL_TABLES:
        table = files[spec.name]
        # This embedded database has no lists, so they are stored as text.
        lists = {c: F.to_json(c) for c, kind in table.dtypes if kind.startswith("array")}
        table.withColumns(lists).write.format("jdbc").options(url=url, dbtable=spec.name).save()
    zones = spark._jvm.java.util.TimeZone
    before, since = zones.getDefault(), odd_times[0]
    zones.setDefault(zones.getTimeZone(zone))
    try:
        for start in (None, since):
            one, two = Warehouse(spark, f"{scratch}/files-{start is None}"), Warehouse(spark, f"{scratch}/database-{start is None}")
            want = pipeline.raw_stage(spark, files, one, start, RUN)
            assert pipeline.raw_stage(spark, Database(spark, url, start, None, 3), two, start, RUN) == want
            for spec in ALL_TABLES:
                held = lambda wh: sorted(map(str, wh.read_raw(spec).withColumns({c: F.unix_micros(c) for c, kind in spec_times(spec)}).collect()))
                assert held(one) == held(two), spec.name
    finally:
        zones.setDefault(before)


def spec_times(spec):
    return [(f.name, "timestamp") for f in spec.raw.fields if f.dataType.typeName() == "timestamp"]
