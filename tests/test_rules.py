"""Edge cases on small rows built here: rounding, loads, version rules, joins, marts, checks."""

import datetime as dt
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from helpers import ts, write_extracts
from strata.functions import columns as C
from strata.operators import ingest, quality
from strata.operators.joins import JoinPolicy, lookup
from strata.operators.marts import BUILDERS, build_fact_purchases, build_fact_sessions, game_numbers
from strata.operators.versions import current_events, current_stamps, latest_by_key
from strata.plans import pipeline
from strata.plans.views import FullLoad
from strata.plans.warehouse import Warehouse
from strata.tables import GAME_SESSIONS, GAMES, PURCHASES, BY_NAME

RUN = ts("2026-01-05 03:00:00")

U1 = "7e5a41c2-90bd-4c1f-8a37-2d6600f1a201"
U2 = "7e5a41c2-90bd-4c1f-8a37-2d6600f1a202"
G1 = "3c9f7b10-5d2e-47aa-b6e4-91c05e8d4301"
G2 = "3c9f7b10-5d2e-47aa-b6e4-91c05e8d4302"
D1 = "e84d2f66-1b7c-4f09-9d53-c07ab3295f01"


def shop(extra_purchases=(), extra_sessions=()):
    """A tiny shop, made up for the test, with a few odd rows: NULLs, upper-case keys, an orphan
    and a repeated copy."""
    return {
        "genres": [(1, "Puzzle", "puzzle"), (2, "Racing", "racing")],
        "developers": [(D1, "Tin Heron Works", None, None)],
        "users": [(U1, "moss_lantern", "lantern@example.org", "US", Decimal("61.30"), ts("2023-08-19 00:00:00")),
                  (U2.upper(), "quillfish", "quill@example.org", None, Decimal("0.00"), ts("2023-11-02 00:00:00"))],
        "games": [(G1, "Marble Orchard", D1, 1, Decimal("31.45"), None, ["linux"], True,
                   ts("2023-01-01 00:00:00"), ts("2023-01-01 00:00:00")),
                  (G2, "Kite Dispatch", D1.upper(), 99, Decimal("7.20"), None, None, None,
                   ts("2023-01-01 00:00:00"), ts("2023-01-01 00:00:00"))],
        "purchases": [("52ab8e04-c3d1-4b6f-a9e8-7f14d06c3901", U1, G1, Decimal("31.45"), 0, "USD",
                       ts("2024-02-11 17:42:00")),
                      ("52ab8e04-c3d1-4b6f-a9e8-7f14d06c3902", U2, G2.upper(), Decimal("7.20"), 10, "EUR",
                       ts("2024-02-29 23:59:59")),
                      ("52ab8e04-c3d1-4b6f-a9e8-7f14d06c3903", "n/a", G1, None, None, None,
                       ts("2024-03-01 00:00:00")),
                      ("52ab8e04-c3d1-4b6f-a9e8-7f14d06c3903", "n/a", G1, None, None, None,
                       ts("2024-03-01 00:00:00"))] + list(extra_purchases),
        "reviews": [],
        "game_sessions": [("9be6317d-08f4-4e52-b7ca-e35f91a80401", U1, G1, ts("2024-01-31 23:30:00"),
                           ts("2024-02-01 00:45:00"))] + list(extra_sessions),
    }


def test_session_minutes_round_half_away_from_zero(spark):
    start = ts("2024-01-01 00:00:00")
    seconds = [29, 29.2, 30, 89, 90, 150, -90, -29]
    rows = [(start, start + dt.timedelta(seconds=s)) for s in seconds] + [(start, None)]
    df = spark.createDataFrame(rows, "s timestamp, e timestamp")
    got = [r[0] for r in df.select(C.session_minutes("s", "e")).collect()]
    assert got == [0, 0, 1, 1, 2, 3, -2, 0, None]


def test_calendar_keys_in_utc(spark):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    df = spark.createDataFrame([(ts("2024-01-31 23:59:59.999999"),), (ts("2025-12-01 00:00:00"),)], "t timestamp")
    got = df.select(C.year_month("t"), C.month_key("t"), C.event_date("t")).collect()
    assert [tuple(r) for r in got] == [("2024-01", 202401, dt.date(2024, 1, 31)),
                                       ("2025-12", 202512, dt.date(2025, 12, 1))]


def test_loads_normalise_without_dropping(spark, scratch):
    folder = write_extracts(spark, scratch, shop())
    full = FullLoad(spark, folder, RUN)
    dev = full.raw["developers"].collect()[0]
    assert dev["country"] == "" and dev["founded_at"] == dt.date(1970, 1, 1)
    users = {r["id"]: r for r in full.raw["users"].collect()}
    assert set(users) == {U1, U2} and users[U2]["country"] == ""
    games = {r["id"]: r for r in full.raw["games"].collect()}
    assert games[G2]["platform"] == [] and games[G2]["is_active"] is None
    assert games[G2]["developer_id"] == D1 and games[G1]["is_active"] == 1
    assert full.raw["purchases"].count() == 4  # copies are loaded, not removed


def test_increment_is_inclusive_and_unbounded(spark, scratch):
    folder = write_extracts(spark, scratch, shop())
    src = spark.read.parquet(f"{folder}/purchases.parquet")
    batch = ingest.batch(PURCHASES, src, ts("2024-02-29 23:59:59"))
    assert batch.count() == 3
    assert ingest.batch(PURCHASES, src, ts("2030-01-01 00:00:00")).count() == 0


def test_packed_keys_come_back_unchanged_and_stay_different(spark):
    keys = [U1, U1.upper(), U1.replace("-", ""), U1 + "\n", "", "x", "sixteen letters!", "Ünï", "0" * 36, None]
    rows = spark.createDataFrame([(k,) for k in keys], "id string").withColumn("packed", C.pack_key("id"))
    got = rows.withColumn("back", C.unpack_key("packed")).collect()
    assert [r.back for r in got] == keys and len({r.packed and bytes(r.packed) for r in got}) == len(keys)
    assert len(got[0].packed) == 16


def test_warehouse_files_and_shuffles_keep_ids_small(spark, scratch):
    """Ids are random hexadecimal digits: 16 bytes of information in 36 characters."""
    import glob
    import os

    n, key = 20_000, lambda c: F.regexp_replace(F.md5(F.concat(F.lit(c), F.col("id").cast("string"))), "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-")
    rows = spark.range(n).select(key("p").alias("id"), key("u").alias("user_id"), key("g").alias("game_id"), F.lit(1).cast("decimal(8,2)").alias("price_paid"),
                                 F.lit(0).cast("smallint").alias("discount_pct"), F.lit("USD").alias("currency"), F.lit(RUN).cast("timestamp").alias("purchased_at"))
    wh = Warehouse(spark, f"{scratch}/w")
    wh.load_table(PURCHASES, rows, None, RUN)
    for layer in ("tmp", "raw"):
        assert sum(os.path.getsize(f) for f in glob.glob(f"{scratch}/w/{layer}/**/*.parquet", recursive=True)) < n * 3 * 25
    plan = latest_by_key(wh.read_raw(PURCHASES), "purchases")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Window") < plan.index("unhex")  # packed below the window, so before its shuffle


def test_latest_by_key_rules(spark):
    t1, t2 = ts("2026-01-01 00:00:00"), ts("2026-01-02 00:00:00")
    s, e1, e2 = ts("2025-01-01 10:00:00"), ts("2025-01-01 11:00:00"), ts("2025-01-01 12:00:00")
    rows = [("a", "u", "g", s, None, 0, t1), ("a", "u", "g", s, e1, 60, t1), ("a", "u", "g", s, e2, 120, t1),
            ("b", "u", "g", s, e1, 60, t1), ("b", "u", "g", s, None, 0, t2),
            ("c", "u", "g", s, e1, 60, t1), ("c", "u", "g", s, e1, 60, t1)]
    df = spark.createDataFrame(rows, GAME_SESSIONS.raw)
    got = {r["id"]: r for r in latest_by_key(df, "game_sessions").collect()}
    assert got["a"]["duration_min"] == 120  # closed beats open, then the later end
    assert got["b"]["ended_at"] is None  # the later load wins, even when open
    assert len(got) == 3
    games = spark.createDataFrame([
        ("x", "Old", "d", 1, Decimal("1.00"), [], 1, ts("2024-01-01 00:00:00"), t1),
        ("x", "New", "d", 1, Decimal("2.00"), [], 1, ts("2024-06-01 00:00:00"), t1)], GAMES.raw)
    assert latest_by_key(games, "games").collect()[0]["title"] == "New"


def test_current_events_move_only_rows_with_several_versions(spark):
    def session(key, load, ended):
        return (key, "u", "g", ts("2025-01-01 10:00"), ended, 0, ts(load))
    end, first, second = ts("2025-01-01 11:00"), "2025-02-01", "2025-02-02"
    again = [session(f"s{i}", load, end) for load in (first, second) for i in range(20)]
    cases = {
        "none twice": [session(f"s{i}", first, end) for i in range(20)],
        "a load repeated": again,
        "a load repeated in part": again + [session("old", first, None), session("old", first, end), session("new", second, None)],
        "no id": [session(None, first, None), session(None, second, end), session("a", first, end)],
    }
    for name, rows in cases.items():
        df = spark.createDataFrame(rows, GAME_SESSIONS.raw)
        want = sorted(latest_by_key(df, "game_sessions").collect(), key=str)
        for limit in (0, 100):
            got, cached = current_events(df, "game_sessions", limit)
            assert sorted(got.collect(), key=str) == want, name
            # Once the first load is known to be repeated whole, no id of the second has another version.
            assert cached.count() == {"none twice": 0, "a load repeated": 0}.get(name, cached.count())
            cached.unpersist()


def test_an_increment_moves_no_ids_of_the_load_before_it(spark):
    day = lambda load, ids: spark.range(*ids).select(F.col("id").cast("string").alias("id"), F.lit(load).alias("load"))
    months, week, next_week = day(1, (0, 100)), day(2, (90, 105)), day(3, (90, 110))
    stamps = lambda df: {load for load, in current_stamps(df, F.col("load")).select("load").distinct().collect()}
    increment = months.union(week)
    assert current_stamps(increment, F.col("load")) is increment
    assert stamps(increment.union(next_week)) == {1, 3}  # the second load was repeated whole
    assert stamps(week.union(day(3, (0, 100)))) == {2, 3}


def test_games_travel_as_numbers_and_keep_their_ids(spark, scratch):
    ids = spark.range(300_000).select(F.concat(F.lit("game-"), "id").alias("id"))
    clash = ids.groupBy(F.hash("id")).agg(F.sort_array(F.collect_list("id")).alias("ids")).where("size(ids) = 2").first()["ids"]
    known, made = [*clash, G1], ts("2023-01-01 00:00:00")
    sold = [*known, "unknown", None]
    tables = shop([(f"p{i}", U1, game, Decimal("1.00"), 0, "SEK", ts("2024-02-11 17:42:00")) for i, game in enumerate(sold)])
    tables["games"] = [(game, f"Title of {game}", D1, 1, Decimal("1.00"), None, None, True, made, made) for game in known]
    tables["users"] += [(f"user-{i}", f"user{i}", f"{i}@example.org", "SE", Decimal("0.00"), made) for i in range(4)]
    folder = write_extracts(spark, scratch, tables)
    assert [r["numbered"] for r in game_numbers(FullLoad(spark, folder, RUN).raw["games"]).collect()] == [G1]
    want = sorted(((game, f"Title of {game}" if game in known else "") for game in sold), key=str)
    for rows in (1_000_000, 3, 0):  # both lookups by broadcast, only that of games, and neither
        policy = JoinPolicy(broadcast_rows=rows)
        mart = BUILDERS["fact_purchases"](FullLoad(spark, folder, RUN, policy).current, RUN, policy, stored=True)
        assert sorted(map(tuple, mart.where("currency = 'SEK'").select("game_id", "game_title").collect()), key=str) == want


def test_ids_of_many_games_are_stored_once(spark, scratch):
    game = F.md5(F.pmod(F.xxhash64("id"), F.lit(30_000)).cast("string"))
    rows = spark.range(0, 120_000, 1, 1).select(F.col("id").cast("string").alias("id"), F.concat(game, F.lit("0000")).alias("game_id"))
    missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in PURCHASES.raw.fields if f.name not in rows.columns]
    wh = Warehouse(spark, scratch)
    wh.append_raw(PURCHASES, rows.select("*", *missing), "load")
    file, = Path(wh.raw_load_path("purchases", "load")).glob("*.parquet")
    group = pq.ParquetFile(file).metadata.row_group(0)
    size = next(c.total_compressed_size for c in map(group.column, range(group.num_columns)) if c.path_in_schema == "game_id")
    assert size < 1_000_000


def test_stored_marts_are_laid_out_while_rows_are_narrow(spark, scratch):
    write_extracts(spark, scratch, {})
    full = FullLoad(spark, scratch)
    plan = BUILDERS["fact_purchases"](full.current, full.run_ts, stored=True)._jdf.queryExecution().analyzed().toString().split("\n")
    moved = next(below for line, below in zip(plan, plan[1:]) if "RebalancePartitions" in line)
    assert "user_id" in moved and "game_title" not in moved and "year_month" not in moved
    assert "RebalancePartitions" not in full.fact_purchases._jdf.queryExecution().analyzed().toString()


def test_lookup_plans_agree(spark):
    fact = spark.createDataFrame([(k,) for k in ["a"] * 50 + ["b"] * 3 + ["z", None, None]], "k string")
    dim = spark.createDataFrame([("a", 1), ("b", 2)], "id string, v int")
    want = sorted(fact.join(dim, fact.k == dim.id, "left").select("k", "v").collect(), key=str)
    for policy in (JoinPolicy(), JoinPolicy(broadcast_rows=0, hot_share=0.5), JoinPolicy(broadcast_rows=0)):
        got = sorted(lookup(fact, dim, "k", policy=policy).select("k", "v").collect(), key=str)
        assert got == want


def test_marts_keep_orphans_and_current_attributes(spark, scratch):
    folder = write_extracts(spark, scratch, shop())
    full = FullLoad(spark, folder, RUN)
    fp = {r["price_paid"]: r for r in build_fact_purchases(full.current, RUN).collect()}
    assert len(fp) == 3  # two copies of one id collapse, orphans stay
    orphan = fp[None]
    assert orphan["user_country"] == "" and orphan["game_title"] == "Marble Orchard"
    eur = fp[Decimal("7.20")]
    assert eur["genre_name"] == "" and eur["platform"] == [] and eur["developer_name"] == "Tin Heron Works"
    assert eur["year_month"] == "2024-02" and eur["purchase_date"] == dt.date(2024, 2, 29)
    fs = build_fact_sessions(full.current, RUN).collect()[0]
    assert fs["session_date"] == dt.date(2024, 1, 31) and fs["year_month"] == "2024-01"
    assert fs["duration_min"] == 75


def test_runs_are_upserts_and_empty_batches_empty_staging(spark, scratch):
    folder = write_extracts(spark, f"{scratch}/src", shop())
    root = f"{scratch}/wh"
    pipeline.run(spark, folder, root, "all", "2024-01-01", RUN)
    first = sorted(map(tuple, Warehouse(spark, root).read_mart("fact_purchases").drop("_updated_at").collect()), key=str)
    audit = pipeline.run(spark, folder, root, "all", "2030-01-01", RUN + dt.timedelta(days=1))
    rows = {(r["layer"], r["table_name"]): r["rows_written"] for r in audit.collect()}
    assert rows[("tmp", "purchases")] == 0 and rows[("raw", "purchases")] == 0
    assert rows[("raw", "users")] == 2 and rows[("mart", "fact_purchases")] == 3
    wh = Warehouse(spark, root)
    assert wh.table_rows("tmp", PURCHASES) == 0 and wh.table_rows("raw", PURCHASES) == 4
    again = sorted(map(tuple, wh.read_mart("fact_purchases").drop("_updated_at").collect()), key=str)
    assert again == first
    assert {r[0] for r in wh.read_mart("fact_purchases").select("_updated_at").distinct().collect()} == \
        {(RUN + dt.timedelta(days=1)).replace(tzinfo=None)}


def test_bad_step_is_rejected(spark, scratch):
    folder = write_extracts(spark, scratch, shop())
    try:
        pipeline.full_run(spark, folder, step="everything")
    except ValueError as err:
        assert "step" in str(err)
    else:
        raise AssertionError("an unknown step must fail")


def test_checks_find_injected_violations(spark, scratch):
    bad = [("52ab8e04-c3d1-4b6f-a9e8-7f14d06c39%02d" % i, U1, G2, Decimal("1.00"), d, "USD",
            ts("2024-05-01 00:00:00")) for i, d in ((10, -1), (11, 0), (12, 100), (13, 101))]
    bad.append(("52ab8e04-c3d1-4b6f-a9e8-7f14d06c3920", U1, G1, Decimal("1000000.00"), 0, "USDX",
                ts("2024-05-02 00:00:00")))
    same = ts("2024-05-03 10:00:00")
    sessions = [("9be6317d-08f4-4e52-b7ca-e35f91a80402", U1, G1, same, same)]
    folder = write_extracts(spark, scratch, shop(bad, sessions))
    tables = {name: spark.read.parquet(f"{folder}/{name}.parquet") for name in BY_NAME}
    ranges = {(r["row_key"][-2:], r["value"]) for r in quality.check_range(tables).collect()}
    assert ranges == {("10", -1), ("13", 101)}
    assert quality.check_time_order(tables).count() == 1
    types = {r["rule"] for r in quality.check_type_bounds(tables).collect()}
    assert {"type:price_paid", "type:currency", "type:user_id"} <= types
    pairs = quality.check_unique_pair(tables).collect()
    assert {(r["table_name"], r["ids"]) for r in pairs} == {("purchases", 4), ("purchases", 2)}
    pk = {r["row_key"]: r["rows"] for r in quality.check_primary_key(tables).collect()}
    assert pk == {"52ab8e04-c3d1-4b6f-a9e8-7f14d06c3903": 2}
    fk = {(r["table_name"], r["rule"], r["value"]) for r in quality.check_foreign_key(tables).collect()}
    assert fk == {("games", "foreign_key:genre_id", "99"), ("purchases", "foreign_key:user_id", "n/a")}
    nn = {(r["table_name"], r["rule"]) for r in quality.check_not_null(tables).collect()}
    assert ("purchases", "not_null:currency") in nn and ("games", "not_null:platform") in nn
    assert ("developers", "not_null:country") not in nn


def test_defaults_fill_only_omitted_columns(spark):
    df = spark.createDataFrame([("p", "u", "g", Decimal("1.00"), None)],
                               "id string, user_id string, game_id string, price_paid decimal(12,2), "
                               "purchased_at timestamp")
    row = quality.apply_defaults(df, "purchases", RUN).collect()[0]
    assert row["discount_pct"] == 0 and row["currency"] == "USD" and row["purchased_at"] is None
    explicit = spark.createDataFrame([("p", None)], "id string, currency string")
    assert quality.apply_defaults(explicit, "purchases", RUN).collect()[0]["currency"] is None


def test_uuid_from_natural_key_repeats_and_separates(spark):
    s = ts("2024-01-01 00:00:00")
    rows = [("U", "g", s, None), ("u", "G", s, None), ("u", "g", s + dt.timedelta(microseconds=1), None),
            (None, "g", s, None), ("g", None, s, None)]
    df = spark.createDataFrame(rows, "user_id string, game_id string, started_at timestamp, ended_at timestamp")
    ids = [r["id"] for r in quality.assign_uuid(df, quality.session_natural_key()).collect()]
    assert ids[0] == ids[1] and len(set(ids)) == 4
    assert all(len(i) == 36 and i == i.lower() and i.count("-") == 4 for i in ids)
    again = [r["id"] for r in quality.assign_uuid(df, quality.session_natural_key()).collect()]
    assert again == ids


def test_serial_numbers_follow_binary_order(spark):
    cur = spark.createDataFrame([(3, "A", "a"), (7, "B", "b")], "id int, name string, slug string")
    new = spark.createDataFrame([("Zed", "Z"), ("alpha", "a-2"), ("Beta", "B")], "name string, slug string")
    got = [tuple(r) for r in quality.assign_serial(cur, new).collect()]
    assert got == [(3, "A", "a"), (7, "B", "b"), (8, "Beta", "B"), (9, "Zed", "Z"), (10, "alpha", "a-2")]


def test_compaction_keeps_marts_and_prunes_old_loads(spark, scratch):
    folder = write_extracts(spark, f"{scratch}/src", shop())
    root = f"{scratch}/wh"
    for day in range(3):
        pipeline.run(spark, folder, root, "raw", "2024-01-01", RUN + dt.timedelta(days=day))
    wh = Warehouse(spark, root)
    before = {name: sorted(map(tuple, pipeline.current_raw(wh)[name].collect()), key=repr)
              for name in ("users", "purchases", "game_sessions")}
    pipeline.compact(spark, root)
    after = pipeline.current_raw(Warehouse(spark, root))
    for name, rows in before.items():
        assert sorted(map(tuple, after[name].collect()), key=repr) == rows
    users = Warehouse(spark, root).read_raw(BY_NAME["users"])
    assert users.count() == 2  # one compacted copy instead of three snapshots
    plan = users._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "_load_id" in plan.split("PartitionFilters")[1][:200]
    pipeline.run(spark, folder, root, "all", "2024-01-01", RUN + dt.timedelta(days=5))
    assert Warehouse(spark, root).read_raw(BY_NAME["users"]).count() == 4
    assert Warehouse(spark, root).read_mart("fact_purchases").count() == 3


def test_reports_read_the_same_from_a_stored_warehouse(spark, scratch):
    from strata.operators import players, sales

    folder = write_extracts(spark, f"{scratch}/src", shop())
    root = f"{scratch}/wh"
    pipeline.run(spark, folder, root, "all", "2024-01-01", RUN)
    for job in (sales.report_sales_month_genre, sales.revenue_cube_month_genre_country,
                players.report_sessions, players.first_purchase_per_user):
        view = sorted(map(tuple, job(spark, folder).collect()), key=repr)
        stored = sorted(map(tuple, job(spark, folder, warehouse=root).collect()), key=repr)
        assert view == stored, job.__name__


def test_typed_read_names_missing_and_mistyped_columns(spark, scratch):
    import pytest

    from strata.sources.files import SchemaMismatch, read_extract

    folder = write_extracts(spark, f"{scratch}/ok", shop())
    extra = spark.read.parquet(f"{folder}/genres.parquet").withColumn("note", C.empty_platforms())
    extra.write.parquet(f"{scratch}/extra/genres.parquet")
    assert read_extract(spark, f"{scratch}/extra", "genres").columns == ["id", "name", "slug"]
    spark.read.parquet(f"{folder}/reviews.parquet").drop("rating").write.parquet(f"{scratch}/missing/reviews.parquet")
    with pytest.raises(SchemaMismatch, match=r"reviews\.rating"):
        read_extract(spark, f"{scratch}/missing", "reviews")
    bad = spark.read.parquet(f"{folder}/purchases.parquet").withColumn("price_paid", C.col("currency"))
    bad.write.parquet(f"{scratch}/mistyped/purchases.parquet")
    with pytest.raises(SchemaMismatch, match=r"purchases\.price_paid"):
        read_extract(spark, f"{scratch}/mistyped", "purchases")


def test_incremental_marts_equal_a_full_rebuild(spark, data_dir, scratch):
    from pyspark.sql import functions as F

    from strata.sources.files import Extracts

    folder = f"{data_dir}/sf0.001"
    root = f"{scratch}/wh"
    pipeline.run(spark, folder, root, "all", "2024-01-01", RUN)
    ex = Extracts(spark, folder)
    # made-up edits for the test: a few users move country, one game is renamed
    edited = {name: ex[name] for name in BY_NAME}
    edited["users"] = ex["users"].withColumn(
        "country", F.when(F.lower("id").startswith("0"), F.lit("ZZ")).otherwise(F.col("country")))
    first_game = ex["games"].select(F.min(F.lower("id"))).first()[0]
    edited["games"] = ex["games"].withColumn(
        "title", F.when(F.lower("id") == first_game, F.lit("Renamed")).otherwise(F.col("title")))
    wh = Warehouse(spark, root)
    later = RUN + dt.timedelta(days=1)
    pipeline.raw_stage(spark, edited, wh, ts("2025-12-01 00:00:00"), later)
    months = pipeline.mart_stage_incremental(wh, later)
    everything = sorted(r[0] for r in wh.read_mart("fact_sessions", with_month=True)
                        .select("_month").distinct().collect())
    assert 202512 in months["fact_sessions"] and set(months["fact_sessions"]) <= set(everything)
    got = {name: sorted(map(tuple, Warehouse(spark, root).read_mart(name).drop("_updated_at").collect()), key=repr)
           for name in ("fact_purchases", "fact_reviews", "fact_sessions")}
    pipeline.mart_stage(Warehouse(spark, root), later + dt.timedelta(hours=1))
    for name, rows in got.items():
        want = sorted(map(tuple, Warehouse(spark, root).read_mart(name).drop("_updated_at").collect()), key=repr)
        assert rows == want, name
    # a second incremental stage with no new loads rebuilds nothing
    again = pipeline.mart_stage_incremental(Warehouse(spark, root), later + dt.timedelta(hours=2))
    assert all(not ms for ms in again.values())
    # unchanged dimensions and a December increment: only December is rebuilt
    third = later + dt.timedelta(days=1)
    pipeline.raw_stage(spark, edited, Warehouse(spark, root), ts("2025-12-01 00:00:00"), third)
    only = pipeline.mart_stage_incremental(Warehouse(spark, root), third)
    assert only == {"fact_purchases": [202512], "fact_reviews": [202512], "fact_sessions": [202512]}
    final = Warehouse(spark, root)
    rebuilt = {name: sorted(map(tuple, final.read_mart(name).drop("_updated_at").collect()), key=repr)
               for name in ("fact_purchases", "fact_sessions")}
    pipeline.mart_stage(final, third + dt.timedelta(hours=1))
    for name, rows in rebuilt.items():
        assert rows == sorted(map(tuple, Warehouse(spark, root).read_mart(name).drop("_updated_at").collect()), key=repr)


def test_salting_spreads_a_hot_key(spark):
    from pyspark.sql import functions as F

    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # keep the planned partitions visible
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for a dimension too big to broadcast
    try:
        # made up for the test: one key holds nine tenths of the fact rows
        fact = spark.range(20000).select(
            F.when(F.col("id") % 10 < 9, F.lit("hot")).otherwise(F.concat(F.lit("k"), F.col("id") % 50)).alias("k"),
            F.col("id").alias("n"))
        dim = spark.createDataFrame([("hot", 1)] + [(f"k{i}", i) for i in range(50)], "id string, v int")
        policy = JoinPolicy(broadcast_rows=0, salt_buckets=32)
        joined = lookup(fact, dim, "k", policy=policy)
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "_salt" in plan.split("SortMergeJoin")[1][:200]
        sizes = [r[1] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
        assert max(sizes) < 0.25 * sum(sizes)
        assert joined.count() == 20000 and joined.where(F.col("v").isNull()).count() == 0
        plain = fact.join(dim, fact.k == dim.id, "left")
        unsalted = [r[1] for r in plain.groupBy(F.spark_partition_id()).count().collect()]
        assert max(unsalted) >= 0.9 * sum(unsalted)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_command_line_arguments():
    import pytest

    args = pipeline.parse_args(["--source", "s", "--warehouse", "w"])
    assert (args.step, args.since, args.incremental) == ("all", None, False)
    args = pipeline.parse_args(["--step", "mart", "--since", "2025-12-01T00:00:00", "--incremental",
                                "--source", "s", "--warehouse", "w"])
    assert (args.step, args.since, args.incremental) == ("mart", "2025-12-01T00:00:00", True)
    with pytest.raises(SystemExit):
        pipeline.parse_args(["--step", "everything", "--source", "s", "--warehouse", "w"])
    run_ts = ts("2026-01-05 03:00:00")
    assert pipeline.resolve_since(None, run_ts) == run_ts - dt.timedelta(days=7)
    assert pipeline.resolve_since("2025-12-01", run_ts) == ts("2025-12-01 00:00:00")
    assert pipeline.resolve_since(pipeline.ALL_HISTORY, run_ts) is None


def test_a_column_missing_from_one_part_only_is_an_error(spark, sf01, scratch):
    import pytest

    from strata.sources.files import SchemaMismatch, read_extract

    whole = spark.read.parquet(f"{sf01}/reviews.parquet")
    for rows in (whole.limit(20), whole.limit(10).drop("rating"), whole.limit(20)):
        rows.coalesce(1).write.mode("append").parquet(f"{scratch}/reviews.parquet")
    with pytest.raises(SchemaMismatch, match=r"reviews\.rating"):
        read_extract(spark, scratch, "reviews")
