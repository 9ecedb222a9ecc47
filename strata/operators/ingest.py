"""Per-table loads: the projections that turn a source extract into staging and raw rows.

Each function is a pure ``DataFrame -> DataFrame`` projection of built-in expressions. Keys become
lower-case text, flags become 0/1, a few NULLs get the warehouse's sentinel values, and columns
the warehouse does not keep are left out. No row is dropped here; validation is a separate job.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions import columns as C
from strata.sources.files import Extracts, increment
from strata.tables import (DEVELOPERS, GAME_SESSIONS, GAMES, GENRES, LOADED_AT, PURCHASES, REVIEWS,
                           USERS, TableSpec)


def stage_genres(genres: DataFrame) -> DataFrame:
    """Genres unchanged: no trimming, case change or deduplication."""
    return genres.select("id", "name", "slug")


def stage_developers(developers: DataFrame) -> DataFrame:
    return developers.select(
        C.text_key("id").alias("id"),
        "name",
        C.or_empty("country").alias("country"),
        C.or_epoch("founded_at").alias("founded_at"),
    )


def stage_users(users: DataFrame) -> DataFrame:
    """Users without email and balance; a missing country becomes ''."""
    return users.select(
        C.text_key("id").alias("id"),
        "username",
        C.or_empty("country").alias("country"),
        "registered_at",
    )


def stage_games(games: DataFrame) -> DataFrame:
    """Every catalogue row, versions and inactive games included; the platform list kept as is."""
    return games.select(
        C.text_key("id").alias("id"),
        "title",
        C.text_key("developer_id").alias("developer_id"),
        "genre_id",
        "price",
        C.or_empty_list("platform").alias("platform"),
        C.flag_int("is_active").alias("is_active"),
        "updated_at",
    )


def stage_purchases(purchases: DataFrame) -> DataFrame:
    return purchases.select(
        C.text_key("id").alias("id"),
        C.text_key("user_id").alias("user_id"),
        C.text_key("game_id").alias("game_id"),
        "price_paid", "discount_pct", "currency", "purchased_at",
    )


def stage_reviews(reviews: DataFrame) -> DataFrame:
    """Reviews without the body; the thumb as 0/1."""
    return reviews.select(
        C.text_key("id").alias("id"),
        C.text_key("user_id").alias("user_id"),
        C.text_key("game_id").alias("game_id"),
        "rating",
        C.flag_int("is_positive").alias("is_positive"),
        "created_at",
    )


def stage_sessions(sessions: DataFrame) -> DataFrame:
    """Sessions with whole minutes played; an open session counts 0 and keeps a NULL end."""
    return sessions.select(
        C.text_key("id").alias("id"),
        C.text_key("user_id").alias("user_id"),
        C.text_key("game_id").alias("game_id"),
        "started_at",
        "ended_at",
        F.coalesce(C.session_minutes("started_at", "ended_at"), F.lit(0)).alias("duration_min"),
    )


STAGE = {
    GENRES.name: stage_genres,
    DEVELOPERS.name: stage_developers,
    USERS.name: stage_users,
    GAMES.name: stage_games,
    PURCHASES.name: stage_purchases,
    REVIEWS.name: stage_reviews,
    GAME_SESSIONS.name: stage_sessions,
}


def stamp(df: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Add the run's load time as the last column."""
    return df.withColumn(LOADED_AT, C.run_time(run_ts))


def batch(spec: TableSpec, source: DataFrame, since: dt.datetime | None) -> DataFrame:
    """The staged rows one run takes from a source table: whole for dimensions, else the increment."""
    if spec.is_fact:
        source = increment(source, spec.event_time, since)
    return STAGE[spec.name](source)


def raw_rows(spec: TableSpec, source: DataFrame, since: dt.datetime | None,
             run_ts: dt.datetime) -> DataFrame:
    """What one run appends to ``raw.<table>``."""
    return stamp(batch(spec, source, since), run_ts)


def load_genres(spark, source_dir: str, run_ts: dt.datetime | None = None,
                warehouse: str | None = None) -> DataFrame:
    """Append the genres snapshot to raw, stamped with the run time; returns the appended rows."""
    return _load_one(spark, source_dir, GENRES, None, run_ts, warehouse)


def load_developers(spark, source_dir: str, run_ts: dt.datetime | None = None,
                    warehouse: str | None = None) -> DataFrame:
    """Append the developers snapshot to raw; returns the appended rows."""
    return _load_one(spark, source_dir, DEVELOPERS, None, run_ts, warehouse)


def load_users(spark, source_dir: str, run_ts: dt.datetime | None = None,
               warehouse: str | None = None) -> DataFrame:
    """Append the users snapshot to raw, without email and balance; returns the appended rows."""
    return _load_one(spark, source_dir, USERS, None, run_ts, warehouse)


def load_games(spark, source_dir: str, run_ts: dt.datetime | None = None,
               warehouse: str | None = None) -> DataFrame:
    """Append the whole games catalogue to raw; returns the appended rows."""
    return _load_one(spark, source_dir, GAMES, None, run_ts, warehouse)


def load_purchases(spark, source_dir: str, since: dt.datetime | str | None = None,
                   run_ts: dt.datetime | None = None, warehouse: str | None = None) -> DataFrame:
    """Stage purchases made at or after ``since`` (all history when None), then append to raw."""
    return _load_one(spark, source_dir, PURCHASES, since, run_ts, warehouse)


def load_reviews(spark, source_dir: str, since: dt.datetime | str | None = None,
                 run_ts: dt.datetime | None = None, warehouse: str | None = None) -> DataFrame:
    """Stage reviews created at or after ``since`` (all history when None), then append to raw."""
    return _load_one(spark, source_dir, REVIEWS, since, run_ts, warehouse)


def load_sessions(spark, source_dir: str, since: dt.datetime | str | None = None,
                  run_ts: dt.datetime | None = None, warehouse: str | None = None) -> DataFrame:
    """Stage sessions started at or after ``since`` (all history when None), then append to raw."""
    return _load_one(spark, source_dir, GAME_SESSIONS, since, run_ts, warehouse)


def _load_one(spark, source_dir, spec, since, run_ts, warehouse=None) -> DataFrame:
    """Run one table's load into a warehouse and return what it appended to raw."""
    from strata.plans import warehouse as W
    from strata.session import as_utc, new_scratch_path, use_utc, utc_now

    use_utc(spark)
    run_ts = as_utc(run_ts) or utc_now()
    wh = W.Warehouse(spark, warehouse or new_scratch_path(spark, "warehouse"))
    source = Extracts(spark, source_dir)[spec.name]
    load = wh.load_table(spec, source, as_utc(since), run_ts)
    return wh.read_raw_load(spec, load.load_id)
