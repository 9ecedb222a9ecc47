"""The three wide fact marts: every event with the attributes reports need, so reports need no joins.

Inputs are the raw tables collapsed to their current version per id (``latest_by_key``), so a
dimension loaded many times never multiplies a fact row, and marts show current attributes.
Unmatched users, games, genres and developers give ``''`` for text and ``[]`` for platforms.
The game's genre and developer are joined onto the (small) game dimension first, so each fact
table takes exactly two lookups: users and games.

A mart that is going to be stored has its rows brought together by month. That happens as soon as no lookup needs a shuffle any more, while
rows are still narrow: titles, names and everything else that follows from a row are added afterwards.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions import columns as C
from strata.operators.joins import JoinPolicy, check_broadcast, fits_broadcast, lookup
from strata.tables import FACT_PURCHASES, FACT_REVIEWS, FACT_SESSIONS, MONTH, UPDATED_AT


def user_attributes(users: DataFrame) -> DataFrame:
    return users.select("id", F.col("country").alias("user_country"))


def genre_names(genres: DataFrame) -> DataFrame:
    return genres.select("id", F.col("name").alias("genre_name"))


def developer_names(developers: DataFrame) -> DataFrame:
    return developers.select("id", F.col("name").alias("developer_name"))


def game_attributes(games: DataFrame, genres: DataFrame, developers: DataFrame | None,
                    policy: JoinPolicy = JoinPolicy()) -> DataFrame:
    """Current games with their genre and developer names: the snowflake's second hop."""
    g = games.select("id", F.col("title").alias("game_title"), "genre_id", "developer_id", "platform")
    g = lookup(g, genres, "genre_id", policy=policy)
    cols = ["id", "game_title", "genre_name", "platform"]
    if developers is not None:
        g = lookup(g, developers, "developer_id", policy=policy)
        cols.insert(3, "developer_name")
    return g.select(*cols)


def _dimensions(current: dict[str, DataFrame], policy: JoinPolicy) -> tuple[DataFrame, DataFrame]:
    """User and game attributes, built once per set of current tables and shared by all marts."""
    cached = getattr(current, "_shared_dimensions", None)
    if cached is None:
        bound = getattr(current, "bound", lambda name: current[name])
        users = user_attributes(current["users"])
        genres, developers = genre_names(current["genres"]), developer_names(current["developers"])
        games_cur = current["games"]
        check_broadcast([(users, bound("users")), (genres, bound("genres")),
                         (developers, bound("developers"))], policy.broadcast_rows)
        games = game_attributes(games_cur, genres, developers, policy)
        # left joins to one row per key never add rows, so the raw game rows bound the attributes
        check_broadcast([(games, bound("games"))], policy.broadcast_rows)
        cached = (users, games)
        try:
            current._shared_dimensions = cached
        except AttributeError:  # a plain dict: nothing to attach the cache to
            pass
    return cached


def by_month(rows: DataFrame, date_col: str) -> DataFrame:
    """The same rows, those of a month together in tasks of an even size; adaptive execution splits a large month."""
    ids = C.text_keys(rows)
    packed = C.pack_keys(rows.withColumn(MONTH, C.month_key(date_col)), ids)
    return C.unpack_keys(packed.hint("rebalance", MONTH).drop(MONTH), ids)


def game_numbers(games: DataFrame) -> DataFrame:
    """A number of four bytes for each game id; the few ids whose numbers clash have none."""
    numbers = games.groupBy(F.hash("id").alias("game_no")).agg(F.min("id").alias("numbered"), F.max("id").alias("last"))
    return numbers.where("numbered = last").drop("last")


def _enrich(fact: DataFrame, table: str, current: dict[str, DataFrame], with_developer: bool,
            policy: JoinPolicy, month_of: str | None = None) -> DataFrame:
    """Add user and game attributes; hot keys are looked for in the fact's uncollapsed input.

    ``month_of`` names the date by whose months the rows are brought together. Until then, ids of games travel as numbers if all tasks can know them.
    """
    users, games = _dimensions(current, policy)
    bound = getattr(current, "bound", lambda name: current[name])
    keys, numbers = bound(table), None
    small = lambda dim: fits_broadcast(dim[1], policy.broadcast_rows)
    out = fact
    if month_of and small(("game_id", games)):
        numbers = F.broadcast(game_numbers(bound("games")))
        out = out.join(numbers, F.col("game_id") == F.col("numbered"), "left") \
            .withColumn("game_id", F.when(F.col("numbered").isNull(), F.col("game_id"))).drop("numbered")
    for dim in sorted((("user_id", users), ("game_id", games)), key=small):  # those that need a shuffle come first
        if month_of and small(dim):
            out, month_of = by_month(out, month_of), None
            if numbers is not None:
                out = out.join(numbers, "game_no", "left").withColumn("game_id", F.coalesce("numbered", "game_id")).drop("game_no", "numbered")
        out = lookup(out, dim[1], dim[0], policy=policy, key_source=keys)
    out = by_month(out, month_of) if month_of else out
    return out if with_developer else out.drop("developer_name")


def build_fact_purchases(current: dict[str, DataFrame], run_ts: dt.datetime,
                         policy: JoinPolicy = JoinPolicy(), stored: bool = False) -> DataFrame:
    """One row per current purchase id with date, month, country, title, genre, developer, platforms."""
    p = current["purchases"].select("user_id", "game_id", "price_paid", "discount_pct", "currency",
                                    C.event_date("purchased_at").alias("purchase_date"))
    e = _enrich(p, "purchases", current, True, policy, "purchase_date" if stored else None)
    out = e.select(
        "purchase_date",
        C.year_month("purchase_date").alias("year_month"),
        "user_id",
        C.or_empty("user_country").alias("user_country"),
        "game_id",
        C.or_empty("game_title").alias("game_title"),
        C.or_empty("genre_name").alias("genre_name"),
        C.or_empty("developer_name").alias("developer_name"),
        C.or_empty_list("platform").alias("platform"),
        "price_paid", "discount_pct", "currency",
        C.run_time(run_ts).alias(UPDATED_AT),
    )
    return out.select([F.col(f.name).cast(f.dataType) for f in FACT_PURCHASES.fields])


def build_fact_reviews(current: dict[str, DataFrame], run_ts: dt.datetime,
                       policy: JoinPolicy = JoinPolicy(), stored: bool = False) -> DataFrame:
    """One row per current review id; the game comes before the user in this mart."""
    r = current["reviews"].select("user_id", "game_id", "rating", "is_positive",
                                  C.event_date("created_at").alias("review_date"))
    e = _enrich(r, "reviews", current, False, policy, "review_date" if stored else None)
    out = e.select(
        "review_date",
        "game_id",
        C.or_empty("game_title").alias("game_title"),
        C.or_empty("genre_name").alias("genre_name"),
        "user_id",
        C.or_empty("user_country").alias("user_country"),
        "rating", "is_positive",
        C.run_time(run_ts).alias(UPDATED_AT),
    )
    return out.select([F.col(f.name).cast(f.dataType) for f in FACT_REVIEWS.fields])


def build_fact_sessions(current: dict[str, DataFrame], run_ts: dt.datetime,
                        policy: JoinPolicy = JoinPolicy(), stored: bool = False) -> DataFrame:
    """One row per current session id; a session belongs wholly to the day and month it started."""
    s = current["game_sessions"].select("user_id", "game_id", C.event_date("started_at").alias("session_date"),
                                        "duration_min")
    e = _enrich(s, "game_sessions", current, False, policy, "session_date" if stored else None)
    out = e.select(
        "session_date",
        C.year_month("session_date").alias("year_month"),
        "user_id",
        C.or_empty("user_country").alias("user_country"),
        "game_id",
        C.or_empty("game_title").alias("game_title"),
        C.or_empty("genre_name").alias("genre_name"),
        "duration_min",
        C.run_time(run_ts).alias(UPDATED_AT),
    )
    return out.select([F.col(f.name).cast(f.dataType) for f in FACT_SESSIONS.fields])


#: ``stored`` brings the rows together by month, as ``Warehouse.write_mart_files`` stores them.
BUILDERS = {
    "fact_purchases": build_fact_purchases,
    "fact_reviews": build_fact_reviews,
    "fact_sessions": build_fact_sessions,
}
