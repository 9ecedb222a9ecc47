"""Player, session, review and catalogue analytics over the marts and the current tables.

Per-player windows (streaks, cohorts) run over at most one row per player and day or month, so a
heavy account's group is bounded by the calendar, not by how much it plays. Everything else is a
grouped aggregation with a map-side partial step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions import columns as C
from strata.operators.joins import fits_broadcast
from strata.plans.views import FullLoad, marts_of

# ---- sessions mart


def daily_active(fact_sessions: DataFrame) -> DataFrame:
    return fact_sessions.groupBy("session_date").agg(
        F.countDistinct("user_id").alias("players"),
        F.count(F.lit(1)).alias("sessions"),
        F.sum("duration_min").cast("bigint").alias("minutes"))


def monthly_active(fact_sessions: DataFrame, fact_purchases: DataFrame) -> DataFrame:
    """Players, buyers and players who also bought, per month; one aggregation, no join."""
    players = fact_sessions.where(F.col("user_id").isNotNull()).select(
        "year_month", "user_id", F.lit(1).alias("p"), F.lit(0).alias("b"))
    buyers = fact_purchases.where(F.col("user_id").isNotNull()).select(
        "year_month", "user_id", F.lit(0).alias("p"), F.lit(1).alias("b"))
    per_user = players.unionByName(buyers).groupBy("year_month", "user_id").agg(
        F.max("p").alias("p"), F.max("b").alias("b"))
    months = fact_sessions.select("year_month").unionByName(fact_purchases.select("year_month")).distinct()
    counts = per_user.groupBy("year_month").agg(
        F.sum("p").cast("bigint").alias("players"), F.sum("b").cast("bigint").alias("buyers"),
        F.sum(F.col("p") * F.col("b")).cast("bigint").alias("paying_players"))
    return months.join(counts, "year_month", "left").select(
        "year_month", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                        for c in ("players", "buyers", "paying_players")])


def playtime_by_country(fact_sessions: DataFrame) -> DataFrame:
    return fact_sessions.groupBy("user_country", "year_month").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.countDistinct("user_id").alias("players"),
        F.sum("duration_min").cast("bigint").alias("minutes")).withColumn(
        "avg_minutes", F.col("minutes") / F.col("sessions"))


def genre_share(fact_sessions: DataFrame) -> DataFrame:
    """Each genre's share of the month's minutes; the month window sees one row per genre."""
    per = fact_sessions.groupBy("year_month", "genre_name").agg(
        F.sum("duration_min").cast("bigint").alias("minutes"))
    total = F.sum("minutes").over(Window.partitionBy("year_month")).cast("bigint")
    return per.withColumn("month_minutes", total).withColumn(
        "share", F.when(F.col("month_minutes") != 0, F.col("minutes") / F.col("month_minutes")))


def sessions_by_game(fact_sessions: DataFrame) -> DataFrame:
    """Sessions, players and minutes per game id; a game id has one title and genre in the mart."""
    return fact_sessions.groupBy("game_id", "game_title", "genre_name").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.countDistinct("user_id").alias("players"),
        F.sum("duration_min").cast("bigint").alias("minutes"))


def retention_cohorts(fact_sessions: DataFrame) -> DataFrame:
    """Of the players first seen in a month, how many play again ``n`` calendar months later."""
    months = (fact_sessions.where(F.col("user_id").isNotNull())
              .select("user_id", "year_month").distinct()
              .withColumn("m", F.substring("year_month", 1, 4).cast("int") * 12
                          + F.substring("year_month", 6, 2).cast("int")))
    w = Window.partitionBy("user_id")  # at most one row per player and month
    with_cohort = months.withColumn("cm", F.min("m").over(w)).withColumn(
        "cohort_month", F.min("year_month").over(w))
    active = with_cohort.groupBy("cohort_month", (F.col("m") - F.col("cm")).alias("month_offset")) \
        .agg(F.count(F.lit(1)).alias("active"))
    size = active.where(F.col("month_offset") == 0).select(
        "cohort_month", F.col("active").alias("cohort_size"))
    return active.join(size, "cohort_month").select(
        "cohort_month", F.col("month_offset").cast("int"), "cohort_size", "active",
        (F.col("active") / F.col("cohort_size")).alias("retention"))


def longest_streak(fact_sessions: DataFrame) -> DataFrame:
    """Longest run of consecutive play days per player (earliest among equals) and days played."""
    days = fact_sessions.where(F.col("user_id").isNotNull()).select("user_id", "session_date").distinct()
    w = Window.partitionBy("user_id").orderBy("session_date")
    islands = days.withColumn("grp", F.date_sub("session_date", F.row_number().over(w)))
    runs = islands.groupBy("user_id", "grp").agg(F.count(F.lit(1)).alias("days"),
                                                 F.min("session_date").alias("start"))
    # Length and start in one number, longer and then earlier runs first, so that a hash aggregate can take the best.
    packed = F.shiftleft("days", 32) + (F.lit(1 << 31) - F.unix_date("start"))
    best = runs.groupBy("user_id").agg(F.max(packed).alias("b"), F.sum("days").alias("active_days"))
    start = F.lit(1 << 31) - F.col("b").bitwiseAND(F.lit((1 << 32) - 1))
    return best.select("user_id", F.shiftright("b", 32).cast("int").alias("longest_days"),
                       F.date_from_unix_date(start.cast("int")).alias("streak_start"), F.col("active_days").cast("bigint"))


# ---- current tables (collapsed by id)


def start_slots(sessions: DataFrame) -> DataFrame:
    """Sessions and minutes by UTC weekday (1 = Monday) and hour of their start."""
    return sessions.groupBy((F.weekday("started_at") + 1).alias("weekday"),
                            F.hour("started_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("sessions"), F.sum("duration_min").cast("bigint").alias("minutes"))


def first_purchases(purchases: DataFrame) -> DataFrame:
    """Each buyer's earliest purchase (ties to the smaller id) and their number of purchases."""
    first = F.min(F.struct("purchased_at", "id", "game_id", "price_paid", "currency"))
    agg = purchases.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        first.alias("f"), F.countDistinct("id").alias("purchases"))
    return agg.select("user_id", F.col("f.purchased_at").alias("first_at"), F.col("f.game_id").alias("game_id"),
                      F.col("f.price_paid").alias("price_paid"), F.col("f.currency").alias("currency"),
                      "purchases")


def review_lag(purchases: DataFrame, reviews: DataFrame) -> DataFrame:
    """Days from a pair's earliest purchase to each review of it; negative when reviewed first."""
    bought = (purchases.where(F.col("user_id").isNotNull() & F.col("game_id").isNotNull())
              .groupBy("user_id", "game_id").agg(F.min("purchased_at").alias("purchased_at")))
    r = reviews.where(F.col("user_id").isNotNull() & F.col("game_id").isNotNull()).select(
        F.col("id").alias("review_id"), "user_id", "game_id", "created_at")
    j = r.join(bought, ["user_id", "game_id"])
    return j.select("review_id", "user_id", "game_id", "purchased_at", "created_at",
                    (C.seconds_between("purchased_at", "created_at") / 86400.0).alias("lag_days"))


def players_without_purchases(sessions: DataFrame, purchases: DataFrame) -> DataFrame:
    """Players with sessions and no purchase at all; sessions are pre-aggregated per player."""
    played = sessions.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.countDistinct("id").alias("sessions"), F.sum("duration_min").cast("bigint").alias("minutes"))
    buyers = purchases.where(F.col("user_id").isNotNull()).select("user_id").distinct()
    return played.join(buyers, "user_id", "left_anti")


def inactive_sales(games: DataFrame, purchases: DataFrame) -> DataFrame:
    """Purchases of games whose current catalogue version is inactive (NULL is not inactive)."""
    inactive = games.where(F.col("is_active") == 0).select(F.col("id").alias("game_id"), "title")
    sold = purchases.where(F.col("game_id").isNotNull()).groupBy("game_id").agg(
        F.countDistinct("id").alias("purchases"), F.max("purchased_at").alias("last_purchase_at"))
    if fits_broadcast(inactive, 1_000_000):
        inactive = F.broadcast(inactive)
    return sold.join(inactive, "game_id").select("game_id", "title", "purchases", "last_purchase_at")


def developer_catalog(games: DataFrame, developers: DataFrame) -> DataFrame:
    """Per developer with games: catalogue size, active games, price range, platforms covered."""
    g = games.join(developers.select(F.col("id").alias("developer_id"), "name"), "developer_id")
    stats = g.groupBy("developer_id", "name").agg(
        F.countDistinct("id").alias("games"),
        F.countDistinct(F.when(F.col("is_active") == 1, F.col("id"))).alias("active_games"),
        F.min("price").alias("min_price"), F.max("price").alias("max_price"))
    plats = (g.select("developer_id", F.explode("platform").alias("p")).distinct()
             .groupBy("developer_id").agg(F.array_sort(F.collect_list("p")).alias("platforms")))
    return stats.join(plats, "developer_id", "left").select(
        "developer_id", "name", "games", "active_games", "min_price", "max_price",
        F.coalesce("platforms", C.empty_platforms()).alias("platforms"))


def platform_coverage(games: DataFrame) -> DataFrame:
    """Per platform value: games listing it, active ones, and those listing nothing else."""
    g = games.select("id", "is_active", F.array_distinct(C.or_empty_list("platform")).alias("ps"))
    e = g.select("id", "is_active", F.size("ps").alias("n"), F.explode("ps").alias("platform"))
    return e.groupBy("platform").agg(
        F.countDistinct("id").alias("games"),
        F.countDistinct(F.when(F.col("is_active") == 1, F.col("id"))).alias("active"),
        F.countDistinct(F.when(F.col("n") == 1, F.col("id"))).alias("exclusive"))


# ---- reviews mart


def ratings_histogram(fact_reviews: DataFrame) -> DataFrame:
    return fact_reviews.where(F.col("rating").isNotNull()).groupBy("game_id", "rating").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count(F.when(F.col("is_positive") == 1, True)).alias("positive"))


def reviews_by_game(fact_reviews: DataFrame) -> DataFrame:
    return fact_reviews.groupBy("game_id", "game_title").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg("rating").alias("mean_rating"),
        F.when(F.count("is_positive") > 0, F.count(F.when(F.col("is_positive") == 1, True))
               / F.count("is_positive")).alias("positive_share"))


def rank_in_genre(fact_reviews: DataFrame, min_reviews: int = 5) -> DataFrame:
    """Dense rank of games by mean rating inside each named genre, with enough ratings."""
    per = (fact_reviews.where((F.col("genre_name") != "") & F.col("rating").isNotNull())
           .groupBy("genre_name", "game_id", "game_title")
           .agg(F.count("rating").alias("ratings"), F.avg("rating").alias("mean_rating"))
           .where(F.col("ratings") >= min_reviews))
    w = Window.partitionBy("genre_name").orderBy(F.col("mean_rating").desc())
    return per.withColumn("rank", F.dense_rank().over(w).cast("int"))


# ---- event months


def event_months(purchases: DataFrame, reviews: DataFrame, sessions: DataFrame) -> DataFrame:
    """Every month with events in any table, as yyyymm and 'yyyy-MM', with the event count."""
    ts = (purchases.select(F.col("purchased_at").alias("ts"))
          .unionByName(reviews.select(F.col("created_at").alias("ts")))
          .unionByName(sessions.select(F.col("started_at").alias("ts"))).where(F.col("ts").isNotNull()))
    return ts.groupBy(C.month_key("ts").alias("month_key"), C.year_month("ts").alias("year_month")).agg(
        F.count(F.lit(1)).alias("events"))


def session_minutes_of(sessions: DataFrame) -> DataFrame:
    return sessions.select(C.text_key("id").alias("id"), "started_at", "ended_at",
                           C.session_minutes("started_at", "ended_at").alias("minutes"))


# ---- jobs over the extracts of one export folder


def daily_active_players(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    return daily_active(marts_of(spark, source_dir, warehouse).fact_sessions)


def monthly_active_players(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    fl = marts_of(spark, source_dir, warehouse)
    return monthly_active(fl.fact_sessions, fl.fact_purchases)


def country_playtime(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    return playtime_by_country(marts_of(spark, source_dir, warehouse).fact_sessions)


def genre_share_by_month(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    return genre_share(marts_of(spark, source_dir, warehouse).fact_sessions)


def report_sessions(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    return sessions_by_game(marts_of(spark, source_dir, warehouse).fact_sessions)


def player_retention_cohorts(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    return retention_cohorts(marts_of(spark, source_dir, warehouse).fact_sessions)


def longest_play_streak(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    return longest_streak(marts_of(spark, source_dir, warehouse).fact_sessions)


def session_hour_of_week(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    return start_slots(marts_of(spark, source_dir, warehouse).current["game_sessions"])


def first_purchase_per_user(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    return first_purchases(marts_of(spark, source_dir, warehouse).current["purchases"])


def purchase_to_review_lag(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    cur = marts_of(spark, source_dir, warehouse).current
    return review_lag(cur["purchases"], cur["reviews"])


def players_without_purchase(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    cur = marts_of(spark, source_dir, warehouse).current
    return players_without_purchases(cur["game_sessions"], cur["purchases"])


def inactive_game_sales(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    cur = marts_of(spark, source_dir, warehouse).current
    return inactive_sales(cur["games"], cur["purchases"])


def developer_catalog_summary(spark: SparkSession, source_dir: str,
                              warehouse: str | None = None) -> DataFrame:
    cur = marts_of(spark, source_dir, warehouse).current
    return developer_catalog(cur["games"], cur["developers"])


def games_per_platform(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    return platform_coverage(marts_of(spark, source_dir, warehouse).current["games"])


def rating_histogram(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    return ratings_histogram(marts_of(spark, source_dir, warehouse).fact_reviews)


def report_reviews(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    return reviews_by_game(marts_of(spark, source_dir, warehouse).fact_reviews)


def game_rank_in_genre(spark: SparkSession, source_dir: str, min_reviews: int = 5,
                       warehouse: str | None = None) -> DataFrame:
    return rank_in_genre(marts_of(spark, source_dir, warehouse).fact_reviews, min_reviews)


def month_key(spark: SparkSession, source_dir: str) -> DataFrame:
    ex = FullLoad(spark, source_dir).extracts
    return event_months(ex["purchases"], ex["reviews"], ex["game_sessions"])


def session_duration(spark: SparkSession, source_dir: str) -> DataFrame:
    return session_minutes_of(FullLoad(spark, source_dir).extracts["game_sessions"])
