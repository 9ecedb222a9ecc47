"""Sales reports over ``fact_purchases``.

Amounts are exact decimals, summed as ``decimal(22,2)``, and always grouped by currency: no report
converts or adds up different currencies. Every aggregation has a map-side partial step, so a
best seller or a busy month is pre-aggregated in each task before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions import columns as C
from strata.plans.views import marts_of


def _amounts(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("purchases"),
                                 C.money_sum("price_paid").alias("revenue"))


def sales_by_month_genre(fact_purchases: DataFrame) -> DataFrame:
    return _amounts(fact_purchases, "year_month", "genre_name", "currency")


def sales_by_developer(fact_purchases: DataFrame) -> DataFrame:
    return _amounts(fact_purchases, "developer_name", "currency")


def sales_by_country(fact_purchases: DataFrame) -> DataFrame:
    return fact_purchases.groupBy("user_country", "currency").agg(
        F.count(F.lit(1)).alias("purchases"),
        F.countDistinct("user_id").alias("buyers"),
        C.money_sum("price_paid").alias("revenue"))


def sales_by_platform(fact_purchases: DataFrame) -> DataFrame:
    """A purchase counts once for every distinct platform its game lists; [] counts nowhere."""
    exploded = fact_purchases.select(F.explode(F.array_distinct("platform")).alias("platform"),
                                     "currency", "price_paid")
    return _amounts(exploded, "platform", "currency")


def discount_band(c: str = "discount_pct"):
    """Depth of discount: none, 1-24, 25-49, 50-74, 75-99, free (100), invalid, unknown (NULL)."""
    d = F.col(c)
    return (F.when(d.isNull(), "unknown")
            .when((d < 0) | (d > 100), "invalid")
            .when(d == 0, "none")
            .when(d == 100, "free")
            .when(d < 25, "1-24")
            .when(d < 50, "25-49")
            .when(d < 75, "50-74")
            .otherwise("75-99"))


def sales_by_discount_band(fact_purchases: DataFrame) -> DataFrame:
    return _amounts(fact_purchases.withColumn("band", discount_band()), "band", "currency")


def paying_users_by_month(fact_purchases: DataFrame) -> DataFrame:
    """Revenue, distinct payers and average revenue per paying user, by month and currency."""
    agg = fact_purchases.groupBy("year_month", "currency").agg(
        C.money_sum("price_paid").alias("revenue"),
        F.countDistinct("user_id").alias("payers"))
    return agg.withColumn(
        "arppu", F.when(F.col("payers") > 0, F.col("revenue").cast("double") / F.col("payers")))


def restated_sales(before: DataFrame, after: DataFrame) -> DataFrame:
    """Figures that differ between two states of the sales mart, by month, genre, country and currency.

    Groups are those stored in the mart, so '' is one and a NULL currency is another. A group that one state lacks
    has 0 there. Both states are summed up in one pass, so a busy month shrinks in every task before anything moves.
    """
    keys = ("year_month", "genre_name", "user_country", "currency")
    rows = [mart.select(*keys, "price_paid", F.lit(late).alias("late")) for mart, late in ((before, False), (after, True))]
    late, nothing = F.col("late"), F.lit(0).cast("decimal(22,2)")
    revenue = lambda side: F.coalesce(C.money_sum(F.when(side, F.col("price_paid"))), nothing)
    sums = rows[0].unionByName(rows[1]).groupBy(*keys).agg(
        F.count_if(~late).alias("purchases_before"), F.count_if(late).alias("purchases_after"),
        revenue(~late).alias("revenue_before"), revenue(late).alias("revenue_after"))
    return sums.where("purchases_before != purchases_after or revenue_before != revenue_after")


def revenue_cube(fact_purchases: DataFrame) -> DataFrame:
    """Revenue for every subset of (month, genre, country), currency always kept.

    Purchases are first summed up per finest group, so that only those few rows are copied into the
    eight grouping sets of ``GROUP BY currency, CUBE(...)``. ``level`` adds 4 when the month is
    rolled up, 2 for genre and 1 for country.
    """
    spark = fact_purchases.sparkSession
    finest = fact_purchases.groupBy("year_month", "genre_name", "user_country", "currency").agg(
        F.count(F.lit(1)).alias("purchases"), C.money_sum("price_paid").alias("revenue"))
    return spark.sql(
        """
        SELECT year_month, genre_name, user_country, currency,
               CAST(4 * grouping(year_month) + 2 * grouping(genre_name) + grouping(user_country)
                    AS INT) AS level,
               sum(purchases) AS purchases,
               CAST(sum(revenue) AS DECIMAL(22,2)) AS revenue
        FROM {finest}
        GROUP BY currency, CUBE(year_month, genre_name, user_country)
        """,
        finest=finest)


def revenue_running_total(fact_purchases: DataFrame) -> DataFrame:
    """Monthly revenue per currency and its running total; the window sees at most one row a month."""
    monthly = fact_purchases.groupBy("currency", "year_month").agg(
        C.money_sum("price_paid").alias("revenue"))
    w = (Window.partitionBy("currency").orderBy("year_month")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return monthly.withColumn("running_revenue", F.sum("revenue").over(w).cast("decimal(22,2)"))


def top_games_by_revenue(fact_purchases: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` games with the highest revenue per month and currency, ties to the smaller id.

    The ranking window keeps ``rank <= k``, which Spark plans with a partial group limit before
    the shuffle, so each task forwards at most ``k`` games per month and currency.
    """
    per_game = (fact_purchases.where(F.col("game_id").isNotNull())
                .groupBy("year_month", "currency", "game_id", "game_title")
                .agg(C.money_sum("price_paid").alias("revenue"), F.count(F.lit(1)).alias("purchases")))
    w = Window.partitionBy("year_month", "currency").orderBy(F.col("revenue").desc_nulls_last(),
                                                             F.col("game_id").asc())
    ranked = per_game.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("year_month", "currency", "rank", "game_id", "game_title", "revenue",
                         "purchases")


def purchases_on_platform(fact_purchases: DataFrame, platform: str = "windows") -> DataFrame:
    """Mart rows whose platform list holds exactly ``platform`` (case and spaces matter)."""
    return (fact_purchases.where(F.array_contains(C.or_empty_list("platform"), platform))
            .drop("_updated_at"))


# ---- jobs over the extracts of one export folder

def report_sales_month_genre(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Monthly purchases and exact revenue by genre and currency: the flagship sales report."""
    return sales_by_month_genre(marts_of(spark, source_dir, warehouse).fact_purchases)


def report_sales_by_developer(spark: SparkSession, source_dir: str,
                              warehouse: str | None = None) -> DataFrame:
    return sales_by_developer(marts_of(spark, source_dir, warehouse).fact_purchases)


def report_sales_by_country(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    return sales_by_country(marts_of(spark, source_dir, warehouse).fact_purchases)


def purchases_by_platform(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    return sales_by_platform(marts_of(spark, source_dir, warehouse).fact_purchases)


def discount_band_revenue(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    return sales_by_discount_band(marts_of(spark, source_dir, warehouse).fact_purchases)


def arppu_by_month(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    return paying_users_by_month(marts_of(spark, source_dir, warehouse).fact_purchases)


def revenue_cube_month_genre_country(spark: SparkSession, source_dir: str,
                                     warehouse: str | None = None) -> DataFrame:
    return revenue_cube(marts_of(spark, source_dir, warehouse).fact_purchases)


def revenue_running_total_report(spark: SparkSession, source_dir: str,
                                 warehouse: str | None = None) -> DataFrame:
    return revenue_running_total(marts_of(spark, source_dir, warehouse).fact_purchases)


def top_games_by_revenue_report(spark: SparkSession, source_dir: str, k: int = 10,
                                warehouse: str | None = None) -> DataFrame:
    return top_games_by_revenue(marts_of(spark, source_dir, warehouse).fact_purchases, k)
