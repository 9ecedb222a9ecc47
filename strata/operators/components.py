"""Connected components of links between ids, without gathering a component in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.session import stored


def connected(links: DataFrame) -> DataFrame:
    """`id` and `component` (the smallest id that it reaches) for every id of `links` (a, b).

    Every round hangs each id's larger neighbours, then its smaller ones, below the smallest of them, until
    only stars are left. Neighbours are summed up by their minimum alone, so an id may have any number.
    """
    high, low = F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    edges = stored(links.where("a != b").select(high, low).distinct(), "links")
    before = None
    while (now := _print_of(edges)) != before:
        before = now
        both = edges.union(edges.select("low", "high")).toDF("id", "other")
        least = both.groupBy("id").agg(F.min("other").alias("least")).select("id", F.least("id", "least").alias("least"))
        hung = both.where("other > id").join(least, "id").select(F.col("other").alias("high"), F.col("least").alias("low")).distinct()
        least = hung.groupBy("high").agg(F.min("low").alias("least"))
        low_too = hung.join(least, "high").where("low != least").select("low", "least")
        edges = stored(low_too.union(least).toDF("high", "low").distinct(), "links")
    roots = edges.select(F.col("low").alias("id")).distinct()
    return edges.toDF("id", "component").union(roots.select("id", F.col("id").alias("component")))


def _print_of(edges: DataFrame) -> tuple:
    """Tells two sets of edges apart: their number and two sums of hashes."""
    half = lambda seed: F.sum(F.xxhash64("high", "low", F.lit(seed)) % 1_000_003)
    return tuple(edges.agg(F.count("*"), half(1), half(2)).first())
