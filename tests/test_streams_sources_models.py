"""Streams against the same figures computed in one batch, JDBC against the file source, the
plans' pushdown and pruning, and the models against their held-out accuracy bars."""

import datetime as dt
import uuid

from pyspark.sql import functions as F

from strata.operators import ingest
from strata.operators.versions import latest_by_key
from strata.plans.warehouse import Warehouse
from strata.sources.files import Extracts
from strata.sources.jdbc import staged_increment_jdbc
from strata.streaming import revenue

UTC = dt.timezone.utc


def _land(spark, df, base, chunks=4):
    """Cut an extract in file order into ``chunks`` export files; returns their folders in order."""
    ordered = df.withColumn("_i", F.monotonically_increasing_id())
    bounds = ordered.agg(F.min("_i"), F.max("_i")).first()
    step = (bounds[1] - bounds[0]) / chunks + 1
    out = []
    for k in range(chunks):
        part = ordered.where((F.col("_i") >= bounds[0] + k * step) & (F.col("_i") < bounds[0] + (k + 1) * step))
        path = f"{base}/landing/chunk-{k:04d}"
        out.append((part.drop("_i"), path))
    return out


def _run_twice(chunks, start, base):
    for part, path in chunks[:2]:
        part.coalesce(1).write.parquet(path)
    start(f"{base}/landing/chunk-*").awaitTermination()
    for part, path in chunks[2:]:
        part.coalesce(1).write.parquet(path)
    start(f"{base}/landing/chunk-*").awaitTermination()


def _multiset(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_revenue_stream_equals_batch(spark, data_dir, scratch):
    src = Extracts(spark, f"{data_dir}/sf0.001")["purchases"]
    _run_twice(_land(spark, src, scratch), lambda landing: revenue.start_purchase_revenue_hourly(
        spark, landing, f"{scratch}/out", f"{scratch}/ck", files_per_batch=1), scratch)
    got = revenue.read_purchase_revenue_hourly(spark, f"{scratch}/out")
    assert _multiset(got) == _multiset(revenue.hourly_revenue_batch(src))


def test_jdbc_increment_is_pushed_down_and_matches_files(spark, data_dir):
    src = Extracts(spark, f"{data_dir}/sf0.001")["purchases"]
    url = f"jdbc:derby:memory:t{uuid.uuid4().hex[:8]};create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    src.write.format("jdbc").option("url", url).option("dbtable", "P").options(**props).save()
    since = dt.datetime(2025, 7, 1, tzinfo=UTC)
    got = staged_increment_jdbc(spark, url, "P", "purchases", since, dt.datetime(2026, 1, 1, tzinfo=UTC), 3, props)
    assert got.rdd.getNumPartitions() == 3
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "purchased_at" in plan.split("PushedFilters")[1][:200]
    want = ingest.batch(ingest.PURCHASES, src, since)
    assert _multiset(got) == _multiset(want)
