"""Erases accounts from a warehouse: every layer is written anew without them.

Stored files can't be edited, and deleted accounts are spread over nearly all of them. So an erasure writes a second warehouse that holds
the same tables, loads and notes, but no trace of the accounts, nor any earlier version of a mart. The first one stays as it is: a stopped
erasure loses nothing, and whoever owns the old folder removes it once the new one is in use.

Events stay, with their amounts, minutes and ratings. They only no longer tell whose they were.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions import columns as C
from strata.plans.warehouse import WRITE_OPTIONS, Warehouse
from strata.session import as_utc, use_utc, utc_now
from strata.tables import ALL_TABLES, FACTS, LOAD_ID, MARTS, USERS

REPORT = "layer string, table_name string, changed bigint, rows bigint"


def deleted_accounts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Ids (lower case) of the users in one export that a later one no longer has."""
    ids = lambda users: users.select(C.text_key("id").alias("id")).where("id is not null").distinct()
    return ids(before).join(ids(after), "id", "left_anti")


def without_accounts(rows: DataFrame, accounts: DataFrame) -> DataFrame:
    """Rows of an event table or mart that no longer name the accounts: no user_id, and no user_country where there is one."""
    out = rows.join(accounts.select(F.col("id").alias("_erased")), C.text_key("user_id") == F.col("_erased"), "left")
    erased, blank = F.col("_erased").isNotNull(), {"user_id": F.lit(None).cast("string"), "user_country": F.lit("")}
    return out.select([F.when(erased, blank[c]).otherwise(F.col(c)).alias(c) if c in blank else F.col(c) for c in rows.columns])


def erase_accounts(wh: Warehouse, accounts: DataFrame, target: str, run_ts: dt.datetime | str | None = None) -> DataFrame:
    """Write ``wh`` to the new folder ``target`` without ``accounts`` (id); fails if something is stored there already.

    Returns one row per table that names accounts: layer, table_name, ``changed`` (rows removed or blanked, 0 included) and ``rows`` (those it
    has now). A second erasure of the same accounts changes nothing, and rebuilt marts don't bring them back.
    """
    spark, new = wh.spark, Warehouse(wh.spark, target)
    use_utc(spark)
    run_ts = as_utc(run_ts) or utc_now()
    accounts = accounts.select(C.text_key("id").alias("id")).where("id is not null").distinct().persist()
    report = []

    def naming(rows: DataFrame, key: str) -> int:
        return rows.join(accounts.select(F.col("id").alias("_erased")), C.text_key(key) == F.col("_erased"), "left_semi").count()

    for spec in ALL_TABLES:
        rows = wh.read_raw(spec, with_load_id=True)
        if spec.is_fact or spec is USERS:
            changed = naming(rows, "user_id" if spec.is_fact else "id")
            rows = without_accounts(rows, accounts) if spec.is_fact else rows.join(accounts, "id", "left_anti").select(rows.columns)
        rows.write.options(**WRITE_OPTIONS).partitionBy(LOAD_ID).parquet(new.raw_path(spec.name))
        if spec.is_fact or spec is USERS:
            report.append(("raw", spec.name, changed, new.table_rows("raw", spec)))
    for spec in FACTS:
        staged = wh.staged_rows(spec)
        new.stage(spec, without_accounts(staged, accounts))
        report.append(("tmp", spec.name, naming(staged, "user_id"), new.table_rows("tmp", spec)))
    wh.copy_notes_to(new)
    for mart in MARTS:
        rows = wh.read_mart(mart)
        version = new.write_mart_files(mart, without_accounts(rows, accounts), run_ts)
        new.register_mart(mart, version, run_ts, build=wh.last_build(mart))
        report.append(("mart", mart, naming(rows, "user_id"), new.read_mart(mart).count()))
    accounts.unpersist()
    return spark.createDataFrame(report, REPORT)
