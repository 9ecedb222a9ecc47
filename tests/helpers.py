"""Small helpers shared by the tests: extract folders built from rows, and result comparison."""

from __future__ import annotations

import datetime as dt
import decimal

import duckdb
import numpy as np
import pandas as pd

from strata.tables import BY_NAME

TABLES = ["genres", "developers", "users", "games", "purchases", "reviews", "game_sessions"]
UTC = dt.timezone.utc


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def write_extracts(spark, folder: str, rows: dict[str, list[tuple]]) -> str:
    """Write one Parquet extract per table from rows in declared column order (missing: empty)."""
    for name in TABLES:
        spark.createDataFrame(rows.get(name, []), BY_NAME[name].source) \
            .coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder


def duck(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).df()


def _norm_value(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float) and v != v:
        return None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(UTC).replace(tzinfo=None)
        return v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (float, decimal.Decimal, np.floating)):
        return "%.6f" % float(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return str([_norm_value(x) for x in v])
    if isinstance(v, (bool, np.bool_)):
        return str(bool(v))
    if isinstance(v, (int, np.integer)):
        return str(int(v))
    return str(v)


def normalise(df: pd.DataFrame, like: pd.DataFrame | None = None) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        if like is not None:
            sample = like[c].dropna()
            if len(sample) and type(sample.iloc[0]) is dt.date:
                df[c] = df[c].map(lambda v: v.date() if isinstance(v, (pd.Timestamp, dt.datetime)) else v)
        df[c] = df[c].map(_norm_value)
    return df.sort_values(list(df.columns), na_position="first").reset_index(drop=True)


def same_rows(spark_pdf: pd.DataFrame, other: pd.DataFrame) -> bool:
    cols = list(spark_pdf.columns)
    return normalise(spark_pdf).equals(normalise(other[cols], like=spark_pdf))
