"""Scalar column expressions shared by loads, marts and reports.

All of them are built-in Spark expressions, so they stay inside whole-stage code generation.
Calendar functions read the session time zone; jobs pin it to UTC (see ``strata.session``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MICROS_PER_MINUTE = 60_000_000
EPOCH_DATE = dt.date(1970, 1, 1)

# Default currency and the declared numeric bounds of the source database.
DEFAULT_CURRENCY = "USD"
PRICE_LIMIT = "999999.99"  # numeric(8,2)
BALANCE_LIMIT = "99999999.99"  # numeric(10,2)

# A UUID as text: 8-4-4-4-12 hexadecimal digits, either case.
UUID_PATTERN = r"^[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}\z"

# The form that UUID keys have in the warehouse.
PACKED_PATTERN = r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}\z"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def text_key(c: str | Column) -> Column:
    """A UUID key as lower-case text, so that keys compare case-insensitively."""
    return F.lower(col(c))


#: Marks a packed key that isn't a UUID; it is longer than a packed UUID.
_PLAIN_KEY = "00" * 17


def pack_key(c: str | Column) -> Column:
    """A text key in as few bytes as it needs: 16 for a lower-case UUID, whose 36 characters don't compress in a shuffle.

    Different keys stay different, so packed keys can be joined and grouped. ``unpack_key`` gives the text back.
    """
    text = col(c).cast("string")
    return F.when(text.rlike(PACKED_PATTERN), F.unhex(F.replace(text, F.lit("-"), F.lit("")))) \
        .otherwise(F.concat(text.cast("binary"), F.unhex(F.lit(_PLAIN_KEY))))


def unpack_key(c: str | Column) -> Column:
    packed = col(c)
    uuid = F.lower(F.concat_ws("-", *[F.hex(F.substring(packed, at, n)) for at, n in ((1, 4), (5, 2), (7, 2), (9, 2), (11, 6))]))
    plain = F.substring(packed, F.lit(1), F.octet_length(packed) - len(_PLAIN_KEY) // 2).cast("string")
    return F.when(F.octet_length(packed) == 16, uuid).otherwise(plain)


def flag_int(c: str | Column) -> Column:
    """Boolean flag as 1 / 0, NULL kept."""
    return col(c).cast("int")


def or_empty(c: str | Column) -> Column:
    return F.coalesce(col(c), F.lit(""))


def or_epoch(c: str | Column) -> Column:
    return F.coalesce(col(c), F.lit(EPOCH_DATE))


def empty_platforms() -> Column:
    return F.array().cast("array<string>")


def or_empty_list(c: str | Column) -> Column:
    return F.coalesce(col(c), empty_platforms())


def event_date(ts: str | Column) -> Column:
    return F.to_date(col(ts))


def year_month(ts: str | Column) -> Column:
    """'yyyy-MM' text of a timestamp or date."""
    return F.date_format(col(ts), "yyyy-MM")


def month_key(ts: str | Column) -> Column:
    """Integer yyyymm of a timestamp or date, e.g. 202401."""
    return (F.year(col(ts)) * 100 + F.month(col(ts))).cast("int")


def elapsed_micros(start: str | Column, end: str | Column) -> Column:
    return F.unix_micros(col(end)) - F.unix_micros(col(start))


def session_minutes(start: str | Column, end: str | Column) -> Column:
    """Elapsed whole minutes, exact to the microsecond, rounded half away from zero.

    NULL while the session is open. Decimal ``round`` is HALF_UP, i.e. away from zero, which is
    how the source database rounds a numeric cast to integer (29.5 s -> 0, 30 s -> 1, -90 s -> -2).
    """
    micros = elapsed_micros(start, end).cast("decimal(20,0)")
    return F.round(micros / F.lit(MICROS_PER_MINUTE).cast("decimal(10,0)"), 0).cast("int")


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """Exact elapsed seconds as a double, from microsecond timestamps."""
    return elapsed_micros(start, end) / F.lit(1_000_000.0)


def run_time(run_ts: dt.datetime) -> Column:
    """A run's single timestamp as a literal, so every row of the run carries the same value."""
    return F.lit(run_ts).cast("timestamp")


def is_uuid_text(c: str | Column) -> Column:
    return col(c).rlike(UUID_PATTERN)


def money_sum(c: str | Column) -> Column:
    """Exact decimal sum widened to decimal(22,2); NULL amounts add nothing."""
    return F.sum(col(c)).cast("decimal(22,2)")


def text_keys(df: DataFrame) -> list[str]:
    """The columns of a table that hold ids as text."""
    return [f.name for f in df.schema.fields if f.dataType.typeName() == "string" and (f.name == "id" or f.name.endswith("_id"))]


def pack_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """The same rows with these keys packed, for a shuffle."""
    return df.withColumns({c: pack_key(c) for c in keys})


def unpack_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.withColumns({c: unpack_key(c) for c in keys})
