"""Declared shapes of the seven shop extracts and of the warehouse layers.

A table is described by data: its declared source columns and types, its key, the event-time
column that drives incremental loads, and the columns that reach the ``tmp``/``raw`` layers.
One loader, one checker and one reader serve every table from these descriptions.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

STRING = T.StringType()
INT = T.IntegerType()
SMALLINT = T.ShortType()
DATE = T.DateType()
TIMESTAMP = T.TimestampType()
MONEY = T.DecimalType(12, 2)
PLATFORMS = T.ArrayType(T.StringType(), True)


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in cols])


@dataclass(frozen=True)
class TableSpec:
    """One source table: declared columns, key, event time and the columns carried to raw."""

    name: str
    source: T.StructType
    raw: T.StructType
    event_time: str | None = None
    key: str = "id"
    string_key: bool = True
    references: tuple[tuple[str, str], ...] = field(default_factory=tuple)

    @property
    def is_fact(self) -> bool:
        return self.event_time is not None

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.source.fields]


LOADED_AT = "_loaded_at"
UPDATED_AT = "_updated_at"
LOAD_ID = "_load_id"
MONTH = "_month"

GENRES = TableSpec(
    "genres",
    _schema(("id", INT), ("name", STRING), ("slug", STRING)),
    _schema(("id", INT), ("name", STRING), ("slug", STRING), (LOADED_AT, TIMESTAMP)),
    string_key=False,
)

DEVELOPERS = TableSpec(
    "developers",
    _schema(("id", STRING), ("name", STRING), ("country", STRING), ("founded_at", DATE)),
    _schema(("id", STRING), ("name", STRING), ("country", STRING), ("founded_at", DATE),
            (LOADED_AT, TIMESTAMP)),
)

USERS = TableSpec(
    "users",
    _schema(("id", STRING), ("username", STRING), ("email", STRING), ("country", STRING),
            ("balance", MONEY), ("registered_at", TIMESTAMP)),
    _schema(("id", STRING), ("username", STRING), ("country", STRING), ("registered_at", TIMESTAMP),
            (LOADED_AT, TIMESTAMP)),
)

GAMES = TableSpec(
    "games",
    _schema(("id", STRING), ("title", STRING), ("developer_id", STRING), ("genre_id", INT),
            ("price", MONEY), ("release_date", DATE), ("platform", PLATFORMS),
            ("is_active", T.BooleanType()), ("created_at", TIMESTAMP), ("updated_at", TIMESTAMP)),
    _schema(("id", STRING), ("title", STRING), ("developer_id", STRING), ("genre_id", INT),
            ("price", MONEY), ("platform", PLATFORMS), ("is_active", INT), ("updated_at", TIMESTAMP),
            (LOADED_AT, TIMESTAMP)),
    references=(("developer_id", "developers"), ("genre_id", "genres")),
)

PURCHASES = TableSpec(
    "purchases",
    _schema(("id", STRING), ("user_id", STRING), ("game_id", STRING), ("price_paid", MONEY),
            ("discount_pct", SMALLINT), ("currency", STRING), ("purchased_at", TIMESTAMP)),
    _schema(("id", STRING), ("user_id", STRING), ("game_id", STRING), ("price_paid", MONEY),
            ("discount_pct", SMALLINT), ("currency", STRING), ("purchased_at", TIMESTAMP),
            (LOADED_AT, TIMESTAMP)),
    event_time="purchased_at",
    references=(("user_id", "users"), ("game_id", "games")),
)

REVIEWS = TableSpec(
    "reviews",
    _schema(("id", STRING), ("user_id", STRING), ("game_id", STRING), ("rating", SMALLINT),
            ("body", STRING), ("is_positive", T.BooleanType()), ("created_at", TIMESTAMP)),
    _schema(("id", STRING), ("user_id", STRING), ("game_id", STRING), ("rating", SMALLINT),
            ("is_positive", INT), ("created_at", TIMESTAMP), (LOADED_AT, TIMESTAMP)),
    event_time="created_at",
    references=(("user_id", "users"), ("game_id", "games")),
)

GAME_SESSIONS = TableSpec(
    "game_sessions",
    _schema(("id", STRING), ("user_id", STRING), ("game_id", STRING), ("started_at", TIMESTAMP),
            ("ended_at", TIMESTAMP)),
    _schema(("id", STRING), ("user_id", STRING), ("game_id", STRING), ("started_at", TIMESTAMP),
            ("ended_at", TIMESTAMP), ("duration_min", INT), (LOADED_AT, TIMESTAMP)),
    event_time="started_at",
    references=(("user_id", "users"), ("game_id", "games")),
)

DIMENSIONS = (GENRES, DEVELOPERS, USERS, GAMES)
FACTS = (PURCHASES, REVIEWS, GAME_SESSIONS)
ALL_TABLES = DIMENSIONS + FACTS
BY_NAME = {t.name: t for t in ALL_TABLES}

# Columns of the staging layer: raw columns without the load stamp.
def staged_schema(spec: TableSpec) -> T.StructType:
    return T.StructType([f for f in spec.raw.fields if f.name != LOADED_AT])


FACT_PURCHASES = _schema(
    ("purchase_date", DATE), ("year_month", STRING), ("user_id", STRING), ("user_country", STRING),
    ("game_id", STRING), ("game_title", STRING), ("genre_name", STRING), ("developer_name", STRING),
    ("platform", PLATFORMS), ("price_paid", MONEY), ("discount_pct", SMALLINT), ("currency", STRING),
    (UPDATED_AT, TIMESTAMP),
)

FACT_REVIEWS = _schema(
    ("review_date", DATE), ("game_id", STRING), ("game_title", STRING), ("genre_name", STRING),
    ("user_id", STRING), ("user_country", STRING), ("rating", SMALLINT), ("is_positive", INT),
    (UPDATED_AT, TIMESTAMP),
)

FACT_SESSIONS = _schema(
    ("session_date", DATE), ("year_month", STRING), ("user_id", STRING), ("user_country", STRING),
    ("game_id", STRING), ("game_title", STRING), ("genre_name", STRING), ("duration_min", INT),
    (UPDATED_AT, TIMESTAMP),
)

# Mart name -> (schema, event date column that decides its calendar month).
MARTS = {
    "fact_purchases": (FACT_PURCHASES, "purchase_date"),
    "fact_reviews": (FACT_REVIEWS, "review_date"),
    "fact_sessions": (FACT_SESSIONS, "session_date"),
}
