"""Reference SQL (DuckDB dialect) stating what each report and check returns.

Each ``<query>.sql`` file is written over the seven extracts registered as views under their table
names. Queries over the marts or the current tables build on ``marts_full_load.sql``, a set of
common table expressions that rebuild the full-load marts in plain SQL. Tests compare the Spark
jobs with these statements.
"""

from __future__ import annotations

from importlib import resources

PREFIX = "marts_full_load"
_NEEDS_PREFIX = ("fact_", "_cur")


def names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql") and p.name[:-4] != PREFIX)


def statement(name: str) -> str:
    """The complete statement for ``name``, with the mart definitions in front when it needs them."""
    body = resources.files(__package__).joinpath(f"{name}.sql").read_text()
    if not any(token in body for token in _NEEDS_PREFIX):
        return body
    prefix = resources.files(__package__).joinpath(f"{PREFIX}.sql").read_text()
    return f"{prefix}\nSELECT * FROM (\n{body.rstrip().rstrip(';')}\n)\n"
