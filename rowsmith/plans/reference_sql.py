"""Reference SQL for the reports, for checking them against an independent engine.

Each ``<query>.sql`` file in this package states, in plain SQL over the tables registered under
their own names, what the query of the same name returns. They are written for DuckDB and used
by the tests; they are not how the reports run.
"""

from __future__ import annotations

from importlib import resources


def sql(name: str) -> str:
    """The reference SQL of one query."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def all_sql() -> dict[str, str]:
    """Query name -> reference SQL, for every query that has one."""
    files = resources.files(__package__).iterdir()
    return {f.name[:-4]: f.read_text() for f in files if f.name.endswith(".sql")}
