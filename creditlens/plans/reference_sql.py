"""Reference SQL of the jobs whose result plain SQL can state.

Each ``sql/<job>.sql`` file computes what the job of the same name returns, over the
delivered tables registered as views under their own names (DuckDB dialect).  The test
suite runs both and compares the rows; the SQL is a specification, not an execution path.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    """Jobs that have a reference SQL file."""
    folder = resources.files(__package__).joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    """The reference SQL text of job ``name``."""
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")


def all_sql() -> dict[str, str]:
    return {n: load(n) for n in names()}
