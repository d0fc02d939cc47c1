"""DuckDB SQL stating what each job returns, used to test the Spark jobs.

Each ``sql/<job>.sql`` file is one SELECT over the input tables, written
against the common table expressions in ``sql/warehouse_ctes.sql`` (staging,
the fact, the current org chart lines, the agent-day aggregate). The input
tables are DuckDB views named after the tables.
"""

from __future__ import annotations

from importlib import resources

_SQL = resources.files("switchyard.plans") / "sql"
CTES_FILE = "warehouse_ctes.sql"


def names() -> list[str]:
    """Jobs that have reference SQL."""
    return sorted(
        p.name.removesuffix(".sql")
        for p in _SQL.iterdir()
        if p.name.endswith(".sql") and p.name != CTES_FILE
    )


def query(name: str) -> str:
    """The full SQL text of one job: the shared CTEs followed by its SELECT."""
    ctes = (_SQL / CTES_FILE).read_text()
    body = (_SQL / f"{name}.sql").read_text()
    return f"{ctes.rstrip()}\n{body}"


def all_queries() -> dict[str, str]:
    """Every job with reference SQL, by name."""
    return {n: query(n) for n in names()}
