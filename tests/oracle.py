"""Run a job's reference SQL in DuckDB and compare it with the Spark job."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

from switchyard.plans import reference_sql

INPUT_TABLES = (
    "calls_north_east",
    "calls_west_south",
    "calls_enterprise",
    "calls_qa_corrections",
    "org_chart_export",
    "manager_reference_export",
)


def duckdb_rows(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in INPUT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(source_dir, t)}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def multiset(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def compare(spark_df, source_dir: str, name: str) -> tuple[bool, str]:
    """True when the Spark result equals the reference SQL's, as multisets
    of rows (doubles rounded to 9 places), with the same column names."""
    cols, expected = duckdb_rows(source_dir, reference_sql.query(name))
    if list(spark_df.columns) != cols:
        return False, f"columns differ: spark {spark_df.columns} vs sql {cols}"
    got = multiset(tuple(r) for r in spark_df.collect())
    want = multiset(expected)
    if got == want:
        return True, f"{sum(want.values())} rows"
    missing = list((want - got).items())[:3]
    extra = list((got - want).items())[:3]
    return False, f"{sum(got.values())} vs {sum(want.values())} rows; missing {missing}; extra {extra}"
