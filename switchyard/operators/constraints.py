"""Table constraints checked as jobs before a write.

Parquet tables do not enforce NOT NULL, keys, references, CHECK rules or
string widths, so each rule is a counting job over the table about to be
written. Every check is one aggregation pass; reference checks aggregate the
child side to distinct values before joining, so a heavily repeated value
costs one row in the shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _unpivot_counts(df: DataFrame, table: str, counts: Mapping[str, Column], value: str) -> DataFrame:
    row = df.agg(*[c.alias(f"c{i}") for i, c in enumerate(counts.values())])
    pairs = F.array(
        *[
            F.struct(F.lit(name).alias("column_name"), F.col(f"c{i}").cast("long").alias(value))
            for i, name in enumerate(counts)
        ]
    )
    return row.select(F.inline(pairs)).select(
        F.lit(table).alias("table_name"), "column_name", value
    )


def null_counts(df: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    """``(table_name, column_name, null_rows)`` for each required column."""
    counts = {c: F.count_if(F.col(c).isNull()) for c in columns}
    return _unpivot_counts(df, table, counts, "null_rows")


def width_overruns(df: DataFrame, table: str, widths: Mapping[str, int]) -> DataFrame:
    """``(table_name, column_name, max_width, too_long_rows)``; length counts
    characters, spaces included, and NULL passes."""
    counts = {c: F.count_if(F.length(F.col(c)) > F.lit(n)) for c, n in widths.items()}
    out = _unpivot_counts(df, table, counts, "too_long_rows")
    width_of = F.create_map(*[x for c, n in widths.items() for x in (F.lit(c), F.lit(n))])
    return out.select(
        "table_name",
        "column_name",
        width_of[F.col("column_name")].cast("int").alias("max_width"),
        "too_long_rows",
    )


def key_duplicates(df: DataFrame, table: str, keys: Sequence[str]) -> DataFrame:
    """One row: key values held by more than one row, and the rows beyond the
    first of each. A NULL key value counts as one value."""
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    return per_key.agg(
        F.count(F.lit(1)).alias("duplicated_keys"),
        F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("long").alias("excess_rows"),
    ).select(
        F.lit(table).alias("table_name"),
        F.lit(", ".join(keys)).alias("key_columns"),
        "duplicated_keys",
        "excess_rows",
    )


def foreign_key_orphans(
    child: DataFrame,
    child_col: str,
    parent: DataFrame,
    parent_col: str,
    *,
    child_name: str,
    parent_name: str,
) -> DataFrame:
    """One row: child rows whose non-NULL value matches no parent value
    exactly, and how many distinct such values there are."""
    values = (
        child.where(F.col(child_col).isNotNull())
        .groupBy(F.col(child_col).alias("__v"))
        .agg(F.count(F.lit(1)).alias("__n"))
    )
    keys = parent.select(F.col(parent_col).alias("__v")).distinct()
    orphans = values.join(keys, "__v", "left_anti")
    return orphans.agg(
        F.coalesce(F.sum("__n"), F.lit(0)).cast("long").alias("orphan_rows"),
        F.count(F.lit(1)).alias("orphan_values"),
    ).select(
        F.lit(child_name).alias("child"),
        F.lit(parent_name).alias("parent"),
        "orphan_rows",
        "orphan_values",
    )


def predicate_failures(df: DataFrame, check_name: str, table: str, predicate: Column) -> DataFrame:
    """One row: rows where ``predicate`` is false. A NULL result passes, as in
    a SQL CHECK constraint."""
    return df.agg(F.count_if(~predicate).cast("long").alias("failing_rows")).select(
        F.lit(check_name).alias("check_name"),
        F.lit(table).alias("table_name"),
        "failing_rows",
    )
