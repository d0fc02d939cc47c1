"""Lookups against dimension exports without losing or doubling fact rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_MATCH_COL = "__matched"
_RANK_COL = "__line_rank"


def latest_per_key(df: DataFrame, key: str, order: str) -> DataFrame:
    """The row with the greatest ``order`` per ``key`` (the current line of an
    export that lists some keys more than once)."""
    w = Window.partitionBy(key).orderBy(F.col(order).desc())
    return df.withColumn(_RANK_COL, F.row_number().over(w)).where(F.col(_RANK_COL) == 1).drop(_RANK_COL)


def lookup_with_status(
    facts: DataFrame,
    lookup: DataFrame,
    on: str,
    columns: Sequence[str],
    *,
    status_col: str,
    matched: str,
    unmatched: str,
) -> DataFrame:
    """Left-join ``facts`` to a lookup that is unique on ``on``.

    Adds ``columns`` from the lookup (NULL when there is no line) and
    ``status_col``, derived from whether a lookup line exists, not from its
    values: a line with blank attributes still counts as ``matched``. The
    lookup must already be unique on ``on``; then the row count of ``facts``
    is unchanged.

    The planner chooses the join by the lookup's size in bytes; adaptive
    execution splits a skewed fact key across tasks.
    """
    side = lookup.select(on, *columns).withColumn(_MATCH_COL, F.lit(True))
    return (
        facts.join(side, on, "left")
        .withColumn(
            status_col,
            F.when(F.col(_MATCH_COL), F.lit(matched)).otherwise(F.lit(unmatched)),
        )
        .drop(_MATCH_COL)
    )
