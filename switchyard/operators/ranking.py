"""Competition ranks within groups (ties share the best rank, gaps follow)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_within(
    df: DataFrame,
    partition: Sequence[str],
    order: Column,
    name: str,
) -> DataFrame:
    """Add ``name`` = ``rank()`` of ``order`` within ``partition``.

    Rows whose partition columns are NULL form one group. Ties give 1, 1, 3,
    never dense ranks. Callers rank aggregated rows (one per agent-day or
    team-day), so a partition holds one row per peer, not one per call.
    """
    w = Window.partitionBy(*partition).orderBy(order)
    return df.withColumn(name, F.rank().over(w).cast("int"))
