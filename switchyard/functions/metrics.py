"""Aggregate expressions shared by the reports and the measure layer.

Means are an integer sum cast to double over a count, so they are exact for
whole-second durations and identical whichever engine recomputes them; rates
use ``try_divide`` so an empty group gives NULL rather than an error.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

COPIES = "__copies"


def mean_of(total: Column, count: Column) -> Column:
    """``total / count`` as a double; NULL when ``count`` is 0."""
    return F.try_divide(total.cast("double"), count.cast("double"))


def rate_of(hits: Column, count: Column) -> Column:
    """A 0-1 share; 0.0 when nothing qualifies, NULL when ``count`` is 0."""
    return F.try_divide(hits.cast("double"), count.cast("double"))


def with_copies(rows: DataFrame, column: str) -> DataFrame:
    """``rows`` with the number of rows that share their ``column`` value, for
    :func:`distinct_count`. Rows just ranked per value are not sorted again."""
    return rows.withColumn(COPIES, F.count(F.lit(1)).over(Window.partitionBy(column)))


def distinct_count(column: str) -> Column:
    """Distinct values of ``column`` in rows from :func:`with_copies`.

    A value that one row holds is distinct in any group, so only repeated ones
    are gathered in memory to be compared.
    """
    single = F.col(COPIES) == 1
    return F.count_if(single & F.col(column).isNotNull()) + F.count_distinct(F.when(~single, F.col(column)))
