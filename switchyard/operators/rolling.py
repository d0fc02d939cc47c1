"""Rolling means over daily series.

Two framings are offered because they answer different questions:

* calendar frames hold the active dates within the last ``days`` calendar
  days, however many rows that is (weekends and absences shrink the window);
* row frames hold the last ``rows`` active dates, however far back they
  reach (kept as a control, and to audit where they stretch).

Inputs are daily aggregates (one row per entity and date), so a window
partition holds at most one row per calendar day of one entity.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def calendar_window_mean(
    daily: DataFrame,
    keys: Sequence[str],
    date_col: str,
    value_col: str,
    *,
    days: int = 7,
    mean_col: str = "rolling_mean",
    count_col: str | None = None,
) -> DataFrame:
    """Sparse calendar rolling mean: one output row per input row.

    The window of date ``d`` holds the entity's rows dated ``d - days + 1``
    through ``d``. ``mean_col`` is the unweighted mean of ``value_col`` over
    them; ``count_col``, if given, their number.
    """
    w = (
        Window.partitionBy(*keys)
        .orderBy(F.unix_date(F.col(date_col)))
        .rangeBetween(-(days - 1), 0)
    )
    out = daily.withColumn(mean_col, F.avg(value_col).over(w))
    if count_col:
        out = out.withColumn(count_col, F.count(F.lit(1)).over(w))
    return out


def calendar_window_mean_dense(
    daily: DataFrame,
    keys: Sequence[str],
    date_col: str,
    value_col: str,
    *,
    days: int = 7,
    out_date_col: str = "date_key",
    mean_col: str = "rolling_mean",
) -> DataFrame:
    """Dense calendar rolling mean: every date whose window holds a row.

    Each active date ``d`` contributes to the windows ending on ``d`` through
    ``d + days - 1``, so every row is copied to those dates and the copies are
    averaged per entity and date. This is an exact range join expressed as a
    bounded explode (``days`` copies per row) and one partially aggregated
    shuffle; idle dates inside a window get a value, dates whose window holds
    nothing get no row.
    """
    ends = F.explode(
        F.sequence(F.col(date_col), F.date_add(F.col(date_col), days - 1))
    ).alias(out_date_col)
    return (
        daily.select(*keys, ends, F.col(value_col))
        .groupBy(*keys, out_date_col)
        .agg(F.avg(value_col).alias(mean_col))
    )


def row_window_mean(
    daily: DataFrame,
    keys: Sequence[str],
    date_col: str,
    value_col: str,
    *,
    rows: int = 7,
    mean_col: str = "rolling_mean",
) -> DataFrame:
    """Mean of ``value_col`` over each row and up to ``rows - 1`` earlier rows
    of the same entity, by date."""
    w = Window.partitionBy(*keys).orderBy(F.col(date_col)).rowsBetween(-(rows - 1), 0)
    return daily.withColumn(mean_col, F.avg(value_col).over(w))


def row_window_span(
    daily: DataFrame,
    keys: Sequence[str],
    date_col: str,
    *,
    rows: int = 7,
) -> DataFrame:
    """For each row, the first date and row count of its ``rows``-row window,
    and how many calendar days the window spans (both ends included)."""
    w = Window.partitionBy(*keys).orderBy(F.col(date_col)).rowsBetween(-(rows - 1), 0)
    return (
        daily.withColumn("window_start_date", F.min(date_col).over(w))
        .withColumn("rows_in_window", F.count(F.lit(1)).over(w))
        .withColumn(
            "window_calendar_span",
            (F.datediff(F.col(date_col), F.col("window_start_date")) + 1).cast("int"),
        )
    )
