"""Calendar attributes of a date, as the date dimension publishes them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def calendar_columns(date_col: Column | str) -> list[Column]:
    """The eight attributes of a day, named as in the date dimension.

    ``day_of_week`` is ISO (Monday 1 to Sunday 7), ``iso_week`` the ISO 8601
    week number, ``year_num`` the calendar year (not the ISO week year), and
    day and month names are full English names.
    """
    d = F.col(date_col) if isinstance(date_col, str) else date_col
    dow = (F.weekday(d) + 1).cast("int")
    return [
        dow.alias("day_of_week"),
        F.date_format(d, "EEEE").alias("day_name"),
        (dow <= 5).alias("is_weekday"),
        F.weekofyear(d).cast("int").alias("iso_week"),
        F.month(d).cast("int").alias("month_num"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.year(d).cast("int").alias("year_num"),
        F.date_format(d, "yyyy-MM").alias("year_month"),
    ]
