"""Version resolution: keep the newest version of each record.

A record key can arrive many times (overlapping feeds, late re-exports,
corrections). The newest version is the one with the greatest version
column; ties are broken by arrival order, either first arrival or last
arrival. The whole winning row is kept; fields of different versions are
never merged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANK_COL = "__version_rank"


def version_order(version: str, arrival: Sequence[str], tie: str) -> list[Column]:
    """Sort order placing the winning version first.

    ``tie="last"`` lets the latest arrival win a tie on ``version``;
    ``tie="first"`` lets the earliest win.
    """
    if tie not in ("first", "last"):
        raise ValueError("tie must be 'first' or 'last'")
    tiebreak = [F.col(c).desc() if tie == "last" else F.col(c).asc() for c in arrival]
    return [F.col(version).desc(), *tiebreak]


def latest_version(
    df: DataFrame,
    keys: Sequence[str],
    version: str,
    arrival: Sequence[str],
    *,
    tie: str = "last",
    eligible: Column | None = None,
) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``version``.

    Spark plans ``row_number() = 1`` as a group limit that first keeps one row
    per key inside each input partition, so superseded versions and exact
    repeats are dropped before the shuffle on ``keys``. A key that holds a
    large share of all rows therefore shuffles one row per map task, not all
    of its copies.

    ``eligible``, if given, is a boolean condition a row must meet to win;
    keys without an eligible row are absent. Eligible rows sort first and the
    condition is applied after ranking, so an expensive condition (such as
    parsing every field of a line) is evaluated once per row, never a second
    time in a filter pushed below the ranking.
    """
    order = version_order(version, arrival, tie)
    if eligible is not None:
        order = [F.coalesce(eligible, F.lit(False)).desc(), *order]
    w = Window.partitionBy(*keys).orderBy(*order)
    ranked = df.withColumn(_RANK_COL, F.row_number().over(w)).where(F.col(_RANK_COL) == 1)
    if eligible is not None:
        ranked = ranked.where(eligible)
    return ranked.drop(_RANK_COL)


def ordered_versions(
    df: DataFrame,
    keys: Sequence[str],
    label: str,
    version: str,
    arrival: Sequence[str],
    *,
    min_versions: int = 2,
    separator: str = ", ",
) -> DataFrame:
    """Per key with at least ``min_versions`` rows: the row count and the
    ``label`` values joined newest first (repeats kept).

    The ordering is the last-arrival rule of :func:`latest_version`, so the
    first label named is the version that wins.

    Rows equal in key, version, arrival and label are counted first, with a
    map-side partial count, and only expanded back into repeated labels in
    the final string; a key with many copies of one line therefore
    shuffles one row per distinct version, not every copy.
    """
    copies = "__copies"
    piece = "__piece"
    distinct_versions = df.groupBy(*keys, version, *arrival, label).agg(F.count(F.lit(1)).alias(copies))
    pieces = distinct_versions.withColumn(
        piece,
        F.when(
            F.col(label).isNotNull(),
            F.array_join(F.array_repeat(F.col(label), F.col(copies).cast("int")), separator),
        ),
    )
    order = ", ".join([f"`{version}` DESC", *[f"`{c}` DESC" for c in arrival]])
    return (
        pieces.groupBy(*keys)
        .agg(
            F.sum(copies).alias("version_count"),
            F.expr(f"listagg(`{piece}`, '{separator}') WITHIN GROUP (ORDER BY {order})").alias("sources_seen"),
        )
        .where(F.col("version_count") >= min_versions)
    )
