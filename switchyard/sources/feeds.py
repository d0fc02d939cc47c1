"""The inputs of the warehouse: four call feeds and two lookup exports.

Columns are always bound by name, never by position, and a missing column is
a schema error raised before any job runs. Feed values stay text here; the
staging plan parses them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from switchyard.sources.csv_files import PLACE, read_csv

# Feed name, table name and position; the position breaks ties between feeds
# whose versions of a call carry the same load timestamp.
FEEDS: tuple[tuple[str, str, int], ...] = (
    ("north_east", "calls_north_east", 1),
    ("west_south", "calls_west_south", 2),
    ("enterprise", "calls_enterprise", 3),
    ("qa_corrections", "calls_qa_corrections", 4),
)
ORG_CHART_TABLE = "org_chart_export"
MANAGER_TABLE = "manager_reference_export"

# Text columns every call feed carries, and its arrival position column.
FEED_TEXT_COLUMNS = (
    "CallRef",
    "AgentID",
    "CallDate",
    "StartTime",
    "DurationSec",
    "Reason",
    "Resolved",
    "LoadTimestamp",
)
FEED_COLUMNS = FEED_TEXT_COLUMNS + ("ExportRow",)
ORG_CHART_COLUMNS = ("AgentNum", "AgentName", "ManagerID", "ExportRow")
MANAGER_COLUMNS = ("ManagerID", "ManagerName", "Title")


class SchemaError(ValueError):
    """An input lacks a column the warehouse reads by name."""


def select_by_name(df: DataFrame, columns: Sequence[str], source: str) -> DataFrame:
    """Project ``columns`` by name, failing clearly when any is missing."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise SchemaError(f"{source} lacks column(s) {', '.join(missing)}")
    return df.select(*columns)


def _feed_frame(df: DataFrame, name: str) -> DataFrame:
    df = select_by_name(df, FEED_COLUMNS, name)
    return df.select(
        *[F.col(c).cast("string").alias(c) for c in FEED_TEXT_COLUMNS],
        F.col("ExportRow").cast("long").alias("ExportRow"),
    )


@dataclass(frozen=True)
class CallSources:
    """The raw inputs of one run, feeds in their tie-break order."""

    feeds: tuple[tuple[str, int, DataFrame], ...]
    org_chart: DataFrame
    managers: DataFrame

    @classmethod
    def of(
        cls,
        feeds: Mapping[str, DataFrame],
        org_chart: DataFrame,
        managers: DataFrame,
    ) -> CallSources:
        """Bind caller-supplied frames; ``feeds`` maps feed names to frames.

        Feeds are ordered by their fixed position; unknown feed names are an
        error so that a typo cannot silently drop a feed.
        """
        known = {name: order for name, _, order in FEEDS}
        unknown = sorted(set(feeds) - set(known))
        if unknown:
            raise SchemaError(f"unknown feed(s) {', '.join(unknown)}")
        bound = tuple(
            (name, known[name], _feed_frame(df, name))
            for name, df in sorted(feeds.items(), key=lambda kv: known[kv[0]])
        )
        org = select_by_name(org_chart, ORG_CHART_COLUMNS, ORG_CHART_TABLE).select(
            F.col("AgentNum").cast("long").alias("AgentNum"),
            F.col("AgentName").cast("string").alias("AgentName"),
            F.col("ManagerID").cast("string").alias("ManagerID"),
            F.col("ExportRow").cast("long").alias("ExportRow"),
        )
        mgr = select_by_name(managers, MANAGER_COLUMNS, MANAGER_TABLE).select(
            *[F.col(c).cast("string").alias(c) for c in MANAGER_COLUMNS]
        )
        return cls(bound, org, mgr)

    def union_feeds(self) -> DataFrame:
        """All feed lines with ``source_system`` and ``source_order``, repeats kept."""
        tagged = [
            df.withColumn("source_system", F.lit(name)).withColumn(
                "source_order", F.lit(order).cast("int")
            )
            for name, order, df in self.feeds
        ]
        return reduce(DataFrame.unionByName, tagged)


def read_sources(spark: SparkSession, source_dir: str) -> CallSources:
    """Read ``<source_dir>/<table>.parquet`` for the four feeds and two lookups."""
    path = source_dir.rstrip("/")
    feeds = {name: spark.read.parquet(f"{path}/{table}.parquet") for name, table, _ in FEEDS}
    org = spark.read.parquet(f"{path}/{ORG_CHART_TABLE}.parquet")
    mgr = spark.read.parquet(f"{path}/{MANAGER_TABLE}.parquet")
    return CallSources.of(feeds, org, mgr)


def read_csv_sources(spark: SparkSession, source_dir: str) -> CallSources:
    """Read ``<source_dir>/<table>.csv`` exports: a headed file, or a folder of them.

    Where an export has no ``ExportRow``, a line's place in its file tells which
    of two lines came first. Empty fields are null, but for the call reference,
    which is an empty text.
    """

    def table(name: str) -> DataFrame:
        rows = read_csv(spark, f"{source_dir.rstrip('/')}/{name}.csv")
        if "ExportRow" not in rows.columns:
            rows = rows.withColumnRenamed(PLACE, "ExportRow")
        return rows.withColumn("CallRef", F.coalesce("CallRef", F.lit(""))) if "CallRef" in rows.columns else rows

    return CallSources.of({name: table(csv) for name, csv, _ in FEEDS}, table(ORG_CHART_TABLE), table(MANAGER_TABLE))
