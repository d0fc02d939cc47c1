"""Small hand-built inputs for the tests.

Call references, agent numbers, names and manager ids below are made up for
the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from switchyard.sources.feeds import CallSources

FEED_SCHEMA = (
    "CallRef string, AgentID string, CallDate string, StartTime string, DurationSec string, "
    "Reason string, Resolved string, LoadTimestamp string, ExportRow long"
)
ORG_SCHEMA = "AgentNum long, AgentName string, ManagerID string, ExportRow long"
MANAGER_SCHEMA = "ManagerID string, ManagerName string, Title string"

LOAD = "2026-05-18 22:14:07"


def line(
    ref: str,
    agent: str | None = "A1001",
    date: str | None = "2026-05-04",
    start: str | None = None,
    duration: str | None = "100",
    reason: str | None = "Billing",
    resolved: str | None = "1",
    load: str | None = LOAD,
    row: int = 1,
) -> tuple:
    start = start if start is not None else (f"{date} 09:00:00" if date else None)
    return (ref, agent, date, start, duration, reason, resolved, load, row)


def feed(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, FEED_SCHEMA)


def sources(
    spark: SparkSession,
    feeds: dict[str, list[tuple]],
    org: list[tuple] | None = None,
    managers: list[tuple] | None = None,
) -> CallSources:
    org = org if org is not None else [(1001, "Agent One", "MGR000002", 1)]
    managers = managers if managers is not None else [("MGR000002", "Team Two", "Team Manager")]
    return CallSources.of(
        {name: feed(spark, rows) for name, rows in feeds.items()},
        spark.createDataFrame(org, ORG_SCHEMA),
        spark.createDataFrame(managers, MANAGER_SCHEMA),
    )
