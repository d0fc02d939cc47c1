"""Parse, reject and stage feed lines.

Every feed line is parsed once into typed columns and given the first rule it
breaks, in a fixed order. Lines that break only the agent-ID rule are still
staged (with a NULL agent number) as part of the audit trail; they never
compete for the fact. Rejection happens before version resolution, so a
malformed newer version lets an older valid version win.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from switchyard.functions.parsing import (
    first_digit_run_int,
    strict_date,
    strict_int,
    strict_timestamp_ntz,
    trimmed_or_null,
)
from switchyard.sources.feeds import (
    FEED_COLUMNS,
    MANAGER_TABLE,
    ORG_CHART_TABLE,
    CallSources,
)

# Reject reasons, in the order the checks run; a line is named by its first failure.
BAD_AGENT_ID = "bad_agent_id"
BAD_DURATION = "bad_duration"
BAD_RESOLVED = "bad_resolved"
BAD_CALL_DATE = "bad_call_date"
BAD_START_TIME = "bad_start_time"
BAD_LOAD_TS = "bad_load_ts"

STAGE_COLUMNS = (
    "call_ref",
    "agent_id_raw",
    "agent_num",
    "call_date",
    "start_ts",
    "duration_sec",
    "reason",
    "resolved_flag",
    "load_ts",
    "source_system",
    "source_order",
    "export_row",
    "ingested_at",
)


def run_time(run_ts: datetime | None) -> Column:
    """The run time as a time-zone-free timestamp literal (whole seconds)."""
    ts = (run_ts or datetime.now()).replace(microsecond=0)
    return F.lit(ts.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def parse_lines(lines: DataFrame, *, keep: Sequence[str] = ()) -> DataFrame:
    """Add typed columns, ``stage_failure`` and ``reject_reason`` to feed lines.

    ``lines`` holds the raw feed columns plus ``source_system`` and
    ``source_order``. The trimmed reason is ``reason_clean``, because column
    names are case-insensitive and ``Reason`` keeps the raw text. ``stage_failure`` is the first failed check other than
    the agent ID; ``reject_reason`` is the first failed check of all. Columns
    named in ``keep`` are carried along.
    """
    resolved = strict_int("Resolved")
    parsed = lines.select(
        *FEED_COLUMNS,
        "source_system",
        "source_order",
        first_digit_run_int("AgentID").alias("agent_num"),
        strict_date("CallDate").alias("call_date"),
        strict_timestamp_ntz("StartTime").alias("start_ts"),
        strict_int("DurationSec").alias("duration_sec"),
        trimmed_or_null("Reason").alias("reason_clean"),
        (resolved != 0).alias("resolved_flag"),
        strict_timestamp_ntz("LoadTimestamp").alias("load_ts"),
        *keep,
    )
    stage_failure = (
        F.when(F.col("duration_sec").isNull(), F.lit(BAD_DURATION))
        .when(F.col("resolved_flag").isNull(), F.lit(BAD_RESOLVED))
        .when(F.col("call_date").isNull(), F.lit(BAD_CALL_DATE))
        .when(F.col("start_ts").isNull(), F.lit(BAD_START_TIME))
        .when(F.col("load_ts").isNull(), F.lit(BAD_LOAD_TS))
    )
    return parsed.withColumn("stage_failure", stage_failure).withColumn(
        "reject_reason",
        F.when(F.col("agent_num").isNull(), F.lit(BAD_AGENT_ID)).otherwise(F.col("stage_failure")),
    )


def parsed_lines(sources: CallSources) -> DataFrame:
    """All feed lines of ``sources``, parsed."""
    return parse_lines(sources.union_feeds())


def stage_raw(parsed: DataFrame, run_ts: datetime | None = None, *, keep: Sequence[str] = ()) -> DataFrame:
    """Staging rows: every line passing all checks except the agent ID.

    Repeats and superseded versions are kept; ``agent_num`` may be NULL.
    Columns named in ``keep`` are carried along after the staging columns.
    """
    return parsed.where(F.col("stage_failure").isNull()).select(
        F.col("CallRef").alias("call_ref"),
        F.col("AgentID").alias("agent_id_raw"),
        "agent_num",
        "call_date",
        "start_ts",
        "duration_sec",
        F.col("reason_clean").alias("reason"),
        "resolved_flag",
        "load_ts",
        "source_system",
        "source_order",
        F.col("ExportRow").alias("export_row"),
        run_time(run_ts).alias("ingested_at"),
        *keep,
    )


def competing_lines(parsed: DataFrame, *, keep: Sequence[str] = ()) -> DataFrame:
    """Every parsed line under staging names, with ``is_valid`` marking the
    lines that pass every check (the versions that compete for the fact).
    Columns named in ``keep`` are carried along."""
    return parsed.select(
        F.col("CallRef").alias("call_ref"),
        "agent_num",
        "call_date",
        "start_ts",
        "duration_sec",
        F.col("reason_clean").alias("reason"),
        "resolved_flag",
        "load_ts",
        "source_system",
        "source_order",
        F.col("ExportRow").alias("export_row"),
        F.col("reject_reason").isNull().alias("is_valid"),
        *keep,
    )


def candidates(parsed: DataFrame) -> DataFrame:
    """Lines that pass every check: the versions that compete for the fact."""
    return competing_lines(parsed).where(F.col("is_valid")).drop("is_valid")


def rejected_rows(parsed: DataFrame, *, keep: Sequence[str] = ()) -> DataFrame:
    """Quarantined lines: raw values unchanged plus the first failed check.
    Columns named in ``keep`` are carried along at the end."""
    return parsed.where(F.col("reject_reason").isNotNull()).select(
        "source_system",
        F.col("ExportRow").alias("export_row"),
        "CallRef",
        "AgentID",
        "CallDate",
        "StartTime",
        "DurationSec",
        "Reason",
        "Resolved",
        "LoadTimestamp",
        "reject_reason",
        *keep,
    )


def source_row_counts(sources: CallSources) -> DataFrame:
    """Lines read per feed and lookup, before any parsing; empty inputs give 0."""
    counts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("source"), "row_count")
        for name, _, df in sources.feeds
    ]
    for name, df in (
        (ORG_CHART_TABLE.removesuffix("_export"), sources.org_chart),
        (MANAGER_TABLE.removesuffix("_export"), sources.managers),
    ):
        counts.append(
            df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("source"), "row_count")
        )
    return reduce(DataFrame.unionByName, counts)


def reject_counts(sources: CallSources) -> DataFrame:
    """Rejected lines per feed; a feed without rejects reports 0."""
    counts = [
        parse_lines(
            df.withColumn("source_system", F.lit(name)).withColumn("source_order", F.lit(order))
        )
        .agg(F.count_if(F.col("reject_reason").isNotNull()).cast("long").alias("bad_rows"))
        .select(F.lit(name).alias("source_system"), "bad_rows")
        for name, order, df in sources.feeds
    ]
    return reduce(DataFrame.unionByName, counts)


def dedup_summary(competing: DataFrame) -> DataFrame:
    """Competing versions unioned, superseded and kept (one row)."""
    return competing.agg(
        F.count(F.lit(1)).alias("rows_unioned"),
        F.count_distinct("call_ref").alias("rows_kept"),
    ).select(
        "rows_unioned",
        (F.col("rows_unioned") - F.col("rows_kept")).alias("rows_superseded"),
        "rows_kept",
    )


def late_corrections(competing: DataFrame, fact: DataFrame) -> DataFrame:
    """Calls whose winning version was exported later than the call's first
    valid version: when the call was first exported, when and by which feed
    it was last corrected, how many valid versions it has, and the lag in
    days from the first export and from the call date.

    ``days_after_call`` bounds how far back a nightly merge must reach into
    stored dates. The per-call first export is a partial aggregate on
    ``call_ref`` and the fact is already partitioned by it, so the join adds
    no shuffle of the fact.
    """
    first = competing.groupBy("call_ref").agg(
        F.min("load_ts").alias("first_load_ts"),
        F.count(F.lit(1)).alias("valid_versions"),
    )
    return (
        fact.join(first, "call_ref")
        .where(F.col("load_ts") > F.col("first_load_ts"))
        .select(
            "call_ref",
            "call_date",
            "winning_source",
            "first_load_ts",
            F.col("load_ts").alias("winning_load_ts"),
            "valid_versions",
            F.datediff(F.to_date("load_ts"), F.to_date("first_load_ts")).alias("lag_days"),
            F.datediff(F.to_date("load_ts"), F.col("call_date")).alias("days_after_call"),
        )
    )


def agent_id_normalization(lines: DataFrame) -> DataFrame:
    """Each distinct raw agent ID with its agent number and how many lines carry it.

    Lines are counted per spelling first, so the parse runs once per distinct
    spelling rather than once per line.
    """
    return (
        lines.where(F.col("AgentID").isNotNull())
        .groupBy(F.col("AgentID").alias("agent_id_raw"))
        .agg(F.count(F.lit(1)).alias("feed_rows"))
        .select("agent_id_raw", first_digit_run_int("agent_id_raw").alias("agent_num"), "feed_rows")
    )
