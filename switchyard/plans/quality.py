"""Validation, gating and reconciliation of the clean calls."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from switchyard.functions.metrics import distinct_count, rate_of, with_copies
from switchyard.plans import reports
from switchyard.plans.warehouse import MAPPED, VERSION_ARRIVAL

PASS = "PASS"
FAIL = "FAIL"
DEDUP_FAIL = "FAIL - duplicate call_ref present"


class GateFailure(RuntimeError):
    """The load gate found winning calls with a zero or negative duration."""


def validation_summary(enriched: DataFrame) -> DataFrame:
    """One-row profile of the chosen calls before load.

    Shares are 0-1 fractions and NULL when there are no rows. Everything is
    one aggregation pass over the chosen calls.
    """
    total = F.count(F.lit(1))
    missing = F.count_if(F.col("reason").isNull())
    unmapped = F.count_if(F.col("manager_assignment_status") != F.lit(MAPPED))
    return enriched.agg(
        total.alias("total_rows"),
        F.count_distinct("agent_num").alias("distinct_agents"),
        F.count_distinct("call_date").alias("distinct_dates"),
        missing.cast("long").alias("missing_reason_rows"),
        rate_of(missing, total).alias("missing_reason_share"),
        unmapped.cast("long").alias("unmapped_rows"),
        rate_of(unmapped, total).alias("unmapped_share"),
        F.count_if(F.col("duration_sec") <= 0).cast("long").alias("nonpositive_duration_rows"),
    )


def validation_gate(chosen: DataFrame) -> DataFrame:
    """One row: chosen calls with a duration of 0 or less, and the verdict."""
    bad = F.count_if(F.col("duration_sec") <= 0).cast("long")
    return chosen.agg(bad.alias("nonpositive_duration_rows")).select(
        "nonpositive_duration_rows",
        F.when(F.col("nonpositive_duration_rows") == 0, F.lit(PASS))
        .otherwise(F.lit(FAIL))
        .alias("verdict"),
    )


def enforce_gate(chosen: DataFrame) -> int:
    """Run the gate and raise :class:`GateFailure` unless it passes.

    Only the one-row verdict reaches the driver. Returns the number of
    offending rows (always 0 when it returns).
    """
    row = validation_gate(chosen).first()
    bad = int(row["nonpositive_duration_rows"]) if row else 0
    if bad:
        raise GateFailure(f"{bad} winning call(s) have a duration of 0 seconds or less")
    return bad


def dedup_integrity(fact: DataFrame) -> DataFrame:
    """One row: fact rows, distinct call references, and PASS or FAIL."""
    return with_copies(fact, "call_ref").agg(
        F.count(F.lit(1)).alias("fact_row_count"),
        distinct_count("call_ref").alias("distinct_call_refs"),
    ).select(
        "fact_row_count",
        "distinct_call_refs",
        F.when(F.col("fact_row_count") == F.col("distinct_call_refs"), F.lit(PASS))
        .otherwise(F.lit(DEDUP_FAIL))
        .alias("dedup_integrity"),
    )


_COMPARED = ("agent_num", "call_date", "start_ts", "duration_sec", "reason", "resolved_flag", "source_system")


def reconcile_dedup(competing: DataFrame) -> DataFrame:
    """Calls where the first-arrival and last-arrival tie rules choose
    different lines, and whether the chosen values differ.

    Both winners come out of one aggregation per call: the greatest of
    ``(load_ts, -arrival)`` and of ``(load_ts, arrival)``.
    """
    line = F.struct(*[F.col(c) for c in (*_COMPARED, *VERSION_ARRIVAL)])
    first_key = F.struct(F.col("load_ts"), *[(-F.col(c)).alias(c) for c in VERSION_ARRIVAL])
    last_key = F.struct(F.col("load_ts"), *[F.col(c) for c in VERSION_ARRIVAL])
    picked = competing.groupBy("call_ref").agg(
        F.max_by(line, first_key).alias("f"),
        F.max_by(line, last_key).alias("l"),
    )
    differs = ~F.col("f.source_order").eqNullSafe(F.col("l.source_order")) | ~F.col("f.export_row").eqNullSafe(
        F.col("l.export_row")
    )
    values_differ = F.lit(False)
    for c in _COMPARED:
        values_differ = values_differ | ~F.col(f"f.{c}").eqNullSafe(F.col(f"l.{c}"))
    return picked.where(differs).select(
        "call_ref",
        F.col("f.source_system").alias("first_source"),
        F.col("f.export_row").alias("first_export_row"),
        F.col("l.source_system").alias("last_source"),
        F.col("l.export_row").alias("last_export_row"),
        values_differ.alias("values_differ"),
    )


def volume_conservation(fact: DataFrame, org_lines: DataFrame, managers: DataFrame) -> DataFrame:
    """Per call date: all calls, team rollup calls, unmapped calls, and the
    calls neither report accounts for (listed agents whose manager is blank or
    not on the manager list). ``holds`` is true when nothing is left over.

    The two reports are the published ones, aggregated to a day; the check
    therefore catches a report that loses or doubles calls.
    """
    totals = fact.groupBy("call_date").agg(F.count(F.lit(1)).alias("total_calls"))
    teams = (
        reports.manager_rollup(fact, org_lines, managers)
        .groupBy("call_date")
        .agg(F.sum("team_calls_handled").alias("team_calls"))
    )
    unmapped = reports.unmapped_daily(fact, org_lines).select(
        "call_date", F.col("unmapped_call_count").alias("unmapped_calls")
    )
    joined = totals.join(teams, "call_date", "left").join(unmapped, "call_date", "left")
    team_calls = F.coalesce(F.col("team_calls"), F.lit(0)).cast("long")
    unmapped_calls = F.coalesce(F.col("unmapped_calls"), F.lit(0)).cast("long")
    other = F.col("total_calls") - team_calls - unmapped_calls
    return joined.select(
        "call_date",
        "total_calls",
        team_calls.alias("team_calls"),
        unmapped_calls.alias("unmapped_calls"),
        other.alias("other_calls"),
        (other == 0).alias("holds"),
    )
