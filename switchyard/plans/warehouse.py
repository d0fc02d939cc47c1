"""The warehouse: clean fact, agent / manager / date dimensions, slice model.

The fact holds one row per call: the competing version with the greatest
load timestamp, ties going to the later feed and then the later line. The
agent dimension keeps every org chart agent and adds a placeholder for each
agent that has calls but no org chart line, so joining the fact to it never
loses a call. The hierarchy has no history: today's manager applies to every
past call.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from switchyard.functions.calendar import calendar_columns
from switchyard.operators.lookup import latest_per_key, lookup_with_status
from switchyard.operators.versions import latest_version
from switchyard.plans.staging import run_time
from switchyard.sources.feeds import FEEDS

MAPPED = "MAPPED"
UNMAPPED = "UNMAPPED_ORG_CHART_GAP"

# Calendar of an empty fact: this default year, without padding.
EMPTY_CALENDAR = ("2026-01-01", "2026-12-31")
# Days added before the first and after the last call date of the calendar.
CALENDAR_PADDING_DAYS = 30

FACT_COLUMNS = (
    "call_ref",
    "agent_num",
    "call_date",
    "start_ts",
    "duration_sec",
    "reason",
    "resolved_flag",
    "winning_source",
    "load_ts",
    "loaded_at",
)
# What the call model shows of the fact: all but the load columns.
MODEL_COLUMNS = FACT_COLUMNS[:-2]
VERSION_ARRIVAL = ("source_order", "export_row")


def winners(lines: DataFrame, *, tie: str = "last") -> DataFrame:
    """The winning version of each call, with its rank columns kept.

    ``lines`` are competing versions; when they carry an ``is_valid`` column
    (all parsed lines), only valid lines can win.
    """
    eligible = F.col("is_valid") if "is_valid" in lines.columns else None
    return latest_version(
        lines, ["call_ref"], "load_ts", VERSION_ARRIVAL, tie=tie, eligible=eligible
    )


def build_fact(lines: DataFrame, run_ts: datetime | None = None, *, tie: str = "last") -> DataFrame:
    """``fact_call_clean``: one row per call, the whole winning version.

    ``lines`` are the competing versions, or all parsed lines with an
    ``is_valid`` marker (see :func:`winners`). The feed's name is looked up
    for the winners only: every column less is memory saved in the ranking.
    """
    feed_names = F.create_map(*[F.lit(v) for name, _, order in FEEDS for v in (order, name)])
    return winners(lines.drop("source_system"), tie=tie).select(
        "call_ref",
        "agent_num",
        "call_date",
        "start_ts",
        "duration_sec",
        "reason",
        "resolved_flag",
        feed_names[F.col("source_order")].alias("winning_source"),
        "load_ts",
        run_time(run_ts).alias("loaded_at"),
    )


def current_org_lines(org_chart: DataFrame) -> DataFrame:
    """The current org chart line per agent (greatest export row), values
    copied unchanged: ``agent_num, agent_name, manager_id``."""
    return latest_per_key(org_chart, "AgentNum", "ExportRow").select(
        F.col("AgentNum").cast("int").alias("agent_num"),
        F.col("AgentName").alias("agent_name"),
        F.col("ManagerID").alias("manager_id"),
    )


def dim_manager(managers: DataFrame) -> DataFrame:
    """``dim_manager``: the manager list under warehouse names."""
    return managers.select(
        F.col("ManagerID").alias("manager_id"),
        F.col("ManagerName").alias("manager_name"),
        F.col("Title").alias("title"),
    )


def dim_agent(fact: DataFrame, org_lines: DataFrame) -> DataFrame:
    """``dim_agent``: org chart agents (``MAPPED``, even with a blank or unknown
    manager) plus a placeholder per agent with calls but no org chart line."""
    listed = org_lines.select("agent_num", "agent_name", "manager_id", F.lit(MAPPED).alias("manager_assignment_status"))
    missing = (
        fact.select("agent_num")
        .distinct()
        .join(org_lines.select("agent_num"), "agent_num", "left_anti")
        .select(
            "agent_num",
            F.lit(None).cast("string").alias("agent_name"),
            F.lit(None).cast("string").alias("manager_id"),
            F.lit(UNMAPPED).alias("manager_assignment_status"),
        )
    )
    return listed.unionByName(missing)


def dim_date(fact: DataFrame) -> DataFrame:
    """``dim_date``: every day from the first call date minus 30 days to the
    last plus 30, or the default year when the fact is empty."""
    lo, hi = EMPTY_CALENDAR
    bounds = fact.agg(
        F.coalesce(F.date_sub(F.min("call_date"), CALENDAR_PADDING_DAYS), F.lit(lo).cast("date")).alias("lo"),
        F.coalesce(F.date_add(F.max("call_date"), CALENDAR_PADDING_DAYS), F.lit(hi).cast("date")).alias("hi"),
    )
    days = bounds.select(F.explode(F.sequence("lo", "hi")).alias("date_key"))
    return days.select("date_key", *calendar_columns("date_key"))


def with_agent(rows: DataFrame, org_lines: DataFrame) -> DataFrame:
    """Attach ``agent_name``, ``manager_id`` and ``manager_assignment_status``
    to rows keyed by ``agent_num``; the row count never changes.

    This is the fact-to-``dim_agent`` join: an agent with rows but no org
    chart line gets the placeholder values.
    """
    return lookup_with_status(
        rows,
        org_lines,
        "agent_num",
        ["agent_name", "manager_id"],
        status_col="manager_assignment_status",
        matched=MAPPED,
        unmatched=UNMAPPED,
    )


def with_manager(rows: DataFrame, managers: DataFrame, *, how: str = "left") -> DataFrame:
    """Attach ``manager_name`` and ``title`` where ``manager_id`` equals a
    listed manager exactly. ``how="inner"`` keeps only such rows."""
    return rows.join(dim_manager(managers), "manager_id", how)


def with_attributes(rows: DataFrame, org_lines: DataFrame, managers: DataFrame) -> DataFrame:
    """``rows`` keyed by ``agent_num`` and ``call_date`` with agent, manager
    and date attributes.

    Date attributes are computed from ``call_date`` with the date
    dimension's own rules; the calendar covers every call date, so this
    equals joining to it, without a join. Agents are joined to managers
    first, so ``rows`` are shuffled once at most, and never by manager, where
    all calls without one would meet.
    """
    return lookup_with_status(
        rows,
        with_manager(org_lines, managers),
        "agent_num",
        ["agent_name", "manager_id", "manager_name", "title"],
        status_col="manager_assignment_status",
        matched=MAPPED,
        unmatched=UNMAPPED,
    ).select(
        *rows.columns,
        "agent_name",
        "manager_id",
        "manager_assignment_status",
        "manager_name",
        "title",
        *calendar_columns("call_date"),
    )


def model_join(fact: DataFrame, org_lines: DataFrame, managers: DataFrame) -> DataFrame:
    """Each call with its date, agent and manager attributes."""
    return with_attributes(fact.select(*MODEL_COLUMNS), org_lines, managers)
