"""Daily reports over the clean fact.

Every report first aggregates calls to one row per agent and day (a partially
aggregated shuffle, so the busiest shared login costs one row per map task
and day) and only then joins the small dimension attributes and ranks. The
ranks therefore run over one row per peer, never over raw calls. Means are
carried as integer sums and counts up to the reported grain and divided
there, so team means are per call, never means of agent means.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from switchyard.functions.metrics import mean_of, rate_of
from switchyard.operators.ranking import rank_within
from switchyard.operators.rolling import calendar_window_mean, row_window_span
from switchyard.plans.warehouse import UNMAPPED, with_agent, with_manager

SCORECARD_COLUMNS = (
    "call_date",
    "manager_id",
    "manager_name",
    "agent_num",
    "agent_name",
    "calls_handled",
    "avg_handle_time_sec",
    "resolution_rate",
    "rank_within_team_by_volume",
    "rank_within_team_by_speed",
)
ROLLUP_COLUMNS = (
    "call_date",
    "manager_id",
    "manager_name",
    "team_calls_handled",
    "active_agents",
    "team_avg_handle_time_sec",
    "team_resolution_rate",
    "team_rank_by_volume",
)
# Agent-days reported by the truncation audit.
TRUNCATION_TOP = 20
# Calendar days and active rows in a rolling window.
ROLLING_DAYS = 7


def agent_days(fact: DataFrame) -> DataFrame:
    """One row per (call_date, agent_num): calls, total duration, resolved calls."""
    return fact.groupBy("call_date", "agent_num").agg(
        F.count(F.lit(1)).alias("calls"),
        F.sum("duration_sec").alias("duration_total"),
        F.count_if(F.col("resolved_flag")).alias("resolved"),
    )


def on_date(fact: DataFrame, check_date: dt.date | str | None) -> DataFrame:
    """The fact's rows of ``check_date``, by default its earliest call date.

    The default is a scalar subquery, so the date is found by Spark, not
    collected by the caller.
    """
    if check_date is None:
        target: Column = fact.select(F.min("call_date")).scalar()
    else:
        target = F.lit(str(check_date)).cast("date")
    return fact.where(F.col("call_date") == target)


def agent_scorecard(fact: DataFrame, org_lines: DataFrame, managers: DataFrame) -> DataFrame:
    """Per agent and day: calls, mean handle time, resolution rate and both
    ranks among teammates (same day and ``manager_id``; a NULL manager is
    one team). Speed ranks the unrounded mean, lowest first."""
    days = with_manager(with_agent(agent_days(fact), org_lines), managers)
    scored = days.select(
        "call_date",
        "manager_id",
        "manager_name",
        "agent_num",
        "agent_name",
        F.col("calls").alias("calls_handled"),
        mean_of(F.col("duration_total"), F.col("calls")).alias("avg_handle_time_sec"),
        rate_of(F.col("resolved"), F.col("calls")).alias("resolution_rate"),
    )
    team = ["call_date", "manager_id"]
    scored = rank_within(scored, team, F.col("calls_handled").desc(), "rank_within_team_by_volume")
    scored = rank_within(scored, team, F.col("avg_handle_time_sec").asc(), "rank_within_team_by_speed")
    return scored.select(*SCORECARD_COLUMNS)


def manager_rollup(fact: DataFrame, org_lines: DataFrame, managers: DataFrame) -> DataFrame:
    """Per listed manager and day: calls, active agents, per-call mean handle
    time and resolution rate, ranked across that day's teams by calls.

    Calls of unmapped agents and of agents whose manager is blank or not on
    the manager list are left out on purpose (an inner join).
    """
    days = with_manager(with_agent(agent_days(fact), org_lines), managers, how="inner")
    teams = days.groupBy("call_date", "manager_id", "manager_name").agg(
        F.sum("calls").alias("team_calls_handled"),
        F.count(F.lit(1)).alias("active_agents"),
        F.sum("duration_total").alias("duration_total"),
        F.sum("resolved").alias("resolved"),
    )
    teams = teams.select(
        "call_date",
        "manager_id",
        "manager_name",
        "team_calls_handled",
        "active_agents",
        mean_of(F.col("duration_total"), F.col("team_calls_handled")).alias("team_avg_handle_time_sec"),
        rate_of(F.col("resolved"), F.col("team_calls_handled")).alias("team_resolution_rate"),
    )
    ranked = rank_within(teams, ["call_date"], F.col("team_calls_handled").desc(), "team_rank_by_volume")
    return ranked.select(*ROLLUP_COLUMNS)


def _unmapped_by_day(fact: DataFrame, org_lines: DataFrame) -> DataFrame:
    days = with_agent(agent_days(fact).select("call_date", "agent_num", "calls"), org_lines)
    unmapped = F.col("manager_assignment_status") == F.lit(UNMAPPED)
    return days.groupBy("call_date").agg(
        F.coalesce(F.sum(F.when(unmapped, F.col("calls"))), F.lit(0)).cast("long").alias("unmapped_call_count"),
        F.count_if(unmapped).cast("long").alias("unmapped_agent_count"),
        F.sum("calls").cast("long").alias("day_calls"),
    )


def unmapped_daily(fact: DataFrame, org_lines: DataFrame) -> DataFrame:
    """Per day with any: calls and distinct agents with no org chart line."""
    return (
        _unmapped_by_day(fact, org_lines)
        .where(F.col("unmapped_call_count") > 0)
        .select("call_date", "unmapped_call_count", "unmapped_agent_count")
    )


def unmapped_share(fact: DataFrame, org_lines: DataFrame) -> DataFrame:
    """:func:`unmapped_daily` plus its 0-1 share of all that day's calls."""
    return (
        _unmapped_by_day(fact, org_lines)
        .where(F.col("unmapped_call_count") > 0)
        .select(
            "call_date",
            "unmapped_call_count",
            "unmapped_agent_count",
            rate_of(F.col("unmapped_call_count"), F.col("day_calls")).alias("unmapped_call_pct"),
        )
    )


def grand_totals(fact: DataFrame) -> DataFrame:
    """One row over every call: calls, mean handle time, resolution rate and
    distinct agents. An empty fact gives 0 counts and NULL mean and rate."""
    return fact.agg(
        F.count(F.lit(1)).alias("calls_handled"),
        mean_of(F.sum("duration_sec"), F.count(F.lit(1))).alias("avg_handle_time_sec"),
        rate_of(F.count_if(F.col("resolved_flag")), F.count(F.lit(1))).alias("resolution_rate"),
        F.count_distinct("agent_num").alias("active_agents"),
    )


def agent_scorecard_on_date(
    fact: DataFrame,
    org_lines: DataFrame,
    managers: DataFrame,
    check_date: dt.date | str | None = None,
) -> DataFrame:
    """The scorecard of one date, without names or the speed rank.

    Ranks are within one day, so filtering the calls to that day first gives
    the same values and reads only that day's calls.
    """
    card = agent_scorecard(on_date(fact, check_date), org_lines, managers)
    return card.select(
        "call_date",
        "manager_id",
        "agent_num",
        "calls_handled",
        "avg_handle_time_sec",
        "resolution_rate",
        "rank_within_team_by_volume",
    )


def manager_rollup_on_date(
    fact: DataFrame,
    org_lines: DataFrame,
    managers: DataFrame,
    check_date: dt.date | str | None = None,
) -> DataFrame:
    """The team rollup of one date, ranks included."""
    return manager_rollup(on_date(fact, check_date), org_lines, managers)


def daily_agent_stats(fact: DataFrame) -> DataFrame:
    """Mean handle time per agent and active day, as a double."""
    return agent_days(fact).select(
        "agent_num",
        "call_date",
        mean_of(F.col("duration_total"), F.col("calls")).alias("daily_avg_handle_time"),
    )


def rolling_7day(fact: DataFrame) -> DataFrame:
    """Per active agent-day: the unweighted mean of the daily means of the
    agent's active dates in the last seven calendar days, and their number."""
    return calendar_window_mean(
        daily_agent_stats(fact),
        ["agent_num"],
        "call_date",
        "daily_avg_handle_time",
        days=ROLLING_DAYS,
        mean_col="rolling_7day_avg_handle_time",
        count_col="days_with_calls_in_window",
    )


def window_span_audit(fact: DataFrame) -> DataFrame:
    """Full seven-row windows of active days that reach back more than seven
    calendar days."""
    spans = row_window_span(daily_agent_stats(fact), ["agent_num"], "call_date", rows=ROLLING_DAYS)
    return spans.where(
        (F.col("rows_in_window") == ROLLING_DAYS) & (F.col("window_calendar_span") > ROLLING_DAYS)
    ).select("agent_num", "call_date", "window_start_date", "rows_in_window", "window_calendar_span")


def truncation_audit(fact: DataFrame, top: int = TRUNCATION_TOP) -> DataFrame:
    """The agent-days whose integer-truncated mean handle time understates the
    exact mean most; exact matches are left out, ties go to the earlier date
    and then the smaller agent number. Planned as a distributed top-k."""
    days = agent_days(fact).select(
        "call_date",
        "agent_num",
        F.expr("duration_total div calls").cast("int").alias("aht_int_truncated"),
        mean_of(F.col("duration_total"), F.col("calls")).alias("aht_float_correct"),
    )
    losses = days.withColumn(
        "truncation_loss_sec", F.col("aht_float_correct") - F.col("aht_int_truncated")
    ).where(F.col("aht_float_correct") != F.col("aht_int_truncated"))
    return losses.orderBy(
        F.col("truncation_loss_sec").desc(), F.col("call_date").asc(), F.col("agent_num").asc()
    ).limit(top)


def hourly_load_profile(fact: DataFrame, org_lines: DataFrame, managers: DataFrame) -> DataFrame:
    """Calls and mean handle time per team, day and hour in which calls start.

    The hour is that of ``start_ts`` as written; calls of agents without a
    manager form one team, so every call is counted once.
    """
    hours = fact.groupBy("call_date", F.hour("start_ts").alias("start_hour"), "agent_num").agg(
        F.count(F.lit(1)).alias("calls"), F.sum("duration_sec").alias("duration_total")
    )
    teams = with_manager(with_agent(hours, org_lines), managers)
    return teams.groupBy("call_date", "start_hour", "manager_id", "manager_name").agg(
        F.sum("calls").alias("calls_handled"),
        mean_of(F.sum("duration_total"), F.sum("calls")).alias("avg_handle_time_sec"),
    )


def reason_daily_trend(fact: DataFrame) -> DataFrame:
    """Per contact reason and active day: calls, mean handle time, resolution
    rate, and calls a day over the last seven calendar days.

    Idle days count as 0 in that mean; days before the fact's first call date
    are no part of its window. Calls without a reason are one group.
    """
    calls = F.count(F.lit(1))
    daily = fact.groupBy("reason", "call_date").agg(
        calls.alias("calls_handled"),
        mean_of(F.sum("duration_sec"), calls).alias("avg_handle_time_sec"),
        rate_of(F.count_if(F.col("resolved_flag")), calls).alias("resolution_rate"),
    )
    window = Window.partitionBy("reason").orderBy(F.unix_date("call_date")).rangeBetween(1 - ROLLING_DAYS, 0)
    first_date = fact.select(F.min("call_date")).scalar()
    days = F.least(F.datediff("call_date", first_date) + 1, F.lit(ROLLING_DAYS))
    return daily.withColumn("rolling_7day_avg_calls", mean_of(F.sum("calls_handled").over(window), days))


def agent_tenure_scorecard(fact: DataFrame, org_lines: DataFrame) -> DataFrame:
    """Scorecard per agent and Monday-to-Sunday week, with the weeks since the
    agent's first call; ranks compare the agents of a manager in that week."""
    weeks = agent_days(fact).groupBy("agent_num", F.trunc("call_date", "week").alias("week_start")).agg(
        F.sum("calls").alias("calls_handled"),
        mean_of(F.sum("duration_total"), F.sum("calls")).alias("avg_handle_time_sec"),
        rate_of(F.sum("resolved"), F.sum("calls")).alias("resolution_rate"),
    )
    first_week = F.min("week_start").over(Window.partitionBy("agent_num"))
    weeks = weeks.withColumn("weeks_since_first_call", (F.datediff("week_start", first_week) / 7).cast("int"))
    team = ["week_start", "manager_id"]
    scored = with_agent(weeks, org_lines)
    scored = rank_within(scored, team, F.col("calls_handled").desc(), "rank_within_team_by_volume")
    scored = rank_within(scored, team, F.col("avg_handle_time_sec").asc(), "rank_within_team_by_speed")
    return scored.select(
        "agent_num",
        "week_start",
        "weeks_since_first_call",
        "agent_name",
        "manager_id",
        "calls_handled",
        "avg_handle_time_sec",
        "resolution_rate",
        "rank_within_team_by_volume",
        "rank_within_team_by_speed",
    )
