"""The dashboard measure layer: named measures evaluated at any grain.

A *grain* is a list of model columns (``model_join``'s columns, such as
``call_date``, ``iso_week``, ``manager_id`` or ``reason``). *Slicers* map a
model column to a boolean condition on it. Each measure knows which slicers
it obeys:

* plain measures (volume, handle time, resolution, distinct agents or
  calls) obey every slicer;
* the unmapped measures replace any slicer on the assignment status, and are
  computed with the status removed from the grain;
* the agent ranks ignore slicers on agent columns, so filtering to some
  agents keeps their ranks; peers are the agents sharing ``manager_id``;
* the team rank ignores slicers on manager columns and ranks listed managers
  only;
* the rolling means look back past any date slicer, which then only chooses
  the dates shown;
* the global row count ignores every slicer.

Measures are computed from *totals*: rows that carry a number of calls, their
seconds and how many were resolved. ``evaluate_fact`` adds calls up per agent
and day before it looks up agents and managers, so a busy login costs a row a
day in those joins, not a row per call. Each family is then one aggregation
(plus a window for ranks and rolling means), and families are joined on the
grain at the end.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from switchyard.functions.calendar import calendar_columns
from switchyard.functions.metrics import COPIES, distinct_count, mean_of, rate_of, with_copies
from switchyard.operators.rolling import calendar_window_mean_dense, row_window_mean
from switchyard.plans.warehouse import CALENDAR_PADDING_DAYS, FACT_COLUMNS, UNMAPPED, with_attributes

AGENT_COLUMNS = ("agent_num", "agent_name", "manager_assignment_status")
MANAGER_COLUMNS = ("manager_id", "manager_name", "title")
DATE_COLUMNS = (
    "call_date",
    "day_of_week",
    "day_name",
    "is_weekday",
    "iso_week",
    "month_num",
    "month_name",
    "year_num",
    "year_month",
)
STATUS = "manager_assignment_status"
RECON_FAIL = "FAIL - duplicate call_ref present in fact_call_clean"
ROLLING_DAYS = 7
SCOPE = "__scope"
TOTALS = ("calls", "duration_total", "resolved_total")
# Measures that count call references, which totals over several calls lack.
REFERENCE_MEASURES = ("distinct_call_refs", "dedup_integrity")
# Shown as 0 on dates that have a rolling mean but no calls.
COUNTS = (
    "calls_handled",
    "active_agents",
    "distinct_call_refs",
    "rows_in_context",
    "unmapped_call_count",
    "unmapped_agent_count",
)

Slicers = Mapping[str, Column]


@dataclass(frozen=True)
class Measure:
    """A named measure and the family that fixes its filter rules."""

    name: str
    family: str
    doc: str


MEASURES: dict[str, Measure] = {
    m.name: m
    for m in (
        Measure("calls_handled", "plain", "Calls in context."),
        Measure("avg_handle_time_sec", "plain", "Mean duration of the calls in context."),
        Measure("resolution_rate", "plain", "Resolved calls over calls; 0.0 when none resolved."),
        Measure("active_agents", "plain", "Distinct agents, recomputed per group."),
        Measure("distinct_call_refs", "plain", "Distinct call references in context."),
        Measure("rows_in_context", "plain", "Fact rows in context."),
        Measure("dedup_integrity", "plain", "PASS when rows in context equal distinct calls."),
        Measure("unmapped_call_count", "unmapped", "Calls of agents with no org chart line."),
        Measure("unmapped_agent_count", "unmapped", "Distinct agents with no org chart line."),
        Measure("unmapped_call_pct", "unmapped", "Unmapped calls over all calls, status filter removed."),
        Measure("rank_within_team_by_volume", "agent_rank", "Volume rank among teammates."),
        Measure("rank_within_team_by_speed", "agent_rank", "Mean handle time rank among teammates, lowest first."),
        Measure("team_rank_by_volume", "team_rank", "Volume rank among listed managers."),
        Measure("rolling_7day_avg_handle_time", "rolling_7day", "Mean of daily means over seven calendar days."),
        Measure("rolling_7row_avg_handle_time", "rolling_7row", "Mean of the last seven active daily means."),
        Measure("fact_row_count", "global", "Rows of the whole fact, ignoring every filter."),
    )
}


def _sliced(model: DataFrame, where: Slicers, ignore: Sequence[str] = ()) -> DataFrame:
    conds = [cond for col, cond in where.items() if col not in ignore]
    return model.where(reduce(lambda a, b: a & b, conds)) if conds else model


def add_up(calls: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Totals of ``calls`` per group of ``keys``."""
    return calls.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("calls"),
        F.sum("duration_sec").alias("duration_total"),
        F.count_if(F.col("resolved_flag")).alias("resolved_total"),
    )


def _as_totals(model: DataFrame) -> DataFrame:
    """``model`` itself if it holds totals; else each call as a total of one."""
    if set(TOTALS) <= set(model.columns):
        return model
    return model.withColumns(
        {
            "calls": F.lit(1).cast("long"),
            "duration_total": F.col("duration_sec").cast("long"),
            "resolved_total": F.col("resolved_flag").cast("long"),
        }
    )


def _mean_duration() -> Column:
    return mean_of(F.sum("duration_total"), F.sum("calls"))


def _grouped(rows: DataFrame, by: Sequence[str], names: Sequence[str]) -> DataFrame:
    """The plain and unmapped measures in ``names``, in one aggregation."""
    calls = F.sum("calls")
    unmapped = F.col(STATUS) == F.lit(UNMAPPED)
    unmapped_calls = F.sum(F.when(unmapped, F.col("calls")).otherwise(0))
    references = distinct_count("call_ref") if COPIES in rows.columns else F.count_distinct("call_ref")
    # Built on demand: a fact without agent attributes has no status column.
    exprs = {
        "calls_handled": lambda: calls,
        "avg_handle_time_sec": _mean_duration,
        "resolution_rate": lambda: rate_of(F.sum("resolved_total"), calls),
        "active_agents": lambda: F.count_distinct("agent_num"),
        "distinct_call_refs": lambda: references,
        "rows_in_context": lambda: calls,
        "dedup_integrity": lambda: F.when(calls == references, F.lit("PASS")).otherwise(F.lit(RECON_FAIL)),
        "unmapped_call_count": lambda: unmapped_calls,
        "unmapped_agent_count": lambda: F.count_distinct(F.when(unmapped, F.col("agent_num"))),
        "unmapped_call_pct": lambda: rate_of(unmapped_calls, calls),
    }
    aggs = [exprs[n]().alias(n) for n in names]
    return rows.groupBy(*by).agg(*aggs) if aggs else rows.select(*by).distinct()


def _agent_rank(model: DataFrame, by: Sequence[str], where: Slicers) -> DataFrame:
    if "agent_num" not in by:
        raise ValueError("agent ranks need agent_num in the grain")
    rows = _sliced(model, where, ignore=AGENT_COLUMNS)
    keys = list(dict.fromkeys([*by, "manager_id"]))
    per_agent = rows.groupBy(*keys).agg(
        F.sum("calls").alias("__calls"),
        _mean_duration().alias("__aht"),
    )
    peers = [c for c in keys if c not in AGENT_COLUMNS and c not in MANAGER_COLUMNS] + ["manager_id"]
    w = Window.partitionBy(*peers)
    return per_agent.select(
        *by,
        F.rank().over(w.orderBy(F.col("__calls").desc())).cast("int").alias("rank_within_team_by_volume"),
        F.rank().over(w.orderBy(F.col("__aht").asc())).cast("int").alias("rank_within_team_by_speed"),
    )


def _team_rank(model: DataFrame, by: Sequence[str], where: Slicers) -> DataFrame:
    if "manager_id" not in by or any(c in by for c in AGENT_COLUMNS):
        raise ValueError("the team rank needs manager_id and no agent column in the grain")
    rows = _sliced(model, where, ignore=("manager_id", "manager_name")).where(F.col("title").isNotNull())
    per_team = rows.groupBy(*by).agg(F.sum("calls").alias("__calls"))
    peers = [c for c in by if c not in MANAGER_COLUMNS]
    w = Window.partitionBy(*peers).orderBy(F.col("__calls").desc())
    return per_team.select(*by, F.rank().over(w).cast("int").alias("team_rank_by_volume"))


def _split_dates(by: Sequence[str], where: Slicers, kind: str) -> tuple[list[str], dict[str, Column]]:
    if "call_date" not in by or any(c in by for c in DATE_COLUMNS if c != "call_date"):
        raise ValueError(f"{kind} needs call_date, and no other date column, in the grain")
    entity = [c for c in by if c != "call_date"]
    date_slicers = {c: cond for c, cond in where.items() if c in DATE_COLUMNS}
    return entity, date_slicers


def _with_dates_sliced(rows: DataFrame, date_slicers: Mapping[str, Column]) -> DataFrame:
    """Apply date slicers to output rows keyed by ``call_date``."""
    if not date_slicers:
        return rows
    attributes = [c for c in DATE_COLUMNS if c != "call_date"]
    if not any(c in attributes for c in date_slicers):
        return _sliced(rows, date_slicers)
    widened = rows.select("*", *calendar_columns("call_date"))
    return _sliced(widened, date_slicers).drop(*attributes)


def _daily_means(model: DataFrame, entity: Sequence[str], where: Slicers) -> DataFrame:
    rows = _sliced(model, where, ignore=DATE_COLUMNS)
    return rows.groupBy(*entity, "call_date").agg(_mean_duration().alias("__daily"))


def _rolling_7day(model: DataFrame, by: Sequence[str], where: Slicers) -> DataFrame:
    entity, date_slicers = _split_dates(by, where, "the rolling mean")
    dense = calendar_window_mean_dense(
        _daily_means(model, entity, where),
        entity,
        "call_date",
        "__daily",
        days=ROLLING_DAYS,
        out_date_col="call_date",
        mean_col="rolling_7day_avg_handle_time",
    )
    return _with_dates_sliced(dense, date_slicers)


def _rolling_7row(model: DataFrame, by: Sequence[str], where: Slicers) -> DataFrame:
    entity, date_slicers = _split_dates(by, where, "the row-based rolling mean")
    if "agent_num" not in entity:
        raise ValueError("the row-based rolling mean is defined for one agent: put agent_num in the grain")
    daily = _daily_means(model, entity, where)
    rolled = row_window_mean(
        daily, entity, "call_date", "__daily", rows=ROLLING_DAYS, mean_col="rolling_7row_avg_handle_time"
    ).drop("__daily")
    return _with_dates_sliced(rolled, date_slicers)


def _join(left: DataFrame, right: DataFrame, by: Sequence[str], how: str) -> DataFrame:
    renamed = right.select(*[F.col(c).alias(f"__k_{c}") for c in by], *[c for c in right.columns if c not in by])
    cond = [F.col(c).eqNullSafe(F.col(f"__k_{c}")) for c in by]
    joined = left.join(renamed, cond, how)
    if how == "full":
        keys = [F.coalesce(F.col(c), F.col(f"__k_{c}")).alias(c) for c in by]
        rest = [c for c in joined.columns if c not in by and not c.startswith("__k_")]
        return joined.select(*keys, *rest)
    return joined.drop(*[f"__k_{c}" for c in by])


def evaluate(
    model: DataFrame,
    measures: Sequence[str],
    by: Sequence[str] = (),
    where: Slicers | None = None,
) -> DataFrame:
    """Evaluate ``measures`` per group of ``by`` under ``where``.

    ``model`` holds calls or, from ``add_up``, totals of them. Rows are the
    groups that have calls in the sliced model, plus, when a calendar rolling
    mean is asked for, the dates whose window holds data; on those without
    calls the counts are 0.
    Output columns are ``by`` followed by ``measures`` in the order given.
    """
    where = dict(where or {})
    shown = list(by)
    unknown = [m for m in measures if m not in MEASURES]
    if unknown:
        raise ValueError(f"unknown measure(s): {', '.join(unknown)}")
    missing = [c for c in (*shown, *where) if c not in model.columns]
    if missing:
        raise ValueError(f"not model columns: {', '.join(missing)}")
    families = {MEASURES[m].family for m in measures}
    total = model.select(F.sum("calls") if "calls" in model.columns else F.count(F.lit(1))).scalar()
    # With no grain, every family is one row; a constant key joins them.
    by = shown or [SCOPE]
    if "calls" not in model.columns and any(m in REFERENCE_MEASURES for m in measures):
        model = with_copies(model, "call_ref")
    model = _as_totals(model).withColumn(SCOPE, F.lit(1))

    plain = [m for m in measures if MEASURES[m].family == "plain"]
    unmapped = [m for m in measures if MEASURES[m].family == "unmapped"]
    status_matters = STATUS in by or STATUS in where
    if families == {"rolling_7day"}:
        result = _rolling_7day(model, by, where)
    elif families == {"rolling_7row"}:
        result = _rolling_7row(model, by, where)
    else:
        result = _grouped(_sliced(model, where), by, plain if status_matters else plain + unmapped)
        if unmapped and status_matters:
            keys = [c for c in by if c != STATUS]
            if not keys:
                keys, result = [SCOPE], result.withColumn(SCOPE, F.lit(1))
            result = _join(result, _grouped(_sliced(model, where, ignore=[STATUS]), keys, unmapped), keys, "left")
        if "agent_rank" in families:
            result = _join(result, _agent_rank(model, by, where), by, "left")
        if "team_rank" in families:
            result = _join(result, _team_rank(model, by, where), by, "left")
        if "rolling_7day" in families:
            result = _join(result, _rolling_7day(model, by, where), by, "full")
            result = result.fillna(0, [m for m in measures if m in COUNTS])
        if "rolling_7row" in families:
            result = _join(result, _rolling_7row(model, by, where), by, "left")
    if "global" in families:
        result = result.withColumn("fact_row_count", total)
    return result.select(*shown, *measures)


def evaluate_fact(
    fact: DataFrame,
    org_lines: DataFrame,
    managers: DataFrame,
    measures: Sequence[str],
    by: Sequence[str] = (),
    where: Slicers | None = None,
) -> DataFrame:
    """``evaluate`` over the call model of ``fact``, added up before its joins.

    Calls are totalled per agent, day and the fact's own columns that the
    grain or a slicer names; agents and managers are looked up for the totals.
    """
    used = {*by, *(where or {})}
    if any(m in REFERENCE_MEASURES for m in measures):
        used.add("call_ref")
    keys = ["agent_num", "call_date", *[c for c in FACT_COLUMNS if c in used and c not in ("agent_num", "call_date")]]
    return evaluate(with_attributes(add_up(fact, keys), org_lines, managers), measures, by, where)


def rolling_by_period(fact: DataFrame) -> DataFrame:
    """Both rolling handle times as of the last day of a week and of the whole
    calendar, per agent and over all agents.

    ``agent_num`` is NULL for all agents, ``week_start`` for the whole calendar,
    which ends ``CALENDAR_PADDING_DAYS`` after the last call and so has no
    seven-day mean. The seven-row mean needs a period whose calls come from one
    agent. Periods without either value have no row; an empty fact gives none.
    """
    daily = add_up(fact, ["agent_num", "call_date"]).withColumn("mean", mean_of(F.col("duration_total"), F.col("calls")))
    daily = row_window_mean(daily, ["agent_num"], "call_date", "mean", rows=ROLLING_DAYS, mean_col="last_rows")
    daily = daily.withColumn("week_start", F.trunc("call_date", "week"))
    everyone = daily.groupBy("call_date", "week_start").agg(
        _mean_duration().alias("mean"),
        F.min("agent_num").alias("least"),
        F.max("agent_num").alias("greatest"),
        F.max("last_rows").alias("last_rows"),
    )
    # A Monday-to-Sunday week is the seven days up to its last one.
    week_mean = F.when(F.grouping("week_start") == 0, F.avg("mean")).alias("rolling_7day_avg_handle_time")
    latest = F.max_by("last_rows", "call_date")
    one_agent = F.min("least") == F.max("greatest")
    row_mean = "rolling_7row_avg_handle_time"
    agents = daily.groupingSets([["agent_num", "week_start"], ["agent_num"]], "agent_num", "week_start").agg(week_mean, latest.alias(row_mean))
    whole = everyone.groupingSets([["week_start"], []], "week_start").agg(week_mean, F.when(one_agent, latest).alias(row_mean))
    periods = agents.unionByName(whole.withColumn("agent_num", F.lit(None).cast("int")))
    calendar_end = fact.select(F.date_add(F.max("call_date"), CALENDAR_PADDING_DAYS)).scalar()
    return periods.where(F.coalesce("rolling_7day_avg_handle_time", row_mean).isNotNull()).select(
        "agent_num",
        "week_start",
        F.coalesce(F.date_add("week_start", 6), calendar_end).alias("last_date"),
        "rolling_7day_avg_handle_time",
        row_mean,
    )
