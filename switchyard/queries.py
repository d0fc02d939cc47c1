"""Every job of the warehouse as a function of ``(spark, source_dir)``.

``source_dir`` holds one Parquet file per input table:
``calls_north_east``, ``calls_west_south``, ``calls_enterprise``,
``calls_qa_corrections``, ``org_chart_export`` and
``manager_reference_export`` (``<table>.parquet``). Each function returns a
lazy DataFrame; jobs that must write (loads, runs, streams) write into a new
folder under the session's checkpoint folder and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from switchyard.plans import checks, forecast, history, quality, reports, reviews, staging, warehouse
from switchyard.plans.tables import WarehouseTables
from switchyard.plans.views import UNMAPPED_VIEW
from switchyard.session import run_dir
from switchyard.sources.feeds import read_sources


def _tables(spark: SparkSession, source_dir: str, *, tie: str = "last") -> WarehouseTables:
    return WarehouseTables(read_sources(spark, source_dir), tie=tie)


def _stored(rows: DataFrame, table: str) -> DataFrame:
    """``rows`` written as a table of this run, and that table."""
    path = f"{run_dir(rows.sparkSession, table)}/{table}"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


# Staging and version resolution


def stage_raw(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the staging table, every feed line with parsed values, and return it."""
    return _stored(_tables(spark, source_dir).stage, "stg_call_raw")


def rejected_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the quarantine table, lines that cannot become facts with the first
    check they fail, and return it."""
    return _stored(_tables(spark, source_dir).rejects, "rejected_rows")


def source_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines read per feed and lookup."""
    return staging.source_row_counts(read_sources(spark, source_dir))


def reject_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rejected lines per feed."""
    return staging.reject_counts(read_sources(spark, source_dir))


def dedup_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Competing versions unioned, superseded and kept."""
    return staging.dedup_summary(_tables(spark, source_dir).competing)


def winning_source_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calls won per feed under the first-arrival tie rule, largest first."""
    from pyspark.sql import functions as F

    fact = _tables(spark, source_dir, tie="first").fact
    return (
        fact.groupBy(F.col("winning_source").alias("source"))
        .agg(F.count(F.lit(1)).alias("calls"))
        .orderBy(F.col("calls").desc(), F.col("source"))
    )


def version_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calls staged more than once, with their feeds newest first."""
    from switchyard.operators.versions import ordered_versions
    from switchyard.plans.warehouse import VERSION_ARRIVAL

    stage = _tables(spark, source_dir).stage
    return ordered_versions(stage, ["call_ref"], "source_system", "load_ts", VERSION_ARRIVAL)


def late_correction_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calls whose winning version came in a later export than their first
    valid version, with the lag; shows how far back corrections reach."""
    tables = _tables(spark, source_dir)
    return staging.late_corrections(tables.competing, tables.fact)


def agent_id_normalization(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each raw agent ID spelling with its agent number and line count."""
    return staging.agent_id_normalization(read_sources(spark, source_dir).union_feeds())


# Warehouse tables


def dim_agent(spark: SparkSession, source_dir: str) -> DataFrame:
    """Org chart agents plus placeholders for agents with calls but no line."""
    return _tables(spark, source_dir).dim_agent


def dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gap-free calendar around the fact's dates, padded 30 days."""
    return _tables(spark, source_dir).dim_date


def dim_date_empty(spark: SparkSession, source_dir: str) -> DataFrame:
    """The calendar of an empty fact: the default year."""
    from switchyard.plans.warehouse import dim_date as build_dim_date

    fact = _tables(spark, source_dir).fact
    return build_dim_date(fact.limit(0))


def model_join(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each call with date, agent and manager attributes."""
    return _tables(spark, source_dir).model


def unmapped_agents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Agents with clean calls but no org chart line, ascending."""
    t = _tables(spark, source_dir)
    return (
        t.fact.select("agent_num")
        .distinct()
        .join(t.org_lines.select("agent_num"), "agent_num", "left_anti")
        .orderBy("agent_num")
    )


# Reports


def agent_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily agent scorecard with volume and speed ranks among teammates."""
    t = _tables(spark, source_dir)
    return reports.agent_scorecard(t.fact, t.org_lines, t.managers)


def manager_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily team rollup per listed manager, ranked by volume."""
    t = _tables(spark, source_dir)
    return reports.manager_rollup(t.fact, t.org_lines, t.managers)


def unmapped_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per day: calls and agents with no org chart line, also published as a view."""
    t = _tables(spark, source_dir)
    reports.unmapped_daily(t.fact, t.org_lines).createOrReplaceTempView(UNMAPPED_VIEW)
    return spark.table(UNMAPPED_VIEW)


def unmapped_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unmapped calls per day with their 0-1 share of the day's calls."""
    t = _tables(spark, source_dir)
    return reports.unmapped_share(t.fact, t.org_lines)


def grand_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """One-row totals over every clean call."""
    return reports.grand_totals(_tables(spark, source_dir).fact)


def agent_scorecard_on_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """The scorecard of the earliest call date, without names or speed rank."""
    t = _tables(spark, source_dir)
    return reports.agent_scorecard_on_date(t.fact, t.org_lines, t.managers)


def manager_rollup_on_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """The team rollup of the earliest call date."""
    t = _tables(spark, source_dir)
    return reports.manager_rollup_on_date(t.fact, t.org_lines, t.managers)


def daily_agent_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean handle time per agent and active day."""
    return reports.daily_agent_stats(_tables(spark, source_dir).fact)


def rolling_7day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seven-calendar-day rolling mean of daily mean handle time per agent."""
    return reports.rolling_7day(_tables(spark, source_dir).fact)


def window_span_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seven-row windows that stretch beyond seven calendar days."""
    return reports.window_span_audit(_tables(spark, source_dir).fact)


def truncation_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top 20 agent-days understated most by an integer-truncated mean."""
    return reports.truncation_audit(_tables(spark, source_dir).fact)


# Validation and reconciliation


def validation_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile of the nightly extract's chosen calls before load."""
    t = _tables(spark, source_dir, tie="first")
    from switchyard.plans.warehouse import with_agent

    return quality.validation_summary(with_agent(t.fact, t.org_lines))


def validation_gate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gate verdict over the nightly extract's chosen calls."""
    return quality.validation_gate(_tables(spark, source_dir, tie="first").fact)


def dedup_integrity(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per call reference in the clean fact, or FAIL."""
    tables = _tables(spark, source_dir).with_parsed(run_dir(spark, "dedup_integrity"))
    return quality.dedup_integrity(tables.fact)


def reconcile_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calls where the two tie rules choose different lines."""
    return quality.reconcile_dedup(_tables(spark, source_dir).competing)


def volume_conservation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per day, team plus unmapped calls against all clean calls."""
    t = _tables(spark, source_dir)
    return quality.volume_conservation(t.fact, t.org_lines, t.managers)


def _warehouse_frames(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return checks.warehouse_frames(_tables(spark, source_dir).written(run_dir(spark, "checks")))


def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Nulls in required warehouse columns."""
    return checks.check_not_null(_warehouse_frames(spark, source_dir))


def check_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    """Duplicated keys per warehouse table."""
    return checks.check_unique(_warehouse_frames(spark, source_dir))


def check_foreign_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orphaned references between warehouse tables."""
    return checks.check_foreign_key(_warehouse_frames(spark, source_dir))


def check_predicate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Declared value rules of the warehouse tables."""
    return checks.check_predicate(_warehouse_frames(spark, source_dir))


def check_length(spark: SparkSession, source_dir: str) -> DataFrame:
    """Text values longer than their declared widths."""
    return checks.check_length(_warehouse_frames(spark, source_dir))


# Measure layer


def _evaluate(model: DataFrame, measures: list[str], by: list[str], where=None) -> DataFrame:
    from switchyard.plans.measures import evaluate

    return evaluate(model, measures, by, where)


def _measured(tables: WarehouseTables, measures: list[str], by: list[str], where=None) -> DataFrame:
    from switchyard.plans.measures import evaluate_fact

    return evaluate_fact(tables.fact, tables.org_lines, tables.managers, measures, by, where)


_CORE = ["calls_handled", "avg_handle_time_sec", "resolution_rate", "active_agents"]
_UNMAPPED = ["unmapped_call_count", "unmapped_agent_count", "unmapped_call_pct"]


def measures_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Core measures and unmapped volume per call date."""
    return _measured(_tables(spark, source_dir), _CORE + _UNMAPPED, ["call_date"])


def measures_by_manager_week(spark: SparkSession, source_dir: str) -> DataFrame:
    """Core measures per ISO week and manager; blank managers form one group."""
    return _measured(
        _tables(spark, source_dir),
        _CORE + ["unmapped_call_count"],
        ["year_num", "iso_week", "manager_id", "manager_name"],
    )


def measures_by_reason(spark: SparkSession, source_dir: str) -> DataFrame:
    """Core measures per contact reason (NULL reason is one group)."""
    return _evaluate(_tables(spark, source_dir).fact, _CORE, ["reason"])


def measure_rank_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    """Agent volume rank among teammates per ISO week."""
    return _measured(
        _tables(spark, source_dir),
        ["calls_handled", "rank_within_team_by_volume"],
        ["year_num", "iso_week", "agent_num", "manager_id"],
    )


def measure_rank_speed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Agent speed rank among teammates per ISO week."""
    return _measured(
        _tables(spark, source_dir),
        ["avg_handle_time_sec", "rank_within_team_by_speed"],
        ["year_num", "iso_week", "agent_num", "manager_id"],
    )


def measure_team_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Listed managers' volume rank per ISO week."""
    from pyspark.sql import functions as F

    out = _measured(
        _tables(spark, source_dir),
        ["calls_handled", "team_rank_by_volume"],
        ["year_num", "iso_week", "manager_id"],
    )
    return out.where(F.col("team_rank_by_volume").isNotNull()).select(
        "year_num",
        "iso_week",
        "manager_id",
        F.col("calls_handled").alias("team_calls_handled"),
        "team_rank_by_volume",
    )


def measure_rolling_7day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calendar seven-day rolling handle time per agent for every date,
    idle dates included."""
    out = _evaluate(
        _tables(spark, source_dir).fact, ["rolling_7day_avg_handle_time"], ["agent_num", "call_date"]
    )
    return out.withColumnRenamed("call_date", "date_key")


def measure_rolling_7row(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean of each agent's last seven active daily means (control measure)."""
    return _evaluate(
        _tables(spark, source_dir).fact, ["rolling_7row_avg_handle_time"], ["agent_num", "call_date"]
    )


def measure_unmapped(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unmapped measures with the assignment status in the grain."""
    return _measured(
        _tables(spark, source_dir),
        ["calls_handled", *_UNMAPPED],
        ["call_date", "manager_assignment_status"],
    )


def measure_rolling_by_period(spark: SparkSession, source_dir: str) -> DataFrame:
    """Both rolling handle times as of the end of each week and of the whole
    calendar, per agent and over all agents."""
    from switchyard.plans.measures import rolling_by_period

    return rolling_by_period(_tables(spark, source_dir).fact)


def hourly_load_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calls and mean handle time per team, day and hour of start, for staffing."""
    t = _tables(spark, source_dir)
    return reports.hourly_load_profile(t.fact, t.org_lines, t.managers)


def reason_daily_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Volume, handle time and resolution per contact reason and day, with the
    mean daily volume of the last seven calendar days."""
    return reports.reason_daily_trend(_tables(spark, source_dir).fact)


def agent_tenure_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly scorecard per agent, with the weeks since their first call."""
    t = _tables(spark, source_dir)
    return reports.agent_tenure_scorecard(t.fact, t.org_lines)


def team_rolling_7day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calendar seven-day rolling handle time per team (manager grain)."""
    out = _measured(
        _tables(spark, source_dir), ["rolling_7day_avg_handle_time"], ["manager_id", "call_date"]
    )
    return out.withColumnRenamed("call_date", "date_key")


def measure_recon(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dedup integrity measures per call date."""
    return _evaluate(
        _tables(spark, source_dir).fact,
        ["fact_row_count", "rows_in_context", "distinct_call_refs", "dedup_integrity"],
        ["call_date"],
    )


def measures_by_grain(
    spark: SparkSession,
    source_dir: str,
    measures: list[str] | None = None,
    by: list[str] | None = None,
    where=None,
) -> DataFrame:
    """Any measures at any grain under any slicers.

    By default: weekday calls per ISO week and manager, with volume, handle
    time, resolution, agents, unmapped volume and share, the team rank and
    the integrity measures.
    """
    from pyspark.sql import functions as F

    measures = measures or [
        *_CORE,
        "unmapped_call_count",
        "unmapped_call_pct",
        "team_rank_by_volume",
        "distinct_call_refs",
        "dedup_integrity",
        "fact_row_count",
    ]
    by = by or ["year_num", "iso_week", "manager_id"]
    where = where if where is not None else {"is_weekday": F.col("is_weekday")}
    return _measured(_tables(spark, source_dir), measures, by, where)


# Reconciliation between reports and measures


def _reconcile(left: DataFrame, right: DataFrame, keys: list[str], metrics: list[str]) -> DataFrame:
    from switchyard.operators.reconcile import reconcile

    return reconcile(left, right, keys, metrics)


def reconcile_scorecard_vs_measures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Agent scorecard against the measure layer per agent-day."""
    t = _tables(spark, source_dir)
    metrics = [*_CORE[:3], "rank_within_team_by_volume", "rank_within_team_by_speed"]
    left = reports.agent_scorecard(t.fact, t.org_lines, t.managers)
    right = _measured(t, metrics, ["call_date", "agent_num", "manager_id"])
    return _reconcile(left, right, ["call_date", "agent_num"], metrics)


def reconcile_rollup_vs_measures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Team rollup against the measure layer per listed manager and day."""
    from pyspark.sql import functions as F

    t = _tables(spark, source_dir)
    metrics = ["calls_handled", "active_agents", "avg_handle_time_sec", "resolution_rate", "team_rank_by_volume"]
    left = reports.manager_rollup(t.fact, t.org_lines, t.managers).select(
        "call_date",
        "manager_id",
        F.col("team_calls_handled").alias("calls_handled"),
        "active_agents",
        F.col("team_avg_handle_time_sec").alias("avg_handle_time_sec"),
        F.col("team_resolution_rate").alias("resolution_rate"),
        F.col("team_rank_by_volume"),
    )
    right = _measured(t, metrics, ["call_date", "manager_id"], {"title": F.col("title").isNotNull()})
    return _reconcile(left, right, ["call_date", "manager_id"], metrics)


def reconcile_rolling_vs_measure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sparse calendar rolling mean against the dense measure on active days."""
    t = _tables(spark, source_dir)
    left = reports.rolling_7day(t.fact).select("agent_num", "call_date", "rolling_7day_avg_handle_time")
    dense = _evaluate(t.fact, ["rolling_7day_avg_handle_time"], ["agent_num", "call_date"])
    active = reports.daily_agent_stats(t.fact).select("agent_num", "call_date")
    right = dense.join(active, ["agent_num", "call_date"], "left_semi")
    return _reconcile(left, right, ["agent_num", "call_date"], ["rolling_7day_avg_handle_time"])


def reconcile_unmapped_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reported unmapped share against the measure-layer share per day."""
    from pyspark.sql import functions as F

    t = _tables(spark, source_dir)
    left = reports.unmapped_share(t.fact, t.org_lines)
    right = _measured(t, _UNMAPPED, ["call_date"]).where(F.col("unmapped_call_count") > 0)
    return _reconcile(left, right, ["call_date"], _UNMAPPED)


def reconcile_totals_vs_measures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Grand totals against the same measures with no grain and no slicer."""
    from pyspark.sql import functions as F

    t = _tables(spark, source_dir)
    left = reports.grand_totals(t.fact).withColumn("scope", F.lit("all"))
    right = _measured(t, _CORE, []).withColumn("scope", F.lit("all"))
    return _reconcile(left, right, ["scope"], _CORE)


def reconcile_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily totals rebuilt from the agent scorecard against the measure
    layer's daily measures (volume, handle time, resolution, agents)."""
    from pyspark.sql import functions as F

    t = _tables(spark, source_dir)
    card = reports.agent_scorecard(t.fact, t.org_lines, t.managers)
    calls = F.sum("calls_handled")
    left = card.groupBy("call_date").agg(
        calls.alias("calls_handled"),
        (F.sum(F.col("avg_handle_time_sec") * F.col("calls_handled")) / calls).alias("avg_handle_time_sec"),
        (F.sum(F.col("resolution_rate") * F.col("calls_handled")) / calls).alias("resolution_rate"),
        F.count(F.lit(1)).alias("active_agents"),
    )
    right = _measured(t, _CORE, ["call_date"])
    return _reconcile(left, right, ["call_date"], _CORE)


# Teams over time, shifts and norms


def agent_team_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the periods in which agents belonged to managers, and the org chart
    lines without a valid date; returns the periods."""
    lines = spark.read.parquet(f"{source_dir.rstrip('/')}/{history.HISTORY_TABLE}.parquet")
    _stored(history.undated_lines(lines), "rejected_org_chart_lines")
    return _stored(history.agent_team_history(lines), "agent_team_history")


def team_rollup_as_assigned(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily team rollup by the team that each agent belonged to on the day."""
    t = _tables(spark, source_dir)
    return history.team_rollup_as_assigned(t.fact, agent_team_history(spark, source_dir), t.org_lines, t.managers)


def peak_concurrent_calls(spark: SparkSession, source_dir: str) -> DataFrame:
    """The most calls in progress at once, per team and day."""
    t = _tables(spark, source_dir)
    return reviews.peak_concurrent_calls(t.fact, t.org_lines)


def report_restatement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each team's daily figures as first published and as they are now."""
    t = _tables(spark, source_dir)
    return reviews.report_restatement(t.competing, t.org_lines)


def feed_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many calls each pair of feeds shares, and how often they differ."""
    return reviews.feed_overlap(_tables(spark, source_dir).competing)


def reason_adjusted_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each agent's figures beside those that their contact reasons lead one to expect."""
    t = _tables(spark, source_dir)
    return reviews.reason_adjusted_scorecard(t.fact, t.org_lines)


def agent_occupancy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Time on calls, idle stretches and overlapping calls, per agent and day."""
    t = _tables(spark, source_dir)
    return reviews.agent_occupancy(t.fact, t.org_lines)


def feed_dropout_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    """What the fact would lose or change if one feed were missing."""
    return reviews.feed_dropout_impact(_tables(spark, source_dir).competing)


def hidden_duplicate_calls(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calls counted again under another spelling of their reference."""
    return reviews.hidden_duplicate_calls(_tables(spark, source_dir).competing)


def volume_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expected calls per team for the coming week, and for the past one to compare."""
    t = _tables(spark, source_dir)
    return forecast.volume_forecast(t.fact, t.org_lines)


# Runs that write


def _run_dirs(spark: SparkSession, job: str) -> tuple[str, str]:

    root = run_dir(spark, job)
    return f"{root}/out", f"{root}/work"


def nightly_etl_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """The nightly script load; returns the rows of the wide extract."""
    from switchyard.plans import runs

    out, work = _run_dirs(spark, "nightly_etl_run")
    wide, _ = runs.nightly_etl_run(read_sources(spark, source_dir), out, work)
    return wide


def warehouse_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """The warehouse build; returns the written fact."""
    from switchyard.plans import runs

    out, work = _run_dirs(spark, "warehouse_load")
    return runs.warehouse_load(read_sources(spark, source_dir), out, work)


def vw_daily_agent_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """The published daily agent scorecard view."""
    from switchyard.plans import views

    t = _tables(spark, source_dir)
    names = views.register_views(spark, t.fact, t.org_lines, t.managers)
    return spark.table(names["agent"])


def vw_manager_daily_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """The published daily team rollup view."""
    from switchyard.plans import views

    t = _tables(spark, source_dir)
    names = views.register_views(spark, t.fact, t.org_lines, t.managers)
    return spark.table(names["manager"])


def daily_report_pack(spark: SparkSession, source_dir: str) -> DataFrame:
    """The morning reports written from one loaded fact; one row per report."""
    from switchyard.plans import runs

    out, work = _run_dirs(spark, "daily_report_pack")
    return runs.daily_report_pack(read_sources(spark, source_dir), out, work)


def reconciliation_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """The post-load reconciliation checks; one row per check."""
    from switchyard.plans import runs

    out, work = _run_dirs(spark, "reconciliation_run")
    return runs.reconciliation_run(read_sources(spark, source_dir), out, work)
