"""End-to-end runs: the nightly script load, the warehouse build and the
morning report and reconciliation packs.

Each run parses the feeds once into an intermediate table in its own run
folder (inside the cluster's shared checkpoint folder), derives everything
else from that table, runs its gate, and only then writes its outputs. A
failed gate therefore leaves every output untouched, and because every
output is overwritten, a rerun over the same input replaces rather than
adds. Only one-row summaries ever reach the Spark driver.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from switchyard.operators.reconcile import reconcile
from switchyard.plans import quality, reports, staging, views, warehouse
from switchyard.plans.measures import evaluate_fact
from switchyard.plans.tables import WarehouseTables
from switchyard.sources.feeds import CallSources
from switchyard.sources.sinks import CSV_TIMESTAMP_FORMAT, stash, write_csv, write_table

log = logging.getLogger(__name__)

# The wide fact extract of the nightly script load, in its fixed column order.
WIDE_SCHEMA = StructType(
    [
        StructField("call_ref", StringType()),
        StructField("agent_num", IntegerType()),
        StructField("agent_name", StringType()),
        StructField("manager_id", StringType()),
        StructField("manager_assignment_status", StringType()),
        StructField("call_date", DateType()),
        StructField("start_ts", TimestampNTZType()),
        StructField("duration_sec", IntegerType()),
        StructField("reason", StringType()),
        StructField("resolved", BooleanType()),
        StructField("load_ts", TimestampNTZType()),
        StructField("source", StringType()),
    ]
)


@dataclass(frozen=True)
class RunReport:
    """Counts a run logs before it writes."""

    rows_read: dict[str, int]
    rejects: dict[str, int]
    rows_unioned: int
    rows_superseded: int
    rows_kept: int
    wins: dict[str, int]
    summary: dict[str, object]


def _pairs(df: DataFrame) -> dict[str, int]:
    return {r[0]: int(r[1]) for r in df.collect()}


def _report(sources: CallSources, parsed: DataFrame, chosen: DataFrame, summary: DataFrame) -> RunReport:
    counts = staging.dedup_summary(staging.candidates(parsed)).first()
    wins = chosen.groupBy("winning_source").agg(F.count(F.lit(1)))
    rejects = parsed.groupBy("source_system").agg(F.count_if(F.col("reject_reason").isNotNull()))
    report = RunReport(
        rows_read=_pairs(staging.source_row_counts(sources)),
        rejects={name: 0 for name, _, _ in sources.feeds} | _pairs(rejects),
        rows_unioned=int(counts["rows_unioned"]),
        rows_superseded=int(counts["rows_superseded"]),
        rows_kept=int(counts["rows_kept"]),
        wins=_pairs(wins),
        summary=summary.first().asDict(),
    )
    log.info("run counts: %s", report)
    return report


def nightly_etl_run(
    sources: CallSources,
    out_dir: str,
    work_dir: str,
    run_ts: datetime | None = None,
) -> tuple[DataFrame, RunReport]:
    """The nightly script load.

    Parse and reject lines, keep the newest valid version per call (first
    arrival wins a tie), attach the current org chart line and manager,
    profile and gate the chosen calls, then write ``rejected_rows``
    (Parquet), ``fact_call_clean_wide`` (CSV, 12 columns in fixed order) and
    ``dim_manager`` (CSV copy of the manager list) under ``out_dir``.
    Raises :class:`~switchyard.plans.quality.GateFailure` before any write
    when a chosen call has a duration of 0 or less. Returns the rows of the
    wide extract, every value as chosen, and the run's counts.
    """
    tables = WarehouseTables(sources, tie="first")
    if run_ts is not None:
        tables.run_ts = run_ts
    parsed = stash(tables.parsed, f"{work_dir}/parsed")
    fact = warehouse.build_fact(staging.candidates(parsed), tables.run_ts, tie="first")
    enriched = stash(warehouse.with_agent(fact, tables.org_lines), f"{work_dir}/chosen")
    summary = quality.validation_summary(enriched)
    report = _report(sources, parsed, enriched, summary)
    quality.enforce_gate(enriched)

    write_table(staging.rejected_rows(parsed), f"{out_dir}/rejected_rows")
    wide = enriched.select(
        "call_ref",
        "agent_num",
        "agent_name",
        "manager_id",
        "manager_assignment_status",
        "call_date",
        "start_ts",
        "duration_sec",
        "reason",
        F.col("resolved_flag").alias("resolved"),
        "load_ts",
        F.col("winning_source").alias("source"),
    )
    write_csv(wide, f"{out_dir}/fact_call_clean_wide", sort_within=["call_ref"])
    write_csv(sources.managers, f"{out_dir}/dim_manager", sort_within=["ManagerID"])
    return wide, report


def read_wide_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a wide fact extract written by :func:`nightly_etl_run`.

    Values may hold line breaks, so each part file is read by one task. CSV
    does not tell an empty text from null: both come back as null.
    """
    return (
        spark.read.schema(WIDE_SCHEMA)
        .option("multiLine", True)
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampNTZFormat", CSV_TIMESTAMP_FORMAT)
        .option("dateFormat", "yyyy-MM-dd")
        .option("enforceSchema", False)
        .csv(path)
    )


def warehouse_load(
    sources: CallSources,
    out_dir: str,
    work_dir: str,
    run_ts: datetime | None = None,
) -> DataFrame:
    """The warehouse build.

    Writes under ``out_dir``: ``stg_call_raw`` (every staged version),
    ``rejected_rows``, ``fact_call_clean`` (partitioned by ``call_date``,
    rows sorted by agent inside each file), ``dim_agent``, ``dim_manager``
    and ``dim_date``, each replacing any earlier run, and publishes the
    reporting views over the written fact. Refuses to write anything when a
    winning call has a duration of 0 or less. Returns the written fact.
    """
    spark = sources.org_chart.sparkSession
    tables = WarehouseTables(sources)
    if run_ts is not None:
        tables.run_ts = run_ts
    parsed = stash(tables.parsed, f"{work_dir}/parsed")
    fact = stash(
        warehouse.build_fact(staging.candidates(parsed), tables.run_ts), f"{work_dir}/fact"
    )
    quality.enforce_gate(fact)

    write_table(staging.stage_raw(parsed, tables.run_ts), f"{out_dir}/stg_call_raw")
    write_table(staging.rejected_rows(parsed), f"{out_dir}/rejected_rows")
    write_table(fact, f"{out_dir}/fact_call_clean", partition_by=["call_date"], sort_within=["agent_num"])
    written = spark.read.parquet(f"{out_dir}/fact_call_clean").select(*warehouse.FACT_COLUMNS)
    write_table(warehouse.dim_agent(written, tables.org_lines), f"{out_dir}/dim_agent")
    write_table(tables.dim_manager, f"{out_dir}/dim_manager")
    write_table(warehouse.dim_date(written), f"{out_dir}/dim_date")
    views.register_views(spark, written, tables.org_lines, sources.managers)
    return written


def _manifest_row(name: str, df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("report"), "rows")


def daily_report_pack(sources: CallSources, out_dir: str, work_dir: str) -> DataFrame:
    """The morning reports from one loaded fact.

    The fact is built once into the run folder; the agent scorecard, the
    seven-day rolling handle time, the team rollup and the unmapped volume
    are written under ``out_dir`` as Parquet. Returns one row per report
    with its row count, counted from the written files.
    """
    spark = sources.org_chart.sparkSession
    tables = WarehouseTables(sources)
    fact = stash(tables.fact, f"{work_dir}/fact")
    packs = {
        "agent_scorecard": reports.agent_scorecard(fact, tables.org_lines, sources.managers),
        "rolling_7day": reports.rolling_7day(fact),
        "manager_rollup": reports.manager_rollup(fact, tables.org_lines, sources.managers),
        "unmapped_daily": reports.unmapped_daily(fact, tables.org_lines),
    }
    for name, df in packs.items():
        write_table(df, f"{out_dir}/{name}")
    return reduce(
        DataFrame.unionByName,
        [_manifest_row(name, spark.read.parquet(f"{out_dir}/{name}")) for name in packs],
    )


def _status_row(check: str, df: DataFrame, passed: F.Column, detail: F.Column, *, may_be_empty: bool = False) -> DataFrame:
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.bool_and(passed), F.lit(may_be_empty)).alias("passed"),
        detail.alias("detail"),
    ).select(
        F.lit(check).alias("check_name"),
        F.when(F.col("passed"), F.lit("PASS")).otherwise(F.lit("FAIL")).alias("status"),
        "rows",
        "detail",
    )


def reconciliation_run(sources: CallSources, out_dir: str, work_dir: str) -> DataFrame:
    """Post-load reconciliation: integrity, then totals, the first day's
    scorecard and rollup, and the unmapped share against measures, and the
    truncation and window-span audits, each written under ``out_dir``.

    Returns one row per check: ``check_name``, ``status`` (PASS or FAIL),
    ``rows`` written and a short ``detail``. A comparison without rows fails,
    except for the unmapped share: it has none when every agent is mapped. The
    audits list known defects of older formulas; they pass while each loss is
    under a second and each listed window is longer than its rows.
    """
    spark = sources.org_chart.sparkSession
    tables = WarehouseTables(sources)
    fact = stash(tables.fact, f"{work_dir}/fact")
    dimensions = (tables.org_lines, sources.managers)
    first_day = reports.on_date(fact, None)
    core = ["calls_handled", "avg_handle_time_sec", "resolution_rate", "active_agents"]
    unmapped = ["unmapped_call_count", "unmapped_agent_count", "unmapped_call_pct"]
    outputs = {
        "dedup_integrity": quality.dedup_integrity(fact),
        "totals_vs_measures": reconcile(
            reports.grand_totals(fact).withColumn("scope", F.lit("all")),
            evaluate_fact(fact, *dimensions, core).withColumn("scope", F.lit("all")),
            ["scope"],
            core,
        ),
        "agent_scorecard_on_date": reports.agent_scorecard_on_date(fact, *dimensions),
        "manager_rollup_on_date": reports.manager_rollup_on_date(fact, *dimensions),
        "unmapped_share_vs_measures": reconcile(
            reports.unmapped_share(fact, tables.org_lines),
            evaluate_fact(fact, *dimensions, unmapped, ["call_date"]).where(F.col("unmapped_call_count") > 0),
            ["call_date"],
            unmapped,
        ),
        "truncation_audit": reports.truncation_audit(fact),
        "window_span_audit": reports.window_span_audit(fact),
    }
    team_measures = {
        "team_calls_handled": "calls_handled",
        "active_agents": "active_agents",
        "team_avg_handle_time_sec": "avg_handle_time_sec",
        "team_resolution_rate": "resolution_rate",
        "team_rank_by_volume": "team_rank_by_volume",
    }
    agent_measures = [*core[:3], "rank_within_team_by_volume"]
    listed = {"title": F.col("title").isNotNull()}
    outputs["agent_scorecard_vs_measures"] = reconcile(
        outputs["agent_scorecard_on_date"],
        evaluate_fact(first_day, *dimensions, agent_measures, ["call_date", "manager_id", "agent_num"]),
        ["call_date", "manager_id", "agent_num"],
        agent_measures,
    )
    outputs["manager_rollup_vs_measures"] = reconcile(
        outputs["manager_rollup_on_date"].withColumnsRenamed(team_measures),
        evaluate_fact(first_day, *dimensions, list(team_measures.values()), ["call_date", "manager_id"], listed),
        ["call_date", "manager_id"],
        list(team_measures.values()),
    )
    for name, df in outputs.items():
        write_table(df, f"{out_dir}/{name}")
    read = {name: spark.read.parquet(f"{out_dir}/{name}") for name in outputs}
    matched = F.col("status") == F.lit("match")
    rows = [
        _status_row(
            "dedup_integrity",
            read["dedup_integrity"],
            F.col("dedup_integrity") == F.lit(quality.PASS),
            F.first("dedup_integrity"),
        ),
        _status_row("totals_vs_measures", read["totals_vs_measures"], matched, F.first("mismatched_metrics")),
        *[
            _status_row(name, read[name], matched, F.min("call_date").cast("string"))
            for name in ("agent_scorecard_vs_measures", "manager_rollup_vs_measures")
        ],
        _status_row(
            "unmapped_share_vs_measures",
            read["unmapped_share_vs_measures"],
            matched,
            F.concat_ws(", ", F.collect_set(F.when(~matched, F.col("status")))),
            may_be_empty=True,
        ),
        _status_row(
            "truncation_audit",
            read["truncation_audit"],
            F.col("truncation_loss_sec").between(0, 1),
            F.max("truncation_loss_sec").cast("string"),
            may_be_empty=True,
        ),
        _status_row(
            "window_span_audit",
            read["window_span_audit"],
            F.col("window_calendar_span") > F.col("rows_in_window"),
            F.max("window_calendar_span").cast("string"),
            may_be_empty=True,
        ),
    ]
    return reduce(DataFrame.unionByName, rows)
