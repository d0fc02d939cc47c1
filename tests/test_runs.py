"""End-to-end runs: gate, writes, CSV round trip and reruns."""

from __future__ import annotations

import os

import pytest
from builders import line, sources
from pyspark.sql import functions as F

from switchyard import queries
from switchyard.plans import runs
from switchyard.plans.quality import GateFailure
from switchyard.sources.feeds import SchemaError, read_csv_sources, read_sources
from switchyard.sources.sinks import FILES_PER_FOLDER, write_table


def _files(folder):
    """Part-file contents keyed by sub-folder and part number (file names
    also carry a per-write id)."""
    out = {}
    for root, _, names in os.walk(folder):
        for n in names:
            if n.startswith("part-"):
                with open(os.path.join(root, n), "rb") as fh:
                    out[(os.path.relpath(root, folder), n.split("-")[1])] = fh.read()
    return out


def test_nightly_run_writes_csv_and_rerun_is_identical(spark, sf001, tmp_path):
    src = read_sources(spark, sf001)
    out = str(tmp_path / "out")
    wide, report = runs.nightly_etl_run(src, out, str(tmp_path / "work1"))
    first = _files(out)
    assert wide.columns == [f.name for f in runs.WIDE_SCHEMA.fields]
    assert wide.count() == report.rows_kept
    assert report.rows_unioned - report.rows_superseded == report.rows_kept
    assert sum(report.wins.values()) == report.rows_kept
    header = next(v for k, v in first.items() if k[0] == "fact_call_clean_wide").split(b"\n")[0]
    assert header == b"call_ref,agent_num,agent_name,manager_id,manager_assignment_status,call_date,start_ts,duration_sec,reason,resolved,load_ts,source"
    runs.nightly_etl_run(src, out, str(tmp_path / "work2"))
    second = _files(out)
    csv = ("fact_call_clean_wide", "dim_manager")
    assert {k: v for k, v in first.items() if k[0] in csv} == {k: v for k, v in second.items() if k[0] in csv}


def test_gate_failure_writes_nothing(spark, tmp_path):
    bad = sources(spark, {"enterprise": [line("CL1", agent="AGT-1001", duration="0")]})
    out = tmp_path / "out"
    with pytest.raises(GateFailure):
        runs.nightly_etl_run(bad, str(out), str(tmp_path / "work"))
    assert not out.exists()
    with pytest.raises(GateFailure):
        runs.warehouse_load(bad, str(out), str(tmp_path / "work2"))
    assert not out.exists()


def test_bad_duration_on_a_loser_passes_the_gate(spark, tmp_path):
    src = sources(
        spark,
        {
            "enterprise": [line("CL1", agent="AGT-1001", duration="0")],
            "qa_corrections": [line("CL1", agent="A001001", duration="120", load="2026-05-22 09:47:13")],
        },
    )
    wide, _ = runs.nightly_etl_run(src, str(tmp_path / "out"), str(tmp_path / "work"))
    assert [r["duration_sec"] for r in wide.collect()] == [120]


def test_warehouse_load_writes_every_table(spark, sf001, tmp_path):
    out = str(tmp_path / "wh")
    fact = runs.warehouse_load(read_sources(spark, sf001), out, str(tmp_path / "work"))
    for table in ("stg_call_raw", "rejected_rows", "fact_call_clean", "dim_agent", "dim_manager", "dim_date"):
        assert os.path.isdir(os.path.join(out, table)), table
    assert fact.count() == fact.select("call_ref").distinct().count()
    assert spark.table("vw_daily_agent_scorecard").count() == queries.agent_scorecard(spark, sf001).count()


def test_csv_feeds_bind_by_header_name(spark, tmp_path):
    folder = tmp_path / "csv"
    folder.mkdir()
    # Made-up exports: a reordered header, CRLF line ends, a quoted comma and doubled quotes.
    header = "Reason,CallRef,AgentID,CallDate,StartTime,DurationSec,Resolved,LoadTimestamp,ExportRow"
    row = '"Billing, ""urgent""",CL1,A1001,2026-05-04,2026-05-04 09:00:00,100,1,2026-05-18 22:14:07,1'
    for table in ("calls_north_east", "calls_west_south", "calls_enterprise", "calls_qa_corrections"):
        (folder / f"{table}.csv").write_bytes((header + "\r\n" + (row + "\r\n" if table == "calls_north_east" else "")).encode())
    (folder / "org_chart_export.csv").write_bytes(b"ManagerID,AgentNum,AgentName,ExportRow\r\nMGR000002,1001,Agent One,1\r\n")
    (folder / "manager_reference_export.csv").write_bytes(b"ManagerID,ManagerName,Title\r\nMGR000002,Team Two,Team Manager\r\n")
    src = read_csv_sources(spark, str(folder))
    from switchyard.plans.tables import WarehouseTables

    fact = WarehouseTables(src).fact.collect()
    assert [(r["call_ref"], r["reason"], r["duration_sec"]) for r in fact] == [("CL1", 'Billing, "urgent"', 100)]


def test_missing_column_is_a_schema_error(spark):
    df = spark.createDataFrame([("CL1",)], "CallRef string")
    from switchyard.sources.feeds import CallSources

    with pytest.raises(SchemaError):
        CallSources.of({"north_east": df}, df, df)


def test_report_and_reconciliation_runs(spark, sf001):
    pack = {r["report"]: r["rows"] for r in queries.daily_report_pack(spark, sf001).collect()}
    assert set(pack) == {"agent_scorecard", "rolling_7day", "manager_rollup", "unmapped_daily"}
    assert pack["agent_scorecard"] == queries.agent_scorecard(spark, sf001).count()
    checks = {r["check_name"]: r["status"] for r in queries.reconciliation_run(spark, sf001).collect()}
    assert set(checks.values()) == {"PASS"} and len(checks) == 7
    assert queries.window_span_audit(spark, sf001).where(F.col("window_calendar_span") > 7).count() > 0


def test_reconciliation_fails_where_reports_and_measures_differ(spark, tmp_path, monkeypatch):
    calls = [line("a"), line("b", agent="A1002", duration="60")]

    def statuses(lines, name):
        rows = runs.reconciliation_run(sources(spark, {"enterprise": lines}), str(tmp_path / name), str(tmp_path / f"{name}-work"))
        return {r["check_name"] for r in rows.collect() if r["status"] == "FAIL"}

    assert statuses(calls, "right") == set()
    assert {"agent_scorecard_vs_measures", "manager_rollup_vs_measures", "totals_vs_measures"} <= statuses([], "no-calls")
    report = runs.reports.agent_scorecard_on_date
    damaged = lambda *args: report(*args).withColumn("calls_handled", F.col("calls_handled") + 1)
    monkeypatch.setattr(runs.reports, "agent_scorecard_on_date", damaged)
    assert statuses(calls, "damaged") == {"agent_scorecard_vs_measures"}


def test_partitioned_tables_have_few_sorted_files(spark, tmp_path):
    rows = spark.range(2000).selectExpr("id % 3 AS day", "(id * 7919) % 500 AS agent", "id").repartition(16)
    write_table(rows, str(tmp_path / "t"), partition_by=["day"], sort_within=["agent"])
    for day in range(3):
        files = list((tmp_path / f"t/day={day}").glob("*.parquet"))
        assert 1 <= len(files) <= FILES_PER_FOLDER
        for file in files:
            agents = [r.agent for r in spark.read.parquet(str(file)).coalesce(1).collect()]
            assert agents == sorted(agents)


def test_staging_jobs_write_their_tables_and_the_view_is_published(spark, sf001):
    assert queries.stage_raw(spark, sf001).inputFiles() and queries.rejected_rows(spark, sf001).inputFiles()
    daily = queries.unmapped_daily(spark, sf001)
    assert sorted(spark.table("vw_data_quality_unmapped").collect()) == sorted(daily.collect())
