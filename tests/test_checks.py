"""Constraint checks and reconciliation, each with a failing input."""

from __future__ import annotations

from builders import line, sources
from pyspark.sql import functions as F

from switchyard import queries
from switchyard.operators.constraints import (
    foreign_key_orphans,
    key_duplicates,
    null_counts,
    predicate_failures,
    width_overruns,
)
from switchyard.operators.reconcile import reconcile
from switchyard.plans import checks
from switchyard.plans.tables import WarehouseTables
from switchyard.sources import sinks
from switchyard.sources.feeds import FEEDS, MANAGER_TABLE, ORG_CHART_TABLE


def test_clean_warehouse_passes_every_check(spark, sf001):
    frames = checks.warehouse_frames(WarehouseTables(queries.read_sources(spark, sf001)))
    nulls = {(r["table_name"], r["column_name"]): r["null_rows"] for r in checks.check_not_null(frames).collect()}
    # Staging keeps lines whose AgentID is missing, so that required column
    # reports them; every other required column is filled.
    assert nulls.pop(("stg_call_raw", "agent_id_raw")) >= 0
    assert set(nulls.values()) == {0}
    assert all(r["duplicated_keys"] == 0 for r in checks.check_unique(frames).collect())
    assert all(r["failing_rows"] == 0 for r in checks.check_predicate(frames).collect())
    fk = {r["child"]: r["orphan_rows"] for r in checks.check_foreign_key(frames).collect()}
    assert fk["fact_call_clean.agent_num"] == 0


def test_damaged_copies_are_reported(spark, sf001):
    frames = checks.warehouse_frames(WarehouseTables(queries.read_sources(spark, sf001)))
    fact = frames["fact_call_clean"]
    # A deliberately damaged copy of the fact: a repeated row, a NULL agent,
    # a non-positive duration and an over-long reason.
    first = fact.limit(1)
    damaged = (
        fact.unionByName(first)
        .unionByName(first.withColumn("call_ref", F.lit("CLDAMAGED1")).withColumn("agent_num", F.lit(None).cast("int")))
        .unionByName(first.withColumn("call_ref", F.lit("CLDAMAGED2")).withColumn("duration_sec", F.lit(0)))
        .unionByName(first.withColumn("call_ref", F.lit("CLDAMAGED3")).withColumn("reason", F.lit("x" * 101)))
        .unionByName(first.withColumn("call_ref", F.lit("CLDAMAGED4")).withColumn("agent_num", F.lit(999)))
    )
    bad = dict(frames, fact_call_clean=damaged)
    nulls = {(r["table_name"], r["column_name"]): r["null_rows"] for r in checks.check_not_null(bad).collect()}
    assert nulls[("fact_call_clean", "agent_num")] == 1
    unique = {r["table_name"]: (r["duplicated_keys"], r["excess_rows"]) for r in checks.check_unique(bad).collect()}
    assert unique["fact_call_clean"] == (1, 1)
    pred = {r["check_name"]: r["failing_rows"] for r in checks.check_predicate(bad).collect()}
    assert pred["duration_positive"] == 1
    def widths(fr):
        return {(r["table_name"], r["column_name"]): r["too_long_rows"] for r in checks.check_length(fr).collect()}

    # The feeds already carry some free-text reasons longer than the width.
    key = ("fact_call_clean", "reason")
    assert widths(bad)[key] == widths(frames)[key] + 1
    fk = {r["child"]: (r["orphan_rows"], r["orphan_values"]) for r in checks.check_foreign_key(bad).collect()}
    assert fk["fact_call_clean.agent_num"] == (1, 1)


def test_constraint_operators_on_small_rows(spark):
    df = spark.createDataFrame(
        [("a", 1, "ok"), ("a", 1, None), (None, 2, "toolong"), (None, 3, "ok")], "k string, n int, s string"
    )
    assert {r["column_name"]: r["null_rows"] for r in null_counts(df, "t", ["k", "s"]).collect()} == {"k": 2, "s": 1}
    dup = key_duplicates(df, "t", ["k"]).first()
    assert (dup["duplicated_keys"], dup["excess_rows"], dup["key_columns"]) == (2, 2, "k")
    assert width_overruns(df, "t", {"s": 2}).first()["too_long_rows"] == 1
    assert predicate_failures(df, "c", "t", F.col("s") == "ok").first()["failing_rows"] == 1
    parent = spark.createDataFrame([("a",), ("A ",)], "k string")
    orphan = foreign_key_orphans(df, "k", parent, "k", child_name="t.k", parent_name="p.k").first()
    assert (orphan["orphan_rows"], orphan["orphan_values"]) == (0, 0)
    child = spark.createDataFrame([("A",), ("A",), ("b",), (None,)], "k string")
    orphan = foreign_key_orphans(child, "k", parent, "k", child_name="c.k", parent_name="p.k").first()
    assert (orphan["orphan_rows"], orphan["orphan_values"]) == (3, 2)


def test_reconcile_labels_every_case(spark):
    left = spark.createDataFrame(
        [("a", None, 1, 1.0), ("b", "x", 2, 2.0), ("c", "x", 3, 3.0), ("d", "x", 4, 4.0)],
        "k string, m string, n long, v double",
    )
    right = spark.createDataFrame(
        [("a", None, 1, 1.0 + 1e-12), ("b", "x", 2, 2.1), ("c", "x", 9, 3.5), ("e", "x", 5, 5.0)],
        "k string, m string, n long, v double",
    )
    out = {(r["k"], r["m"]): (r["status"], r["mismatched_metrics"])
           for r in reconcile(left, right, ["k", "m"], ["n", "v"]).collect()}
    assert out == {
        ("a", None): ("match", None),
        ("b", "x"): ("mismatch", "v"),
        ("c", "x"): ("mismatch", "n, v"),
        ("d", "x"): ("left_only", None),
        ("e", "x"): ("right_only", None),
    }


def test_reports_and_measures_agree(spark, sf001):
    for job in (
        queries.reconcile_scorecard_vs_measures,
        queries.reconcile_rollup_vs_measures,
        queries.reconcile_rolling_vs_measure,
        queries.reconcile_unmapped_share,
        queries.reconcile_totals_vs_measures,
        queries.reconcile_metrics,
    ):
        statuses = {r["status"] for r in job(spark, sf001).collect()}
        assert statuses == {"match"}, job.__name__


def test_tie_rules_differ_only_on_ties(spark, sf001):
    diffs = queries.reconcile_dedup(spark, sf001).collect()
    assert all(r["first_source"] == r["last_source"] or r["first_export_row"] != r["last_export_row"] for r in diffs)
    first = WarehouseTables(queries.read_sources(spark, sf001), tie="first").fact
    last = WarehouseTables(queries.read_sources(spark, sf001), tie="last").fact
    changed = first.drop("loaded_at").exceptAll(last.drop("loaded_at")).count()
    assert changed == sum(1 for r in diffs if r["values_differ"])


def test_check_not_null_ranks_lines_from_small_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sinks, "ROWS_PER_STASHED_FILE", 3)
    feeds = {name: [line(f"C{i}", agent=None if i == 9 else "A1001", row=i) for i in range(10)] for name, _, _ in FEEDS}
    calls = sources(spark, feeds)
    tables = {table: df for (_, table, _), (_, _, df) in zip(FEEDS, calls.feeds)}
    for name, df in (tables | {ORG_CHART_TABLE: calls.org_chart, MANAGER_TABLE: calls.managers}).items():
        df.coalesce(1).write.parquet(f"{tmp_path}/{name}.parquet")
    checked = queries.check_not_null(spark, str(tmp_path))
    assert {(r.column_name, r.null_rows) for r in checked.collect() if r.null_rows} == {("agent_id_raw", 4)}
    written = [file for file in checked.inputFiles() if "/parsed/" in file]
    assert len(written) >= 16  # four feeds of ten lines each
    assert all(spark.read.parquet(file).count() <= 3 for file in written)
