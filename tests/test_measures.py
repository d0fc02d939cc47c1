"""The measure layer: grains, slicers and filter-removal rules."""

from __future__ import annotations

import pytest
from builders import line, sources
from pyspark.sql import functions as F

from switchyard import queries
from switchyard.plans.measures import evaluate, evaluate_fact, rolling_by_period
from switchyard.plans.quality import dedup_integrity
from switchyard.plans.tables import WarehouseTables


@pytest.fixture(scope="module")
def model(spark, sf001):
    return WarehouseTables(queries.read_sources(spark, sf001)).model.cache()


def _rows(df, *keys):
    return {tuple(r[k] for k in keys): r.asDict() for r in df.collect()}


def test_agent_ranks_ignore_agent_slicers(model):
    by = ["call_date", "agent_num", "manager_id"]
    full = _rows(evaluate(model, ["rank_within_team_by_volume", "rank_within_team_by_speed"], by), "call_date", "agent_num")
    some = sorted({k[1] for k in full})[:3]
    sliced = evaluate(model, ["rank_within_team_by_volume", "rank_within_team_by_speed"], by,
                      {"agent_num": F.col("agent_num").isin(some)})
    got = _rows(sliced, "call_date", "agent_num")
    assert got and {k[1] for k in got} <= set(some)
    for key, row in got.items():
        assert row == full[key]


def test_team_rank_ignores_manager_slicer_but_respects_dates(model):
    by = ["call_date", "manager_id"]
    full = _rows(evaluate(model, ["team_rank_by_volume"], by), "call_date", "manager_id")
    one = next(k[1] for k in full if k[1] is not None and full[k]["team_rank_by_volume"])
    sliced = _rows(evaluate(model, ["team_rank_by_volume"], by, {"manager_id": F.col("manager_id") == one}),
                   "call_date", "manager_id")
    assert sliced and all(sliced[k] == full[k] for k in sliced)
    # Unlisted and blank managers take no part in the team rank.
    assert all(full[k]["team_rank_by_volume"] is None for k in full if k[1] is None)


def test_unmapped_measures_replace_status_slicer(model):
    by = ["call_date", "manager_assignment_status"]
    names = ["calls_handled", "unmapped_call_count", "unmapped_call_pct"]
    out = evaluate(model, names, by, {"manager_assignment_status": F.col("manager_assignment_status") == "MAPPED"})
    daily = _rows(evaluate(model, ["calls_handled", "unmapped_call_count", "unmapped_call_pct"], ["call_date"]), "call_date")
    for row in out.collect():
        assert row["manager_assignment_status"] == "MAPPED"
        assert row["unmapped_call_count"] == daily[(row["call_date"],)]["unmapped_call_count"]
        assert row["unmapped_call_pct"] == pytest.approx(daily[(row["call_date"],)]["unmapped_call_pct"])


def test_fact_row_count_ignores_every_slicer_and_integrity_uses_context(model):
    first_day = model.agg(F.min("call_date")).first()[0]
    out = evaluate(model, ["fact_row_count", "rows_in_context", "dedup_integrity"], ["call_date"],
                   {"call_date": F.col("call_date") == first_day}).collect()
    assert len(out) == 1
    assert out[0]["fact_row_count"] == model.count()
    assert out[0]["dedup_integrity"] == "PASS"


def test_empty_grain_is_one_row(model):
    out = evaluate(model, ["calls_handled", "active_agents", "unmapped_call_count"], []).collect()
    assert len(out) == 1 and out[0]["calls_handled"] == model.count()


def test_dense_rolling_equals_sparse_on_active_days_and_looks_back_past_date_slicer(model, spark, sf001):
    dense = _rows(evaluate(model, ["rolling_7day_avg_handle_time"], ["agent_num", "call_date"]), "agent_num", "call_date")
    sparse = queries.rolling_7day(spark, sf001).collect()
    for r in sparse:
        assert dense[(r["agent_num"], r["call_date"])]["rolling_7day_avg_handle_time"] == pytest.approx(
            r["rolling_7day_avg_handle_time"], rel=1e-12)
    assert len(dense) > len(sparse)
    last_day = model.agg(F.max("call_date")).first()[0]
    sliced = _rows(evaluate(model, ["rolling_7day_avg_handle_time"], ["agent_num", "call_date"],
                            {"call_date": F.col("call_date") == last_day}), "agent_num", "call_date")
    assert sliced and all(v == dense[k] for k, v in sliced.items())


def test_week_grain_slicer_on_date_attribute(model):
    weeks = evaluate(model, ["calls_handled"], ["iso_week"], {"is_weekday": F.col("is_weekday")}).collect()
    total = model.where(F.col("is_weekday")).count()
    assert sum(r["calls_handled"] for r in weeks) == total


def test_unknown_measure_or_bad_grain_is_an_error(model):
    with pytest.raises(ValueError):
        evaluate(model, ["no_such_measure"], ["call_date"])
    with pytest.raises(ValueError):
        evaluate(model, ["rank_within_team_by_volume"], ["call_date"])


@pytest.fixture(scope="module")
def small(spark):
    """Two agents, of whom 1002 has no org chart line; made up for the tests.

    2026-05-04 is a Monday.
    """
    calls = [
        line("a", "A1001", "2026-05-04", duration="100"),
        line("b", "A1001", "2026-05-04", duration="200", resolved="0"),
        line("c", "A1002", "2026-05-04", duration="60"),
        line("d", "A1001", "2026-05-08", duration="50"),
        line("e", "A1001", "2026-05-12", duration="400"),
    ]
    return WarehouseTables(sources(spark, {"north_east": calls}))


def _measured(t, *args):
    return [tuple(r) for r in evaluate_fact(t.fact, t.org_lines, t.managers, *args).collect()]


def test_status_alone_as_grain(small):
    got = _measured(small, ["calls_handled", "unmapped_call_count", "unmapped_call_pct"], ["manager_assignment_status"])
    assert sorted(got) == [("MAPPED", 4, 1, 0.2), ("UNMAPPED_ORG_CHART_GAP", 1, 1, 0.2)]


def test_idle_dates_have_no_calls_but_a_rolling_mean(small):
    names = ["calls_handled", "unmapped_call_count", "rolling_7day_avg_handle_time"]
    got = {str(r[0]): r[1:] for r in _measured(small, names, ["call_date"])}
    assert got["2026-05-04"] == (3, 1, 120.0)
    assert got["2026-05-05"] == (0, 0, 120.0)
    assert got["2026-05-10"] == (0, 0, 85.0)
    assert got["2026-05-12"] == (1, 0, 225.0)
    assert len(got) == 15


def test_last_active_rows_reach_back_any_distance(small):
    got = _measured(small, ["rolling_7row_avg_handle_time"], ["agent_num", "call_date"])
    assert sorted((a, str(d), m) for a, d, m in got) == [
        (1001, "2026-05-04", 150.0),
        (1001, "2026-05-08", 100.0),
        (1001, "2026-05-12", 200.0),
        (1002, "2026-05-04", 60.0),
    ]


def test_rolling_means_of_weeks_and_of_the_calendar(small):
    got = {(r[0], r[1] and str(r[1])): (str(r[2]), *r[3:]) for r in rolling_by_period(small.fact).collect()}
    assert got == {
        (1001, "2026-05-04"): ("2026-05-10", 100.0, 100.0),
        (1001, "2026-05-11"): ("2026-05-17", 400.0, 200.0),
        (1002, "2026-05-04"): ("2026-05-10", 60.0, 60.0),
        (None, "2026-05-04"): ("2026-05-10", 85.0, None),
        (None, "2026-05-11"): ("2026-05-17", 400.0, 200.0),
        (1001, None): ("2026-06-11", None, 200.0),
        (1002, None): ("2026-06-11", None, 60.0),
    }
    assert rolling_by_period(small.fact.where("false")).count() == 0


def test_totals_and_single_calls_give_the_same_measures(small):
    names = ["calls_handled", "avg_handle_time_sec", "resolution_rate", "active_agents", "dedup_integrity", "unmapped_call_count", "fact_row_count"]
    for by in ([], ["call_date"], ["manager_id", "iso_week"], ["reason", "manager_assignment_status"]):
        assert sorted(_measured(small, names, by), key=str) == sorted(map(tuple, evaluate(small.model, names, by).collect()), key=str)


def test_references_are_counted_without_gathering_single_ones(spark, capsys):
    from datetime import date

    first, second = date(2026, 5, 4), date(2026, 5, 5)
    rows = [("a", first), ("b", first), ("b", first), ("b", second), (None, second)]
    fact = spark.createDataFrame(rows, "call_ref string, call_date date").selectExpr("*", "60 AS duration_sec", "true AS resolved_flag").repartition(3)
    daily = evaluate(fact, ["rows_in_context", "distinct_call_refs", "dedup_integrity"], ["call_date"])
    assert {r.call_date: (r.rows_in_context, r.distinct_call_refs) for r in daily.collect()} == {first: (3, 2), second: (2, 1)}
    whole = dedup_integrity(fact)
    assert whole.first()[:2] == (5, 2)
    assert dedup_integrity(fact.limit(0)).first()[:] == (0, 0, "PASS")
    for counted in (daily, whole):
        capsys.readouterr()
        counted.explain()
        groups = [line.split("keys=[")[1].split("]")[0] for line in capsys.readouterr().out.splitlines() if "Aggregate(keys=[" in line]
        assert groups and not any(key.strip().startswith("call_ref#") for keys in groups for key in keys.split(","))
