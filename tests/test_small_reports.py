"""Reports over a few made-up calls, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from builders import MANAGER_SCHEMA, ORG_SCHEMA, feed, line

from switchyard import queries
from switchyard.sources.feeds import FEEDS

MON, TUE, NEXT = (dt.date(2026, 5, d) for d in (4, 5, 12))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("small"))
    rows = {
        "north_east": [
            line("C1", agent="A1001", start="2026-05-04 09:00:00", duration="100", reason="Billing", resolved="1"),
            line("C2", agent="A1001", start="2026-05-04 09:59:59", duration="200", reason=None, resolved="0", row=2),
            line("C3", agent="A1002", start="2026-05-04 10:00:00", duration="60", reason="Fault", resolved="1", row=3),
        ],
        "enterprise": [
            line("C1", agent="AGT-1001", duration="300", reason="Billing", resolved="0"),  # ties with C1 above: the fact keeps the later feed
            line("C4", agent="AGT-1003", date="2026-05-05", duration="40", reason="Billing", resolved="1", row=2),
            line("C5", agent="AGT-1001", date="2026-05-12", duration="50", reason="Billing", resolved="1", row=3),
            line("C6", agent="none", row=4),
        ],
    }
    for name, table, _ in FEEDS:
        feed(spark, rows.get(name, [])).write.parquet(f"{root}/{table}.parquet")
    org = [(1001, "Ada", "M1", 1), (1002, "Bo", "M9", 2)]
    spark.createDataFrame(org, ORG_SCHEMA).write.parquet(f"{root}/org_chart_export.parquet")
    spark.createDataFrame([("M1", "One", "Team Manager")], MANAGER_SCHEMA).write.parquet(f"{root}/manager_reference_export.parquet")
    return root


def rows(df, *columns):
    return sorted(map(tuple, df.select(*columns).collect()), key=str)


def test_agents_without_an_org_chart_line(spark, folder):
    assert [r[0] for r in queries.unmapped_agents(spark, folder).collect()] == [1003]


def test_wins_by_feed_give_ties_to_the_first_arrival(spark, folder):
    assert [tuple(r) for r in queries.winning_source_counts(spark, folder).collect()] == [("north_east", 3), ("enterprise", 2)]


def test_published_team_rollup_lists_known_managers_only(spark, folder):
    found = queries.vw_manager_daily_rollup(spark, folder)
    columns = ["call_date", "manager_id", "manager_name", "team_calls_handled", "active_agents", "team_avg_handle_time_sec", "team_resolution_rate"]
    assert found.columns == columns
    assert rows(found, *columns) == [(NEXT, "M1", "One", 1, 1, 50.0, 1.0), (MON, "M1", "One", 2, 1, 250.0, 0.0)]


def test_profile_of_the_chosen_calls(spark, folder):
    (found,) = queries.validation_summary(spark, folder).collect()
    assert found.asDict() == {
        "total_rows": 5,
        "distinct_agents": 3,
        "distinct_dates": 3,
        "missing_reason_rows": 1,
        "missing_reason_share": 0.2,
        "unmapped_rows": 1,
        "unmapped_share": 0.2,
        "nonpositive_duration_rows": 0,
    }


def test_load_by_hour_of_start(spark, folder):
    found = queries.hourly_load_profile(spark, folder)
    columns = ("call_date", "start_hour", "manager_id", "manager_name", "calls_handled", "avg_handle_time_sec")
    assert rows(found, *columns) == [
        (NEXT, 9, "M1", "One", 1, 50.0),
        (MON, 10, "M9", None, 1, 60.0),
        (MON, 9, "M1", "One", 2, 250.0),
        (TUE, 9, None, None, 1, 40.0),
    ]


def test_reasons_by_day(spark, folder):
    found = queries.reason_daily_trend(spark, folder)
    columns = ("reason", "call_date", "calls_handled", "avg_handle_time_sec", "resolution_rate", "rolling_7day_avg_calls")
    assert rows(found, *columns) == [
        ("Billing", NEXT, 1, 50.0, 1.0, 1 / 7),
        ("Billing", MON, 1, 300.0, 0.0, 1.0),
        ("Billing", TUE, 1, 40.0, 1.0, 1.0),
        ("Fault", MON, 1, 60.0, 1.0, 1.0),
        (None, MON, 1, 200.0, 0.0, 1.0),
    ]


def test_weeks_since_the_first_call(spark, folder):
    found = queries.agent_tenure_scorecard(spark, folder)
    columns = ("agent_num", "week_start", "weeks_since_first_call", "calls_handled", "avg_handle_time_sec", "resolution_rate", "rank_within_team_by_volume")
    assert rows(found, *columns) == [
        (1001, dt.date(2026, 5, 11), 1, 1, 50.0, 1.0, 1),
        (1001, MON, 0, 2, 250.0, 0.0, 1),
        (1002, MON, 0, 1, 60.0, 1.0, 1),
        (1003, MON, 0, 1, 40.0, 1.0, 1),
    ]


def test_the_call_model_keeps_calls_of_unknown_managers(spark, folder):
    found = queries.model_join(spark, folder)
    columns = ("call_ref", "agent_name", "manager_id", "manager_assignment_status", "manager_name", "title")
    gap = (None, None, "UNMAPPED_ORG_CHART_GAP", None, None)
    ada = ("Ada", "M1", "MAPPED", "One", "Team Manager")
    assert rows(found, *columns) == [("C1", *ada), ("C2", *ada), ("C3", "Bo", "M9", "MAPPED", None, None), ("C4", *gap), ("C5", *ada)]
