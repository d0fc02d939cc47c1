"""Daily reports: ranks, means, rolling windows and audits."""

from __future__ import annotations

import datetime as dt

from builders import line, sources
from pyspark.sql import functions as F

from switchyard.plans import reports
from switchyard.plans.tables import WarehouseTables

ORG = [
    (1001, "Ann", "MGR000002", 1),
    (1002, "Bo", "MGR000002", 2),
    (1003, "Cy", "MGR000002", 3),
    (1004, "Di", None, 4),
]


def _tables(spark, rows, org=ORG):
    return WarehouseTables(sources(spark, {"enterprise": rows}, org=org))


def _lines(agent, n, date="2026-05-04", duration="100", start_row=0, resolved="1"):
    return [
        line(f"CL{agent}-{date}-{i}", agent=f"AGT-{agent}", date=date, duration=duration, row=start_row + i, resolved=resolved)
        for i in range(n)
    ]


def test_volume_ranks_leave_gaps_and_unmapped_rank_together(spark):
    rows = _lines(1001, 5) + _lines(1002, 5, start_row=10) + _lines(1003, 3, start_row=20)
    rows += _lines(1099, 2, start_row=30) + _lines(1098, 4, start_row=40) + _lines(1004, 1, start_row=50)
    t = _tables(spark, rows)
    card = {r["agent_num"]: r for r in reports.agent_scorecard(t.fact, t.org_lines, t.managers).collect()}
    assert [card[a]["rank_within_team_by_volume"] for a in (1001, 1002, 1003)] == [1, 1, 3]
    # Unmapped agents and the agent with a blank manager share the NULL team.
    assert card[1098]["manager_id"] is None and card[1004]["manager_id"] is None
    assert [card[a]["rank_within_team_by_volume"] for a in (1098, 1099, 1004)] == [1, 2, 3]
    assert card[1099]["agent_name"] is None and card[1004]["agent_name"] == "Di"
    assert card[1001]["manager_name"] == "Team Two"


def test_speed_rank_uses_unrounded_means(spark):
    rows = [line("a1", agent="AGT-1001", duration="100", row=1), line("a2", agent="AGT-1001", duration="101", row=2)]
    rows += [line("b1", agent="AGT-1002", duration="100", row=3), line("b2", agent="AGT-1002", duration="100", row=4),
             line("b3", agent="AGT-1002", duration="101", row=5), line("b4", agent="AGT-1002", duration="100", row=6)]
    t = _tables(spark, rows)
    card = {r["agent_num"]: r for r in reports.agent_scorecard(t.fact, t.org_lines, t.managers).collect()}
    assert card[1001]["avg_handle_time_sec"] == 100.5 and card[1002]["avg_handle_time_sec"] == 100.25
    assert card[1002]["rank_within_team_by_speed"] == 1 and card[1001]["rank_within_team_by_speed"] == 2


def test_idle_teammate_takes_no_rank(spark):
    rows = _lines(1001, 2, duration="90") + _lines(1002, 2, duration="80", start_row=10)
    t = _tables(spark, rows)
    ranks = sorted(r["rank_within_team_by_speed"] for r in reports.agent_scorecard(t.fact, t.org_lines, t.managers).collect())
    assert ranks == [1, 2]


def test_nothing_resolved_gives_zero_rate(spark):
    t = _tables(spark, _lines(1001, 3, resolved="0"))
    assert reports.agent_scorecard(t.fact, t.org_lines, t.managers).first()["resolution_rate"] == 0.0


def test_rollup_is_per_call_and_drops_unlisted_managers(spark):
    org = ORG + [(1005, "Ed", "mgr000002", 5)]
    rows = _lines(1001, 1, duration="100") + _lines(1002, 3, duration="200", start_row=10)
    rows += _lines(1005, 2, start_row=20) + _lines(1099, 2, start_row=30)
    t = _tables(spark, rows, org)
    out = reports.manager_rollup(t.fact, t.org_lines, t.managers).collect()
    assert len(out) == 1
    assert (out[0]["team_calls_handled"], out[0]["active_agents"], out[0]["team_avg_handle_time_sec"]) == (4, 2, 175.0)
    conservation = {r["call_date"]: r for r in
                    __import__("switchyard.plans.quality", fromlist=["x"]).volume_conservation(t.fact, t.org_lines, t.managers).collect()}
    day = conservation[dt.date(2026, 5, 4)]
    assert (day["total_calls"], day["team_calls"], day["unmapped_calls"], day["other_calls"], day["holds"]) == (8, 4, 2, 2, False)


def test_mean_of_daily_means_and_calendar_frame(spark):
    rows = _lines(1001, 1, date="2026-05-04", duration="100")
    rows += _lines(1001, 3, date="2026-05-05", duration="200", start_row=10)
    t = _tables(spark, rows)
    out = {r["call_date"]: r for r in reports.rolling_7day(t.fact).collect()}
    assert out[dt.date(2026, 5, 5)]["rolling_7day_avg_handle_time"] == 150.0
    assert out[dt.date(2026, 5, 5)]["days_with_calls_in_window"] == 2


def test_frame_edge_is_seven_calendar_days(spark):
    rows = _lines(1001, 1, date="2026-05-04", duration="1")
    rows += _lines(1001, 1, date="2026-05-10", duration="3", start_row=10)
    rows += _lines(1001, 1, date="2026-05-11", duration="5", start_row=20)
    t = _tables(spark, rows)
    out = [r["rolling_7day_avg_handle_time"] for r in reports.rolling_7day(t.fact).orderBy("call_date").collect()]
    assert out == [1.0, 2.0, 4.0]


def test_weekend_gap_stretches_row_window_not_calendar_window(spark):
    days = ["2026-05-04", "2026-05-05", "2026-05-06", "2026-05-07", "2026-05-08", "2026-05-11", "2026-05-12"]
    rows = [r for i, d in enumerate(days) for r in _lines(1001, 1, date=d, start_row=10 * i)]
    t = _tables(spark, rows)
    audit = reports.window_span_audit(t.fact).collect()
    assert [(r["call_date"], r["window_calendar_span"], r["rows_in_window"]) for r in audit] == [
        (dt.date(2026, 5, 12), 9, 7)
    ]
    rolling = {r["call_date"]: r["days_with_calls_in_window"] for r in reports.rolling_7day(t.fact).collect()}
    assert rolling[dt.date(2026, 5, 12)] == 5


def test_truncation_audit_drops_exact_means_and_breaks_ties(spark):
    rows = _lines(1001, 1, duration="100") + [line("x1", agent="AGT-1002", duration="100", row=90),
                                              line("x2", agent="AGT-1002", duration="101", row=91)]
    rows += [line("y1", agent="AGT-1003", duration="10", row=92), line("y2", agent="AGT-1003", duration="11", row=93)]
    t = _tables(spark, rows)
    out = reports.truncation_audit(t.fact).collect()
    assert [(r["agent_num"], r["aht_int_truncated"], r["truncation_loss_sec"]) for r in out] == [(1002, 100, 0.5), (1003, 10, 0.5)]


def test_empty_fact_totals_and_calendar(spark):
    t = _tables(spark, [line("CL1", agent="UNKNOWN")])
    totals = reports.grand_totals(t.fact).first()
    assert (totals["calls_handled"], totals["avg_handle_time_sec"], totals["resolution_rate"], totals["active_agents"]) == (
        0, None, None, 0)
    cal = t.dim_date.agg(F.count("*"), F.min("date_key"), F.max("date_key")).first()
    assert tuple(cal) == (365, dt.date(2026, 1, 1), dt.date(2026, 12, 31))


def test_calendar_pads_thirty_days_without_gaps(spark, sf001):
    from switchyard import queries

    cal = queries.dim_date(spark, sf001)
    fact = WarehouseTables(queries.read_sources(spark, sf001)).fact
    lo, hi = fact.agg(F.min("call_date"), F.max("call_date")).first()
    got = cal.agg(F.count("*"), F.min("date_key"), F.max("date_key"), F.count_distinct("date_key")).first()
    span = (hi - lo).days + 61
    assert tuple(got) == (span, lo - dt.timedelta(days=30), hi + dt.timedelta(days=30), span)


def test_org_chart_repeat_last_line_wins_and_no_call_doubles(spark):
    org = [(1001, "Old Name", "MGR000002", 1), (1001, "New Name", None, 7)]
    t = _tables(spark, _lines(1001, 3), org)
    model = t.model.collect()
    assert len(model) == 3
    assert {(r["agent_name"], r["manager_id"], r["manager_assignment_status"]) for r in model} == {
        ("New Name", None, "MAPPED")
    }
