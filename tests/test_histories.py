"""Team history, shifts, restatements, feed overlap and norms against plain Python."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict
from itertools import combinations

import pytest
from builders import line, sources

from switchyard.plans import history, reviews
from switchyard.plans.tables import WarehouseTables
from switchyard.sources.feeds import FEEDS

DAY = dt.timedelta(days=1)
ORG = [(a, f"Agent {a}", [None, "M1", "M2", "m2 "][a % 4], 1) for a in range(1, 9)]
MANAGERS = [("M1", "One", "Team Manager"), ("M2", "Two", "Team Manager")]


@pytest.fixture(scope="module")
def lines():
    """Made-up feed lines: few calls in many versions, with dates, agents and reasons that change."""
    rng = random.Random(21)
    feeds = {name: [] for name, _, _ in FEEDS}
    for row in range(900):
        day = dt.date(2026, 5, 4) + rng.randrange(4) * DAY
        load = dt.datetime.combine(day, dt.time(23)) + rng.choice([0, 0, 1, 2]) * DAY
        start = f"{day} 09:{rng.randrange(3):02}:{rng.randrange(60):02}"
        ref, agent = f"C{rng.randrange(300)}", str(rng.randrange(1, 11))
        duration = str(rng.choice([0, -3, 30, 60, 61, 100000])) if row % 40 else "n/a"
        reason = rng.choice(["Billing", "billing", "Büro", None])
        name = rng.choice(["north_east", "enterprise", "enterprise", "qa_corrections"])
        feeds[name].append(line(ref, agent=agent, date=str(day), start=start, duration=duration, reason=reason, resolved=rng.choice("01"), load=str(load), row=row))
    return feeds


@pytest.fixture(scope="module")
def tables(spark, lines):
    return WarehouseTables(sources(spark, lines, org=ORG, managers=MANAGERS))


def versions(lines):
    """Valid versions, best last: rank, feed, call, agent, date, start, seconds, reason, resolved."""
    found = []
    for order, (name, _, _) in enumerate(FEEDS):
        for ref, agent, day, start, seconds, reason, resolved, load, row in lines[name]:
            if seconds != "n/a":
                rank = (dt.datetime.fromisoformat(load), order, row)
                found.append((rank, name, ref, int(agent), dt.date.fromisoformat(day), dt.datetime.fromisoformat(start), int(seconds), reason, int(resolved)))
    return sorted(found, key=lambda v: v[0])


def winners(found):
    return list({v[2]: v for v in found}.values())


def team(agent):
    return next((m for a, _, m, _ in ORG if a == agent), None)


def same(found, want):
    """Equal rows in any order, doubles up to rounding."""
    key = lambda r: tuple(str(v) for v in r if not isinstance(v, float))
    found, want = sorted(map(tuple, found), key=key), sorted(want, key=key)
    assert len(found) == len(want)
    for a, b in zip(found, want, strict=True):
        assert all(math.isclose(x, y) if isinstance(y, float) else x == y for x, y in zip(a, b, strict=True)), (a, b)
    return True


@pytest.fixture(scope="module")
def org_history():
    rng = random.Random(8)
    days = [str(dt.date(2026, 5, 1) + i * DAY) for i in range(9)] + ["05/03/2026", None, "2026-02-30"]
    return [(rng.randrange(1, 10), rng.choice(["M1", "M2", "M2", None]), rng.choice(days), i) for i in range(80)]


def periods(org_history):
    """Agent and day to manager, for every day from the agent's first line on."""
    last = {}
    for agent, manager, day, _ in org_history:
        if day and day[4] == "-" and day != "2026-02-30":
            last[agent, dt.date.fromisoformat(day)] = manager
    return last


def test_periods_have_no_gaps_overlaps_or_idle_changes(spark, org_history):
    table = spark.createDataFrame(org_history, "AgentNum long, ManagerID string, EffectiveFrom string, ExportRow long").repartition(3)
    found = defaultdict(list)
    for r in history.agent_team_history(table).collect():
        found[r.agent_num].append((r.valid_from, r.valid_to, r.manager_id))
    last = periods(org_history)
    assert set(found) == {a for a, _ in last}
    for agent, rows in found.items():
        rows.sort()
        assert rows[-1][1] is None and all(a[1] + DAY == b[0] and a[2] != b[2] for a, b in zip(rows, rows[1:], strict=False))
        for start, end, manager in rows:
            day = start
            while day <= (end or dt.date(2026, 5, 15)):
                assert last[agent, max(d for a, d in last if a == agent and d <= day)] == manager
                day += DAY
    assert history.undated_lines(table).count() == sum(not d or d[4] != "-" or d == "2026-02-30" for _, _, d, _ in org_history)


def test_calls_stay_with_the_team_of_their_day(spark, lines, tables, org_history):
    table = spark.createDataFrame(org_history, "AgentNum long, ManagerID string, EffectiveFrom string, ExportRow long")
    last, rows = periods(org_history), defaultdict(list)
    for _, _, _, agent, day, _, seconds, _, resolved in winners(versions(lines)):
        known = [d for a, d in last if a == agent and d <= day]
        manager = last[agent, max(known)] if known else None
        rows[day, manager].append((agent, seconds, resolved, manager != team(agent)))
    want = []
    for (day, manager), calls in rows.items():
        n, (agents, seconds, resolved, moved) = len(calls), zip(*calls, strict=True)
        name = {m: name for m, name, _ in MANAGERS}.get(manager)
        want.append((day, manager, name, n, len(set(agents)), sum(seconds) / n, sum(resolved) / n, sum(moved)))
    got = history.team_rollup_as_assigned(tables.fact, history.agent_team_history(table), tables.org_lines, tables.managers)
    assert same(got.collect(), want)


def test_peak_equals_a_count_at_every_start(lines, tables):
    rows = defaultdict(list)
    for _, _, _, agent, day, start, seconds, _, _ in winners(versions(lines)):
        rows[day, team(agent)].append((start, start + dt.timedelta(seconds=seconds)))
    want = []
    for (day, manager), calls in rows.items():
        counts = [(-sum(a <= at < b for a, b in calls), at) for at, _ in calls]
        most, at = min(counts)
        want.append((day, manager, -most, at if most else None))
    assert same(reviews.peak_concurrent_calls(tables.fact, tables.org_lines).collect(), want)


def test_published_figures_ignore_later_exports(lines, tables):
    found = versions(lines)
    rows = defaultdict(lambda: ([], []))
    days = {v[4] for v in found}
    for side, calls in ((0, [v for d in days for v in winners([v for v in found if v[0][0] < dt.datetime.combine(d + DAY, dt.time())]) if v[4] == d]), (1, winners(found))):
        for v in calls:
            rows[v[4], team(v[3])][side].append((v[6], v[8]))
    share = lambda calls, i: sum(c[i] for c in calls) / len(calls) if calls else None
    want = [(*key, len(a), len(b), share(a, 0), share(b, 0), share(a, 1), share(b, 1)) for key, (a, b) in rows.items()]
    assert same(reviews.report_restatement(tables.competing, tables.org_lines).collect(), want)


def test_overlap_has_six_rows_and_compares_latest_versions(lines, tables):
    latest = {(v[1], v[2]): (v[6], v[7], v[8]) for v in versions(lines)}
    want = []
    for a, b in combinations([name for name, _, _ in FEEDS], 2):
        pairs = [(v, latest[b, ref]) for (feed, ref), v in latest.items() if feed == a and (b, ref) in latest]
        want.append((a, b, len(pairs), *(sum(x[i] != y[i] for x, y in pairs) for i in range(3)), sum(x != y for x, y in pairs)))
    assert same(reviews.feed_overlap(tables.competing).collect(), want)


def test_expected_values_follow_the_mix_of_reasons(lines, tables):
    calls = [(v[3], v[7], v[6], v[8]) for v in winners(versions(lines))]
    norm = {}
    for reason in {c[1] for c in calls}:
        own = [c for c in calls if c[1] == reason]
        norm[reason] = [sum(c[i] for c in own) / len(own) for i in (2, 3)]
    want = []
    for agent in {c[0] for c in calls}:
        own = [c for c in calls if c[0] == agent]
        mean = lambda values, n=len(own): sum(values) / n
        name = next((n for a, n, _, _ in ORG if a == agent), None)
        want.append((agent, name, team(agent), len(own), mean(c[2] for c in own), mean(norm[c[1]][0] for c in own), mean(c[3] for c in own), mean(norm[c[1]][1] for c in own)))
    assert same(reviews.reason_adjusted_scorecard(tables.fact, tables.org_lines).collect(), want)
