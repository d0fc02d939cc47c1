"""Occupancy, feed dropouts, hidden duplicates, forecasts and the quarantine's replay against plain Python."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest
from builders import line, sources

from switchyard.plans import forecast, reviews
from switchyard.plans.tables import WarehouseTables
from switchyard.sources.feeds import FEEDS

DAY = dt.timedelta(days=1)
NAMES = [name for name, _, _ in FEEDS]
ORG = [(1, "One", "M1", 1), (2, "Two", "M1", 1), (3, "Three", None, 1), (4, "Four", "M2", 1)]


@pytest.fixture(scope="module")
def lines():
    """Made-up feed lines: few calls in many versions and spellings, overlapping in time."""
    rng = random.Random(4)
    feeds = {name: [] for name in NAMES}
    for row in range(700):
        day = dt.date(2026, 5, 4) + rng.randrange(3) * DAY
        ref = rng.choice(["{}", "{}", "{}", "{} ", "\t{}\n"]).format(rng.choice(["C{}", "C{}", "c{}", "C {}"]).format(rng.randrange(90)))
        start = f"{day + (not row % 50) * DAY} 09:{rng.randrange(20):02}:{rng.randrange(60):02}"
        values = {"agent": str(rng.randrange(1, 6)), "date": str(day), "start": start, "duration": str(rng.choice([0, -3, 1, 30, 61, 400]))}
        load = str(dt.datetime.combine(day, dt.time(23)) + rng.choice([0, 0, 1, 2]) * DAY)
        feeds[rng.choice(["north_east", "enterprise", "enterprise", "qa_corrections"])].append(line(ref, **values, reason=rng.choice(["Billing", None]), load=load, row=row))
    return feeds


@pytest.fixture(scope="module")
def tables(spark, lines):
    return WarehouseTables(sources(spark, lines, org=ORG))


def winners(lines, without=None):
    """The winning line of each call with its feed: rank, feed, line."""
    best = {}
    for order, name in enumerate(NAMES):
        for found in lines[name] if name != without else ():
            best[found[0]] = max(best.get(found[0], ()), ((found[7], order, found[8]), name, found), key=lambda v: v[:1])
    return best


def test_occupancy_equals_a_count_of_seconds(lines, tables):
    days = defaultdict(list)
    for _, _, (_, agent, day, start, seconds, *_) in winners(lines).values():
        if int(seconds) > 0:
            at = dt.datetime.fromisoformat(start)
            days[dt.date.fromisoformat(day), int(agent)].append((at, at + dt.timedelta(seconds=int(seconds))))
    found = reviews.agent_occupancy(tables.fact, tables.org_lines).collect()
    assert len(found) == len(days)
    for r in found:
        calls = days[r.call_date, r.agent_num]
        first, last = min(a for a, _ in calls), max(b for _, b in calls)
        busy = {s for a, b in calls for s in range(int((a - first).total_seconds()), int((b - first).total_seconds()))}
        span = int((last - first).total_seconds())
        idle = longest = 0
        for second in range(span):
            idle = 0 if second in busy else idle + 1
            longest = max(longest, idle)
        total = sum(int((b - a).total_seconds()) for a, b in calls)
        assert (r.first_start, r.last_end, r.busy_sec, r.parallel_sec, r.longest_idle_sec) == (first, last, len(busy), total - len(busy), longest)
        assert r.occupancy == pytest.approx(len(busy) / span)
        assert (r.agent_name, r.manager_id) == next((x[1:3] for x in ORG if x[0] == r.agent_num), (None, None))


def test_dropout_equals_facts_built_without_each_feed(lines, tables):
    fact, want = winners(lines), set()
    for name in NAMES:
        rest = winners(lines, without=name)
        same = sum(ref in rest and rest[ref][2][1:7] == found[2][1:7] for ref, found in fact.items())
        seconds = [sum(int(v[2][4]) for v in x.values()) for x in (rest, fact)]
        want.add((name, len(fact) - len(rest), len(rest) - same, same, seconds[0] - seconds[1]))
    assert {tuple(r) for r in reviews.feed_dropout_impact(tables.competing).collect()} == want
    assert {tuple(r) for r in reviews.feed_dropout_impact(tables.competing.limit(0)).collect()} == {(name, 0, 0, 0, 0) for name in NAMES}


def test_one_spelling_of_each_call_is_kept(lines, tables):
    groups = defaultdict(list)
    for ref, found in winners(lines).items():
        groups[ref.strip(" \t\r\n").lower()].append(found)
    want = set()
    for found in groups.values():
        *others, (_, _, kept) = sorted(found)
        want |= {(x[0], kept[0], dt.date.fromisoformat(x[2]), int(x[1]), int(x[4]), name, x[1:5] == kept[1:5]) for _, name, x in others}
    assert want and {tuple(r) for r in reviews.hidden_duplicate_calls(tables.competing).collect()} == want


def test_forecast_repeats_the_weekly_rhythm(spark):
    """Team M1 has as many calls as the weekday's number, team M2 calls on the first day only."""
    first, last = dt.date(2026, 5, 4), dt.date(2026, 5, 30)
    calls = [(day, 1 + n % 2) for i in range(27) for day in [first + i * DAY] for n in range(day.isoweekday())] + [(first, 4), (last, 9)]
    fact = spark.createDataFrame(calls, "call_date date, agent_num int")
    org = spark.createDataFrame([r[:3] for r in ORG], "agent_num int, agent_name string, manager_id string")
    found = {(r.manager_id, r.call_date): (r.actual_calls, r.forecast_calls) for r in forecast.volume_forecast(fact, org).collect()}
    assert Counter(team for team, _ in found) == {"M1": 14, "M2": 14, None: 14}
    for i in range(-6, 8):
        day = last + i * DAY
        assert found["M1", day] == (day.isoweekday() if i <= 0 else None, pytest.approx(day.isoweekday()))
        assert found["M2", day] == (0 if i <= 0 else None, pytest.approx(2 / 7 if day == first + 21 * DAY else 0))
        assert found[None, day][1] == (pytest.approx(3 / 7) if i == 7 else 0)
    assert forecast.volume_forecast(fact.limit(0), org).count() == 0


def test_forecast_beats_last_week(spark, sf01):
    from switchyard import queries

    found = {(r.manager_id, r.call_date): r for r in queries.volume_forecast(spark, sf01).collect()}
    t = queries._tables(spark, sf01)
    counts = Counter()
    teams = {r.agent_num: r.manager_id for r in t.org_lines.collect()}
    for r in t.fact.groupBy("agent_num", "call_date").count().collect():
        counts[teams.get(r.agent_num), r.call_date] += r["count"]
    past = {key: r for key, r in found.items() if r.actual_calls is not None}
    assert all(r.actual_calls == counts[key] for key, r in past.items())
    error = sum(abs(r.forecast_calls - r.actual_calls) for r in past.values())
    assert error < sum(abs(counts[team, day - 7 * DAY] - r.actual_calls) for (team, day), r in past.items())
