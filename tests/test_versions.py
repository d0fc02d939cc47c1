"""Version resolution, rejects and staging."""

from __future__ import annotations

from builders import line, sources
from pyspark.sql import functions as F

from switchyard.operators.versions import latest_version, ordered_versions
from switchyard.plans import staging
from switchyard.plans.tables import WarehouseTables
from switchyard.sources.feeds import FEEDS, MANAGER_TABLE, ORG_CHART_TABLE
from switchyard.sources.sinks import stash

LATE = "2026-05-22 09:47:13"


def _fact(spark, feeds, tie="last"):
    return WarehouseTables(sources(spark, feeds), tie=tie).fact


def test_tie_rules_pick_first_or_last_arrival(spark):
    feeds = {"qa_corrections": [line("CL1", duration="100", load=LATE, row=1), line("CL1", duration="200", load=LATE, row=2)]}
    assert _fact(spark, feeds, "first").first()["duration_sec"] == 100
    assert _fact(spark, feeds, "last").first()["duration_sec"] == 200


def test_later_feed_wins_a_tie_under_last_arrival(spark):
    feeds = {
        "north_east": [line("CL1", duration="111", row=9)],
        "enterprise": [line("CL1", agent="AGT-1001", duration="333", row=1)],
    }
    row = _fact(spark, feeds).first()
    assert (row["duration_sec"], row["winning_source"]) == (333, "enterprise")


def test_newest_load_wins_whatever_the_feed(spark):
    feeds = {
        "enterprise": [line("CL1", agent="AGT-1001", duration="333", load="2026-05-18 23:02:41")],
        "north_east": [line("CL1", duration="111", load="2026-05-19 22:14:07")],
    }
    assert _fact(spark, feeds).first()["duration_sec"] == 111


def test_malformed_newer_version_lets_older_win(spark):
    feeds = {
        "enterprise": [line("CL1", agent="AGT-1001", duration="250")],
        "qa_corrections": [line("CL1", agent="A001001", duration="n/a", load=LATE)],
    }
    rows = _fact(spark, feeds).collect()
    assert [r["duration_sec"] for r in rows] == [250]


def test_keys_compare_exactly(spark):
    feeds = {"enterprise": [line("CL1", agent="AGT-1001", row=1), line("CL1 ", agent="AGT-1001", row=2)]}
    assert sorted(r["call_ref"] for r in _fact(spark, feeds).collect()) == ["CL1", "CL1 "]


def test_rejects_name_the_first_failure_and_stage_keeps_bad_agents(spark):
    feeds = {
        "north_east": [
            line("CL1", agent="UNKNOWN", duration="n/a", row=1),
            line("CL2", duration="12.0", row=2),
            line("CL3", resolved="True", row=3),
            line("CL4", date="5/18/2026", start="2026-05-18 09:00:00", row=4),
            line("CL5", start="2026-05-18 9:00:00", row=5),
            line("CL6", load="yesterday", row=6),
            line("CL7", agent="", row=7),
            line("CL8", duration="0", row=8),
            line("CL9", duration="-4", row=9),
        ]
    }
    t = WarehouseTables(sources(spark, feeds))
    reasons = {r["CallRef"]: r["reject_reason"] for r in t.rejects.collect()}
    assert reasons == {
        "CL1": "bad_agent_id",
        "CL2": "bad_duration",
        "CL3": "bad_resolved",
        "CL4": "bad_call_date",
        "CL5": "bad_start_time",
        "CL6": "bad_load_ts",
        "CL7": "bad_agent_id",
    }
    staged = {r["call_ref"]: r["agent_num"] for r in t.stage.collect()}
    assert staged == {"CL7": None, "CL8": 1001, "CL9": 1001}
    assert sorted(r["call_ref"] for r in t.fact.collect()) == ["CL8", "CL9"]


def test_kept_plus_rejected_equals_read(spark, sf001):
    from switchyard import queries

    counts = {r["source"]: r["row_count"] for r in queries.source_row_counts(spark, sf001).collect()}
    rejects = {r["source_system"]: r["bad_rows"] for r in queries.reject_counts(spark, sf001).collect()}
    parsed = WarehouseTables(queries.read_sources(spark, sf001)).parsed
    accepted = {
        r["source_system"]: r["n"]
        for r in parsed.where(F.col("reject_reason").isNull()).groupBy("source_system").agg(F.count("*").alias("n")).collect()
    }
    for feed in ("north_east", "west_south", "enterprise", "qa_corrections"):
        assert accepted.get(feed, 0) + rejects[feed] == counts[feed]


def test_empty_feed_reports_zero(spark):
    src = sources(spark, {"north_east": [line("CL1")], "west_south": []})
    rejects = {r["source_system"]: r["bad_rows"] for r in staging.reject_counts(src).collect()}
    assert rejects == {"north_east": 0, "west_south": 0}
    counts = {r["source"]: r["row_count"] for r in staging.source_row_counts(src).collect()}
    assert counts["west_south"] == 0


def test_dedup_is_idempotent_and_partition_independent(spark, sf001):
    from switchyard import queries

    fact = WarehouseTables(queries.read_sources(spark, sf001)).fact.drop("loaded_at")
    again = latest_version(
        fact.withColumn("source_order", F.lit(1)).withColumn("export_row", F.lit(1)),
        ["call_ref"],
        "load_ts",
        ["source_order", "export_row"],
    ).drop("source_order", "export_row")
    assert again.exceptAll(fact).count() == 0 and fact.exceptAll(again).count() == 0
    shuffled = WarehouseTables(queries.read_sources(spark, sf001)).competing.repartition(7)
    from switchyard.plans.warehouse import build_fact

    other = build_fact(shuffled).drop("loaded_at")
    assert other.exceptAll(fact).count() == 0 and fact.exceptAll(other).count() == 0


def test_version_audit_orders_newest_first(spark):
    df = spark.createDataFrame(
        [("CL1", "north_east", "2026-05-18 22:14:07", 1, 5), ("CL1", "enterprise", "2026-05-18 23:02:41", 3, 1),
         ("CL1", "north_east", "2026-05-18 22:14:07", 1, 6), ("CL2", "enterprise", "2026-05-18 23:02:41", 3, 2)],
        "call_ref string, source_system string, load_ts string, source_order int, export_row long",
    )
    out = ordered_versions(df, ["call_ref"], "source_system", "load_ts", ["source_order", "export_row"]).collect()
    assert [(r["call_ref"], r["version_count"], r["sources_seen"]) for r in out] == [
        ("CL1", 3, "enterprise, north_east, north_east")
    ]


def test_version_audit_keeps_every_copy_of_a_hot_call(spark):
    import random

    rng = random.Random(7)
    feeds = [("north_east", 1), ("west_south", 2), ("enterprise", 3), ("qa_corrections", 4), (None, 5)]
    rows = []
    for ref, versions in (("CL1", 40), ("CL2", 1), ("CL3", 3)):
        for row in range(versions):
            name, order = rng.choice(feeds)
            load = f"2026-05-{rng.randint(10, 12)} 22:00:00"
            rows += [(ref, name, load, order, row)] * rng.randint(1, 30)  # exact copies
    rng.shuffle(rows)
    df = spark.createDataFrame(
        rows, "call_ref string, source_system string, load_ts string, source_order int, export_row long"
    ).repartition(4)
    got = {
        r["call_ref"]: (r["version_count"], r["sources_seen"])
        for r in ordered_versions(df, ["call_ref"], "source_system", "load_ts", ["source_order", "export_row"]).collect()
    }
    expected = {}
    for ref in {r[0] for r in rows}:
        mine = sorted((r for r in rows if r[0] == ref), key=lambda r: (r[2], r[3], r[4]), reverse=True)
        if len(mine) >= 2:
            expected[ref] = (len(mine), ", ".join(r[1] for r in mine if r[1] is not None))
    assert got == expected


def test_late_corrections_match_a_brute_force_scan(spark):
    early, later = "2026-05-04 22:14:07", "2026-05-07 09:47:13"
    feeds = {
        "north_east": [
            line("CL1", duration="100", load=early, row=1),
            line("CL2", duration="100", load=early, row=2),
            line("CL3", duration="100", load=early, row=3),
            line("CL3", duration="100", load=early, row=3),  # an exact copy
        ],
        "qa_corrections": [
            line("CL1", duration="150", load=later, row=1),
            line("CL2", duration="bad", load=later, row=2),  # rejected, so CL2 is not late
            line("CL4", duration="90", load=later, row=3),  # first seen late: not a correction
        ],
    }
    tables = WarehouseTables(sources(spark, feeds))
    got = [r.asDict() for r in staging.late_corrections(tables.competing, tables.fact).collect()]

    valid = [r.asDict() for r in tables.competing.collect()]
    expected = []
    for win in tables.fact.collect():
        versions = [v for v in valid if v["call_ref"] == win["call_ref"]]
        first = min(v["load_ts"] for v in versions)
        if win["load_ts"] > first:
            expected.append(
                {
                    "call_ref": win["call_ref"],
                    "call_date": win["call_date"],
                    "winning_source": win["winning_source"],
                    "first_load_ts": first,
                    "winning_load_ts": win["load_ts"],
                    "valid_versions": len(versions),
                    "lag_days": (win["load_ts"].date() - first.date()).days,
                    "days_after_call": (win["load_ts"].date() - win["call_date"]).days,
                }
            )
    assert got == expected
    assert [(r["call_ref"], r["lag_days"], r["days_after_call"]) for r in got] == [("CL1", 3, 3)]


def test_ranking_does_not_carry_the_name_of_the_feed(spark, capsys):
    tables = WarehouseTables(sources(spark, {"north_east": [line("a")], "qa_corrections": [line("a", load="2026-05-22 09:47:13"), line("b", row=2)]}))
    assert {r.winning_source for r in tables.fact.collect()} == {"qa_corrections"}
    capsys.readouterr()
    tables.fact.explain()
    plan = capsys.readouterr().out
    assert "Window" in plan and "source_system" not in plan


def test_stashed_files_hold_few_rows(spark, tmp_path):
    stashed = stash(spark.range(250_001).coalesce(1), str(tmp_path / "rows"))
    files = stashed.groupBy("_metadata.file_name").count().collect()
    assert sum(f["count"] for f in files) == 250_001
    assert max(f["count"] for f in files) <= 100_000


def test_dedup_integrity_ranks_lines_from_stashed_files(spark, tmp_path):
    from switchyard import queries

    calls = sources(spark, {name: [line("a", row=1), line(name, row=2), line("bad", duration="", row=3)] for name, _, _ in FEEDS})
    tables = {table: df for (_, table, _), (_, _, df) in zip(FEEDS, calls.feeds)}
    for name, df in (tables | {ORG_CHART_TABLE: calls.org_chart, MANAGER_TABLE: calls.managers}).items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    checked = queries.dedup_integrity(spark, str(tmp_path))
    assert checked.first()[:] == (5, 5, "PASS")
    assert checked.inputFiles() and not any(str(tmp_path) in file for file in checked.inputFiles())
