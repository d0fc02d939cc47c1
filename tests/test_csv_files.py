"""CSV exports: values and places survive however the files are cut."""

from __future__ import annotations

import csv
import random

import pytest
from builders import LOAD, line, sources

from switchyard.plans import runs
from switchyard.sources.csv_files import PLACE, read_csv
from switchyard.sources.feeds import FEEDS, FEED_TEXT_COLUMNS, read_csv_sources

# Made-up pieces of values that CSV readers stumble over.
PIECES = ["a", "b c", " ", "\t", ",", '"', "\n", "\r\n", "\r", "ü", " ", "x" * 20, '""', "\\", "#", "'"]


@pytest.fixture(params=[90, 1 << 27])
def block_size(spark, request):
    """Bytes of a file that one task reads."""
    names = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")
    before = {name: spark.conf.get(name) for name in names}
    for name, value in zip(names, (request.param, 0), strict=True):
        spark.conf.set(name, str(value))
    yield request.param
    for name, value in before.items():
        spark.conf.set(name, value)


def _write(path, header, rows, **style):
    with open(path, "w", newline="", encoding="utf-8") as file:
        csv.writer(file, **{"lineterminator": "\n"} | style).writerows([header, *rows])


def test_values_and_order_survive_any_cut(spark, tmp_path, block_size):
    rng = random.Random(4)
    rows = [[str(i), *("".join(rng.choices(PIECES, k=rng.choice([0, 1, 2, 6]))) for _ in range(3))] for i in range(90)]
    styles = {"lineterminator": "\n"}, {"lineterminator": "\r\n"}, {"quoting": csv.QUOTE_ALL}
    for i, style in enumerate(styles):
        _write(tmp_path / f"part {i}.csv", ["id", "b", "c d", "e`"], rows[30 * i : 30 * i + 30], **style)
    found = sorted(read_csv(spark, str(tmp_path)).collect(), key=lambda r: r[PLACE])
    assert [[v or "" for v in r[:4]] for r in found] == rows
    assert len({r[PLACE] for r in found}) == len(rows)


def test_files_of_one_table_need_one_header(spark, tmp_path):
    _write(tmp_path / "a.csv", ["x", "y"], [["1", "2"]])
    _write(tmp_path / "b.csv", ["y", "x"], [["1", "2"]])
    with pytest.raises(Exception, match="other columns"):
        read_csv(spark, str(tmp_path)).collect()


@pytest.mark.parametrize("block_size", [4000], indirect=True)
def test_load_from_csv_equals_load_of_numbered_lines(spark, tmp_path, block_size):
    rng = random.Random(9)
    feeds = {name: [] for name, _, _ in FEEDS}
    for name, rows in feeds.items():
        for i in range(60):
            # Few calls and equal load times: most calls are decided by the order of lines.
            text = "".join(rng.choices(PIECES, k=3))
            rows.append(line(f"C{rng.randrange(25)}{rng.choice(['', ' ', chr(10)])}", duration=str(rng.choice([10, 20, 30])), reason=text, load=LOAD, row=i))
        rows.append(line("", duration="5", row=60))
        rows.append(line("C1", duration="n/a", row=61))
    org = [(1001, f"Agent, \"{i}\"\n", "MGR000002", i) for i in range(40)]
    src = sources(spark, feeds, org=org)
    folder = tmp_path / "exports"
    folder.mkdir()
    for name, table, _ in FEEDS:
        _write(folder / f"{table}.csv", reversed(FEED_TEXT_COLUMNS), [r[-2::-1] for r in feeds[name]])
    _write(folder / "org_chart_export.csv", ["AgentNum", "AgentName", "ManagerID"], [r[:3] for r in org])
    _write(folder / "manager_reference_export.csv", ["ManagerID", "ManagerName", "Title"], [["MGR000002", "Team Two", "Team Manager"]])
    want, report = runs.nightly_etl_run(src, str(tmp_path / "a"), str(tmp_path / "a-work"))
    got, again = runs.nightly_etl_run(read_csv_sources(spark, str(folder)), str(tmp_path / "b"), str(tmp_path / "b-work"))
    order = lambda rows: sorted(map(tuple, rows), key=lambda r: r[0])
    assert order(got.collect()) == order(want.collect())
    assert again == report and report.rejects["enterprise"] == 1


def test_nightly_rows_are_whole_for_any_text(spark, tmp_path):
    calls = [line("a\nb", agent="A1001", reason='x\n"y", z'), line("c", agent="A1002")]
    org = [(1001, "", "MGR000002", 1), (1002, " Line\r\nbreak ", None, 1)]
    wide, _ = runs.nightly_etl_run(sources(spark, {"enterprise": calls}, org=org), str(tmp_path / "out"), str(tmp_path / "work"))
    found = {r.call_ref: (r.agent_name, r.reason) for r in wide.collect()}
    assert found == {"a\nb": ("", 'x\n"y", z'), "c": (" Line\r\nbreak ", "Billing")}
    extract = runs.read_wide_csv(spark, str(tmp_path / "out/fact_call_clean_wide"))
    assert {r.call_ref: r.reason for r in extract.collect()} == {k: v[1] for k, v in found.items()}
