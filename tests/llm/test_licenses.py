"""Phrases against a plain scan, and notices with changed words."""

from __future__ import annotations

import random
import re

import pytest

from switchyard.llm.licenses import NOTICES, PHRASES, Template, license_labels, license_spans

SCHEMA = "doc_id long, text string, labels int, score string"


def words_of(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def plain_phrases(text):
    found, own = [], words_of(text)
    for label, phrase, _ in PHRASES:
        want = phrase.split()
        found += [(i, label) for i in range(len(own)) if own[i : i + len(want)] == want]
    return (
        len(own),
        len(found),
        min(found)[0] if found else None,
        max(found)[0] if found else None,
        sorted({label for _, label in found}),
    )


def test_phrases_equal_plain_scan(spark):
    rng = random.Random(3)
    pieces = ["under", "the", "MIT", "license", "Apache", "License,", "Version 2", "CC BY-NC", "cc", "by", "nc", "Ünder", "\n", "2.0", "under the mit license"]
    texts = [" ".join(rng.choices(pieces, k=rng.randint(0, 40))) for _ in range(300)]
    texts += [None, "", " .,- ", "cc by nc " * 5000, "CC\x00BY\tNC", "under the mit license"]
    rows = [(i, t, 1, "x") for i, t in enumerate(texts)]
    rows += [(3, texts[4], 1, "x"), (None, "cc by nc", 1, "x"), *rows[:40]]  # a shared id, no id, repeated rows
    got = license_labels(spark.createDataFrame(rows, SCHEMA).repartition(4))
    order = lambda r: tuple((v is None, v) for v in r)
    found = sorted((tuple(r)[:6] for r in got.collect()), key=order)
    assert found == sorted(((i, *plain_phrases(t)) for i, t, *_ in rows), key=order)


def test_notices_survive_small_changes(spark):
    bsd = next(t.text for t in NOTICES if t.label == "bsd")
    changed = bsd.replace("source and binary", "source code and binary").replace("that the following", "the following")
    texts = [
        f"Some words first. {bsd}: and more.",
        f"Some words first. {changed}",
        " ".join(reversed(bsd.split())),
        bsd[: len(bsd) // 2],
        "This work is licensed under the GNU General Public License, version 3.",
        "It is licensed under the terms of a contract; the general public has no license.",
    ]
    found = license_labels(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    got = {r.doc_id: (r.labels, r.score) for r in found.collect()}
    assert got[0] == (["bsd"], 1.0)
    assert got[1][0] == ["bsd"] and 0.9 <= got[1][1] < 1
    assert got[2] == got[3] == got[5] == ([], 0.0)
    assert got[4] == (["gpl-3"], 1.0)
    spans = license_spans(spark.createDataFrame([(7, texts[0])], "doc_id long, text string")).collect()
    assert [(s.first_word, s.last_word) for s in spans] == [(3, 3 + len(words_of(bsd)) - 1)]


def test_short_templates_are_refused(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    with pytest.raises(ValueError):
        license_spans(docs, [Template("x", "a b", True)])


def test_no_rows(spark):
    assert license_labels(spark.createDataFrame([], SCHEMA)).count() == 0
