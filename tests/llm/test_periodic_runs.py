"""Periodic runs against a plain search with every period."""

from __future__ import annotations

import random

from switchyard.llm.periodic_runs import periodic_runs

SCHEMA = "doc_id long, text string, runs int, period string"


def plain_runs(own):
    smallest = {}
    for period in range(1, len(own) // 2 + 1):
        i = 0
        while i + period < len(own):
            j = i
            while j + period < len(own) and own[j] == own[j + period]:
                j += 1
            if j - i >= period:
                smallest.setdefault((i, j + period), period)
            i = max(j, i + 1)
    return sorted((start, end - start, period) for (start, end), period in smallest.items() if end - start >= 12)


def collapsed(own, runs):
    again = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(own) if i not in again)


def repetitive(rng):
    """Made-up words with pieces copied next to themselves, some changed by a word."""
    own = [f"w{rng.randrange(k)}" for k in [rng.choice([1, 2, 3, 50])] for _ in range(rng.randint(0, 60))]
    for _ in range(rng.randint(0, 5)):
        a = rng.randint(0, len(own))
        b = rng.randint(a, min(len(own), a + rng.choice([3, 10, 60, 120])))
        own[a:a] = (own[a:b] * rng.choice([1, 2, 3, 5]))[:250]
        if own and rng.random() < 0.4:
            own[rng.randrange(len(own))] = "ü"
    return own


def test_runs_equal_a_plain_search(spark):
    rng = random.Random(11)
    texts = ["".join(w + rng.choice([" ", "\n", " \t ", "\r\n"]) for w in repetitive(rng)) for _ in range(400)]
    texts += ["", None, "  \n ", "a " * 5000, " a b", "ab " * 11, "ab " * 12, "\x1fa b " * 20]
    rows = [(i, t, 1, "x") for i, t in enumerate(texts)]
    rows += [(5, texts[6], 1, "x"), (None, "a b " * 9, 1, "x"), *rows[:20]]
    expected = []
    for i, text, *_ in rows:
        own = [w.decode() for w in (text or "").encode().split()]
        runs = plain_runs(own) if len(own) < 2000 else [(0, len(own), 1)]
        expected.append((str(i), runs, collapsed(own, runs)))
    found = periodic_runs(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()
    assert sorted((str(r.doc_id), [tuple(x) for x in r.runs], r.text) for r in found) == sorted(expected)


def test_no_rows(spark):
    assert periodic_runs(spark.createDataFrame([], SCHEMA)).count() == 0
