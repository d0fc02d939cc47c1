"""Removal of repeated passages against a plain search for every window."""

import random

import pytest

from switchyard.llm import repeats
from switchyard.llm.repeats import remove_repeats


def plain(rows, window):
    first, split = {}, {}
    for doc, text in set(rows):
        words = split[doc, text] = (text or "").encode().split()
        for i in range(len(words) - window + 1):
            run = tuple(words[i : i + window])
            first[run] = min(first.get(run, (doc, i)), (doc, i))
    out = []
    for doc, text in rows:
        words = split[doc, text]
        hit = set()
        for i in range(len(words) - window + 1):
            if first[tuple(words[i : i + window])] != (doc, i):
                hit |= set(range(i, i + window))
        out.append((doc, len(words), len(hit), b" ".join(w for i, w in enumerate(words) if i not in hit).decode()))
    return sorted(out)


@pytest.mark.parametrize(("window", "seed", "rows_per_bucket"), [(20, 8, 4000), (6, 3, 10)])
def test_removal_equals_a_plain_search(spark, monkeypatch, window, seed, rows_per_bucket):
    monkeypatch.setattr(repeats, "ROWS_PER_BUCKET", rows_per_bucket)
    rnd = random.Random(8)
    passages = [[f"p{k}_{rnd.randrange(9)}" for _ in range(rnd.randrange(15, 60))] for k in range(5)]
    texts = [None, "", "a\x0bb  c", "same " * 50, "same " * 50, "é"]
    for _ in range(90):
        words = []
        for _ in range(rnd.randrange(4)):
            part = rnd.choice(passages)
            words += [f"w{rnd.randrange(3000)}" for _ in range(rnd.randrange(12))] + part[rnd.randrange(8) :][: rnd.randrange(70)]
        texts.append("\n".join(words))
    order = list(range(len(texts)))
    rnd.shuffle(order)
    rows = [(order[i] // 2, t) for i, t in enumerate(texts)]  # two texts under each id
    rows.append(rows[9])  # one row twice
    docs = spark.createDataFrame([(i, t, [1]) for i, t in rows], "doc_id long, text string, starts array<int>").repartition(4)
    assert sorted(map(tuple, remove_repeats(docs, window, seed).collect())) == plain(rows, window)


def test_an_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
