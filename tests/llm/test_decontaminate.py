"""Benchmark passages against a plain search, and the FM-index against a scan."""

import random
import re

import numpy as np
import pytest

from switchyard.llm import decontaminate
from switchyard.llm.decontaminate import FmIndex, contamination, remove_passages

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def fold(text):
    return WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def plain(text, items, size=10):
    words, hit, names = fold(text), set(), set()
    for name, item in items:
        item = fold(item)
        for at in range(max(len(item) - size, 0) + 1 if item else 0):
            window = item[at : at + size]
            for i in range(len(words) - len(window) + 1):
                if words[i : i + len(window)] == window:
                    hit |= set(range(i, i + len(window)))
                    names.add(str(name))
    return len(words), len(hit), sorted(names)


def test_index_finds_what_a_scan_finds():
    rng = np.random.default_rng(1)
    text = np.append(rng.integers(0, 4, 3000), 0)
    patterns = rng.integers(1, 5, (200, 6))
    lengths = rng.integers(1, 7, 200)
    at, which = FmIndex(text).search(patterns, lengths)
    want = {(i, p) for p in range(200) for i in range(len(text)) if np.array_equal(text[i : i + lengths[p]], patterns[p, : lengths[p]])}
    assert set(zip(at.tolist(), which.tolist(), strict=True)) == want and len(at) == len(want)


@pytest.mark.parametrize("block", [1 << 24, 60])
def test_contamination_equals_a_plain_search(spark, monkeypatch, block):
    monkeypatch.setattr(decontaminate, "BENCHMARK_BYTES", block)
    rnd = random.Random(4)
    vocabulary = ["alpha", "beta", "gamma", "Straße", "été", "x1", "delta"]
    items = [(i, " ".join(rnd.choices(vocabulary, k=k))) for i, k in enumerate([3, 10, 14, 25, 40])]
    items += [(7, None), (8, ""), (9, "--"), (1, items[2][1])]
    texts = [None, "", "...", items[1][1].upper().replace(" ", ", "), items[4][1] + " " + items[4][1]]
    for _ in range(40):
        words = rnd.choices([*vocabulary, "other", "zeta"], k=rnd.randrange(60))
        at = rnd.randrange(len(words) + 1)
        words[at:at] = rnd.choice(items[:5])[1].split()[rnd.randrange(3) :]
        texts.append(rnd.choice([" ", "-", "\n"]).join(words))
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, items string")
    found = contamination(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in found} == {i: plain(t, items) for i, t in enumerate(texts)}


def test_removal_cuts_only_the_passage_and_keeps_other_columns(spark):
    passage = "one two three four five six seven eight nine ten eleven"
    rows = [(1, f"Before, {passage.title()}! After.", "a"), (2, "clean text", "b"), (3, None, "c"), (1, "clean text", "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, hits string")
    cut = remove_passages(docs, spark.createDataFrame([(5, passage)], "item_id long, text string"))
    assert cut.columns == docs.columns
    assert [r.text for r in cut.orderBy("doc_id", "text").collect()] == ["Before, ! After.", "clean text", "clean text", None]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert contamination(docs, none).collect()[0].n_hit == 0
    assert contamination(docs.where("false"), none).count() == 0
