"""Near-duplicate groups against a comparison of all pairs."""

import random
import re

import numpy as np
import pytest

from switchyard.llm import ngram_join
from switchyard.llm.ngram_join import near_duplicate_groups, tree_join

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def fold(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def brute(rows, size, percent):
    sets = []
    for _, text in rows:
        w = WORD.findall(fold(text))
        sets.append({tuple(w[i : i + size]) for i in range(len(w) - size + 1)} if len(w) >= size else {tuple(w)} if w else set())
    parent = list(range(len(rows)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                parent[root(i)] = root(j)
    groups = {}
    for i, (doc, _) in enumerate(rows):
        groups.setdefault(root(i), []).append(doc)
    return sorted((doc, len(sets[i]), min(groups[root(i)])) for i, (doc, _) in enumerate(rows))


def corpus(seed=3):
    """Invented texts: copies, edited copies, shared passages and odd rows."""
    rnd = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)] + ["the", "of", "Ünder", "and"] * 20
    line = " ".join(rnd.choices(vocabulary, k=12))
    texts = [None, "", " \t\n", "one", "One", "one two", "ONE two", "one two three", "a\x0bb", "a b"]
    for _ in range(25):
        words = rnd.choices(vocabulary, k=rnd.choice([4, 9, 12, 40, 90, 400]))
        texts.append(" ".join(words))
        for _ in range(rnd.randrange(8)):
            copy = list(words)
            for _ in range(rnd.randrange(6)):
                copy[rnd.randrange(len(copy))] = rnd.choice(vocabulary)
            texts.append(rnd.choice(["", line + "\n"]) + " ".join(copy))
    rnd.shuffle(texts)
    return [(i * 3, t) for i, t in enumerate(texts)]


@pytest.mark.parametrize(("size", "percent", "block"), [(3, 90, 2000), (5, 80, 2000), (3, 90, 5)])
def test_groups_equal_a_comparison_of_all_pairs(spark, monkeypatch, size, percent, block):
    monkeypatch.setattr(ngram_join, "BLOCK_SETS", block)
    rows = corpus()
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, component long").repartition(3)
    found = sorted(map(tuple, near_duplicate_groups(docs, size, percent).collect()))
    assert found == brute(rows, size, percent)


def test_an_empty_table_has_no_groups(spark):
    assert near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_tree_join_finds_every_pair_of_a_large_group():
    rng = np.random.default_rng(5)
    base = rng.integers(0, 1 << 50, 120).astype(np.uint64)
    sets = []
    for _ in range(300):
        own = base.copy()
        own[rng.integers(0, 120, rng.integers(0, 16))] = rng.integers(0, 1 << 50)
        sets.append(np.unique(own))
    sets = list({x.tobytes(): x for x in sets}.values())
    offsets = np.append(0, np.cumsum([len(x) for x in sets]))
    a, b = tree_join(np.zeros(len(sets), dtype=np.int64), offsets, np.concatenate(sets), 90)
    found = {(min(x), max(x)) for x in zip(a.tolist(), b.tolist(), strict=True)}
    want = set()
    for i, x in enumerate(sets):
        for j in range(i):
            both = len(np.intersect1d(x, sets[j]))
            if 100 * both >= 90 * (len(x) + len(sets[j]) - both):
                want.add((j, i))
    assert found == want
