"""The compression classifier and the corpus rules, on labelled and odd texts."""

import random
import re

import pytest
from pyspark.sql import functions as F

from switchyard.llm.importance import quality_rules
from switchyard.llm.quality_classifier import fit, quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def labelled(spark):
    """Invented prose, and the same words shouted or cut up into a table."""
    rnd = random.Random(11)
    vocabulary = "river stone market evening letter window garden bridge quiet morning under across before slowly".split()
    rows = []
    for i in range(900):
        words = rnd.choices(vocabulary, k=rnd.randrange(20, 200))
        good = i % 3 != 0
        text = " ".join(words) + "." if good else rnd.choice([" | ", " $$$ "]).join(w.upper() for w in words)
        rows.append((i, text, int(good), 7.0))
    return spark.createDataFrame(rows, "doc_id long, text string, quality int, score double")


def test_classifier_separates_texts_it_has_not_seen(labelled):
    model = fit(labelled, labelled.select("doc_id", "quality"), F.col("doc_id") % 5 != 0)
    held = labelled.where("doc_id % 5 = 0").withColumn("p", quality(F.col("text"), model))
    right = held.where((F.col("p") >= 0.5) == (F.col("quality") == 1)).count()
    assert right >= 0.97 * held.count()


def test_classifier_scores_odd_texts_and_an_empty_sample(spark, labelled):
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "x" * 300_000), (3, "x" * 300_000)], "doc_id long, text string")
    model = fit(labelled, labelled.select("doc_id", "quality"))
    scores = [r.p for r in odd.select(quality(F.col("text"), model).alias("p")).collect()]
    assert all(0 <= p <= 1 for p in scores) and scores[0] == scores[1] and scores[2] == scores[3]
    blank = fit(odd, labelled.where("false").select("doc_id", "quality"))
    assert {r.p for r in odd.select(quality(F.col("text"), blank).alias("p")).collect()} == {0.5}


def counts(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    hit = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(hit)


def test_rule_counts_equal_plain_python(spark, labelled):
    rnd = random.Random(2)
    texts = [None, "", "\n\n", "a b c d e a b c d e a b c d e", "é ü ß # <b>\nx y\nx y\n x y\n\nx y", "one two three four five six seven eight nine ten"]
    texts += ["\n".join(" ".join(rnd.choices(["aa", "b", "ç|"], k=6)) for _ in range(rnd.randrange(9))) for _ in range(30)]
    docs = spark.createDataFrame([(i, t, True) for i, t in enumerate(texts)], "doc_id long, text string, kept boolean")
    found = {r.doc_id: r for r in quality_rules(docs, labelled.where("false")).collect()}
    for i, text in enumerate(texts):
        r = found[i]
        want = counts(text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (want[0] < 10 or 100 * want[4] > 20 * want[0]) and r.kept == (not r.base_failed)


def test_wording_that_trusted_texts_lack_scores_low(labelled):
    scored = quality_rules(labelled, labelled.where("quality = 1 and doc_id % 2 = 0")).join(labelled.select("doc_id", "quality"), "doc_id")
    ranges = {r.quality: (r.low, r.high) for r in scored.groupBy("quality").agg(F.min("score").alias("low"), F.max("score").alias("high")).collect()}
    assert ranges[0][1] < 0 < ranges[1][0]


def test_an_empty_table_gives_no_rows(spark, labelled):
    assert quality_rules(spark.createDataFrame([], "doc_id long, text string"), labelled).count() == 0
