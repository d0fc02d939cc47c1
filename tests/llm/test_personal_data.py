"""Personal data: the patterns' rules, the tagger on lines it has not seen, and masking."""

import itertools
import random
import re
import time

import numpy as np
import pytest

from switchyard.llm.personal_data import LABELS, Tagger, find_spans, pattern_spans, personal_data, train


@pytest.fixture(scope="module")
def tagger():
    return train()


# All values here are made up for the test.
@pytest.mark.parametrize(
    ("text", "found"),
    [
        ("é a.b+c@x-y.example.org.", [("email", "a.b+c@x-y.example.org")]),
        ("1.2.3.4 256.1.1.1 1.2.3.4.5 0001.2.3.004", [("ip", "1.2.3.4"), ("ip", "1.2.3.4"), ("ip", "0001.2.3.004")]),
        ("4111 1111-1111 1111 and 4111111111111112", [("card", "4111 1111-1111 1111")]),
        ("+1 (212) 555-0187 +1 23 +", [("phone", "+1 (212) 555-0187 +1 23"[:17])]),
        ("no data", []),
        ("", []),
    ],
)
def test_patterns(text, found):
    assert [(LABELS[k + 1], text[a:b]) for k, a, b in pattern_spans(text)] == found


def test_tagger_finds_new_values_and_leaves_plain_numbers(tagger):
    text = 'The 3 of us paid 12.50 in 2019.\nuse token = "04dbebab91ab85687d33eeaaf9ac699e1188f962" here\nor 9807915762804490 for it, call 312-555-0170 now'
    spans = find_spans([text], tagger)[0][1]
    assert [(LABELS[k + 1], text[a:b]) for k, a, b in spans] == [
        ("card", "9807915762804490"),
        ("phone", "312-555-0170"),
        ("key", "04dbebab91ab85687d33eeaaf9ac699e1188f962"),
    ]


def test_viterbi_finds_the_best_of_all_paths():
    rng = np.random.default_rng(3)
    k = len(LABELS)
    model = Tagger({}, np.zeros((0, k)), rng.normal(size=(k, k)))
    scores = [rng.normal(size=(n, k)) for n in (5, 4, 4, 1)]
    for s, path in zip(scores, model._paths(scores), strict=True):
        value = lambda p, s=s: sum(s[i, x] for i, x in enumerate(p)) + sum(model.moves[a, b] for a, b in itertools.pairwise(p))
        assert value(path) == pytest.approx(max(map(value, itertools.product(range(k), repeat=len(s)))))


def test_columns_masks_and_odd_rows(spark):
    rows = [(1, "mail x@example.com, ip 10.0.0.1", 5), (2, None, 6), (2, "", 6), (3, "a" * 200_000, 7), (3, "a" * 200_000, 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans int")
    found = personal_data(docs, mask=True)
    assert found.columns == ["doc_id", "text", "base_spans", "spans"]
    first, *rest = found.orderBy("doc_id", "text").collect()
    assert first.text == "mail [EMAIL], ip [IP]" and [s.start for s in first.spans] == [5, 23]
    assert all(r.spans == [] for r in rest) and {r.text for r in rest} == {None, "", "a" * 200_000}
    assert personal_data(docs.where("false")).count() == 0


def test_patterns_equal_plain_expressions_and_take_long_runs():
    rng = random.Random(12)
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    ip = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
    for _ in range(20_000):
        text = "".join(rng.choices("a1.@_-é 2", k=rng.randrange(30)))
        found = pattern_spans(text)
        assert [s[1:] for s in found if s[0] == 0] == [m.span() for m in email.finditer(text)], text
        valid = [m.span() for m in ip.finditer(text) if all(int(x) <= 255 for x in m[0].split("."))]
        assert [s[1:] for s in found if s[0] == 1] == valid, text
    begin = time.monotonic()
    for run in ("7" * 10**6, "a" * 10**6 + " x@y", "1." * 10**5, "a@" * 10**5):
        pattern_spans(run)
    assert time.monotonic() - begin < 20
