"""Periodic runs of words: stretches that repeat themselves two times or more.

A run is a longest stretch of a text in which words one period apart are
equal. All runs are found, in time that grows little faster than the text:

* Periods under ``SHORT`` come from comparing the words with themselves,
  moved by one, two, ... places.
* For longer periods, each scale has its synchronising set: places that a
  hash selects by their next few words alone, so that equal surroundings are
  selected alike. Two places with equal context propose their distance as a
  period, which is then extended both ways.
* Highly periodic stretches have no such places, as every place there looks
  like many others. They are known from smaller scales: two neighbouring runs
  of one small period supply the longer periods between them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from switchyard.llm.words import joined, mix, slices, words

LEAST_LENGTH = 12
SHORT = 12  # three times the smallest scale
_NONE = np.iinfo(np.uint64).max
_CELLS = 1 << 20


def _equal_words(key: np.ndarray, at: np.ndarray, period: np.ndarray, most: np.ndarray, step: int) -> np.ndarray:
    """How many words from ``at`` on, walking by ``step``, equal the word one period later."""
    count, live, width = np.zeros(len(at), dtype=np.int64), np.flatnonzero(most > 0), 8
    while len(live):
        width = max(8, min(2 * width, _CELLS // len(live)))
        ahead = np.arange(width)
        going = []
        for part in np.array_split(live, 1 + len(live) * width // (2 * _CELLS)):
            place = np.clip(at[part, None] + step * (count[part, None] + ahead), 0, len(key) - 1)
            later = np.minimum(place + period[part, None], len(key) - 1)
            same = (key[place] == key[later]) & (count[part, None] + ahead < most[part, None])
            got = np.where(same.all(axis=1), width, np.argmin(same, axis=1))
            count[part] += got
            going.append(part[got == width])
        live = np.concatenate(going)
    return count


def _merged(low: np.ndarray, high: np.ndarray, period: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Stretches of one period joined where they touch."""
    order = np.lexsort((low, period))
    low, high, period = low[order], high[order], period[order]
    reach = np.maximum.accumulate(high + period * (size + 1))
    first = np.flatnonzero(np.append(True, low[1:] + period[1:] * (size + 1) > reach[:-1])[: len(low)])
    last = np.append(first[1:], len(low)) - 1
    return low[first], (reach - period * (size + 1))[last[: len(first)]], period[first]


def _extended(key: np.ndarray, begin: np.ndarray, end: np.ndarray, low, high, period) -> np.ndarray:
    """Runs (start, end, period) around stretches in which words one period apart are equal.

    ``begin`` and ``end`` give the bounds of the text around each word.
    """
    low, high, period = _merged(low, high, period, len(key))
    # A stretch grows up to the next one of its period at most, and joins it there.
    follows = np.append((period[1:] == period[:-1]) & (begin[low[1:]] == begin[low[:-1]]), False)[: len(low)]
    limit = np.where(follows, np.append(low[1:], 0)[: len(low)], end[low] - period)
    high = high + _equal_words(key, high, period, limit - high, 1)
    low, high, period = _merged(low, high, period, len(key))
    low = low - _equal_words(key, low - 1, period, low - begin[low], -1)
    whole = high - low >= period
    return np.stack([low, high + period, period])[:, whole]


def _distinct(runs: np.ndarray) -> np.ndarray:
    """Each stretch once, with its smallest period, in order of start and period."""
    runs = runs[:, np.lexsort((runs[2], runs[1], runs[0]))]
    runs = runs[:, np.append(True, (runs[:2, 1:] != runs[:2, :-1]).any(axis=0))[: runs.shape[1]]]
    return runs[:, np.lexsort((runs[2], runs[0]))]


def _short_periods(key: np.ndarray, text: np.ndarray) -> np.ndarray:
    """All runs with a period under ``SHORT``."""
    found = []
    for period in range(1, min(SHORT, len(key))):
        same = (key[period:] == key[:-period]) & (text[period:] == text[:-period])
        edge = np.flatnonzero(np.diff(same, prepend=False, append=False))
        low, high = edge[::2], edge[1::2]
        whole = high - low >= period
        found.append(np.stack([low[whole], high[whole] + period, np.full(int(whole.sum()), period)]))
    return _distinct(np.concatenate([np.zeros((3, 0), dtype=np.int64), *found], axis=1))


def _synchronised(gram: np.ndarray, context: np.ndarray, end: np.ndarray, scale: int, runs: np.ndarray) -> tuple[np.ndarray, ...]:
    """Stretches proposed by pairs of places with equal context.

    ``gram`` and ``context`` identify the ``scale`` and ``2 * scale`` words from
    each place on. Places in highly periodic runs are never selected.
    """
    size = len(gram)
    periodic = runs[:, (3 * runs[2] <= scale) & (runs[1] - runs[0] >= scale)]
    edge = np.zeros(size + 1, dtype=np.int64)
    np.add.at(edge, periodic[0], 1)
    np.add.at(edge, periodic[1] - scale + 1, -1)
    value = np.where(np.cumsum(edge[:-1]) > 0, _NONE, mix(gram))
    least, wide = value, 1
    while wide < scale:
        least, wide = np.minimum(least[:-wide], least[wide:]), 2 * wide
    least = np.minimum(least[: size - scale], value[scale:])  # over scale + 1 places
    here = np.arange(len(least))
    chosen = (least != _NONE) & ((value[: len(least)] == least) | (value[scale:] == least)) & (here + 2 * scale <= end[: len(least)])
    place = np.flatnonzero(chosen)
    place = place[np.argsort(context[place], kind="stable")]
    seen, low, period = context[place], [], []
    # Equal contexts lie more than a third of the scale apart, so few are this near.
    for gap in range(1, len(place)):
        far = place[gap:] - place[:-gap]
        near = (seen[gap:] == seen[:-gap]) & (far < 6 * scale)
        if not near.any():
            break
        fits = near & (far >= 3 * scale) & (place[gap:] + 2 * scale <= end[place[:-gap]])
        low.append(place[:-gap][fits])
        period.append(far[fits])
    low, period = (np.concatenate([np.zeros(0, dtype=np.int64), *x]) for x in (low, period))
    return low, low + 2 * scale, period


def _between(key: np.ndarray, text: np.ndarray, scale: int, runs: np.ndarray) -> tuple[np.ndarray, ...]:
    """Stretches that neighbouring runs of one small period have in common.

    Where two such runs meet out of step, a piece of the first equals a piece of
    the second at every distance that brings them into step.
    """
    runs = runs[:, (3 * runs[2] <= scale) & (runs[1] - runs[0] >= 3 * scale)]
    runs = runs[:, np.lexsort((runs[0], runs[2]))]
    meet = (runs[2, 1:] == runs[2, :-1]) & (runs[0, 1:] <= runs[1, :-1]) & (text[runs[0, 1:]] == text[runs[0, :-1]])
    found = [np.zeros((3, 0), dtype=np.int64)]
    for i in np.flatnonzero(meet):
        (start, end, small), (later, last, _) = runs[:, i], runs[:, i + 1]
        where, root = key[start : start + 2 * small].tobytes(), key[later : later + small].tobytes()
        at = where.find(root)
        while at % 8 and at >= 0:
            at = where.find(root, at + 1)
        if at < 0:
            continue
        shift = (later - start - at // 8) % small
        first = 3 * scale + (shift - 3 * scale) % small
        period = np.arange(first, min(6 * scale, end - start + 1, last - later + 1), small)
        low, high = np.maximum(start, later - period), np.minimum(end, last - period)
        found.append(np.stack([low, high, period])[:, high - low >= period])
    return tuple(np.concatenate(found, axis=1))


def find_runs(key: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """All runs of texts whose words have the keys ``key``; text ``i`` holds
    words ``offsets[i]`` to ``offsets[i + 1]``.

    Returns rows of start, end and smallest period, each run two periods long
    or more, in order of start and period.
    """
    sizes = np.diff(offsets)
    text = np.repeat(np.arange(len(sizes)), sizes)
    begin, end = offsets[text], offsets[text + 1]
    runs = _short_periods(key, text)
    gram, scale = key, 1
    longest = sizes.max(initial=0)
    while 6 * scale <= longest:
        context = mix(gram[:-scale] * np.uint64(0x9E3779B97F4A7C15) + gram[scale:])  # twice as many words
        if 3 * scale >= SHORT:
            low, high, period = (
                np.append(a, b) for a, b in zip(_synchronised(gram, context, end, scale, runs), _between(key, text, scale, runs), strict=True)
            )
            if len(low):
                runs = _distinct(np.append(runs, _extended(key, begin, end, low, high, period), axis=1))
        gram, scale = context, 2 * scale
    return runs


def periodic_runs(docs: DataFrame, least_length: int = LEAST_LENGTH) -> DataFrame:
    """Find the runs of ``least_length`` words or more in every row of ``docs``,
    and leave one period of each.

    Returns ``doc_id``, ``runs`` (``start`` from 0, ``length`` and smallest
    ``period`` in words, in order of start and period) and ``text``: the words
    that no run has after its first period, joined by one space. Words are
    separated by white space. Null and empty texts have no words. Every row is
    judged on its own, repeated rows too. Other columns are not read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch["text"]):
                found = words(texts)
                start, end, period = runs = find_runs(found.key, found.offsets)
                start, end, period = runs[:, end - start >= least_length]
                row = found.row[start]
                again = np.zeros(len(found.key) + 1, dtype=np.int64)
                np.add.at(again, start + period, 1)
                np.add.at(again, end, -1)
                cells = [pa.array(x) for x in (start - found.offsets[row], end - start, period)]
                listed = pa.ListArray.from_arrays(
                    pa.array(np.searchsorted(row, np.arange(len(texts) + 1)).astype(np.int32)),
                    pa.StructArray.from_arrays(cells, ["start", "length", "period"]),
                )
                kept = joined(texts, found, np.cumsum(again[:-1]) == 0).cast(pa.string())
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(texts.first, len(texts)), listed, kept], ["doc_id", "runs", "text"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    found = "runs array<struct<start: long, length: long, period: long>>"
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, {found}, text string")
