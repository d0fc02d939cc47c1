"""Find and remove benchmark passages that occur in a training corpus.

Each shard of texts gets an FM-index: the last column of its sorted suffixes
in a wavelet tree, and a sample of their positions. Benchmark windows are
searched backwards, one word at a time for all windows together; the
positions of every match come from the sampled ones by walking through the
index. Overlapping matches merge into spans.

The alphabet is the benchmark's own words. A word that no benchmark item has
cannot be part of a match, so such words only end a stretch of text, and
stretches shorter than the shortest window are left out of the index.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from switchyard.llm.words import ALPHANUMERIC, Texts, slices, words

WINDOW = 10
SAMPLE_EVERY = 8
SHARD_BYTES = 8 << 20
BENCHMARK_BYTES = 8 << 20


class WaveletTree:
    """Ranks of symbols in a sequence, by one bit vector for each bit of a symbol."""

    def __init__(self, symbols: np.ndarray):
        self.bits = max(1, int(symbols.max(initial=0)).bit_length())
        self.ones, self.zeros = [], []
        for bit in reversed(range(self.bits)):
            flags = (symbols >> bit) & 1
            self.ones.append(np.append(0, np.cumsum(flags)))
            self.zeros.append(len(flags) - self.ones[-1][-1])
            symbols = np.concatenate([symbols[flags == 0], symbols[flags == 1]])

    def rank(self, symbol: np.ndarray, end: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before each position."""
        start = np.zeros_like(end)
        for ones, zeros, bit in zip(self.ones, self.zeros, reversed(range(self.bits)), strict=True):
            one = (symbol >> bit) & 1 == 1
            start = np.where(one, zeros + ones[start], start - ones[start])
            end = np.where(one, zeros + ones[end], end - ones[end])
        return end - start


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in order. Each 0 ends a stretch and
    differs from every other 0, so suffixes are compared within a stretch."""
    ends = np.cumsum(text == 0)
    rank = np.where(text == 0, ends, text + (ends[-1] if len(ends) else 0))
    step = 1
    while True:
        follow = np.zeros(len(text), dtype=np.int64)
        follow[:-step] = rank[step:] if step < len(text) else 0
        order = np.lexsort((follow, rank))
        changed = (rank[order][1:] != rank[order][:-1]) | (follow[order][1:] != follow[order][:-1])
        rank = np.empty(len(text), dtype=np.int64)
        rank[order] = np.append(1, 1 + np.cumsum(changed))[: len(text)]
        if changed.all():
            return order
        step *= 2


class FmIndex:
    """Counts and locates word sequences in a text of positive symbols, where 0 ends a stretch."""

    def __init__(self, text: np.ndarray):
        order = suffix_order(text)
        self.size = len(text)
        self.last = text[order - 1]
        self.tree = WaveletTree(self.last)
        self.before = np.append(0, np.cumsum(np.bincount(text)))
        sampled = (order % SAMPLE_EVERY == 0) | (self.last == 0)
        self.sampled, self.samples = np.append(0, np.cumsum(sampled)), order[sampled]

    def _step(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        return self.before[symbol] + self.tree.rank(symbol, row)

    def search(self, patterns: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start position and pattern number of every match; patterns are padded at the end."""
        padding = np.arange(patterns.shape[1]) >= lengths[:, None]
        live = np.flatnonzero((lengths > 0) & ((patterns < len(self.before) - 1) | padding).all(axis=1))
        low, high = np.zeros(len(live), dtype=np.int64), np.full(len(live), self.size)
        for back in range(1, patterns.shape[1] + 1):
            on = lengths[live] >= back
            symbol = patterns[live[on], lengths[live[on]] - back]
            low[on], high[on] = self._step(symbol, low[on]), self._step(symbol, high[on])
            keep = low < high
            live, low, high = live[keep], low[keep], high[keep]
        count = high - low
        row = np.arange(count.sum()) + np.repeat(low - np.append(0, np.cumsum(count))[:-1], count)
        return self._locate(row), np.repeat(live, count)

    def _locate(self, row: np.ndarray) -> np.ndarray:
        steps, left = np.zeros(len(row), dtype=np.int64), np.arange(len(row))
        while True:
            left = left[self.sampled[row[left] + 1] == self.sampled[row[left]]]
            if not len(left):
                return self.samples[self.sampled[row]] + steps
            row[left] = self._step(self.last[row[left]], row[left])
            steps[left] += 1


class Windows:
    """The distinct word windows of some benchmark items."""

    def __init__(self, items: list[tuple[str, str]], size: int):
        self.items = np.array(sorted({item for item, _ in items}), dtype=object)
        place = {item: i for i, item in enumerate(self.items)}
        found = [(part.key, np.diff(part.offsets)) for part in (words(x, ALPHANUMERIC, lower=True) for x in slices(pa.array([text for _, text in items], pa.string())))]
        key = np.concatenate([k for k, _ in found]) if found else np.zeros(0, dtype=np.uint64)
        total = np.concatenate([n for _, n in found]) if found else np.zeros(0, dtype=np.int64)
        self.keys = np.unique(key)
        symbol = np.append(np.searchsorted(self.keys, key) + 1, np.zeros(size)).astype(np.int32)
        # Every window as a row, zeros after the end of a short item.
        count = np.where(total > 0, np.maximum(total - size, 0) + 1, 0)
        item = np.repeat(np.arange(len(total)), count)
        at = np.arange(len(item)) + np.repeat(np.cumsum(total) - total - np.cumsum(count) + count, count)
        lengths = np.minimum(total, size)[item]
        rows = np.lib.stride_tricks.sliding_window_view(symbol, size)[at]
        rows[np.arange(size) >= lengths[:, None]] = 0
        # Equal windows become one pattern.
        order = np.lexsort(rows.T)
        new = np.arange(len(order)) == 0
        for column in rows.T:
            new[1:] |= np.diff(column[order]) != 0
        self.patterns, self.lengths = rows[order[new]], lengths[order[new]]
        owner = np.array([place[name] for name, _ in items], dtype=np.int64)[item[order]]
        pairs = np.unique((np.cumsum(new) - 1) * max(len(self.items), 1) + owner)
        self.owner = pairs % max(len(self.items), 1)
        self.owned = np.searchsorted(pairs, np.arange(len(self.patterns) + 1) * max(len(self.items), 1))

    def symbols(self, key: np.ndarray) -> np.ndarray:
        """Numbers of the words that some item has; 0 for all others."""
        if not len(self.keys):
            return np.zeros(len(key), dtype=np.int64)
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, at + 1, 0)

    def scan(self, texts: Texts) -> tuple[np.ndarray, np.ndarray, list[list[str]]]:
        """Offsets of each row's words, which of them are hit, and the items found in each row."""
        found = words(texts, ALPHANUMERIC, lower=True)
        hit = np.zeros(len(found.key) + 1, dtype=np.int64)
        names: list[list[str]] = [[] for _ in range(len(texts))]
        symbol = self.symbols(found.key)
        known = np.flatnonzero(symbol)
        if len(known) and len(self.lengths):
            breaks = np.append(True, (np.diff(known) > 1) | (np.diff(found.row[known]) > 0))
            stretch = np.cumsum(breaks) - 1
            known = known[np.bincount(stretch)[stretch] >= self.lengths.min()]
        if len(known) and len(self.lengths):
            breaks = np.flatnonzero((np.diff(known) > 1) | (np.diff(found.row[known]) > 0)) + 1
            word = np.append(np.insert(known, breaks, -1), -1)
            at, pattern = FmIndex(np.where(word < 0, 0, symbol[word])).search(self.patterns, self.lengths)
            np.add.at(hit, word[at], 1)
            np.add.at(hit, word[at] + self.lengths[pattern], -1)
            count = self.owned[pattern + 1] - self.owned[pattern]
            owner = self.owner[np.arange(count.sum()) + np.repeat(self.owned[pattern] - np.append(0, np.cumsum(count))[:-1], count)]
            for pair in np.unique(np.repeat(found.row[word[at]], count) * len(self.items) + owner):
                names[pair // len(self.items)].append(self.items[pair % len(self.items)])
        return found.offsets, np.cumsum(hit[:-1]) > 0, names


def _blocks(benchmark: DataFrame, size: int) -> Iterator[Windows]:
    """The benchmark in blocks of bounded size, at least one."""
    items, total, any_yet = [], 0, False
    for row in benchmark.select(F.col("item_id").cast("string"), "text").where("text is not null").toLocalIterator():
        items.append((row[0] or "", row[1]))
        total += len(row[1])
        if total >= BENCHMARK_BYTES:
            yield Windows(items, size)
            items, total, any_yet = [], 0, True
    if items or not any_yet:
        yield Windows(items, size)


def _marked(docs: DataFrame, benchmark: DataFrame, size: int) -> DataFrame:
    """``row`` (all columns of docs), ``text``, ``n_words``, ``hits`` (a bit per word) and ``items``."""
    marked = docs.select(F.struct("*").alias("row"), "text", F.lit(0).cast("long").alias("n_words"), F.lit(b"").alias("hits"), F.array().cast("array<string>").alias("items"))
    spark = docs.sparkSession
    for block in _blocks(benchmark, size):
        shared = spark.sparkContext.broadcast(block)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for texts in slices(batch["text"], SHARD_BYTES, 1 << 16):
                    part = batch.slice(texts.first, len(texts))
                    offsets, hit, items = shared.value.scan(texts)
                    bits = []
                    for a, b, old in zip(offsets[:-1], offsets[1:], part["hits"].to_pylist(), strict=True):
                        new = np.packbits(hit[a:b])
                        bits.append((new | np.frombuffer(old, dtype=np.uint8) if old else new).tobytes())
                    names = [sorted({*x, *y}) for x, y in zip(items, part["items"].to_pylist(), strict=True)]
                    arrays = [part["row"], part["text"], pa.array(np.diff(offsets)), pa.array(bits, pa.binary()), pa.array(names, pa.list_(pa.string()))]
                    yield pa.RecordBatch.from_arrays(arrays, ["row", "text", "n_words", "hits", "items"])

        marked = marked.mapInArrow(run, marked.schema)
    return marked


def contamination(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW) -> DataFrame:
    """For each row of ``docs``: ``doc_id``, ``n_words``, ``n_hit`` (words inside
    a benchmark window) and ``items`` (the ``item_id`` of the items found, as
    sorted strings).

    Words are runs of letters, digits and non-ASCII characters, with A-Z in
    lower case. A window is ``size`` consecutive words of an item; a shorter
    item is one window. Null and empty texts and items have no words and match
    nothing. The benchmark is searched for in blocks of ``BENCHMARK_BYTES``.
    """
    bits = F.expr("aggregate(sequence(0, length(hits)), 0L, (n, i) -> n + bit_count(coalesce(ascii(decode(substring(hits, i + 1, 1), 'ISO-8859-1')), 0)))")
    return _marked(docs.select("doc_id", "text"), benchmark, size).select("row.doc_id", "n_words", bits.alias("n_hit"), "items")


def remove_passages(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW) -> DataFrame:
    """``docs`` with every benchmark passage cut out of ``text``.

    A passage reaches from its first to its last hit word, with all between
    them. Rows, order and other columns stay; a text without passages is
    unchanged, and null stays null.
    """

    @F.pandas_udf("string")
    def cut(text, hits):
        out = list(text)
        for i, (value, bits) in enumerate(zip(text, hits, strict=True)):
            if value and any(bits):
                part = next(slices(pa.array([value])))
                found = words(part, ALPHANUMERIC)
                hit = np.unpackbits(np.frombuffer(bits, dtype=np.uint8))[: len(found.key)].astype(np.int8)
                edge = np.diff(np.concatenate([[0], hit, [0]]))
                data, pieces, last = value.encode(), [], 0
                for a, b in zip(np.flatnonzero(edge == 1), np.flatnonzero(edge == -1), strict=True):
                    pieces.append(data[last : found.start[a]])
                    last = found.end[b - 1]
                out[i] = b"".join([*pieces, data[last:]]).decode()
        return type(text)(out, dtype=object)

    marked = _marked(docs, benchmark, size)
    return marked.select(*(cut("text", "hits").alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns))
