"""Byte-pair encoding and decoding with a given vocabulary, many texts at once.

The distinct words of a part of the corpus are laid out as one row of
symbols, with an index from each pair of neighbours to all its positions.
Merge ranks that have positions are applied in ascending order, each to all
its places together, and only the lists of the pairs around them change. A
pair's parts always have lower ranks than the pair, so this gives each word
the merges that it would get on its own.

Made for vocabularies of lower-cased words with an end-of-word mark: texts
are put in composed form (NFC) and lower case, white space is dropped, and
letters, single digits, other characters and English contractions are words.
"""

from __future__ import annotations

import functools
import heapq
import json
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from switchyard.llm.words import mix, range_keys, slices

PART_BYTES = 1 << 20
PIECE_CHARS = 1 << 18
KNOWN_WORDS = 300_000  # of earlier parts, about 10 MB
END = "</w>"
SPACE, LETTER, OTHER, SINGLE = range(4)
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_MARK = 0xD800  # surrogates cannot occur in a text, so they stand for special tokens


def _byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


def _kinds() -> np.ndarray:
    """For every code point, how it takes part in words."""
    of = {"L": LETTER, "N": SINGLE}
    kinds = np.array([of.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)], dtype=np.uint8)
    kinds[[*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]] = SPACE
    kinds[0xD800:0xE000] = SINGLE
    return kinds


class Codec:
    """Encodes and decodes with a vocabulary read from a tokenizer's JSON text."""

    def __init__(self, source: str):
        spec = json.loads(source)
        model = spec["model"]
        vocabulary, merges = model["vocab"], [tuple(x.split(" ")) if isinstance(x, str) else tuple(x) for x in model["merges"]]
        if model.get("end_of_word_suffix") != END:
            raise ValueError(f"the vocabulary must mark word ends with {END}")
        added = {x["content"]: x["id"] for x in spec["added_tokens"]}
        self.special = sorted(added, key=len, reverse=True)
        self.special_ids = np.array([added[x] for x in self.special], dtype=np.int64)
        self.size = 1 + max([*vocabulary.values(), *added.values()])
        names = [""] * self.size
        for name, i in (vocabulary | added).items():
            names[i] = name
        self.names = pa.array(names)
        symbols = _byte_symbols()
        self.inner = np.array([vocabulary[c] for c in symbols])
        self.final = np.array([vocabulary[c + END] for c in symbols])
        left, right = (np.array([vocabulary[m[side]] for m in merges], dtype=np.int64) for side in (0, 1))
        self.left, self.right = left, right
        self.merged = np.array([vocabulary[a + b] for a, b in merges], dtype=np.int64)
        made = np.full(self.size, -1)
        made[self.merged] = np.arange(len(merges))
        if (np.maximum(made[left], made[right]) >= np.arange(len(merges))).any():
            raise ValueError("a merge comes before one that makes its parts")
        self.by_pair = np.argsort(left * self.size + right)
        self.pairs = (left * self.size + right)[self.by_pair]
        self.kinds = None
        self.known = np.zeros(0, dtype=np.uint64), np.zeros(1, dtype=np.int64), np.zeros(0, dtype=np.int32)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair of symbols, or -1."""
        pair = left * self.size + right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.by_pair[at], -1)

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Offsets and ids of the tokens of each word."""
        data = [w.encode() for w in words]
        sizes = np.array([len(w) for w in data], dtype=np.int64)
        begin = np.append(0, np.cumsum(sizes))
        raw = np.frombuffer(b"".join(data), dtype=np.uint8)
        symbol = self.inner[raw]
        symbol[begin[1:] - 1] = self.final[raw[begin[1:] - 1]]
        n = len(symbol)
        after, before = np.arange(1, n + 1), np.arange(-1, n - 1)
        after[begin[1:] - 1], before[begin[:-1]] = -1, -1
        places: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def index(at: np.ndarray) -> None:
            """File the pairs that begin at these positions under their ranks."""
            rank = self._ranks(symbol[at], symbol[after[at]])
            at, rank = at[rank >= 0], rank[rank >= 0]
            order = np.argsort(rank, kind="stable")
            at, rank = at[order], rank[order]
            cut = np.flatnonzero(rank[1:] != rank[:-1]) + 1
            for r, part in zip(rank[np.append(0, cut)[: len(rank)]].tolist(), np.split(at, cut), strict=False):
                if r not in places:
                    places[r] = []
                    heapq.heappush(active, r)
                places[r].append(part)

        index(np.flatnonzero(after >= 0))
        while active:
            rank = heapq.heappop(active)
            parts = places.pop(rank)
            at = parts[0] if len(parts) == 1 else np.unique(np.concatenate(parts))
            at = at[(symbol[at] == self.left[rank]) & (after[at] >= 0)]
            at = at[symbol[after[at]] == self.right[rank]]
            if self.left[rank] == self.right[rank] and len(at) > 1:
                chained = np.append(False, after[at[:-1]] == at[1:])
                run = np.maximum.accumulate(np.where(chained, 0, np.arange(len(at))))
                at = at[(np.arange(len(at)) - run) % 2 == 0]  # of overlapping places every other one
            if not len(at):
                continue
            gone = after[at]
            symbol[at], symbol[gone] = self.merged[rank], -1
            after[at] = after[gone]
            beyond = at[after[at] >= 0]
            before[after[beyond]] = beyond
            ahead = before[at]
            index(np.concatenate([ahead[ahead >= 0], beyond]))
        alive = symbol >= 0
        return np.append(0, np.cumsum(alive))[begin], symbol[alive]

    def _prepared(self, text: str | None) -> str:
        text = text or ""
        for i, name in enumerate(self.special):
            if name in text:
                text = text.replace(name, chr(_MARK + i))
        return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()

    def _words(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, str]:
        """Text number, start, end and key of each word, in the joined texts."""
        if self.kinds is None:
            self.kinds = _kinds()
        joined = "".join(texts)
        code = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        offsets = np.append(0, np.cumsum([len(t) for t in texts]))
        kind = self.kinds[code]
        first = np.ones(len(code) + 1, dtype=bool)
        first[1:-1] = (kind[1:] != kind[:-1]) | (kind[1:] == SINGLE)
        first[offsets] = True
        # A lone apostrophe takes the ending that follows it.
        quote = np.flatnonzero((code == 39) & first[:-1] & first[1:])
        text_end = offsets[np.searchsorted(offsets, quote, side="right")]
        for q, stop in zip(quote.tolist(), text_end.tolist(), strict=True):
            rest = joined[q + 1 : min(q + 3, stop)]
            ending = next((x for x in _CONTRACTIONS if rest.startswith(x)), None)
            if ending:
                first[q + 1] = False
                first[q + 1 + len(ending)] = True
        cuts = np.flatnonzero(first)
        start, end = cuts[:-1], cuts[1:]
        worded = kind[start] != SPACE
        start, end = start[worded], end[worded]
        return np.searchsorted(offsets, start, side="right") - 1, start, end, _text_keys(code, start, end), joined

    def encode(self, column: pa.Array) -> pa.ListArray:
        """Token ids of each text; null counts as empty."""
        texts = column.to_pylist()
        pieces, found, base = [], [], 0
        while base < len(texts):
            part, size = [], 0
            while base + len(part) < len(texts) and (not part or size < PIECE_CHARS):
                part.append(self._prepared(texts[base + len(part)]))
                size += len(part[-1])
            row, start, end, key, joined = self._words(part)
            found.append((row + base, start, end, key))
            pieces.append(joined)
            base += len(part)
        if not found:
            return pa.array([], pa.list_(pa.int32()))
        row, start, end, key = (np.concatenate(x) for x in zip(*found, strict=True))
        limits = np.cumsum([len(x[0]) for x in found])
        distinct, where, word = np.unique(key, return_index=True, return_inverse=True)
        fresh = ~np.isin(distinct, self.known[0], assume_unique=True)
        where = where[fresh]
        source = np.searchsorted(limits, where, side="right").tolist()
        spelled = [pieces[i][a:b] for i, a, b in zip(source, start[where].tolist(), end[where].tolist(), strict=True)]
        offsets, ids = self._look_up(distinct, distinct[fresh], spelled)
        count = np.diff(offsets)[word]
        total = np.append(0, np.cumsum(count))
        out = ids[np.arange(total[-1]) + np.repeat(offsets[word] - total[:-1], count)]
        ends = total[np.searchsorted(row, np.arange(len(texts) + 1))]
        return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(out))

    def _look_up(self, keys: np.ndarray, fresh: np.ndarray, spelled: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Offsets and ids of the tokens of the words with these keys, in order.

        The words of ``fresh`` are encoded; the others are known from earlier
        parts, as are these from now on, while there is room for them.
        """
        special = np.array([_MARK <= ord(w[0]) < _MARK + len(self.special) for w in spelled], dtype=bool)
        offsets, ids = self.encode_words(["x" if s else w for w, s in zip(spelled, special, strict=True)]) if spelled else (np.zeros(1, dtype=np.int64), np.zeros(0, dtype=np.int64))
        for i in np.flatnonzero(special):
            ids[offsets[i]] = self.special_ids[ord(spelled[i]) - _MARK]
        old, begin, tokens = self.known
        names, places, sizes = np.append(old, fresh), np.append(begin[:-1], begin[-1] + offsets[:-1]), np.append(np.diff(begin), np.diff(offsets))
        tokens = np.append(tokens, ids.astype(np.int32))
        order = np.argsort(names)
        if len(names) > KNOWN_WORDS:
            order = order[np.isin(names[order], keys, assume_unique=True)]
        ends = np.cumsum(sizes[order])
        tokens = tokens[np.arange(ends[-1] if len(ends) else 0) + np.repeat(places[order] - ends + sizes[order], sizes[order])]
        self.known = names[order], np.append(0, ends), tokens
        at = np.searchsorted(self.known[0], keys)
        begin, sizes = self.known[1][at], np.diff(self.known[1])[at]
        ends = np.cumsum(sizes)
        return np.append(0, ends), tokens[np.arange(ends[-1] if len(ends) else 0) + np.repeat(begin - ends + sizes, sizes)]

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The tokens of each list joined by one space, as this kind of vocabulary decodes."""
        return pc.binary_join(pa.ListArray.from_arrays(ids.offsets, self.names.take(ids.values)), " ")


@functools.lru_cache(maxsize=2)
def _codec(source: str) -> Codec:
    """One codec for all tasks of a worker."""
    return Codec(source)


def _text_keys(code: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Keys of words by their four-byte characters."""
    return range_keys(mix(code.astype(np.uint64) + np.uint64(1)), start, end, None)


def encode_decode(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """Each row's ``doc_id`` with ``ids``, the tokens of its whole text, and
    ``decoded``, the text that these tokens give back.

    ``tokenizer_json`` is the vocabulary file's content. Special tokens written
    out in a text are that token. Null and empty texts have no tokens. Other
    columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared.value)
        for batch in batches:
            for texts in slices(batch["text"], PART_BYTES, 1 << 16):
                part = batch.slice(texts.first, len(texts))
                ids = codec.encode(part["text"])
                for at in range(0, len(part), 500):
                    some = pa.concat_arrays([ids.slice(at, 500)])
                    some = pa.ListArray.from_arrays(pc.subtract(some.offsets, some.offsets[0]), some.flatten())
                    yield pa.RecordBatch.from_arrays([part["doc_id"].slice(at, 500), some, codec.decode(some)], ["doc_id", "ids", "decoded"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, ids array<int>, decoded string")
