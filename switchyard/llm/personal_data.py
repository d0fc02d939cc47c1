"""Find and mask personal data: fixed patterns, and a trained sequence model.

Patterns find e-mail addresses, IP addresses, card and phone numbers. A
linear-chain conditional random field over word shapes adds what they miss,
such as card numbers with a wrong check digit, phone numbers without a
country code and access keys. It learns from a small labelled table and
labels whole lines at once by Viterbi's algorithm, many lines in a batch.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone", "key")
LABELS = ("", *KINDS)
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_HOST = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# Starting inside a run of digits gives nothing that its first digit doesn't.
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_TELLING = re.compile(r"[0-9@]")
_TOKEN = re.compile(r"[^\x20\x09-\x0D]+")
_EDGE = "\"'`.,;:!?<>[]{}|*#$%&="

# Invented lines, made up for training. [kind ...] marks a value.
EXAMPLES = """
write to [email ana.lopez@mail.example.org] by Monday
Contact: [email j_smith+news@example.com], or call.
mail [email info@shop.example.net]. Thank you
her address is [email übersee.12@post4.example.com] now
the server [ip 10.20.30.40] went down
requests from [ip 203.0.113.77], and [ip 198.51.100.2] were blocked
[ip 192.0.2.146] is the gateway of the office
paid with [card 4111111111111111] in the shop
card [card 5500 0000 0000 0004], valid until May
the number [card 4987654321098765] was declined. Then
on [card 6011-0000-0000-0012] the day before
[card 3056930902590412] was charged twice
call [phone +1 (212) 555-0187] before noon
phone [phone +49 30 5550123] or write
ring [phone 212-555-0143] after six
reach us at [phone (415) 555-0199], any day
his number, [phone +44 20 7946 0958], is new
fax [phone 030/5550171] is out of order
token = "[key 9f3c1b7a5d2e8f604c1a9b3d7e5f20486ac1d9e0]" in the file
secret: [key 0a1b2c3d4e5f60718293a4b5c6d7e8f901234567] was printed
key [key AKX7Q2M9ZP4LT8WD3RBN] opens the store
api_key=[key 7d8f9a0b1c2d3e4f5a6b7c8d9e0f1a2b] here
The report has 12 pages and 3 tables.
It cost 49.95 in 2023, or 1,299 for all.
On 2024-05-17 at 14:30 they met for 2 hours.
Version 2.10.3 of the tool came out in 1999.
Chapter 4.2 is on page 117 of volume 12.
about 250000 people live within 30 km of it
order 4471 left on 03/12/2021 with 18 boxes
the score was 3-2 and then 10-7 in game 5
room 101, floor 7, door 3B
in 1984 and 2001 the 2nd and 3rd editions sold 15,000 copies
@ home we ate at 7 and 9
see section 12 (a) and (3) of the act of 1976
100% of the 40 tests passed in 0.35 s
mp3 files and h264 video need 64bit players
the years 1990-1995 were dry. In 1996 it rained
model X200 and type b52 were sold
"""


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """E-mail addresses from left to right, each sought around its ``@`` only:
    long runs without one cost nothing."""
    end = 0
    while (at := text.find("@", end)) >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        host = _HOST.match(text, at) if start < at else None
        if host:
            yield start, host.end()
        end = host.end() if host else at + 1


def _shape(word: str) -> str:
    """Letters and digits by kind, runs as one."""
    word = re.sub(r"[^\W\d_]+", "a", word)
    word = re.sub(r"\d+", "0", word)
    return re.sub(r"(a0|0a)[a0]*", "x", word)


def _coarse(word: str) -> str:
    digits = sum(c.isdigit() for c in word)
    if not digits:
        return "@" if "@" in word else "a"
    return f"{min(digits, 20) // 3}{'a' if any(c.isalpha() for c in word) else ''}{'+' if word[0] in '+(' else ''}"


@functools.lru_cache(maxsize=1 << 16)
def _own_features(word: str) -> tuple[tuple[str, ...], str]:
    core, coarse = word.strip(_EDGE), _coarse(word)
    digits, letters = sum(c.isdigit() for c in core), sum(c.isalpha() for c in core)
    if not digits and "@" not in core:
        return ("plain",), coarse
    found = [f"shape {_shape(core)}", f"digits {np.searchsorted([1, 2, 4, 5, 8, 13, 20], digits, side='right')}", f"coarse {coarse}"]
    if digits and letters and len(core) >= 16 and core.isalnum():
        found.append("long mix")
    if core.count(".") == 3 and digits + 3 == len(core):
        found.append("four parts")
    return tuple(found), coarse


def _features(words: list[str]) -> list[list[str]]:
    own = [_own_features(w) for w in words]
    around = ["edge", *(coarse for _, coarse in own), "edge"]
    return [[*names, f"before {around[i]}", f"after {around[i + 2]}"] for i, (names, _) in enumerate(own)]


@dataclass(frozen=True)
class Tagger:
    """Weights of a linear-chain conditional random field."""

    features: dict[str, int]
    weights: np.ndarray
    moves: np.ndarray

    def scores(self, words: list[str]) -> np.ndarray:
        out = np.zeros((len(words), len(LABELS)))
        for i, names in enumerate(_features(words)):
            out[i] = self.weights[[self.features[n] for n in names if n in self.features]].sum(axis=0)
        return out

    def label(self, lines: list[list[str]]) -> list[np.ndarray]:
        """The best label sequence of each line, by Viterbi over lines of like length."""
        order = sorted(range(len(lines)), key=lambda i: -len(lines[i]))
        out: list[np.ndarray] = [np.zeros(0, dtype=np.int64)] * len(lines)
        at = 0
        while at < len(order):
            room = max(1, (1 << 18) // max(1, len(lines[order[at]])))
            batch = order[at : at + room]
            for i, path in zip(batch, self._paths([self.scores(lines[i]) for i in batch]), strict=True):
                out[i] = path
            at += room
        return out

    def _paths(self, scores: list[np.ndarray]) -> list[np.ndarray]:
        sizes = np.array([len(s) for s in scores])
        longest = sizes.max(initial=0)
        if not longest:
            return [np.zeros(0, dtype=np.int64) for _ in scores]
        padded = np.zeros((longest, len(scores), len(LABELS)))
        for i, s in enumerate(scores):
            padded[: len(s), i] = s
        came = np.zeros(padded.shape, dtype=np.int8)
        best = padded[0].copy()
        for t in range(1, longest):
            live = int(np.searchsorted(-sizes, -t))  # longest lines first
            step = best[:live, :, None] + self.moves
            came[t, :live] = step.argmax(axis=1)
            best[:live] = step.max(axis=1) + padded[t, :live]
        paths = np.zeros((longest, len(scores)), dtype=np.int64)
        state = best.argmax(axis=1)
        for t in reversed(range(longest)):
            live = int(np.searchsorted(-sizes, -t))
            paths[t, :live] = state[:live]
            state[:live] = came[t, np.arange(live), state[:live]]
        return [paths[:n, i] for i, n in enumerate(sizes)]


def _labelled(table: str) -> list[tuple[list[str], np.ndarray]]:
    out = []
    for line in filter(None, map(str.strip, table.splitlines())):
        plain, marks, last = "", [], 0
        for m in re.finditer(r"\[(\w+) ([^\]]+)\]", line):
            plain += line[last : m.start()]
            marks.append((len(plain), len(plain) + len(m[2]), LABELS.index(m[1])))
            plain, last = plain + m[2], m.end()
        plain += line[last:]
        words = list(_TOKEN.finditer(plain))
        labels = [next((k for a, b, k in marks if w.start() < b and a < w.end()), 0) for w in words]
        out.append(([w[0] for w in words], np.array(labels)))
    return out


def train(table: str = EXAMPLES, steps: int = 250, ridge: float = 0.02) -> Tagger:
    """Fit the tagger to a table of lines with marked values, by gradient ascent
    on the conditional likelihood of their labels."""
    lines = _labelled(table)
    features = {name: i for i, name in enumerate(sorted({n for words, _ in lines for f in _features(words) for n in f}))}
    k = len(LABELS)
    present = []
    for words, _ in lines:
        grid = np.zeros((len(words), len(features)))
        for i, names in enumerate(_features(words)):
            grid[i, [features[n] for n in names]] = 1
        present.append(grid)
    weights, moves = np.zeros((len(features), k)), np.zeros((k, k))
    speed_w, speed_m = np.full_like(weights, 1e-8), np.full_like(moves, 1e-8)
    for _ in range(steps):
        up_w, up_m = -ridge * weights, -ridge * moves
        for grid, (_, gold) in zip(present, lines, strict=True):
            score, n = grid @ weights, len(gold)
            forward, backward = np.zeros((n, k)), np.zeros((n, k))
            forward[0] = score[0]
            for t in range(1, n):
                forward[t] = score[t] + np.logaddexp.reduce(forward[t - 1][:, None] + moves, axis=0)
            for t in reversed(range(n - 1)):
                backward[t] = np.logaddexp.reduce(moves + score[t + 1] + backward[t + 1], axis=1)
            total = np.logaddexp.reduce(forward[-1])
            up_w += grid.T @ (np.eye(k)[gold] - np.exp(forward + backward - total))
            for t in range(1, n):
                up_m[gold[t - 1], gold[t]] += 1
                up_m -= np.exp(forward[t - 1][:, None] + moves + score[t] + backward[t] - total)
        speed_w, speed_m = speed_w + up_w**2, speed_m + up_m**2
        weights, moves = weights + 0.5 * up_w / np.sqrt(speed_w), moves + 0.5 * up_m / np.sqrt(speed_m)
    return Tagger(features, weights, moves)


def _luhn(digits: str) -> bool:
    doubled = [int(c) * 2 for c in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """Kind, start and end of each pattern match that passes its check, in code points."""
    found = [(0, start, end) for start, end in _emails(text)]
    digits = lambda m: re.sub(r"[^0-9]", "", m[0])
    found += [(1, m.start(), m.end()) for m in _IP.finditer(text) if all(len(x.lstrip("0")) < 4 and int(x[-4:]) <= 255 for x in m[0].split("."))]
    found += [(2, m.start(), m.end()) for m in _CARD.finditer(text) if m.end() - m.start() > 12 and 13 <= len(d := digits(m)) <= 19 and _luhn(d)]
    if "+" in text:
        found += [(3, m.start(), m.end()) for m in _PHONE.finditer(text) if 9 <= len(digits(m)) <= 15]
    return found


def _tagged_spans(tagger: Tagger, texts: list[str]) -> list[list[tuple[int, int, int]]]:
    """Spans that the tagger finds in lines with a digit or an @; no kind is without one."""
    lines, origin = [], []
    for i, text in enumerate(texts):
        start = 0
        while m := _TELLING.search(text, start):
            begin, end = text.rfind("\n", 0, m.start()) + 1, text.find("\n", m.start())
            end = len(text) if end < 0 else end
            lines.append(list(_TOKEN.finditer(text, begin, end)))
            origin.append(i)
            start = end
    out: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for i, line, path in zip(origin, lines, tagger.label([[w[0] for w in line] for line in lines]), strict=True):
        edge = np.flatnonzero(np.diff(np.concatenate([[0], path, [0]])))
        for a, b in zip(edge[:-1], edge[1:], strict=True):
            if path[a]:
                start, end, text = line[a].start(), line[b - 1].end(), texts[i]
                while start < end and text[start] in _EDGE:
                    start += 1
                while start < end and text[end - 1] in _EDGE:
                    end -= 1
                if _TELLING.search(text, start, end):
                    out[i].append((int(path[a]) - 1, start, end))
    return out


def find_spans(texts: list[str], tagger: Tagger) -> list[tuple[list[tuple[int, int, int]], list[tuple[int, int, int]]]]:
    """Pattern spans of each text, and all its spans: the tagger's count where no pattern span touches them."""
    out = []
    for text, more in zip(texts, _tagged_spans(tagger, texts), strict=True):
        base = sorted(pattern_spans(text)) if _TELLING.search(text) else []
        added = [s for s in more if all(s[2] <= a or b <= s[1] for _, a, b in base)]
        out.append((base, sorted(base + added)))
    return out


def personal_data(docs: DataFrame, mask: bool = False) -> DataFrame:
    """``docs`` with ``base_spans`` and ``spans``: arrays of kind, start and end.

    Positions count code points of the whole text and exclude the end; spans
    are in order of kind (e-mail, IP, card, phone, key), then start. Null and
    empty texts have none. With ``mask`` each span in ``text`` becomes its
    kind in brackets, and null stays null. Columns of ``docs`` that have a new
    column's name are replaced.
    """
    span = "array<struct<kind: string, start: long, end: long>>"
    shared = docs.sparkSession.sparkContext.broadcast(train())
    kept = docs.drop("base_spans", "spans")
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    named = lambda spans: [{"kind": KINDS[k], "start": a, "end": b} for k, a, b in spans]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), 500):
                batch = whole.slice(at, 500)
                texts = batch["text"].to_pylist()
                found = find_spans([t or "" for t in texts], shared.value)
                if mask:
                    for i, (_, spans) in enumerate(found):
                        if spans:
                            texts[i] = _masked(texts[i], spans)
                new = texts if mask else None
                columns = [pa.array(new, pa.string()) if new is not None and c == "text" else batch[c] for c in batch.schema.names]
                spans = [pa.array([named(f[i]) for f in found], kind) for i in (0, 1)]
                yield pa.RecordBatch.from_arrays([*columns, *spans], [*batch.schema.names, "base_spans", "spans"])

    schema = kept.withColumns({c: F.lit(None).cast(span) for c in ("base_spans", "spans")}).schema
    return kept.mapInArrow(run, schema)


def _masked(text: str, spans: list[tuple[int, int, int]]) -> str:
    out, last = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= last:
            out += [text[last:start], f"[{KINDS[kind].upper()}]"]
        last = max(last, end)
    return "".join([*out, text[last:]])
