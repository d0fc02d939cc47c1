"""Remove long passages that a corpus has seen before, by seed and extend.

1. Seeds are winnowed: of the short word runs inside each window the one with
   the least hash is its anchor, so equal windows have equal anchors in the
   same place. Texts are joined on their anchors, and those that stand in one
   place only are left out.
2. The places of an anchor are extended to both sides, word by word and all
   together: places that still agree stay one match, and a place left alone
   drops out, so no pairs are made. A match as long as a window repeats its
   earliest place.
3. Matches that touch go on from anchor to anchor and join into maximal
   repeats, whose words are removed.

Each slice of the corpus settles its own repeats before a shuffle, so a
passage that very many texts share sends one copy from each slice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from switchyard.llm.words import Texts, Words, mix, slices, windows, words

WINDOW = 20
SEED = 8
ROWS_PER_BUCKET = 4_000
WORD_BYTES = 5  # of a word's key beside an anchor
_FIRST_ID = np.iinfo(np.int64).min
_ANCHOR = np.dtype([("anchor", "<u8"), ("row", "<u4")])
_SPAN = np.dtype([("row", "<u4"), ("start", "<u4"), ("end", "<u4")])
_PACKED = "bucket long, doc binary, text_key binary, found binary, settled binary"


def _place_type(reach: int) -> np.dtype:
    """A place of an anchor with the words to its left and right, nearest first."""
    return np.dtype([("anchor", "<u8"), ("row", "<u4"), ("start", "<u4"), ("words", "u1", (2 * reach, WORD_BYTES))])


def _anchors(texts: Texts, window: int, seed: int) -> tuple[Words, np.ndarray, np.ndarray]:
    """The words, and the position and key of each anchor, in order."""
    found = words(texts)
    at, _ = windows(found, window)
    value = np.full(len(found.key), np.iinfo(np.uint64).max, dtype=np.uint64)
    begin, key = windows(found, seed)
    value[begin] = key
    position, wide = np.arange(len(value)), 1
    least = value
    while wide < window - seed + 1:
        step = min(wide, window - seed + 1 - wide)
        later = least[step:] < least[:-step]
        position = np.append(np.where(later, position[step:], position[:-step]), position[len(position) - step :])
        least = value[position]
        wide += step
    place = np.unique(position[at])
    return found, place, value[place]


def _packed(doc: np.ndarray, text_key: np.ndarray, buckets: int, found: np.ndarray, settled: np.ndarray) -> Iterator[pa.RecordBatch]:
    """One row for each bucket that an anchor of ``found`` falls into.

    ``settled`` needs no comparison with other slices; it travels in one bucket.
    """
    bucket = (mix(found["anchor"]) % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    present, first = np.unique(bucket[order], return_index=True)
    parts = dict(zip(present.tolist(), np.split(order, first[1:]), strict=False))
    own = int(mix(text_key[:1])[0] % np.uint64(buckets)) if len(settled) else -1
    if len(settled):
        parts.setdefault(own, order[:0])
    for b, at in parts.items():
        part, given = found[at], (settled if b == own else settled[:0]).copy()
        rows = np.unique(np.append(part["row"], given["row"]))
        part["row"], given["row"] = np.searchsorted(rows, part["row"]), np.searchsorted(rows, given["row"])
        cells = [pa.array([x.tobytes()]) for x in (doc[rows], text_key[rows], part, given)]
        yield pa.RecordBatch.from_arrays([pa.array([b]), *cells], ["bucket", "doc", "text_key", "found", "settled"])


def _unpacked(table: pa.Table, found: np.dtype, settled: np.dtype) -> tuple[np.ndarray, ...]:
    """Documents, text keys, found and settled entries of one bucket."""
    kinds = {"doc": np.int64, "text_key": np.int64, "found": found, "settled": settled}
    parts = {name: [np.frombuffer(x.as_py(), dtype=kind) for x in table[name]] for name, kind in kinds.items()}
    shift = np.cumsum([0] + [len(x) for x in parts["doc"]])[:-1]
    out = [np.concatenate(parts[name]) for name in kinds]
    for name, entries in (("found", out[2]), ("settled", out[3])):
        entries["row"] += np.repeat(shift, [len(x) for x in parts[name]]).astype(np.uint32)
    return tuple(out)


def _lists(row: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, list[pa.Array]]:
    """The rows that have values, and the values of each as a list."""
    order = np.argsort(row, kind="stable")
    own, first = np.unique(row[order], return_index=True)
    offsets = pa.array(np.append(first, len(row)).astype(np.int32))
    return own, [pa.ListArray.from_arrays(offsets, pa.array(x[order].astype(np.int64))) for x in values]


def _slice_anchors(texts: Texts, window: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Each anchor of a slice once, and all places of those that the slice has several times."""
    found, place, key = _anchors(texts, window, seed)
    entries = np.empty(len(place), dtype=_ANCHOR)
    entries["anchor"], entries["row"] = key, found.row[place]
    _, first, which, count = np.unique(key, return_index=True, return_inverse=True, return_counts=True)
    return entries[first], entries[count[which] > 1]


def _joined(table: pa.Table) -> pa.Table:
    """By text, the anchors of one bucket that stand in several places."""
    doc, text_key, found, settled = _unpacked(table, _ANCHOR, _ANCHOR)
    _, which, count = np.unique(found["anchor"], return_inverse=True, return_counts=True)
    shared = np.concatenate([found[count[which] > 1], settled])
    row, lists = _lists(shared["row"], shared["anchor"])
    return pa.table([pa.array(doc[row]), pa.array(text_key[row]), *lists], ["id", "text_key", "anchors"])


def _grown(match: np.ndarray, beside: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Extend matches to one side: after each word, the places that still agree
    with another one, and the match that each belongs to. A text's end is word 0."""
    place = np.arange(len(match))
    steps = []
    for i in range(beside.shape[1] + 1):
        if i:
            word = beside[place, i - 1]
            match = mix(match + mix(word))
            place, match = place[word > 0], match[word > 0]
        _, which, count = np.unique(match, return_inverse=True, return_counts=True)
        several = count[which] > 1
        place, match = place[several], match[several]
        steps.append((place, match))
    return steps


def _extend(places: np.ndarray, beside: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Matches of window length that an earlier place has too: the place's
    number, and how many words lie left of its anchor."""
    order = np.lexsort((places["start"], doc))
    start, doc, anchor, beside = places["start"][order].astype(np.int64), doc[order], places["anchor"][order], beside[order]
    reach = beside.shape[1] // 2
    left, right = _grown(anchor, beside[:, :reach]), _grown(anchor, beside[:, reach:])
    found, lefts = [order[:0]], [order[:0]]
    for n in range(reach + 1):
        (a, before), (b, behind) = left[n], right[reach - n]
        both, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
        match = mix(before[i] + mix(behind[j]))
        # Places are in order of document and start, so the first of a match is its earliest.
        _, first, which = np.unique(match, return_index=True, return_inverse=True)
        first = both[first[which]]
        later = both[(doc[both] != doc[first]) | (start[both] != start[first])]
        found.append(order[later])
        lefts.append(np.full(len(later), n))
    return np.concatenate(found), np.concatenate(lefts)


def _spans(row: np.ndarray, start: np.ndarray, window: int) -> np.ndarray:
    """Maximal repeats: windows joined where they touch, as spans of words."""
    order = np.lexsort((start, row))
    row, start = row[order], start[order]
    cut = np.flatnonzero((row[1:] != row[:-1]) | (start[1:] > start[:-1] + window)) + 1
    first = np.append(0, cut)[: len(row)]
    last = np.append(cut, len(row))[: len(row)] - 1
    out = np.empty(len(first), dtype=_SPAN)
    out["row"], out["start"], out["end"] = row[first], start[first], start[last] + window
    return out


def _slice_places(texts: Texts, doc: np.ndarray, shared: np.ndarray, window: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of shared anchors that hold something new in this slice, and the slice's own repeats."""
    found, place, key = _anchors(texts, window, seed)
    known = np.isin(key, shared)
    place, key, reach = place[known], key[known], window - seed
    row = found.row[place]
    low, high = found.offsets[row], found.offsets[row + 1]
    steps = np.arange(reach)
    at = np.concatenate([place[:, None] - 1 - steps, place[:, None] + seed + steps], axis=1)
    inside = (at >= low[:, None]) & (at < high[:, None])
    beside = np.where(inside, found.key[np.where(inside, at, 0)] >> np.uint64(64 - 8 * WORD_BYTES) | np.uint64(1), np.uint64(0))
    places = np.empty(len(place), dtype=_place_type(reach))
    places["anchor"], places["row"], places["start"] = key, row, place - low
    places["words"] = beside.astype("<u8").view(np.uint8).reshape(len(place), 2 * reach, 8)[:, :, :WORD_BYTES]
    which, left = _extend(places, beside, doc[row])
    # A place has one window for each number of words left of it that the text's ends allow.
    room = np.minimum(reach, place - low) - np.maximum(0, reach - (high - place - seed)) + 1
    new = np.bincount(which, minlength=len(place)) < room
    return places[new], _spans(row[which], places["start"][which].astype(np.int64) - left, window)


def _repeats(table: pa.Table, window: int, seed: int) -> pa.Table:
    """By text, spans of words that repeat earlier ones, from the places that met in one bucket."""
    doc, text_key, places, settled = _unpacked(table, _place_type(window - seed), _SPAN)
    beside = np.zeros((*places["words"].shape[:2], 8), dtype=np.uint8)
    beside[:, :, :WORD_BYTES] = places["words"]
    which, left = _extend(places, beside.view("<u8")[:, :, 0], doc[places["row"]])
    spans = np.concatenate([_spans(places["row"][which], places["start"][which].astype(np.int64) - left, window), settled])
    row, lists = _lists(spans["row"], spans["start"], spans["end"])
    return pa.table([pa.array(doc[row]), pa.array(text_key[row]), *lists], ["id", "text_key", "starts", "ends"])


def remove_repeats(docs: DataFrame, window: int = WINDOW, seed: int = SEED) -> DataFrame:
    """Remove every word inside a run of ``window`` words that occurs earlier.

    Earlier means in a text with a smaller ``doc_id`` (a whole number; null is
    the smallest), or nearer to the beginning of a text with the same one. Runs
    are judged on the texts as given, not on what is left of them. Returns for
    each row ``doc_id``, ``n_words``, ``n_removed`` and ``text``, the words that
    stay, joined by one space. Null and empty texts have no words. Equal rows
    are one text and do not count as earlier than each other. Other columns are
    not read.
    """
    buckets = 4 + docs.count() // ROWS_PER_BUCKET
    keyed = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_FIRST_ID)).alias("id"), F.coalesce("text", F.lit("")).alias("text"), F.xxhash64("text").alias("text_key"), "doc_id")

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, text_keys = batch["id"].to_numpy(), batch["text_key"].to_numpy()
            for texts in slices(batch["text"]):
                here = slice(texts.first, texts.first + len(texts))
                yield from _packed(ids[here], text_keys[here], buckets, *_slice_anchors(texts, window, seed))

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, text_keys = batch["id"].to_numpy(), batch["text_key"].to_numpy()
            for texts in slices(batch["text"]):
                here = slice(texts.first, texts.first + len(texts))
                shared = pc.list_flatten(pc.list_flatten(batch["anchors"].slice(texts.first, len(texts)))).to_numpy().view(np.uint64)
                if len(shared):
                    yield from _packed(ids[here], text_keys[here], buckets, *_slice_places(texts, ids[here], shared, window, seed))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals, removed, kept = [], [], []
            for text, spans in zip(batch["text"], batch["spans"], strict=True):
                found = text.as_py().encode().split()  # splits at the same six ASCII characters
                totals.append(len(found))
                edge = np.zeros(len(found) + 1, dtype=np.int64)
                for part in spans.as_py() or ():
                    np.add.at(edge, part["starts"], 1)
                    np.add.at(edge, part["ends"], -1)
                hit = np.cumsum(edge[:-1]) > 0
                removed.append(int(hit.sum()))
                kept.append(b" ".join(found if not removed[-1] else [found[i] for i in np.flatnonzero(~hit)]).decode())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(totals, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())], ["doc_id", "n_words", "n_removed", "text"])

    shared = (
        keyed.select("id", "text", "text_key")
        .mapInArrow(anchors, _PACKED)
        .groupBy("bucket")
        .applyInArrow(_joined, "id long, text_key long, anchors array<long>")
        .groupBy("id", "text_key")
        .agg(F.collect_set("anchors").alias("anchors"))
    )
    # Both joins need the texts in the same order and with the same columns, so
    # Spark shuffles the texts once.
    found = (
        keyed.join(shared.hint("merge"), ["id", "text_key"], "left")
        .select("id", "text_key", "text", "doc_id", "anchors")
        .mapInArrow(places, _PACKED)
        .groupBy("bucket")
        .applyInArrow(lambda table: _repeats(table, window, seed), "id long, text_key long, starts array<long>, ends array<long>")
        .groupBy("id", "text_key")
        .agg(F.collect_set(F.struct("starts", "ends")).alias("spans"))
    )
    out = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, n_removed long, text string"
    return keyed.join(found.hint("merge"), ["id", "text_key"], "left").select("doc_id", "text", "spans").mapInArrow(keep, out)
