"""Near-duplicate texts: an exact Jaccard join of their word n-gram sets.

Every text becomes a set of hashed n-grams in one global order: hash order,
with n-grams that are common in the corpus last. Two sets of Jaccard
similarity t or more differ in few members, so their first few members (a
bounded prefix) hold a common one. The join therefore runs in three steps:

1. Shuffle the prefixes, packed as arrays, and keep n-grams that several sets
   have. Sets that meet under one are candidates unless parity sketches prove
   that they differ too much: the number of unequal bits never exceeds the
   number of unequal members.
2. Gather the candidates of each cluster and join them exactly with a prefix
   tree over their ordered sets. Pairs of subtrees carry the overlap of what
   they have in common so far, and are dropped as soon as the members that
   remain cannot lift it to the threshold.
3. Link the joined sets into groups.

Equal sets count as one from the start, however many texts share them, and a
cluster too large for one task is joined block by block, so nothing is capped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from switchyard.llm.components import components
from switchyard.llm.tables import written
from switchyard.llm.words import Texts, mix, slices, windows, words

TOKEN_BITS = 51
SLOT_BITS = 24
_TOKEN = np.uint64((1 << (TOKEN_BITS + 1)) - 1)
LEAST_BUCKETS = 64
SLICE_BYTES = 1 << 20
BUCKET_MEMBERS = 500_000  # 8 MB of n-grams and keys
PREFIX_MEMBERS = 300_000
BLOCK_SETS = 2_000
BLOCK_MEMBERS = 1_000_000
PAIRS_AT_ONCE = 1 << 19


def ngram_sets(texts: Texts, size: int, common: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Offsets and members of each row's set, in the global order.

    A text with fewer words than ``size`` has its whole word sequence as its
    one member; a text without words has none.
    """
    found = words(texts, lower=True)
    at, key = windows(found, size)
    row = found.row[at]
    count = np.diff(found.offsets)
    short = np.flatnonzero((count > 0) & (count < size))
    if len(short):
        whole = np.zeros(len(short), dtype=np.uint64)
        for i in range(size - 1):
            more = count[short] > i
            whole[more] = mix(whole[more]) + found.key[found.offsets[short[more]] + i]
        key, row = np.append(key, mix(whole + np.uint64(1))), np.append(row, short)
    token = key >> np.uint64(64 - TOKEN_BITS)
    if common is not None:
        token |= common[(token >> np.uint64(TOKEN_BITS - SLOT_BITS)).astype(np.int64)].astype(np.uint64) << np.uint64(TOKEN_BITS)
    token |= row.astype(np.uint64) << np.uint64(TOKEN_BITS + 1)
    token.sort()
    token = token[np.append(True, token[1:] != token[:-1])] if len(token) else token
    sizes = np.bincount((token >> np.uint64(TOKEN_BITS + 1)).astype(np.int64), minlength=len(texts))
    return np.append(0, np.cumsum(sizes)), token & _TOKEN


def set_keys(offsets: np.ndarray, members: np.ndarray) -> np.ndarray:
    """A 64-bit key of each set, the same for equal sets; 0 for an empty set."""
    plain = mix((members & np.uint64((1 << TOKEN_BITS) - 1)) + np.uint64(7))
    sums = np.append(np.uint64(0), np.cumsum(plain, dtype=np.uint64))
    return mix(sums[offsets[1:]] - sums[offsets[:-1]]).view(np.int64)


def _set_table(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Of every row: the size of its set, its key (``node``) and its sketch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch["text"], SLICE_BYTES):
                offsets, members = ngram_sets(texts, size)
                ids = batch["doc_id"].slice(texts.first, len(texts))
                text_key = batch["text_key"].slice(texts.first, len(texts))
                cells = [pa.array(np.diff(offsets)), pa.array(set_keys(offsets, members)), _binary(*_sketches(offsets, members, percent))]
                yield pa.RecordBatch.from_arrays([ids, text_key, *cells], ["doc_id", "text_key", "n_shingles", "node", "sketch"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    return keyed.mapInArrow(run, f"doc_id {kind}, text_key long, n_shingles long, node long, sketch binary")


def _binary(offsets: np.ndarray, numbers: np.ndarray) -> pa.Array:
    """Runs of 64-bit numbers as binary cells."""
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, pa.py_buffer((8 * offsets).astype(np.int32)), pa.py_buffer(numbers)])


def _common_slots(docs: DataFrame, size: int) -> np.ndarray:
    """Marks hash slots whose n-grams are common in some part of the corpus.

    They only move to the end of the global order, so any choice gives the
    same result; a good one keeps shared passages from bringing unlike texts
    together. The mask has a fixed size, however large the corpus is.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << SLOT_BITS, dtype=np.uint16)
        seen: set[int] = set()
        for batch in batches:
            for texts in slices(batch["text"], SLICE_BYTES):
                offsets, members = ngram_sets(texts, size)
                keys = set_keys(offsets, members)
                fresh = np.array([not (k in seen or seen.add(k)) for k in keys.tolist()])
                slot = (members[np.repeat(fresh, np.diff(offsets))] >> np.uint64(TOKEN_BITS - SLOT_BITS)).astype(np.int64)
                at, n = np.unique(slot, return_counts=True)
                counts[at] = np.minimum(counts[at] + n, 65535)
        mean = counts.mean()
        high = np.flatnonzero(counts > 4 + mean + 6 * np.sqrt(mean))
        block = high >> 15
        for b in np.unique(block):
            bits = np.zeros(1 << 15, dtype=bool)
            bits[high[block == b] & 0x7FFF] = True
            yield pa.RecordBatch.from_arrays([pa.array([int(b)]), pa.array([np.packbits(bits).tobytes()])], ["block", "bits"])

    def merge(table: pa.Table) -> pa.Table:
        bits = np.bitwise_or.reduce([np.frombuffer(x, dtype=np.uint8) for x in table["bits"].to_pylist()])
        return table.slice(0, 1).select(["block"]).append_column("bits", pa.array([bits.tobytes()]))

    kind = "block long, bits binary"
    blocks = docs.select("text").mapInArrow(run, kind).groupBy("block").applyInArrow(merge, kind)
    common = np.zeros(1 << SLOT_BITS, dtype=bool)
    for block, bits in blocks.collect():  # at most 512 rows of 4 KB
        common[block << 15 : (block + 1) << 15] = np.unpackbits(np.frombuffer(bits, dtype=np.uint8)).astype(bool)
    return common


def _most_unequal(a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """Members in which two linked sets of these sizes can differ at most."""
    return (a + b) * (100 - percent) // (100 + percent)


def _levels(sizes: np.ndarray, percent: int) -> np.ndarray:
    """Sketch words as a power of two, about four bits for each member that may differ."""
    bits = 4.0 * sizes * (100 - percent) / percent + 64
    return np.ceil(np.log2(bits / 64)).astype(np.int64)


def _sketches(offsets: np.ndarray, members: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Parity of the members in each slot of a bit table; returns word offsets and words."""
    sizes = np.diff(offsets)
    width = 64 << _levels(sizes, percent)
    begin = np.append(0, np.cumsum(width))
    bit = (mix(members) & np.repeat(width - 1, sizes).astype(np.uint64)).astype(np.int64) + np.repeat(begin[:-1], sizes)
    odd = np.bincount(bit, minlength=int(begin[-1])) & 1
    return begin // 64, np.packbits(odd.astype(bool)).view(np.uint64)


def _prefixes(docs: DataFrame, size: int, percent: int, common, buckets: int) -> DataFrame:
    """Prefix members of the distinct sets, packed by bucket of the member's hash."""

    def pack(parts: list[tuple[np.ndarray, ...]]) -> Iterator[pa.RecordBatch]:
        key, node = (np.concatenate(x) for x in zip(*parts, strict=True))
        bucket = (mix(key) % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        edge = np.searchsorted(bucket[order], np.arange(buckets + 1))
        own = np.flatnonzero(np.diff(edge))
        cells = [pa.array([x[order[edge[b] : edge[b + 1]]].tobytes() for b in own], pa.binary()) for x in (key, node)]
        yield pa.RecordBatch.from_arrays([pa.array(own), *cells], ["bucket", "key", "node"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, parts, total = set(), [], 0
        for batch in batches:
            for texts in slices(batch["text"], SLICE_BYTES):
                offsets, members = ngram_sets(texts, size, common.value)
                keys = set_keys(offsets, members)
                fresh = np.array([not (k in seen or seen.add(k)) for k in keys.tolist()]) & (np.diff(offsets) > 0)
                sizes, begin = np.diff(offsets)[fresh], offsets[:-1][fresh]
                prefix = np.minimum(sizes, sizes * (100 - percent) // percent + 1)
                at = np.arange(prefix.sum()) + np.repeat(begin - (np.cumsum(prefix) - prefix), prefix)
                parts.append((members[at], np.repeat(keys[fresh], prefix)))
                total += len(at)
                if total > PREFIX_MEMBERS:
                    yield from pack(parts)
                    parts, total = [], 0
        if total:
            yield from pack(parts)

    return docs.select("text").mapInArrow(run, "bucket long, key binary, node binary")


def _shared(table: pa.Table) -> pa.Table:
    """The n-grams of one bucket that several sets have, by set."""
    key, node = (np.concatenate([np.frombuffer(x.as_py(), dtype=np.int64) for x in table[name]]) for name in ("key", "node"))
    order = np.lexsort((node, key))
    key, node = key[order], node[order]
    once = np.append(True, (key[1:] != key[:-1]) | (node[1:] != node[:-1]))
    key, node = key[once], node[once]
    again = np.append(key[1:] == key[:-1], False)
    again[1:] |= again[:-1].copy()
    key, node = key[again], node[again]
    order = np.argsort(node, kind="stable")
    own, begin = np.unique(node[order], return_index=True)
    cells = [pa.array(np.full(len(own), table["bucket"][0].as_py())), pa.array(own), _binary(np.append(begin, len(node)), key[order])]
    return pa.table(cells, ["bucket", "node", "keys"])


class _Sketched:
    """Compares sets by size and parity sketch."""

    def __init__(self, sizes: np.ndarray, sketch: np.ndarray, percent: int):
        self.sizes, self.percent, self.level = sizes, percent, _levels(sizes, percent)
        begin = np.append(0, np.cumsum(1 << self.level))[:-1]
        self.tables, self.place = {}, np.zeros((2, len(sizes)), dtype=np.int64)
        for level in np.unique(self.level):
            own, above = np.flatnonzero(self.level == level), np.flatnonzero(self.level == level + 1)
            width = 1 << int(level)
            rows = sketch[begin[own][:, None] + np.arange(width)]
            wide = sketch[begin[above][:, None] + np.arange(2 * width)]
            self.tables[level] = np.vstack([rows, self._fold(wide)])
            self.place[0, own], self.place[1, above] = np.arange(len(own)), len(own) + np.arange(len(above))

    @staticmethod
    def _fold(wide: np.ndarray) -> np.ndarray:
        half = wide.shape[1] // 2
        return wide[:, :half] ^ wide[:, half:]

    def may_link(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """False only for pairs that cannot reach the threshold."""
        na, nb = self.sizes[a], self.sizes[b]
        out = 100 * np.minimum(na, nb) >= self.percent * np.maximum(na, nb)
        live = np.flatnonzero(out)
        low = np.minimum(self.level[a[live]], self.level[b[live]])
        for level in np.unique(low):
            pairs = live[low == level]
            for i in range(0, len(pairs), 1 << 16):
                at = pairs[i : i + (1 << 16)]
                x, y, table = a[at], b[at], self.tables[level]
                x, y = self.place[self.level[x] - level, x], self.place[self.level[y] - level, y]
                unequal = np.bitwise_count(table[x] ^ table[y]).sum(axis=1, dtype=np.int64)
                out[at] = unequal <= _most_unequal(na[at], nb[at], self.percent)
        return out


def _candidates(table: pa.Table, percent: int) -> pa.Table:
    """Candidate pairs among the sets that meet under an n-gram of one bucket."""
    read = lambda name: [np.frombuffer(x.as_py(), dtype=np.uint64) for x in table[name]]
    node, keys = table["node"].to_numpy(), read("keys")
    who, key = np.repeat(np.arange(len(node)), [len(k) for k in keys]), np.concatenate(keys)
    sketched = _Sketched(table["n_shingles"].to_numpy(), np.concatenate(read("sketch")), percent)
    order = np.argsort(key, kind="stable")
    key, who = key[order], who[order]
    first = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
    length = np.diff(np.append(first, len(key)))
    found = []
    # Small groups: all pairs at distance 1, 2, ... in one step each.
    small = np.repeat(length <= 24, length)
    for d in range(1, 24):
        at = np.flatnonzero((key[d:] == key[:-d]) & small[d:])
        if not len(at):
            break
        pairs = np.unique(np.sort(np.stack([node[who[at]], node[who[at + d]]]), axis=0), axis=1, return_index=True)[1]
        a, b = who[at[pairs]], who[at[pairs] + d]
        keep = (node[a] != node[b]) & sketched.may_link(a, b)
        found.append((node[a[keep]], node[b[keep]]))
    # Large groups: a set that is joined to an earlier one is compared with the sets
    # still apart, so a group of copies costs about one comparison for each.
    done: set[bytes] = set()
    for i in np.flatnonzero(length > 24):
        rest = who[first[i] : first[i] + length[i]]
        rest = rest[np.unique(node[rest], return_index=True)[1]]
        if (mark := node[rest].tobytes()) in done:
            continue
        done.add(mark)
        while len(rest):
            near, rest = [rest[0]], rest[1:]
            while near and len(rest):
                x = near.pop()
                linked = sketched.may_link(np.full(len(rest), x), rest)
                if linked.any():
                    got = rest[linked]
                    found.append((np.full(len(got), node[x]), node[got]))
                    near.extend(got.tolist())
                    rest = rest[~linked]
    a, b = (np.concatenate(x) for x in zip(*found, strict=True)) if found else (node[:0], node[:0])
    pairs = np.unique(np.sort(np.stack([a, b]), axis=0), axis=1)
    return pa.table({"u": pairs[1], "v": pairs[0]})


def tree_join(group: np.ndarray, offsets: np.ndarray, members: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of distinct sets of one ``group`` value that reach the threshold.

    The tree's levels are consecutive ranges of the global order: sets below
    one node agree on all members up to there. Subtree pairs are visited depth
    first, a bounded number at a time.
    """
    sizes = np.diff(offsets)
    n, depth = len(sizes), int(np.clip(sizes.max(initial=0) // 8, 1, 64))
    row = np.repeat(np.arange(n), sizes)
    cut = ((mix(members) >> np.uint64(32)) * np.uint64(depth) >> np.uint64(32)).astype(np.int64)
    counts = np.zeros((n, depth), dtype=np.int64)
    np.add.at(counts, (row, cut), 1)
    sums = np.zeros((n, depth), dtype=np.uint64)
    np.add.at(sums, (row, cut), mix(members + np.uint64(3)))
    order = np.lexsort([*(sums[:, i] for i in reversed(range(depth))), group])
    counts, sums = counts[order], sums[order]
    place = np.empty(n, dtype=np.int64)
    place[order] = np.arange(n)
    row = place[row]
    change = np.append(True, group[order][1:] != group[order][:-1])
    left = np.cumsum(counts[:, ::-1], axis=1)[:, ::-1]  # members in this level and below
    node = [np.cumsum(change) - 1]
    starts = [np.flatnonzero(change)]
    taken = [np.zeros(len(starts[0]), dtype=np.int64)]
    overlaps = []
    for level in range(depth):
        change = change | np.append(True, sums[1:, level] != sums[:-1, level])
        starts.append(np.flatnonzero(change))
        node.append(np.cumsum(change) - 1)
        overlaps.append(_Overlap(members, row, cut == level, starts[-1], node[-1], sums[:, level]))
        taken.append((left[:, 0] - (left[:, level + 1] if level + 1 < depth else 0))[starts[-1]])
    rest = [np.append(left, np.zeros((n, 1), dtype=np.int64), axis=1)[:, i] for i in range(depth + 1)]
    most = [np.maximum.reduceat(rest[i], starts[i]) if n else rest[i] for i in range(depth + 1)]
    least = [np.minimum.reduceat(rest[i], starts[i]) if n else rest[i] for i in range(depth + 1)]
    roots = np.arange(len(starts[0]))
    stack = [(0, roots, roots, np.zeros(len(roots), dtype=np.int64))]
    out = []
    while stack:
        level, u, v, shared = stack.pop()
        if level == depth:
            keep = u != v
            out.append((order[starts[depth][u[keep]]], order[starts[depth][v[keep]]]))
            continue
        if len(u) > PAIRS_AT_ONCE:
            half = len(u) // 2
            stack += [(level, u[half:], v[half:], shared[half:]), (level, u[:half], v[:half], shared[:half])]
            continue
        child = np.append(node[level + 1][starts[level]], len(starts[level + 1]))
        nu, nv = child[u + 1] - child[u], child[v + 1] - child[v]
        total = np.cumsum(nu * nv)
        if len(total) > 1 and total[-1] > 8 * PAIRS_AT_ONCE:
            half = len(u) // 2
            stack += [(level, u[half:], v[half:], shared[half:]), (level, u[:half], v[:half], shared[:half])]
            continue
        pair = np.repeat(np.arange(len(u)), nu * nv)
        at = np.arange(len(pair)) - np.repeat(total - nu * nv, nu * nv)
        a, b = child[u[pair]] + at // nv[pair], child[v[pair]] + at % nv[pair]
        once = (u[pair] != v[pair]) | (a <= b)
        a, b, pair = a[once], b[once], pair[once]
        level += 1
        shared = shared[pair] + overlaps[level - 1](a, b)
        tail = np.minimum(most[level][a], most[level][b])
        both = taken[level][a] + taken[level][b] + np.maximum(tail, least[level][a]) + np.maximum(tail, least[level][b])
        keep = (100 + percent) * (shared + tail) >= percent * both
        stack.append((level, a[keep], b[keep], shared[keep]))
    a, b = (np.concatenate(x) for x in zip(*out, strict=True)) if out else (np.zeros(0, dtype=np.int64),) * 2
    return a, b


class _Overlap:
    """Members that two nodes of one tree level share in that level's range.

    Many nodes hold the same members there; each pair of contents is compared
    once and remembered while there are few contents.
    """

    FEW = 1_000

    def __init__(self, members, row, here, starts, node, sums):
        _, lead, self.content = np.unique(sums[starts], return_index=True, return_inverse=True)
        chosen = np.full(len(node), -1, dtype=np.int64)
        chosen[starts[lead]] = np.arange(len(lead))
        use = np.flatnonzero(here)
        owner = chosen[row[use]]
        use, owner = use[owner >= 0], owner[owner >= 0]
        order = np.argsort(owner, kind="stable")
        self.key = members[use][order]
        self.begin = np.searchsorted(owner[order], np.arange(len(lead) + 1))
        self.pairs = np.sort(self.key ^ mix(owner[order].astype(np.uint64)))
        self.known = np.full(len(lead) ** 2, -1, dtype=np.int32) if len(lead) <= self.FEW else None

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        code = self.content[a] * (len(self.begin) - 1) + self.content[b]
        if self.known is None:
            distinct, back = np.unique(code, return_inverse=True)
            return self._compare(distinct)[back]
        missing = np.unique(code[self.known[code] < 0])
        self.known[missing] = self._compare(missing)
        return self.known[code]

    def _compare(self, code: np.ndarray) -> np.ndarray:
        a, b = np.divmod(code, len(self.begin) - 1)
        size = self.begin[a + 1] - self.begin[a]
        out = np.zeros(len(a), dtype=np.int64)
        for i in range(0, len(a) if len(self.pairs) else 0, 1 << 17):
            at = slice(i, i + (1 << 17))
            which = np.repeat(np.arange(len(size[at])), size[at])
            member = np.arange(len(which)) + np.repeat(self.begin[a[at]] - np.append(0, np.cumsum(size[at]))[:-1], size[at])
            want = self.key[member] ^ mix(b[at].astype(np.uint64))[which]
            hit = self.pairs[np.minimum(np.searchsorted(self.pairs, want), len(self.pairs) - 1)] == want
            out[at] = np.bincount(which[hit], minlength=len(size[at]))
        return out


def _spanning(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """The smallest index that each of ``n`` items reaches over the pairs."""
    label = np.arange(n)
    while True:
        before = label.copy()
        low = np.minimum(label[a], label[b])
        np.minimum.at(label, a, low)
        np.minimum.at(label, b, low)
        label = label[label]
        if np.array_equal(label, before):
            return label


def _exact_links(clusters: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Links ``(u, v)`` that connect the sets of each cluster as the threshold does."""
    weights = clusters.groupBy("component").agg(F.count("*").alias("sets"), F.sum("n_shingles").alias("members"))
    jobs = weights.select(
        "component",
        F.greatest(F.ceil(F.col("sets") / BLOCK_SETS), F.ceil(F.col("members") / BLOCK_MEMBERS)).alias("blocks"),
    )
    total = weights.agg(F.sum("sets"), F.sum("members")).first()
    tasks = 1 + int(max((total[0] or 0) / BLOCK_SETS, (total[1] or 0) / BLOCK_MEMBERS) * 4)
    own = F.pmod(F.xxhash64("node"), F.col("blocks"))
    other = F.explode(F.expr("filter(sequence(0, blocks - 1), x -> blocks = 1 or x != own)"))
    # A cluster of several blocks meets in pairs of blocks; a small one shares a task.
    placed = (
        clusters.join(jobs, "component")
        .withColumn("own", own)
        .withColumn("other", other)
        .select(
            "node",
            "component",
            F.when(F.col("blocks") == 1, F.struct(F.pmod(F.xxhash64("component"), F.lit(tasks)).alias("a"), F.lit(-1).cast("long").alias("b"), F.lit(0).cast("long").alias("c")))
            .otherwise(F.struct(F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"), F.col("component").alias("c")))
            .alias("job"),
        )
    )

    # Most texts are in no cluster. A mask of fixed size drops them before the shuffle;
    # the join decides on the few that share a slot with one that is.
    slot = F.shiftrightunsigned("node", 64 - SLOT_BITS) + 1  # bitmaps count from 1
    bits = clusters.groupBy(F.bitmap_bucket_number(slot).alias("block")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
    mask = np.zeros(1 << SLOT_BITS, dtype=bool)
    for block, part in bits.collect():  # at most 512 rows of 4 KB
        mask[(block - 1) << 15 :][: 1 << 15] = np.unpackbits(np.frombuffer(part, dtype=np.uint8), bitorder="little")
    wanted = docs.sparkSession.sparkContext.broadcast(mask)

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for texts in slices(batch["text"], SLICE_BYTES):
                keys = set_keys(*ngram_sets(texts, size))
                marked = wanted.value[(keys.view(np.uint64) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)]
                fresh = pa.array([m and not (k in seen or seen.add(k)) for m, k in zip(marked.tolist(), keys.tolist(), strict=True)])
                text = batch["text"].slice(texts.first, len(texts))
                yield pa.RecordBatch.from_arrays([pa.array(keys), text], ["node", "text"]).filter(fresh)

    def join(table: pa.Table) -> pa.Table:
        node = table["node"].to_numpy()
        order = np.unique(node, return_index=True)[1]
        table, node = table.take(order), node[order]
        group = table["component"].to_numpy()
        sizes, members = [], []
        for texts in slices(table["text"]):
            offsets, part = ngram_sets(texts, size)
            sizes.append(np.diff(offsets))
            members.append(part)
        offsets = np.append(0, np.cumsum(np.concatenate(sizes)))
        a, b = tree_join(group, offsets, np.concatenate(members), percent)
        label = _spanning(a, b, len(node))
        linked = np.flatnonzero(label != np.arange(len(node)))
        return pa.table({"u": node[linked], "v": node[label[linked]]})

    texts = docs.select("text").mapInArrow(keyed, "node long, text string")
    # The clusters grow with the corpus, so they are never broadcast.
    return texts.join(placed.hint("merge"), "node").groupBy("job").applyInArrow(join, "u long, v long")


def _grouped(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """``doc_id``, ``text_key``, ``n_shingles`` and ``component`` of every row:
    texts of one group have one component, and texts without words have none."""
    if not 75 <= percent <= 100:
        raise ValueError("percent must be between 75 and 100")
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text")
    sets = written(_set_table(docs, size, percent), "ngram-sets")
    members = sets.agg(F.sum(F.col("n_shingles") * (100 - percent) / percent + 1)).first()[0] or 0
    buckets = LEAST_BUCKETS + int(members // BUCKET_MEMBERS)
    common = spark.sparkContext.broadcast(_common_slots(docs, size))
    # Most n-grams occur in one set only. The others are found first, so that
    # sketches travel only where sets meet.
    shared = _prefixes(docs, size, percent, common, buckets).groupBy("bucket").applyInArrow(_shared, "bucket long, node long, keys binary")
    worded = sets.where("n_shingles > 0").groupBy("node")
    pairs = (
        shared.join(worded.agg(F.max(F.struct("n_shingles", "sketch")).alias("set")), "node")
        .select("bucket", "node", "keys", "set.*")
        .groupBy("bucket")
        .applyInArrow(lambda table: _candidates(table, percent), "u long, v long")
    )
    clusters = written(components(pairs, "candidates").join(worded.agg(F.max("n_shingles").alias("n_shingles")), "node"), "clusters")
    links = components(_exact_links(clusters, docs, size, percent), "links")
    component = F.when(F.col("n_shingles") > 0, F.coalesce("component", "node"))
    return sets.join(links, "node", "left").select("doc_id", "text_key", "n_shingles", component.alias("component"))


def near_duplicate_groups(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Group texts whose word ``size``-gram sets have a Jaccard similarity of
    ``percent`` / 100 or more, directly or through others.

    Words are runs of characters other than white space, with A-Z in lower
    case. Returns, for each row of ``docs``, its ``doc_id``, ``n_shingles``
    (the size of its set) and ``component_id``, the smallest ``doc_id`` of its
    group. Texts that are null or have no words link with nothing: their group
    is their own ``doc_id``. Rows that share a ``doc_id`` are grouped each by
    its own text. Other columns are not read.
    """
    found = _grouped(docs, size, percent)
    least = found.where("component IS NOT NULL").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return found.join(least, "component", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")
    )


def without_near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates, all columns kept.

    The row with the smallest ``doc_id`` stays (a null id counts as greatest).
    Texts without words are no near-duplicates, but of rows with equal id and
    text one stays, whatever their other columns hold.
    """
    row = F.struct(F.col("doc_id").isNull().alias("last"), F.col("doc_id").alias("id"), F.col("text_key").alias("key"))
    alone = F.when(F.col("component").isNull(), row)  # a text without words is its own group
    first = _grouped(docs, size, percent).groupBy("component", alone.alias("alone")).agg(F.min(row).alias("first"), F.count("*").alias("rows"))
    kept = written(first.select("first.id", "first.key", "rows"), "first-of-groups")
    keyed = docs.withColumn("__key", F.xxhash64("text"))
    same = lambda side: keyed["doc_id"].eqNullSafe(side["id"]) & (keyed["__key"] == side["key"])
    single, several = kept.where("rows = 1"), kept.where("rows > 1")
    # Only rows of larger groups can be repeated; the rest need no second look.
    return keyed.join(single, same(single), "left_semi").union(keyed.join(several, same(several), "left_semi").dropDuplicates(["doc_id", "__key"])).drop("__key")
