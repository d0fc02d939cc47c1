"""Hard negatives for contrastive training: rows of other labels that score
almost as high with an anchor as one of its best positives.

Scores are exact integers: vectors are scaled and rounded down, and tiles of
anchors and candidates are multiplied with Strassen's seven products. Sums of
64-bit integers wrap around without loss, so every score that fits in 64 bits
is right, whatever the sums in between.

Anchors are taken in blocks of bounded size, each sent to every task, and the
candidates stay where they are. A task keeps a few best rows for each anchor;
those of all tasks are ranked together, so no group grows with the table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from switchyard.llm.tables import written
from switchyard.session import run_dir

LEAF = 32
ANCHOR_NUMBERS = 1 << 22  # components of one block of anchors: 32 MB
TILE = 512, 2048
_BOUND = float(1 << 62)


def strassen(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b.T`` for matrices of 64-bit integers."""
    m, n, k = len(a), len(b), a.shape[1]
    if min(m, n, k) <= LEAF:
        return np.einsum("ik,jk->ij", a, b)
    if m % 2 or n % 2 or k % 2:
        a = np.pad(a, ((0, m % 2), (0, k % 2)))
        b = np.pad(b, ((0, n % 2), (0, k % 2)))
        return strassen(a, b)[:m, :n]
    i, j, h = m // 2, n // 2, k // 2
    a11, a12, a21, a22 = a[:i, :h], a[:i, h:], a[i:, :h], a[i:, h:]
    b11, b21, b12, b22 = b[:j, :h], b[:j, h:], b[j:, :h], b[j:, h:]  # of the transposed b
    p1 = strassen(a11 + a22, b11 + b22)
    p2 = strassen(a21 + a22, b11)
    p3 = strassen(a11, b12 - b22)
    p4 = strassen(a22, b21 - b11)
    p5 = strassen(a11 + a12, b22)
    p6 = strassen(a21 - a11, b11 + b12)
    p7 = strassen(a12 - a22, b21 + b22)
    out = np.empty((m, n), dtype=np.int64)
    out[:i, :j] = p1 + p4 - p5 + p7
    out[:i, j:] = p3 + p5
    out[i:, :j] = p2 + p4
    out[i:, j:] = p1 - p2 + p3 + p6
    return out


def scaled(vectors: pa.Array, scale: float, width: int | None = None) -> np.ndarray:
    """One row of rounded-down integers for each vector, filled with zeros to
    ``width`` (by default the longest)."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    out = np.zeros((len(sizes), int(max(width or 0, sizes.max(initial=0)))), dtype=np.int64)
    column = np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    out[np.repeat(np.arange(len(sizes)), sizes), column] = np.clip(np.floor(scale * flat), -_BOUND, _BOUND).astype(np.int64)
    return out


class Heaps:
    """The ``size`` best (score, id) of each of ``n`` heaps: greatest score, then least id.

    Equal entries count once, so heaps of the same rows can be merged at will.
    """

    def __init__(self, n: int, size: int):
        self.n, self.size = n, size
        self.heap, self.score, self.id = (np.zeros(0, dtype=np.int64) for _ in range(3))
        self.full, self.worst = np.zeros(n, dtype=bool), np.zeros(n, dtype=np.int64)

    def add(self, heap: np.ndarray, score: np.ndarray, key: np.ndarray) -> None:
        better = ~self.full[heap] | (score >= self.worst[heap])
        heap, score, key = (np.append(old, new[better]) for old, new in ((self.heap, heap), (self.score, score), (self.id, key)))
        order = np.lexsort((key, ~score, heap))  # ~score falls as score rises
        heap, score, key = heap[order], score[order], key[order]
        fresh = np.ones(len(heap), dtype=bool)
        fresh[1:] = (heap[1:] != heap[:-1]) | (score[1:] != score[:-1]) | (key[1:] != key[:-1])
        heap, score, key = heap[fresh], score[fresh], key[fresh]
        place = np.arange(len(heap)) - np.searchsorted(heap, heap)
        last = place == self.size - 1
        self.full[heap[last]], self.worst[heap[last]] = True, score[last]
        keep = place < self.size
        self.heap, self.score, self.id = heap[keep], score[keep], key[keep]


def _tiles(batches: Iterator[pa.RecordBatch], anchors: np.ndarray, scale: float):
    """Scores of all anchors with all candidates, a tile at a time: the first
    anchor, the tile, and the candidates' ids and labels."""
    for batch in batches:
        for begin in range(0, len(batch), TILE[1]):
            part = batch.slice(begin, TILE[1])
            vectors = scaled(part["embedding"], scale, anchors.shape[1])
            own = np.pad(anchors, ((0, 0), (0, vectors.shape[1] - anchors.shape[1])))
            ids, labels = part["vec_id"].to_numpy(), part["label"].to_numpy()
            for first in range(0, len(anchors), TILE[0]):
                yield first, strassen(own[first : first + TILE[0]], vectors), ids, labels


def _ranked(found: DataFrame, keys: list[str], count: int) -> DataFrame:
    """The best ``count`` rows for each of ``keys``, over all tasks."""
    best = Window.partitionBy(*keys).orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.dense_rank().over(best)).where(F.col("rank") <= count).distinct()


def hard_negatives(
    rows: DataFrame,
    is_anchor: Column,
    *,
    positives: int = 5,
    negatives: int = 5,
    window: tuple[int, int] = (80, 100),
    scale: float = 256,
    anchor_numbers: int = ANCHOR_NUMBERS,
) -> DataFrame:
    """Mine negatives for the rows of ``(vec_id, embedding, label)`` that ``is_anchor`` marks.

    An anchor's positives are the ``positives`` best other rows of its label.
    For each, the result has the ``negatives`` best rows of other labels whose
    score lies within ``window`` per cent of the positive's: ``anchor_id``,
    ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and
    ``negative_score``. The greatest score is best; ties go to the least id.

    A score is the inner product of two vectors times ``scale``, rounded down.
    The shorter of two vectors is filled with zeros. Rows take no part if their
    id, label or vector is null, or a component is null or not finite. Equal
    rows count once; of unequal rows under one id, each is a candidate, and the
    least label and vector is the anchor. Other columns are not read.
    """
    spark = rows.sparkSession
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite)
    candidates = usable.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), "embedding")
    least = F.min(F.struct("label", "embedding")).alias("row")
    anchors = written(usable.where(is_anchor).select(*candidates.columns).groupBy("vec_id").agg(least), "anchors")
    total = anchors.agg(F.sum(F.greatest(F.size("row.embedding"), F.lit(1)))).first()[0] or 0
    blocks = -(-total // anchor_numbers)
    block = F.pmod(F.xxhash64("vec_id"), F.lit(max(blocks, 1)))

    out = run_dir(spark, "hard-negatives")
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    spark.createDataFrame([], schema).write.parquet(out)
    for number in range(blocks):
        own = anchors.where(block == number).select("vec_id", "row.label", "row.embedding").toArrow()
        if len(own):
            _mine(candidates, own, positives, negatives, window, scale).write.mode("append").parquet(out)
    return spark.read.schema(schema).parquet(out)


def _mine(candidates: DataFrame, block: pa.Table, positives: int, negatives: int, window: tuple[int, int], scale: float) -> DataFrame:
    """The result rows of one block of anchors."""
    context = candidates.sparkSession.sparkContext
    anchor_id, anchor_label = block["vec_id"].to_numpy(), block["label"].to_numpy()
    shared = context.broadcast((anchor_id, anchor_label, scaled(block["embedding"], scale)))

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own_id, own_label, vectors = shared.value
        best = Heaps(len(own_id), positives)
        for first, scores, ids, labels in _tiles(batches, vectors, scale):
            part = slice(first, first + len(scores))
            enough = np.where(best.full[part], best.worst[part], np.iinfo(np.int64).min)
            alike = (own_label[part, None] == labels) & (own_id[part, None] != ids)
            a, c = np.nonzero(alike & (scores >= enough[:, None]))
            best.add(a + first, scores[a, c], ids[c])
        yield pa.RecordBatch.from_arrays([pa.array(own_id[best.heap]), pa.array(best.id), pa.array(best.score)], ["anchor_id", "vec_id", "score"])

    kind = "anchor_id long, vec_id long, score long"
    chosen = written(_ranked(candidates.mapInArrow(nearest, kind), ["anchor_id"], positives), "positives")
    found = chosen.select("anchor_id", "vec_id", "score").toArrow()  # a few rows for each anchor of the block
    order = np.argsort(anchor_id)
    of = order[np.searchsorted(anchor_id[order], found["anchor_id"].to_numpy())]
    by_anchor = np.argsort(of, kind="stable")
    goal_id, goal = found["vec_id"].to_numpy()[by_anchor], found["score"].to_numpy()[by_anchor]
    whole, rest = np.divmod(goal, 100)
    low, high = window[0] * whole - (-window[0] * rest) // 100, window[1] * whole + window[1] * rest // 100
    goals = context.broadcast((of[by_anchor], goal_id, goal, low, high))

    def hardest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own_id, own_label, vectors = shared.value
        of, goal_id, goal, low, high = goals.value
        best = Heaps(len(of), negatives)
        begin = np.searchsorted(of, np.arange(len(own_id) + 1))
        for first, scores, ids, labels in _tiles(batches, vectors, scale):
            unlike = own_label[first : first + len(scores), None] != labels
            for place in range(np.diff(begin).max(initial=0)):  # the positives of each anchor, best first
                has = np.flatnonzero(np.diff(begin)[first : first + len(scores)] > place)
                heap = begin[has + first] + place
                enough = np.where(best.full[heap], np.maximum(low[heap], best.worst[heap]), low[heap])
                tile = scores[has]
                a, c = np.nonzero(unlike[has] & (tile >= enough[:, None]) & (tile <= high[heap][:, None]))
                best.add(heap[a], tile[a, c], ids[c])
        at = best.heap
        cells = own_id[of[at]], goal_id[at], goal[at], best.id, best.score
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in cells], ["anchor_id", "positive_id", "positive_score", "vec_id", "score"])

    kind = "anchor_id long, positive_id long, positive_score long, vec_id long, score long"
    mined = _ranked(candidates.mapInArrow(hardest, kind), ["anchor_id", "positive_id", "positive_score"], negatives)
    return mined.select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
