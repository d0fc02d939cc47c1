"""Rules and an importance score that decide which texts stay in a corpus.

The score compares two distributions over hashed word n-grams, one counted
over trusted texts and one over the whole corpus: the mean over a text's
n-grams of the log-likelihood ratio. Texts whose wording is rarer among
trusted texts than in the corpus score below zero.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from switchyard.llm.words import ALPHANUMERIC, LEADING, SPACED, Texts, byte_class, row_sums, slices, windows, words

BUCKET_BITS = 18
BUCKETS = 1 << BUCKET_BITS
MOST_TRUSTED = 20_000
PRIOR = 1.0
LEAST_SCORE = -0.8
_TOKENS = np.where(ALPHANUMERIC, 1, np.where(SPACED, 2, 0)).astype(np.uint8)
_SYMBOLS = byte_class(b"#*$%&|<>")
_LINES = ~byte_class(b"\n")


def _buckets(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Row and bucket of every word, punctuation run and neighbouring pair."""
    found = words(texts, _TOKENS, lower=True)
    at, pairs = windows(found, 2)
    shift = np.uint64(64 - BUCKET_BITS)
    return np.append(found.row, found.row[at]), (np.append(found.key, pairs) >> shift).astype(np.int64)


def log_ratios(docs: DataFrame, trusted: DataFrame, most_trusted: int = MOST_TRUSTED) -> np.ndarray:
    """Log-likelihood ratio of each bucket, trusted texts against all of ``docs``.

    ``trusted`` holds the ``doc_id`` of trusted texts; of more than
    ``most_trusted``, those with the least hash count, so every task can
    receive the list. Every text of the corpus is counted: each task adds up
    its own, and the sums are added bucket by bucket. The result has
    ``BUCKETS`` numbers at any corpus size.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, BUCKETS), dtype=np.int64)
        for batch in batches:
            marked = batch["trusted"].to_numpy(zero_copy_only=False).astype(bool)
            for texts in slices(batch["text"]):
                row, bucket = _buckets(texts)
                good = marked[texts.first + row]
                totals[0] += np.bincount(bucket[good], minlength=BUCKETS)
                totals[1] += np.bincount(bucket, minlength=BUCKETS)
        seen = np.flatnonzero(totals[1])
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (seen, *totals[:, seen])], ["bucket", "good", "every"])

    ids = trusted.select("doc_id").where(F.col("doc_id").isNotNull()).distinct()
    sample = ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_trusted).withColumn("trusted", F.lit(True))
    marked = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id", "left")
    counted = marked.select("text", F.coalesce("trusted", F.lit(False)).alias("trusted")).mapInArrow(count, "bucket long, good long, every long")
    sums = counted.groupBy("bucket").agg(F.sum("good").alias("good"), F.sum("every").alias("every")).toArrow()
    counts = np.zeros((2, BUCKETS))
    counts[:, sums["bucket"].to_numpy()] = sums["good"].to_numpy(), sums["every"].to_numpy()
    # Counted against expected, with PRIOR added to both: little evidence gives a ratio near 1.
    expected = counts[1] * counts[0].sum() / max(1, counts[1].sum())
    return np.log((counts[0] + PRIOR) / (expected + PRIOR)) if counts[0].any() else np.zeros(BUCKETS)


def _repeated(found, size: int, rows: int) -> np.ndarray:
    """Words of each row inside a window of ``size`` words that the row has again."""
    at, key = windows(found, size)
    key = (key >> np.uint64(12)) | (found.row[at].astype(np.uint64) << np.uint64(52))
    ordered = np.sort(key)
    again = ordered[1:][ordered[1:] == ordered[:-1]]
    cover = np.zeros(len(found.key) + 1, dtype=np.int64)
    if len(again):
        hit = at[again[np.minimum(np.searchsorted(again, key), len(again) - 1)] == key]
        cover[hit] += 1
        cover[hit + size] -= 1
    return np.bincount(found.row[np.cumsum(cover[:-1]) > 0], minlength=rows)


def profile(texts: Texts, ratios: np.ndarray) -> dict[str, np.ndarray]:
    """Counts and score of each row of ``texts``."""
    found, rows = words(texts), len(texts)
    lines = words(texts, _LINES)
    inked = np.append(0, np.cumsum(SPACED[texts.data]))
    worded = inked[lines.end] > inked[lines.start]
    key = np.sort((lines.key[worded] >> np.uint64(12)) | (lines.row[worded].astype(np.uint64) << np.uint64(52)))
    again = key[1:][key[1:] == key[:-1]] >> np.uint64(52)
    row, bucket = _buckets(texts)
    total = np.bincount(row, weights=ratios[bucket], minlength=rows)
    return {
        "n_words": np.diff(found.offsets),
        "word_chars": row_sums(texts, SPACED & LEADING),
        "n_symbols": row_sums(texts, _SYMBOLS),
        "n_dup_lines": np.bincount(again.astype(np.int64), minlength=rows),
        "n_repeat_words": _repeated(found, 5, rows),
        "score": total / np.maximum(1, np.bincount(row, minlength=rows)),
    }


def quality_rules(docs: DataFrame, trusted: DataFrame, least_score: float = LEAST_SCORE) -> DataFrame:
    """Decide for every row of ``docs`` whether it stays.

    Returns ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``score``, ``base_failed`` (under 10
    words, or over a fifth of them in repeated five-word windows) and ``kept``
    (passes these rules and scores ``least_score`` or more). A null or empty
    text has no words and fails. Without trusted texts every score is 0. Other
    columns of ``docs`` are not read.
    """
    ratios = docs.sparkSession.sparkContext.broadcast(log_ratios(docs, trusted))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch["text"]):
                values = profile(texts, ratios.value)
                ids = batch["doc_id"].slice(texts.first, len(texts))
                yield pa.RecordBatch.from_arrays([ids, *map(pa.array, values.values())], ["doc_id", *values])

    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, {', '.join(f'{c} long' for c in counts)}, score double")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return scored.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("score") >= least_score))
