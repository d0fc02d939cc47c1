"""Text quality by compression: which labelled examples shorten a text more.

Two zstandard dictionaries are built, one from texts labelled good and one
from texts labelled bad. A text is compressed with each; the difference of
the two sizes, relative to the smaller one, says which kind it resembles. A
logistic curve over that difference, the compressed share and the length
turns it into the probability that the text is good.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DICTIONARY_BYTES = 40 << 10
DICTIONARY_TEXTS = 2_000
CALIBRATION_TEXTS = 4_000
LONGEST_EXAMPLE = 5_000
LEVEL = 1
RIDGE = 0.05


@dataclass(frozen=True)
class QualityModel:
    """Both dictionaries, and the weights of the logistic curve."""

    good: bytes
    bad: bytes
    weights: tuple[float, ...]


def _dictionary(texts: list[bytes]) -> bytes:
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, texts).as_bytes()
    except zstandard.ZstdError:  # too few texts to select from: take them as they are
        return b"\n".join(texts)[-DICTIONARY_BYTES:]


def _sizes(texts: list[bytes], dictionary: bytes) -> np.ndarray:
    packed = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    if packed:
        packed.precompute_compress(level=LEVEL)
    press = zstandard.ZstdCompressor(level=LEVEL, dict_data=packed)
    return np.array([len(press.compress(x)) for x in texts], dtype=float)


def _features(texts: list[bytes], good: bytes, bad: bytes) -> np.ndarray:
    with_good, with_bad = _sizes(texts, good), _sizes(texts, bad)
    least = np.minimum(with_good, with_bad)
    length = np.array([len(x) for x in texts], dtype=float)
    difference = 10 * (with_bad - with_good) / np.maximum(least, 1)
    size = np.log1p(length) / 8
    share = np.log((least + 8) / (length + 8))
    columns = [difference, size, difference * size, abs(difference), share, share * size, share**2, difference**2, difference * share]
    return np.column_stack([np.ones(len(texts)), *columns])


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def _fit_weights(features: np.ndarray, good: np.ndarray) -> np.ndarray:
    """Ridge logistic regression by Newton steps, halved until they improve the fit."""

    def loss(w: np.ndarray) -> float:
        z = features @ w
        return float(np.sum(np.logaddexp(0, z) - good * z) + RIDGE / 2 * w @ w)

    weights = np.zeros(features.shape[1])
    for _ in range(60):
        p = _logistic(features @ weights)
        slope = features.T @ (good - p) - RIDGE * weights
        curve = (features.T * (p * (1 - p))) @ features + RIDGE * np.eye(len(weights))
        step, now = np.linalg.solve(curve, slope), loss(weights)
        while loss(weights + step) > now and np.abs(step).max() > 1e-9:
            step /= 2
        weights = weights + step
    return weights


def fit(docs: DataFrame, labels: DataFrame, learnable: Column | None = None) -> QualityModel:
    """Fit on a bounded sample of ``labels(doc_id, quality)``.

    At most ``DICTIONARY_TEXTS`` texts of each label fill the dictionaries. A
    text over ``LONGEST_EXAMPLE`` characters gives a stretch of that length, from
    a place that a hash picks. With too few texts to choose dictionary contents
    from, the texts themselves are the dictionary. ``CALIBRATION_TEXTS`` others,
    whole and in their natural mix, fix the curve; they stay on the executors.
    ``learnable`` is a condition on ``doc_id`` that sampled rows meet. Null
    labels are ignored.
    Without any usable label every text scores one half.
    """
    rank = F.xxhash64("doc_id", F.lit("quality"))
    usable = labels.where(F.col("quality").isin(0, 1) & (F.lit(True) if learnable is None else learnable))
    usable = usable.select("doc_id", "quality", rank.alias("rank")).distinct()
    odd = F.pmod("rank", F.lit(2)) == 1
    texts = docs.select("doc_id", "text").where(F.length("text") > 0)

    def sampled(sample: DataFrame, value: Column, most: int) -> list:
        rows = texts.join(F.broadcast(sample), "doc_id").orderBy("rank", "text").limit(most)
        return rows.select(value.alias("value"), "quality").collect()

    start = 1 + F.pmod(F.xxhash64("doc_id"), F.greatest(F.length("text") - LONGEST_EXAMPLE, F.lit(0)) + 1)
    stretch = F.substring("text", start.cast("int"), F.lit(LONGEST_EXAMPLE))
    good, bad = (usable.where(odd & (F.col("quality") == label)).orderBy("rank").limit(DICTIONARY_TEXTS) for label in (1, 0))
    examples = sampled(good.union(bad), stretch, 2 * DICTIONARY_TEXTS)
    good, bad = (_dictionary([r.value.encode() for r in examples if r.quality == label]) for label in (1, 0))

    @F.pandas_udf("array<double>")
    def features(part: pd.Series) -> pd.Series:
        return pd.Series(list(_features([x.encode() for x in part], good, bad)), dtype=object)

    curve = sampled(usable.where(~odd).orderBy("rank").limit(CALIBRATION_TEXTS), features("text"), CALIBRATION_TEXTS)
    if not curve:
        return QualityModel(good, bad, (0.0,) * 10)
    weights = _fit_weights(np.array([r.value for r in curve]), np.array([r.quality for r in curve], dtype=float))
    return QualityModel(good, bad, tuple(weights.tolist()))


def quality(text: Column, model: QualityModel) -> Column:
    """The probability that ``text`` is good, from the whole text; null counts as empty."""

    @F.pandas_udf("double")
    def score(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in parts:
            texts = [x.encode() if isinstance(x, str) else b"" for x in part]
            values = _logistic(_features(texts, model.good, model.bad) @ np.array(model.weights)) if texts else []
            yield pd.Series([x if math.isfinite(x) else 0.5 for x in values], dtype=float)

    return score(text)
