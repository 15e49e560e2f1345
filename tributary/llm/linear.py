"""Linear text classifiers over byte-pair frequencies, fitted on a bounded sample.

A text's features are the relative frequencies of its lower-cased byte pairs,
hashed to ``FEATURES`` cells; a whole text is scored by summing weights.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.llm.common import map_texts

FEATURES = 2048
# Bytes taken at a time from a long text, so that memory stays bounded.
CHUNK = 1 << 20


def _cells() -> np.ndarray:
    """The feature cell of each byte pair."""
    pairs = np.arange(65536, dtype=np.uint64)
    return ((pairs * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - 11)).astype(np.int32)


def _pairs(text: bytes):
    """The byte pairs of a text as numbers, in chunks."""
    data = np.frombuffer(text.lower(), np.uint8)
    for at in range(0, max(1, len(data) - 1), CHUNK):
        part = data[at : at + CHUNK + 1].astype(np.uint16)
        yield (part[:-1] << 8) | part[1:]


def frequencies(text: bytes | None) -> np.ndarray:
    """The feature vector of a text; zeros for a text without byte pairs."""
    total = np.zeros(65536)
    for pairs in _pairs(text or b""):
        total += np.bincount(pairs, minlength=65536)
    return np.bincount(_cells(), total, FEATURES) / max(1.0, total.sum())


def margins(texts: list[bytes | None], weights: np.ndarray, bias: np.ndarray) -> np.ndarray:
    """The margin of each text (rows) for each classifier (columns)."""
    by_pair = np.ascontiguousarray(weights[_cells()], dtype=np.float32)
    out = np.empty((len(texts), len(bias)))
    for i, text in enumerate(texts):
        total, n = np.zeros(len(bias)), 0
        for pairs in _pairs(text or b""):
            total += by_pair[pairs].sum(axis=0, dtype=np.float64)
            n += len(pairs)
        out[i] = total / max(1, n) + bias
    return out


def bounded_sample(df: DataFrame, label: str, key: Column, per_label: int) -> DataFrame:
    """About ``per_label`` rows of each label, chosen by a hash of ``key``, so that a rerun picks the same rows."""
    counts = {r[0]: r[1] for r in df.groupBy(label).count().collect()}
    share = F.lit(0.0)
    for value, n in counts.items():
        share = F.when(df[label] == F.lit(value), min(1.0, per_label / n)).otherwise(share)
    return df.where(F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(1 << 20)) < share * (1 << 20))


def sample_features(df: DataFrame, text: str, label: str) -> tuple[np.ndarray, list]:
    """Features and labels of a bounded sample, brought to the driver for fitting."""
    def compute(texts: list[bytes | None]) -> list:
        return [[frequencies(t).astype(np.float32).tobytes() for t in texts]]

    rows = map_texts(df, text, compute, "features binary", [label]).collect()
    matrix = np.frombuffer(b"".join(bytes(r["features"]) for r in rows), np.float32).reshape(len(rows), FEATURES)
    return matrix, [r[label] for r in rows]


def fit_svm(features: np.ndarray, positive: np.ndarray, rounds: int = 300, penalty: float = 1e-5) -> tuple[np.ndarray, float]:
    """A linear support vector machine (squared hinge loss, accelerated gradient descent, classes weighted alike)."""
    y = np.where(positive, 1.0, -1.0)
    centre, scale = features.mean(axis=0), features.std(axis=0) + 1e-4
    # All in one type: mixed ones would convert the whole matrix in every round.
    x = np.c_[(features - centre) / scale, np.ones(len(y))].astype(np.float64)
    each = np.where(positive, 0.5 / max(1, positive.sum()), 0.5 / max(1, (~positive).sum()))
    w = ahead = np.zeros(x.shape[1])
    # The largest curvature of the loss, by power iteration, gives the step.
    v = np.ones(x.shape[1]) / np.sqrt(x.shape[1])
    for _ in range(20):
        v = x.T @ (each * (x @ v))
        norm = np.linalg.norm(v)
        v = v / max(norm, 1e-12)
    step = 1 / (2 * norm + penalty)
    for k in range(rounds):
        slack = np.maximum(0, 1 - y * (x @ ahead))
        new = ahead - step * (x.T @ (-2 * each * slack * y) + penalty * ahead)
        ahead, w = new + k / (k + 3) * (new - w), new
    weights = w[:-1] / scale
    return weights, float(w[-1] - weights @ centre)
