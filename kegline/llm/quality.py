"""Score the quality of texts with supervised subword embeddings.

Every word, pair of neighbouring words and run of three or four bytes is hashed
to a learned vector. A text is the average of its vectors, and a softmax layer
turns it into class probabilities; vectors and layer are trained together by
stochastic gradient descent. As averaging and the layer are linear, scoring
looks up each hashed feature's finished contribution.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kegline.llm.text import append_columns, texts, word_hashes

BUCKETS = 1 << 16
DIMENSIONS = 12
PER_CLASS = 1200
EPOCHS = 6
RATE = 2.0
SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def features(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the words and word pairs, and of the byte runs.

    A pair is hashed by the difference of its words, so that all immediate
    repetitions share one bucket.
    """
    data = np.frombuffer(text, dtype=np.uint8)
    words = word_hashes(data, ~SPACE[data])
    pairs = (words[1:] - words[:-1]) * np.uint64(0x9E3779B97F4A7C15)
    tokens = np.concatenate([words >> np.uint64(48), (pairs >> np.uint64(48)) + np.uint64(BUCKETS)]).astype(np.int32)
    wide = data.astype(np.uint32)
    three = wide[:-2] * np.uint32(0x9E3779B1) + wide[1:-1] * np.uint32(0x85EBCA77) + wide[2:] * np.uint32(0xC2B2AE3D)
    four = three[:-1] * np.uint32(0x27D4EB2F) + wide[3:] * np.uint32(0x165667B1)
    runs = np.concatenate([(three >> np.uint32(16)) + np.uint32(2 * BUCKETS), (four >> np.uint32(16)) + np.uint32(3 * BUCKETS)])
    return tokens, runs.astype(np.int32)


@dataclass(frozen=True)
class QualityModel:
    """``gain`` is what each bucket adds to the log odds of a good text; ``offset`` stands alone."""

    gain: np.ndarray
    offset: float

    def score(self, text: bytes) -> float:
        odds = self.offset + sum(float(self.gain[f].mean()) for f in features(text) if len(f))
        return float(1 / (1 + np.exp(-np.clip(odds, -30, 30))))


def fit(good: list[bytes], bad: list[bytes], prior: float, epochs: int = EPOCHS) -> QualityModel:
    """Train on texts of both classes; ``prior`` is the share of good texts where the model will be used."""
    random = np.random.default_rng(7)
    rows = []
    for label, values in ((1, good), (0, bad)):
        for value in values:
            buckets, shares = [], []
            for part in features(value):
                if len(part):
                    own, n = np.unique(part, return_counts=True)
                    buckets.append(own)
                    shares.append(n / len(part))
            if buckets:
                weight = len(good) + len(bad)
                weight /= 2 * (len(good) if label else len(bad))
                rows.append((np.concatenate(buckets), np.concatenate(shares).astype(np.float32)[:, None], label, weight))
    vectors = (random.random((4 * BUCKETS, DIMENSIONS), dtype=np.float32) - 0.5) / DIMENSIONS
    layer, bias = np.zeros((DIMENSIONS, 2), dtype=np.float32), np.zeros(2, dtype=np.float32)
    steps, step = epochs * len(rows), 0
    for _ in range(epochs):
        for k in random.permutation(len(rows)).tolist():
            buckets, share, label, weight = rows[k]
            rate = np.float32(RATE * weight * (1 - step / steps))
            hidden = (vectors[buckets] * share).sum(axis=0)
            logits = hidden @ layer + bias
            error = np.exp(logits - logits.max())
            error /= error.sum()
            error[label] -= 1
            back = layer @ error
            layer -= np.float32(0.1) * rate * np.outer(hidden, error)
            bias -= np.float32(0.1) * rate * error
            vectors[buckets] -= rate * share * back
            step += 1
    prior = min(max(prior, 0.01), 0.99)
    offset = float(bias[1] - bias[0] + np.log(prior / (1 - prior)))
    return QualityModel(vectors @ (layer[:, 1] - layer[:, 0]), offset)


def train_quality_model(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality",
    per_class: int = PER_CLASS,
) -> QualityModel:
    """Learn from about ``per_class`` labelled texts of each class, picked by a hash of their key.

    ``labels`` has one row per key with 1 for good and 0 for bad; rows with
    nulls are left out. Only keys of the bounded sample are joined with the texts.
    With labels of one class only, all texts score alike: near 1 if it is the good one, near 0 if not; without labels 0.5.
    """
    marks = labels.select(F.col(key).alias("key"), F.col(label).alias("label")).where("key is not null and label in (0, 1)")
    counts = {r.label: r.n for r in marks.groupBy("label").agg(F.count("*").alias("n")).collect()}
    if len(counts) < 2:
        share = min(max(counts.get(1, 0) / sum(counts.values()), 0.01), 0.99) if counts else 0.5
        return QualityModel(np.zeros(4 * BUCKETS, dtype=np.float32), float(np.log(share / (1 - share))))
    rate = F.when(F.col("label") == 1, F.lit(per_class / counts[1])).otherwise(F.lit(per_class / counts[0]))
    picked = marks.where(F.pmod(F.xxhash64("key"), F.lit(1 << 20)) < rate * (1 << 20)).distinct()
    found = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(F.broadcast(picked), "key")
    rows = sorted(found.where("text is not null").collect(), key=lambda r: r.key)
    sides = [[r.text.encode() for r in rows if r.label == side] for side in (1, 0)]
    return fit(*sides, prior=counts[1] / (counts[0] + counts[1]))


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``score``, the probability from 0 to 1 that a whole text is good.

    Null and empty texts get the score of a text without features, which is
    the share of good texts learned. A column ``score`` is replaced. Repeated rows
    get equal scores, and an empty table gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        return {"score": pa.array([shared.value.score(t) for t in texts(batch.column(text))], pa.float64())}

    return append_columns(docs, run, "score double", keep)
