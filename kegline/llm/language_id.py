"""Identify the language of texts with a string kernel.

Two texts are alike when they share many of their distinct byte n-grams of one
to three bytes. Each text is compared with a few landmark texts; the kernel
values are mapped to an orthogonal space (Nyström) in which one ridge
regression per language is solved against the rest. Scoring a batch is two
matrix products.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kegline.llm.text import append_columns, texts

PER_LANGUAGE = 400
LANDMARKS = 24
RIDGE = 0.01
CODES = 256 + 2 * 65536
ROWS = 256
UNKNOWN = "und"
SHARPNESS = 8.0


def mark(text: bytes, flags: np.ndarray) -> None:
    """Set the flag of every byte n-gram of ``text`` with A-Z lower-cased; three bytes are hashed to 16 bits."""
    data = np.frombuffer(text.lower(), dtype=np.uint8)
    flags[data] = 1
    wide = data.astype(np.uint16)
    if len(data) > 1:
        pairs = (wide[:-1] << np.uint16(8)) | wide[1:]
        flags[256:65792][pairs] = 1
        flags[65792:][(pairs[:-1] * np.uint16(40503)) ^ (wide[2:] * np.uint16(257))] = 1


@dataclass(frozen=True)
class LanguageModel:
    """``columns`` are the n-grams of the landmarks; ``weights`` maps kernel values to languages."""

    languages: list[str]
    columns: np.ndarray
    landmarks: np.ndarray
    weights: np.ndarray

    def kernel(self, values: list[bytes]) -> np.ndarray:
        """Shared n-grams of each text with each landmark, over the geometric mean of both counts."""
        present = np.zeros((len(values), len(self.columns)), dtype=np.float32)
        size = np.ones(len(values), dtype=np.float32)
        flags = np.zeros(CODES, dtype=np.uint8)
        for row, value in enumerate(values):
            flags[:] = 0
            mark(value, flags)
            present[row] = flags[self.columns]
            size[row] = max(1, np.count_nonzero(flags))
        return (present @ self.landmarks) / np.sqrt(size)[:, None]

    def predict(self, values: list[bytes]) -> tuple[list[str], np.ndarray]:
        """Best language of each text and its share of the softened scores."""
        if not self.languages:
            return [UNKNOWN] * len(values), np.zeros(len(values))
        best, share = [], []
        for at in range(0, len(values), ROWS):
            raw = SHARPNESS * (self.kernel(values[at : at + ROWS]) @ self.weights)
            soft = np.exp(raw - raw.max(axis=1, keepdims=True))
            best += [self.languages[k] for k in raw.argmax(axis=1).tolist()]
            share.append((soft.max(axis=1) / soft.sum(axis=1)).astype(np.float64))
        return best, np.concatenate(share) if share else np.zeros(0)


def fit(samples: list[tuple[bytes, str]], landmarks: int = LANDMARKS) -> LanguageModel:
    """Solve the regressions on labelled texts; the first ``landmarks`` texts of each language are landmarks.

    Without any text the model knows no language.
    """
    languages = sorted({lang for _, lang in samples})
    if not languages:
        return LanguageModel([], *[np.zeros((0, 0))] * 3)
    chosen = [t for lang in languages for t in [t for t, own in samples if own == lang][:landmarks]]
    flags = np.zeros((len(chosen), CODES), dtype=np.uint8)
    for row, value in zip(flags, chosen, strict=True):
        mark(value, row)
    columns = np.flatnonzero(flags.any(axis=0))
    scale = np.sqrt(np.maximum(1, flags.sum(axis=1, dtype=np.int64)))
    base = LanguageModel(languages, columns, (flags[:, columns] / scale[:, None]).T.astype(np.float32), np.zeros((0, 0)))
    between = base.kernel(chosen).astype(np.float64)
    values, vectors = np.linalg.eigh((between + between.T) / 2)
    sound = values > 1e-6 * values.max()
    to_space = vectors[:, sound] / np.sqrt(values[sound])
    mapped = base.kernel([t for t, _ in samples]).astype(np.float64) @ to_space
    target = np.array([[own == lang for lang in languages] for _, own in samples], dtype=np.float64)
    share = target.mean(axis=0)
    weight = (target / share / len(languages)).sum(axis=1)[:, None]  # each language counts alike
    solved = np.linalg.solve(mapped.T @ (weight * mapped) + RIDGE * len(samples) * np.eye(mapped.shape[1]) / 100, mapped.T @ (weight * target))
    return LanguageModel(languages, columns, base.landmarks, (to_space @ solved).astype(np.float32))


def train_language_model(
    labelled: DataFrame, text: str = "text", label: str = "lang", per_language: int = PER_LANGUAGE
) -> LanguageModel:
    """Learn from about ``per_language`` distinct texts of each language, picked by a hash of the text.

    Rows with a null or empty text or a null language are left out.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(label).alias("lang")).where("lang is not null and text <> ''")
    counts = {r.lang: r.n for r in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    rate = F.lit(None)
    for lang, n in counts.items():
        rate = F.when(F.col("lang") == lang, F.lit(2 * per_language / n)).otherwise(rate)
    picked = rows.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < rate * (1 << 20)).distinct()
    samples: dict[str, list[bytes]] = {}
    for r in sorted(picked.collect(), key=lambda r: (r.lang, r.text[-16:], len(r.text), r.text)):
        samples.setdefault(r.lang, []).append(r.text.encode())
    return fit([(t, lang) for lang, own in samples.items() for t in own[:per_language]])


def predict_languages(docs: DataFrame, model: LanguageModel, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``lang_pred`` and its ``score`` from 0 to 1, over whole texts.

    Texts that are null or have no letter are ``und`` with score 0, and so are all where the
    model knows no language. Repeated rows get equal results, an empty table gives no rows. Columns of
    these names are replaced; with ``keep`` only those columns come along.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        values = texts(batch.column(text))
        best, share = shared.value.predict(values)
        for row, value in enumerate(values):
            if not any(map(str.isalpha, value.decode("utf-8", "replace"))):
                best[row], share[row] = UNKNOWN, 0.0
        return {"lang_pred": pa.array(best, pa.string()), "score": pa.array(share, pa.float64())}

    return append_columns(docs, run, "lang_pred string, score double", keep)
