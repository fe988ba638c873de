"""Find near-duplicate texts with SetSketch registers.

A text is the set of its word shingles. A register keeps the smallest of many
exponentially distributed hash values, stored as its truncated logarithm, so
sketches of parts merge by the maximum and two sketches agree in a register
about as often as the sets overlap. Texts that agree in a whole band of
registers are compared: a joint likelihood over all registers and both set
sizes rules out unlike pairs, and what remains is verified on the full sets.
Links are followed to connected components.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kegline.llm.blocks import Compare, compare_groups, tiled_roots
from kegline.llm.components import components
from kegline.llm.text import append_columns, mix, texts, word_hashes
from kegline.session import ensure_checkpoint_dir

BANDS, BAND_ROWS = 28, 5
REGISTERS = BANDS * BAND_ROWS
BASE = 1.001
RATE = 20.0
#: How far below the wanted similarity a likelihood estimate may lie: over four standard errors.
MARGIN = 0.15
SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_SEEDS = np.random.default_rng(11).integers(1, 1 << 32, size=(2, REGISTERS), dtype=np.uint32) | np.uint32(1)


def shingles(text: bytes, words: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct runs of ``words`` words; a shorter text is one run."""
    data = np.frombuffer(text.lower(), dtype=np.uint8)
    hashes = word_hashes(data, ~SPACE[data])
    if not len(hashes):
        return hashes
    width = min(words, len(hashes))
    total = np.full(len(hashes) - width + 1, width, dtype=np.uint64)
    for k in range(width):
        total = mix(total * np.uint64(0x9E3779B97F4A7C15) + hashes[k : len(hashes) - width + 1 + k])
    return np.unique(total)


def registers(hashes: np.ndarray) -> np.ndarray:
    """SetSketch registers of a set of hashes: 1 - log_b of the smallest exponential value, rounded down."""
    short = (hashes >> np.uint64(32)).astype(np.uint32)
    least = np.full(REGISTERS, 0xFFFFFFFF, dtype=np.uint32)
    for at in range(0, len(short), 1024):
        values = _SEEDS[0][:, None] * short[None, at : at + 1024]
        values ^= _SEEDS[1][:, None]
        np.minimum(least, values.min(axis=1), out=least)
    exponential = -np.log1p(-(least + 0.5) / 2.0**32) / RATE
    return np.clip(np.floor(1 - np.log(exponential) / np.log(BASE)), 0, 65535).astype(np.uint16)


def likely(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray, similarity: float) -> np.ndarray:
    """Whether the joint likelihood of each pair still rises at ``similarity``, so that its estimate lies above."""
    over = np.count_nonzero(a[:, None, :] > b[None, :, :], axis=2)
    under = np.count_nonzero(a[:, None, :] < b[None, :, :], axis=2)
    u = size_a[:, None] / (size_a[:, None] + size_b[None, :])
    v = 1 - u

    def chance(x: np.ndarray) -> np.ndarray:
        return -np.log1p(-np.clip(x, 1e-9, 1) * (BASE - 1) / BASE) / np.log(BASE)

    def log_likelihood(j: float) -> np.ndarray:
        above, below = chance(u - v * j), chance(v - u * j)
        return over * np.log(above) + under * np.log(below) + (REGISTERS - over - under) * np.log(np.maximum(1e-9, 1 - above - below))

    possible = np.minimum(u, v) >= similarity * np.maximum(u, v)
    return possible & (log_likelihood(similarity + 1e-3) >= log_likelihood(similarity - 1e-3))


def edges(ids: np.ndarray, a: slice, b: slice, links: Callable[[slice, slice], np.ndarray]) -> pa.Table | None:
    """A spanning set of the links between two row ranges: every row with the first row of its component."""
    root, names = tiled_roots(a, b, links), ids[a.start : b.stop]
    own = np.flatnonzero(root != np.arange(len(root)))
    return pa.table({"src": names[own], "dst": names[root[own]]}) if len(own) else None


def by_sketch(similarity: float) -> Callable[[pa.Table], Compare]:
    """Compare sketches by likelihood."""

    def prepare(table: pa.Table) -> Compare:
        ids, size = table["id"].to_numpy(), table["n"].to_numpy().astype(np.float64)
        sketch = np.frombuffer(b"".join(table["sketch"].to_pylist()), dtype=np.uint16).reshape(-1, REGISTERS)

        def links(a: slice, b: slice) -> np.ndarray:
            return likely(sketch[a], sketch[b], size[a], size[b], similarity)

        return lambda _, a, b: edges(ids, a, b, links)

    return prepare


def by_sets(percent: int) -> Callable[[pa.Table], Compare]:
    """Compare full sets exactly: 100 * shared >= percent * union."""

    def prepare(table: pa.Table) -> Compare:
        ids = table["id"].to_numpy()
        column = table["hashes"].combine_chunks()
        offsets, values = column.offsets.to_numpy(), column.values.to_numpy()

        def links(a: slice, b: slice) -> np.ndarray:
            sides = [values[offsets[s.start] : offsets[s.stop]] for s in (a, b)]
            sizes = [np.diff(offsets[s.start : s.stop + 1]).astype(np.int64) for s in (a, b)]
            shared = common(sides, sizes)
            union = sizes[0][:, None] + sizes[1][None, :] - shared
            return 100 * shared >= percent * union

        return lambda _, a, b: edges(ids, a, b, links)

    return prepare


def common(sides: list[np.ndarray], sizes: list[np.ndarray]) -> np.ndarray:
    """Sizes of all intersections between two lists of sets, by products of membership matrices."""
    known, code = np.unique(np.concatenate(sides), return_inverse=True)
    rows = [np.repeat(np.arange(len(s)), s) for s in sizes]
    codes = [code[: len(sides[0])], code[len(sides[0]) :]]
    out = np.zeros((len(sizes[0]), len(sizes[1])), dtype=np.float32)
    for low in range(0, len(known), 8192):
        parts = []
        for row, own, size in zip(rows, codes, sizes, strict=True):
            inside = (own >= low) & (own < low + 8192)
            member = np.zeros((len(size), min(8192, len(known) - low)), dtype=np.float32)
            member[row[inside], own[inside] - low] = 1
            parts.append(member)
        out += parts[0] @ parts[1].T
    return np.rint(out).astype(np.int64)


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 2, percent: int = 80) -> DataFrame:
    """One row per document: its key, ``n_shingles``, ``component_id`` and whether it is ``kept``.

    Documents are linked when their shingle sets overlap by ``percent`` or more;
    ``component_id`` is the smallest key reachable by links. Texts that are null
    or have no words have no shingles and stay alone. Rows that share a key count
    as one document, and rows without a key are never linked and always kept.
    Keys are whole numbers.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    rows = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))

    def sketch(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        sets = [shingles(t, words) for t in texts(batch.column("text"))]
        digest = [(int(s.sum(dtype=np.uint64)), int(mix(s).sum(dtype=np.uint64))) for s in sets]
        return {
            "n": pa.array([len(s) for s in sets], pa.int64()),
            "one": pa.array(np.array([d[0] for d in digest], dtype=np.uint64).view(np.int64)),
            "two": pa.array(np.array([d[1] for d in digest], dtype=np.uint64).view(np.int64)),
            "sketch": pa.array([registers(s).tobytes() if len(s) else b"" for s in sets], pa.binary()),
        }

    sketches = append_columns(rows, sketch, "n bigint, one bigint, two bigint, sketch binary", ["id"]).checkpoint()
    usable = sketches.where("n > 0 and id is not null")
    # Documents with equal sets are one from here on, under their smallest key.
    classes = usable.groupBy("one", "two").agg(F.min("id").alias("id"), F.first("n").alias("n"), F.first("sketch").alias("sketch")).checkpoint()
    bands = F.transform(
        F.sequence(F.lit(0), F.lit(BANDS - 1)),
        lambda band: F.xxhash64(band, F.substring(F.col("sketch"), band * (2 * BAND_ROWS) + 1, F.lit(2 * BAND_ROWS))),
    )
    members = classes.select(F.explode(bands).alias("group"), "id", F.lit(REGISTERS).alias("weight"))
    similar = compare_groups(
        members, classes.select("id", "n", "sketch"), by_sketch(percent / 100 - MARGIN), "src bigint, dst bigint"
    )
    clusters = components(similar)
    held = clusters.join(classes.select("id", "n"), clusters["node"] == F.col("id")).select(
        F.col("label").alias("group"), "id", F.col("n").alias("weight")
    )

    def whole(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        sets = [shingles(t, words).view(np.int64) for t in texts(batch.column("text"))]
        return {"hashes": pa.array(sets, pa.list_(pa.int64()))}

    wanted = rows.join(clusters.select(F.col("node").alias("id")), "id", "left_semi")
    links = compare_groups(held, append_columns(wanted, whole, "hashes array<bigint>", ["id"]), by_sets(percent), "src bigint, dst bigint")
    labels = components(links)
    named = classes.select("one", "two", "id").join(labels, F.col("id") == labels["node"], "left").select(
        "one", "two", F.coalesce("label", "id").alias("component")
    )
    found = sketches.drop("sketch").join(named, ["one", "two"], "left")
    alone = F.col("id").isNull() | (F.col("n") == 0)
    component = F.when(alone, F.col("id")).otherwise(F.col("component"))
    return found.select(
        F.col("id").alias(key), F.col("n").alias("n_shingles"), component.alias("component_id"),
        F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"),
    )
