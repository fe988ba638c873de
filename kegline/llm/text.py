"""Helpers for working on texts as byte arrays inside Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from kegline.session import ship_package

SEGMENT = 1 << 20
#: Rows whose results are held in memory at once.
ROWS_AT_ONCE = 1000
_BASE = 0x9E3779B97F4A7C15
_POWERS: list[np.ndarray] = []


def append_columns(
    df: DataFrame,
    function: Callable[[pa.RecordBatch], dict[str, pa.Array]],
    added: str,
    keep: list[str] | None = None,
) -> DataFrame:
    """Columns ``keep`` of ``df`` (all by default) and the ``added`` ones that ``function`` computes.

    ``function`` gets the rows on an executor, in Arrow batches of at most ``ROWS_AT_ONCE``. ``added`` is a schema in
    DDL form; columns of those names in ``df`` are replaced.
    """
    ship_package(df.sparkSession)
    new = StructType.fromDDL(added)
    kept = [f for f in df.schema.fields if (keep is None or f.name in keep) and f.name not in new.names]
    names = [f.name for f in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS_AT_ONCE):
                batch = whole.slice(at, ROWS_AT_ONCE)
                made = function(batch)
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(n) for n in names), *(made[n] for n in new.names)], [*names, *new.names]
                )

    return df.mapInArrow(run, StructType(kept + new.fields))


def texts(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of each text; null reads as empty."""
    return [v or b"" for v in column.cast(pa.large_binary()).to_pylist()]


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(29)
    values *= np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def _powers(n: int) -> list[np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, at least ``n`` of each."""
    if not _POWERS or len(_POWERS[0]) < n:
        size = max(1 << 16, 1 << (n - 1).bit_length())
        tables = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            tables.append(np.cumprod(steps, dtype=np.uint64))
        _POWERS[:] = tables
    return _POWERS


def word_hashes(data: np.ndarray, inside: np.ndarray) -> np.ndarray:
    """A 64-bit hash for each maximal run of bytes where ``inside`` is true.

    Differences of one running polynomial sum give all words of a segment at
    once. Long texts are cut between words, so memory stays at a few segments.
    """
    parts = []
    begin, n = 0, len(data)
    while begin < n:
        end = n
        if n - begin > SEGMENT:
            gaps = np.flatnonzero(~inside[begin + SEGMENT : begin + 2 * SEGMENT])
            if len(gaps):
                end = begin + SEGMENT + int(gaps[0])
        chunk, within = data[begin:end], inside[begin:end]
        power, inverse = _powers(len(chunk) + 1)
        change = np.flatnonzero(np.diff(within.view(np.int8), prepend=0, append=0))
        starts, ends = change[::2], change[1::2]
        total = np.zeros(len(chunk) + 1, dtype=np.uint64)
        np.cumsum((chunk.astype(np.uint64) + np.uint64(1)) * power[: len(chunk)], out=total[1:])
        parts.append((total[ends] - total[starts]) * inverse[starts])
        begin = end
    return mix(np.concatenate(parts)) if parts else np.zeros(0, dtype=np.uint64)
