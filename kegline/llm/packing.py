"""Pack tokenized documents into fixed-length training sequences.

Only lengths decide a packing, so tokens are produced once where the text is
read and short rows of lengths are dealt to packing tasks. Where the token ids
are wanted, they are stored once and joined to their places. In a task, pieces
are placed from long to short. Each goes where, among the open sequences that
can take it, the sum over all residual gaps of the squared count of open
sequences with that gap becomes smallest; a new sequence opens only when no
open one has room.
"""

from __future__ import annotations

import json
import os
import uuid
from array import array
from collections.abc import Iterator
from functools import cache
from zlib import crc32

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kegline.llm.text import append_columns
from kegline.session import ensure_checkpoint_dir

CAPACITY = 1024
DOCS_PER_TASK = 16_384
#: Words whose ids a Python worker keeps, first words of lines and later ones each; texts with many rare words gain most.
CACHED_WORDS = 600_000
CLOSING = frozenset(",.;:!?")
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_letters() -> dict[str, int]:
    """The printable letter that byte-level vocabularies write for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(other)}


class WordIds(dict):
    """Ids of each word as little-endian 32-bit integers; made on first use, kept for the first words seen.

    ``before`` is the text in front of every word, a space or nothing; it takes part in the ids.
    """

    def __init__(self, encoding: tiktoken.Encoding, before: str) -> None:
        super().__init__()
        self.encoding, self.before = encoding, before
        self.marks = {m: array("I", encoding.encode_ordinary(m)).tobytes() for m in CLOSING}

    def __missing__(self, word: str) -> bytes:
        if word[-1:] in CLOSING and word[-2:-1].isalpha():  # a letter and a mark never share a token
            ids = self[word[:-1]] + self.marks[word[-1]]
        else:
            ids = array("I", self.encoding.encode_ordinary(self.before + word)).tobytes()
        if len(self) < CACHED_WORDS:
            self[word] = ids
        return ids


class DocumentEncoder:
    """Whole-text ids of a byte-level BPE tokenizer, reusing the ids of repeated words."""

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        content = json.loads(definition)
        letters = byte_letters()
        self.special = [t["content"] for t in content["added_tokens"]]
        ranks = {
            bytes(letters[c] for c in token): n
            for token, n in content["model"]["vocab"].items() if token not in self.special
        }
        self.encoding = tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.first, self.later = WordIds(self.encoding, ""), WordIds(self.encoding, " ")

    def encode(self, text: str) -> bytes:
        """Ids of ``text`` without special tokens added, as little-endian 32-bit integers."""
        if any(s in text for s in self.special):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()
        lines = text.split("\n")
        if "  " in text or any(x[:1].isspace() or x[-1:].isspace() or not x for x in lines):
            # Runs of white space are not cut at each character.
            return array("I", self.encoding.encode_ordinary(text)).tobytes()
        ids = []
        for line in lines:
            first, space, rest = line.partition(" ")
            ids += (self.first["\n"], self.first[first]) if ids else (self.first[first],)
            if space:
                ids += map(self.later.__getitem__, rest.split(" "))
        return b"".join(ids)


@cache
def encoder(definition: str) -> DocumentEncoder:
    return DocumentEncoder(definition)


def place(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece, by the sum-of-squares rule."""
    count = np.zeros(capacity + 1, dtype=np.int64)
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]
    sequence, offset = np.zeros(len(lengths), dtype=np.int64), np.zeros(len(lengths), dtype=np.int64)
    made = 0
    for item in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[item])
        left = np.flatnonzero(count[size:capacity])  # gaps that would remain
        if len(left):
            after = count[left]
            after[left == 0] = -1  # a full sequence is no longer open
            rest = int(left[np.argmin(after - count[left + size])])
            bin_ = open_bins[rest + size].pop()
            count[rest + size] -= 1
        else:
            rest, bin_ = capacity - size, made
            made += 1
        sequence[item], offset[item] = bin_, capacity - rest - size
        if rest:
            open_bins[rest].append(bin_)
            count[rest] += 1
    return sequence, offset


PIECES = "array<struct<piece:int,start:bigint,length:bigint,ids_crc32:bigint,ids:array<int>>>"


def tokenize(docs: DataFrame, definition: str, end_id: int, text: str, capacity: int, with_ids: bool) -> DataFrame:
    """``docs`` without the text, each with its pieces: the first may be short, the others are full."""
    item = pa.struct([
        ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()),
        ("ids", pa.list_(pa.int32())),
    ])
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    end = np.array([end_id], dtype="<u4").tobytes()

    def cut(value: str | None) -> list[dict]:
        ids = encoder(shared.value).encode(value or "") + end
        n = len(ids) // 4
        ends = range((n - 1) % capacity + 1, n + 1, capacity)
        out, start = [], 0
        for k, stop in enumerate(ends):
            part = ids[4 * start : 4 * stop]
            out.append({
                "piece": k, "start": start, "length": stop - start, "ids_crc32": crc32(part),
                "ids": np.frombuffer(part, dtype="<i4") if with_ids else None,
            })
            start = stop
        return out

    def run(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        return {"pieces": pa.array([cut(v) for v in batch.column(text).to_pylist()], pa.list_(item))}

    return append_columns(docs, run, f"pieces {PIECES}", [c for c in docs.columns if c != text])


def pack_documents(
    docs: DataFrame, definition: str, end_id: int, text: str = "text", capacity: int = CAPACITY, with_ids: bool = True
) -> DataFrame:
    """One row per piece of each document with its ``sequence_id`` and ``offset``.

    ``definition`` is the JSON of a byte-level BPE tokenizer; ``end_id`` follows
    every document. Documents longer than ``capacity`` are cut. The columns of
    ``docs`` but the text come along, except those named like a result column.
    ``with_ids`` adds the token ids, which are kept in the shared checkpoint folder meanwhile. A null text is an empty document, equal rows are packed
    each on its own, and an empty table gives no rows.
    """
    added = ["pieces", "piece", "start", "length", "ids_crc32", "ids", "sequence_id", "offset"]
    own = [c for c in docs.columns if c != text and c not in added]
    tasks = max(1, -(-docs.count() // DOCS_PER_TASK))
    rows = tokenize(docs.select(*own, text), definition, end_id, text, capacity, with_ids)
    carried = [*own, "pieces"]
    if with_ids:
        path = os.path.join(ensure_checkpoint_dir(docs.sparkSession), f"tokens-{uuid.uuid4().hex}")
        rows.withColumn("_row", F.monotonically_increasing_id()).write.parquet(path)
        rows, carried = docs.sparkSession.read.parquet(path), ["_row"]
    dealt = rows.select(*carried, F.element_at("pieces", 1)["length"].alias("short")).repartition(tasks)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        if not held:
            return
        base = TaskContext.get().partitionId() << 40
        lengths = np.concatenate([b.column("short").to_numpy(zero_copy_only=False) for b in held])
        sequence, offset = place(lengths, capacity)
        at = 0
        for b in held:
            part = slice(at, at + b.num_rows)
            at += b.num_rows
            columns = [b.column(n) for n in carried]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(base + sequence[part]), pa.array(offset[part])], [*carried, "first", "place"]
            )

    schema = dealt.select(*carried, F.lit(0).cast("long").alias("first"), F.lit(0).cast("long").alias("place")).schema
    packed = dealt.mapInArrow(pack, schema)
    if with_ids:
        packed = rows.join(packed, "_row")
    opened = packed.select(*own, "first", "place", F.explode("pieces").alias("p"))
    later = F.col("p.piece") > 0
    # Full pieces fill a sequence alone; negative numbers keep them apart from the shared ones.
    alone = -1 - F.monotonically_increasing_id()
    return opened.select(
        *own, "p.piece", "p.start", "p.length", "p.ids_crc32", *(["p.ids"] if with_ids else []),
        F.when(later, alone).otherwise(F.col("first")).alias("sequence_id"),
        F.when(later, F.lit(0)).otherwise(F.col("place")).cast("long").alias("offset"),
    )
