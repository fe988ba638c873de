"""Rank texts for queries with an inverted index and Block-Max MaxScore.

Texts are indexed in segments, each a self-contained part of the index with
compressed postings in blocks. A text scores the sum over the query's terms of
the term's weight times a saturating count that long texts need more of:
``w * (10**9 * tf div (1000 * tf + 8 * m))`` in whole numbers, where
``w = floor(1000 * ln((2N + 2) / (2df + 1)))`` and ``m = 25 + 75 * n * N div L`` for
``N`` texts with ``L`` terms in all, ``n`` of them in this text.

For each query a segment's lists are read from the highest bound down until the
rest together cannot lift an unseen text among the best. These remaining lists
only serve to finish texts already seen, and their blocks are unpacked only
where the highest count in the block could still matter.
"""

from __future__ import annotations

import pickle
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, reduce
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from kegline.llm.stored import stored
from kegline.llm.text import texts, word_hashes
from kegline.session import ship_package

#: A segment closes when it holds this many terms or texts.
SEGMENT_TERMS, SEGMENT_TEXTS = 1 << 21, 1 << 14
BLOCK = 64
ROWS_AT_ONCE = 256
#: Queries are answered in batches of about this many bytes of text.
BATCH_BYTES = 1 << 24
#: Terms are runs of digits, letters and characters beyond ASCII.
TERM = np.array([chr(b).isalnum() or b >= 128 for b in range(256)])
WIDTHS = (np.uint8, np.uint16, np.uint32)


def terms(values: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the terms of all texts in order, A-Z in lower case, and how many each text has."""
    data = np.frombuffer(b" ".join(values).lower(), dtype=np.uint8)
    inside = TERM[data]
    starts = np.flatnonzero(np.diff(inside.view(np.int8), prepend=0) == 1)
    ends = np.cumsum([len(v) + 1 for v in values])
    return word_hashes(data, inside), np.diff(np.searchsorted(starts, ends), prepend=0)


@dataclass(frozen=True)
class Packed:
    """Blocks of whole numbers, each stored in the narrowest width that fits."""

    sizes: np.ndarray
    kinds: np.ndarray
    starts: np.ndarray
    streams: tuple[np.ndarray, ...]

    @classmethod
    def of(cls, values: np.ndarray, sizes: np.ndarray, highest: np.ndarray) -> Packed:
        kinds = (highest > 0xFF).astype(np.uint8) + (highest > 0xFFFF)
        starts = np.zeros(len(sizes), dtype=np.int32)
        each, streams = np.repeat(kinds, sizes), []
        for kind, width in enumerate(WIDTHS):
            own = kinds == kind
            starts[own] = np.cumsum(sizes[own]) - sizes[own]
            streams.append(values[each == kind].astype(width))
        return cls(sizes.astype(np.uint8), kinds, starts, tuple(streams))

    def unpack(self, blocks: np.ndarray) -> np.ndarray:
        """The numbers of ``blocks``, one block after another."""
        sizes = self.sizes[blocks].astype(np.int64)
        at = np.repeat(self.starts[blocks] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        kinds = self.kinds[blocks]
        if (kinds == kinds[0]).all():
            return self.streams[kinds[0]][at].astype(np.int64)
        each, out = np.repeat(kinds, sizes), np.empty(len(at), dtype=np.int64)
        for kind in range(len(WIDTHS)):
            own = each == kind
            out[own] = self.streams[kind][at[own]]
        return out


@dataclass(frozen=True)
class Segment:
    """Postings of some texts. Texts are numbered from short to long, so a block's first text is its shortest."""

    ids: np.ndarray
    lengths: np.ndarray
    list_ends: np.ndarray
    first: np.ndarray
    last: np.ndarray
    most: np.ndarray
    offsets: Packed
    counts: Packed


def build(ids: np.ndarray, lengths: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, Segment]:
    """The distinct terms in order, how many texts hold each, and the segment of postings."""
    order = np.argsort(lengths, kind="stable")
    place = np.empty(len(ids), dtype=np.int32)
    place[order] = np.arange(len(ids), dtype=np.int32)
    places = np.repeat(place, lengths)
    sort = np.lexsort((places, hashes))
    hashes, places = hashes[sort], places[sort]
    new_term = np.diff(hashes, prepend=hashes[0] ^ np.uint64(1)) != 0
    posting = np.flatnonzero(new_term | (np.diff(places, prepend=-1) != 0))
    count = np.diff(posting, append=len(hashes))
    list_start = np.flatnonzero(new_term[posting])
    frequency = np.diff(list_start, append=len(posting))
    blocks = -(-frequency // BLOCK)
    list_ends = np.cumsum(blocks)
    within = np.arange(list_ends[-1]) - np.repeat(list_ends - blocks, blocks)
    start = np.repeat(list_start, blocks) + within * BLOCK
    sizes = np.diff(start, append=len(posting))
    places = places[posting]
    first, last, most = places[start], places[start + sizes - 1], np.maximum.reduceat(count, start)
    segment = Segment(
        ids[order], lengths[order], list_ends, first, last, most,
        Packed.of(places - np.repeat(first, sizes), sizes, last - first), Packed.of(count, sizes, most),
    )
    return hashes[posting][list_start], frequency.astype(np.int32), segment


INDEX = "texts bigint, terms bigint, vocabulary binary, frequencies binary, segment binary"


def build_index(docs: DataFrame, key: str = "doc_id", text: str = "text", segment_texts: int = SEGMENT_TEXTS) -> DataFrame:
    """The inverted index of all texts, one row for each segment; store it to search it more than once.

    A segment holds about ``segment_texts`` texts, fewer where they are long.
    ``key`` is an integer column. A null text, like one without terms, is never
    found and does not count as a text. Repeated rows are texts of their own.
    """
    ship_package(docs.sparkSession)
    step = min(ROWS_AT_ONCE, segment_texts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []

        def close() -> pa.RecordBatch:
            ids, lengths, hashes = (np.concatenate(part) for part in zip(*held, strict=True))
            held.clear()
            vocabulary, frequencies, segment = build(ids, lengths, hashes)
            row = [len(ids), len(hashes), vocabulary.tobytes(), frequencies.tobytes(), pickle.dumps(segment)]
            return pa.RecordBatch.from_arrays([pa.array([v]) for v in row], ["texts", "terms", "vocabulary", "frequencies", "segment"])

        for batch in batches:
            for at in range(0, batch.num_rows, step):
                part = batch.slice(at, step)
                hashes, lengths = terms(texts(part.column(1)))
                some = lengths > 0
                if some.any():
                    held.append((part.column(0).to_numpy(zero_copy_only=False)[some], lengths[some], hashes))
                if sum(len(h[2]) for h in held) >= SEGMENT_TERMS or sum(len(h[0]) for h in held) >= segment_texts:
                    yield close()
        if held:
            yield close()

    rows = docs.where(F.col(key).isNotNull()).select(F.col(key).cast("long"), F.col(text).cast("string"))
    return rows.mapInArrow(run, INDEX)


@dataclass(frozen=True)
class Query:
    """Numbers of the query's terms among those of its batch, and how often each occurs in it."""

    key: int | None
    terms: np.ndarray
    repeats: np.ndarray


class Reader:
    """One segment as the queries of a batch see it."""

    def __init__(self, segment: Segment, lists: np.ndarray, weights: np.ndarray, texts: int, terms: int) -> None:
        self.segment, self.lists, self.weights = segment, lists, weights
        self.scale = 8 * (25 + 75 * segment.lengths.astype(np.int64) * texts // terms)
        self.seen: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    @cached_property
    def bounds(self) -> np.ndarray:
        """For each block the most that a text in it can score, before the term's weight."""
        most = self.segment.most.astype(np.int64)
        return 10**9 * most // (1000 * most + self.scale[self.segment.first])

    def blocks(self, term: int) -> slice:
        at = self.lists[term]
        return slice(int(self.segment.list_ends[at - 1]) if at else 0, int(self.segment.list_ends[at]))

    def postings(self, term: int, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places and weighted scores of the texts in ``blocks`` of a term's list."""
        places = self.segment.offsets.unpack(blocks) + np.repeat(self.segment.first[blocks], self.segment.offsets.sizes[blocks])
        counts = self.segment.counts.unpack(blocks)
        return places, self.weights[term] * (10**9 * counts // (1000 * counts + self.scale[places]))

    def whole_list(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        if term not in self.seen:
            own = self.blocks(term)
            self.seen[term] = self.postings(term, np.arange(own.start, own.stop))
        return self.seen[term]

    def search(self, query: Query, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Scores and ids of all texts that may be among the best ``k``, given that ``least`` is reached elsewhere."""
        present = self.lists[query.terms] >= 0
        wanted, repeats = query.terms[present], query.repeats[present]
        highest = np.array([self.bounds[self.blocks(t)].max() for t in wanted], dtype=np.int64) * self.weights[wanted] * repeats
        order = np.argsort(-highest)
        rest = np.append(np.cumsum(highest[order][::-1])[::-1], 0)  # what the lists from here on can add
        score = np.zeros(len(self.segment.ids), dtype=np.int64)
        step = 0
        while step < len(order) and rest[step] >= max(least, 1):
            places, gains = self.whole_list(int(wanted[order[step]]))
            score[places] += gains * repeats[order[step]]
            step += 1
            if len(score) >= k:
                least = max(least, int(np.partition(score, -k)[-k]))
        left = np.flatnonzero((score > 0) & (score + rest[step] >= least))
        while step < len(order) and len(left):
            term, times = int(wanted[order[step]]), int(repeats[order[step]])
            own = self.blocks(term)
            step += 1
            block = own.start + np.minimum(np.searchsorted(self.segment.last[own], left), own.stop - own.start - 1)
            inside = (self.segment.first[block] <= left) & (left <= self.segment.last[block])
            bound = np.where(inside, self.bounds[block] * self.weights[term] * times, 0)
            open_ = score[left] + bound + rest[step] >= least
            left, needed = left[open_], np.unique(block[open_ & inside])
            if len(needed):
                places, gains = self.postings(term, needed)
                score[places] += gains * times
                left = left[score[left] + rest[step] >= least]
        return score[left], self.segment.ids[left]


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` highest scores with their ids, equal ones by id."""
    order = np.lexsort((ids, -scores))[:k]
    return scores[order], ids[order]


def search_index(index: DataFrame, queries: DataFrame, key: str, text: str = "text", k: int = 10) -> DataFrame:
    """The ``k`` best texts of a stored ``index`` for each query: ``key, rank, doc_id, score``.

    Every query is answered over all texts; equal scores rank by id, and texts
    that score 0 are left out. ``key`` is an integer column. Rows of one key are one query with the
    terms of their different texts; null and empty texts find nothing, and neither does an empty index.
    Queries are sent to the executors in batches of bounded size, each of which reads the index once.
    """
    ship_package(index.sparkSession)
    asked = stored(queries.where(F.col(text).isNotNull()).groupBy(F.col(key).cast("long").alias("key")).agg(
        F.array_join(F.array_sort(F.collect_set(F.col(text).cast("string"))), " ").alias("text")
    ), "queries")
    size = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    batches = max(1, -(-size // BATCH_BYTES))
    texts_, terms_ = index.agg(F.sum("texts"), F.sum("terms")).first()
    parts = [
        _search_batch(index, asked.where(F.abs(F.xxhash64("key") % batches) == b).collect(), texts_ or 0, terms_ or 1, k)
        for b in range(batches)
    ]
    found = reduce(DataFrame.unionByName, parts)
    order = Window.partitionBy("key").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select(F.col("key").alias(key), "rank", "doc_id", "score")


def _search_batch(index: DataFrame, rows: list, n_texts: int, n_terms: int, k: int) -> DataFrame:
    """The best texts of each task's segments for one batch of queries."""
    counted = [(r.key, Counter(terms([r.text.encode()])[0].tolist())) for r in rows]
    vocabulary = np.array(sorted(set().union(*(c for _, c in counted))), dtype=np.uint64)
    queries = []
    for name, own in counted:
        words = np.array(list(own), dtype=np.uint64)
        queries.append(Query(name, np.searchsorted(vocabulary, words), np.array(list(own.values()), dtype=np.int64)))

    def lists(known: bytes) -> np.ndarray:
        """For each term of the batch its list in a segment, or -1."""
        words = np.frombuffer(known, dtype=np.uint64)
        at = np.minimum(np.searchsorted(words, vocabulary), len(words) - 1)
        return np.where(words[at] == vocabulary, at, -1)

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(vocabulary), dtype=np.int64)
        for batch in batches:
            for known, counts in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                at = lists(known)
                total[at >= 0] += np.frombuffer(counts, dtype=np.int32)[at[at >= 0]]
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["term", "n"])

    held = index.select("vocabulary", "frequencies").mapInArrow(frequencies, "term bigint, n bigint")
    weights = np.zeros(len(vocabulary), dtype=np.int64)
    for term, n in held.groupBy("term").agg(F.sum("n")).collect():
        weights[term] = floor(1000 * log((2 * n_texts + 2) / (2 * n + 1)))
    shared = index.sparkSession.sparkContext.broadcast((queries, weights))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, weights = shared.value
        none = np.zeros(0, dtype=np.int64)
        tops = [(none, none)] * len(queries)
        for batch in batches:
            for known, segment in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                reader = Reader(pickle.loads(segment), lists(known), weights, n_texts, n_terms)
                for at, query in enumerate(queries):
                    scores, ids = tops[at]
                    more, others = reader.search(query, k, int(scores[-1]) if len(scores) == k else 0)
                    tops[at] = best(np.append(scores, more), np.append(ids, others), k)
        keys = [q.key for q, (scores, _) in zip(queries, tops, strict=True) for _ in scores]
        scores, ids = (np.concatenate([none, *(t[part] for t in tops)]) for part in (0, 1))
        yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(ids), pa.array(scores)], ["key", "doc_id", "score"])

    return index.select("vocabulary", "segment").mapInArrow(search, "key bigint, doc_id bigint, score bigint")
