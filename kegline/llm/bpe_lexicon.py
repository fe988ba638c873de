"""Encode and decode texts with a word-level BPE tokenizer through a compiled lexicon.

The most frequent words of the corpus are compiled, with their token ids, into
a minimal acyclic automaton: words share beginnings and endings, and the path
of a word adds up to its number, which leads to its ids. The automaton is one
flat file that every executor maps into memory. Words outside it are merged
exactly by the tokenizer's merge ranks.
"""

from __future__ import annotations

import json
import os
import tempfile
import unicodedata
import uuid
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from functools import cache
from hashlib import sha256
from itertools import accumulate, chain, islice

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.models import BPE

from kegline.llm.packing import byte_letters
from kegline.llm.text import append_columns
from kegline.session import ensure_checkpoint_dir, ship_package

LEXICON_WORDS = 131_072
WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
#: Up to this character all Unicode versions agree on what is a letter.
SETTLED = "\u04ff"
CACHED_CHUNKS = 400_000
COUNTED_CHUNKS = 300_000


class Merges:
    """The tokenizer's normalisation and exact merge rules."""

    def __init__(self, definition: str) -> None:
        content = json.loads(definition)
        model = content["model"]
        self.ids: dict[str, int] = model["vocab"]
        pairs = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        self.model = Tokenizer(BPE(vocab=self.ids, merges=pairs, end_of_word_suffix=model["end_of_word_suffix"]))
        self.special = {t["content"]: t["id"] for t in content["added_tokens"]}
        self.tokens = {n: token for token, n in self.ids.items()} | {n: t for t, n in self.special.items()}
        self.letters = {byte: letter for letter, byte in byte_letters().items()}
        self.bytes = {letter: byte for byte, letter in self.letters.items()}
        self.whole = Tokenizer.from_str(definition)

    def chunks(self, text: str) -> list[str]:
        """``text`` cut at spaces and line ends, with special tokens on their own."""
        for token in self.special:
            if token in text:
                text = text.replace(token, f" {token} ")
        return text.replace("\n", " ").split(" ")

    def words(self, chunk: str) -> list[bytes]:
        """The words of one chunk as UTF-8, composed and in lower case letter by letter."""
        if chunk and max(chunk) > SETTLED:
            plain = self.whole.normalizer.normalize_str(chunk)
            return [bytes(self.bytes[c] for c in w) for w, _ in self.whole.pre_tokenizer.pre_tokenize_str(plain)]
        return [w.encode() for w in WORD.findall(unicodedata.normalize("NFC", chunk).replace("Σ", "σ").lower())]

    def merge(self, words: list[bytes]) -> list[list[int]]:
        """Ids of each word by the merge ranks alone."""
        if not words:
            return []
        joined = self.model.encode(
            [w.decode("latin-1").translate(self.letters) for w in words], is_pretokenized=True, add_special_tokens=False
        )
        counts = np.bincount(np.array(joined.word_ids, dtype=np.int64), minlength=len(words))
        ends = np.cumsum(counts).tolist()
        ids = joined.ids
        return [ids[a:b] for a, b in zip([0, *ends], ends)]


@cache
def merges(definition: str) -> Merges:
    return Merges(definition)


def compile_lexicon(entries: dict[bytes, list[int]]) -> np.ndarray:
    """The automaton of all words as one flat array of integers.

    States with equal continuations are shared. An edge stores how many words
    sort before those that run through it, so that the sum along a word's path
    is its number.
    """
    known: dict[tuple, int] = {}
    states: list[tuple[bool, list[tuple[int, int]]]] = []
    sizes: list[int] = []

    def settle(final: bool, edges: list[tuple[int, int]]) -> int:
        key = (final, *edges)
        if key not in known:
            known[key] = len(states)
            states.append((final, edges))
            sizes.append(final + sum(sizes[t] for _, t in edges))
        return known[key]

    ordered = sorted(w for w in entries if w)
    path: list[list] = [[False, []]]
    last = b""
    for word in ordered:
        shared = len(os.path.commonprefix([last, word]))
        while len(path) - 1 > shared:
            final, edges = path.pop()
            path[-1][1].append((last[len(path) - 1], settle(final, edges)))
        path.extend([False, []] for _ in word[shared:])
        path[-1][0] = True
        last = word
    while len(path) > 1:
        final, edges = path.pop()
        path[-1][1].append((last[len(path) - 1], settle(final, edges)))
    root = settle(*path[0])
    keys, targets, skips = [], [], []
    for state, (final, edges) in enumerate(states):
        before = int(final)
        for byte, target in edges:
            keys.append(state << 8 | byte)
            targets.append(target)
            skips.append(before)
            before += sizes[target]
    ids = [entries[w] for w in ordered]
    starts = np.concatenate([[0], np.cumsum([len(x) for x in ids])])
    flat = [n for x in ids for n in x]
    parts = [keys, targets, skips, [s[0] for s in states], starts, flat]
    return np.concatenate([[root], [len(p) for p in parts], *parts]).astype(np.int64)


class Lexicon:
    """Reads a compiled lexicon; all words of a batch walk it side by side."""

    def __init__(self, flat: np.ndarray) -> None:
        self.root = int(flat[0])
        ends = 7 + np.cumsum(flat[1:7])
        self.keys, self.targets, self.skips, self.final, self.starts, self.ids = (
            flat[end - size : end] for end, size in zip(ends, flat[1:7], strict=True)
        )

    def find(self, words: list[bytes]) -> list[list[int] | None]:
        """Ids of each word, or None where the lexicon lacks it."""
        if not words or not len(self.keys):
            return [None] * len(words)
        lengths = np.array([len(w) for w in words])
        data = np.frombuffer(b"".join(words), dtype=np.uint8)
        begin = np.cumsum(lengths) - lengths
        state, number = np.full(len(words), self.root), np.zeros(len(words), dtype=np.int64)
        alive = np.flatnonzero(lengths > 0)
        step = 0
        while len(alive):
            key = state[alive] << 8 | data[begin[alive] + step]
            edge = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            found = self.keys[edge] == key
            state[alive[~found]] = -1
            alive, edge = alive[found], edge[found]
            state[alive] = self.targets[edge]
            number[alive] += self.skips[edge]
            step += 1
            alive = alive[lengths[alive] > step]
        known = (state >= 0) & (lengths > 0)
        known[known] = self.final[state[known]] == 1
        return [
            self.ids[self.starts[n] : self.starts[n + 1]].tolist() if ok else None
            for n, ok in zip(number.tolist(), known.tolist(), strict=True)
        ]


def frequent_words(docs: DataFrame, definition: str, text: str = "text", limit: int = LEXICON_WORDS) -> list[bytes]:
    """The most frequent words over all texts, at most ``limit``; counts are merged before they are shuffled.

    Words are taken by whole steps of frequency, each step about a tenth above
    the next, so that only the chosen words and one row for each step leave the executors.
    """
    ship_package(docs.sparkSession)
    ensure_checkpoint_dir(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rules, seen = merges(shared.value), Counter()

        def flush() -> pa.RecordBatch:
            words: Counter[bytes] = Counter()
            for chunk, n in seen.items():
                for word in rules.words(chunk) if chunk not in rules.special else []:
                    words[word] += n
            seen.clear()
            return pa.RecordBatch.from_arrays([pa.array(list(words), pa.binary()), pa.array(list(words.values()), pa.int64())], ["word", "n"])

        for batch in batches:
            for value in batch.column(0).to_pylist():
                seen.update(rules.chunks(value or ""))
                if len(seen) > COUNTED_CHUNKS:
                    yield flush()
        yield flush()

    counts = docs.select(text).mapInArrow(count, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    stepped = counts.select("word", F.floor(8 * F.log2("n")).alias("step")).checkpoint()
    sizes = dict(stepped.groupBy("step").count().collect())
    steps = sorted(sizes, reverse=True)
    room = bisect_right(list(accumulate(sizes[s] for s in steps)), limit)
    return [bytes(r.word) for r in stepped.where(F.col("step").isin(steps[:room])).collect()]


def publish_lexicon(docs: DataFrame, definition: str, text: str = "text", limit: int = LEXICON_WORDS) -> str:
    """Compile the lexicon of ``docs`` and send its file to every executor; returns the file's name."""
    rules = merges(definition)
    words = frequent_words(docs, definition, text, limit)
    flat = compile_lexicon(dict(zip(words, rules.merge(words), strict=True)))
    name = f"lexicon-{uuid.uuid4().hex}.npy"
    path = os.path.join(tempfile.mkdtemp(prefix="lexicon-"), name)
    np.save(path, flat)
    docs.sparkSession.sparkContext.addFile(path)
    return name


class Numbers(dict):
    """Numbers keys in the order in which they are first asked for."""

    def __missing__(self, key: str) -> int:
        self[key] = n = len(self)
        return n


class Encoder:
    """Encodes texts in batches; keeps the results of the chunks seen first."""

    def __init__(self, rules: Merges, lexicon: Lexicon) -> None:
        self.rules, self.lexicon = rules, lexicon
        self.numbers = Numbers({token: k for k, token in enumerate(rules.special)})
        self.ids = pa.array([b"%d " % n for n in rules.special.values()], pa.large_binary())
        self.plain = pa.array([token.encode() + b" " for token in rules.special], pa.large_binary())

    def add(self, chunks: list[str]) -> None:
        """Encode new chunks: each word through the lexicon, or by merging where it is not there."""
        words = [self.rules.words(c) for c in chunks]
        unique = list(set().union(*words))
        found = self.lexicon.find(unique)
        rest = [k for k, ids in enumerate(found) if ids is None]
        for k, ids in zip(rest, self.rules.merge([unique[k] for k in rest]), strict=True):
            found[k] = ids
        known = dict(zip(unique, found, strict=True))
        tokens, ids, plain = self.rules.tokens, [], []
        for own in words:
            own_ids = [n for w in own for n in known[w]]
            ids.append("".join([f"{n} " for n in own_ids]))
            plain.append("".join([f"{tokens[n]} " for n in own_ids]))
        self.ids = pa.concat_arrays([self.ids, pa.array(ids, pa.large_string()).cast(pa.large_binary())])
        self.plain = pa.concat_arrays([self.plain, pa.array(plain, pa.large_string()).cast(pa.large_binary())])

    def encode(self, values: list[str | None]) -> list[tuple[bytes, bytes]]:
        """Decimal ids, and decoded text, of each value, both with a space after every token."""
        before = len(self.numbers)
        cut = [self.rules.chunks(v or "") for v in values]
        ends = np.cumsum([0, *map(len, cut)])
        picked = np.fromiter(map(self.numbers.__getitem__, chain.from_iterable(cut)), dtype=np.int64, count=int(ends[-1]))
        new = list(islice(reversed(self.numbers), len(self.numbers) - before))[::-1]
        if new:
            self.add(new)
        columns = []
        for table in (self.ids, self.plain):
            taken = table.take(pa.array(picked))  # its bytes stand in text order, so each text is one slice
            _, offsets, data = taken.buffers()
            stops = np.frombuffer(offsets, dtype=np.int64)[ends] if len(picked) else np.zeros(len(ends), dtype=np.int64)
            whole = memoryview(data) if data is not None else memoryview(b"")
            columns.append([whole[a:b].tobytes() for a, b in zip(stops[:-1].tolist(), stops[1:].tolist(), strict=True)])
        if len(self.numbers) > CACHED_CHUNKS:
            for chunk in new[max(0, CACHED_CHUNKS - before) :]:
                del self.numbers[chunk]
            self.ids, self.plain = self.ids[: len(self.numbers)], self.plain[: len(self.numbers)]
        return list(zip(*columns, strict=True))


@cache
def encoder(definition: str, lexicon: str) -> Encoder:
    return Encoder(merges(definition), Lexicon(np.load(SparkFiles.get(lexicon), mmap_mode="r")))


def encode_texts(
    docs: DataFrame, definition: str, text: str = "text", keep: list[str] | None = None, with_ids: bool = True
) -> DataFrame:
    """``docs`` with the token ids of each text and what they decode to.

    Adds ``n_tokens``, ``ids_sha256`` over the decimal ids with single spaces,
    ``decoded_sha256`` over the decoded text, and with ``with_ids`` the arrays'
    contents as ``ids`` and ``decoded``. ``definition`` is the tokenizer's JSON. A null
    text reads as empty and has no tokens; columns of these names are replaced.
    """
    lexicon = publish_lexicon(docs, definition, text)
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def run(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        column = batch.column(text)
        out = []
        for at in range(0, len(column), 500):
            out += encoder(shared.value, lexicon).encode(column[at : at + 500].to_pylist())
        made = {
            "n_tokens": pa.array([ids.count(b" ") for ids, _ in out], pa.int64()),
            "ids_sha256": pa.array([sha256(ids[:-1]).hexdigest() for ids, _ in out]),
            "decoded_sha256": pa.array([sha256(plain[:-1]).hexdigest() for _, plain in out]),
        }
        if with_ids:
            made["ids"] = pa.array([list(map(int, ids.split())) for ids, _ in out], pa.list_(pa.int32()))
            made["decoded"] = pa.array([plain[:-1].decode() for _, plain in out])
        return made

    added = "n_tokens bigint, ids_sha256 string, decoded_sha256 string" + ", ids array<int>, decoded string" * with_ids
    return append_columns(docs, run, added, keep)
