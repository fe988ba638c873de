"""Find secrets in texts with one deterministic automaton for all rules.

All rule expressions, with the fewest bytes a match needs, are compiled into
one minimal automaton. It reads every byte of a batch once, many text pieces side
by side. Pieces end only at bytes after which the automaton is always back at
its start, so no match crosses a cut. The few pieces that hold a match are
then walked with the automata of the single rules to get exact spans. So are
long stretches without a place to cut.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kegline.llm.automaton import Automaton, compile_rules
from kegline.llm.text import append_columns, texts

PIECE = 256
#: Tail bytes that the joint automaton counts after a head; more would only multiply its states.
COUNTED = 6
BATCH_BYTES = 1 << 23
#: Once fewer pieces than this are left to read, reading each on its own is faster than side by side.
FEW = 64


@dataclass(frozen=True)
class Rule:
    """A kind of secret: ``head`` then at least ``least`` bytes of ``tail``.

    Matches are leftmost, longest and do not overlap; one whose tail is
    shorter than ``least`` uses up its text but is not reported.
    """

    kind: str
    head: str
    tail: str
    least: int
    fold_case: bool = False


RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""", "[A-Za-z0-9+/_.=-]", 6, True),
    Rule("access", "AKIA", "[A-Z0-9]", 16),
    Rule("hex", "", "[0-9a-f]", 24),
    Rule("github", "gh[pousr]_", "[A-Za-z0-9]", 36),
    Rule("payment", "[rs]k_live_", "[A-Za-z0-9]", 20),
)


@dataclass(frozen=True)
class Walk:
    """An automaton as plain lists, for reading one byte after the other.

    States are multiplied by 256: ``moves[state + byte]`` is the next one.
    """

    moves: list[int]
    accepts: list[bool]
    dead: int

    @classmethod
    def of(cls, a: Automaton) -> Walk:
        stuck = [s for s in range(len(a.table)) if not a.accepts[s] and (a.table[s] == s).all()]
        return cls((a.table << 8).ravel().tolist(), a.accepts.tolist(), stuck[0] << 8 if stuck else -1)


@cache
def compiled(rules: tuple[Rule, ...]) -> tuple[Automaton, Walk, tuple[Walk, ...]]:
    """The searching automaton of all rules in both forms, and one anchored automaton for each rule."""
    needed = [f"{r.head}{r.tail}{{{min(r.least, COUNTED) if r.head else r.least}}}" for r in rules]
    joint = compile_rules([(x, r.fold_case) for x, r in zip(needed, rules, strict=True)], search=True)
    single = [compile_rules([(f"{r.head}{r.tail}+", r.fold_case)], search=False) for r in rules]
    return joint, Walk.of(joint), tuple(map(Walk.of, single))


def pieces(data: np.ndarray, bounds: np.ndarray, restart: np.ndarray) -> np.ndarray:
    """Cut points: every text bound, and restarting bytes at least ``PIECE`` apart."""
    whole = data[1:] & 0xC0 != 0x80  # the next byte begins a character
    safe = np.flatnonzero(restart[data[:-1]] & whole) + 1
    if len(safe):
        wanted = np.arange(PIECE, len(data), PIECE)
        found = np.searchsorted(safe, wanted)
        cuts = safe[found[found < len(safe)]]
        bounds = np.concatenate([bounds, cuts])
    return np.unique(bounds)


def flagged(data: np.ndarray, cuts: np.ndarray, joint: Automaton, walk: Walk) -> np.ndarray:
    """Which pieces between ``cuts`` hold a match, by one pass over all bytes."""
    starts, lengths = cuts[:-1], np.diff(cuts)
    order = np.argsort(-lengths, kind="stable")
    position, remaining = starts[order], lengths[order]
    table = (joint.table << 8).ravel()
    state = np.zeros(len(order), dtype=np.int32)
    together = int(remaining[FEW - 1]) if len(remaining) >= FEW else 0
    alive = np.searchsorted(-remaining, -np.arange(together), side="left")
    for step, n in enumerate(alive.tolist()):
        state[:n] = table.take(state[:n] + data.take(position[:n] + step))
    moves = walk.moves
    for k in np.flatnonzero(remaining[:FEW] > together).tolist():
        at = int(state[k])
        for byte in data[position[k] + together : position[k] + remaining[k]].tobytes():
            at = moves[at + byte]
        state[k] = at
    out = np.zeros(len(order), dtype=bool)
    out[order] = joint.accepts[state >> 8]
    return out


def spans(text: bytes, rule: Rule, anchored: Walk) -> list[tuple[int, int]]:
    """Byte spans of one rule in ``text``: leftmost, longest, not overlapping."""
    moves, accepts, dead = anchored.moves, anchored.accepts, anchored.dead
    found, after, n = [], 0, len(text)
    for begin in range(n):
        if begin < after or moves[text[begin]] == dead:
            continue
        state, end, tail = 0, -1, 0
        for at in range(begin, n):
            state = moves[state + text[at]]
            if state == dead:
                break
            if accepts[state >> 8]:
                end, tail = at + 1, tail + 1
        if tail >= rule.least:
            found.append((begin, end))
        after = max(after, end)
    return found


def scan_texts(values: list[bytes], rules: tuple[Rule, ...] = RULES) -> list[list[tuple[str, int, int]]]:
    """``(kind, start, end)`` of every secret in each text, in code points, by start then rule order."""
    joint, walk, single = compiled(rules)
    restart = ((joint.table == 0) | joint.accepts[:, None]).all(axis=0)
    out: list[list[tuple[str, int, int]]] = [[] for _ in values]
    at = 0
    while at < len(values):
        stop, size = at, 0
        while stop < len(values) and (stop == at or size + len(values[stop]) <= BATCH_BYTES):
            size += len(values[stop])
            stop += 1
        data = np.frombuffer(b"".join(values[at:stop]), dtype=np.uint8)
        bounds = np.concatenate([[0], np.cumsum([len(v) for v in values[at:stop]])])
        cuts = pieces(data, bounds, restart)
        for k in np.flatnonzero(flagged(data, cuts, joint, walk)).tolist():
            row = int(np.searchsorted(bounds, cuts[k], side="right")) - 1
            begin = int(cuts[k] - bounds[row])
            text = values[at + row]
            piece = text[begin : int(cuts[k + 1] - bounds[row])]
            shift = len(text[:begin].decode("utf-8", "replace"))
            for n, rule in enumerate(rules):
                for a, b in spans(piece, rule, single[n]):
                    first = shift + len(piece[:a].decode("utf-8", "replace"))
                    out[at + row].append((n, first, first + b - a))
        at = stop
    return [[(rules[n].kind, a, b) for n, a, b in sorted(found, key=lambda x: (x[1], x[0]))] for found in out]


def find_secrets(
    docs: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES, keep: list[str] | None = None
) -> DataFrame:
    """``docs`` with a column ``secrets``: an array of ``(kind, start, end)`` for each text.

    Offsets count code points, the end exclusive. Null and empty texts have an
    empty array, repeated rows are scanned each on its own, an empty table
    gives an empty table. An existing column ``secrets`` is replaced. With
    ``keep`` only those columns come along.
    """
    item = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])

    def scan(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        found = scan_texts(texts(batch.column(text)), rules)
        return {"secrets": pa.array([[{"kind": k, "start": a, "end": b} for k, a, b in x] for x in found], pa.list_(item))}

    return append_columns(docs, scan, "secrets array<struct<kind:string,start:int,end:int>>", keep)


def redact(found: DataFrame, text: str = "text") -> DataFrame:
    """Replace every span of ``secrets`` in ``text`` with ``[kind]`` and drop the spans.

    Overlapping spans are replaced together, under the kind that starts first.
    """
    joined = F.aggregate(
        "secrets",
        F.struct(F.lit("").alias("out"), F.lit(0).alias("at")),
        lambda acc, s: F.when(s["start"] < acc["at"], F.struct(acc["out"].alias("out"), F.greatest(acc["at"], s["end"]).alias("at")))
        .otherwise(F.struct(
            F.concat(acc["out"], F.substr(F.col(text), acc["at"] + 1, s["start"] - acc["at"]), F.lit("["), s["kind"], F.lit("]")).alias("out"),
            s["end"].alias("at"),
        )),
        lambda acc: F.concat(acc["out"], F.substr(F.col(text), acc["at"] + 1)),
    )
    return found.withColumn(text, F.when(F.size("secrets") > 0, joined).otherwise(F.col(text))).drop("secrets")
