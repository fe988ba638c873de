"""Find licence notices in texts with a generalised suffix automaton of licence words.

The automaton holds every word sequence that occurs in any template. A text is
streamed through it once, which gives at each word the longest template
passage that ends there. Long passages of one template that follow each other
in order are chained, and a template covered well enough labels the text.
"""

from __future__ import annotations

from collections import deque
from dataclasses import dataclass, field
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from kegline.llm.text import append_columns, texts

#: Words are runs of digits, letters and characters beyond ASCII, with A-Z lower-cased.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)

#: Names whose every occurrence labels a text.
PHRASES = (("mit license", "mit"), ("apache license", "apache"), ("general public license", "gpl"))

#: Usual wording of licence notices, with the label each one gives.
TEMPLATES = (
    ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
     "associated documentation files, to deal in the Software without restriction, including without limitation "
     "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software", "mit"),
    ("Released under the MIT License", "mit"),
    ("Licensed under the Apache License, Version 2.0; you may not use this file except in compliance with the "
     "License. You may obtain a copy of the License at", "apache"),
    ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
     "Public License as published by the Free Software Foundation, either version 3 of the License, or any later "
     "version", "gpl"),
    ("This work is licensed under the GNU General Public License", "gpl"),
    ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
     "the following conditions are met", "bsd"),
    ("This Source Code Form is subject to the terms of the Mozilla Public License", "mpl"),
    ("Licensed under CC BY 4.0", "cc-by"),
    ("Licensed under CC BY-SA 4.0", "cc-by-sa"),
    ("Licensed under CC BY-NC 4.0", "cc-by-nc"),
    ("This work is licensed under a Creative Commons Attribution 4.0 International License", "cc-by"),
    ("All rights reserved", "proprietary"),
    ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
     "granted, provided that the above copyright notice and this permission notice appear in all copies", "isc"),
    ("This program and the accompanying materials are made available under the terms of the Eclipse Public License "
     "2.0 which is available at", "epl"),
)


@dataclass
class SuffixAutomaton:
    """Every word sequence of the templates; ``ends`` has the places where a state's sequences end."""

    moves: list[dict[int, int]] = field(default_factory=lambda: [{}])
    link: list[int] = field(default_factory=lambda: [-1])
    length: list[int] = field(default_factory=lambda: [0])
    ends: list[set[tuple[int, int]]] = field(default_factory=lambda: [set()])

    def add(self, template: int, words: list[int]) -> None:
        last = 0
        for place, word in enumerate(words):
            last = self._extend(last, word)
            state = last
            while state > 0:
                self.ends[state].add((template, place + 1))
                state = self.link[state]

    def _new(self, moves: dict[int, int], link: int, length: int, ends: set[tuple[int, int]]) -> int:
        self.moves.append(moves)
        self.link.append(link)
        self.length.append(length)
        self.ends.append(ends)
        return len(self.moves) - 1

    def _split(self, state: int, word: int) -> int:
        """The state for ``word`` after ``state``, made exact when the present one also has longer sequences."""
        target = self.moves[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._new(dict(self.moves[target]), self.link[target], self.length[state] + 1, set(self.ends[target]))
        self.link[target] = copy
        while state >= 0 and self.moves[state].get(word) == target:
            self.moves[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: int) -> int:
        if word in self.moves[last]:
            return self._split(last, word)
        made = self._new({}, 0, self.length[last] + 1, set())
        while last >= 0 and word not in self.moves[last]:
            self.moves[last][word] = made
            last = self.link[last]
        if last >= 0:
            self.link[made] = self._split(last, word)
        return made

    def whole(self, lengths: list[int]) -> list[list[int]]:
        """For each state, which templates among the first ``lengths`` its sequences end with as a whole."""
        out: list[list[int]] = [[] for _ in self.moves]
        for state in sorted(range(1, len(self.moves)), key=self.length.__getitem__):
            own = [
                t for t, stop in self.ends[state]
                if t < len(lengths) and stop == lengths[t] and self.length[self.link[state]] < stop <= self.length[state]
            ]
            out[state] = sorted({*out[self.link[state]], *own})
        return out

    def longest(self, words: list[int]) -> list[tuple[int, int]]:
        """Matching statistics: after each word the state and the length of the longest known passage."""
        out, state, size = [], 0, 0
        for word in words:
            while state and word not in self.moves[state]:
                state = self.link[state]
                size = self.length[state]
            if word in self.moves[state]:
                state = self.moves[state][word]
                size += 1
            out.append((state, size))
        return out


@dataclass(frozen=True)
class Matcher:
    """Templates compiled for scanning."""

    vocabulary: dict[bytes, int]
    automaton: SuffixAutomaton
    templates: list[tuple[int, str]]
    phrases: int
    phrase_ends: list[list[int]]
    least: int
    coverage: float

    def scan(self, text: bytes) -> dict:
        """Word count, phrase places, covered spans, labels and the best coverage of one text."""
        words = text.translate(WORD_BYTES).split()
        known = np.fromiter(map(self.vocabulary.get, words, _zeros()), dtype=np.int32, count=len(words))
        change = np.flatnonzero(np.diff(known != 0, prepend=False, append=False))
        runs = [(a, b) for a, b in zip(change[::2].tolist(), change[1::2].tolist(), strict=True) if b - a >= self.least]
        places: list[tuple[int, int]] = []
        passages: dict[int, list[tuple[int, int, int]]] = {}
        for begin, end in runs:
            stats = self.automaton.longest(known[begin:end].tolist())
            for at, (state, size) in enumerate(stats):
                for phrase in self.phrase_ends[state]:
                    length = self.templates[phrase][0]
                    if size >= length:
                        places.append((begin + at + 1 - length, phrase))
                over = at + 1 == len(stats) or stats[at + 1][1] <= size
                if over and size >= self.least:
                    for template, stop in self.automaton.ends[state]:
                        if template >= self.phrases:
                            passages.setdefault(template, []).append((begin + at + 1 - size, stop - size, size))
        spans = []
        for template, found in passages.items():
            length, label = self.templates[template]
            covered, first, last = chain(found, length)
            if covered >= self.coverage * length:
                spans.append((label, first, last, covered / length))
        base = {self.templates[t][1] for _, t in places}
        starts = [p for p, _ in places]
        return {
            "n_words": len(words), "n_base": len(places),
            "first_word": min(starts, default=None), "last_word": max(starts, default=None),
            "base_labels": sorted(base), "labels": sorted(base | {s[0] for s in spans}),
            "spans": [{"label": s[0], "start": s[1], "end": s[2]} for s in sorted(spans, key=lambda s: s[1:])],
            "score": 1.0 if places else min(1.0, max((s[3] for s in spans), default=0.0)),
        }


def _zeros():
    while True:
        yield 0


def chain(passages: list[tuple[int, int, int]], length: int) -> tuple[int, int, int]:
    """The best covered run of passages in template order: ``(words covered, first word, word after the last)``.

    Each passage is ``(text start, template start, words)``. The next one of a
    chain starts where the one before has ended or later, in the text and in the
    template, and within one template length in the text. Each passage extends the chain
    that covers most among those it can follow, which lie in a window of two template lengths.
    """
    best = (0, 0, 0)
    recent: deque[tuple[int, int, int, int, int]] = deque()  # text start, text end, template end, covered, first word
    for start, place, size in sorted(passages):
        while recent and recent[0][0] < start - 2 * length:
            recent.popleft()
        covered, first = max(
            ((c, -f) for _, end, stop, c, f in recent if stop <= place and end <= start <= end + length), default=(0, -start)
        )
        covered, first = covered + size, -first
        recent.append((start, start + size, place + size, covered, first))
        best = max(best, (covered, first, start + size))
    return best


@cache
def matcher(
    phrases: tuple[tuple[str, str], ...] = PHRASES,
    templates: tuple[tuple[str, str], ...] = TEMPLATES,
    least: int = 2,
    coverage: float = 0.8,
) -> Matcher:
    """Compile phrases and templates; ``least`` words make a passage, ``coverage`` of a template a label."""
    vocabulary: dict[bytes, int] = {}
    automaton, sizes = SuffixAutomaton(), []
    for n, (text, label) in enumerate((*phrases, *templates)):
        words = [vocabulary.setdefault(w, len(vocabulary) + 1) for w in text.encode().translate(WORD_BYTES).split()]
        automaton.add(n, words)
        sizes.append((len(words), label))
    ends = automaton.whole([n for n, _ in sizes[: len(phrases)]])
    return Matcher(vocabulary, automaton, sizes, len(phrases), ends, least, coverage)


ADDED = (
    "n_words bigint, n_base bigint, first_word bigint, last_word bigint, base_labels array<string>, "
    "labels array<string>, spans array<struct<label:string,start:bigint,end:bigint>>, score double"
)


def find_licenses(
    docs: DataFrame, text: str = "text", keep: list[str] | None = None, phrases: tuple[tuple[str, str], ...] = PHRASES,
    templates: tuple[tuple[str, str], ...] = TEMPLATES,
) -> DataFrame:
    """``docs`` with the licence phrases, covered template spans and labels of each text.

    ``phrases`` label a text wherever they occur, ``templates`` where most of their words do; both are pairs
    of wording and label. Spans count words from 0, the end exclusive. A null text reads as empty:
    no words, no labels, score 0. Repeated rows are scanned each on its own and
    existing columns of the added names are replaced. An empty table gives no rows.
    """
    span = pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
    types = {"base_labels": pa.list_(pa.string()), "labels": pa.list_(pa.string()), "spans": pa.list_(span), "score": pa.float64()}

    def scan(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        found = [matcher(phrases, templates).scan(t) for t in texts(batch.column(text))]
        return {n: pa.array([f[n] for f in found], types.get(n, pa.int64())) for n in found[0]}

    return append_columns(docs, scan, ADDED, keep)
