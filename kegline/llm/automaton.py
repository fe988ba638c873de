"""Compile several regular expressions into one minimal deterministic automaton over bytes.

The supported syntax is the regular core: literals, ``\\xHH`` and other
escapes, classes, groups, ``|``, ``?``, ``*``, ``+`` and ``{m}``, ``{m,}``,
``{m,n}``.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np


@dataclass
class Fragments:
    """Nondeterministic automaton: byte moves and empty moves of each state."""

    moves: list[tuple[frozenset[int], int] | None] = field(default_factory=list)
    empty: list[list[int]] = field(default_factory=list)

    def state(self) -> int:
        self.moves.append(None)
        self.empty.append([])
        return len(self.moves) - 1


class Pattern:
    """Recursive-descent reader of one expression into a :class:`Fragments` graph."""

    def __init__(self, source: str, graph: Fragments, fold_case: bool) -> None:
        self.source, self.at, self.graph, self.fold = source, 0, graph, fold_case

    def peek(self) -> str:
        return self.source[self.at : self.at + 1]

    def take(self) -> str:
        self.at += 1
        return self.source[self.at - 1]

    def choice(self, start: int) -> int:
        """Read alternatives from ``start``; return their common end."""
        end = self.graph.state()
        while True:
            branch = self.graph.state()
            self.graph.empty[start].append(branch)
            self.graph.empty[self.sequence(branch)].append(end)
            if self.peek() != "|":
                return end
            self.take()

    def sequence(self, state: int) -> int:
        while self.peek() and self.peek() not in "|)":
            begin = self.at
            self.atom(self.graph.state())
            low, high = self.repeat()
            resume = self.at
            for _ in range(low):
                state = self.again(begin, state)
            if high is None:
                loop = self.graph.state()
                self.graph.empty[state].append(loop)
                self.graph.empty[self.again(begin, loop)].append(loop)
                state = loop
            else:
                ends = [state]
                for _ in range(high - low):
                    state = self.again(begin, state)
                    ends.append(state)
                for end in ends[:-1]:
                    self.graph.empty[end].append(state)
            self.at = resume
        return state

    def again(self, begin: int, state: int) -> int:
        self.at = begin
        return self.atom(state)

    def repeat(self) -> tuple[int, int | None]:
        sign = self.peek()
        if sign and sign in "?*+":
            self.take()
            return {"?": (0, 1), "*": (0, None), "+": (1, None)}[sign]
        if sign == "{":
            close = self.source.index("}", self.at)
            low, comma, high = self.source[self.at + 1 : close].partition(",")
            self.at = close + 1
            return int(low), (int(high) if high else None) if comma else int(low)
        return 1, 1

    def atom(self, state: int) -> int:
        sign = self.take()
        if sign == "(":
            end = self.choice(state)
            self.take()
            return end
        if sign == "[":
            allowed = self.members()
        elif sign == ".":
            allowed = set(range(256)) - {10}
        else:
            allowed = {self.escaped() if sign == "\\" else ord(sign)}
        if self.fold:
            allowed |= {b ^ 32 for b in allowed if 65 <= b & ~32 <= 90}
        end = self.graph.state()
        step = self.graph.state()
        self.graph.empty[state].append(step)
        self.graph.moves[step] = (frozenset(allowed), end)
        return end

    def escaped(self) -> int:
        sign = self.take()
        if sign == "x":
            self.at += 2
            return int(self.source[self.at - 2 : self.at], 16)
        return {"n": 10, "t": 9, "r": 13}.get(sign, ord(sign))

    def members(self) -> set[int]:
        negated = self.peek() == "^"
        self.at += negated
        found: set[int] = set()
        while self.peek() != "]":
            sign = self.take()
            low = self.escaped() if sign == "\\" else ord(sign)
            high = low
            if self.peek() == "-" and self.source[self.at + 1] != "]":
                self.take()
                sign = self.take()
                high = self.escaped() if sign == "\\" else ord(sign)
            found |= set(range(low, high + 1))
        self.take()
        return set(range(256)) - found if negated else found


@dataclass(frozen=True)
class Automaton:
    """``table[state, byte]`` is the next state; ``accepts[state]`` says whether a match ends there."""

    table: np.ndarray
    accepts: np.ndarray


def compile_rules(rules: list[tuple[str, bool]], search: bool) -> Automaton:
    """Subset construction over all ``(expression, fold_case)`` rules, then minimisation.

    With ``search`` a match may begin at any byte, and the first match found
    leads to a final state that is never left. State 0 is the start.
    """
    graph = Fragments()
    start = graph.state()
    finals = set()
    for source, fold in rules:
        begin = graph.state()
        graph.empty[start].append(begin)
        finals.add(Pattern(source, graph, fold).choice(begin))

    def closure(states: set[int]) -> frozenset[int]:
        stack, seen = list(states), set(states)
        while stack:
            for other in graph.empty[stack.pop()]:
                if other not in seen:
                    seen.add(other)
                    stack.append(other)
        return frozenset(s for s in seen if graph.moves[s] or s in finals)

    first = closure({start})
    distinct = {allowed for allowed, _ in filter(None, graph.moves)}
    signature = [tuple(b in allowed for allowed in distinct) for b in range(256)]
    classes = {s: k for k, s in enumerate(dict.fromkeys(signature))}
    kind = np.array([classes[s] for s in signature])
    sample = [int(np.flatnonzero(kind == k)[0]) for k in range(len(classes))]
    number, todo, rows, accepts = {first: 0}, [first], [], []
    for states in todo:
        done = bool(states & finals)
        accepts.append(done)
        row = []
        for byte in sample:
            if search and done:
                row.append(number[states])
                continue
            moved = {m[1] for s in states if (m := graph.moves[s]) and byte in m[0]}
            target = closure(moved) | first if search else closure(moved)
            if search and target & finals:
                target = frozenset(finals)
            if target not in number:
                number[target] = len(number)
                todo.append(target)
            row.append(number[target])
        rows.append(row)
    table = np.array(rows)
    block = np.array(accepts, dtype=np.int64)
    while True:
        _, refined = np.unique(np.column_stack([block, block[table]]), axis=0, return_inverse=True)
        refined = refined.ravel()
        if refined.max() == block.max():
            break
        block = refined
    order = {b: k for k, b in enumerate(dict.fromkeys(block.tolist()))}
    merged = np.array([order[b] for b in block.tolist()])
    member = np.array([int(np.flatnonzero(merged == k)[0]) for k in range(len(order))])
    return Automaton(merged[table[member]][:, kind].astype(np.int32), np.array(accepts)[member])
