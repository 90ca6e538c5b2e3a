"""Deterministic byte automata for sets of regular expressions.

A rule is compiled to a nondeterministic automaton, by subset construction to a deterministic
one, and by partition refinement to the smallest. Patterns are over bytes and know literals,
escapes, classes, groups, alternation and the repeats ``? * + {n} {n,} {n,m}``.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np

ANY = frozenset(range(256))


class _Parser:
    """Builds a tree of ``("set", bytes)``, ``("seq", parts)``, ``("or", parts)`` and
    ``("repeat", part, least, most)``; ``most`` is None where it is open."""

    def __init__(self, pattern: str):
        self.s, self.i = pattern, 0

    def peek(self) -> str:
        return self.s[self.i : self.i + 1]

    def take(self) -> str:
        self.i += 1
        return self.s[self.i - 1]

    def alternatives(self) -> tuple:
        parts = [self.sequence()]
        while self.peek() == "|":
            self.take()
            parts.append(self.sequence())
        return ("or", parts) if len(parts) > 1 else parts[0]

    def sequence(self) -> tuple:
        parts = []
        while self.peek() not in ("", "|", ")"):
            part = self.atom()
            while (m := re.compile(r"[?*+]|\{(\d+)(,?)(\d*)\}").match(self.s, self.i)) is not None:
                self.i = m.end()
                least, most = {"?": (0, 1), "*": (0, None), "+": (1, None)}.get(m[0], (0, 0))
                if m[1]:
                    least, most = int(m[1]), int(m[3]) if m[3] else None if m[2] else int(m[1])
                part = ("repeat", part, least, most)
            parts.append(part)
        return ("seq", parts)

    def atom(self) -> tuple:
        c = self.take()
        if c == "(":
            inner = self.alternatives()
            if self.peek() != ")":
                raise ValueError(f"unclosed group in {self.s}")
            self.take()
            return inner
        if c == "[":
            return ("set", self.byte_class())
        if c == ".":
            return ("set", ANY - {10})
        return ("set", frozenset(self.escaped() if c == "\\" else c.encode()))

    def escaped(self) -> bytes:
        c = self.take()
        if c == "x":
            self.i += 2
            return bytes([int(self.s[self.i - 2 : self.i], 16)])
        return {"n": b"\n", "r": b"\r", "t": b"\t"}.get(c, c.encode())

    def byte_class(self) -> frozenset:
        negated, found = self.peek() == "^", set()
        self.i += negated
        while (c := self.take()) != "]":
            low = self.escaped()[0] if c == "\\" else ord(c)
            high = low
            if self.peek() == "-" and self.s[self.i + 1] != "]":
                self.take()
                c = self.take()
                high = self.escaped()[0] if c == "\\" else ord(c)
            found.update(range(low, high + 1))
        return ANY - found if negated else frozenset(found)


class _Graph:
    """Nondeterministic automaton: silent steps and steps over a byte set."""

    def __init__(self):
        self.silent: list[list[int]] = []
        self.steps: list[list[tuple[frozenset, int]]] = []

    def node(self) -> int:
        self.silent.append([])
        self.steps.append([])
        return len(self.silent) - 1

    def add(self, tree: tuple, start: int, backwards: bool) -> int:
        """Append ``tree`` after ``start``; returns the node where it ends."""
        kind, parts = tree[:2]
        if kind == "set":
            end = self.node()
            self.steps[start].append((parts, end))
            return end
        if kind == "seq":
            for part in reversed(parts) if backwards else parts:
                start = self.add(part, start, backwards)
            return start
        if kind == "or":
            end = self.node()
            for part in parts:
                self.silent[self.add(part, start, backwards)].append(end)
            return end
        _, part, least, most = tree
        for _ in range(least):
            start = self.add(part, start, backwards)
        end = self.node()
        self.silent[start].append(end)
        if most is None:
            again = self.add(part, end, backwards)
            self.silent[again].append(end)
            return end
        for _ in range(most - least):
            start = self.add(part, start, backwards)
            self.silent[start].append(end)
        return end

    def reach(self, nodes: set[int]) -> frozenset[int]:
        todo, seen = list(nodes), set(nodes)
        while todo:
            for n in self.silent[todo.pop()]:
                if n not in seen:
                    seen.add(n)
                    todo.append(n)
        return frozenset(seen)


@dataclass(frozen=True)
class Automaton:
    """``moves[state * 256 + byte]`` is the next state times 256. ``accepts`` maps such a state
    to the numbers of the patterns that end there; accepting states have the highest numbers,
    from ``first_accepting`` on. The start is ``start``; ``dead`` never accepts again."""

    moves: list[int]
    start: int
    first_accepting: int
    accepts: dict[int, tuple[int, ...]]
    dead: int


def compile_patterns(patterns: list[str], backwards: bool = False, anywhere: bool = False) -> Automaton:
    """The smallest automaton for all ``patterns`` together.

    ``backwards`` reads texts from their end. ``anywhere`` lets a match begin at every byte.
    """
    graph = _Graph()
    start, ends = graph.node(), {}
    if anywhere:
        graph.steps[start].append((ANY, start))
    for number, pattern in enumerate(patterns):
        parser = _Parser(pattern)
        tree = parser.alternatives()
        if parser.i != len(pattern):
            raise ValueError(f"unbalanced group in {pattern}")
        first = graph.node()
        graph.silent[start].append(first)
        ends[graph.add(tree, first, backwards)] = number

    # Bytes that no pattern tells apart share one column.
    sets = sorted({s for steps in graph.steps for s, _ in steps}, key=sorted)
    kinds: dict[tuple, int] = {}
    kind_of = [kinds.setdefault(tuple(b in s for s in sets), len(kinds)) for b in range(256)]
    sample = [kind_of.index(k) for k in range(len(kinds))]

    states = {graph.reach({start}): 0}
    table: list[list[int]] = []
    for nodes in (order := list(states)):
        row = []
        for byte in sample:
            to = graph.reach({n for node in nodes for s, n in graph.steps[node] if byte in s})
            if to not in states:
                states[to] = len(states)
                order.append(to)
            row.append(states[to])
        table.append(row)
    found = [tuple(sorted(ends[n] for n in nodes if n in ends)) for nodes in order]
    return _smallest(np.array(table), found, np.array(kind_of))


def _smallest(table: np.ndarray, found: list[tuple[int, ...]], kind_of: np.ndarray) -> Automaton:
    """Merge states that no text tells apart, by refining the split into equal accept sets."""
    names = {x: i for i, x in enumerate(sorted(set(found)))}  # the empty set sorts first
    part = np.array([names[x] for x in found])
    while True:
        _, finer = np.unique(np.column_stack([part, part[table]]), axis=0, return_inverse=True)
        finer = finer.reshape(-1)
        if finer.max() == part.max():
            break
        part = finer
    count = int(part.max()) + 1
    accepts = {int(p): found[i] for i, p in enumerate(part) if found[i]}
    rank = {p: i for i, p in enumerate(sorted(range(count), key=lambda p: (p in accepts, p)))}
    moves = np.zeros((count, 256), np.int64)
    for i, p in enumerate(part):
        moves[rank[int(p)]] = [rank[int(q)] * 256 for q in part[table[i]][kind_of]]
    own = np.arange(count) * 256
    dead = next((int(s) for s in own if (moves[s // 256] == s).all() and s // 256 < count - len(accepts)), -1)
    number = {int(s): int(s) for s in own}  # one object for each state keeps the table in the processor's cache
    return Automaton([number[s] for s in moves.reshape(-1).tolist()], rank[int(part[0])] * 256, (count - len(accepts)) * 256,
                     {rank[p] * 256: x for p, x in accepts.items()}, dead)


def match_starts(automaton: Automaton, data: bytes) -> list[tuple[int, int]]:
    """``(start, pattern)`` of every place where a pattern matches, from the last to the first.

    ``automaton`` must be compiled backwards and anywhere; ``data`` is read once.
    """
    state, moves, limit, found = automaton.start, automaton.moves, automaton.first_accepting, []
    place = len(data)
    for byte in reversed(data):
        place -= 1
        state = moves[state + byte]
        if state >= limit:
            found += [(place, pattern) for pattern in automaton.accepts[state]]
    return found


def longest_match(automaton: Automaton, data: bytes, start: int) -> int:
    """End of the longest match that begins at ``start``; -1 if none does."""
    state, moves, end = automaton.start, automaton.moves, -1
    for place in range(start, len(data)):
        state = moves[state + data[place]]
        if state >= automaton.first_accepting:
            end = place + 1
        elif state == automaton.dead:
            break
    return end
