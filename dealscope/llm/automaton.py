"""Deterministic automata over bytes from small regular expressions.

Supported: literals, ``\\xHH`` and escaped characters, ``.``, ``[...]`` with ranges and
``^``, groups, ``|``, and the repeats ``? * + {m} {m,} {m,n}``.  Patterns are ASCII.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

import numpy as np


@dataclass
class Net:
    """A non-deterministic automaton: ``steps[s]`` has (bytes, next), ``free[s]`` states reached for nothing."""

    steps: list[list[tuple[frozenset[int], int]]] = field(default_factory=list)
    free: list[set[int]] = field(default_factory=list)

    def state(self) -> int:
        self.steps.append([])
        self.free.append(set())
        return len(self.steps) - 1

    def reversed(self) -> Net:
        back = Net([[] for _ in self.steps], [set() for _ in self.free])
        for at, steps in enumerate(self.steps):
            for chars, to in steps:
                back.steps[to].append((chars, at))
            for to in self.free[at]:
                back.free[to].add(at)
        return back

    def closure(self, states) -> frozenset[int]:
        seen, open_ = set(states), list(states)
        while open_:
            for to in self.free[open_.pop()] - seen:
                seen.add(to)
                open_.append(to)
        return frozenset(seen)


Part = Callable[[Net], tuple[int, int]]


class _Pattern:
    """Reads a pattern.  Each method returns a function that adds its part to a net, as (first, last) state."""

    def __init__(self, pattern: str):
        self.text, self.at = pattern, 0

    def choice(self) -> Part:
        options = [self.sequence()]
        while self.text[self.at:self.at + 1] == "|":
            self.at += 1
            options.append(self.sequence())

        def add(net: Net) -> tuple[int, int]:
            first, last = net.state(), net.state()
            for a, b in (option(net) for option in options):
                net.free[first].add(a)
                net.free[b].add(last)
            return first, last

        return add

    def sequence(self) -> Part:
        parts = []
        while self.at < len(self.text) and self.text[self.at] not in "|)":
            parts.append(self.repeated(self.atom()))

        def add(net: Net) -> tuple[int, int]:
            first = last = net.state()
            for a, b in (part(net) for part in parts):
                net.free[last].add(a)
                last = b
            return first, last

        return add

    def repeated(self, part: Part) -> Part:
        sign = self.text[self.at:self.at + 1]
        if not sign or sign not in "?*+{":
            return part
        if sign == "{":
            close = self.text.index("}", self.at)
            least, comma, most = self.text[self.at + 1:close].partition(",")
            low, high = int(least), int(most or -1) if comma else int(least)
            self.at = close + 1
        else:
            low, high = {"?": (0, 1), "*": (0, -1), "+": (1, -1)}[sign]
            self.at += 1

        def add(net: Net) -> tuple[int, int]:
            first = last = net.state()
            end = net.state()
            for n in range(max(low, high, 1)):
                if n >= low:
                    net.free[last].add(end)
                a, b = part(net)
                net.free[last].add(a)
                last = b
            if high < 0:
                net.free[b].add(a)
            net.free[last].add(end)
            return first, end

        return add

    def atom(self) -> Part:
        sign = self.text[self.at]
        if sign == "(":
            self.at += 3 if self.text.startswith("(?:", self.at) else 1
            found = self.choice()
            self.at += 1
            return found
        if sign == ".":
            self.at += 1
            chars = frozenset(range(256))
        else:
            chars = self.char_class() if sign == "[" else frozenset([self.char()])

        def add(net: Net) -> tuple[int, int]:
            first, last = net.state(), net.state()
            net.steps[first].append((chars, last))
            return first, last

        return add

    def char(self) -> int:
        if self.text[self.at] != "\\":
            self.at += 1
            return ord(self.text[self.at - 1])
        if self.text[self.at + 1] == "x":
            self.at += 4
            return int(self.text[self.at - 2:self.at], 16)
        self.at += 2
        return ord(self.text[self.at - 1])

    def char_class(self) -> frozenset[int]:
        self.at += 1
        negated = self.text[self.at] == "^"
        self.at += negated
        chars: set[int] = set()
        while self.text[self.at] != "]":
            low = high = self.char()
            if self.text[self.at] == "-" and self.text[self.at + 1] != "]":
                self.at += 1
                high = self.char()
            chars.update(range(low, high + 1))
        self.at += 1
        return frozenset(range(256)) - chars if negated else frozenset(chars)


@dataclass
class Automaton:
    """``table[state + byte]`` is the next state; states are multiples of 256 and start at ``start``.

    States from ``marked`` on have labels, and ``labels[state // 256]`` lists them.
    """

    table: list[int]
    start: int
    marked: int
    labels: list[tuple[int, ...]]


def determinise(net: Net, starts: set[int], goals: dict[int, int], anywhere: bool) -> Automaton:
    """Subset construction and minimisation; ``goals`` maps states to labels.

    With ``anywhere`` a match may begin at every byte, so the automaton searches.
    """
    edges = sorted({chars for steps in net.steps for chars, _ in steps}, key=sorted)
    # Bytes that no edge tells apart share a column.
    kinds: dict[tuple[bool, ...], int] = {}
    column = np.array([kinds.setdefault(tuple(b in chars for chars in edges), len(kinds)) for b in range(256)])
    example = [int(np.flatnonzero(column == c)[0]) for c in range(len(kinds))]
    begin = net.closure(starts)
    numbers, sets, rows = {begin: 0}, [begin], []
    while len(rows) < len(sets):
        states, row = sets[len(rows)], []
        for byte in example:
            to = {t for s in states for chars, t in net.steps[s] if byte in chars}
            reached = net.closure(to | starts if anywhere else to)
            if reached not in numbers:
                numbers[reached] = len(sets)
                sets.append(reached)
            row.append(numbers[reached])
        rows.append(row)
    moves = np.array(rows)
    labels = [tuple(sorted({goals[s] for s in states if s in goals})) for states in sets]
    # States are equal if their labels are and all their moves lead to equal states.
    groups = np.unique(np.array([hash(x) for x in labels]), return_inverse=True)[1]
    while True:
        signature = np.column_stack([groups, groups[moves]])
        refined = np.unique(signature, axis=0, return_inverse=True)[1].reshape(-1)
        if refined.max() == groups.max():
            break
        groups = refined
    kept = [int(np.flatnonzero(groups == g)[0]) for g in range(groups.max() + 1)]
    order = sorted(range(len(kept)), key=lambda g: (bool(labels[kept[g]]), g))
    place = np.argsort(order)
    table = place[groups[moves[[kept[g] for g in order]]]][:, column] * 256
    marked = sum(not labels[k] for k in kept) * 256
    return Automaton(table.reshape(-1).tolist(), int(place[groups[0]]) * 256, marked, [labels[kept[g]] for g in order])


def matcher(pattern: str) -> Automaton:
    """An automaton that follows ``pattern`` from its first byte."""
    net = Net()
    first, last = _Pattern(pattern).choice()(net)
    return determinise(net, {first}, {last: 0}, anywhere=False)


def start_finder(patterns: list[str]) -> Automaton:
    """One automaton for all patterns that reads text backwards.

    After reading the byte at position i, its labels are the patterns that match some
    text beginning at i.
    """
    net = Net()
    ends = [_Pattern(p).choice()(net) for p in patterns]
    return determinise(net.reversed(), {last for _, last in ends}, {first: i for i, (first, _) in enumerate(ends)}, True)


def longest(automaton: Automaton, data: bytes, start: int) -> int:
    """Where the longest match from ``start`` ends, or -1."""
    table, marked, state = automaton.table, automaton.marked, automaton.start
    end = start if state >= marked else -1
    for at in range(start, len(data)):
        before, state = state, table[state + data[at]]
        if state >= marked:
            end = at + 1
        elif state == before and table[state:state + 256].count(state) == 256:
            break
    return end
