"""Compile a set of regular expressions into one minimal deterministic automaton.

Each rule is turned into a nondeterministic automaton, the rules together into
one deterministic automaton by subset construction, and that is minimised. Its
state after each byte tells which rules have a match ending there, so a single
pass over the bytes finds the leftmost longest matches of every rule.

Rules use literals, sets, groups, alternatives and greedy repeats. A match must
have two bytes or more, and once a rule matches, each further byte must either
lengthen the match or end it; ``compile_rules`` refuses other rules.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Hashable, Sequence
from dataclasses import dataclass, field
from re import _constants as ops
from re import _parser as parser

import numpy as np

ACCEPT = 0
MAX_STATES = 200_000


@dataclass
class Nfa:
    """Nodes with byte moves (node -> (bytes, next node)) and free moves (node -> nodes)."""

    moves: dict[int, tuple[frozenset[int], int]] = field(default_factory=dict)
    free: dict[int, list[int]] = field(default_factory=dict)
    size: int = 1

    def node(self) -> int:
        self.size += 1
        return self.size - 1

    def closure(self, nodes) -> frozenset[int]:
        seen, todo = set(nodes), list(nodes)
        while todo:
            for n in self.free.get(todo.pop(), ()):
                if n not in seen:
                    seen.add(n)
                    todo.append(n)
        return frozenset(n for n in seen if n == ACCEPT or n in self.moves)

    def step(self, nodes, byte: int) -> frozenset[int]:
        return self.closure({self.moves[n][1] for n in nodes if n in self.moves and byte in self.moves[n][0]})


def _byte_set(items) -> frozenset[int]:
    out: set[int] = set()
    negate = False
    for op, arg in items:
        if op is ops.NEGATE:
            negate = True
        elif op is ops.LITERAL:
            out.add(arg)
        elif op is ops.RANGE:
            out.update(range(arg[0], arg[1] + 1))
        else:
            raise ValueError(f"unsupported set member {op}")
    return frozenset(range(256)) - out if negate else frozenset(out)


def _add(nfa: Nfa, items, end: int, backwards: bool) -> int:
    """Add the parsed items in front of ``end`` and return their first node."""
    for op, arg in (list(items) if backwards else reversed(list(items))):
        if op in (ops.LITERAL, ops.IN):
            node = nfa.node()
            nfa.moves[node] = (_byte_set([(op, arg)] if op is ops.LITERAL else arg), end)
            end = node
        elif op is ops.SUBPATTERN:
            end = _add(nfa, arg[3], end, backwards)
        elif op is ops.BRANCH:
            node = nfa.node()
            nfa.free[node] = [_add(nfa, branch, end, backwards) for branch in arg[1]]
            end = node
        elif op is ops.MAX_REPEAT:
            low, high, body = arg
            if high is ops.MAXREPEAT:
                loop = nfa.node()
                nfa.free[loop] = [end]
                nfa.free[loop].append(_add(nfa, body, loop, backwards))
                end = loop
            else:
                for _ in range(high - low):
                    node = nfa.node()
                    nfa.free[node] = [end, _add(nfa, body, end, backwards)]
                    end = node
            for _ in range(low):
                end = _add(nfa, body, end, backwards)
        else:
            raise ValueError(f"unsupported expression {op}")
    return end


def to_nfa(pattern: str, backwards: bool = False) -> tuple[Nfa, frozenset[int]]:
    """The pattern's automaton and its first nodes; ``backwards`` reads the match from its end."""
    nfa = Nfa()
    start = nfa.closure({_add(nfa, parser.parse(pattern), ACCEPT, backwards)})
    if ACCEPT in start:
        raise ValueError(f"{pattern!r} matches the empty text")
    return nfa, start


class _Search:
    """Leftmost longest search of one rule.

    A state lists the sets of nodes reached from each start still possible,
    earliest start first. After a match the later starts are dropped.
    """

    def __init__(self, pattern: str) -> None:
        self.pattern = pattern
        self.nfa, self.first = to_nfa(pattern)
        self.start = (self.first,)
        self.cache: dict[tuple, tuple] = {}

    def step(self, state: tuple, byte: int) -> tuple:
        key = (state, byte)
        if key not in self.cache:
            self.cache[key] = self._step(state, byte)
        return self.cache[key]

    def _step(self, state: tuple, byte: int) -> tuple:
        if self.matched(state):
            longer = self.nfa.step(state[0], byte)
            if ACCEPT in longer:
                return (longer,)
            if longer:
                raise ValueError(f"{self.pattern!r} may have to give back bytes after a match")
            state = self.start
            again = True
        else:
            again = False
        out, seen = [], set()
        for nodes in state:
            reached = self.nfa.step(nodes, byte) - seen
            if ACCEPT in reached:
                if out or again or state is self.start:
                    raise ValueError(f"{self.pattern!r} may match one byte, or inside an earlier start")
                return (reached,)
            if reached:
                seen |= reached
                out.append(reached)
        rest = self.first - seen
        return (*out, rest) if rest else tuple(out)

    @staticmethod
    def matched(state: tuple) -> bool:
        return bool(state) and ACCEPT in state[0]


@dataclass(frozen=True)
class Automaton:
    """``table[state, byte]`` is the next state; bit k of ``found[state]`` says rule k has a match ending here."""

    table: np.ndarray
    found: np.ndarray

    def until_match(self) -> Automaton:
        """The same automaton, but it stays in the first state that has a match."""
        matched = np.flatnonzero(self.found)
        table = self.table.copy()
        table[matched] = matched[:, None]
        return Automaton(table, self.found)

    def rows(self) -> list[list]:
        """The table as rows that hold the next rows themselves, each with its found bits as entry 256."""
        rows: list[list] = [[] for _ in self.found]
        for row, nexts, bits in zip(rows, self.table.tolist(), self.found.tolist(), strict=True):
            row.extend([rows[n] for n in nexts])
            row.append(bits)
        return rows


def _byte_classes(rules: list[_Search]) -> np.ndarray:
    sets = sorted({s for r in rules for s, _ in r.nfa.moves.values()}, key=sorted)
    marks = np.array([[b in s for s in sets] for b in range(256)])
    return np.unique(marks, axis=0, return_inverse=True)[1].reshape(-1)


def _minimise(table: np.ndarray, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge states that no further bytes can tell apart; state 0 stays the first."""
    groups = np.unique(found, return_inverse=True)[1].reshape(-1)
    while True:
        marks = np.column_stack([groups, groups[table]])
        new = np.unique(marks, axis=0, return_inverse=True)[1].reshape(-1)
        if new.max() == groups.max():
            break
        groups = new
    _, first = np.unique(groups, return_index=True)
    order = np.argsort(first)
    number = np.empty_like(order)
    number[order] = np.arange(len(order))
    keep = first[order]
    return number[groups[table[keep]]], found[keep]


def _explore(start: Hashable, step: Callable, symbols: Sequence[int]) -> tuple[list, np.ndarray]:
    """All states that can be reached from ``start``, and for each state and symbol the number of the next one."""
    number, todo, table = {start: 0}, [start], []
    for state in todo:
        row = []
        for symbol in symbols:
            after = step(state, symbol)
            if after not in number:
                if len(number) >= MAX_STATES:
                    raise ValueError("the rules need too many states")
                number[after] = len(todo)
                todo.append(after)
            row.append(number[after])
        table.append(row)
    return todo, np.array(table)


def compile_rules(patterns: list[str]) -> Automaton:
    """One minimal automaton that searches for all patterns at once.

    Each rule is minimised alone first, as the states of the rules multiply.
    """
    rules = [_Search(p) for p in patterns]
    classes = _byte_classes(rules)
    samples = [int(np.flatnonzero(classes == c)[0]) for c in range(classes.max() + 1)]
    alone = []
    for rule in rules:
        states, table = _explore(rule.start, rule.step, samples)
        alone.append(_minimise(table, np.array([rule.matched(s) for s in states])))
    tables = [table.tolist() for table, _ in alone]
    states, table = _explore((0,) * len(rules), lambda state, c: tuple([t[s][c] for t, s in zip(tables, state, strict=True)]),
                             range(len(samples)))
    found = sum(matched[numbers].astype(np.int64) << k for k, ((_, matched), numbers) in enumerate(zip(alone, np.array(states).T, strict=True)))
    small, found = _minimise(table, found)
    return Automaton(small[:, classes].astype(np.int32), found)


class StartFinder:
    """Find where a match that ends at a known place starts, reading backwards from its end."""

    def __init__(self, pattern: str) -> None:
        self.nfa, self.first = to_nfa(pattern, backwards=True)
        self.cache: dict[tuple[frozenset[int], int], frozenset[int]] = {}

    def start(self, data: bytes, end: int, least: int) -> int:
        """The smallest start from ``least`` on for which data[start:end] matches."""
        nodes, found, i = self.first, end, end
        while nodes and i > least:
            i -= 1
            key = (nodes, data[i])
            if key not in self.cache:
                self.cache[key] = self.nfa.step(*key)
            nodes = self.cache[key]
            if ACCEPT in nodes:
                found = i
        return found


def ascii_letters_either_case(pattern: str) -> str:
    """The pattern with every plain letter outside sets matching both cases."""
    return re.sub(r"\[[^]]*\]|\\.|[A-Za-z]", lambda m: f"[{m[0].upper()}{m[0].lower()}]" if len(m[0]) == 1 else m[0], pattern)
