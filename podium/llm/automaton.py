"""One deterministic automaton for many regular expressions over bytes."""

from __future__ import annotations

from re import _constants as sre
from re import IGNORECASE, _parser

import numpy as np

from podium.llm.texts import lanes

_CATEGORIES = {
    sre.CATEGORY_DIGIT: b"0123456789",
    sre.CATEGORY_SPACE: b" \t\n\r\f\v",
    sre.CATEGORY_WORD: bytes(c for c in range(128) if chr(c).isalnum()) + b"_",
}


class _Graph:
    """Nondeterministic automaton: steps on byte sets and free steps between states."""

    def __init__(self):
        self.steps: list[tuple[frozenset[int], int] | None] = []
        self.free: list[list[int]] = []

    def state(self) -> int:
        self.steps.append(None)
        self.free.append([])
        return len(self.steps) - 1

    def add(self, tree, flags: int, start: int) -> int:
        """Append a parsed expression behind ``start``; returns its last state."""
        for kind, value in tree:
            if kind is sre.SUBPATTERN:
                _, more, less, inner = value
                start = self.add(inner, (flags | more) & ~less, start)
            elif kind is sre.BRANCH:
                end = self.state()
                for branch in value[1]:
                    first = self.state()
                    self.free[start].append(first)
                    self.free[self.add(branch, flags, first)].append(end)
                start = end
            elif kind in (sre.MAX_REPEAT, sre.MIN_REPEAT):
                least, most, inner = value
                for _ in range(least):
                    start = self.add(inner, flags, start)
                if most is sre.MAXREPEAT:
                    loop = self.state()
                    self.free[start].append(loop)
                    self.free[self.add(inner, flags, loop)].append(loop)
                    start = loop
                else:
                    end = self.state()
                    for _ in range(most - least):
                        self.free[start].append(end)
                        start = self.add(inner, flags, start)
                    self.free[start].append(end)
                    start = end
            else:
                end = self.state()
                first = self.state()
                self.free[start].append(first)
                self.steps[first] = (self._bytes(kind, value, flags), end)
                start = end
        return start

    def _bytes(self, kind, value, flags: int) -> frozenset[int]:
        if kind is sre.LITERAL:
            found = {value}
        elif kind is sre.NOT_LITERAL:
            found = set(range(256)) - {value}
        elif kind is sre.ANY:
            found = set(range(256)) - {10}
        elif kind is sre.IN:
            found = set()
            for part, what in value:
                if part is sre.LITERAL:
                    found.add(what)
                elif part is sre.RANGE:
                    found |= set(range(what[0], what[1] + 1))
                elif part is sre.CATEGORY and what in _CATEGORIES:
                    found |= set(_CATEGORIES[what])
                elif part is not sre.NEGATE:
                    raise ValueError(f"{part} {what} is not supported")
            if value[0][0] is sre.NEGATE:
                found = set(range(256)) - found
        else:
            raise ValueError(f"{kind} is not supported")
        if flags & IGNORECASE:
            found |= {ord(chr(b).swapcase()) for b in found if b < 128 and chr(b).isalpha()}
        return frozenset(found)

    def closures(self) -> list[int]:
        """For each state, the states that free steps lead to, as the bits of an integer."""
        found = []
        for state in range(len(self.steps)):
            reached, todo = 1 << state, [state]
            while todo:
                for s in self.free[todo.pop()]:
                    if not reached >> s & 1:
                        reached |= 1 << s
                        todo.append(s)
            found.append(reached)
        return found


class Automaton:
    """Finds where any of the expressions is under way or complete, in one pass over bytes.

    Built by subset construction and minimised. State 0 means that no match of
    any expression is under way; no match spans a byte that leads to it.
    """

    def __init__(self, patterns: list[bytes]):
        graph = _Graph()
        root, ends = graph.state(), []
        for pattern in patterns:
            first = graph.state()
            graph.free[root].append(first)
            ends.append(graph.add(_parser.parse(pattern), 0, first))
        member = np.zeros((256, len(graph.steps)), bool)
        for s, step in enumerate(graph.steps):
            if step:
                member[list(step[0]), s] = True
        _, sample, self.byte_class = np.unique(member, axis=0, return_index=True, return_inverse=True)
        self.byte_class = self.byte_class.astype(np.uint8)
        reached = graph.closures()
        classes = [np.flatnonzero(member[sample, s]).tolist() for s in range(len(graph.steps))]
        moving = sum(1 << s for s, step in enumerate(graph.steps) if step)
        start = reached[root]  # a match may begin at any byte, so every subset holds the start
        number, subsets, rows = {start: 0}, [start], []
        for subset in subsets:
            row = [start] * len(sample)
            left = subset & moving
            while left:
                s = (left & -left).bit_length() - 1
                left &= left - 1
                to = reached[graph.steps[s][1]]
                for c in classes[s]:
                    row[c] |= to
            for to in row:
                if to not in number:
                    number[to] = len(subsets)
                    subsets.append(to)
            rows.append([number[to] for to in row])
        complete = sum(1 << e for e in ends)
        final = np.array([bool(s & complete) for s in subsets])
        self._minimise(np.array(rows), final)

    def _minimise(self, step: np.ndarray, final: np.ndarray) -> None:
        """Merge states that no input tells apart, keeping the start as state 0."""
        block = final.astype(np.int64)
        block[0] = 2  # the start stays apart: it alone means that nothing is under way
        while True:
            _, new = np.unique(np.column_stack([block, block[step]]), axis=0, return_inverse=True)
            if new.max() == block.max() and len(np.unique(block)) == len(np.unique(new)):
                break
            block = new
        _, sample, block = np.unique(block, return_index=True, return_inverse=True)
        order = np.argsort(sample != sample[block[0]], kind="stable")
        rank = np.argsort(order)
        classes = step.shape[1] + 1  # one more for the padding behind a text, which leads to the start
        table = np.zeros((len(order), classes), np.int32)
        table[:, :-1] = rank[block[step[sample[order]]]]
        self.states = len(order)
        self.pad = classes - 1
        self.step = (table * classes).ravel()  # a state's number is where its row begins
        self.final = np.repeat(final[sample[order]], classes)

    def run(self, data: np.ndarray, lengths: np.ndarray, width: int = 1024) -> tuple[np.ndarray, np.ndarray]:
        """States after each byte of the texts, and where each text begins among them.

        Texts are cut into lanes that advance together from state 0. Lanes that
        should have begun in another state are then corrected up to the byte
        where both runs agree, so the result is that of a single pass.
        """
        symbols, first = lanes(self.byte_class[data], lengths, width, self.pad)
        states = np.empty(symbols.shape, np.int32)
        state = np.zeros(symbols.shape[1], np.int32)
        for i in range(width):
            state = self.step[state + symbols[i]]
            states[i] = state
        begins = np.zeros(symbols.shape[1], bool)
        begins[first[:-1][lengths > 0]] = True
        redo = np.flatnonzero(~begins[1:] & (states[-1, :-1] != 0)) + 1 if symbols.shape[1] else np.zeros(0, np.int64)
        while len(redo):
            state, todo = states[-1, redo - 1], redo
            for i in range(width):
                state = self.step[state + symbols[i, todo]]
                differs = state != states[i, todo]
                state, todo = state[differs], todo[differs]
                if not len(todo):
                    break
                states[i, todo] = state
            redo = todo[todo + 1 < len(begins)] + 1
            redo = redo[~begins[redo]]
        return states.T.ravel(), first[:-1] * width
