"""Suffix automaton of reference sequences, for matching statistics."""

from __future__ import annotations

from collections.abc import Sequence


class SuffixAutomaton:
    """All runs of symbols of the added sequences; runs never cross sequences."""

    def __init__(self) -> None:
        self.next: list[dict] = [{}]
        self.link, self.length = [-1], [0]

    def _state(self, length: int, moves: dict, link: int) -> int:
        self.next.append(moves)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _split(self, state: int, symbol: object, target: int) -> int:
        """The part of `target` that is reached from `state` with no longer run."""
        if self.length[target] == self.length[state] + 1:
            return target
        part = self._state(self.length[state] + 1, dict(self.next[target]), self.link[target])
        self.link[target] = part
        while state >= 0 and self.next[state].get(symbol) == target:
            self.next[state][symbol] = part
            state = self.link[state]
        return part

    def add(self, sequence: Sequence) -> None:
        last = 0
        for symbol in sequence:
            target = self.next[last].get(symbol)
            if target is not None:
                last = self._split(last, symbol, target)
                continue
            new, state = self._state(self.length[last] + 1, {}, 0), last
            while state >= 0 and symbol not in self.next[state]:
                self.next[state][symbol] = new
                state = self.link[state]
            if state >= 0:
                self.link[new] = self._split(state, symbol, self.next[state][symbol])
            last = new

    def matching(self, sequence: Sequence) -> list[int]:
        """For each symbol, how many symbols up to it form a run of a reference."""
        out, state, length = [], 0, 0
        for symbol in sequence:
            while state and symbol not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if symbol in self.next[state]:
                state = self.next[state][symbol]
                length += 1
            out.append(length)
        return out
