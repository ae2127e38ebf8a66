"""Suffix arrays by induced sorting, with whole buckets at a time.

Suffixes are classified as smaller or larger than their right neighbour. The
leftmost smaller ones cut the text into short substrings; these are sorted,
named, and the string of names is ranked. From the order of these few
suffixes, one pass over the buckets induces the larger suffixes and a second
one the smaller. Both passes handle all suffixes of a bucket together.
"""

from __future__ import annotations

import numpy as np

CHARS = 257


def smaller_suffixes(text: np.ndarray) -> np.ndarray:
    """True where a suffix is smaller than the one that starts next; so is the end mark's."""
    smaller = np.ones(len(text), dtype=bool)
    steps = np.flatnonzero(text[:-1] != text[1:])
    runs = np.diff(steps, prepend=-1)
    smaller[:-1] = np.repeat(text[steps] < text[steps + 1], runs)
    return smaller


def _hand_on(found: np.ndarray, chars: np.ndarray, lists: list[list[np.ndarray]]) -> None:
    """Append suffixes to the lists of their first characters, in order."""
    order = np.argsort(chars, kind="stable")
    found, chars = found[order], chars[order]
    cuts = np.flatnonzero(chars[1:] != chars[:-1]) + 1
    for part, char in zip(np.split(found, cuts), chars[np.concatenate([[0], cuts])] if len(chars) else ()):
        lists[char].append(part)


def _fill(char: int, lists: list[list[np.ndarray]], text: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """All suffixes of one kind in a bucket, in the order they are induced, handing on what they induce."""
    done, wave = [], np.concatenate(lists[char]) if lists[char] else np.empty(0, dtype=np.int32)
    while len(wave):
        done.append(wave)
        before = wave[wave > 0] - 1
        before = before[wanted[before]]
        chars = text[before]
        wave = before[chars == char]
        other = chars != char
        _hand_on(before[other], chars[other], lists)
    return np.concatenate(done) if done else wave


def induce(text: np.ndarray, smaller: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """The suffix array that follows from the order of the leftmost smaller suffixes."""
    given: list[list[np.ndarray]] = [[] for _ in range(CHARS)]
    _hand_on(leftmost, text[leftmost], given)
    lists: list[list[np.ndarray]] = [[] for _ in range(CHARS)]
    larger = ~smaller
    upper = []
    for char in range(CHARS):
        upper.append(_fill(char, lists, text, larger))
        for part in given[char]:
            before = part[part > 0] - 1
            _hand_on(before, text[before], lists)
    lists = [[] for _ in range(CHARS)]
    out = []
    for char in range(CHARS - 1, -1, -1):
        out.append(_fill(char, lists, text, smaller) if char else np.array([len(text) - 1], dtype=np.int32))
        part = upper[char][::-1]
        out.append(part)
        before = part[part > 0] - 1
        before = before[smaller[before]]
        _hand_on(before, text[before], lists)
    return np.concatenate(out)[::-1]


def _names(text: np.ndarray, sorted_starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Numbers for the sorted substrings, equal for equal ones; `ends` gives the last character by start."""
    a, b = sorted_starts[:-1], sorted_starts[1:]
    size = ends[b] - b
    same = ends[a] - a == size
    open_ones, step = np.flatnonzero(same), 0
    while len(open_ones):
        open_ones = open_ones[size[open_ones] >= step]
        equal = text[a[open_ones] + step] == text[b[open_ones] + step]
        same[open_ones[~equal]] = False
        open_ones = open_ones[equal]
        step += 1
    return np.concatenate([[0], np.cumsum(~same)])


def suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Start positions of the suffixes of `data` (bytes), sorted by their first `depth` bytes at least."""
    text = np.concatenate([data.astype(np.int16) + 1, np.zeros(1, dtype=np.int16)])
    smaller = smaller_suffixes(text)
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]).astype(np.int32) + 1
    if len(leftmost) > 1:
        ends = np.zeros(len(text), dtype=np.int32)
        ends[leftmost] = np.append(leftmost[1:], leftmost[-1])
        first = np.zeros(len(text), dtype=bool)
        first[leftmost] = True
        order = induce(text, smaller, leftmost)
        order = order[first[order]]
        rank = np.zeros(len(text), dtype=np.int64)
        rank[order] = _names(text, order, ends)
        names = rank[leftmost]
        # Every name stands for two characters at least, so a few doublings reach the depth.
        reach = 1
        while names.max() < len(names) - 1 and 2 * reach <= 2 * depth:
            following = np.zeros(len(names), dtype=np.int64)
            following[:-reach] = names[reach:] + 1
            names = np.unique(names * (len(names) + 1) + following, return_inverse=True)[1]
            reach *= 2
        leftmost = leftmost[np.argsort(names, kind="stable")]
    return induce(text, smaller, leftmost)[1:]


def common_prefixes(data: np.ndarray, order: np.ndarray, limit: int) -> np.ndarray:
    """Per suffix of `order`, in text order, the bytes it shares with the one before it in `order`, up to `limit`.

    Suffixes that are not in `order` get 0.
    """
    padded = np.concatenate([data, np.zeros(limit + 8, dtype=np.uint8)])
    eight = np.lib.stride_tricks.sliding_window_view(padded, 8).copy().view("<u8").ravel()
    shared = np.zeros(len(data), dtype=np.int32)
    at, other = order[1:], order[:-1]
    for step in range(0, limit, 8):
        differ = eight[at + step] ^ eight[other + step]
        ended = differ != 0
        low = differ[ended] & (~differ[ended] + np.uint64(1))
        shared[at[ended]] = step + np.bitwise_count(low - np.uint64(1)) // 8
        at, other = at[~ended], other[~ended]
    shared[at] = limit
    return np.minimum(shared, limit)
