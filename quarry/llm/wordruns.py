"""Periodic runs of words: stretches of a text that repeat the same few words over and over.

A run is found from its Lyndon root, the smallest rotation of the words it repeats. At
every position one candidate root follows from the order of the suffixes, in each of the
two directions of the alphabet. How far a candidate's period reaches to either side is a
longest common extension: the lowest common ancestor of two leaves in the suffix tree of
the text, or of its reversal.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

RUNS = "struct<runs: array<struct<start: long, length: long, period: long>>, collapsed: string>"

# Odd factors that mix neighbouring word numbers into one number.
MIXERS = np.random.default_rng(1).integers(1, 2**63, 64, np.uint64) | np.uint64(1)


def suffix_leaves(text: list[int]) -> tuple[list[int], list[int]]:
    """The suffixes of ``text`` in sorted order, and the depth at which each branches off from the one before.

    Builds the suffix tree from left to right (Ukkonen) and walks it once. The last
    element of ``text`` must occur nowhere else. The second list holds the depths that an
    Euler tour passes on its way back between two leaves; the first entry is 0.
    """
    size, symbols = len(text), {c: i for i, c in enumerate(sorted(set(text)))}
    text, wide = [symbols[c] for c in text], len(symbols)
    start, end, link, leaf = [0], [0], [0], [-1]
    child: dict[int, int] = {}
    node = length = edge = suffix = 0
    for at, c in enumerate(text):
        waiting = 0
        while suffix <= at:
            if not length:
                edge = at
            key = node * wide + text[edge]
            below = child.get(key)
            if below is None:
                child[key] = len(start)
                parent = node
            else:
                first = start[below]
                span = (at + 1 if leaf[below] >= 0 else end[below]) - first
                if length >= span:
                    node, length, edge = below, length - span, edge + span
                    continue
                if text[first + length] == c:
                    length += 1
                    if waiting:
                        link[waiting] = node
                    break
                parent = len(start)
                start.append(first)
                end.append(first + length)
                link.append(0)
                leaf.append(-1)
                child[key] = parent
                start[below] = first + length
                child[parent * wide + text[first + length]] = below
                child[parent * wide + c] = parent + 1
            start.append(at)
            end.append(size)
            link.append(0)
            leaf.append(suffix)
            if waiting:
                link[waiting] = parent
            waiting = parent
            suffix += 1
            if node:
                node = link[node]
            elif length:
                length -= 1
                edge = suffix
    # Children in falling order of parent and symbol, so that the walk takes the smallest from the top.
    below: list[list[int]] = [[] for _ in start]
    for key in sorted(child, reverse=True):
        below[key // wide].append(child[key])
    order, back, shared = [], [], 0
    walk, depth = [0], [0] * len(start)
    while walk:
        at = walk.pop()
        if at < 0:
            shared = -1 - at
        elif leaf[at] >= 0:
            order.append(leaf[at])
            back.append(shared)
        else:
            here = depth[at]
            for one in below[at]:
                depth[one] = here + end[one] - start[one]
                walk += (one, -1 - here)
            # The first child follows directly; nothing is passed on the way back before it.
            walk.pop()
    return order, back


class Extensions:
    """Longest common extensions of positions of a text, each found in constant time after the tree is built."""

    def __init__(self, text: list[int]) -> None:
        order, back = suffix_leaves(text)
        self.rank = np.empty(len(text), np.int64)
        self.rank[order] = np.arange(len(text))
        self.least = [np.array(back, np.int32)]
        while 2 ** len(self.least) <= len(text):
            half, last = 2 ** (len(self.least) - 1), self.least[-1]
            self.least.append(np.minimum(last[:-half], last[half:]))

    def shared(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """For each pair of different positions, how many elements from there on agree."""
        low, high = np.sort([self.rank[a], self.rank[b]], 0)
        level = np.frexp(high - low)[1] - 1
        out = np.empty(len(low), np.int64)
        for one in np.unique(level):
            which = level == one
            row = self.least[one]
            out[which] = np.minimum(row[low[which] + 1], row[high[which] + 1 - 2**one])
        return out


def _next_smaller(rank: list[int]) -> list[int]:
    """For each position the next one of smaller rank, or the length of the list."""
    found, open_ = [len(rank)] * len(rank), []
    for at, r in enumerate(rank):
        while open_ and rank[open_[-1]] > r:
            found[open_.pop()] = at
        open_.append(at)
    return found


def _runs_of(text: list[int], min_length: int, min_exponent: int) -> np.ndarray:
    """All runs of ``text`` (start, length, period), whose last element occurs nowhere else."""
    size, ahead = len(text), Extensions(text)
    ranks = ahead.rank.tolist()
    at = np.arange(size)
    after = np.concatenate([_next_smaller(ranks), _next_smaller([-r for r in ranks])])
    at = np.concatenate([at, at])
    possible = (after < size) & (min_exponent * (after - at) <= size)
    at, after = at[possible], after[possible]
    right = ahead.shared(at, after)
    del ahead
    # Reversed, the unique end comes first; a further one closes the text.
    behind = Extensions([*reversed(text), max(text) + 1])
    left = np.zeros(len(at), np.int64)
    inner = at > 0
    left[inner] = behind.shared(size - at[inner], size - after[inner])
    period, length = after - at, after - at + left + right
    long = length >= np.maximum(min_length, min_exponent * period)
    return np.unique(np.stack([at - left, length, period], 1)[long], axis=0)


def _stretches(words: np.ndarray, min_length: int, min_exponent: int) -> list[tuple[int, int]]:
    """Parts (from, to) of the text outside which no run lies.

    In a run every group of ``width`` words comes again one period before or after. So a
    part keeps only groups whose next copy is at most its length over the exponent away.
    """
    width = min(max(min_length, min_exponent * q) - 2 * q + 1 for q in range(1, min_length + 1))
    width = min(width, len(MIXERS))
    count = len(words) - width + 1
    if count < 2:
        return []
    groups = np.zeros(count, np.uint64)
    for k in range(width):
        groups += words[k : k + count].astype(np.uint64) * MIXERS[k]
    order = np.argsort(groups, kind="stable")
    gap = np.where(groups[order[1:]] == groups[order[:-1]], np.diff(order), len(words))
    near = np.full(count, len(words))
    near[order[1:]] = gap
    near[order[:-1]] = np.minimum(near[order[:-1]], gap)
    keep = min_exponent * near <= len(words)
    while keep.any():
        edges = np.flatnonzero(np.diff(np.r_[False, keep, False]))
        first, last = edges[::2], edges[1::2]
        inside = np.repeat(last - first + width - 1, last - first)
        now = keep.copy()
        now[keep] = min_exponent * near[keep] <= inside
        if (now == keep).all():
            return [(a, b) for a, b in zip(first.tolist(), (last + width - 1).tolist()) if b - a >= min_length]
        keep = now
    return []


def word_runs(words: list, min_length: int = 6, min_exponent: int = 4) -> list[tuple[int, int, int]]:
    """All runs (start, length, period) of a list of words, by start and period.

    A run is a stretch with smallest period ``period`` that no neighbour extends, at least
    ``min_length`` words and ``min_exponent`` periods long (2 or more).
    """
    if min_exponent < 2:
        raise ValueError("a run holds its period at least twice")
    number: dict = {}
    numbers = np.fromiter((number.setdefault(w, len(number)) for w in words), np.int64, len(words))
    parts = _stretches(numbers, min_length, min_exponent)
    if not parts:
        return []
    # The parts in a row, each closed by a number of its own so that nothing repeats across them.
    text, places = [], []
    for k, (a, b) in enumerate(parts):
        text += [*numbers[a:b].tolist(), len(number) + k]
        places.append(np.arange(a, b + 1))
    found = _runs_of(text, min_length, min_exponent)
    found[:, 0] = np.concatenate(places)[found[:, 0]]
    return sorted(map(tuple, found.tolist()), key=lambda r: (r[0], r[2]))


def collapse(words: list, runs: list[tuple[int, int, int]]) -> list:
    """``words`` without those that a run holds after its first period."""
    keep = bytearray(b"\x01") * len(words)
    for start, length, period in runs:
        keep[start + period : start + length] = bytes(length - period)
    return list(compress(words, keep))


def periodic_runs(text: Column, min_length: int = 6, min_exponent: int = 4) -> Column:
    """Per text its ``runs`` and the text ``collapsed``, where each run keeps its first period.

    Words are separated by ASCII white space and compared as they are; the collapsed text
    joins them by one space. A whole text is searched at a time, in memory that grows with
    its repeating parts. Null, empty and blank texts have no runs and collapse to an empty text.
    """

    @F.pandas_udf(RUNS)
    def found(texts: pd.Series) -> pd.DataFrame:
        runs, collapsed = [], []
        for one in texts:
            words = (one or "").encode().split()
            here = word_runs(words, min_length, min_exponent)
            runs.append([{"start": s, "length": n, "period": p} for s, n, p in here])
            collapsed.append(b" ".join(collapse(words, here) if here else words).decode())
        return pd.DataFrame({"runs": pd.Series(runs, dtype=object), "collapsed": pd.Series(collapsed, dtype=object)})

    return found(text)
