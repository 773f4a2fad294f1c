"""Benchmark passages in documents, found by the q-gram lemma.

A passage of m characters with at most k edits shares at least m - q + 1 - kq
of its q-grams with the benchmark item, and the places where it does lie within
k diagonals of each other. So the shared q-grams are counted in overlapping
bands of diagonals. Only regions that reach the bound are aligned with the item,
within their band. Letter case and the kind of white space don't matter.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendscope.llm.words import slices

Q = 12
#: Edits allowed for each character of an item.
EDIT_RATE = 0.05
#: Characters of benchmark items that one index holds; further items fill further indexes.
INDEX_CHARS = 1 << 22
#: Shared q-grams looked at together; a long run of one sign shares many with an item that has one, too.
PAIRS = 1 << 22

MATCH = "array<struct<item_id: bigint, start: int, end: int, edits: int>>"

_FILTER_BITS = 21
_PATH = 1 << 32  #: a path's cost and its start as one number: cost * _PATH + start


def signs_of(text: str) -> np.ndarray:
    """Lower-cased code points with every white space and control character as a space, one for each character."""
    lower = text.lower()
    if len(lower) != len(text):
        lower = "".join(x.lower() if len(x.lower()) == 1 else x for x in text)
    signs = np.frombuffer(lower.encode("utf-32-le", errors="surrogatepass"), dtype=np.uint32).copy()
    signs[signs < 33] = 32
    return signs


def grams_of(signs: np.ndarray) -> np.ndarray:
    """A hash of the ``Q`` signs from each place on."""
    n = len(signs) - Q + 1
    if n <= 0:
        return np.empty(0, dtype=np.uint64)
    low = (signs ^ signs >> np.uint32(8)).astype(np.uint8)
    eights = np.ndarray((len(low) - 7,), np.uint64, low, 0, (1,)).copy()  # eight signs from each place on, as one number
    grams = eights[:n] * np.uint64(0x9E3779B97F4A7C15)
    grams ^= grams >> np.uint64(29)
    grams += eights[Q - 8 : Q - 8 + n]
    grams *= np.uint64(0xBF58476D1CE4E5B9)
    return grams


class BenchmarkIndex:
    """The q-grams of benchmark items, with the places where they stand."""

    def __init__(self, items: list[tuple[int, str]]):
        rows = [(i, signs_of(x.strip())) for i, x in items if x]
        rows = [(i, x) for i, x in rows if len(x) >= Q]
        self.ids = np.array([i for i, _ in rows], dtype=np.int64)
        self.signs = [x for _, x in rows]
        lengths = np.array([len(x) for x in self.signs], dtype=np.int64)
        self.budgets = np.minimum((lengths * EDIT_RATE).astype(np.int64), (lengths - Q) // Q)
        self.bounds = lengths - Q + 1 - self.budgets * Q
        self.least = self.bounds.min(initial=1 << 40)
        grams = [grams_of(x) for x in self.signs]
        flat = np.concatenate([np.empty(0, dtype=np.uint64), *grams])
        order = np.argsort(flat, kind="stable")
        self.grams, first, self.counts = np.unique(flat[order], return_index=True, return_counts=True)
        self.firsts = first
        self.item = np.repeat(np.arange(len(rows)), [len(x) for x in grams])[order]
        self.place = np.concatenate([np.empty(0, dtype=np.int64), *(np.arange(len(x)) for x in grams)])[order].astype(np.int64)
        self.filter = np.zeros(1 << _FILTER_BITS, dtype=bool)
        self.filter[self.grams >> np.uint64(64 - _FILTER_BITS)] = True

    def regions(self, signs: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Item, first and last diagonal of each band that shares enough q-grams with the item."""
        grams = grams_of(signs)
        at = np.flatnonzero(self.filter[grams >> np.uint64(64 - _FILTER_BITS)])
        if len(at) < self.least:
            return
        found = np.minimum(np.searchsorted(self.grams, grams[at]), len(self.grams) - 1)
        same = self.grams[found] == grams[at]
        at, found = at[same], found[same]
        if len(at) < self.least:
            return
        ends = np.cumsum(self.counts[found])
        cuts = [0, *(np.searchsorted(ends, np.arange(PAIRS, ends[-1], PAIRS)) + 1).tolist(), len(at)] if len(at) else [0, 0]
        parts = [slice(*x) for x in zip(cuts, cuts[1:])]

        counted = [np.unique(self._bands(at[x], found[x])[0], return_counts=True) for x in parts]
        keys, where = np.unique(np.concatenate([x for x, _ in counted]), return_inverse=True)
        shared = np.bincount(where, np.concatenate([n for _, n in counted]), len(keys))
        keys = keys[shared >= self.bounds[keys >> 40]]
        if not len(keys):
            return
        # A q-gram of the item counts once, however often the band has it.
        longest = int(self.place.max()) + 1
        places = []
        for x in parts:
            key, place = self._bands(at[x], found[x])
            where = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
            same = keys[where] == key
            places.append(np.unique(where[same] * longest + place[same]))
        shared = np.bincount(np.unique(np.concatenate(places)) // longest, minlength=len(keys))
        keys = keys[shared >= self.bounds[keys >> 40]]
        for i, b in zip((keys >> 40).tolist(), ((keys & (1 << 40) - 1) - (1 << 32)).tolist()):
            width = int(self.budgets[i]) + 1
            yield i, b * width, (b + 2) * width - 1

    def _bands(self, at: np.ndarray, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Item and band, as one number, and the place in the item, for q-grams ``found`` at some places of a text."""
        counts = self.counts[found]
        turn = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        entry = np.repeat(self.firsts[found], counts) + turn
        item, place = self.item[entry], self.place[entry]
        band = (np.repeat(at, counts) - place) // (self.budgets[item] + 1)
        # A band and the next one overlap by half, so every run of k + 1 diagonals lies in one.
        return np.concatenate([item << 40 | band + (1 << 32), item << 40 | band - 1 + (1 << 32)]), np.concatenate([place, place])

    def align(self, item: int, signs: np.ndarray, first: int, last: int) -> tuple[int, int, int]:
        """Fewest edits between the item and a passage in the band, with the passage's start and end."""
        goal, budget = self.signs[item], int(self.budgets[item])
        n, begin = len(goal), first - budget
        width = last - first + 2 * budget + 1
        window = np.zeros(n + width, dtype=np.uint32)
        low, high = max(begin, 0), min(begin + len(window), len(signs))
        window[low - begin : high - begin] = signs[low:high]
        for start in range(width):  # most passages are copied as they are
            if window[start] == goal[0] and np.array_equal(window[start : start + n], goal):
                return 0, begin + start, begin + start + n
        steps = np.arange(width, dtype=np.int64) * _PATH
        row = np.arange(width, dtype=np.int64)
        for i in range(n):
            new = row + (window[i : i + width] != goal[i]) * _PATH
            np.minimum(new[:-1], row[1:] + _PATH, out=new[:-1])
            row = np.minimum.accumulate(new - steps) + steps
        end = int(row.argmin())
        return int(row[end]) // _PATH, max(begin + int(row[end]) % _PATH, 0), min(begin + n + end, len(signs))

    def matches(self, text: str) -> list[dict[str, int]]:
        """Passages of the text within an item's edit budget; of overlapping ones the closest."""
        signs = signs_of(text)
        found = []
        for item, first, last in self.regions(signs):
            edits, start, end = self.align(item, signs, first, last)
            if edits <= self.budgets[item]:
                found.append((item, edits, start, end))
        kept: list[tuple[int, int, int, int]] = []
        for x in sorted(found):
            if not any(x[0] == y[0] and x[2] < y[3] and y[2] < x[3] for y in kept):
                kept.append(x)
        return [{"item_id": int(self.ids[i]), "start": start, "end": end, "edits": edits} for i, edits, start, end in kept]


def benchmark_indexes(benchmark: DataFrame) -> list[BenchmarkIndex]:
    """Indexes over all items of ``benchmark(item_id, text)``, each of bounded size."""
    rows = [(x.item_id, x.text) for x in benchmark.select("item_id", "text").where("text IS NOT NULL").distinct().toLocalIterator()]
    rows.sort(key=lambda x: (x[0] is None, x[0], x[1]))
    texts = [x[1] for x in rows]
    return [BenchmarkIndex([(-1 if i is None else i, x) for i, x in rows[start:end]]) for start, end in slices(texts, INDEX_CHARS)]


def benchmark_matches(text: Column, indexes: list[BenchmarkIndex]) -> Column:
    """Every benchmark passage in a text column, as an array of item, start, end and edits.

    Null and empty texts have none, nor do items of fewer than ``Q`` characters.
    """

    def against(index: BenchmarkIndex) -> Column:
        @F.pandas_udf(MATCH)
        def found(texts: pd.Series) -> pd.Series:
            return pd.Series([index.matches(x) if x else [] for x in texts], dtype=object)

        return found(text)

    return reduce(F.concat, map(against, indexes), F.array().cast(MATCH))
