"""Words of many texts at once, as numbers that numpy can handle.

Words are runs of signs other than the ASCII white space characters, with A-Z
lower-cased. A word stands as a 64-bit hash of its bytes; different words share
one with a chance of about one in 10^19 a pair.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

#: Odd multipliers of the hashes, from the digits of the golden ratio and of pi.
MIX = (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
STEP = 0x243F6A8885A308D3

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LOWER = bytes(b + 32 if 0x41 <= b <= 0x5A else b for b in range(256))


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """A permutation of the 64-bit numbers that scatters them."""
    x = (x + np.uint64((seed * MIX[0] + MIX[0]) & (2**64 - 1))).astype(np.uint64, copy=False)
    x ^= x >> np.uint64(30)
    x *= np.uint64(MIX[1])
    x ^= x >> np.uint64(27)
    x *= np.uint64(MIX[2])
    x ^= x >> np.uint64(31)
    return x


@dataclass
class Words:
    """The words of a list of texts, in order."""

    data: bytes  #: the texts, lower-cased, each followed by a line feed
    starts: np.ndarray  #: first byte of each word
    ends: np.ndarray  #: byte after each word
    hashes: np.ndarray  #: 64-bit hash of each word
    offsets: np.ndarray  #: words before each text; one entry more than there are texts


def words_of(texts: Sequence[str | None]) -> Words:
    """Split and hash the words of ``texts``; null and empty texts have none."""
    parts = [(x or "").encode(errors="surrogatepass").translate(_LOWER) for x in texts]
    data = b"\n".join([*parts, b""])
    raw = np.frombuffer(data, dtype=np.uint8)
    inside = np.empty(len(raw) + 1, dtype=bool)
    inside[0] = False
    np.logical_not(_SPACE[raw], out=inside[1:])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    lengths = ends - starts
    hashes = np.zeros(len(starts), dtype=np.uint64)
    padded = np.concatenate([raw, np.zeros(8, dtype=np.uint8)])
    eights = np.lib.stride_tricks.as_strided(padded, (len(raw), 8), (1, 1))
    left = np.arange(len(starts))
    at = 0
    while len(left):  # eight bytes of every word that is long enough at each turn
        part = np.ascontiguousarray(eights[starts[left] + at]).view(np.uint64).ravel()
        rest = lengths[left] - at
        short = rest < 8
        part[short] &= (np.uint64(1) << (rest[short].astype(np.uint64) * np.uint64(8))) - np.uint64(1)
        hashes[left] = mix(hashes[left] * np.uint64(STEP) + part, at)
        left = left[rest > 8]
        at += 8
    hashes ^= lengths.astype(np.uint64)
    bounds = np.cumsum([0, *(len(x) + 1 for x in parts)])
    return Words(data, starts, ends, hashes, np.searchsorted(starts, bounds))


def shingles_of(words: Words, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of every ``size`` words in a row, text by text, and the offsets of the texts.

    A text of fewer words has its whole sequence as its one shingle; a text
    without words has none.
    """
    counts = np.diff(words.offsets)
    n = len(words.hashes)
    rolled = np.zeros(n, dtype=np.uint64)
    for k in range(min(size, n)):
        rolled[: n - k] += mix(words.hashes[k:], k + 1)
    text = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(n) - words.offsets[:-1][text]
    full = place <= counts[text] - size
    hashes, text = mix(rolled[full]), text[full]
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):  # rare, so one by one
        whole = [int(sum(int(mix(words.hashes[words.offsets[i] + k : words.offsets[i] + k + 1], k + 1)[0]) for k in range(counts[i])) % 2**64) for i in short]
        hashes = np.concatenate([hashes, mix(np.array(whole, dtype=np.uint64), 7)])
        text = np.concatenate([text, short])
        order = np.argsort(text, kind="stable")
        hashes, text = hashes[order], text[order]
    edges = np.searchsorted(text, np.arange(len(counts) + 1))
    for start, end in zip(edges[:-1].tolist(), edges[1:].tolist()):
        hashes[start:end].sort()
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    return hashes[new], np.searchsorted(text[new], np.arange(len(counts) + 1))


def slices(texts: Sequence[str | None], most: int = 1 << 22) -> Iterator[tuple[int, int]]:
    """Cut a list of texts into parts of about ``most`` characters, a longer text alone in its part."""
    start = size = 0
    for i, x in enumerate(texts):
        n = len(x or "")
        if i > start and size + n > most:
            yield start, i
            start, size = i, 0
        size += n
    if start < len(texts):
        yield start, len(texts)


@contextmanager
def small_batches(spark: SparkSession, rows: int = 1000) -> Iterator[None]:
    """Tables written within it hand at most ``rows`` rows at a time to Python.

    A batch stands in memory on both sides, and with whole texts Spark's usual
    ten thousand rows take many times the room of other tables.
    """
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, min(rows, int(before)) if int(before) > 0 else rows)
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def text_parts(column: pa.Array, most: int = 1 << 20) -> Iterator[tuple[int, int, list[str | None]]]:
    """Read a text column in parts of at most ``most`` bytes, a longer text alone: start, end and texts of each.

    Only one part at a time stands in memory as Python strings.
    """
    ends = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < len(column):
        most_end = (ends[start - 1] if start else 0) + most
        end = max(start + 1, int(np.searchsorted(ends, most_end, side="right")))
        yield start, end, column.slice(start, end - start).to_pylist()
        start = end


def list_column(parts: Sequence[np.ndarray], counts: Sequence[int]) -> pa.ListArray:
    """A column of lists of 32-bit numbers: the numbers in ``parts``, one after another, and how many each row has."""
    values = np.concatenate([np.empty(0, dtype=np.int32), *parts])
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *counts]), type=pa.int32()), pa.array(values, type=pa.int32()))
