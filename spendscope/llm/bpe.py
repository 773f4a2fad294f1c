"""Byte-level BPE: texts to token ids and back.

A text is split into pieces by the vocabulary's pattern, each piece becomes a
doubly linked list of byte symbols, and a priority queue of merge ranks joins
neighbours, skipping entries whose symbols have changed since they were queued.
That keeps a piece of n symbols at n log n steps however long it is. Short
pieces are merged many at a time, each with a list and a queue of its own in the
columns of numpy arrays. Decoding concatenates the vocabulary's strings and reads them as UTF-8.

Ids equal those of the ``tokenizers`` library for the same file, except for
letters that Unicode gained after that library's tables were made.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Sequence
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendscope.llm.words import list_column, text_parts

#: Contractions, letters, digits and other signs with one leading space, then white space.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: Runs of text whose ids a worker keeps; the memory is emptied when it is full.
KEPT_RUNS = 1 << 18

#: Bytes of text whose new runs are merged together.
PART_BYTES = 1 << 21

#: Bytes up to which pieces are merged side by side, and how many pieces at a time.
SHORT, TOGETHER = 32, 4096

#: Queue entry of neighbours that don't merge, after all others.
EMPTY = 1 << 40


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in vocabulary strings."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    spare = iter(range(0x100, 0x200))
    return [chr(b) if b in printable else chr(next(spare)) for b in range(256)]


class ByteBpe:
    """Vocabulary, merge ranks and added tokens of one tokenizer file's content."""

    def __init__(self, definition: str):
        parts = json.loads(definition)
        vocab, merges = parts["model"]["vocab"], parts["model"]["merges"]
        letters = byte_letters()
        self.byte_ids = [vocab[x] for x in letters]
        pairs = [pair.split(" ") if isinstance(pair, str) else pair for pair in merges]
        #: Rank of each mergeable pair of ids, packed into one number, and the id that each rank makes.
        self.ranks = {vocab[left] << 20 | vocab[right]: rank for rank, (left, right) in enumerate(pairs)}
        self.merged = [vocab[left + right] for left, right in pairs]
        #: The same for numpy: pairs in order, with a last one that is never asked for.
        pairs_in_order = sorted(self.ranks)
        self.pairs = np.array([*pairs_in_order, 1 << 62])
        self.pair_ranks = np.array([*map(self.ranks.get, pairs_in_order), 0])
        self.made = np.array(self.merged)
        added = {x["content"]: x["id"] for x in parts.get("added_tokens") or []}
        self.added = added
        self.at_added = regex.compile("|".join(map(regex.escape, sorted(added, key=len, reverse=True)))) if added else None
        of_letter = {x: b for b, x in enumerate(letters)}
        self.strings = {i: bytes(of_letter[x] for x in token) for token, i in vocab.items() if token not in added}
        self.strings |= {i: token.encode() for token, i in added.items()}
        self.pattern = regex.compile(PIECES)
        self.spaces = re.compile(r" \s|\s |^ | $")
        self.between = regex.compile(r"(?<=\S) (?=\S)")
        self.fixed = {" " + token: np.int32(i).tobytes() for token, i in added.items()}
        self.kept: dict[str, bytes] = dict(self.fixed)

    def merge(self, symbols: list[int]) -> list[int]:
        """The ids left when no neighbours can be merged, lowest rank first, leftmost first among equals."""
        n, ranks, merged = len(symbols), self.ranks, self.merged
        if n == 1:
            return symbols
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        queue = [ranks[pair] << 32 | i for i, pair in enumerate([x << 20 | y for x, y in pairwise(symbols)]) if pair in ranks]
        heapify(queue)
        while queue:
            entry = heappop(queue)
            rank, i = entry >> 32, entry & 0xFFFFFFFF
            j = after[i]
            if j >= n or symbols[i] < 0 or ranks.get(symbols[i] << 20 | symbols[j]) != rank:
                continue  # stale: one of the two has been merged since
            symbols[i] = new = merged[rank]
            symbols[j] = -1
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                found = ranks.get(new << 20 | symbols[k])
                if found is not None:
                    heappush(queue, found << 32 | i)
            h = before[i]
            if h >= 0:
                found = ranks.get(symbols[h] << 20 | new)
                if found is not None:
                    heappush(queue, found << 32 | h)
        return [x for x in symbols if x >= 0]

    def entries(self, left: np.ndarray, right: np.ndarray, slot: np.ndarray) -> np.ndarray:
        """Queue entries of neighbours: their merge's rank, then the place of the left one."""
        pair = left << 20 | right
        at = np.searchsorted(self.pairs, pair)
        return np.where(self.pairs[at] == pair, self.pair_ranks[at] * SHORT + slot, EMPTY)

    def merge_together(self, pieces: list[bytes]) -> list[bytes]:
        """What ``merge`` leaves of each of many short pieces, as 32-bit numbers.

        Every piece is a column with its own linked list and its own queue, and
        each turn takes the first entry of all queues.
        """
        size = max(map(len, pieces))
        place = np.arange(size + 1)[:, None]
        signs = np.frombuffer(b"".join([x.ljust(size + 1, b"\0") for x in pieces]), dtype=np.uint8).reshape(-1, size + 1).T
        symbols = np.where(place < np.array([*map(len, pieces)]), np.array(self.byte_ids)[signs], -1)
        after, before = np.broadcast_to(place + 1, symbols.shape).copy(), np.broadcast_to(place - 1, symbols.shape).copy()
        queue = self.entries(symbols[:-1], symbols[1:], place[:-1])
        queue = np.vstack([queue, np.full((1, len(pieces)), EMPTY)])
        while True:
            first = queue.min(axis=0)
            piece = np.flatnonzero(first < EMPTY)
            if not len(piece):
                break
            rank, i = np.divmod(first[piece], SHORT)
            queue[i, piece] = EMPTY
            fresh = symbols[i, piece] >= 0  # others are stale: the symbol has gone into the one before it
            piece, rank, i = piece[fresh], rank[fresh], i[fresh]
            j, h = after[i, piece], before[i, piece]
            k = after[j, piece]
            symbols[i, piece] = new = self.made[rank]
            symbols[j, piece] = -1
            after[i, piece], before[k, piece] = k, i
            queue[i, piece] = self.entries(new, symbols[k, piece], i)
            queue[h, piece] = self.entries(symbols[h, piece], new, h)  # before the first symbol stands the empty last place
        symbols = symbols.T
        left = symbols >= 0
        ids = symbols[left].astype(np.int32).tobytes()
        ends = (np.cumsum(left.sum(axis=1)) * 4).tolist()
        return [ids[start:end] for start, end in pairwise([0, *ends])]

    def learn(self, runs: set[str]) -> None:
        """Remember the ids of ``runs``."""
        words = {run for run in runs if run.isalpha()}  # of one piece each
        found = {run: self.pattern.findall(run[1:] if run[0] == " " else " " + run) for run in runs - words}
        coded = {piece: piece.encode() for piece in {" " + x for x in words}.union(*found.values())}
        short = sorted((x for x, data in coded.items() if len(data) < SHORT), key=lambda x: len(coded[x]))
        ids = {x: np.array(self.merge([self.byte_ids[b] for b in data]), dtype=np.int32).tobytes() for x, data in coded.items() if len(data) >= SHORT}
        for start in range(0, len(short), TOGETHER):
            part = short[start : start + TOGETHER]
            ids.update(zip(part, self.merge_together([coded[x] for x in part])))
        self.kept.update({run: ids[" " + run] for run in words})
        self.kept.update({run: b"".join([ids[x] for x in pieces]) for run, pieces in found.items()})

    def runs_of(self, text: str) -> list[str]:
        """Cut a text into runs that can be encoded, and remembered, alone.

        A piece always starts at a space between two other signs, so the text
        is cut there. A run that follows such a space is given without it; one
        that doesn't, like the first, is given with a space too many. Runs of
        the first kind never start with a space, so the two can't be confused.
        """
        runs, start = [], 0
        for found in [*self.at_added.finditer(text), None] if self.at_added else [None]:
            plain = text[start : found.start() if found else len(text)]
            first, *more = self.between.split(plain) if self.spaces.search(plain) else plain.split(" ")
            runs.append(" " + first)
            runs += more
            if found:
                runs.append(" " + found[0])
                start = found.end()
        return runs

    def encode_all(self, texts: Sequence[str | None]) -> list[bytes]:
        """Token ids of each text, as 32-bit numbers; strings of added tokens become their own ids, a null text has none."""
        cut = [self.runs_of(x or "") for x in texts]
        needed = set().union(*cut)
        new = needed - self.kept.keys()
        if len(self.kept) + len(new) > KEPT_RUNS:
            self.kept = dict(self.fixed)
            new = needed - self.kept.keys()
        self.learn(new)
        out = [b"".join([self.kept[x] for x in runs]) for runs in cut]
        for run in new:
            if len(run) > 64:
                del self.kept[run]
        return out

    def encode(self, text: str) -> np.ndarray:
        """Token ids of one text."""
        return np.frombuffer(self.encode_all([text])[0], dtype=np.int32)

    def decode(self, ids: Iterable[int]) -> str:
        """The text of ``ids``; bytes that are no UTF-8 become replacement characters, unknown ids nothing."""
        strings = self.strings
        return b"".join([strings.get(i, b"") for i in ids]).decode(errors="replace")


@lru_cache(maxsize=2)
def vocabulary(definition: str) -> ByteBpe:
    """The parsed vocabulary, made once in each worker."""
    return ByteBpe(definition)


def read_definition(path: str) -> str:
    """The content of a tokenizer file, which the functions below ship to the workers."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode(text: Column, definition: str) -> Column:
    """Token ids of a text column as ``array<int>``; a null or empty text has none."""

    @F.arrow_udf(T.ArrayType(T.IntegerType()))
    def ids_of(column: pa.Array) -> pa.Array:
        bpe, parts, counts = vocabulary(definition), [], []
        for _, _, texts in text_parts(column, PART_BYTES):
            found = bpe.encode_all(texts)
            counts += [len(x) // 4 for x in found]
            parts.append(np.frombuffer(b"".join(found), dtype=np.int32))
        return list_column(parts, counts)

    # Else Spark encodes anew wherever the ids are used, and once more to decode them.
    return ids_of.asNondeterministic()(text)


def decode(ids: Column, definition: str) -> Column:
    """Text of a column of token ids; null or no ids give the empty text."""

    @F.arrow_udf(T.StringType())
    def text_of(column: pa.Array) -> pa.Array:
        bpe = vocabulary(definition)
        return decoded(bpe, column)

    return text_of(ids)


def decoded(bpe: ByteBpe, ids: pa.ListArray) -> pa.Array:
    """The text of each list of token ids."""
    return pa.array((bpe.decode(x.values.to_numpy().tolist() if x.is_valid else ()) for x in ids), type=pa.string())


def decode_beside(ids: Column, definition: str) -> Column:
    """Token ids and their text as ``struct<ids, decoded>``.

    Over ``encode``, Spark runs both in one Python process of a task, which holds the vocabulary once.
    """

    @F.arrow_udf(T.StructType([T.StructField("ids", T.ArrayType(T.IntegerType())), T.StructField("decoded", T.StringType())]))
    def both_of(column: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays([column, decoded(vocabulary(definition), column)], names=["ids", "decoded"])

    return both_of.asNondeterministic()(ids)
