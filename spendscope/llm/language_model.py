"""Log probability of texts under a language model, beside that of their word counts.

Words are lower-cased and split into subwords of a public vocabulary. A word is
spelled subword by subword, and each subword is foretold by a causal
self-attention model that reads the text so far, mixed with a chain from one
subword to the next that is counted over the whole training corpus. The
spelling of a word is in turn mixed with its share of all training words, with
its share of the text so far, and with the word that followed last time after
the same word. So frequent and repeated words cost little and new ones stay
possible. All of these are probabilities that sum to one. Each text is scored
whole and by itself.

Documents are handled in parts of bounded size. A part lists its distinct words
once, so that word counts travel between Spark tasks by word and part and not
by occurrence. The parts are written once, in buckets, and stay where they are:
only their words' hashes go out to be counted, and the counts come back.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from uuid import uuid4

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendscope.llm.attention import BLOCK, WIDTH, Attention, Branches, Training, batches, in_blocks
from spendscope.llm.words import slices, small_batches, words_of
from spendscope.sources.storage import job_dir, write_table

#: How the vocabulary's texts are split before merging.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: Characters of a part; a longer text is a part of its own.
PART_CHARS = 1 << 23
#: Attention reads every training text once, in so many rounds, after each of which the tasks' weights are averaged.
ROUNDS = 4
RATE = 0.01

CHAIN_CLASSES = 1024  #: subwords from which the chain starts: the most frequent ones, the rest together, and a word's start

#: Rows of documents that Python gets at a time; they are gathered into parts there.
TEXT_ROWS = 500
#: Words are counted in ranges of their hashes. There are 2 ** RANGE_BITS at least, and so many that one holds about RANGE_WORDS entries of parts.
RANGE_BITS, RANGE_WORDS = 6, 1 << 20

PART = (
    "part bigint, doc_ids array<bigint>, held_out array<boolean>, counts array<int>, codes array<int>, "
    "hashes array<bigint>, uses array<bigint>, subwords array<int>, sizes array<int>"
)
RANGES = "hash_range int, part bigint, hashes array<bigint>, uses array<bigint>"
COUNTS = "hash_range int, part bigint, known array<bigint>, total bigint, distinct bigint"
WEIGHTS = ", ".join(["row int", "n bigint", *(f"w{i} double" for i in range(WIDTH))])
SHARES = "mixture int, n bigint, s0 double, s1 double, s2 double, s3 double"
SCORES = "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, base_score double, score double"


@lru_cache(maxsize=2)
def vocabulary(ranks: bytes) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The tokenizer of a rank file's content, and which of its subwords start with a space."""
    parts = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    spaced = np.zeros(max(parts.values()) + 1, dtype=bool)
    spaced[[rank for token, rank in parts.items() if token[:1] == b" "]] = True
    return tiktoken.Encoding("subwords", pat_str=PIECES, mergeable_ranks=parts, special_tokens={}), spaced


def subwords_of(words: list[bytes], ranks: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Subword ids of words, one word after the other, and how many each has."""
    encoding, spaced = vocabulary(ranks)
    text = b"".join([b" " + x for x in words]).decode(errors="replace")
    ids = np.array(encoding.encode_ordinary(text), dtype=np.int32)
    starts = np.flatnonzero(spaced[ids]) if len(ids) else ids
    if len(starts) != len(words):  # a word holds an unusual kind of space
        rows = [encoding.encode_ordinary(" " + x.decode(errors="replace")) for x in words]
        return np.array([i for row in rows for i in row], dtype=np.int32), np.array([len(x) for x in rows], dtype=np.int32)
    return ids, np.diff(np.append(starts, len(ids))).astype(np.int32)


def _one(values: np.ndarray, kind: pa.DataType) -> pa.Array:
    """A list column of a single row."""
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), pa.array(values, kind))


def _gathered(rows: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """Batches put together while their texts have at most ``most`` bytes."""
    held, size = [], 0
    for batch in rows:
        more = batch.column(1).nbytes
        if held and size + more > most:
            yield from pa.Table.from_batches(held).combine_chunks().to_batches()
            held, size = [], 0
        held.append(batch)
        size += more
    if held:
        yield from pa.Table.from_batches(held).combine_chunks().to_batches()


def _parts(ranks: bytes):
    def cut(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _gathered(rows, PART_CHARS):
            ids, texts, held, rows_before = batch.column(0), batch.column(1).to_pylist(), batch.column(2).to_numpy(False).astype(bool), batch.column(3)
            for start, end in slices(texts, PART_CHARS):
                words = words_of(texts[start:end])
                hashes, first, codes = np.unique(words.hashes, return_index=True, return_inverse=True)
                counts = np.diff(words.offsets)
                learned = np.repeat(~held[start:end], counts)
                uses = np.bincount(codes[learned], minlength=len(hashes))
                spelled = [words.data[a:b] for a, b in zip(words.starts[first].tolist(), words.ends[first].tolist())]
                subwords, sizes = subwords_of(spelled, ranks)
                columns = {
                    "doc_ids": (ids.slice(start, end - start), pa.int64()), "held_out": (held[start:end], pa.bool_()), "counts": (counts, pa.int32()),
                    "codes": (codes, pa.int32()), "hashes": (hashes.view(np.int64), pa.int64()), "uses": (uses, pa.int64()),
                    "subwords": (subwords, pa.int32()), "sizes": (sizes, pa.int32()),
                }
                lists = {name: _one(values, kind) for name, (values, kind) in columns.items()}
                part = pa.array([rows_before[start].as_py()], pa.int64())
                yield pa.RecordBatch.from_arrays([part, *lists.values()], names=["part", *lists])

    return cut


def _values(batch: pa.RecordBatch, name: str, row: int) -> np.ndarray:
    """A list of one row as numbers."""
    return batch.column(name)[row].values.to_numpy(zero_copy_only=False)


def _in_ranges(bits: int):
    """Each part's words, whose hashes ascend, cut by the first ``bits`` bits of the hash."""

    def cut(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        starts = np.arange(1 << bits, dtype=np.uint64) << np.uint64(64 - bits)
        for batch in rows:
            for row in range(batch.num_rows):
                hashes, uses = _values(batch, "hashes", row), _values(batch, "uses", row)
                edges = np.append(np.searchsorted(hashes.view(np.uint64), starts), len(hashes))
                filled = np.flatnonzero(np.diff(edges))
                offsets = pa.array(np.append(edges[filled], len(hashes)), pa.int32())
                part = pa.array(np.full(len(filled), batch.column("part")[row].as_py()), pa.int64())
                lists = [pa.ListArray.from_arrays(offsets, pa.array(x, pa.int64())) for x in (hashes, uses)]
                yield pa.RecordBatch.from_arrays([pa.array(filled, pa.int32()), part, *lists], names=["hash_range", "part", "hashes", "uses"])

    return cut


def _count(words: pa.Table) -> pa.Table:
    """How often each word of one range stands in the training texts, listed by part in the order of its words.

    The range's sum of all counts and its number of counted words stand in the first row.
    """
    hashes, uses = (words[x].combine_chunks() for x in ("hashes", "uses"))
    distinct, codes = np.unique(hashes.flatten().to_numpy(), return_inverse=True)
    n = np.bincount(codes, uses.flatten().to_numpy(), len(distinct)).astype(np.int64)
    lengths = hashes.value_lengths().to_numpy()
    known = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(lengths)), pa.int32()), pa.array(n[codes]))
    sums = [pa.array([int(x), *[0] * (len(words) - 1)], pa.int64()) for x in (n.sum(), np.count_nonzero(n))]
    return pa.table([words["hash_range"], words["part"], known, *sums], names=["hash_range", "part", "known", "total", "distinct"])


def _links(classes: np.ndarray | None):
    """Counts of subwords, or of steps between subwords, over the training words of each part.

    With classes, a step goes from the class of a subword, or from a word's
    start, to the next subword, or to the word's end.
    """

    def count(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            for row in range(batch.num_rows):
                subwords, sizes, uses = (_values(batch, x, row).astype(np.int64) for x in ("subwords", "sizes", "uses"))
                weights = np.repeat(uses, sizes)
                if classes is None:
                    keys = subwords
                else:
                    keys, weights = np.concatenate(steps_of(subwords, sizes, classes)), np.concatenate([weights, uses])
                keys, where = np.unique(keys[weights > 0], return_inverse=True)
                n = np.bincount(where, weights[weights > 0], len(keys)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(n)], names=["key", "n"])

    return count


def steps_of(subwords: np.ndarray, sizes: np.ndarray, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The step to every subword, and each word's last step to its end, as class * tokens + next.

    ``classes`` has an entry for each subword, and one more for the end of a
    text, whose number also stands for the end of a word.
    """
    tokens = len(classes)
    ends = np.cumsum(sizes)
    before = np.empty(len(subwords), dtype=np.int64)
    before[1:] = classes[subwords[:-1]]
    before[ends - sizes] = CHAIN_CLASSES - 1
    return before * tokens + subwords, classes[subwords[ends - 1]].astype(np.int64) * tokens + tokens - 1


def by_frequency(counts: np.ndarray, classes: int) -> np.ndarray:
    """The most frequent tokens each in a class of its own, all others in the last one."""
    out = np.full(len(counts), classes - 1, dtype=np.int32)
    out[np.argsort(-counts, kind="stable")[: classes - 1]] = np.arange(classes - 1)
    return out


def in_texts(codes: np.ndarray, counts: np.ndarray, subwords: np.ndarray, sizes: np.ndarray, end: int) -> tuple[np.ndarray, ...]:
    """All tokens of some texts, each text followed by ``end``; tokens by text; which begin a word; and where each subword comes from and goes."""
    n = len(counts)
    lengths = sizes[codes].astype(np.int64)
    of_text = np.repeat(np.arange(n), counts)
    text_sizes = np.bincount(of_text, lengths, n).astype(np.int64) + 1
    starts = np.cumsum(lengths) - lengths
    source = np.arange(int(lengths.sum())) + np.repeat((np.cumsum(sizes) - sizes)[codes] - starts, lengths)
    place = np.arange(len(source)) + np.repeat(of_text, lengths)
    ids, first = np.full(len(source) + n, end, dtype=np.int32), np.ones(len(source) + n, dtype=bool)
    ids[place], first[place] = subwords[source], False
    first[starts + of_text] = True
    return ids, text_sizes, first, source, place


@dataclass
class LanguageModel:
    """The chain's counts, the attention model and how they are mixed."""

    keys: np.ndarray  #: steps in ascending order
    steps: np.ndarray  #: their counts
    totals: np.ndarray  #: counts by class
    single: np.ndarray  #: probability of each token, the end of a text last
    opens: np.ndarray  #: tokens that begin a word, and the end of a text
    chain_classes: np.ndarray
    chain_share: float = 0.5
    shares: np.ndarray = field(default_factory=lambda: np.full((3, 4), 0.25))  #: of the forecasts of a word, by how the last guess went

    def __post_init__(self) -> None:
        self.attention = Attention(Branches(self.single, self.opens))

    def chain(self, steps: np.ndarray) -> np.ndarray:
        """Probability of each step; unseen ones have a share by the token's own probability."""
        tokens = len(self.single)
        found = np.minimum(np.searchsorted(self.keys, steps), len(self.keys) - 1)
        seen = np.where(self.keys[found] == steps, self.steps[found], 0)
        begins = steps // tokens == CHAIN_CLASSES - 1
        # A word begins with certain tokens only; within it come the others, or its end.
        open_mass = self.single[self.opens].sum()
        own = self.single[steps % tokens] / np.where(begins, open_mass, 1 - open_mass + self.single[-1])
        return (seen + 5 * own) / (self.totals[steps // tokens] + 5)

    def spell(self, codes: np.ndarray, counts: np.ndarray, subwords: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Natural log probability of spelling each word, and of each text's end, in order.

        Texts have ``counts`` words, numbered by ``codes`` in a list of words with ``sizes`` subwords.
        Also returns which entries are words, and the first entry of each text.
        """
        ids, odds, goes_on, text_sizes, begins = self.tokens(codes, counts, subwords, sizes)
        return self.joined(self.chain_share * odds + (1 - self.chain_share) * goes_on * self.attended(ids, text_sizes), begins, codes, counts, subwords, sizes)

    def joined(self, odds: np.ndarray, begins: np.ndarray, codes: np.ndarray, counts: np.ndarray, subwords: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """What ``spell`` returns, from the probability of every token."""
        spelled = np.add.reduceat(np.log(odds), np.flatnonzero(begins))
        words = np.ones(len(spelled), dtype=bool)
        words[np.cumsum(counts + 1) - 1] = False
        if len(codes):
            spelled[words] += np.log(self.word_ends(subwords, sizes))[codes]
        return spelled, words, np.cumsum(counts + 1) - counts - 1

    def word_ends(self, subwords: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Probability that each word ends where it does."""
        return self.chain(steps_of(subwords, sizes, self.chain_classes)[1])

    def tokens(self, codes: np.ndarray, counts: np.ndarray, subwords: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, ...]:
        """All tokens with each text's end; the chain's probability of each; that its word goes on; tokens by text; which begin a word."""
        tokens = len(self.single)
        text_end = np.array([CHAIN_CLASSES * tokens - 1], dtype=np.int64)
        to_next = self.chain(steps_of(subwords, sizes, self.chain_classes)[0]) if len(sizes) else np.empty(0)
        begins = np.cumsum(sizes) - sizes
        ends = self.chain(np.arange(CHAIN_CLASSES, dtype=np.int64) * tokens + tokens - 1)
        stays = np.ones(len(subwords))
        stays[1:] -= ends[self.chain_classes[subwords[:-1]]]
        stays[begins] = 1
        ids, text_sizes, first, source, place = in_texts(codes, counts, subwords, sizes, tokens - 1)
        odds, goes_on = np.full(len(ids), self.chain(text_end)[0]), np.ones(len(ids))
        odds[place], goes_on[place] = to_next[source], stays[source]
        return ids, odds, goes_on, text_sizes, first

    def blocks(self, ids: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The token before each one, one block of context first; which blocks begin a text; the tokens' places."""
        places, first, n = in_blocks(sizes)
        end = len(self.single) - 1
        read = np.full((n + 1) * BLOCK, end, dtype=np.int32)
        read[BLOCK + places] = np.append(end, ids[:-1])  # a text follows the end of another
        return read.reshape(-1, BLOCK), first, places

    def attended(self, ids: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """The attention model's probability of every token among those that begin a word, or among the others."""
        read, first, places = self.blocks(ids, sizes)
        out = np.empty(len(ids))
        for part, here in batches(len(first), places):
            out[here] = self.attention.odds(read[part.start : part.stop + 1], first[part], places[here] - part.start * BLOCK, ids[here])
        return out

    def mixtures(self, codes: np.ndarray, counts: np.ndarray, subwords: np.ndarray, sizes: np.ndarray, others: np.ndarray, end_share: float) -> Iterator[tuple[int, int, np.ndarray]]:
        """The shares that suit some texts best, each with its number and the forecasts it rests on; number 3 is the chain's.

        ``others`` has each word's share of the training words outside of the place where it is scored.
        """
        ids, odds, goes_on, text_sizes, begins = self.tokens(codes, counts, subwords, sizes)
        both = np.stack([odds, goes_on * self.attended(ids, text_sizes)])
        shares = _mixture(both)
        yield 3, len(ids), np.append(shares, [0, 0])
        spelled, words, _ = self.joined(shares @ both, begins, codes, counts, subwords, sizes)
        state, forecasts = _from_text(codes, counts, words)
        forecasts[0] = end_share
        forecasts[0, words] = others[codes]
        forecasts[3] = np.exp(spelled)
        for k in range(3):
            if n := int((state == k).sum()):
                yield k, n, _mixture(forecasts[:, state == k])

    def log_odds(self, codes: np.ndarray, counts: np.ndarray, subwords: np.ndarray, sizes: np.ndarray, shares: np.ndarray, end_share: float) -> np.ndarray:
        """log10 probability of each text, given each word's share of the training words."""
        spelled, words, starts = self.spell(codes, counts, subwords, sizes)
        state, forecasts = _from_text(codes, counts, words)
        forecasts[0] = end_share
        forecasts[0, words] = shares[codes]
        weights = self.shares[state]
        with np.errstate(divide="ignore"):
            whole = np.log((forecasts[:3] * weights.T[:3]).sum(axis=0))
        return np.add.reduceat(np.logaddexp(whole, spelled + np.log(weights[:, 3])), starts) / np.log(10)


def _from_text(codes: np.ndarray, counts: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What a text so far says about its next word, for every word and end.

    Returns a state (0: the word before is new, 1: it stood there before, 2: and
    the guess made for it was right) and a table of forecasts, whose rows 1 and 2
    are the word's share of the text so far and whether the guess is right. The guess is the
    word that came after the last place of the word before.
    """
    text = np.repeat(np.arange(len(counts)), counts)
    n = len(codes)
    place = np.arange(n) - (np.cumsum(counts) - counts)[text]
    order = np.argsort(text * (1 << 32) + codes, kind="stable")
    same = np.zeros(n, dtype=bool)
    same[1:] = (codes[order[1:]] == codes[order[:-1]]) & (text[order[1:]] == text[order[:-1]])
    last = np.full(n, -1)
    last[order[1:]] = np.where(same[1:], order[:-1], -1)
    groups = np.maximum.accumulate(np.where(same, 0, np.arange(n)))
    times = np.empty(n, dtype=np.int64)
    times[order] = np.arange(n) - groups
    # Entry i foretells what comes after word i - 1 of its text; ends are entries as well.
    known, right = np.zeros(len(words), dtype=bool), np.zeros(len(words), dtype=bool)
    at = np.flatnonzero(words)
    known[at + 1] = last >= 0
    inside = np.flatnonzero(place > 0)
    before = last[inside - 1]
    right[at[inside]] = (before >= 0) & (codes[before + 1] == codes[inside])
    state = known.astype(np.int64)
    state[1:] += known[1:] & right[:-1]
    forecasts = np.zeros((4, len(words)))
    forecasts[1, at] = times / np.maximum(place, 1)
    forecasts[2] = right
    return state, forecasts


def _mixture(forecasts: np.ndarray) -> np.ndarray:
    """The shares of several forecasts at which they fit best together."""
    shares = np.full(len(forecasts), 1 / len(forecasts))
    for _ in range(40):
        before = shares
        mixed = forecasts * shares[:, None]
        mixed /= np.maximum(mixed.sum(axis=0), 1e-300)
        shares = np.maximum(mixed.mean(axis=1), 1e-4)
        shares /= shares.sum()
        if np.abs(shares - before).max() < 1e-3:
            break
    return shares


def _known(batch: pa.RecordBatch, row: int, words: int) -> np.ndarray:
    """How often each of a part's words stands in the training texts."""
    found = batch.column("known")[row].values
    return found.to_numpy(zero_copy_only=False) if found is not None and len(found) else np.zeros(words, dtype=np.int64)


def _training_texts(batch: pa.RecordBatch, row: int, turn: int | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Words and word counts of a part's training texts, some at a time; with ``turn`` those of one round."""
    counts, codes = _values(batch, "counts", row), _values(batch, "codes", row)
    chosen = ~_values(batch, "held_out", row).astype(bool)
    if turn is not None:
        chosen &= (np.arange(len(counts)) + int(batch.column("part")[row].as_py())) % ROUNDS == turn
    codes, counts = codes[np.repeat(chosen, counts)], counts[chosen]
    ends = np.append(0, np.cumsum(counts))
    for start, end in _texts(counts):
        yield codes[ends[start] : ends[end]], counts[start:end]


def _train(model: LanguageModel, turn: int):
    """Attention's weights after a task's training texts of one round, with how often each row was changed."""

    def train(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        training = Training(model.attention, RATE / (1 + turn))
        for batch in rows:
            for row in range(batch.num_rows):
                subwords, sizes = _values(batch, "subwords", row), _values(batch, "sizes", row)
                for codes, counts in _training_texts(batch, row, turn):
                    ids, text_sizes, *_ = in_texts(codes, counts, subwords, sizes, len(model.single) - 1)
                    training.fit(*model.blocks(ids, text_sizes), ids)
        changed = np.flatnonzero(training.uses)
        columns = [changed.astype(np.int32), training.uses[changed], *model.attention.rows[changed].T.astype(np.float64)]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], names=[x.split()[0] for x in WEIGHTS.split(", ")])

    return train


def _mix(model: LanguageModel, total: int, ended: int):
    """The mixtures that suit each part's training texts best."""

    def mix(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            for row in range(batch.num_rows):
                subwords, sizes = _values(batch, "subwords", row), _values(batch, "sizes", row)
                others = np.maximum(_known(batch, row, len(sizes)) - 1, 0) / max(total - 1, 1)
                for codes, counts in _training_texts(batch, row):
                    found = [(k, n, *shares.tolist()) for k, n, shares in model.mixtures(codes, counts, subwords, sizes, others, (ended - 1) / max(total - 1, 1))]
                    yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*found), (pa.int32(), pa.int64(), *[pa.float64()] * 4))], names=[x.split()[0] for x in SHARES.split(", ")])

    return mix


def _average(found: DataFrame, key: str) -> pd.DataFrame:
    """The mean of all other columns by key, weighted by ``n``; there are no more keys than the model has rows."""
    values = [x for x in found.columns if x not in (key, "n")]
    return found.groupBy(key).agg(*((F.sum(F.col(x) * F.col("n")) / F.sum("n")).alias(x) for x in values)).toPandas().set_index(key)


def _score(model: LanguageModel, total: int, distinct: int, ended: int):
    def score(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scale = total + 0.5 * (distinct + 1)
        for batch in rows:
            for row in range(batch.num_rows):
                counts, codes, subwords, sizes = (_values(batch, x, row) for x in ("counts", "codes", "subwords", "sizes"))
                known = _known(batch, row, len(sizes))
                of_text = np.repeat(np.arange(len(counts)), counts)
                base = np.bincount(of_text, np.log10((known + 0.5) / scale)[codes], len(counts)) + np.log10((ended + 0.5) / scale)
                n_known = np.bincount(of_text, (known > 0)[codes], len(counts)).astype(np.int64) + (ended > 0)
                scores = np.empty(len(counts))
                for start, end in _texts(counts):
                    first, last = counts[:start].sum(), counts[:end].sum()
                    scores[start:end] = model.log_odds(codes[first:last], counts[start:end], subwords, sizes, known / max(total, 1), ended / max(total, 1))
                columns = [batch.column("doc_ids")[row].values, batch.column("held_out")[row].values, *map(pa.array, (counts.astype(np.int64) + 1, n_known, base, scores))]
                yield pa.RecordBatch.from_arrays(columns, names=[x.split()[0] for x in SCORES.split(", ")])

    return score


def _texts(counts: np.ndarray, most: int = 1 << 18) -> Iterator[tuple[int, int]]:
    """Runs of texts of about ``most`` words."""
    ends, start = np.cumsum(counts), 0
    while start < len(counts):
        end = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + most, side="right")))
        yield start, end
        start = end


def _learn(parts: DataFrame, ranks: bytes, total: int, ended: int, counted: DataFrame | None = None) -> LanguageModel:
    """The model of all training texts; ``counted`` has the parts with their words' counts as ``known``, if ``parts`` lacks these."""
    _, spaced = vocabulary(ranks)
    tokens = len(spaced) + 1

    def gathered(classes: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
        counts = parts.select("subwords", "sizes", "uses").mapInArrow(_links(classes), "key bigint, n bigint")
        found = counts.groupBy("key").agg(F.sum("n").alias("n")).orderBy("key").toPandas()  # bounded by the vocabulary
        return found.key.to_numpy(dtype=np.int64), found.n.to_numpy(dtype=np.float64)

    keys, n = gathered(None)
    counts = np.zeros(tokens)
    counts[keys], counts[-1] = n, ended
    chain_classes = np.minimum(by_frequency(counts, CHAIN_CLASSES - 1), CHAIN_CLASSES - 2)
    keys, n = gathered(chain_classes)
    text_end = CHAIN_CLASSES * tokens - 1  # from a word's start to the end of the text
    keys, n = np.append(keys, text_end), np.append(n, float(ended))
    totals = np.bincount(keys // tokens, n, CHAIN_CLASSES)
    single = (counts + 0.5) / (counts + 0.5).sum()
    model = LanguageModel(keys, n, totals, single, np.append(spaced, True), chain_classes)
    for turn in range(ROUNDS):
        weights = _average(parts.select("part", "held_out", "counts", "codes", "subwords", "sizes").mapInArrow(_train(model, turn), WEIGHTS), "row")
        model.attention.rows[weights.index] = weights.to_numpy()
    for k, shares in _average((parts if counted is None else counted).mapInArrow(_mix(model, total, ended), SHARES), "mixture").iterrows():
        if k == 3:
            model.chain_share = float(shares.iloc[0])
        else:
            model.shares[k] = shares
    return model


def score_documents(documents: DataFrame, ranks_path: str) -> DataFrame:
    """Score ``documents(doc_id, text, held_out)``, learning from those that are not held out.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score,
    score``. A text's tokens are its words and one end. ``base_score`` sums the
    log10 of the tokens' smoothed shares of all training tokens, ``score`` is the
    model's log10 probability. A null or empty text has its end only; a null
    ``held_out`` counts as true. Repeated rows and rows without an id are scored like others. Without training texts every score still is a number.
    """
    with open(ranks_path, "rb") as file:
        ranks = file.read()
    spark = documents.sparkSession
    folder, table = job_dir(spark, "language-model"), f"language_model_parts_{uuid4().hex}"
    documents = documents.select("doc_id", "text", F.coalesce("held_out", F.lit(True)).alias("held_out"))
    # A part is numbered by its first row, as ids can be repeated or missing.
    cut = documents.withColumn("row", F.monotonically_increasing_id()).mapInArrow(_parts(ranks), PART)
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    try:
        with small_batches(spark, TEXT_ROWS):
            cut.write.bucketBy(buckets, "part").option("compression", "zstd").option("path", f"{folder}/parts").saveAsTable(table)
        with small_batches(spark, 1):  # a part is large enough by itself
            return _scored(documents, spark.table(table), ranks, folder)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table}")  # its name only, the files stay


def _scored(documents: DataFrame, parts: DataFrame, ranks: bytes, folder: str) -> DataFrame:
    """Count the words of all parts, learn from the training texts and write the scores."""
    entries = parts.agg(F.sum(F.size("uses"))).first()[0] or 0
    bits = max(RANGE_BITS, (entries // RANGE_WORDS).bit_length())
    ranges = parts.select("part", "hashes", "uses").mapInArrow(_in_ranges(bits), RANGES)
    counts = write_table(ranges.groupBy("hash_range").applyInArrow(_count, COUNTS), f"{folder}/counts")
    words = counts.agg(F.coalesce(F.sum("total"), F.lit(0)).alias("total"), F.coalesce(F.sum("distinct"), F.lit(0)).alias("distinct")).first()
    ended = documents.where("NOT held_out").count()
    total, distinct = words.total + ended, words.distinct + (ended > 0)

    in_order = F.array_sort(F.collect_list(F.struct("hash_range", "known")))  # a part's distinct words at most
    known = counts.groupBy("part").agg(F.flatten(in_order.getField("known")).alias("known"))
    counted = parts.drop("hashes", "uses").join(known.hint("shuffle_hash"), "part", "left")
    model = _learn(parts, ranks, total, ended, counted)
    scored = write_table(counted.mapInArrow(_score(model, total, distinct, ended), SCORES), f"{folder}/scores")
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(total).cast("bigint").alias("train_tokens"), "base_score", "score")
