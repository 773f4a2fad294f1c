"""Phrases whose words keep company more often than chance would have it.

Only the longest windows are counted: every word with the next ones of its piece
as columns, padded where the piece ends. A shorter phrase is a prefix of such
windows, so one ROLLUP over the columns gives the counts of all phrases, of all
words and of the whole language, and the text is read once.

Windows travel between tasks as sorted text, many in a row. A task that holds all
windows of a word pair folds those seen too rarely into their prefix before
the ROLLUP: their own count can't matter any more, and their sum stays exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendscope.llm.words import mix, small_batches
from spendscope.sources.storage import job_dir, write_table

CHUNK = 1 << 22  #: bytes of text whose windows are counted together; a longer text alone
BUCKET = 1 << 22  #: bytes of text for each group of windows that is held in memory at once
PARTS = 64  #: in which a group's phrases are ranked before the best of all parts are

#: What each byte is: 0 part of a word, 1 between words, 2 between pieces.
_KIND = np.zeros(256, dtype=np.uint8)
_KIND[[0x20, 0x09]] = 1
_KIND[list(b".,;:!?\n\x0b\x0c\r")] = 2
_LOWER = bytes(b + 32 if 0x41 <= b <= 0x5A else b for b in range(256))


def windows_of(texts: list[bytes | None], size: int) -> tuple[pa.Array, list[np.ndarray], np.ndarray]:
    """The distinct words of some texts, the numbers of each word and of the next ones in its piece, and each word's text.

    Where a piece ends, the number is that of the empty word, which comes last.
    """
    parts = [(x or b"").translate(_LOWER) for x in texts]
    raw = np.frombuffer(b"\n".join([*parts, b""]), dtype=np.uint8)
    kind = _KIND[raw]
    inside = np.zeros(len(raw) + 1, dtype=bool)
    np.equal(kind, 0, out=inside[1:])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    piece = np.searchsorted(np.flatnonzero(kind == 2), starts)
    offsets = np.append(0, np.cumsum(ends - starts)).astype(np.int64)
    words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(raw[inside[1:]])).dictionary_encode()
    first = words.indices.to_numpy().astype(np.int64)
    distinct = pa.concat_arrays([words.dictionary.cast(pa.string()), pa.array([""])])
    columns = [first]
    for k in range(1, size):
        following = np.full(len(first), len(distinct) - 1)
        same = piece[k:] == piece[:-k]
        following[: len(same)][same] = first[k:][same]
        columns.append(following)
    bounds = np.cumsum([len(x) + 1 for x in parts])
    return distinct, columns, np.searchsorted(bounds, starts, side="right")


def _counted(names: list[str], columns: list, counts: np.ndarray | None = None) -> tuple[list[pa.Array], np.ndarray]:
    """Distinct rows of some columns and how many there are, or the sum of their counts."""
    table = pa.table([*columns, *([] if counts is None else [counts])], names=[*names, *([] if counts is None else ["n"])])
    found = table.group_by(names, use_threads=False).aggregate([([], "count_all") if counts is None else ("n", "sum")]).combine_chunks()
    return [found[x].combine_chunks() for x in names], found["count_all" if counts is None else "n_sum"].to_numpy()


def _cut(size: int, buckets: int):
    """Windows of all texts, counted by chunk, as one row for each group and bucket."""
    names = [f"w{k}" for k in range(size)]

    def rows(groups: list[str | None], texts: list[bytes | None]) -> pa.RecordBatch:
        distinct, columns, text = windows_of(texts, size)
        kinds = pa.array(groups, pa.string()).dictionary_encode("encode")
        group = kinds.indices.to_numpy(zero_copy_only=False).astype(np.int64)[text]
        (group, *columns), n = _counted(["group", *names], [group, *columns])
        group, columns = group.to_numpy(), [x.to_numpy() for x in columns]
        hashes = pd.util.hash_array(distinct.to_numpy(zero_copy_only=False), categorize=False)
        bucket = (mix(hashes[columns[0]] * np.uint64(31) + hashes[columns[min(1, size - 1)]]) % np.uint64(buckets)).astype(np.int64)
        order = np.lexsort((*reversed(columns), group, bucket))
        group, bucket = group[order], bucket[order]
        texts_of = pc.binary_join_element_wise(*(distinct.take(pa.array(x[order])) for x in columns), " ")
        new = np.flatnonzero(np.append(True, (bucket[1:] != bucket[:-1]) | (group[1:] != group[:-1]))) if len(order) else order
        offsets = pa.array(np.append(new, len(order)), pa.int32())
        lists = pc.binary_join(pa.ListArray.from_arrays(offsets, texts_of), "\n")
        return pa.RecordBatch.from_arrays(
            [pa.array(bucket[new]), kinds.dictionary.take(pa.array(group[new])), lists, pa.ListArray.from_arrays(offsets, pa.array(n[order].astype(np.int64)))],
            names=["bucket", "group", "windows", "counts"],
        )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups, texts, held = [], [], 0
        for batch in batches:
            for group, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist()):
                if held and held + len(text or b"") > CHUNK:
                    yield rows(groups, texts)
                    groups, texts, held = [], [], 0
                groups.append(group)
                texts.append(text)
                held += len(text or b"")
        if texts:
            yield rows(groups, texts)

    return cut


def _fold(size: int, minimum: int):
    """Sum the windows of each bucket, and cut each back to its longest prefix that is frequent enough."""
    names = [f"w{k}" for k in range(size)]

    def folded(group: str, windows: list[pa.Array], counts: list[pa.Array]) -> pa.RecordBatch:
        lines = pc.split_pattern(pa.concat_arrays(windows), "\n").flatten()
        (lines,), n = _counted(["line"], [lines], pa.concat_arrays(counts).flatten())
        words = pc.split_pattern(lines, " ").flatten()
        columns = [words.take(pa.array(np.arange(k, len(words), size))) for k in range(size)]
        kept, cut = np.ones(len(n), dtype=bool), columns[:1]
        for k in range(1, size):  # a bucket has all windows that begin with the same two words
            prefix = pc.binary_join_element_wise(*columns[: k + 1], " ").dictionary_encode().indices.to_numpy()
            kept = kept & (np.bincount(prefix, n)[prefix] >= minimum) & pc.not_equal(columns[k], "").to_numpy(zero_copy_only=False)
            cut.append(pc.if_else(pa.array(kept), columns[k], pa.scalar(None, pa.string())))
        columns, n = _counted(names, cut, n)
        return pa.RecordBatch.from_arrays([pa.array([group] * len(n), pa.string()), *columns, pa.array(n)], names=["group", *names, "n"])

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, windows, counts = None, [], []
        for batch in batches:
            keys = list(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()))
            for row, key in enumerate(keys):
                if key != at and windows:
                    yield folded(at[1], windows, counts)
                    windows, counts = [], []
                at = key
                windows.append(batch.column(2).slice(row, 1))
                counts.append(batch.column(3).slice(row, 1))
        if windows:
            yield folded(at[1], windows, counts)

    return fold


def phrase_counts(texts: DataFrame, size: int, minimum: int) -> DataFrame:
    """How often each phrase of up to ``size`` words occurs in ``texts(group, text)``, by group.

    Returns ``group, words, n`` with the words as an array. Phrases that occur less
    than ``minimum`` times are left out; the empty array has the number of all words.
    """
    spark = texts.sparkSession
    folder = job_dir(spark, "phrases")
    length = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), length // BUCKET)
    names = [f"w{k}" for k in range(size)]
    with small_batches(spark):
        cut = texts.select("group", "text").mapInArrow(_cut(size, buckets), "bucket bigint, group string, windows string, counts array<bigint>")
        dealt = cut.repartition("bucket").sortWithinPartitions("bucket", "group")
        windows = write_table(dealt.mapInArrow(_fold(size, minimum), ", ".join(["group string", *(f"{x} string" for x in names), "n bigint"])), f"{folder}/windows")
    level = F.expr(f"{size} - bit_count(grouping_id())")
    sums = windows.rollup("group", *names).agg(F.sum("n").alias("n"), level.alias("level")).where("level >= 0")
    words = F.slice(F.array(*names), 1, F.col("level"))
    found = sums.select("group", words.alias("words"), "n").where("NOT exists(words, x -> x IS NULL)").where(f"n >= {minimum} OR size(words) = 0")
    return write_table(found, f"{folder}/counts")


def collocations(texts: DataFrame, size: int = 3, minimum: int = 10, inside: int = 50, most: int = 2000) -> DataFrame:
    """The ``most`` strongest phrases of two to ``size`` words of each group of ``texts(group, text)``.

    A phrase is as strong as its weakest cut: its count squared, over the counts of
    both parts, in millionths. A phrase goes if some longer one that contains it
    occurs at least ``inside`` percent as often. Returns ``group, rank, phrase, a,
    l, r, n, score``: ``a`` counts the phrase, ``l`` and ``r`` the parts of its
    weakest cut, ``n`` all words of the group. Words are split at spaces and tabs,
    never across ``.,;:!?`` or line ends, with A-Z lower-cased. Null and empty texts
    have no words; a null group is a group of its own.
    """
    counts = phrase_counts(texts, size, minimum).withColumn("group", F.struct("group"))  # so that null equals null
    text = lambda words: F.array_join(words, " ")
    phrases = counts.where("size(words) > 1").select("group", "words", F.col("n").alias("a"))
    parts = counts.where("size(words) > 0").select("group", text(F.col("words")).alias("part"), "n")
    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("cut"))
    cuts = cuts.select("group", "words", "a", "cut", text(F.slice("words", 1, F.col("cut"))).alias("left"), text(F.slice("words", F.col("cut") + 1, size)).alias("right"))
    cuts = cuts.join(parts.withColumnsRenamed({"part": "left", "n": "l"}), ["group", "left"]).join(parts.withColumnsRenamed({"part": "right", "n": "r"}), ["group", "right"])
    wide = {x: f"CAST({x} AS decimal(15, 0))" for x in "alr"}
    score = F.expr(f"(1000000 * {wide['a']} * {wide['a']}) div ({wide['l']} * {wide['r']})")
    scored = cuts.groupBy("group", text(F.col("words")).alias("phrase")).agg(F.first("a").alias("a"), F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("weakest"))
    # Every shorter phrase of two words or more in each longer one.
    spans = F.expr("flatten(transform(sequence(2, size(words) - 1), n -> transform(sequence(1, size(words) - n + 1), i -> array_join(slice(words, i, n), ' '))))")
    within = phrases.where("size(words) > 2").select("group", F.explode(spans).alias("phrase"), "a").groupBy("group", "phrase").agg(F.max("a").alias("longer"))
    kept = scored.join(within, ["group", "phrase"], "left").where(f"longer IS NULL OR 100 * longer < {inside} * a")
    order = [F.desc("weakest.score"), F.desc("a"), "phrase"]
    # The best of each of many parts first, so no task sorts all phrases of a group.
    part = Window.partitionBy("group", F.pmod(F.xxhash64("phrase"), F.lit(PARTS))).orderBy(*order)
    best = kept.withColumn("rank", F.row_number().over(part)).where(f"rank <= {most}")
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("group").orderBy(*order))).where(f"rank <= {most}")
    totals = counts.where("size(words) = 0").select("group", "n")
    return best.join(totals, "group").select("group.group", "rank", "phrase", "a", "weakest.l", "weakest.r", "n", "weakest.score")
