"""Verdicts on URLs by a cascade of Bloom filters.

Rules allow or block a host with all its subdomains, from a path prefix on; the
longest rule that fits a URL decides. A URL's possible rules are few: each
ending of its host with each path length that rules have. A cascade tells which
of these keys are listed. Its first filter holds the listed keys, the next one
the keys of the corpus that pass the first by mistake, and so on in turn until
no mistake is left. Since the filters are built over every key that the corpus
holds, the answer is exact for these, and no join is needed to look a key up.

The first filter lets through so few keys that about as many are mistaken as
are listed. So all filters together are bounded by the list, not by the corpus.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendscope.llm.words import mix
from spendscope.sources.storage import job_dir, write_table


@dataclass(frozen=True)
class Rule:
    """``allow`` or ``block`` for a host, its subdomains, and paths that start with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def key(self) -> str:
        return self.host + self.path


def url_host(url: Column) -> Column:
    """From the first ``://`` to the next slash, question mark or hash sign, A-Z lower-cased; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """From the host's end to the next question mark or hash sign; empty for a null URL or one without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def rule_keys(host: Column, path: Column, lengths: list[int], most_labels: int) -> Column:
    """The keys of all rules that could fit, the longest first; no rule's host has more than ``most_labels`` labels."""
    labels = F.split(host, r"\.")
    endings = F.transform(F.sequence(F.greatest(F.lit(1), F.size(labels) - most_labels + 1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    starts = F.array_distinct(F.array(*(F.substring(path, 1, n) for n in lengths)))
    keys = F.flatten(F.transform(endings, lambda x: F.transform(starts, lambda y: F.concat(x, y))))
    return F.reverse(F.array_sort(F.transform(F.array_distinct(keys), lambda x: F.struct(F.length(x).alias("n"), x.alias("key")))))


@dataclass
class BloomFilter:
    """Bits that a key sets at several places, found from its 64-bit hash."""

    bits: np.ndarray  #: 64 a word
    places: int
    seed: int

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        found = np.ones(len(hashes), dtype=bool)
        for k in range(self.places):
            at = mix(hashes, self.seed + k) % np.uint64(64 * len(self.bits))
            found &= (self.bits[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1)).astype(bool)
        return found


def build_filter(keys: DataFrame, count: int, rate: float, seed: int) -> BloomFilter:
    """A filter over ``keys(hash)`` that other keys pass at about ``rate``.

    Tasks find the places and Spark joins them; the driver gets the filter's
    words only, whose number follows from ``count`` and ``rate``.
    """
    places = max(1, round(-math.log2(rate)))
    words = max(1, math.ceil(count * -math.log(rate) / math.log(2) ** 2 / 64))

    @F.pandas_udf(T.ArrayType(T.LongType()))
    def places_of(hashes: pd.Series) -> pd.Series:
        values = hashes.to_numpy(dtype=np.int64).view(np.uint64)
        return pd.Series(list(np.column_stack([(mix(values, seed + k) % np.uint64(64 * words)).astype(np.int64) for k in range(places)])))

    at = keys.select(F.explode(places_of("hash")).alias("at"))
    found = at.groupBy(F.expr("at div 64").alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, int(at % 64))")).alias("bits")).toPandas()
    bits = np.zeros(words, dtype=np.uint64)
    bits[found.word.to_numpy(dtype=np.int64)] = found.bits.to_numpy(dtype=np.int64).view(np.uint64)
    return BloomFilter(bits, places, seed)


@dataclass
class Cascade:
    """Filters in turn for listed keys and for keys mistaken for them."""

    levels: list[BloomFilter]

    def listed(self, hashes: np.ndarray) -> np.ndarray:
        """A key is listed if the first filter that doesn't hold it holds mistakes."""
        out = np.full(len(hashes), len(self.levels) % 2 == 1)
        left = np.arange(len(hashes))
        for k, level in enumerate(self.levels):
            held = level.holds(hashes[left])
            out[left[~held]] = k % 2 == 1
            left = left[held]
        return out


def _hashes(keys: DataFrame) -> DataFrame:
    return keys.where("key IS NOT NULL").select(F.xxhash64("key").alias("hash")).distinct()


def build_cascade(universe: DataFrame, listed: DataFrame) -> Cascade:
    """The cascade that is exact for every key of ``universe(key)``; ``listed(key)`` may hold others too.

    Keys count once however often they occur; null keys count for nothing.
    """
    folder = job_dir(universe.sparkSession, "cascade")
    inside = write_table(_hashes(listed), f"{folder}/listed")
    outside = write_table(_hashes(universe).join(inside, "hash", "left_anti"), f"{folder}/outside")
    here, there = inside.count(), outside.count()
    levels: list[BloomFilter] = []
    while here:
        rate = min(0.5, max(here / max(there, 1), 2.0**-40) / 2) if not levels else 0.25
        level = build_filter(inside, here, rate, 64 * len(levels))
        levels.append(level)
        holds = F.pandas_udf(lambda x, level=level: pd.Series(level.holds(x.to_numpy(dtype=np.int64).view(np.uint64))), T.BooleanType())
        mistaken = write_table(outside.where(holds("hash")), f"{folder}/{len(levels)}")
        inside, outside, here, there = mistaken, inside, mistaken.count(), here
    return Cascade(levels)


def listed_keys(universe: DataFrame, listed: DataFrame) -> Callable[[Column], Column]:
    """A test of whether a key of ``universe(key)`` is in ``listed(key)``, without a join."""
    cascade = build_cascade(universe, listed)

    @F.arrow_udf(T.BooleanType())
    def is_listed(hashes: pa.Array) -> pa.Array:
        return pa.array(cascade.listed(hashes.to_numpy(zero_copy_only=False).view(np.uint64)), pa.bool_())

    return lambda key: is_listed(F.xxhash64(key))


def judge_urls(pages: DataFrame, rules: list[Rule], default: str = "allow") -> DataFrame:
    """``pages(page_id, url)`` with ``host, path, rule, verdict``.

    ``rule`` is the key of the longest rule that fits, or null; then the URL is
    in no list and its verdict is ``default``.
    """
    spark = pages.sparkSession
    lengths = sorted({len(x.path) for x in rules})
    parts = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    keys = rule_keys(F.col("host"), F.col("path"), lengths or [0], max((x.host.count(".") + 1 for x in rules), default=1))
    # Pages of one host and section share their keys, so these are told apart once.
    short = F.substring("path", 1, max(lengths, default=0))
    universe = parts.select("host", short.alias("path")).distinct().select(F.explode(keys).alias("x")).select("x.key").distinct()
    listed = {verdict: [x.key for x in rules if x.verdict == verdict] for verdict in ("allow", "block")}
    cascades = {verdict: build_cascade(universe, spark.createDataFrame([(x,) for x in found], "key string")) for verdict, found in listed.items() if found}

    @F.pandas_udf("rule string, verdict string")
    def judged(hashes: pd.Series, names: pd.Series) -> pd.DataFrame:
        counts = np.array([len(x) for x in hashes])
        flat = np.concatenate([np.empty(0, dtype=np.int64), *hashes]).astype(np.int64).view(np.uint64)
        verdicts = np.full(len(flat), None, dtype=object)
        for verdict, cascade in cascades.items():
            verdicts[cascade.listed(flat)] = verdict
        rows, start = [], 0
        for n, keys_ in zip(counts, names):
            hit = next((k for k in range(n) if verdicts[start + k]), None)
            rows.append((None, default) if hit is None else (keys_[hit], verdicts[start + hit]))
            start += n
        return pd.DataFrame(rows, columns=["rule", "verdict"])

    found = parts.withColumn("keys", keys)
    hashes = F.transform("keys", lambda x: F.xxhash64(x.key))
    names = F.transform("keys", lambda x: x.key)
    return found.select("page_id", "host", "path", judged(hashes, names).alias("x")).select("page_id", "host", "path", "x.rule", "x.verdict")
