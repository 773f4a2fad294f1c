"""Exact nearest vectors by inner product, with a ball tree in each shard.

Vectors are dealt to shards at random and every shard builds a ball tree. For a
query q, no vector in a ball of centre c and radius r can exceed q.c + |q| r, so
nodes are visited by that bound, highest first, until it falls below the k-th
best score so far. One shard goes first, and its k-th scores are shared with
the others, which then leave out most of their nodes from the start.

Queries come in blocks of bounded size, which each task searches as a whole.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendscope.sources.storage import job_dir, write_table

LEAF = 128
#: Vectors of a shard; the number of shards follows from the table.
SHARD_ROWS = 50_000
#: Numbers in a block of queries that goes to every task.
BLOCK_NUMBERS = 1 << 22

FOUND = "query_id bigint, vec_id bigint, score bigint"


def scaled_integers(vector: Column, scale: int = 1024) -> Column:
    """Every component x as ``floor(scale * x)``; null for a vector that is null or holds null, NaN or infinity."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < float("inf")))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double")))


class BallTree:
    """A binary tree over the rows of a matrix, cut at the median of the widest component."""

    def __init__(self, rows: np.ndarray):
        self.order = np.arange(len(rows))
        self.nodes: list[tuple[np.ndarray, float, int, int, int, int]] = []  # centre, radius, start, end, left, right
        self.rows = rows
        self._build(0, len(rows))
        self.rows = rows[self.order]
        self.centres = np.array([x[0] for x in self.nodes])
        self.radii = np.array([x[1] for x in self.nodes])

    def _build(self, start: int, end: int) -> int:
        part = self.rows[self.order[start:end]]
        centre = part.mean(axis=0)
        radius = float(np.sqrt(((part - centre) ** 2).sum(axis=1).max()))
        number = len(self.nodes)
        self.nodes.append((centre, radius, start, end, -1, -1))
        if end - start > LEAF and radius > 0:
            axis = int(np.ptp(part, axis=0).argmax())
            middle = (end - start) // 2
            self.order[start:end] = self.order[start:end][np.argpartition(part[:, axis], middle)]
            left, right = self._build(start, start + middle), self._build(start + middle, end)
            self.nodes[number] = (centre, radius, start, end, left, right)
        return number

    def search(self, query: np.ndarray, ids: np.ndarray, own: int, k: int, least: float) -> list[tuple[float, int]]:
        """The ``k`` best (score, -id) of other rows with a score of at least ``least``; ``ids`` are in tree order."""
        norm = float(np.sqrt(query @ query))
        bounds = self.centres @ query + norm * self.radii
        bounds += 1e-6 * (1 + np.abs(bounds))  # for rounding
        best: list[tuple[float, int]] = []
        queue = [(-bounds[0], 0)]
        while queue:
            bound, number = heapq.heappop(queue)
            if -bound < least:
                break
            _, _, start, end, left, right = self.nodes[number]
            if left >= 0:
                for child in (left, right):
                    if bounds[child] >= least:
                        heapq.heappush(queue, (-bounds[child], child))
                continue
            scores = self.rows[start:end] @ query
            for i in np.flatnonzero(scores >= least).tolist():
                if ids[start + i] != own:
                    x = (float(scores[i]), -int(ids[start + i]))
                    if len(best) < k:
                        heapq.heappush(best, x)
                    elif x > best[0]:
                        heapq.heapreplace(best, x)
            if len(best) == k:
                least = max(least, best[0][0])
        return best


def _search(vectors: DataFrame, queries: dict[int, tuple[np.ndarray, np.ndarray]], k: int, least: dict[int, float]) -> DataFrame:
    """Each shard's best rows for a block of queries, by number of components."""

    def shard(frame: pd.DataFrame) -> pd.DataFrame:
        out = []
        for size, own in frame.groupby(frame["numbers"].map(len)):
            if size in queries:
                tree = BallTree(np.stack(own["numbers"].to_list()).astype(np.float64))
                ids = own["vec_id"].to_numpy()[tree.order]
                for query, row in zip(*queries[size]):
                    out += [(query, -i, int(score)) for score, i in tree.search(row, ids, query, k, least.get(int(query), -np.inf))]
        return pd.DataFrame(out, columns=["query_id", "vec_id", "score"])

    return vectors.groupBy("shard").applyInPandas(shard, FOUND)


def _blocks(queries: DataFrame) -> Iterator[dict[int, tuple[np.ndarray, np.ndarray]]]:
    """Queries in blocks of about ``BLOCK_NUMBERS`` numbers, by number of components."""
    block: dict[int, list] = {}
    numbers = 0
    for x in queries.toLocalIterator():
        block.setdefault(len(x.numbers), []).append(x)
        numbers += len(x.numbers) + 1
        if numbers >= BLOCK_NUMBERS:
            yield _arrays(block)
            block, numbers = {}, 0
    if block:
        yield _arrays(block)


def _arrays(block: dict[int, list]) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    return {n: (np.array([x.vec_id for x in rows]), np.array([x.numbers for x in rows], dtype=np.float64).reshape(len(rows), n)) for n, rows in block.items()}


def best(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` highest scores of each query, ties to the smaller id, as ``query_id, rank, vec_id, score``."""
    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.distinct().withColumn("rank", F.row_number().over(by_score))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """For each query the ``k`` rows of highest inner product, all if there are fewer.

    ``vectors(vec_id, numbers)`` holds whole numbers as doubles, whose products
    must stay below 2^53. ``is_query`` marks the rows that are queries too; a row is
    no candidate of its own. Rows without an id or numbers take no part, and
    vectors are compared with those of as many components. A row that is given
    several times counts once. Returns ``query_id, rank, vec_id, score``.
    """
    folder = job_dir(vectors.sparkSession, "nearest-vectors")
    vectors = vectors.where("vec_id IS NOT NULL AND numbers IS NOT NULL").select("vec_id", "numbers", is_query.alias("is_query"))
    vectors = vectors.groupBy("vec_id", "numbers").agg(F.max("is_query").alias("is_query"))  # copies would take the places of other rows
    vectors = write_table(vectors, f"{folder}/vectors")
    shards = max(2, -(-vectors.count() // SHARD_ROWS), vectors.sparkSession.sparkContext.defaultParallelism)
    vectors = vectors.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)))
    results = []
    for number, block in enumerate(_blocks(vectors.where("is_query").select("vec_id", "numbers"))):
        rows = vectors.select("shard", "vec_id", "numbers")
        first = write_table(_search(rows.where("shard = 0"), block, k, {}), f"{folder}/{number}-first")
        known = first.groupBy("query_id").agg(F.min("score").alias("least"), F.count("*").alias("n")).where(F.col("n") >= k)
        least = {x.query_id: float(x.least) for x in known.collect()}  # one number for each query of the block
        rest = _search(rows.where("shard > 0"), block, k, least)
        results.append(write_table(best(first.unionByName(rest), k), f"{folder}/{number}"))
    empty = vectors.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score bigint")
    return reduce(DataFrame.unionByName, results, empty)
