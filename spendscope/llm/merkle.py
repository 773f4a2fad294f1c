"""Merkle trees over the rows of a table: one root for all data, and a proof for each row.

Rows are leaves. Every eight nodes in a row have the hash of their digests as
parent, level by level, until one node is left. Each group of rows has a tree of
its own, and the groups' roots are the leaves of one more tree.

Nodes are visited in the order of their labels (level, then place). A node sends
its digest to its parent through a priority queue that is ordered by label, so a
node finds all that it needs at the front when its turn comes. A second sweep runs
the other way: each node sends the siblings on its way to the root to its
children, until the leaves hold their proofs. A task handles blocks of 512 nodes
with the queue in memory. Messages between blocks are written to the shared
folder, and Spark's external sort brings them to their block in order, so memory
does not depend on the size of a tree and a lost executor costs its blocks only.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Callable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from spendscope.sources.storage import job_dir, write_table

FAN = 8  #: children of a node
LEVELS = 3  #: levels that a block spans
BLOCK = FAN**LEVELS

PROOF = "array<struct<before: string, after: string>>"
NODES = "tree string, place bigint, size bigint, digest string"


def row_digest(*columns: str | Column) -> Column:
    """Hash of a row's values: each ``-`` if null, else its length in bytes, ``:`` and the value as text."""
    texts = [(F.col(x) if isinstance(x, str) else x).cast("string") for x in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(x).cast("string"), F.lit(":"), x), F.lit("-")) for x in texts)), 256)


def fold(digest: Column, proof: Column) -> Column:
    """The root to which ``proof`` leads from a leaf of this digest."""
    return F.aggregate(proof, digest, lambda at, step: F.sha2(F.concat(step.before, at, step.after), 256))


def siblings(proof: Column) -> Column:
    """All digests of a proof in order, as one text."""
    return F.array_join(F.transform(proof, lambda step: F.concat(step.before, step.after)), "")


def levels_above(nodes: int) -> int:
    """Levels between so many nodes and their root."""
    levels = 0
    while nodes > 1:
        nodes, levels = -(-nodes // FAN), levels + 1
    return levels


def upward(digests: list[str], levels: int) -> dict[tuple[int, int], list[str]]:
    """Children's digests of every node of a block, by label; the last label is that of the block's top."""
    queue = [((1, i // FAN), i, digest) for i, digest in enumerate(digests)] if levels else []
    children: dict[tuple[int, int], list[str]] = {}
    while queue:
        label = queue[0][0]
        children[label] = received = []
        while queue and queue[0][0] == label:
            received.append(heapq.heappop(queue)[2])
        level, place = label
        if level < levels:
            heapq.heappush(queue, ((level + 1, place // FAN), place, _hash("".join(received))))
    return children


def downward(children: dict[tuple[int, int], list[str]], proof: list, leaves: int) -> list[list]:
    """The proof of every leaf of a block, given that of the block's top."""
    proofs = [proof] * leaves
    queue = [((-level, -place), proof) for level, place in [next(reversed(children), (0, 0))] if level]
    while queue:
        (level, place), proof = heapq.heappop(queue)
        received = children[-level, -place]
        for k, _ in enumerate(received):
            step = {"before": "".join(received[:k]), "after": "".join(received[k + 1 :])}
            at = -place * FAN + k
            if level == -1:
                proofs[at] = [step, *proof]
            else:
                heapq.heappush(queue, ((level + 1, -at), [step, *proof]))
    return proofs


def _hash(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
    """Rows of one block at a time; they come sorted by tree and place."""
    rows = (row for batch in batches for part in range(0, batch.num_rows, BLOCK) for row in batch.slice(part, BLOCK).to_pylist())
    for _, block in groupby(rows, key=lambda row: (row["tree"], row["place"] // BLOCK)):
        yield list(block)


def _in_batches(rows: Iterator[dict], kinds: pa.Schema, most: int = 4096) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == most:
            yield pa.RecordBatch.from_pylist(held, schema=kinds)
            held = []
    yield pa.RecordBatch.from_pylist(held, schema=kinds)


def _climb(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The top of every block, as a node among the tops of its tree."""

    def tops() -> Iterator[dict]:
        for block in _blocks(batches):
            first = block[0]
            children = upward([x["digest"] for x in block], min(LEVELS, levels_above(first["size"])))
            digest = _hash("".join(children[next(reversed(children))])) if children else first["digest"]
            yield {"tree": first["tree"], "place": first["place"] // BLOCK, "size": -(-first["size"] // BLOCK), "digest": digest}

    yield from _in_batches(tops(), pa.schema([("tree", pa.string()), ("place", pa.int64()), ("size", pa.int64()), ("digest", pa.string())]))


def _descend(kinds: pa.Schema) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Proofs of all nodes; a block's first row holds the proof of its top."""

    def descend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def proofs() -> Iterator[dict]:
            for top, *block in _blocks(batches):
                children = upward([x["digest"] for x in block], min(LEVELS, levels_above(block[0]["size"])))
                for row, proof in zip(block, downward(children, top["proof"], len(block))):
                    yield row | {"proof": proof, "subroot": top["subroot"], "root": top["root"]}

        yield from _in_batches(proofs(), kinds)

    return descend


def numbered(leaves: DataFrame, folder: str) -> DataFrame:
    """Give the rows of each ``tree`` their ``place`` by ``rank``, from 0, and the tree's ``size``.

    Rows are sorted across all tasks, however large a tree is; equal ranks are
    ordered by digest, and rows that are equal in both can stand in any order.
    """
    order = ["tree", "rank", "digest", "copy"]
    leaves = leaves.withColumn("copy", F.monotonically_increasing_id())
    rows = leaves.repartitionByRange(*order).sortWithinPartitions(*order).drop("copy").withColumn("row", F.monotonically_increasing_id())
    rows = write_table(rows, f"{folder}/sorted").withColumn("part", F.expr("shiftright(row, 33)"))
    parts = rows.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    before = F.coalesce(F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = parts.select(F.col("tree").alias("of"), F.col("part").alias("p"), (before - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("size"))
    placed = rows.join(parts, F.col("tree").eqNullSafe(F.col("of")) & (F.col("part") == F.col("p")))
    return placed.withColumn("place", F.col("row") + F.col("shift")).drop("of", "p", "shift", "row", "part", "rank")


def _sorted_blocks(nodes: DataFrame) -> DataFrame:
    """Nodes by block, in order within each; the messages for a block stand before its nodes."""
    block = F.floor(F.col("place") / BLOCK)
    return nodes.repartition("tree", block).sortWithinPartitions("tree", block, F.col("size").isNotNull(), "place")


def grow(leaves: DataFrame, folder: str) -> list[DataFrame]:
    """The nodes at which blocks meet, from ``leaves(tree, place, size, digest, item)`` to the trees' roots."""
    stages = [leaves]
    largest = leaves.agg(F.max("size")).first()[0] or 0
    while len(stages) == 1 or largest > 1:
        tops = _sorted_blocks(stages[-1].select("tree", "place", "size", "digest")).mapInArrow(_climb, NODES)
        stages.append(write_table(tops, f"{folder}/up-{len(stages)}"))
        largest = -(-largest // BLOCK)
    return stages


def prove(stages: list[DataFrame], tops: DataFrame, folder: str) -> DataFrame:
    """Proofs of all leaves, from those of the trees' roots: ``tops(tree, place, proof, subroot, root)``."""
    found = tops
    for level, nodes in reversed(list(enumerate(stages[:-1]))):
        messages = found.select("tree", (F.col("place") * BLOCK).alias("place"), "proof", "subroot", "root")
        both = _sorted_blocks(nodes.unionByName(messages, allowMissingColumns=True))
        kinds = to_arrow_schema(both.schema)
        found = write_table(both.mapInArrow(_descend(kinds), both.schema), f"{folder}/down-{level}")
    return found


def manifest(rows: DataFrame, group: str, rank: str, digest: Column, item: Column) -> DataFrame:
    """A tree over each ``group`` of ``rows``, in the order of ``rank``, and one over their roots in the order of the groups.

    Returns a row for each one given: its ``item`` (whatever is to stand beside the
    proof), ``digest``, the root of its group as ``subroot``, the ``root`` of all, and its
    ``proof``, the digests that stand before and after its own at each level. Null groups
    and ranks come first. Repeated rows are leaves of their own. A table without rows
    has no root and gives none.
    """
    folder = job_dir(rows.sparkSession, "merkle")
    leaves = rows.select(F.col(group).cast("string").alias("tree"), F.col(rank).alias("rank"), digest.alias("digest"), item.alias("item"))
    trees = grow(numbered(write_table(leaves, f"{folder}/leaves"), f"{folder}/rows"), f"{folder}/rows")
    roots = trees[-1].select(F.lit("").alias("tree"), F.col("tree").alias("rank"), "digest", F.col("tree").alias("item"))
    above = grow(numbered(roots, f"{folder}/groups"), f"{folder}/groups")
    top = above[-1].select("tree", "place", F.array().cast(PROOF).alias("proof"), F.lit(None).cast("string").alias("subroot"), F.col("digest").alias("root"))
    tops = prove(above, top, f"{folder}/groups").select(F.col("item").alias("tree"), F.lit(0).cast("bigint").alias("place"), "proof", F.col("digest").alias("subroot"), "root")
    return prove(trees, tops, f"{folder}/rows").select("item", "digest", "subroot", "root", "proof")
