"""Near-duplicate documents by circulant MinHash, banding and exact Jaccard similarity.

A document's set holds its distinct five-word shingles. Two permutations of
the 32-bit numbers give every coordinate of a signature: the first scatters
the shingles, the second is shifted round by one place for each coordinate.
Documents that agree in all rows of a band share a bucket.

Buckets may hold a third of all documents, so no bucket is gathered in one
task and its pairs are not listed. Instead

1. documents with equal sets become one,
2. each document is compared with the most typical member of its buckets,
3. only where a bucket still holds several components, documents of different
   ones meet if they differ from that member in the same shingles, as all similar
   ones do that it isn't linked with.

Every link is confirmed on the full sets. Two documents at the threshold miss
each other in all 32 bands with a chance of 0.0002, and at a similarity of 0.8
with one of 0.000003.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendscope.llm.urls import BloomFilter, build_filter
from spendscope.llm.words import mix, shingles_of, small_batches, text_parts, words_of
from spendscope.operators.components import connected_components
from spendscope.sources.storage import job_dir, write_table

BANDS, ROWS = 32, 5
SKETCH_WORDS = 4  #: 64 coordinates each, of which a sketch keeps one bit
#: Differing sketch bits beyond which a similarity of 0.75 has a chance of about one in a million.
SKETCH_MOST = 58
#: Numbers of 64 bits that show which hash values a set has. What one set shows and another doesn't, the other lacks.
BITMAP_WORDS = 16
#: Documents that a filter of 8 MB tells from others at one mistake in a hundred.
FILTER_KEYS = 7_000_000


#: Odd multipliers of the two permutations.
SCATTER, CIRCULANT = (0x21F0AAAD, 0xD35A2D97), (0x7FEB352D, 0x846CA68B)


def permute(x: np.ndarray, out: np.ndarray, factors: tuple[int, int]) -> np.ndarray:
    """A fixed permutation of the 32-bit numbers for each pair of odd ``factors``."""
    np.right_shift(x, 16, out=out)
    out ^= x
    out *= np.uint32(factors[0])
    out ^= out >> np.uint32(15)
    out *= np.uint32(factors[1])
    out ^= out >> np.uint32(16)
    return out


def signatures(hashes: np.ndarray, offsets: np.ndarray, size: int) -> np.ndarray:
    """Circulant MinHash: one row of ``size`` coordinates for each set that isn't empty."""
    places = permute((hashes >> np.uint64(32)).astype(np.uint32), np.empty(len(hashes), dtype=np.uint32), SCATTER)
    out = np.empty((len(offsets) - 1, size), dtype=np.uint32)
    # As many sets at a time as fit a processor's cache.
    start = 0
    while start < len(offsets) - 1:
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + 8192)) - 1)
        part = places[offsets[start] : offsets[end]]
        bounds = offsets[start:end] - offsets[start]
        shifted, spare = part.copy(), np.empty(len(part), dtype=np.uint32)
        for k in range(size):
            out[start:end, k] = np.minimum.reduceat(permute(shifted, spare, CIRCULANT), bounds)
            shifted += np.uint32(1)
        start = end
    return out


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column(0)
        for start, end, texts in text_parts(batch.column(1)):
            hashes, offsets = shingles_of(words_of(texts))
            counts = np.diff(offsets)
            full = np.flatnonzero(counts)
            prints = np.zeros((2, end - start), dtype=np.uint64)
            bands = np.zeros((end - start, BANDS), dtype=np.uint64)
            sketch = np.zeros((end - start, SKETCH_WORDS), dtype=np.uint64)
            if len(full):
                bounds = offsets[:-1][full]
                prints[0, full] = np.add.reduceat(mix(hashes, 11), bounds)
                prints[1, full] = np.add.reduceat(mix(hashes, 12), bounds)
                signed = signatures(hashes, np.append(bounds, len(hashes)), 64 * SKETCH_WORDS)
                rows = signed[:, : BANDS * ROWS].reshape(len(full), BANDS, ROWS)
                keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(full), BANDS)).copy()
                for k in range(ROWS):
                    keys = mix(keys * np.uint64(31) + rows[:, :, k], k)
                bands[full] = keys
                bits = np.packbits((mix(signed.astype(np.uint64)) & np.uint64(1)).astype(np.uint8), axis=1)
                sketch[full] = np.ascontiguousarray(bits).view(np.uint64)
            shown = np.zeros((end - start, 64 * BITMAP_WORDS), dtype=bool)
            shown[np.repeat(np.arange(end - start), counts), hashes % np.uint64(64 * BITMAP_WORDS)] = True
            lists = {"bands": bands, "sketch": sketch, "shown": np.packbits(shown, axis=1).view(np.uint64)}
            columns = [ids.slice(start, end - start), pa.array(counts.astype(np.int64)), *(pa.array(x.view(np.int64)) for x in prints)]
            for x in lists.values():
                columns.append(pa.ListArray.from_arrays(pa.array(np.arange(0, x.size + 1, x.shape[1], dtype=np.int32)), pa.array(x.ravel().view(np.int64))))
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_shingles", "print_a", "print_b", *lists])


def _sets(wanted: BloomFilter):
    """Shingle sets of the documents whose hashed id, the third column, is among the ``wanted``."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = wanted.holds(batch.column(2).to_numpy().view(np.uint64))
            batch = batch.filter(pa.array(held, pa.bool_()))
            ids = batch.column(0)
            for start, end, texts in text_parts(batch.column(1)):
                hashes, offsets = shingles_of(words_of(texts))
                lists = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(hashes.view(np.int64)))
                yield pa.RecordBatch.from_arrays([ids.slice(start, end - start), lists], names=["id", "shingles"])

    return sets


def _sets_of(docs: DataFrame, wanted: DataFrame, path: str) -> DataFrame:
    """Shingle sets of the ``wanted(id)`` documents, and maybe of some others.

    A Bloom filter of at most 8 MB keeps the texts of other documents from being
    split, in the same Python step, as each step of a task has a process of its own. Past some millions of wanted documents it lets more of the others through.
    """
    wanted = write_table(wanted.select(F.xxhash64("id").alias("hash")).distinct(), f"{path}-ids")
    level = build_filter(wanted, min(wanted.count(), FILTER_KEYS), 0.01, 1)
    docs = docs.withColumn("hash", F.xxhash64("doc_id"))
    with small_batches(docs.sparkSession):
        return write_table(docs.mapInArrow(_sets(level), "id bigint, shingles array<bigint>"), path)


def _confirmed(pairs: DataFrame, docs: DataFrame, percent: int, folder: str) -> DataFrame:
    """The ``pairs(a, b)`` whose full sets are similar enough."""
    pairs = write_table(pairs, f"{folder}/pairs")
    sets = _sets_of(docs, pairs.select(F.explode(F.array("a", "b")).alias("id")), f"{folder}/sets")
    both = pairs.join(sets.selectExpr("id AS a", "shingles AS x"), "a").join(sets.selectExpr("id AS b", "shingles AS y"), "b")
    common = both.select("a", "b", F.size(F.array_intersect("x", "y")).alias("n"), (F.size("x") + F.size("y")).alias("total"))
    return write_table(common.where(F.expr(f"100L * n >= {percent}L * (total - n)")).select("a", "b"), f"{folder}/links")


def near_duplicates(documents: DataFrame, percent: int = 75) -> DataFrame:
    """Each document's class: ``doc_id, n_shingles, component_id, kept``.

    ``documents`` has an integer ``doc_id`` and ``text``. Documents are linked
    if their sets share at least ``percent`` of their union; ``component_id``
    is the smallest id reachable over links and ``kept`` marks the document
    that has it. A null or empty text has an empty set and no links. Repeated
    ids give repeated rows.
    """
    spark = documents.sparkSession
    folder = job_dir(spark, "near-duplicates")
    docs = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    signed = docs.mapInArrow(_sign, "doc_id bigint, n_shingles bigint, print_a bigint, print_b bigint, bands array<bigint>, sketch array<bigint>, shown array<bigint>")
    with small_batches(spark):
        signed = write_table(signed, f"{folder}/signed")

    # Documents with equal sets: the smallest id stands for all.
    same = ["n_shingles", "print_a", "print_b"]
    classes = signed.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy(*same).agg(F.min("doc_id").alias("id"))
    classes = write_table(classes, f"{folder}/classes")
    firsts = signed.join(classes.select("id"), signed.doc_id == F.col("id"), "left_semi")
    firsts = firsts.selectExpr("doc_id AS id", "n_shingles AS n", "bands", "sketch", "shown").dropDuplicates(["id"])

    # Members of buckets that hold several, each with how crowded its buckets are.
    members = firsts.select("id", F.explode("bands").alias("bucket"))
    crowds = members.groupBy("bucket").agg(F.count("*").alias("crowd")).where("crowd > 1")
    members = write_table(members.join(crowds, "bucket"), f"{folder}/members")
    typical = members.groupBy("id").agg(F.sum("crowd").alias("typical"))
    facts = write_table(firsts.drop("bands").join(typical, "id"), f"{folder}/facts")
    members = members.select("bucket", "id").join(facts, "id")

    # Each member with the most typical one of its bucket.
    first = F.max(F.struct("typical", (-F.col("id")).alias("id"), "n", "sketch", "shown")).alias("first")
    leaders = members.groupBy("bucket").agg(first).selectExpr("bucket", "-first.id AS b", "first.n AS m", "first.sketch AS sketch_b", "first.shown AS shown_b")
    stars = members.withColumnsRenamed({"id": "a", "sketch": "sketch_a", "shown": "shown_a"}).join(leaders, "bucket").where("a <> b")
    stars = stars.where(_possible(percent)).select("a", "b").distinct()
    links = _confirmed(stars, docs, percent, f"{folder}/stars")
    found = write_table(connected_components(links), f"{folder}/components")

    links = links.unionByName(_across(members, found, docs, percent, folder))
    found = connected_components(links)
    joined = classes.join(found, "id", "left").select(*same, F.coalesce("component", "id").alias("component_id"))
    out = signed.select("doc_id", *same).join(joined, same, "left")
    component = F.coalesce("component_id", "doc_id")
    return out.select("doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept"))


def _possible(percent: int) -> str:
    """Condition under which documents of n and m shingles may be similar, by their sizes, sketches and bitmaps."""
    differing = " + ".join(f"bit_count(sketch_a[{k}] ^ sketch_b[{k}])" for k in range(SKETCH_WORDS))
    only_a = " + ".join(f"bit_count(shown_a[{k}] & ~shown_b[{k}])" for k in range(BITMAP_WORDS))
    only_b = " + ".join(f"bit_count(shown_b[{k}] & ~shown_a[{k}])" for k in range(BITMAP_WORDS))
    common = f"least(n - ({only_a}), m - ({only_b}))"  # at most
    return f"100L * least(n, m) >= {percent}L * greatest(n, m) AND {differing} <= {SKETCH_MOST} AND {100 + percent}L * {common} >= {percent}L * (n + m)"


def _across(members: DataFrame, found: DataFrame, docs: DataFrame, percent: int, folder: str) -> DataFrame:
    """Links between components that still share a bucket.

    Only shingles that occur in several components can be common to documents
    of two, so their number bounds a document's similarity to any other. The
    documents that this leaves meet by what sets them apart from the most typical
    member of a bucket.
    """
    members = members.join(found, "id", "left").withColumn("component", F.coalesce("component", "id"))
    mixed = members.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    members = write_table(members.join(mixed.where("low <> high").select("bucket"), "bucket"), f"{folder}/mixed")
    owners = members.select("id", "component").distinct()
    sets = _sets_of(docs, owners.select("id"), f"{folder}/mixed-sets")
    shingles = sets.join(owners, "id").select("id", "component", F.explode("shingles").alias("shingle"))
    several = shingles.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high")
    shared = shingles.join(several.select("shingle"), "shingle", "left_semi").groupBy("id").agg(F.count("*").alias("shared"))
    able = members.join(shared, "id").where(f"100L * shared >= {percent}L * n")

    leaders = members.groupBy("bucket").agg(F.max(F.struct("typical", (-F.col("id")).alias("id"), "component")).alias("first"))
    leaders = leaders.selectExpr("bucket", "-first.id AS leader", "first.component AS of_leader")
    around = able.join(leaders, "bucket").where("id <> leader").select("leader", "of_leader", "id", "component").distinct()
    around = write_table(around, f"{folder}/around")
    several = around.groupBy("leader").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high")
    pairs = _meeting(around.join(several.select("leader"), "leader"), sets, percent, folder)

    facts = members.select("id", "n", "sketch", "shown").dropDuplicates(["id"])
    pairs = pairs.join(facts.withColumnsRenamed({"id": "a", "sketch": "sketch_a", "shown": "shown_a"}), "a")
    pairs = pairs.join(facts.withColumnsRenamed({"id": "b", "n": "m", "sketch": "sketch_b", "shown": "shown_b"}), "b")
    return _confirmed(pairs.where(_possible(percent)).select("a", "b"), docs, percent, f"{folder}/across")


def _meeting(around: DataFrame, sets: DataFrame, percent: int, folder: str) -> DataFrame:
    """Pairs ``(a, b)`` of different components that may be similar, of documents ``around`` the same leader.

    A document differs from its leader by shingles that it lacks and others that
    it adds. With ``t`` percent, ``weight = 100 * lacking + t * added`` and
    ``room = (100 - t) * size of the leader``, it is similar to the leader if
    ``weight <= room``, and two documents are similar if and only if they have at least
    ``(weight + weight - room) / (100 + t)`` of these differences in common. One of
    two components is not the leader's, so one of the weights is above ``room``.

    So documents with changes of their own never meet, however many they are. Of
    the others, each is listed under its rarest differences only, as many as it
    takes to have one in common with every document similar to it.
    """
    whole = 100 + percent
    both = around.join(sets.selectExpr("id AS leader", "shingles AS l"), "leader").join(sets.selectExpr("id", "shingles AS x"), "id")
    # Ids can be repeated with other texts, so the sets tell leaders and documents apart.
    both = both.select(
        F.xxhash64("leader", "l").alias("leader"), "of_leader", "id", F.xxhash64("x").alias("text"), "component",
        F.array_except("l", "x").alias("lacks"), F.array_except("x", "l").alias("adds"), (F.size("l") * (100 - percent)).alias("room"),
    ).dropDuplicates(["leader", "id", "text"])
    both = both.withColumn("weight", F.expr(f"100L * size(lacks) + {percent}L * size(adds)"))
    both = write_table(both, f"{folder}/differences")
    listed = both.select("leader", "id", "text", "component", F.explode(F.concat("lacks", "adds")).alias("shingle"))
    common = listed.groupBy("leader", "shingle").agg(F.count("*").alias("often"), F.min("component").alias("low"), F.max("component").alias("high"))
    common = listed.join(common.where("low <> high").drop("low", "high"), ["leader", "shingle"])
    common = common.groupBy("leader", "id", "text").agg(F.array_sort(F.collect_list(F.struct("often", "shingle"))).alias("common"))  # of one document
    placed = write_table(both.drop("lacks", "adds").join(common, ["leader", "id", "text"]), f"{folder}/common")

    def under(rows: DataFrame, least: str) -> DataFrame:
        """Each document under its rarest differences, if similar ones have at least ``least / whole`` in common with it."""
        first = F.expr(f"slice(common, 1, greatest(0, size(common) + 1 - greatest(1, int(ceil(({least}) / {whole})))))")
        return rows.select("leader", "id", "component", F.explode(first).alias("x")).select("leader", "id", "component", "x.shingle").distinct()

    near, far = placed.where("weight <= room"), placed.where("weight > room")
    place = ["leader", "shingle"]
    a = under(near, "weight + 1").withColumnsRenamed({"id": "a", "component": "of_a"})
    b = under(far.where("component <> of_leader"), "weight - room + 1").withColumnsRenamed({"id": "b", "component": "of_b"})
    to_leaders = a.join(b, place).where("of_a <> of_b").select("a", "b")

    # The others meet by pairs of components, never within one.
    far = write_table(under(far, "weight + 1"), f"{folder}/far")
    components = far.select(*place, "component").distinct()
    meeting = components.withColumnRenamed("component", "of_a").join(components.withColumnRenamed("component", "of_b"), place).where("of_a < of_b")
    a, b = far.withColumnsRenamed({"id": "a", "component": "of_a"}), far.withColumnsRenamed({"id": "b", "component": "of_b"})
    others = a.join(meeting, [*place, "of_a"]).join(b, [*place, "of_b"]).select("a", "b")
    return to_leaders.unionByName(others).selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct()
