"""Quoted comma-separated files of any size, read by many tasks.

A quoted field may hold line breaks, so where a record begins depends on all
quotes before it. The file is cut into blocks all the same: the quotes of each
block are counted, and their sums tell for each block whether it begins inside of
a quoted field. Then every task puts the lines of its blocks together to records.
Only the pieces of records that cross a block's border travel, and Spark's own
parser splits the records into fields.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendscope.functions import blank_to_null, parse_amount, parse_iso_date
from spendscope.sources.storage import job_dir, write_table

PIECES = "file_path string, block_start bigint, place int, record string"
#: Whether a piece is a whole record, or the end, the middle or the beginning of one that crosses a block's border.
WHOLE, LAST, MIDDLE, FIRST, HEADER = range(5)  #: the last one begins a file's header


def _lines(spark: SparkSession, path: str, glob: str | None) -> DataFrame:
    reader = spark.read.option("lineSep", "\n")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.text(path).select(
        F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_block_start").alias("block_start"), F.col("value").alias("line")
    )


def _join_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Records from the sorted lines of whole blocks; ``inside`` tells if a block begins within a quoted field."""
    block, inside = None, False
    held: list[str] = []  # lines of a record that isn't complete
    begun = header = False  # whether that record begins in this block, and is the file's first

    def pieces(place: int, records: pa.Array) -> pa.RecordBatch:
        n = len(records)
        columns = [pa.array([block[0]] * n, pa.string()), pa.array([block[1]] * n, pa.int64()), pa.array([place] * n, pa.int32()), records]
        return pa.RecordBatch.from_arrays(columns, names=[x.split()[0] for x in PIECES.split(", ")])

    def unfinished() -> Iterator[pa.RecordBatch]:
        if held:
            yield pieces(HEADER if header else FIRST if begun else MIDDLE, pa.array(["\n".join(held)]))

    for batch in batches:
        starts = batch.column("block_start").to_numpy()
        files = batch.column("file_path").dictionary_encode().indices.to_numpy()
        edges = np.flatnonzero((starts[1:] != starts[:-1]) | (files[1:] != files[:-1])) + 1
        for start, end in zip([0, *edges.tolist()], [*edges.tolist(), batch.num_rows]):
            if start == end:
                continue
            key = (batch.column("file_path")[start].as_py(), int(starts[start]))
            if key != block:
                yield from unfinished()
                block, held, inside = key, [], batch.column("inside")[start].as_py()
                begun, header = not inside, key[1] == 0
            lines = batch.column("line").slice(start, end - start)
            within = (np.cumsum(pc.count_substring(lines, '"').to_numpy()) + inside) % 2 == 1
            inside = bool(within[-1])
            ends = np.flatnonzero(~within)  # lines that complete a record
            if not len(ends):
                held += lines.to_pylist()
                continue
            if not header:
                yield pieces(WHOLE if begun else LAST, pa.array(["\n".join([*held, *lines.slice(0, ends[0] + 1).to_pylist()])]))
            yield pieces(WHOLE, pc.binary_join(pa.ListArray.from_arrays(pa.array(ends + 1, pa.int32()), lines), "\n"))
            held, begun, header = lines.slice(ends[-1] + 1).to_pylist(), True, False
    yield from unfinished()


def read_records(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """The records of quoted files as text (``record``), without each file's header.

    A record ends with a line feed outside of quotes, with or without a carriage
    return before it. Empty lines are no records.
    """
    folder = job_dir(spark, "quoted-records")
    lines = _lines(spark, path, glob)
    quotes = F.sum(F.length("line") - F.length(F.replace("line", F.lit('"'))))
    earlier = Window.partitionBy("file_path").orderBy("block_start").rowsBetween(Window.unboundedPreceding, -1)
    blocks = lines.groupBy("file_path", "block_start").agg(quotes.alias("quotes"))
    inside = F.coalesce(F.sum("quotes").over(earlier), F.lit(0)) % 2 == 1
    blocks = write_table(blocks.select("file_path", "block_start", inside.alias("inside")), f"{folder}/blocks")  # written, so its size is known below

    placed = lines.withColumn("row", F.monotonically_increasing_id()).join(blocks, ["file_path", "block_start"])
    pieces = placed.sortWithinPartitions("file_path", "block_start", "row").drop("row").mapInArrow(_join_lines, PIECES)
    pieces = write_table(pieces, f"{folder}/pieces")

    in_order = Window.partitionBy("file_path").orderBy("block_start", "place")
    parts = pieces.where(F.col("place") != WHOLE).withColumn("number", F.sum((F.col("place") >= FIRST).cast("int")).over(in_order))
    ordered = F.array_sort(F.collect_list(F.struct("block_start", "place", "record")))  # a record's own pieces
    joined = parts.groupBy("file_path", "number").agg(F.max("place").alias("place"), F.array_join(F.transform(ordered, lambda x: x.record), "\n").alias("record"))
    records = pieces.where(F.col("place") == WHOLE).select("record").unionByName(joined.where(F.col("place") != HEADER).select("record"))
    return records.select(F.regexp_replace("record", r"\r\z", "").alias("record")).where("record <> ''")


def typed_value(text: str | Column, kind: T.DataType) -> Column:
    """A text field as its declared type; missing and unreadable ones become NULL."""
    value = blank_to_null(text)
    if isinstance(kind, T.DateType):
        return parse_iso_date(value)
    if isinstance(kind, T.DecimalType):
        return parse_amount(value)
    return value if isinstance(kind, T.StringType) else value.try_cast(kind)


def parse_records(records: DataFrame, table_schema: T.StructType) -> DataFrame:
    """Records as typed columns, with the ``record`` and what is wrong with it as ``fault`` (NULL if nothing).

    Fields bind by position. Empty fields and the text ``NA`` are missing.
    """
    text = ", ".join(f"`{f.name}` string" for f in table_schema.fields)
    options = {"quote": '"', "escape": '"', "multiLine": "true", "lineSep": "\n", "mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_malformed"}
    parsed = records.select("record", F.from_csv("record", f"{text}, _malformed string", options).alias("x")).select("record", "x.*")
    typed = {f.name: typed_value(f.name, f.dataType) for f in table_schema.fields}
    unreadable = [F.when(blank_to_null(name).isNotNull() & value.isNull(), name) for name, value in typed.items()]
    fault = F.when(F.col("_malformed").isNotNull(), "number of fields").otherwise(F.nullif(F.concat_ws(", ", *unreadable), F.lit("")))
    return parsed.select(*(value.alias(name) for name, value in typed.items()), "record", fault.alias("fault"))
