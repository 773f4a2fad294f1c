"""Clean a corpus and turn it into tokens, one stage after another.

Documents of low quality go, one of each group of near duplicates stays, and
documents that hold passages of a benchmark go. What is left is encoded. Each
stage writes its result and reads it again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendscope.llm import bpe, decontaminate, near_duplicates, quality, urls
from spendscope.llm.jobs import GOOD_FROM, quality_model, tokenizer_definition
from spendscope.llm.words import small_batches
from spendscope.sources.storage import dense_files, job_dir, write_table
from spendscope.sources.tables import read_parquet, table_path


def written(rows: DataFrame) -> DataFrame:
    """A stage's result as a table, written with few whole texts at a time in Python's memory."""
    with small_batches(rows.sparkSession), dense_files(rows.sparkSession):
        return write_table(rows, job_dir(rows.sparkSession, "corpus-pipeline"))


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model does not reject."""
    _, model = quality_model(docs, read_parquet(spark, table_path(sf_dir, "labels")))
    return written(docs.where(model.score(quality.text_indicators("text")) >= GOOD_FROM))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near duplicates the document with the smallest id, and of repeated rows one.

    Ids are looked up in small filters that every task has, so texts are not shuffled.
    """
    found = write_table(near_duplicates.near_duplicates(docs), f"{job_dir(spark, 'near-duplicates')}/found")
    dropped = urls.listed_keys(found.selectExpr("doc_id AS key"), found.where("NOT kept").selectExpr("doc_id AS key"))
    kept = docs.where(F.col("doc_id").isNull() | ~dropped(F.col("doc_id").cast("bigint")))
    repeated = found.where("kept").groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1").select("doc_id")
    if repeated.isEmpty():
        return written(kept)
    return written(kept.join(repeated, "doc_id", "left_anti").unionByName(kept.join(repeated, "doc_id", "left_semi").distinct()).select(docs.columns))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any passage of a benchmark item."""
    indexes = decontaminate.benchmark_indexes(read_parquet(spark, table_path(sf_dir, "benchmark")))
    return written(docs.where(F.size(decontaminate.benchmark_matches(F.col("text"), indexes)) == 0))


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document: ``doc_id, source, lang, n_tokens, ids``."""
    encoded = docs.select("doc_id", "source", "lang", bpe.encode(F.col("text"), tokenizer_definition()).alias("ids"))
    return written(encoded.select("doc_id", "source", "lang", F.size("ids").cast("bigint").alias("n_tokens"), "ids"))


STAGES = [
    ("quality", keep_good_quality),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark passages", drop_benchmark_passages),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each to what the one before it wrote."""
    docs = read_parquet(spark, table_path(sf_dir, "documents"))
    for _, stage in STAGES:
        docs = stage(spark, docs, sf_dir)
    return docs
