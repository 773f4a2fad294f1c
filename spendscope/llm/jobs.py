"""The operators over whole tables of a folder.

Each job takes a session and a folder of Parquet tables and returns one table:
what its operator found, with texts and token ids as digests where these would
only repeat the input.
"""

from __future__ import annotations

import os
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendscope.llm import bpe, chat, collocations, decontaminate, html_text, language_model, licenses, merkle, near_duplicates, personal_data, quality, urls, vectors
from spendscope.llm.words import small_batches
from spendscope.sources.storage import job_dir, write_table
from spendscope.sources.tables import read_parquet, table_path

#: The longest rule that fits a URL decides.
URL_RULES = (
    urls.Rule("org", "/", "allow"),
    urls.Rule("example.org", "/es/", "block"),
    urls.Rule("example.org", "/en/1", "block"),
    urls.Rule("com", "/fr/", "allow"),
    urls.Rule("com", "/de/", "block"),
)

#: Score from which a text counts as good.
GOOD_FROM = 0.3


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_parquet(spark, table_path(tables_dir, name))


def fold_of(doc_id: Column, folds: int = 5) -> Column:
    """A document's fold, from 0, by the checksum of its id as text."""
    return F.crc32(doc_id.cast("string")) % folds


def tokenizer_definition(path: str | None = None) -> str:
    """Content of a tokenizer file; by default the byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return bpe.read_definition(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def token_digests(documents: DataFrame, definition: str) -> DataFrame:
    """Encode every text and decode it again: ``doc_id, n_tokens, ids_sha256, decoded_sha256``."""
    decoded = documents.select("doc_id", bpe.decode_beside(bpe.encode(F.col("text"), definition), definition).alias("x")).select("doc_id", "x.*")
    digest = F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256)
    return decoded.select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"), digest.alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of all documents, for comparing tokenized copies of a corpus."""
    return token_digests(_table(spark, tables_dir, "documents"), tokenizer_definition())


def extract_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of all web pages: ``page_id, url, text, n_chars``."""
    pages = _table(spark, tables_dir, "pages").select("page_id", "url", html_text.extract_text(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("bigint"))


def find_benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every passage of a benchmark item in the documents: ``doc_id, item_id, start, end, edits``."""
    indexes = decontaminate.benchmark_indexes(_table(spark, tables_dir, "benchmark"))
    found = _table(spark, tables_dir, "documents").select("doc_id", F.explode(decontaminate.benchmark_matches(F.col("text"), indexes)).alias("x"))
    return found.select("doc_id", "x.*")


def quality_model(documents: DataFrame, labels: DataFrame) -> tuple[DataFrame, quality.QualityModel]:
    """Indicators of all ``documents`` and the model learned from the labelled ones outside of fold 0."""
    features = documents.select("doc_id", quality.text_indicators("text").alias("features"))
    with small_batches(documents.sparkSession):
        features = write_table(features, f"{job_dir(documents.sparkSession, 'quality')}/features")
    labelled = features.where(fold_of(F.col("doc_id")) != 0).join(labels.selectExpr("doc_id", "quality AS label"), "doc_id")
    return features, quality.fit_quality(labelled)


def score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of all documents: ``doc_id, held_out, score, predicted``; held-out rows were not learned from."""
    features, model = quality_model(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))
    scored = features.select("doc_id", (fold_of(F.col("doc_id")) == 0).alias("held_out"), model.score(F.col("features")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int"))


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate classes of all documents: ``doc_id, n_shingles, component_id, kept``."""
    return near_duplicates.near_duplicates(_table(spark, tables_dir, "documents"))


def format_conversations(conversations: DataFrame) -> DataFrame:
    """Format ``conversations(conv_id, turn, role, text)`` and digest what reads back from the result.

    Every row is one message. Rows of one turn are taken by role and text.
    """
    log = conversations.select("conv_id", "turn", F.lit(0).alias("seq"), F.lit("message").alias("kind"), "role", "text")
    return chat.conversation_digests(chat.format_conversations(log))


def score_language_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of all documents under a model learned from the folds other than 1."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text", (fold_of(F.col("doc_id")) == 1).alias("held_out"))
    return language_model.score_documents(documents, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def judge_page_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's URL is allowed: ``page_id, host, path, rule, verdict``."""
    return urls.judge_urls(_table(spark, tables_dir, "pages"), list(URL_RULES))


def find_nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest of every hundredth vector: ``query_id, rank, vec_id, score``."""
    rows = _table(spark, tables_dir, "embeddings").select("vec_id", vectors.scaled_integers(F.col("embedding")).alias("numbers"))
    return vectors.nearest_vectors(rows, F.col("vec_id") % 100 == 0, 10)


def find_license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License notices in all documents: ``doc_id, license, notice, word, percent``."""
    return licenses.scan_licenses(_table(spark, tables_dir, "documents"), licenses.notice_table(spark))


def document_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seal all documents under one hash, and try the seal on altered copies.

    Returns ``doc_id, leaf, subroot, root, proof_sha256, folded_root, verified``. In a third
    of the documents, chosen by the checksum of their ids, A-Z are lower-cased
    before their proof is folded, so ``verified`` is false where that changed a text.
    """
    rows = _table(spark, tables_dir, "documents").select("doc_id", "source", "lang", "n_chars", "text")
    others = ["doc_id", "source", "lang", "n_chars"]
    altered = F.when(fold_of(F.col("doc_id"), 3) == 0, merkle.row_digest(*others, F.translate("text", ascii_uppercase, ascii_lowercase)))
    sealed = merkle.manifest(rows, "lang", "doc_id", merkle.row_digest(*others, "text"), F.struct("doc_id", altered.alias("altered")))
    folded = merkle.fold(F.coalesce("item.altered", "digest"), F.col("proof"))
    out = sealed.select("item.doc_id", F.col("digest").alias("leaf"), "subroot", "root", F.sha2(merkle.siblings(F.col("proof")), 256).alias("proof_sha256"), folded.alias("folded_root"))
    return out.withColumn("verified", F.col("folded_root") == F.col("root"))


def find_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest phrases of each language: ``lang, rank, phrase, a, l, r, n, score``."""
    texts = _table(spark, tables_dir, "documents").select(F.coalesce("lang", F.lit("und")).alias("group"), "text")
    return collocations.collocations(texts).withColumnRenamed("group", "lang").withColumn("rank", F.col("rank").cast("bigint"))


def find_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in all documents: counts by kind, a digest of what its form gives away, and all ``spans``."""
    found = personal_data.personal_data(_table(spark, tables_dir, "documents"))
    values = personal_data.KINDS[:4]
    counts = [F.expr(f"bigint(size(filter(spans, x -> x.kind = {k})))").alias(f"n_{name}") for k, name in enumerate(values)]
    base = F.sha2(personal_data.spans_text(F.col("spans"), len(values)), 256)
    return found.select("doc_id", *counts, base.alias("base_sha256"), personal_data.spans_text(F.col("spans")).alias("spans"))
