"""Operators over small tables that the tests build, odd rows included, against brute force."""

from __future__ import annotations

import hashlib
import math
import os
import pickle
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from spendscope.llm import bpe, chat, decontaminate, jobs, language_model, licenses, near_duplicates, quality, urls, vectors
from spendscope.llm.attention import BLOCK, Attention, Branches


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Made-up texts: copies, near copies of each other in a chain, and odd ones."""
    draw = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    out: dict[int, str | None] = {0: None, 1: "", 2: " \n", 3: "one two", 4: "One  TWO", 5: "x" * 30_000}
    for base in range(12):
        text = draw.choices(words, k=80)
        for copy in range(6):
            out[10 + 6 * base + copy] = " ".join(text)
            text = [x if draw.random() > 0.015 * (base % 4) else draw.choice(words) for x in text]
    return out


def brute_classes(texts: dict[int, str | None]) -> dict[int, int]:
    sets = {}
    for i, text in texts.items():
        words = (text or "").lower().split()
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    low = {i: i for i in texts}
    changed = True
    while changed:
        changed = False
        for i in texts:
            for j in texts:
                common = len(sets[i] & sets[j])
                if common and 100 * common >= 75 * len(sets[i] | sets[j]) and low[j] < low[i]:
                    low[i], changed = low[j], True
    return low


def test_near_duplicates_equal_brute_force(spark, texts):
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").withColumn("component", F.lit("clash"))
    found = near_duplicates.near_duplicates(docs).collect()
    assert {x.doc_id: x.component_id for x in found} == brute_classes(texts)
    assert all(x.kept == (x.doc_id == x.component_id) for x in found)
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0


def family(copies: int, relatives: int, words: int = 120) -> dict[int, str]:
    """Near copies of one text, a word changed in each, and texts that share about three quarters of its shingles."""
    draw = random.Random(4)
    text = [f"w{i}" for i in range(words)]
    rows = {}
    for i in range(copies + relatives):
        changed = list(text)
        for at in draw.sample(range(words), 1 if i < copies else draw.choice([3, 4, 5])):
            changed[at] = f"x{i}-{at}"
        rows[1000 - i if i % 2 else 1000 + i] = " ".join(changed)
    return rows


def test_relatives_of_a_family_are_linked_as_by_brute_force(spark):
    texts = family(80, 40)
    classes = brute_classes(texts)
    assert 1 < len(set(classes.values())) < 40
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert {x.doc_id: x.component_id for x in near_duplicates.near_duplicates(docs).collect()} == classes


def test_documents_with_changes_of_their_own_do_not_meet(spark, scratch):
    draw = random.Random(3)
    leader = list(range(100))

    def changed(i: int, n: int) -> list[int]:
        return [*draw.sample(leader, len(leader) - n), *(1000 * i + k for k in range(n))]

    sets = {0: leader, **{i: changed(i, 3) for i in range(1, 201)}, **{i: changed(i, 16) for i in range(201, 261)}}
    sets[300] = [x for x in sets[201] if x != sets[201][0]]  # similar to 201 only
    component = {i: 0 if i <= 200 else i for i in sets}
    around = spark.createDataFrame([(0, 0, i, component[i]) for i in sets if i], "leader long, of_leader long, id long, component long")
    rows = spark.createDataFrame(list(sets.items()), "id long, shingles array<long>")
    pairs = {(x.a, x.b) for x in near_duplicates._meeting(around, rows, 75, scratch).collect()}
    similar = {(a, b) for a in sets for b in sets if 0 < a < b and component[a] != component[b] and 7 * len(set(sets[a]) & set(sets[b])) >= 3 * (len(sets[a]) + len(sets[b]))}
    assert (201, 300) in similar <= pairs
    assert len(pairs) < 1500  # of 14,000 across components


def test_nearest_vectors_equal_brute_force(spark):
    draw = random.Random(2)
    rows = [(i, [draw.choice([-1.0, 0.0, 0.5, draw.gauss(0, 1)]) for _ in range(6)]) for i in range(300)]
    rows += [(300, rows[0][1]), (400, None), (500, [1.0, None]), (600, [math.nan] * 6), (700, [1.0, 2.0]), (800, [math.inf] * 6)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    numbers = table.select("vec_id", vectors.scaled_integers(F.col("embedding")).alias("numbers"))
    found = {tuple(x) for x in vectors.nearest_vectors(numbers, F.col("vec_id") % 100 == 0, 5).collect()}
    whole = {i: [math.floor(1024 * x) for x in v] for i, v in rows[:301]}
    expected = set()
    for q in (0, 100, 200, 300):
        best = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:5]
        expected |= {(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)}
    assert found == expected


def test_repeated_vectors_take_one_place(spark):
    rows = [(i, [float(i), 1.0]) for i in range(1, 41)]
    table = spark.createDataFrame(rows + [rows[-1]] * 9 + [rows[0]] * 3, "vec_id long, numbers array<double>")
    found = vectors.nearest_vectors(table, F.col("vec_id") == 1, 5).orderBy("rank").collect()
    assert [(x.query_id, x.vec_id) for x in found] == [(1, i) for i in (40, 39, 38, 37, 36)]


def test_url_rules_and_cascade(spark):
    rules = [urls.Rule("org", "/", "allow"), urls.Rule("a.org", "/x", "block")]
    pages = [(1, "h://A.org/xy?q"), (2, "h://b.a.org/y"), (3, "h://aa.org"), (4, None), (5, "a.org/x"), (6, "h://ba.org/x"), (7, "h://a.com/x#")]
    found = {x.page_id: (x.host, x.path, x.rule, x.verdict) for x in urls.judge_urls(spark.createDataFrame(pages, "page_id long, url string"), rules).collect()}
    assert found[1] == ("a.org", "/xy", "a.org/x", "block") and found[2] == ("b.a.org", "/y", "org/", "allow")
    assert found[3] == ("aa.org", "", None, "allow") and found[4] == found[5] == ("", "", None, "allow")
    assert found[6][2] == "org/" and found[7] == ("a.com", "/x", None, "allow")
    universe = spark.range(20_000).select(F.col("id").cast("string").alias("key"))
    cascade = urls.build_cascade(universe, universe.where("key % 7 = 0"))
    keys = universe.select("key", F.xxhash64("key").alias("hash")).toPandas()
    assert (cascade.listed(keys["hash"].to_numpy().view("uint64")) == (keys.key.astype(int) % 7 == 0)).all()
    assert len(cascade.levels) > 1


def test_hosts_with_many_labels_take_linear_time(spark):
    pages = spark.createDataFrame([(1, "h://" + "a." * 20_000 + "org/x")], "page_id long, url string")
    assert urls.judge_urls(pages, [urls.Rule("a.org", "/x", "block")]).first().rule == "a.org/x"


def test_license_notices(spark):
    text = "word " * 40 + "Licensed under the Apache License,\nVersion 2.0. " + "more " * 50 + "released under the MIT license"
    docs = spark.createDataFrame([(1, text), (2, None), (3, ""), (4, "the MIT License"), (5, "This work is licensed under the GNU General Public License, version 3.")], "doc_id long, text string")
    found = {(x.doc_id, x.license) for x in licenses.scan_licenses(docs, licenses.notice_table(spark)).collect()}
    assert found == {(1, "Apache-2.0"), (1, "MIT"), (5, "GPL-3.0")}


def test_license_texts_and_file_headers(spark):
    mit = next(x for name, x in licenses.NOTICES if name == "MIT" and x.startswith("Permission"))
    bsd = next(x for name, x in licenses.NOTICES if name == "BSD-2-Clause")
    header = """# This program is free software; you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation; either version 2 of the License, or
# (at your option) any later version."""
    texts = [f"{'word ' * (37 * i)}{x} {'more ' * 90}" for i, x in enumerate((mit, bsd, header, mit[: len(mit) // 2]))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {(x.doc_id, x.license) for x in licenses.scan_licenses(docs, licenses.notice_table(spark)).collect()}
    assert found == {(0, "MIT"), (1, "BSD-2-Clause"), (2, "GPL-2.0")}


def test_license_notices_beside_each_other(spark):
    lines = [x for x in licenses.NOTICES if len(x[1]) < 120]
    pairs = [(a, b) for a in lines for b in lines if a[0] != b[0]]
    docs = spark.createDataFrame([(i, f"{a[1]}. {b[1]}.") for i, (a, b) in enumerate(pairs)], "doc_id long, text string")
    found = {(x.doc_id, x.license) for x in licenses.scan_licenses(docs, licenses.notice_table(spark)).collect()}
    versions = {"GPL-2.0", "GPL-3.0"}
    assert {(i, x[0]) for i, pair in enumerate(pairs) for x in pair if {pair[0][0], pair[1][0]} != versions} <= found


def test_conversations_are_folded_in_sequence(spark):
    log = [(1, 1, 3, "delta", None, "c"), (1, 1, 1, "message", "assistant", "a"), (1, 1, 2, "edit", None, "b"), (1, 0, 1, "message", "user", "q"), (None, 0, 0, "message", "user", "x"), (2, None, None, None, None, None)]
    pieces = chat.format_conversations(spark.createDataFrame(log, "conv_id long, turn long, seq int, kind string, role string, text string"))
    rows = sorted((x.conv_id, x.position, *chat.parse(x.piece)) for x in pieces.collect())
    assert rows == [(1, 0, "user", "q"), (1, 1, "assistant", "bc"), (2, 0, "", "")]


def test_quality_on_held_out_documents(spark, sf001):
    scored = jobs.score_quality(spark, sf001).where("held_out").join(spark.read.parquet(f"{sf001}/labels.parquet"), "doc_id").toPandas()
    assert (scored.predicted == scored.quality).mean() > 0.95


def test_quality_without_both_classes(spark):
    rows = spark.createDataFrame([("a b", 1), (None, 1), ("", None)], "text string, label int").select(quality.text_indicators("text").alias("features"), "label")
    assert rows.select(quality.fit_quality(rows).score(F.col("features"))).first()[0] == pytest.approx(0.75)
    assert rows.select(quality.fit_quality(rows.limit(0)).score(F.col("features"))).first()[0] == pytest.approx(0.5)


def test_language_model_base_scores(spark, texts):
    docs = spark.createDataFrame([(i, x, i % 5 == 1) for i, x in texts.items()], "doc_id long, text string, held_out boolean")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    found = {x.doc_id: x for x in language_model.score_documents(docs, path).collect()}
    counts: dict[str, int] = {"": 0}
    for i, text in texts.items():
        if i % 5 != 1:
            for word in [*(text or "").lower().split(), ""]:
                counts[word] = counts.get(word, 0) + 1
    total = sum(counts.values())
    for i, text in texts.items():
        tokens = [*(text or "").lower().split(), ""]
        base = sum(math.log10((counts.get(x, 0) + 0.5) / (total + 0.5 * (len(counts) + 1))) for x in tokens)
        assert found[i].base_score == pytest.approx(base)
        assert (found[i].n_tokens, found[i].train_tokens) == (len(tokens), total)
        assert found[i].n_known == sum(x in counts for x in tokens)
        assert math.isfinite(found[i].score) and found[i].score < 0


def test_language_model_scores_repeated_rows_alike(spark):
    rows = [(1, "red apple red apple", False), (2, "green pear", True), (None, "red pear", False)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")
    docs = docs.coalesce(1).union(docs.coalesce(1)).withColumn("part", F.lit("clash"))
    found = language_model.score_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")).collect()
    assert len(found) == 6 and len({(x.doc_id, round(x.score, 6)) for x in found}) == 3


def test_language_model_counts_words_over_all_parts(spark, monkeypatch):
    rows = [(i, f"red apple {'green' if i % 2 else 'pear'} w{i}", i % 5 == 1) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, held_out boolean").coalesce(1)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    facts = ("doc_id", "n_tokens", "n_known", "train_tokens", "base_score")
    whole = sorted(language_model.score_documents(docs, path).select(*facts).collect())
    monkeypatch.setattr(language_model, "PART_CHARS", 50)
    assert sorted(language_model.score_documents(docs, path).select(*facts).collect()) == whole


def test_language_model_reads_one_part_at_a_time(spark, monkeypatch):
    # A part holds millions of words, so several at once would take memory that grows with a file.
    rows, write = [], language_model.write_table
    monkeypatch.setattr(language_model, "write_table", lambda df, path: rows.append(int(spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch"))) or write(df, path))
    docs = spark.createDataFrame([(1, "red apple", False), (2, "red pear", True)], "doc_id long, text string, held_out boolean")
    language_model.score_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    assert rows and set(rows) == {1}


def test_attention_learns_from_all_training_texts(spark):
    # Made-up texts: which word comes third depends on the first, and is seen only in texts far into the table.
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as file:
        ranks = file.read()
    rows = [(i, "red apple " * 8 if i < 900 else "green pear " * 8, False) for i in range(1200)]
    parts = spark.createDataFrame(rows, "doc_id long, text string, held_out boolean").coalesce(1).withColumn("row", F.monotonically_increasing_id()).mapInArrow(language_model._parts(ranks), language_model.PART)
    model = language_model._learn(parts.withColumn("known", F.array().cast("array<bigint>")), ranks, 1200 * 17, 1200)
    before = Attention(model.attention.branches).rows
    changed = (model.attention.rows != before).any(axis=1)
    subwords, _ = language_model.subwords_of([b"red", b"apple", b"green", b"pear"], ranks)
    assert changed[subwords].all()


def test_attention_foretells_every_subword():
    draw = np.random.default_rng(3)
    model = Attention(Branches(draw.random(300) + 0.01, np.arange(300) < 120))
    model.rows += draw.normal(size=model.rows.shape).astype(np.float32) * 0.3
    tokens, first = draw.integers(0, 300, (2, BLOCK)), np.array([True])
    odds = np.array([model.odds(tokens, first, np.array([5]), np.array([i]))[0] for i in range(300)])
    sent = pickle.loads(pickle.dumps(model))
    assert (sent.rows == model.rows).all() and (sent.branches.nodes == model.branches.nodes).all()
    assert odds[:120].sum() == pytest.approx(1, abs=1e-4) and odds[120:].sum() == pytest.approx(1, abs=1e-4)
    _, rows, slopes = model.gradients(tokens, first, np.arange(BLOCK), tokens[1])
    for k in range(0, len(rows), 7):
        loss = []
        for step in (0.01, -0.02):
            model.rows[rows[k], 2] += step
            loss.append(-np.log(model.odds(tokens, first, np.arange(BLOCK), tokens[1])).mean())
        model.rows[rows[k], 2] += 0.01
        assert (loss[0] - loss[1]) / 0.02 == pytest.approx(slopes[k, 2], abs=2e-3)


def test_pipeline_keeps_clean_documents_and_drops_leaks(spark, sf001):
    documents = spark.read.parquet(f"{sf001}/documents.parquet")
    indexes = decontaminate.benchmark_indexes(spark.read.parquet(f"{sf001}/benchmark.parquet"))
    leaks = {x.doc_id for x in documents.where(F.size(decontaminate.benchmark_matches(F.col("text"), indexes)) > 0).select("doc_id").collect()}
    tokens = corpus_pipeline.run(spark, sf001)
    kept = {x.doc_id for x in tokens.select("doc_id").collect()}
    good = {x.doc_id for x in spark.read.parquet(f"{sf001}/labels.parquet").where("quality = 1").collect()}
    single = {x.doc_id for x in near_duplicates.near_duplicates(documents).groupBy("component_id").agg(F.count("*").alias("n"), F.min("doc_id").alias("doc_id")).where("n = 1").collect()}
    assert leaks and not kept & leaks
    assert len(good & single - leaks - kept) <= 0.02 * len(good)


def test_pipeline_stages_write_in_small_batches(spark, monkeypatch):
    rows = []
    monkeypatch.setattr(corpus_pipeline, "write_table", lambda df, path: rows.append(int(spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch"))) or df)
    docs = spark.createDataFrame([(1, "one two", "web", "en")], "doc_id long, text string, source string, lang string")
    corpus_pipeline.encode_texts(spark, docs, "")
    assert rows and max(rows) <= 1000


def python_steps(df) -> int:
    """Steps of a plan that each run a Python process beside the others."""
    plan = df._jdf.queryExecution().sparkPlan().toString()
    return sum(plan.count(x) for x in ("EvalPython", "MapInArrow", "MapInPandas"))


def test_texts_are_read_by_one_python_process_a_task(spark, scratch, monkeypatch):
    docs = spark.createDataFrame([(1, "one two"), (2, "three")], "doc_id long, text string")
    model = quality.QualityModel(np.zeros(1 << 20), 1.0, 0.0)
    assert python_steps(docs.where(model.score(quality.text_indicators("text")) >= 0.3)) == 1
    steps, write = [], near_duplicates.write_table
    monkeypatch.setattr(near_duplicates, "write_table", lambda df, path: steps.append(python_steps(df)) or write(df, path))
    sets = near_duplicates._sets_of(docs, docs.where("doc_id = 2").selectExpr("doc_id AS id"), f"{scratch}/sets")
    assert [x.id for x in sets.collect()] == [2] and max(steps) == 1


def test_token_digests_encode_and_decode_in_one_python_process(spark):
    definition = jobs.tokenizer_definition()
    texts = {1: "one two", 2: None, 3: "", 4: "Äpfel \U0001f34e  und\n"}
    found = jobs.token_digests(spark.createDataFrame([*texts.items()], "doc_id long, text string"), definition)
    assert python_steps(found) == 1
    tokenizer = bpe.ByteBpe(definition)
    for row in found.collect():
        ids = tokenizer.encode(texts[row.doc_id] or "").tolist()
        digests = [hashlib.sha256(x.encode()).hexdigest() for x in (",".join(map(str, ids)), tokenizer.decode(ids))]
        assert [row.n_tokens, row.ids_sha256, row.decoded_sha256] == [len(ids), *digests]


def test_pipeline_drops_near_duplicates_without_shuffling_texts(spark, monkeypatch):
    plans, write = [], corpus_pipeline.written
    monkeypatch.setattr(corpus_pipeline, "written", lambda df: plans.append(df._jdf.queryExecution().sparkPlan().toString()) or write(df))
    rows = [(1, "one two three four five six"), (2, "one two three four five six"), (3, "other"), (None, "no id"), (None, "no id")]
    kept = corpus_pipeline.keep_one_of_each_group(spark, spark.createDataFrame(rows, "doc_id int, text string"), "")
    assert sorted(x.doc_id or 0 for x in kept.collect()) == [0, 0, 1, 3]
    assert all(".zstd." in x for x in kept.inputFiles())
    assert "Join" not in plans[0]


def test_pipeline_keeps_one_of_repeated_rows(spark):
    rows = [(1, "one two three four five six"), (1, "one two three four five six"), (2, "one two three four five six"), (3, None), (3, None), (4, "other")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert sorted(x.doc_id for x in kept.collect()) == [1, 3, 4]
