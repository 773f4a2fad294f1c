"""Phrase mining, the manifest of a table and personal data, against plain versions; all texts are made up."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from spendscope.llm import collocations, merkle, personal_data

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_phrases(rows: list[tuple[str | None, str | None]], size: int, minimum: int, inside: int, most: int) -> set[tuple]:
    counts: dict[str | None, Counter] = {}
    for group, text in rows:
        seen = counts.setdefault(group, Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            seen[()] += len(words)
            for k in range(1, size + 1):
                seen.update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    out = set()
    for group, n in counts.items():
        phrases = {p: a for p, a in n.items() if len(p) > 1 and a >= minimum}
        text = {p: f" {' '.join(p)} " for p in phrases}
        kept = [p for p, a in phrases.items() if not any(len(q) > len(p) and text[p] in text[q] and 100 * b >= inside * a for q, b in phrases.items())]
        scored = []
        for p in kept:
            score, k = min((1_000_000 * n[p] ** 2 // (n[p[:k]] * n[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -n[p], " ".join(p).encode(), n[p[:k]], n[p[k:]]))
        out |= {(group, i, p.decode(), -a, left, right, n[()], -score) for i, (score, a, p, left, right) in enumerate(sorted(scored)[:most], 1)}
    return out


def test_phrases_equal_a_plain_count(spark):
    draw = random.Random(3)
    words = ["a", "b", "New", "York", "new", "é", "É", "x-y", "w w"]
    rows = [(draw.choice(["en", "fr", None]), "".join(draw.choice(words) + draw.choice([" ", " ", " ", "\t ", ". ", "\n", ","]) for _ in range(80))) for _ in range(60)]
    rows += [("en", None), ("en", ""), (None, " . \n"), ("de", None), *[("en", "same old song and same old dance")] * 30]
    table = spark.createDataFrame(rows, "group string, text string").withColumn("words", F.lit("clash")).withColumn("n", F.lit(1))
    for size, most in ((3, 1000), (4, 7), (2, 1000)):
        found = {tuple(x) for x in collocations.collocations(table, size, 5, 50, most).collect()}
        assert found == plain_phrases(rows, size, 5, 50, most)
    assert collocations.collocations(table.limit(0)).count() == 0


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def plain_root(digests: list[str]) -> str:
    while len(digests) > 1:
        digests = [digest("".join(digests[k : k + 8])) for k in range(0, len(digests), 8)]
    return digests[0]


def test_manifest_equals_a_plain_tree(spark):
    sizes = {None: 1, "": 2, "a": 8, "b": 9, "c": 513, "d": 4097}
    rows = [(group, i * 7 % 5003, f"text {i}") for group, n in sizes.items() for i in range(n)]
    rows += [("twice", 1, "x"), ("twice", 1, "x"), ("twice", None, None)]
    table = spark.createDataFrame(rows, "lang string, id long, text string").withColumn("tree", F.lit("clash")).withColumn("place", F.lit(1))
    sealed = merkle.manifest(table, "lang", "id", merkle.row_digest("id", "text"), F.col("id"))
    found = sealed.withColumn("folded", merkle.fold(F.col("digest"), F.col("proof"))).withColumn("others", merkle.siblings(F.col("proof"))).collect()

    def leaf(i: int | None, text: str | None) -> str:
        return digest("".join("-" if x is None else f"{len(str(x).encode())}:{x}" for x in (i, text)))

    groups: dict[str | None, list] = {}
    for group, i, text in sorted(rows, key=lambda x: (x[0] is not None, x[0] or "", x[1] is not None, x[1] or 0)):
        groups.setdefault(group, []).append(leaf(i, text))
    roots = {group: plain_root(x) for group, x in groups.items()}
    assert {x.root for x in found} == {x.folded for x in found} == {plain_root(list(roots.values()))}
    assert Counter((x.digest, x.subroot) for x in found) == Counter((x, roots[group]) for group, leaves in groups.items() for x in leaves)
    first = next(x for x in found if x.subroot == roots["b"] and x.digest == groups["b"][8])  # alone in its run
    assert [len(x.before) + len(x.after) for x in first.proof] == [0, 64, 64 * 6]
    changed = sealed.where("item = 1").select((merkle.fold(merkle.row_digest("item", F.lit("other")), F.col("proof")) == F.col("root")).alias("same"))
    assert {x.same for x in changed.collect()} == {False}
    assert merkle.manifest(table.limit(0), "lang", "id", merkle.row_digest("id"), F.col("id")).count() == 0


def test_values_are_found_by_their_form():
    text = "a@b.c@d.e, @x.y, 1.2.3.4.5.6.7.8 300.1.1.1 4111 1111-1111 1111 4111111111111112 +1 (000) 555-0100. +12 é me@site.org"
    spans = [(personal_data.KINDS[kind], text[start:end]) for start, kind, end in personal_data.base_spans(text)]
    assert spans == [
        ("email", "a@b.c"), ("ip", "1.2.3.4"), ("ip", "5.6.7.8"), ("phone", "+1 (000) 555-0100"), ("email", "me@site.org"),
    ]  # the card numbers follow each other with a single space, so they read as one number that is too long
    assert [personal_data.KINDS[k] for _, k, _ in personal_data.base_spans("4111 1111-1111 1111.")] == ["card"]


def test_long_runs_take_linear_time():
    for text in ("1" * 400_000, "a" * 400_000 + "@", "1." * 200_000, "+1" + " " * 400_000, "@" * 400_000):
        personal_data.base_spans(text)


def test_terms_that_tell_of_a_value(spark):
    draw = random.Random(1)
    words = [f"w{a}{b}" for a in "abcdefghijklmnop" for b in "abcdefghijklmnop"]
    pad = lambda n: " ".join(draw.choices(words, k=n))
    rows = [(i, pad(60)) for i in range(200)]
    rows += [(300 + i, f"{pad(20)} Annabel Quist: ann.q@mail.example.org {pad(20)} quist") for i in range(5)]
    rows += [(400, None), (401, ""), (402, "Annabel Quist alone"), *[(403, "same text zork bob@example.org here")] * 9, (None, "+1 (000) 555-0100")]
    table = spark.createDataFrame(rows, "doc_id long, text string").withColumn("key", F.lit("clash"))
    found = personal_data.personal_data(table)
    assert found.count() == len(rows)
    spans = {x.doc_id: x.text for x in found.select("doc_id", personal_data.spans_text(F.col("spans")).alias("text")).collect()}
    assert spans[400] == spans[401] == spans[402] == "" and spans[403] == "email:15:30" and spans[None] == "phone:0:17"
    texts = dict(rows)
    for i in range(300, 305):
        marked = [x.split(":") for x in spans[i].split(",")]
        assert [(kind, texts[i][int(a) : int(b)]) for kind, a, b in marked] == [("removed", "Annabel"), ("removed", "Quist"), ("email", "ann.q@mail.example.org"), ("removed", "quist")]
    clean = found.where("doc_id = 301").join(table.select("doc_id", "text"), "doc_id").select(personal_data.sanitised(F.col("text"), F.col("spans")).alias("text")).first().text
    assert "[email]" in clean and "nnabel" not in clean and "uist" not in clean
    assert personal_data.personal_data(table.limit(0)).count() == 0


def test_generalised_terms_say_what_they_are():
    assert personal_data.sanitise("Ann 12 nick x@y.z", [(0, 4, 3), (4, 4, 6), (7, 5, 11), (12, 0, 17)]) == "[name] [number]  [email]"
