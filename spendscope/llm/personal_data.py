"""Personal data in texts, and the terms that would give it away.

Mail addresses, network addresses, card numbers and phone numbers are found by
their form. Taking them out isn't enough where a name or a nickname beside them
tells whose they are. How much a term tells is measured over the whole corpus: the
information that a term and a protected value share (from how often they stand
near each other and how often each occurs), as a part of all the information that
the value holds. Terms that tell much are to be removed, terms that tell less to be
generalised, in every text that holds the value.

A term counts as evidence only if it stands near the value in several different
surroundings, so copies of one text prove nothing. Terms and values are handled as
64-bit hashes; bounded filters keep the words of other texts from being moved.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendscope.llm.urls import BloomFilter, build_filter
from spendscope.llm.words import mix, small_batches, text_parts
from spendscope.sources.storage import job_dir, write_table

#: Kinds of spans, in the order in which spans that begin together are listed.
KINDS = ("email", "ip", "card", "phone", "generalised", "removed")

REACH = 12  #: words on either side of a value that stand near it
SURROUNDINGS = 3  #: different surroundings in which a term must stand near a value
GENERALISE_FROM, REMOVE_FROM = 0.5, 0.8  #: parts of a value's information that a term tells
FILTER_KEYS = 7_000_000  #: keys that a filter of 8 MB tells from others at one mistake in a hundred

# Digits are only looked at from the first of their run, and a mail address from its @, so long runs take linear time.
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_OTHERS = re.compile(r"[^0-9]+")
_TERM = re.compile(r"[^\W_]+")

SPANS = "array<struct<start: int, kind: int, end: int>>"
FOUND = f"doc_id bigint, key bigint, spans {SPANS}, near array<struct<value: bigint, surroundings: bigint, terms: array<bigint>>>"


def luhn(digits: str) -> bool:
    """Whether a number's check digit is right."""
    doubled = sum(sum(divmod(2 * int(x), 10)) for x in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """Personal data found by its form: start, number of its kind, and end, sorted."""
    found, last = [], 0
    for match in _DOMAIN.finditer(text):
        start = match.start()
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        if start < match.start():
            last = match.end()
            found.append((start, 0, last))
    for match in _IP.finditer(text):
        if all(len(x.lstrip("0")) <= 3 and int(x.lstrip("0") or 0) <= 255 for x in match[0].split(".")):
            found.append((match.start(), 1, match.end()))
    for match in _CARD.finditer(text):
        if match.end() - match.start() >= 14 and 14 <= len(digits := _OTHERS.sub("", match[0])) <= 19 and luhn(digits):
            found.append((match.start(), 2, match.end()))
    for match in _PHONE.finditer(text):
        if 10 <= len(_OTHERS.sub("", match[0])) <= 15:
            found.append((match.start(), 3, match.end()))
    return sorted(found)


def _hashes(texts: list[str]) -> np.ndarray:
    return pd.util.hash_array(np.array(texts, dtype=object), categorize=False) if texts else np.empty(0, dtype=np.uint64)


def surroundings(text: str, spans: list[tuple[int, int, int]]) -> list[dict]:
    """For each distinct value in a text, the terms near it and a hash that tells its surroundings from others."""
    near: dict[str, set[str]] = {}
    for start, kind, end in spans:
        value = text[start:end].lower() if kind < 2 else _OTHERS.sub("", text[start:end])
        # Some characters for each word are enough to hold those in reach.
        room = 40 * REACH
        before = [x[0] for x in _TERM.finditer(text, max(0, start - room), start)][-REACH:]
        after = [x[0] for x in _TERM.finditer(text, end, end + room)][:REACH]
        near.setdefault(f"{KINDS[kind]}:{value}", set()).update(x.lower() for x in before + after)
    values = _hashes(list(near)).view(np.int64).tolist()
    terms = [np.sort(_hashes(sorted(x))) for x in near.values()]
    return [{"value": v, "surroundings": int(mix(t, 1).sum().astype(np.uint64).view(np.int64)), "terms": t.view(np.int64).tolist()} for v, t in zip(values, terms)]


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, end, texts in text_parts(batch.column(2)):
            spans = [base_spans(x) if x else [] for x in texts]
            near = [surroundings(x, s) if s else [] for x, s in zip(texts, spans)]
            listed = [[{"start": a, "kind": k, "end": b} for a, k, b in s] for s in spans]
            types = [pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())])), pa.list_(pa.struct([("value", pa.int64()), ("surroundings", pa.int64()), ("terms", pa.list_(pa.int64()))]))]
            columns = [batch.column(0).slice(start, end - start), batch.column(1).slice(start, end - start), pa.array(listed, types[0]), pa.array(near, types[1])]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "key", "spans", "near"])


def _count_terms(wanted: BloomFilter):
    """How many texts of each batch hold each wanted term."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: Counter[str] = Counter()
            for _, _, texts in text_parts(batch.column(0)):
                for text in texts:
                    seen.update(set(_TERM.findall((text or "").lower())))
            hashes = _hashes(list(seen))
            held = wanted.holds(hashes)
            n = np.fromiter(seen.values(), dtype=np.int64, count=len(seen))
            yield pa.RecordBatch.from_arrays([pa.array(hashes[held].view(np.int64)), pa.array(n[held])], names=["term", "n"])

    return count


def _place_terms(wanted: BloomFilter):
    """Where terms stand in the wanted texts."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0).to_numpy()
            chosen = np.flatnonzero(wanted.holds(keys.view(np.uint64)))
            for row in chosen.tolist():
                text = batch.column(1)[row].as_py() or ""
                found = list(_TERM.finditer(text))
                hashes = _hashes([x[0].lower() for x in found])
                held = np.flatnonzero(wanted.holds(mix(hashes ^ keys[row : row + 1].view(np.uint64))))
                starts, ends = (np.array([x[k] for x in map(re.Match.span, found)], dtype=np.int32)[held] for k in (0, 1))
                columns = [pa.array(np.full(len(held), keys[row])), pa.array(hashes[held].view(np.int64)), pa.array(starts), pa.array(ends)]
                yield pa.RecordBatch.from_arrays(columns, names=["key", "term", "start", "end"])

    return place


def _pair_hash(keys: pd.Series, terms: pd.Series) -> pd.Series:
    return pd.Series(mix(terms.to_numpy(dtype=np.int64).view(np.uint64) ^ keys.to_numpy(dtype=np.int64).view(np.uint64)).view(np.int64))


def disclosing_terms(found: DataFrame, documents: DataFrame, folder: str) -> DataFrame:
    """Terms that tell of a protected value: ``value, term, told``, from ``GENERALISE_FROM`` on.

    ``told`` is the information that term and value share, log(n(value, term) * N / (n(value) * n(term))),
    over that of the value, log(N / n(value)), where n counts texts and N is their number.
    """
    near = found.select(F.explode("near").alias("x")).select("x.*")
    values = near.groupBy("value").agg(F.count("*").alias("n_value"))
    together = near.select("value", "surroundings", F.explode("terms").alias("term")).groupBy("value", "term", "surroundings").agg(F.count("*").alias("n"))
    together = together.groupBy("value", "term").agg(F.sum("n").alias("n_both"), F.count("*").alias("different"))
    together = write_table(together.where(f"different >= {SURROUNDINGS}"), f"{folder}/together")
    wanted = write_table(together.selectExpr("term AS hash").distinct(), f"{folder}/terms")
    level = build_filter(wanted, min(wanted.count(), FILTER_KEYS), 0.01, 1)
    with small_batches(documents.sparkSession):
        terms = write_table(documents.select("text").mapInArrow(_count_terms(level), "term bigint, n bigint").groupBy("term").agg(F.sum("n").alias("n_term")), f"{folder}/counts")
    total = F.lit(float(found.count()))
    shared = F.log(F.col("n_both") * total / (F.col("n_value") * F.greatest("n_term", "n_both")))
    told = together.join(values, "value").join(terms, "term").withColumn("told", shared / F.log(total / F.col("n_value")))
    return write_table(told.where(f"told >= {GENERALISE_FROM}").select("value", "term", "told"), f"{folder}/told")


def personal_data(documents: DataFrame) -> DataFrame:
    """All spans of personal data in ``documents(doc_id, text)``: ``doc_id, spans``, one row for each given.

    A span has its ``start``, ``kind`` (a place in ``KINDS``) and ``end`` in code points, the
    end exclusive. Spans are sorted; those of different kinds may overlap, but terms
    that tell of a value are only marked outside of the values. Null and empty texts
    have none. Equal texts get equal spans, and repeated rows stay.
    """
    folder = job_dir(documents.sparkSession, "personal-data")
    documents = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.xxhash64("text").alias("key"), "text")
    with small_batches(documents.sparkSession):
        found = write_table(documents.mapInArrow(_find, FOUND), f"{folder}/found")
    told = disclosing_terms(found, documents, folder)

    held = found.select("key", F.explode("near.value").alias("value")).distinct()
    telling = write_table(held.join(told, "value").groupBy("key", "term").agg(F.max("told").alias("told")), f"{folder}/telling")
    pair = F.pandas_udf(_pair_hash, "bigint")
    wanted = telling.select("key").distinct().selectExpr("key AS hash").unionByName(telling.select(pair("key", "term").alias("hash")))
    wanted = write_table(wanted, f"{folder}/wanted")
    level = build_filter(wanted, min(wanted.count(), FILTER_KEYS), 0.01, 2)
    with small_batches(documents.sparkSession):
        places = write_table(documents.select("key", "text").mapInArrow(_place_terms(level), "key bigint, term bigint, start int, end int").distinct(), f"{folder}/places")
    kind = F.when(F.col("told") >= REMOVE_FROM, KINDS.index("removed")).otherwise(KINDS.index("generalised"))
    added = places.join(telling, ["key", "term"]).groupBy("key").agg(F.collect_list(F.struct("start", kind.alias("kind"), "end")).alias("added"))  # a text's own words

    plain = found.where("size(near) = 0").select("doc_id", "spans")
    others = found.where("size(near) > 0").join(added, "key", "left")
    outside = F.expr("filter(added, x -> NOT exists(spans, y -> x.start < y.end AND y.start < x.end))")
    spans = F.array_sort(F.concat("spans", F.coalesce(outside, F.array().cast(SPANS))))
    return plain.unionByName(others.select("doc_id", spans.alias("spans")))


def spans_text(spans: Column, most: int = len(KINDS)) -> Column:
    """Spans of the first ``most`` kinds as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    chosen = F.filter(spans, lambda x: x.kind < most)
    return F.array_join(F.transform(chosen, lambda x: F.concat_ws(":", F.element_at(names, x.kind + 1), x.start, x.end)), ",")


def sanitise(text: str, spans: list) -> str:
    """The text without its personal data.

    Values give way to their kind in brackets, terms to be removed to nothing, and terms to be
    generalised to what they are: a number, a name (if it begins with a capital) or a word.
    """
    out, at = [], 0
    for start, kind, end in spans:
        if start >= at:
            term = text[start:end]
            general = "[number]" if term.isdigit() else "[name]" if term[:1].isupper() else "[word]"
            out += [text[at:start], {"generalised": general, "removed": ""}.get(KINDS[kind], f"[{KINDS[kind]}]")]
        at = max(at, end)
    return "".join([*out, text[at:]])


def sanitised(text: Column, spans: Column) -> Column:
    """``sanitise`` for columns; a null text stays null."""

    def each(texts: pd.Series, found: pd.Series) -> pd.Series:
        return pd.Series([None if x is None else sanitise(x, [(y["start"], y["kind"], y["end"]) for y in s]) for x, s in zip(texts, found)], dtype=object)

    return F.pandas_udf(each, "string")(text, spans)
