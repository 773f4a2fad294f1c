"""Quantiles selected by ranges equal Spark's ``percentile``, ties included."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from spendscope.operators.quantiles import exact_quantiles


def test_equal_to_percentile(spark):
    draw = random.Random(11)
    rows = [("hot", 1, draw.choice([0.2, 0.2, 1 / 3, draw.random()])) for _ in range(5000)]
    rows += [("tied", 1, 0.2)] * 50 + [("two", 1, 0.1), ("two", 1, 0.7), ("one", 1, -5.0), (None, None, 1.5), (None, None, 2.5), ("none", 1, None)]
    rows += [(f"g{i}", i % 3, draw.gauss(0, 1e6)) for i in range(40) for _ in range(draw.randrange(1, 30))]
    table = spark.createDataFrame(rows, "name string, year int, x double").repartition(5)
    shares = {"lower": 0.05, "middle": 0.5, "upper": 0.95, "least": 0.0, "most": 1.0}
    found = exact_quantiles(table, ["name", "year"], "x", shares)
    plain = table.where("x IS NOT NULL").groupBy("name", "year").agg(F.count("x"), *(F.percentile("x", F.lit(p)).alias(name) for name, p in shares.items()))
    assert found.columns == ["name", "year", "values", *shares]
    assert {tuple(r) for r in found.collect()} == {tuple(r) for r in plain.collect()}
    assert exact_quantiles(table.limit(0), ["name"], "x", shares).count() == 0
