"""Approximate counts and quantiles against exact values; the size model on held-out rows."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from spendscope.functions import COMBO, has_combo
from spendscope.operators.current import current_actions
from spendscope.operators.prepare import with_fiscal_year
from spendscope.plans import predict, summaries
from spendscope.sources import read_actions


def test_footprint_and_vendor_estimates_within_bounds(spark, sf001):
    rows = with_fiscal_year(read_actions(spark, sf001), 2012, 2017).where(F.col("contract_name").isNotNull())
    exact_combos = {
        (r[0], r[1]): r[2]
        for r in rows.where(has_combo()).groupBy("contract_name", "fiscal_year").agg(F.countDistinct(*COMBO)).collect()
    }
    exact_vendors = {
        (r[0], r[1]): r[2]
        for r in rows.where(F.col("vendor_duns").isNotNull())
        .groupBy("contract_name", "fiscal_year")
        .agg(F.countDistinct("vendor_duns"))
        .collect()
    }
    approx_combos = {(r[0], r[1]): r[2] for r in summaries.approx_footprint_size(spark, sf001).collect()}
    approx_vendors = {(r[0], r[1]): r[2] for r in summaries.approx_distinct_vendors(spark, sf001).collect()}
    assert approx_combos.keys() == exact_combos.keys()
    assert approx_vendors.keys() == exact_vendors.keys()
    for exact, approx in ((exact_combos, approx_combos), (exact_vendors, approx_vendors)):
        for key, n in exact.items():
            assert abs(approx[key] - n) <= max(1, 0.05 * n)


def test_size_model_beats_majority_class_on_held_out_rows(spark, sf001):
    features = predict.size_features(current_actions(read_actions(spark, sf001)))
    labelled = features.where(F.col("label").isNotNull())
    held_out = F.pmod(F.xxhash64("record_id"), F.lit(5)) == 0
    train, test = labelled.where(~held_out), labelled.where(held_out)
    model = predict.fit_size_model(train)
    scored = predict.score(model, test).join(test.select("record_id", "label"), "record_id")
    stats = scored.agg(
        F.avg((F.col("predicted_small") == (F.col("label") == 1.0)).cast("double")).alias("accuracy"),
        F.avg("label").alias("small_rate"),
    ).collect()[0]
    majority = max(stats["small_rate"], 1 - stats["small_rate"])
    assert stats["accuracy"] > majority + 0.2
    assert stats["accuracy"] >= 0.85


def test_predictions_cover_rows_missing_a_size(spark, sf001):
    out = predict.predict_business_size(spark, sf001)
    current = current_actions(read_actions(spark, sf001))
    missing = current.where(
        F.col("co_bus_size_determination_code").isNull() | (F.col("co_bus_size_determination_code") == "")
    )
    assert out.count() == missing.count()
    assert out.where(~F.col("probability_small").between(0.0, 1.0)).count() == 0
