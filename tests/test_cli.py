"""The command-line runner writes a job's result as Parquet."""

from __future__ import annotations

import os

from spendscope.__main__ import main


def test_runs_a_job_with_parameters(spark, sf0001, scratch):
    out = os.path.join(scratch, "spend")
    main(["contract_total", sf0001, out, "--param", "vehicle=KESTREL", "--param", "year=2015"])
    rows = spark.read.parquet(out).collect()
    assert len(rows) == 1 and rows[0]["vehicle"] == "KESTREL"
