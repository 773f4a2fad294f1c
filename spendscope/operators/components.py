"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendscope.sources.storage import job_dir, write_table


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id that each end of ``links(a, b)`` can reach, as ``id, component``.

    Every step links the larger neighbours of each id, then the smaller ones,
    to the smallest neighbour, until each component is a star around its
    smallest id. Each step is written to the shared folder, so a lost executor
    costs one step. Links to oneself and with a null end count for nothing.
    """
    spark = links.sparkSession
    folder = job_dir(spark, "components")
    links = links.where("a <> b").selectExpr("greatest(a, b) AS a", "least(a, b) AS b").distinct()
    links = write_table(links, f"{folder}/0")
    state, step = None, 0
    while True:
        both = links.unionByName(links.selectExpr("b AS a", "a AS b"))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        larger = both.join(lowest, "a").where("b > a").selectExpr("b AS a", "low AS b")
        larger = larger.where("a <> b").distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a").selectExpr("b AS a", "low AS b").unionByName(lowest.selectExpr("a", "low AS b"))
        step += 1
        links = write_table(smaller.where("a <> b").distinct(), f"{folder}/{step}")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.groupBy("a").agg(F.min("b").alias("component")).withColumnRenamed("a", "id").unionByName(
                links.selectExpr("b AS id", "b AS component").distinct()
            )
        state = now
