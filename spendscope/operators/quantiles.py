"""Exact quantiles of groups of any size.

Spark's ``percentile`` keeps all distinct values of a group in one task. Here the
values are dealt out in ranges and each range is counted. The counts tell in which
range each wanted place lies, so only that range is ordered, and no task ever
sees more than a range of a group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendscope.sources.storage import job_dir, write_table


def exact_quantiles(df: DataFrame, group: Sequence[str], value: str, quantiles: dict[str, float]) -> DataFrame:
    """Quantiles of ``value`` by ``group``: the group's columns, ``values`` (how many there are) and a column for each quantile.

    A quantile between two values is interpolated linearly between them (type 7), as
    ``percentile`` does; between equal values it is that value exactly. NULL values
    don't count, and a group without others is left out. NULL group columns are equal.
    """
    folder = job_dir(df.sparkSession, "quantiles")
    counts = df.where(F.col(value).isNotNull()).groupBy(F.struct(*group).alias("g"), F.col(value).cast("double").alias("v")).agg(F.count(F.lit(1)).alias("n"))
    counts = write_table(counts, f"{folder}/counts")  # ranges are drawn from a sample, which reads it once more
    ranges = write_table(counts.repartitionByRange("g", "v").withColumn("part", F.spark_partition_id()), f"{folder}/ranges")

    parts = ranges.groupBy("g", "part").agg(F.sum("n").alias("held"))
    of_group = Window.partitionBy("g")
    before = F.coalesce(F.sum("held").over(of_group.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = parts.select("g", "part", "held", before.alias("before"), F.sum("held").over(of_group).alias("total"))

    def wanted(name: str, share: float) -> Column:
        place = (F.col("total") - 1) * F.lit(float(share))
        return F.struct(F.lit(name).alias("name"), F.floor(place).alias("low"), F.ceil(place).alias("high"), place.alias("place"))

    places = parts.select("*", F.inline(F.array(*(wanted(*x) for x in quantiles.items())))).select("*", F.explode(F.array_distinct(F.array("low", "high"))).alias("at"))
    places = write_table(places.where("at >= before AND at < before + held"), f"{folder}/places")  # two for each group and quantile

    ordered = ranges.join(places.select("g", "part").distinct(), ["g", "part"], "left_semi")
    ordered = ordered.withColumn("upto", F.sum("n").over(Window.partitionBy("g", "part").orderBy("v")))
    found = ordered.join(places, ["g", "part"]).where("at - before < upto AND at - before >= upto - n")
    ends = found.groupBy("g", "total", "name", "place").agg(F.min("v").alias("from"), F.max("v").alias("to"))
    between = (F.ceil("place") - F.col("place")) * F.col("from") + (F.col("place") - F.floor("place")) * F.col("to")
    values = ends.withColumn("q", F.when(F.col("from") == F.col("to"), F.col("from")).otherwise(between))
    wide = values.groupBy("g", "total").agg(*(F.max(F.when(F.col("name") == name, F.col("q"))).alias(name) for name in quantiles))
    return wide.select("g.*", F.col("total").alias("values"), *quantiles)
