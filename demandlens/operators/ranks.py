"""Exact quantiles of groups of any size, by picking ranks.

Equal values are counted first, so a group holds each distinct value once. The
values are then sorted across tasks by range. Each slice of a group counts its
rows; running counts of the slices say in which one a rank lies, and only those
slices are looked through. No task holds all distinct values of a group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandlens.session import cut_lineage


def exact_quantiles(counts: DataFrame, by: list[str], probabilities: list[float], value: str = "value",
                    n: str = "n") -> DataFrame:
    """``by`` and ``quantiles``: per group the linearly interpolated quantiles, in the order given.

    ``counts`` says how often (``n``) a group holds a value; a value may have
    several rows. Position p * (rows - 1) in sorted order counts from 0; between
    two values the quantile is interpolated. Null values don't count, and groups
    without others have no row. Null keys form groups of their own.
    """
    key = F.struct(*by).alias("key")
    values = (counts.where(F.col(value).isNotNull()).groupBy(key, F.col(value).cast("double").alias("value"))
              .agg(F.sum(n).alias("n")))
    sliced = cut_lineage(values.repartitionByRange("key", "value").withColumn("slice", F.spark_partition_id()))
    per_key = Window.partitionBy("key")
    slices = sliced.groupBy("key", "slice").agg(F.sum("n").alias("n")).withColumns({
        "before": F.sum("n").over(per_key.orderBy("slice")) - F.col("n"), "last": F.sum("n").over(per_key) - 1})
    position = F.explode(F.array(*[F.struct(F.lit(i).alias("i"), (F.lit(float(p)) * F.col("last")).alias("position"))
                                   for i, p in enumerate(probabilities)])).alias("wanted")
    ranks = (slices.select("key", "slice", "before", "n", position)
             .select("key", "slice", "before", "n", "wanted.*", F.explode(F.array_distinct(F.array(
                 F.floor("wanted.position"), F.ceil("wanted.position")))).alias("rank"))
             .where((F.col("rank") >= F.col("before")) & (F.col("rank") < F.col("before") + F.col("n"))).drop("n"))
    wanted = ranks.groupBy("key", "slice").agg(F.first("before").alias("before"), F.collect_list(
        F.struct("i", "position", "rank")).alias("ranks"))
    running = F.sum("n").over(Window.partitionBy("key", "slice").orderBy("value"))
    through = (sliced.join(wanted, ["key", "slice"]).withColumn("to", F.col("before") + running)
               .withColumn("hits", F.filter("ranks", lambda r: (r["rank"] < F.col("to")) & (
                   r["rank"] >= F.col("to") - F.col("n")))))
    # A rank counts by how near the position is; a position on a rank takes its value whole.
    found = through.select("key", "value", F.explode("hits").alias("hit")).groupBy("key", "hit.i").agg(
        F.sum(F.col("value") * (1 - F.abs(F.col("hit.rank") - F.col("hit.position")))).alias("quantile"))
    in_order = F.transform(F.sort_array(F.collect_list(F.struct("i", "quantile"))), lambda q: q["quantile"])
    return found.groupBy("key").agg(in_order.alias("quantiles")).select("key.*", "quantiles")
