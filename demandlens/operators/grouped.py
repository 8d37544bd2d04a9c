"""Partitioning for grouped Pandas functions and for joins on hot keys.

Model inputs are small in bytes but costly in Python time per group, so
adaptive execution would coalesce their shuffle into very few tasks. An
explicit hash repartition on the grouping keys fixes the task count (at
least the cluster's parallelism) and is reused by the grouped operator, so
it adds no second shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandlens.operators.marks import bitmaps, mark
from demandlens.session import cut_lineage

#: Parts that a key's rows are dealt out to in a join with per-key values.
SPLITS = 16
#: Per-key values that every executor may hold whole; up to so many, a join moves no rows.
FEW = 500_000
#: Digests of keys that a bitmap tells apart, in 16 MB.
DIGESTS = 1 << 27


def spread_by(df: DataFrame, *keys: str) -> DataFrame:
    spark = df.sparkSession
    n = max(int(spark.conf.get("spark.sql.shuffle.partitions")),
            spark.sparkContext.defaultParallelism)
    return df.repartition(n, *keys)


def join_split(rows: DataFrame, values: DataFrame, on: list[str], splits: int = SPLITS, few: int = FEW) -> DataFrame:
    """Left join of ``rows`` with per-key ``values``, which are computed first.

    Up to ``few`` values go to the rows, which stay where they are. Otherwise
    only rows move whose key may have values, by a bitmap of the keys' digests,
    and each key's rows are dealt out to ``splits`` parts. A key with a large share
    of the rows, or none at all (null), thus doesn't end up in one task.
    ``values`` has one row per key and is repeated for each part. The part
    follows from the row's content, so a recomputed task deals alike.
    """
    values = cut_lineage(values)
    if values.count() <= few:
        return rows.join(F.broadcast(values), on=on, how="left")
    digest = F.pmod(F.xxhash64(*on), F.lit(DIGESTS))
    content = [c for c in rows.columns if c not in on]
    # Saved, because both parts below read the rows.
    rows = cut_lineage(mark(rows, bitmaps(values, digest), "_valued", digest))
    dealt = rows.where("_valued").withColumn("_part", F.pmod(F.xxhash64(*content), F.lit(splits)))
    repeated = values.withColumn("_part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(splits - 1).cast("long"))))
    joined = dealt.join(repeated, on=[*on, "_part"], how="left").drop("_part", "_valued")
    return joined.unionByName(rows.where("not _valued").select(*on, *content), allowMissingColumns=True)


def ship_by_value(module_name: str) -> None:
    """Pickle a module's functions by value into tasks that use them.

    Grouped Pandas functions and per-file readers call helpers from this
    package; shipping them by value means Python workers need not have the
    package installed.
    """
    import sys

    from pyspark import cloudpickle
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
