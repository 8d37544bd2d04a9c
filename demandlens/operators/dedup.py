"""Transaction-ID and exact-copy deduplication.

"Keep the first row" is a grouped ``min_by`` over the row's position
``(src_file, src_row)`` -- source files are read in name order -- so it runs
as a partial (map-side) aggregate: a hot ID that holds a large share of all
rows is folded on the map side and never gathered into one task. For IDs only
the ID, the position and a row number are moved; the rows stay where they are
and learn from a bitmap whether they are first. Exact copies are compared as
a whole, but only rows whose digest another row has.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandlens.operators.grouped import FEW
from demandlens.operators.marks import NUMBER, bitmaps, mark, number_rows
from demandlens.session import cut_lineage

ORDER = ("src_file", "src_row")


def split_repeated(df: DataFrame, digest: Column, few: int = FEW) -> tuple[DataFrame, DataFrame | None]:
    """The rows of ``df`` whose ``digest`` occurs more than once, and the others.

    Rows with a null digest are among the others. With more than ``few``
    repeated digests all rows are returned first, and None.
    """
    repeated = cut_lineage(df.select(digest.alias("_digest")).where("_digest is not null").groupBy("_digest")
                           .agg(F.count("*").alias("_n")).where("_n > 1").select("_digest"))
    if repeated.count() > few:
        return df, None
    repeated = F.broadcast(repeated)
    same = digest == F.col("_digest")
    return df.join(repeated, same, "left_semi"), df.join(repeated, same, "left_anti")


def keep_first_per_key(df: DataFrame, keys, order=ORDER) -> DataFrame:
    """One row per non-null key: the one that comes first in ``order``.

    Rows with any null key all survive, repeats included.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    rows = number_rows(df)
    has_key = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    firsts = (rows.where(has_key).groupBy(*keys)
              .agg(F.min_by(NUMBER, F.struct(*([c for c in order if c not in keys] or order))).alias(NUMBER)))
    return mark(rows, bitmaps(firsts), "_first").where(F.col("_first") | ~has_key).select(*df.columns)


def dedup_transactions(df: DataFrame, id_col: str = "transaction_id", within_file: bool = False,
                       order=ORDER) -> DataFrame:
    """Keep the first row of each transaction ID; null IDs all survive.

    ``within_file`` scopes the ID to its source file (the per-file pass of
    the cleaning job); otherwise the first row across all files wins.
    """
    keys = [id_col, "src_file"] if within_file else [id_col]
    return keep_first_per_key(df, keys, order)


def dedup_exact(df: DataFrame, data_cols, scope=("src_file",), position: str = "src_row",
                compare=None) -> DataFrame:
    """Drop rows equal in every data column within a scope; keep the smallest position.

    ``compare`` maps a data column to the expression it is compared by (for
    example with NA tokens as nulls); output values are the kept row's own.
    Nulls compare equal to nulls.
    """
    compare = compare or {}
    keys = [compare.get(c, F.col(c)).alias(f"_k_{c}") for c in data_cols]
    again, others = split_repeated(df, F.xxhash64(*scope, *[compare.get(c, F.col(c)) for c in data_cols]))
    out = (again.select(*scope, *keys, F.struct(position, *data_cols).alias("_row"))
           .groupBy(*scope, *[f"_k_{c}" for c in data_cols])
           .agg(F.min_by("_row", F.col(f"_row.{position}")).alias("_row"))
           .select(*scope, "_row.*"))
    out = out.select(*scope, position, *data_cols)
    return out if others is None else out.unionByName(others.select(*out.columns))


def id_dedup_loss(df: DataFrame, id_col: str = "transaction_id") -> DataFrame:
    """Per file: rows, null-ID rows, repeats dropped within the file and across files.

    Works on the (ID, file) level: each (ID, file) pair keeps at most one row,
    and that row is dropped across files unless the file is the ID's first.
    """
    per_pair = (df.where(F.col(id_col).isNotNull())
                .groupBy(id_col, "src_file").agg(F.count("*").alias("_n")))
    first_file = per_pair.groupBy(id_col).agg(F.min("src_file").alias("_first_file"))
    pairs = per_pair.join(first_file, on=id_col)
    losses = pairs.groupBy("src_file").agg(
        F.sum(F.col("_n") - 1).alias("dropped_in_file"),
        F.count_if(F.col("src_file") != F.col("_first_file")).alias("dropped_across_files"),
    )
    files = df.groupBy("src_file").agg(
        F.count("*").alias("rows"),
        F.count_if(F.col(id_col).isNull()).alias("null_id_rows"),
    )
    out = files.join(losses, on="src_file", how="left").na.fill(
        0, ["dropped_in_file", "dropped_across_files"])
    return out.select(
        "src_file", "rows", "null_id_rows",
        F.col("dropped_in_file").cast("long").alias("dropped_in_file"),
        F.col("dropped_across_files").cast("long").alias("dropped_across_files"),
        (F.col("rows") - F.col("dropped_in_file") - F.col("dropped_across_files"))
        .cast("long").alias("kept"),
    )
