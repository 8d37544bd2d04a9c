"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame

from demandlens.session import run_folder


def store(df: DataFrame, purpose: str, compression: str = "zstd") -> DataFrame:
    """Write ``df`` to a fresh folder under the shared checkpoint folder and read it back.

    Cuts the lineage: a lost executor costs a reread, not a recomputation, and
    later steps read only the columns that they use.
    """
    path = run_folder(df.sparkSession, purpose)
    df.write.option("compression", compression).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
