"""The live till event feed (typed, delivered at least once)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

FEED_SCHEMA = T.StructType([
    T.StructField("feed_id", T.LongType()),
    T.StructField("event_ts", T.TimestampType()),
    T.StructField("received_ts", T.TimestampType()),
    T.StructField("store_code", T.StringType()),
    T.StructField("transaction_id", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("price_per_unit", T.DoubleType()),
    T.StructField("total_spent", T.DoubleType()),
    T.StructField("channel", T.StringType()),
])


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """The feed with its declared schema (no inference)."""
    return spark.read.schema(FEED_SCHEMA).parquet(path)


def utc_date(ts) -> F.Column:
    """UTC calendar date of an instant, whatever the session time zone."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(t) / F.lit(86_400_000_000)).cast("int"))
