"""Forecasting stage tables (daily forecasts and anomaly flags per series)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

FORECAST_SCHEMA = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("category", T.StringType()),
    T.StructField("actual_units", T.LongType()),
    T.StructField("online_model_forecast", T.DoubleType()),
    T.StructField("prophet_forecast", T.DoubleType()),
    T.StructField("revenue", T.DoubleType()),
    T.StructField("n_transactions", T.LongType()),
])

ANOMALY_SCHEMA = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("category", T.StringType()),
    T.StructField("actual_units", T.LongType()),
    T.StructField("z_score", T.DoubleType()),
    T.StructField("z_score_flag", T.BooleanType()),
    T.StructField("isolation_forest_flag", T.BooleanType()),
    T.StructField("any_anomaly", T.BooleanType()),
    T.StructField("anomaly_type", T.StringType()),
])


def nan_to_null(df: DataFrame) -> DataFrame:
    """Floating-point NaN becomes SQL null in every double column."""
    cols = {f.name: F.nanvl(F.col(f.name), F.lit(None).cast("double"))
            for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))}
    return df.withColumns(cols) if cols else df


def read_stage(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A stage table with its declared schema; NaN read as null."""
    missing = [f.name for f in schema.fields
               if f.name not in spark.read.parquet(path).columns]
    if missing:
        raise ValueError(f"{path} lacks required columns: {', '.join(missing)}")
    return nan_to_null(spark.read.schema(schema).parquet(path))


def read_forecast_stage(spark: SparkSession, path: str) -> DataFrame:
    return read_stage(spark, path, FORECAST_SCHEMA)


def read_anomaly_stage(spark: SparkSession, path: str) -> DataFrame:
    return read_stage(spark, path, ANOMALY_SCHEMA)
