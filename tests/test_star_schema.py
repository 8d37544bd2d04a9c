"""Publication checks, versioned publish and month-wise refresh of the star schema."""

import datetime

import pytest
from pyspark.sql import functions as F
from demandlens.operators.marts import build_fact, build_star_schema
from demandlens.plans import star_queries
from demandlens.streaming.keyed import OUTPUT_SCHEMA

FACT = "fact_forecast_anomaly"


def _days(spark, n, first="2023-11-20"):
    """Made-up daily results of two departments, as the forecasting stream emits them."""
    rows = spark.range(n).crossJoin(spark.createDataFrame([("Garden", 3), ("Books", 8)], "category string, size int"))
    units = (F.col("size") * 10 + F.pmod(F.hash("id", "category"), F.lit(7))).cast("long")
    made = {
        "date": F.date_add(F.lit(first).cast("date"), F.col("id").cast("int")), "category": F.col("category"),
        "actual_units": units, "revenue": units * 2.5, "avg_price": F.lit(2.5), "n_transactions": units,
        "z_score": F.when(F.col("id") > 9, F.lit(0.5)), "z_score_flag": F.col("id") % 11 == 10,
        "online_model_forecast": F.when(F.col("id") >= 21, units + 1.0),
        "prophet_forecast": F.when(F.col("id") >= 22, units - 2.0), "isolation_forest_flag": F.col("id") == 30}
    fields = [f.strip().split() for f in OUTPUT_SCHEMA.split(",")]
    return rows.select(*[made.get(name, F.lit(None)).cast(kind).alias(name) for name, kind in fields])


@pytest.fixture(scope="module")
def star(spark):
    days = _days(spark, 40).withColumns({"any_anomaly": F.col("z_score_flag"), "anomaly_type": F.lit("x")})
    return {name: t.cache() for name, t in build_star_schema(days, days).items()}


FAULTS = {
    "tables_exist": ("dim_date", lambda t: None),
    "tables_nonempty": ("model_performance", lambda t: t.limit(0)),
    "fact_columns": (FACT, lambda t: t.drop("production_model")),
    "null_keys": (FACT, lambda t: t.withColumn("category", F.when(F.col("date") != "2023-12-01", F.col("category")))),
    "duplicate_keys": (FACT, lambda t: t.unionByName(t.where("date = '2023-12-24'"))),
    "negative_values": (FACT, lambda t: t.withColumn("revenue", F.expr("if(date = '2023-12-02', -9.5, revenue)"))),
    "date_coverage": ("dim_date", lambda t: t.where("date != '2023-12-10'")),
    "kpi_categories": ("kpi_summary_by_category", lambda t: t.where("category = 'Books'")),
    "required_models": ("model_performance", lambda t: t.where("model != 'online_sgd'")),
}


def test_refunds_and_short_series_are_built(spark, tmp_path):
    day = datetime.date(2024, 2, 28)
    rows = [(day + datetime.timedelta(i), "Toys", 1, None, None, -4.0, 1) for i in range(5)]
    spark.createDataFrame(rows, "date date, category string, actual_units long, online_model_forecast double, "
                                "prophet_forecast double, revenue double, n_transactions long").write.parquet(
        f"{tmp_path}/forecast_stage.parquet")
    flags = [(r[0], r[1], r[2], None, False, False, False, None) for r in rows]
    spark.createDataFrame(flags, "date date, category string, actual_units long, z_score double, z_score_flag boolean, "
                                 "isolation_forest_flag boolean, any_anomaly boolean, anomaly_type string").write.parquet(
        f"{tmp_path}/anomaly_stage.parquet")
    fact = star_queries.build_star_schema(spark, str(tmp_path), f"{tmp_path}/star").collect()
    assert len(fact) == 5 and {r.production_model for r in fact} == {"warmup_unavailable"}


def _files(root):
    return {str(p.relative_to(root)) for p in root.rglob("*.parquet") if p.is_file()}
