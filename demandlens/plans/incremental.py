"""Bring the published star schema up to date with new days only.

The fact table is published by month. New days are merged into their months,
which are written to a new version; all other months stay in the folders of
earlier versions and aren't read. The side tables and the publication checks
come from small sums kept for each month. Merging the same days again changes
nothing, so a stream can repeat a batch after a failure.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlens.operators.anomaly import label_anomalies
from demandlens.operators.checks import STAR_TABLES, fact_profile, star_schema_checks
from demandlens.operators.forecast import forecast_errors, production_forecast
from demandlens.operators.marts import (
    ANOMALY_COLS,
    FACT_COLUMNS,
    FORECAST_COLS,
    KEYS,
    date_dimension,
    kpi_sums,
    kpis_of,
    order_output,
    score_sums,
    scorecard_of,
    with_seasonal_naive,
)
from demandlens.operators.timeseries import SEASON
from demandlens.plans.publish import MONTHS, current_version, read_months, read_version, set_current
from demandlens.session import cut_lineage
from demandlens.streaming.keyed import OUTPUT_SCHEMA

FACT = STAR_TABLES[0]
#: Kept for each month: where it lies and what the checks need, and the sums behind the side tables.
KEPT = [f"{FACT}{MONTHS}", "kpi_sums", "score_sums"]
STAGE_COLUMNS = KEYS + FORECAST_COLS + ANOMALY_COLS


def _month(date) -> F.Column:
    return F.trunc(date, "month")


def merge_days(days: DataFrame, root: str) -> str | None:
    """Merge category-days into the star schema published under ``root``.

    ``days`` has one row for each (date, category), as ``forecast_and_check``
    emits them; a row replaces the published one of its key. Writes the months
    that change: those of the new days, and those in which a day's naive
    forecast looks back on them. Returns the new version, or None where nothing
    is new. Fails, and leaves the version before current, when a publication
    check does.
    """
    spark = days.sparkSession
    before = current_version(spark, root)
    kept = read_version(spark, root, before, KEPT) if before else dict.fromkeys(KEPT)
    months = kept[KEPT[0]]
    new = cut_lineage(label_anomalies(days).select(STAGE_COLUMNS))
    if before and months is None:
        raise ValueError(f"{root} holds a star schema that isn't kept by month")
    if months is not None:
        known = months.join(new.select(_month("date").alias("month")).distinct(), "month", "left_semi")
        if not known.isEmpty():
            new = new.subtract(read_months(spark, root, known).select(STAGE_COLUMNS))
    changed = {row.month for row in new.select(F.explode(F.array(
        _month("date"), _month(F.date_add("date", SEASON)))).alias("month")).distinct().collect()}
    if not changed:
        return None
    stages = new
    if months is not None:
        # The month before holds the days that the naive forecast looks back on.
        near = months.where(F.col("month").isin(*changed) | F.add_months("month", 1).isin(*changed))
        if not near.isEmpty():
            old = read_months(spark, root, near).select(STAGE_COLUMNS)
            stages = old.join(new, KEYS, "left_anti").unionByName(new)
    fact = forecast_errors(production_forecast(with_seasonal_naive(stages))).select(
        *FACT_COLUMNS, _month("date").alias("month")).where(F.col("month").isin(*changed))
    version = uuid.uuid4().hex
    folder = f"versions/{version}"
    order_output(fact.repartition("month"), FACT).write.partitionBy("month").parquet(f"{root}/{folder}/{FACT}")
    fact = spark.read.parquet(f"{root}/{folder}/{FACT}")
    lies_in = F.concat(F.lit(f"{folder}/{FACT}/month="), F.col("month").cast("string")).alias("folder")
    sums = [fact_profile(fact).select("*", lies_in), kpi_sums(fact, "month"), score_sums(fact, "month")]
    for name, part in zip(KEPT, sums):
        if kept[name] is not None:
            part = part.unionByName(kept[name].where(~F.col("month").isin(*changed)))
        part.coalesce(1).write.parquet(f"{root}/{folder}/{name}")
    kept = {name: spark.read.parquet(f"{root}/{folder}/{name}") for name in KEPT}
    profile = kept[KEPT[0]]
    side = {"dim_date": date_dimension(profile.select(F.explode(F.array("first_date", "last_date")).alias("date"))),
            "kpi_summary_by_category": kpis_of(kept["kpi_sums"]),
            "model_performance": scorecard_of(kept["score_sums"])}
    for name, table in side.items():
        order_output(table.coalesce(1), name).write.parquet(f"{root}/{folder}/{name}")
    failed = star_schema_checks(read_version(spark, root, version), profile).where("not passed").collect()
    if failed:
        raise ValueError(f"version {version} fails {', '.join(row.check for row in failed)}")
    set_current(spark, root, version)
    return version


def run_refresh(spark: SparkSession, days_table: str, root: str, checkpoint: str) -> None:
    """Merge the days that the forecasting stream has added to ``days_table`` since the last run."""
    (spark.readStream.schema(OUTPUT_SCHEMA).parquet(days_table).writeStream
     .foreachBatch(lambda days, _: merge_days(days, root))
     .option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination())
