"""What cleaning did to every row, counted by hand, and the sink ordered by date."""

import os

import pytest
from pyspark.sql import functions as F

from demandlens.plans import sales_queries
from tests.frames import assert_same_rows

#: The canonical fields of the made-up layout with transaction IDs.
WITH_ID = ["transaction_id", "customer_id", "category", "brand", "price_per_unit", "quantity", "total_spent",
           "transaction_date", "gender"]


def test_dropped_and_cleaned_rows_are_all_rows(spark, sf0001):
    report = sales_queries.cleaning_audit(spark, sf0001)
    traced = sales_queries.trace_dropped_sales(spark, sf0001).groupBy("src_file", "rule").agg(F.count("*").alias("rows_removed"))
    assert_same_rows(traced.toPandas(), report.where("rows_removed > 0").select("src_file", "rule", "rows_removed").toPandas())
    left = report.where("rule = 'resolve_address_conflicts'").agg(F.sum("rows_out")).first()[0]
    assert left == sales_queries.clean_sales(spark, sf0001).count()


def test_saved_months_add_up(spark, sf0001, tmp_path):
    months = sales_queries.order_output(spark, sf0001, str(tmp_path)).toPandas()
    cleaned = sales_queries.clean_sales(spark, sf0001)
    assert months.rows.sum() == cleaned.count() and months.units.sum() == cleaned.agg(F.sum("quantity")).first()[0]
    assert os.listdir(tmp_path / "versions") and months.month.is_unique
