"""Backtest unit forecasts on raw sales without knowledge of later days.

Full cleaning fills and caps quantities with medians and fences of whole files,
later sales included, which flatters every forecast. Here each periodic refit
learns its median and fences from its own training days and applies them to the
days it serves. Per category and day only the count of each quantity is kept;
these counts add up over any training window, so overlapping windows never
reread the sales.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandlens.functions import normalize_label
from demandlens.operators import cleaning as C
from demandlens.operators.dedup import dedup_transactions
from demandlens.operators.forecast import online_sgd_forecast
from demandlens.operators.marts import model_scorecard
from demandlens.operators.ranks import exact_quantiles
from demandlens.operators.timeseries import seasonal_naive, training_windows, with_weekday
from demandlens.plans.cleaning import dedup_within_files
from demandlens.session import cut_lineage

SCORED = [("online_sgd", "online_model_forecast"), ("seasonal_naive_7d", "seasonal_naive_forecast")]


def usable_sales(rows: DataFrame) -> DataFrame:
    """date, category and parsed quantity of the sales that cleaning keeps, nothing filled or capped.

    ``rows`` are canonical rows with ``_fields``. Repeats, rows without category
    or date and rows with an impossible price or quantity go; no other rule runs.
    """
    rows = dedup_within_files(rows).withColumn("category", normalize_label("category"))
    rows = C.parse_dates(C.parse_numeric_fields(rows))
    rows = dedup_transactions(C.drop_impossible_rows(C.drop_missing_critical(rows)).select(
        "src_file", "src_row", "transaction_id", "category", "transaction_date", "quantity"))
    return rows.select(F.to_date("transaction_date").alias("date"), "category", "quantity")


def windowed_units(sales: DataFrame, **windows) -> DataFrame:
    """Gap-free daily ``units_sold`` per category, with what each refit knew of quantities.

    ``sales`` has date, category and quantity. Missing quantities on the days
    that a refit serves take the median of its training days, then all are
    clipped to the fences of those days, unless half of the middle values are
    equal. Days before the first refit serves keep theirs; what is still missing
    counts 0. ``windows`` goes to ``training_windows``.
    """
    counts = cut_lineage(sales.groupBy("category", "date", "quantity").agg(F.count("*").alias("n")))
    span = counts.groupBy("category").agg(F.min("date").alias("first"), F.max("date").alias("last"))
    days = span.select("category", F.explode(F.sequence("first", "last")).alias("date"))
    roles = training_windows(days, **windows).select("category", "refit_index", "role", "date")
    train = roles.where("role = 'train'").join(counts.where("quantity is not null"), ["category", "date"])
    learned = exact_quantiles(train, ["category", "refit_index"], [0.25, 0.5, 0.75], value="quantity")
    serve = roles.where("role = 'serve'").join(learned, ["category", "refit_index"]).select(
        "category", "date", *[F.col("quantiles")[i].alias(q) for i, q in enumerate(("q1", "median", "q3"))])
    reach = 1.5 * (F.col("q3") - F.col("q1"))
    filled = F.coalesce("quantity", "median")
    clipped = F.when(reach != 0, F.least(F.greatest(filled, F.col("q1") - reach), F.col("q3") + reach)).otherwise(filled)
    known = F.when(filled.isNotNull(), clipped)
    units = F.sum(F.coalesce(F.bround(known, 0).cast("long"), F.lit(0)) * F.col("n"))
    sold = counts.join(serve, ["category", "date"], "left").groupBy("category", "date").agg(units.alias("units_sold"))
    return with_weekday(days.join(sold, ["category", "date"], "left").select(
        "date", "category", F.coalesce("units_sold", F.lit(0)).cast("long").alias("units_sold")))


def backtest_sales(sales: DataFrame, **windows) -> DataFrame:
    """Per category and day the units, and what the naive and the online model had forecast."""
    panel = cut_lineage(windowed_units(sales, **windows))
    return (online_sgd_forecast(panel).join(
        seasonal_naive(panel).select("date", "category", "seasonal_naive_forecast"), ["date", "category"])
        .select("date", "category", "actual_units", "seasonal_naive_forecast", "online_model_forecast"))


def score_backtest(days: DataFrame) -> DataFrame:
    """Count, MAE, RMSE and WAPE of both forecasts, overall and per category."""
    return model_scorecard(days, SCORED)
