"""Star schema over the forecasting stage tables: fact, scorecard, KPIs, dates.

Everything here is keyed by (date, category): the fact is one row per
series-day, so joins and windows operate on the small daily grain, and the
side tables are grouped aggregates of the fact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandlens.operators.forecast import forecast_errors, production_forecast

KEYS = ["date", "category"]
FORECAST_COLS = ["actual_units", "online_model_forecast", "prophet_forecast", "revenue",
                 "n_transactions"]
ANOMALY_COLS = ["z_score", "z_score_flag", "isolation_forest_flag", "any_anomaly",
                "anomaly_type"]
FACT_COLUMNS = (KEYS + FORECAST_COLS + ANOMALY_COLS +
                ["seasonal_naive_forecast", "production_forecast", "production_model",
                 "forecast_error_online", "forecast_error_prophet",
                 "forecast_error_seasonal_naive", "forecast_error_production",
                 "forecast_error_pct_prophet"])

# Scored forecasters and the fact column holding each one's forecast.
SCORED_MODELS = [("online_sgd", "online_model_forecast"), ("prophet", "prophet_forecast"),
                 ("seasonal_naive_7d", "seasonal_naive_forecast"),
                 ("production_selection", "production_forecast")]


def stage_key_report(tables: dict[str, DataFrame], keys=KEYS) -> DataFrame:
    """Per stage table: rows, null keys, repeated keys and whether it is usable."""
    parts = []
    for name, df in tables.items():
        null_key = F.col(keys[0]).isNull()
        for k in keys[1:]:
            null_key = null_key | F.col(k).isNull()
        per_key = df.groupBy(*keys).agg(F.count("*").alias("_n"))
        has_null = null_key
        parts.append(per_key.agg(
            F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("rows"),
            F.coalesce(F.sum(F.when(has_null, F.col("_n"))), F.lit(0)).cast("long")
            .alias("null_keys"),
            F.count_if(~has_null).alias("_distinct"),
        ).select(
            F.lit(name).alias("table_name"), "rows", "null_keys",
            (F.col("rows") - F.col("_distinct") - F.col("null_keys")).cast("long")
            .alias("duplicate_keys")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("ok", (F.col("rows") > 0) & (F.col("null_keys") == 0)
                          & (F.col("duplicate_keys") == 0))


def key_set_diff(left: DataFrame, right: DataFrame, keys=KEYS,
                 names=("forecast_only", "anomaly_only")) -> DataFrame:
    """Distinct keys present on one side only (null key parts ignored)."""
    def k(df):
        out = df.select(*keys)
        for c in keys:
            out = out.where(F.col(c).isNotNull())
        return out.distinct()
    lk, rk = k(left), k(right)
    return (lk.join(rk, on=keys, how="left_anti").select(F.lit(names[0]).alias("side"), *keys)
            .unionByName(rk.join(lk, on=keys, how="left_anti")
                         .select(F.lit(names[1]).alias("side"), *keys)))


def require_valid_stages(forecast: DataFrame, anomaly: DataFrame) -> None:
    """Fail, naming the problem, unless both stages have clean, equal key sets.

    Runs two small aggregate actions (a report per table and a key-difference
    count); nothing is written before they pass.
    """
    report = stage_key_report({"forecast_stage": forecast, "anomaly_stage": anomaly}).collect()
    for r in report:
        if r["rows"] == 0:
            raise ValueError(f"{r['table_name']} is empty")
        if r["null_keys"]:
            raise ValueError(f"{r['table_name']} has {r['null_keys']} null (date, category) keys")
        if r["duplicate_keys"]:
            raise ValueError(
                f"{r['table_name']} has {r['duplicate_keys']} duplicate (date, category) keys")
    counts = {r["side"]: r["n"] for r in
              key_set_diff(forecast, anomaly).groupBy("side").agg(F.count("*").alias("n"))
              .collect()}
    if counts:
        raise ValueError(
            "forecast and anomaly stages disagree on keys: "
            f"{counts.get('forecast_only', 0)} forecast-only, "
            f"{counts.get('anomaly_only', 0)} anomaly-only")


def join_forecast_anomaly(forecast: DataFrame, anomaly: DataFrame) -> DataFrame:
    """One-to-one inner join of the stage rows on (date, category)."""
    return forecast.select(*KEYS, *FORECAST_COLS).join(
        anomaly.select(*KEYS, *ANOMALY_COLS), on=KEYS, how="inner")


def with_seasonal_naive(df: DataFrame, actual: str = "actual_units") -> DataFrame:
    """``actual`` of the seventh earlier row of the same category in date order."""
    w = Window.partitionBy("category").orderBy("date")
    return df.withColumn("seasonal_naive_forecast", F.lag(F.col(actual).cast("double"), 7).over(w))


def build_fact(forecast: DataFrame, anomaly: DataFrame) -> DataFrame:
    """The published fact: stage columns, baseline, production choice and errors."""
    f = join_forecast_anomaly(forecast, anomaly)
    f = forecast_errors(production_forecast(with_seasonal_naive(f)))
    return f.select(*FACT_COLUMNS)


def score_sums(fact: DataFrame, *by: str, models=SCORED_MODELS) -> DataFrame:
    """Sums that the scorecard needs, per model, category and ``by``; they add up over any parts of a fact.

    Each model counts on its own non-null forecasts.
    """
    long = fact.select(
        *by, "category", F.abs(F.col("actual_units").cast("double")).alias("size"),
        F.explode(F.array(*[F.struct(F.lit(m).alias("model"), (F.col("actual_units") - F.col(c)).alias("error"))
                            for m, c in models])).alias("_m")
    ).select(*by, "category", "size", "_m.*").where("error is not null")
    return long.groupBy(*by, "model", "category").agg(
        F.count("*").alias("observations"), F.sum(F.abs("error")).alias("absolute"),
        F.sum(F.col("error") * F.col("error")).alias("squared"), F.sum("size").alias("size"))


def scorecard_of(sums: DataFrame) -> DataFrame:
    """Count, MAE, RMSE and WAPE per model, overall (category ALL) and per category."""
    agg = sums.groupingSets([["model"], ["model", "category"]], "model", "category").agg(
        *[F.sum(c).alias(c) for c in ("observations", "absolute", "squared", "size")],
        F.grouping("category").alias("_overall"))
    n = F.col("observations")
    return agg.select(
        F.when(F.col("_overall") == 1, "overall").otherwise("category").alias("scope"),
        F.when(F.col("_overall") == 1, F.lit("ALL")).otherwise(F.col("category")).alias("category"),
        "model", n.cast("long").alias("observations"),
        F.bround(F.col("absolute") / n, 4).alias("mae"),
        F.bround(F.sqrt(F.col("squared") / n), 4).alias("rmse"),
        F.bround(F.try_divide(F.lit(100.0) * F.col("absolute"), "size"), 4).alias("wape_pct"))


def model_scorecard(fact: DataFrame, models=SCORED_MODELS) -> DataFrame:
    """The scorecard of a whole fact table; a model without forecasts gives no row."""
    return scorecard_of(score_sums(fact, models=models))


def kpi_sums(fact: DataFrame, *by: str) -> DataFrame:
    """Sums that the dashboard numbers need, per category and ``by``; they add up over any parts of a fact."""
    return fact.groupBy(*by, "category").agg(
        F.sum("actual_units").cast("long").alias("total_units"), F.sum("revenue").alias("total_revenue"),
        F.count("actual_units").alias("unit_days"),
        F.count_if(F.coalesce(F.col("any_anomaly"), F.lit(False))).alias("anomaly_days"),
        F.count("*").alias("total_days"),
        *[f(F.abs(f"forecast_error_{m}")).alias(f"{m}_{name}") for m in ("prophet", "production")
          for f, name in ((F.sum, "error"), (F.count, "days"))])


def kpis_of(sums: DataFrame) -> DataFrame:
    """Dashboard numbers per category."""
    total = sums.groupBy("category").agg(*[F.sum(c).alias(c) for c in sums.columns if c not in ("month", "category")])
    return total.select(
        "category", "total_units", "total_revenue",
        F.try_divide("total_units", "unit_days").alias("avg_daily_units"), "anomaly_days", "total_days",
        F.try_divide("prophet_error", "prophet_days").alias("avg_prophet_mae"),
        F.try_divide("production_error", "production_days").alias("avg_production_mae"),
        F.bround(F.lit(100.0) * F.col("anomaly_days") / F.col("total_days"), 1).alias("anomaly_rate_pct"))


def category_kpis(fact: DataFrame) -> DataFrame:
    """Dashboard numbers per category of a whole fact table."""
    return kpis_of(kpi_sums(fact))


def date_dimension(fact: DataFrame, date: str = "date") -> DataFrame:
    """Every date from the first to the last fact date, with calendar attributes."""
    span = fact.agg(F.min(date).alias("_a"), F.max(date).alias("_b")).where(
        F.col("_a").isNotNull())
    d = span.select(F.explode(F.sequence("_a", "_b")).alias("date"))
    return d.select(
        "date", F.year("date").alias("year"), F.month("date").alias("month"),
        F.date_format("date", "MMM").alias("month_name"),
        F.weekofyear("date").alias("week_of_year"),
        F.date_format("date", "EEE").alias("day_name"),
        (F.weekday("date") >= 5).alias("is_weekend"))


def run_summary(fact: DataFrame) -> DataFrame:
    """One row of health metrics of a fact table."""
    anomaly = F.coalesce(F.col("any_anomaly"), F.lit(False))
    return fact.agg(
        F.count("*").alias("fact_rows"),
        F.count_distinct("category").alias("category_count"),
        F.min("date").alias("min_data_date"), F.max("date").alias("max_data_date"),
        F.count_if(anomaly).alias("anomaly_rows"),
        F.try_divide(F.lit(100.0) * F.count_if(anomaly), F.count("*")).alias("anomaly_rate_pct"),
        *[(F.count(c) if c in fact.columns else F.lit(0).cast("long")).alias(name)
          for c, name in [("online_model_forecast", "online_forecasts"),
                          ("prophet_forecast", "prophet_forecasts")]])


def build_star_schema(forecast: DataFrame, anomaly: DataFrame,
                      validate: bool = True) -> dict[str, DataFrame]:
    """The four published tables, after checking the stage keys."""
    if validate:
        require_valid_stages(forecast, anomaly)
    fact = build_fact(forecast, anomaly)
    return {"fact_forecast_anomaly": fact, **side_tables(fact)}


def side_tables(fact: DataFrame) -> dict[str, DataFrame]:
    """The three published tables that follow from the fact table."""
    return {
        "dim_date": date_dimension(fact),
        "kpi_summary_by_category": category_kpis(fact),
        "model_performance": model_scorecard(fact),
    }


# Sink order of each published table: rows of a series together, by date.
OUTPUT_ORDER = {"fact_forecast_anomaly": ["category", "date"], "dim_date": ["date"],
                "kpi_summary_by_category": ["category"],
                "model_performance": ["scope", "category", "model"],
                "cleaned_sales": ["transaction_date"], "daily_panel": ["category", "date"]}


def order_output(df: DataFrame, table: str, total: bool = False) -> DataFrame:
    """Order a table for its sink.

    By default rows are sorted within each output partition (no extra
    shuffle; files get tight min/max statistics for readers' filters);
    ``total`` asks for one global order (a range-partitioned sort).
    """
    keys = [k for k in OUTPUT_ORDER.get(table, []) if k in df.columns]
    if not keys:
        return df
    return df.orderBy(*keys) if total else df.sortWithinPartitions(*keys)
