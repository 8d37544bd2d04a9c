"""Named queries over the till feed: daily panel, features, windows and models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlens.functions import strip_ws
from demandlens.operators import timeseries as TS
from demandlens.operators.anomaly import isolation_forest_anomalies as _forest
from demandlens.operators.anomaly import label_anomalies as _label
from demandlens.operators.forecast import forecast_coming_days
from demandlens.operators.forecast import online_sgd_forecast as _sgd
from demandlens.operators.forecast import trend_seasonal_forecast as _trend
from demandlens.operators.marts import model_scorecard as _scorecard
from demandlens.plans.backtest import backtest_table
from demandlens.plans.publish import save_table
from demandlens.plans.restate import DAILY_TABLE, restate_daily_totals
from demandlens.session import run_folder
from demandlens.sources.feed import read_feed
from demandlens.sources.raw import table_path
from demandlens.streaming.feed import daily_totals_batch

KEYS = ["date", "category"]


def _feed(spark, base) -> DataFrame:
    return read_feed(spark, table_path(base, "till_feed"))


def _panel(spark, base) -> DataFrame:
    return TS.panel_from_feed(_feed(spark, base))


def prepare_feed_sales(spark: SparkSession, base: str) -> DataFrame:
    """One model-ready sale per feed event."""
    return TS.prepare_feed_sales(_feed(spark, base))


def daily_aggregate(spark: SparkSession, base: str) -> DataFrame:
    """Units, revenue, mean price and transactions per category and day."""
    return TS.daily_aggregate(TS.prepare_feed_sales(_feed(spark, base)))


def fill_calendar_gaps(spark: SparkSession, base: str) -> DataFrame:
    """The gap-free daily panel of the feed."""
    return _panel(spark, base)


def calendar_features(spark: SparkSession, base: str) -> DataFrame:
    """Day index, weekday, weekend and the online learner's four features."""
    return TS.calendar_features(_panel(spark, base)).select(
        *KEYS, "day_index", "day_of_week", "is_weekend", "f_trend", "f_sin", "f_cos",
        "f_weekend")


def running_stats(spark: SparkSession, base: str) -> DataFrame:
    """Expanding count, mean and standard deviation of earlier days' units."""
    return TS.running_stats(_panel(spark, base)).select(
        *KEYS, "units_sold", "prior_n", "prior_mean", "prior_std")


def zscore_anomalies(spark: SparkSession, base: str) -> DataFrame:
    """Expanding z-score alerts per category-day."""
    return TS.zscore_anomalies(_panel(spark, base)).select(
        *KEYS, F.col("units_sold").alias("actual_units"), "z_score", "z_score_flag")


def seasonal_naive(spark: SparkSession, base: str) -> DataFrame:
    """Units of the same weekday one week earlier."""
    return TS.seasonal_naive(_panel(spark, base)).select(
        *KEYS, F.col("units_sold").alias("actual_units"), "seasonal_naive_forecast")


def forecast_next_week(spark: SparkSession, base: str) -> DataFrame:
    """Demand of every category on the seven days after its last one, to order stock by."""
    return forecast_coming_days(_panel(spark, base))


def restate_late_days(spark: SparkSession, base: str) -> DataFrame:
    """Days whose published totals lacked late deliveries, with their numbers before and after."""
    root = run_folder(spark, "daily-totals")
    save_table(daily_totals_batch(_feed(spark, base)), root, DAILY_TABLE)
    return restate_daily_totals(spark, daily_aggregate(spark, base), root)


def refit_schedule(spark: SparkSession, base: str) -> DataFrame:
    """Model log: day index, history size and refit days."""
    return TS.refit_schedule(_panel(spark, base)).select(
        *KEYS, "day_index", "history_size", "refit_triggered")


def training_windows(spark: SparkSession, base: str) -> DataFrame:
    """Train and serve days of every refit."""
    return TS.training_windows(_panel(spark, base))


def online_sgd_forecast(spark: SparkSession, base: str) -> DataFrame:
    """One-step-ahead online linear forecasts after a 21-day warm-up."""
    return _sgd(_panel(spark, base))


def trend_seasonal_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Trend + weekly seasonality forecasts, refit per training window."""
    panel = _panel(spark, base)
    return _trend(panel).join(panel.select(*KEYS, F.col("units_sold").alias("actual_units")),
                              on=KEYS).select(*KEYS, "actual_units", "refit_index",
                                              "prophet_forecast")


def isolation_forest_anomalies(spark: SparkSession, base: str) -> DataFrame:
    """Isolation-forest flags of served days, refit per training window."""
    return _forest(_panel(spark, base))


def label_anomalies(spark: SparkSession, base: str) -> DataFrame:
    """Z-score and forest flags combined into any_anomaly and anomaly_type."""
    panel = _panel(spark, base)
    z = TS.zscore_anomalies(panel).select(*KEYS, F.col("units_sold").alias("actual_units"),
                                          "z_score", "z_score_flag")
    f = _forest(panel).select(*KEYS, "isolation_forest_flag")
    return _label(z.join(f, on=KEYS, how="left")).select(
        *KEYS, "actual_units", "z_score", "z_score_flag", "isolation_forest_flag",
        "any_anomaly", "anomaly_type")


def backtest_forecast_anomaly(spark: SparkSession, base: str) -> DataFrame:
    """Walk-forward forecasts, anomaly flags and model log of every category-day.

    The panel is materialized once: every model reads it.
    """
    from demandlens.session import cut_lineage
    return backtest_table(cut_lineage(_panel(spark, base)))


def gap_day_report(spark: SparkSession, base: str) -> DataFrame:
    """Per category: active span, panel days, sale days and zero days added."""
    daily = TS.daily_aggregate(TS.prepare_feed_sales(_feed(spark, base)))
    rep = daily.groupBy("category").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.count("*").alias("sale_days"))
    panel_days = (F.datediff("last_date", "first_date") + 1).cast("long")
    return rep.select("category", "first_date", "last_date", panel_days.alias("panel_days"),
                      F.col("sale_days").cast("long"),
                      (panel_days - F.col("sale_days")).cast("long").alias("gap_days"),
                      ((panel_days - F.col("sale_days")) / panel_days).alias("gap_share"))


LATE_HOURS = 72


def late_arrival_profile(spark: SparkSession, base: str) -> DataFrame:
    """Per category: deliveries, events, repeats, events over 72 hours late, worst delay."""
    feed = _feed(spark, base)
    cat = F.nullif(strip_ws("category"), F.lit(""))
    per_event = (feed.select(cat.alias("category"), "feed_id", "event_ts", "received_ts")
                 .groupBy("category", "feed_id")
                 .agg(F.count("*").alias("_n"),
                      F.min("event_ts").alias("_ev"), F.min("received_ts").alias("_rc")))
    delay_h = (F.unix_micros("_rc") - F.unix_micros("_ev")) / F.lit(3_600_000_000.0)
    return per_event.groupBy("category").agg(
        F.sum("_n").cast("long").alias("deliveries"),
        F.count("*").alias("events"),
        (F.sum("_n") - F.count("*")).cast("long").alias("repeat_deliveries"),
        F.count_if(delay_h > LATE_HOURS).alias("late_events"),
        F.max(delay_h).alias("max_delay_hours"))


def sgd_vs_naive_scorecard(spark: SparkSession, base: str) -> DataFrame:
    """Scorecard of the online forecaster against the seasonal naive baseline."""
    panel = _panel(spark, base)
    sn = TS.seasonal_naive(panel).select(*KEYS, "seasonal_naive_forecast")
    fc = _sgd(panel).join(sn, on=KEYS)
    return _scorecard(fc, models=[("online_sgd", "online_model_forecast"),
                                       ("seasonal_naive_7d", "seasonal_naive_forecast")])


def demand_alert_slice(spark: SparkSession, base: str) -> DataFrame:
    """Abnormal category-days with what the same weekday sold a week earlier."""
    panel = _panel(spark, base)
    z = TS.seasonal_naive(TS.zscore_anomalies(panel))
    return z.where("z_score_flag").select(
        *KEYS, F.col("units_sold").alias("actual_units"), "z_score", "seasonal_naive_forecast",
        F.when(F.col("z_score") > 0, "spike").otherwise("drop").alias("direction"))


def explain_demand_alerts(spark: SparkSession, base: str) -> DataFrame:
    """The stores behind every abnormal category-day: what each sold then and usually sells."""
    sales = TS.prepare_feed_sales(_feed(spark, base), extra=("store_code",))
    return TS.alert_stores(_panel(spark, base), sales)
