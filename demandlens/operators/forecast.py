"""Forecasters over the daily panel and the production choice.

Per-series learners run as grouped Pandas functions: the online learner is
one ordered fold per series, and the periodic models are independent fits
per (series, refit) window, so they parallelize over series x refits.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandlens.operators import kernels
from demandlens.operators.grouped import spread_by
from demandlens.operators.timeseries import (
    REFIT_EVERY,
    SEASON,
    SERIES,
    TRAIN_WINDOW,
    WARMUP_DAYS,
    calendar_features,
    training_windows,
)

ONLINE_SCHEMA = "date date, category string, actual_units long, online_model_forecast double"


def online_sgd_forecast(panel: DataFrame, warmup: int = WARMUP_DAYS,
                        series: str = SERIES) -> DataFrame:
    """One-step-ahead online linear forecast per series, after a warm-up.

    Each day predicts from the weights learned on earlier days only, then
    takes one gradient step on its own actual.
    """
    feats = calendar_features(panel, series).select(
        "date", F.col(series).alias("category"), "units_sold", "day_index",
        "f_trend", "f_sin", "f_cos", "f_weekend")

    def fold(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("day_index")
        x = pdf[["f_trend", "f_sin", "f_cos", "f_weekend"]].to_numpy(dtype=float)
        y = pdf["units_sold"].to_numpy(dtype=float)
        preds, _, _ = kernels.sgd_fold(x, y, np.zeros(kernels.N_FEATURES), 0.0, 0)
        out = kernels.emit_forecast(preds, pdf["day_index"].to_numpy(), warmup)
        return pd.DataFrame({"date": pdf["date"].to_numpy(), "category": pdf["category"].to_numpy(),
                             "actual_units": pdf["units_sold"].astype("int64").to_numpy(),
                             "online_model_forecast": out})

    res = spread_by(feats, "category").groupBy("category").applyInPandas(fold, ONLINE_SCHEMA)
    return res.withColumn("online_model_forecast",
                          F.nanvl("online_model_forecast", F.lit(None).cast("double")))


REFIT_SCHEMA = ("category string, date date, refit_index int, prophet_forecast double, "
                "isolation_forest_flag boolean")


def refit_models(panel: DataFrame, series: str = SERIES, warmup: int = WARMUP_DAYS,
                 every: int = REFIT_EVERY, window: int = TRAIN_WINDOW,
                 trend: bool = True, forest: bool = True) -> DataFrame:
    """Periodic models, one independent fit per (series, refit window).

    Each refit trains on its window's days and scores the days it serves:
    the trend + weekly model forecasts units, and the isolation forest flags
    outlying (units, revenue, average price, weekday) days.
    """
    wins = training_windows(panel, series, warmup, every, window)
    vals = panel.select(F.col(series).alias("category"), "date", "units_sold", "revenue",
                        "avg_price", "day_of_week")
    rows = (wins.withColumnRenamed(series, "category")
            .join(vals, on=["category", "date"])
            .select("category", "refit_index", "role", "date", "day_index",
                    F.unix_date("date").alias("epoch_day"), "units_sold", "revenue",
                    "avg_price", "day_of_week"))

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        tr = pdf[pdf["role"] == "train"].sort_values("day_index")
        sv = pdf[pdf["role"] == "serve"].sort_values("day_index")
        n = len(sv)
        if trend:
            fc = kernels.trend_seasonal_fit_predict(
                tr["day_index"].to_numpy(), tr["epoch_day"].to_numpy(),
                tr["units_sold"].to_numpy(), sv["day_index"].to_numpy(),
                sv["epoch_day"].to_numpy())
        else:
            fc = np.full(n, np.nan)
        cols = ["units_sold", "revenue", "avg_price", "day_of_week"]
        flags = (kernels.isolation_forest_flags(tr[cols].to_numpy(dtype=float),
                                                sv[cols].to_numpy(dtype=float))
                 if forest else np.zeros(n, dtype=bool))
        return pd.DataFrame({"category": sv["category"].to_numpy(),
                             "date": sv["date"].to_numpy(),
                             "refit_index": sv["refit_index"].astype("int32").to_numpy(),
                             "prophet_forecast": fc, "isolation_forest_flag": flags})

    res = (spread_by(rows, "category", "refit_index")
           .groupBy("category", "refit_index").applyInPandas(fit, REFIT_SCHEMA))
    return res.withColumn("prophet_forecast",
                          F.nanvl("prophet_forecast", F.lit(None).cast("double")))


def trend_seasonal_forecast(panel: DataFrame, **kw) -> DataFrame:
    """Trend + weekly seasonality forecasts of every served day."""
    return refit_models(panel, forest=False, **kw).select(
        "date", "category", "refit_index", "prophet_forecast")


COMING_SCHEMA = ("date date, category string, horizon int, seasonal_naive_forecast double, "
                 "online_model_forecast double, prophet_forecast double")


def forecast_coming_days(panel: DataFrame, days: int = SEASON, series: str = SERIES, warmup: int = WARMUP_DAYS,
                         every: int = REFIT_EVERY, window: int = TRAIN_WINDOW) -> DataFrame:
    """Forecasts of the ``days`` (at most 7) after each series' own last day, by all three models.

    The online learner has seen the last day; the trend model is that of the
    latest refit. A model without enough history gives null.
    """
    if not 0 < days <= SEASON:
        raise ValueError(f"days must be from 1 to {SEASON}")
    rows = panel.select(F.col(series).alias("category"), F.unix_date("date").alias("epoch_day"), "units_sold")

    def predict(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("epoch_day")
        epoch, units, n = pdf["epoch_day"].to_numpy(), pdf["units_sold"].to_numpy(dtype=float), len(pdf)
        ahead = np.arange(1, days + 1)
        index, coming = np.arange(n + days), np.concatenate([epoch, epoch[-1] + ahead])
        weekday = (coming + 3) % 7  # day 0 was a Thursday
        x = kernels.features(index, weekday, weekday >= 5)
        _, w, b = kernels.sgd_fold(x[:n], units, np.zeros(kernels.N_FEATURES), 0.0, 0)
        trend = np.full(days, np.nan)
        if n > warmup:
            refit = warmup + (n - 1 - warmup) // every * every
            known = slice(max(0, refit - window + 1), refit + 1)
            trend = kernels.trend_seasonal_fit_predict(index[known], epoch[known], units[known], index[n:], coming[n:])
        week = np.concatenate([np.full(SEASON, np.nan), units])[-SEASON:][:days]
        return pd.DataFrame({"date": pd.to_datetime(coming[n:], unit="D").date, "category": pdf["category"].iloc[0],
                             "horizon": ahead.astype("int32"), "seasonal_naive_forecast": week,
                             "online_model_forecast": kernels.emit_forecast(x[n:] @ w + b, index[n:], warmup),
                             "prophet_forecast": trend})

    out = spread_by(rows, "category").groupBy("category").applyInPandas(predict, COMING_SCHEMA)
    models = ["seasonal_naive_forecast", "online_model_forecast", "prophet_forecast"]
    return production_forecast(out.withColumns({m: F.nanvl(m, F.lit(None).cast("double")) for m in models}))


def production_forecast(df: DataFrame) -> DataFrame:
    """First non-null of seasonal naive, trend model and online forecast, with its name."""
    sn, pr, on = (F.col("seasonal_naive_forecast"), F.col("prophet_forecast"),
                  F.col("online_model_forecast"))
    return df.withColumns({
        "production_forecast": F.coalesce(sn, pr, on),
        "production_model": (F.when(sn.isNotNull(), "seasonal_naive_7d")
                             .when(pr.isNotNull(), "prophet")
                             .when(on.isNotNull(), "online_sgd")
                             .otherwise("warmup_unavailable")),
    })


def forecast_errors(df: DataFrame, actual: str = "actual_units") -> DataFrame:
    """Signed error (actual - forecast) per model, and the trend model's percent error."""
    a = F.col(actual).cast("double")
    return df.withColumns({
        "forecast_error_online": a - F.col("online_model_forecast"),
        "forecast_error_prophet": a - F.col("prophet_forecast"),
        "forecast_error_seasonal_naive": a - F.col("seasonal_naive_forecast"),
        "forecast_error_production": a - F.col("production_forecast"),
        "forecast_error_pct_prophet": F.when(
            F.col(actual) > 0, F.lit(100.0) * (a - F.col("prophet_forecast")) / a),
    })
