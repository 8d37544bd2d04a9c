"""Daily panel, expanding statistics, schedules and models."""

import datetime

import numpy as np
import pandas as pd
import pytest
from demandlens.operators.forecast import online_sgd_forecast
from demandlens.operators.marts import model_scorecard


def daily(spark, rows):
    return spark.createDataFrame(
        rows, "date date, category string, units_sold long, revenue double, avg_price double, "
              "n_transactions long")


def brute_force_sgd(y, dow, weekend):
    w, b, out = np.zeros(4), 0.0, []
    for d in range(len(y)):
        x = np.array([d / 365.25, np.sin(2 * np.pi * dow[d] / 7), np.cos(2 * np.pi * dow[d] / 7),
                      float(weekend[d])])
        p = float(w @ x + b)
        out.append(round(max(0.0, p), 2) if d >= 21 else None)
        eta = 0.01 / (d + 1) ** 0.25
        w = w * (1 - 0.0001 * eta) - eta * (p - y[d]) * x
        b = b - eta * (p - y[d])
    return out


def test_scorecard_metrics(spark):
    fact = spark.createDataFrame([("A", 10, 8.0), ("A", 0, 1.0)],
                                 "category string, actual_units long, online_model_forecast double")
    rows = model_scorecard(fact, models=[("online_sgd", "online_model_forecast")]).collect()
    overall = [r for r in rows if r.scope == "overall"][0]
    assert (overall.observations, overall.mae, overall.rmse, overall.wape_pct) == \
        (2, 1.5, 1.5811, 30.0)
