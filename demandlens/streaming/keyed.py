"""Keyed streaming form of the backtest: forecast, check, then update per category.

Input is the stream of closed daily totals. Per category, a small value state
holds the last day handled, exact running moments (count, sum, sum of squares)
and the online learner's weights; a list state holds the days that periodic
refits train on. A new day is appended to that list; only a refit, every 28 days,
rewrites it without the days that no training window needs any more. Days are
handled in date order; missing days are emitted as zero days only once a later
real day arrives, exactly as gap filling does in batch. Results equal the batch
backtest over the same panel, whatever the micro-batch split.
"""

from __future__ import annotations

import datetime
import math
from dataclasses import dataclass, field
from decimal import ROUND_HALF_EVEN, Decimal

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from demandlens.operators import kernels
from demandlens.operators.timeseries import (
    REFIT_EVERY,
    TRAIN_WINDOW,
    WARMUP_DAYS,
    Z_MIN_HISTORY,
    Z_THRESHOLD,
)

OUTPUT_SCHEMA = (
    "date date, category string, actual_units long, revenue double, avg_price double, "
    "n_transactions long, day_index int, history_size int, refit_triggered boolean, "
    "z_score double, z_score_flag boolean, online_model_forecast double, "
    "prophet_forecast double, isolation_forest_flag boolean")

LEARNER_SCHEMA = ("last_epoch long, next_day long, n long, s long, q long, w array<double>, b double, "
                  "refit_index long")
DAY_SCHEMA = "day long, epoch long, units double, revenue double, price double, dow double"


@dataclass
class Learner:
    """What a category's next day needs, whatever the length of its history."""

    last_epoch: int | None = None
    next_day: int = 0
    n: int = 0
    s: int = 0
    q: int = 0
    w: list[float] = field(default_factory=lambda: [0.0] * kernels.N_FEATURES)
    b: float = 0.0
    refit_index: int = -1


EPOCH = datetime.date(1970, 1, 1)


def _round_half_even(x: float, places: int) -> float:
    q = Decimal(1).scaleb(-places)
    return float(Decimal(repr(x)).quantize(q, rounding=ROUND_HALF_EVEN))


def _zscore(n: int, s: int, q: int, x: int):
    """Expanding z-score from exact integer moments (same arithmetic as batch)."""
    if n < Z_MIN_HISTORY:
        return None, False
    num = float(n * q - s * s)
    if num <= 0:
        return None, False
    den = math.sqrt(num * n / (n - 1))
    z = (float(x) * n - float(s)) / den
    return _round_half_even(z, 2), abs(z) > Z_THRESHOLD


def learn_days(category: str, days: pd.DataFrame, learner: Learner, warmup: int = WARMUP_DAYS,
               every: int = REFIT_EVERY) -> tuple[list[dict], list[tuple], dict[int, list[int]]]:
    """Handle newly closed days of a category, in any order, and bring ``learner`` up to date.

    Returns an output row and a training row (DAY_SCHEMA) for each day, and for
    each refit which of them it serves.
    """
    out, trained, served = [], [], {}
    w = np.asarray(learner.w, dtype=float)

    def handle(epoch: int, units: int, revenue: float, price, n_tx: int):
        nonlocal w
        d, r = learner.next_day, learner.refit_index
        date = EPOCH + datetime.timedelta(days=epoch)
        dow = date.weekday()
        if price is None or np.isnan(price):
            price = revenue / units if units > 0 else 0.0
        z, flag = _zscore(learner.n, learner.s, learner.q, units)
        x = kernels.features(np.array([d]), np.array([dow]), np.array([1 if dow >= 5 else 0]))[0]
        p = float(x @ w + learner.b)
        eta = kernels.SGD_ETA0 / (d + 1) ** kernels.SGD_POWER_T
        g = p - float(units)
        w = w * (1.0 - eta * kernels.SGD_ALPHA) - eta * g * x
        learner.b -= eta * g
        learner.n, learner.s, learner.q = learner.n + 1, learner.s + units, learner.q + units * units
        refits = d >= warmup and (d - warmup) % every == 0
        if 0 <= r < d <= r + every:
            served.setdefault(r, []).append(len(out))
        out.append(dict(
            date=date, category=category, actual_units=units, revenue=revenue, avg_price=float(price),
            n_transactions=n_tx, day_index=d, history_size=d + 1, refit_triggered=refits, z_score=z, z_score_flag=flag,
            online_model_forecast=round(max(0.0, p), 2) if d >= warmup else None, prophet_forecast=None,
            isolation_forest_flag=False))
        trained.append((d, epoch, float(units), float(revenue), float(price), float(dow)))
        learner.last_epoch, learner.next_day = epoch, d + 1
        if refits:
            learner.refit_index = d

    for row in days.assign(date=pd.to_datetime(days["date"]).dt.date).sort_values("date").itertuples(index=False):
        epoch = (row.date - EPOCH).days
        if learner.last_epoch is not None:
            if epoch <= learner.last_epoch:
                continue
            for gap in range(learner.last_epoch + 1, epoch):
                handle(gap, 0, 0.0, 0.0, 0)
        handle(epoch, int(row.units_sold), float(row.revenue), row.avg_price, int(row.n_transactions))
    learner.w = w.tolist()
    return out, trained, served


def serve_refits(out: list[dict], served: dict[int, list[int]], history: np.ndarray, window: int = TRAIN_WINDOW) -> None:
    """Fill in what the periodic models say of the days they serve; ``history`` has the columns of DAY_SCHEMA."""
    for r, rows in served.items():
        train = history[(history[:, 0] > r - window) & (history[:, 0] <= r)]
        serve = history[np.searchsorted(history[:, 0], [out[i]["day_index"] for i in rows])]
        flags = kernels.isolation_forest_flags(train[:, 2:], serve[:, 2:])
        forecasts = kernels.trend_seasonal_fit_predict(train[:, 0], train[:, 1], train[:, 2], serve[:, 0], serve[:, 1])
        for i, flag, forecast in zip(rows, flags, forecasts):
            out[i]["isolation_forest_flag"] = bool(flag)
            out[i]["prophet_forecast"] = None if np.isnan(forecast) else float(forecast)


class ForecastAndCheck(StatefulProcessor):
    """The state of one category and what a batch of its days does to it."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._learner = handle.getValueState("learner", LEARNER_SCHEMA)
        self._days = handle.getListState("days", DAY_SCHEMA)

    def handleInputRows(self, key, rows, timerValues):
        known = self._learner.get()
        learner = Learner(*known) if known else Learner()
        before = learner.refit_index
        out, trained, served = learn_days(key[0], pd.concat(list(rows), ignore_index=True), learner)
        if not out:
            return
        refitted = learner.refit_index != before
        history = [tuple(d) for d in self._days.get()] + trained if served or refitted else trained
        serve_refits(out, served, np.array(history, dtype=float))
        if refitted:
            self._days.put([d for d in history if d[0] > learner.refit_index - TRAIN_WINDOW])
        else:
            self._days.appendList(trained)
        self._learner.update(tuple(vars(learner).values()))
        yield pd.DataFrame(out)

    def close(self) -> None:
        pass


def forecast_and_check(daily: DataFrame) -> DataFrame:
    """Stream of closed daily totals -> per-category forecasts, alerts and model log.

    Needs the RocksDB state store.
    """
    return daily.groupBy("category").transformWithStateInPandas(
        ForecastAndCheck(), OUTPUT_SCHEMA, "Append", "None")


def _ship_by_value() -> None:
    import sys

    from pyspark import cloudpickle
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
