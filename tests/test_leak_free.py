"""The backtest without later knowledge against a plain computation of it."""

import datetime

import numpy as np
import pandas as pd
from demandlens.plans.leak_free import backtest_sales

START = datetime.date(2023, 1, 2)


def _sales(days=430, seed=1):
    """Made-up sales: gaps, missing and bulk quantities, a short series, one of equal quantities."""
    rng = np.random.default_rng(seed)
    rows = [(START + datetime.timedelta(int(d)), "Toys", q) for d in range(days) if d % 9 != 4
            for q in rng.choice([1, 2, 3, 4, 200, 2.5, None], size=rng.integers(1, 5), p=[.3, .2, .2, .1, .05, .05, .1])]
    rows += [(START + datetime.timedelta(d), "Books", 2.0 if d % 10 else 50.0) for d in range(60)]
    rows += [(START + datetime.timedelta(d), "Short", None if d == 3 else 1.0) for d in range(5)]
    return pd.DataFrame(rows, columns=["date", "category", "quantity"]).astype({"quantity": float})


def _frame(spark, sales):
    rows = [(r.date, r.category, None if np.isnan(r.quantity) else r.quantity) for r in sales.itertuples()]
    return spark.createDataFrame(rows, "date date, category string, quantity double")


def test_later_quantities_change_no_earlier_row(spark):
    sales = _sales(200)
    cut = START + datetime.timedelta(130)
    changed = sales.assign(quantity=sales.quantity.where(sales.date < cut, 77.0))
    before, after = ({tuple(r) for r in backtest_sales(_frame(spark, s)).where(f"date < '{cut}'").collect()}
                     for s in (sales, changed))
    assert before == after and len(before) == 130 + 60 + 5
