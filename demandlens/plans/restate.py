"""Correct published daily totals once late deliveries are in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlens.plans.publish import read_version, save_table
from demandlens.session import cut_lineage

DAILY_TABLE = "daily_totals"
_NUMBERS = {"units_sold": "units", "revenue": "revenue", "n_transactions": "transactions"}


def changed_days(published: DataFrame, corrected: DataFrame) -> DataFrame:
    """Category-days whose number of transactions differs, with their numbers before and after.

    A day that one side lacks counts as 0 there.
    """
    def side(days: DataFrame, name: str) -> DataFrame:
        return days.select("date", "category", *[F.col(c).alias(f"{name}_{n}") for c, n in _NUMBERS.items()])

    both = (side(published, "published").join(side(corrected, "corrected"), ["date", "category"], "full")
            .na.fill(0))
    return both.where("published_transactions != corrected_transactions").select(
        "date", "category", *[f"{side}_{n}" for n in _NUMBERS.values() for side in ("published", "corrected")])


def restate_daily_totals(spark: SparkSession, corrected: DataFrame, root: str) -> DataFrame:
    """Bring the daily totals published under ``root`` to ``corrected``; returns the changed days.

    Days that didn't change stay as they were published. Readers see the old
    table until the new one is whole. A second run changes nothing.
    """
    published = read_version(spark, root, tables=[DAILY_TABLE])[DAILY_TABLE]
    changes = cut_lineage(changed_days(published, corrected))
    if not changes.isEmpty():
        keys = changes.select("date", "category")
        after = (published.join(keys, ["date", "category"], "left_anti")
                 .unionByName(corrected.join(keys, ["date", "category"], "left_semi")))
        save_table(after.select(published.columns), root, DAILY_TABLE)
    return changes
