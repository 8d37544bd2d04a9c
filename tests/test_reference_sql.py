"""Each fully specified query equals its reference SQL run in DuckDB."""

import os

import duckdb
import pytest

from demandlens.plans import feed_queries, reference_sql, sales_queries, star_queries
from tests.frames import assert_same_rows

TABLES = ["pos_export", "web_orders", "stall_ledger", "till_feed", "forecast_stage",
          "anomaly_stage"]
NAMES = sorted(n[:-4].lower() for n in dir(reference_sql) if n.endswith("_SQL"))
# Queries also compared on the copy with nulls, repeated rows and repeated keys.
ODD_NAMES = ["dedup_transactions", "dedup_exact", "id_dedup_loss_by_file", "union_raw_sources",
             "impute_group_median", "winsorize_iqr", "prepare_feed_sales", "fill_calendar_gaps",
             "zscore_anomalies", "scan_sales_folder", "recompute_total", "late_arrival_profile"]


def query(name):
    for mod in (sales_queries, feed_queries, star_queries):
        if hasattr(mod, name):
            return getattr(mod, name)
    raise KeyError(name)


def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


@pytest.fixture(scope="module")
def con001(sf001):
    return duck(sf001)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, sf001, con001, name):
    expected = con001.execute(getattr(reference_sql, name.upper() + "_SQL")).df()
    got = query(name)(spark, sf001).toPandas()
    assert_same_rows(got, expected, rel=1e-6, abs_tol=1e-6)


@pytest.mark.parametrize("name", ODD_NAMES)
def test_matches_reference_sql_on_odd_rows(spark, data_root, name):
    folder = os.path.join(data_root, "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd-rows copy of the tables")
    expected = duck(folder).execute(getattr(reference_sql, name.upper() + "_SQL")).df()
    got = query(name)(spark, folder).toPandas()
    assert_same_rows(got, expected, rel=1e-6, abs_tol=1e-6)
