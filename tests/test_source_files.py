"""The list of source files."""

import pytest

from demandlens.plans.sales_queries import scan_sales_folder
from demandlens.sources.raw import RAW_TABLES


def test_tables_without_rows_are_an_error(spark, sf0001, tmp_path):
    for table in RAW_TABLES:
        spark.read.parquet(f"{sf0001}/{table}.parquet").limit(0).write.parquet(f"{tmp_path}/{table}.parquet")
    with pytest.raises(ValueError, match="no CSV or XLSX"):
        scan_sales_folder(spark, str(tmp_path))
