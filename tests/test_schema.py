"""Header matching against the canonical vocabulary."""

import pytest


def test_layout_without_required_fields_is_rejected(spark, tmp_path):
    import pytest

    from demandlens.sources.raw import canonical_rows
    folder = str(tmp_path)
    # A made-up layout with no date and no quantity.
    spark.createDataFrame([("Toys", "1.0", "a.csv", 2)],
                          "dept string, unit_price string, src_file string, src_row long") \
        .write.parquet(f"{folder}/bad.parquet")
    with pytest.raises(ValueError, match="bad.*transaction_date, quantity"):
        canonical_rows(spark, folder, tables=["bad"], require=True)
