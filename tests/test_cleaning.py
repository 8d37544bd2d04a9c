"""Cleaning, dedup and customer rules on small hand-made tables."""

from pyspark.sql import functions as F

from demandlens.operators import cleaning as C
from demandlens.operators.dedup import dedup_exact, dedup_transactions, id_dedup_loss
from tests.frames import assert_same_rows


def test_discount_scale_per_file(spark):
    rows = [("a", "0"), ("a", "1"), ("b", "0.9"), ("b", "20"), ("c", "0.25"), ("c", "yes"),
            ("c", None)]
    df = spark.createDataFrame(rows, "src_file string, discount_applied string")
    got = sorted(C.normalize_discount(df, keep_scale=True).collect(),
                 key=lambda r: (r.src_file, str(r.discount_applied)))
    assert [(r.src_file, r.scale, None if r.discount_applied is None else round(r.discount_applied, 12))
            for r in got] == [
        ("a", "flag", 0.0), ("a", "flag", 0.1), ("b", "percent", 0.009),
        ("b", "percent", 0.2), ("c", "rate", 0.1), ("c", "rate", 0.25), ("c", "rate", None)]


def test_impossible_rows_keep_missing_values(spark):
    df = spark.createDataFrame([(0.0,), (-1.0,), (None,), (2.0,)], "quantity double")
    assert sorted(C.drop_impossible_rows(df, ["quantity"]).collect(),
                  key=lambda r: (r.quantity is not None, r.quantity)) == \
        [(None,), (2.0,)]


def test_group_median_then_file_median(spark):
    rows = [("f", "A", 1.0), ("f", "A", 3.0), ("f", "A", None), ("f", "B", None),
            ("f", "C", 11.0)]
    df = spark.createDataFrame(rows, "src_file string, category string, quantity double")
    out = C.impute_group_median(df, ["quantity"]).orderBy("category", "quantity").collect()
    filled = [(r.category, r.quantity) for r in out if r.quantity_was_imputed]
    assert sorted(filled) == [("A", 2.0), ("B", 3.0)]


def test_winsorize_caps_to_iqr_fences(spark):
    rows = [("f", "A", float(v), v) for v in (1, 2, 4, 100)]
    rows += [("f", "B", float(v), v) for v in (5, 5, 5, 5, 100)]
    df = spark.createDataFrame(rows, "src_file string, category string, price_per_unit double, "
                                     "quantity long")
    out = C.winsorize_iqr(df, ["price_per_unit", "quantity"]).collect()
    a = sorted(r.price_per_unit for r in out if r.category == "A")
    qa = sorted(r.quantity for r in out if r.category == "A")
    b = sorted(r.price_per_unit for r in out if r.category == "B")
    assert a == [1.0, 2.0, 4.0, 67.375]
    assert qa == [1, 2, 4, 67]
    assert b == [5.0, 5.0, 5.0, 5.0, 100.0]


def test_recompute_total_uses_the_layout_price_column(spark):
    df = spark.createDataFrame(
        [(10.0, 3.0, 0.1, 999.0, ["price_per_unit", "quantity"]),
         (None, 3.0, None, 7.0, ["price_per_unit", "quantity"])],
        "price_per_unit double, quantity double, discount_applied double, total_spent double, "
        "_fields array<string>").withColumns({"selling_price": F.lit(None).cast("double"),
                                              "cost_price": F.lit(None).cast("double")})
    out = C.recompute_total(df).collect()
    assert abs(out[0].total_spent - 27.0) < 1e-9 and out[0].total_spent_was_imputed
    assert out[1].total_spent == 7.0 and not out[1].total_spent_was_imputed


def test_dedup_by_trimmed_id_keeps_null_ids(spark):
    rows = [("A", "f1", 1), (" A ", "f1", 2), (None, "f1", 3), (None, "f1", 4)]
    df = spark.createDataFrame(rows, "transaction_id string, src_file string, src_row long")
    df = C.trim_ids(df, ["transaction_id"])
    assert sorted(r.src_row for r in dedup_transactions(df).collect()) == [1, 3, 4]


def test_dedup_first_file_wins_and_losses_are_split(spark):
    rows = [("X", "b.csv", 2), ("X", "a.csv", 9), ("X", "a.csv", 10), ("Y", "b.csv", 3),
            (None, "b.csv", 4)]
    df = spark.createDataFrame(rows, "transaction_id string, src_file string, src_row long")
    kept = sorted((r.src_file, r.src_row) for r in dedup_transactions(df).collect())
    assert kept == [("a.csv", 9), ("b.csv", 3), ("b.csv", 4)]
    loss = {r.src_file: (r.rows, r.null_id_rows, r.dropped_in_file, r.dropped_across_files,
                         r.kept) for r in id_dedup_loss(df).collect()}
    assert loss == {"a.csv": (2, 0, 1, 0, 1), "b.csv": (3, 1, 0, 1, 2)}


def test_exact_copies_within_a_file(spark):
    rows = [("f", 1, "x", None), ("f", 2, "x", "NA"), ("f", 3, "y", None), ("g", 4, "x", None)]
    df = spark.createDataFrame(rows, "src_file string, src_row long, a string, b string")
    from demandlens.sources.raw import na_to_null
    out = dedup_exact(df, ["a", "b"], compare={"b": na_to_null("b")})
    assert sorted(r.src_row for r in out.collect()) == [1, 3, 4]


def _customers(spark, n_customers, conflicted):
    rows = []
    for c in range(n_customers):
        rows.append((f"C{c}", "Male", "2024-01-01", "f", c * 10))
        rows.append((f"C{c}", "Female" if c < conflicted else "Male", "2024-01-02", "f",
                     c * 10 + 1))
    rows.append((None, "Female", "2024-01-03", "f", 999))
    return spark.createDataFrame(rows, "customer_id string, gender string, transaction_date string, "
                                       "src_file string, src_row long")


def test_large_groups_have_the_same_medians_and_fences(spark):
    rows = [(f"f{i % 2}", "ABC"[i % 3 if i % 7 else 0], float(i * 37 % 101) if i % 5 else None, i * 13 % 29) for i in range(300)]
    df = spark.createDataFrame(rows, "src_file string, category string, price_per_unit double, quantity long")
    for most in (0, 60, 120):
        for rule in (C.impute_group_median, C.winsorize_iqr):
            want = rule(df, ["price_per_unit", "quantity"]).toPandas()
            assert_same_rows(rule(df, ["price_per_unit", "quantity"], buffered_rows=most).toPandas(), want)
