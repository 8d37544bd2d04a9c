"""Joins with per-key values when one key holds most rows."""

from pyspark.sql import functions as F
from demandlens.operators.dedup import dedup_transactions, split_repeated
from demandlens.operators.grouped import join_split
from demandlens.operators.marks import bitmaps, mark


def test_a_hot_key_is_dealt_out_and_joined_right(spark):
    rows = spark.range(3000).select(
        F.when(F.col("id") % 3 == 0, "walk-in").when(F.col("id") % 3 == 1, F.col("id").cast("string"))
        .alias("key"), "id")
    values = rows.where("key is not null").groupBy("key").agg(F.count("*").alias("n"))
    joined = join_split(rows, values, ["key"], few=0)
    assert joined.columns == ["key", "id", "n"]
    found = {(r.key, r.id): r.n for r in joined.collect()}
    assert len(found) == 3000
    assert all(n == (None if key is None else 1000 if key == "walk-in" else 1) for (key, _), n in found.items())
    plan = joined._jdf.queryExecution().optimizedPlan().toString()
    assert "_part" in plan


def moved(df):
    """The lines of the physical plan that move rows between tasks."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]


def test_few_values_go_to_the_rows(spark):
    rows = spark.range(1000).select(F.when(F.col("id") > 9, F.col("id") % 7).alias("key"), "id")
    joined = join_split(rows, rows.where("key is not null").groupBy("key").agg(F.max("id").alias("last")), ["key"])
    assert not moved(joined)
    assert {(r.key, r.last) for r in joined.collect()} == {(None, None)} | {
        (k, max(i for i in range(10, 1000) if i % 7 == k)) for k in range(7)}


def test_only_rows_with_a_repeated_id_are_grouped(spark):
    ids = [None, None, "a", "b", "b", "c", "c", "c"]
    rows = spark.createDataFrame([(t, "f", i) for i, t in enumerate(ids)],
                                 "transaction_id string, src_file string, src_row long")
    for few in (100, 1):
        again, others = split_repeated(rows, F.xxhash64("transaction_id"), few)
        assert again.count() == (8 if few == 1 else 7) and (others is None) == (few == 1)
    kept = dedup_transactions(rows).collect()
    assert sorted(r.src_row for r in kept) == [0, 1, 2, 3, 5]


def test_whole_rows_stay_where_they_are_when_ids_repeat(spark):
    rows = spark.range(3000).selectExpr("string(id % 1000) transaction_id", "'f' src_file", "id src_row", "repeat('x', 50) note")
    kept = dedup_transactions(rows)
    assert not moved(kept)
    assert sorted(r.src_row for r in kept.collect()) == list(range(1000))


def test_marked_numbers_are_found_whether_or_not_bitmaps_fit(spark):
    numbers = [0, 7, 8, 32767, 32768, 32775, 2**33, 2**33 + 32769]
    marked = bitmaps(spark.createDataFrame([(n,) for n in numbers], "_number long"))
    rows = spark.createDataFrame([(n + i,) for n in numbers for i in (0, 1, 2)], "_number long").distinct()
    for most in (100, 0):
        found = {r[0] for r in mark(rows, marked, "found", most=most).where("found").collect()}
        assert found == set(numbers)


def test_only_rows_whose_key_has_values_move(spark):
    rows = spark.range(1000).selectExpr("string(id) key", "id")
    values = rows.where("id < 10").selectExpr("key", "id * 2 twice")
    joined = join_split(rows, values, ["key"], few=0)
    assert {r.id: r.twice for r in joined.collect()} == {i: i * 2 if i < 10 else None for i in range(1000)}
    assert "_valued" in joined._jdf.queryExecution().optimizedPlan().toString()
