"""Named queries over the raw sales exports (``pos_export``, ``web_orders``,
``stall_ledger``): each takes (spark, folder of tables) and returns a DataFrame.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandlens.functions import (
    date_parts,
    normalize_channel,
    normalize_country,
    normalize_gender,
    normalize_label,
    parse_currency,
    parse_sale_date,
)
from demandlens.operators import cleaning as C
from demandlens.operators.checks import missing_profile as _missing_profile
from demandlens.operators.customers import (
    conflict_summary as _conflict_summary,
    resolve_address_conflicts as _resolve_address,
    resolve_gender_conflicts as _resolve_gender,
)
from demandlens.operators.dedup import dedup_exact as _dedup_exact
from demandlens.operators.dedup import dedup_transactions as _dedup_ids
from demandlens.operators.dedup import id_dedup_loss
from demandlens.operators.marks import number_rows
from demandlens.plans import cleaning as P
from demandlens.plans.audit import cleaning_report, dropped_sales, follow_rows
from demandlens.plans.leak_free import backtest_sales, score_backtest, usable_sales
from demandlens.plans.publish import read_version, save_by_month, save_table
from demandlens.schema import CANONICAL_FIELDS, IMPUTE_FIELDS, PRICE_FIELDS, missing_required
from demandlens.session import cut_lineage, run_folder
from demandlens.sources.raw import (
    RAW_TABLES,
    accepted_file,
    canonical_rows,
    header_matches,
    is_na,
    na_to_null,
    present_fields,
    read_raw_with_na_tokens as _read_raw,
    read_table,
)
from demandlens.sources.workbooks import canonical_workbooks

ID_TABLES = ["pos_export", "web_orders"]
WINSOR_FIELDS = ["cost_price", "selling_price", "price_per_unit", "quantity"]


def _union(parts):
    return reduce(lambda a, b: a.unionByName(b), parts)


def read_raw_with_na_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Store exports as all-text rows, NA tokens as nulls, repeats included."""
    return _read_raw(spark, base, "pos_export")


def scan_sales_folder(spark: SparkSession, base: str) -> DataFrame:
    """Source files behind the raw tables: accepted or not, rows, reading order.

    The file list is metadata-sized (one row per file); its ordering window
    runs on that list only. The job fails when no file is accepted.
    """
    files = _union([read_table(spark, base, t).groupBy("src_file")
                    .agg(F.count("*").alias("rows"))
                    .withColumn("source_table", F.lit(t)) for t in RAW_TABLES])
    files = files.withColumn("accepted", accepted_file("src_file"))
    order = F.row_number().over(Window.partitionBy("accepted").orderBy("src_file"))
    if files.where("accepted").isEmpty():
        raise ValueError("no CSV or XLSX source file found")
    return files.select(
        "src_file", "source_table", "accepted", F.col("rows").cast("long"),
        F.when(F.col("accepted"), order).cast("int").alias("file_order"))


def standardize_headers(spark: SparkSession, base: str) -> DataFrame:
    """How every raw header maps to a canonical field (from the table schemas)."""
    rows = [(t, m.position, m.header, m.normalized, m.canonical_name, m.kind)
            for t, ms in header_matches(spark, base).items() for m in ms]
    return spark.createDataFrame(
        rows, "source_table string, position int, header string, normalized string, "
              "canonical_name string, kind string")


def check_required_fields(spark: SparkSession, base: str) -> DataFrame:
    """Per layout: missing required fields, revenue input present, usable."""
    rows = []
    for t in RAW_TABLES:
        fields = present_fields(read_table(spark, base, t))
        miss = missing_required(fields)
        rows.append((t, ", ".join(miss), "revenue input" not in miss, not miss))
    return spark.createDataFrame(
        rows, "source_table string, missing string, has_revenue_input boolean, ok boolean")


def union_raw_sources(spark: SparkSession, base: str) -> DataFrame:
    """Raw rows of accepted files under the 21 canonical field names."""
    return canonical_rows(spark, base)


def column_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Per accepted file and canonical field: carried or not, rows, nulls, null rate."""
    rows = canonical_rows(spark, base, with_layout=True)
    per_file = rows.groupBy("src_file").agg(
        F.first("_fields").alias("_fields"), F.count("*").alias("rows"),
        *[F.count_if(F.col(f).isNull()).alias(f) for f in CANONICAL_FIELDS])
    long = per_file.select("src_file", "_fields", "rows", F.explode(F.array(*[
        F.struct(F.lit(f).alias("field"), F.col(f).alias("null_rows"))
        for f in CANONICAL_FIELDS])).alias("_f"))
    return long.select(
        "src_file", "_f.field", F.array_contains("_fields", F.col("_f.field")).alias("present"),
        F.col("rows").cast("long"), F.col("_f.null_rows").cast("long").alias("null_rows"),
        (F.col("_f.null_rows") / F.col("rows")).alias("null_rate"))


def missing_profile(spark: SparkSession, base: str) -> DataFrame:
    """Missing values per column of each raw table, NA tokens counted as missing."""
    parts = []
    for t in RAW_TABLES:
        df = read_table(spark, base, t)
        types = dict(df.dtypes)
        parts.append(_missing_profile(
            df, t, lambda c, types=types: is_na(c) if types[c] == "string" else F.col(c).isNull()))
    return _union(parts)


def _distinct_values(rows: DataFrame, fields) -> DataFrame:
    """(field, raw_value) for every distinct non-null value of ``fields``."""
    return (rows.select(F.explode(F.array(*[
        F.struct(F.lit(f).alias("field"), F.col(f).alias("raw_value")) for f in fields]))
        .alias("_v")).select("_v.*").where(F.col("raw_value").isNotNull()).distinct())


def title_case_labels(spark: SparkSession, base: str) -> DataFrame:
    """Each distinct label value of the title-cased fields and its normalized form."""
    fields = ["category", "product_name", "item", "brand", "payment_method", "location",
              "region", "state", "city"]
    vals = _distinct_values(canonical_rows(spark, base), fields)
    return vals.select("field", "raw_value", normalize_label("raw_value").alias("value"))


def _normalize_distinct(spark, base, field, fn) -> DataFrame:
    vals = canonical_rows(spark, base).select(F.col(field).alias("raw_value")).where(
        F.col("raw_value").isNotNull()).distinct()
    return vals.select("raw_value", fn("raw_value").alias("value"))


def normalize_gender_values(spark: SparkSession, base: str) -> DataFrame:
    """Each distinct raw gender value and its Male/Female/Kids/Unisex label."""
    return _normalize_distinct(spark, base, "gender", normalize_gender)


def normalize_country_values(spark: SparkSession, base: str) -> DataFrame:
    """Each distinct raw country value, codes upper-cased and names title-cased."""
    return _normalize_distinct(spark, base, "country", normalize_country)


def normalize_channel_values(spark: SparkSession, base: str) -> DataFrame:
    """Each distinct raw sales channel and its normalized label."""
    return _normalize_distinct(spark, base, "channel", normalize_channel)


def parse_currency_values(spark: SparkSession, base: str) -> DataFrame:
    """Each distinct money text of the price and total fields and its number."""
    vals = _distinct_values(canonical_rows(spark, base), PRICE_FIELDS + ["total_spent"])
    vals = vals.select("raw_value").distinct()
    return vals.select("raw_value", parse_currency("raw_value").alias("value"))


def normalize_discount(spark: SparkSession, base: str) -> DataFrame:
    """Per file and distinct raw discount: the file's inferred scale and the rate."""
    rows = canonical_rows(spark, base).select("src_file", "discount_applied").where(
        F.col("discount_applied").isNotNull())
    scales = C.discount_scales(rows)
    vals = rows.distinct().join(scales, on="src_file")
    return vals.select("src_file", F.col("discount_applied").alias("raw_value"), "scale",
                       C.discount_rate(F.col("discount_applied"), F.col("scale"))
                       .alias("discount_rate"))


def parse_sale_dates(spark: SparkSession, base: str) -> DataFrame:
    """Each distinct raw sale date, parsed, with its date parts."""
    vals = canonical_rows(spark, base).select(F.col("transaction_date").alias("raw_value")).where(
        F.col("raw_value").isNotNull()).distinct()
    parsed = vals.withColumn("transaction_date", parse_sale_date("raw_value"))
    return parsed.select("raw_value", "transaction_date",
                         *[c.alias(n) for n, c in date_parts("transaction_date").items()])


def _critical(spark, base, with_layout=False) -> DataFrame:
    rows = canonical_rows(spark, base, with_layout=with_layout)
    return rows.withColumns({"category": normalize_label("category"),
                             "transaction_date": parse_sale_date("transaction_date")})


def drop_missing_critical(spark: SparkSession, base: str) -> DataFrame:
    """Rows with a usable category and a parseable transaction date."""
    return C.drop_missing_critical(_critical(spark, base)).select(
        "source_table", "src_file", "src_row", "category", "transaction_date")


def drop_impossible_rows(spark: SparkSession, base: str) -> DataFrame:
    """Rows without a zero or negative price or quantity (missing values never drop)."""
    fields = ["cost_price", "selling_price", "price_per_unit", "quantity"]
    rows = C.parse_numeric_fields(canonical_rows(spark, base), fields)
    return C.drop_impossible_rows(rows, fields).select(
        "source_table", "src_file", "src_row", *fields)


def fill_unknown(spark: SparkSession, base: str) -> DataFrame:
    """Brand, payment method, location, gender and channel with Unknown filled in."""
    rows = canonical_rows(spark, base, with_layout=True)
    rows = rows.withColumns({
        "brand": normalize_label("brand"), "payment_method": normalize_label("payment_method"),
        "location": normalize_label("location"), "gender": normalize_gender("gender"),
        "channel": normalize_channel("channel")})
    out = C.fill_unknown(rows)
    fields = ["brand", "payment_method", "location", "gender", "channel"]
    return out.select("source_table", "src_file", "src_row", *fields,
                      *[f"{f}_was_imputed" for f in fields])


def _valid_rows(spark, base) -> DataFrame:
    """Rows surviving both row filters, with normalized category and parsed numbers.

    Materialized once: the group statistics and the rows they are joined
    back to both read it, so parsing runs once.
    """
    rows = C.parse_numeric_fields(_critical(spark, base), WINSOR_FIELDS)
    rows = C.drop_impossible_rows(C.drop_missing_critical(rows), WINSOR_FIELDS)
    return cut_lineage(rows.select("source_table", "src_file", "src_row", "category",
                                   *WINSOR_FIELDS))


def impute_group_median(spark: SparkSession, base: str) -> DataFrame:
    """Missing prices and quantities filled with the file+category (else file) median."""
    out = C.impute_group_median(_valid_rows(spark, base), IMPUTE_FIELDS)
    return out.select("source_table", "src_file", "src_row", "category",
                      "cost_price", "selling_price", "price_per_unit", "quantity",
                      *[f"{f}_was_imputed" for f in
                        ["cost_price", "selling_price", "price_per_unit", "quantity"]])


def _winsor(spark, base, exact) -> DataFrame:
    out = C.winsorize_iqr(_valid_rows(spark, base), WINSOR_FIELDS, exact=exact)
    return out.select("source_table", "src_file", "src_row", "category", *WINSOR_FIELDS)


def winsorize_iqr(spark: SparkSession, base: str) -> DataFrame:
    """Prices and quantities capped to their file+category IQR fences (exact quartiles)."""
    return _winsor(spark, base, True)


def winsorize_iqr_approx(spark: SparkSession, base: str) -> DataFrame:
    """The same capping with approximate quartiles, for very large groups."""
    return _winsor(spark, base, False)


def recompute_total(spark: SparkSession, base: str) -> DataFrame:
    """Totals rebuilt from the layout's price column, quantity and discount rate."""
    rows = canonical_rows(spark, base, with_layout=True)
    rows = C.normalize_discount(C.parse_numeric_fields(rows))
    return C.recompute_total(rows).select("source_table", "src_file", "src_row",
                                          "price_column", "total_spent",
                                          "total_spent_was_imputed")


def _id_rows(spark, base) -> DataFrame:
    return C.trim_ids(canonical_rows(spark, base, tables=ID_TABLES), ["transaction_id"])


def dedup_transactions(spark: SparkSession, base: str) -> DataFrame:
    """First row of each transaction ID by file order then line; null IDs all kept."""
    rows = _id_rows(spark, base).select("source_table", "src_file", "src_row", "transaction_id")
    return _dedup_ids(rows)


def id_dedup_loss_by_file(spark: SparkSession, base: str) -> DataFrame:
    """Per file: rows kept and dropped by ID dedup, within the file and across files."""
    return id_dedup_loss(_id_rows(spark, base))


def dedup_exact(spark: SparkSession, base: str) -> DataFrame:
    """Ledger lines without an ID, exact copies within a file dropped (first kept)."""
    raw = read_table(spark, base, "stall_ledger").where(accepted_file("src_file"))
    data = [c for c in raw.columns if c not in ("src_file", "src_row")]
    return _dedup_exact(raw, data, compare={c: na_to_null(c) for c in data})


def _customer_rows(spark, base, *fields: str) -> DataFrame:
    """Rows surviving the critical filter, with customer, gender and address normalized; of these only ``fields``, if given."""
    rows = C.drop_missing_critical(_critical(spark, base, with_layout=True))
    rows = C.trim_ids(rows, ["customer_id"])
    rows = rows.withColumns({"gender": normalize_gender("gender"),
                             "state": normalize_label("state"), "city": normalize_label("city"),
                             "region": normalize_label("region")})
    rows = C.fill_unknown(rows, ["gender"]).select(
        "source_table", "src_file", "src_row", "customer_id",
        *(fields or ("gender", "gender_was_imputed", "state", "city", "region", "transaction_date")))
    return cut_lineage(rows)


def resolve_gender_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """Customers with several genders: rows dropped (few) or set to their mode (many)."""
    out = _resolve_gender(_customer_rows(spark, base, "gender"))
    return out.select("source_table", "src_file", "src_row", "customer_id", "gender",
                      "gender_conflict_flag", "gender_resolved_by_mode")


def resolve_address_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """Customers with more than two states, cities or regions take their latest address."""
    out = _resolve_address(_customer_rows(spark, base, "state", "city", "region", "transaction_date"))
    return out.select("source_table", "src_file", "src_row", "customer_id", "state", "city",
                      "region", "address_conflict_flag", "address_resolved_by_most_recent")


def conflict_summary(spark: SparkSession, base: str) -> DataFrame:
    """Gender and address conflicts: customers, share, rows and the action taken."""
    return _conflict_summary(_customer_rows(spark, base))


def _cleaning_rows(spark, base) -> DataFrame:
    return canonical_rows(spark, base, with_layout=True, require=True)


def clean_source_file(spark: SparkSession, base: str) -> DataFrame:
    """Per-file cleaning rules applied to every accepted file, before files are combined."""
    return P.clean_source_files(_cleaning_rows(spark, base)).drop("_fields")


def ingest_workbooks(spark: SparkSession, base: str) -> DataFrame:
    """The sales rows of all partner workbooks under canonical field names."""
    return canonical_workbooks(read_table(spark, base, "workbooks"), {"voucher_no": "transaction_id"}).drop("_fields")


def clean_sales(spark: SparkSession, base: str) -> DataFrame:
    """The cleaned, combined, audited transaction table of the cleaning stage."""
    return P.clean_sales(_cleaning_rows(spark, base))


def prune_sparse_columns(spark: SparkSession, base: str) -> DataFrame:
    """Each canonical field's missing rates and whether the cleaned table keeps it."""
    cleaned = number_rows(P.clean_source_files(_cleaning_rows(spark, base)))
    return P.missingness_report(cleaned, P.combine_files(cleaned))


def cleaning_audit(spark: SparkSession, base: str) -> DataFrame:
    """Per source file and cleaning rule: rows in, out and removed, values changed."""
    return cleaning_report(follow_rows(_cleaning_rows(spark, base)))


def trace_dropped_sales(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Every raw sale that cleaning drops, with the rule and the value that caused it.

    The dropped rows are saved with all their raw fields under ``root``.
    """
    dropped = save_table(dropped_sales(follow_rows(_cleaning_rows(spark, base), changes=False)),
                         root or run_folder(spark, "dropped-sales"), "dropped_sales")
    return dropped.select("source_table", "src_file", "src_row", "rule", "field", "raw_value")


def order_output(spark: SparkSession, base: str, root: str | None = None, file_format: str = "parquet") -> DataFrame:
    """Save the cleaned sales by month and in date order; rows, time span and units of each saved month."""
    saved = save_by_month(clean_sales(spark, base), root or run_folder(spark, "sales-by-month"), "cleaned_sales",
                          "transaction_date", file_format)
    return saved.groupBy("month").agg(
        F.count("*").alias("rows"), F.min("transaction_date").alias("first_sale"),
        F.max("transaction_date").alias("last_sale"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("units"))


def panel_from_raw_sales(spark: SparkSession, base: str) -> DataFrame:
    """The gap-free daily category panel built from the raw exports via full cleaning."""
    from demandlens.plans.refresh import panel_from_cleaned
    return panel_from_cleaned(P.clean_sales(_cleaning_rows(spark, base)))


def leak_free_backtest(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Daily units and forecasts, with quantities filled and capped by what was known before each day.

    Saves the days, and the scores of both forecasts beside them, under ``root``.
    """
    root = root or run_folder(spark, "leak-free-backtest")
    days = save_table(backtest_sales(usable_sales(_cleaning_rows(spark, base))), f"{root}/days", "backtest_days")
    save_table(score_backtest(days), f"{root}/scores", "backtest_scores")
    return days


def leak_free_scorecard(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """How well both forecasts did in the backtest without knowledge of later days."""
    root = root or run_folder(spark, "leak-free-backtest")
    leak_free_backtest(spark, base, root)
    return read_version(spark, f"{root}/scores", tables=["backtest_scores"])["backtest_scores"]


def daily_refresh(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """End-to-end refresh from the raw exports to a validated, published star schema."""
    from demandlens.plans.refresh import daily_refresh as _refresh
    return _refresh(spark, base, root or run_folder(spark, "star_schema"))
