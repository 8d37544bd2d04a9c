"""Raw sales exports as all-text tables, and their canonical view.

Each raw table holds the lines of many source files of one header layout,
with ``src_file`` (file name) and ``src_row`` (line number) as provenance.
The canonical view renames columns by header matching -- resolved once per
layout on the Spark driver from the schema -- so the union below is a single
projection per layout and the Parquet scan reads only mapped columns.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlens.schema import (
    CANONICAL_FIELDS,
    PROVENANCE,
    header_mapping,
    match_headers,
    require_fields,
)

# The three raw export layouts.
RAW_TABLES = ["pos_export", "web_orders", "stall_ledger"]

# Missing-value tokens of a headered CSV reader with default NA handling;
# matched exactly (case and white space count).
NA_TOKENS = ["", "NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan", "-NaN", "-nan",
             "<NA>", "#NA", "#N/A", "#N/A N/A", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN"]

# File name rules of the cleaning job: CSV or XLSX in any case, not a lock
# file copy (~$...), not the cleaning job's own output.
ACCEPTED_EXTENSIONS = (".csv", ".xlsx")
LOCK_FILE_PREFIX = "~$"
OWN_OUTPUT_PREFIX = "retail_sales_cleaned"


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base, name))


def na_to_null(c) -> Column:
    """A text value equal to one of the NA tokens becomes null."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col.isin(NA_TOKENS), F.lit(None).cast("string")).otherwise(col)


def is_na(c) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return col.isNull() | col.isin(NA_TOKENS)


def with_na_tokens_as_null(df: DataFrame, keep: tuple[str, ...] = tuple(PROVENANCE)) -> DataFrame:
    """Every string column except ``keep`` with NA tokens turned into nulls."""
    cols = []
    for f in df.schema.fields:
        if f.name not in keep and f.dataType.simpleString() == "string":
            cols.append(na_to_null(f.name).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def read_raw_with_na_tokens(spark: SparkSession, base: str, name: str = "pos_export") -> DataFrame:
    """A raw export as all-text rows with NA tokens as nulls, repeats included."""
    return with_na_tokens_as_null(read_table(spark, base, name))


def file_name() -> Column:
    """Name of the file that a row was read from, as the file system shows it."""
    return F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))


def accepted_file(name_col) -> Column:
    """True when the cleaning job reads a file of this name."""
    n = F.col(name_col) if isinstance(name_col, str) else name_col
    low = F.lower(n)
    ext = reduce(lambda a, b: a | b, [low.endswith(e) for e in ACCEPTED_EXTENSIONS])
    return ext & ~n.startswith(LOCK_FILE_PREFIX) & ~low.startswith(OWN_OUTPUT_PREFIX)


def header_matches(spark: SparkSession, base: str, tables=RAW_TABLES):
    """Header matches of each raw table, from the Parquet schemas alone."""
    return {t: match_headers(read_table(spark, base, t).columns) for t in tables}


def canonical_projection(df: DataFrame, source_table: str,
                         fields: list[str] = CANONICAL_FIELDS,
                         with_layout: bool = False,
                         aliases: dict[str, str] | None = None) -> DataFrame:
    """Rename a raw layout to canonical fields; absent fields are null text.

    NA tokens become nulls; values otherwise stay as read. With
    ``with_layout`` a constant ``_fields`` column lists the canonical fields
    the layout carries, for rules that treat "absent" unlike "null".
    ``aliases`` adds header names (header to field).
    """
    mapping = header_mapping([c for c in df.columns if c not in PROVENANCE], aliases=aliases)
    cols = [
        (na_to_null(F.col(mapping[f])) if f in mapping else F.lit(None).cast("string")).alias(f)
        for f in fields
    ]
    extra = []
    if with_layout:
        present = [f for f in CANONICAL_FIELDS if f in mapping]
        extra = [F.array(*[F.lit(f) for f in present]).cast("array<string>").alias("_fields")]
    return df.select(*cols, F.lit(source_table).alias("source_table"),
                     F.col("src_file"), F.col("src_row"), *extra)


def present_fields(df: DataFrame, aliases: dict[str, str] | None = None) -> set[str]:
    return set(header_mapping([c for c in df.columns if c not in PROVENANCE], aliases=aliases))


def canonical_rows(spark: SparkSession, base: str, tables=RAW_TABLES,
                   accepted_only: bool = True, with_layout: bool = False,
                   require: bool = False) -> DataFrame:
    """All raw rows under canonical names, one projection per layout, unioned.

    With ``accepted_only`` rows of files the cleaning job skips are filtered
    at the scan (the name filter pushes into the Parquet reader). With
    ``require`` a layout lacking a field the cleaning and forecasting jobs
    need is rejected with an error naming it and the missing fields.
    """
    parts = []
    for t in tables:
        raw = read_table(spark, base, t)
        if require:
            require_fields(t, present_fields(raw))
        if accepted_only:
            raw = raw.where(accepted_file("src_file"))
        parts.append(canonical_projection(raw, t, with_layout=with_layout))
    return reduce(lambda a, b: a.unionByName(b), parts)


def layout_fields(spark: SparkSession, base: str, tables=RAW_TABLES) -> DataFrame:
    """(source_table, field) for every canonical field a layout carries."""
    rows = [(t, f) for t in tables for f in sorted(present_fields(read_table(spark, base, t)))]
    return spark.createDataFrame(rows, "source_table string, field string")


def has_field(field: str) -> Column:
    """True on rows whose layout carries ``field`` (needs ``_fields``)."""
    return F.array_contains(F.col("_fields"), field)
