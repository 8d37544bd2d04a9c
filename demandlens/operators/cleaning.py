"""Per-file cleaning rules over canonical sales rows.

Statistics that belong to a source file (discount scale, medians,
quartiles) are computed with one grouped aggregate keyed by ``src_file``
and joined back, instead of looping over files. The statistic tables have
one row per file (and category) and are computed first, so unless there are
very many files they go to the rows, which aren't shuffled; the row side is
never shuffled by a hot key alone.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandlens.functions import (
    normalize_channel,
    normalize_country,
    normalize_gender,
    normalize_label,
    parse_currency,
    parse_sale_date,
    strip_ws,
)
from demandlens.operators.grouped import join_split
from demandlens.operators.ranks import exact_quantiles
from demandlens.schema import (
    IMPUTE_FIELDS,
    PRICE_FIELDS,
    TITLE_FIELDS,
    TOTAL_PRICE_PREFERENCE,
    UNKNOWN_FIELDS,
)
from demandlens.session import cut_lineage

FILE = "src_file"
# Text flags for discount fields: a promotion flag means the default 10% rate.
DISCOUNT_TRUE = ["true", "yes", "y", "t"]
DISCOUNT_FALSE = ["false", "no", "n", "f"]
FLAG_DISCOUNT_RATE = 0.1
#: Rows of a group whose distinct values one task may hold for exact medians and quartiles.
BUFFERED_ROWS = 5_000_000


def _null(dtype: str = "string") -> Column:
    return F.lit(None).cast(dtype)


def normalize_text_fields(df: DataFrame, fields=TITLE_FIELDS) -> DataFrame:
    """Title-case label fields; gender, country and channel by their own rules."""
    cols = {f: normalize_label(f) for f in fields if f in df.columns}
    if "gender" in df.columns:
        cols["gender"] = normalize_gender("gender")
    if "country" in df.columns:
        cols["country"] = normalize_country("country")
    if "channel" in df.columns:
        cols["channel"] = normalize_channel("channel")
    return df.withColumns(cols)


def parse_numeric_fields(df: DataFrame,
                         fields=("cost_price", "selling_price", "price_per_unit", "quantity",
                                 "total_spent")) -> DataFrame:
    """Money and quantity text to doubles (first signed decimal number)."""
    return df.withColumns({f: parse_currency(f) for f in fields if f in df.columns})


def parse_dates(df: DataFrame, field: str = "transaction_date") -> DataFrame:
    return df.withColumn(field, parse_sale_date(field))


def trim_ids(df: DataFrame, fields=("transaction_id", "customer_id")) -> DataFrame:
    """IDs trimmed of white space, empty meaning null; case is kept."""
    return df.withColumns({f: F.nullif(strip_ws(f), F.lit("")) for f in fields
                           if f in df.columns})


# ----------------------------------------------------------------------------- discount

def discount_scales(df: DataFrame, raw: str = "discount_applied", by: str = FILE) -> DataFrame:
    """One row per file: ``flag``, ``percent`` or ``rate``.

    Flag when the file has parsed numbers and all are 0 or 1; percent when
    the largest exceeds 1; otherwise rate.
    """
    num = parse_currency(raw)
    stats = df.where(F.col(raw).isNotNull()).groupBy(by).agg(
        F.count(num).alias("_n"),
        F.max(num).alias("_max"),
        F.bool_and(F.coalesce(num.isin(0.0, 1.0), F.lit(True))).alias("_all01"),
    )
    scale = (F.when((F.col("_n") > 0) & F.col("_all01"), "flag")
             .when(F.col("_max") > 1, "percent").otherwise("rate"))
    return stats.select(by, scale.alias("scale"))


def discount_rate(raw: Column, scale: Column) -> Column:
    """A raw discount as a rate in [0, 1] under its file's scale."""
    num = parse_currency(raw)
    scaled = (F.when(scale == "flag", num * F.lit(FLAG_DISCOUNT_RATE))
              .when(scale == "percent", num / F.lit(100.0)).otherwise(num))
    text = F.lower(strip_ws(raw))
    flag = (F.when(text.isin(DISCOUNT_TRUE), F.lit(FLAG_DISCOUNT_RATE))
            .when(text.isin(DISCOUNT_FALSE), F.lit(0.0)))
    v = F.coalesce(scaled, flag)
    return F.when(v.isNotNull(), F.least(F.greatest(v, F.lit(0.0)), F.lit(1.0)))


def normalize_discount(df: DataFrame, raw: str = "discount_applied", out: str | None = None,
                       by: str = FILE, keep_scale: bool = False) -> DataFrame:
    """Replace the raw discount by a rate, inferring one scale per file."""
    out = out or raw
    scales = discount_scales(df, raw, by)
    j = join_split(df, scales, [by])
    j = j.withColumn(out, discount_rate(F.col(raw), F.col("scale")))
    return j if keep_scale else j.drop("scale")


# ----------------------------------------------------------------------------- row filters

def drop_missing_critical(df: DataFrame, fields=("category", "transaction_date")) -> DataFrame:
    """Keep rows whose normalized category and parsed date are both present."""
    return df.where(reduce(lambda a, b: a & b, [F.col(f).isNotNull() for f in fields]))


def impossible(fields=(*PRICE_FIELDS, "quantity")) -> Column:
    """True when any present price or quantity is zero or negative."""
    return reduce(lambda a, b: a | b,
                  [F.coalesce(F.col(f) <= 0, F.lit(False)) for f in fields])


def drop_impossible_rows(df: DataFrame, fields=(*PRICE_FIELDS, "quantity")) -> DataFrame:
    """Drop rows with a zero or negative price or quantity; nulls never drop a row."""
    fields = [f for f in fields if f in df.columns]
    return df.where(~impossible(fields)) if fields else df


# ----------------------------------------------------------------------------- filling

def fill_unknown(df: DataFrame, fields=UNKNOWN_FIELDS, label: str = "Unknown",
                 layout_col: str | None = "_fields") -> DataFrame:
    """Null values become ``Unknown`` with a ``<field>_was_imputed`` flag.

    When ``layout_col`` lists the fields each row's layout carries, a field
    the layout lacks stays null and is not flagged.
    """
    cols = {}
    for f in fields:
        present = (F.array_contains(F.col(layout_col), f) if layout_col
                   and layout_col in df.columns else F.lit(True))
        fill = F.col(f).isNull() & present
        cols[f] = F.when(fill, F.lit(label)).otherwise(F.col(f))
        cols[f"{f}_was_imputed"] = fill
    return df.withColumns(cols)


def group_quantiles(df: DataFrame, fields: list[str], by: list[str], probabilities: list[float], exact: bool = True,
                    accuracy: int = 10000, sizes_of: DataFrame | None = None,
                    buffered_rows: int = BUFFERED_ROWS) -> DataFrame:
    """``by`` and a column ``_q_<field>`` for each field: the quantiles of its non-null values per group.

    One grouped aggregate serves the groups of up to ``buffered_rows`` rows: it
    holds the distinct values of a group in one buffer, folded on the map side.
    Larger groups are sorted across tasks instead; the results are alike.
    ``sizes_of`` has the same groups and is cheap to count, where ``df`` is not.
    ``exact=False`` approximates in one aggregate, whatever the size.
    """
    levels = F.array(*map(F.lit, probabilities))

    def buffered(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*by).agg(*[
            (F.percentile(f, levels) if exact else F.percentile_approx(F.col(f).cast("double"), probabilities, accuracy))
            .alias(f"_q_{f}") for f in fields])

    if not exact:
        return buffered(df)
    sizes = (df if sizes_of is None else sizes_of).groupBy(*by).agg(F.count("*").alias("_n"))
    large = cut_lineage(sizes.where(F.col("_n") > buffered_rows).drop("_n"))
    if large.isEmpty():
        return buffered(df)
    # One row for each buffered_rows rows of input at most.
    large = F.broadcast(large)
    values = df.join(large, by, "left_semi").select(*by, F.explode(F.array(*[
        F.struct(F.lit(f).alias("_field"), F.col(f).cast("double").alias("_value")) for f in fields])).alias("_v"))
    counts = values.groupBy(*by, "_v._field", "_v._value").agg(F.count("*").alias("_n"))
    ranked = (exact_quantiles(counts, [*by, "_field"], probabilities, "_value", "_n").groupBy(*by)
              .agg(*[F.first(F.when(F.col("_field") == f, F.col("quantiles")), ignorenulls=True).alias(f"_q_{f}")
                     for f in fields]))
    return buffered(df.join(large, by, "left_anti")).unionByName(ranked)


def impute_group_median(df: DataFrame, fields=IMPUTE_FIELDS, group=(FILE, "category"),
                        fallback=(FILE,), exact: bool = True, sizes_of: DataFrame | None = None,
                        buffered_rows: int = BUFFERED_ROWS) -> DataFrame:
    """Nulls take the median of their (file, category), else of their file.

    The medians of a level come from ``group_quantiles``, which also says what
    the last three parameters do.
    """
    fields = [f for f in fields if f in df.columns]
    group, fallback = list(group), list(fallback)

    def medians(by, prefix):
        found = group_quantiles(df, fields, by, [0.5], exact, sizes_of=sizes_of, buffered_rows=buffered_rows)
        return found.select(*by, *[F.col(f"_q_{f}")[0].alias(f"{prefix}{f}") for f in fields])

    fine, coarse = medians(group, "_m_"), medians(fallback, "_c_")
    j = join_split(join_split(df, fine, group), coarse, fallback)
    cols = {}
    for f in fields:
        fill = F.coalesce(F.col(f"_m_{f}"), F.col(f"_c_{f}"))
        cols[f"{f}_was_imputed"] = F.col(f).isNull() & fill.isNotNull()
        cols[f] = F.coalesce(F.col(f), fill)
    j = j.withColumns(cols)
    return j.drop(*[f"_m_{f}" for f in fields], *[f"_c_{f}" for f in fields])


# ----------------------------------------------------------------------------- capping

def winsorize_iqr(df: DataFrame, fields=("price_per_unit", "cost_price", "selling_price",
                                          "quantity"),
                  group=(FILE, "category"), integer_fields=("quantity",), exact: bool = True,
                  accuracy: int = 10000, flag_col: str | None = None, sizes_of: DataFrame | None = None,
                  buffered_rows: int = BUFFERED_ROWS) -> DataFrame:
    """Clip each value to [Q1 - 1.5 IQR, Q3 + 1.5 IQR] of its group.

    Groups whose IQR is 0 are left as they are; nulls stay null. Integer
    fields are then rounded half to even, capped or not. ``flag_col`` (when
    given) counts how many of the row's values were capped. ``group_quantiles``
    says what the other parameters do.
    """
    fields = [f for f in fields if f in df.columns]
    if not fields:
        return df
    quartiles = group_quantiles(df, fields, list(group), [0.25, 0.75], exact, accuracy, sizes_of, buffered_rows)
    j = join_split(df, quartiles, list(group))
    cols, capped = {}, []
    for f in fields:
        q = F.col(f"_q_{f}")
        q1, q3 = q.getItem(0), q.getItem(1)
        iqr = q3 - q1
        lo, hi = q1 - 1.5 * iqr, q3 + 1.5 * iqr
        v = F.col(f).cast("double")
        clip = F.when(v.isNotNull() & iqr.isNotNull() & (iqr != 0),
                      F.least(F.greatest(v, lo), hi)).otherwise(v)
        capped.append(F.coalesce(clip != v, F.lit(False)).cast("int"))
        if f in integer_fields:
            clip = F.bround(clip, 0).cast("long")
        cols[f] = clip
    if flag_col:
        cols[flag_col] = reduce(lambda a, b: a + b, capped)
    return j.withColumns(cols).drop(*[f"_q_{f}" for f in fields])


# ----------------------------------------------------------------------------- totals

def price_column_for(layout_col: str = "_fields") -> Column:
    """The layout's price column for totals: selling, else per-unit, else cost."""
    out = _null()
    for f in reversed(TOTAL_PRICE_PREFERENCE):
        out = F.when(F.array_contains(F.col(layout_col), f), F.lit(f)).otherwise(out)
    return out


def recompute_total(df: DataFrame, discount: str = "discount_applied",
                    layout_col: str = "_fields") -> DataFrame:
    """Rebuild ``total_spent = price * quantity * (1 - discount)`` where possible.

    The price column is chosen per layout, not per row. A null discount
    counts as 0. Rows lacking price or quantity keep their parsed total.
    """
    pc = price_column_for(layout_col)
    price = (F.when(pc == "selling_price", F.col("selling_price"))
             .when(pc == "price_per_unit", F.col("price_per_unit"))
             .when(pc == "cost_price", F.col("cost_price")))
    disc = F.coalesce(F.col(discount), F.lit(0.0)) if discount in df.columns else F.lit(0.0)
    q = F.col("quantity").cast("double")
    rebuilt = price * q * (F.lit(1.0) - disc)
    ok = price.isNotNull() & q.isNotNull()
    return df.withColumns({
        "price_column": pc,
        "total_spent_was_imputed": ok,
        "total_spent": F.when(ok, rebuilt).otherwise(F.col("total_spent")),
    })
