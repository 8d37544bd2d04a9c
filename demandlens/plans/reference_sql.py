"""Reference SQL (DuckDB dialect) for queries whose result is fully specified.

Each constant states, over the raw tables registered as views under their
own names, what the Spark query of the same name returns. Tests run both
and compare. The SQL spells the header mapping of each layout out by hand,
independent of the header-matching code.
"""

# Exact missing-value tokens of the raw exports.
_NA = ("'', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', "
       "'<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'")

# Unicode white space, for stripping.
_WS = (r"[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}"
       r"\x{202f}\x{205f}\x{3000}]")


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def _title(x: str) -> str:
    return (f"array_to_string(list_transform(regexp_extract_all({x}, '(\\p{{L}}+|\\P{{L}}+)'), "
            "lambda s: CASE WHEN regexp_matches(s, '^\\p{L}') THEN upper(s[1]) || lower(s[2:]) "
            "ELSE s END), '')")


def _label(x: str) -> str:
    t = _title(_strip(x))
    return f"CASE WHEN {t} IN ('', 'Nan', 'None', '<Na>', '<NA>') THEN NULL ELSE {t} END"


def _gender(x: str) -> str:
    k = f"regexp_replace(lower({x}), '[^a-z]', '', 'g')"
    return (f"CASE WHEN {x} IS NULL THEN NULL "
            f"WHEN {k} IN ('m', 'male', 'man', 'men') THEN 'Male' "
            f"WHEN {k} IN ('f', 'female', 'woman', 'women') THEN 'Female' "
            f"WHEN {k} IN ('kid', 'kids', 'child', 'children', 'boy', 'boys', 'girl', 'girls', "
            f"'boysgirls') THEN 'Kids' "
            f"WHEN {k} IN ('unisex', 'mixed', 'menwomen') THEN 'Unisex' "
            f"ELSE {_title(_strip(x))} END")


def _country(x: str) -> str:
    v = f"nullif({_strip(x)}, '')"
    return (f"CASE WHEN regexp_full_match({v}, '[A-Za-z]{{2,3}}') THEN upper({v}) "
            f"ELSE {_title(v)} END")


def _channel(x: str) -> str:
    v = f"nullif(trim(regexp_replace({_strip(x)}, '[^A-Za-z0-9]+', ' ', 'g')), '')"
    return _title(v)


def _money(x: str) -> str:
    return (f"TRY_CAST(nullif(regexp_extract(replace({x}, ',', ''), "
            f"'[+-]?([0-9]+(\\.[0-9]+)?|\\.[0-9]+)', 0), '') AS DOUBLE)")


def _ts(y, m, d, hh, mi, ss) -> str:
    def p(v, w):
        return f"lpad(coalesce(nullif({v}, ''), '0'), {w}, '0')"
    return (f"try_strptime({p(y, 4)} || '-' || {p(m, 2)} || '-' || {p(d, 2)} || ' ' || "
            f"{p(hh, 2)} || ':' || {p(mi, 2)} || ':' || {p(ss, 2)}, '%Y-%m-%d %H:%M:%S')")


_T = r"(?:[ T]+([0-9]{1,2}):([0-9]{2})(?::([0-9]{2}))?)?"
_YF = r"^([0-9]{4})[^0-9]+([0-9]{1,2})[^0-9]+([0-9]{1,2})" + _T + "$"
_DF = r"^([0-9]{1,2})[/.-]([0-9]{1,2})[/.-]([0-9]{4})" + _T + "$"
_CP = r"^([0-9]{4})([0-9]{2})([0-9]{2})" + _T + "$"
_MN = r"^([A-Za-z]+)\.? +([0-9]{1,2}),? +([0-9]{4})" + _T + "$"
_DM = r"^([0-9]{1,2}) +([A-Za-z]+)\.?,? +([0-9]{4})" + _T + "$"
_MONTHS = ("CASE lower({g}) WHEN 'jan' THEN '1' WHEN 'january' THEN '1' WHEN 'feb' THEN '2' "
           "WHEN 'february' THEN '2' WHEN 'mar' THEN '3' WHEN 'march' THEN '3' WHEN 'apr' THEN '4' "
           "WHEN 'april' THEN '4' WHEN 'may' THEN '5' WHEN 'jun' THEN '6' WHEN 'june' THEN '6' "
           "WHEN 'jul' THEN '7' WHEN 'july' THEN '7' WHEN 'aug' THEN '8' WHEN 'august' THEN '8' "
           "WHEN 'sep' THEN '9' WHEN 'sept' THEN '9' WHEN 'september' THEN '9' WHEN 'oct' THEN '10' "
           "WHEN 'october' THEN '10' WHEN 'nov' THEN '11' WHEN 'november' THEN '11' "
           "WHEN 'dec' THEN '12' WHEN 'december' THEN '12' END")


def _date(x: str) -> str:
    v = _strip(x)

    def g(pat, i):
        return f"regexp_extract({v}, '{pat}', {i})"

    def mon(pat, i):
        return _MONTHS.format(g=g(pat, i))

    tail = {p: [g(p, i) for i in (4, 5, 6)] for p in (_YF, _DF, _CP, _MN, _DM)}
    return (
        f"CASE WHEN regexp_matches({v}, '{_YF}') THEN {_ts(g(_YF, 1), g(_YF, 2), g(_YF, 3), *tail[_YF])} "
        f"WHEN regexp_matches({v}, '{_DF}') THEN coalesce("
        f"{_ts(g(_DF, 3), g(_DF, 2), g(_DF, 1), *tail[_DF])}, "
        f"{_ts(g(_DF, 3), g(_DF, 1), g(_DF, 2), *tail[_DF])}) "
        f"WHEN regexp_matches({v}, '{_CP}') THEN {_ts(g(_CP, 1), g(_CP, 2), g(_CP, 3), *tail[_CP])} "
        f"WHEN regexp_matches({v}, '{_MN}') THEN {_ts(g(_MN, 3), mon(_MN, 1), g(_MN, 2), *tail[_MN])} "
        f"WHEN regexp_matches({v}, '{_DM}') THEN {_ts(g(_DM, 3), mon(_DM, 2), g(_DM, 1), *tail[_DM])} "
        "END")


def _na(c: str) -> str:
    return f"CASE WHEN {c} IN ({_NA}) THEN NULL ELSE {c} END"


_ACCEPTED = ("((lower(src_file) LIKE '%.csv' OR lower(src_file) LIKE '%.xlsx') "
             "AND NOT starts_with(src_file, '~$') "
             "AND NOT starts_with(lower(src_file), 'retail_sales_cleaned'))")

_FIELDS = ["transaction_id", "customer_id", "category", "product_name", "item", "brand",
           "cost_price", "selling_price", "price_per_unit", "quantity", "total_spent",
           "payment_method", "country", "location", "region", "state", "city",
           "transaction_date", "discount_applied", "gender", "channel"]

# Canonical field <- raw header, per layout (fields a layout lacks are absent).
_LAYOUTS = {
    "pos_export": {
        "transaction_id": "receipt_no", "customer_id": "member_id", "category": "dept",
        "product_name": "product_title", "brand": "brand_name", "cost_price": "buying_price",
        "price_per_unit": "unit_price", "quantity": "qty", "total_spent": "net_amount",
        "payment_method": "payment_type", "country": "country_code", "location": "outlet",
        "region": "sales_region", "state": "province", "city": "town",
        "transaction_date": "sale_date", "discount_applied": "discount_pct", "gender": "gender",
        "channel": "sales_channel"},
    "web_orders": {
        "transaction_id": "order_id", "customer_id": "customer_id", "category": "product_line",
        "product_name": "product_name", "brand": "manufacturer", "selling_price": "mrp",
        "quantity": "units_sold", "total_spent": "total_sales",
        "payment_method": "payment_method", "country": "country", "state": "state",
        "city": "city", "transaction_date": "order_date", "discount_applied": "discount_pct",
        "gender": "sex", "channel": "sales_channel"},
    "stall_ledger": {
        "category": "catgory", "item": "article", "price_per_unit": "price_each",
        "quantity": "quantty", "total_spent": "amount", "country": "county",
        "location": "branch", "customer_id": "shopper_id", "city": "locality",
        "transaction_date": "date", "discount_applied": "promo_applied",
        "gender": "customer_gender"},
}


def _union(tables=("pos_export", "web_orders", "stall_ledger"), layout_flags=False) -> str:
    parts = []
    for t in tables:
        m = _LAYOUTS[t]
        cols = [f"{_na(m[f])} AS {f}" if f in m else f"CAST(NULL AS VARCHAR) AS {f}"
                for f in _FIELDS]
        flags = [f"{'TRUE' if f in m else 'FALSE'} AS has_{f}" for f in _FIELDS] if layout_flags else []
        parts.append(f"SELECT {', '.join(cols + flags)}, '{t}' AS source_table, src_file, src_row "
                     f"FROM {t} WHERE {_ACCEPTED}")
    return " UNION ALL ".join(parts)


UNION_RAW_SOURCES_SQL = f"SELECT * FROM ({_union()}) u"

READ_RAW_WITH_NA_TOKENS_SQL = (
    "SELECT " + ", ".join(f"{_na(c)} AS {c}" for c in [
        "receipt_no", "sale_date", "dept", "product_title", "brand_name", "unit_price",
        "buying_price", "qty", "net_amount", "discount_pct", "payment_type", "outlet",
        "member_id", "gender", "sales_channel", "town", "province", "sales_region",
        "country_code"]) + ", src_file, src_row FROM pos_export")

SCAN_SALES_FOLDER_SQL = f"""
WITH f AS (
  SELECT src_file, 'pos_export' AS source_table, count(*) AS rows FROM pos_export GROUP BY 1
  UNION ALL SELECT src_file, 'web_orders', count(*) FROM web_orders GROUP BY 1
  UNION ALL SELECT src_file, 'stall_ledger', count(*) FROM stall_ledger GROUP BY 1)
SELECT src_file, source_table, {_ACCEPTED} AS accepted, rows,
  CASE WHEN {_ACCEPTED} THEN CAST(row_number() OVER (PARTITION BY {_ACCEPTED}
       ORDER BY src_file) AS INTEGER) END AS file_order
FROM f
"""

COLUMN_COVERAGE_SQL = f"""
WITH u AS ({_union(layout_flags=True)}),
long AS (
  {" UNION ALL ".join(f"SELECT src_file, '{f}' AS field, has_{f} AS present, {f} IS NULL AS is_missing FROM u" for f in _FIELDS)})
SELECT src_file, field, bool_or(present) AS present, count(*) AS rows,
  count(*) FILTER (WHERE is_missing) AS null_rows,
  count(*) FILTER (WHERE is_missing) / count(*) AS null_rate
FROM long GROUP BY src_file, field
"""


def _missing_profile() -> str:
    cols = {
        "pos_export": ["receipt_no", "sale_date", "dept", "product_title", "brand_name",
                       "unit_price", "buying_price", "qty", "net_amount", "discount_pct",
                       "payment_type", "outlet", "member_id", "gender", "sales_channel", "town",
                       "province", "sales_region", "country_code", "src_file"],
        "web_orders": ["order_id", "order_date", "product_line", "product_name", "manufacturer",
                       "units_sold", "mrp", "discount_pct", "total_sales", "payment_method",
                       "sales_channel", "customer_id", "sex", "city", "state", "country",
                       "src_file"],
        "stall_ledger": ["date", "catgory", "article", "quantty", "price_each",
                         "promo_applied", "amount", "branch", "shopper_id", "customer_gender",
                         "locality", "county", "src_file"],
    }
    parts = []
    for t, cs in cols.items():
        for c in cs + ["src_row"]:
            miss = f"{c} IS NULL" if c == "src_row" else f"({c} IS NULL OR {c} IN ({_NA}))"
            parts.append(
                f"SELECT '{t}' AS source_table, '{c}' AS column_name, count(*) AS rows, "
                f"count(*) FILTER (WHERE {miss}) AS null_count, "
                f"round_even(100.0 * count(*) FILTER (WHERE {miss}) / count(*), 2) AS null_pct "
                f"FROM {t}")
    return " UNION ALL ".join(parts)


MISSING_PROFILE_SQL = _missing_profile()

TITLE_CASE_LABELS_SQL = f"""
WITH u AS ({_union()}),
v AS ({" UNION ".join(f"SELECT '{f}' AS field, {f} AS raw_value FROM u WHERE {f} IS NOT NULL"
                      for f in ["category", "product_name", "item", "brand", "payment_method",
                                "location", "region", "state", "city"])})
SELECT field, raw_value, {_label("raw_value")} AS value FROM v
"""

NORMALIZE_GENDER_VALUES_SQL = f"""
WITH u AS ({_union()})
SELECT raw_value, {_gender("raw_value")} AS value
FROM (SELECT DISTINCT gender AS raw_value FROM u WHERE gender IS NOT NULL)
"""

NORMALIZE_COUNTRY_VALUES_SQL = f"""
WITH u AS ({_union()})
SELECT raw_value, {_country("raw_value")} AS value
FROM (SELECT DISTINCT country AS raw_value FROM u WHERE country IS NOT NULL)
"""

NORMALIZE_CHANNEL_VALUES_SQL = f"""
WITH u AS ({_union()})
SELECT raw_value, {_channel("raw_value")} AS value
FROM (SELECT DISTINCT channel AS raw_value FROM u WHERE channel IS NOT NULL)
"""

PARSE_CURRENCY_VALUES_SQL = f"""
WITH u AS ({_union()}),
v AS ({" UNION ".join(f"SELECT {f} AS raw_value FROM u WHERE {f} IS NOT NULL"
                      for f in ["cost_price", "selling_price", "price_per_unit", "total_spent"])})
SELECT raw_value, {_money("raw_value")} AS value FROM v
"""

_DISCOUNT_CTE = f"""
u AS ({_union()}),
d AS (SELECT src_file, discount_applied AS raw_value, {_money("discount_applied")} AS num
      FROM u WHERE discount_applied IS NOT NULL),
s AS (SELECT src_file,
        CASE WHEN count(num) > 0 AND bool_and(num IS NULL OR num IN (0, 1)) THEN 'flag'
             WHEN max(num) > 1 THEN 'percent' ELSE 'rate' END AS scale
      FROM d GROUP BY src_file),
r AS (SELECT DISTINCT d.src_file, d.raw_value, s.scale,
        coalesce(CASE s.scale WHEN 'flag' THEN d.num * 0.1 WHEN 'percent' THEN d.num / 100
                              ELSE d.num END,
                 CASE WHEN lower({_strip("d.raw_value")}) IN ('true', 'yes', 'y', 't') THEN 0.1
                      WHEN lower({_strip("d.raw_value")}) IN ('false', 'no', 'n', 'f') THEN 0.0
                 END) AS rate
      FROM d JOIN s USING (src_file))
"""

NORMALIZE_DISCOUNT_SQL = f"""
WITH {_DISCOUNT_CTE}
SELECT src_file, raw_value, scale,
  CASE WHEN rate IS NOT NULL THEN least(greatest(rate, 0.0), 1.0) END AS discount_rate FROM r
"""

PARSE_SALE_DATES_SQL = f"""
WITH u AS ({_union()}),
v AS (SELECT DISTINCT transaction_date AS raw_value FROM u WHERE transaction_date IS NOT NULL),
p AS (SELECT raw_value, {_date("raw_value")} AS ts FROM v)
SELECT raw_value, ts AS transaction_date, CAST(year(ts) AS INTEGER) AS transaction_year,
  CAST(month(ts) AS INTEGER) AS transaction_month, CAST(day(ts) AS INTEGER) AS transaction_day,
  dayname(ts) AS transaction_day_name
FROM p
"""

DROP_MISSING_CRITICAL_SQL = f"""
WITH u AS ({_union()}),
p AS (SELECT source_table, src_file, src_row, {_label("category")} AS category,
        {_date("transaction_date")} AS transaction_date FROM u)
SELECT * FROM p WHERE category IS NOT NULL AND transaction_date IS NOT NULL
"""

DROP_IMPOSSIBLE_ROWS_SQL = f"""
WITH u AS ({_union()}),
p AS (SELECT source_table, src_file, src_row, {_money("cost_price")} AS cost_price,
        {_money("selling_price")} AS selling_price, {_money("price_per_unit")} AS price_per_unit,
        {_money("quantity")} AS quantity FROM u)
SELECT * FROM p
WHERE NOT (coalesce(cost_price <= 0, FALSE) OR coalesce(selling_price <= 0, FALSE)
           OR coalesce(price_per_unit <= 0, FALSE) OR coalesce(quantity <= 0, FALSE))
"""

FILL_UNKNOWN_SQL = f"""
WITH u AS ({_union(layout_flags=True)}),
n AS (SELECT source_table, src_file, src_row,
        {_label("brand")} AS brand, has_brand,
        {_label("payment_method")} AS payment_method, has_payment_method,
        {_label("location")} AS location, has_location,
        {_gender("gender")} AS gender, has_gender,
        {_channel("channel")} AS channel, has_channel FROM u)
SELECT source_table, src_file, src_row,
  {", ".join(f"CASE WHEN has_{f} AND {f} IS NULL THEN 'Unknown' ELSE {f} END AS {f}" for f in ["brand", "payment_method", "location", "gender", "channel"])},
  {", ".join(f"(has_{f} AND {f} IS NULL) AS {f}_was_imputed" for f in ["brand", "payment_method", "location", "gender", "channel"])}
FROM n
"""

_VALID_CTE = f"""
u AS ({_union()}),
p AS (SELECT source_table, src_file, src_row, {_label("category")} AS category,
        {_date("transaction_date")} AS transaction_date,
        {_money("cost_price")} AS cost_price, {_money("selling_price")} AS selling_price,
        {_money("price_per_unit")} AS price_per_unit, {_money("quantity")} AS quantity FROM u),
v AS (SELECT * FROM p WHERE category IS NOT NULL AND transaction_date IS NOT NULL
        AND NOT (coalesce(cost_price <= 0, FALSE) OR coalesce(selling_price <= 0, FALSE)
                 OR coalesce(price_per_unit <= 0, FALSE) OR coalesce(quantity <= 0, FALSE)))
"""

_IMP = ["cost_price", "selling_price", "price_per_unit", "quantity"]

IMPUTE_GROUP_MEDIAN_SQL = f"""
WITH {_VALID_CTE},
fc AS (SELECT src_file, category, {", ".join(f"median({f}) AS m_{f}" for f in _IMP)}
       FROM v GROUP BY src_file, category),
ff AS (SELECT src_file, {", ".join(f"median({f}) AS c_{f}" for f in _IMP)} FROM v GROUP BY src_file)
SELECT source_table, src_file, src_row, category,
  {", ".join(f"coalesce({f}, m_{f}, c_{f}) AS {f}" for f in _IMP)},
  {", ".join(f"({f} IS NULL AND coalesce(m_{f}, c_{f}) IS NOT NULL) AS {f}_was_imputed" for f in _IMP)}
FROM v JOIN fc USING (src_file, category) JOIN ff USING (src_file)
"""


def _clip(f: str) -> str:
    lo, hi = f"(q1_{f} - 1.5 * (q3_{f} - q1_{f}))", f"(q3_{f} + 1.5 * (q3_{f} - q1_{f}))"
    return (f"CASE WHEN {f} IS NOT NULL AND q3_{f} - q1_{f} <> 0 "
            f"THEN least(greatest({f}, {lo}), {hi}) ELSE {f} END")


WINSORIZE_IQR_SQL = f"""
WITH {_VALID_CTE},
q AS (SELECT src_file, category,
        {", ".join(f"quantile_cont({f}, 0.25) AS q1_{f}, quantile_cont({f}, 0.75) AS q3_{f}" for f in _IMP)}
      FROM v GROUP BY src_file, category)
SELECT source_table, src_file, src_row, category,
  {_clip("cost_price")} AS cost_price, {_clip("selling_price")} AS selling_price,
  {_clip("price_per_unit")} AS price_per_unit,
  CAST(round_even({_clip("quantity")}, 0) AS BIGINT) AS quantity
FROM v JOIN q USING (src_file, category)
"""

RECOMPUTE_TOTAL_SQL = f"""
WITH {_DISCOUNT_CTE},
t AS (SELECT *, CASE WHEN has_selling_price THEN 'selling_price'
                     WHEN has_price_per_unit THEN 'price_per_unit'
                     WHEN has_cost_price THEN 'cost_price' END AS price_column
      FROM ({_union(layout_flags=True)})),
p AS (SELECT t.source_table, t.src_file, t.src_row, t.price_column,
        CASE t.price_column WHEN 'selling_price' THEN {_money("t.selling_price")}
             WHEN 'price_per_unit' THEN {_money("t.price_per_unit")}
             WHEN 'cost_price' THEN {_money("t.cost_price")} END AS price,
        {_money("t.quantity")} AS qty, {_money("t.total_spent")} AS total,
        coalesce(least(greatest(r.rate, 0.0), 1.0), 0.0) AS disc
      FROM t LEFT JOIN r ON r.src_file = t.src_file AND r.raw_value = t.discount_applied)
SELECT source_table, src_file, src_row, price_column,
  CASE WHEN price IS NOT NULL AND qty IS NOT NULL THEN price * qty * (1 - disc) ELSE total END
    AS total_spent,
  (price IS NOT NULL AND qty IS NOT NULL) AS total_spent_was_imputed
FROM p
"""

_IDS_CTE = f"""
u AS ({_union(("pos_export", "web_orders"))}),
i AS (SELECT source_table, src_file, src_row, nullif({_strip("transaction_id")}, '') AS transaction_id
      FROM u)
"""

DEDUP_TRANSACTIONS_SQL = f"""
WITH {_IDS_CTE},
k AS (SELECT *, row_number() OVER (PARTITION BY transaction_id
                                   ORDER BY src_file, src_row) AS rn FROM i)
SELECT source_table, src_file, src_row, transaction_id FROM k
WHERE transaction_id IS NULL OR rn = 1
"""

ID_DEDUP_LOSS_BY_FILE_SQL = f"""
WITH {_IDS_CTE},
k AS (SELECT *,
        row_number() OVER (PARTITION BY transaction_id, src_file ORDER BY src_row) AS rn_file,
        min(src_file) OVER (PARTITION BY transaction_id) AS first_file FROM i)
SELECT src_file, count(*) AS rows,
  count(*) FILTER (WHERE transaction_id IS NULL) AS null_id_rows,
  count(*) FILTER (WHERE transaction_id IS NOT NULL AND rn_file > 1) AS dropped_in_file,
  count(*) FILTER (WHERE transaction_id IS NOT NULL AND rn_file = 1 AND src_file <> first_file)
    AS dropped_across_files,
  count(*) FILTER (WHERE transaction_id IS NULL OR (rn_file = 1 AND src_file = first_file)) AS kept
FROM k GROUP BY src_file
"""

_LEDGER = ["date", "catgory", "article", "quantty", "price_each", "promo_applied", "amount",
           "branch", "shopper_id", "customer_gender", "locality", "county"]

DEDUP_EXACT_SQL = f"""
WITH k AS (
  SELECT *, row_number() OVER (PARTITION BY src_file, {", ".join(_na(c) for c in _LEDGER)}
                               ORDER BY src_row) AS rn
  FROM stall_ledger WHERE {_ACCEPTED})
SELECT src_file, src_row, {", ".join(_LEDGER)} FROM k WHERE rn = 1
"""

# ----------------------------------------------------------------------------- till feed

_FEED_CTE = """
p AS (SELECT DISTINCT ON (feed_id) feed_id,
        CAST(date_trunc('day', event_ts AT TIME ZONE 'UTC') AS DATE) AS date,
        regexp_replace(category, '^[\\s\\x{a0}]+|[\\s\\x{a0}]+$', '', 'g') AS category,
        quantity, total_spent AS revenue, price_per_unit AS unit_price
      FROM till_feed
      WHERE nullif(regexp_replace(category, '^[\\s\\x{a0}]+|[\\s\\x{a0}]+$', '', 'g'), '')
              IS NOT NULL
        AND quantity >= 0 AND total_spent IS NOT NULL AND NOT isnan(total_spent)
        AND NOT isinf(total_spent)),
d AS (SELECT date, category, CAST(sum(quantity) AS BIGINT) AS units_sold, sum(revenue) AS revenue,
        avg(CASE WHEN isnan(unit_price) THEN NULL ELSE unit_price END) AS avg_price,
        count(*) AS n_transactions FROM p GROUP BY date, category),
s AS (SELECT category, min(date) AS a, max(date) AS b FROM d GROUP BY category),
g AS (SELECT category, CAST(unnest(generate_series(a, b, INTERVAL 1 DAY)) AS DATE) AS date FROM s),
panel AS (SELECT g.date, g.category, coalesce(d.units_sold, 0) AS units_sold,
        coalesce(d.revenue, 0.0) AS revenue,
        coalesce(d.avg_price, CASE WHEN coalesce(d.units_sold, 0) > 0
                                   THEN d.revenue / d.units_sold ELSE 0.0 END) AS avg_price,
        coalesce(d.n_transactions, 0) AS n_transactions,
        CAST(isodow(g.date) - 1 AS INTEGER) AS day_of_week,
        CASE WHEN isodow(g.date) >= 6 THEN 1 ELSE 0 END AS is_weekend
      FROM g LEFT JOIN d USING (date, category)),
ix AS (SELECT *, CAST(row_number() OVER (PARTITION BY category ORDER BY date) - 1 AS INTEGER)
          AS day_index FROM panel)
"""

PREPARE_FEED_SALES_SQL = f"WITH {_FEED_CTE} SELECT * FROM p"
DAILY_AGGREGATE_SQL = f"WITH {_FEED_CTE} SELECT * FROM d"
FILL_CALENDAR_GAPS_SQL = f"WITH {_FEED_CTE} SELECT * FROM panel"

RESTATE_LATE_DAYS_SQL = f"""
WITH {_FEED_CTE},
seen AS (SELECT DISTINCT feed_id FROM till_feed
         WHERE epoch_us(received_ts) - epoch_us(event_ts) <= CAST(72 AS BIGINT) * 3600 * 1000000),
b AS (SELECT date, category, CAST(sum(quantity) AS BIGINT) AS units, sum(revenue) AS revenue,
        count(*) AS n FROM p SEMI JOIN seen USING (feed_id) GROUP BY date, category)
SELECT date, category, coalesce(b.units, 0) AS published_units, d.units_sold AS corrected_units,
  coalesce(b.revenue, 0) AS published_revenue, d.revenue AS corrected_revenue,
  coalesce(b.n, 0) AS published_transactions, d.n_transactions AS corrected_transactions
FROM d LEFT JOIN b USING (date, category) WHERE coalesce(b.n, 0) != d.n_transactions
"""

CALENDAR_FEATURES_SQL = f"""
WITH {_FEED_CTE}
SELECT date, category, day_index, day_of_week, is_weekend, day_index / 365.25 AS f_trend,
  sin(2 * pi() * day_of_week / 7) AS f_sin, cos(2 * pi() * day_of_week / 7) AS f_cos,
  CAST(is_weekend AS DOUBLE) AS f_weekend
FROM ix
"""

_STATS_CTE = _FEED_CTE + """,
m AS (SELECT *, count(units_sold) OVER w AS prior_n,
         CAST(coalesce(sum(units_sold) OVER w, 0) AS HUGEINT) AS s,
         CAST(coalesce(sum(CAST(units_sold AS HUGEINT) * units_sold) OVER w, 0) AS HUGEINT) AS q
       FROM panel WINDOW w AS (PARTITION BY category ORDER BY date
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
st AS (SELECT *, CASE WHEN prior_n > 0 THEN CAST(s AS DOUBLE) / prior_n ELSE 0.0 END AS prior_mean,
         CASE WHEN prior_n >= 2
              THEN sqrt(CAST(prior_n * q - s * s AS DOUBLE) / (prior_n * (prior_n - 1)))
              ELSE 0.0 END AS prior_std
       FROM m),
z AS (SELECT *, CASE WHEN prior_n >= 10 AND prior_std > 0
                     THEN (CAST(units_sold AS DOUBLE) * prior_n - CAST(s AS DOUBLE))
                          / sqrt(CAST(prior_n * q - s * s AS DOUBLE) * prior_n / (prior_n - 1))
                END AS z_raw FROM st),
zs AS (SELECT date, category, units_sold AS actual_units, round_even(z_raw, 2) AS z_score,
         coalesce(abs(z_raw) > 2.5, FALSE) AS z_score_flag FROM z),
sn AS (SELECT date, category, units_sold AS actual_units,
         CAST(lag(units_sold, 7) OVER (PARTITION BY category ORDER BY date) AS DOUBLE)
           AS seasonal_naive_forecast FROM panel)
"""

RUNNING_STATS_SQL = (f"WITH {_STATS_CTE} SELECT date, category, units_sold, prior_n, "
                     "prior_mean, prior_std FROM st")
ZSCORE_ANOMALIES_SQL = f"WITH {_STATS_CTE} SELECT * FROM zs"
SEASONAL_NAIVE_SQL = f"WITH {_STATS_CTE} SELECT * FROM sn"

DEMAND_ALERT_SLICE_SQL = f"""
WITH {_STATS_CTE}
SELECT zs.date, zs.category, zs.actual_units, zs.z_score, sn.seasonal_naive_forecast,
  CASE WHEN zs.z_score > 0 THEN 'spike' ELSE 'drop' END AS direction
FROM zs JOIN sn USING (date, category) WHERE zs.z_score_flag
"""

EXPLAIN_DEMAND_ALERTS_SQL = f"""
WITH {_STATS_CTE},
sold AS (SELECT p.*, t.store_code
         FROM p JOIN (SELECT feed_id, min(store_code) AS store_code FROM till_feed GROUP BY feed_id) t
           USING (feed_id)),
alerts AS (SELECT zs.date, zs.category, zs.z_score, st.prior_n
           FROM zs JOIN st USING (date, category) WHERE zs.z_score_flag)
SELECT a.date, a.category, s.store_code, a.z_score,
  CAST(coalesce(sum(s.quantity) FILTER (s.date = a.date), 0) AS BIGINT) AS actual_units,
  coalesce(sum(s.quantity) FILTER (s.date < a.date), 0) / a.prior_n AS usual_units,
  actual_units - usual_units AS excess_units
FROM alerts a JOIN sold s ON s.category = a.category AND s.date <= a.date
GROUP BY a.date, a.category, s.store_code, a.z_score, a.prior_n
"""

REFIT_SCHEDULE_SQL = f"""
WITH {_FEED_CTE}
SELECT date, category, day_index, day_index + 1 AS history_size,
  (day_index >= 21 AND (day_index - 21) % 28 = 0) AS refit_triggered
FROM ix
"""

TRAINING_WINDOWS_SQL = f"""
WITH {_FEED_CTE},
r AS (SELECT category, date AS refit_date, day_index AS refit_index FROM ix
      WHERE day_index >= 21 AND (day_index - 21) % 28 = 0)
SELECT r.category, r.refit_date, r.refit_index, 'train' AS role, ix.date, ix.day_index
FROM r JOIN ix ON ix.category = r.category
  AND ix.day_index BETWEEN greatest(0, r.refit_index - 364) AND r.refit_index
UNION ALL
SELECT r.category, r.refit_date, r.refit_index, 'serve', ix.date, ix.day_index
FROM r JOIN ix ON ix.category = r.category
  AND ix.day_index BETWEEN r.refit_index + 1 AND r.refit_index + 28
"""

GAP_DAY_REPORT_SQL = f"""
WITH {_FEED_CTE}
SELECT category, min(date) AS first_date, max(date) AS last_date,
  CAST(max(date) - min(date) + 1 AS BIGINT) AS panel_days, count(*) AS sale_days,
  CAST(max(date) - min(date) + 1 - count(*) AS BIGINT) AS gap_days,
  (max(date) - min(date) + 1 - count(*)) / (max(date) - min(date) + 1) AS gap_share
FROM d GROUP BY category
"""

LATE_ARRIVAL_PROFILE_SQL = """
WITH e AS (
  SELECT nullif(regexp_replace(category, '^[\\s\\x{a0}]+|[\\s\\x{a0}]+$', '', 'g'), '')
           AS category, feed_id, count(*) AS n, min(event_ts) AS ev, min(received_ts) AS rc
  FROM till_feed GROUP BY 1, 2)
SELECT category, sum(n) AS deliveries, count(*) AS events, sum(n) - count(*) AS repeat_deliveries,
  count(*) FILTER (WHERE epoch_us(rc) - epoch_us(ev) > CAST(72 AS BIGINT) * 3600 * 1000000) AS late_events,
  max((epoch_us(rc) - epoch_us(ev)) / 3600000000.0) AS max_delay_hours
FROM e GROUP BY category
"""

# ----------------------------------------------------------------------------- stage tables

VALIDATE_STAGE_KEYS_SQL = """
SELECT *, rows > 0 AND null_keys = 0 AND duplicate_keys = 0 AS ok FROM (
SELECT 'forecast_stage' AS table_name, count(*) AS rows,
  count(*) FILTER (WHERE date IS NULL OR category IS NULL) AS null_keys,
  count(*) - count(DISTINCT (date, category)) FILTER (WHERE date IS NOT NULL AND category IS NOT NULL)
    - count(*) FILTER (WHERE date IS NULL OR category IS NULL) AS duplicate_keys
FROM forecast_stage
UNION ALL
SELECT 'anomaly_stage', count(*),
  count(*) FILTER (WHERE date IS NULL OR category IS NULL),
  count(*) - count(DISTINCT (date, category)) FILTER (WHERE date IS NOT NULL AND category IS NOT NULL)
    - count(*) FILTER (WHERE date IS NULL OR category IS NULL)
FROM anomaly_stage)
"""

KEY_SET_DIFF_SQL = """
WITH f AS (SELECT DISTINCT date, category FROM forecast_stage
           WHERE date IS NOT NULL AND category IS NOT NULL),
a AS (SELECT DISTINCT date, category FROM anomaly_stage
      WHERE date IS NOT NULL AND category IS NOT NULL)
SELECT 'forecast_only' AS side, * FROM (SELECT * FROM f EXCEPT SELECT * FROM a)
UNION ALL
SELECT 'anomaly_only', * FROM (SELECT * FROM a EXCEPT SELECT * FROM f)
"""

_NAN = "CASE WHEN isnan({c}) THEN NULL ELSE {c} END"

_FACT_CTE = f"""
f AS (SELECT date, category, actual_units, {_NAN.format(c="online_model_forecast")} AS online_model_forecast,
        {_NAN.format(c="prophet_forecast")} AS prophet_forecast, {_NAN.format(c="revenue")} AS revenue,
        n_transactions FROM forecast_stage),
a AS (SELECT date, category, {_NAN.format(c="z_score")} AS z_score, z_score_flag,
        isolation_forest_flag, any_anomaly, anomaly_type FROM anomaly_stage),
j AS (SELECT * FROM f JOIN a USING (date, category)),
sn AS (SELECT *, CAST(lag(actual_units, 7) OVER (PARTITION BY category ORDER BY date) AS DOUBLE)
         AS seasonal_naive_forecast FROM j),
pr AS (SELECT *, coalesce(seasonal_naive_forecast, prophet_forecast, online_model_forecast)
         AS production_forecast,
         CASE WHEN seasonal_naive_forecast IS NOT NULL THEN 'seasonal_naive_7d'
              WHEN prophet_forecast IS NOT NULL THEN 'prophet'
              WHEN online_model_forecast IS NOT NULL THEN 'online_sgd'
              ELSE 'warmup_unavailable' END AS production_model FROM sn),
fact AS (SELECT date, category, actual_units, online_model_forecast, prophet_forecast, revenue,
  n_transactions, z_score, z_score_flag, isolation_forest_flag, any_anomaly, anomaly_type,
  seasonal_naive_forecast, production_forecast, production_model,
  actual_units - online_model_forecast AS forecast_error_online,
  actual_units - prophet_forecast AS forecast_error_prophet,
  actual_units - seasonal_naive_forecast AS forecast_error_seasonal_naive,
  actual_units - production_forecast AS forecast_error_production,
  CASE WHEN actual_units > 0 THEN 100.0 * (actual_units - prophet_forecast) / actual_units END
    AS forecast_error_pct_prophet
  FROM pr)
"""

JOIN_FORECAST_ANOMALY_SQL = f"WITH {_FACT_CTE} SELECT * FROM j"
BUILD_STAR_SCHEMA_SQL = f"WITH {_FACT_CTE} SELECT * FROM fact"

_STAGE_SN_CTE = f"""
f AS (SELECT date, category, actual_units,
        {_NAN.format(c="online_model_forecast")} AS online_model_forecast,
        {_NAN.format(c="prophet_forecast")} AS prophet_forecast FROM forecast_stage),
sn AS (SELECT *, CAST(lag(actual_units, 7) OVER (PARTITION BY category ORDER BY date) AS DOUBLE)
         AS seasonal_naive_forecast FROM f),
pr AS (SELECT *, coalesce(seasonal_naive_forecast, prophet_forecast, online_model_forecast)
         AS production_forecast,
         CASE WHEN seasonal_naive_forecast IS NOT NULL THEN 'seasonal_naive_7d'
              WHEN prophet_forecast IS NOT NULL THEN 'prophet'
              WHEN online_model_forecast IS NOT NULL THEN 'online_sgd'
              ELSE 'warmup_unavailable' END AS production_model FROM sn)
"""

PRODUCTION_FORECAST_SQL = (f"WITH {_STAGE_SN_CTE} SELECT date, category, seasonal_naive_forecast, "
                           "production_forecast, production_model FROM pr")

FORECAST_ERRORS_SQL = f"""
WITH {_STAGE_SN_CTE}
SELECT date, category, actual_units - online_model_forecast AS forecast_error_online,
  actual_units - prophet_forecast AS forecast_error_prophet,
  actual_units - seasonal_naive_forecast AS forecast_error_seasonal_naive,
  actual_units - production_forecast AS forecast_error_production,
  CASE WHEN actual_units > 0 THEN 100.0 * (actual_units - prophet_forecast) / actual_units END
    AS forecast_error_pct_prophet
FROM pr
"""

MODEL_SCORECARD_SQL = f"""
WITH {_FACT_CTE},
l AS (SELECT category, actual_units AS actual, 'online_sgd' AS model,
        online_model_forecast AS fc FROM fact
      UNION ALL SELECT category, actual_units, 'prophet', prophet_forecast FROM fact
      UNION ALL SELECT category, actual_units, 'seasonal_naive_7d', seasonal_naive_forecast FROM fact
      UNION ALL SELECT category, actual_units, 'production_selection', production_forecast FROM fact),
e AS (SELECT category, model, actual, actual - fc AS e FROM l WHERE fc IS NOT NULL)
SELECT 'overall' AS scope, 'ALL' AS category, model, count(*) AS observations,
  round_even(avg(abs(e)), 4) AS mae, round_even(sqrt(avg(e * e)), 4) AS rmse,
  round_even(CASE WHEN sum(abs(actual)) = 0 THEN NULL
                  ELSE 100.0 * sum(abs(e)) / sum(abs(actual)) END, 4) AS wape_pct
FROM e GROUP BY model
UNION ALL
SELECT 'category', category, model, count(*),
  round_even(avg(abs(e)), 4), round_even(sqrt(avg(e * e)), 4),
  round_even(CASE WHEN sum(abs(actual)) = 0 THEN NULL
                  ELSE 100.0 * sum(abs(e)) / sum(abs(actual)) END, 4)
FROM e GROUP BY category, model
"""

CATEGORY_KPIS_SQL = f"""
WITH {_FACT_CTE}
SELECT category, CAST(sum(actual_units) AS BIGINT) AS total_units, sum(revenue) AS total_revenue,
  avg(actual_units) AS avg_daily_units, count(*) FILTER (WHERE any_anomaly) AS anomaly_days,
  count(*) AS total_days, avg(abs(forecast_error_prophet)) AS avg_prophet_mae,
  avg(abs(forecast_error_production)) AS avg_production_mae,
  round_even(100.0 * count(*) FILTER (WHERE any_anomaly) / count(*), 1) AS anomaly_rate_pct
FROM fact GROUP BY category
"""

DATE_DIMENSION_SQL = f"""
WITH {_FACT_CTE},
s AS (SELECT min(date) AS a, max(date) AS b FROM fact),
g AS (SELECT CAST(unnest(generate_series(a, b, INTERVAL 1 DAY)) AS DATE) AS date FROM s)
SELECT date, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
  strftime(date, '%b') AS month_name, CAST(weekofyear(date) AS INTEGER) AS week_of_year,
  strftime(date, '%a') AS day_name, isodow(date) >= 6 AS is_weekend
FROM g
"""

RUN_SUMMARY_SQL = f"""
WITH {_FACT_CTE}
SELECT count(*) AS fact_rows, count(DISTINCT category) AS category_count,
  min(date) AS min_data_date, max(date) AS max_data_date,
  count(*) FILTER (WHERE coalesce(any_anomaly, FALSE)) AS anomaly_rows,
  100.0 * count(*) FILTER (WHERE coalesce(any_anomaly, FALSE)) / count(*) AS anomaly_rate_pct,
  count(online_model_forecast) AS online_forecasts, count(prophet_forecast) AS prophet_forecasts
FROM fact
"""

PUBLISH_STAR_SCHEMA_SQL = f"""
WITH {_FACT_CTE}
SELECT TRUE AS published, count(*) AS fact_rows, count(DISTINCT category) AS category_count,
  min(date) AS min_data_date, max(date) AS max_data_date,
  count(*) FILTER (WHERE coalesce(any_anomaly, FALSE)) AS anomaly_rows
FROM fact
"""
