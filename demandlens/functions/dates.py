"""Mixed-layout sale dates to local timestamps, and date parts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from demandlens.functions.text import strip_ws

# Optional time of day after a date: HH:MM or HH:MM:SS.
_TIME = r"(?:[ T]+([0-9]{1,2}):([0-9]{2})(?::([0-9]{2}))?)?"

# 2024-03-04, 2024/3/4 10:00 ... : year first.
YEAR_FIRST = r"^([0-9]{4})[^0-9]+([0-9]{1,2})[^0-9]+([0-9]{1,2})" + _TIME + "$"
# 03/04/2024, 3-4-2024, 3.4.2024 ... : day first, month first as a fallback.
DAY_FIRST = r"^([0-9]{1,2})[/.-]([0-9]{1,2})[/.-]([0-9]{4})" + _TIME + "$"
# 20240304
COMPACT = r"^([0-9]{4})([0-9]{2})([0-9]{2})" + _TIME + "$"
# Jan 5, 2024 / January 5 2024
MONTH_NAME_FIRST = r"^([A-Za-z]+)\.? +([0-9]{1,2}),? +([0-9]{4})" + _TIME + "$"
# 5 Jan 2024 / 5 January, 2024
DAY_MONTH_NAME = r"^([0-9]{1,2}) +([A-Za-z]+)\.?,? +([0-9]{4})" + _TIME + "$"

# English month names and abbreviations, lower-case, in calendar order.
MONTH_NAMES = [
    ("jan", "january"), ("feb", "february"), ("mar", "march"), ("apr", "april"),
    ("may", "may"), ("jun", "june"), ("jul", "july"), ("aug", "august"),
    ("sep", "september"), ("oct", "october"), ("nov", "november"), ("dec", "december"),
]


def _month_number(name: Column) -> Column:
    low = F.lower(name)
    out = F.lit(None).cast("int")
    for i, (abbr, full) in enumerate(MONTH_NAMES, start=1):
        names = [abbr, full] + (["sept"] if abbr == "sep" else [])
        out = F.when(low.isin(names), F.lit(i)).otherwise(out)
    return out


def _ts(y, m, d, hh, mi, ss) -> Column:
    def part(x):
        return F.coalesce(F.nullif(x, F.lit("")).cast("int"), F.lit(0))
    return F.try_make_timestamp_ntz(
        y.cast("int"), m.cast("int"), d.cast("int"), part(hh), part(mi),
        part(ss).cast("decimal(8,6)"))


def _grp(v: Column, pattern: str, i: int) -> Column:
    return F.regexp_extract(v, pattern, i)


def parse_sale_date(c) -> Column:
    """Parse a sale date written in one of the supported layouts.

    Year-first when the text starts with a four-digit year; other numeric
    day/month/year texts are day-first, falling back to month-first when the
    day-first reading is no valid date (``01/13/2024`` is 13 January);
    ``YYYYMMDD`` and English month-name forms parse too. Anything else,
    including impossible dates such as ``31/02/2024``, is null.
    """
    v = strip_ws(c)
    yf = _ts(*(_grp(v, YEAR_FIRST, i) for i in range(1, 7)))
    df_day = _ts(_grp(v, DAY_FIRST, 3), _grp(v, DAY_FIRST, 2), _grp(v, DAY_FIRST, 1),
                 *(_grp(v, DAY_FIRST, i) for i in range(4, 7)))
    df_month = _ts(_grp(v, DAY_FIRST, 3), _grp(v, DAY_FIRST, 1), _grp(v, DAY_FIRST, 2),
                   *(_grp(v, DAY_FIRST, i) for i in range(4, 7)))
    compact = _ts(*(_grp(v, COMPACT, i) for i in range(1, 7)))
    named = _ts(_grp(v, MONTH_NAME_FIRST, 3), _month_number(_grp(v, MONTH_NAME_FIRST, 1)),
                _grp(v, MONTH_NAME_FIRST, 2), *(_grp(v, MONTH_NAME_FIRST, i) for i in range(4, 7)))
    day_named = _ts(_grp(v, DAY_MONTH_NAME, 3), _month_number(_grp(v, DAY_MONTH_NAME, 2)),
                    _grp(v, DAY_MONTH_NAME, 1), *(_grp(v, DAY_MONTH_NAME, i) for i in range(4, 7)))
    return (F.when(v.rlike(YEAR_FIRST), yf)
            .when(v.rlike(DAY_FIRST), F.coalesce(df_day, df_month))
            .when(v.rlike(COMPACT), compact)
            .when(v.rlike(MONTH_NAME_FIRST), named)
            .when(v.rlike(DAY_MONTH_NAME), day_named))


def date_parts(ts) -> dict[str, Column]:
    """Year, month, day of month and English day name of a timestamp."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return {
        "transaction_year": F.year(t),
        "transaction_month": F.month(t),
        "transaction_day": F.dayofmonth(t),
        "transaction_day_name": F.date_format(t, "EEEE"),
    }
