"""Scalar Column functions: text, money and date normalization.

All of them are built from JVM-side Spark expressions, so they run inside
whole-stage code generation and never call Python per row.
"""

from demandlens.functions.dates import date_parts, parse_sale_date
from demandlens.functions.money import parse_currency
from demandlens.functions.text import (
    normalize_channel,
    normalize_country,
    normalize_gender,
    normalize_label,
    strip_ws,
    title_case,
    trim_to_null,
)

__all__ = [
    "date_parts", "parse_sale_date", "parse_currency", "normalize_channel",
    "normalize_country", "normalize_gender", "normalize_label", "strip_ws",
    "title_case", "trim_to_null",
]
