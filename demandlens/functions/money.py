"""Money text to numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# First signed decimal number: sign, digits with an optional fraction, or a bare fraction.
NUMBER_PATTERN = r"[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)"


def parse_currency(c) -> Column:
    """Delete commas and read the first signed decimal number; none -> null.

    No locale, exponent or bracket rules: ``$1,234.50`` -> 1234.5,
    ``-$5`` -> 5 (the sign is not next to the digits), ``free`` -> null.
    """
    col = F.col(c) if isinstance(c, str) else c
    text = F.regexp_replace(col.cast("string"), ",", "")
    return F.nullif(F.regexp_extract(text, NUMBER_PATTERN, 0), F.lit("")).try_cast("double")
