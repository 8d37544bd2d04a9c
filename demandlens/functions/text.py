"""Text normalization for label fields (category, brand, gender, channel, ...)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space (tabs and no-break spaces included) plus the ASCII
# separator controls that Python's str.strip also removes.
_WS = r"[\s\x{1c}-\x{1f}]"
_EDGE_WS = rf"(?U)^{_WS}+|{_WS}+$"

# Title-cased spellings of missing values left in label fields after reading.
NULL_LABELS = ["", "Nan", "None", "<Na>", "<NA>"]

# Gender and audience vocabulary: key (lower-case, letters a-z only) -> label.
GENDER_LABELS = {
    "m": "Male", "male": "Male", "man": "Male", "men": "Male",
    "f": "Female", "female": "Female", "woman": "Female", "women": "Female",
    "kid": "Kids", "kids": "Kids", "child": "Kids", "children": "Kids",
    "boy": "Kids", "boys": "Kids", "girl": "Kids", "girls": "Kids",
    "boysgirls": "Kids",
    "unisex": "Unisex", "mixed": "Unisex", "menwomen": "Unisex",
}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(_col(c), _EDGE_WS, "")


def trim_to_null(c) -> Column:
    """Strip white space; an empty result becomes null."""
    return F.nullif(strip_ws(c), F.lit(""))


def title_case(c) -> Column:
    """Capitalize each maximal run of letters, lower-casing the rest of the run.

    Characters that are not letters are kept and split runs, so ``3d tv``
    gives ``3D Tv`` and ``men's`` gives ``Men'S`` (unlike ``initcap``, which
    only splits on spaces).
    """
    parts = F.regexp_extract_all(_col(c), F.lit(r"(\p{L}+|\P{L}+)"), 1)
    cased = F.transform(
        parts,
        lambda p: F.when(
            p.rlike(r"^\p{L}"),
            F.concat(F.upper(F.substring(p, 1, 1)), F.lower(F.substring(p, 2, 1 << 30))),
        ).otherwise(p),
    )
    return F.array_join(cased, "")


def normalize_label(c) -> Column:
    """Strip and title-case a free-text label; leftover null spellings become null."""
    t = title_case(strip_ws(c))
    return F.when(t.isin(NULL_LABELS), F.lit(None).cast("string")).otherwise(t)


def gender_key(c) -> Column:
    return F.regexp_replace(F.lower(_col(c)), r"[^a-z]", "")


def normalize_gender(c) -> Column:
    """Map gender/audience spellings to Male, Female, Kids or Unisex.

    The key ignores case and every character outside a-z; other values are
    stripped and title-cased.
    """
    key = gender_key(c)
    mapped = F.lit(None).cast("string")
    for label in ("Male", "Female", "Kids", "Unisex"):
        keys = [k for k, v in GENDER_LABELS.items() if v == label]
        mapped = F.when(key.isin(keys), F.lit(label)).otherwise(mapped)
    return F.when(_col(c).isNull(), F.lit(None).cast("string")).otherwise(
        F.coalesce(mapped, title_case(strip_ws(c))))


def normalize_country(c) -> Column:
    """Short codes (2-3 ASCII letters) upper-case, names title-case; empty -> null."""
    v = trim_to_null(c)
    return F.when(v.rlike(r"^[A-Za-z]{2,3}$"), F.upper(v)).otherwise(title_case(v))


def normalize_channel(c) -> Column:
    """Separators to single spaces, trimmed, title-cased; empty -> null."""
    v = F.regexp_replace(strip_ws(c), r"[^A-Za-z0-9]+", " ")
    v = F.nullif(F.trim(v), F.lit(""))
    return title_case(v)
