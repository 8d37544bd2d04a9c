"""Marked rows: one bit per row, small enough to go to the rows.

A rule that compares rows with each other, such as "keep the first row of each
ID", needs a few columns to decide. Moving only these, and sending the verdict
back as bitmaps, leaves the whole rows where they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandlens.session import cut_lineage

#: Column with a saved row's own number.
NUMBER = "_number"
#: Numbers in one bitmap of 4 KB, the size of Spark's bitmap functions, and their power of two.
SHIFT = 15
BITS = 1 << SHIFT
#: Bitmaps that every executor may hold whole: 100 MB, or 800 million rows.
MOST = 25_000


def number_rows(df: DataFrame) -> DataFrame:
    """``df``, saved with a number for each row; as it is when it has them."""
    return df if NUMBER in df.columns else cut_lineage(df.withColumn(NUMBER, F.monotonically_increasing_id()))


def bitmaps(df: DataFrame, number: str | Column = NUMBER) -> DataFrame:
    """The numbers that occur in ``df``, as saved bitmaps of ``BITS`` numbers each."""
    number = F.col(number) if isinstance(number, str) else number
    places = df.select(F.shiftright(number, SHIFT).alias("_block"), F.pmod(number, F.lit(BITS)).alias("_place"))
    # Bitmaps are made where all numbers of a block meet, since half-made ones are no smaller than whole ones.
    return cut_lineage(places.repartition("_block").groupBy("_block").agg(F.bitmap_construct_agg("_place").alias("_bits")))


def mark(df: DataFrame, marked: DataFrame, name: str, number: str | Column = NUMBER, most: int = MOST) -> DataFrame:
    """``df`` with the column ``name``: whether the row's number is in the bitmaps ``marked``.

    Beyond ``most`` bitmaps the rows are joined with them instead of each executor holding all.
    """
    number = F.col(number) if isinstance(number, str) else number
    place = F.pmod(number, F.lit(BITS))
    byte = F.conv(F.hex(F.substring("_bits", (F.shiftright(place, 3) + 1).cast("int"), F.lit(1))), 16, 10).cast("long")
    if marked.count() <= most:
        marked = F.broadcast(marked)
    found = df.withColumn("_block", F.shiftright(number, SHIFT)).join(marked, "_block", "left")
    return found.withColumn(name, F.coalesce(F.getbit(byte, (place % 8).cast("int")) == 1, F.lit(False))).select(*df.columns, name)
