"""Exact medians of whole numbers, without sorting a group in one place.

The middle value is found digit by digit.  A 64-bit number has four digits of 16
bits; for each, a group's values are counted by digit, which gives at most 65,536
counts, and the digit that holds the wanted place is kept.  So no task sees more of
a group than those counts, however large the group is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DIGIT_BITS = 16


def exact_medians(counts: DataFrame, groups: list[str], value: str, copies: str) -> DataFrame:
    """``groups, responses, median`` from rows that tell how many ``copies`` of a BIGINT ``value`` a group has.

    The median of an even number of values is the mean of the two middle ones.
    ``counts`` is read four times; store it first if it is costly to compute.
    """
    sizes = counts.groupBy(*groups).agg(F.sum(copies).alias("responses"))
    middle = F.array_distinct(F.array(F.floor((F.col("responses") + 1) / 2), F.floor(F.col("responses") / 2) + 1))
    found = sizes.select(*groups, F.explode(middle).alias("place")).withColumns({"left": F.col("place"), "begin": F.lit(None).cast("bigint")})
    for shift in range(64 - DIGIT_BITS, -1, -DIGIT_BITS):
        near = counts.join(found, groups)
        if shift < 64 - DIGIT_BITS:
            near = near.filter(F.shiftright(value, shift + DIGIT_BITS) == F.col("begin"))
        digits = near.groupBy(*groups, "place", "left", F.shiftright(value, shift).alias("digit")).agg(F.sum(copies).alias("n"))
        up_to = F.sum("n").over(Window.partitionBy(*groups, "place").orderBy("digit"))
        found = digits.withColumn("up_to", up_to).filter("up_to >= left and up_to - n < left").select(
            *groups, "place", (F.col("left") - F.col("up_to") + F.col("n")).alias("left"), F.col("digit").alias("begin")
        )
    return found.groupBy(*groups).agg(F.avg("begin").alias("median")).join(sizes, groups)
