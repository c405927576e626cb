"""Everything that respondents list as used, and how it spreads from edition to edition."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from harmonia.functions.languages import standardize_list
from harmonia.operators.marts import USED_SOURCE

#: Answers that stand for a missing list, lower-cased.
NO_LIST = ["na", "n/a", "null", "unknown"]


def technologies_per_year(responses: DataFrame) -> DataFrame:
    """``year, technology, users, share, first_year, share_change`` for every item that anyone lists as used.

    A response counts once for an item, however often it lists it.  ``share``
    is taken of all responses of the edition; ``share_change`` compares it with
    the edition of the year before and is NULL where there is none.  Items are
    counted per edition first, so all that follows works on those counts.
    """
    answered = F.lower(F.regexp_replace(USED_SOURCE, r"(?U)^\s+|\s+\z", ""))
    listed = F.when(~answered.isin(NO_LIST), standardize_list(F.col(USED_SOURCE)))
    items = F.array_distinct(F.transform(F.split(listed, ";"), lambda x: F.trim(x)))
    counts = responses.select("year", F.explode(F.filter(items, lambda x: x != "")).alias("technology")).groupBy("year", "technology").agg(
        F.count("*").alias("users")
    )
    totals = responses.groupBy("year").agg(F.count("*").alias("responses"))
    before = totals.select((F.col("year") + 1).alias("year"), F.lit(True).alias("has_before"))
    shares = counts.join(totals, "year").join(before, "year", "left").withColumn("share", F.col("users") / F.col("responses"))

    # An item has at most one row for each edition.
    history = Window.partitionBy("technology").orderBy("year")
    last = F.when(F.lag("year").over(history) == F.col("year") - 1, F.lag("share").over(history))
    return shares.select(
        "year", "technology", "users", "share", F.first("year").over(history).alias("first_year"),
        F.when(F.col("has_before"), F.col("share") - F.coalesce(last, F.lit(0.0))).alias("share_change"),
    )
