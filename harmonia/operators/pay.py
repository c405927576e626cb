"""Pay bands predicted from the other answers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harmonia.functions.normalize import NORMALIZERS

#: Labels that tell no pay.
NOT_TOLD = ["Unknown", "Preferred not to disclose"]
#: Answers that narrow the comparison step by step, the most telling first.
STEPS = ["country", "experience_years", "occupation"]
#: Responses of the wider group that count as much as the narrower group's own.
WEIGHT = 500


def predict_pay_bands(responses: DataFrame, steps: list[str] = STEPS, weight: int = WEIGHT) -> DataFrame:
    """``response_no, year, known_band, predicted_band`` for every response.

    The prediction is the likeliest band among other responses of the same
    edition, country, experience and occupation.  Small groups say little, so
    each group's shares are mixed with those of the group one step wider, up to
    all responses.  A response's own pay is taken out of every group before, and
    never changes its prediction.  Groups are counted by aggregation; predictions
    are made once for each group and known band, then joined to the responses.
    """
    told = NORMALIZERS["annual_compensation_usd"](F.col("annual_compensation_usd"))
    labels = [F.coalesce(NORMALIZERS[c](F.col(c)) if c in NORMALIZERS else F.col(c), F.lit("")).alias(c) for c in steps]
    # '' stands for an answer that is missing, so that rows can be joined by their answers.
    rows = responses.select("response_no", "year", *labels, F.when(told.isin(NOT_TOLD), "").otherwise(told).alias("known"))
    keys = ["year", *steps]
    groups = rows.groupBy(*keys, "known").agg(F.count("*").alias("n"))

    def counted(depth: int) -> DataFrame:
        """Responses of each known band, and of all, in each group of the first ``depth`` keys; there are few bands."""
        by = keys[:depth]
        per_band = groups.filter("known <> ''").groupBy(*by, "known").agg(F.sum("n").alias("n"))
        return per_band.groupBy(*by).agg(F.map_from_entries(F.collect_list(F.struct("known", "n"))).alias(f"bands_{depth}"), F.sum("n").alias(f"all_{depth}"))

    own = (F.col("known") != "").cast("int")
    wide = groups.join(F.broadcast(counted(0)), how="left")
    for depth in range(1, len(keys) + 1):
        wide = wide.join(counted(depth), keys[:depth], "left")

    def others(depth: int, band: Column) -> Column:
        return F.coalesce(F.try_element_at(f"bands_{depth}", band), F.lit(0)) - (band == F.col("known")).cast("int")

    def share(band: Column) -> Column:
        mixed = others(0, band) / (F.col("all_0") - own)
        for depth in range(1, len(keys) + 1):
            mixed = (others(depth, band) + weight * mixed) / (F.coalesce(f"all_{depth}", F.lit(0)) - own + weight)
        return mixed

    possible = F.filter(F.map_keys("bands_0"), lambda band: others(0, band) > 0)
    best = F.array_max(F.transform(possible, lambda band: F.struct(share(band).alias("share"), band.alias("band"))))["band"]
    return rows.join(wide.select(*keys, "known", best.alias("predicted_band")), [*keys, "known"]).select(
        "response_no", "year", F.nullif("known", F.lit("")).alias("known_band"), "predicted_band"
    )
