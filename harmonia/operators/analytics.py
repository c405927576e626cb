"""Analyses over the normalised answers: mixes, cross-tabs and language trends.

Every analysis aggregates first (partial aggregation on each task, so a hot
country or edition only costs one partial row per task) and runs windows
or joins on the aggregated rows only.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from harmonia.functions.languages import LANGUAGES, USED_PREFIX, WANTED_PREFIX
from harmonia.functions.normalize import NORMALIZERS
from harmonia.operators import marts
from harmonia.operators.frames import filter_years
from harmonia.operators.topk import top_k_per_group


def normalised(responses: DataFrame, columns: list[str]) -> DataFrame:
    """``year`` plus the named answer columns, each through its normaliser."""
    return responses.select("year", *[NORMALIZERS[c](F.col(c)).alias(c) for c in columns])


def count_by(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("responses"))


def with_share(counts: DataFrame, within: list[str]) -> DataFrame:
    """Add ``share``: responses over the total responses of the same ``within`` group."""
    total = F.sum("responses").over(Window.partitionBy(*within))
    return counts.withColumn("share", (F.col("responses") / total).cast("double"))


def mix_per_year(responses: DataFrame, column: str) -> DataFrame:
    """Share of each normalised label of ``column`` within each edition."""
    return with_share(count_by(normalised(responses, [column]), ["year", column]), ["year"])


def cross_tab(responses: DataFrame, normalised_cols: list[str], raw_cols: list[str] = ()) -> DataFrame:
    """Rows per edition and combination of normalised (and raw) answers."""
    df = responses.select(
        "year", *raw_cols, *[NORMALIZERS[c](F.col(c)).alias(c) for c in normalised_cols]
    )
    return count_by(df, ["year", *raw_cols, *normalised_cols])


def respondents_by_country_year(responses: DataFrame) -> DataFrame:
    """Respondents per normalised country and edition, ranked within the edition."""
    counts = count_by(normalised(responses, ["country"]), ["year", "country"])
    rank = F.rank().over(Window.partitionBy("year").orderBy(F.col("responses").desc()))
    return counts.withColumn("rank", rank.cast("int"))


def _label_columns() -> list[str]:
    return [lang.label for lang in LANGUAGES]


def language_users_by_country_year(responses: DataFrame) -> DataFrame:
    """Users of each language per normalised country and edition; zero counts dropped."""
    base = responses.select(
        "year", NORMALIZERS["country"](F.col("country")).alias("country"), marts.USED_SOURCE, marts.WANTED_SOURCE
    )
    flags = marts.language_flags(base, "used", ["year", "country"])
    wide = flags.groupBy("year", "country").agg(
        *[F.count_if(F.col(USED_PREFIX + lang.suffix) == 1).alias(lang.label) for lang in LANGUAGES]
    )
    long = wide.unpivot(["year", "country"], _label_columns(), "language", "users")
    return long.filter(F.col("users") > 0)


def pay_gap(responses: DataFrame) -> DataFrame:
    """Pay bands of each normalised sex within each stored experience band and edition, with their shares."""
    counts = cross_tab(responses, ["sex", "annual_compensation_usd"], ["experience_years"])
    return with_share(counts, ["year", "experience_years", "sex"])


def pay_mix_by_language(responses: DataFrame) -> DataFrame:
    """Pay bands among the users of each language per edition, with their shares; a response counts for each language."""
    pay = "annual_compensation_usd"
    base = responses.select("year", NORMALIZERS[pay](F.col(pay)).alias(pay), marts.USED_SOURCE, marts.WANTED_SOURCE)
    flags = marts.language_flags(base, "used", ["year", pay])
    wide = flags.groupBy("year", pay).agg(
        *[F.count_if(F.col(USED_PREFIX + lang.suffix) == 1).alias(lang.label) for lang in LANGUAGES]
    )
    counts = wide.unpivot(["year", pay], _label_columns(), "language", "responses").filter("responses > 0")
    return with_share(counts, ["year", "language"]).select("year", "language", pay, "responses", "share")


def top_languages_by_country(responses: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most used languages per country and edition (ties by label)."""
    users = language_users_by_country_year(responses).filter(F.col("country").isNotNull())
    ranked = top_k_per_group(
        users, ["year", "country"], [F.col("users").desc(), F.col("language").asc()], k, spread=["language"]
    )
    return ranked.select("year", "country", F.col("rank").cast("int").alias("rank"), "language", "users")


def language_pairs() -> list[tuple[str, str, str, str]]:
    """Unordered pairs of tracked languages as (label_a, label_b, suffix_a, suffix_b), label_a < label_b."""
    ordered = sorted(LANGUAGES, key=lambda lang: lang.label.encode("utf-8"))
    return [(a.label, b.label, a.suffix, b.suffix) for a, b in combinations(ordered, 2)]


def language_cooccurrence_per_year(responses: DataFrame) -> DataFrame:
    """Respondents per edition who use both languages of a pair; only pairs above zero.

    Each response is reduced to the bit mask of languages it uses; responses
    are counted per (edition, mask) with partial aggregation, and only the
    distinct masks are expanded into their language pairs.  No response is
    ever expanded into pairs, so the cost does not grow with list length.
    """
    std = marts.standardized_lists(responses, ["year"])
    used = F.greatest(F.col("_used_mask"), F.lit(0).cast("bigint"))
    masks = std.select("year", used.alias("mask")).groupBy("year", "mask").agg(F.count(F.lit(1)).alias("n"))
    index = {lang.suffix: i for i, lang in enumerate(LANGUAGES)}
    pairs = F.array(*[
        F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"),
                 F.lit((1 << index[sa]) | (1 << index[sb])).cast("bigint").alias("bits"))
        for a, b, sa, sb in language_pairs()
    ])
    both = F.filter(pairs, lambda p: F.col("mask").bitwiseAND(p["bits"]) == p["bits"])
    exploded = masks.select("year", "n", F.explode(both).alias("p"))
    return exploded.groupBy("year", F.col("p.a").alias("language_a"), F.col("p.b").alias("language_b")).agg(
        F.sum("n").cast("bigint").alias("both"))


def language_counts_both(responses: DataFrame) -> DataFrame:
    """Per edition 2011-2024 and language: users, interested and all respondents, in one pass."""
    std = marts.standardized_lists(filter_years(responses), ["year"])
    flags = std.select("year", *marts.used_flags(std), *marts.wanted_flags(std))
    per_lang = [
        F.struct(
            F.count_if(F.col(USED_PREFIX + lang.suffix) == 1).alias("users"),
            F.count_if(F.col(WANTED_PREFIX + lang.suffix) == 1).alias("interested"),
        ).alias(lang.label)
        for lang in LANGUAGES
    ]
    wide = flags.groupBy("year").agg(F.count(F.lit(1)).alias("respondents"), *per_lang)
    long = wide.unpivot(["year", "respondents"], _label_columns(), "language", "c")
    return long.select(
        F.col("year").cast("bigint").alias("year"), "language", "respondents",
        F.col("c.users").alias("users"), F.col("c.interested").alias("interested"),
    )


def wanted_vs_used_gap(responses: DataFrame) -> DataFrame:
    """Wanted minus used count per language and edition."""
    counts = language_counts_both(responses)
    return counts.select(
        "year", "language", "users", "interested", (F.col("interested") - F.col("users")).alias("gap")
    )


def language_rank_per_year(totals: DataFrame) -> DataFrame:
    """Rank languages by users within each edition; ties share a rank."""
    rank = F.rank().over(Window.partitionBy("year").orderBy(F.col("total_user").desc()))
    return totals.withColumn("rank", rank.cast("int"))


def language_share_per_year(responses: DataFrame) -> DataFrame:
    """Share of each edition's respondents who use each language."""
    flags = marts.language_flags(filter_years(responses), "used", ["year"])
    respondents = F.count(F.lit(1)).alias("respondents")
    wide = marts.count_flags_per_group(flags, ["year"], USED_PREFIX, [respondents])
    counts = marts.long_counts(wide, ["year", "respondents"], "total_user")
    return counts.select(
        F.col("year").cast("bigint").alias("year"), "language", "respondents", "total_user",
        (F.col("total_user") / F.col("respondents")).cast("double").alias("share"),
    )


def language_growth_year_over_year(totals: DataFrame) -> DataFrame:
    """Users against the previous edition, for editions whose previous edition is present."""
    prev = totals.select(
        (F.col("year") + 1).alias("year"), "language", F.col("total_user").alias("prev_users")
    )
    joined = totals.withColumnRenamed("total_user", "users").join(prev, ["year", "language"])
    change = F.col("users") - F.col("prev_users")
    return joined.select(
        "year", "language", "users", "prev_users", change.alias("change"),
        F.when(F.col("prev_users") != 0, change / F.col("prev_users")).cast("double").alias("growth"),
    )


def forecast_language_share(shares: DataFrame) -> DataFrame:
    """Least-squares line of each language's yearly share, projected to the next edition."""
    x = F.col("year").cast("double")
    fit = shares.groupBy("language").agg(
        F.count(F.lit(1)).cast("int").alias("points"),
        F.regr_slope(F.col("share"), x).alias("_slope"),
        F.regr_intercept(F.col("share"), x).alias("_intercept"),
        F.max("year").alias("_last"),
    )
    enough = F.col("points") >= 2
    slope = F.when(enough, F.col("_slope"))
    intercept = F.when(enough, F.col("_intercept"))
    return fit.select(
        "language", "points", slope.alias("slope"), intercept.alias("intercept"),
        (intercept + slope * (F.col("_last") + 1).cast("double")).alias("forecast"),
    )
