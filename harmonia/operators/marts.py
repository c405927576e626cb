"""The respondent fact table and the yearly language marts.

The fact is one projection over the numbered responses: every normalised
attribute is a Column expression of the same row, so no join is needed.
The marts aggregate the flags per edition first (nineteen ``count_if`` in
one pass, with map-side partial aggregation) and unpivot the tiny result,
instead of unpivoting every response into nineteen rows before counting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harmonia.functions.languages import (
    LANGUAGES,
    USED_PREFIX,
    WANTED_PREFIX,
    language_mask,
    mask_flags,
    standardize_list,
)
from harmonia.functions.normalize import NORMALIZERS
from harmonia.operators.frames import filter_years, unpivot_flags
from harmonia.operators.identity import with_respondent_ids

USED_SOURCE = "prog_language_proficient_in"
WANTED_SOURCE = "prog_language_desired"

FACT_COPIED = ["experience_years", "tech_own", "prog_language_desired", "prog_language_proficient_in"]
FACT_NORMALISED = ["age", "country", "sex", "education", "occupation", "annual_compensation_usd",
                   "job_satisfaction", "os_used"]


def standardized_lists(df: DataFrame, keep: list[str], corrected: bool = False,
                       replace: dict[str, Column] | None = None) -> DataFrame:
    """Project ``keep`` plus the standardised language lists and the masks of the languages they name.

    The masks are their own projection so that each list is split and
    scanned once per row and the nineteen flags of a list are bit tests.
    Columns in ``replace`` are worked out in that projection too: Spark cuts its
    code into small methods, while long rules next to the flags would make one
    method that the JVM only interprets.
    """
    return df.select(
        *keep,
        standardize_list(F.col(USED_SOURCE)).alias("used_std"),
        standardize_list(F.col(WANTED_SOURCE)).alias("desired_std"),
    ).withColumns({
        "_used_mask": language_mask(F.col("used_std"), corrected),
        "_desired_mask": language_mask(F.col("desired_std"), corrected),
        **(replace or {}),
    })


def used_flags(std: DataFrame, corrected: bool = False) -> list[Column]:
    return mask_flags("_used_mask", USED_PREFIX, corrected)


def wanted_flags(std: DataFrame, corrected: bool = False) -> list[Column]:
    return mask_flags("_desired_mask", WANTED_PREFIX, corrected)


def language_flags(responses: DataFrame, which: str, keep: list[str], corrected: bool = False) -> DataFrame:
    """Nineteen used (``which='used'``) or wanted flags per response, next to ``keep``."""
    std = standardized_lists(responses, keep, corrected)
    flags = used_flags(std, corrected) if which == "used" else wanted_flags(std, corrected)
    return std.select(*keep, *flags)


def survey_fact(responses: DataFrame, corrected: bool = False) -> DataFrame:
    """Respondent-level fact: ids, copied answers, normalised answers and 38 flags."""
    return fact_of_numbered(with_respondent_ids(responses), corrected)


def fact_of_numbered(ided: DataFrame, corrected: bool = False) -> DataFrame:
    """The fact as one projection of responses that have their respondent ids."""
    keep = ["respondent_id", "year", *FACT_COPIED, *FACT_NORMALISED]
    std = standardized_lists(ided, keep, corrected, {c: NORMALIZERS[c](F.col(c)) for c in FACT_NORMALISED})
    return std.select(
        "respondent_id",
        F.col("year").cast("bigint").alias("year"),
        *FACT_COPIED,
        *FACT_NORMALISED,
        *used_flags(std, corrected),
        *wanted_flags(std, corrected),
    )


def language_flags_long(fact: DataFrame) -> DataFrame:
    """Nineteen rows per fact row: year, respondent id, language label and its used flag."""
    return unpivot_flags(fact, ["year", "respondent_id"], USED_PREFIX).select(
        F.col("year").cast("bigint").alias("year"), "respondent_id", "language",
        F.col("col_resp").cast("bigint").alias("col_resp"),
    )


def count_flags_per_group(flags: DataFrame, groups: list[str], prefix: str, extra: list[Column] = ()) -> DataFrame:
    aggs = [F.expr(f"count_if(`{prefix}{lang.suffix}` = 1)").alias(lang.label) for lang in LANGUAGES]
    return flags.groupBy(*groups).agg(*extra, *aggs)


def long_counts(wide: DataFrame, ids: list[str], value_col: str) -> DataFrame:
    return wide.unpivot(ids, [lang.label for lang in LANGUAGES], "language", value_col)


def language_totals(responses: DataFrame, which: str, total_col: str, corrected: bool = False) -> DataFrame:
    """Per edition 2011-2024 and language: responses whose flag is 1 (zero counts kept)."""
    std = standardized_lists(filter_years(responses), ["year"], corrected)
    return totals_of_masks(std, which, total_col, corrected)


def totals_of_masks(std: DataFrame, which: str, total_col: str, corrected: bool = False) -> DataFrame:
    """:func:`language_totals` of rows that have their ``year`` and the masks of :func:`standardized_lists`."""
    prefix = USED_PREFIX if which == "used" else WANTED_PREFIX
    flags = used_flags(std, corrected) if which == "used" else wanted_flags(std, corrected)
    wide = count_flags_per_group(std.select("year", *flags), ["year"], prefix)
    return long_counts(wide, ["year"], total_col).select(
        F.col("year").cast("bigint").alias("year"), "language", F.col(total_col).cast("bigint").alias(total_col)
    )


def order_mart(mart: DataFrame, total_col: str) -> DataFrame:
    """Year ascending, count descending, label ascending."""
    return mart.orderBy(F.col("year").asc(), F.col(total_col).desc(), F.col("language").asc())


def languages_used_per_year(responses: DataFrame) -> DataFrame:
    """Respondents per edition who use each of the nineteen languages."""
    return order_mart(language_totals(responses, "used", "total_user"), "total_user")


def languages_wanted_per_year(responses: DataFrame) -> DataFrame:
    """Respondents per edition who want to use each of the nineteen languages."""
    return order_mart(language_totals(responses, "wanted", "total_interested"), "total_interested")
