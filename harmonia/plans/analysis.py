"""Profiling and analysis jobs over the yearly answer tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from harmonia.operators import analytics as A
from harmonia.operators import marts, profiling
from harmonia.operators.frames import filter_years
from harmonia.operators.pay import predict_pay_bands
from harmonia.operators.technologies import technologies_per_year
from harmonia.operators.unrecognised import unrecognised_answers
from harmonia.plans.models import responses
from harmonia.schema import CANONICAL_COLUMNS


def answer_value_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequency of every answer value per edition and column."""
    return profiling.answer_value_counts(responses(spark, tables_dir))


def respondents_per_year_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per edition and the overall total."""
    return profiling.respondents_per_year(responses(spark, tables_dir))


def missing_answer_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL and 'NA' answers per edition and column."""
    return profiling.missing_answer_counts(responses(spark, tables_dir))


def top_answers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Twenty most frequent values per edition and column."""
    return profiling.top_answers(responses(spark, tables_dir))


def approx_distinct_answers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct answers per edition and column."""
    return profiling.approx_distinct_answers(responses(spark, tables_dir))


def preview_year_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First twenty responses of each edition."""
    return profiling.preview_year_rows(responses(spark, tables_dir))


def respondents_by_country_year_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Respondents per normalised country and edition with their rank."""
    return A.respondents_by_country_year(responses(spark, tables_dir))


def os_share_per_year_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each operating-system family per edition."""
    return A.mix_per_year(responses(spark, tables_dir), "os_used")


def education_mix_per_year_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each education label per edition."""
    return A.mix_per_year(responses(spark, tables_dir), "education")


def occupation_mix_per_year_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each occupation family per edition."""
    return A.mix_per_year(responses(spark, tables_dir), "occupation")


def satisfaction_by_occupation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Satisfaction against occupation family per edition."""
    return A.cross_tab(responses(spark, tables_dir), ["occupation", "job_satisfaction"])


def pay_band_mix_by_sex_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pay bands per sex and edition, with the share within sex."""
    counts = A.cross_tab(responses(spark, tables_dir), ["sex", "annual_compensation_usd"])
    return A.with_share(counts, ["year", "sex"])


def pay_band_mix_by_country_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pay bands per country and edition."""
    return A.cross_tab(responses(spark, tables_dir), ["country", "annual_compensation_usd"])


def pay_band_by_experience_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pay bands per stored experience band and edition."""
    return A.cross_tab(responses(spark, tables_dir), ["annual_compensation_usd"], ["experience_years"]).select(
        "year", "experience_years", "annual_compensation_usd", "responses")


def pay_gap_by_sex_and_experience_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pay bands by sex at equal experience, per edition."""
    return A.pay_gap(responses(spark, tables_dir)).select(
        "year", "experience_years", "sex", "annual_compensation_usd", "responses", "share")


def pay_band_mix_by_language_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pay bands among the users of each language, per edition."""
    return A.pay_mix_by_language(responses(spark, tables_dir))


def language_users_by_country_year_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users of each language per country and edition."""
    return A.language_users_by_country_year(responses(spark, tables_dir))


def top_languages_by_country_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three most used languages per country and edition."""
    return A.top_languages_by_country(responses(spark, tables_dir))


def language_cooccurrence_per_year_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Respondents using both languages of each pair, per edition."""
    return A.language_cooccurrence_per_year(responses(spark, tables_dir))


def wanted_vs_used_gap_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wanted against used counts per language and edition."""
    return A.wanted_vs_used_gap(responses(spark, tables_dir))


def _totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.language_totals(responses(spark, tables_dir), "used", "total_user")


def language_rank_per_year_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Languages ranked by users within each edition."""
    return A.language_rank_per_year(_totals(spark, tables_dir))


def language_share_per_year_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of respondents using each language per edition."""
    return A.language_share_per_year(responses(spark, tables_dir))


def language_growth_year_over_year_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users against the previous edition per language."""
    return A.language_growth_year_over_year(_totals(spark, tables_dir))


def forecast_language_share_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Linear trend of each language's share projected to the next edition."""
    shares = A.language_share_per_year(responses(spark, tables_dir)).select("year", "language", "share")
    return A.forecast_language_share(shares)




def repeated_submissions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Responses repeating the previous response of the same edition (duplicate submissions)."""
    return profiling.repeated_submissions(responses(spark, tables_dir))


def deduplicated_language_users_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The yearly language-users mart with repeated submissions left out (each submission counted once).

    The languages of a list are found before the responses are compared, so its text need not be shuffled.
    """
    masked = marts.standardized_lists(filter_years(responses(spark, tables_dir)), ["response_no", *CANONICAL_COLUMNS])
    firsts = profiling.first_submissions(masked, ["_used_mask"])
    return marts.order_mart(marts.totals_of_masks(firsts, "used", "total_user"), "total_user")


def emerging_technologies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users, share and change of share of everything listed as used, per edition."""
    return technologies_per_year(responses(spark, tables_dir))


def unrecognised_answers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored answers that no normalisation rule recognises, with their number of responses."""
    return unrecognised_answers(responses(spark, tables_dir))


def predict_pay_band_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Known pay band of every response and the one predicted from its other answers."""
    return predict_pay_bands(responses(spark, tables_dir))
