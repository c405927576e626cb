"""Jobs over the yearly answer tables (``year_responses``).

Covers the respondent ids, the unified table, the normalised attributes,
the fact table, the language marts and the daily model rebuild.
"""

from __future__ import annotations

import hashlib
import logging
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harmonia.functions import normalize as N
from harmonia.functions.alternative import alt_age, alt_compensation, alt_satisfaction
from harmonia.functions.languages import USED_PREFIX, WANTED_PREFIX, used_flag_names, wanted_flag_names
from harmonia.operators import marts
from harmonia.operators.frames import filter_years, unified_responses
from harmonia.operators.identity import with_respondent_ids
from harmonia.schema import CANONICAL_COLUMNS, FIRST_YEAR, LAST_YEAR
from harmonia.sources.tables import (
    deal_in_order,
    load_table,
    new_root,
    output_root,
    publish,
    table_path,
    write_partitioned,
    write_table,
)

log = logging.getLogger(__name__)

RESPONSES = "year_responses"


def responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, RESPONSES)


# --- ids and union ------------------------------------------------------------

def respondent_ids_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every response with its position ``n`` in its edition and its respondent id."""
    df = responses(spark, tables_dir).select("response_no", "year")
    return with_respondent_ids(df).select("response_no", "year", "n", "respondent_id")


def unified_responses_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All editions 2011-2024 in one table with respondent id and the year as text."""
    return unified_responses(filter_years(responses(spark, tables_dir)))


# --- normalised attributes --------------------------------------------------

def _per_row(spark: SparkSession, tables_dir: str, column: str, fn) -> DataFrame:
    df = responses(spark, tables_dir)
    return df.select("response_no", "year", fn(F.col(column)).alias(column))


def normalize_age_job(spark, tables_dir):
    """Age merged into six bands."""
    return _per_row(spark, tables_dir, "age", N.normalize_age)


def normalize_country_job(spark, tables_dir):
    """Country aliases merged; NA spellings to NULL."""
    return _per_row(spark, tables_dir, "country", N.normalize_country)


def normalize_sex_job(spark, tables_dir):
    """Gender reduced to five labels."""
    return _per_row(spark, tables_dir, "sex", N.normalize_sex)


def normalize_education_job(spark, tables_dir):
    """Education classified into eleven labels."""
    return _per_row(spark, tables_dir, "education", N.normalize_education)


def normalize_occupation_job(spark, tables_dir):
    """Occupation classified into role families."""
    return _per_row(spark, tables_dir, "occupation", N.normalize_occupation)


def normalize_compensation_job(spark, tables_dir):
    """Pay labels merged into 20,000-wide bands."""
    return _per_row(spark, tables_dir, "annual_compensation_usd", N.normalize_compensation)


def normalize_satisfaction_job(spark, tables_dir):
    """Satisfaction mapped to five levels and three other labels."""
    return _per_row(spark, tables_dir, "job_satisfaction", N.normalize_satisfaction)


def normalize_os_job(spark, tables_dir):
    """Operating system reduced to three families and three other labels."""
    return _per_row(spark, tables_dir, "os_used", N.normalize_os)


def sex_from_free_text_job(spark, tables_dir):
    """Gender text classified into seven labels."""
    return _per_row(spark, tables_dir, "sex", N.sex_from_free_text)


def alt_age_job(spark, tables_dir):
    """Alternative age bands."""
    return _per_row(spark, tables_dir, "age", alt_age)


def alt_satisfaction_job(spark, tables_dir):
    """Alternative satisfaction scale."""
    return _per_row(spark, tables_dir, "job_satisfaction", alt_satisfaction)


def alt_compensation_job(spark, tables_dir):
    """Alternative pay labels in thousands."""
    return _per_row(spark, tables_dir, "annual_compensation_usd", alt_compensation)


# --- language lists and flags -------------------------------------------------

def standardize_language_lists_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standardised used and wanted language lists per response."""
    std = marts.standardized_lists(responses(spark, tables_dir), ["response_no", "year"])
    return std.select("response_no", "year", "used_std", "desired_std")


def used_language_flags_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nineteen used-language flags per response."""
    return marts.language_flags(responses(spark, tables_dir), "used", ["response_no", "year"])


def desired_language_flags_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nineteen wanted-language flags per response."""
    return marts.language_flags(responses(spark, tables_dir), "wanted", ["response_no", "year"])


# --- fact and marts -----------------------------------------------------------

def survey_fact_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the fact, store it partitioned by year and clustered by country, return the stored rows."""
    yearly = filter_years(responses(spark, tables_dir))
    path = table_path(spark, "survey_fact", out_dir or new_root(spark))
    write_fact(unified_responses(yearly), yearly.count(), path)
    return _read_fact(spark, path)


def _read_fact(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored fact back in published column order (the partition column comes last on disk)."""
    stored = spark.read.parquet(path)
    rest = marts.FACT_COPIED + marts.FACT_NORMALISED + used_flag_names() + wanted_flag_names()
    return stored.select("respondent_id", F.col("year").cast("bigint").alias("year"), *rest)


def language_flags_long_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nineteen used flags of every fact row as labelled rows."""
    return marts.language_flags_long(marts.survey_fact(filter_years(responses(spark, tables_dir))))


def languages_used_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                       corrected: bool = False) -> DataFrame:
    """Publish and return the yearly language-users mart."""
    mart = marts.language_totals(responses(spark, tables_dir), "used", "total_user", corrected)
    stored = publish(spark, mart, "language_users_per_year", out_dir or new_root(spark))
    return marts.order_mart(stored, "total_user")


def languages_wanted_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                         corrected: bool = False) -> DataFrame:
    """Publish and return the yearly language-interest mart."""
    mart = marts.language_totals(responses(spark, tables_dir), "wanted", "total_interested", corrected)
    stored = publish(spark, mart, "language_interest_per_year", out_dir or new_root(spark))
    return marts.order_mart(stored, "total_interested")


# --- daily rebuild ------------------------------------------------------------

NORMALISED_VIEWS = {
    "stg_age_normalized": ("age", N.normalize_age),
    "stg_country_normalized": ("country", N.normalize_country),
    "stg_sex_normalized": ("sex", N.normalize_sex),
    "stg_education_normalized": ("education", N.normalize_education),
    "stg_occupation_normalized": ("occupation", N.normalize_occupation),
    "stg_annual_compensation_usd_normalized": ("annual_compensation_usd", N.normalize_compensation),
    "stg_job_satisfaction_normalized": ("job_satisfaction", N.normalize_satisfaction),
    "stg_os_used_normalized": ("os_used", N.normalize_os),
}


def fact_from_unified(unified: DataFrame) -> DataFrame:
    """The fact as one projection of the stored unified table (ids already assigned)."""
    return marts.fact_of_numbered(unified)


def write_fact(unified: DataFrame, rows: int, path: str, replace_partitions_only: bool = False) -> None:
    """Store the fact of ``rows`` unified responses by year, each year in the order of its countries.

    Responses are dealt out as they were given; flags and labels are worked out after that, once for each response.
    """
    dealt = deal_in_order(unified, rows, "year", N.normalize_country(F.col("country")), "respondent_id")
    write_partitioned(fact_from_unified(dealt), path, "year", ("country",), tiebreak="respondent_id",
                      replace_partitions_only=replace_partitions_only, shuffle=False)


def marts_from_fact(fact: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both language marts from the stored fact's flag columns."""
    fact = filter_years(fact)
    used = marts.long_counts(
        marts.count_flags_per_group(fact, ["year"], USED_PREFIX), ["year"], "total_user")
    wanted = marts.long_counts(
        marts.count_flags_per_group(fact, ["year"], WANTED_PREFIX), ["year"], "total_interested")
    return used, wanted


def expose_normalised_views(unified: DataFrame) -> None:
    """Register the ten normalised attribute views over the unified table."""
    for view, (column, fn) in NORMALISED_VIEWS.items():
        unified.select("respondent_id", fn(F.col(column)).alias(column)).createOrReplaceTempView(view)
    std = marts.standardized_lists(unified, ["respondent_id"])
    std.select("respondent_id", *marts.used_flags(std)).createOrReplaceTempView(
        "stg_prog_language_proficient_in_normalized")
    std.select("respondent_id", *marts.wanted_flags(std)).createOrReplaceTempView(
        "stg_prog_language_desired_normalized")


def build_models(
    spark: SparkSession, yearly: DataFrame, out_dir: str | None = None
) -> DataFrame:
    """Publish unified, fact and both marts from the yearly rows; return row counts per model.

    The unified table is written first and the fact is projected from the
    stored copy, so respondent ids are computed once and the lineage is cut.
    """
    unified_path = table_path(spark, "unified", out_dir)
    write_table(unified_responses(filter_years(yearly)), unified_path)
    unified = spark.read.parquet(unified_path)
    unified.createOrReplaceTempView("unified")
    expose_normalised_views(unified)

    fact_path = table_path(spark, "fact", out_dir)
    write_fact(unified, unified.count(), fact_path)
    fact = spark.read.parquet(fact_path)
    fact.createOrReplaceTempView("fact")

    used, wanted = marts_from_fact(fact)
    counts = {"unified": unified.count(), "fact": fact.count()}
    for name, mart in (("language_users", used), ("language_interest", wanted)):
        path = table_path(spark, name, out_dir)
        mart.write.mode("overwrite").partitionBy("year").parquet(path)
        stored = spark.read.parquet(path)
        stored.createOrReplaceTempView(name)
        counts[name] = stored.count()
    return spark.createDataFrame([(k, int(v)) for k, v in counts.items()], "model string, rows bigint")


def _versions(spark: SparkSession, tables_dir: str) -> str:
    """Where the versions of the models of one input folder are kept when the caller names no place."""
    return f"{output_root(spark)}/models-{hashlib.sha1(tables_dir.encode('utf-8')).hexdigest()[:12]}"


def _build_version(spark: SparkSession, tables_dir: str) -> tuple[str, DataFrame]:
    """Build the models in a new folder and list it as complete; its path and the row counts.

    Runs that overlap never replace files that another one reads.
    """
    versions, name = _versions(spark, tables_dir), uuid.uuid4().hex
    counts = build_models(spark, responses(spark, tables_dir), f"{versions}/{name}")
    done = spark.createDataFrame([(time.time_ns(), name)], "finished bigint, version string")
    write_table(done, f"{versions}/complete-{name}")
    return f"{versions}/{name}", counts


def _latest_version(spark: SparkSession, tables_dir: str) -> str | None:
    versions = _versions(spark, tables_dir)
    try:
        last = spark.read.parquet(f"{versions}/complete-*").orderBy(F.desc("finished")).first()
    except AnalysisException:
        return None
    return f"{versions}/{last['version']}" if last else None


def build_survey_models_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Daily full rebuild of unified, fact and both language marts from the yearly tables.

    Without ``out_dir`` each run stores a new version below the output root.
    """
    if out_dir:
        return build_models(spark, responses(spark, tables_dir), out_dir)
    return _build_version(spark, tables_dir)[1]


def _is_stored(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path)
    except AnalysisException:
        return False
    return True


def reload_single_year_job(
    spark: SparkSession, tables_dir: str, year: int = 2019, out_dir: str | None = None
) -> DataFrame:
    """Rebuild one edition's fact partition and mart rows after the edition is re-issued.

    Only partition ``year`` of the stored fact and of both marts is
    rewritten (dynamic partition overwrite); other editions stay untouched.  An
    edition that has been withdrawn, so that no rows are left, is emptied.
    Without ``out_dir`` the latest complete version is changed.  When no models
    have been stored yet, a full build is run first.
    """
    root = out_dir or _latest_version(spark, tables_dir) or _build_version(spark, tables_dir)[0]
    fact_path = table_path(spark, "fact", root)
    if not _is_stored(spark, fact_path):
        build_models(spark, responses(spark, tables_dir), root)

    one_year = responses(spark, tables_dir).filter(F.col("year") == year)
    rows = one_year.count()
    write_fact(unified_responses(one_year), rows, fact_path, replace_partitions_only=True)
    stored = spark.read.parquet(fact_path).filter(F.col("year") == year)
    used, wanted = marts_from_fact(stored)
    for name, mart in (("language_users", used), ("language_interest", wanted)):
        (mart.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("year").parquet(table_path(spark, name, root)))
    if not rows:
        # A dynamic overwrite replaces only partitions that it has rows for.
        for name in ("fact", "language_users", "language_interest"):
            path = table_path(spark, name, root)
            none = spark.read.parquet(path).drop("year").limit(0)
            none.write.mode("overwrite").parquet(f"{path}/year={year}")
        stored = spark.read.parquet(fact_path).filter(F.col("year") == year)
    return stored.select(
        "respondent_id", F.col("year").cast("bigint").alias("year"), "country", "prog_language_proficient_in"
    )


# --- combined table and its alternative cleaning -------------------------------

def combined_years(spark: SparkSession, tables_dir: str, start: int = FIRST_YEAR,
                   end: int = LAST_YEAR) -> DataFrame:
    """The yearly tables in ``[start, end]`` as one table tagged with ``survey_year`` (not stored)."""
    df = filter_years(responses(spark, tables_dir), start, end)
    return df.select("response_no", *CANONICAL_COLUMNS, F.col("year").cast("int").alias("survey_year"))


def combine_survey_years_job(
    spark: SparkSession, tables_dir: str, start: int = FIRST_YEAR, end: int = LAST_YEAR,
    out_dir: str | None = None,
) -> DataFrame:
    """Union of the yearly tables in ``[start, end]`` tagged with ``survey_year``, stored whole.

    The yearly tables are slices of one stored table, so their union is one
    filtered scan.  Nothing is written when no year is present.
    """
    combined = combined_years(spark, tables_dir, start, end)
    if combined.isEmpty():
        log.info("no yearly table in %s-%s; nothing written", start, end)
        return combined
    stored = publish(spark, combined, "combined_survey", out_dir or new_root(spark))
    log.info("combined survey rows: %d", stored.count())
    return stored


def clean_combined(combined: DataFrame) -> DataFrame:
    """'NA' to NULL in every text cell, then alternative age, sex, satisfaction and pay labels."""
    blanked = combined.replace("NA", None, subset=[c for c, t in combined.dtypes if t == "string"])
    cleaned = blanked.withColumns({
        "age": alt_age(F.col("age")),
        "sex": N.sex_from_free_text(F.col("sex")),
        "job_satisfaction": alt_satisfaction(F.col("job_satisfaction")),
        "annual_compensation_usd": alt_compensation(F.col("annual_compensation_usd")),
    })
    return cleaned.drop("survey_year")


def clean_combined_survey_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Alternative cleaning of the combined table, stored whole."""
    cleaned = clean_combined(combined_years(spark, tables_dir)).select("response_no", *CANONICAL_COLUMNS)
    return publish(spark, cleaned, "combined_survey_clean", out_dir or new_root(spark))


