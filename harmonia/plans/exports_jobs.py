"""Jobs over the yearly CSV export records (``export_records``)."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from harmonia.functions.languages import USED_PREFIX
from harmonia.functions.numbers import integer_part
from harmonia.functions.recode import amount_in_currency, pay_band
from harmonia.operators import marts
from harmonia.operators.joins import join_small
from harmonia.operators.medians import exact_medians
from harmonia.plans.editions import EDITIONS, adapt_year, adapt_years, headers_without_questions
from harmonia.schema import FIRST_YEAR, LAST_YEAR
from harmonia.sources import exports as X
from harmonia.sources.tables import load_table, new_root, publish, staging_path, stored_once, write_table

log = logging.getLogger(__name__)

EXPORTS = "export_records"


def export_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, EXPORTS)


def read_export_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export records parsed into named fields per response."""
    return X.read_export_files(export_records(spark, tables_dir))


def infer_export_schema_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Column names and inferred types per export file."""
    return X.inferred_types(export_records(spark, tables_dir))


def export_header_check_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Header check per export file; failing files are stored in a quarantine table."""
    checked = X.header_check(export_records(spark, tables_dir))
    publish(spark, checked.filter(~F.col("ok")), "quarantined_export_files", out_dir or new_root(spark))
    return checked


def malformed_export_records_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Records whose field count differs from their header; stored apart in a quarantine table."""
    bad = X.malformed_records(export_records(spark, tables_dir))
    return publish(spark, bad, "quarantined_export_records", out_dir or new_root(spark))


def duplicate_export_records_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records repeated verbatim within an export file."""
    return X.duplicate_records(export_records(spark, tables_dir))


# --- pay amounts ------------------------------------------------------------

PAY_SOURCE = {2017: "ExpectedSalary", 2018: "ConvertedSalary", 2019: "ConvertedComp", 2020: "ConvertedComp"}
PAY_SOURCE.update({y: "ConvertedCompYearly" for y in range(2021, 2025)})


def _values_with_pay(records: DataFrame) -> DataFrame:
    """Data records of 2017-2024 with their dollar pay answer ``amount`` (2017 only when paid in dollars)."""
    years = (min(PAY_SOURCE), max(PAY_SOURCE))
    source = F.lit(None).cast("string")
    for year, name in sorted(PAY_SOURCE.items()):
        source = F.when(F.col("year") == year, F.lit(name)).otherwise(source)
    places = X.file_headers(records).filter(F.col("year").between(*years)).select(
        "file_path",
        (F.array_position("names", source) - 1).cast("int").alias("_pay"),
        (F.array_position("names", F.lit("Overpaid")) - 1).cast("int").alias("_currency"),
    )
    rows = join_small(X.data_values(records, years), places, "file_path")
    pay = F.get("values", F.col("_pay"))
    in_dollars = amount_in_currency(pay, F.get("values", F.col("_currency")))
    return rows.withColumn("amount", F.when(F.col("year") == 2017, in_dollars).otherwise(pay)).drop("_pay", "_currency")


def pay_amounts(records: DataFrame) -> DataFrame:
    """Dollar pay answer of every 2017-2024 response."""
    return _values_with_pay(records).select("year", "amount")


def pay_band_from_amount_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Responses per edition and 10,000-wide pay band (NULL band included)."""
    amounts = pay_amounts(export_records(spark, tables_dir))
    return amounts.groupBy("year", pay_band(F.col("amount")).alias("band")).agg(
        F.count(F.lit(1)).alias("responses"))


def approx_pay_percentiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quartiles and 90th percentile of numeric pay per edition."""
    amounts = pay_amounts(export_records(spark, tables_dir)).select(
        "year", integer_part(F.col("amount")).cast("double").alias("amount")
    ).filter(F.col("amount").isNotNull())
    q = F.percentile_approx("amount", [0.25, 0.5, 0.75, 0.9], 10_000)
    per_year = amounts.groupBy("year").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return per_year.select(
        "year", "n", *[F.col("q")[i].alias(name) for i, name in enumerate(["p25", "p50", "p75", "p90"])]
    )


def top_paying_languages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median dollar pay of the users of each language and its rank in the edition, 2017-2024.

    Responses are counted by edition, language and amount first, so what follows
    grows with the different amounts and not with the responses.
    """
    records = export_records(spark, tables_dir)
    paid = _values_with_pay(records).withColumn("pay", integer_part(F.col("amount"))).filter("pay is not null")
    adapted = adapt_years(paid, X.file_headers(records), sorted(PAY_SOURCE), keep=("pay",))
    flags = marts.language_flags(adapted, "used", ["year", "pay"])
    counts = marts.long_counts(marts.count_flags_per_group(flags, ["year", "pay"], USED_PREFIX), ["year", "pay"], "n").filter("n > 0")
    medians = exact_medians(stored_once(counts), ["year", "language"], "pay", "n")
    return medians.select(
        "year", "language", "responses", F.col("median").alias("median_pay"),
        F.rank().over(Window.partitionBy("year").orderBy(F.desc("median"))).alias("rank"),
    )


# --- adapters and ingest -----------------------------------------------------

def adapt_export_year(records: DataFrame, year: int, corrected: bool = False) -> DataFrame:
    """One edition's export records conformed to the canonical columns."""
    values = X.data_values(records, (year, year))
    headers = X.file_headers(records)
    return adapt_year(values, headers, year, corrected)


def adapt_job(year: int):
    """Job conforming edition ``year``: stores table ``<year>_survey`` and returns it."""

    def job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
        adapted = adapt_export_year(export_records(spark, tables_dir), year)
        return publish(spark, adapted, f"{year}_survey", out_dir or new_root(spark))

    job.__name__ = f"adapt_{year}_job"
    job.__doc__ = f"Conform the {year} export to the canonical columns and store table {year}_survey."
    return job


ADAPT_JOBS = {year: adapt_job(year) for year in EDITIONS}


def ingest_exports(
    spark: SparkSession, records: DataFrame, start: int = FIRST_YEAR, end: int = LAST_YEAR,
    out_dir: str | None = None,
) -> DataFrame:
    """Conform and store each edition in ``[start, end]``; one status row per edition.

    Records are parsed once and staged as a table partitioned by year, so
    each edition's adapter reads only its own partition.  A missing or
    failing edition is reported and never stops the others.  An edition
    fails too when a file's header lacks a column that its answers come
    from, or has none of the questions of its edition.  A failed edition leaves its previously stored table untouched.
    """
    stage_path = staging_path(spark, "export_values", out_dir)
    X.data_values(records, (start, end)).write.mode("overwrite").partitionBy("year").parquet(stage_path)
    headers_path = staging_path(spark, "export_headers", out_dir)
    write_table(X.file_headers(records), headers_path)
    staged = spark.read.parquet(stage_path)
    headers = spark.read.parquet(headers_path)
    present = {r["year"] for r in headers.select("year").distinct().collect() if r["year"] is not None}
    incomplete = {r["year"] for r in X.header_check(records).filter("not ok").select("year").distinct().collect()}
    incomplete |= {r["year"] for r in headers_without_questions(headers).select("year").distinct().collect()}

    status = []
    for year in range(start, end + 1):
        if year not in present:
            status.append((year, "missing", 0))
            continue
        if year in incomplete:
            log.warning("edition %s failed: a header lacks needed columns", year)
            status.append((year, "failed", 0))
            continue
        try:
            adapted = adapt_year(staged, headers, year)
            stored = publish(spark, adapted, f"{year}_survey", out_dir)
            status.append((year, "loaded", stored.count()))
        except Exception as err:  # a failed edition is reported, not raised
            log.warning("edition %s failed: %s", year, err)
            status.append((year, "failed", 0))
    return spark.createDataFrame(status, "year int, status string, rows bigint")


def ingest_yearly_exports_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Read, adapt and store every edition 2011-2024; report each edition's outcome."""
    return ingest_exports(spark, export_records(spark, tables_dir), out_dir=out_dir or new_root(spark))



def combine_stored_years(
    spark: SparkSession, start: int = FIRST_YEAR, end: int = LAST_YEAR, out_dir: str | None = None,
) -> DataFrame | None:
    """Union by column name of the stored ``<year>_survey`` tables, tagged with ``survey_year``.

    Missing years are skipped; ``None`` when no year loads, and nothing is written then.
    """
    from harmonia.operators.frames import combine_years
    from harmonia.sources.tables import load_years, output_root

    combined = combine_years(load_years(spark, output_root(spark, out_dir), start, end))
    if combined is None:
        return None
    stored = publish(spark, combined, "combined_stored_surveys", out_dir)
    log.info("combined rows: %d", stored.count())
    return stored
