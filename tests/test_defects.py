"""Inputs outside the ordinary: Unicode spaces, huge numbers, long fields, files without a year, missing columns."""

from __future__ import annotations

from pyspark.sql import functions as F

from harmonia.functions.languages import standardize_list
from harmonia.functions.recode import pay_band
from harmonia.plans import analysis, models
from harmonia.plans.exports_jobs import ingest_exports
from harmonia.sources.splitting import split_csv_files
from harmonia.sources.exports import data_values
from tests.conftest import data_dir


def test_unicode_spaces_in_language_lists(spark):
    rows = spark.createDataFrame([("\u00a0Python;\u2003 Visual\u00a0\u00a0Basic\u00a0",)], "list string")
    assert rows.select(standardize_list(F.col("list"))).first()[0] == "python; visual basic"


def test_amounts_beyond_64_bits(spark):
    rows = spark.createDataFrame([("12345678901234567890",), ("-12345678901234567890.5",), ("NA",)], "amount string")
    assert [r[0] for r in rows.select(pay_band(F.col("amount"))).collect()] == [">200,000", "<10,000", None]


def test_long_csv_field(spark, tmp_path):
    (tmp_path / "long.csv").write_text("a,b\n1," + "x" * 200_000 + "\n")
    records = split_csv_files(spark, [(tmp_path / "long.csv").as_uri()], F.lit("long.csv"))
    assert sorted(len(r.record) for r in records.collect()) == [3, 200_002]


def test_first_record_of_a_file_without_year(spark):
    rows = [("plain.csv", 0, "a"), ("plain.csv", 1, "x"), ("2015.csv", 1, "label"), ("2015.csv", 2, "y")]
    records = spark.createDataFrame(rows, "file_path string, record_no long, record string")
    assert sorted(r["values"][0] for r in data_values(records, None).collect()) == ["x", "y"]


def test_one_year_is_pruned_by_path(spark):
    records = spark.read.parquet(f"{data_dir('sf0.001')}/export_records.parquet")
    plan = data_values(records, (2018, 2018))._jdf.queryExecution().executedPlan().toString()
    assert "StringContains(file_path,2018)" in plan


def test_edition_without_needed_columns_fails(spark, tmp_path):
    rows = [("2019-survey/a.csv", 0, "Nothing,Known"), ("2019-survey/a.csv", 1, "1,2")]
    records = spark.createDataFrame(rows, "file_path string, record_no long, record string")
    status = ingest_exports(spark, records, 2018, 2019, str(tmp_path / "out")).collect()
    assert [tuple(r) for r in status] == [(2018, "missing", 0), (2019, "failed", 0)]


def test_early_edition_without_its_questions_fails(spark, tmp_path):
    rows = [("2011-survey/a.csv", 0, "Nothing,Known"), ("2011-survey/a.csv", 1, "a,b"), ("2011-survey/a.csv", 2, "1,2")]
    records = spark.createDataFrame(rows, "file_path string, record_no long, record string")
    assert [tuple(r) for r in ingest_exports(spark, records, 2011, 2011, str(tmp_path / "out")).collect()] == [(2011, "failed", 0)]


def test_reload_of_a_withdrawn_edition_empties_it(spark, tmp_path):
    source = spark.read.parquet(f"{data_dir('sf0.001')}/year_responses.parquet")
    source.write.parquet(f"{tmp_path}/in/year_responses.parquet")
    source.filter("year != 2019").write.parquet(f"{tmp_path}/less/year_responses.parquet")
    out, full = str(tmp_path / "out"), str(tmp_path / "full")
    models.build_survey_models_job(spark, f"{tmp_path}/in", out)
    assert models.reload_single_year_job(spark, f"{tmp_path}/less", 2019, out).count() == 0
    models.build_survey_models_job(spark, f"{tmp_path}/less", full)
    for name in ("fact", "language_users", "language_interest"):
        left, want = spark.read.parquet(f"{out}/{name}"), spark.read.parquet(f"{full}/{name}")
        assert left.count() == want.count() and left.exceptAll(want.select(left.columns)).count() == 0


def test_reload_changes_only_the_reissued_edition(spark, tmp_path):
    source = spark.read.parquet(f"{data_dir('sf0.001')}/year_responses.parquet")
    folder = tmp_path / "in"
    source.write.parquet(f"{folder}/year_responses.parquet")
    out = str(tmp_path / "out")
    models.build_survey_models_job(spark, str(folder), out)
    files = {p: p.stat().st_mtime_ns for p in (tmp_path / "out/fact").glob("year=*/*.parquet")}
    changed = source.withColumn("country", F.when(F.col("year") == 2019, "Germany").otherwise(F.col("country")))
    again = tmp_path / "again"
    changed.write.parquet(f"{again}/year_responses.parquet")
    reloaded = models.reload_single_year_job(spark, str(again), 2019, out)
    assert {r.country for r in reloaded.collect()} == {"Germany"}
    left = {p: p.stat().st_mtime_ns for p in (tmp_path / "out/fact").glob("year=*/*.parquet")}
    assert {p for p in files if "year=2019" not in str(p)} == {p for p in left if "year=2019" not in str(p)}
    assert all(left[p] == t for p, t in files.items() if "year=2019" not in str(p))


def test_pay_mixes_agree_with_their_totals(spark):
    folder = data_dir("odd")
    by_sex = analysis.pay_band_mix_by_sex_job(spark, folder).groupBy("year", "sex").agg(F.sum("responses").alias("n"))
    gap = analysis.pay_gap_by_sex_and_experience_job(spark, folder)
    assert sorted(map(str, gap.groupBy("year", "sex").agg(F.sum("responses").alias("n")).collect())) == sorted(map(str, by_sex.collect()))
    shares = gap.groupBy("year", "experience_years", "sex").agg(F.sum("share").alias("s")).collect()
    assert shares and all(abs(r.s - 1) < 1e-9 for r in shares)
    by_language = analysis.pay_band_mix_by_language_job(spark, folder).groupBy("year", "language").agg(
        F.sum("responses").alias("n"), F.sum("share").alias("s")).filter("year between 2011 and 2024").collect()
    users = {(int(r.year), r.language): r.total_user for r in models.languages_used_job(spark, folder).collect() if r.total_user}
    assert {(r.year, r.language): r.n for r in by_language} == users
    assert all(abs(r.s - 1) < 1e-9 for r in by_language)
