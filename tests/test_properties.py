"""Laws of the scalable operators: results do not depend on block sizes, buckets or storage layout."""

from __future__ import annotations

from itertools import takewhile

from pyspark.sql import Window
from pyspark.sql import functions as F

from harmonia.operators.identity import number_rows, split_into_blocks
from harmonia.operators.joins import join_small
from harmonia.operators.profiling import first_submissions, with_previous
from harmonia.operators.topk import top_k_per_group
from harmonia.plans import analysis, exports_jobs, models
from harmonia.schema import ANSWER_COLUMNS
from tests.conftest import data_dir


def test_number_rows_independent_of_blocks_and_layout(spark):
    df = spark.read.parquet(f"{data_dir('odd')}/year_responses.parquet").select("response_no", "year")
    expected = df.withColumn("n", F.row_number().over(Window.partitionBy("year").orderBy("response_no")))
    want = {(r.response_no, r.n) for r in expected.collect()}
    for block in (7, 100, 1_000_000):
        shuffled = df.repartition(5, "response_no")
        got = {(r.response_no, r.n) for r in number_rows(shuffled, rows_per_block=block).collect()}
        assert got == want


def test_top_k_exact_for_any_bucket_count(spark):
    df = spark.read.parquet(f"{data_dir('sf0.01')}/year_responses.parquet")
    counts = df.groupBy("year", "country").count()
    order = [F.col("count").desc(), F.col("country").asc_nulls_first()]
    w = Window.partitionBy("year").orderBy(*order)
    want = {(r.year, r.country, r.rank) for r in counts.withColumn("rank", F.row_number().over(w))
            .filter("rank <= 5").collect()}
    for buckets in (1, 3, 64):
        got = top_k_per_group(counts, ["year"], order, 5, spread=["country"], buckets=buckets)
        assert {(r.year, r.country, r.rank) for r in got.collect()} == want


def test_fact_laws(spark, scratch):
    folder = data_dir("odd")
    responses = spark.read.parquet(f"{folder}/year_responses.parquet")
    fact = models.survey_fact_job(spark, folder, out_dir=f"{scratch}/fact-laws")
    assert fact.count() == responses.count()
    assert fact.select("respondent_id").distinct().count() == responses.count()
    assert len(fact.columns) == 52
    long = models.language_flags_long_job(spark, folder)
    assert long.count() == 19 * responses.count()


def test_build_and_reload_single_year(spark, scratch):
    folder = data_dir("sf0.01")
    out = f"{scratch}/models"
    counts = {r.model: r.rows for r in models.build_survey_models_job(spark, folder, out).collect()}
    n = spark.read.parquet(f"{folder}/year_responses.parquet").count()
    assert counts["unified"] == n and counts["fact"] == n
    assert counts["language_users"] == counts["language_interest"] == 19 * 14
    before = spark.read.parquet(f"{out}/fact").filter("year != 2019").select("respondent_id", "country")
    before_rows = sorted(map(tuple, before.collect()))
    from pathlib import Path

    stamps = {p: p.stat().st_mtime_ns for p in Path(out, "fact").glob("year=2018/*.parquet")}
    reloaded = models.reload_single_year_job(spark, folder, 2019, out)
    assert stamps and {p: p.stat().st_mtime_ns for p in Path(out, "fact").glob("year=2018/*.parquet")} == stamps
    assert reloaded.count() == spark.read.parquet(f"{folder}/year_responses.parquet").filter("year = 2019").count()
    after = spark.read.parquet(f"{out}/fact").filter("year != 2019").select("respondent_id", "country")
    assert sorted(map(tuple, after.collect())) == before_rows
    mart = spark.read.parquet(f"{out}/language_users").filter("year = 2019")
    fresh = models.languages_used_job(spark, folder, f"{scratch}/fresh").filter("year = 2019")
    assert sorted((r.language, r.total_user) for r in mart.collect()) == \
        sorted((r.language, r.total_user) for r in fresh.collect())


def test_combine_and_clean(spark, scratch):
    folder = data_dir("odd")
    combined = models.combine_survey_years_job(spark, folder, out_dir=f"{scratch}/combined")
    n = spark.read.parquet(f"{folder}/year_responses.parquet").filter("year between 2011 and 2024").count()
    assert combined.count() == n
    assert combined.filter("survey_year != year").count() == 0
    cleaned = models.clean_combined_survey_job(spark, folder, out_dir=f"{scratch}/combined")
    assert cleaned.count() == n
    string_cols = [c for c, t in cleaned.dtypes if t == "string"]
    assert cleaned.filter(" OR ".join(f"`{c}` = 'NA'" for c in string_cols)).count() == 0
    assert "survey_year" not in cleaned.columns


def test_fact_equals_ten_join_form(spark, scratch):
    """The one-projection fact equals the fact built by joining ten attribute views on the id."""
    from harmonia.functions import normalize as N
    from harmonia.operators import marts
    from harmonia.operators.frames import unified_responses

    responses = spark.read.parquet(f"{data_dir('odd')}/year_responses.parquet")
    unified = unified_responses(responses.filter("year between 2011 and 2024"))
    views = [unified.select("respondent_id", fn(F.col(c)).alias(c)) for c, fn in N.NORMALIZERS.items()]
    std = marts.standardized_lists(unified, ["respondent_id"])
    views.append(std.select("respondent_id", *marts.used_flags(std)))
    views.append(std.select("respondent_id", *marts.wanted_flags(std)))
    base = unified.select("respondent_id", F.col("year").cast("bigint").alias("year"), *marts.FACT_COPIED)
    joined = base
    for view in views:
        joined = joined.join(view, "respondent_id", "left")
    unified.write.mode("overwrite").parquet(f"{scratch}/unified-for-join-form")
    stored = spark.read.parquet(f"{scratch}/unified-for-join-form")
    assert "Join" not in models.fact_from_unified(stored)._jdf.queryExecution().optimizedPlan().toString()
    single = models.fact_from_unified(unified)
    cols = single.columns
    assert joined.select(*cols).exceptAll(single).count() == 0
    assert single.exceptAll(joined.select(*cols)).count() == 0


def test_plans_stay_on_the_jvm(spark):
    """Recoders and flags use no Python UDF; the unpivot reads its input once."""
    folder = data_dir("sf0.001")
    fact = models.survey_fact_job(spark, folder, out_dir=None)
    plan = models.language_flags_long_job(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "Expand" in plan and plan.count("FileScan") == 1
    assert fact.count() > 0


def test_stored_years_union(spark, scratch):
    out = f"{scratch}/stored-years"
    from harmonia.plans import exports_jobs

    status = {r.year: r for r in exports_jobs.ingest_yearly_exports_job(spark, data_dir("sf0.01"), out).collect()}
    assert all(r.status == "loaded" for r in status.values())
    combined = exports_jobs.combine_stored_years(spark, 2011, 2024, out)
    assert combined.count() == sum(r.rows for r in status.values())
    assert exports_jobs.combine_stored_years(spark, 1990, 1991, out) is None


def test_ingest_reports_missing_and_failed_editions(spark, scratch):
    from harmonia.plans import exports_jobs

    # Made-up export rows for the test: one 2011 file and one file of an edition without an adapter.
    header = "What Country or Region do you live in?,How old are you?"
    rows = [("a/2011-survey/x.csv", 0, header), ("a/2011-survey/x.csv", 1, "Response,Response"),
            ("a/2011-survey/x.csv", 2, "Chile,25-29"), ("a/2025-survey/y.csv", 0, "Country"),
            ("a/2025-survey/y.csv", 1, "Peru")]
    records = spark.createDataFrame(rows, "file_path string, record_no bigint, record string")
    status = {r.year: (r.status, r.rows) for r in exports_jobs.ingest_exports(
        spark, records, 2010, 2025, out_dir=f"{scratch}/ingest-status").collect()}
    assert status[2010] == ("missing", 0)
    assert status[2011] == ("loaded", 1)
    assert status[2025] == ("failed", 0)
    assert len(status) == 16


def test_far_off_numbers_do_not_make_blocks_uneven(spark):
    numbers = [*range(1, 2001), 10**9, 10**15]
    rows = spark.createDataFrame([(2018, n) for n in numbers] + [(2019, 7), (2019, None), (None, 3)], "year int, response_no long")
    _, blocks = split_into_blocks(rows.filter("response_no is not null"), "year", "response_no", 100)
    assert max(r["_size"] for r in blocks.collect()) <= 200
    got = {(r.year, r.response_no, r.n) for r in number_rows(rows, rows_per_block=100).collect()}
    assert got == {(2018, n, i) for i, n in enumerate(numbers, 1)} | {(2019, 7, 1)}


def test_repeated_submissions_are_found_across_blocks(spark):
    df = spark.read.parquet(f"{data_dir('sf0.01')}/year_responses.parquet").filter("response_no % 50 < 5")
    # Every row once more, with a number of its own: the second of each pair repeats the first.
    twice = df.withColumn("response_no", F.explode(F.array(F.col("response_no") * 2, F.col("response_no") * 2 + 1)))
    found = [
        {tuple(r) for r in with_previous(twice, block).filter("_same").select("year", "response_no", "previous_response_no").collect()}
        for block in (7, 1_000_000)
    ]
    assert found[0] == found[1]
    assert {(r.year, 2 * r.response_no + 1, 2 * r.response_no) for r in df.select("year", "response_no").collect()} <= found[0]


def test_join_small_gives_the_same_rows_beyond_its_bound(spark):
    big = spark.range(1000).withColumn("k", F.col("id") % 7)
    small = spark.range(5).select(F.col("id").alias("k"), (F.col("id") * 10).alias("v"))
    for how in ("inner", "left", "left_semi"):
        within, beyond = (sorted(map(repr, join_small(big, small, "k", how, rows).collect())) for rows in (5, 4))
        assert within == beyond


def test_slim_plans_read_only_what_they_count(spark):
    def plan(df):
        return df._jdf.queryExecution().optimizedPlan().toString()

    folder = data_dir("sf0.001")
    assert "prog_language_desired" not in plan(analysis.language_share_per_year_job(spark, folder)).split("Relation")[0]
    assert "map_from_arrays" not in plan(exports_jobs.pay_band_from_amount_job(spark, folder))


def _rows_of_fullest_task(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_a_large_edition_is_numbered_in_many_tasks(spark):
    rows = spark.range(1, 1_000_001).select(F.lit(2018).alias("year"), F.col("id").alias("response_no"))
    assert _rows_of_fullest_task(number_rows(rows)) <= 500_000


def _made_up_responses(spark, n):
    """Made-up answers for the test: each response repeats the one before, except every tenth."""
    answers = [F.floor(F.col("id") / 10).cast("string").alias(c) for c in ANSWER_COLUMNS]
    return spark.range(n).select(F.col("id").alias("response_no"), F.lit(2018).alias("year"), *answers)


def test_a_large_edition_is_compared_in_many_tasks(spark):
    compared = with_previous(_made_up_responses(spark, 1_000_000)).filter("_same")
    assert compared.count() == 900_000
    assert _rows_of_fullest_task(compared) <= 450_000


def test_responses_are_dealt_without_the_one_before(spark):
    plan = first_submissions(_made_up_responses(spark, 100))._jdf.queryExecution().optimizedPlan().toString().splitlines()
    at = next(i for i, line in enumerate(plan) if "RepartitionByExpression" in line)
    depth = plan[at].index("RepartitionByExpression")
    dealt = [plan[at], *takewhile(lambda line: not line[:depth].strip(" :+-"), plan[at + 1:])]
    assert "_before" not in "".join(dealt)


def test_responses_are_dealt_without_their_texts(spark):
    plan = analysis.deduplicated_language_users_job(spark, data_dir("sf0.001"))._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() != "RepartitionByExpression":
        plan = plan.children().head()
    columns = plan.output().toString()
    assert "year" in columns
    assert not [c for c in ANSWER_COLUMNS if c in columns]


def test_answers_repeat_only_if_each_of_them_does(spark):
    # Made-up answers for the test: neighbours differ only in where a text ends or in NULL against text; the last repeats.
    answers = [("ab", "c"), ("a", "bc"), ("a", None), (None, "a"), ("", "a"), ("-", "a"), ("1:a", "a"), ("1:a", "a")]
    rows = spark.createDataFrame([(i, 2018, *a) for i, a in enumerate(answers)], "response_no long, year int, country string, sex string")
    rows = rows.withColumns({c: F.lit(None).cast("string") for c in ANSWER_COLUMNS[2:]})
    assert [r.response_no for r in with_previous(rows).filter("_same").collect()] == [7]


def test_fact_is_stored_in_the_order_of_countries(spark, scratch):
    out = f"{scratch}/fact-order"
    models.survey_fact_job(spark, data_dir("sf0.01"), out_dir=out)
    files = spark.read.parquet(f"{out}/survey_fact").groupBy("year", F.input_file_name().alias("file")).agg(
        F.min(F.coalesce("country", F.lit(""))).alias("lo"), F.max(F.coalesce("country", F.lit(""))).alias("hi"))
    ranges = sorted((r.year, r.lo, r.hi) for r in files.collect())
    assert len(ranges) > 14
    assert all(a[0] < b[0] or a[2] <= b[1] for a, b in zip(ranges, ranges[1:]))


def test_long_rules_are_kept_apart_from_the_flags(spark):
    numbered = _made_up_responses(spark, 10).withColumn("respondent_id", F.lit("a"))
    plan = models.fact_from_unified(numbered)._jdf.queryExecution().optimizedPlan().toString()
    flags, below = plan.split("\n", 1)
    assert "Unknown" not in flags and "Unknown" in below
