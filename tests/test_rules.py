"""Rule vectors for the column functions: every label, boundaries, NULL, '' and unknown values."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from harmonia.functions import normalize as N
from harmonia.functions import recode as R
from harmonia.functions.alternative import alt_age, alt_compensation, alt_satisfaction
from harmonia.functions.languages import LANGUAGES, flag_columns, language_mask, list_masks, standardize_list
from harmonia.functions.numbers import integer_part
from harmonia.operators.identity import respondent_id


def apply(spark, fn, values, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r.out for r in df.select("i", fn(F.col("v")).alias("out")).orderBy("i").collect()]


def test_integer_part(spark):
    got = apply(spark, integer_part, ["24.5", " -3 ", "NA", "1e+05", None, "7.", ".5", "140609.0"])
    assert got == [24, -3, None, None, None, 7, None, 140609]


def test_pay_band(spark):
    values = ["0", "-5", "9999", "10000", "169999", "170000", "200000", "200001", "0.5", "NA", "1e+05",
              "200000.5", None, "55000"]
    assert apply(spark, R.pay_band, values) == [
        "0", "<10,000", "<10,000", "10,000 - 20,000", "160,000 - 170,000", None, None, ">200,000", "0",
        None, None, None, None, "50,000 - 60,000"]


def test_experience_recoders(spark):
    assert apply(spark, lambda c: R.experience_from_code(c, 2011), ["41310", "<2", "11", "2-5", None]) == [
        "2-5", "<2", "11+", None, None]
    assert apply(spark, lambda c: R.experience_from_code(c, 2012), ["40944", "41070"]) == ["6-10", "2-5"]
    assert apply(spark, lambda c: R.experience_from_code(c, 2013), ["6/10/2013", "2-5"]) == ["6-10", None]
    assert apply(spark, R.experience_2017, ["2 to 3 years", "11 to 12 years", None, "20 or more years",
                                            "16 to 17 years", "17 to 18 years"]) == [
        "<2", "NA", "NA", "11+", "NA", "11+"]
    assert apply(spark, R.experience_2018, ["0-2 years", "9-11 years", "27-29 years", "30 or more years",
                                            "x"]) == ["<2", "6-10", "11+", "11+", None]
    assert apply(spark, R.experience_from_number, ["1", "2", "5", "6", "10", "11", "Less than 1 year",
                                                   "1.9"]) == [
        "<2", "2-5", "2-5", "6-10", "6-10", "11+", None, "<2"]


def test_compensation_from_label(spark):
    values = ["$20,000 - $40,000", "Rather not say", "Student / Unemployed", None]
    assert apply(spark, lambda c: R.compensation_from_label(c, 2011), values) == [
        "20,000 - 40,000", "Rather not say", "0", None]
    assert apply(spark, lambda c: R.compensation_from_label(c, 2012), values) == [
        "20,000 - 40,000", None, "0", None]
    assert apply(spark, lambda c: R.compensation_from_label(c, 2016), ["Less than $10,000", "NA"]) == [
        "<10,000", "NA"]


def test_age_recoders(spark):
    assert apply(spark, lambda c: R.age_from_label(c, 2018), ["25 - 34 years old", "Under 18 years old",
                                                              "65 years or older"]) == ["25-34", "<18", ">65"]
    assert apply(spark, lambda c: R.age_from_label(c, 2021), ["25 - 34 years old", "25-34 years old"]) == [
        None, "25-34"]
    assert apply(spark, R.age_from_number, [None, "19", "50", "NA", "24.5", "51", "61"]) == [
        "null", "< 20", "40-50", ">60", "20-24", "51-60", ">60"]


def test_os_recoders(spark):
    assert apply(spark, R.os_early, ["Ubuntu", "Windows 7", "Linux", "Mac OS X", None]) == [
        None, "Windows", "Linux", "Mac OS", None]
    assert apply(spark, lambda c: R.os_from_prefix(c, 2023), ["Ubuntu 22", "iOs", "iOS", "MacOS"]) == [
        "Linux", "Mac OS", None, "Mac OS"]
    assert apply(spark, lambda c: R.os_from_prefix(c, 2022), ["MacOS", "macOS 13"]) == [None, "Mac OS"]
    assert apply(spark, lambda c: R.os_from_label(c, 2020), [None, "NA", "BSD", "Linux-based"]) == [
        "Others", None, "Others", "Linux"]
    assert apply(spark, R.os_2021, ["NA", None, "Windows 11", "Linux-based"]) == [
        "Other", None, "Windows", "Linux"]


def test_sex_rules(spark):
    assert apply(spark, N.sex_from_free_text, ["MALE", "Male;Female", "Female;Transgender", "High school",
                                               "NA", None, "Other;Male", "genderqueer"]) == [
        "Male", "Multiple", "Transgender", "Other", "Other", "Unknown", "Other", "Non-binary"]
    assert apply(spark, N.sex_from_label, ["Woman", "Man;Woman", "Man"]) == ["Female", None, "Male"]


def test_normalizers(spark):
    assert apply(spark, N.normalize_age, ["<18", "51-60", "null", None, "> 60"]) == [
        "18-24", "55-64", "null", None, "65+"]
    assert apply(spark, N.normalize_country, ["USA", "N/A", "usa", None]) == [
        "United States", None, "usa", None]
    assert apply(spark, N.normalize_sex, ["Multiple", "male", None, "Female"]) == [
        "Other", "Unknown", "Unknown", "Female"]
    assert apply(spark, N.normalize_education, [
        "B.S. in CS", "Some college, no bachelor's degree", "Primary school", "NA", None, "",
        "Master's degree (MS)", "Self-taught", "Coursera"]) == [
        "Bachelor's Degree", "Bachelor's Degree", "Secondary School", "No Answer", "No Answer", "No Answer",
        "Master's Degree", "Self Taught", "Online Education"]
    assert apply(spark, N.normalize_occupation, ["Student;Developer, back-end", "Web Designer", "NA", None,
                                                 "Chef"]) == [
        "Backend Development", "Full Stack Development", "Self-employed", "Prefered not to disclose", "Other"]
    assert apply(spark, N.normalize_compensation, ["0", "170,000 - 180,000", "Rather not say", None,
                                                   "20,000 - 40,000", "<10,000", ">200,000",
                                                   "140,000 - 160,000", "200,000 - 210,000"]) == [
        "0-20,000", "160,000-180,000", "Preferred not to disclose", "Unknown", "20,000-40,000", "<10,000",
        "200,000+", "140,000-160,000", "Preferred not to disclose"]
    assert apply(spark, N.normalize_satisfaction, ["Very satisfied", "9", "9.0", "NA", None, "FML"]) == [
        "Satisfied", "Very satisfied", "Other", "Not specified", "Not specified", "Very dissatisfied"]
    assert apply(spark, N.normalize_os, ["Mac OS", "Cats", "Windows 11", None]) == [
        "macOS", "Invalid response", "Other", "Not specified"]


def test_alternative_rules(spark):
    assert apply(spark, alt_age, ["51-60", "< 20", None, "60-69"]) == ["65+", "<18", "Unknown", "Unknown"]
    assert apply(spark, alt_satisfaction, ["10", "I'm neither satisfied nor dissatisfied with my job",
                                           None, "VERY SATISFIED", "4"]) == [
        "Moderately satisfied", "Neutral", "Unknown", "Very satisfied", "Very dissatisfied"]
    assert apply(spark, alt_compensation, ["10000 - 20000", "170,000 - 180,000", "0", None, "<10000",
                                           "140,000 - 160,000"]) == [
        "10k–20k", "Other", "0", "Unknown", "<10k", "140k–160k"]


def test_standardize_and_flags(spark):
    values = ["HTML/CSS;;Go", "Python, SQL", None, "", "java;javascript", "r;react", " Go ", "C#;C++;.NET"]
    assert apply(spark, standardize_list, values) == [
        "html;css;go", "python; sql", None, "", "java;javascript", "r;react", "go", "c#;c++;.net"]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    std = df.select("i", standardize_list(F.col("v")).alias("s"))
    hits, vetoes = list_masks(F.col("s"))
    std = std.select("i", "s", hits.alias("h"), vetoes.alias("x"))
    rows = std.select("i", *flag_columns("s", "h", "x", "f_")).orderBy("i").collect()
    flag = {lang.suffix: [r[f"f_{lang.suffix}"] for r in rows] for lang in LANGUAGES}
    assert flag["python"][1] == 1 and flag["sql"][1] is None  # ' sql' keeps its space
    assert flag["js"][4] == 1 and flag["java"][4] is None  # Java vetoed by JavaScript
    assert flag["r"][5] is None  # R vetoed by React
    assert all(flag[s][2] == 0 and flag[s][3] == 0 for s in flag)  # NULL or empty list
    assert flag["html_css"][0] == 1 and flag["go"][0] == 1 and flag["go"][6] == 1
    assert flag["csharp"][7] == 1 and flag["cpp"][7] == 1


def test_respondent_id(spark):
    df = spark.createDataFrame([(2011, 1)], "y int, n bigint")
    assert df.select(respondent_id(F.col("y"), F.col("n"))).first()[0] == "d2cc1868885bb228f46aae38db94fe0f"


@pytest.mark.parametrize("year", [2011, 2012, 2015, 2016])
def test_compensation_label_null_stays_null(spark, year):
    assert apply(spark, lambda c: R.compensation_from_label(c, year), [None]) == [None]


def test_corrected_rules(spark):
    assert apply(spark, lambda c: R.experience_from_code(c, 2012, corrected=True), ["40944", "41070"]) == [
        "2-5", "6-10"]
    assert apply(spark, lambda c: R.experience_2017(c, corrected=True), ["11 to 12 years", "16 to 17 years",
                                                                       None]) == ["11+", "11+", "NA"]
    assert apply(spark, lambda c: R.pay_band(c, corrected=True), ["170000", "199999", "200000", "200001"]) == [
        "170,000 - 180,000", "190,000 - 200,000", "190,000 - 200,000", ">200,000"]
    assert apply(spark, lambda c: R.age_from_number(c, corrected=True), [None, "NA", "24.5"]) == [
        None, None, "20-24"]


def test_corrected_flags(spark):
    df = spark.createDataFrame([(0, "python; sql"), (1, "java;javascript"), (2, "go"), (3, None)],
                               "i int, v string")
    std = df.select("i", standardize_list(F.col("v")).alias("s"))
    hits, vetoes = list_masks(F.col("s"), corrected=True)
    std = std.select("i", "s", hits.alias("h"), vetoes.alias("x"))
    rows = std.select("i", *flag_columns("s", "h", "x", "f_", corrected=True)).orderBy("i").collect()
    assert rows[0]["f_sql"] == 1 and rows[0]["f_python"] == 1  # tokens trimmed
    assert rows[1]["f_java"] == 1 and rows[1]["f_js"] == 1  # no veto
    assert rows[2]["f_python"] == 0  # a list without the language gives 0
    assert rows[3]["f_go"] == 0


@pytest.mark.parametrize("corrected, java, sql", [(False, 1, 1), (True, 2, 2)])
def test_small_language_mart(spark, corrected, java, sql):
    from harmonia.operators import marts

    df = spark.createDataFrame(
        [(1, 2024, "Java;JavaScript", None), (2, 2024, "Java;SQL", None), (3, 2024, "Python, SQL", None),
         (4, 2024, None, None)],
        "response_no bigint, year int, prog_language_proficient_in string, prog_language_desired string")
    got = {r.language: r.total_user for r in marts.language_totals(df, "used", "total_user", corrected).collect()}
    assert len(got) == 19
    assert (got["JavaScript"], got["Java"], got["SQL"], got["Python"]) == (1, java, sql, 1)
    assert sum(got.values()) == 2 + java + sql


def test_a_list_is_scanned_once_for_its_languages(spark):
    masks = spark.range(1).select(language_mask(F.col("id").cast("string")).alias("m"))
    assert masks._jdf.queryExecution().analyzed().toString().count("aggregate(") == 1


def test_every_kind_of_white_space_is_collapsed(spark):
    # Made-up lists for the test.
    lists = ["\t Go\u00a0,,/ R\u3000", "a\tb", "a \u2003b;", " ", "/;,", ";a b/c"]
    assert apply(spark, standardize_list, lists) == ["go ; r", "a b", "a b;", "", ";", ";a b;c"]


def test_education_words_inside_other_words_do_not_count(spark):
    # Made-up answers for the test.
    answers = ["Jobs", "B.S. or so", "systems", "on the-job training", "headmastership", "M.S", "Ph.D"]
    assert apply(spark, N.normalize_education, answers) == [
        "Others", "Bachelor's Degree", "Others", "No Formal Training", "Others", "Master's Degree", "Professional Degree"]
