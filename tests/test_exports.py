"""Export-record parsing checked against Python's csv module, record by record."""

from __future__ import annotations

import csv
import io
import re

import pandas as pd
import pytest

from harmonia.plans import exports_jobs
from harmonia.sources import exports as X
from tests.conftest import data_dir


def parse(record: str) -> list[str]:
    return next(csv.reader(io.StringIO(record, newline=""))) if record else [""]


def header_names(values: list[str]) -> list[str]:
    out = []
    for i, x in enumerate(values):
        if x == "":
            out.append(f"_c{i}")
        elif values.count(x) > 1:
            out.append(f"{x}{i}")
        else:
            out.append(x)
    return out


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request):
    folder = data_dir(request.param)
    return folder, pd.read_parquet(f"{folder}/export_records.parquet")


def test_read_export_files_matches_csv_module(spark, tables):
    folder, pdf = tables
    heads = {r.file_path: header_names(parse(r.record)) for r in pdf[pdf.record_no == 0].itertuples()}
    expected = {}
    for r in pdf[pdf.record_no > 0].itertuples():
        year = int(re.search(r"20\d\d", r.file_path).group(0))
        if year <= 2015 and r.record_no == 1:
            continue
        values = parse(r.record)
        expected[(r.file_path, r.record_no)] = {
            n: (values[i] if i < len(values) and values[i] != "" else None) for i, n in enumerate(heads[r.file_path])
        }
    got = {(r.file_path, r.record_no): dict(r.fields)
           for r in exports_jobs.read_export_files_job(spark, folder).collect()}
    assert got == expected


def test_malformed_and_duplicates(spark, tables):
    folder, pdf = tables
    width = {r.file_path: len(parse(r.record)) for r in pdf[pdf.record_no == 0].itertuples()}
    bad = {(r.file_path, r.record_no, width[r.file_path], len(parse(r.record)))
           for r in pdf[pdf.record_no > 0].itertuples() if len(parse(r.record)) != width[r.file_path]}
    records = spark.read.parquet(f"{folder}/export_records.parquet")
    got = {tuple(r) for r in X.malformed_records(records).collect()}
    assert got == bad
    data = pdf[pdf.record_no > 0]
    groups = data.groupby(["file_path", "record"]).record_no.agg(["min", "count"]).reset_index()
    dups = {(r.file_path, r.min, r.count) for r in groups[groups["count"] > 1].itertuples()}
    assert {tuple(r) for r in X.duplicate_records(records).collect()} == dups


def test_header_check_and_inferred_types(spark, tables):
    folder, pdf = tables
    records = spark.read.parquet(f"{folder}/export_records.parquet")
    checks = {r.file_path: (r.year, r.missing, r.ok) for r in X.header_check(records).collect()}
    for r in pdf[pdf.record_no == 0].itertuples():
        year = int(re.search(r"20\d\d", r.file_path).group(0))
        names = set(header_names(parse(r.record)))
        required = X.REQUIRED_COLUMNS.get(year, [])
        missing = sorted(set(required) - names)
        assert checks[r.file_path] == (year, missing, not missing)
    types = {(r.file_path, r.position): r.inferred_type for r in X.inferred_types(records).collect()}
    for fp, group in pdf.groupby("file_path"):
        head = group[group.record_no == 0].record.iloc[0]
        names = header_names(parse(head))
        rows = [parse(x) for x in group[group.record_no > 0].record]
        for p in range(len(names)):
            cells = [row[p] for row in rows if p < len(row) and row[p] != ""]
            assert types[(fp, p)] == infer(cells), (fp, p)


def infer(cells: list[str]) -> str:
    if not cells:
        return "string"
    ints = all(re.fullmatch(r"[+-]?[0-9]+", c) for c in cells)
    if ints and all(-2**31 <= int(c) < 2**31 for c in cells):
        return "int"
    if ints and all(-2**63 <= int(c) < 2**63 for c in cells):
        return "bigint"
    if all(re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", c) for c in cells):
        return "double"
    if all(c.lower() in ("true", "false") for c in cells):
        return "boolean"
    return "string"


def test_adapters_cover_every_data_record(spark):
    folder = data_dir("sf0.01")
    parsed = exports_jobs.read_export_files_job(spark, folder)
    per_year = {r.year: r["count"] for r in parsed.groupBy("year").count().collect()}
    records = spark.read.parquet(f"{folder}/export_records.parquet")
    for year, count in per_year.items():
        adapted = exports_jobs.adapt_export_year(records, year)
        assert adapted.count() == count
        assert adapted.select("file_path", "record_no").distinct().count() == count


def test_adapt_2017_rules(spark):
    # Made-up 2017 export for the test: a header, one dollar row and one euro row.
    header = ("Respondent,Country,YearsProgram,DeveloperType,JobSatisfaction,FormalEducation,WantWorkLanguage,"
              "HaveWorkedFramework,Overpaid,SiteFoundAnswer,ExpectedSalary,HighestEducationParents")
    rows = [
        (0, header),
        (1, '1,Chile,3 to 4 years,"Developer, back-end;Student",7,Master,Python; SQL,Go,'
            'U.S. dollars ($),Often,55000,Male'),
        (2, "2,Peru,11 to 12 years,,NA,,,,Euros (€),,55000,"),
    ]
    records = spark.createDataFrame([("x/2017-survey/a.csv", n, r) for n, r in rows],
                                    "file_path string, record_no bigint, record string")
    got = {r.record_no: r for r in exports_jobs.adapt_export_year(records, 2017).collect()}
    assert got[1].annual_compensation_usd == "50,000 - 60,000"
    assert got[1].occupation == "Developer, back-end"
    assert got[1].experience_years == "2-5"
    assert got[1].sex == "Male"
    assert got[1].prog_language_proficient_in == "Python; SQL"
    assert got[2].annual_compensation_usd is None
    assert got[2].experience_years == "NA"
    assert got[2].sex == "Unknown"


def test_adapt_2011_blocks(spark):
    # Made-up 2011 export for the test: a checkbox block of languages after its question.
    header = ("What Country or Region do you live in?,How old are you?,"
              "How many years of IT/Programming experience do you have?,"
              "Which of the following best describes your occupation?,What operating system do you use the most?,"
              "Please rate your job/career satisfaction,\"Including bonus, what is your annual compensation in USD?\","
              "Which languages are you proficient in?,,,Which technology products do you own? "
              "(You can choose more than one),")
    rows = [(0, header), (1, "Response,Response,Response,Response,Response,Response,Response,Java,SQL,Go,x,y"),
            (2, 'Chile,25-29,41310,Dev,Windows 7,Love my job,"$40,000 - $60,000",Java,,Go,,Phone'),
            (3, "Peru,,11,,Ubuntu,,Student / Unemployed,,,,,")]
    records = spark.createDataFrame([("x/2011-survey/a.csv", n, r) for n, r in rows],
                                    "file_path string, record_no bigint, record string")
    got = {r.record_no: r for r in exports_jobs.adapt_export_year(records, 2011).collect()}
    assert set(got) == {2, 3}
    assert got[2].prog_language_proficient_in == "Java, Go"
    assert got[2].tech_own == "Phone"
    assert got[2].annual_compensation_usd == "40,000 - 60,000"
    assert got[2].experience_years == "2-5" and got[2].os_used == "Windows"
    assert got[3].prog_language_proficient_in == "" and got[3].os_used is None
    assert got[3].annual_compensation_usd == "0" and got[3].experience_years == "11+"
