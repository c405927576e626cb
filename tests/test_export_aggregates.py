"""Pay bands, pay percentiles, distinct-answer estimates and archive members on the given tables."""

from __future__ import annotations

import collections
import hashlib
import io
import re
import zipfile

import pandas as pd
import pytest

from harmonia.plans import analysis, exports_jobs
from tests.conftest import data_dir
from tests.test_adapters import band, names_of, num, parse

PAY = {2017: "ExpectedSalary", 2018: "ConvertedSalary", 2019: "ConvertedComp", 2020: "ConvertedComp",
       2021: "ConvertedCompYearly", 2022: "ConvertedCompYearly", 2023: "ConvertedCompYearly",
       2024: "ConvertedCompYearly"}


def amounts(folder):
    pdf = pd.read_parquet(f"{folder}/export_records.parquet")
    out = []
    for fp, group in pdf.groupby("file_path"):
        year = int(re.search(r"20\d\d", fp).group(0))
        if year not in PAY:
            continue
        names = names_of(parse(group[group.record_no == 0].record.iloc[0]))
        for rec in group[group.record_no > 0].record:
            values = parse(rec)
            fields = {n: (values[i] if i < len(values) and values[i] != "" else None) for i, n in enumerate(names)}
            amount = fields.get(PAY[year])
            if year == 2017 and fields.get("Overpaid") != "U.S. dollars ($)":
                amount = None
            out.append((year, amount))
    return out


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_pay_bands_and_percentiles(spark, table_set):
    folder = data_dir(table_set)
    rows = amounts(folder)
    want = collections.Counter((y, band(a)) for y, a in rows)
    got = {(r.year, r.band): r.responses for r in exports_jobs.pay_band_from_amount_job(spark, folder).collect()}
    assert got == dict(want)
    per_year = collections.defaultdict(list)
    for y, a in rows:
        if num(a) is not None:
            per_year[y].append(float(num(a)))
    result = {r.year: r for r in exports_jobs.approx_pay_percentiles_job(spark, folder).collect()}
    assert set(result) == set(per_year)
    for year, values in per_year.items():
        values.sort()
        n = len(values)
        assert result[year].n == n
        for p, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.9, "p90")):
            v = result[year][name]
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - p * n) for r in ranks) <= 0.01 * n + 1


def test_distinct_estimates_within_bound(spark):
    folder = data_dir("sf0.1")
    pdf = pd.read_parquet(f"{folder}/year_responses.parquet")
    got = {(r.year, r.column_name): r.estimate for r in analysis.approx_distinct_answers_job(spark, folder).collect()}
    for (year, column), estimate in got.items():
        exact = pdf.loc[pdf.year == year, column].dropna().nunique()
        assert abs(estimate - exact) <= 0.05 * exact + 1, (year, column, estimate, exact)
