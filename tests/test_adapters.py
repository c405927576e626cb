"""Every edition adapter checked against a plain-Python statement of its rules, row by row."""

from __future__ import annotations

import csv
import io
import re

import pandas as pd
import pytest

from harmonia.plans import exports_jobs
from tests.conftest import data_dir

ANSWERS = ["country", "sex", "age", "education", "occupation", "experience_years", "annual_compensation_usd",
           "job_satisfaction", "tech_own", "os_used", "prog_language_proficient_in", "prog_language_desired"]


def parse(record):
    return next(csv.reader(io.StringIO(record, newline=""))) if record else [""]


def names_of(values):
    return [f"_c{i}" if x == "" else (f"{x}{i}" if values.count(x) > 1 else x) for i, x in enumerate(values)]


def num(x):
    if x is None:
        return None
    m = re.fullmatch(r"\s*([+-]?[0-9]+)(\.[0-9]*)?\s*", x)
    return int(m.group(1)) if m else None


def band(x):
    n = num(x)
    if n is None:
        return None
    if n == 0:
        return "0"
    if n < 10000:
        return "<10,000"
    if n < 170000:
        a = n // 10000 * 10000
        return f"{a:,} - {a + 10000:,}"
    if n > 200000:
        return ">200,000"
    return None


def joined(values):
    return ", ".join(v for v in values if v not in (None, ""))


def first(x):
    return None if x is None else x.split(";")[0]


def free_sex(x):
    if x is None:
        return "Unknown"
    t = x.lower()
    if t in ("prefer not to disclose", "i prefer not to answer", "i don't know/not sure") or any(
            k in t for k in ("degree", "high schoocollege", "primary", "no education")):
        return "Unknown"
    if t == "male":
        return "Male"
    if t == "female":
        return "Female"
    if any(k in t for k in ("non-binary", "genderqueer", "gender non-conforming")):
        return "Non-binary"
    if "transgender" in t:
        return "Transgender"
    if "other" in t:
        return "Other"
    return "Multiple" if ";" in t else "Other"


def label_sex(x):
    return {"Man": "Male", "Woman": "Female"}.get(x)


def exp_number(x):
    n = num(x)
    if n is None:
        return None
    return "<2" if n < 2 else "2-5" if n <= 5 else "6-10" if n <= 10 else "11+"


def age_number(x):
    if x is None:
        return "null"
    n = num(x)
    if n is None:
        return ">60"
    if n < 20:
        return "< 20"
    for lo, hi in ((20, 24), (25, 29), (30, 34), (35, 39), (40, 50), (51, 60)):
        if lo <= n <= hi:
            return f"{lo}-{hi}"
    return ">60"


def age_label(x, sep):
    if x == "Under 18 years old":
        return "<18"
    if x == "65 years or older":
        return ">65"
    for b in ("18-24", "25-34", "35-44", "45-54", "55-64"):
        if x == b.replace("-", sep) + " years old":
            return b
    return None


def pay_label(x, special):
    if x is None:
        return None
    if x in special:
        return special[x]
    return x.replace("$", "")


def early_os(x):
    if x is None:
        return None
    if x.startswith("Windows"):
        return "Windows"
    if x == "Linux":
        return "Linux"
    return "Mac OS" if x.startswith("Mac OS") else None


class Row:
    def __init__(self, names, values):
        self.names = names
        self.values = [v if v != "" else None for v in values]

    def at(self, i):
        return self.values[i] if 0 <= i < len(self.values) else None

    def named(self, name):
        return self.at(self.names.index(name)) if name in self.names else None

    def prefixed(self, prefix):
        for i, n in enumerate(self.names):
            if n.startswith(prefix):
                return self.at(i)
        return None

    def block(self, prefix):
        start = next(i for i, n in enumerate(self.names) if n.startswith(prefix))
        end = start + 1
        while end < len(self.names) and re.fullmatch(r"_c[0-9]+", self.names[end]):
            end += 1
        return [self.at(i) for i in range(start, end)]

    def span(self, a, b):
        return [self.at(i) for i in range(self.names.index(a), self.names.index(b) + 1)]


EXP_CODES = {2011: ("41310", "41435"), 2012: ("41070", "40944"), 2013: ("2/5/2013", "6/10/2013"),
             2014: ("2/5/2014", "6/10/2014")}
RANGE_EXP = {"Less than 1 year": "<2", "1 - 2 years": "<2", "2 - 5 years": "2-5", "6 - 10 years": "6-10",
             "11+ years": "11+"}


def expected_row(year, r):
    out = dict.fromkeys(ANSWERS)
    if year <= 2014:
        two, six = EXP_CODES[year]
        out["experience_years"] = {"<2": "<2", two: "2-5", six: "6-10", "11": "11+"}.get(
            r.prefixed("How many years"))
        out["age"] = r.prefixed("How old")
        out["occupation"] = r.prefixed("Which of the following best describes")
        refuse = {} if year == 2011 else {"Rather not say": None}
        special = {"Student / Unemployed": "0", **refuse}
        if year == 2014:
            out["country"] = r.prefixed("What Country do you live in")
            out["sex"] = r.prefixed("What is your gender")
            out["os_used"] = r.prefixed("Which desktop operating system")
        else:
            out["country"] = r.prefixed("What Country or Region")
            os_q = "What operating system" if year == 2011 else "Which desktop operating system"
            out["os_used"] = early_os(r.prefixed(os_q))
        if year == 2011:
            out["job_satisfaction"] = r.prefixed("Please rate")
        if year == 2012:
            out["job_satisfaction"] = r.prefixed("What best describes your career")
        if year in (2011, 2012):
            out["annual_compensation_usd"] = pay_label(r.prefixed("Including bonus"), special)
            out["tech_own"] = joined(r.block("Which technology products"))
            out["prog_language_proficient_in"] = joined(r.block("Which languages are you proficient"))
        else:
            out["prog_language_proficient_in"] = joined(r.block("Which of the following languages"))
            out["prog_language_desired"] = joined(r.block("Which technologies are you excited"))
        if year == 2013:
            out["annual_compensation_usd"] = pay_label(r.prefixed("What best describes your career"), special)
            out["job_satisfaction"] = r.prefixed("Have you changed jobs")
            out["tech_own"] = joined([r.prefixed("Including bonus")] + r.block("Which technology products"))
        if year == 2014:
            out["annual_compensation_usd"] = pay_label(r.prefixed("Including bonus"), special)
            out["tech_own"] = joined(r.block("Which technology products"))
    elif year == 2015:
        out.update(country=r.named("_c0"), age=r.named("_c1"), sex=r.named("_c2"), occupation=r.named("_c5"),
                   os_used=r.named("_c6"), job_satisfaction=r.named("_c109"))
        out["experience_years"] = RANGE_EXP.get(r.named("_c4"))
        out["annual_compensation_usd"] = pay_label(r.named("_c105"), {
            "Unemployed": "0", "Rather not say": None, "Less than $20,000": "<20,000",
            "More than $160,000": ">160,000"})
        out["tech_own"] = joined([r.named("Select all that apply8"), r.named("_c9"), r.named("_c48")])
        out["prog_language_proficient_in"] = joined(r.span("_c10", "_c47") + [r.named("_c49"), r.named("_c50")])
        out["prog_language_desired"] = joined(r.span("_c53", "_c90") + [r.named("_c92"), r.named("_c93")])
        out["education"] = joined([r.named("Select all that apply94")] + r.span("_c95", "_c104"))
    elif year == 2016:
        out.update(country=r.named("country"), age=r.named("age_range"), sex=r.named("gender"),
                   education=r.named("education"), occupation=r.named("occupation"),
                   job_satisfaction=r.named("job_satisfaction"), os_used=r.named("desktop_os"),
                   prog_language_proficient_in=r.named("tech_do"), prog_language_desired=r.named("tech_want"))
        out["experience_years"] = RANGE_EXP.get(r.named("experience_range"))
        out["annual_compensation_usd"] = pay_label(r.named("salary_range"), {
            "Unemployed": "0", "Rather not say": None, "Less than $10,000": "<10,000",
            "More than $200,000": ">200,000"})
    elif year == 2017:
        out.update(country=r.named("Country"), education=r.named("FormalEducation"),
                   job_satisfaction=r.named("JobSatisfaction"), tech_own=r.named("SiteFoundAnswer"),
                   prog_language_proficient_in=r.named("WantWorkLanguage"),
                   prog_language_desired=r.named("HaveWorkedFramework"))
        out["sex"] = free_sex(r.named("HighestEducationParents"))
        out["occupation"] = first(r.named("DeveloperType"))
        y = r.named("YearsProgram")
        m = re.fullmatch(r"(\d+) to (\d+) years", y or "")
        exp = "NA"
        if y in ("Less than a year", "1 to 2 years", "2 to 3 years"):
            exp = "<2"
        elif y == "20 or more years":
            exp = "11+"
        elif m and int(m.group(2)) == int(m.group(1)) + 1:
            n = int(m.group(1))
            exp = "2-5" if 3 <= n <= 5 else "6-10" if 6 <= n <= 9 else "11+" if (
                n == 10 or 12 <= n <= 15 or 17 <= n <= 19) else "NA"
        out["experience_years"] = exp
        dollars = r.named("ExpectedSalary") if r.named("Overpaid") == "U.S. dollars ($)" else None
        out["annual_compensation_usd"] = band(dollars)
    elif year == 2018:
        out.update(country=r.named("Country"), education=r.named("FormalEducation"),
                   job_satisfaction=r.named("JobSatisfaction"),
                   prog_language_proficient_in=r.named("LanguageWorkedWith"),
                   prog_language_desired=r.named("LanguageDesireNextYear"))
        out["occupation"] = first(r.named("DevType"))
        y = r.named("YearsCoding")
        late = {f"{a}-{a + 2} years" for a in range(12, 28, 3)} | {"30 or more years"}
        out["experience_years"] = ("<2" if y == "0-2 years" else "2-5" if y == "3-5 years" else
                                   "6-10" if y in ("6-8 years", "9-11 years") else "11+" if y in late else None)
        out["annual_compensation_usd"] = band(r.named("ConvertedSalary"))
        out["os_used"] = {"Windows": "Windows", "Linux-based": "Linux", "MacOS": "Mac OS"}.get(
            r.named("OperatingSystem"))
        out["sex"] = free_sex(r.named("Gender"))
        out["age"] = age_label(r.named("Age"), " - ")
    elif year in (2019, 2020):
        dev = r.named("DevType")
        out.update(country=r.named("Country"), education=r.named("EdLevel"),
                   occupation=dev if year == 2019 else first(dev), job_satisfaction=r.named("JobSat"),
                   prog_language_proficient_in=r.named("LanguageWorkedWith"),
                   prog_language_desired=r.named("LanguageWorkedWith"))
        out["experience_years"] = exp_number(r.named("YearsCode"))
        out["annual_compensation_usd"] = band(r.named("ConvertedComp"))
        os_raw = r.named("OpSys")
        fam = {"Windows": "Windows", "Linux-based": "Linux", "MacOS": "Mac OS"}.get(os_raw)
        if year == 2020 and fam is None:
            fam = None if os_raw == "NA" else "Others"
        out["os_used"] = fam
        out["sex"] = label_sex(r.named("Gender"))
        out["age"] = age_number(r.named("Age"))
    else:
        dev = r.named("DevType")
        out.update(country=r.named("Country"), education=r.named("EdLevel"),
                   prog_language_proficient_in=r.named("LanguageHaveWorkedWith"),
                   prog_language_desired=r.named("LanguageWantToWorkWith"),
                   occupation=first(dev) if year <= 2022 else dev)
        out["experience_years"] = exp_number(r.named("YearsCode"))
        out["annual_compensation_usd"] = band(r.named("ConvertedCompYearly"))
        out["age"] = age_label(r.named("Age"), "-")
        if year <= 2022:
            out["sex"] = label_sex(r.named("Gender"))
        if year == 2021:
            x = r.named("OpSys")
            out["os_used"] = (None if x is None else "Windows" if x.startswith("Windows") else
                              "Linux" if x == "Linux-based" else "Mac OS" if x.startswith("MacOS") else "Other")
        else:
            x = r.named("OpSysProfessional use") or ""
            linux = ("Linux",) if year == 2022 else ("Linux", "Ubuntu", "Arch")
            mac = ("macOS",) if year == 2022 else ("macOS", "MacOS", "iOs")
            out["os_used"] = ("Windows" if x.startswith("Windows") else "Linux" if x.startswith(linux) else
                              "Mac OS" if x.startswith(mac) else None)
        if year == 2024:
            out["job_satisfaction"] = r.named("JobSat")
    return out


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def exports(request):
    folder = data_dir(request.param)
    return folder, pd.read_parquet(f"{folder}/export_records.parquet")


@pytest.mark.parametrize("year", list(range(2011, 2025)))
def test_adapter_matches_rules(spark, exports, year):
    folder, pdf = exports
    files = [fp for fp in pdf.file_path.unique() if re.search(r"20\d\d", fp).group(0) == str(year)]
    expected = {}
    for fp in files:
        group = pdf[pdf.file_path == fp]
        names = names_of(parse(group[group.record_no == 0].record.iloc[0]))
        skip = 1 if year <= 2015 else 0
        for r in group[group.record_no > skip].itertuples():
            expected[(fp, r.record_no)] = expected_row(year, Row(names, parse(r.record)))
    records = spark.read.parquet(f"{folder}/export_records.parquet")
    got = {(r.file_path, r.record_no): {c: r[c] for c in ANSWERS}
           for r in exports_jobs.adapt_export_year(records, year).collect()}
    assert set(got) == set(expected)
    bad = [(k, c, got[k][c], expected[k][c]) for k in expected for c in ANSWERS if got[k][c] != expected[k][c]]
    assert not bad, bad[:5]
