"""Year adapters: one declarative spec per edition, from export fields to the canonical table.

Each spec names the source columns an edition's answers come from and the
recoder applied to each.  Source columns are located once per export file
on its header (by exact name, by name prefix, or as a checkbox block: a
named column plus the unnamed ``_c`` columns after it), so every data
record only does positional lookups.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harmonia.functions import recode as R
from harmonia.functions.normalize import sex_from_free_text, sex_from_label
from harmonia.functions.rules import first_choice, join_answer_array
from harmonia.operators.joins import join_small
from harmonia.schema import ANSWER_COLUMNS

UNNAMED = r"^_c[0-9]+$"


class Layout:
    """Collects per-file header positions an edition spec asks for.

    Methods return Columns over a data record's ``values``.  The positions
    they read are computed once per file on its header row (``names``) and
    carried to the records as one array column, ``_layout``, so the record
    side stays narrow however many positions a spec needs.
    """

    COLUMN = "_layout"

    def __init__(self) -> None:
        self.exprs: list[Column] = []
        self._keys: dict[tuple, int] = {}

    def header_array(self) -> Column:
        """The header-side array of all requested positions (1-based, 0 when absent)."""
        if not self.exprs:
            return F.array().cast("array<bigint>")
        return F.array(*[e.cast("bigint") for e in self.exprs])

    def finds_any(self) -> Column:
        """Whether a header has at least one of the columns asked for."""
        places = [e for key, e in zip(self._keys, self.exprs, strict=True) if key[0] != "block_len"]
        return F.exists(F.array(*places), lambda at: at > 0)

    def _position(self, key: tuple, expr: Column) -> Column:
        if key not in self._keys:
            self._keys[key] = len(self.exprs)
            self.exprs.append(expr)
        return F.get(F.col(self.COLUMN), F.lit(self._keys[key]))

    @staticmethod
    def _value(position: Column) -> Column:
        return F.get(F.col("values"), position - 1)

    @staticmethod
    def _named_at(name: str) -> Column:
        return F.array_position(F.col("names"), name)

    @staticmethod
    def _prefix_at(prefix: str) -> Column:
        return F.array_position(F.transform(F.col("names"), lambda n: n.startswith(prefix)), True)

    def named(self, name: str) -> Column:
        """Value of the column with exactly this name (NULL if the header lacks it)."""
        return self._value(self._position(("named", name), self._named_at(name)))

    def prefixed(self, prefix: str) -> Column:
        """Value of the first column whose name starts with ``prefix``."""
        return self._value(self._position(("prefix", prefix), self._prefix_at(prefix)))

    def block(self, prefix: str) -> Column:
        """Values of a checkbox block: the column named ``prefix...`` and the ``_c`` columns after it."""
        names = F.col("names")
        first = self._prefix_at(prefix)
        after = F.slice(names, first + 1, F.greatest(F.size(names), F.lit(1)))
        stop = F.array_position(F.transform(after, lambda n: ~n.rlike(UNNAMED)), True)
        width = F.when(stop == 0, F.size(names) - first + 1).otherwise(stop)
        start = self._position(("prefix", prefix), first)
        length = self._position(("block_len", prefix), width)
        return F.when(start > 0, F.slice(F.col("values"), start, length))

    def span(self, first: str, last: str) -> Column:
        """Values from the column named ``first`` to the column named ``last``, inclusive."""
        lo = self._position(("named", first), self._named_at(first))
        hi = self._position(("named", last), self._named_at(last))
        return F.when((lo > 0) & (hi >= lo), F.slice(F.col("values"), lo, hi - lo + 1))


class Many:
    """Marks a value array (a checkbox block or span) among the parts of :func:`_join`."""

    def __init__(self, values: Column) -> None:
        self.values = values


def _join(*parts: Column | Many) -> Column:
    """Join single values and value arrays in order with ', ', skipping NULL and empty."""
    empty = F.array().cast("array<string>")
    arrays = [F.coalesce(p.values, empty) if isinstance(p, Many) else F.array(p) for p in parts]
    return join_answer_array(F.flatten(F.array(*arrays)))


Spec = Callable[[Layout, bool], dict[str, Column]]


def _early(year: int) -> Spec:
    """2011-2014 share most questions; differences are keyed on the year."""

    def spec(h: Layout, corrected: bool = False) -> dict[str, Column]:
        cols = {
            "age": h.prefixed("How old"),
            "occupation": h.prefixed("Which of the following best describes"),
            "experience_years": R.experience_from_code(h.prefixed("How many years"), year, corrected),
        }
        if year == 2014:
            cols["country"] = h.prefixed("What Country do you live in")
            cols["sex"] = h.prefixed("What is your gender")
        else:
            cols["country"] = h.prefixed("What Country or Region")
        if year == 2011:
            cols["job_satisfaction"] = h.prefixed("Please rate")
            cols["os_used"] = R.os_early(h.prefixed("What operating system"))
        elif year in (2012, 2013):
            cols["os_used"] = R.os_early(h.prefixed("Which desktop operating system"))
        else:
            cols["os_used"] = h.prefixed("Which desktop operating system")
        if year == 2012:
            cols["job_satisfaction"] = h.prefixed("What best describes your career")
        if year in (2011, 2012):
            cols["annual_compensation_usd"] = R.compensation_from_label(h.prefixed("Including bonus"), year)
            cols["tech_own"] = _join(Many(h.block("Which technology products")))
            cols["prog_language_proficient_in"] = _join(Many(h.block("Which languages are you proficient")))
        else:
            cols["prog_language_proficient_in"] = _join(Many(h.block("Which of the following languages")))
            cols["prog_language_desired"] = _join(Many(h.block("Which technologies are you excited")))
        if year == 2013:
            # This edition's pay and satisfaction come from the neighbouring questions.
            cols["annual_compensation_usd"] = R.compensation_from_label(
                h.prefixed("What best describes your career"), year)
            cols["job_satisfaction"] = h.prefixed("Have you changed jobs")
            cols["tech_own"] = _join(h.prefixed("Including bonus"), Many(h.block("Which technology products")))
        if year == 2014:
            cols["annual_compensation_usd"] = R.compensation_from_label(h.prefixed("Including bonus"), year)
            cols["tech_own"] = _join(Many(h.block("Which technology products")))
        return cols

    return spec


def _spec_2015(h: Layout, corrected: bool = False) -> dict[str, Column]:
    def cols(*names: str) -> list[Column]:
        return [h.named(n) for n in names]

    return {
        "country": h.named("_c0"),
        "age": h.named("_c1"),
        "sex": h.named("_c2"),
        "occupation": h.named("_c5"),
        "os_used": h.named("_c6"),
        "job_satisfaction": h.named("_c109"),
        "experience_years": R.experience_from_range(h.named("_c4")),
        "annual_compensation_usd": R.compensation_from_label(h.named("_c105"), 2015),
        "tech_own": _join(*cols("Select all that apply8", "_c9", "_c48")),
        "prog_language_proficient_in": _join(Many(h.span("_c10", "_c47")), *cols("_c49", "_c50")),
        "prog_language_desired": _join(Many(h.span("_c53", "_c90")), *cols("_c92", "_c93")),
        "education": _join(h.named("Select all that apply94"), Many(h.span("_c95", "_c104"))),
    }


def _spec_2016(h: Layout, corrected: bool = False) -> dict[str, Column]:
    return {
        "country": h.named("country"),
        "age": h.named("age_range"),
        "sex": h.named("gender"),
        "education": h.named("education"),
        "occupation": h.named("occupation"),
        "job_satisfaction": h.named("job_satisfaction"),
        "os_used": h.named("desktop_os"),
        "prog_language_proficient_in": h.named("tech_do"),
        "prog_language_desired": h.named("tech_want"),
        "experience_years": R.experience_from_range(h.named("experience_range")),
        "annual_compensation_usd": R.compensation_from_label(h.named("salary_range"), 2016),
    }


def _spec_2017(h: Layout, corrected: bool = False) -> dict[str, Column]:
    # This edition's sex and language answers come from the neighbouring questions.
    dollars = R.amount_in_currency(h.named("ExpectedSalary"), h.named("Overpaid"))
    return {
        "country": h.named("Country"),
        "education": h.named("FormalEducation"),
        "job_satisfaction": h.named("JobSatisfaction"),
        "tech_own": h.named("SiteFoundAnswer"),
        "prog_language_proficient_in": h.named("WantWorkLanguage"),
        "prog_language_desired": h.named("HaveWorkedFramework"),
        "sex": sex_from_free_text(h.named("HighestEducationParents")),
        "occupation": first_choice(h.named("DeveloperType")),
        "experience_years": R.experience_2017(h.named("YearsProgram"), corrected),
        "annual_compensation_usd": R.pay_band(dollars, corrected),
    }


def _spec_2018(h: Layout, corrected: bool = False) -> dict[str, Column]:
    return {
        "country": h.named("Country"),
        "education": h.named("FormalEducation"),
        "job_satisfaction": h.named("JobSatisfaction"),
        "prog_language_proficient_in": h.named("LanguageWorkedWith"),
        "prog_language_desired": h.named("LanguageDesireNextYear"),
        "occupation": first_choice(h.named("DevType")),
        "experience_years": R.experience_2018(h.named("YearsCoding")),
        "annual_compensation_usd": R.pay_band(h.named("ConvertedSalary"), corrected),
        "os_used": R.os_from_label(h.named("OperatingSystem"), 2018),
        "sex": sex_from_free_text(h.named("Gender")),
        "age": R.age_from_label(h.named("Age"), 2018),
    }


def _numeric(year: int) -> Spec:
    """2019-2020: numeric age, experience and pay; desired languages copy the used ones.

    With ``corrected`` desired languages come from their own question and
    NULL or non-numeric ages stay NULL.
    """

    def spec(h: Layout, corrected: bool = False) -> dict[str, Column]:
        dev = h.named("DevType")
        desired = h.named("LanguageDesireNextYear") if corrected else h.named("LanguageWorkedWith")
        return {
            "country": h.named("Country"),
            "education": h.named("EdLevel"),
            "occupation": dev if year == 2019 else first_choice(dev),
            "job_satisfaction": h.named("JobSat"),
            "prog_language_proficient_in": h.named("LanguageWorkedWith"),
            "prog_language_desired": desired,
            "experience_years": R.experience_from_number(h.named("YearsCode")),
            "annual_compensation_usd": R.pay_band(h.named("ConvertedComp"), corrected),
            "os_used": R.os_from_label(h.named("OpSys"), year),
            "sex": sex_from_label(h.named("Gender")),
            "age": R.age_from_number(h.named("Age"), corrected),
        }

    return spec


def _recent(year: int) -> Spec:
    """2021-2024: labelled age, numeric experience and pay, OS by prefix."""

    def spec(h: Layout, corrected: bool = False) -> dict[str, Column]:
        dev = h.named("DevType")
        cols = {
            "country": h.named("Country"),
            "education": h.named("EdLevel"),
            "prog_language_proficient_in": h.named("LanguageHaveWorkedWith"),
            "prog_language_desired": h.named("LanguageWantToWorkWith"),
            "occupation": first_choice(dev) if year <= 2022 else dev,
            "experience_years": R.experience_from_number(h.named("YearsCode")),
            "annual_compensation_usd": R.pay_band(h.named("ConvertedCompYearly"), corrected),
            "age": R.age_from_label(h.named("Age"), year),
        }
        if year <= 2022:
            cols["sex"] = sex_from_label(h.named("Gender"))
        if year == 2021:
            cols["os_used"] = R.os_2021(h.named("OpSys"))
        else:
            cols["os_used"] = R.os_from_prefix(h.named("OpSysProfessional use"), year)
        if year == 2024:
            cols["job_satisfaction"] = h.named("JobSat")
        return cols

    return spec


EDITIONS: dict[int, Spec] = {
    2011: _early(2011), 2012: _early(2012), 2013: _early(2013), 2014: _early(2014),
    2015: _spec_2015, 2016: _spec_2016, 2017: _spec_2017, 2018: _spec_2018,
    2019: _numeric(2019), 2020: _numeric(2020),
    2021: _recent(2021), 2022: _recent(2022), 2023: _recent(2023), 2024: _recent(2024),
}


def headers_without_questions(headers: DataFrame) -> DataFrame:
    """The rows of ``headers`` that have none of the columns their edition's answers come from."""
    asked = F.lit(True)
    for year, spec in EDITIONS.items():
        layout = Layout()
        spec(layout, False)
        asked = F.when(F.col("year") == year, layout.finds_any()).otherwise(asked)
    return headers.filter(~asked)


def adapt_year(values: DataFrame, headers: DataFrame, year: int, corrected: bool = False) -> DataFrame:
    """Conform one edition's data records to the canonical columns.

    ``values`` holds data records (``file_path, record_no, year, values``)
    and ``headers`` one row per file (``file_path, year, names``).  Raises
    ``ValueError`` for an edition without a spec.  ``corrected`` applies the
    fixes for the known defects of the published rules (swapped 2012
    serials, the 170,000-200,000 pay gap, unbanded 2017 labels, copied 2019-2020
    desired languages and the text 'null' for missing ages).
    """
    if year not in EDITIONS:
        raise ValueError(f"no adapter for edition {year}")
    layout = Layout()
    cols = EDITIONS[year](layout, corrected)
    per_file = headers.filter(F.col("year") == year).select(
        "file_path", layout.header_array().alias(Layout.COLUMN)
    )
    rows = join_small(values.filter(F.col("year") == year), per_file, "file_path")
    out = [F.lit(year).cast("int").alias("year")]
    out += [cols.get(c, F.lit(None)).cast("string").alias(c) for c in ANSWER_COLUMNS]
    return rows.select("file_path", "record_no", *out)


def adapt_years(values: DataFrame, headers: DataFrame, years, corrected: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """Conform several editions' data records in one pass.

    Every file's header gets the positions its own edition's spec needs (an
    array laid out by that edition's spec), the data
    records are joined with them once, and each canonical column is one
    ``CASE`` on the edition.  The records are scanned and parsed once,
    however many editions they hold.  Columns of ``values`` named in ``keep``
    are carried along.
    """
    years = [y for y in years if y in EDITIONS]
    layouts, specs = {}, {}
    for year in years:
        layouts[year] = Layout()
        specs[year] = EDITIONS[year](layouts[year], corrected)
    is_year = F.col("year")
    layout = None
    for year in years:
        branch = layouts[year].header_array()
        layout = F.when(is_year == year, branch) if layout is None else layout.when(is_year == year, branch)
    per_file = headers.filter(is_year.isin(years)).select("file_path", layout.alias(Layout.COLUMN))
    rows = join_small(values.filter(is_year.isin(years)), per_file, "file_path")
    out = []
    for c in ANSWER_COLUMNS:
        expr = None
        for year in years:
            value = specs[year].get(c, F.lit(None)).cast("string")
            expr = F.when(is_year == year, value) if expr is None else expr.when(is_year == year, value)
        out.append(expr.alias(c))
    return rows.select("file_path", "record_no", is_year.cast("int").alias("year"), *keep, *out)
