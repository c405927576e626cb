"""Per-edition recoders used by the year adapters.

Each edition stored experience, pay, age and operating system in its own
vocabulary.  These functions turn one edition's raw answer into the value
stored in the canonical yearly table.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from harmonia.functions.numbers import integer_part
from harmonia.functions.rules import classify, one_of, recode, starts_with_any

# --- experience -------------------------------------------------------------

# 2011-2014 stored the experience bands as spreadsheet dates or serials.
EXPERIENCE_DATE_CODES = {
    2011: [("<2", ["<2"]), ("2-5", ["41310"]), ("6-10", ["41435"]), ("11+", ["11"])],
    2012: [("<2", ["<2"]), ("2-5", ["41070"]), ("6-10", ["40944"]), ("11+", ["11"])],
    2013: [("<2", ["<2"]), ("2-5", ["2/5/2013"]), ("6-10", ["6/10/2013"]), ("11+", ["11"])],
    2014: [("<2", ["<2"]), ("2-5", ["2/5/2014"]), ("6-10", ["6/10/2014"]), ("11+", ["11"])],
}

# 2015-2016 experience labels.
EXPERIENCE_RANGE_LABELS = [
    ("<2", ["Less than 1 year", "1 - 2 years"]),
    ("2-5", ["2 - 5 years"]),
    ("6-10", ["6 - 10 years"]),
    ("11+", ["11+ years"]),
]


def _years_label(n: int) -> str:
    return f"{n} to {n + 1} years"


# 2017 labels: 'n to n+1 years'.  '11 to 12' and '16 to 17' have no band.
EXPERIENCE_2017 = [
    ("<2", ["Less than a year", _years_label(1), _years_label(2)]),
    ("2-5", [_years_label(n) for n in (3, 4, 5)]),
    ("6-10", [_years_label(n) for n in (6, 7, 8, 9)]),
    ("11+", [_years_label(n) for n in (10, 12, 13, 14, 15, 17, 18, 19)] + ["20 or more years"]),
]

# 2018 labels in three-year steps.
EXPERIENCE_2018 = [
    ("<2", ["0-2 years"]),
    ("2-5", ["3-5 years"]),
    ("6-10", ["6-8 years", "9-11 years"]),
    ("11+", [f"{a}-{a + 2} years" for a in range(12, 28, 3)] + ["30 or more years"]),
]


# Spreadsheet serials of 2012 read as dates: 40944 is 5 February ("2-5") and
# 41070 is 10 June ("6-10"); the published table has them the other way round.
EXPERIENCE_2012_CORRECTED = [("<2", ["<2"]), ("2-5", ["40944"]), ("6-10", ["41070"]), ("11+", ["11"])]


def experience_from_code(c: Column, year: int, corrected: bool = False) -> Column:
    """2011-2014: experience band from a date or serial code; else NULL."""
    if corrected and year == 2012:
        return recode(c, EXPERIENCE_2012_CORRECTED)
    return recode(c, EXPERIENCE_DATE_CODES[year])


def experience_from_range(c: Column) -> Column:
    """2015-2016: experience band from a range label; else NULL."""
    return recode(c, EXPERIENCE_RANGE_LABELS)


def experience_2017(c: Column, corrected: bool = False) -> Column:
    """2017: experience band from 'n to n+1 years'; anything else is the text 'NA'.

    With ``corrected`` the two labels missing from the published table
    ('11 to 12 years', '16 to 17 years') are banded as 11+.
    """
    if corrected:
        table = EXPERIENCE_2017[:-1] + [("11+", EXPERIENCE_2017[-1][1] + [_years_label(11), _years_label(16)])]
        return recode(c, table, otherwise="NA")
    return recode(c, EXPERIENCE_2017, otherwise="NA")


def experience_2018(c: Column) -> Column:
    """2018: experience band from three-year labels; else NULL."""
    return recode(c, EXPERIENCE_2018)


def experience_from_number(c: Column) -> Column:
    """2019 on: whole years into <2, 2-5, 6-10, 11+; non-numeric gives NULL."""
    n = integer_part(c)
    return (
        F.when(n < 2, F.lit("<2"))
        .when(n <= 5, F.lit("2-5"))
        .when(n <= 10, F.lit("6-10"))
        .when(n > 10, F.lit("11+"))
    )


# --- pay --------------------------------------------------------------------

# Special pay answers per edition: (answer, stored value or None for NULL).
PAY_SPECIAL = {
    2011: [("Student / Unemployed", "0")],
    2012: [("Student / Unemployed", "0"), ("Rather not say", None)],
    2015: [("Unemployed", "0"), ("Rather not say", None), ("Less than $20,000", "<20,000"),
           ("More than $160,000", ">160,000")],
    2016: [("Unemployed", "0"), ("Rather not say", None), ("Less than $10,000", "<10,000"),
           ("More than $200,000", ">200,000")],
}
PAY_SPECIAL[2013] = PAY_SPECIAL[2012]
PAY_SPECIAL[2014] = PAY_SPECIAL[2012]


def compensation_from_label(c: Column, year: int) -> Column:
    """2011-2016: special pay answers rewritten, every '$' removed from the rest."""
    expr = None
    for answer, value in PAY_SPECIAL[year]:
        cond = c == F.lit(answer)
        out = F.lit(value).cast("string")
        expr = F.when(cond, out) if expr is None else expr.when(cond, out)
    return expr.otherwise(F.translate(c, "$", ""))


def pay_band(amount: Column, corrected: bool = False) -> Column:
    """Band a numeric pay answer into 10,000-wide labels.

    The integer part of a decimal numeral is used.  0 is ``'0'``; other
    values below 10,000 (negatives included) are ``'<10,000'``; values in
    [10,000, 170,000) are ``'a - b'`` with thousands commas; values above
    200,000 are ``'>200,000'``; 170,000 to 200,000, non-numeric text and NULL
    give NULL.  With ``corrected`` the bands continue to 200,000 (which
    falls in ``'190,000 - 200,000'``).
    """
    n = integer_part(amount)
    lo = F.floor(F.least(n, F.lit(199_999)) / F.lit(10_000)) * F.lit(10_000)
    label = F.concat(F.format_number(lo, 0), F.lit(" - "), F.format_number(lo + F.lit(10_000), 0))
    top = 200_000 if corrected else 170_000
    in_bands = (n <= top) if corrected else (n < top)
    return (
        F.when(n == 0, F.lit("0"))
        .when(n < 10_000, F.lit("<10,000"))
        .when(in_bands, label)
        .when(n > 200_000, F.lit(">200,000"))
    )


def amount_in_currency(amount: Column, unit: Column, wanted: str = "U.S. dollars ($)") -> Column:
    """Keep an amount only where its currency answer is the wanted one."""
    return F.when(unit == F.lit(wanted), amount)


# --- age --------------------------------------------------------------------

AGE_LABEL_BANDS = ["18-24", "25-34", "35-44", "45-54", "55-64"]


def age_from_label(c: Column, year: int) -> Column:
    """2018 and 2021 on: shorten age labels; 2018 puts spaces around the hyphen."""
    sep = " - " if year == 2018 else "-"
    table = [("<18", ["Under 18 years old"])]
    table += [(band, [band.replace("-", sep) + " years old"]) for band in AGE_LABEL_BANDS]
    table.append((">65", ["65 years or older"]))
    return recode(c, table)


def age_from_number(c: Column, corrected: bool = False) -> Column:
    """2019-2020: band a numeric age.

    NULL becomes the text ``'null'``; non-numeric text falls through to
    ``'>60'`` as it did in the published tables.  With ``corrected`` both
    give NULL.
    """
    n = integer_part(c)
    if corrected:
        c = n
    return (
        F.when(c.isNull(), F.lit(None if corrected else "null").cast("string"))
        .when(n < 20, F.lit("< 20"))
        .when(n.between(20, 24), F.lit("20-24"))
        .when(n.between(25, 29), F.lit("25-29"))
        .when(n.between(30, 34), F.lit("30-34"))
        .when(n.between(35, 39), F.lit("35-39"))
        .when(n.between(40, 50), F.lit("40-50"))
        .when(n.between(51, 60), F.lit("51-60"))
        .otherwise(F.lit(">60"))
    )


# --- operating system -------------------------------------------------------

# Exact OS labels of 2018-2020 and the family each one stands for.
OS_EXACT_LABELS = [("Windows", ["Windows"]), ("Linux", ["Linux-based"]), ("Mac OS", ["MacOS"])]

# OS prefixes per edition group: (family, prefixes).
OS_PREFIXES_2022 = [("Windows", ["Windows"]), ("Linux", ["Linux"]), ("Mac OS", ["macOS"])]
OS_PREFIXES_2023 = [("Windows", ["Windows"]), ("Linux", ["Linux", "Ubuntu", "Arch"]),
                    ("Mac OS", ["macOS", "MacOS", "iOs"])]


def os_early(c: Column) -> Column:
    """2011-2013: prefix 'Windows', exactly 'Linux', prefix 'Mac OS'; else NULL."""
    return classify(c, [
        ("Windows", c.startswith("Windows")),
        ("Linux", c == F.lit("Linux")),
        ("Mac OS", c.startswith("Mac OS")),
    ])


def os_from_label(c: Column, year: int) -> Column:
    """2018-2020: OS family by exact label.

    2020 maps 'NA' to NULL and every other unknown answer, NULL included,
    to 'Others'; 2018-2019 leave unknown answers NULL.
    """
    if year == 2020:
        rules = [(label, one_of(c, inputs)) for label, inputs in OS_EXACT_LABELS]
        rules.append((None, c == F.lit("NA")))
        return classify(c, rules, otherwise="Others")
    return recode(c, OS_EXACT_LABELS)


def os_2021(c: Column) -> Column:
    """2021: prefix 'Windows', exactly 'Linux-based', prefix 'MacOS'; NULL stays NULL; else 'Other'."""
    return classify(c, [
        ("Windows", c.startswith("Windows")),
        ("Linux", c == F.lit("Linux-based")),
        ("Mac OS", c.startswith("MacOS")),
        (None, c.isNull()),
    ], otherwise="Other")


def os_from_prefix(c: Column, year: int) -> Column:
    """2022 on: OS family by case-sensitive prefix; else NULL."""
    table = OS_PREFIXES_2022 if year == 2022 else OS_PREFIXES_2023
    return classify(c, [(label, starts_with_any(c, prefixes)) for label, prefixes in table])
