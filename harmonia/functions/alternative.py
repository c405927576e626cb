"""Alternative cleaning rules for the combined table.

These labels differ from the cross-edition normalisers on purpose: minors
keep their own band, satisfaction keeps a seven-step scale and pay bands are
abbreviated to thousands.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from harmonia.functions.rules import classify, one_of, recode

# Alternative age bands and the stored labels mapped into each.
ALT_AGE_BANDS = [
    ("<18", ["<18", "< 20"]),
    ("18-24", ["18-24", "20-24"]),
    ("25-34", ["25-34", "25-29", "30-34"]),
    ("35-44", ["35-44", "35-39", "40-44"]),
    ("45-54", ["45-54", "40-50", "40-49", "45-49", "50-54"]),
    ("55-64", ["55-64"]),
    ("65+", [">60", "> 60", ">65", "60+", "51-60", "50-59"]),
]

# Alternative satisfaction scale on lower-cased text, in rule order.
ALT_SATISFACTION_EXACT = [
    ("Very satisfied", ["very satisfied", "extremely satisfied", "i love my job", "love my job",
                        "so happy it hurts"]),
    ("Moderately satisfied", ["moderately satisfied", "7", "8", "9", "10",
                              "i'm somewhat satisfied with my job", "i enjoy going to work"]),
    ("Slightly satisfied", ["slightly satisfied", "6"]),
]
ALT_NEUTRAL_PHRASE = "neither satisfied nor dissatisfied"
ALT_NEUTRAL_EXACT = ["5", "it's a paycheck", "its a paycheck", "it pays the bills", "i don't have a job",
                     "i wish i had a job!"]
ALT_DISSATISFACTION_EXACT = [
    ("Slightly dissatisfied", ["slightly dissatisfied"]),
    ("Moderately dissatisfied", ["moderately dissatisfied", "i'm somewhat dissatisfied with my job"]),
    ("Very dissatisfied", ["very dissatisfied", "0", "1", "2", "3", "4", "extremely dissatisfied",
                           "i'm not happy in my job", "i hate my job", "hate my job", "fml"]),
]

# Open pay bands and their abbreviations.
ALT_OPEN_PAY = [("<10k", "<10,000"), ("<20k", "<20,000"), (">140k", ">140,000"), (">160k", ">160,000"),
                (">200k", ">200,000")]
EN_DASH = "–"


def _spellings(n: int) -> list[str]:
    """A number written with and without thousands commas."""
    return sorted({f"{n:,}", str(n)})


def alt_compensation_map() -> dict[str, str]:
    """Accepted pay spellings and their abbreviated labels, built from the band rule."""
    out: dict[str, str] = {}
    for label, text in ALT_OPEN_PAY:
        sign, number = text[0], int(text[1:].replace(",", ""))
        for spelled in _spellings(number):
            out[sign + spelled] = label
    for width, first, last in ((10_000, 10_000, 160_000), (20_000, 20_000, 140_000)):
        for lo in range(first, last + 1, width):
            hi = lo + width
            label = f"{lo // 1000}k{EN_DASH}{hi // 1000}k"
            for a in _spellings(lo):
                for b in _spellings(hi):
                    out[f"{a} - {b}"] = label
    return out


def alt_age(c: Column) -> Column:
    """Seven age bands, minors separate; everything else, NULL included, is Unknown."""
    return recode(c, ALT_AGE_BANDS, otherwise="Unknown")


def alt_satisfaction(c: Column) -> Column:
    """Case-insensitive seven-step satisfaction scale plus Unknown and Other."""
    t = F.lower(c)
    rules = [("Unknown", c.isNull())]
    rules += [(label, one_of(t, inputs)) for label, inputs in ALT_SATISFACTION_EXACT]
    rules.append(("Neutral", t.contains(ALT_NEUTRAL_PHRASE) | one_of(t, ALT_NEUTRAL_EXACT)))
    rules += [(label, one_of(t, inputs)) for label, inputs in ALT_DISSATISFACTION_EXACT]
    return classify(c, rules, otherwise="Other")


def alt_compensation(c: Column) -> Column:
    """Pay labels abbreviated to thousands, e.g. ``10k–20k``; unknown text is Other."""
    mapping = alt_compensation_map()
    lookup = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    return (
        F.when(c.isNull(), F.lit("Unknown"))
        .when(c == F.lit("0"), F.lit("0"))
        .otherwise(F.coalesce(F.try_element_at(lookup, c), F.lit("Other")))
    )
