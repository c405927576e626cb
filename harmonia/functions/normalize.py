"""Cross-edition normalisers: one vocabulary per answer over all editions.

Each function maps the stored answer of any edition to the published label.
Matching is exact and case-sensitive unless a docstring says otherwise; the
first rule that matches wins.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from harmonia.functions.rules import KEEP, classify, contains_any, one_of, recode

# Age bands and the stored labels merged into each; other values pass through.
AGE_BANDS = [
    ("18-24", ["<18", "< 20", "20-24"]),
    ("25-34", ["25-29", "30-34"]),
    ("35-44", ["35-39"]),
    ("45-54", ["40-49", "40-50"]),
    ("55-64", ["50-59", "51-60"]),
    ("65+", ["> 60", ">60", ">65"]),
]

# Country spellings merged into one name; 'NA' and 'N/A' mean no answer.
COUNTRY_ALIASES = [
    ("United States", ["United States of America", "USA"]),
    ("United Kingdom", ["United Kingdom of Great Britain and Northern Ireland"]),
    ("Russia", ["Russian Federation"]),
    ("Iran", ["Iran, Islamic Republic of..."]),
    ("Vietnam", ["Viet Nam"]),
    ("South Korea", ["Korea South", "Republic of Korea"]),
    ("Slovakia", ["Slovak Republic"]),
    ("Bosnia and Herzegovina", ["Bosnia Herzegovina"]),
    ("Hong Kong", ["Hong Kong (S.A.R.)"]),
    (None, ["NA", "N/A"]),
]

# Gender labels kept as they are, and those folded into 'Other'.
SEX_KEPT = ["Male", "Female", "Prefer not to disclose"]
SEX_OTHER = ["Transgender", "Non-binary", "Multiple", "Other"]

# Education rules on lower-cased text, in order.  The first three match whole words; the texts
# after the pattern are cheap to look for, and no match is without one of them.
EDUCATION_WORD_RULES = [
    ("Associate Degree", r"\b(associate|associates)\b", ["associate"]),
    ("Bachelor's Degree", r"\b(b\.?s\.?|bachelor|bachelors)\b", ["bs", "b.s", "bachelor"]),
    ("Master's Degree", r"\b(m\.?s\.?|master|masters)\b", ["ms", "m.s", "master"]),
]
EDUCATION_ANYWHERE_RULES = [
    ("Professional Degree", ["phd", "ph.d", "doctoral", "doctorate", "jd", "md", "professional degree"]),
    ("Secondary School", ["secondary", "high school", "realschule", "gymnasium", "primary", "elementary"]),
    ("Attend University without earning degree", ["some college", "some university"]),
    ("No Formal Training", ["no formal", "on the job training", "on-the-job training", "on the-job training",
                            "on-the job training"]),
    ("Self Taught", ["self taught", "self-taught"]),
    ("Online Education", ["online class", "coursera", "codecademy", "khan academy", "udemy", "edx", "mooc"]),
]

# Occupation families by case-sensitive substring, in order.
OCCUPATION_RULES = [
    ("Backend Development", ["Developer, back-end", "Back-end"]),
    ("Frontend Development", ["Developer, front-end", "Front-end"]),
    ("Full Stack Development", ["Developer, full-stack", "Web", "Developer experience", "Full-stack"]),
    ("Mobile Development", ["Developer, mobile"]),
    ("Embedded Development", ["Developer, embedded"]),
    ("Desktop/Enterprise Development", ["Developer, desktop", "enterprise applications"]),
    ("Game/Graphics Development", ["Developer, game", "graphics"]),
    ("QA/Testing", ["Developer, QA", "test"]),
    ("Data Science/ML/AI", ["Data scientist", "machine learning", "Machine learning", "AI"]),
    ("Data Engineering", ["Engineer, data"]),
    ("Data/Business Analysis", ["business analyst"]),
    ("Database Administration", ["Database administrator"]),
    ("DevOps", ["DevOps"]),
    ("Site Reliability Engineering", ["Engineer, site reliability"]),
    ("System Administration", ["System administrator"]),
    ("Engineering Management", ["Engineering manager"]),
    ("Product Management", ["Product manager"]),
    ("Executive Leadership", ["Senior executive", "VP"]),
    ("Design", ["Designer"]),
    ("Education", ["Educator"]),
    ("Research/Science", ["Academic researcher", "Scientist"]),
    ("Student", ["Student"]),
    ("Marketing/Sales", ["Marketing or sales"]),
    ("Self-employed", ["NA"]),
]
OCCUPATION_NULL_LABEL = "Prefered not to disclose"  # spelling as published

# Satisfaction: whole-number scores and phrases per level.
SATISFACTION_LEVELS = [
    ("Very satisfied", ["9", "10"], ["I love my job", "Love my job", "So happy it hurts", "Extremely satisfied"]),
    ("Satisfied", ["7", "8"], ["I enjoy going to work", "I'm somewhat satisfied with my job",
                               "Slightly satisfied", "Moderately satisfied", "Very satisfied"]),
    ("Neutral", ["5", "6"], ["I'm neither satisfied nor dissatisfied",
                             "I'm neither satisfied nor dissatisfied with my job",
                             "Neither satisfied nor dissatisfied", "It's a paycheck", "Its a paycheck",
                             "It pays the bills"]),
    ("Dissatisfied", ["3", "4"], ["I'm somewhat dissatisfied with my job", "I'm not happy in my job",
                                  "Slightly dissatisfied", "Moderately dissatisfied"]),
    ("Very dissatisfied", ["0", "1", "2"], ["Hate my job", "I hate my job", "FML", "Extremely dissatisfied",
                                            "Very dissatisfied"]),
    ("No job", [], ["I don't have a job", "I wish I had a job!"]),
]

# Operating-system families and the labels that stand for no real answer.
OS_FAMILIES = [
    ("Windows", ["Windows", "Windows 10", "Windows 8", "Windows 7", "Windows Vista", "Windows XP"]),
    ("macOS", ["Mac OS X", "Mac OS"]),
    ("Linux", ["Ubuntu", "Mint", "Fedora", "Debian", "Linux", "Other Linux"]),
    ("Invalid response", ["Dogs", "Cats"]),
]


def _pay_label(n: int) -> str:
    return f"{n:,}"


def compensation_band_map() -> dict[str, str]:
    """Stored pay labels and the 20,000-wide band each one is merged into.

    Built from a rule: every 10,000-wide label from 20,000 to 190,000 and
    every 20,000-wide label from 20,000 to 140,000 goes to the band that
    starts at the largest multiple of 20,000 not above its lower bound.
    """
    out: dict[str, str] = {}
    for width, last in ((10_000, 190_000), (20_000, 140_000)):
        for lo in range(20_000, last + 1, width):
            start = lo - lo % 20_000
            out[f"{_pay_label(lo)} - {_pay_label(lo + width)}"] = (
                f"{_pay_label(start)}-{_pay_label(start + 20_000)}"
            )
    return out


# Open-ended and special pay labels.
COMPENSATION_UNKNOWN = ["null", "Other (please specify)"]
COMPENSATION_LOWEST = ["0", "<20,000", "10,000 - 20,000"]
COMPENSATION_OPEN = [("140,000+", ">140,000"), ("160,000+", ">160,000"), ("200,000+", ">200,000")]


def normalize_age(c: Column) -> Column:
    """Merge age vocabularies into six bands; every other value passes through."""
    return recode(c, AGE_BANDS, otherwise=KEEP)


def normalize_country(c: Column) -> Column:
    """Merge aliases of nine countries; 'NA' and 'N/A' become NULL."""
    return recode(c, COUNTRY_ALIASES, otherwise=KEEP)


def normalize_sex(c: Column) -> Column:
    """Five labels: Male, Female, Prefer not to disclose, Other, Unknown (never NULL)."""
    return F.when(one_of(c, SEX_KEPT), c).when(one_of(c, SEX_OTHER), F.lit("Other")).otherwise(F.lit("Unknown"))


def normalize_education(c: Column) -> Column:
    """Ordered keyword classifier on the lower-cased answer (eleven labels)."""
    t = F.lower(c)
    # Compared more than once in the first rule, so Spark lower-cases the answer once for all rules.
    rules = [("No Answer", c.isNull() | (t == F.lit("")) | (t == F.lit("na")) | (t == F.lit("null")))]
    rules += [(label, contains_any(t, needles) & t.rlike(pattern)) for label, pattern, needles in EDUCATION_WORD_RULES]
    rules += [(label, contains_any(t, needles)) for label, needles in EDUCATION_ANYWHERE_RULES]
    return classify(c, rules, otherwise="Others")


def normalize_occupation(c: Column) -> Column:
    """Ordered case-sensitive substring classifier into role families."""
    rules = [(label, contains_any(c, needles)) for label, needles in OCCUPATION_RULES]
    rules.append((OCCUPATION_NULL_LABEL, c.isNull()))
    return classify(c, rules, otherwise="Other")


def normalize_compensation(c: Column) -> Column:
    """Merge yearly pay labels into 20,000-wide bands with open top bands."""
    bands = compensation_band_map()
    rules = [
        ("Unknown", c.isNull() | one_of(c, COMPENSATION_UNKNOWN)),
        ("0-20,000", one_of(c, COMPENSATION_LOWEST)),
        ("<10,000", c == F.lit("<10,000")),
    ]
    band_labels = sorted(set(bands.values()), key=lambda s: int(s.split(",")[0]))
    for label in band_labels:
        inputs = [k for k, v in bands.items() if v == label]
        rules.append((label, one_of(c, inputs)))
    rules += [(label, c == F.lit(text)) for label, text in COMPENSATION_OPEN]
    return classify(c, rules, otherwise="Preferred not to disclose")


def normalize_satisfaction(c: Column) -> Column:
    """Five satisfaction levels plus No job, Not specified and Other.

    Scores are whole-number texts, so ``'9.0'`` is not a score.
    """
    rules = [("Not specified", c.isNull() | (c == F.lit("NA")))]
    for label, scores, phrases in SATISFACTION_LEVELS:
        rules.append((label, one_of(c, list(scores) + list(phrases))))
    return classify(c, rules, otherwise="Other")


def normalize_os(c: Column) -> Column:
    """Three OS families plus Not specified, Invalid response and Other (never NULL)."""
    rules = [("Not specified", c.isNull())]
    rules += [(label, one_of(c, inputs)) for label, inputs in OS_FAMILIES]
    return classify(c, rules, otherwise="Other")


def sex_from_free_text(c: Column) -> Column:
    """Seven labels from free or multi-select gender text, compared lower-cased.

    The needle ``'high schoocollege'`` is kept as published, so a plain
    "high school" answer is classed as ``Other``.
    """
    t = F.lower(c)
    unknown = (
        c.isNull()
        | one_of(t, ["prefer not to disclose", "i prefer not to answer", "i don't know/not sure"])
        | contains_any(t, ["degree", "high schoocollege", "primary", "no education"])
    )
    rules = [
        ("Unknown", unknown),
        ("Male", t == F.lit("male")),
        ("Female", t == F.lit("female")),
        ("Non-binary", contains_any(t, ["non-binary", "genderqueer", "gender non-conforming"])),
        ("Transgender", t.contains("transgender")),
        ("Other", t.contains("other")),
        ("Multiple", t.contains(";")),
    ]
    return classify(c, rules, otherwise="Other")


def sex_from_label(c: Column) -> Column:
    """'Man' to Male and 'Woman' to Female; anything else is NULL."""
    return recode(c, [("Male", ["Man"]), ("Female", ["Woman"])])


NORMALIZERS = {
    "age": normalize_age,
    "country": normalize_country,
    "sex": normalize_sex,
    "education": normalize_education,
    "occupation": normalize_occupation,
    "annual_compensation_usd": normalize_compensation,
    "job_satisfaction": normalize_satisfaction,
    "os_used": normalize_os,
}
"""Canonical column name to its cross-edition normaliser."""
