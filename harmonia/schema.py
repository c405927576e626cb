"""Schemas shared by every edition: the canonical yearly table and its answer columns."""

from __future__ import annotations

from pyspark.sql import types as T

# The twelve answer columns of the canonical yearly table, in stored order.
ANSWER_COLUMNS = [
    "country",
    "sex",
    "age",
    "education",
    "occupation",
    "experience_years",
    "annual_compensation_usd",
    "job_satisfaction",
    "tech_own",
    "os_used",
    "prog_language_proficient_in",
    "prog_language_desired",
]

CANONICAL_COLUMNS = ["year"] + ANSWER_COLUMNS

CANONICAL_SCHEMA = T.StructType(
    [T.StructField("year", T.IntegerType())] + [T.StructField(c, T.StringType()) for c in ANSWER_COLUMNS]
)

FIRST_YEAR = 2011
LAST_YEAR = 2024
