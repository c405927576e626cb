"""Stored answers that no normalisation rule recognises."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harmonia.functions.normalize import NORMALIZERS
from harmonia.operators.profiling import answers_long

#: The label that each question's rules give to whatever they do not recognise.
CATCH_ALL = {
    "sex": "Unknown",
    "education": "Others",
    "occupation": "Other",
    "annual_compensation_usd": "Preferred not to disclose",
    "job_satisfaction": "Other",
    "os_used": "Other",
}
#: Age has no such label: what is in none of these bands was not recognised.
AGE_LABELS = ["18-24", "25-34", "35-44", "45-54", "55-64", "65+"]


def unrecognised_answers(responses: DataFrame) -> DataFrame:
    """``year, question, answer, responses``: each answer, as stored, that its question's rules leave over.

    Answers are counted first, so the rules run once for each different answer
    of an edition and not once for each response.
    """
    questions = [*CATCH_ALL, "age"]
    counts = answers_long(responses, questions).filter("value is not null").groupBy("year", "column_name", "value").agg(
        F.count("*").alias("responses")
    )
    left_over = ~NORMALIZERS["age"](F.col("value")).isin(AGE_LABELS)
    for question, label in CATCH_ALL.items():
        left_over = F.when(F.col("column_name") == question, NORMALIZERS[question](F.col("value")) == label).otherwise(left_over)
    return counts.filter(left_over).select("year", F.col("column_name").alias("question"), F.col("value").alias("answer"), "responses")
