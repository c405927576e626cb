"""Profiles of the yearly answer tables: counts, missing answers, top values, previews."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from harmonia.operators.identity import DEFAULT_ROWS_PER_BLOCK, deal_by_block
from harmonia.operators.joins import join_small
from harmonia.operators.topk import top_k_per_group
from harmonia.schema import ANSWER_COLUMNS, CANONICAL_COLUMNS


def answers_long(responses: DataFrame, columns: list[str] = ANSWER_COLUMNS) -> DataFrame:
    """One row per response and answer column: ``(year, column_name, value)``."""
    return responses.select("year", *columns).unpivot(["year"], columns, "column_name", "value")


def answer_value_counts(responses: DataFrame) -> DataFrame:
    """Rows per edition, answer column and value; NULL is a value of its own."""
    return answers_long(responses).groupBy("year", "column_name", "value").agg(
        F.count(F.lit(1)).alias("responses")
    )


def respondents_per_year(responses: DataFrame) -> DataFrame:
    """Rows per edition plus a total row whose year is NULL."""
    return responses.rollup("year").agg(F.count(F.lit(1)).alias("responses"))


def missing_answer_counts(responses: DataFrame) -> DataFrame:
    """Per edition and answer column: NULL answers, answers exactly 'NA', and all rows."""
    per_col = [
        F.struct(
            F.count_if(F.col(c).isNull()).alias("nulls"),
            F.count_if(F.col(c) == F.lit("NA")).alias("na"),
        ).alias(c)
        for c in ANSWER_COLUMNS
    ]
    wide = responses.groupBy("year").agg(F.count(F.lit(1)).alias("rows"), *per_col)
    long = wide.unpivot(["year", "rows"], ANSWER_COLUMNS, "column_name", "m")
    return long.select(
        "year", "column_name", F.col("m.nulls").alias("nulls"), F.col("m.na").alias("na"), "rows"
    )


def top_answers(responses: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent values per edition and column, ties by value (NULL first)."""
    counts = answer_value_counts(responses)
    ranked = top_k_per_group(
        counts,
        ["year", "column_name"],
        [F.col("responses").desc(), F.col("value").asc_nulls_first()],
        k,
        spread=["value"],
    )
    return ranked.select("year", "column_name", F.col("rank").cast("int").alias("rank"), "value", "responses")


def approx_distinct_answers(responses: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct non-NULL values per edition and column (HyperLogLog++)."""
    wide = responses.groupBy("year").agg(
        *[F.approx_count_distinct(c, rsd).cast("bigint").alias(c) for c in ANSWER_COLUMNS]
    )
    return wide.unpivot(["year"], ANSWER_COLUMNS, "column_name", "estimate")


def preview_year_rows(responses: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` responses with the smallest ``response_no`` of each edition."""
    picked = top_k_per_group(
        responses.select("response_no", *CANONICAL_COLUMNS), ["year"], [F.col("response_no").asc()], n,
        rank_col="_pos", spread=["response_no"],
    )
    return picked.select("response_no", *CANONICAL_COLUMNS)


def answers_digest() -> Column:
    """SHA-256 of a response's twelve answers, each written with its length: equal only if all answers are (NULL equals NULL)."""
    sized = [F.concat(F.octet_length(c).cast("string"), F.lit(":"), F.col(c)) for c in ANSWER_COLUMNS]
    return F.unhex(F.sha2(F.concat(*[F.coalesce(text, F.lit("-")) for text in sized]), 256))


def with_previous(
    responses: DataFrame, rows_per_block: int = DEFAULT_ROWS_PER_BLOCK, keep: Sequence[str] = ()
) -> DataFrame:
    """Each response with ``previous_response_no`` and ``_same`` (answers equal to the previous response), next to ``keep``.

    Rows are dealt with a digest of their answers instead of the texts, so what is
    shuffled and sorted does not grow with the length of the answers.
    The previous response is looked up inside a block of the edition; a block's
    first response is compared with the last one of the block before, which is
    joined after the rows are dealt, so that they are dealt without it.
    """
    placed = responses.filter("year is not null and response_no is not null")
    digests = placed.select("response_no", "year", *keep, answers_digest().alias("_answers"))
    dealt, blocks = deal_by_block(digests, "year", "response_no", rows_per_block)
    ends = join_small(placed, blocks.withColumnRenamed("_hi", "response_no"), ["year", "response_no"])
    last = F.struct("response_no", answers_digest().alias("_answers"))
    lasts = ends.groupBy("year", "_offset").agg(F.max_by(last, "response_no").alias("_last"))
    before = F.lag("_last").over(Window.partitionBy("year").orderBy("_offset"))
    inside = F.lag(F.struct("response_no", "_answers")).over(Window.partitionBy("year", "_offset").orderBy("response_no"))
    joined = join_small(
        dealt.withColumn("_inside", inside), lasts.select("year", "_offset", before.alias("_before")), ["year", "_offset"]
    )
    return (
        joined.withColumn("_previous", F.coalesce("_inside", "_before"))
        .withColumn("previous_response_no", F.col("_previous.response_no"))
        .withColumn("_same", F.col("_answers").eqNullSafe(F.col("_previous._answers")))
    )


def first_submissions(responses: DataFrame, keep: Sequence[str] = ANSWER_COLUMNS) -> DataFrame:
    """Responses that do not repeat the previous response of their edition, with the columns ``keep``."""
    return with_previous(responses, keep=keep).filter(~F.col("_same")).select("response_no", "year", *keep)


def repeated_submissions(responses: DataFrame) -> DataFrame:
    """Responses whose twelve answers equal those of the previous response of the same edition.

    The previous response is the one with the next smaller ``response_no``
    in the edition.  Editions are compared in blocks (see
    :mod:`harmonia.operators.identity`), so none is sorted in one task.
    NULL answers compare equal to NULL.
    """
    return with_previous(responses).filter(F.col("_same")).select("response_no", "year", "previous_response_no")
