"""Whole-table reshaping: edition unions, yearly combination and flag unpivots."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harmonia.functions.languages import LANGUAGES
from harmonia.operators.identity import with_respondent_ids
from harmonia.schema import ANSWER_COLUMNS, FIRST_YEAR, LAST_YEAR


def filter_years(df: DataFrame, lo: int = FIRST_YEAR, hi: int = LAST_YEAR, col: str = "year") -> DataFrame:
    """Keep editions ``lo`` to ``hi`` inclusive; the predicate reaches the Parquet scan."""
    return df.filter(F.col(col).between(lo, hi))


def unified_responses(responses: DataFrame) -> DataFrame:
    """All editions in one table with a respondent id and the year as text.

    Every row is kept, repeated answers included; answers are copied as stored.
    """
    ided = with_respondent_ids(responses.select("response_no", "year", *ANSWER_COLUMNS))
    return ided.select(
        "respondent_id", F.col("year").cast("string").alias("year"), *ANSWER_COLUMNS
    )


def union_tables(tables: Sequence[DataFrame]) -> DataFrame:
    """``UNION ALL`` of tables with the same columns, matched by name."""
    return reduce(lambda a, b: a.unionByName(b), tables)


def combine_years(tables: Sequence[tuple[int, DataFrame]]) -> DataFrame | None:
    """Union yearly tables by column name, tagging each row with ``survey_year``.

    Columns missing from a year become NULL there and duplicates are kept.
    Returns ``None`` when no table is given.
    """
    tagged = [df.withColumn("survey_year", F.lit(year).cast("int")) for year, df in tables]
    if not tagged:
        return None
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged)


def unpivot_flags(
    df: DataFrame, ids: Sequence[str], prefix: str, label_col: str = "language", value_col: str = "col_resp"
) -> DataFrame:
    """Turn the nineteen ``prefix<suffix>`` flag columns into labelled rows.

    One output row per input row and language; NULL flags are kept.  Plans as
    a single ``Expand`` over one scan.
    """
    renamed = df.select(*ids, *[F.col(prefix + lang.suffix).alias(lang.label) for lang in LANGUAGES])
    return renamed.unpivot(list(ids), [lang.label for lang in LANGUAGES], label_col, value_col)
