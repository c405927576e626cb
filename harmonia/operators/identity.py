"""Stable respondent ids: a 1-based position within the edition, hashed with the year.

Numbering rows of an edition with one window over the whole edition would
put that edition -- possibly a third of all rows -- into a single task.
Instead each edition is cut into blocks of consecutive ``response_no``
values, rows are numbered inside their block, and the block's offset (the
number of rows of the same edition in earlier blocks) is added.  Offsets are
computed from a per-block count table whose size is the number of blocks,
not the number of rows; it is broadcast after its size is checked.  The result depends only on the data, never on how
rows are stored or split.

Blocks are small, and rows are dealt to as many tasks as there are blocks, so
what one task reads and sorts stays the same however many responses there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from harmonia.operators.joins import bounded, join_small

DEFAULT_ROWS_PER_BLOCK = 100_000


def split_into_blocks(df: DataFrame, group_col: str, order_col: str, rows_per_block: int) -> tuple[DataFrame, DataFrame]:
    """``df`` with ``_block``, and the table ``group_col, _block, _lo, _hi, _size`` of its blocks.

    Blocks of a group sort as their rows do by ``order_col``.  One of more than
    twice ``rows_per_block`` rows is cut into equal ranges between its own
    lowest and highest value until none is left, so far-off values don't make
    blocks uneven.  Only rows that share one value are never parted.
    """
    blocked = df.withColumn("_block", F.array().cast("array<bigint>"))
    while True:
        blocks = blocked.groupBy(group_col, "_block").agg(
            F.min(order_col).alias("_lo"), F.max(order_col).alias("_hi"), F.count(F.lit(1)).alias("_size")
        )
        blocks = bounded(blocks) or blocks
        large = blocks.filter((F.col("_size") > 2 * rows_per_block) & (F.col("_hi") > F.col("_lo")))
        if large.isEmpty():
            return blocked, blocks
        width = F.ceil((F.col("_hi") - F.col("_lo") + 1) / F.ceil(F.col("_size") / F.lit(rows_per_block)))
        cuts = large.select(group_col, "_block", "_lo", width.cast("bigint").alias("_width"))
        part = F.floor((F.col(order_col) - F.col("_lo")) / F.col("_width")).cast("bigint")
        path = F.when(F.col("_width").isNull(), F.col("_block")).otherwise(F.array_append("_block", part))
        blocked = join_small(blocked, cuts, [group_col, "_block"], "left").withColumn("_block", path).drop("_lo", "_width")


def deal_by_block(df: DataFrame, group_col: str, order_col: str, rows_per_block: int) -> tuple[DataFrame, DataFrame]:
    """``df`` with ``_offset`` and the rows of each block in one task, and the table ``group_col, _hi, _offset`` of blocks.

    ``_offset`` is the number of rows of the group in earlier blocks, so it also tells its blocks apart.
    """
    blocked, blocks = split_into_blocks(df, group_col, order_col, rows_per_block)
    before = Window.partitionBy(group_col).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.withColumn("_offset", F.coalesce(F.sum("_size").over(before), F.lit(0)))
    placed = join_small(blocked, offsets.select(group_col, "_block", "_offset"), [group_col, "_block"]).drop("_block")
    return placed.repartition(max(1, blocks.count()), group_col, "_offset"), offsets.select(group_col, "_hi", "_offset")


def number_rows(
    df: DataFrame,
    group_col: str = "year",
    order_col: str = "response_no",
    out_col: str = "n",
    rows_per_block: int = DEFAULT_ROWS_PER_BLOCK,
) -> DataFrame:
    """Add ``out_col``: the 1-based position of each row within its group, by ``order_col``.

    ``order_col`` must be unique within a group.  Rows without a group or a
    value of ``order_col`` have no position and are left out.
    """
    placed = df.filter(F.col(group_col).isNotNull() & F.col(order_col).isNotNull())
    dealt, _ = deal_by_block(placed, group_col, order_col, rows_per_block)
    in_block = Window.partitionBy(group_col, "_offset").orderBy(order_col)
    return dealt.withColumn(out_col, (F.row_number().over(in_block) + F.col("_offset")).cast("bigint")).drop("_offset")


def respondent_id(year: Column, n: Column) -> Column:
    """Lower-case hex MD5 of year, position and year again, written with no separator."""
    y = year.cast("string")
    return F.md5(F.concat(y, n.cast("string"), y))


def with_respondent_ids(df: DataFrame, rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """Number each edition's rows by ``response_no`` and add ``n`` and ``respondent_id``."""
    numbered = number_rows(df, "year", "response_no", "n", rows_per_block)
    return numbered.withColumn("respondent_id", respondent_id(F.col("year"), F.col("n")))
