"""Exact top-k per group without sending a whole group to one task.

A window over a group ranks all of its rows in one task, and one edition or
one answer value may hold a third of the data.  The rows of each group are
first split into ``buckets`` sub-groups by a hash; each sub-group keeps its
own top ``k`` rows; then the survivors (at most ``k * buckets`` per group)
are ranked again.  The global top ``k`` of a group is always among the top
``k`` of its sub-group, so the result is exact when the order is total.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 64


def top_k_per_group(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_col: str = "rank",
    spread: Sequence[str] = (),
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Keep the first ``k`` rows of each group by ``order`` and number them 1..k.

    ``order`` must be a total order within a group (add a unique tiebreak).
    ``spread`` names the columns hashed to split a group; by default the
    ordering columns' inputs are used through ``order``'s expressions.
    """
    spread_cols = [F.col(c) for c in spread] if spread else list(order)
    salt = F.pmod(F.xxhash64(*spread_cols), F.lit(buckets))
    first = Window.partitionBy(*groups, "_bucket").orderBy(*order)
    survivors = (
        df.withColumn("_bucket", salt)
        .withColumn("_local", F.row_number().over(first))
        .filter(F.col("_local") <= k)
        .drop("_local", "_bucket")
    )
    final = Window.partitionBy(*groups).orderBy(*order)
    return survivors.withColumn(rank_col, F.row_number().over(final)).filter(F.col(rank_col) <= k)
