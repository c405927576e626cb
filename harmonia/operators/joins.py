"""Joins against a side whose size is checked before it is broadcast.

A per-edition or per-file summary is small in practice, but its size
depends on the data.  ``join_small`` counts the summary first (at most
``max_rows + 1`` rows are fetched) and broadcasts it only when it is within
the bound; beyond the bound it falls back to a shuffle join, which adaptive
execution may still turn into a broadcast or split for skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_MAX_ROWS = 100_000


def bounded(small: DataFrame, max_rows: int = DEFAULT_MAX_ROWS) -> DataFrame | None:
    """``small`` as a local, broadcast-ready DataFrame when it has at most ``max_rows`` rows, else None."""
    rows = small.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        return None
    return small.sparkSession.createDataFrame(rows, small.schema)


def join_small(
    big: DataFrame, small: DataFrame, on: str | Sequence[str], how: str = "inner",
    max_rows: int = DEFAULT_MAX_ROWS,
) -> DataFrame:
    """Join ``big`` with ``small``, broadcasting ``small`` only when its row count is within the bound."""
    local = bounded(small, max_rows)
    if local is None:
        return big.join(small, on, how)
    return big.join(F.broadcast(local), on, how)
