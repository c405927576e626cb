"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pandas as pd


def duckdb_result(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for path in sorted(Path(tables_dir).glob("*.parquet")):
        con.execute(f"CREATE VIEW \"{path.stem}\" AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _cell(v):
    if v is None:
        return ("0", "")
    if isinstance(v, float):
        if math.isnan(v):
            return ("0", "")
        return ("1", f"{v:.9g}")
    try:
        if pd.isna(v):
            return ("0", "")
    except (TypeError, ValueError):
        pass
    if isinstance(v, (list, tuple)):
        return ("1", repr(list(v)))
    if hasattr(v, "tolist"):
        return ("1", repr(v.tolist()))
    if isinstance(v, (int,)) or type(v).__name__.startswith("int"):
        return ("1", str(int(v)))
    return ("1", str(v))


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    return sorted(tuple(_cell(v) for v in row) for row in df[columns].itertuples(index=False, name=None))


def assert_same_rows(spark_df, expected: pd.DataFrame, rel_tol: float = 1e-9) -> None:
    got = spark_df.toPandas()
    columns = list(got.columns)
    assert sorted(columns) == sorted(expected.columns), (columns, list(expected.columns))
    a, b = rows_of(got, columns), rows_of(expected, columns)
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    diffs = [(x, y) for x, y in zip(a, b) if x != y and not _close(x, y, rel_tol)]
    assert not diffs, f"{len(diffs)} differing rows, first: {diffs[:3]}"


def _close(x: tuple, y: tuple, rel_tol: float) -> bool:
    for (nx, vx), (ny, vy) in zip(x, y):
        if nx != ny:
            return False
        if vx == vy:
            continue
        try:
            if not math.isclose(float(vx), float(vy), rel_tol=rel_tol, abs_tol=1e-12):
                return False
        except ValueError:
            return False
    return True
