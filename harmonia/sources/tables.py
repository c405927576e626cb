"""Reading input tables and publishing results as Parquet tables.

Published tables live under one output root.  Callers pass it explicitly;
when they do not, the session's warehouse directory is used, so a cluster
writes to its shared warehouse rather than to a machine-local folder.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

OUTPUT_SUBDIR = "harmonia"
ROWS_PER_TASK = 200_000


def load_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Scan the table ``name`` stored under ``root`` (``<root>/<name>.parquet`` by default)."""
    if fmt == "parquet":
        return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
    return spark.read.format(fmt).load(f"{root.rstrip('/')}/{name}")


def output_root(spark: SparkSession, out_dir: str | None = None) -> str:
    """Where published tables go: ``out_dir`` or ``<warehouse>/harmonia``."""
    if out_dir:
        return out_dir.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    return f"{warehouse.rstrip('/')}/{OUTPUT_SUBDIR}"


def new_root(spark: SparkSession) -> str:
    """A folder of its own for one run that was given no place: runs and inputs never replace each other's tables."""
    return f"{output_root(spark)}/run-{uuid.uuid4().hex}"


def table_path(spark: SparkSession, name: str, out_dir: str | None = None) -> str:
    return f"{output_root(spark, out_dir)}/{name}"


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Replace the whole table at ``path`` so that reruns are idempotent."""
    df.write.format(fmt).mode("overwrite").save(path)


def publish(spark: SparkSession, df: DataFrame, name: str, out_dir: str | None = None) -> DataFrame:
    """Store ``df`` as table ``name``, register a view of that name and return the stored rows."""
    path = table_path(spark, name, out_dir)
    write_table(df, path)
    stored = spark.read.schema(df.schema).parquet(path)
    stored.createOrReplaceTempView(_view_name(name))
    return stored


def stored_once(df: DataFrame) -> DataFrame:
    """The rows of ``df``, computed once and kept as a table of their own in the staging folder."""
    path = staging_path(df.sparkSession, f"rows-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def deal_in_order(df: DataFrame, rows: int, *keys: Column | str) -> DataFrame:
    """``df`` of about ``rows`` rows dealt to tasks in the order of ``keys``: each gets one range of at most ``ROWS_PER_TASK`` or so.

    Finding the ranges reads ``df`` once more, so costly columns are best added afterwards.
    """
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, -(-rows // ROWS_PER_TASK))
    return df.repartitionByRange(tasks, *keys)


def write_partitioned(
    df: DataFrame,
    path: str,
    partition_col: str = "year",
    cluster_cols: tuple[str, ...] = ("country",),
    tiebreak: str | None = None,
    replace_partitions_only: bool = False,
    shuffle: bool = True,
) -> None:
    """Write ``df`` partitioned by ``partition_col`` and clustered by ``cluster_cols``.

    Rows are range-partitioned on (partition, cluster columns, tiebreak) so a
    large edition or a hot country is split over many tasks while every task
    still writes a contiguous slice; each task then sorts its slice so files
    within a partition are clustered.  With ``replace_partitions_only`` only
    the partitions present in ``df`` are replaced (dynamic overwrite).

    Pass ``shuffle=False`` when ``df`` already arrives in ranges of these keys
    (see :func:`deal_in_order`): each task then only sorts its own rows, which
    avoids a sampling pass that would recompute the whole upstream plan.
    """
    keys = [partition_col, *cluster_cols] + ([tiebreak] if tiebreak else [])
    laid_out = df.repartitionByRange(*[F.col(k) for k in keys]) if shuffle else df
    laid_out = laid_out.sortWithinPartitions(*keys)
    writer = laid_out.write.mode("overwrite").partitionBy(partition_col)
    if replace_partitions_only:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def _view_name(name: str) -> str:
    return name if not name[:1].isdigit() else f"t_{name}"


def load_years(spark: SparkSession, root: str, start: int, end: int, suffix: str = "_survey") -> list[tuple[int, DataFrame]]:
    """The stored yearly tables ``<year>_survey`` under ``root`` for ``start..end``.

    A year whose table is missing or unreadable is skipped; the caller gets
    the years that loaded, in order.
    """
    loaded = []
    for year in range(start, end + 1):
        try:
            df = spark.read.parquet(f"{root.rstrip('/')}/{year}{suffix}")
            df.schema
        except AnalysisException:
            continue
        loaded.append((year, df))
    return loaded


def read_raw_csv(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """A yearly CSV export as a CSV reader sees it: header row, inferred types, default quoting.

    Pass ``schema`` to skip the inference pass.  Reader options stay at
    their defaults because the yearly column maps were drawn up against them.
    """
    reader = spark.read.option("header", True)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return reader.csv(path)


def staging_path(spark: SparkSession, name: str, out_dir: str | None = None) -> str:
    """Where an intermediate table that cuts a long lineage is written.

    The cluster's shared checkpoint folder (``spark.checkpoint.dir``) is
    used when the session names one; otherwise a ``_staging`` folder under
    the output root.  The folder is keyed by the output root so that runs
    publishing to different places never share staged data.
    """
    root = output_root(spark, out_dir)
    checkpoint = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if checkpoint:
        key = hashlib.sha1(root.encode("utf-8")).hexdigest()[:12]
        return f"{checkpoint.rstrip('/')}/harmonia-{key}/{name}"
    return f"{root}/_staging/{name}"
