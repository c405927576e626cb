"""Tables stored edition by edition, of which single editions are replaced or withdrawn.

Every build writes its editions to a folder of its own, and a log tells which
folder holds each edition now.  So files that others read are never replaced, an
edition that is not rebuilt keeps its files, and one that is gone leaves no rows.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harmonia.sources.tables import write_partitioned

LOG = "finished bigint, year int, build string, source string"


class EditionStore:
    """The tables below one folder.  Each has a column ``year``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def editions(self) -> dict[int, tuple[str, str]]:
        """The build that holds each edition, and the source it was made from; at most one row for each year is read."""
        try:
            log = self.spark.read.schema(LOG).parquet(f"{self.root}/log")
            last = log.groupBy("year").agg(F.max_by(F.struct("build", "source"), F.struct("finished", "build")).alias("last"))
            return {r["year"]: tuple(r["last"]) for r in last.collect() if r["last"]["build"] is not None}
        except AnalysisException:
            return {}

    def begin(self) -> str:
        """The name of a new build."""
        return uuid.uuid4().hex

    def write(self, build: str, table: str, rows: DataFrame, cluster_by: tuple[str, ...] = ()) -> DataFrame:
        """Store one table of a build, cut by edition, and return its rows."""
        path = f"{self.root}/{table}/{build}"
        write_partitioned(rows.withColumn("edition", F.col("year").cast("int")), path, "edition", cluster_by)
        return self.spark.read.schema(rows.schema).parquet(path)

    def finish(self, build: str | None, sources: dict[int, str | None]) -> None:
        """Let the editions of a build take the place of earlier ones; ``build=None`` withdraws them."""
        if sources:
            now = time.time_ns()
            self.spark.createDataFrame([(now, year, build, source) for year, source in sources.items()], LOG).coalesce(1).write.mode("append").parquet(f"{self.root}/log")

    def read(self, table: str, schema) -> DataFrame:
        """All editions of a table as they are now."""
        paths = []
        for year, (build, _) in sorted(self.editions().items()):
            path = f"{self.root}/{table}/{build}/edition={year}"
            try:
                self.spark.read.parquet(path)
            except AnalysisException:  # an edition without responses has no files
                continue
            paths.append(path)
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)
