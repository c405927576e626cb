"""Streaming jobs survive stops: results after restarts equal the batch results."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from harmonia.plans import models
from harmonia.streaming import jobs
from tests.conftest import data_dir


def split_into_files(spark, source: str, target: str, parts: int, order: str) -> None:
    df = spark.read.parquet(source)
    df.withColumn("_part", F.pmod(F.xxhash64(order), F.lit(parts))).write.partitionBy("_part") \
        .parquet(f"{target}/_staged")
    for p in range(parts):
        spark.read.parquet(f"{target}/_staged").filter(F.col("_part") == p).drop("_part") \
            .coalesce(1).write.parquet(f"{target}/src/part={p:03d}")


def test_language_counts_resume(spark, scratch):
    folder = data_dir("sf0.01")
    target = f"{scratch}/stream-counts"
    split_into_files(spark, f"{folder}/year_responses.parquet", target, 4, "response_no")
    src = f"{target}/src/*"
    # Two runs against the same checkpoint: the second only sees what the first left.
    jobs.stream_language_counts(spark, src, out_dir=target, max_files_per_trigger=1)
    got = jobs.stream_language_counts(spark, src, out_dir=target, max_files_per_trigger=1)
    want = models.languages_used_job(spark, folder, f"{scratch}/batch-mart")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def held(spark, target: str) -> int:
    """How many records wait in the state of the export stream below ``target``."""
    [checkpoint] = Path(spark.conf.get("spark.checkpoint.dir")).glob(f"*/streams/held_exports-{jobs._key(f'{target}/src/*')}/checkpoint")
    return spark.read.format("statestore").option("stateVarName", "held").load(str(checkpoint)).count()
