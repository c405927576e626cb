"""From raw documents to the token ids of a clean training corpus.

Each stage takes ``(spark, docs, tables_dir)`` and returns what it keeps, with the
columns of ``documents``; the last returns the encoded documents.  Between stages
the documents are written as Parquet, so a lost executor never sets a run back by
more than one stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from harmonia.llm.decontaminate import drop_contaminated
from harmonia.llm.language import drop_unidentified, learn_languages
from harmonia.llm.neardup import drop_near_duplicates
from harmonia.llm.pieces import encode_pieces
from harmonia.llm.quality import drop_low_quality
from harmonia.llm.storage import shared_folder


def known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in one of the languages that the labelled ones are written in."""
    return drop_unidentified(docs, learn_languages(docs))


def good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return drop_low_quality(docs)


def one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group that shares 80 % or more of its five-word shingles."""
    return drop_near_duplicates(docs, threshold=80)


def without_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without passages of the benchmark items."""
    return drop_contaminated(docs, spark.read.parquet(f"{tables_dir.rstrip('/')}/benchmark.parquet"))


def token_ids(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents' token ids, with checksums of them and of the text they decode to."""
    return encode_pieces(docs)


STAGES = [
    ("language", known_languages),
    ("quality", good_quality),
    ("near duplicates", one_of_each),
    ("decontamination", without_benchmarks),
    ("token ids", token_ids),
]


def run(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply all stages to ``<tables_dir>/documents.parquet``; what each keeps is stored below ``out_dir``."""
    root = out_dir or f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{root}/{number}-{name.replace(' ', '-')}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
