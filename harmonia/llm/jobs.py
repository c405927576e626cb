"""Jobs over a folder of tables: each takes ``(spark, tables_dir)`` and returns one row per document or page.

Tables are read as ``<tables_dir>/<name>.parquet``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from harmonia.llm.decontaminate import benchmark_overlap
from harmonia.llm.jaccard import jaccard_groups
from harmonia.llm.language import identify_language, learn_languages
from harmonia.llm.licenses import scan_licenses
from harmonia.llm.likelihood import score_likelihood
from harmonia.llm.neardup import near_duplicate_groups
from harmonia.llm.packed import read_packed, write_packed
from harmonia.llm.pieces import encode_pieces
from harmonia.llm.quality import judge_quality
from harmonia.llm.reputation import judge_urls
from harmonia.llm.storage import shared_folder
from harmonia.llm.toxicity import learn_toxicity, score_toxicity


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def _fold(folds: int) -> Column:
    """Whether a document is held out of learning: one fold of its id's checksum."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == 1, F.lit(False))


def toxicity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document's toxicity; learned from the labels of documents that are not held out."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text", _fold(3).alias("held_out"))
    labels = _table(spark, tables_dir, "labels").select("doc_id", "toxic").filter(~_fold(3))
    return score_toxicity(documents, learn_toxicity(documents.filter("not held_out"), labels))


def pieces_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document with the SentencePiece model and decode it again; digests of both."""
    return encode_pieces(_table(spark, tables_dir, "documents").select("doc_id", "text"), with_ids=False)


def licenses_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find licence notices in every document, misspelt ones too, and where they stand."""
    found = scan_licenses(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return found.withColumns({c: F.array_join(c, ",") for c in ("base_labels", "labels")})


def likelihood_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probability of every document, learned from those that are not held out."""
    return score_likelihood(_table(spark, tables_dir, "documents").select("doc_id", "text", _fold(5).alias("held_out")))


def packed_ids_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every document's token ids bit-packed in order of doc_id, and read places and checksums back."""
    path = out_dir or f"{shared_folder(spark)}/token-ids-{uuid.uuid4().hex}"
    write_packed(_table(spark, tables_dir, "documents"), path)
    return read_packed(spark, path, with_ids=False)


def language_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the language of every document from the labelled ones that are not held out."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text", "lang", _fold(3).alias("held_out"))
    model = learn_languages(documents.filter("not held_out"))
    return identify_language(documents.drop("lang"), model)


def url_verdicts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge every page's url by rules and by the reputation of its host."""
    return judge_urls(_table(spark, tables_dir, "pages").select("page_id", "url")).drop("url")


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents whose five-word shingles overlap by 85 % or more and mark the one to keep."""
    return near_duplicate_groups(_table(spark, tables_dir, "documents"), threshold=85).drop("text_key")


def similar_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents whose four-word shingles overlap by 85 % or more; no link is missed."""
    return jaccard_groups(_table(spark, tables_dir, "documents"), threshold=85)


def quality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count words, symbols and repetition in every document and judge it by the quality cascade."""
    return judge_quality(_table(spark, tables_dir, "documents").select("doc_id", "text"))


def contamination_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find benchmark passages of ten words or more in every document."""
    found = benchmark_overlap(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", "n_items", F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), "contaminated"
    )
