"""Language identification by the nearest of several centroids per language.

A text is a TF-IDF vector of hashed three-byte n-grams of its lower-cased words,
of length 1.  The vectors of a language's sample are clustered, and a text gets
the language of the centroid with the highest cosine.  A text much farther from
every centroid than texts with as many different n-grams ever are is rejected; one
with few n-grams tells too little, and is rejected only if it shares none.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harmonia.llm import words as W

DIMENSIONS = 4096
CENTROIDS = 4
#: Different labelled texts per language that the centroids are learned from (about; chosen by a hash of the text).
SAMPLE_PER_LANGUAGE = 500
UNKNOWN = "und"
#: A text is rejected below this share of the lowest cosine that the sample shows for its number of different n-grams.
REJECT_BELOW = 0.5
#: Texts with fewer different n-grams than this are rejected only at cosine 0.
TELLING = 32

_BYTE = np.arange(256)
_LETTER = ((_BYTE >= 97) & (_BYTE <= 122)) | (_BYTE >= 128)


def ngram_counts(texts: W.Texts) -> np.ndarray:
    """Counts of hashed n-grams, a row for each document.

    An n-gram is a letter with the bytes beside it; everything that is no letter
    counts as one kind of gap.
    """
    data = W.LOWER[texts.data]
    accented = np.zeros(len(data), bool)
    accented[1:] = (texts.data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E)
    data = np.where(accented, data | 0x20, data)
    letter = _LETTER[data]
    owner = np.repeat(np.arange(len(texts)), np.diff(texts.offsets))
    padded = np.full(len(data) + len(texts) + 1, 32, np.uint32)
    padded[np.arange(len(data)) + owner + 1] = np.where(letter, data, 32)
    centre = np.flatnonzero(letter)
    at = centre + owner[centre] + 1
    gram = padded[at - 1] << np.uint32(16) | padded[at] << np.uint32(8) | padded[at + 1]
    slot = (gram * np.uint32(2654435761)) >> np.uint32(32 - DIMENSIONS.bit_length() + 1)
    return np.bincount(owner[centre] * DIMENSIONS + slot, minlength=len(texts) * DIMENSIONS).reshape(len(texts), DIMENSIONS)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def _variety(counts: np.ndarray) -> np.ndarray:
    """Binary order of magnitude of the number of different n-grams."""
    return np.log2((counts > 0).sum(1) + 1).astype(int)


@dataclass
class LanguageModel:
    """``languages[i]`` is the language of row i of ``centroids``."""

    weights: np.ndarray
    languages: list[str]
    centroids: np.ndarray
    floors: np.ndarray

    def predict(self, counts: np.ndarray) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, cosine with its centroid and whether the text is rejected, for each row of counts."""
        if not self.languages:
            return [UNKNOWN] * len(counts), np.zeros(len(counts)), np.ones(len(counts), bool)
        near = _unit(np.log1p(counts).astype(np.float32) * self.weights) @ self.centroids.T
        best = near.argmax(1)
        score = near[np.arange(len(counts)), best].clip(0, 1).astype(float)
        return [self.languages[i] for i in best], score, score <= self.floors[_variety(counts)]


def cluster(rows: np.ndarray, k: int, rounds: int = 10) -> np.ndarray:
    """Centres of up to ``k`` clusters of unit rows by cosine; the first centres are far apart."""
    centres = [rows.mean(0)]
    for _ in range(min(k, len(rows)) - 1):
        centres.append(rows[(rows @ _unit(np.array(centres)).T).max(1).argmin()])
    centre = _unit(np.array(centres))
    for _ in range(rounds):
        nearest = (rows @ centre.T).argmax(1)
        centre = _unit(np.array([rows[nearest == i].mean(0) if (nearest == i).any() else centre[i] for i in range(len(centre))]))
    return centre.astype(np.float32)


def fit_centroids(languages: list[str], counts: np.ndarray, k: int = CENTROIDS) -> LanguageModel:
    """Centroids of the labelled rows of n-gram counts."""
    weights = (np.log((1 + len(counts)) / (1 + (counts > 0).sum(0))) + 1).astype(np.float32)
    rows = _unit(np.log1p(counts).astype(np.float32) * weights)
    names, centres = [], [np.zeros((0, DIMENSIONS), np.float32)]
    label = np.array(languages, object)
    for name in sorted(set(languages)):
        found = cluster(rows[label == name], k)
        names += [name] * len(found)
        centres.append(found)
    model = LanguageModel(weights, names, np.concatenate(centres), np.zeros(DIMENSIONS.bit_length() + 1))
    if names:
        _, score, _ = model.predict(counts)
        variety, lowest = _variety(counts), 0.0
        for i in range(TELLING.bit_length() - 1, len(model.floors)):
            if (variety == i).any():
                lowest = float(score[variety == i].min())
            model.floors[i] = REJECT_BELOW * lowest
    return model


def learn_languages(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Learn from ``text, lang``; rows without either are passed over.

    About ``per_language`` different texts of each language are used, chosen by
    their hash; copies count once.  Their vectors, of a fixed size, are all that
    reaches the driver.
    """
    usable = labelled.filter("text is not null and lang is not null").select("text", "lang", F.xxhash64("text").alias("hash"))
    sizes = {r["lang"]: r["n"] for r in usable.groupBy("lang").agg(F.approx_count_distinct("hash", 0.02).alias("n")).collect()}
    if not sizes:
        return fit_centroids([], np.zeros((0, DIMENSIONS), np.int64))
    share = F.lit(0.0)
    for name, n in sizes.items():
        share = F.when(F.col("lang") == name, F.lit(per_language / n)).otherwise(share)
    sample = usable.filter(F.pmod("hash", F.lit(1 << 20)) < share * (1 << 20))

    def first_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[tuple[str, int]] = set()
        for batch in batches:
            fresh = []
            for key in zip(batch.column("lang").to_pylist(), batch.column("hash").to_pylist(), strict=True):
                fresh.append(key not in seen)
                seen.add(key)
            yield batch.filter(pa.array(fresh, pa.bool_()))

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in W.blocks(first_copies(batches), rows=256):
            counts = ngram_counts(texts).clip(0, 65535).astype(np.uint16)
            yield pa.RecordBatch.from_arrays(
                [texts.rows.column("lang"), pa.array([row.tobytes() for row in counts], pa.binary())], names=["lang", "counts"]
            )

    rows = sample.mapInArrow(vectors, "lang string, counts binary").distinct().toArrow()
    counts = [np.frombuffer(x, np.uint16) for x in rows.column("counts").to_pylist()]
    order = sorted(range(len(counts)), key=lambda i: (rows.column("lang")[i].as_py(), counts[i].tobytes()))
    languages = rows.column("lang").to_pylist()
    return fit_centroids([languages[i] for i in order], np.array([counts[i] for i in order]).reshape(-1, DIMENSIONS).astype(np.int64))


def _identify(texts: W.Texts, model: LanguageModel) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Language, score and rejection of each document of a block; texts without any letter have no language."""
    names, score, rejected = model.predict(ngram_counts(texts))
    letters = np.concatenate([[0], np.cumsum((texts.data | 0x20) - 97 < 26)])
    for i in np.flatnonzero(letters[texts.offsets[1:]] == letters[texts.offsets[:-1]]):
        if not any(map(str.isalpha, texts.data[texts.offsets[i] : texts.offsets[i + 1]].tobytes().decode("utf-8", "replace"))):
            names[i], score[i], rejected[i] = UNKNOWN, 0.0, True
    return names, score, rejected


def identify_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """``documents`` without its text, with ``lang_pred, score, rejected`` added.

    A text that is null or has no letter is ``und``, with score 0, and rejected.
    Columns named like a result are replaced.
    """
    added = ["lang_pred", "score", "rejected"]
    carried = W.columns_without(documents, "text", *added)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in W.blocks(batches, rows=256):
            names, score, rejected = _identify(texts, model)
            yield pa.RecordBatch.from_arrays(
                [*(texts.rows.column(c) for c in carried), pa.array(names, pa.string()), pa.array(score), pa.array(rejected)],
                names=[*carried, *added],
            )

    kinds = [f"`{c}` {documents.schema[c].dataType.simpleString()}" for c in carried]
    schema = ", ".join([*kinds, "lang_pred string, score double, rejected boolean"])
    return documents.select(*(F.col(f"`{c}`") for c in carried), "text").mapInArrow(identify, schema)


def drop_unidentified(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """``documents`` without those whose text is rejected."""
    return W.keep_documents(documents, lambda texts: ~_identify(texts, model)[2], rows=256)
