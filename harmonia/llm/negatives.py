"""Hard negatives for contrastive training, by exact integer inner products.

Every anchor is compared with all rows, tile by tile.  A tile multiplies a block
of anchors with a block of candidates by Strassen's recursion, which needs seven
products of halves instead of eight; odd sizes are padded with zeros and all sums
are 64-bit integers, so no score is rounded.  Tiles return short lists of the best
rows, and such lists merge into the best rows of all candidates.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from harmonia.llm.storage import settled

#: Anchors and candidates of one tile (about; rows are dealt to blocks by hash).
ANCHORS = 1024
CANDIDATES = 16384
#: Anchors multiplied at a time, to bound the memory of their scores.
SLICE = 256
#: Below this size halves are multiplied directly.
LEAF = 16


def strassen(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The matrix product of two int64 matrices (modulo 2**64)."""
    (m, k), n = a.shape, b.shape[1]
    if min(m, k, n) <= LEAF:
        return a @ b
    if m % 2 or k % 2 or n % 2:
        return strassen(np.pad(a, ((0, m % 2), (0, k % 2))), np.pad(b, ((0, k % 2), (0, n % 2))))[:m, :n]
    (a11, a12), (a21, a22) = (np.hsplit(half, 2) for half in np.vsplit(a, 2))
    (b11, b12), (b21, b22) = (np.hsplit(half, 2) for half in np.vsplit(b, 2))
    corner = strassen(a11 + a22, b11 + b22)
    low, right = strassen(a21 + a22, b11), strassen(a11, b12 - b22)
    left, top = strassen(a22, b21 - b11), strassen(a11 + a12, b22)
    return np.block([
        [corner + left - top + strassen(a12 - a22, b21 + b22), right + top],
        [low + left, corner - low + right + strassen(a21 - a11, b11 + b12)],
    ])


def matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Rows of integers as a matrix; shorter rows are filled up with zeros."""
    lists = vectors.combine_chunks()
    sizes = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(sizes), max(sizes, default=0)), np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = lists.flatten().to_numpy()
    return out


def highest(scores: np.ndarray, count: int) -> np.ndarray:
    """Places of the ``count`` highest scores, highest first and the earlier of equal ones first."""
    if len(scores) > count:
        among = np.flatnonzero(scores >= np.partition(scores, len(scores) - count)[len(scores) - count])
    else:
        among = np.arange(len(scores))
    return among[np.argsort(-scores[among], kind="stable")[:count]]


def _scored(tile: pa.Table):
    """Each anchor of a tile with its scores against the tile's candidates, which are in order of their ids."""
    is_anchor = tile.column("is_anchor")
    anchors = tile.filter(is_anchor)
    others = tile.filter(pc.invert(is_anchor)).sort_by("vec_id")
    if anchors.num_rows and others.num_rows:
        a, b = matrix(anchors.column("vector")), matrix(others.column("vector"))
        width = max(a.shape[1], b.shape[1])
        a, b = (np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (a, b))
        others = {c: others.column(c).to_numpy() for c in ("vec_id", "row", "label")}
        for at in range(0, len(a), SLICE):
            for anchor, scores in zip(anchors.slice(at, SLICE).drop(["vector"]).to_pylist(), strassen(a[at : at + SLICE], b.T), strict=True):
                yield anchor, others, scores


def _find_positives(count: int):
    def find(tile: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64),) * 3]
        for anchor, others, scores in _scored(tile):
            rest = np.flatnonzero(others["row"] != anchor["row"])
            best = rest[highest(scores[rest], count)]
            found.append((np.full(len(best), anchor["row"]), others["vec_id"][best], scores[best]))
        return pa.table(dict(zip(("row", "positive_id", "positive_score"), map(np.concatenate, zip(*found, strict=True)), strict=True)))

    return find


def _find_negatives(count: int, least_percent: int):
    def find(tile: pa.Table) -> pa.Table:
        none = np.zeros(0, np.int64)
        found = [(none, none.astype(np.int32), none, none)]
        for anchor, others, scores in _scored(tile):
            other = np.flatnonzero(others["label"] != anchor["label"])
            for place, positive in enumerate(anchor["positive_scores"]):
                least = -(-least_percent * positive // 100)
                near = other[(scores[other] >= least) & (scores[other] <= positive)]
                best = near[highest(scores[near], count)]
                found.append((np.full(len(best), anchor["row"]), np.full(len(best), place, np.int32), others["vec_id"][best], scores[best]))
        return pa.table(dict(zip(("row", "place", "negative_id", "negative_score"), map(np.concatenate, zip(*found, strict=True)), strict=True)))

    return find


def _tiles(anchors: DataFrame, candidates: DataFrame) -> GroupedData:
    """Every block of anchors beside every block of candidates of the same ``part``; rows know their part's numbers of blocks."""
    block = F.xxhash64("row")
    left = anchors.select(
        "*", F.pmod(block, "anchor_blocks").alias("anchor_block"), F.explode(F.sequence(F.lit(0), F.col("other_blocks") - 1)).alias("other_block")
    )
    right = candidates.select(
        "*", F.pmod(block, "other_blocks").alias("other_block"), F.explode(F.sequence(F.lit(0), F.col("anchor_blocks") - 1)).alias("anchor_block")
    )
    both = left.withColumn("is_anchor", F.lit(True)).unionByName(right.withColumn("is_anchor", F.lit(False)), allowMissingColumns=True)
    return both.drop("anchor_blocks", "other_blocks").groupBy("part", "anchor_block", "other_block")


def hard_negatives(embeddings: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` from ``embeddings`` (``vec_id, embedding, label``).

    An anchor's positives are the best other rows of its label.  For each, the
    negatives are the best rows of other labels that score no more than it, and at
    least ``least_percent`` of its score; a positive below zero has none.  Scores
    are inner products of the components times 256, rounded down; ties go to the
    smaller id.  Rows without an id, label or vector, or with a component that is
    null or not finite, take no part.  Rows that repeat an id count each for
    itself, and shorter vectors are filled up with zeros.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    rows = settled(
        embeddings.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite)
        .select(F.col("vec_id").cast("bigint").alias("vec_id"), "label", scaled.alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("chosen"))
        .withColumn("row", F.monotonically_increasing_id())
    )
    sizes = [F.ceil(F.count_if("chosen") / ANCHORS).alias("anchor_blocks"), F.ceil(F.count("*") / CANDIDATES).alias("other_blocks")]

    by_label = rows.withColumn("part", F.col("label")).join(rows.groupBy(F.col("label").alias("part")).agg(*sizes), "part").filter("anchor_blocks > 0")
    found = _tiles(by_label.filter("chosen"), by_label).applyInArrow(_find_positives(positives), "row bigint, positive_id bigint, positive_score bigint")
    best = Window.partitionBy("row").orderBy(F.desc("positive_score"), "positive_id")
    merged = settled(
        found.withColumn("place", F.row_number().over(best)).filter(F.col("place") <= positives)
        .groupBy("row").agg(F.sort_array(F.collect_list(F.struct("place", "positive_id", "positive_score"))).alias("positives"))
        .join(rows.filter("chosen"), "row")
    )

    whole = rows.agg(*sizes).first()
    numbers = {"part": F.lit(0), **{c: F.lit(whole[c]) for c in whole.asDict()}}
    anchors = merged.withColumn("positive_scores", F.col("positives.positive_score")).drop("positives")
    found = _tiles(anchors.withColumns(numbers), rows.withColumns(numbers)).applyInArrow(
        _find_negatives(negatives, least_percent), "row bigint, place int, negative_id bigint, negative_score bigint"
    )
    best = Window.partitionBy("row", "place").orderBy(F.desc("negative_score"), "negative_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= negatives)
    positive = F.get("positives", F.col("place"))
    return ranked.join(merged.select("row", F.col("vec_id").alias("anchor_id"), "positives"), "row").select(
        "anchor_id", positive["positive_id"].alias("positive_id"), "rank", "negative_id", positive["positive_score"].alias("positive_score"), "negative_score"
    )
