"""Near-duplicate documents by SetSketch registers, likelihood estimates and exact verification.

A document is the set of its distinct 5-word shingles.  Documents with the same
set form a class, of which one stands for all.  A class is sketched by registers
that hold truncated, exponentially spaced minima: registers of two sets merge by
maximum into the registers of their union, and equal registers are as likely as
the sets are similar.  Classes that agree on all registers of some band are
gathered in coarse groups.  Inside a group the similarity of each pair is
estimated jointly from its registers by maximum likelihood, and what may reach
the threshold is verified on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harmonia.llm import words as W
from harmonia.llm.components import connected_components
from harmonia.llm.storage import settled

SHINGLE = 5
BAND = 5
BANDS = 25
#: Register base: values are spaced by this factor, so 16 bits span sets of any size.
BASE = 1.001
TOP = 65535
#: Estimates this far below the threshold are dropped: more than five standard errors of 125 registers.
MARGIN = 0.17
#: A tile compares at most about this many classes, and this many shingles, with as many others.
TILE_CLASSES = 512
TILE_SHINGLES = 1_000_000

_SEEDS = np.random.default_rng(7).integers(1, 2**63, BAND * BANDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: W.Texts, length: int = SHINGLE) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each document of a block.

    A document of fewer words than ``length`` has its whole sequence as its one
    shingle; one without words has none.
    """
    words = W.split_words(texts)
    hashes = W.windows(words.hashes, length)
    for a, b in zip(words.first[:-1], words.first[1:], strict=True):
        if b - a >= length:
            yield np.unique(hashes[a : b - length + 1])
        else:
            yield W.windows(words.hashes[a:b], int(b - a)) if b > a else hashes[:0]


def registers(shingles: np.ndarray) -> np.ndarray:
    """SetSketch registers of one set of 64-bit hashes (all 0 for the empty set)."""
    least = np.full(len(_SEEDS), np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), 1024):
        part = shingles[at : at + 1024]
        np.minimum(least, (_SEEDS[:, None] * part[None, :]).min(axis=1), out=least)
    if not len(shingles):
        return np.zeros(len(_SEEDS), np.uint16)
    exponential = -np.log1p(-(least.astype(np.float64) + 0.5) / 2.0**64)
    return np.clip(np.floor(1 - np.log(exponential) / np.log(BASE)) + 10_000, 0, TOP).astype(np.uint16)


def merge_registers(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The registers of the union of two sets."""
    return np.maximum(a, b)


def estimate_similarity(higher: np.ndarray, lower: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Jaccard similarity that makes the register comparison likeliest.

    ``higher`` and ``lower`` count registers in which the first set's value is
    above and below the second's; the set sizes are known.
    """
    grid = np.linspace(0, 1, 101)
    u = (size_a / (size_a + size_b))[..., None]
    v = 1 - u
    possible = np.minimum(u / v, v / u)
    j = np.minimum(grid, possible)
    scale = (BASE - 1) / BASE
    above = -np.log1p(-scale * np.maximum(u - v * j, 1e-9)) / np.log(BASE)
    below = -np.log1p(-scale * np.maximum(v - u * j, 1e-9)) / np.log(BASE)
    equal = np.maximum(1 - above - below, 1e-9)
    same = len(_SEEDS) - higher - lower
    likelihood = higher[..., None] * np.log(above) + lower[..., None] * np.log(below) + same[..., None] * np.log(equal)
    return np.take_along_axis(j, likelihood.argmax(-1)[..., None], -1)[..., 0]


def _sketch(text: str, carried: list[str]):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in W.blocks(batches, text):
            sizes, first, second, values = [], [], [], []
            for s in shingle_sets(texts):
                sizes.append(len(s))
                first.append(int(s.sum(dtype=np.uint64).astype(np.int64)) if len(s) else 0)
                second.append(int(W.mix(s).sum(dtype=np.uint64).astype(np.int64)) if len(s) else 0)
                values.append(registers(s).tobytes() if len(s) else None)
            yield pa.RecordBatch.from_arrays(
                [*(texts.rows.column(c) for c in carried), pa.array(sizes, pa.int64()), pa.array(first, pa.int64()),
                 pa.array(second, pa.int64()), pa.array(values, pa.binary())],
                names=[*carried, "n_shingles", "set_a", "set_b", "registers"],
            )

    return sketch


def _overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many shingles each set of ``left`` shares with each of ``right``, exactly."""
    sets = [*left, *right]
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    every = np.concatenate(sets)
    order = np.argsort(every, kind="stable")
    every, owner = every[order], owner[order]
    new = np.concatenate([[True], every[1:] != every[:-1]])
    shared = np.diff(np.append(np.flatnonzero(new), len(every))) > 1
    column = np.cumsum(new) - 1
    keep = shared[column]
    owner, column = owner[keep], (np.cumsum(shared) - 1)[column[keep]]
    counts = np.zeros((len(left), len(right)), np.float32)
    for at in range(0, int(shared.sum()), 2048):
        a, b = np.searchsorted(column, [at, at + 2048])
        has = np.zeros((len(sets), 2048), np.float32)
        has[owner[a:b], column[a:b] - at] = 1
        counts += has[: len(left)] @ has[len(left) :].T
    return counts


def _link_tile(threshold: int):
    """Links inside one tile: a spanning forest of the pairs that reach the threshold, so few rows say it all.

    Rows come in any order after a shuffle; they are sorted, so a tile computed anew gives the same forest.
    """

    def link(key: tuple, rows: pa.Table) -> pa.Table:
        one_block = key[1].as_py() == key[2].as_py()
        block, ids = rows.column("block").to_numpy(), rows.column("doc_id").to_numpy()
        sets = [np.frombuffer(x, np.uint64) for x in rows.column("shingles").to_pylist()]
        order = np.lexsort(([s.sum(dtype=np.uint64) for s in sets], ids, block))
        ids, sets = ids[order], [sets[i] for i in order]
        values = np.stack([np.frombuffer(x, np.uint16) for x in rows.column("registers").take(pa.array(order)).to_pylist()])
        sizes = np.array([len(s) for s in sets], np.float64)
        cut = 0 if one_block else int(np.searchsorted(block[order], key[2].as_py()))
        left, right = (np.arange(len(ids)), np.arange(len(ids))) if one_block else (np.arange(cut), np.arange(cut, len(ids)))
        plausible = np.zeros((len(left), len(right)), bool)
        for k, i in enumerate(left):
            higher = (values[i] > values[right]).sum(1)
            lower = (values[i] < values[right]).sum(1)
            close = np.flatnonzero(higher + lower <= (1 - threshold / 100 + MARGIN) * values.shape[1])
            guess = estimate_similarity(higher[close], lower[close], np.full(len(close), sizes[i]), sizes[right[close]])
            plausible[k, close[guess >= threshold / 100 - MARGIN]] = True
        if one_block:
            np.fill_diagonal(plausible, False)
        rows_left, rows_right = np.flatnonzero(plausible.any(1)), np.flatnonzero(plausible.any(0))
        a, b = left[rows_left], right[rows_right]
        if len(a) and len(b):
            both = _overlaps([sets[i] for i in a], [sets[i] for i in b]).astype(np.float64)
            linked = 100 * both >= threshold * (sizes[a][:, None] + sizes[b][None, :] - both)
            linked &= plausible[np.ix_(rows_left, rows_right)]
        else:
            linked = np.zeros((0, 0), bool)
        root = np.arange(len(ids))

        def find(x: int) -> int:
            while root[x] != x:
                root[x] = root[root[x]]
                x = root[x]
            return x

        out: list[tuple[int, int]] = []
        for k in range(len(linked)):
            for m in np.flatnonzero(linked[k]):
                x, y = find(a[k]), find(b[m])
                if x != y:
                    root[x] = y
                    out.append((a[k], b[m]))
        return pa.table({
            "a": pa.array([int(ids[x]) for x, _ in out], pa.int64()),
            "b": pa.array([int(ids[y]) for _, y in out], pa.int64()),
        })

    return link


def _with_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for texts in W.blocks(batches):
        sets = list(shingle_sets(texts))
        kept = [i for i, s in enumerate(sets) if len(s)]
        rows = texts.rows.select(["doc_id", "component", "n_blocks"]).take(pa.array(kept, pa.int64()))
        yield pa.RecordBatch.from_arrays(
            [*rows.columns, pa.array([sets[i].tobytes() for i in kept], pa.binary()),
             pa.array([registers(sets[i]).tobytes() for i in kept], pa.binary())],
            names=[*rows.schema.names, "shingles", "registers"],
        )


def near_duplicate_groups(documents: DataFrame, threshold: int = 85) -> DataFrame:
    """``doc_id, text_key, n_shingles, component_id, kept`` for every row of ``documents`` (columns ``doc_id, text``).

    Documents are linked when 100 * shared shingles >= ``threshold`` * shingles
    of both together; ``component_id`` is the smallest id reached over links and
    ``kept`` marks the document that bears it.  Documents without words, and
    rows without an id, are linked with nothing; the latter have no component
    and are kept.  Rows that repeat an id are judged each by its own text, which
    ``text_key``, the text's 64-bit hash, tells apart.
    """
    texts = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.xxhash64("text").alias("text_key"), "text")
    sketches = settled(texts.mapInArrow(
        _sketch("text", ["doc_id", "text_key"]), "doc_id bigint, text_key bigint, n_shingles bigint, set_a bigint, set_b bigint, registers binary"
    ))
    real = sketches.filter("n_shingles > 0 and doc_id is not null")
    classes = settled(real.groupBy("set_a", "set_b", "n_shingles").agg(
        F.min("doc_id").alias("class_id"), F.first("registers").alias("registers")
    ))

    width = 2 * BAND
    bands = F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda i: F.struct(
        i.alias("band"), F.xxhash64(F.substring("registers", i * width + 1, F.lit(width))).alias("key")))
    banded = classes.select("class_id", F.explode(bands).alias("at")).select("class_id", "at.band", "at.key")
    stars = banded.groupBy("band", "key").agg(F.min("class_id").alias("hub"), F.max("class_id").alias("last")).filter("hub < last")
    # A class hangs on its smallest hub and so do its other hubs: as well connected as by all its links, but with few of them.
    hubs = banded.join(stars, ["band", "key"]).filter("class_id > hub").groupBy("class_id").agg(F.collect_set("hub").alias("hubs"))
    hanging = hubs.select(F.explode(F.array_append("hubs", F.col("class_id"))).alias("a"), F.array_min("hubs").alias("b"))
    coarse = connected_components(hanging.distinct())

    sized = coarse.join(classes.groupBy(F.col("class_id").alias("node")).agg(F.max("n_shingles").alias("n_shingles")), "node")
    blocks = sized.groupBy("component").agg(
        F.greatest(F.ceil(F.count("*") / TILE_CLASSES), F.ceil(F.sum("n_shingles") / TILE_SHINGLES)).cast("int").alias("n_blocks")
    )
    members = coarse.join(blocks, "component").select(F.col("node").alias("doc_id"), "component", "n_blocks")
    sets = texts.join(members, "doc_id").mapInArrow(
        _with_shingles, "doc_id bigint, component bigint, n_blocks int, shingles binary, registers binary"
    )
    block = F.pmod(F.xxhash64("doc_id"), "n_blocks").cast("int")
    tiled = sets.withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)))
    links = tiled.groupBy(
        "component", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")
    ).applyInArrow(_link_tile(threshold), "a bigint, b bigint")
    exact = connected_components(links)

    named = classes.select("set_a", "set_b", "n_shingles", "class_id").join(
        exact.select(F.col("node").alias("class_id"), "component"), "class_id", "left"
    )
    found = sketches.join(named, ["set_a", "set_b", "n_shingles"], "left")
    component = F.when(F.col("n_shingles") > 0, F.coalesce("component", "class_id")).otherwise(F.col("doc_id"))
    component = F.when(F.col("doc_id").isNotNull(), component)
    return found.select("doc_id", "text_key", "n_shingles", component.alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))
    )


def drop_near_duplicates(documents: DataFrame, threshold: int = 80) -> DataFrame:
    """``documents`` with one document left of each group of near duplicates, the one with the smallest id.

    Of rows that repeat both id and text one is left.
    """
    gone = near_duplicate_groups(documents, threshold).filter("not kept").select(
        F.col("doc_id").alias("gone_id"), F.col("text_key").alias("gone_key")
    ).distinct()
    same = (F.col("doc_id").cast("bigint") == F.col("gone_id")) & (F.xxhash64("text") == F.col("gone_key"))
    return documents.join(gone, same, "left_anti").dropDuplicates(["doc_id", "text"])
