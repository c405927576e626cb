"""Benchmark decontamination: which documents contain windows of benchmark items.

A prefix-filtered set join.  An item window of ten words is the set of its
three-word shingles.  A document can contain the window only if it contains the
window's rarest shingle, so only rarest shingles are joined.  The shingle's place
in the window bounds where the window would have to lie in the document, and the
whole window is then compared.  Rarity is counted over all documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from harmonia.llm import words as W
from harmonia.llm.storage import settled

LENGTH = 10
SHINGLE = 3
#: Bits of the shingle filter sent to every task: a fixed size; more shingles only make it less selective.
FILTER_BITS = 1 << 23

_HITS = "array<struct<span:int,shingle:bigint,at:bigint,windows:array<bigint>>>"


def _shingles(hashes: np.ndarray, length: int) -> np.ndarray:
    """Shingle hashes at each word for windows of ``length`` words; each length has hashes of its own."""
    return W.mix(W.windows(hashes, min(SHINGLE, length)) + np.uint64(length))


def _item_windows(length: int):
    """Rows ``item_id, span, window, shingle, offset`` for all windows of each item."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in W.blocks(batches, size=1 << 18):
            words = W.split_words(texts, W.ALNUM)
            ids, spans, wholes, shingles, offsets = [], [], [], [], []
            for i, (a, b) in enumerate(zip(words.first[:-1], words.first[1:], strict=True)):
                if a == b:
                    continue
                span = min(length, int(b - a))
                whole = W.windows(words.hashes[a:b], span)
                single = _shingles(words.hashes[a:b], span)
                per = span - min(SHINGLE, span) + 1
                at = np.arange(len(whole))[:, None] + np.arange(per)
                ids.append(np.full(at.size, i))
                spans.append(np.full(at.size, span))
                wholes.append(np.repeat(whole, per))
                shingles.append(single[at].ravel())
                offsets.append(np.tile(np.arange(per), len(whole)))
            if ids:
                yield pa.RecordBatch.from_arrays(
                    [texts.rows.column("item_id").take(pa.array(np.concatenate(ids))), pa.array(np.concatenate(spans).astype(np.int32)),
                     pa.array(np.concatenate(wholes).view(np.int64)), pa.array(np.concatenate(shingles).view(np.int64)),
                     pa.array(np.concatenate(offsets).astype(np.int32))],
                    names=["item_id", "span", "window", "shingle", "offset"],
                )

    return rows


def _filter(shingles: DataFrame) -> np.ndarray:
    """A bit table of the shingles, of FILTER_BITS bits whatever their number."""
    found = shingles.selectExpr(
        f"cast((shingle & {FILTER_BITS - 1}L) div 8 as int) as place", "shiftleft(1, cast(shingle & 7 as int)) as bit"
    )
    table = found.groupBy("place").agg(F.bit_or("bit").alias("bits")).toArrow()
    out = np.zeros(FILTER_BITS // 8, np.uint8)
    out[table.column("place").to_numpy()] = table.column("bits").to_numpy().astype(np.uint8)
    return out


def _listed(table: np.ndarray, shingles: np.ndarray) -> np.ndarray:
    """Where a shingle may be one of the filter's."""
    place = (shingles & np.uint64(FILTER_BITS - 1)).astype(np.int64)
    return np.flatnonzero(table[place >> 3] >> (place & 7).astype(np.uint8) & 1)


def _count_shingles(table: np.ndarray, spans: list[int]):
    """How often each listed shingle occurs in a block."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in W.blocks(batches):
            words = W.split_words(texts, W.ALNUM)
            for span in spans:
                every = _shingles(words.hashes, span)
                found, counts = np.unique(every[_listed(table, every)], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(counts)], names=["shingle", "n"])

    return rows


def _find_candidates(table: np.ndarray, spans: list[int]):
    """Each document's places of listed shingles, with the hashes of all windows around them."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in W.blocks(batches):
            words = W.split_words(texts, W.ALNUM)
            owner = words.owner()
            docs, span_of, shingle, at, around, per_hit = [], [], [], [], [], []
            for span in spans:
                size = min(SHINGLE, span)
                every = _shingles(words.hashes, span)
                places = _listed(table, every)
                places = places[owner[places] == owner[places + size - 1]] if len(places) else places
                if not len(places):
                    continue
                whole = W.windows(words.hashes, span)
                start = places[:, None] - np.arange(span - size + 1)
                low, high = words.first[owner[places]][:, None], words.first[owner[places] + 1][:, None]
                fits = (start >= low) & (start + span <= high)
                values = np.where(fits, whole[np.where(fits, start, 0)] if len(whole) else 0, 0)
                docs.append(owner[places])
                span_of.append(np.full(len(places), span, np.int32))
                shingle.append(every[places])
                at.append(places - words.first[owner[places]])
                around.append(values.astype(np.uint64).ravel())
                per_hit.append(np.full(len(places), start.shape[1]))
            if docs:
                doc = np.concatenate(docs)
                order = np.argsort(doc, kind="stable")
                lists = pa.ListArray.from_arrays(
                    pa.array(np.concatenate([[0], np.cumsum(np.concatenate(per_hit))]).astype(np.int32)),
                    pa.array(np.concatenate(around).view(np.int64)),
                )
                hits = pa.StructArray.from_arrays(
                    [pa.array(np.concatenate(span_of)), pa.array(np.concatenate(shingle).view(np.int64)),
                     pa.array(np.concatenate(at).astype(np.int64)), lists],
                    names=["span", "shingle", "at", "windows"],
                ).take(pa.array(order))
                cuts = np.searchsorted(doc[order], np.arange(len(texts) + 1))
            else:
                hits = pa.array([], pa.struct([("span", pa.int32()), ("shingle", pa.int64()), ("at", pa.int64()), ("windows", pa.list_(pa.int64()))]))
                cuts = np.zeros(len(texts) + 1)
            yield pa.RecordBatch.from_arrays(
                [texts.rows.column("doc_id"), texts.rows.column("text_key"), pa.array(np.diff(words.first).astype(np.int64)),
                 pa.ListArray.from_arrays(pa.array(cuts.astype(np.int32)), hits)],
                names=["doc_id", "text_key", "n_words", "hits"],
            )

    return rows


def benchmark_overlap(documents: DataFrame, benchmark: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_id, text_key, n_words, n_hit, n_items, items, contaminated`` for every row of ``documents``.

    ``documents`` has ``doc_id, text`` and ``benchmark`` ``item_id, text``.  A
    window is ``length`` consecutive words of an item; an item with fewer words
    is one window, one without words has none.  ``n_hit`` counts the document's
    words inside any occurrence of a window and ``items`` holds the sorted ids,
    as text, of the items with such windows.  Null texts have no words.  Words
    are compared by 64-bit hashes.  ``text_key`` is the text's hash and tells rows
    that repeat an id apart.
    """
    docs = documents.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    item_kind = benchmark.schema["item_id"].dataType.simpleString()
    windows = settled(benchmark.filter("item_id is not null").select("item_id", "text").mapInArrow(
        _item_windows(length), f"item_id {item_kind}, span int, window bigint, shingle bigint, offset int"
    ))
    spans = [r.span for r in windows.select("span").distinct().collect()]
    counts = docs.select("text").mapInArrow(_count_shingles(_filter(windows), spans), "shingle bigint, n bigint") \
        .groupBy("shingle").agg(F.sum("n").alias("n"))
    rarest = settled(
        windows.join(counts, "shingle").groupBy("item_id", "span", "window")
        .agg(F.min(F.struct("n", "shingle", "offset")).alias("prefix"))
        .select("item_id", "span", "window", "prefix.shingle", "prefix.offset")
    )
    found = settled(docs.mapInArrow(
        _find_candidates(_filter(rarest), spans), f"doc_id {kind}, text_key bigint, n_words bigint, hits {_HITS}"
    ))
    hits = found.filter(F.size("hits") > 0).select("doc_id", "text_key", F.explode("hits").alias("hit")).select("doc_id", "text_key", "hit.*")
    sure = hits.join(rarest, ["shingle", "span"]).filter(F.element_at("windows", F.col("offset") + 1) == F.col("window"))
    sure = sure.select("doc_id", "text_key", F.col("item_id").cast("string").alias("item_id"), (F.col("at") - F.col("offset")).alias("start"), "span")

    document = ["doc_id", "text_key"]
    places = sure.groupBy(*document, "start").agg(F.max("span").alias("span"), F.collect_set("item_id").alias("items"))
    earlier = Window.partitionBy(*document).orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    end = F.col("start") + F.col("span")
    fresh = end - F.greatest(F.col("start"), F.least(end, F.coalesce(F.max(end).over(earlier), F.lit(0))))
    per_document = (
        places.select(*document, fresh.alias("fresh"), "items").groupBy(*document)
        .agg(F.sum("fresh").alias("n_hit"), F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))
        .withColumnsRenamed({"doc_id": "hit_id", "text_key": "hit_key"})
    )
    # Rows without an id have places too, hence the null-safe comparison.
    same = F.col("doc_id").eqNullSafe(F.col("hit_id")) & (F.col("text_key") == F.col("hit_key"))
    return found.drop("hits").join(per_document, same, "left").select(
        "doc_id", "text_key", "n_words", F.coalesce("n_hit", F.lit(0).cast("bigint")).alias("n_hit"),
        F.coalesce(F.size("items"), F.lit(0)).cast("bigint").alias("n_items"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        F.col("n_hit").isNotNull().alias("contaminated"),
    )


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, length: int = LENGTH) -> DataFrame:
    """``documents`` without those that contain a window of a benchmark item."""
    gone = benchmark_overlap(documents, benchmark, length).filter("contaminated").select(
        F.col("doc_id").alias("gone_id"), F.col("text_key").alias("gone_key")
    ).distinct()
    same = F.col("doc_id").eqNullSafe(F.col("gone_id")) & (F.xxhash64("text") == F.col("gone_key"))
    return documents.join(gone, same, "left_anti")
