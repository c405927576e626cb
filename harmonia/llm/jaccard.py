"""Exact n-gram Jaccard join: documents linked by similar shingle sets, through token unions of groups.

Two sets that reach the threshold differ in few shingles.  Shingles are dealt to one
part more than that by their hashes, so similar sets agree on a part as a whole; the
hash of what a set has in a part is one of its keys, and only sets with a common key
can be linked.  Each set joins the group of the set it shares most keys with.  Inside
a group its leader is compared first, which links most members at once; what is left,
and sets that share keys with another group, are queries.  A group's block stores
which shingles its parts have between them.  A query is compared with the sets of a
part only where that union holds enough of its shingles.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harmonia.llm import words as W
from harmonia.llm.components import connected_components
from harmonia.llm.neardup import shingle_sets
from harmonia.llm.storage import settled

#: A block of a group has about this many sets and shingles, and is searched by about this many queries at once.
BLOCK_SETS = 1024
BLOCK_SHINGLES = 1_000_000
QUERIES = 4096
#: Similar sets whose shingles are stored together.
TOGETHER = 16
#: Most rows of ids (about 50 bytes each) that are sent to all executors rather than shuffled with the texts.
MOST_SENT = 500_000
#: Parts in which similar sets agree for certain, beyond the first.
SPARE = 3


@cache
def _level(size: int, threshold: int) -> tuple[int, int, int]:
    """The number of the size class of a set, and its first and last size."""
    number, first = 0, 1
    while True:
        after = -(-first * 10_000 // threshold**2)
        after = max(after, first + 1)
        if size < after:
            return number, first, after - 1
        number, first = number + 1, after


def _part_keys(shingles: np.ndarray, mixed: np.ndarray, level: int, last: int, threshold: int) -> np.ndarray:
    """A key for every part of a set, by the rules for pairs whose smaller set is in the size class ``level``."""
    differ = last * (100 - threshold) // threshold
    spare = SPARE + differ // 32
    parts = differ + 1 + spare
    part = (shingles >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
    starts = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]]))
    used, sums = part[starts], np.add.reduceat(mixed, starts)
    if parts - len(used) > spare:
        # So many parts are empty that similar sets might agree on those alone.
        empty = np.setdiff1d(np.arange(parts, dtype=np.uint64), used)
        used, sums = np.concatenate([used, empty]), np.concatenate([sums, np.zeros(len(empty), np.uint64)])
    return W.mix(sums + W.mix(used * np.uint64(1024) + np.uint64(level)))


def set_keys(shingles: np.ndarray, threshold: int) -> np.ndarray:
    """Keys of a sorted set of 64-bit hashes; two different sets that reach the threshold have one in common."""
    size = len(shingles)
    if not size:
        return np.zeros(0, np.uint64)
    mixed = W.mix(shingles)
    level, first, last = _level(size, threshold)
    classes = [(level, last)]
    least = -(-size * threshold // 100)
    if least < first:
        classes.append((level - 1, first - 1))
    return np.concatenate([_part_keys(shingles, mixed, *c, threshold) for c in classes if c[1] * (100 - threshold) >= threshold] or [shingles[:0]])


def _sketch(length: int, threshold: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for texts in W.blocks(batches):
            sizes, nodes, keys = [], [], []
            for s, doc_id in zip(shingle_sets(texts, length), texts.rows.column("doc_id"), strict=True):
                node = _node(s)
                sizes.append(len(s))
                nodes.append(node)
                # Copies in one task send their keys once.
                keys.append(set_keys(s[:0] if node in seen else s, threshold).view(np.int64))
                if doc_id.is_valid:
                    seen.add(node)
            yield pa.RecordBatch.from_arrays(
                [texts.rows.column("doc_id"), texts.rows.column("text_key"), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()), pa.array(keys, pa.list_(pa.int64()))],
                names=["doc_id", "text_key", "n_shingles", "node", "keys"],
            )

    return sketch


def _node(shingles: np.ndarray) -> int | None:
    """A 64-bit name of a set; equal sets have the same."""
    if not len(shingles):
        return None
    total = np.array([W.mix(shingles).sum(dtype=np.uint64) + np.uint64(len(shingles))])
    return int((W.mix(total) ^ shingles.sum(dtype=np.uint64)).view(np.int64)[0])


def _places(sorted_tokens: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """All places in ``sorted_tokens`` of any of the ``tokens``."""
    first, after = np.searchsorted(sorted_tokens, tokens, "left"), np.searchsorted(sorted_tokens, tokens, "right")
    n = after - first
    return np.arange(n.sum()) + np.repeat(first - np.cumsum(n) + n, n)


def _search(length: int, threshold: int):
    """Links between the queries and the sets of one block; of links that join the same sets once more, none.

    Rows are put in order first, so a block searched anew gives the same links.
    """

    def search(tile: pa.Table) -> pa.Table:
        nodes, led, is_query = (tile.column(c).to_numpy() for c in ("node", "led", "is_query"))
        sets = [s for texts in W.blocks(iter(tile.select(["text"]).to_batches())) for s in shingle_sets(texts, length)]
        _, one_each = np.unique(np.stack([nodes, is_query]), axis=1, return_index=True)
        order = one_each[np.lexsort((nodes[one_each], [sets[i][0] for i in one_each]))]
        own, asked = order[~is_query[order]], order[is_query[order]]
        found: list[tuple[int, int]] = []
        if len(own) and len(asked):
            sizes = np.array([len(sets[i]) for i in own])
            tokens, owner = np.concatenate([sets[i] for i in own]), np.repeat(np.arange(len(own)), sizes)
            by_token = np.argsort(tokens, kind="stable")
            tokens, owner = tokens[by_token], owner[by_token]
            together = owner // TOGETHER
            new = np.concatenate([[True], (tokens[1:] != tokens[:-1]) | (together[1:] != together[:-1])])
            union, holder = tokens[new], together[new]
            smallest = np.minimum.reduceat(sizes, np.arange(0, len(own), TOGETHER))
            # Joined sets have one label; those linked to the leader start with 0.
            labels = np.where(led[own], 0, np.arange(1, len(own) + 1))
            place = {int(n): k for k, n in enumerate(nodes[own])}
            for i in asked:
                query, size, me = sets[i], len(sets[i]), place.get(int(nodes[i]))
                bound = np.bincount(holder[_places(union, query)], minlength=len(smallest))
                opened = bound * (100 + threshold) >= threshold * (size + np.maximum(smallest, -(-size * threshold // 100)))
                if not opened.any():
                    continue
                sharing = owner[_places(tokens, query)]
                both = np.bincount(sharing[opened[sharing // TOGETHER]], minlength=len(own))
                links = np.flatnonzero(both * (100 + threshold) >= threshold * (size + sizes))
                if me is not None:
                    links = links[labels[links] != labels[me]]
                joined, first = np.unique(labels[links], return_index=True)
                found += [(int(nodes[i]), int(nodes[own[k]])) for k in links[first]]
                if len(joined):
                    same = np.isin(labels, joined)
                    if me is not None:
                        same |= labels == labels[me]
                    labels[same] = joined[0]
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})

    return search


def _group_sets(keyed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``node, group`` of every set that shares a key with another, and the other groups (``node, group``) that it has to ask.

    A set follows the set it shares most keys with, and that one's choice in turn.
    Of two groups that share a key the later one asks.
    """
    # Both sides of the join read the same shuffle, and few keys are left to look up.
    dealt = keyed.repartition("key")
    hubs = dealt.groupBy("key").agg(F.min("node").alias("hub"), F.max("node").alias("last")).filter("hub < last").select("key", "hub")
    meets = settled(dealt.join(hubs.hint("shuffle_hash"), "key").distinct())
    choice = settled(meets.groupBy("node", "hub").count().groupBy("node").agg(F.max_by("hub", F.struct("count", "hub")).alias("group")))
    following = choice.select(F.col("node").alias("group"), F.col("group").alias("next"))
    groups = choice
    for _ in range(3):
        groups = groups.join(following, "group").select("node", F.col("next").alias("group"))
    groups = settled(groups)

    placed = meets.select("key", "node").join(groups, "node")
    several = placed.groupBy("key").agg(F.min("group").alias("low"), F.max("group").alias("high")).filter("low < high").select("key")
    crossing = settled(placed.join(several, "key"))
    others = crossing.select("key", F.col("group").alias("other")).distinct()
    return groups, crossing.join(others, "key").filter("other < group").select("node", F.col("other").alias("group")).distinct()


def _with_texts(rows: DataFrame, texts: DataFrame, on: list[str]) -> DataFrame:
    """Join stored rows of ids with texts; while the rows are few, the texts stay where they are."""
    few = rows.limit(MOST_SENT + 1).count() <= MOST_SENT
    return texts.join(F.broadcast(rows) if few else rows, on)


def _links(members: DataFrame, queries: DataFrame, held: DataFrame, length: int, threshold: int) -> DataFrame:
    """Links ``a, b`` of the queries (``node, group``) with ``members`` (``node, group, n_blocks, led``) of the groups they ask."""
    asked = queries.groupBy("group").agg(F.ceil(F.count("*") / QUERIES).alias("turns"))
    name = F.xxhash64("node")
    own = members.join(asked, "group").select(
        "node", "group", "led", F.pmod(name, "n_blocks").alias("block"), F.explode(F.sequence(F.lit(0), F.col("turns") - 1)).alias("turn"), F.lit(False).alias("is_query")
    )
    cut = members.select("group", "n_blocks").distinct()
    asking = queries.join(asked, "group").join(cut, "group").select(
        "node", "group", F.lit(False).alias("led"), F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)).alias("block"), F.pmod(name, "turns").alias("turn"),
        F.lit(True).alias("is_query"),
    )
    return _with_texts(settled(own.unionByName(asking)), held, ["node"]).groupBy("group", "block", "turn").applyInArrow(_search(length, threshold), "a bigint, b bigint")


def jaccard_groups(documents: DataFrame, threshold: int = 85, length: int = 4) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``documents`` (columns ``doc_id, text``).

    A document is the set of its distinct ``length``-word shingles, A-Z lower-cased;
    one of fewer words has them all as its one shingle.  Documents are linked when
    100 * shared shingles >= ``threshold`` * shingles of both together, and
    ``component_id`` is the smallest id reached over links.  No link is missed.
    Documents without words are linked with nothing; so are rows without an id,
    which have no component.  Rows that repeat an id are linked each by its text.
    """
    texts = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.xxhash64("text").alias("text_key"), "text")
    sketches = settled(texts.mapInArrow(
        _sketch(length, threshold), "doc_id bigint, text_key bigint, n_shingles bigint, node bigint, keys array<bigint>"
    ))
    real = sketches.filter("doc_id is not null and node is not null")
    groups, crossing = _group_sets(real.select("node", F.explode("keys").alias("key")))
    first = real.groupBy("node").agg(F.min(F.struct("doc_id", "text_key")).alias("first"), F.max("n_shingles").alias("n_shingles"))
    placed = settled(groups.join(first, "node").select("node", "group", "n_shingles", "first.*"))
    # Texts are sent rather than their shingles: they press to a third of the bytes.
    held = settled(_with_texts(placed.select("node", "doc_id", "text_key"), texts, ["doc_id", "text_key"]).select("node", "text"))

    sized = placed.groupBy("group").agg(
        F.count("*").alias("size"), F.greatest(F.ceil(F.count("*") / BLOCK_SETS), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)).alias("n_blocks")
    )
    members = placed.select("node", "group").join(sized, "group").withColumn("led", F.lit(False))
    leaders = sized.filter("size > 1").select(F.col("group").alias("node"), "group")
    near_leader = settled(_links(members, leaders, held, length, threshold))
    led = near_leader.select(F.col("b").alias("node"), F.col("a").alias("group"), F.lit(True).alias("found"))
    leads = F.coalesce("found", F.col("node") == F.col("group"))
    members = settled(members.join(led, ["node", "group"], "left").withColumn("led", leads).drop("found"))
    rest = members.filter("not led and size > 1").select("node", "group")
    linked = connected_components(near_leader.unionByName(_links(members, rest.unionByName(crossing), held, length, threshold)))

    ids = first.select("node", F.col("first.doc_id").alias("first_id"))
    joined = linked.join(ids, "node")
    least = joined.groupBy("component").agg(F.min("first_id").alias("least"))
    named = ids.join(joined.select("node", "component").join(least, "component"), "node", "left").select(
        "node", F.coalesce("least", "first_id").alias("component_id")
    )
    return sketches.select("doc_id", "n_shingles", "node").join(named, "node", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id")
    )
