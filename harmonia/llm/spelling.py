"""Spelling variants: words of a corpus that differ by one letter, and the form that each most likely stands for.

The distinct words make two tries, one of the words and one of the words reversed,
whose nodes are numbered.  A word is then a few pairs of integers: the node of what
stands before a place and the node of what follows it.  Two words that differ in
one letter share the pair that skips it; a word and one with a letter more share
the pair that is whole in the one and skips the letter in the other.  So exact
neighbours meet by joining integers, and no word is compared with another.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import takewhile

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harmonia.llm import words as W
from harmonia.llm.storage import settled

_BYTE = np.arange(256)
_LETTER = (_BYTE >= 97) & (_BYTE <= 122)
#: First UTF-8 byte of the letters from U+00C0 to U+00FF, and of no other character.
_WIDE = 0xC3


def letter_runs(texts: W.Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The block's bytes with A-Z lower-cased, starts and ends of its runs of letters, and each document's first run.

    Letters are a-z and U+00C0 to U+00FF.
    """
    data = W.LOWER[texts.data]
    wide = data == _WIDE
    inside = _LETTER[data] | wide
    inside[1:] |= wide[:-1]
    return data, *W.spans(inside, texts.offsets)


def _count(least: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in W.blocks(batches):
            data, starts, ends, _ = letter_runs(texts)
            wide = np.concatenate([[0], np.cumsum(data == _WIDE)])
            long = ends - starts - (wide[ends] - wide[starts]) >= least
            starts, ends = starts[long], ends[long]
            _, first, n = np.unique(W.hash_spans(data, starts, ends), return_index=True, return_counts=True)
            raw = data.tobytes()
            found = [raw[a:b].decode("utf-8") for a, b in zip(starts[first].tolist(), ends[first].tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.string()), pa.array(n, pa.int64())], names=["word", "n"])

    return count


def count_words(documents: DataFrame, least_letters: int = 7, least_count: int = 2) -> DataFrame:
    """``word, n``: runs of at least ``least_letters`` letters in all texts, lower-cased, that occur ``least_count`` times."""
    counts = documents.select("text").mapInArrow(_count(least_letters), "word string, n bigint")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= least_count)


def _shared(a: str, b: str) -> int:
    """The length of the common beginning of two words."""
    return sum(1 for _ in takewhile(lambda pair: pair[0] == pair[1], zip(a, b, strict=False)))


def _number_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted words with the nodes of their beginnings, numbered from 1 in each block of words."""
    for number, batch in enumerate(batches, TaskContext.get().partitionId() << 32):
        before, last, free, nodes = "", [], 1, []
        words = batch.column("word").to_pylist()
        for word in words:
            keep = _shared(before, word)
            last = [*last[:keep], *range(free, free + len(word) - keep)]
            free += len(word) - keep
            nodes.append(last)
            before = word
        yield pa.RecordBatch.from_arrays(
            [pa.array([number] * len(words), pa.int64()), batch.column("word"), pa.array(nodes, pa.list_(pa.int64()))], names=["block", "word", "nodes"]
        )


def number_beginnings(words: DataFrame) -> DataFrame:
    """``word, nodes``: the trie node of each beginning of each distinct word, shortest first; the root, 0, is left out.

    Nodes are numbered in order of the words, so a word's last node tells it from
    all others and ascends with it.  Sorted words are numbered block by block.  Only
    a block's first and last word matter to its neighbours: the beginnings that its
    first word shares with the word before keep their nodes, and all other nodes
    move by what earlier blocks have added.
    """
    blocks = settled(
        words.select("word").repartitionByRange("word").sortWithinPartitions("word").mapInArrow(_number_block, "block bigint, word string, nodes array<bigint>")
    )
    ends = blocks.groupBy("block").agg(
        F.min("word").alias("first"), F.max("word").alias("last"), F.max_by("nodes", "word").alias("nodes"), F.max(F.element_at("nodes", -1)).alias("added")
    )
    before, nodes, free, places = "", [], 1, []
    for end in ends.orderBy("block").collect():
        known = nodes[: _shared(before, end["first"])]
        shift = free - len(known) - 1
        places.append((end["block"], known, shift))
        nodes = [known[x - 1] if x <= len(known) else x + shift for x in end["nodes"]]
        before, free = end["last"], free + end["added"] - len(known)
    placed = blocks.join(words.sparkSession.createDataFrame(places, "block bigint, known array<bigint>, shift bigint"), "block")
    moved = F.transform("nodes", lambda x: F.coalesce(F.get("known", (x - 1).cast("int")), x + F.col("shift")))
    return placed.select("word", moved.alias("nodes"))


def _meeting_words(words: DataFrame) -> DataFrame:
    """``members`` of every pair of nodes at which two words or more meet, from ``word, n, id, before, after``.

    A pair that skips one of a row of equal letters stands for all of them, so two
    words meet once.  At most one word is whole in a pair, and no two that skip its
    letter have the same one there: groups are no larger than the alphabet.
    """
    letters = F.split("word", "")
    steps = F.size("before") - 1
    once = F.zip_with(letters, F.concat(F.array(F.lit("")), letters), lambda letter, last: letter != last)
    skipping = words.select("n", "id", F.inline(F.arrays_zip(
        F.slice("before", 1, steps).alias("before"), F.reverse(F.slice("after", 1, steps)).alias("after"), F.slice(once, 1, steps).alias("once")
    ))).withColumn("skips", F.lit(True))
    whole = words.select("n", "id", F.inline(F.arrays_zip("before", F.reverse("after").alias("after"))))
    pairs = skipping.unionByName(whole.withColumns({"once": F.lit(True), "skips": F.lit(False)}))
    return pairs.groupBy("before", "after").agg(F.collect_list(F.struct("skips", "once", "n", "id")).alias("members")).filter(F.size("members") > 1)


def spelling_variants(documents: DataFrame, least_letters: int = 7, least_count: int = 2, times: int = 10) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every word of ``documents`` (column ``text``).

    Words are runs of a-z and U+00C0 to U+00FF, A-Z lower-cased, of at least
    ``least_letters`` letters that occur ``least_count`` times or more (``n``).
    ``n_near`` counts the words one letter away: one put in, left out or replaced.
    ``form`` is the most frequent of them (ties: the first in code-point order) if
    it is at least ``times`` as frequent as the word, and ``root`` follows forms to
    the last.  Null and empty texts have no words; repeated rows count each.
    """
    words = settled(count_words(documents, least_letters, least_count))
    back = number_beginnings(words.select(F.reverse("word").alias("word"))).select(F.reverse("word").alias("word"), F.col("nodes").alias("after"))
    root = F.array(F.lit(0).cast("bigint"))
    numbered = settled(words.join(number_beginnings(words).withColumnRenamed("nodes", "before"), "word").join(back, "word").select(
        "word", "n", F.element_at("before", -1).alias("id"), F.concat(root, "before").alias("before"), F.concat(root, "after").alias("after")
    ))

    def neighbours(own):
        near = F.filter("members", lambda x: (x["id"] != own["id"]) & ((x["skips"] & own["skips"]) | ((x["skips"] != own["skips"]) & x["once"] & own["once"])))
        best = F.array_max(F.transform(near, lambda x: F.struct(x["n"].alias("n"), (-x["id"]).alias("id"))))
        return F.struct(own["id"].alias("id"), F.size(near).alias("n_near"), best.alias("best"))

    near = _meeting_words(numbered).select(F.inline(F.transform("members", neighbours))).groupBy("id").agg(
        F.sum("n_near").alias("n_near"), F.max("best").alias("best")
    )
    known = numbered.select("id", "word", "n")
    likely = F.col("best.n") >= times * F.col("n")
    found = settled(known.join(near, "id", "left").select(
        "id", "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(likely, -F.col("best.id")).alias("form_id"), F.when(likely, F.col("best.n")).alias("form_n")
    ))
    # Each step multiplies the count, which bounds the steps to the last form.
    most = found.agg(F.max("form_n")).first()[0] or 1
    forms = found.filter("form_id is not null").select(F.col("id").alias("root_id"), F.col("form_id").alias("next_id"))
    rooted = found.withColumn("root_id", F.coalesce("form_id", "id"))
    while most >= least_count * times**2:
        most //= times
        rooted = rooted.join(forms, "root_id", "left").withColumn("root_id", F.coalesce("next_id", "root_id")).drop("next_id")
    names = [known.select(F.col("id").alias(f"{c}_id"), F.col("word").alias(c)) for c in ("form", "root")]
    return rooted.join(names[0], "form_id", "left").join(names[1], "root_id").select("word", "form", "root", "n", "n_near", "form_n")
