"""Counts, groups and overlaps against plain-Python versions; every operator on odd and on empty tables."""

from __future__ import annotations

import re
from collections import Counter

import corpus_pipeline
import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from harmonia.llm.components import connected_components
from harmonia.llm.decontaminate import benchmark_overlap, drop_contaminated
from harmonia.llm.neardup import _link_tile, drop_near_duplicates, near_duplicate_groups, registers
from harmonia.llm.quality import RULES, judge_quality
from tests.conftest import data_dir
from tests.llm.conftest import odd_rows, passage

SPACED = re.compile("[^\x20\x09-\x0d]+")
ALNUM = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def shingles(text):
    words = SPACED.findall(lower(text))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def counts(text):
    text = text or ""
    words, seen, repeated_lines = SPACED.findall(text), set(), 0
    for line in text.split("\n"):
        if SPACED.search(line):
            repeated_lines += line in seen
            seen.add(line)
    windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    inside = {k for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for k in range(i, i + 8)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated_lines, len(inside)


def test_quality_counts(odd, nothing):
    found = judge_quality(odd).collect()
    assert Counter((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in found) == \
        Counter((row[0], *counts(row[1])) for row in odd_rows())
    assert judge_quality(nothing).count() == 0


def test_rule_order_never_changes_the_verdict(spark):
    documents = spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet")
    first = judge_quality(documents, RULES).select("doc_id", "kept").collect()
    assert sorted(first) == sorted(judge_quality(documents, RULES[::-1], sample_rows=0).select("doc_id", "kept").collect())


def expected_groups(rows, threshold):
    sets = {i: shingles(text) for i, text in rows}
    root = {i: i for i in sets}

    def find(i):
        return i if root[i] == i else find(root[i])

    holders = {}
    for i, own in sorted(sets.items()):
        for j, both in Counter(j for s in own for j in holders.get(s, ())).items():
            if 100 * both >= threshold * (len(own) + len(sets[j]) - both):
                a, b = sorted((find(i), find(j)))
                root[b] = a
        for s in own:
            holders.setdefault(s, []).append(i)
    return {(i, len(sets[i]), find(i)) for i in sets}


def test_near_duplicates_of_a_chain(spark):
    base = [f"w{k}" for k in range(300)]
    chain = [(100 - i, " ".join(base[3 * i : 3 * i + 200])) for i in range(30)]
    rows = [*chain, *((200 + i, passage(i % 7)) for i in range(20)), (300, ""), (301, None), (302, "one two"), (303, "ONE two")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    for threshold in (80, 97):
        found = {(r.doc_id, r.n_shingles, r.component_id) for r in near_duplicate_groups(documents, threshold).collect()}
        assert found == expected_groups(rows, threshold)


def test_links_of_a_tile_do_not_depend_on_row_order():
    base = np.arange(1, 230, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    sets = [np.sort(base[i : i + 200]) for i in range(20)]
    rows = pa.table({
        "doc_id": pa.array([i // 2 for i in range(20)], pa.int64()), "block": pa.array([0] * 20, pa.int32()),
        "shingles": [s.tobytes() for s in sets], "registers": [registers(s).tobytes() for s in sets],
    })
    link = _link_tile(80)
    key = (pa.scalar(0), pa.scalar(0), pa.scalar(0))
    first = link(key, rows)
    assert first.num_rows == 19
    assert link(key, rows.take(list(range(19, -1, -1)))) == first


def test_components_of_links_that_vary_between_evaluations(spark):
    links = spark.range(500).select(F.col("id").alias("a"), (F.col("id") + 1 + F.floor(F.rand() * 3)).alias("b"))
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert set(range(500)) <= set(found) and all(found[c] == c for c in found.values())


def test_near_duplicates_of_odd_rows(odd, nothing):
    left = drop_near_duplicates(odd)
    assert left.columns == odd.columns
    ids = [r.doc_id for r in left.collect()]
    assert ids.count(5) == 2 and {7, 11} <= set(ids) and not {8, 12, 13} & set(ids) and ids.count(None) == 2
    assert drop_near_duplicates(nothing).count() == 0


def test_benchmark_overlap(spark, odd, nothing):
    item = passage(50, 40)
    items = [(1, item), (2, "só lutare"), (3, None), (4, ""), (5, item), (6, passage(3))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    cut = " ".join(item.split()[5:20])
    rows = [(1, f"a b c {cut.upper().replace('ÉN', 'én')} d"), (2, " ".join(item.split()[5:14])), (3, f"{cut} x {cut}"), (4, "x, Só-LUTARE!"), (5, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    windows = {}
    for i, text in items:
        words = ALNUM.findall(lower(text))
        size = min(10, len(words))
        for k in range(len(words) - size + 1 if size else 0):
            windows.setdefault(tuple(words[k : k + size]), set()).add(str(i))
    expected = set()
    for i, text in rows:
        words, hit, found = ALNUM.findall(lower(text)), set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(words) - size + 1):
                if own := windows.get(tuple(words[k : k + size])):
                    hit |= set(range(k, k + size))
                    found |= own
        expected.add((i, len(words), len(hit), tuple(sorted(found)), bool(hit)))
    found = benchmark_overlap(documents, benchmark).collect()
    assert {(r.doc_id, r.n_words, r.n_hit, tuple(r["items"]), r.contaminated) for r in found} == expected
    left = Counter(r.doc_id for r in drop_contaminated(odd, benchmark).collect())
    assert left[5] == 1 and left[None] == 1 and left[6] == 1
    assert benchmark_overlap(nothing, benchmark).count() == 0
    assert benchmark_overlap(documents, benchmark.limit(0)).filter("contaminated").count() == 0


def test_pipeline_takes_odd_and_empty_tables(spark, odd, nothing, tmp_path):
    for name, documents in (("odd", odd), ("nothing", nothing)):
        folder = str(tmp_path / name)
        documents.write.parquet(f"{folder}/documents.parquet")
        spark.createDataFrame([(1, passage(4))], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
        docs = documents
        for _, stage in corpus_pipeline.STAGES[:-1]:
            docs = stage(spark, docs, folder)
            assert docs.columns == documents.columns
        out = corpus_pipeline.run(spark, folder, f"{folder}/out")
        assert out.filter(F.size("ids") != F.col("n_tokens")).count() == 0
        assert (out.count() > 0) == (name == "odd")
