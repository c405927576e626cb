"""The Jaccard join against comparing all sets that share a shingle."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from harmonia.llm import jaccard
from harmonia.llm.jaccard import jaccard_groups, set_keys
from tests.conftest import data_dir
from tests.llm.conftest import odd_rows


def shingles(text: str | None) -> set:
    words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set()


def expected(rows: list[tuple], threshold: int = 85) -> Counter:
    """``doc_id, n_shingles, component_id`` of each row."""
    sets = [shingles(text) if i is not None else set() for i, text, *_ in rows]
    root, holders = list(range(len(rows))), {}

    def find(k: int) -> int:
        while root[k] != k:
            k = root[k]
        return k

    for k, own in enumerate(sets):
        for j, both in Counter(j for s in own for j in holders.get(s, ())).items():
            if 100 * both >= threshold * (len(own) + len(sets[j]) - both):
                root[find(k)] = find(j)
        for s in own:
            holders.setdefault(s, []).append(k)
    least = {}
    for k, (i, *_) in enumerate(rows):
        if i is not None:
            least[find(k)] = min(i, least.get(find(k), i))
    return Counter((i, len(shingles(text)), None if i is None else least[find(k)]) for k, (i, text, *_) in enumerate(rows))


def test_similar_sets_have_a_common_key():
    rng = np.random.default_rng(4)
    for size in [*range(6, 40), 100, 333, 1000, 5000]:
        for _ in range(30):
            own = rng.integers(0, 2**64, size, dtype=np.uint64)
            other = own[: size - rng.integers(0, size * 15 // 100 + 1)]
            grown = rng.integers(0, 2**64, rng.integers(0, 1 + (100 * len(other) - 85 * size) // 85), dtype=np.uint64)
            other = np.concatenate([other, grown])
            if len(other) != size or len(grown):
                assert np.intersect1d(set_keys(np.sort(own), 85), set_keys(np.sort(other), 85)).size


@pytest.mark.parametrize("block", [1024, 5])
def test_chains_templates_and_copies(spark, monkeypatch, block):
    monkeypatch.setattr(jaccard, "BLOCK_SETS", block)
    monkeypatch.setattr(jaccard, "QUERIES", block)
    monkeypatch.setattr(jaccard, "MOST_SENT", block)
    rng = random.Random(block)
    base = [f"w{k}" for k in range(400)]
    rows = [(1000 - i, " ".join(base[3 * i : 3 * i + 150])) for i in range(40)]
    for i in range(60):
        words = [f"c{k}" for k in range(120)]
        for _ in range(rng.randint(0, 5)):
            words[rng.randrange(120)] = f"new{rng.randrange(50)}"
        rows.append((2000 + i, " ".join(words)))
    rows += [(3000 + i, " ".join([*base[:100], *(f"own{i}-{k}" for k in range(100))])) for i in range(30)]
    rows += [(4000 + i, " ".join(f"t{k}" for k in range(rng.randint(8, 12)))) for i in range(12)]
    assert Counter(map(tuple, jaccard_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect())) == expected(rows)


def test_odd_and_real_tables(spark, odd, nothing):
    assert Counter(map(tuple, jaccard_groups(odd).collect())) == expected(odd_rows())
    assert jaccard_groups(nothing).count() == 0
    documents = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet").select("doc_id", "text")
    assert Counter(map(tuple, jaccard_groups(documents).collect())) == expected(documents.collect())
