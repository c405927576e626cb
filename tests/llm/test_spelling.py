"""Spelling variants against a dictionary of all single edits."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict


from harmonia.llm.spelling import number_beginnings, spelling_variants


def near_words(words: set[str]) -> dict[str, set[str]]:
    """The words that one letter put in, left out or replaced turns each word into."""
    near, masked = {word: set() for word in words}, defaultdict(set)
    for word in words:
        for i in range(len(word)):
            masked[word[:i], word[i + 1 :]].add(word)
            shorter = word[:i] + word[i + 1 :]
            if shorter in near:
                near[word].add(shorter)
                near[shorter].add(word)
    for group in masked.values():
        for word in group:
            near[word] |= group - {word}
    return near


def expected(texts: list[str | None], least: int, times: int) -> set[tuple]:
    runs = (re.sub("[A-Z]", lambda m: m[0].lower(), run) for text in texts for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    n = {word: k for word, k in Counter(runs).items() if len(word) >= least and k >= 2}
    close = {word: sorted(found, key=lambda x: (-n[x], x)) for word, found in near_words(set(n)).items()}
    form = {word: next((x for x in close[word][:1] if n[x] >= times * n[word]), None) for word in n}

    def root(word: str) -> str:
        return root(form[word]) if form[word] else word

    return {(word, form[word], root(word), n[word], len(close[word]), n.get(form[word])) for word in n}


def made_up_texts(seed: int) -> list[str | None]:
    """Words with slips of one or two letters, the commoner the fewer; made up for the test."""
    rng = random.Random(seed)
    words = ["aabbaab", "Äpfelöl", "banana", "ÉCOLE", "kitten", "über×÷ß", "mississ"]
    texts = []
    for word in words:
        for slips, copies in ((0, 400), (1, 60), (2, 40)):
            for _ in range(copies):
                letters = list(word)
                for _ in range(slips):
                    at = rng.randrange(len(letters))
                    letters[at : at + rng.randint(0, 1)] = rng.choices("abé", k=rng.randint(0, 1))
                texts.append("".join(letters))
    rng.shuffle(texts)
    return [None, "", "12 !!", "x" * 3000 + " " + "x" * 3000, *(rng.choice(" ,;\n€漢").join(texts[i : i + 40]) for i in range(0, len(texts), 40))]


def test_variants(spark, nothing):
    for seed in (1, 2):
        texts = made_up_texts(seed)
        documents = spark.createDataFrame([(t, 1) for t in texts], "text string, N int").repartition(5)
        assert {tuple(r) for r in spelling_variants(documents, least_letters=4, times=3).collect()} == expected(texts, 4, 3)
    assert spelling_variants(nothing).count() == 0


def test_nodes_stand_for_beginnings(spark):
    """Over several blocks of words, equal beginnings have one node and others have different ones."""
    rng = random.Random(5)
    words = sorted({"".join(rng.choices("ab", k=rng.randint(1, 12))) for _ in range(3000)})
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "100")
    try:
        found = number_beginnings(spark.createDataFrame([(w,) for w in words], "word string")).orderBy("word").collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    nodes = {(r.word[: k + 1], node) for r in found for k, node in enumerate(r.nodes)}
    beginnings = {w[:k] for w in words for k in range(1, len(w) + 1)}
    assert [r.word for r in found] == words
    assert len(nodes) == len(beginnings) and {node for _, node in nodes} == set(range(1, len(beginnings) + 1))
    assert [r.nodes[-1] for r in found] == sorted(r.nodes[-1] for r in found)
