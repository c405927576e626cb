"""Quality rules run as a short-circuit cascade.

Every rule is measured on a sample: what it costs per document and which share
it rejects.  Rules then run in falling order of rejection per cost, and a
document that one rule rejects is not shown to the next, so the expensive rules
see few documents.  The order changes the cost only, never the verdict.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harmonia.llm import words as W

WINDOW = 8
SAMPLE_ROWS = 2000
SAMPLE_BYTES = 32 << 20

_BYTE = np.arange(256)
_STARTS_CHARACTER = (_BYTE & 0xC0) != 0x80
_SYMBOL = np.isin(_BYTE, list(b"#*$%&|<>"))
_UPPER = (_BYTE >= 65) & (_BYTE <= 90)
_LETTER = _UPPER | ((_BYTE >= 97) & (_BYTE <= 122))
_DIGIT = (_BYTE >= 48) & (_BYTE <= 57)


def _inside(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many flags are set in each document."""
    sums = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=sums[1:])
    return sums[offsets[1:]] - sums[offsets[:-1]]


def repeated_words(words: W.Words, length: int = WINDOW) -> np.ndarray:
    """Words of each document that lie in a ``length``-word window found twice or more in it."""
    counts = np.zeros(len(words.first) - 1, np.int64)
    hashes = W.windows(words.hashes, length)
    for i, (a, b) in enumerate(zip(words.first[:-1], words.first[1:], strict=True)):
        own = hashes[a : b - length + 1] if b - a >= length else hashes[:0]
        ordered = np.sort(own)
        twice = ordered[1:][ordered[1:] == ordered[:-1]]
        if len(twice):
            steps = np.zeros(b - a + 1, np.int64)
            at = np.flatnonzero(np.isin(own, twice))
            steps[at] += 1
            steps[at + length] -= 1
            counts[i] = np.count_nonzero(np.cumsum(steps))
    return counts


def duplicate_lines(texts: W.Texts, words: W.Words) -> np.ndarray:
    """Lines holding a word that equal an earlier line of the same document."""
    starts, ends, _ = W.spans(texts.data != 10, texts.offsets)
    full = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
    starts, ends = starts[full], ends[full]
    hashes = W.hash_spans(texts.data, starts, ends)
    first = np.searchsorted(starts, texts.offsets)
    return np.array([b - a - len(np.unique(hashes[a:b])) for a, b in zip(first[:-1], first[1:], strict=True)], np.int64)


def measures(texts: W.Texts) -> dict[str, np.ndarray]:
    """The counts that every document gets, whatever the verdict."""
    words = W.split_words(texts, lower=False)
    in_word = np.zeros(len(texts.data) + 1, np.int8)
    in_word[words.starts] += 1
    in_word[words.ends] -= 1
    in_word = np.cumsum(in_word[:-1], dtype=np.int8).astype(bool) if len(texts.data) else np.zeros(0, bool)
    # A word that begins right where another document's word ends leaves a net step of 0: still inside.
    return {
        "n_words": np.diff(words.first).astype(np.int64),
        "word_chars": _inside(in_word & _STARTS_CHARACTER[texts.data], texts.offsets),
        "n_symbols": _inside(_SYMBOL[texts.data], texts.offsets),
        "n_dup_lines": duplicate_lines(texts, words),
        "n_repeat_words": repeated_words(words),
    }


@dataclass(frozen=True)
class Rule:
    """``rejects(texts, measures)`` says for each document of a block whether the rule rejects it."""

    name: str
    rejects: Callable[[W.Texts, dict[str, np.ndarray]], np.ndarray]


def _symbols(texts: W.Texts, m: dict[str, np.ndarray]) -> np.ndarray:
    return m["n_symbols"] > 0.25 * m["n_words"]


def _shouting(texts: W.Texts, m: dict[str, np.ndarray]) -> np.ndarray:
    return _inside(_UPPER[texts.data], texts.offsets) > 0.4 * _inside(_LETTER[texts.data], texts.offsets)


def _digits(texts: W.Texts, m: dict[str, np.ndarray]) -> np.ndarray:
    return _inside(_DIGIT[texts.data], texts.offsets) > 0.5 * m["word_chars"]


def _word_length(texts: W.Texts, m: dict[str, np.ndarray]) -> np.ndarray:
    mean = m["word_chars"] / np.maximum(m["n_words"], 1)
    return (mean < 2) | (mean > 20)


def _repeated_lines(texts: W.Texts, m: dict[str, np.ndarray]) -> np.ndarray:
    lines = _inside(texts.data == 10, texts.offsets) + 1
    return 2 * m["n_dup_lines"] > lines


def _stammering(texts: W.Texts, m: dict[str, np.ndarray]) -> np.ndarray:
    words = W.split_words(texts)
    same = np.zeros(len(words.hashes), bool)
    same[1:] = words.hashes[1:] == words.hashes[:-1]
    return _inside(same, words.first) > 0.3 * m["n_words"]


RULES = (
    Rule("symbols", _symbols),
    Rule("shouting", _shouting),
    Rule("digits", _digits),
    Rule("word_length", _word_length),
    Rule("repeated_lines", _repeated_lines),
    Rule("stammering", _stammering),
)


def base_failed(m: dict[str, np.ndarray]) -> np.ndarray:
    """Too short, or too much of it said before."""
    return (m["n_words"] < 20) | (100 * m["n_repeat_words"] > 30 * m["n_words"])


def _take(texts: W.Texts, m: dict[str, np.ndarray], keep: np.ndarray) -> tuple[W.Texts, dict[str, np.ndarray]]:
    """The block with only the documents that are still in the running."""
    if keep.all():
        return texts, m
    sizes = np.diff(texts.offsets)
    offsets = np.concatenate([[0], np.cumsum(sizes[keep])])
    return W.Texts(texts.rows, texts.data[np.repeat(keep, sizes)], offsets), {k: v[keep] for k, v in m.items()}


def cascade(texts: W.Texts, m: dict[str, np.ndarray], rules: tuple[Rule, ...]) -> np.ndarray:
    """Whether each document passes the base checks and every rule; each rule sees what the earlier ones left."""
    left = np.flatnonzero(~base_failed(m))
    kept = np.zeros(len(texts), bool)
    part, own = _take(texts, m, ~base_failed(m))
    for rule in rules:
        if not len(left):
            break
        passed = ~rule.rejects(part, own)
        left = left[passed]
        part, own = _take(part, own, passed)
    kept[left] = True
    return kept


def order_rules(
    documents: DataFrame, rules: tuple[Rule, ...] = RULES, text: str = "text", sample_rows: int = SAMPLE_ROWS
) -> tuple[Rule, ...]:
    """Rules by falling rejection per cost (ties and an empty table: as given).

    One task measures both on about the first ``sample_rows`` rows of its partition,
    or on fewer if they are long; only the figures reach the driver.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rejected, seconds = np.zeros(len(rules)), np.full(len(rules), 1e-9)
        rows = size = 0
        for texts in W.blocks(batches, text):
            if rows >= sample_rows or size >= SAMPLE_BYTES:
                continue
            rows, size = rows + len(texts), size + len(texts.data)
            m = measures(texts)
            for i, rule in enumerate(rules):
                began = time.perf_counter()
                rejected[i] += rule.rejects(texts, m).sum()
                seconds[i] += time.perf_counter() - began
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(rejected / seconds)], names=["worth"])

    worth = [row["worth"] for row in documents.select(text).mapInArrow(measure, "worth double").take(len(rules))]
    return tuple(rules[i] for i in sorted(range(len(rules)), key=lambda i: -worth[i])) if worth else rules


def judge_quality(
    documents: DataFrame, rules: tuple[Rule, ...] = RULES, text: str = "text", sample_rows: int = SAMPLE_ROWS
) -> DataFrame:
    """``documents`` without its text, with the counts of ``measures``, ``base_failed`` and ``kept``.

    The rules' order is estimated on about ``sample_rows`` rows; every row is
    judged.  A null text counts as empty and is not kept.  Columns of
    ``documents`` that are named like a result are replaced.
    """
    results = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, base_failed boolean, kept boolean"
    names = [part.split()[0] for part in results.split(", ")]
    carried = W.columns_without(documents, text, *names)
    ordered = order_rules(documents, rules, text, sample_rows)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in W.blocks(batches, text):
            m = measures(texts)
            found = [*m.values(), base_failed(m), cascade(texts, m, ordered)]
            yield pa.RecordBatch.from_arrays(
                [*(texts.rows.column(c) for c in carried), *(pa.array(x) for x in found)], names=[*carried, *names]
            )

    kinds = [f"`{c}` {documents.schema[c].dataType.simpleString()}" for c in carried]
    return documents.select(*(F.col(f"`{c}`") for c in carried), text).mapInArrow(judge, ", ".join([*kinds, results]))


def drop_low_quality(documents: DataFrame, rules: tuple[Rule, ...] = RULES, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """``documents`` without those that fail the base checks or a rule."""
    ordered = order_rules(documents, rules, sample_rows=sample_rows)
    return W.keep_documents(documents, lambda texts: cascade(texts, measures(texts), ordered))
