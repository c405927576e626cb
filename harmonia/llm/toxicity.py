"""Toxicity scores of texts whose insults may be disguised.

Disguised spellings are undone by a noisy-channel model.  A suspicious span is a
lattice: each character may stand for itself, for a letter that it resembles, for
a mere separator, or for one more copy of the letter before.  The Viterbi path
under a character trigram model of the corpus is the restored word.  Words of the
text and restored words are then scored by a logistic model of words and word
beginnings.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harmonia.llm import words as W

#: Letters that a character may stand for.
RESEMBLES = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "i", "+": "t", "|": "il",
}
SEPARATORS = " .-_*"
#: Log probabilities of the channel: a resembling character, and a repeated letter.
DISGUISED, REPEATED = math.log(0.3), math.log(0.3)
#: Labelled documents of each class that the classifier is fitted on (about; chosen by a hash of the id).
SAMPLE_PER_CLASS = 4000
FEATURES = 2000
LEAST_DOCUMENTS = 8
BEGINNINGS = (4, 5, 6)
TOXIC_FROM = 0.7

_BYTE = np.arange(256)
_ASCII = (_BYTE >= 97) & (_BYTE <= 122)
_LETTER = _ASCII | (_BYTE >= 128)
_STANDS_FOR = np.isin(_BYTE, [ord(c) for c in RESEMBLES])
#: Characters beside which another one does not stand alone.
_SOLID = _LETTER | (_STANDS_FOR & (_BYTE >= 48) & (_BYTE <= 57))
_TRIPLES = 27**3


def letter_triples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each triple of letters (0: no letter) occurs in a block."""
    for texts in W.blocks(batches):
        data = W.LOWER[texts.data]
        code = np.where(_ASCII[data], data - 96, 0).astype(np.int32)
        triple = code[:-2] * 729 + code[1:-1] * 27 + code[2:]
        counts = np.bincount(triple, minlength=_TRIPLES)
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen.astype(np.int32)), pa.array(counts[seen])], names=["triple", "n"])


class Restorer:
    """Undoes disguised spellings under a trigram model of letters."""

    def __init__(self, counts: np.ndarray):
        smooth = counts.reshape(27, 27, 27) + 0.5
        log = np.log(smooth / smooth.sum(2, keepdims=True))
        again = np.diagonal(log, axis1=1, axis2=2)
        #: By the letters before, at and after a doubled letter: whether a single one is likelier.
        self.doubled = REPEATED + log > again[:, :, None] + np.diagonal(log, axis1=0, axis2=1).T
        self.doubled[:, :, 0] |= again < REPEATED
        self._log = log.tolist()
        self._seen: dict[str, str] = {}

    def restore(self, span: str) -> str:
        """The likeliest text behind a lower-case span."""
        known = self._seen.get(span)
        if known is None:
            if len(self._seen) > 100_000:
                self._seen.clear()
            known = self._seen[span] = self._decode(span)
        return known

    def _decode(self, span: str) -> str:
        # Each state is the last two letters; its path is a chain of (earlier path, character).
        states: dict[tuple[int, int], tuple[float, tuple | None]] = {(0, 0): (0.0, None)}
        for c in span:
            after: dict[tuple[int, int], tuple[float, tuple | None]] = {}

            def offer(state: tuple[int, int], score: float, path: tuple | None, after=after) -> None:
                if state not in after or score > after[state][0]:
                    after[state] = score, path

            letters = [(c, 0.0)] if "a" <= c <= "z" else [(x, DISGUISED) for x in RESEMBLES.get(c, "")]
            for (a, b), (score, path) in states.items():
                for letter, channel in letters:
                    k = ord(letter) - 96
                    offer((b, k), score + channel + self._log[a][b][k], (path, letter))
                    if k == b:
                        offer((a, b), score + channel + REPEATED, path)
                if c in SEPARATORS:
                    offer((a, b), score, path)
                elif not letters:
                    offer((0, 0), score, (path, c))
            states = after
        closed = [(score + self._log[a][b][0], path) for (a, b), (score, path) in states.items()]
        path = max(closed, key=lambda s: s[0])[1]
        out = []
        while path:
            path, c = path
            out.append(c)
        return "".join(reversed(out))


def suspicious_spans(data: np.ndarray, offsets: np.ndarray, doubled: np.ndarray | None = None) -> list[tuple[int, int, int]]:
    """``document, start, end`` of spans that may be disguised words, in lower-case bytes.

    These are words in which a resembling character stands beside a letter, words
    with a letter three times in a row, or twice where ``doubled`` finds a single
    one likelier, and rows of at least four single letters or resembling characters.
    """
    letter = _ASCII[data]
    odd = np.zeros(len(data), bool)
    odd[:-1] = _STANDS_FOR[data[:-1]] & letter[1:]
    odd[1:] |= _STANDS_FOR[data[1:]] & letter[:-1]
    odd[2:] |= letter[2:] & (data[2:] == data[1:-1]) & (data[2:] == data[:-2])
    if doubled is not None:
        twice = np.flatnonzero(letter[1:] & (data[1:] == data[:-1]))
        code = np.concatenate([[0], np.where(letter, data - 96, 0), [0]])
        # A neighbour in another document is no letter of this word.
        before = np.where(np.isin(twice, offsets), 0, code[twice])
        after = np.where(np.isin(twice + 2, offsets), 0, code[twice + 3])
        odd[twice[doubled[before, code[twice + 1], after]]] = True
    starts, ends, _ = W.spans(W.SPACED[data], offsets)
    hit = np.unique(np.searchsorted(starts, np.flatnonzero(odd), "right") - 1)
    hit = hit[hit >= 0]
    found = list(zip(starts[hit].tolist(), ends[hit].tolist(), strict=True))
    solid = _SOLID[data]
    alone = _LETTER[data] | _STANDS_FOR[data]
    inner = np.ones(len(data) + 1, bool)
    inner[offsets] = False
    alone[1:] &= ~(solid[:-1] & inner[1:-1])
    alone[:-1] &= ~(solid[1:] & inner[1:-1])
    at = np.flatnonzero(alone)
    owner = np.searchsorted(offsets, at, "right")
    joined = (np.diff(at) == 2) & (np.diff(owner) == 0)
    edge = np.flatnonzero(np.diff(np.concatenate([[False], joined, [False]]).astype(np.int8)))
    for a, b in zip(edge[::2].tolist(), edge[1::2].tolist(), strict=True):
        if b - a >= 3 and letter[at[a : b + 1]].any():
            found.append((int(at[a]), int(at[b]) + 1))
    return [(int(np.searchsorted(offsets, a, "right")) - 1, a, b) for a, b in found]


def _beginnings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Feature hashes of words, a row for each: the whole word, and its first few bytes where it is longer."""
    columns = [W.hash_spans(data, starts, ends)]
    for size in BEGINNINGS:
        columns.append(np.where(ends - starts > size, W.mix(W.hash_spans(data, starts, np.minimum(ends, starts + size))), columns[0]))
    return np.stack(columns, 1)


def word_features(texts: W.Texts, restorer: Restorer) -> tuple[np.ndarray, np.ndarray]:
    """Document and feature hash of every word and restored word of a block."""
    data = W.LOWER[texts.data]
    starts, ends, first = W.spans(_LETTER[data], texts.offsets)
    owner = np.repeat(np.arange(len(texts)), np.diff(first))
    features = _beginnings(data, starts, ends)
    spans = suspicious_spans(data, texts.offsets, restorer.doubled)
    if spans:
        restored = [restorer.restore(data[a:b].tobytes().decode("utf-8", "replace")) for _, a, b in spans]
        more = np.frombuffer(" ".join(restored).encode(), np.uint8)
        begin, end, _ = W.spans(_LETTER[more], np.array([0, len(more)]))
        span_ends = np.cumsum([len(r.encode()) + 1 for r in restored])
        of = np.array([s[0] for s in spans])[np.searchsorted(span_ends, begin, "right")]
        owner = np.concatenate([owner, of])
        features = np.concatenate([features, _beginnings(more, begin, end)])
    return np.repeat(owner, features.shape[1]), features.ravel()


@dataclass
class ToxicityModel:
    """Weights of the presence of features, sorted by their hashes."""

    letters: np.ndarray
    features: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, owner: np.ndarray, features: np.ndarray, documents: int) -> np.ndarray:
        """The probability that each document is toxic."""
        total = np.full(documents, self.bias)
        if len(self.features):
            table = np.zeros(1 << 16, bool)
            table[(self.features & np.uint64(0xFFFF)).astype(np.int64)] = True
            maybe = np.flatnonzero(table[(features & np.uint64(0xFFFF)).astype(np.int64)])
            at = np.searchsorted(self.features, features[maybe]).clip(max=len(self.features) - 1)
            same = self.features[at] == features[maybe]
            once = np.unique(owner[maybe][same] * len(self.features) + at[same])
            total += np.bincount(once // len(self.features), self.weights[once % len(self.features)], documents)
        return 1 / (1 + np.exp(-total.clip(-50, 50)))


def fit_classifier(sets: list[np.ndarray], toxic: np.ndarray, share: float, letters: np.ndarray) -> ToxicityModel:
    """A logistic model of the features that speak for toxicity; ``share`` is the true share of toxic texts."""
    empty = ToxicityModel(letters, np.zeros(0, np.uint64), np.zeros(0), math.log(max(share, 1e-3) / max(1 - share, 1e-3)))
    if not toxic.any() or toxic.all():
        return empty
    every = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    names, column = np.unique(every, return_inverse=True)
    both = np.bincount(column)
    bad = np.bincount(column, toxic[owner].astype(float))
    n, n_bad = len(sets), toxic.sum()
    rate = both / n
    lift = (bad / n_bad - (both - bad) / (n - n_bad)) / np.sqrt(rate * (1 - rate) * (1 / n_bad + 1 / (n - n_bad)) + 1e-12)
    chosen = np.flatnonzero((both >= min(LEAST_DOCUMENTS, n_bad)) & (lift > 3))
    chosen = np.sort(chosen[np.argsort(-lift[chosen], kind="stable")[:FEATURES]])
    if not len(chosen):
        return empty
    place = np.full(len(names), -1)
    place[chosen] = np.arange(len(chosen))
    keep = place[column] >= 0
    x = np.zeros((n, len(chosen)), np.float32)
    x[owner[keep], place[column[keep]]] = 1
    weights, bias = np.zeros(len(chosen), np.float32), 0.0
    # Adaptive steps, so that rare features are learned as fast as common ones.
    sums, bias_sum = np.full(len(chosen), 1e-6, np.float32), 1e-6
    target = toxic.astype(np.float32)
    for _ in range(400):
        error = 1 / (1 + np.exp(-(x @ weights + bias).clip(-50, 50))) - target
        slope = x.T @ error / n + 1e-5 * weights
        sums += slope**2
        weights = np.maximum(weights - slope / np.sqrt(sums), 0)
        bias_sum += float(error.mean()) ** 2
        bias -= float(error.mean()) / math.sqrt(bias_sum)
    shift = math.log(max(share, 1e-3) / max(1 - share, 1e-3)) - math.log(n_bad / (n - n_bad))
    return ToxicityModel(letters, names[chosen], weights.astype(np.float64), bias + shift)


def learn_toxicity(documents: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> ToxicityModel:
    """Learn from ``documents`` (``doc_id, text``) and ``labels`` (``doc_id, toxic`` as 0 or 1).

    Letters are counted over all documents.  The classifier is fitted on about
    ``per_class`` labelled documents of each class; equal texts count once.
    """
    counted = documents.select("text").mapInArrow(letter_triples, "triple int, n bigint").groupBy("triple").agg(F.sum("n").alias("n")).toArrow()
    letters = np.zeros(_TRIPLES)
    letters[counted.column("triple").to_numpy()] = counted.column("n").to_numpy()
    known = labels.filter("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sizes = {int(r["toxic"]): r["n"] for r in known.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    chance = F.lit(0.0)
    for value, n in sizes.items():
        chance = F.when(F.col("toxic") == value, F.lit(per_class / n)).otherwise(chance)
    # About twice per_class rows, whatever the size of the table.
    sample = F.broadcast(known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < chance * (1 << 20)))

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restorer = Restorer(letters)
        for texts in W.blocks(batches):
            owner, features = word_features(texts, restorer)
            order = np.argsort(owner, kind="stable")
            cuts = np.searchsorted(owner[order], np.arange(len(texts) + 1))
            sets = [np.unique(features[order[a:b]]).tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([texts.rows.column("toxic"), pa.array(sets, pa.binary())], names=["toxic", "features"])

    rows = documents.select("doc_id", "text").join(sample, "doc_id").selectExpr("cast(toxic as int) as toxic", "text") \
        .mapInArrow(gather, "toxic int, features binary").toArrow()
    distinct = sorted(set(zip(rows.column("features").to_pylist(), rows.column("toxic").to_pylist(), strict=True)))
    toxic = np.array([t == 1 for _, t in distinct], bool)
    total = sum(sizes.values())
    return fit_classifier([np.frombuffer(f, np.uint64) for f, _ in distinct], toxic, sizes.get(1, 0) / total if total else 0.0, letters)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``documents`` without its text, with ``score, predicted`` added.

    A null or empty text has the score of a text without any telling word.
    Columns named like a result are replaced.
    """
    carried = W.columns_without(documents, "text", "score", "predicted")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restorer = Restorer(model.letters)
        for texts in W.blocks(batches):
            found = model.score(*word_features(texts, restorer), len(texts))
            yield pa.RecordBatch.from_arrays(
                [*(texts.rows.column(c) for c in carried), pa.array(found), pa.array((found >= TOXIC_FROM).astype(np.int32))],
                names=[*carried, "score", "predicted"],
            )

    kinds = [f"`{c}` {documents.schema[c].dataType.simpleString()}" for c in carried]
    return documents.select(*(F.col(f"`{c}`") for c in carried), "text").mapInArrow(score, ", ".join([*kinds, "score double, predicted int"]))
