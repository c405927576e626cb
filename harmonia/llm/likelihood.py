"""Log-likelihood of documents under a recurrent language model and corpus-wide word counts.

The recurrent model covers the most frequent words of all training documents.
Any other word has the probability of an unknown word there, times its share among
the unknown words of the corpus.  For that share, and for the unigram score beside
it, every word is counted over all training documents.

The model learns from all of them too.  A sample gives it a start; then each group
of documents trains a copy of it on an executor, and the copies are averaged, in a
few rounds that together take in every group.  Groups depend on the documents
alone, not on how files are split.

Words are counted in chunks of documents.  A chunk sends its distinct words, cut
by hash into buckets; a bucket adds up the chunks' counts and sends the totals
back.  So a word that is everywhere costs one entry per chunk, and no table of all
words is ever gathered.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harmonia.llm import words as W
from harmonia.llm.recurrent import END, UNKNOWN, RecurrentModel, document_log_probabilities, new_model, train
from harmonia.llm.storage import settled

VOCABULARY = 2000
#: Bytes of text that the recurrent model starts from (about; chosen by a hash of the text).
SAMPLE_BYTES = 12_000_000
#: Words that one copy of the model learns from (about), and how often the copies are averaged.
GROUP_WORDS = 2_000_000
ROUNDS = 4
#: Parts in which the weights are averaged.
PARTS = 16
#: Bytes of training text for which there is one bucket of words, and the fewest buckets.
BUCKET_BYTES = 64 << 20
LEAST_BUCKETS = 64
CHUNK_BYTES = 12 << 20
_END_HASH = np.uint64(0x5BD1E9955BD1E995)

_SLICES = "array<struct<bucket:int,words:binary,counts:binary>>"


def _pressed(values: np.ndarray) -> bytes:
    return zstandard.ZstdCompressor(level=1).compress(values.tobytes())


def _plain(data: bytes, kind: type) -> np.ndarray:
    return np.frombuffer(zstandard.ZstdDecompressor().decompress(data), kind)


def tokens(texts: W.Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a block, with the end after each document, and where each document begins."""
    words = W.split_words(texts)
    first = words.first + np.arange(len(texts) + 1)
    out = np.full(first[-1], _END_HASH, np.uint64)
    out[np.arange(len(words.hashes)) + words.owner()] = words.hashes
    return out, first


class Vocabulary:
    """Numbers of the frequent words; every other word is UNKNOWN."""

    def __init__(self, hashes: np.ndarray):
        self._order = np.argsort(hashes)
        self._sorted = hashes[self._order]

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self._sorted, hashes).clip(max=len(self._sorted) - 1)
        return np.where(self._sorted[at] == hashes, self._order[at] + 1, UNKNOWN)


def _make_chunks(buckets: int):
    """A row for each chunk: its documents, their words and the words' counts by bucket."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for texts in W.blocks(batches, size=CHUNK_BYTES, rows=1 << 16):
            words, first = tokens(texts)
            distinct, place = np.unique(words, return_inverse=True)
            learned = np.repeat(~texts.rows.column("held_out").to_numpy(zero_copy_only=False), np.diff(first))
            counts = np.bincount(place[learned], minlength=len(distinct)).astype(np.uint32)
            bucket = (distinct >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
            cuts = np.searchsorted(bucket, np.arange(buckets + 1))
            slices = [
                {"bucket": b, "words": distinct[cuts[b] : cuts[b + 1]].tobytes(), "counts": _pressed(counts[cuts[b] : cuts[b + 1]])}
                for b in np.flatnonzero(np.diff(cuts)).tolist()
            ]
            columns = {
                "chunk": [number], "doc_ids": [texts.rows.column("doc_id").to_pylist()], "held_out": [texts.rows.column("held_out").to_pylist()],
                "sizes": [np.diff(first)], "places": [_pressed(place.astype(np.uint32))], "slices": [slices],
            }
            yield pa.RecordBatch.from_pydict(columns, schema=pa.schema([
                ("chunk", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("held_out", pa.list_(pa.bool_())), ("sizes", pa.list_(pa.int64())),
                ("places", pa.binary()),
                ("slices", pa.list_(pa.struct([("bucket", pa.int32()), ("words", pa.binary()), ("counts", pa.binary())]))),
            ]))
            number += 1

    return rows


def _add_up(size: int):
    """Totals of one bucket's words, sent back to each chunk in the order it sent them, and its ``size`` most frequent words."""

    def total(rows: pa.Table) -> pa.Table:
        sent = [np.frombuffer(x, np.uint64) for x in rows.column("words").to_pylist()]
        counts = np.concatenate([_plain(x, np.uint32) for x in rows.column("counts").to_pylist()])
        distinct, place = np.unique(np.concatenate(sent), return_inverse=True)
        totals = np.bincount(place, counts, len(distinct)).astype(np.uint64)
        seen = totals > 0
        end = distinct == _END_HASH
        rank = np.flatnonzero(seen & ~end)
        rank = rank[np.lexsort((distinct[rank].view(np.int64), -totals[rank].astype(np.int64)))[:size]]
        top = [{"word": w, "n": n} for w, n in zip(distinct[rank].view(np.int64).tolist(), totals[rank].tolist(), strict=True)]
        cuts = np.cumsum([0, *map(len, sent)])
        answers = [_pressed(totals[place[a:b]]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
        # How many words have counts of each number of bits.
        levels = np.bincount(np.frexp(totals[rank].astype(np.float64))[1], minlength=65)
        # What the bucket adds to the corpus totals stands in its first row only.
        sums = [int(totals.sum()), int(seen.sum()), int(totals[end].sum())]
        return pa.table({
            "chunk": rows.column("chunk"), "bucket": rows.column("bucket"), "totals": pa.array(answers, pa.binary()),
            **{name: pa.array([value] + [0] * (len(sent) - 1), pa.int64()) for name, value in zip(("n", "v", "ends"), sums, strict=True)},
            "top": pa.array([top] + [[]] * (len(sent) - 1), pa.list_(pa.struct([("word", pa.int64()), ("n", pa.int64())]))),
            "levels": pa.array([levels] + [[0] * 65] * (len(sent) - 1), pa.list_(pa.int64())),
        })

    return total


def _chunk_words(batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary) -> Iterator[tuple[dict, np.ndarray, np.ndarray]]:
    """Each chunk with the numbers of its distinct words and of its words in text order."""
    for batch in batches:
        for i in range(batch.num_rows):
            row = batch.slice(i, 1).to_pylist()[0]
            distinct = vocabulary.numbers(np.frombuffer(b"".join(row.pop("words")), np.uint64))
            yield row, distinct, distinct[_plain(row["places"], np.uint32)]


def _number_words(vocabulary: Vocabulary):
    """A row for each training document: the numbers of its words."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, _, words in _chunk_words(batches, vocabulary):
            words = words.astype(np.uint16)
            ends = np.cumsum(row["sizes"])
            learned = np.flatnonzero(~np.array(row["held_out"], bool))
            texts = [words[ends[i] - row["sizes"][i] : ends[i]].tobytes() for i in learned]
            yield pa.RecordBatch.from_arrays([pa.array([row["doc_ids"][i] for i in learned], pa.int64()), pa.array(texts, pa.binary())], names=["doc_id", "words"])

    return rows


def _train_copy(model: RecurrentModel):
    """The weights of a copy of the model after a group of documents, in parts, and the number of words behind them."""

    def fit(rows: pa.Table) -> pa.Table:
        words = np.frombuffer(b"".join(sorted(rows.column("words").to_pylist())), np.uint16).astype(np.int64)
        copy = RecurrentModel({k: v.copy() for k, v in model.weights.items()}, model.cuts)
        train(copy, words, streams=512, passes=1, rate=0.003)
        parts = np.array_split(np.concatenate([v.ravel() for v in copy.weights.values()]), PARTS)
        return pa.table({
            "part": pa.array(range(PARTS), pa.int32()), "team": pa.array([rows.column("team")[0].as_py()] * PARTS, pa.int64()),
            "n": pa.array([len(words)] * PARTS, pa.int64()), "weights": [p.tobytes() for p in parts],
        })

    return fit


def _average(rows: pa.Table) -> pa.Table:
    """The mean of one part of the copies' weights, by their numbers of words."""
    copies = sorted(zip(rows.column("n").to_pylist(), rows.column("weights").to_pylist(), strict=True))
    total = sum(n * np.frombuffer(w, np.float32).astype(np.float64) for n, w in copies) / sum(n for n, _ in copies)
    return pa.table({"part": rows.column("part")[:1], "n": [sum(n for n, _ in copies)], "weights": [total.astype(np.float32).tobytes()]})


def train_on_all(model: RecurrentModel, texts: DataFrame, groups: int, rounds: int = ROUNDS) -> None:
    """Fit the model to every row of ``texts`` (``group, words``), whose groups are numbered from 0.

    Copies are averaged in teams first, so that no task sees all of them.
    """
    teams = math.isqrt(groups // rounds) + 1
    texts = texts.withColumn("team", F.pmod(F.xxhash64("group"), F.lit(teams)))
    for turn in range(min(rounds, groups)):
        copies = texts.filter(F.col("group") % rounds == turn).groupBy("group").applyInArrow(_train_copy(model), "part int, team bigint, n bigint, weights binary")
        for together in (("part", "team"), ("part",)):
            copies = copies.groupBy(*together).applyInArrow(_average, "part int, n bigint, weights binary")
        found = copies.collect()
        if found:
            every = np.frombuffer(b"".join(r["weights"] for r in sorted(found, key=lambda r: r["part"])), np.float32)
            cuts = np.cumsum([v.size for v in model.weights.values()])[:-1]
            model.weights = {k: w.reshape(v.shape) for (k, v), w in zip(model.weights.items(), np.split(every, cuts), strict=True)}


def _score(vocabulary: Vocabulary, model: RecurrentModel):
    """Chunks with their documents' recurrent scores, and which of their distinct words are unknown."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, distinct, words in _chunk_words(batches, vocabulary):
            scores = document_log_probabilities(model, words, np.cumsum([0, *row["sizes"]])) / np.log(10)
            columns = {name: [value] for name, value in row.items()} | {"scores": [scores], "unknown": [_pressed(distinct == UNKNOWN)]}
            yield pa.RecordBatch.from_pydict(columns, schema=pa.schema([
                ("chunk", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("held_out", pa.list_(pa.bool_())), ("sizes", pa.list_(pa.int64())),
                ("places", pa.binary()), ("scores", pa.list_(pa.float64())), ("unknown", pa.binary()),
            ]))

    return rows


def _finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums over each document's words of the logarithms of their corpus counts."""
    for batch in batches:
        for row in batch.to_pylist():
            totals = np.concatenate([_plain(x["totals"], np.uint64) for x in sorted(row["answers"], key=lambda x: x["bucket"])])
            place = _plain(row["places"], np.uint32)
            unknown = _plain(row["unknown"], np.bool_)[place]
            sizes = np.array(row["sizes"])
            owner = np.repeat(np.arange(len(sizes)), sizes)
            logs = np.log10(totals + 0.5)[place]
            per_document = [
                np.bincount(owner, totals[place] > 0, len(sizes)).astype(np.int64), np.bincount(owner, logs, len(sizes)),
                np.bincount(owner, unknown, len(sizes)).astype(np.int64), np.bincount(owner, logs * unknown, len(sizes)),
            ]
            yield pa.RecordBatch.from_arrays(
                [pa.array(row["doc_ids"], pa.int64()), pa.array(row["held_out"], pa.bool_()), pa.array(sizes, pa.int64()),
                 pa.array(row["scores"], pa.float64()), *map(pa.array, per_document)],
                names=["doc_id", "held_out", "n_tokens", "recurrent", "n_known", "logs", "n_unknown", "unknown_logs"],
            )


def score_likelihood(documents: DataFrame, sample_bytes: int = SAMPLE_BYTES) -> DataFrame:
    """``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score`` for every row of ``documents``.

    ``documents`` has ``doc_id, text`` and a boolean ``held_out``; the other rows
    are learned from.  Words are cut at ASCII white space, A-Z lower-cased; the end
    of a document counts as a word.  ``base_score`` is the smoothed unigram log10
    probability of the text and ``score`` that of the model.  A null or empty text
    is just its end.  Words are told apart by 64-bit hashes.
    """
    docs = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text", F.coalesce("held_out", F.lit(True)).alias("held_out"))
    learned = docs.filter("not held_out and text is not null").select("text")
    size = learned.agg(F.sum(F.octet_length("text")).alias("n")).first()["n"] or 1
    chosen = learned.filter(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < F.lit(sample_bytes / size * (1 << 30)))

    buckets = LEAST_BUCKETS + size // BUCKET_BYTES
    chunks = settled(docs.mapInArrow(
        _make_chunks(buckets), f"chunk bigint, doc_ids array<bigint>, held_out array<boolean>, sizes array<bigint>, places binary, slices {_SLICES}"
    ))
    sent = chunks.select("chunk", F.explode("slices").alias("slice")).select("chunk", "slice.*")
    answers = settled(sent.groupBy("bucket").applyInArrow(
        _add_up(VOCABULARY), "chunk bigint, bucket int, totals binary, n bigint, v bigint, ends bigint, top array<struct<word:bigint,n:bigint>>, levels array<bigint>"
    ))
    levels = [F.coalesce(F.sum(F.get("levels", F.lit(k))), F.lit(0)) for k in range(65)]
    corpus = answers.agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("n", "v", "ends")), F.array(*levels).alias("levels")).first()
    # The lowest count that may belong to the most frequent words: only words from there on leave their buckets.
    enough = next((k for k in range(64, 0, -1) if sum(corpus["levels"][k:]) >= VOCABULARY), 1)
    top = answers.select(F.filter("top", lambda x: x["n"] >= 2 ** (enough - 1)).alias("top")).selectExpr("inline(top)").orderBy(F.desc("n"), "word").limit(VOCABULARY).collect()
    vocabulary = Vocabulary(np.array([_END_HASH, *(np.uint64(r["word"] % (1 << 64)) for r in top)], np.uint64))
    n_unknown = corpus["n"] - corpus["ends"] - sum(r["n"] for r in top)
    v_unknown = corpus["v"] - (corpus["ends"] > 0) - len(top)

    model = new_model(np.array([n_unknown, corpus["ends"], *(r["n"] for r in top)]))
    sample = [tokens(texts)[0] for texts in W.blocks(iter(chosen.toArrow().sort_by("text").to_batches()))]
    train(model, vocabulary.numbers(np.concatenate([*sample, np.zeros(0, np.uint64)])))
    words = chunks.select("chunk", "doc_ids", "held_out", "sizes", "places", F.col("slices.words").alias("words"))
    groups = -(-corpus["n"] // GROUP_WORDS)
    if groups:
        texts = words.mapInArrow(_number_words(vocabulary), "doc_id bigint, words binary")
        train_on_all(model, settled(texts.select(F.pmod(F.xxhash64("doc_id", "words"), F.lit(groups)).alias("group"), "words")), groups)

    by_chunk = answers.groupBy("chunk").agg(F.collect_list(F.struct("bucket", "totals")).alias("answers"))
    scored = words.mapInArrow(
        _score(vocabulary, model),
        "chunk bigint, doc_ids array<bigint>, held_out array<boolean>, sizes array<bigint>, places binary, scores array<double>, unknown binary",
    )
    found = scored.join(by_chunk, "chunk").mapInArrow(
        _finish, "doc_id bigint, held_out boolean, n_tokens bigint, recurrent double, n_known bigint, logs double, n_unknown bigint, unknown_logs double"
    )
    whole = float(np.log10(corpus["n"] + 0.5 * (corpus["v"] + 1)))
    rest = float(np.log10(n_unknown + 0.5 * (v_unknown + 1)))
    return found.select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(corpus["n"]).cast("bigint").alias("train_tokens"),
        (F.col("logs") - F.col("n_tokens") * whole).alias("base_score"),
        (F.col("recurrent") + F.col("unknown_logs") - F.col("n_unknown") * rest).alias("score"),
    )
