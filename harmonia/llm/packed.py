"""Token ids in fixed-width bit packing.

Every id takes the fewest bits that hold the vocabulary.  Documents lie in order
of their ids, in blocks; a block knows its first token's position and where each
document begins, so any document or token range is unpacked without reading the
rest.  Blocks are rows of a Parquet table: Spark commits the files whole, on any
store, and a lost executor's blocks are written again.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from harmonia.llm import words as W
from harmonia.llm.lookup import WordIds, letter_ends

END_ID = 2
#: Ids are packed in groups of this many, so that each group fills whole 64-bit words.
GROUP = 64
BLOCK_BYTES = 2 << 20

_BLOCK = "part int, first bigint, bits int, doc_ids array<bigint>, sizes array<bigint>, ids binary"


def bits_for(vocabulary: int) -> int:
    """The fewest bits that hold every id below ``vocabulary``."""
    return max(1, int(vocabulary - 1).bit_length())


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Ids as ``bits``-wide fields, lowest bits first; the last group is filled up with zeros."""
    rows = np.zeros((-(-len(ids) // GROUP), GROUP), np.uint64)
    rows.ravel()[: len(ids)] = ids
    out = np.zeros((len(rows), bits), np.uint64)
    for k in range(GROUP):
        word, shift = divmod(k * bits, 64)
        out[:, word] |= rows[:, k] << np.uint64(shift)
        if shift + bits > 64:
            out[:, word + 1] |= rows[:, k] >> np.uint64(64 - shift)
    return out.astype("<u8").tobytes()


def unpack(data: bytes, bits: int, start: int, stop: int) -> np.ndarray:
    """Ids ``start`` to ``stop`` of a packed block; only their groups are read."""
    first, last = start // GROUP, -(-stop // GROUP)
    rows = np.frombuffer(data, "<u8", (last - first) * bits, first * bits * 8).reshape(-1, bits)
    out = np.empty((len(rows), GROUP), np.uint32)
    mask = np.uint64((1 << bits) - 1)
    for k in range(GROUP):
        word, shift = divmod(k * bits, 64)
        value = rows[:, word] >> np.uint64(shift)
        if shift + bits > 64:
            value = value | rows[:, word + 1] << np.uint64(64 - shift)
        out[:, k] = value & mask
    return out.ravel()[start - first * GROUP : stop - first * GROUP]


class WordEncoder:
    """Encodes texts with a tokenizer that drops white space, each distinct word once.

    No token spans white space, so the ids of a text are those of its words in a row.
    Words are cut where the tokenizer cuts them, and lower-cased where it does so,
    which leaves fewer distinct ones.
    """

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self.vocabulary = self._tokenizer.get_vocab_size()
        self._seen = WordIds(self._encode_words)
        normalizer, cutter = self._tokenizer.normalizer, self._tokenizer.pre_tokenizer
        self._lowers = normalizer is not None and normalizer.normalize_str("A") == "a"
        self._cuts = cutter is not None and [part for part, _ in cutter.pre_tokenize_str("ab.c1")] == ["ab", ".", "c", "1"]

    def _encode_words(self, words: list[str]) -> list[list[int]]:
        return [found.ids for found in self._tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    def encode(self, texts: W.Texts) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text's ids end (0 first)."""
        data = W.LOWER[texts.data] if self._lowers else texts.data
        starts, ends, first = W.spans(W.SPACED[data], texts.offsets)
        if self._cuts:
            inside = np.append(letter_ends(data), False)
            inside[texts.offsets] = False
            more = np.flatnonzero(inside)
            starts, ends = np.sort(np.concatenate([starts, more])), np.sort(np.concatenate([ends, more]))
            first = np.searchsorted(starts, texts.offsets)
        ids, cuts = self._seen.ids(data, starts, ends)
        return ids, cuts[first]


_ENCODERS: dict[str, WordEncoder] = {}


def word_encoder(tokenizer_file: str) -> WordEncoder:
    """The encoder of a tokenizer file, loaded once in each Python process."""
    if tokenizer_file not in _ENCODERS:
        _ENCODERS[tokenizer_file] = WordEncoder(tokenizer_file)
    return _ENCODERS[tokenizer_file]


def default_tokenizer() -> str:
    """The word tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def write_packed(documents: DataFrame, path: str, tokenizer_file: str | None = None, end_id: int = END_ID) -> None:
    """Encode ``documents`` (``doc_id, text``) and write them to ``path`` in ascending order of ``doc_id``.

    ``end_id`` follows each document; a null or empty text is that id alone.
    Rows without an id come first.  The tokenizer file must lie at the same path
    on all executors.
    """
    file = tokenizer_file or default_tokenizer()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(file)
        bits = bits_for(max(encoder.vocabulary, end_id + 1))
        part, first = TaskContext.get().partitionId(), 0
        for texts in W.blocks(batches, size=BLOCK_BYTES):
            ids, ends = encoder.encode(texts)
            ids, sizes = np.insert(ids, ends[1:], end_id), np.diff(ends) + 1
            yield pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([first], pa.int64()), pa.array([bits], pa.int32()),
                 pa.array([texts.rows.column("doc_id").to_pylist()], pa.list_(pa.int64())), pa.array([sizes], pa.list_(pa.int64())),
                 pa.array([pack(ids, bits)], pa.binary())],
                names=["part", "first", "bits", "doc_ids", "sizes", "ids"],
            )
            first += len(ids)

    ordered = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(encode, _BLOCK).write.mode("errorifexists").parquet(path)


def read_packed(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32, ids`` of every document written to ``path``.

    ``start`` counts the ids of all documents before it.  ``ids_crc32`` is the
    checksum of the ids as little-endian 32-bit integers.
    """
    blocks = spark.read.schema(_BLOCK).parquet(path)
    # One row for each written partition, however many documents there are.
    in_block = F.aggregate("sizes", F.lit(0).cast("bigint"), lambda a, b: a + b)
    parts = blocks.groupBy("part").agg(F.sum(in_block).alias("ids"))
    before = F.sum("ids").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    placed = blocks.join(F.broadcast(parts.select("part", F.coalesce(before, F.lit(0)).alias("before"))), "part")
    names = ["doc_id", "start", "n_tokens", "ids_crc32", *["ids"] * with_ids]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                block = {c: batch.column(c)[row] for c in batch.schema.names}
                sizes = block["sizes"].values.to_numpy()
                cuts = np.concatenate([[0], np.cumsum(sizes)])
                data = unpack(block["ids"].as_buffer(), block["bits"].as_py(), 0, int(cuts[-1]))
                checks = [zlib.crc32(data[a:b].astype("<u4", copy=False)) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
                columns = [
                    block["doc_ids"].values, pa.array(cuts[:-1] + (block["first"].as_py() + block["before"].as_py())),
                    pa.array(sizes), pa.array(checks, pa.int64()),
                ]
                if with_ids:
                    columns.append(pa.ListArray.from_arrays(pa.array(cuts.astype(np.int32)), pa.array(data.astype(np.int32))))
                yield pa.RecordBatch.from_arrays(columns, names=names)

    schema = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint" + ", ids array<int>" * with_ids
    return placed.select("first", "before", "bits", "doc_ids", "sizes", "ids").mapInArrow(decode, schema)
