"""Vectorised word splitting and hashing over Arrow batches of texts.

Texts are handled as the UTF-8 bytes that Arrow already holds, so a batch is
split and hashed by a few numpy passes instead of a Python call per word.
A batch is cut into blocks of whole documents (``blocks``) to bound memory.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

BLOCK_BYTES = 4 << 20
HASH_BYTES = 1 << 20

_BYTE = np.arange(256)
LOWER = np.where((_BYTE >= 65) & (_BYTE <= 90), _BYTE + 32, _BYTE).astype(np.uint8)
#: Bytes of words that are cut at ASCII white space only.
SPACED = ~((_BYTE == 32) | ((_BYTE >= 9) & (_BYTE <= 13)))
#: Bytes of words made of ASCII digits, ASCII lower-case letters and everything outside ASCII.
ALNUM = ((_BYTE >= 48) & (_BYTE <= 57)) | ((_BYTE >= 97) & (_BYTE <= 122)) | (_BYTE >= 128)

_BASE = np.uint64(0x9E3779B97F4A7C15)
_VALUE = np.random.default_rng(20240).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)


def _powers(base: np.uint64, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


_POWER = _powers(_BASE, HASH_BYTES + 1)
_INVERSE = _powers(np.uint64(pow(int(_BASE), -1, 1 << 64)), HASH_BYTES + 1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection, so equal results mean equal values)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span; spans ascend and don't overlap."""
    out = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        first = int(starts[at])
        stop = max(at + 1, int(np.searchsorted(ends, first + HASH_BYTES, "right")))
        last = int(ends[stop - 1])
        if last - first > HASH_BYTES:
            out[at] = _hash_long(data[first:last])
        else:
            sums = np.zeros(last - first + 1, np.uint64)
            np.cumsum(_VALUE[data[first:last]] * _POWER[: last - first], out=sums[1:])
            a = starts[at:stop] - first
            b = ends[at:stop] - first
            out[at:stop] = mix((sums[b] - sums[a]) * _INVERSE[a] + (b - a).astype(np.uint64))
        at = stop
    return out


def _hash_long(data: np.ndarray) -> np.uint64:
    """The hash of one span longer than HASH_BYTES, folded piece by piece."""
    total = np.uint64(len(data))
    with np.errstate(over="ignore"):
        for at in range(0, len(data), HASH_BYTES):
            piece = _VALUE[data[at : at + HASH_BYTES]]
            total = mix(np.array([total * _BASE + (piece * _POWER[: len(piece)]).sum(dtype=np.uint64)]))[0]
    return total


@dataclass
class Texts:
    """A block of whole documents: their bytes, and where each document starts and ends."""

    rows: pa.RecordBatch
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


@dataclass
class Words:
    """Words of a block in text order; ``first[i]:first[i + 1]`` are the words of document i."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    hashes: np.ndarray

    def owner(self) -> np.ndarray:
        """The document of each word."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def string_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and its offsets; null counts as empty."""
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


def blocks(
    batches: Iterator[pa.RecordBatch], column: str = "text", size: int = BLOCK_BYTES, rows: int = 4096
) -> Iterator[Texts]:
    """Whole documents in blocks of at most ``rows`` rows and ``size`` bytes; a longer document is a block of its own."""
    for batch in batches:
        if not batch.num_rows:
            continue
        data, offsets = string_bytes(batch.column(column))
        at = 0
        while at < batch.num_rows:
            stop = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, "right")) - 1)
            stop = min(stop, batch.num_rows, at + rows)
            yield Texts(batch.slice(at, stop - at), data[offsets[at] : offsets[stop]], offsets[at : stop + 1] - offsets[at])
            at = stop


def spans(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of true bytes that don't cross documents: starts, ends, and each document's first run."""
    n = len(inside)
    cut = np.zeros(n + 1, bool)
    cut[offsets] = True
    before = np.zeros(n + 1, bool)
    before[1:] = inside
    after = np.zeros(n + 1, bool)
    after[:n] = inside
    starts = np.flatnonzero(after & (~before | cut))
    ends = np.flatnonzero(before & (~after | cut))
    return starts, ends, np.searchsorted(starts, offsets)


def split_words(texts: Texts, inside: np.ndarray = SPACED, lower: bool = True) -> Words:
    """The words of a block, A-Z lower-cased for the hashes unless told otherwise."""
    data = LOWER[texts.data] if lower else texts.data
    starts, ends, first = spans(inside[data], texts.offsets)
    return Words(starts, ends, first, hash_spans(data, starts, ends))


def windows(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of every ``length`` consecutive values, order counted."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = hashes[:n].copy()
    for k in range(1, length):
        total *= _BASE
        total += hashes[k : k + n]
    return mix(total)


def columns_without(documents: DataFrame, *replaced: str) -> list[str]:
    """The columns of ``documents`` but for those that are replaced; as in Spark, names are compared without case."""
    gone = {name.lower() for name in replaced}
    return [c for c in documents.columns if c.lower() not in gone]


def keep_documents(documents: DataFrame, keeps: Callable[[Texts], np.ndarray], rows: int = 4096) -> DataFrame:
    """The rows of ``documents``, with all their columns, for which ``keeps`` gives true; it judges block by block."""

    def chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in blocks(batches, rows=rows):
            yield texts.rows.filter(pa.array(keeps(texts), pa.bool_()))

    return documents.mapInArrow(chosen, documents.schema)
