"""Token ids of texts by looking words up: each distinct word is encoded once, and numpy gathers the rest."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np

from harmonia.llm.words import hash_spans

_BYTE = np.arange(256)
_LETTER = ((_BYTE >= 65) & (_BYTE <= 90)) | ((_BYTE >= 97) & (_BYTE <= 122))
_SIGN = (_BYTE > 32) & (_BYTE < 127) & ~_LETTER


def letter_ends(data: np.ndarray) -> np.ndarray:
    """Whether a letter and another sign, both ASCII, meet before each byte; never behind an apostrophe, which may belong to what follows."""
    letter, sign = _LETTER[data], _SIGN[data]
    out = np.zeros(len(data), bool)
    out[1:] = (letter[:-1] & sign[1:]) | (sign[:-1] & letter[1:] & (data[:-1] != 39))
    return out


class Ragged:
    """Sequences of different lengths in one array."""

    def __init__(self, values: np.ndarray, sizes: np.ndarray):
        self.values, self.sizes = values, sizes
        self.starts = np.cumsum(sizes) - sizes

    @classmethod
    def of(cls, sequences: Sequence[Sequence[int]], kind: type) -> Ragged:
        sizes = np.fromiter(map(len, sequences), np.int64, len(sequences))
        return cls(np.fromiter((x for s in sequences for x in s), kind, int(sizes.sum())), sizes)

    def take(self, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The chosen sequences in a row, and where each ends (0 first)."""
        sizes = self.sizes[which]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        return self.values[np.arange(ends[-1]) + np.repeat(self.starts[which] - ends[:-1], sizes)], ends


class WordIds:
    """Ids of words, remembered by the words' 64-bit hashes; the store is emptied when it holds more than ``most`` words."""

    def __init__(self, encode: Callable[[list[str]], list[Sequence[int]]], most: int = 3_000_000):
        self._encode, self._most = encode, most
        self._clear()

    def _clear(self) -> None:
        self._hashes, self._place, self._ids = np.zeros(0, np.uint64), np.zeros(0, np.int64), Ragged.of([], np.int32)

    def ids(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words (byte spans of ``data``) in a row, and where each word's ids end (0 first)."""
        hashes, first, word = np.unique(hash_spans(data, starts, ends), return_index=True, return_inverse=True)
        if len(self._hashes) > self._most:
            self._clear()
        before = np.searchsorted(self._hashes, hashes)
        new = np.append(self._hashes, np.uint64(0))[before] != hashes
        new |= before == len(self._hashes)
        if new.any():
            raw, at = data.tobytes(), first[new]
            found = self._encode([raw[a:b].decode("utf-8") for a, b in zip(starts[at].tolist(), ends[at].tolist(), strict=True)])
            added = Ragged.of(found, np.int32)
            place = np.arange(len(found)) + len(self._ids.sizes)
            self._ids = Ragged(np.concatenate([self._ids.values, added.values]), np.concatenate([self._ids.sizes, added.sizes]))
            self._hashes, self._place = np.insert(self._hashes, before[new], hashes[new]), np.insert(self._place, before[new], place)
        return self._ids.take(self._place[np.searchsorted(self._hashes, hashes)][word])
