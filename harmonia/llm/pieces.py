"""Exact SentencePiece BPE encoding by backtracking, and its decoding.

Merging pairs step by step gives one token sequence, and that sequence is the
only one in which every two neighbours are compatible: merging their joined text
anew gives the same two tokens.  So a text is encoded from left to right with the
longest piece that an Aho-Corasick automaton finds at each place.  Where the next
piece isn't compatible, a shorter one is tried, and where none is left the last
piece is taken back.  A bit field keeps the places from which no way led on.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harmonia.llm import words as W
from harmonia.llm.lookup import Ragged, WordIds, letter_ends

SPACE = "▁"
#: Neighbours whose compatibility a worker remembers; the store is emptied when it is full.
REMEMBERED = 300_000


class PieceEncoder:
    """Encodes and decodes as the model's own library does, without begin or end ids."""

    def __init__(self, model_file: str):
        import ahocorasick
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        special = [i for i in ids if model.is_control(i) or model.is_unknown(i) or model.is_unused(i)]
        self._bytes = {int(model.id_to_piece(i)[3:5], 16): i for i in ids if model.is_byte(i)}
        plain = [i for i in ids if not model.is_byte(i) and i not in set(special)]
        self._ids = {model.id_to_piece(i): i for i in plain}
        self._texts = {i: piece for piece, i in self._ids.items()} | {i: "" for i in special}
        self._byte_of = {i: value for value, i in self._bytes.items()}
        self._scores = {piece: model.get_score(i) for piece, i in self._ids.items()}
        self._find = ahocorasick.Automaton()
        for piece in self._ids:
            self._find.add_word(piece, piece)
        self._find.make_automaton()
        self._unknown = re.compile("([^" + "".join(re.escape(c) for c in self._ids if len(c) == 1) + "])")
        # Parts that no piece spans can be encoded one by one.
        self._spanning = any(re.search(f"[^{SPACE}]{SPACE}|\n", piece) for piece in self._ids)
        self._mixed = any(letter_ends(np.frombuffer(piece.encode(), np.uint8)).any() for piece in self._ids)
        self._pairs: dict[tuple[str, str], bool] = {}
        self._seen = WordIds(lambda parts: [self._encode_part(part.replace(" ", SPACE)) for part in parts])
        spelled = [self._texts[i].replace(SPACE, " ").encode() if i in self._texts else bytes([self._byte_of[i]]) for i in ids]
        self._spelled, self._decimal = Ragged.of(spelled, np.uint8), Ragged.of([b"%d," % i for i in ids], np.uint8)

    def merge(self, text: str) -> list[str]:
        """The pieces of a text by merging the best-scored neighbours, leftmost first, until none is left."""
        parts = list(text)
        while len(parts) > 1:
            joined = [self._scores.get(a + b) for a, b in zip(parts, parts[1:], strict=False)]
            possible = [s for s in joined if s is not None]
            if not possible:
                break
            at = joined.index(max(possible))
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _compatible(self, before: str, piece: str) -> bool:
        known = self._pairs.get((before, piece))
        if known is None:
            if len(self._pairs) >= REMEMBERED:
                self._pairs.clear()
            known = self._pairs[before, piece] = self.merge(before + piece) == ([before, piece] if before else [piece])
        return known

    def _backtrack(self, text: str) -> list[str]:
        """The pieces of a text whose characters are all known."""
        starting: list[list[str]] = [[] for _ in text]
        for end, piece in self._find.iter(text):
            starting[end + 1 - len(piece)].append(piece)
        failed = bytearray(len(text) // 8 + 1)
        out: list[str] = []
        untried: list[list[str]] = []
        at, left = 0, starting[0] if text else []
        while at < len(text):
            while left:
                piece = left.pop()
                to = at + len(piece)
                if not failed[to >> 3] >> (to & 7) & 1 and self._compatible(out[-1] if out else "", piece):
                    out.append(piece)
                    untried.append(left)
                    at, left = to, list(starting[to]) if to < len(text) else []
                    break
            else:
                if not out:
                    raise ValueError("the vocabulary has no sequence of compatible pieces for this text")
                failed[at >> 3] |= 1 << (at & 7)
                at -= len(out.pop())
                left = untried.pop()
        return out

    def _encode_part(self, part: str) -> list[int]:
        ids: list[int] = []
        for k, run in enumerate(self._unknown.split(part)):
            if k % 2:
                ids += [self._bytes[b] for b in run.encode("utf-8")]
            elif run:
                ids += [self._ids[piece] for piece in self._backtrack(run)]
        return ids

    def encode(self, text: str) -> list[int]:
        """Ids of a text; the empty text has none."""
        if not text:
            return []
        return self._encode_part(SPACE + text.replace(" ", SPACE))

    def _spell(self, ids: list[int]) -> str:
        """The text of some ids, with the leading space; invalid bytes give U+FFFD each."""
        out: list[str] = []
        waiting = bytearray()
        for i in ids:
            if i in self._byte_of:
                waiting.append(self._byte_of[i])
                continue
            if waiting:
                out.append(_utf8(waiting))
                waiting = bytearray()
            out.append(self._texts[i])
        out.append(_utf8(waiting))
        return "".join(out).replace(SPACE, " ")

    def decode(self, ids: list[int]) -> str:
        """The text of a sequence of ids."""
        return self._spell(ids).removeprefix(" ")

    def encode_block(self, texts: W.Texts) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text's ids end (0 first).

        Spaces stand at the beginning of parts, and parts met before are not encoded again.
        """
        full = np.flatnonzero(np.diff(texts.offsets))
        data = np.insert(texts.data, texts.offsets[full], 32)
        space, line = data == 32, data == 10
        begins = space | line
        begins[1:] &= ~(space[1:] & space[:-1])
        begins[1:] |= line[:-1]
        if not self._mixed:
            begins |= letter_ends(data)
        if self._spanning:
            begins[:] = False
        offsets = texts.offsets + np.concatenate([[0], np.cumsum(np.diff(texts.offsets) > 0)])
        begins[offsets[full]] = True
        starts = np.flatnonzero(begins)
        ids, ends = self._seen.ids(data, starts, np.append(starts[1:], len(data)))
        return ids, ends[np.searchsorted(starts, offsets)]

    def spell_block(self, ids: np.ndarray, ends: np.ndarray) -> tuple[list[bytes], list[bytes]]:
        """Of each text its ids as decimal text joined by commas, and the text that they decode to, as UTF-8."""
        out = []
        for table, head, tail in ((self._decimal, 0, 1), (self._spelled, 1, 0)):
            data, cuts = table.take(ids)
            raw, cuts = data.tobytes(), cuts[ends].tolist()
            out.append([raw[a + head : b - tail] if b > a else b"" for a, b in zip(cuts[:-1], cuts[1:], strict=True)])
        return out[0], out[1]


def _utf8(data: bytearray) -> str:
    """Bytes as text: valid characters, and U+FFFD for each byte that belongs to none."""
    try:
        return data.decode("utf-8")
    except UnicodeDecodeError as wrong:
        return data[: wrong.start].decode("utf-8") + "�" + _utf8(data[wrong.start + 1 :])


_ENCODERS: dict[str, PieceEncoder] = {}


def piece_encoder(model_file: str) -> PieceEncoder:
    """The encoder of a model file, loaded once in each Python process."""
    if model_file not in _ENCODERS:
        _ENCODERS[model_file] = PieceEncoder(model_file)
    return _ENCODERS[model_file]


def default_model() -> str:
    """The SentencePiece model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_pieces(documents: DataFrame, model_file: str | None = None, with_ids: bool = True) -> DataFrame:
    """``documents`` without its text, with ``n_tokens, ids, ids_sha256, decoded_sha256`` added.

    A null text counts as empty and has no ids.  ``ids`` is left out unless
    asked for.  Columns named like a result are replaced.  The model file must
    lie at the same path on all executors.
    """
    file = model_file or default_model()
    added = ["n_tokens", *["ids"] * with_ids, "ids_sha256", "decoded_sha256"]
    carried = W.columns_without(documents, "text", *added)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(file)
        for texts in W.blocks(batches):
            ids, ends = encoder.encode_block(texts)
            decimal, decoded = ([hashlib.sha256(x).hexdigest() for x in part] for part in encoder.spell_block(ids, ends))
            lists = [pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(ids))] * with_ids
            columns = [pa.array(np.diff(ends)), *lists, pa.array(decimal, pa.string()), pa.array(decoded, pa.string())]
            yield pa.RecordBatch.from_arrays([*(texts.rows.column(c) for c in carried), *columns], names=[*carried, *added])

    kinds = {"n_tokens": "bigint", "ids": "array<int>"}
    fields = [f"`{c}` {documents.schema[c].dataType.simpleString()}" for c in carried]
    fields += [f"{c} {kinds.get(c, 'string')}" for c in added]
    return documents.select(*(F.col(f"`{c}`") for c in carried), "text").mapInArrow(encode, ", ".join(fields))
