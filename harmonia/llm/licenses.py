"""Search for short licence notices that may be misspelt.

A notice with at most k edits, cut into k + 1 pieces, keeps one piece unharmed.
All pieces of all notices are sought at once by an Aho-Corasick automaton, and
around each piece that is found a bounded-error pattern of the ``regex`` library
checks the whole notice and reports where it stands.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harmonia.llm import words as W

#: Phrases that count wherever their words stand in a row, whatever lies between the words.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}


@dataclass(frozen=True)
class Notice:
    """A notice in lower case, its label, and how many single-character edits it may have."""

    text: str
    label: str
    edits: int


NOTICES = (
    Notice("all rights reserved", "reserved", 2),
    Notice("apache license, version 2.0", "apache-2.0", 3),
    Notice("licensed under cc by-nc", "cc-by-nc", 2),
    Notice("licensed under cc by-sa", "cc-by-sa", 2),
    Notice("gnu general public license", "gpl", 3),
    Notice("gnu lesser general public license", "lgpl", 3),
    Notice("mozilla public license", "mpl", 2),
    Notice("permission is hereby granted, free of charge", "mit", 4),
    Notice("redistribution and use in source and binary forms", "bsd", 4),
    Notice("released into the public domain", "public-domain", 3),
)


class NoticeSearch:
    """Finds notices with edits in lower-cased texts."""

    def __init__(self, notices: tuple[Notice, ...] = NOTICES):
        import ahocorasick
        import regex

        self._patterns = [regex.compile(f"(?b)(?:{regex.escape(n.text)}){{e<={n.edits}}}") for n in notices]
        self._notices = notices
        self._seen: dict[tuple[int, str], tuple[int, int, int] | None] = {}
        pieces: dict[str, list[tuple[int, int]]] = {}
        for k, notice in enumerate(notices):
            cuts = np.linspace(0, len(notice.text), notice.edits + 2).astype(int)
            for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                pieces.setdefault(notice.text[a:b], []).append((k, int(a)))
        self._seeds = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self._seeds.add_word(piece, (len(piece), places))
        self._seeds.make_automaton()

    def find(self, text: str) -> list[tuple[str, int, int, int]]:
        """``label, start, end, edits`` of every notice in the text, in order of place.

        Each piece that is found has its notice checked in the short range where
        it can stand, so the work grows with the text's length.  Where finds
        overlap, those with the fewest edits stand, and of one notice the first.
        An overlap no longer than a find's edits is none: a changed first or last
        character may as well be its neighbour's.
        """
        found = set()
        for end, (size, places) in self._seeds.iter(text):
            for k, offset in places:
                found.add(self._check(k, text, end + 1 - size - offset))
        found.discard(None)
        if not found:
            return []
        fewest = np.full(len(text), 127, np.int8)
        own = {k: np.zeros(len(text), bool) for k in {f[3] for f in found}}
        kept = []
        for edits, start, end, k in sorted(found):
            inner = slice(start + edits, end - edits)
            if fewest[inner].min() >= edits and not own[k][inner].any():
                kept.append((start, end, self._notices[k].label, edits))
                np.minimum(fewest[start:end], edits, out=fewest[start:end])
                own[k][start:end] = True
        return [(label, start, end, edits) for start, end, label, edits in sorted(kept)]

    def _check(self, k: int, text: str, place: int) -> tuple[int, int, int, int] | None:
        """``edits, start, end, k`` of the best match of notice k that begins about at ``place``."""
        notice = self._notices[k]
        if place >= 0 and text.startswith(notice.text, place):
            return 0, place, place + len(notice.text), k
        begin = max(place - notice.edits, 0)
        key = k, text[begin : place + len(notice.text) + notice.edits]
        if key not in self._seen:
            if len(self._seen) > 100_000:
                self._seen.clear()
            match = self._patterns[k].search(key[1])
            self._seen[key] = match and (sum(match.fuzzy_counts), match.start(), match.end())
        one = self._seen[key]
        return one and (one[0], begin + one[1], begin + one[2], k)


def _phrase_hashes(phrase: str) -> np.ndarray:
    data = np.frombuffer(phrase.encode(), np.uint8)
    return W.split_words(W.Texts(None, data, np.array([0, len(data)])), W.ALNUM).hashes


def scan_licenses(documents: DataFrame, notices: tuple[Notice, ...] = NOTICES, phrases: dict[str, str] | None = None) -> DataFrame:
    """``documents`` without its text, with the notices of each text.

    Added are ``n_words``; ``n_base, first_word, last_word, base_labels`` for
    ``phrases``, whose words (ASCII letters and digits, and all other characters
    outside ASCII) must stand in a row; ``spans`` of the notices found with edits
    (places count characters); ``labels`` of both; and ``score``, 1 for an exact
    find and less for each edit.  A null text counts as empty.  Columns named
    like a result are replaced.
    """
    phrases = PHRASES if phrases is None else phrases
    hashes = {phrase: _phrase_hashes(phrase) for phrase in phrases}
    results = {
        "n_words": "bigint", "n_base": "bigint", "first_word": "bigint", "last_word": "bigint", "base_labels": "array<string>",
        "labels": "array<string>", "score": "double", "spans": "array<struct<label:string,start:int,end:int,edits:int>>",
    }
    span = pa.list_(pa.struct([("label", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("edits", pa.int32())]))
    kinds = [pa.int64()] * 4 + [pa.list_(pa.string())] * 2 + [pa.float64(), span]
    carried = W.columns_without(documents, "text", *results)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = NoticeSearch(notices)
        length = {n.label: len(n.text) for n in notices}
        for texts in W.blocks(batches):
            words = W.split_words(texts, W.ALNUM)
            owner = words.owner()
            places: list[dict[str, np.ndarray]] = [{} for _ in range(len(texts))]
            for phrase, own in hashes.items():
                size = len(own)
                if not size or len(words.hashes) < size:
                    continue
                same = np.logical_and.reduce([words.hashes[k : len(words.hashes) - size + 1 + k] == own[k] for k in range(size)])
                at = np.flatnonzero(same)
                at = at[owner[at] == owner[at + size - 1]]
                for i in np.unique(owner[at]):
                    places[i][phrase] = at[owner[at] == i] - words.first[i]
            lower = W.LOWER[texts.data].tobytes()
            rows = []
            for i, found in enumerate(places):
                spans = search.find(lower[texts.offsets[i] : texts.offsets[i + 1]].decode("utf-8", "replace"))
                every = np.concatenate([*found.values(), np.zeros(0, np.int64)])
                base = sorted({phrases[p] for p in found})
                score = 1.0 if found else max((1 - edits / length[label] for label, _, _, edits in spans), default=0.0)
                rows.append((
                    int(words.first[i + 1] - words.first[i]), len(every), int(every.min()) if found else None, int(every.max()) if found else None,
                    base, sorted({*base, *(s[0] for s in spans)}), score,
                    [dict(zip(("label", "start", "end", "edits"), s, strict=True)) for s in spans],
                ))
            columns = [pa.array(list(c), kind) for c, kind in zip(zip(*rows, strict=True), kinds, strict=True)]
            yield pa.RecordBatch.from_arrays([*(texts.rows.column(c) for c in carried), *columns], names=[*carried, *results])

    schema = [f"`{c}` {documents.schema[c].dataType.simpleString()}" for c in carried] + [f"{c} {kind}" for c, kind in results.items()]
    return documents.select(*(F.col(f"`{c}`") for c in carried), "text").mapInArrow(scan, ", ".join(schema))
