"""Large CSV files split into records by many tasks.

A line break ends a record only where the quotes before it are even in number, which
a task in the middle of a file cannot see.  So every block of a file is read twice.
First it tells whether its quotes are even, and how many records begin in it if it
starts outside and if it starts inside quotes.  These few figures, put together in
file order, give every block its true state and its first record number; then all
blocks are cut at once.  Spark reads the lines, on any path and in blocks of
``spark.sql.files.maxPartitionBytes``.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from harmonia.sources.tables import stored_once

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Lines that hold nothing: the line break that ended them was LF or CR LF.
BLANK = ("", "\r")


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple[str, int], pa.Array]]:
    """Lines in order, with the file and block they come from; a block may come in several parts."""
    for batch in batches:
        start, path = batch.column("start").to_numpy(), batch.column("file_path")
        new = np.flatnonzero((start[1:] != start[:-1]) | pc.not_equal(path[1:], path[:-1]).to_numpy(zero_copy_only=False)) + 1
        for a, b in zip([0, *new], [*new, len(start)], strict=True):
            if b > a:
                yield (path[int(a)].as_py(), int(start[a])), batch.column("value")[int(a) : int(b)]


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per block: its bytes, whether it turns the state over, and the records that begin in it from each state."""
    found: dict[tuple[str, int], tuple[int, int, list[int]]] = {}
    for key, lines in _blocks(batches):
        quotes = pc.count_substring(lines, '"').to_numpy(zero_copy_only=False)
        size, turned, begun = found.get(key, (0, 0, [0, 0]))
        size += len(lines) + (pc.sum(pc.binary_length(lines)).as_py() or 0)
        after = np.cumsum(quotes) % 2
        before = np.concatenate([[0], after[:-1]])
        filled = ~pc.is_in(lines, pa.array(BLANK)).to_numpy(zero_copy_only=False)
        here = [int((filled & (before == state)).sum()) for state in (0, 1)]
        found[key] = size, (turned + int(after[-1])) % 2, [begun[0] + here[turned], begun[1] + here[1 - turned]]
    rows = [(path, start, size, turned, *begun) for (path, start), (size, turned, begun) in found.items()]
    columns = list(zip(*rows, strict=True)) or [[]] * 6
    yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.string()), *(pa.array(c, pa.int64()) for c in columns[1:])],
                                     names=["file_path", "start", "size", "turned", "outside", "inside"])


def _cut(states: dict[tuple[str, int], tuple[int, int]], closed: set[tuple[str, int]]):
    """Records of each block; those that run on into another block come in parts.

    ``closed`` are the last blocks of files that end with a line break.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["file_path", "record_no", "part", "whole", "record"]
        schema = pa.schema(list(zip(names, [pa.string(), pa.int64(), pa.int64(), pa.bool_(), pa.string()], strict=True)))
        rows: list[tuple] = []
        key, number, open_quotes, whole, held = None, 0, 0, True, []

        def left_open() -> tuple:
            return key[0], number - 1, key[1], False, "\n".join(held) + "\n" * (key in closed)

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), schema.types, strict=True)], schema=schema)

        for block, lines in _blocks(batches):
            if block != key:
                if held:
                    rows.append(left_open())
                key, held = block, []
                open_quotes, number = states[block]
                whole = not open_quotes
            for line in lines.to_pylist():
                if not held and not open_quotes:
                    if line in BLANK:
                        continue
                    number, whole = number + 1, True
                held.append(line)
                open_quotes = (open_quotes + line.count('"')) % 2
                if not open_quotes:
                    rows.append((key[0], number - 1, key[1], whole, "\n".join(held).removesuffix("\r")))
                    held = []
            if len(rows) >= 10_000:
                yield batch_of(rows)
                rows = []
        if held:
            rows.append(left_open())
        if rows:
            yield batch_of(rows)

    return cut


def split_csv_files(spark: SparkSession, paths: list[str], name: Column) -> DataFrame:
    """``file_path, record_no, record`` of every record of the UTF-8 files at ``paths``, numbered from 0 in file order.

    ``name`` turns ``location``, a file's address, into the ``file_path`` its
    records are filed under.  Line breaks inside quotes stay in the record; the
    one that ends it (LF or CR LF) does not.  Empty records are left out and not
    numbered; a record still open at the end of a file ends there.
    """
    lines = spark.read.option("lineSep", "\n").text(paths).select(
        "value", F.col("_metadata.file_path").alias("location"), F.col("_metadata.file_block_start").alias("start")
    ).select("value", name.alias("file_path"), "start")
    sizes = dict(spark.read.format("binaryFile").load(paths).select(F.col("path").alias("location"), "length").select(name, "length").collect())
    states, closed, last, turned, number, size = {}, set(), None, 0, 0, 0
    # One row for each block, however many lines it has.
    found = lines.mapInArrow(_measure, "file_path string, start bigint, size bigint, turned bigint, outside bigint, inside bigint")
    for block in found.orderBy("file_path", "start").collect():
        key = block["file_path"], block["start"]
        if key[0] != last:
            last, turned, number, size = key[0], 0, 0, 0
        states[key] = turned, number
        number += block["inside"] if turned else block["outside"]
        turned, size = (turned + block["turned"]) % 2, size + block["size"]
        # Every line counts with a line break, so the bytes are one too many where the last has none.
        if size == sizes[last]:
            closed.add(key)
    records = stored_once(lines.mapInArrow(_cut(states, closed), "file_path string, record_no bigint, part bigint, whole boolean, record string"))
    parts = F.transform(F.array_sort(F.collect_list(F.struct("part", "record"))), lambda x: x["record"])
    joined = records.filter("not whole").groupBy("file_path", "record_no").agg(F.array_join(parts, "\n").alias("record"))
    return records.filter("whole").select("file_path", "record_no", "record").unionByName(joined)
