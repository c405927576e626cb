"""Streaming versions of the export ingest and the language-users mart.

Both jobs keep their progress in a checkpoint folder derived from the
output root and the source path, so a restarted job resumes where it
stopped.  ``trigger`` defaults to processing everything available and then
stopping; pass ``{"processingTime": "1 minute"}`` to keep the job running.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import islice

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from harmonia.functions.languages import USED_PREFIX
from harmonia.operators import marts
from harmonia.plans.acquire_jobs import conform_records
from harmonia.schema import ANSWER_COLUMNS
from harmonia.sources.tables import staging_path, table_path


def _key(source: str) -> str:
    return hashlib.sha1(source.encode("utf-8")).hexdigest()[:12]


def _state_dir(spark: SparkSession, name: str, source: str, out_dir: str | None) -> str:
    """Progress and state of one stream: keyed by its source, kept in the shared staging folder."""
    return staging_path(spark, f"streams/{name}-{_key(source)}", out_dir)


def _output_dir(spark: SparkSession, name: str, source: str, out_dir: str | None) -> str:
    """Published output of one stream, keyed by its source, under the output root."""
    return table_path(spark, f"streamed/{name}-{_key(source)}", out_dir)


def _read_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None) -> DataFrame:
    """A streaming scan of a Parquet table stored as a folder of files or as one file."""
    schema = spark.read.parquet(source).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(source)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.isDirectory(path):
        return reader.parquet(source)
    return reader.option("pathGlobFilter", path.getName()).parquet(path.getParent().toString())


def _run(writer, trigger: dict | None) -> None:
    query = writer.trigger(**(trigger or {"availableNow": True})).start()
    if not (trigger or {}).get("processingTime"):
        query.awaitTermination()


# --- running language counts --------------------------------------------------

def stream_language_counts(
    spark: SparkSession, source: str, out_dir: str | None = None, trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Maintain per-edition language-user counts over a stream of yearly responses.

    The running state is one row of nineteen counts per edition; each
    micro-batch replaces the published counts with the complete, updated
    state.  Returns the published counts in long form.
    """
    rows = _read_stream(spark, source, max_files_per_trigger).filter(F.col("year").between(2011, 2024))
    flags = marts.language_flags(rows, "used", ["year"])
    counts = marts.count_flags_per_group(flags, ["year"], USED_PREFIX)

    state = _state_dir(spark, "language_counts", source, out_dir)
    table = _output_dir(spark, "language_counts", source, out_dir)

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table)

    writer = (counts.writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", f"{state}/checkpoint"))
    _run(writer, trigger)
    wide = spark.read.parquet(table)
    long = marts.long_counts(wide, ["year"], "total_user")
    return marts.order_mart(long.select(
        F.col("year").cast("bigint").alias("year"), "language", F.col("total_user").cast("bigint")
    ), "total_user")


# --- incremental export ingest ---------------------------------------------------

#: Each file's records are held in this many parts, so that a large file is spread over tasks.
PARTS = 32
#: Rows handed on at once when held records are released.
RELEASED_ROWS = 10_000
RECORDS = "file_path string, record_no bigint, record string"


class HeldRecords(StatefulProcessor):
    """Holds one part of a file's records until the file's header is known, then hands them on and forgets them.

    What stays is the header.  It is handed on as record 0 with every lot of records.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._header = handle.getValueState("header", "record string")
        self._held = handle.getListState("held", "record_no bigint, record string")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        def lot(records: list[tuple]) -> pd.DataFrame:
            numbers, texts = zip(*records, strict=True)
            return pd.DataFrame({"file_path": key[0], "record_no": numbers, "record": texts})

        header = self._header.get()[0] if self._header.exists() else None
        handed_on = False
        for frame in rows:
            heads = frame.loc[frame["record_no"] == 0, "record"]
            if header is None and len(heads):
                header = min(heads)
                self._header.update((header,))
                if self._held.exists():
                    held = self._held.get()
                    while records := list(islice(held, RELEASED_ROWS)):
                        handed_on = True
                        yield lot(records)
                    self._held.clear()
            arrived = frame.loc[frame["record_no"] > 0, ["record_no", "record"]]
            records = list(zip(arrived["record_no"].tolist(), arrived["record"].tolist(), strict=True))
            if records and header is None:
                self._held.appendList(records)
            elif records:
                handed_on = True
                yield lot(records)
        if handed_on:
            yield lot([(0, header)])

    def close(self) -> None:
        pass


def stream_new_exports(
    spark: SparkSession, source: str, out_dir: str | None = None, trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Conform export records as they arrive and append them to the yearly table.

    Records whose file header is not known yet wait in the stream's state, which
    drops them once they are released.  The output of batch ``n`` is written to a
    partition named for ``n`` and replaced whole if the batch is run again after
    a restart, so no record is lost or written twice.  Rows without a file path,
    a record number or a record are passed over.
    """
    stream = _read_stream(spark, source, max_files_per_trigger).select("file_path", "record_no", "record").dropna()
    every_part = F.sequence(F.lit(0), F.lit(PARTS - 1))
    part = F.when(F.col("record_no") == 0, every_part).otherwise(F.array(F.pmod("record_no", F.lit(PARTS)).cast("int")))
    ready = stream.withColumn("part", F.explode(part)).groupBy("file_path", "part").transformWithStateInPandas(
        HeldRecords(), RECORDS, "Append", "None")

    state = _state_dir(spark, "held_exports", source, out_dir)
    out_table = _output_dir(spark, "yearly_surveys", source, out_dir)

    def process(batch: DataFrame, batch_id: int) -> None:
        # Kept for this batch: a plan that read the state twice would update it twice.
        batch.persist()
        heads = batch.filter("record_no = 0").groupBy("file_path", "record_no").agg(F.min("record").alias("record"))
        conformed = conform_records(batch.filter("record_no > 0").unionByName(heads))
        (conformed.withColumn("batch", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch", "year").parquet(out_table))
        batch.unpersist()

    writer = ready.writeStream.foreachBatch(process).option("checkpointLocation", f"{state}/checkpoint")
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        _run(writer, trigger)
    finally:
        spark.conf.set(STATE_STORE, before)
    return _stored(spark, out_table, f"{CONFORMED}, batch int").drop("batch")


def _stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The rows stored at ``path``; none if nothing has been stored there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
CONFORMED = "file_path string, record_no bigint, year int, " + ", ".join(f"{c} string" for c in ANSWER_COLUMNS)


def stream_language_counts_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Running yearly language-user counts over ``year_responses`` read as a stream."""
    return stream_language_counts(spark, f"{tables_dir.rstrip('/')}/year_responses.parquet", out_dir)


def stream_new_exports_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Incremental conform of ``export_records`` read as a stream."""
    return stream_new_exports(spark, f"{tables_dir.rstrip('/')}/export_records.parquet", out_dir)
