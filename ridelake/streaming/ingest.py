"""Streaming ingest: topic records or landed JSON lines to the append-only bronze table.

Bronze holds one row per record (repeats included) with the nine event fields
and their three timestamps; record metadata is dropped.  The transform is a
stateless projection, so each micro-batch is a single stage with no shuffle.
Progress lives in a checkpoint tied to the bronze table, which gives each
record exactly once across stops and restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ridelake.functions.messages import decode_payload, event_fields
from ridelake.functions.times import parse_times
from ridelake.operators.cleaning import clean_rides
from ridelake.operators.quality import quarantine_malformed
from ridelake.schemas import BRONZE_SCHEMA
from ridelake.sources.tables import path_exists, restore_table
from ridelake.sources.topic import MAX_FILE_AGE, read_landing_lines


def bronze_from_text(df: DataFrame, column: str = "value", strict: bool = False) -> DataFrame:
    """JSON text (one event per row) to bronze rows; works on batch and streaming frames."""
    return parse_times(df.select(event_fields(F.make_valid_utf8(F.col(column)))), strict=strict)


def bronze_from_records(
    records: DataFrame, keep: tuple[str, ...] = (), strict: bool = False
) -> DataFrame:
    """Topic records to bronze rows; ``keep`` carries record columns along (e.g. the broker time).

    With ``strict`` a present but unreadable time string fails the query
    instead of becoming NULL.
    """
    return parse_times(records.select(event_fields(decode_payload("value")), *keep), strict=strict)


def append_stream(
    df: DataFrame,
    path: str,
    checkpoint: str,
    format: str = "parquet",
    trigger: dict | None = None,
    query_name: str | None = None,
    output_files: int | None = None,
    partition_by: tuple[str, ...] = (),
) -> StreamingQuery:
    """Append each micro-batch of ``df`` to the table at ``path``, resuming from ``checkpoint``.

    A file sink and its checkpoint belong together: a fresh checkpoint over a
    sink that already holds data would silently skip rows, so it is refused.
    ``output_files`` caps the files one micro-batch writes (a coalesce, no
    shuffle), against many small files from small batches.  ``partition_by``
    lays the table out in folders by those columns (a day column, say), so
    later reads prune by them.
    """
    spark = df.sparkSession
    restore_table(spark, path)
    if not path_exists(spark, f"{checkpoint.rstrip('/')}/offsets") and path_exists(
        spark, f"{path.rstrip('/')}/_spark_metadata"
    ):
        raise RuntimeError(f"{path} was written under another checkpoint than {checkpoint}")
    if output_files:
        df = df.coalesce(output_files)
    writer = (
        df.writeStream.format(format)
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .option("path", path)
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if query_name:
        writer = writer.queryName(query_name)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def ingest_bronze(
    messages: DataFrame,
    path: str,
    checkpoint: str,
    format: str = "parquet",
    trigger: dict | None = None,
    output_files: int | None = None,
    strict: bool = False,
) -> StreamingQuery:
    """Stream topic records into the bronze table; one row per record.

    ``strict`` stops the stream at the first unreadable time string; a
    restart replays the failed micro-batch, so the record must be fixed or
    the query run without ``strict``.
    """
    return append_stream(
        bronze_from_records(messages, strict=strict),
        path,
        checkpoint,
        format,
        trigger,
        output_files=output_files,
    )


def quarantine_stream(
    messages: DataFrame,
    path: str,
    checkpoint: str,
    format: str = "parquet",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Stream a copy of every record whose payload yields no event into its own table.

    It runs beside :func:`ingest_bronze` over the same topic, with its own
    checkpoint, so each sink keeps its own exactly-once progress; bronze still
    gets its all-NULL row for each such record.
    """
    return append_stream(quarantine_malformed(messages), path, checkpoint, format, trigger)


def ingest_bronze_files(
    spark: SparkSession,
    landing: str,
    path: str,
    checkpoint: str,
    format: str = "parquet",
    trigger: dict | None = None,
    max_files_per_batch: int | None = None,
    output_files: int | None = None,
) -> StreamingQuery:
    """Stream JSON-lines files from a landing folder into bronze; one row per line.

    The checkpoint records which files were taken, so a restart reads only
    files that arrived since.  Many small landing files become many read
    tasks; ``output_files`` keeps bronze from inheriting one file per task.
    """
    lines = read_landing_lines(spark, landing, max_files_per_batch=max_files_per_batch)
    return append_stream(
        bronze_from_text(lines), path, checkpoint, format, trigger, output_files=output_files
    )


def clean_rides_stream(
    spark: SparkSession,
    bronze_path: str,
    silver_path: str,
    checkpoint: str,
    format: str = "parquet",
    trigger: dict | None = None,
    partition_by: tuple[str, ...] = (),
) -> StreamingQuery:
    """Keep silver current by streaming the bronze table's new files through the cleaning step.

    Silver is a row-wise filter of bronze, so appending the cleaned rows of
    each new bronze file gives the same table as a full rebuild, at a cost
    that grows with the new rows rather than with all history.  Reading a
    Parquet sink folder as a stream follows the sink's commit log, so only
    committed bronze files are taken.
    """
    reader = spark.readStream.format(format).schema(BRONZE_SCHEMA).option("maxFileAge", MAX_FILE_AGE)
    bronze = reader.load(bronze_path)
    return append_stream(
        clean_rides(bronze), silver_path, checkpoint, format, trigger, partition_by=partition_by
    )


def run_until_caught_up(query: StreamingQuery) -> StreamingQuery:
    """Wait for a query started with an ``availableNow`` trigger; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query
