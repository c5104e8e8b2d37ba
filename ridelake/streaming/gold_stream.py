"""Gold tables kept current while ride records stream in.

The stream is parsed and cleaned like the batch path, then aggregated per
group with Structured Streaming's stateful aggregation in update mode: the
state store (checkpointed with the offsets) holds the partial aggregates of
every group, and each micro-batch emits the complete partials of the groups it
touched.  ``foreachBatch`` finishes those into gold rows and upserts them into
the stored table by group key, rewriting only the touched shards.  Emitted
rows are full group values, so replaying a batch after a failure rewrites the
same rows.  There is no watermark: late records update their old hour or day
and nothing is dropped, so state grows with the number of groups (hours, days
and statuses, drivers), not with the number of records.  For many groups use
the RocksDB state store provider.

A table with about as many groups as rows would hold all rows as state.  Such a
table (``GoldTable.single``) needs no state store: each micro-batch is merged with
the stored partials themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ridelake.operators.cleaning import clean_rides
from ridelake.operators.gold import GoldTable, finish, gold_partials
from ridelake.plans.upsert import DEFAULT_SHARDS, is_merged, merge_rows, upsert_groups
from ridelake.sources.files import path_exists
from ridelake.streaming.ingest import bronze_from_records


def stream_gold(
    records: DataFrame,
    table: GoldTable,
    path: str,
    checkpoint: str,
    shards: int = DEFAULT_SHARDS,
    format: str = "parquet",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep ``table`` at ``path`` equal to its batch definition over all streamed topic records."""
    silver = clean_rides(bronze_from_records(records))
    return keep_gold_current(silver, table, path, checkpoint, shards, format, trigger)


def keep_gold_current(
    silver: DataFrame,
    table: GoldTable,
    path: str,
    checkpoint: str,
    shards: int = DEFAULT_SHARDS,
    format: str = "parquet",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep ``table`` current from any streaming silver frame.

    With ``spark.readStream.schema(SILVER_SCHEMA).parquet(silver_path)`` the
    stored silver table feeds the gold table, so the topic is read and parsed
    only once, by the bronze ingest.
    """
    if table.single:
        spark = silver.sparkSession
        if is_merged(spark, path) and not path_exists(spark, f"{checkpoint.rstrip('/')}/offsets"):
            raise RuntimeError(f"{path} was written under another checkpoint than {checkpoint}")
        writer = silver.writeStream.foreachBatch(lambda batch, number: merge_rows(batch, number, path, table, format))
        return _start(writer, checkpoint, trigger)
    partials = gold_partials(silver, table)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        upsert_groups(finish(batch, table), path, table, shards, format)

    return _start(partials.writeStream.outputMode("update").foreachBatch(upsert), checkpoint, trigger)


def _start(writer: DataStreamWriter, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()
