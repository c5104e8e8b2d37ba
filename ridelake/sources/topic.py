"""The ride event topic: reading records as a stream, publishing events to it.

In production the topic is Kafka; the source and sink are Spark's own Kafka
connector, with defaults for a local broker and the ``ride_events`` topic.  Any
file format also works as the record source (a folder that a copy of the
topic is landed in), which is how the jobs run without a broker.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridelake.functions.messages import encode_event
from ridelake.schemas import TOPIC_RECORD_SCHEMA

TOPIC = "ride_events"
BOOTSTRAP_SERVERS = "localhost:9092"
# File streams skip files that are this much older than the newest one seen;
# landed copies may keep old modification times, so nothing is ever too old.
MAX_FILE_AGE = "36500d"


def read_messages(
    spark: SparkSession,
    format: str = "kafka",
    path: str | None = None,
    schema: T.StructType = TOPIC_RECORD_SCHEMA,
    topic: str = TOPIC,
    bootstrap_servers: str = BOOTSTRAP_SERVERS,
    starting_offsets: str = "earliest",
    max_records_per_batch: int | None = None,
    max_files_per_batch: int | None = None,
    min_partitions: int | None = None,
    **options: str,
) -> DataFrame:
    """Topic records as a streaming frame with the Kafka source's columns.

    ``max_records_per_batch`` caps the records of one micro-batch on Kafka
    (``maxOffsetsPerTrigger``); a file source is capped by files instead
    (``max_files_per_batch``), which bounds records when files are bounded.
    File sources take every file, however old; ``maxFileAge`` changes that.
    ``min_partitions`` lets Kafka split a large topic partition into several
    read tasks, so a partition holding much of the traffic is not one task.
    The start position applies only when the query has no checkpoint yet.
    """
    reader = spark.readStream.format(format)
    if format == "kafka":
        reader = (
            reader.option("kafka.bootstrap.servers", bootstrap_servers)
            .option("subscribe", topic)
            .option("startingOffsets", starting_offsets)
        )
        if max_records_per_batch is not None:
            reader = reader.option("maxOffsetsPerTrigger", int(max_records_per_batch))
        if min_partitions is not None:
            reader = reader.option("minPartitions", int(min_partitions))
    else:
        if max_records_per_batch is not None:
            raise ValueError(f"{format} sources are capped by max_files_per_batch, not by records")
        reader = reader.schema(schema).option("maxFileAge", MAX_FILE_AGE)
        if max_files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", int(max_files_per_batch))
    reader = reader.options(**options)
    return reader.load(path) if path is not None else reader.load()


def read_landing_lines(
    spark: SparkSession,
    path: str,
    max_files_per_batch: int | None = None,
    whole_files: bool = True,
) -> DataFrame:
    """JSON-lines files dropped in a landing folder, as a stream of lines (``value``).

    Hadoop's line reader drops a byte-order mark at the start of a file, which
    would make such a line parse; reading ``whole_files`` and splitting on
    ``\\n`` keeps every line exactly as written.  That needs each file to fit
    in one task's memory; ``whole_files=False`` uses the splittable reader.
    """
    reader = spark.readStream.format("text").option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_batch))
    if not whole_files:
        return reader.load(path).select("value")
    files = reader.option("wholetext", "true").load(path)
    text = F.col("value")
    body = F.when(text.endswith("\n"), F.expr("substring(value, 1, length(value) - 1)")).otherwise(
        text
    )
    lines = F.when(text == "", F.array().cast("array<string>")).otherwise(F.split(body, "\n", -1))
    return files.select(F.explode(lines).alias("value"))


def publish_events(
    df: DataFrame,
    format: str = "kafka",
    path: str | None = None,
    topic: str = TOPIC,
    bootstrap_servers: str = BOOTSTRAP_SERVERS,
) -> None:
    """Encode ride rows as keyless UTF-8 JSON messages and publish them.

    ``kafka`` sends them to the topic; ``text`` appends one message per line to
    a folder; any other format stores the binary ``key`` and ``value``.
    """
    messages = encode_event(df)
    if format == "kafka":
        (
            messages.write.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("topic", topic)
            .save()
        )
    elif format == "text":
        lines = messages.select(F.col("value").cast("string").alias("value"))
        lines.write.mode("append").text(path)
    else:
        messages.write.format(format).mode("append").save(path)
