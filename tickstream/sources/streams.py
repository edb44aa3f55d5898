"""Streaming sources: the frame feed and the trade topic.

Frames and topic records land as files (Parquet by default) or arrive on a
Kafka topic. Both readers declare their schema and read from the earliest
position; a checkpoint then carries the position across restarts.

Kafka needs the ``spark-sql-kafka`` package on the classpath; the Kafka
source yields ``(topic, partition, offset, timestamp, value)``, which is
renamed to the topic record columns used here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickstream.schemas import FEED_FRAMES, PUBLISHED_RECORDS, TRADE_RECORDS


def file_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
    max_file_age: str = "36500d",
) -> DataFrame:
    """Stream the files landing under ``path`` (a folder or a glob), oldest first.

    Let a glob match folders, not files: a running stream looks for new files all the time, and with more than 32
    matches Spark starts a job for it, with a task for each match.

    Files whose modification time is more than ``max_file_age`` before the newest one read
    are skipped. By default none are, so restored and copied archives are read in full. Spark
    remembers every file within that age; where files never land late, a shorter age bounds this.
    """
    reader = spark.readStream.schema(schema).format(fmt).option("maxFileAge", max_file_age)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path)


def stream_feed_frames(spark: SparkSession, path: str, **options) -> DataFrame:
    """Raw frames ``(frame_seq, received_at, frame)`` as they land."""
    return file_stream(spark, path, FEED_FRAMES, **options)


def stream_trade_records(spark: SparkSession, path: str, **options) -> DataFrame:
    """Topic records ``(topic_partition, record_offset, published_at, value)`` as they land."""
    return file_stream(spark, path, TRADE_RECORDS, **options)


def kafka_source_options(
    bootstrap_servers: str, topic: str, max_offsets_per_trigger: int | None = None
) -> dict[str, str]:
    """Options to read a Kafka topic from the earliest offset."""
    options = {"kafka.bootstrap.servers": bootstrap_servers, "subscribe": topic, "startingOffsets": "earliest"}
    if max_offsets_per_trigger:
        options["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    return options


def stream_kafka_feed_frames(
    spark: SparkSession, bootstrap_servers: str, topic: str, max_offsets_per_trigger: int | None = None
) -> DataFrame:
    """Raw frames read from a Kafka topic of one partition, whose offsets are their order of arrival."""
    options = kafka_source_options(bootstrap_servers, topic, max_offsets_per_trigger)
    return spark.readStream.format("kafka").options(**options).load().select(
        F.col("offset").alias("frame_seq"),
        F.col("timestamp").alias("received_at"),
        F.col("value").cast("string").alias("frame"),
    )


def stream_kafka_trade_records(
    spark: SparkSession, bootstrap_servers: str, topic: str, max_offsets_per_trigger: int | None = None
) -> DataFrame:
    """The trade topic read from Kafka from the earliest offset."""
    options = kafka_source_options(bootstrap_servers, topic, max_offsets_per_trigger)
    return spark.readStream.format("kafka").options(**options).load().select(
        F.col("partition").alias("topic_partition"),
        F.col("offset").alias("record_offset"),
        F.col("timestamp").alias("published_at"),
        F.col("value"),
    )


TRADE_KEY = ("frame_seq", "position")


def with_headers(records: DataFrame) -> DataFrame:
    """Published records as Kafka's sink takes them: the body, and the trade's identity in headers."""
    headers = [F.struct(F.lit(name).alias("key"), F.col(name).cast("string").cast("binary").alias("value")) for name in TRADE_KEY]
    return records.select("value", F.array(*headers).alias("headers"))


def from_headers(messages: DataFrame) -> DataFrame:
    """The published records ``(frame_seq, position, value)`` of Kafka messages that ``with_headers`` made.

    Messages without these headers have nulls there.
    """

    def header(name: str) -> F.Column:
        found = F.filter("headers", lambda h: h["key"] == name)
        return F.get(found, F.lit(0))["value"].cast("string").try_cast(PUBLISHED_RECORDS[name].dataType).alias(name)

    return messages.select(*map(header, TRADE_KEY), "value")


def stream_kafka_published_records(
    spark: SparkSession, bootstrap_servers: str, topic: str, max_offsets_per_trigger: int | None = None
) -> DataFrame:
    """Records of the feed reader, read from Kafka with the identity of their trades."""
    options = kafka_source_options(bootstrap_servers, topic, max_offsets_per_trigger)
    return from_headers(spark.readStream.format("kafka").options(**options, includeHeaders="true").load())
