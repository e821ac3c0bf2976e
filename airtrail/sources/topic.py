"""The position topic: Kafka when a broker is configured, otherwise a folder of Parquet
files with the Kafka source's columns (the landed form the jobs read)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtrail import schemas
from airtrail.operators.decode import parse_payloads


def write_messages(messages: DataFrame, target: str, order_by: tuple[str, ...] = (),
                   kafka_servers: str | None = None, topic: str = "positions_raw") -> None:
    """Publish key/value/headers rows. With kafka_servers the rows go to the broker;
    otherwise they are appended to the folder `target`.

    Rows are clustered by key and sorted by (key, *order_by) within each task, so one
    aircraft's messages keep their order on its topic partition.
    """
    ordered = (messages.repartition("key").sortWithinPartitions("key", *order_by)
               .select("key", "value", "headers"))
    if kafka_servers:
        (ordered.write.format("kafka").option("kafka.bootstrap.servers", kafka_servers)
         .option("topic", topic).option("includeHeaders", "true").save())
    else:
        ordered.write.mode("append").parquet(target)


def decode_published(messages: DataFrame) -> DataFrame:
    """Published key/value/headers rows with payload and headers decoded."""
    headers = F.map_from_entries(F.col("headers"))
    m = messages.select(headers["poll_id"].cast("string").cast("bigint").alias("poll_id"),
                        headers["pos"].cast("string").cast("int").alias("pos"), "value")
    return parse_payloads(m, F.col("value").cast("string"), ("poll_id", "pos"))


def read_published(spark: SparkSession, folder: str) -> DataFrame:
    """Messages written by write_messages to a folder, decoded. One sent again after a failure
    has a new offset but the same poll and position in its headers, and counts once."""
    return decode_published(spark.read.parquet(folder)).dropDuplicates(["poll_id", "pos"])


def read_topic_stream(spark: SparkSession, source: str, kafka_servers: str | None = None,
                      topic: str = "positions_raw", starting_offsets: str = "earliest",
                      max_files_per_trigger: int | None = None,
                      max_offsets_per_trigger: int = 5_000_000) -> DataFrame:
    """The position topic as a stream with the broker's columns.

    Without a broker, source is a landed table: a Parquet file or a folder of part files,
    read with a fixed schema. A broker's batches hold at most max_offsets_per_trigger messages.
    """
    if kafka_servers:
        return (spark.readStream.format("kafka").option("kafka.bootstrap.servers", kafka_servers)
                .option("subscribe", topic).option("startingOffsets", starting_offsets)
                .option("maxOffsetsPerTrigger", str(max_offsets_per_trigger)).load()
                .select(*schemas.TOPIC_MESSAGE.fieldNames()))
    return read_landed_stream(spark, source, schemas.TOPIC_MESSAGE, max_files_per_trigger)


def read_landed_stream(spark: SparkSession, source: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A landed table as a stream, whether it is one Parquet file or a folder of them.

    Spark takes a single file only from a pattern, so the last letter is given as one.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = source.rstrip("/")
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")
