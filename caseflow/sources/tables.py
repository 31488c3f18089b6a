"""Readers for landed tables and message topics (batch or stream)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ENVELOPE = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
])

PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("html", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])

RESPONSES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])

OFFSETS = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("groupid", T.StringType()),
    T.StructField("offset", T.LongType()),
])

REPORT_TOPIC = "outbreak_reports"
SUPPLY_TOPIC = "relief_supply"
REPORT_MESSAGES = "report_messages"  # the landed table of the report topic


def table_path(data_dir: str, name: str) -> str:
    """Location of a landed table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch read of one landed Parquet table."""
    return spark.read.parquet(table_path(data_dir, name))


def read_report_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, REPORT_MESSAGES)


def read_supply_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "supply_messages")


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_pages")


def read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "history_responses")


def read_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "consumer_offsets")


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def is_file(spark: SparkSession, path: str) -> bool:
    p, fs = _hadoop_path(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isFile()


def read_messages(spark: SparkSession, source: str, topic: str | None = None,
                  starting: str = "earliest", stream: bool = True,
                  max_files_per_trigger: int | None = None,
                  kafka_options: dict | None = None) -> DataFrame:
    """Subscribe to a message topic in the Kafka row shape (the envelope).

    ``source`` is either ``"kafka"`` (then ``kafka_options`` must carry
    ``kafka.bootstrap.servers``) or a path of landed Parquet messages: a folder
    of files, or a single file.  A file source reads from the beginning.
    """
    if source == "kafka":
        opts = {"subscribe": topic, "startingOffsets": starting, **(kafka_options or {})}
        reader = spark.readStream if stream else spark.read
        return reader.format("kafka").options(**opts).load()
    if not stream:
        return spark.read.schema(ENVELOPE).parquet(source)
    return stream_files(spark, source, ENVELOPE, max_files_per_trigger)


def stream_files(spark: SparkSession, source: str, schema: T.StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files as a stream: those that land in a folder, or a single one."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_file(spark, source):
        folder, name = source.rstrip("/").rsplit("/", 1)
        reader = reader.option("pathGlobFilter", name)
        source = folder
    return reader.parquet(source)
