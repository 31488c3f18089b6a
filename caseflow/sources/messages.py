"""Message sinks: a topic folder of Parquet files, or Kafka."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_messages(envelope: DataFrame, target: str, kafka_options: dict | None = None) -> None:
    """Publish envelope rows (key, value, topic, partition ...).

    ``target == "kafka"`` sends to a broker (``kafka_options`` carries
    ``kafka.bootstrap.servers`` and producer settings such as
    ``kafka.linger.ms``); any other value is a folder the rows are appended to.
    """
    if target == "kafka":
        envelope.select("key", "value", "topic", "partition").write.format("kafka") \
                .options(**(kafka_options or {})).save()
        return
    envelope.write.mode("append").parquet(target)
