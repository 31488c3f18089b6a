"""What the batch jobs write: keyed result tables, and quarantined rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.session import scratch_path
from caseflow.sources.keyed_table import KeyedTable


def upsert_result(spark: SparkSession, name: str, df: DataFrame, keys: Sequence[str],
                  target: str | None = None) -> DataFrame:
    """Upsert ``df`` into the keyed table ``target`` (a fresh one by default) and read it back."""
    table = KeyedTable(spark, target or scratch_path(spark, "tables", name), keys, df.schema)
    table.upsert(df)
    return table.read()


def quarantine(spark: SparkSession, name: str, classified: DataFrame, columns: Sequence[str], target: str | None = None) -> DataFrame:
    """Write the rows that have a ``reason`` to the folder ``target`` (a fresh one by default); return the others.

    All rows are written once before they are parted, so that decoding does not run twice.
    """
    path = scratch_path(spark, "classified", name)
    classified.write.parquet(path)
    rows = spark.read.schema(classified.schema).parquet(path)
    rows.where(F.col("reason").isNotNull()).select(*columns).write.parquet(target or scratch_path(spark, "rejects", name))
    return rows.where(F.col("reason").isNull()).drop("reason")
