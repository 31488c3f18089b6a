"""Rows that a stream writes, each micro-batch of them once.

Every batch has a folder of its own for each attempt to write it (``b000007-1``).  An attempt counts
once Spark's ``_SUCCESS`` marker is present.  A batch that is replayed after a restart is not
written again if one attempt is complete, and else gets a new one; nothing is deleted.  So
readers see all rows of a batch or none, and none twice.  One writer per log is assumed.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_NAME = re.compile(r"b(\d+)-(\d+)")


class BatchLog:
    """A folder of complete micro-batches."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema

    def _attempts(self) -> dict[int, dict[int, bool]]:
        """For each batch its attempts, and whether they are complete."""
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.path)
        fs = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        found: dict[int, dict[int, bool]] = {}
        for status in fs.listStatus(path) if fs.exists(path) else ():
            if name := _NAME.fullmatch(status.getPath().getName()):
                batch, attempt = map(int, name.groups())
                found.setdefault(batch, {})[attempt] = fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS"))
        return found

    def write(self, batch_id: int, rows: DataFrame) -> None:
        """Write the rows of a batch, unless that was done before."""
        attempts = self._attempts().get(batch_id, {})
        if not any(attempts.values()):
            rows.select(*self.schema.names).write.parquet(f"{self.path}/b{batch_id:06d}-{max(attempts, default=0) + 1}")

    def read(self, before: int | None = None) -> DataFrame:
        """All rows of complete batches, or of those numbered below ``before``."""
        paths = [f"{self.path}/b{batch:06d}-{attempt}" for batch, attempts in sorted(self._attempts().items())
                 if before is None or batch < before for attempt, complete in attempts.items() if complete]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)
