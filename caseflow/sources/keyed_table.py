"""Keyed result tables on shared storage: insert or wholly replace rows by key.

A table is a folder of numbered versions (``v000001``, ``v000002`` ...).  A version counts once
Spark's ``_SUCCESS`` marker is present, so readers never see half-written data and a
writer never overwrites a path it is reading.  Upserts carry absolute values
(never increments), so applying the same rows twice leaves the same table.
Rows whose key is absent from an update are kept; nothing is ever deleted.

Without partitions each version is a complete copy.  With them an upsert writes only the parts it
touches (``p000003/part=2020-03-01``), and the newest version of each part counts.
One writer per table is assumed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def merge_by_key(old: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``old`` with every row whose key appears in ``updates`` replaced by the update.

    ``updates`` must hold at most one row per key.  Keys are compared null-safely.
    """
    cond = [old[k].eqNullSafe(updates[k]) for k in keys]
    kept = old.join(updates, cond, "left_anti")
    return kept.unionByName(updates.select(*old.columns))


class KeyedTable:
    """A versioned Parquet table with upsert-by-key semantics.

    ``partition`` may give the part that a row belongs to; it must follow from the keys, and an
    update should touch few parts.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], schema: T.StructType, partition: Column | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.schema = schema
        # a part's name is a folder's: values that differ only in other characters share a part
        self.partition = None if partition is None else F.coalesce(F.regexp_replace(partition.cast("string"), "[^0-9A-Za-z-]", "_"), F.lit("null"))
        jvm = spark.sparkContext._jvm
        self._fs = jvm.org.apache.hadoop.fs.Path(self.path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self._Path = jvm.org.apache.hadoop.fs.Path

    def _folders(self, path: str) -> list[str]:
        path = self._Path(path)
        return [s.getPath().getName() for s in self._fs.listStatus(path) if s.isDirectory()] if self._fs.exists(path) else []

    def _versions(self, complete: bool = True) -> dict[int, str]:
        """Folders of the complete versions by number, or of all that were ever begun."""
        found = {int(name[1:]): name for name in self._folders(self.path) if name[0] in "vp" and name[1:].isdigit()}
        return {v: name for v, name in sorted(found.items())
                if not complete or self._fs.exists(self._Path(f"{self.path}/{name}/_SUCCESS"))}

    def current_version(self) -> int:
        return max(self._versions(), default=0)

    def _paths(self, as_of: int | None, parts: set[str] | None = None) -> list[str]:
        """Folders that hold the table's rows after a version, or only those of some parts."""
        versions = {v: name for v, name in self._versions().items() if as_of is None or v <= as_of}
        whole = max((v for v, name in versions.items() if name[0] == "v"), default=0)
        if self.partition is None:
            return [f"{self.path}/{versions[whole]}"] if whole else []
        newest = {part: f"{self.path}/{name}/{part}" for v, name in versions.items() if v >= whole for part in self._folders(f"{self.path}/{name}")}
        return [path for part, path in newest.items() if part.startswith("part=") and (parts is None or part.removeprefix("part=") in parts)]

    def _read(self, paths: list[str]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)

    def read(self, as_of: int | None = None) -> DataFrame:
        """The table after its newest complete version, or after ``as_of`` (empty before the first write)."""
        return self._read(self._paths(as_of))

    def read_near(self, rows: DataFrame) -> DataFrame:
        """The table's rows in the parts that ``rows`` belong to: all that can share a key with them."""
        if self.partition is None:
            return self.read()
        return self._read(self._paths(None, {part for part, in rows.select(self.partition).distinct().collect()}))

    def _write(self, df: DataFrame, kind: str = "v") -> int:
        v = max(self._versions(complete=False), default=0) + 1  # past versions whose write was interrupted
        rows = df.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields])
        if self.partition is None:
            rows.write.parquet(f"{self.path}/{kind}{v:06d}")
        else:
            rows.withColumn("part", self.partition).repartition("part").write.partitionBy("part").parquet(f"{self.path}/{kind}{v:06d}")
        return v

    def replace(self, df: DataFrame) -> int:
        """Write ``df`` as the whole table."""
        return self._write(df)

    def upsert(self, updates: DataFrame) -> int:
        """Insert or replace the rows of ``updates`` (one row per key)."""
        cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema.fields]
        upd = updates.select(*cols)
        if self.current_version() == 0:
            return self._write(upd)
        return self._write(merge_by_key(self.read_near(upd), upd, self.keys), "v" if self.partition is None else "p")
