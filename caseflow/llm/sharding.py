"""Shards by weighted rendezvous hashing, with a gapless place for every record.

Each shard draws an exponential waiting time from the hash of the record's key and its
own number, at a rate equal to its weight; the record goes to the shard with the
shortest.  A draw does not depend on the other shards, so a new shard takes records
into itself and moves no others.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Places are counted over so many slices of each shard: none is gathered in one task.
SLICES = 4096


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """Number of the shard that ``key`` belongs to; a null key has a shard like any other."""
    def wait(shard: int, weight: float) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
        return F.struct((-F.log(uniform) / F.lit(float(weight))).alias("wait"), F.lit(shard).alias("shard"))

    draws = [wait(shard, weight) for shard, weight in enumerate(weights) if weight > 0]
    if not draws:
        raise ValueError("at least one shard needs a positive weight")
    return (F.least(*draws) if len(draws) > 1 else draws[0])["shard"]


def shard_records(records: DataFrame, weights: Sequence[float], grown: Sequence[float] | None = None,
                  key: str = "doc_id", text: str = "text") -> DataFrame:
    """Shard, size, checksum and place of every record.

    The size is the text's UTF-8 bytes plus 8; a null text has no bytes and the checksum
    of an empty one.  ``grown`` gives the weights of a larger set of shards to compare
    with.  Rows that repeat a key lie in the same shard at places of their own; null keys
    do so too.  Only the named columns are read.  Returns ``key, size, text_crc32, law,
    shard, slot, grown_shard``.
    """
    size = F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 8
    crc = F.crc32(F.coalesce(F.col(text), F.lit("")).cast("binary"))
    other = rendezvous_shard(F.col(key), grown) if grown else F.lit(None).cast("int")
    rows = records.select(key, size.alias("size"), crc.alias("text_crc32"), F.lit("key").alias("law"),
                          rendezvous_shard(F.col(key), weights).alias("shard"), other.alias("grown_shard"),
                          F.pmod(F.xxhash64(F.col(key), F.lit("slice")), F.lit(SLICES)).cast("int").alias("_slice"))
    # at most SLICES rows a shard, whatever the number of records
    before = Window.partitionBy("shard").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = (records.select(rendezvous_shard(F.col(key), weights).alias("shard"),
                             F.pmod(F.xxhash64(F.col(key), F.lit("slice")), F.lit(SLICES)).cast("int").alias("_slice"))
              .groupBy("shard", "_slice").agg(F.count(F.lit(1)).alias("_rows"))
              .select("shard", "_slice", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start")))
    place = F.row_number().over(Window.partitionBy("shard", "_slice").orderBy(key, "text_crc32", "size"))
    return (rows.withColumn("_place", place).join(F.broadcast(starts), ["shard", "_slice"])
            .select(key, "size", "text_crc32", "law", "shard",
                    (F.col("_start") + F.col("_place") - 1).cast("long").alias("slot"), "grown_shard"))
