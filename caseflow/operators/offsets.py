"""Topic positions: what was consumed, what is left, gaps, lag and saved offsets.

Offsets tables have one row per (topic, partition, groupid): tiny next to the
topics, so adaptive execution broadcasts them in lookups.  Everything over
messages is a distributed aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.functions.keys import decode_int_key, route
from caseflow.operators.sequence import with_previous

OFFSET_KEYS = ["topic", "partition", "groupid"]


def saved_offsets(offsets: DataFrame, group: str, topic: str) -> DataFrame:
    """A group's saved positions for one topic: (partition, offset)."""
    return (offsets.where((F.col("groupid") == F.lit(group)) & (F.col("topic") == F.lit(topic)))
                   .select("partition", "offset"))


def resume_from_offsets(envelope: DataFrame, saved: DataFrame) -> DataFrame:
    """Messages at or after the saved offset of their partition; unsaved partitions whole."""
    s = saved.select("partition", F.col("offset").alias("_saved"))
    joined = envelope.join(s, "partition", "left")
    return joined.where(F.col("offset") >= F.coalesce(F.col("_saved"), F.lit(0))).drop("_saved")


def offset_ranges(envelope: DataFrame) -> DataFrame:
    """Per (topic, partition): smallest offset, largest plus one, distinct offsets."""
    return envelope.groupBy("topic", "partition").agg(
        F.min("offset").alias("from_offset"),
        (F.max("offset") + 1).alias("until_offset"),
        F.count_distinct("offset").alias("n"),
    )


def next_offsets(envelope: DataFrame, group: str) -> DataFrame:
    """Offsets rows a group would save after reading everything: largest offset + 1."""
    return (envelope.groupBy("topic", "partition")
                    .agg((F.max("offset") + 1).alias("offset"))
                    .select("topic", "partition", F.lit(group).alias("groupid"), "offset"))


def end_offsets(envelope: DataFrame) -> DataFrame:
    return envelope.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("end_offset"))


def consumer_lag(offsets: DataFrame, envelope: DataFrame) -> DataFrame:
    """Lag of every saved position, plus partitions a group's topic has but it never saved."""
    ends = end_offsets(envelope)
    saved = offsets.select("groupid", "topic", "partition", F.col("offset").alias("saved_offset"))
    groups = offsets.select("groupid", "topic").distinct()
    missing = (groups.join(ends.select("topic", "partition"), "topic")
                     .join(saved.select("groupid", "topic", "partition"), ["groupid", "topic", "partition"], "left_anti")
                     .withColumn("saved_offset", F.lit(None).cast("bigint")))
    rows = saved.unionByName(missing)
    out = rows.join(ends, ["topic", "partition"], "left")
    return out.select(
        "groupid", "topic", "partition", "saved_offset",
        F.coalesce(F.col("end_offset"), F.lit(0)).cast("bigint").alias("end_offset"),
    ).withColumn("lag", F.col("end_offset") - F.coalesce(F.col("saved_offset"), F.lit(0)))


def offset_gaps(envelope: DataFrame) -> DataFrame:
    """Maximal runs of missing offsets inside each (topic, partition)'s landed range."""
    present = envelope.select("topic", "partition", "offset").distinct()
    prev = with_previous(present, ["topic", "partition"], "offset", [], name="_prev")
    gaps = prev.where(F.col("_prev").isNotNull() & (F.col("_prev.offset") < F.col("offset") - 1))
    return gaps.select(
        "topic", "partition",
        (F.col("_prev.offset") + 1).alias("gap_from"),
        F.col("offset").alias("gap_until"),
    ).withColumn("size", F.col("gap_until") - F.col("gap_from"))


def partition_routes(envelope: DataFrame, n: int = 3) -> DataFrame:
    """Route of every message: its decoded key modulo ``n``, non-negative."""
    kv = decode_int_key(F.col("key"))
    return envelope.dropDuplicates(["topic", "partition", "offset"]).select("partition", "offset", kv.alias("key_value"), route(kv, n).alias("route"))


def relanded_duplicates(envelope: DataFrame) -> DataFrame:
    """(topic, partition, offset) held by two or more rows, and whether all agree.

    Only keys cross the first shuffle; the rows of repeated keys are then picked
    out with a semi-join (broadcast by adaptive execution when they are few).
    """
    keys = ["topic", "partition", "offset"]
    repeated = (envelope.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies"))
                        .where(F.col("copies") >= 2))
    rows = envelope.join(repeated.select(*keys), keys, "left_semi")
    body = F.struct("key", "value", "timestamp")
    agree = rows.groupBy(*keys).agg(F.min(body).alias("_lo"), F.max(body).alias("_hi"))
    return (repeated.join(agree, keys)
                    .select(*keys, "copies", F.col("_lo").eqNullSafe(F.col("_hi")).alias("identical")))
