"""Checks of the supply ledger: movements sent twice, and items under several spellings."""

from __future__ import annotations

import unicodedata
from bisect import bisect_left, insort
from collections import deque
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from caseflow.operators.supply import classify_supply, distinct_messages
from caseflow.session import ship_package

RETRY_SECONDS = 3


def _earlier_copies(batches: Iterator[pa.RecordBatch], limit: int) -> Iterator[pa.RecordBatch]:
    """For each asking row the highest smaller offset sent up to ``limit`` microseconds before it, in its group.

    Rows come by group, time and offset.  The offsets of the last ``limit`` microseconds are kept in order.
    """
    group, recent, offsets = None, deque(), []
    for batch in batches:
        rows, originals = [], []
        columns = [batch.column(c).to_pylist() for c in ("topic", "partition", "value", "bucket", "micros", "offset", "asks")]
        for i, (*own, micros, offset, asks) in enumerate(zip(*columns)):
            if group != own:
                group, recent, offsets = own, deque(), []
            while recent and recent[0][0] < micros - limit:
                del offsets[bisect_left(offsets, recent.popleft()[1])]
            place = bisect_left(offsets, offset)
            if asks and place:
                rows.append(i)
                originals.append(offsets[place - 1])
            recent.append((micros, offset))
            insort(offsets, offset)
        found = batch.select(["topic", "partition", "offset", "micros", "value"]).take(pa.array(rows, pa.int64()))
        yield found.append_column("original_offset", pa.array(originals, pa.int64()))


def retry_suspects(envelope: DataFrame, seconds: int = RETRY_SECONDS) -> DataFrame:
    """Valid movements whose partition holds the same value under a lower offset, sent up to ``seconds`` earlier.

    ``original_offset`` is the highest of those offsets.  Time is cut into buckets of ten such spans, so the
    copies of a very common value spread over many tasks; only messages from the last span of a bucket are
    looked at in the next one too.  Copies have equal values, so only those that were found are decoded.
    Offsets need not rise with time.
    """
    limit = max(seconds * 1_000_000, 1)
    messages = distinct_messages(envelope.select("topic", "partition", "offset", "timestamp", "value"))
    rows = (messages.dropna(subset=["offset", "timestamp", "value"])  # without one of these, nothing is an earlier copy
                    .select("topic", "partition", "offset", "value", F.unix_micros("timestamp").alias("micros")))
    own, last = (F.floor((F.col("micros") + ahead) / F.lit(10 * limit)) for ahead in (0, limit))
    dealt = rows.select("*", F.explode(F.sequence(own, last)).alias("bucket"))
    keys = ["bucket", "value", "partition", "topic"]  # sorting compares the first key fastest, and buckets differ most
    by_time = Window.partitionBy(*keys).orderBy("micros", "offset")
    near = ((F.col("micros") - F.lag("micros").over(by_time) <= limit) | (F.lead("micros").over(by_time) - F.col("micros") <= limit))
    several = dealt.withColumn("near", near).where("near").sortWithinPartitions(*keys, "micros", "offset")
    ship_package(envelope.sparkSession)
    found = several.select(*keys, "micros", "offset", (F.col("bucket") == own).alias("asks")).mapInArrow(
        lambda batches: _earlier_copies(batches, seconds * 1_000_000),
        "topic string, partition int, offset long, micros long, value binary, original_offset long")
    moves = classify_supply(found.withColumn("timestamp", F.timestamp_micros("micros")), keep=["original_offset"])
    return moves.where(F.col("reason").isNull()).select("partition", "offset", "original_offset", "name", "kind", "quantity")


@F.pandas_udf(StringType())
def _plain_name(names: pd.Series) -> pd.Series:
    """Compatibility form of a name without white space."""
    return names.map(lambda name: "".join(unicodedata.normalize("NFKC", name).split()))


def item_spellings(signed: DataFrame) -> DataFrame:
    """Names that mean the same item, with the stock under each and under all of them.

    Full-width and half-width characters are alike and white space does not count; case does.  The
    ledger is summed by exact name first, so each name is normalized once.
    """
    names = (signed.groupBy("name").agg(F.sum("stock").cast("bigint").alias("stock"), F.count(F.lit(1)).alias("n_movements"))
                   .withColumn("item", _plain_name("name")))
    items = names.groupBy("item").agg(F.sum("stock").cast("bigint").alias("item_stock"), F.count(F.lit(1)).alias("names")).where(F.col("names") > 1)
    return names.join(items, "item").select("name", "item", "n_movements", "stock", "item_stock")
