"""Order-based operators that stay distributed when one key holds most rows.

* :func:`latest_by_key` keeps the newest row per key with a partial
  (map-side) aggregate, so a hot key is pre-reduced before the shuffle.
* :func:`with_previous` attaches the previous row in an order within a key.  A
  plain ``lag`` window would put a whole key into one task; here the order is
  cut into fixed-width buckets, ``lag`` runs inside each bucket, and the first
  row of a bucket takes the last row of the nearest earlier bucket.
* :func:`global_rank` numbers rows in one total order without a single-task
  window: ranges of the order are written to shared storage, and each range adds
  its own row numbers to the sizes of the ranges before it.
* :func:`running_sum` and :func:`next_present` look back or ahead over all rows of a key in the same
  way: inside a range with a window, beyond it by one summary row per key and range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseflow.session import scratch_path

BUCKET_WIDTH = 1 << 16


def latest_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple (e.g. offset, partition)."""
    values = [c for c in df.columns if c not in keys]
    agg = F.max_by(F.struct(*[F.col(c) for c in values]), F.struct(*[F.col(c) for c in order]))
    return df.groupBy(*keys).agg(agg.alias("_latest")).select(*keys, "_latest.*")


def _null_safe_join(left: DataFrame, right: DataFrame, cols: Sequence[str], how: str) -> DataFrame:
    cond = [left[c].eqNullSafe(right[c]) for c in cols]
    joined = left.join(right, cond, how)
    return joined.drop(*[right[c] for c in cols])


def with_previous(df: DataFrame, keys: Sequence[str], order: str, cols: Sequence[str],
                  tiebreak: Sequence[str] = (), name: str = "previous",
                  bucket_width: int = BUCKET_WIDTH) -> DataFrame:
    """Add struct column ``name`` holding ``order``, ``tiebreak`` and ``cols`` of the previous row.

    ``order`` must be an integral column (an offset, a day number).  The first row
    of each key gets null.
    """
    fields = [order, *tiebreak, *cols]
    payload = F.struct(*[F.col(c) for c in fields])
    bucket = F.floor(F.col(order) / F.lit(bucket_width))
    d = df.withColumn("_bucket", bucket)
    w = Window.partitionBy(*keys, "_bucket").orderBy(*[F.col(c) for c in (order, *tiebreak)])
    d = d.withColumn("_in_bucket", F.lag(payload).over(w))
    tails = (df.withColumn("_bucket", bucket)
               .groupBy(*keys, "_bucket").agg(F.max(payload).alias("_tail")))
    wt = Window.partitionBy(*keys).orderBy("_bucket")
    tails = tails.withColumn("_before", F.lag("_tail").over(wt)).select(*keys, "_bucket", "_before")
    out = _null_safe_join(d, tails, [*keys, "_bucket"], "left")
    return (out.withColumn(name, F.coalesce(F.col("_in_bucket"), F.col("_before")))
               .drop("_bucket", "_in_bucket", "_before"))


def written_once(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to shared storage, for rows that are read several times but should be worked out once."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def in_ranges(df: DataFrame, order: Sequence[Column | str], num_partitions: int | None = None) -> DataFrame:
    """``df`` dealt out by ranges of ``order``, numbered by the column ``_range``.

    The rows are written once: all that is computed from them then speaks of the same ranges,
    which a second run of the shuffle would cut elsewhere.
    """
    ranged = df.repartitionByRange(num_partitions, *order) if num_partitions else df.repartitionByRange(*order)
    return written_once(ranged.withColumn("_range", F.spark_partition_id()), "ranges")


def running_sum(ranged: DataFrame, keys: Sequence[str], order: Sequence[str], value: str, name: str) -> DataFrame:
    """Add the column ``name``: the sum of ``value`` over the key's rows up to and including each row.

    ``ranged`` comes from :func:`in_ranges` by ``keys`` and ``order``, which together give every row
    its own place.  Keys must not be null.
    """
    before = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (ranged.groupBy(*keys, "_range").agg(F.sum(value).alias("_sum"))
                    .select(*keys, "_range", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_start")))
    within = Window.partitionBy(*keys, "_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (ranged.withColumn("_within", F.sum(value).over(within)).join(starts, [*keys, "_range"])
                  .withColumn(name, (F.col("_start") + F.col("_within")).cast("bigint")).drop("_start", "_within"))


def next_present(ranged: DataFrame, keys: Sequence[str], order: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Fill nulls in ``cols`` with the key's next value that is not null; null if none follows.

    ``ranged``, ``keys`` and ``order`` are as in :func:`running_sum`.
    """
    place = F.struct(*order)
    firsts = ranged.groupBy(*keys, "_range").agg(
        *[F.min_by(c, F.when(F.col(c).isNotNull(), place)).alias(f"_first_{c}") for c in cols])
    # both windows run backwards, so that each row only looks at what was read already
    after = Window.partitionBy(*keys).orderBy(F.desc("_range")).rowsBetween(Window.unboundedPreceding, -1)
    later = firsts.select(*keys, "_range", *[F.last(f"_first_{c}", ignorenulls=True).over(after).alias(f"_later_{c}") for c in cols])
    within = (Window.partitionBy(*keys, "_range").orderBy(*[F.desc(c) for c in order])
                    .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    filled = ranged.withColumns({c: F.last(c, ignorenulls=True).over(within) for c in cols}).join(later, [*keys, "_range"])
    return filled.withColumns({c: F.coalesce(c, f"_later_{c}") for c in cols}).drop(*[f"_later_{c}" for c in cols])


def global_rank(df: DataFrame, order: Sequence[Column], rank_col: str = "rank",
                num_partitions: int | None = None) -> DataFrame:
    """Add a 1-based position of each row in the total order ``order``.

    ``order`` must be a total order (ties broken by the caller).
    """
    tagged = in_ranges(df, order, num_partitions)
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)  # a row for each range
    starts = (tagged.groupBy("_range").agg(F.count(F.lit(1)).alias("_rows"))
                    .select("_range", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start")))
    place = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    return (tagged.withColumn("_place", place).join(starts, "_range")
                  .withColumn(rank_col, (F.col("_start") + F.col("_place")).cast("bigint"))
                  .drop("_range", "_place", "_start"))
