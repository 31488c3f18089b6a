"""What happened to relief items over time: lots and their use, shortages, and outsized counts.

Movements of an item are taken in the order they were sent, whenever they arrived.  One item may
hold most of all movements: its rows are worked on in many ranges of that order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caseflow.operators.sequence import in_ranges, next_present, running_sum, written_once
from caseflow.operators.supply import KINDS

SENT = ["timestamp", "partition", "offset"]
INFLOWS = [kind for kind, (_, sign) in KINDS.items() if sign > 0]
OUTLIER_FACTOR = 100
_SALTS = 32


def trace_lots(moves: DataFrame) -> DataFrame:
    """Which movements used up which lot, first in, first out; one row per lot and use that share units.

    The n-th unit of an item that goes out is the n-th that came in, even if it came later.  Every
    movement covers a stretch of its item's units, from ``after`` to ``upto``.  Between two ends of
    stretches lies at most one lot and one use, so each pair is found at the nearest end ahead.
    Counts of 0 or less take no part.
    """
    counted = moves.where(F.col("quantity") > 0).withColumn("incoming", F.col("kind").isin(INFLOWS))
    keys = ["name", "incoming"]
    units = running_sum(in_ranges(counted, [*keys, *SENT]), keys, SENT, "quantity", "upto")
    message = F.struct("partition", "offset", "kind", (F.col("upto") - F.col("quantity")).alias("after"))
    ends = units.select("name", "upto", "incoming", F.when(F.col("incoming"), message).alias("lot"),
                        F.when(~F.col("incoming"), message).alias("used"))
    place = ["upto", "incoming"]
    pairs = next_present(in_ranges(ends, ["name", *place]), ["name"], place, ["lot", "used"])
    shared = F.col("upto") - F.greatest("lot.after", "used.after")
    return (pairs.where(F.col("lot").isNotNull() & F.col("used").isNotNull() & (shared > 0))
                 .select(F.col("lot.partition").alias("in_partition"), F.col("lot.offset").alias("in_offset"),
                         F.col("used.partition").alias("out_partition"), F.col("used.offset").alias("out_offset"),
                         "name", F.col("lot.kind").alias("source"), F.col("used.kind").alias("use"), shared.alias("quantity")))


def shortage_periods(signed: DataFrame) -> DataFrame:
    """When the running stock of an item was below zero, and how far; ``ended_at`` is null while it still is.

    A period belongs to the movement that began it.  Each range of an item's movements is summed up to
    the parts of periods that lie in it; only these are put together across ranges.
    """
    ranged = in_ranges(signed.select(*SENT, "name", "stock"), ["name", *SENT])
    running = running_sum(ranged, ["name"], SENT, "stock", "running")
    short, was_short = F.col("running") < 0, F.col("running") - F.col("stock") < 0
    so_far = Window.partitionBy("name", "_range").orderBy(*SENT).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = running.withColumn("begins", (short & ~was_short).cast("bigint")).withColumn("part", F.sum("begins").over(so_far))
    # a period has one first movement: plain maxima of its columns need no sorting
    began = [F.max(F.when(F.col("begins") == 1, F.col(c))).alias(c) for c in SENT]
    parts = written_once(numbered.where(short | was_short).groupBy("name", "_range", "part").agg(
        *began, F.max("begins").alias("begins"), F.min(F.when(~short, F.col("timestamp"))).alias("ended_at"),
        F.min("running").alias("lowest_stock")), "shortages")
    periods = running_sum(parts, ["name"], ["part"], "begins", "period").groupBy("name", "period").agg(
        *[F.max(c).alias(c) for c in SENT], F.min("ended_at").alias("ended_at"), F.min("lowest_stock").alias("lowest_stock"))
    return periods.select("partition", "offset", "name", F.col("timestamp").alias("started_at"), "ended_at", "lowest_stock")


def count_outliers(moves: DataFrame, factor: int = OUTLIER_FACTOR) -> DataFrame:
    """Movements whose count, without its sign, is more than ``factor`` times the median of their item.

    The median is exact, the lower of the two middle sizes of an even number.  It is read off the
    running number of movements by size, so that no task holds all sizes of an item.
    """
    sized = written_once(moves.select("partition", "offset", "name", "kind", "quantity",
                                      F.abs(F.col("quantity").cast("decimal(20,0)")).alias("size")), "sizes")
    sizes = sized.groupBy("name", "size").agg(F.count(F.lit(1)).alias("n"))
    upto = running_sum(in_ranges(sizes, ["name", "size"]), ["name"], ["size"], "n", "upto")
    totals = sizes.groupBy("name").agg(F.sum("n").alias("total"))
    typical = upto.join(totals, "name").where(F.col("upto") * 2 >= F.col("total")).groupBy("name").agg(F.min("size").alias("typical"))
    # movements of a common item meet copies of its median in many tasks
    dealt = typical.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(_SALTS - 1))))
    return (sized.withColumn("salt", F.pmod(F.hash("partition", "offset"), F.lit(_SALTS))).join(dealt, ["name", "salt"])
                 .where(F.col("size") > F.col("typical") * F.lit(factor))
                 .select("partition", "offset", "name", "kind", "quantity", F.col("typical").cast("bigint").alias("typical_size")))
