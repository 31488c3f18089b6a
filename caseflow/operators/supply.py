"""Relief-supply movements: decoding, signed ledger columns and running totals.

A movement message is ``{"name": ..., "from": kind, "count": n}``.  Inflows add
to stock, outflows are stored negative, and demand reduces stock; stock may go
below zero.  Totals are 64-bit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caseflow.functions.dates import local_date
from caseflow.functions.json import (compute_once, object_from_array, parse_object_array, utf8_text, variant_integer,
                                     variant_string, variant_type)

# Kinds of movement, as they appear in the "from" member, with ledger column and sign:
# purchased, allocated, donated (inflows); consumed, demanded (outflows).
KINDS = {
    "采购": ("purchased", 1),
    "下拨": ("allocated", 1),
    "捐赠": ("donated", 1),
    "消耗": ("consumed", -1),
    "需求": ("demanded", -1),
}
LEDGER_COLUMNS = ["purchased", "allocated", "donated", "consumed", "demanded"]
TOTAL_COLUMNS = LEDGER_COLUMNS + ["stock"]

_MOVEMENT = T.StructType([
    T.StructField("name", T.VariantType()),
    T.StructField("from", T.VariantType()),
    T.StructField("count", T.VariantType()),
])


def classify_supply(envelope: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Every message with ``name``, ``kind``, ``quantity`` and ``reason`` (null when valid).

    The reason is the first failing test: ``null_value``, ``not_json`` (also
    invalid UTF-8 or not an object), ``missing_name`` (absent or not a string),
    ``unknown_kind``, ``missing_count`` (absent or null), ``bad_count``.  ``keep`` names further columns
    of the envelope to keep.
    """
    base = dict.fromkeys(["topic", "partition", "offset", "timestamp", "value", *keep])
    parsed = envelope.select(*base, parse_object_array(utf8_text(F.col("value")), _MOVEMENT).alias("_arr"))
    parsed = parsed.select(*base, object_from_array(F.col("_arr")).alias("_rec"))
    rec = F.col("_rec")
    count = rec["count"]
    # columns of their own, so that the reason does not read the fields from JSON values again
    fields = parsed.select(
        "topic", "partition", "offset", "timestamp", *keep,
        F.col("value").isNull().alias("_no_value"), rec.isNull().alias("_no_object"),
        variant_string(rec["name"]).alias("name"), variant_string(rec["from"]).alias("kind"),
        variant_integer(count).alias("quantity"), (count.isNull() | (variant_type(count) == "VOID")).alias("_no_count"))
    known = F.coalesce(F.col("kind").isin(*KINDS), F.lit(False))
    reason = (F.when(F.col("_no_value"), "null_value")
               .when(F.col("_no_object"), "not_json")
               .when(F.col("name").isNull(), "missing_name")
               .when(~known, "unknown_kind")
               .when(F.col("_no_count"), "missing_count")
               .when(F.col("quantity").isNull(), "bad_count"))
    return compute_once(fields.select("topic", "partition", "offset", "timestamp", *keep, "name", "kind", "quantity", reason.alias("reason")))


def distinct_messages(df: DataFrame) -> DataFrame:
    """Drop exact re-landed copies: one row per (topic, partition, offset)."""
    return df.dropDuplicates(["topic", "partition", "offset"])


def decode_supply(envelope: DataFrame, dedupe: bool = True) -> DataFrame:
    """Valid movements: partition, offset, timestamp, name, kind, quantity."""
    c = classify_supply(envelope)
    c = distinct_messages(c) if dedupe else c
    return c.where(F.col("reason").isNull()).drop("reason")


def supply_rejects(envelope: DataFrame, dedupe: bool = True) -> DataFrame:
    """Invalid movements with the first failing reason."""
    c = classify_supply(envelope)
    c = distinct_messages(c) if dedupe else c
    return c.where(F.col("reason").isNotNull()).select("partition", "offset", "reason", "timestamp")


def signed_movements(moves: DataFrame) -> DataFrame:
    """Signed quantity in its kind's column and in ``stock``, 0 in the other four."""
    cols = []
    for kind, (col, sign) in KINDS.items():
        cols.append(F.when(F.col("kind") == kind, F.col("quantity") * F.lit(sign))
                     .otherwise(F.lit(0)).cast("bigint").alias(col))
    signed = moves.select(*[c for c in moves.columns if c not in ("kind", "quantity")], *cols)
    return signed.withColumn("stock", sum((F.col(c) for c in LEDGER_COLUMNS), F.lit(0)).cast("bigint"))


def supply_ledger(signed: DataFrame, keys: tuple[str, ...] = ("name",)) -> DataFrame:
    """Six totals per item (a map-side partial sum, so a hot item is pre-reduced)."""
    return signed.groupBy(*keys).agg(*[F.sum(c).cast("bigint").alias(c) for c in TOTAL_COLUMNS])


def supply_shortages(ledger: DataFrame) -> DataFrame:
    """Items whose stock is below zero, with inflow and outflow totals."""
    return (ledger.where(F.col("stock") < 0)
                  .select("name",
                          (F.col("purchased") + F.col("allocated") + F.col("donated")).alias("inflow"),
                          (F.col("consumed") + F.col("demanded")).alias("outflow"),
                          "stock"))


def supply_daily_ledger(signed: DataFrame) -> DataFrame:
    """Per item and UTC+8 day: the day's six totals and the stock to date.

    The running sum runs over one item's days, a group bounded by the calendar.
    """
    daily = supply_ledger(signed.withColumn("day", local_date(F.col("timestamp"))), ("name", "day"))
    w = Window.partitionBy("name").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn("stock_to_date", F.sum("stock").over(w).cast("bigint"))


def supply_item_activity(moves: DataFrame) -> DataFrame:
    """Per item: number of valid movements and first and last send time."""
    return moves.groupBy("name").agg(
        F.count(F.lit(1)).alias("n_movements"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
    )
