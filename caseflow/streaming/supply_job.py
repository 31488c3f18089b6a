"""The ledger job: keep per-item totals current from the supply topic.

Two streaming queries share the source:

* the ledger query drops re-landed copies by the intervals of offsets seen so far, signs each valid
  movement and adds a batch's sums per item to the ledger table.  Each item keeps its totals before
  its last batch, so a replayed batch is added to those and changes nothing.  Offsets and
  intervals are checkpointed together: a restart neither loses nor double counts a movement;
* the audit query quarantines invalid messages and records, after every batch,
  each partition's next offset.  Recovery never reads this record: the
  checkpoint is the source of truth.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caseflow.operators import offsets as off
from caseflow.operators import supply as sp
from caseflow.sources.keyed_table import KeyedTable
from caseflow.sources.tables import OFFSETS
from caseflow.streaming.seen_offsets import first_seen
from caseflow.streaming.tables import semi_join

_TOTALS = [T.StructField(c, T.LongType()) for c in sp.TOTAL_COLUMNS]
#: Totals of an item after its last ``batch`` of movements, and ``before`` it.
LEDGER_SCHEMA = T.StructType([T.StructField("name", T.StringType()), *_TOTALS, T.StructField("batch", T.LongType()),
                              T.StructField("before", T.StructType(_TOTALS))])
REJECT_SCHEMA = T.StructType([
    T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()),
    T.StructField("reason", T.StringType()), T.StructField("timestamp", T.TimestampType()),
])


class LedgerTables:
    def __init__(self, spark: SparkSession, root: str):
        root = root.rstrip("/")
        self.ledger = KeyedTable(spark, f"{root}/supply_ledger", ["name"], LEDGER_SCHEMA)
        self.rejects = KeyedTable(spark, f"{root}/supply_rejects", ["partition", "offset"], REJECT_SCHEMA)
        self.offsets = KeyedTable(spark, f"{root}/offsets", off.OFFSET_KEYS, OFFSETS)

    def totals(self) -> DataFrame:
        """The ledger: six totals per item."""
        return self.ledger.read().select("name", *sp.TOTAL_COLUMNS)


def new_movements(stream: DataFrame) -> DataFrame:
    """Valid movements of a stream, copies of a message once; invalid ones leave no gap among the offsets seen."""
    return first_seen(sp.classify_supply(stream)).where(F.col("reason").isNull()).drop("reason")


def add_to_ledger(table: KeyedTable, moves: DataFrame, batch_id: int) -> None:
    """Add a batch's movements to the totals of their items; the same batch again replaces what it added."""
    sums = sp.supply_ledger(sp.signed_movements(moves)).persist()  # the steps below read it several times
    try:
        known = semi_join(table.read(), sums.select("name"), ["name"]).select(
            "name", F.when(F.col("batch") == batch_id, F.col("before")).otherwise(F.struct(*sp.TOTAL_COLUMNS)).alias("known"))
        before = [F.coalesce(F.col("known")[c], F.lit(0)).alias(c) for c in sp.TOTAL_COLUMNS]
        table.upsert(sums.join(known, "name", "left").select(
            "name", *[(F.col(c) + b).alias(c) for c, b in zip(sp.TOTAL_COLUMNS, before)],
            F.lit(batch_id).cast("long").alias("batch"), F.struct(*before).alias("before")))
    finally:
        sums.unpersist()


class AuditWriter:
    def __init__(self, tables: LedgerTables, group: str):
        self.t = tables
        self.group = group

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.t.rejects.upsert(sp.supply_rejects(batch, dedupe=True))
        seen = off.next_offsets(batch, self.group)
        prior = semi_join(self.t.offsets.read(), seen.select(*off.OFFSET_KEYS), off.OFFSET_KEYS)
        self.t.offsets.upsert(seen.unionByName(prior).groupBy(*off.OFFSET_KEYS).agg(F.max("offset").alias("offset")))


def start_ledger_job(spark: SparkSession, stream: DataFrame, tables: LedgerTables, checkpoint: str,
                     group: str = "supply-ledger", trigger: dict | None = None):
    """Start both queries; returns (ledger query, audit query)."""
    trig = trigger or {"processingTime": "5 seconds"}
    ledger_q = (new_movements(stream).writeStream.foreachBatch(lambda moves, batch: add_to_ledger(tables.ledger, moves, batch))
                .option("checkpointLocation", f"{checkpoint}/ledger").trigger(**trig).start())
    audit_q = (stream.writeStream.foreachBatch(AuditWriter(tables, group))
               .option("checkpointLocation", f"{checkpoint}/audit").trigger(**trig).start())
    return ledger_q, audit_q
