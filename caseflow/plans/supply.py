"""Supply-ledger jobs over the landed supply topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caseflow.operators import offsets as off
from caseflow.operators import supply as sp
from caseflow.operators import supply_checks, supply_history
from caseflow.plans.results import quarantine, upsert_result
from caseflow.sources.tables import SUPPLY_TOPIC, read_offsets, read_supply_messages

LEDGER_GROUP = "supply-ledger"


def decoded_movements(spark: SparkSession, data_dir: str, rejects: str | None = None) -> DataFrame:
    """Valid movements: partition, offset, name, kind, quantity.

    Invalid messages are written to the folder ``rejects``, with a reason.
    """
    classified = sp.distinct_messages(sp.classify_supply(read_supply_messages(spark, data_dir)))
    good = quarantine(spark, "movements", classified, ["partition", "offset", "reason", "timestamp"], rejects)
    return good.select("partition", "offset", "name", "kind", "quantity")


def rejected_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invalid supply messages with the first failing reason."""
    return sp.supply_rejects(read_supply_messages(spark, data_dir))


def signed_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signed ledger columns of every valid movement."""
    moves = sp.decode_supply(read_supply_messages(spark, data_dir))
    return sp.signed_movements(moves).select("partition", "offset", "name", *sp.TOTAL_COLUMNS)


def ledger(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """The item ledger over the whole topic, upserted into a ledger table keyed by name."""
    signed = sp.signed_movements(sp.decode_supply(read_supply_messages(spark, data_dir)))
    return upsert_result(spark, "supply_ledger", sp.supply_ledger(signed), ["name"], target)


def ledger_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """The item ledger as a frame (no table written)."""
    signed = sp.signed_movements(sp.decode_supply(read_supply_messages(spark, data_dir)))
    return sp.supply_ledger(signed)


def shortages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items whose stock is below zero."""
    return sp.supply_shortages(ledger_frame(spark, data_dir))


def daily_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily movements and stock to date per item (UTC+8 days)."""
    signed = sp.signed_movements(sp.decode_supply(read_supply_messages(spark, data_dir)))
    return sp.supply_daily_ledger(signed)


def item_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item: number of valid movements, first and last send time."""
    return sp.supply_item_activity(sp.decode_supply(read_supply_messages(spark, data_dir)))


def ledger_after_saved_offsets(spark: SparkSession, data_dir: str, group: str = LEDGER_GROUP) -> DataFrame:
    """Ledger of the movements a restarted group still has to apply."""
    saved = off.saved_offsets(read_offsets(spark, data_dir), group, SUPPLY_TOPIC)
    rest = off.resume_from_offsets(read_supply_messages(spark, data_dir), saved)
    return sp.supply_ledger(sp.signed_movements(sp.decode_supply(rest)))


def retry_suspects(spark: SparkSession, data_dir: str, seconds: int = supply_checks.RETRY_SECONDS) -> DataFrame:
    """Movements that the ledger probably counts twice, because the producer sent them again."""
    return supply_checks.retry_suspects(read_supply_messages(spark, data_dir), seconds)


def item_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relief items whose ledger is split over several spellings of their name."""
    return supply_checks.item_spellings(sp.signed_movements(sp.decode_supply(read_supply_messages(spark, data_dir))))


def ledger_by_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger totals per item and topic partition."""
    signed = sp.signed_movements(sp.decode_supply(read_supply_messages(spark, data_dir)))
    return sp.supply_ledger(signed, ("partition", "name"))


def lot_tracing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every purchased, allocated or donated lot with the movements that used it."""
    return supply_history.trace_lots(sp.decode_supply(read_supply_messages(spark, data_dir)))


def shortage_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each relief item ran out, for how long and how deep."""
    return supply_history.shortage_periods(sp.signed_movements(sp.decode_supply(read_supply_messages(spark, data_dir))))


def count_outliers(spark: SparkSession, data_dir: str, factor: int = supply_history.OUTLIER_FACTOR) -> DataFrame:
    """Movements whose count is far too large for their item."""
    return supply_history.count_outliers(sp.decode_supply(read_supply_messages(spark, data_dir)), factor)
