"""Jobs over topic positions and the saved-offsets table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.operators import offsets as off
from caseflow.operators import report_versions
from caseflow.operators import reports as rp
from caseflow.plans import reports, supply
from caseflow.session import scratch_path
from caseflow.sources.keyed_table import KeyedTable
from caseflow.sources.tables import (OFFSETS, SUPPLY_TOPIC, read_offsets, read_report_messages,
                                     read_supply_messages)

LEDGER_GROUP = "supply-ledger"
REPORT_GROUP = "report-board"


def _both_topics(spark, data_dir):
    cols = ["key", "value", "topic", "partition", "offset", "timestamp"]
    return read_report_messages(spark, data_dir).select(*cols).unionByName(
        read_supply_messages(spark, data_dir).select(*cols))


def topic_offset_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """First offset, next offset and distinct count per topic partition."""
    return off.offset_ranges(_both_topics(spark, data_dir))


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of missing offsets inside each topic partition."""
    return off.offset_gaps(_both_topics(spark, data_dir))


def commit_supply_offsets(spark: SparkSession, data_dir: str, group: str = LEDGER_GROUP,
                          target: str | None = None, ledger: str | None = None) -> DataFrame:
    """The offsets table ``target`` after saving the ledger group's next offset for every supply partition.

    The table ``ledger`` is written first: if that fails, the saved offsets stay as they were.
    """
    supply.ledger(spark, data_dir, ledger)
    table = _offsets_table(spark, data_dir, "supply_offsets", target)
    table.upsert(off.next_offsets(read_supply_messages(spark, data_dir), group))
    return table.read()


def report_offset_commits(spark: SparkSession, data_dir: str, group: str = REPORT_GROUP,
                          target: str | None = None, board: str | None = None) -> DataFrame:
    """The offsets table ``target`` after saving the report group's next offset for every report partition.

    The five reports are written first, below the folder ``board``: if one fails, the saved offsets stay as they were.
    """
    reports.write_board(spark, data_dir, board)
    table = _offsets_table(spark, data_dir, "report_offsets", target)
    table.upsert(off.next_offsets(read_report_messages(spark, data_dir), group))
    return table.read()


def _offsets_table(spark: SparkSession, data_dir: str, name: str, target: str | None) -> KeyedTable:
    """The keyed table of saved offsets; a new one begins with the landed offsets."""
    table = KeyedTable(spark, target or scratch_path(spark, "tables", name), off.OFFSET_KEYS, OFFSETS)
    if not table.current_version():
        table.replace(read_offsets(spark, data_dir))
    return table


def report_catch_up(spark: SparkSession, data_dir: str, group: str = REPORT_GROUP,
                    target: str | None = None, offsets: str | None = None) -> DataFrame:
    """Bring the province snapshot from the group's saved offsets up to date; returns what changed.

    The snapshot table ``target`` is kept by crawl date, and only dates with changes are written.  The
    group's next offsets are saved after that, so a run that breaks off is simply repeated.
    """
    saved = _offsets_table(spark, data_dir, "catch_up_offsets", offsets)
    messages = read_report_messages(spark, data_dir)
    upto = off.next_offsets(messages, group)
    provinces = rp.province_reports(reports.stored_reports(spark, data_dir))
    versions = report_versions.snapshot_versions(provinces, saved.read().where(F.col("groupid") == group))
    path = scratch_path(spark, "snapshot_versions")
    versions.write.parquet(path)
    versions = spark.read.schema(versions.schema).parquet(path)

    columns = ["datetime", "locationId", *report_versions.SNAPSHOT_VALUES]
    before = versions.where(F.col("saved").isNotNull()).select("datetime", "locationId", "saved.*")
    table = KeyedTable(spark, target or scratch_path(spark, "tables", "caught_up_snapshot"), ["datetime", "locationId"],
                       before.schema, F.col("datetime"))
    if not table.current_version():
        table.replace(before)
    changes = report_versions.snapshot_changes(versions)
    table.upsert(changes.select(*columns))
    saved.upsert(upto)
    return changes


def saved_offsets_for_group(spark: SparkSession, data_dir: str, group: str = LEDGER_GROUP,
                            topic: str = SUPPLY_TOPIC) -> DataFrame:
    """A group's saved positions for one topic."""
    return off.saved_offsets(read_offsets(spark, data_dir), group, topic)


def unconsumed_supply_messages(spark: SparkSession, data_dir: str, group: str = LEDGER_GROUP) -> DataFrame:
    """Supply messages at or after the group's saved offsets, one row per message."""
    saved = off.saved_offsets(read_offsets(spark, data_dir), group, SUPPLY_TOPIC)
    rest = off.resume_from_offsets(read_supply_messages(spark, data_dir), saved)
    return rest.dropDuplicates(["partition", "offset"]).select("partition", "offset", "key", "value", "timestamp")


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each group is behind the end of each partition of its topic."""
    return off.consumer_lag(read_offsets(spark, data_dir), _both_topics(spark, data_dir))


def message_partition_routes(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Partition route of every report message by key remainder."""
    return off.partition_routes(read_report_messages(spark, data_dir), n)


def relanded_duplicate_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Message rows landed more than once under the same topic, partition and offset."""
    return off.relanded_duplicates(_both_topics(spark, data_dir))
