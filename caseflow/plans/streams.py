"""Stream jobs run to completion over a landed topic, returning the tables they keep.

Each call reads the topic as a stream (``availableNow``: every message landed
so far, in as many micro-batches as the source yields), keeps its tables below
``spark.checkpoint.dir`` and returns them.  Running the same job again on the
same ``root`` resumes from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.operators import reports as rp
from caseflow.operators.ingest import MESSAGE_COLUMNS
from caseflow.session import scratch_path
from caseflow.sources.tables import PAGES, read_messages, read_responses, stream_files, table_path
from caseflow.streaming.crawl_job import CrawlTopic, start_crawl_job
from caseflow.streaming.report_job import ALL_REPORTS, ReportTables, start_report_job
from caseflow.streaming.supply_job import LedgerTables, start_ledger_job

AVAILABLE_NOW = {"availableNow": True}


def run_report_job(spark: SparkSession, source: str, root: str, reports=ALL_REPORTS,
                   console: bool = False, max_files_per_trigger: int | None = None, output_mode: str = "complete") -> ReportTables:
    """Run the report job over everything landed at ``source`` and wait for it."""
    tables = ReportTables(spark, f"{root}/tables")
    stream = read_messages(spark, source, max_files_per_trigger=max_files_per_trigger)
    q = start_report_job(spark, stream, tables, f"{root}/checkpoint", reports, AVAILABLE_NOW, console,
                         output_mode=output_mode)
    q.awaitTermination()
    return tables


def run_ledger_job(spark: SparkSession, source: str, root: str,
                   max_files_per_trigger: int | None = None) -> LedgerTables:
    """Run the ledger job over everything landed at ``source`` and wait for both queries."""
    tables = LedgerTables(spark, f"{root}/tables")
    stream = read_messages(spark, source, max_files_per_trigger=max_files_per_trigger)
    for q in start_ledger_job(spark, stream, tables, f"{root}/checkpoint", trigger=AVAILABLE_NOW):
        q.awaitTermination()
    return tables


def run_crawl_job(spark: SparkSession, pages: str, responses: DataFrame, root: str, n: int = 3,
                  max_files_per_trigger: int | None = None) -> CrawlTopic:
    """Publish every page landed at ``pages`` and wait for it."""
    topic = CrawlTopic(spark, f"{root}/topics")
    stream = stream_files(spark, pages, PAGES, max_files_per_trigger)
    start_crawl_job(stream, responses, topic, f"{root}/checkpoint", n, AVAILABLE_NOW).awaitTermination()
    return topic


def _root(spark, name):
    return scratch_path(spark, "streams", name)


def report_stream_to_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole report job; returns the row count of every table it keeps."""
    tables = run_report_job(spark, table_path(data_dir, "report_messages"), _root(spark, "reports"))
    counts = [tables.read(n).select(F.lit(n).alias("table"), F.count(F.lit(1)).alias("rows"))
              for n in sorted(tables.tables)]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def province_snapshot_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The province snapshot table kept from the report stream."""
    tables = run_report_job(spark, table_path(data_dir, "report_messages"), _root(spark, "province_snapshot"),
                            {"province"})
    return tables.read("province_snapshot").drop(*rp.LATEST)


def national_summary_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The national summary table kept from the report stream."""
    tables = run_report_job(spark, table_path(data_dir, "report_messages"), _root(spark, "national_summary"),
                            {"province", "summary"})
    return tables.read("national_summary")


def national_trend_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The national trend table kept from the report stream."""
    tables = run_report_job(spark, table_path(data_dir, "report_messages"), _root(spark, "national_trend"),
                            {"history", "trend"})
    return tables.read("national_trend")


def imported_ranking_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The imported-case ranking kept from the report stream, in rank order."""
    tables = run_report_job(spark, table_path(data_dir, "report_messages"), _root(spark, "imported_ranking"),
                            {"city", "imported", "ranking"})
    return tables.read("imported_ranking").orderBy("rank")


def print_reports_console(spark: SparkSession, data_dir: str, output_mode: str = "complete") -> DataFrame:
    """Run the report job printing every report untruncated after each batch; returns the summary.

    ``output_mode`` may restrict what is printed to rows that the batch changed (``update``) or added (``append``).
    """
    tables = run_report_job(spark, table_path(data_dir, "report_messages"), _root(spark, "console"), console=True,
                            output_mode=output_mode)
    return tables.read("national_summary")


def supply_stream_to_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole ledger job over the supply stream; returns the ledger table."""
    tables = run_ledger_job(spark, table_path(data_dir, "supply_messages"), _root(spark, "ledger"))
    return tables.totals()


def crawl_stream_to_report_topic(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Whole crawl job over the stream of landed pages; returns the messages on the topic."""
    topic = run_crawl_job(spark, table_path(data_dir, "feed_pages"), read_responses(spark, data_dir), _root(spark, "crawl"), n)
    return topic.messages.read().select(*MESSAGE_COLUMNS)
