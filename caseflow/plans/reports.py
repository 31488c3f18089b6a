"""Report jobs over the landed report topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.operators import reports as rp
from caseflow.operators import report_versions, trends
from caseflow.plans.results import quarantine, upsert_result
from caseflow.session import scratch_path
from caseflow.sources.tables import REPORT_MESSAGES, read_report_messages, table_path

DECODED_COLUMNS = ["partition", "offset", *rp.NAMES, *rp.COUNTERS, "locationId", "pid", "datetime",
                   "is_province", "history_days"]
REJECT_COLUMNS = ["partition", "offset", "reason", "timestamp"]


def _reports(spark: SparkSession, data_dir: str, dedupe: bool) -> DataFrame:
    return rp.decode_reports(read_report_messages(spark, data_dir), dedupe=dedupe)


def stored_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """All decoded reports, written once for jobs that read them several times."""
    reports = rp.decode_reports(read_report_messages(spark, data_dir), dedupe=False)
    path = scratch_path(spark, "decoded", "reports")
    reports.write.parquet(path)
    return spark.read.schema(reports.schema).parquet(path)


def _provinces(spark, data_dir, dedupe=False):
    return rp.province_reports(_reports(spark, data_dir, dedupe))


def _cities(spark, data_dir, dedupe=False):
    return rp.city_reports(_reports(spark, data_dir, dedupe))


def _latest_days(spark, data_dir):
    return rp.latest_history(rp.explode_history(_provinces(spark, data_dir)))


def _counted_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """All reports with ``history_days`` and ``reason``; the history text is counted, then dropped before the
    de-duplication shuffle, which therefore moves only compact rows."""
    classified = rp.with_history_days(rp.classify_reports(read_report_messages(spark, data_dir)))
    return rp.distinct_messages(classified.drop("statisticsData"))


def decoded_reports(spark: SparkSession, data_dir: str, rejects: str | None = None) -> DataFrame:
    """Every decodable report message, typed, with its kind and history length.

    The others are written to the folder ``rejects``, with a reason.
    """
    good = quarantine(spark, "reports", _counted_reports(spark, data_dir), REJECT_COLUMNS, rejects)
    return good.select(*DECODED_COLUMNS)


def rejected_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report messages that cannot be decoded, with a reason."""
    return rp.report_rejects(read_report_messages(spark, data_dir))


def province_report_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded province reports with their history length."""
    return rp.province_reports(_counted_reports(spark, data_dir).where(F.col("reason").isNull())).select(
        "partition", "offset", "datetime", "locationId", "provinceName", "provinceShortName",
        *rp.COUNTERS, "history_days")


def city_report_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded city reports, pseudo-cities and nameless ones included."""
    return _cities(spark, data_dir, True).select(
        "partition", "offset", "datetime", "pid", "provinceShortName", "cityName", "locationId", *rp.COUNTERS)


def history_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per province report and day of its history."""
    return rp.explode_history(_provinces(spark, data_dir, True))


def latest_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest version of each province's figures for each day."""
    return _latest_days(spark, data_dir).select("locationId", "dateId", "provinceShortName", "offset",
                                                *rp.DAY_VALUES)


def province_snapshot_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.province_snapshot(_provinces(spark, data_dir)).drop("offset", "partition")


def province_snapshot(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Report 2, upserted into a snapshot table keyed by (datetime, locationId)."""
    return upsert_result(spark, "province_snapshot", province_snapshot_frame(spark, data_dir),
                         ["datetime", "locationId"], target)


def city_snapshot(spark: SparkSession, data_dir: str, province: str = rp.DEFAULT_PROVINCE,
                  target: str | None = None) -> DataFrame:
    """Report 5 for one province, upserted into a city snapshot table."""
    snap = rp.city_snapshot(_cities(spark, data_dir), province).select(
        "datetime", "provinceShortName", "cityName", "locationId", *rp.COUNTERS)
    return upsert_result(spark, "city_snapshot", snap, ["datetime", "provinceShortName", "cityName"], target)


def city_snapshot_all(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """The city snapshot of every province, upserted into a city snapshot table."""
    snap = rp.city_snapshot_all(_cities(spark, data_dir)).drop("offset", "partition")
    return upsert_result(spark, "city_snapshot_all", snap, ["datetime", "provinceShortName", "cityName"], target)


def national_summary(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Report 1 from the newest province reports, upserted into a summary table."""
    summary = rp.national_summary(rp.province_snapshot(_provinces(spark, data_dir)))
    return upsert_result(spark, "national_summary", summary, ["datetime"], target)


def national_summary_cumulative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report 1 summing every province message, repeats included."""
    return rp.national_summary(_provinces(spark, data_dir, True))


def national_trend(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Report 3 from the newest version of every history day, upserted into a trend table."""
    return upsert_result(spark, "national_trend", rp.national_trend(_latest_days(spark, data_dir)),
                         ["dateId"], target)


def _imported(spark, data_dir, marker):
    return rp.imported_cities(rp.city_snapshot_all(_cities(spark, data_dir)), marker)


def imported_case_cities(spark: SparkSession, data_dir: str, marker: str = rp.IMPORTED_MARKER) -> DataFrame:
    """Newest reports of pseudo-cities of imported cases."""
    return _imported(spark, data_dir, marker).drop("offset", "partition")


def imported_totals(spark: SparkSession, data_dir: str, marker: str = rp.IMPORTED_MARKER) -> DataFrame:
    """Imported confirmed cases per crawl date and province."""
    return rp.imported_totals(_imported(spark, data_dir, marker))


def imported_ranking(spark: SparkSession, data_dir: str, marker: str = rp.IMPORTED_MARKER,
                     target: str | None = None) -> DataFrame:
    """Report 4, upserted into a ranking table and returned in rank order."""
    ranking = rp.imported_ranking(rp.imported_totals(_imported(spark, data_dir, marker)))
    table = upsert_result(spark, "imported_ranking", ranking, ["datetime", "provinceShortName", "pid"], target)
    return table.orderBy("rank")


def province_totals_from_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confirmed cases per crawl date and province from the newest city reports."""
    return rp.province_totals_from_cities(rp.city_snapshot_all(_cities(spark, data_dir)))


def province_city_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest province counts against the sum of their newest city reports."""
    reports = _reports(spark, data_dir, False)
    snap = rp.province_snapshot(rp.province_reports(reports))
    cities = rp.city_snapshot_all(rp.city_reports(reports))
    return rp.province_city_reconciliation(snap, cities)


def counter_identity_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest province snapshots whose current count breaks the counter identity."""
    return rp.counter_identity_violations(rp.province_snapshot(_provinces(spark, data_dir)))


def history_increment_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """History days whose cumulative count disagrees with the previous day plus increment."""
    return rp.history_increment_breaks(_latest_days(spark, data_dir))


def same_day_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Provinces revised within one crawl date, and whether a revision lowered them."""
    return rp.same_day_revisions(_provinces(spark, data_dir, True))


def crawl_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Province reports that differ from the province's previous report."""
    return rp.crawl_change_feed(_provinces(spark, data_dir))


def top_provinces_by_daily_increase(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Per history day, the provinces with most new confirmed cases."""
    return rp.top_provinces_by_daily_increase(_latest_days(spark, data_dir), k)


def province_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest crawl date, message and report count per province."""
    return rp.province_freshness(_provinces(spark, data_dir, True))


def imported_share_by_province(spark: SparkSession, data_dir: str, marker: str = rp.IMPORTED_MARKER) -> DataFrame:
    """Imported confirmed cases as a share of each province's newest confirmed count, per crawl date."""
    reports = _reports(spark, data_dir, False)
    snap = rp.province_snapshot(rp.province_reports(reports))
    totals = rp.imported_totals(rp.imported_cities(rp.city_snapshot_all(rp.city_reports(reports)), marker))
    return rp.imported_share(snap, totals)


def province_weekly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly new cases of each province for every day, and their growth over the week before."""
    return trends.weekly_growth(_latest_days(spark, data_dir))


def province_case_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """New cases expected in the week after every day of each province's history."""
    return trends.case_forecast(_latest_days(spark, data_dir))


def missing_province_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Provinces without a report on a crawl date, with their last known count."""
    return trends.missing_reports(rp.province_snapshot(_provinces(spark, data_dir)))


def write_board(spark: SparkSession, data_dir: str, root: str | None = None, province: str = rp.DEFAULT_PROVINCE) -> dict[str, DataFrame]:
    """Upsert all five reports into tables below the folder ``root``, from messages that are decoded once."""
    reports = stored_reports(spark, data_dir)
    provinces, cities = rp.province_reports(reports), rp.city_reports(reports)
    snapshot, city_rows = rp.province_snapshot(provinces), rp.city_snapshot_all(cities)
    board = {
        "national_summary": (rp.national_summary(snapshot), ["datetime"]),
        "province_snapshot": (snapshot.drop(*rp.LATEST), ["datetime", "locationId"]),
        "national_trend": (rp.national_trend(rp.latest_history(rp.explode_history(provinces))), ["dateId"]),
        "imported_ranking": (rp.imported_ranking(rp.imported_totals(rp.imported_cities(city_rows))),
                             ["datetime", "provinceShortName", "pid"]),
        "city_snapshot": (rp.city_snapshot(cities, province).select("datetime", "provinceShortName", "cityName", "locationId", *rp.COUNTERS),
                          ["datetime", "provinceShortName", "cityName"]),
    }
    return {name: upsert_result(spark, name, rows, keys, root and f"{root}/{name}") for name, (rows, keys) in board.items()}


def history_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """History days whose figures changed between two successive reports of a province."""
    return report_versions.history_revisions(_provinces(spark, data_dir))


def national_trend_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """The national figures of every day as each crawl date knew them."""
    return report_versions.trend_as_known(stored_reports(spark, data_dir).where("is_province"))


def compact_topic(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write the report messages that current reports still need as the topic of the data folder ``target``."""
    target = target or scratch_path(spark, "compacted")
    needed = report_versions.needed_messages(stored_reports(spark, data_dir))
    path = table_path(target, REPORT_MESSAGES)
    report_versions.only_messages(read_report_messages(spark, data_dir), needed).write.parquet(path)
    return read_report_messages(spark, target).select("partition", "offset", "key", "value", "topic", "timestamp")
