"""Regional reports: decoding, province/city split, daily histories and the five reports.

Reports are snapshots: a later message for the same key replaces the earlier
one.  "Latest" always means the report with the highest offset (then the
higher partition number, only to make ties deterministic); a key's reports
share one partition because a province and its cities share a message key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caseflow.functions.json import (array_elements, array_from_parse, compute_once, counter, id_or_zero, object_from_array,
                                     parse_array, parse_object, parse_object_array, utf8_text)
from caseflow.operators.sequence import global_rank, latest_by_key, with_previous

COUNTERS = ["currentConfirmedCount", "confirmedCount", "suspectedCount", "curedCount", "deadCount"]
NAMES = ["provinceName", "provinceShortName", "cityName"]
DAY_VALUES = ["confirmedCount", "confirmedIncr", "currentConfirmedCount", "currentConfirmedIncr",
              "curedCount", "curedIncr", "suspectedCount", "suspectedCountIncr", "deadCount", "deadIncr"]
LATEST = ["offset", "partition"]

IMPORTED_MARKER = "境外输入"  # "imported from abroad": pseudo-cities of imported cases
DEFAULT_PROVINCE = "岚川"

_STR = T.StringType()
_REPORT = T.StructType([T.StructField(n, _STR) for n in
                        NAMES + COUNTERS + ["locationId", "pid", "statisticsData", "datetime"]])
_DAY = T.StructType([T.StructField(n, _STR) for n in ["dateId", *DAY_VALUES]])


def with_array(df: DataFrame, text: str, element: T.DataType, out: str) -> DataFrame:
    """Add column ``out``: the JSON array held by column ``text`` (null unless exactly one array).

    The text is parsed once per row.  Only an array in which some element is no object is parsed again,
    element by element: that one is null, and the others are as they should be.
    """
    value = F.col(text)
    staged = compute_once(df.withColumn("_w", parse_array(value, element)))
    found = array_from_parse(F.col("_w"), element)
    if isinstance(element, T.StructType):
        marked = T.StructType([*element.fields, T.StructField("_end", T.StringType())])
        found = F.coalesce(found, F.transform(array_elements(value), lambda e: parse_object(e, marked)))
    return staged.withColumn(out, found).drop("_w")


def classify_reports(envelope: DataFrame) -> DataFrame:
    """Every message with its decoded fields and ``reason`` (null when it decoded).

    ``statisticsData`` keeps the history as JSON text, whether it came as a
    nested array or as a string holding one.
    """
    value = F.col("value")
    base = ["topic", "partition", "offset", "timestamp", "value"]
    parsed = envelope.select(*base, parse_object_array(utf8_text(value), _REPORT).alias("_arr"))
    parsed = parsed.select(*base, object_from_array(F.col("_arr")).alias("_rec"))
    rec = F.col("_rec")
    reason = (F.when(value.isNull(), "null_value")
               .when(F.octet_length(value) == 0, "empty_value")
               .when(rec.isNull(), "not_json"))
    cols = [rec[n].alias(n) for n in NAMES]
    cols += [counter(rec[c]).alias(c) for c in COUNTERS]
    cols += [id_or_zero(rec["locationId"]).alias("locationId"), id_or_zero(rec["pid"]).alias("pid"),
             rec["datetime"].alias("datetime"), rec["statisticsData"].alias("statisticsData"),
             rec["statisticsData"].isNotNull().alias("is_province")]
    return compute_once(parsed.select("topic", "partition", "offset", "timestamp", *cols, reason.alias("reason")))


def distinct_messages(df: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset): re-landed copies count once."""
    return df.dropDuplicates(["topic", "partition", "offset"])


def decode_reports(envelope: DataFrame, dedupe: bool = True) -> DataFrame:
    """Decoded reports (undecodable messages dropped; see :func:`report_rejects`)."""
    c = classify_reports(envelope)
    c = distinct_messages(c) if dedupe else c
    return c.where(F.col("reason").isNull()).drop("reason")


def report_rejects(envelope: DataFrame, dedupe: bool = True) -> DataFrame:
    c = classify_reports(envelope)
    c = distinct_messages(c) if dedupe else c
    return c.where(F.col("reason").isNotNull()).select("partition", "offset", "reason", "timestamp")


def with_history_days(reports: DataFrame) -> DataFrame:
    """Add ``history_days``: element count when the history text is one JSON array, else null."""
    staged = with_array(reports, "statisticsData", _STR, "_days")
    return staged.withColumn("history_days", F.when(F.col("is_province"), F.size("_days").cast("int"))).drop("_days")


def province_reports(reports: DataFrame) -> DataFrame:
    """Reports that carry a history member, whatever it holds."""
    return reports.where(F.col("is_province"))


def city_reports(reports: DataFrame) -> DataFrame:
    """The exact complement of :func:`province_reports`."""
    return reports.where(~F.col("is_province"))


def explode_history(provinces: DataFrame, keep: Sequence[str] = (), place: str | None = None) -> DataFrame:
    """One row per province report and day of its history.

    Days take ``locationId``, ``provinceShortName`` and the columns named by ``keep`` from their report;
    ``place`` may name a column for the day's place in the history.
    """
    own = ["partition", "offset", "locationId", "provinceShortName", *keep]
    staged = with_array(provinces.select(*own, "statisticsData"), "statisticsData", _DAY, "_days")
    exploded = staged.select(*own, F.posexplode("_days").alias("_place", "d"))
    return exploded.select(*own, F.col("d.dateId").alias("dateId"),
                           *[counter(F.col("d")[v]).alias(v) for v in DAY_VALUES],
                           *([F.col("_place").alias(place)] if place else []))


def latest_history(days: DataFrame) -> DataFrame:
    """Per (locationId, dateId), the day from the newest report holding it."""
    return latest_by_key(days, ["locationId", "dateId"], LATEST)


def province_snapshot(provinces: DataFrame) -> DataFrame:
    """Report 2: newest counters per (datetime, locationId)."""
    slim = provinces.select("datetime", "locationId", "provinceShortName", *COUNTERS, *LATEST)
    return latest_by_key(slim, ["datetime", "locationId"], LATEST)


def city_snapshot_all(cities: DataFrame) -> DataFrame:
    """Newest counters per (datetime, provinceShortName, cityName), pseudo-cities included."""
    slim = (cities.where(F.col("cityName").isNotNull())
                  .select("datetime", "provinceShortName", "cityName", "pid", "locationId", *COUNTERS, *LATEST))
    return latest_by_key(slim, ["datetime", "provinceShortName", "cityName"], LATEST)


def city_snapshot(cities: DataFrame, province: str = DEFAULT_PROVINCE) -> DataFrame:
    """Report 5: the cities of one province, matched exactly by short name."""
    return city_snapshot_all(cities.where(F.col("provinceShortName") == F.lit(province)))


def _sums(cols: Sequence[str]) -> list[Column]:
    return [F.sum(c).cast("bigint").alias(c) for c in cols]


def national_summary(snapshot: DataFrame) -> DataFrame:
    """Report 1: the five counters summed per crawl date over a province snapshot."""
    return snapshot.groupBy("datetime").agg(*_sums(COUNTERS))


def national_trend(latest_days: DataFrame) -> DataFrame:
    """Report 3: per day, national sums over the newest version of each province's day."""
    return latest_days.groupBy("dateId").agg(*_sums(
        ["confirmedIncr", "confirmedCount", "suspectedCountIncr", "suspectedCount", "curedCount", "deadCount"]))


def imported_cities(city_snap: DataFrame, marker: str = IMPORTED_MARKER) -> DataFrame:
    """Pseudo-cities whose name contains the imported-cases marker."""
    return city_snap.where(F.col("cityName").contains(marker))


def imported_totals(imported: DataFrame) -> DataFrame:
    """Imported confirmed cases per (datetime, provinceShortName, pid)."""
    return imported.groupBy("datetime", "provinceShortName", "pid").agg(
        F.sum("confirmedCount").cast("bigint").alias("confirmedCount"))


def imported_ranking(totals: DataFrame) -> DataFrame:
    """Report 4: one ranking over all dates, by count descending, then date and pid."""
    order = [F.col("confirmedCount").desc(), F.col("datetime").asc(), F.col("pid").asc(),
             F.col("provinceShortName").asc()]
    ranked = global_rank(totals, order)
    return ranked.select("rank", "datetime", "provinceShortName", "pid", "confirmedCount")


def province_totals_from_cities(city_snap: DataFrame) -> DataFrame:
    """Confirmed cases per (datetime, provinceShortName) from the newest city reports."""
    return city_snap.groupBy("datetime", "provinceShortName").agg(
        F.sum("confirmedCount").cast("bigint").alias("confirmedCount"),
        F.count(F.lit(1)).alias("n_cities"))


def province_city_reconciliation(snapshot: DataFrame, city_snap: DataFrame) -> DataFrame:
    """Each province's newest confirmed count against the sum of its newest cities."""
    per_province = (city_snap.groupBy("datetime", F.col("pid").alias("locationId"))
                             .agg(F.sum("confirmedCount").cast("bigint").alias("cities_confirmed"),
                                  F.count(F.lit(1)).alias("n_cities")))
    joined = snapshot.join(per_province, ["datetime", "locationId"], "left")
    return joined.select(
        "datetime", "locationId", "provinceShortName",
        F.col("confirmedCount").alias("province_confirmed"),
        F.coalesce("cities_confirmed", F.lit(0)).cast("bigint").alias("cities_confirmed"),
        F.coalesce("n_cities", F.lit(0)).cast("bigint").alias("n_cities"),
    ).withColumn("difference", F.col("province_confirmed") - F.col("cities_confirmed"))


def counter_identity_violations(snapshot: DataFrame) -> DataFrame:
    """Snapshots where current != confirmed - cured - dead, with the gap."""
    gap = F.col("currentConfirmedCount") - (F.col("confirmedCount") - F.col("curedCount") - F.col("deadCount"))
    return (snapshot.withColumn("gap", gap).where(F.col("gap") != 0)
                    .select("datetime", "locationId", "provinceShortName", "currentConfirmedCount",
                            "confirmedCount", "curedCount", "deadCount", "gap"))


def history_increment_breaks(latest_days: DataFrame) -> DataFrame:
    """Days whose cumulative count is not the previous kept day's plus the increment.

    The window runs over one province's days, a group bounded by the calendar.
    """
    w = Window.partitionBy("locationId").orderBy("dateId")
    d = (latest_days.withColumn("previous_dateId", F.lag("dateId").over(w))
                    .withColumn("previous_confirmed", F.coalesce(F.lag("confirmedCount").over(w), F.lit(0)).cast("bigint")))
    gap = F.col("confirmedCount") - F.col("previous_confirmed") - F.col("confirmedIncr")
    return (d.withColumn("gap", gap).where(F.col("gap") != 0)
             .select("locationId", "dateId", "provinceShortName", "previous_dateId", "previous_confirmed",
                     "confirmedIncr", "confirmedCount", "gap"))


def same_day_revisions(provinces: DataFrame) -> DataFrame:
    """(datetime, locationId) groups with two or more distinct counter versions."""
    keys = ["datetime", "locationId"]
    slim = provinces.select(*keys, "offset", "partition", *COUNTERS)
    prev = with_previous(slim, keys, "offset", ["confirmedCount"], tiebreak=["partition"], name="_prev")
    lowered = F.coalesce(F.col("confirmedCount") < F.col("_prev.confirmedCount"), F.lit(False))
    order = F.struct("offset", "partition")
    agg = prev.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_reports"),
        F.count_distinct(*[F.col(c) for c in COUNTERS]).alias("n_versions"),
        F.min_by("confirmedCount", order).alias("first_confirmed"),
        F.max_by("confirmedCount", order).alias("last_confirmed"),
        F.bool_or(lowered).alias("lowered"),
    )
    return agg.where(F.col("n_versions") >= 2)


def crawl_change_feed(provinces: DataFrame) -> DataFrame:
    """Province reports that differ from the province's previous report in offset order."""
    cols = ["datetime", *COUNTERS]
    slim = provinces.select("partition", "offset", "locationId", *cols)
    prev = with_previous(slim, ["locationId"], "offset", cols, tiebreak=["partition"], name="_prev")
    changed = F.lit(False)
    for c in cols:
        changed = changed | ~F.col(c).eqNullSafe(F.col("_prev")[c])
    first = F.col("_prev").isNull()
    out = prev.where(first | changed)
    return out.select(
        "partition", "offset", "locationId", "datetime",
        F.when(first, "insert").otherwise("update").alias("change"),
        F.col("_prev.offset").alias("previous_offset"),
        F.col("_prev.confirmedCount").alias("previous_confirmed"),
        "confirmedCount",
        (F.col("confirmedCount") - F.col("_prev.confirmedCount")).alias("delta_confirmed"),
    )


def top_provinces_by_daily_increase(latest_days: DataFrame, k: int = 3) -> DataFrame:
    """Per history day, the ``k`` provinces with most new confirmed cases.

    Each day's group holds one row per province, so the window stays small.
    """
    w = Window.partitionBy("dateId").orderBy(F.col("confirmedIncr").desc(), F.col("locationId").asc())
    ranked = latest_days.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select("dateId", "rank", "locationId", "provinceShortName", "confirmedIncr")


def province_freshness(provinces: DataFrame) -> DataFrame:
    """Per province: newest crawl date, offset and send time, and number of reports."""
    return provinces.groupBy("locationId").agg(
        F.max("datetime").alias("last_datetime"),
        F.max("offset").alias("last_offset"),
        F.max("timestamp").alias("last_timestamp"),
        F.count(F.lit(1)).alias("n_reports"),
    )


def imported_share(snapshot: DataFrame, totals: DataFrame) -> DataFrame:
    """Per newest province report: imported confirmed cases and their share of the province's count.

    ``share`` is null when the province reports no confirmed case.
    """
    imported = (totals.groupBy("datetime", F.col("pid").alias("locationId"))
                      .agg(F.sum("confirmedCount").cast("bigint").alias("imported_confirmed")))
    joined = snapshot.join(imported, ["datetime", "locationId"], "left")
    imported_col = F.coalesce(F.col("imported_confirmed"), F.lit(0)).cast("bigint")
    return joined.select(
        "datetime", "locationId", "provinceShortName", F.col("confirmedCount").alias("province_confirmed"),
        imported_col.alias("imported_confirmed"),
        F.when(F.col("confirmedCount") != 0, imported_col / F.col("confirmedCount")).alias("share"),
    )
