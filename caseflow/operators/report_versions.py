"""How reports change from crawl to crawl, and which of their messages are still needed."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caseflow.operators import reports as rp
from caseflow.operators.sequence import global_rank, latest_by_key, with_previous

TREND_VALUES = ["confirmedIncr", "confirmedCount", "suspectedCountIncr", "suspectedCount", "curedCount", "deadCount"]
SNAPSHOT_VALUES = ["provinceShortName", *rp.COUNTERS]
_POSITION = ["partition", "offset"]


def history_revisions(provinces: DataFrame) -> DataFrame:
    """Reports that changed a history day, with the new figures and those of the report before.

    Reports are compared in offset order within their partition.  Days without ``dateId`` are left out;
    of a day that a report repeats, the last one counts.
    """
    days = rp.explode_history(provinces, place="place").where(F.col("dateId").isNotNull()).drop("provinceShortName")
    days = latest_by_key(days, [*_POSITION, "locationId", "dateId"], ["place"])
    versions = with_previous(days, ["partition", "locationId", "dateId"], "offset", rp.DAY_VALUES, name="_old")
    changed = reduce(lambda a, b: a | b, [F.col(v) != F.col("_old")[v] for v in rp.DAY_VALUES])
    figures = [c for v in rp.DAY_VALUES for c in (F.col(v), F.col("_old")[v].alias(f"previous_{v}"))]
    return versions.where(F.col("_old").isNotNull() & changed).select(
        *_POSITION, "locationId", "dateId", F.col("_old.offset").alias("previous_offset"), *figures)


def trend_as_known(provinces: DataFrame) -> DataFrame:
    """National sums of every history day, as known after each crawl date.

    A province's day only adds to the crawl dates that changed it, by the difference to the version
    before.  Sums of these differences stay valid until the day's next change, so that provinces are
    never repeated for crawl dates without news.
    """
    crawled = provinces.where(F.col("datetime").isNotNull())
    dates = global_rank(crawled.select("datetime").distinct(), ["datetime"], "date_no")
    days = rp.explode_history(crawled, keep=["datetime"], place="place").where(F.col("dateId").isNotNull())
    newest = F.struct("offset", "partition", "place", *TREND_VALUES)
    days = days.groupBy("dateId", "locationId", "datetime").agg(F.max(newest).alias("version"))

    of_province = Window.partitionBy("dateId", "locationId").orderBy("datetime")  # at most a row for each crawl date
    known = days.withColumn("known", F.max("version").over(of_province))
    known = known.withColumn("before", F.lag("known").over(of_province))
    steps = known.groupBy("dateId", "datetime").agg(
        F.count_if(F.col("before").isNull()).alias("n_provinces"),
        *[F.sum(F.col("known")[v] - F.coalesce(F.col("before")[v], F.lit(0))).alias(v) for v in TREND_VALUES])

    of_day = Window.partitionBy("dateId").orderBy("date_no")
    sums = steps.join(dates, "datetime").select(
        "dateId", "date_no", F.lead("date_no").over(of_day).alias("next_no"),
        *[F.sum(c).over(of_day).cast("bigint").alias(c) for c in ["n_provinces", *TREND_VALUES]])
    until = F.coalesce(F.col("next_no") - 1, F.lit(dates.count()))
    return (sums.withColumn("date_no", F.explode(F.sequence("date_no", until))).join(dates, "date_no")
                .select("datetime", "dateId", "n_provinces", *TREND_VALUES))


def needed_messages(reports: DataFrame) -> DataFrame:
    """Positions of the messages that a snapshot or the newest version of a history day is taken from."""
    provinces, cities = rp.province_reports(reports), rp.city_reports(reports)
    sources = [rp.province_snapshot(provinces), rp.city_snapshot_all(cities), rp.latest_history(rp.explode_history(provinces))]
    return reduce(DataFrame.unionByName, [rows.select(*_POSITION) for rows in sources]).distinct()


def only_messages(envelope: DataFrame, positions: DataFrame) -> DataFrame:
    """The messages at some positions of their topic, each once."""
    return envelope.join(positions, _POSITION, "left_semi").dropDuplicates(_POSITION)


def snapshot_versions(provinces: DataFrame, saved: DataFrame) -> DataFrame:
    """Per crawl date and province the newest values (``new``), and the newest below the saved offsets (``saved``).

    A partition without a saved offset adds nothing to the saved values.  Both are found in one pass.
    """
    ends = saved.select("topic", "partition", F.col("offset").alias("_end"))
    order = F.struct(*rp.LATEST)
    values = F.struct(*SNAPSHOT_VALUES)
    return provinces.join(ends, ["topic", "partition"], "left").groupBy("datetime", "locationId").agg(
        F.max_by(values, order).alias("new"), F.max_by(values, F.when(F.col("offset") < F.col("_end"), order)).alias("saved"))


def snapshot_changes(versions: DataFrame) -> DataFrame:
    """Rows of :func:`snapshot_versions` that are new or differ, with both values."""
    figures = [c for v in SNAPSHOT_VALUES for c in (F.col("new")[v].alias(v), F.col("saved")[v].alias(f"previous_{v}"))]
    return versions.where(~F.col("new").eqNullSafe(F.col("saved"))).select(
        "datetime", "locationId", F.when(F.col("saved").isNull(), "insert").otherwise("update").alias("change"), *figures)
