"""Provinces over the calendar: weekly growth, forecasts and dates without a report.

Sums run over calendar dates, not over rows, so a missing day never stretches a week.  Windows
hold the days of one province or of the country, groups that the calendar bounds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Days of new cases that set the pace of a forecast, and bounds of the country's change over them.
PACE_DAYS, LEAST_CHANGE, MOST_CHANGE = 3, 0.2, 3.0
#: How strongly a forecast may follow the country's change; the power that did best so far is used.
POWERS = (1.0, 0.0, 0.5, 1.5)


def dated_days(latest_days: DataFrame) -> DataFrame:
    """History days whose ``dateId`` is a real date ``yyyyMMdd``, with its number ``day``."""
    date = F.try_to_timestamp("dateId", F.lit("yyyyMMdd")).cast("date")
    return (latest_days.where(F.col("dateId").rlike(r"\A[0-9]{8}\z")).withColumn("_date", date)
                       .where(F.date_format("_date", "yyyyMMdd") == F.col("dateId"))
                       .withColumn("day", F.unix_date("_date")).drop("_date"))


def _sum_of_days(value: str, first: int, last: int, *keys: str) -> Column:
    """Sum over the dates from ``first`` to ``last`` days after each row's, dates without a row as 0."""
    days = Window.partitionBy(*keys).orderBy("day").rangeBetween(first, last)
    return F.coalesce(F.sum(value).over(days), F.lit(0))


def weekly_growth(latest_days: DataFrame) -> DataFrame:
    """New cases of the seven dates up to each day and of the seven before, and the growth between them.

    ``growth`` is null if the earlier week has no new cases, or fewer than none after revisions.
    """
    weeks = dated_days(latest_days).select(
        "locationId", "dateId", "provinceShortName", _sum_of_days("confirmedIncr", -6, 0, "locationId").cast("bigint").alias("new_7d"),
        _sum_of_days("confirmedIncr", -13, -7, "locationId").cast("bigint").alias("previous_7d"))
    return weeks.withColumn("growth", F.when(F.col("previous_7d") > 0, F.col("new_7d") / F.col("previous_7d") - 1))


def case_forecast(latest_days: DataFrame) -> DataFrame:
    """New cases expected in the week after each day of each province, and those that came.

    A province goes on at the pace of its last days, changed as the whole country's has just changed.
    How strongly, is decided for every day anew: by the errors of all forecasts whose week had
    ended by then.  Later days change no forecast.  ``actual`` is null until the week is over.
    """
    rows = dated_days(latest_days).select("locationId", "dateId", "day", "confirmedIncr")
    national = rows.groupBy("day").agg(F.sum("confirmedIncr").alias("cases"))
    now, before = (_sum_of_days("cases", 1 - PACE_DAYS - ago, -ago) for ago in (0, PACE_DAYS))
    change = F.greatest(F.lit(LEAST_CHANGE), F.least(F.lit(MOST_CHANGE), 2 * (now + 1) / F.greatest(now + before + 2, F.lit(1))))
    national = national.select("day", change.alias("change"), F.max("day").over(Window.partitionBy()).alias("last"))
    pace = F.greatest(_sum_of_days("confirmedIncr", 1 - PACE_DAYS, 0, "locationId"), F.lit(0)) * F.lit(7 / PACE_DAYS)
    paced = rows.withColumn("pace", pace).withColumn("coming", _sum_of_days("confirmedIncr", 1, 7, "locationId").cast("bigint"))
    tried = paced.join(national, "day").select(
        "locationId", "dateId", "day", F.when(F.col("day") <= F.col("last") - 7, F.col("coming")).alias("actual"),
        F.array(*[F.col("pace") * F.pow("change", F.lit(power)) for power in POWERS]).alias("forecasts"))
    errors = tried.groupBy("day").agg(*[F.sum(F.abs(F.col("forecasts")[i] - F.col("actual"))).alias(f"e{i}") for i in range(len(POWERS))])
    past = F.array(*[_sum_of_days(f"e{i}", Window.unboundedPreceding, -7) for i in range(len(POWERS))])
    best = errors.select("day", F.array_position(past, F.array_min(past)).cast("int").alias("best"))
    return tried.join(best, "day").select("locationId", "dateId", F.element_at("forecasts", F.col("best")).alias("forecast"), "actual")


def missing_reports(snapshot: DataFrame) -> DataFrame:
    """Crawl dates on which a province sent no report though others did, with its last known count.

    ``snapshot`` has the newest report of each ``datetime`` and ``locationId``.  Dates are numbered, so the
    gap between two reports of a province is a range of numbers; no date is paired with every province.
    """
    known = snapshot.where(F.col("datetime").isNotNull() & (F.col("locationId") != 0))
    dates = known.select("datetime").distinct().withColumn("number", F.row_number().over(Window.orderBy("datetime")))
    own = Window.partitionBy("locationId").orderBy("number")
    last = Window.partitionBy()
    dated = (known.join(dates.withColumn("dates", F.count(F.lit(1)).over(last)), "datetime")
                  .select("locationId", "number", "dates", "provinceShortName", F.col("datetime").alias("last_datetime"),
                          F.col("confirmedCount").alias("last_confirmed"), F.lag("number").over(own).alias("before"), F.lead("number").over(own).alias("next")))

    def numbers(first: Column, end: Column) -> Column:
        return F.explode(F.when(first < end, F.sequence(first, end - 1)).otherwise(F.array().cast("array<int>"))).alias("number")

    after = dated.select("locationId", "provinceShortName", "last_datetime", "last_confirmed",
                         numbers(F.col("number") + 1, F.coalesce("next", F.col("dates").cast("int") + 1)))
    never = dated.where(F.col("before").isNull()).select("locationId", numbers(F.lit(1), F.col("number")))
    return (after.unionByName(never, True).join(dates, "number")
                 .select("datetime", "locationId", "provinceShortName", "last_datetime", "last_confirmed"))
