"""Lots, shortages and outsized counts against plain loops (all movements are made up for the test)."""

import random
import statistics

import pytest
from pyspark.sql import functions as F

from caseflow.operators import supply as sp
from caseflow.operators.supply_history import INFLOWS, count_outliers, shortage_periods, trace_lots
from messages import T0, envelope


@pytest.fixture(autouse=True)
def many_ranges(spark):
    """Small ranges are kept apart, so that an item's movements lie in several of them."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture(scope="module")
def moves():
    """(partition, offset, value, key, seconds): one item holds most rows; times tie and run against the offsets."""
    rng = random.Random(11)
    rows = []
    for i in range(400):
        name = rng.choice(["mask", "mask", "mask", "gown", "glove"])
        count = rng.choice([0, -4, 1, 2, 3, 5, 8, 13, 900])
        rows.append((i % 3, i, {"name": name, "from": rng.choice(list(sp.KINDS)), "count": count}, 0, rng.randrange(60)))
    return rows + [(0, 400, {"name": "tent", "from": "消耗", "count": 7}, 0, 1), (0, 401, {"name": "cot", "from": "捐赠", "count": 7}, 0, 1)]


def _in_order(moves, name):
    return sorted((t, p, o, v["from"], v["count"]) for p, o, v, _, t in moves if v["name"] == name)


def _names(moves):
    return {v["name"] for _, _, v, _, _ in moves}


def test_units_are_traced_one_by_one(spark, moves):
    wanted = {}
    for name in _names(moves):
        units = {True: [], False: []}
        for _, p, o, kind, count in _in_order(moves, name):
            units[kind in INFLOWS] += [(p, o, kind)] * count
        for lot, use in zip(units[True], units[False]):
            key = (*lot[:2], *use[:2], name, lot[2], use[2])
            wanted[key] = wanted.get(key, 0) + 1
    found = [tuple(r) for r in trace_lots(sp.decode_supply(envelope(spark, moves + moves[:9]))).collect()]
    assert len(found) == len(wanted) > 100 and {r[:-1]: r[-1] for r in found} == wanted


def test_shortages_follow_the_running_stock(spark, moves):
    wanted = set()
    for name in _names(moves):
        stock, period = 0, None
        for t, p, o, kind, count in _in_order(moves, name):
            stock += count if kind in INFLOWS else -count
            if stock < 0:
                period = period or [p, o, name, t, None, stock]
                period[5] = min(period[5], stock)
            elif period:
                wanted.add((*period[:4], t, period[5]))
                period = None
        if period:
            wanted.add(tuple(period))
    signed = sp.signed_movements(sp.decode_supply(envelope(spark, moves)))
    seconds = lambda t: t and int((t - T0).total_seconds())
    found = [(r.partition, r.offset, r.name, seconds(r.started_at), seconds(r.ended_at), r.lowest_stock) for r in shortage_periods(signed).collect()]
    assert len(found) == len(wanted) and set(found) == wanted
    still_short = {r.name for r in sp.supply_shortages(sp.supply_ledger(signed)).collect()}
    assert still_short == {name for _, _, name, _, end, _ in found if end is None}


def test_outliers_exceed_the_lower_median(spark, moves):
    typical = {name: statistics.median_low(abs(v["count"]) for _, _, v, _, _ in moves if v["name"] == name) for name in _names(moves)}
    for factor in (2, 100):
        wanted = {(p, o, v["name"], v["from"], v["count"], typical[v["name"]]) for p, o, v, _, _ in moves if abs(v["count"]) > factor * typical[v["name"]]}
        found = [tuple(r) for r in count_outliers(sp.decode_supply(envelope(spark, moves)), factor).collect()]
        assert len(found) == len(wanted) > 0 and set(found) == wanted


def test_no_movements(spark):
    none = sp.decode_supply(envelope(spark, []))
    assert [f(none).count() for f in (trace_lots, count_outliers)] == [0, 0]
    assert shortage_periods(sp.signed_movements(none)).count() == 0


def test_periods_are_put_together_from_parts_of_them(spark):
    rows = [(0, i, {"name": "mask", "from": "消耗", "count": 1}, 0, i) for i in range(300)]
    found = shortage_periods(sp.signed_movements(sp.decode_supply(envelope(spark, rows))))
    assert [(r["offset"], r["ended_at"], r["lowest_stock"]) for r in found.collect()] == [(0, None, -300)]
    assert spark.read.parquet(*found.inputFiles()).count() < 50


def test_movements_are_decoded_once_for_outliers(spark, moves):
    decoded = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(name):
        decoded.add(1)
        return name

    rows = sp.decode_supply(envelope(spark, moves))
    assert count_outliers(rows.withColumn("name", counted("name"))).count() == count_outliers(rows).count()
    assert decoded.value == rows.count()
