"""Compaction, catching up, revisions and past knowledge (all reports are made up for the test)."""

import random

import pytest

from caseflow.operators import report_versions as rv
from caseflow.operators import reports as rp
from caseflow.plans import offsets, reports, streams
from caseflow.sources.keyed_table import KeyedTable
from caseflow.sources.tables import OFFSETS
from messages import envelope
from test_reports import city, province

TOPIC = "outbreak_reports"
DATES = [f"2020-03-0{d}" for d in range(1, 6)]


def _rows(seed=5, n=60):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        loc, date = rng.randrange(1, 5), rng.choice([*DATES, None])
        days = [{"dateId": rng.choice([20200301, 20200302, 20200303, None]), "confirmedCount": rng.randrange(3), "confirmedIncr": 1}
                for _ in range(rng.randrange(5))]
        report = city(loc, rng.choice(["a", "b", None]), date, rng.randrange(9)) if i % 3 == 0 else province(loc, date, rng.randrange(3), days)
        rows.append((loc % 2, i, report if i % 11 else "{broken"))
    return rows


@pytest.fixture
def landed(spark, workdir):
    def land(rows, saved=()):
        envelope(spark, rows, TOPIC).write.mode("overwrite").parquet(f"{workdir}/data/report_messages.parquet")
        spark.createDataFrame([(TOPIC, p, "report-board", o) for p, o in saved], OFFSETS).write.mode("overwrite").parquet(
            f"{workdir}/data/consumer_offsets.parquet")
        return f"{workdir}/data"
    return land


def _set(df):
    rows = [tuple(r) for r in df.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_compacted_topic_gives_the_same_reports(spark, landed, workdir):
    rows = _rows()
    folder, small = landed(rows + rows[:20]), f"{workdir}/small"
    kept = _set(reports.compact_topic(spark, folder, small))
    assert 0 < len(kept) < len(rows)
    for report in (reports.province_snapshot, reports.city_snapshot_all, reports.national_summary):
        assert _set(report(spark, small)) == _set(report(spark, folder))
    assert {r[:4] for r in _set(reports.latest_history(spark, small))} == {r[:4] for r in _set(reports.latest_history(spark, folder))}
    assert _set(reports.compact_topic(spark, small)) == kept


def test_catching_up_writes_only_changed_dates(spark, landed, workdir):
    old = [(0, i, province(2, date, 5 + i, [])) for i, date in enumerate(DATES)]
    new = [(0, 5, province(2, DATES[1], 6, [])), (0, 6, province(2, DATES[3], 99, [])), (1, 0, province(3, DATES[3], 1, []))]
    folder = landed(old + new, saved=[(0, 5)])
    tables = {"target": f"{workdir}/snapshot", "offsets": f"{workdir}/offsets"}
    changes = {(r.datetime, r.locationId): (r.change, r.previous_confirmedCount, r.confirmedCount)
               for r in offsets.report_catch_up(spark, folder, **tables).collect()}
    assert changes == {(DATES[3], 2): ("update", 8, 99), (DATES[3], 3): ("insert", None, 1)}
    snapshot = reports.province_snapshot(spark, folder)
    table = KeyedTable(spark, tables["target"], ["datetime", "locationId"], snapshot.schema, snapshot.datetime)
    assert _set(table.read()) == _set(snapshot)
    assert sum("p000002" in path for path in table.read().inputFiles()) == 1
    assert offsets.report_catch_up(spark, folder, **tables).count() == 0


def test_revisions_and_past_trends_equal_plain_loops(spark):
    rows = _rows(seed=8)
    known = [(p, o, r, {str(d["dateId"]): d for d in r["statisticsData"] if d["dateId"]}) for p, o, r in rows
             if isinstance(r, dict) and "statisticsData" in r]
    provinces = rp.province_reports(rp.decode_reports(envelope(spark, rows, TOPIC)))

    revisions, last = set(), {}
    for p, o, r, days in known:
        for day, d in days.items():
            before = last.get((p, r["locationId"], day))
            if before and before[1] != d["confirmedCount"]:
                revisions.add((p, o, r["locationId"], day, before[0], d["confirmedCount"], before[1]))
            last[p, r["locationId"], day] = (o, d["confirmedCount"])
    assert {r[:7] for r in _set(rv.history_revisions(provinces))} == revisions and revisions

    trends = set()
    for date in {r["datetime"] for _, _, r, _ in known} - {None}:
        newest = {(r["locationId"], day): d for _, _, r, days in known if r["datetime"] and r["datetime"] <= date for day, d in days.items()}
        for day in {day for _, day in newest}:
            own = [d for (_, other), d in newest.items() if other == day]
            trends.add((date, day, len(own), len(own), sum(d["confirmedCount"] for d in own)))
    assert {r[:5] for r in _set(rv.trend_as_known(provinces))} == trends and trends


@pytest.mark.parametrize("mode, shown", [("complete", {2, 3, 4}), ("update", {3, 4}), ("append", {4})])
def test_console_shows_what_the_output_mode_asks_for(spark, workdir, capsys, mode, shown):
    topic = f"{workdir}/topic"
    for rows in ([(0, 0, province(2, DATES[0], 7, [])), (0, 1, province(3, DATES[0], 7, []))],
                 [(0, 2, province(3, DATES[0], 8, [])), (0, 3, province(4, DATES[1], 7, []))]):
        envelope(spark, rows, TOPIC).write.mode("append").parquet(topic)
        capsys.readouterr()
        tables = streams.run_report_job(spark, topic, f"{workdir}/{mode}", {"province"}, console=True, output_mode=mode)
    printed = capsys.readouterr().out.split("-- province_snapshot\n")[1].split("\n-- ")[0].splitlines()[1:]
    assert {int(line.split(" | ")[1]) for line in printed} == shown
    assert tables.read("province_snapshot").count() == 3


def test_unknown_output_mode(spark, workdir):
    with pytest.raises(ValueError, match="output_mode"):
        streams.run_report_job(spark, workdir, f"{workdir}/none", console=True, output_mode="all")
