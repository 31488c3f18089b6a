"""Report decoding and the snapshot reports on hand-made messages (all made up for the test)."""

import json

from pyspark.sql import functions as F

from caseflow.operators import reports as rp
from messages import envelope

DAY1 = {"dateId": 20200301, "confirmedCount": 5, "confirmedIncr": 5, "suspectedCount": 1, "suspectedCountIncr": 1,
        "curedCount": 0, "deadCount": 0}
DAY2 = {"dateId": 20200302, "confirmedCount": 9, "confirmedIncr": 4, "suspectedCount": 2, "suspectedCountIncr": 1,
        "curedCount": 1, "deadCount": 0}


def province(loc, dt, confirmed, history, **extra):
    m = {"provinceName": f"P{loc}", "provinceShortName": f"S{loc}", "locationId": loc, "datetime": dt,
         "currentConfirmedCount": confirmed - 1, "confirmedCount": confirmed, "suspectedCount": 0, "curedCount": 1,
         "deadCount": 0, "statisticsData": history}
    m.update(extra)
    return m


def city(pid, name, dt, confirmed, loc=None):
    m = {"provinceShortName": f"S{pid}", "cityName": name, "pid": pid, "datetime": dt, "confirmedCount": confirmed,
         "currentConfirmedCount": confirmed, "suspectedCount": 0, "curedCount": 0, "deadCount": 0}
    if loc is not None:
        m["locationId"] = loc
    return m


def test_decoding_rules(spark):
    env = envelope(spark, [
        (0, 0, None), (0, 1, ""), (0, 2, '{"cityName":"x","confi'), (0, 3, "<html>502 Bad Gateway</html>"),
        (0, 4, province(110000, "2020-03-02", 9, json.dumps([DAY1, DAY2]))),   # history as a string
        (0, 5, province(110000, "2020-03-02", 9, [DAY1, DAY2])),               # history as a nested array
        (0, 6, province(110000, "2020-03-02", 9, "[]")),
        (0, 7, province(110000, "2020-03-02", 9, "https://stats.example/area/110000.json")),
        (0, 8, {"provinceShortName": "S1", "pid": 1, "confirmedCount": "12", "datetime": "2020-03-02"}),
        (0, 9, {"cityName": "c", "pid": 1, "confirmedCount": 3_000_000_000, "curedCount": True}),
        (0, 10, {"cityName": "c", "statisticsData": None}),
    ], topic="outbreak_reports")
    rejects = dict((r.offset, r.reason) for r in rp.report_rejects(env).collect())
    assert rejects == {0: "null_value", 1: "empty_value", 2: "not_json", 3: "not_json"}
    decoded = {r.offset: r for r in rp.with_history_days(rp.decode_reports(env)).collect()}
    assert [decoded[o].history_days for o in (4, 5, 6, 7)] == [2, 2, 0, None]
    assert all(decoded[o].is_province for o in (4, 5, 6, 7))
    assert not decoded[8].is_province and decoded[8].confirmedCount == 12 and decoded[8].locationId == 0
    assert decoded[8].cityName is None
    assert decoded[9].confirmedCount == 3_000_000_000 and decoded[9].curedCount == 0
    assert not decoded[10].is_province
    days = rp.explode_history(rp.province_reports(rp.decode_reports(env)))
    assert sorted((r.offset, r.dateId) for r in days.collect()) == [
        (4, "20200301"), (4, "20200302"), (5, "20200301"), (5, "20200302")]


def test_latest_report_wins_and_may_lower(spark):
    env = envelope(spark, [
        (0, 0, province(110000, "2020-03-02", 9, [DAY1])),
        (0, 1, province(110000, "2020-03-02", 9, [DAY1])),      # crawl sent twice
        (0, 2, province(110000, "2020-03-02", 7, [DAY1, DAY2])),  # same-day revision lowers the count
        (0, 3, province(120000, "2020-03-02", 4, [DAY1])),
        (0, 4, province(110000, "2020-03-01", 5, [DAY1])),      # old crawl re-sent later
    ], topic="outbreak_reports")
    provinces = rp.province_reports(rp.decode_reports(env))
    snap = {(r.datetime, r.locationId): r.confirmedCount for r in rp.province_snapshot(provinces).collect()}
    assert snap == {("2020-03-02", 110000): 7, ("2020-03-02", 120000): 4, ("2020-03-01", 110000): 5}
    summary = {r.datetime: r.confirmedCount for r in rp.national_summary(rp.province_snapshot(provinces)).collect()}
    assert summary == {"2020-03-02": 11, "2020-03-01": 5}
    cumulative = {r.datetime: r.confirmedCount for r in rp.national_summary(provinces).collect()}
    assert cumulative == {"2020-03-02": 29, "2020-03-01": 5}
    rev = rp.same_day_revisions(provinces).collect()
    assert len(rev) == 1 and (rev[0].n_reports, rev[0].n_versions, rev[0].lowered) == (3, 2, True)
    assert (rev[0].first_confirmed, rev[0].last_confirmed) == (9, 7)
    feed = sorted((r.offset, r.change) for r in rp.crawl_change_feed(provinces).collect())
    assert feed == [(0, "insert"), (2, "update"), (3, "insert"), (4, "update")]
    latest_days = rp.latest_history(rp.explode_history(provinces))
    kept = {(r.locationId, r.dateId): r.offset for r in latest_days.collect()}
    assert kept == {(110000, "20200301"): 4, (110000, "20200302"): 2, (120000, "20200301"): 3}


def test_imported_cities_and_ranking(spark):
    env = envelope(spark, [
        (0, 0, city(110000, "境外输入", "2020-03-02", 5)),
        (0, 1, city(110000, "境外输入人员", "2020-03-02", 2)),
        (0, 2, city(110000, "海淀", "2020-03-02", 9, 110108)),
        (0, 3, city(120000, "境外输入", "2020-03-02", 7)),
        (0, 4, city(120000, "境外输入", "2020-03-01", 7)),
        (0, 5, city(120000, None, "2020-03-01", 50)),
    ], topic="outbreak_reports")
    snap = rp.city_snapshot_all(rp.city_reports(rp.decode_reports(env)))
    assert snap.count() == 5
    totals = rp.imported_totals(rp.imported_cities(snap))
    ranked = [(r["rank"], r.datetime, r.pid, r.confirmedCount) for r in rp.imported_ranking(totals).orderBy("rank").collect()]
    assert ranked == [(1, "2020-03-01", 120000, 7), (2, "2020-03-02", 110000, 7), (3, "2020-03-02", 120000, 7)]
    pseudo = rp.imported_cities(snap).where(F.col("cityName") == "境外输入").collect()
    assert all(r.locationId == 0 for r in pseudo)


def test_province_and_city_reports_split_the_decoded_rows(spark, data_root):
    env = spark.read.parquet(f"{data_root}/sf0.001/report_messages.parquet")
    decoded = rp.decode_reports(env)
    p, c = rp.province_reports(decoded), rp.city_reports(decoded)
    assert p.count() + c.count() == decoded.count()
    assert p.join(c, ["partition", "offset"]).count() == 0
    distinct = env.select("partition", "offset").distinct().count()
    assert decoded.count() + rp.report_rejects(env).count() == distinct


def test_damaged_histories_keep_their_good_days(spark):
    histories = {'[{"dateId":1}, 7, {"dateId":"3","confirmedIncr":"4"}]': ["1", None, "3"], '[{"dateId":1},[1]]': ["1", None],
                 ' [ {"dateId":1} , null ]\n': ["1", None], '[{"dateId":1}] junk': None, '[{"dateId":1}],"x":1': None, '[{"dateId":1}],[2]': None,
                 '[{"dateId":1}]]': None, "[{'dateId':1}]": None, '{"dateId":1}': None, "[ ]": [], "[": None, "": None, "]": None}
    env = envelope(spark, [(0, i, province(i + 1, "2020-03-02", 1, text)) for i, text in enumerate(histories)])
    counted = {r.offset: r.history_days for r in rp.with_history_days(rp.decode_reports(env)).collect()}
    assert [counted[i] for i in range(len(histories))] == [None if days is None else len(days) for days in histories.values()]
    found = {}
    for r in rp.explode_history(rp.province_reports(rp.decode_reports(env))).collect():
        found.setdefault(r.offset, []).append(r.dateId)
        assert r.confirmedIncr == (4 if r.dateId == "3" else 0)
    assert found == {i: days for i, days in enumerate(histories.values()) if days}
