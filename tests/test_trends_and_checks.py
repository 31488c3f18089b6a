"""Forecasts, spellings, retries and notices (all rows are made up for the test)."""

import datetime as dt
import random

from caseflow.operators import html as h
from caseflow.operators import supply as sp
from caseflow.operators import trends
from caseflow.operators.supply_checks import item_spellings, retry_suspects
from caseflow.plans import reports
from messages import envelope


def test_forecast_beats_repeating_the_last_week(spark, data_root):
    rows = reports.province_case_forecast(spark, f"{data_root}/sf0.01").toPandas()
    growth = reports.province_weekly_growth(spark, f"{data_root}/sf0.01").toPandas()
    known = rows.merge(growth, on=["locationId", "dateId"]).dropna(subset=["actual"])
    assert len(known) > 1000 and (rows.forecast >= 0).all()
    assert abs(known.forecast - known.actual).sum() < 0.95 * abs(known.new_7d - known.actual).sum()


def _days(values, start=dt.date(2020, 2, 20)):
    return [(loc, (start + dt.timedelta(i)).strftime("%Y%m%d"), f"S{loc}", v) for loc, own in values.items() for i, v in enumerate(own) if v is not None]


def test_later_days_change_no_forecast(spark):
    rng = random.Random(3)
    values = {loc: [rng.choice([None, rng.randrange(-3, 60)]) for _ in range(40)] for loc in range(1, 5)}
    schema = "locationId int, dateId string, provinceShortName string, confirmedIncr long"
    forecasts = []
    for end in (25, 40):
        frame = spark.createDataFrame(_days({k: v[:end] for k, v in values.items()}) + [(1, "20200230", "S1", 9), (1, None, "S1", 9)], schema)
        forecasts.append({(r.locationId, r.dateId): r for r in trends.case_forecast(frame).collect()})
    assert forecasts[0] and all(forecasts[1][key].forecast == r.forecast for key, r in forecasts[0].items())
    day = {(loc, d): v for loc, d, _, v in _days(values)}
    for (loc, date), r in forecasts[1].items():
        after = [(dt.datetime.strptime(date, "%Y%m%d") + dt.timedelta(i)).strftime("%Y%m%d") for i in range(1, 8)]
        last = max(d for _, d in day)
        assert r.actual == (sum(day.get((loc, d), 0) for d in after) if after[-1] <= last else None)


def test_retries_equal_brute_force_when_time_and_offset_disagree(spark):
    rng = random.Random(6)
    values = [{"name": f"item{i}", "from": "采购", "count": i} for i in range(4)]
    rows = [(rng.randrange(2), i, values[0] if rng.random() < .4 else rng.choice(values), 0, rng.randrange(-40, 40) / 2) for i in range(300)]
    rows += [(0, 300, {"name": "x", "from": "?", "count": 1}, 0, 0), (0, 301, {"name": "x", "from": "?", "count": 1}, 0, 0), rows[5], rows[5]]
    wanted = set()
    for p, o, v, _, t in rows[:300]:
        earlier = [b for q, b, w, _, s in rows[:300] if q == p and b < o and w == v and t - 3 <= s <= t]
        if earlier:
            wanted.add((p, o, max(earlier), v["name"]))
    got = [tuple(r)[:4] for r in retry_suspects(envelope(spark, rows)).collect()]
    assert len(got) == len(set(got)) and set(got) == wanted and len(wanted) > 50


def test_only_found_retries_are_decoded(spark):
    mask = {"name": "mask", "from": "采购", "count": 1}
    rows = [(None, 1, mask, 0, 0), (None, 2, mask, 0, 3), (0, 3, mask, 0, 0), (0, 3, mask, 0, 0), (0, 4, mask, 0, 3.5),
            (1, 5, None, 0, 0), (1, 6, None, 0, 0), (1, 7, "{", 0, 0), (1, 8, "{", 0, 0), (2, None, mask, 0, 0)]
    found = retry_suspects(envelope(spark, rows))
    assert [tuple(r) for r in found.collect()] == [(None, 2, 1, "mask", "采购", 1)]
    plan = found._jdf.queryExecution().optimizedPlan().toString()  # the last step comes first
    assert plan.count("from_json") == 1 and plan.index("from_json") < plan.index("MapInArrow")


def test_spellings_of_one_item_meet(spark):
    names = ["mask-N95/box", "mask-N95／box", "mask - N95/box", "Mask-N95/box", "glove", "ｇｌｏｖｅ", "gown"]
    rows = [(0, i, {"name": n, "from": "消耗" if i % 2 else "采购", "count": i + 1}) for i, n in enumerate(names + names[:1])]
    got = sorted(map(tuple, item_spellings(sp.signed_movements(sp.decode_supply(envelope(spark, rows)))).collect()))
    assert got == sorted([(names[0], names[0], 2, -7, -6), (names[1], names[0], 1, -2, -6), (names[2], names[0], 1, 3, -6),
                          (names[4], "glove", 1, 5, -1), (names[5], "glove", 1, -6, -1)])


def test_nested_notices_get_their_own_parts(spark):
    page = """<div class="notice-panel x"><ul>
      <li class="notice-item hot" data-id="1"><a name="n">no link</a><ul><li class="notice-item" data-id="2"><a href="/b?x=1&amp;y">b</a>
        <span class="date">3 May</span></li></ul><span class="label" data-zone="west">L1</span><a href="/late">c</a></li>
      <li class="notice-item"></li><li>none</li></ul></div><li class="notice-item"><a href="/outside">o</a></li>
      <span class="label">after</span>"""
    pages = spark.createDataFrame([(1, page), (2, None), (3, "<p class='notice-item'>")], "page_id long, html string")
    got = [tuple(r)[2:] for r in h.notices(h.page_elements(pages)).orderBy("page_id", "pos").collect()]
    assert got == [("1", True, "/b?x=1&y", "L1", "west", "3 May"), ("2", False, "/b?x=1&y", None, None, "3 May"),
                   (None, False, None, None, None, None)]
