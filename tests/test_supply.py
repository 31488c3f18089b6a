"""Supply decoding, signs and ledger totals on hand-made messages (all made up for the test)."""

from pyspark.sql import functions as F

from caseflow.operators import supply as sp
from messages import envelope


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_reasons_follow_the_first_failing_test(spark):
    env = envelope(spark, [
        (0, 0, None),
        (0, 1, '{"count":5,"from":"采购","name":"mask/box"'),          # truncated
        (0, 2, "<html>502</html>"),
        (0, 3, ""),
        (0, 4, {"from": "采购", "count": 5}),                          # no name
        (0, 5, {"name": 7, "from": "采购", "count": 5}),               # name not a string
        (0, 6, {"name": "a/x", "from": "采购 ", "count": 5}),          # trailing blank
        (0, 7, {"name": "a/x", "count": 5}),                           # no kind
        (0, 8, {"name": "a/x", "from": "消耗"}),                       # no count
        (0, 9, {"name": "a/x", "from": "消耗", "count": None}),
        (0, 10, {"name": "a/x", "from": "消耗", "count": "abc"}),
        (0, 11, {"name": "a/x", "from": "消耗", "count": 1.5}),
        (0, 12, b'\xff\xfe{"name":"a/x","from":"x","count":1}'),       # not UTF-8
        (0, 13, '[{"name":"a/x","from":"采购","count":1}]'),           # not an object
        (0, 14, '{"name":"a/x","from":"采购","count":1} trailing'),
    ])
    got = dict(_rows(sp.supply_rejects(env), "offset", "reason"))
    assert got == {0: "null_value", 1: "not_json", 2: "not_json", 3: "not_json", 4: "missing_name",
                   5: "missing_name", 6: "unknown_kind", 7: "unknown_kind", 8: "missing_count",
                   9: "missing_count", 10: "bad_count", 11: "bad_count", 12: "not_json", 13: "not_json",
                   14: "not_json"}
    assert sp.decode_supply(env).count() == 0


def test_fields_of_a_message_are_read_once(spark):
    plan = sp.classify_supply(envelope(spark, [(0, 0, None)]))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(") == 1
    assert plan.count("variant_get(") == 4  # name, kind, and a count that is a number or a text


def test_valid_counts_and_copies(spark):
    env = envelope(spark, [
        (0, 0, {"name": "a/x", "from": "消耗", "count": 673}),
        (0, 0, {"name": "a/x", "from": "消耗", "count": 673}),         # re-landed copy, same offset
        (0, 1, {"name": "a/x", "from": "采购", "count": "500"}),       # quoted count
        (1, 0, {"name": "a／x", "from": "捐赠", "count": 3_000_000_000}),  # full-width slash, above 2^31
        (1, 1, {"name": "b/y", "from": "需求", "count": -4}),          # negative count stays
        (1, 2, {"name": "b/y", "from": "需求", "count": -4}),          # same value, new offset: counts again
    ])
    moves = sp.decode_supply(env)
    assert moves.count() == 5
    ledger = {r["name"]: r for r in sp.supply_ledger(sp.signed_movements(moves)).collect()}
    a = ledger["a/x"]
    assert (a.purchased, a.allocated, a.donated, a.consumed, a.demanded, a.stock) == (500, 0, 0, -673, 0, -173)
    assert ledger["a／x"].donated == 3_000_000_000 and ledger["a／x"].stock == 3_000_000_000
    assert ledger["b/y"].demanded == 8 and ledger["b/y"].stock == 8


def test_worked_example_from_empty(spark):
    kinds = [("采购", 1000), ("下拨", 1000), ("捐赠", 500), ("消耗", 1000), ("需求", 1000)]
    env = envelope(spark, [(0, i, {"name": "n95/pcs", "from": k, "count": c}) for i, (k, c) in enumerate(kinds)])
    r = sp.supply_ledger(sp.signed_movements(sp.decode_supply(env))).collect()[0]
    assert (r.purchased, r.allocated, r.donated, r.consumed, r.demanded, r.stock) == (1000, 1000, 500, -1000, -1000, 500)


def test_laws_on_landed_topic(spark, data_root):
    env = spark.read.parquet(f"{data_root}/sf0.001/supply_messages.parquet")
    distinct = env.select("partition", "offset").distinct().count()
    valid = sp.decode_supply(env)
    rejects = sp.supply_rejects(env)
    assert valid.count() + rejects.count() == distinct
    assert valid.join(rejects, ["partition", "offset"]).count() == 0
    signed = sp.signed_movements(valid)
    bad = signed.where(F.col("stock") != F.col("purchased") + F.col("allocated") + F.col("donated")
                       + F.col("consumed") + F.col("demanded"))
    assert bad.count() == 0
    nonzero = sum((F.col(c) != 0).cast("int") for c in sp.LEDGER_COLUMNS)
    assert signed.where((nonzero > 1)).count() == 0


def test_daily_ledger_uses_local_dates(spark):
    env = envelope(spark, [
        (0, 0, {"name": "a/x", "from": "采购", "count": 10}, 0, 14 * 3600 - 1),   # 23:59:59 local, 1 Apr
        (0, 1, {"name": "a/x", "from": "消耗", "count": 4}, 0, 14 * 3600),        # 00:00:00 local, 2 Apr
        (0, 2, {"name": "a/x", "from": "采购", "count": 1}, 0, -3600),            # sent late, counts on 1 Apr
    ])
    rows = sp.supply_daily_ledger(sp.signed_movements(sp.decode_supply(env))).orderBy("day").collect()
    assert [str(r.day) for r in rows] == ["2020-04-01", "2020-04-02"]
    assert [r.stock for r in rows] == [11, -4] and [r.stock_to_date for r in rows] == [11, 7]


def test_daily_ledger_reads_each_message_once(spark):
    mask = {"name": "mask", "from": "采购", "count": "2"}
    rows = [(0, 1, mask), (0, 1, mask), (None, 1, mask), (0, 2, None), (0, 3, {**mask, "name": None}), (0, 4, {**mask, "from": "消耗"}, 0, 86_400)]
    daily = sp.supply_daily_ledger(sp.signed_movements(sp.decode_supply(envelope(spark, rows))))
    assert [(r.name, r.stock, r.stock_to_date) for r in daily.orderBy("day").collect()] == [("mask", 4, 4), ("mask", -2, 2)]
    plan = daily._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(") == 1 and plan.count("variant_get(") == 4
