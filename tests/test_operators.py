"""Order operators, keys and keyed tables against brute-force versions."""

import os
import random
import time

from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caseflow.functions.json import STRICT, array_elements, is_array_text, parse_array, parse_object
from caseflow.functions.keys import decode_int_key, encode_int_key, route
from caseflow.operators.sequence import global_rank, latest_by_key, with_previous
from caseflow.sources.keyed_table import KeyedTable


def _random_rows(n, seed=7):
    rnd = random.Random(seed)
    # one key holds about a third of the rows
    return [(("hot" if rnd.random() < 0.35 else f"k{rnd.randint(0, 20)}"), off, rnd.randint(-50, 50))
            for off in rnd.sample(range(10 * n), n)]


def test_with_previous_equals_lag_across_buckets(spark):
    df = spark.createDataFrame(_random_rows(600), "k string, off long, v long")
    got = with_previous(df, ["k"], "off", ["v"], bucket_width=8, name="p")
    got = {(r.k, r.off): (r.p.off if r.p else None, r.p.v if r.p else None) for r in got.collect()}
    w = Window.partitionBy("k").orderBy("off")
    ref = df.select("k", "off", F.lag("off").over(w).alias("po"), F.lag("v").over(w).alias("pv"))
    assert got == {(r.k, r.off): (r.po, r.pv) for r in ref.collect()}


def test_latest_by_key_and_global_rank(spark):
    rows = _random_rows(400, seed=3)
    df = spark.createDataFrame(rows, "k string, off long, v long")
    latest = {r.k: (r.off, r.v) for r in latest_by_key(df, ["k"], ["off"]).collect()}
    expect = {}
    for k, off, v in rows:
        if k not in expect or off > expect[k][0]:
            expect[k] = (off, v)
    assert latest == expect
    ranked = global_rank(df, [F.col("v").desc(), F.col("off").asc()], num_partitions=5)
    order = sorted(rows, key=lambda r: (-r[2], r[1]))
    assert [(r.off, r["rank"]) for r in ranked.orderBy("rank").collect()] == [(r[1], i + 1) for i, r in enumerate(order)]


def test_keys_round_trip_and_route(spark):
    df = spark.createDataFrame([(540000,), (-7,), (0,), (2 ** 31 - 1,), (None,)], "k int")
    out = df.select("k", encode_int_key(F.col("k")).alias("b")).select(
        "k", F.hex("b").alias("h"), decode_int_key(F.col("b")).alias("back"), route(decode_int_key(F.col("b")), 3).alias("r"))
    rows = {r.k: r for r in out.collect()}
    assert rows[540000].h == "00083D60" and rows[540000].r == 0
    assert all(r.back == r.k for r in rows.values())
    assert rows[-7].r == 2 and rows[None].r is None


def test_keyed_table_upserts_are_idempotent(spark, workdir):
    schema = "k string, v long"
    t = KeyedTable(spark, f"{workdir}/t", ["k"], spark.createDataFrame([], schema).schema)
    t.upsert(spark.createDataFrame([("a", 1), ("b", 2)], schema))
    batch = spark.createDataFrame([("b", 5), ("c", 3)], schema)
    t.upsert(batch)
    t.upsert(batch)
    assert sorted(tuple(r) for r in t.read().collect()) == [("a", 1), ("b", 5), ("c", 3)]


def test_rank_covers_every_row_of_wide_rows(spark):
    df = spark.range(60_000).select(F.col("id").alias("n"), F.repeat(F.md5(F.col("id").cast("string")), 8).alias("body"))
    ranked = global_rank(df, [F.xxhash64("n").asc(), F.col("n").asc()])
    assert ranked.agg(F.count_distinct("rank"), F.min("rank"), F.max("rank")).first()[:] == (60_000, 1, 60_000)


def test_interrupted_table_write_does_not_block_the_next(spark, workdir):
    table = KeyedTable(spark, f"{workdir}/t", ["k"], T.StructType([T.StructField("k", T.IntegerType())]))
    table.upsert(spark.createDataFrame([(1,)], table.schema))
    os.makedirs(f"{workdir}/t/v000002")  # begun, never finished
    table.upsert(spark.createDataFrame([(2,)], table.schema))
    assert sorted(r.k for r in table.read().collect()) == [1, 2]


def test_only_whole_strict_json_objects_parse(spark):
    schema = T.StructType([T.StructField("a", T.IntegerType())])
    texts = ['{"a":1}', '{"a":1}] trailing', "{'a':1}", '{"a":1},{"a":2}', "", '{"a":1} x']
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    assert [r.i for r in df.where(parse_object(F.col("t"), schema).isNotNull()).collect()] == [0]
    arrays = spark.createDataFrame([(0, "[1]"), (1, "[1]}catch(e){z=[]"), (2, "['x']")], "i int, t string")
    assert [r.i for r in arrays.where(is_array_text(F.col("t"))).collect()] == [0]


def test_white_space_around_and_in_arrays(spark):
    texts = {"[]": [], " [ \t]\r\n": [], "[1 ] ": ["1"], "\n[1, 2\n]": ["1", "2"], '["世界 "]\t': ["世界 "], "[] 1]": None,
             "[1],[2]": None, "[1]\u3000": None, "[": None, "]": None, " ": None, "": None, None: None}
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    assert {r.t: r.found for r in rows.select("t", array_elements(F.col("t")).alias("found")).collect()} == texts


def test_long_arrays_take_little_more_than_their_parse(spark):
    rows = spark.range(200).select(F.concat(F.lit("["), F.repeat(F.lit(" "), 200_000), F.col("id"), F.lit("]")).alias("t")).persist()
    element = T.StringType()

    def seconds(parsed):
        start = time.perf_counter()
        assert rows.agg(F.sum(F.size(parsed))).first()[0] >= 200
        return time.perf_counter() - start

    alone, marked = F.from_json("t", T.ArrayType(element), STRICT), parse_array(F.col("t"), element)
    times = [(seconds(alone), seconds(marked)) for _ in range(4)]
    rows.unpersist()
    assert min(t for _, t in times) < 3.5 * min(t for t, _ in times), times


def test_upsert_rewrites_only_the_parts_it_touches(spark, workdir):
    schema = T.StructType([T.StructField("day", T.StringType()), T.StructField("k", T.LongType()), T.StructField("v", T.LongType())])
    table = KeyedTable(spark, f"{workdir}/dated", ["day", "k"], schema, F.col("day"))
    expected = {}

    def upsert(rows):
        expected.update({r[:2]: r for r in rows})
        table.upsert(spark.createDataFrame(rows, schema))
        assert {tuple(r) for r in table.read().collect()} == set(expected.values())

    upsert([("2020-03-01", i, i) for i in range(9)] + [("2020-03-02", i, i) for i in range(9)] + [(None, 1, 1)])
    files = {day: set(table.read().where(F.col("day") == day).inputFiles()) for day in ("2020-03-01", "2020-03-02")}
    upsert([("2020-03-02", 3, 33), ("2020-03-03", 1, 1)])
    upsert([(None, 1, 2), (None, 2, 2)])
    left = {f for f in table.read().inputFiles() if "part=2020-03-01" in f}
    assert left and left <= files["2020-03-01"]
    assert {name for name in os.listdir(f"{workdir}/dated/p000002") if name.startswith("part=")} == {"part=2020-03-02", "part=2020-03-03"}
    assert table.read(as_of=1).count() == 19
    table.replace(spark.createDataFrame([("2020-03-09", 1, 1)], schema))
    assert [tuple(r) for r in table.read().collect()] == [("2020-03-09", 1, 1)]
