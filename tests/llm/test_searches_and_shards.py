"""Vector searches and sharding against brute force on small made-up tables."""

import numpy as np
import pytest

from caseflow.llm.exact_search import largest_inner_products
from caseflow.llm.partitioned_search import balanced_parts, nearest_neighbours, neighbour_graph
from caseflow.llm.sharding import shard_records
from caseflow.llm.vector_blocks import store_blocks

SCHEMA = "vec_id long, embedding array<float>, cell int, vector string"
ODD = [(900, None), (920, [None] * 8), (940, [float("nan")] * 8), (960, [float("inf")] * 8), (None, [1.0] * 8), (980, [1.0])]


@pytest.fixture(scope="module")
def rows():
    random = np.random.default_rng(4)
    vectors = random.normal(size=(700, 8)).astype(np.float32)
    vectors[100:140] = vectors[100]  # equal rows tie
    return dict(enumerate(vectors.tolist()))


@pytest.fixture(scope="module")
def table(spark, rows):
    return spark.createDataFrame([(i, v, 1, "x") for i, v in [*rows.items(), *ODD]], SCHEMA)


def test_equal_vectors_are_dealt_to_several_tasks(spark):
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")  # so few rows would be put together again
    try:
        placed = spark.range(2000).selectExpr("0 as cell", "1.5D as position", "id", "array(1.0D, 2.0D) as vector")
        blocks = store_blocks(placed, "equal-vectors").collect()
    finally:
        spark.conf.set(setting, before)
    ids = [np.frombuffer(row.ids, np.int64) for row in blocks]
    assert sorted(np.concatenate(ids)) == list(range(2000))
    assert max(map(len, ids)) < 1000


def brute_force(rows, scores_of, k=20):
    ids = np.array(list(rows))
    vectors = np.array(list(rows.values()))
    for query in ids[ids % 20 == 0]:
        scores = scores_of(vectors, vectors[ids == query][0])
        order = [i for i in np.lexsort((ids, -scores)) if ids[i] != query][:k]
        yield from ((int(query), rank + 1, int(ids[i]), scores[i]) for rank, i in enumerate(order))


def test_exact_search_equals_brute_force(table, rows):
    got = sorted(map(tuple, largest_inner_products(table, "id % 20 = 0").collect()))
    assert got == [(q, r, i, int(s)) for q, r, i, s in brute_force(rows, lambda v, q: np.floor(64 * v) @ np.floor(64 * q))]


def test_learned_partitions_find_nine_of_ten(table, rows):
    got = {(r.query_id, r.vec_id): r.score for r in nearest_neighbours(table, "id % 20 = 0").collect()}
    true = {(q, i): s for q, _, i, s in brute_force(rows, lambda v, q: v @ q)}
    assert len(got) == len(true) and len(got.keys() & true.keys()) >= 0.9 * len(true)
    assert all(abs(got[pair] - true[pair]) < 1e-9 for pair in got.keys() & true.keys())


def test_searches_of_empty_and_tiny_tables(spark, table):
    three = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.5, 0.0]), (2, [0.0, 0.0])], "vec_id long, embedding array<float>")
    assert [r[:] for r in largest_inner_products(three, "id = 0").collect()] == [(0, 1, 1, 2048), (0, 2, 2, 0)]
    assert [r[:] for r in nearest_neighbours(three, "id = 0").collect()] == [(0, 1, 1, 0.5)]
    for search in (largest_inner_products, nearest_neighbours):
        assert search(table.limit(0), "id % 20 = 0").count() == 0


def test_parts_stay_balanced(rows):
    vectors = np.array(list(rows.values()))
    sizes = np.bincount(balanced_parts(vectors, neighbour_graph(vectors, 10), 8), minlength=8)
    assert sizes.max() <= 1.05 * len(vectors) / 8 + 1


def test_shards_number_their_rows_and_new_ones_only_take(spark):
    texts = [(i, None if i % 7 == 0 else "é" * (i % 5), "clash") for i in range(3000)] + [(None, "a", ""), (5, "a", ""), (5, "a", "")]
    records = spark.createDataFrame(texts, "doc_id long, text string, shard string")
    rows = shard_records(records, [1.0, 1.0, 2.0], [1.0, 1.0, 2.0, 1.0]).collect()
    for shard in range(3):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert {r.grown_shard for r in rows if r.grown_shard != r.shard} == {3}
    assert 0.45 < sum(r.shard == 2 for r in rows) / len(rows) < 0.55
    assert {r.size for r in rows if r.doc_id == 6} == {10} and len({r.shard for r in rows if r.doc_id == 5}) == 1
    assert shard_records(records.limit(0), [1.0]).count() == 0
