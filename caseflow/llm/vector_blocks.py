"""Blocks of vectors on shared storage, and the search of queries in chosen blocks.

A block holds at most ``BLOCK`` vectors of one cell that are neighbours by position, so
a crowded cell is many blocks.  A search multiplies matrices of at most ``QUERIES``
queries with one block at a time; nothing that grows with the data meets in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caseflow.llm.texts import map_arrow, smallest_hashes, stored

BLOCK = 4096
QUERIES = 2048
_AT_ONCE = 256
_BLOCKS = "block long, cell int, inner double, outer double, ids binary, vectors binary"


def usable_vectors(table: DataFrame, key: str, vector: str) -> DataFrame:
    """``id`` and ``vector`` (doubles) of the rows that can be compared.

    Left out are rows with a null key, a null vector, a null or non-finite component, or
    another number of components than most rows have.
    """
    rows = table.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False)))
    rows = rows.where(F.col("id").isNotNull() & (F.size("vector") > 0) & finite)
    usual = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    return rows.where(F.size("vector") == (usual["n"] if usual else 0))


def vector_sample(vectors: DataFrame, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors of at most ``size`` rows, the same ones in every run."""
    rows = smallest_hashes(vectors, "id", size=size).collect()
    return np.array([r["id"] for r in rows], np.int64), np.array([r["vector"] for r in rows], float)


def matrix(column: pa.Array) -> np.ndarray:
    """Rows of a list column of equally long lists."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def store_blocks(placed: DataFrame, name: str) -> DataFrame:
    """Store vectors given as ``cell, position, id, vector`` in blocks sorted by position.

    Equal vectors share a cell and a position: the id deals them to several tasks, so blocks may share a border.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        held: list[tuple] = []

        def block() -> pa.RecordBatch:
            nonlocal number, held
            cells, positions, ids, vectors = zip(*held)
            number, held = number + 1, []
            row = {"block": number, "cell": cells[0], "inner": positions[0], "outer": positions[-1],
                   "ids": np.array(ids, np.int64).tobytes(), "vectors": np.array(vectors).tobytes()}
            return pa.RecordBatch.from_pylist([row])

        for batch in batches:
            columns = [batch.column(c).to_pylist() for c in ("cell", "position", "id")]
            for row in zip(*columns, matrix(batch.column("vector"))):
                if held and (len(held) == BLOCK or held[0][0] != row[0]):
                    yield block().cast(_SCHEMA)
                held.append(row)
        if held:
            yield block().cast(_SCHEMA)

    order = "cell", "position", "id"
    dealt = placed.repartitionByRange(*order).sortWithinPartitions(*order)
    return stored(map_arrow(dealt, cut, _BLOCKS), name)


def store_full_blocks(placed: DataFrame, name: str) -> DataFrame:
    """Store vectors given as ``cell, id, vector`` in as few blocks as each cell needs."""
    def pack(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"block": [int(key[0]) << 40 | int(key[1])], "cell": [key[0]],
                             "ids": [rows["id"].to_numpy(np.int64).tobytes()],
                             "vectors": [np.stack(rows["vector"].to_numpy()).tobytes()]})

    placed = stored(placed, "placed-vectors")
    sizes = {row["cell"]: row["count"] for row in placed.groupBy("cell").count().collect()}  # a row for each part
    blocks = F.lit(1)
    for cell, size in sizes.items():
        blocks = F.when(F.col("cell") == cell, F.lit(-(-size // BLOCK))).otherwise(blocks)
    dealt = placed.withColumn("slice", F.pmod(F.xxhash64("id"), blocks))
    return stored(dealt.groupBy("cell", "slice").applyInPandas(pack, "block long, cell int, ids binary, vectors binary"), name)


_SCHEMA = pa.schema([("block", pa.int64()), ("cell", pa.int32()), ("inner", pa.float64()), ("outer", pa.float64()),
                     ("ids", pa.binary()), ("vectors", pa.binary())])


def top_scores(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
               k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per query its ``k`` largest inner products with other ids, ties to the smaller id.

    A matrix product picks the candidates; each score is then summed by itself, so equal
    vectors get equal scores wherever they stand.
    """
    for at in range(0, len(queries), _AT_ONCE):
        part = queries[at:at + _AT_ONCE]
        rough = part @ vectors.T
        rough[query_ids[at:at + _AT_ONCE, None] == ids] = -np.inf
        least = np.partition(rough, -k, axis=1)[:, -k] if rough.shape[1] > k else np.full(len(part), -np.inf)
        margin = 1e-9 * np.abs(np.where(np.isfinite(rough), rough, 0)).max(1, initial=0)
        for row, query_id, query in zip(range(len(part)), query_ids[at:].tolist(), part):
            near = np.flatnonzero((rough[row] >= least[row] - margin[row]) & (rough[row] > -np.inf))
            scores = (vectors[near] * query).sum(1)
            best = np.lexsort((ids[near], -scores))[:k]
            yield query_id, ids[near[best]], scores[best]


def search_blocks(wanted: DataFrame, blocks: DataFrame, queries: int, k: int) -> DataFrame:
    """Best ``k`` of every wanted pair of ``query_id, vector`` and ``block``.

    ``queries`` is the number of distinct queries: it says into how many groups those of a
    block are dealt.  Returns ``query_id, vec_id, score``.
    """
    groups = max(1, -(-queries // QUERIES))
    asked = wanted.withColumn("group", F.pmod(F.xxhash64("query_id"), F.lit(groups)).cast("int"))
    dealt = blocks.select(F.col("block").alias("searched"), "ids", "vectors",
                          F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group"))

    def score(asked: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(asked) and len(block):
            ids = np.frombuffer(block["ids"].iloc[0], np.int64)
            vectors = np.frombuffer(block["vectors"].iloc[0]).reshape(len(ids), -1)
            found = list(top_scores(asked["query_id"].to_numpy(), np.stack(asked["vector"].to_numpy()), ids, vectors, k))
        columns = zip(*((np.full(len(i), q), i, s) for q, i, s in found)) if found else ([], [], [])
        kinds = (np.int64, np.int64, float)
        return pd.DataFrame({name: np.concatenate(parts).astype(kind) if parts else np.array([], kind)
                             for name, parts, kind in zip(("query_id", "vec_id", "score"), columns, kinds)})

    return (asked.groupBy("block", "group").cogroup(dealt.groupBy("searched", "group"))
            .applyInPandas(score, "query_id long, vec_id long, score double"))


def ranked(found: DataFrame, k: int) -> DataFrame:
    """``query_id, rank, vec_id, score`` of each query's ``k`` best."""
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
