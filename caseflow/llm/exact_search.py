"""Exact search for the largest inner products through an index of distances to pivots.

One more component, sqrt(M^2 - |v|^2) with M the longest vector's length, makes all
vectors equally long, so that the largest inner product is the smallest distance.  Each
vector is kept by its nearest pivot and its distance from it, in blocks that are
annuli around the pivot.  By the triangle inequality an annulus can hold a neighbour
within r of a query only if it overlaps [d - r, d + r], d being the query's distance from
the pivot.  The search begins with the annuli a query lies in and ends with those that the
scores found there don't rule out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.llm.texts import map_arrow, stored
from caseflow.llm.vector_blocks import matrix, ranked, search_blocks, store_blocks, usable_vectors, vector_sample

PIVOTS = 32
SAMPLE = 4096


def choose_pivots(sample: np.ndarray, count: int) -> np.ndarray:
    """Points of the sample that lie far from one another, each the farthest from those before."""
    chosen = [0]
    nearest = np.full(len(sample), np.inf)
    while len(chosen) < min(count, len(sample)):
        nearest = np.minimum(nearest, ((sample - sample[chosen[-1]]) ** 2).sum(1))
        if nearest.max() == 0:
            break
        chosen.append(int(nearest.argmax()))
    return sample[chosen]


def distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Distance of every point from every pivot."""
    squares = (points ** 2).sum(1)[:, None] + (pivots ** 2).sum(1) - 2 * points @ pivots.T
    return np.sqrt(np.maximum(squares, 0))


def largest_inner_products(table: DataFrame, is_query: str, k: int = 20, scale: float = 64.0,
                           key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` largest integer inner products of each query with every other row.

    Components count as ``floor(scale * x)``.  ``is_query`` is an SQL condition on the
    key, named ``id``, that picks the queries.  Ties go to the smaller key.  Rows that ``usable_vectors`` leaves
    out take no part; a row never finds another with its own key.  An empty table gives no
    rows.  Scores from 2^53 upwards are rounded to double precision.  Returns
    ``query_id, rank, vec_id, score``.
    """
    spark = table.sparkSession
    whole = F.transform("vector", lambda x: F.floor(x * F.lit(scale)).cast("double"))
    vectors = usable_vectors(table, key, vector).withColumn("vector", whole)
    norm = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    size = vectors.agg(F.max(norm).alias("longest"), F.count_if(F.expr(is_query)).alias("queries")).first()
    if size["longest"] is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    longest = size["longest"]

    def lifted(points: np.ndarray) -> np.ndarray:
        return np.column_stack([points, np.sqrt(np.maximum(longest - (points ** 2).sum(1), 0))])

    sample = vector_sample(vectors, SAMPLE)[1]
    pivots = choose_pivots(lifted(sample), PIVOTS)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                away = distances(lifted(matrix(batch.column("vector"))), pivots)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(away.argmin(1).astype(np.int32)), pa.array(away.min(1)), *batch.columns],
                    ["cell", "position", "id", "vector"])

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                points = matrix(batch.column("vector"))
                away = distances(np.column_stack([points, np.zeros(len(points))]), pivots)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(away))], ["query_id", "vector", "away"])

    index = store_blocks(map_arrow(vectors, place, "cell int, position double, id long, vector array<double>"),
                         "pivot-index")
    queries = map_arrow(vectors.where(is_query), ask, "query_id long, vector array<double>, away array<double>")
    annuli = index.select("block", "cell", "inner", "outer")
    asked = queries.select("query_id", "vector", F.posexplode("away").alias("cell", "distance"))
    home = F.col("distance").between(F.col("inner"), F.col("outer"))

    first = asked.join(annuli, "cell").where(home)
    near = stored(ranked(search_blocks(first, index, size["queries"], k), k), "first-annuli")
    # a query that has seen k rows needs no annulus farther away than the worst of them
    worst = near.where(F.col("rank") == k).select("query_id", F.col("score").alias("worst"))
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    reach = F.sqrt(F.greatest(length + F.lit(longest) - 2 * F.col("worst"), F.lit(0.0)))
    reach = (F.when(F.col("worst").isNull(), F.lit(float("inf"))).otherwise(reach)
             + F.lit(1e-6 * (1 + longest ** 0.5)))  # room for rounding
    rest = (asked.join(worst, "query_id", "left").withColumn("reach", reach).join(annuli, "cell")
            .where(~home & (F.col("inner") - F.col("distance") <= F.col("reach"))
                   & (F.col("distance") - F.col("outer") <= F.col("reach"))))
    found = near.drop("rank").unionByName(search_blocks(rest.select("query_id", "vector", "block"), index,
                                                        size["queries"], k))
    return ranked(found, k).withColumn("score", F.col("score").cast("long"))
