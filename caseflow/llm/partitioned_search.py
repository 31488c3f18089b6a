"""Approximate nearest neighbours through learned partitions.

A graph that joins each vector of a bounded sample to its nearest neighbours is cut into
equally large parts with few edges between them.  A small classifier then learns which parts
hold a vector's neighbours.  It places every row in its likeliest part and sends a query to
several of the most probable ones, whose rows are all compared with it exactly.  How many
parts are needed for the wanted recall is measured on the sample.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.llm.texts import map_arrow
from caseflow.llm.vector_blocks import (matrix, ranked, search_blocks, store_full_blocks, top_scores,
                                        usable_vectors, vector_sample)

#: The graph and the classifier are fitted on at most so many rows, chosen by a hash of the id.
SAMPLE = 8192
PARTS = 16
NEIGHBOURS = 10
RECALL = 0.95


def neighbour_graph(vectors: np.ndarray, count: int) -> np.ndarray:
    """For every vector the rows of its ``count`` nearest others, by inner product."""
    rows = np.arange(len(vectors))
    return np.array([near for _, near, _ in top_scores(rows, vectors, rows, vectors, count)])


def balanced_parts(vectors: np.ndarray, graph: np.ndarray, parts: int, sweeps: int = 8) -> np.ndarray:
    """Part of every vector: halves along main directions, then moves that cut fewer edges.

    No part grows beyond 5 % over its equal share.
    """
    part = np.zeros(len(vectors), int)
    for _ in range(parts.bit_length() - 1):
        halves = part * 2
        for p in np.unique(part):
            own = np.flatnonzero(part == p)
            centred = vectors[own] - vectors[own].mean(0)
            direction = np.linalg.eigh(centred.T @ centred)[1][:, -1]
            halves[own[np.argsort(centred @ direction, kind="stable")[len(own) // 2:]]] += 1
        part = halves
    most, sizes = int(1.05 * len(vectors) / parts) + 1, np.bincount(part, minlength=parts)
    for _ in range(sweeps):
        votes = np.zeros((len(vectors), parts))
        np.add.at(votes, (np.repeat(np.arange(len(graph)), graph.shape[1]), part[graph].ravel()), 1)
        np.add.at(votes, (graph.ravel(), np.repeat(part, graph.shape[1])), 1)
        gains = votes.max(1) - votes[np.arange(len(part)), part]
        for row in np.argsort(-gains, kind="stable")[:np.count_nonzero(gains > 0)]:
            to = votes[row].argmax()
            if sizes[to] < most:
                sizes[part[row]] -= 1
                sizes[to] += 1
                part[row] = to
    return part


class Router:
    """One hidden layer that gives the probability of each part."""

    def __init__(self, vectors: np.ndarray, wanted: np.ndarray, hidden: int = 128, steps: int = 600, seed: int = 7):
        random = np.random.default_rng(seed)
        self.scale = 1 / max(np.sqrt((vectors ** 2).mean()), 1e-300)
        shapes = ((vectors.shape[1], hidden), (hidden,), (hidden, wanted.shape[1]), (wanted.shape[1],))
        self.weights = [random.normal(0, (2 / s[0]) ** 0.5, s) if len(s) == 2 else np.zeros(s) for s in shapes]
        moments = [(np.zeros(s), np.zeros(s)) for s in shapes]
        for step in range(1, steps + 1):
            rows = random.integers(0, len(vectors), 512)
            inner, probable = self._run(vectors[rows])
            error = (probable - wanted[rows]) / len(rows)
            back = error @ self.weights[2].T * (inner > 0)
            slopes = (vectors[rows].T @ back * self.scale, back.sum(0), inner.T @ error, error.sum(0))
            for weight, slope, (mean, square) in zip(self.weights, slopes, moments):
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope ** 2 - square)
                weight -= 0.003 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)

    def _run(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        inner = np.maximum(vectors * self.scale @ self.weights[0] + self.weights[1], 0)
        scores = inner @ self.weights[2] + self.weights[3]
        powers = np.exp(scores - scores.max(1, keepdims=True))
        return inner, powers / powers.sum(1, keepdims=True)

    def order(self, vectors: np.ndarray) -> np.ndarray:
        """Parts of every vector, the most probable first."""
        return np.argsort(-self._run(vectors)[1], axis=1, kind="stable").astype(np.int32)


def fit_router(sample: np.ndarray, parts: int, k: int, recall: float) -> tuple[Router, int]:
    """A router for ``parts`` parts, and how many of them a query must see for ``recall``."""
    graph = neighbour_graph(sample, min(NEIGHBOURS, len(sample) - 1))
    part = balanced_parts(sample, graph, parts)
    wanted = np.eye(parts)[np.column_stack([part, part[graph]])].mean(1)
    router = Router(sample, wanted)
    order = router.order(sample)
    tested = np.arange(0, len(sample), max(1, len(sample) // 1000))
    near = [found for _, found, _ in top_scores(tested, sample[tested], np.arange(len(sample)), sample, k)]
    place = np.argsort(order, axis=1)  # place of each part in a query's order
    seen = np.concatenate([place[query, order[found, 0]] for query, found in zip(tested, near)])
    shares = np.cumsum(np.bincount(seen, minlength=parts)) / len(seen)
    return router, int(np.searchsorted(shares, recall)) + 1


def nearest_neighbours(table: DataFrame, is_query: str, k: int = 20, parts: int = PARTS, recall: float = RECALL,
                       key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` rows with the largest inner products found for each query.

    Every row is indexed.  ``is_query`` is an SQL condition on the key, named ``id``, that picks the queries;
    ``parts`` is a power of two.  Zero vectors and rows that ``usable_vectors`` leaves out
    take no part; a row never finds another with its own key; ties go to the smaller key.
    Tables of no more than ``parts * k`` rows are one part.  Returns ``query_id, rank, vec_id,
    score``, the score being the inner product of the given vectors in double precision.
    """
    vectors = usable_vectors(table, key, vector).where(F.exists("vector", lambda x: x != 0))
    sample = vector_sample(vectors, SAMPLE)[1]
    if len(sample) > parts * k:
        router, probes = fit_router(sample, parts, k, recall)
        order = router.order
    else:
        probes = 1

        def order(points: np.ndarray) -> np.ndarray:
            return np.zeros((len(points), 1), np.int32)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                cells = order(matrix(batch.column("vector")))[:, 0]
                yield pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(cells)), *batch.columns],
                                                 ["cell", "id", "vector"])

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                cells = order(matrix(batch.column("vector")))[:, :probes]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(cells))], ["query_id", "vector", "cells"])

    placed = map_arrow(vectors, place, "cell int, id long, vector array<double>")
    index = store_full_blocks(placed, "learned-parts")
    queries = map_arrow(vectors.where(is_query), ask, "query_id long, vector array<double>, cells array<int>")
    wanted = (queries.select("query_id", "vector", F.explode("cells").alias("cell"))
              .join(index.select("cell", "block"), "cell").select("query_id", "vector", "block"))
    return ranked(search_blocks(wanted, index, vectors.where(is_query).count(), k), k)
