"""Quality scores of documents: a Gaussian kernel machine on statistics of their texts.

Random Fourier features approximate the kernel, so that fitting is a ridge regression
whose normal equations are sums over rows: every task adds up its own share.  An isotonic
curve, fitted on labelled rows kept from the regression, turns its output into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseflow.llm.texts import SLICES_DDL, array_sums, map_arrow, packed_arrays, stored

FEATURES = 256
RIDGE = 1e-3
#: Steps of the regression's output that the calibration tells apart.
STEPS = 1000
_CLASSES = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t", b"\n", b".,;:", b"!?", b"|", b"#$%&*+<=>@^_~/\\{}[]",
            b"\"'()-`", bytes(range(128, 256))]
_MEMBERS = np.array([[byte in members for members in _CLASSES] for byte in range(256)], float)


def text_statistics(text: str | None) -> np.ndarray:
    """Length, character classes, repetition and line shape of a whole text; null is empty."""
    text = text or ""
    raw = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    words, lines = text.split(), text.split("\n")
    shares = np.bincount(raw, minlength=256) @ _MEMBERS / max(len(raw), 1)
    repeated = sum(map(eq, words, words[1:])) / max(len(words), 1)
    distinct = len(set(words)) / max(len(words), 1)
    return np.array([np.log1p(len(text)), np.log1p(len(words)), len(text) / (len(words) + 1), distinct, repeated,
                     distinct * np.log1p(len(words)), len(set(lines)) / len(lines), np.log1p(len(text) / len(lines)),
                     *np.sqrt(shares)])


STATISTICS = len(text_statistics(""))


@dataclass(frozen=True)
class QualityModel:
    """Scores rows of :func:`text_statistics`."""

    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    levels: np.ndarray
    chances: np.ndarray

    def raw(self, statistics: np.ndarray) -> np.ndarray:
        return fourier_features(statistics, self.centre, self.spread) @ self.weights

    def score(self, statistics: np.ndarray) -> np.ndarray:
        return np.interp(self.raw(statistics), self.levels, self.chances)


def fourier_features(statistics: np.ndarray, centre: np.ndarray, spread: np.ndarray, seed: int = 11) -> np.ndarray:
    """Cosines whose products approximate a Gaussian kernel on standardized statistics, and a constant."""
    random = np.random.default_rng(seed)
    directions = random.normal(0, 1 / np.sqrt(statistics.shape[1]), (statistics.shape[1], FEATURES - 1))
    shifts = random.uniform(0, 2 * np.pi, FEATURES - 1)
    waves = np.cos(np.clip((statistics - centre) / spread, -6, 6) @ directions + shifts) * np.sqrt(2 / FEATURES)
    return np.column_stack([waves, np.ones(len(statistics))])


def isotonic(levels: np.ndarray, hits: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rising shares of hits over ascending levels: neighbours out of order are pooled."""
    pools: list[list[float]] = []
    for level, hit, row in zip(levels, hits, rows):
        pools.append([level * row, hit, row])
        while len(pools) > 1 and pools[-2][1] * pools[-1][2] >= pools[-1][1] * pools[-2][2]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    sums = np.array(pools, float)
    return sums[:, 0] / sums[:, 2], (sums[:, 1] + 0.5) / (sums[:, 2] + 1)


def statistics_of(documents: DataFrame) -> DataFrame:
    """``doc_id`` and the statistics of each text, stored: texts are read once for all later steps."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [text_statistics(text.as_py()) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, pa.list_(pa.float64()))],
                                             ["doc_id", "statistics"])

    return stored(map_arrow(documents.select(F.col("doc_id").cast("long"), "text"), run,
                            "doc_id long, statistics array<double>"), "text-statistics")


def fit_quality(statistics: DataFrame, labels: DataFrame) -> QualityModel | None:
    """Fit on all labelled documents; two thirds go to the regression, the rest to the calibration.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1); rows with a null are left out.  Gives no
    model if either share has no rows.
    """
    third = F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0
    known = stored(statistics.join(labels.where(F.col("quality").isin(0, 1)).select(F.col("doc_id").cast("long"), "quality"),
                                   "doc_id").select("statistics", F.col("quality").cast("double").alias("quality"),
                                                    third.alias("calibrates")), "labelled")
    fitted = known.where(~F.col("calibrates"))
    each = [F.col("statistics")[i] for i in range(STATISTICS)]
    moments = fitted.agg(*map(F.avg, each), *map(F.stddev_pop, each)).first()
    if moments[0] is None or not known.where("calibrates").head(1):
        return None
    centre, spread = np.array(moments[:STATISTICS]), np.maximum(moments[STATISTICS:], 1e-6)

    def rows(batch: pa.RecordBatch) -> np.ndarray:
        return np.array(batch.column("statistics").to_pylist())

    def equations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FEATURES, FEATURES + 1))
        for batch in batches:
            if len(batch):
                features = fourier_features(rows(batch), centre, spread)
                total += features.T @ np.column_stack([features, batch.column("quality").to_numpy()])
        yield packed_arrays({"equations": total})

    sums = array_sums(map_arrow(fitted, equations, SLICES_DDL))["equations"].reshape(FEATURES, -1)
    ridge = RIDGE * sums[-1, -2] * np.eye(FEATURES) / FEATURES
    weights = np.linalg.solve(sums[:, :-1] + ridge, sums[:, -1])
    model = QualityModel(centre, spread, weights, np.array([0.0, 1.0]), np.array([0.0, 1.0]))

    def output(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                yield pa.RecordBatch.from_arrays([pa.array(model.raw(rows(batch))), batch.column("quality")],
                                                 ["raw", "quality"])

    step = F.floor(F.greatest(F.lit(-1.0), F.least(F.lit(2.0), "raw")) * STEPS)
    curve = (map_arrow(known.where("calibrates"), output, "raw double, quality double").groupBy(step.alias("step"))
             .agg(F.avg("raw"), F.sum("quality"), F.count(F.lit(1))).orderBy("step").collect())  # 3 * STEPS + 1 at most
    levels, chances = isotonic(*np.array([r[1:] for r in curve], float).T)
    return QualityModel(centre, spread, weights, levels, chances)


def quality_scores(statistics: DataFrame, model: QualityModel | None) -> DataFrame:
    """``doc_id`` and ``score``, the chance that a document is of good quality; 0.5 without a model."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                scores = model.score(np.array(batch.column("statistics").to_pylist())) if model else [0.5] * len(batch)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())],
                                                 ["doc_id", "score"])

    return map_arrow(statistics, run, "doc_id long, score double")


def quality_of_text(model: QualityModel | None) -> Column:
    """The score as a function of the column ``text``, for filtering documents where they lie."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        if model is None or not len(texts):
            return pd.Series([0.5] * len(texts))
        return pd.Series(model.score(np.stack([text_statistics(text) for text in texts])))

    return score("text")


def score_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Quality of every document, learnt from two thirds of the labels.

    ``documents`` needs ``doc_id`` and ``text`` and ``labels`` needs ``doc_id`` and ``quality``;
    other columns are ignored.  Labels of documents that are held out, by a checksum of their
    id, are never read.  Null and empty texts are scored like others, as are null and repeated
    ids.  Returns ``doc_id, held_out, score, predicted``.
    """
    statistics = statistics_of(documents)
    model = fit_quality(statistics, labels.where(~held_out("doc_id")))
    return quality_scores(statistics, model).select(
        "doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def held_out(doc_id: str) -> Column:
    """Whether a document is for testing only: a third of them is."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))
