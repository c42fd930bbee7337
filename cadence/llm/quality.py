"""Quality scores: ridge regression on random Fourier features, calibrated to probabilities.

A few statistics describe each whole text. Random cosines of them approximate a Gaussian kernel, which lets a linear
model follow curved borders. Every partition adds up its share of the normal equations, so labelled data of any size
fits with one small matrix. Isotonic regression then maps the linear scores to probabilities.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.llm.stored import stored

COSINES = 192
KERNEL_WIDTH = 3.0
PENALTY = 1e-3
SCORE_STEPS = 500  # linear scores are rounded to this part of one before calibration

_KINDS = np.zeros(256, np.int64)  # kinds of bytes: 0 other control characters, then as assigned
for _kind, _bytes in enumerate([b" ", b"\t\n\r", b"0123456789", b".,;:?'\"()-", bytes(range(65, 91)), bytes(range(97, 123)),
                                bytes(range(128, 256)), b"!#$%&*+/<=>@[\\]^_`{|}~"], 1):
    _KINDS[list(_bytes)] = _kind
STATISTICS = 19


def text_statistics(text: str | None) -> np.ndarray:
    """Length, shares of kinds of bytes, word lengths, entropy and repetition of a whole text; a null is empty."""
    raw = (text or "").encode("utf-8", "replace")
    size = len(raw)
    data = np.frombuffer(raw, np.uint8)
    out = np.zeros(STATISTICS)
    if not size:
        return out
    counts = np.bincount(data, minlength=256)
    share = counts / size
    kinds = np.bincount(_KINDS, counts, 9)
    spaces = kinds[1] + kinds[2]
    used = share[share > 0]
    gaps = np.diff(np.concatenate([[-1], np.flatnonzero((data == 32) | (data == 10)), [size]])) - 1
    out[0] = np.log1p(size)
    out[1:10] = kinds / size
    out[10] = np.log1p((size - spaces) / (spaces + 1))  # mean word length
    out[11] = -(used * np.log2(used)).sum()
    out[12] = len(zlib.compress(raw, 1)) / (size + 20)
    out[13] = np.log1p(gaps.max())
    out[14] = gaps.std() / (gaps.mean() + 1)
    out[15] = np.mean(gaps[1:] == gaps[:-1]) if len(gaps) > 1 else 0
    out[16] = counts[10] / (spaces + 1)  # line breaks among blanks
    out[17] = kinds[5] / (kinds[5] + kinds[6] + 1)  # capitals among ASCII letters
    out[18] = kinds[8] / (spaces + 1)  # symbols per word
    return out


def with_statistics(docs: DataFrame) -> DataFrame:
    """`doc_id` and `stats` of every document."""

    def describe(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"doc_id": frame["doc_id"], "stats": [text_statistics(t) for t in frame["text"]]})

    return docs.select("doc_id", "text").mapInPandas(
        describe, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, stats array<double>"
    )


@dataclass
class QualityModel:
    """Everything needed to score statistics; `steps` and `chances` are the calibration curve."""

    centre: np.ndarray
    spread: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    steps: np.ndarray
    chances: np.ndarray

    def features(self, stats: np.ndarray) -> np.ndarray:
        scaled = np.clip((stats - self.centre) / self.spread, -8, 8)
        waves = np.cos(scaled @ self.frequencies + self.phases) * np.sqrt(2 / COSINES)
        return np.concatenate([waves, scaled, np.ones((len(stats), 1))], 1)

    def linear(self, stats: np.ndarray) -> np.ndarray:
        return self.features(stats) @ self.weights

    def score(self, stats: np.ndarray) -> np.ndarray:
        return np.clip(np.interp(self.linear(stats), self.steps, self.chances), 0, 1)


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(float) if len(column) else np.zeros((0, STATISTICS))


def fit_quality(described: DataFrame) -> QualityModel:
    """Fit on `stats` and `quality` (0 or 1); rows with a null in either are left out.

    Four fifths of the rows, by a hash of their statistics, fit the ridge weights and the others the calibration
    curve. With no labelled rows every score is 0.5; with labels of one kind it is that label.
    """
    spark = described.sparkSession
    rows = described.select("stats", F.col("quality").cast("double").alias("quality")).dropna()
    rows = rows.withColumn("tuning", F.pmod(F.xxhash64("stats"), F.lit(5)) == 0)
    each = [F.col("stats")[i] for i in range(STATISTICS)]
    found = rows.agg(*[F.avg(c) for c in each], *[F.stddev_pop(c) for c in each]).first()
    centre, spread = np.array(found[:STATISTICS], float), np.array(found[STATISTICS:], float)
    rng = np.random.default_rng(11)
    model = QualityModel(
        np.nan_to_num(centre), np.where(spread > 1e-9, spread, 1.0),
        rng.normal(0, 1 / KERNEL_WIDTH, (STATISTICS, COSINES)), rng.uniform(0, 2 * np.pi, COSINES),
        np.zeros(COSINES + STATISTICS + 1), np.array([0.0]), np.array([0.5]),
    )
    width = len(model.weights)

    def equations(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((width, width + 1))
        for frame in frames:
            features = model.features(_matrix(frame["stats"]))
            total += features.T @ np.column_stack([features, frame["quality"]])
        cells = np.triu(np.ones(total.shape, bool))
        yield pd.DataFrame({"cell": np.flatnonzero(cells), "value": total[cells]})

    sums = rows.where("not tuning").mapInPandas(equations, "cell int, value double").groupBy("cell").agg(F.sum("value"))
    cells = np.array(sums.collect(), float).reshape(-1, 2)
    total = np.zeros(width * (width + 1))
    total[cells[:, 0].astype(int)] = cells[:, 1]
    total = total.reshape(width, width + 1)
    square = np.triu(total[:, :-1], 1)
    square = square + square.T + np.diag(np.diag(total))
    penalty = PENALTY * max(square[-1, -1], 1.0) * np.eye(width)
    penalty[-1, -1] *= 1e-6  # the constant term is free
    model.weights = np.linalg.solve(square + penalty, total[:, -1])

    def linear(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rounded = np.clip(np.round(model.linear(_matrix(frame["stats"])) * SCORE_STEPS), -SCORE_STEPS, 2 * SCORE_STEPS)
            yield pd.DataFrame({"step": rounded.astype(int), "quality": frame["quality"]})

    # At most 3 * SCORE_STEPS + 1 rows, whatever the input.
    steps = rows.where("tuning").mapInPandas(linear, "step int, quality double").groupBy("step")
    steps = steps.agg(F.avg("quality").alias("label"), F.count("*").cast("double").alias("weight")).collect()
    if steps:
        curve = [(Vectors.dense(r["step"] / SCORE_STEPS), r["label"], r["weight"]) for r in steps]
        fitted = IsotonicRegression(weightCol="weight").fit(spark.createDataFrame(curve, ["features", "label", "weight"]))
        model.steps, model.chances = fitted.boundaries.toArray(), fitted.predictions.toArray()
    return model


def score_quality(described: DataFrame, model: QualityModel) -> DataFrame:
    """`doc_id` and `score` (0 to 1) of documents with `stats`."""

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"doc_id": frame["doc_id"], "score": model.score(_matrix(frame["stats"]))})

    schema = f"doc_id {described.schema['doc_id'].dataType.simpleString()}, score double"
    return described.select("doc_id", "stats").mapInPandas(score, schema)


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every text of `docs` by a model learnt from `labels` (`doc_id`, `quality`).

    Texts are read once; their statistics serve both fitting and scoring. Labels that are null or name no document are
    not used; a document with several labels counts once for each. Returns one row per input row.
    """
    described = stored(with_statistics(docs), "quality-statistics")
    model = fit_quality(described.join(labels.select("doc_id", "quality"), "doc_id"))
    return score_quality(described, model)
