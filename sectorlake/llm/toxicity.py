"""Toxicity scores from a sparse logistic regression over word n-grams.

Features are hashed words, pairs of neighbours and pairs with one word between;
each counts once per text.  The FTRL-proximal method fits them one document at a
time, with a learning rate per feature; its L1 penalty leaves few weights, which
are small enough to send to every executor.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sectorlake.llm.arrow_text import distinct, mix, per_text, slices, words_of

BITS = 22
# Text read at once: its features take some hundred bytes for each byte.
SLICE_BYTES = 1 << 19


@dataclass(frozen=True)
class Settings:
    """How the regression is fitted.

    ``max_documents`` bounds the sample of labelled documents; those with the
    smallest hash of their id are taken.
    """

    max_documents: int = 20_000
    passes: int = 5
    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 3.0
    l2: float = 0.0


@dataclass(frozen=True)
class Model:
    """Non-zero weights, by feature, and the number of examples they come from."""

    feature: np.ndarray
    weight: np.ndarray
    bias: float
    examples: int


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct features of each text: the text's index and the feature, sorted."""
    words = words_of(texts, marks=False)
    text, code = words.text.astype(np.uint64), words.code
    found = [(text << np.uint64(BITS)) | (code >> np.uint64(64 - BITS))]
    for gap in (1, 2):
        pair = mix(code[:-gap] * np.uint64(2 * gap + 1) + code[gap:]) >> np.uint64(64 - BITS)
        within = text[:-gap] == text[gap:]
        found.append(((text[:-gap] << np.uint64(BITS)) | pair)[within])
    keys = distinct(np.concatenate(found))
    return (keys >> np.uint64(BITS)).astype(np.int64), (keys & np.uint64((1 << BITS) - 1)).astype(np.int64)


def _sigmoid(x: np.ndarray | float) -> np.ndarray | float:
    return 1.0 / (1.0 + np.exp(-np.clip(x, -35, 35)))


def fit_ftrl(examples: list[tuple[np.ndarray, int]], settings: Settings) -> Model:
    """Fit by FTRL-proximal; an example is its distinct features and its label."""
    s, bias = settings, 1 << BITS
    z, n = np.zeros(bias + 1), np.zeros(bias + 1)

    def weights(x: np.ndarray) -> np.ndarray:
        limit = np.where(x == bias, 0.0, s.l1)
        kept = np.sign(z[x]) * np.maximum(np.abs(z[x]) - limit, 0)
        return -kept / ((s.beta + np.sqrt(n[x])) / s.alpha + s.l2)

    for _ in range(s.passes):
        for own, label in examples:
            x = np.append(own, bias)
            w = weights(x)
            slope = _sigmoid(w.sum()) - label
            grown = n[x] + slope * slope
            z[x] += slope - (np.sqrt(grown) - np.sqrt(n[x])) / s.alpha * w
            n[x] = grown
    used = np.flatnonzero((z[:-1] > s.l1) | (z[:-1] < -s.l1))
    w = weights(np.append(used, bias))
    return Model(used, w[:-1].astype(np.float32), float(w[-1]), len(examples))


def fit(spark: SparkSession, docs: DataFrame, labels: DataFrame,
        settings: Settings = Settings()) -> Model:
    """Fit on documents (doc_id, text) with a label (doc_id, label 0 or 1).

    Null labels and texts are left out; without any example all scores are 0.5.
    """

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples: list[tuple[int, np.ndarray, int]] = []
        for batch in slices(batches, max_bytes=SLICE_BYTES):
            text, feature = features(batch.column("text"))
            cuts = np.searchsorted(text, np.arange(1, batch.num_rows))
            examples += zip(batch.column("turn").to_pylist(), np.split(feature.astype(np.int32), cuts),
                            batch.column("label").to_pylist(), strict=True)
        examples.sort(key=lambda x: x[0])
        model = fit_ftrl([x[1:] for x in examples], settings)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(model.feature, [-1, -2])),
             pa.array(np.append(model.weight, [model.bias, model.examples]).astype(float))],
            ["feature", "weight"])

    known = labels.select("doc_id", F.col("label").cast("int").alias("label")).where("label in (0, 1)")
    sample = (known.withColumn("turn", F.xxhash64("doc_id"))
              .orderBy("turn", "doc_id", "label").limit(settings.max_documents))
    # At most max_documents rows of three numbers, so the texts needn't be shuffled.
    chosen = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(sample), "doc_id")
    rows = (chosen.select("text", "turn", "label").repartition(1)
            .mapInArrow(task, "feature long, weight double").toPandas())
    if not len(rows):
        return Model(np.zeros(0, np.int64), np.zeros(0, np.float32), 0.0, 0)
    feature, weight = rows["feature"].to_numpy(), rows["weight"].to_numpy()
    return Model(feature[feature >= 0], weight[feature >= 0].astype(np.float32),
                 float(weight[feature == -1][0]), int(weight[feature == -2][0]))


def score(spark: SparkSession, model: Model, text: Column | str) -> Column:
    """Probability that a text is toxic; a null or empty text has the model's base rate."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def toxicity(texts: pa.Array) -> pa.Array:
        weight = np.zeros(1 << BITS, np.float32)
        weight[shared.value.feature] = shared.value.weight

        def measure(part: pa.Array) -> np.ndarray:
            index, feature = features(part)
            return _sigmoid(shared.value.bias + np.bincount(index, weight[feature], len(part)))

        return per_text(texts, measure, SLICE_BYTES)

    return toxicity(text)
