"""Language identification with character language models.

Each language gets an interpolated Kneser-Ney model of its letters: runs of up to
four characters, with anything but letters read as one space.  The models are
sorted arrays, fitted from counts over all training texts.  A text has the language
under whose model its cross-entropy per character is lowest.  It is rejected, as
in none of the languages, where that is nearer to what texts of other languages have
under this model than to what its own have.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sectorlake.llm.arrow_text import slices

ORDER = 4
BITS = 15  # of each character
PLAIN = 1 << 14  # characters from here on, as Chinese ones, share codes among themselves
DISCOUNT = 0.75
SPACE = ord(" ")
RESULT = "doc_id long, lang_pred string, score double, cross_entropy double, accepted boolean"
_OTHER = re.compile(r"[\W\d_]+")


@dataclass(frozen=True)
class Order:
    """The n-grams of one length, sorted, with their share after discounting.

    For each context, also sorted, ``rest`` is the share left to shorter contexts.
    """

    gram: np.ndarray
    share: np.ndarray
    context: np.ndarray
    rest: np.ndarray


@dataclass(frozen=True)
class Models:
    languages: list[str]
    orders: list[list[Order]]  # by language, from single characters on
    limits: np.ndarray         # cross-entropy from which a text is rejected


def grams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The last ``ORDER`` characters at each letter or space, and the text each is of."""
    plain = [_OTHER.sub(" ", x.lower()).strip() if x else "" for x in texts]
    # Signs such as a half or a raised two are read as parts of words, but aren't letters.
    plain = [x if any(map(str.isalpha, x)) else "" for x in plain]
    sizes = np.array([len(x) + 1 if x else 0 for x in plain])
    lead = " " * (ORDER - 1)
    joined = "".join(f"{lead}{x} " for x in plain if x)
    chars = np.frombuffer(joined.encode("utf-32-le", "replace"), "<u4").astype(np.int64)
    chars = np.where(chars < PLAIN, chars, PLAIN | (chars & (PLAIN - 1)))
    code = np.zeros(max(len(chars) - ORDER + 1, 0), np.int64)
    for i in range(ORDER):
        code = (code << BITS) | chars[i:len(code) + i]
    used = sizes[sizes > 0]
    text = np.repeat(np.flatnonzero(sizes), used)
    # Each text adds ORDER - 1 leading spaces, where no run of its own ends.
    at = np.arange(len(text)) + np.repeat(np.arange(len(used)) * (ORDER - 1), used)
    return code[at], text


def _sums(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct sorted keys, and the sum of the values of each."""
    order = np.argsort(keys, kind="stable")
    keys, values = keys[order], values[order]
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    return keys[first], np.add.reduceat(values, first)


def kneser_ney(gram: np.ndarray, count: np.ndarray) -> list[Order]:
    """Model of one language from the counts of its longest n-grams.

    An n-gram below the longest counts as often as different characters precede it.
    """
    orders = []
    for size in range(ORDER, 0, -1):
        gram, count = _sums(gram, count.astype(float))
        context, total = _sums(gram >> BITS, count)
        _, kinds = _sums(gram >> BITS, np.ones(len(gram)))
        of = total[np.searchsorted(context, gram >> BITS)]
        orders.append(Order(gram, (count - DISCOUNT).clip(0) / of, context, DISCOUNT * kinds / total))
        gram = gram & ((1 << BITS * (size - 1)) - 1)
        count = np.ones(len(gram))
    return orders[::-1]


def _find(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, missing: float) -> np.ndarray:
    at = np.searchsorted(keys, wanted).clip(max=len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], missing)


def surprise(model: list[Order], gram: np.ndarray) -> np.ndarray:
    """-log2 of each last character's probability, given those before it."""
    chance = np.full(len(gram), 1 / (1 << BITS))
    for size, order in enumerate(model, start=1):
        part = gram & ((1 << BITS * size) - 1)
        chance = (_find(order.gram, order.share, part, 0.0)
                  + _find(order.context, order.rest, part >> BITS, 1.0) * chance)
    return -np.log2(chance)


def build(counts: pd.DataFrame) -> Models:
    """Models from counts (lang, gram, n), with their limits for rejection."""
    tables = {lang: (x["gram"].to_numpy(), x["n"].to_numpy(float))
              for lang, x in counts.groupby("lang", sort=True)}
    orders = [kneser_ney(*table) for table in tables.values()]
    cross = np.array([[np.average(surprise(model, gram), weights=n) for gram, n in tables.values()]
                      for model in orders])
    own = np.diag(cross)
    others = [np.delete(row, i).min() if len(row) > 1 else 2 * row[i] for i, row in enumerate(cross)]
    return Models(list(tables), orders, (own + np.maximum(others, own + 0.5)) / 2)


def fit(docs: DataFrame, max_grams: int = 300_000) -> Models:
    """Fit on all documents (text, lang); those with a null in either are left out.

    Every text is counted.  ``max_grams`` bounds each language's model: the most
    frequent n-grams are kept.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            langs = np.array(batch.column("lang").to_pylist(), object)
            texts = np.array(batch.column("text").to_pylist(), object)
            for lang in set(langs):
                gram, _ = grams(texts[langs == lang].tolist())
                if len(gram):
                    gram, n = _sums(gram, np.ones(len(gram), np.int64))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * len(gram)), pa.array(gram), pa.array(n)], ["lang", "gram", "n"])

    known = docs.select("text", "lang").where("text is not null and lang is not null")
    counts = known.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    # Gram ranks within slices of the hash first, so that no task sorts a whole language.
    part = F.pmod(F.xxhash64("gram"), F.lit(64))
    in_part = Window.partitionBy("lang", part).orderBy(F.desc("n"), "gram")
    kept = counts.withColumn("place", F.row_number().over(in_part)).where(F.col("place") <= max_grams // 64)
    return build(kept.select("lang", "gram", "n").toPandas())


def identify(spark: SparkSession, docs: DataFrame, models: Models) -> DataFrame:
    """Language of every document (doc_id, text).

    Texts that are null or hold no letter get ``und``, score 0 and no cross-entropy,
    as do all texts when there is no model.  The score is the language's probability,
    taking the text for at most 50 characters long.
    """
    shared = spark.sparkContext.broadcast(models)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        models = shared.value
        names = np.array([*models.languages, "und"], object)
        for batch in slices(batches, max_bytes=6 << 20):
            gram, text = grams(batch.column("text").to_pylist())
            kinds, at = np.unique(gram, return_inverse=True)
            length = np.bincount(text, minlength=batch.num_rows)
            none = (length == 0) | (not models.languages)
            bits = np.array([np.bincount(text, surprise(x, kinds)[at], batch.num_rows) if len(kinds)
                             else np.zeros(batch.num_rows) for x in models.orders]
                            or [np.zeros(batch.num_rows)]) / np.maximum(length, 1)
            best = bits.argmin(axis=0)
            lowest = bits.min(axis=0)
            score = 1 / np.exp2(-(bits - lowest) * np.minimum(length, 50)).sum(axis=0)
            limit = models.limits[best] if models.languages else np.zeros(len(best))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(names[np.where(none, len(names) - 1, best)], pa.string()),
                 pa.array(np.where(none, 0.0, score)), pa.array(lowest, mask=none),
                 pa.array(~none & (lowest <= limit))],
                ["doc_id", "lang_pred", "score", "cross_entropy", "accepted"])

    return docs.select("doc_id", "text").mapInArrow(measure, RESULT)
