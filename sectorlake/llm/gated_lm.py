"""A recurrent language model that scores whole documents.

Words are read as units: the most frequent words are units of their own, the others
share one with words of the same beginning.  A gated recurrent network predicts the
next unit in two steps, its class and the unit within the class; within a unit, words
have their smoothed share of the training tokens.  Each task trains the network on
its documents by truncated backpropagation, from a common start, and the results are
averaged.  Scoring carries the state through all windows of a document.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sectorlake.llm.arrow_text import mix, slices, words_of
from sectorlake.llm.storage import Scratch

END = np.uint64(1)  # code of the token after each text


@dataclass(frozen=True)
class Settings:
    """Size of the model and of its training.

    ``words`` units are single words and ``shared`` hold the others; ``classes`` divides
    their number.  ``lookup`` words have their counts sent to every task; counts of
    rarer ones are joined.  The common start is trained on ``start_documents``.
    """

    words: int = 1024
    shared: int = 512
    classes: int = 32
    hidden: int = 16
    lanes: int = 512
    window: int = 32
    rate: float = 0.05
    lookup: int = 200_000
    start_documents: int = 1500
    pool: int = 8_000_000

    @property
    def units(self) -> int:
        return self.words + self.shared


@dataclass(frozen=True)
class Vocabulary:
    """Frequent words by code, with counts and units, and the sums of each shared unit."""

    code: np.ndarray
    count: np.ndarray
    unit: np.ndarray
    share: np.ndarray  # log10 of the denominator within each unit
    tokens: int
    distinct: int


def _tokens(texts: pa.Array, shared: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Code and beginning of every token, and the number of tokens of each text."""
    words = words_of(texts)
    data = np.append(words.data, 0)
    second = np.where(words.end - words.start > 1, data[np.minimum(words.start + 1, len(data) - 1)], 0)
    first = data[words.start]
    pair = [np.where((x >= 65) & (x <= 90), x + 32, x).astype(np.uint64) for x in (first, second)]
    begin = mix(pair[0] * np.uint64(256) + pair[1]) % np.uint64(shared)
    ends = words.bounds[1:]
    return (np.insert(words.code, ends, END), np.insert(begin.astype(np.int64), ends, 0), np.diff(words.bounds) + 1)


def count_words(docs: DataFrame, settings: Settings) -> DataFrame:
    """Count every token of the documents: (code, begin, n)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            code, begin, _ = _tokens(batch.column("text"), settings.shared)
            code, first, n = np.unique(code, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(code.view(np.int64)), pa.array(begin[first].astype(np.int32)), pa.array(n)],
                ["code", "begin", "n"])

    return (docs.select("text").mapInArrow(count, "code long, begin int, n long")
            .groupBy("code").agg(F.min("begin").alias("begin"), F.sum("n").alias("n")))


def vocabulary(counts: DataFrame, settings: Settings) -> Vocabulary:
    """The frequent words and the sums of the units."""
    top = counts.orderBy(F.desc("n"), "code").limit(settings.lookup).toPandas()
    sums = counts.groupBy("begin").agg(F.sum("n").alias("n"), F.count("*").alias("kinds")).toPandas()
    single = top[:settings.words]
    total, kinds = np.zeros(settings.shared), np.zeros(settings.shared)
    total[sums["begin"]], kinds[sums["begin"]] = sums["n"], sums["kinds"]
    np.subtract.at(total, single["begin"].to_numpy(), single["n"].to_numpy())
    np.subtract.at(kinds, single["begin"].to_numpy(), 1)
    share = np.concatenate([np.log10(single["n"] + 0.5), np.zeros(settings.words - len(single)),
                            np.log10(total + 0.5 * (kinds + 1))])
    unit = np.where(np.arange(len(top)) < settings.words, np.arange(len(top)), settings.words + top["begin"])
    order = np.argsort(top["code"].to_numpy().view(np.uint64))
    return Vocabulary(top["code"].to_numpy().view(np.uint64)[order], top["n"].to_numpy()[order], unit[order],
                      share, int(sums["n"].sum()), int(sums["kinds"].sum()))


def _look_up(words: Vocabulary, code: np.ndarray, begin: np.ndarray,
             settings: Settings) -> tuple[np.ndarray, np.ndarray]:
    """Unit and count of each token; the count is 0 where it must be joined."""
    if not len(words.code):
        return settings.words + begin, np.zeros(len(code), np.int64)
    at = np.searchsorted(words.code, code).clip(max=len(words.code) - 1)
    known = words.code[at] == code
    return np.where(known, words.unit[at], settings.words + begin), np.where(known, words.count[at], 0)


class Network:
    """The gated recurrent network, with its weights in one vector."""

    def __init__(self, settings: Settings, weights: np.ndarray | None = None):
        s, h = settings, settings.hidden
        shapes = {"read": (s.units, 3 * h), "gates": (h, 2 * h), "new": (h, h), "class": (h, s.classes),
                  "class_bias": (s.classes,), "unit": (s.classes, h, s.units // s.classes),
                  "unit_bias": (s.classes, s.units // s.classes)}
        sizes = [int(np.prod(x)) for x in shapes.values()]
        if weights is None:
            weights = np.random.default_rng(3).normal(0, 0.1, sum(sizes))
        self.settings, self.weights = s, weights.astype(np.float32)
        self.squares = np.full(len(weights), 1e-4, np.float32)
        self.slopes = np.zeros_like(self.weights)
        self.w, self.d = ({name: part.reshape(shape) for (name, shape), part in
                           zip(shapes.items(), np.split(of, np.cumsum(sizes)[:-1]), strict=True)}
                          for of in (self.weights, self.slopes))

    def window(self, last: np.ndarray, begins: np.ndarray, wanted: np.ndarray, state: np.ndarray,
               learn: bool) -> tuple[np.ndarray, np.ndarray]:
        """Read a window (steps, lanes) of units; returns log chances and the state after it.

        ``last`` holds the units before the ``wanted`` ones (-1: none), and ``begins`` where
        a document begins and the state is cleared.
        """
        w, h = self.w, self.settings.hidden
        steps = []
        for t in range(len(last)):
            before = np.where(begins[t][:, None], np.float32(0), state)
            read = w["read"][last[t]]
            gates = 1 / (1 + np.exp(-(read[:, :2 * h] + before @ w["gates"])))
            keep, use = gates[:, :h], gates[:, h:]
            used = use * before
            new = np.tanh(read[:, 2 * h:] + used @ w["new"])
            state = new + keep * (before - new)
            steps.append((before, keep, use, used, new, state))
        hidden = np.concatenate([x[5] for x in steps])
        chances, slope = self._predict(hidden, wanted.ravel(), learn)
        if learn:
            self._back(steps, last, begins, slope.reshape(*last.shape, h))
        return chances.reshape(last.shape), state

    def _predict(self, hidden: np.ndarray, wanted: np.ndarray, learn: bool) -> tuple[np.ndarray, np.ndarray]:
        w, d = self.w, self.d
        real = np.flatnonzero(wanted >= 0)
        # Units are dealt to classes in turn, so that frequent ones are apart.
        kind, place = wanted[real] % self.settings.classes, wanted[real] // self.settings.classes
        order = np.argsort(kind, kind="stable")
        real, kind, place = real[order], kind[order], place[order]
        rows, out, slope = hidden[real], np.zeros(len(wanted), np.float32), np.zeros_like(hidden)
        scores = np.exp((rows @ w["class"] + w["class_bias"]).clip(-30, 30))
        scores /= scores.sum(axis=1, keepdims=True)
        each = np.arange(len(rows))
        chance = np.log(scores[each, kind])
        back = np.zeros_like(rows)
        if learn:
            scores[each, kind] -= 1
            d["class"] += rows.T @ scores
            d["class_bias"] += scores.sum(axis=0)
            back += scores @ w["class"].T
        cuts = np.searchsorted(kind, np.arange(self.settings.classes + 1))
        for c in range(self.settings.classes):
            part = slice(cuts[c], cuts[c + 1])
            if cuts[c] == cuts[c + 1]:
                continue
            inner = np.exp((rows[part] @ w["unit"][c] + w["unit_bias"][c]).clip(-30, 30))
            inner /= inner.sum(axis=1, keepdims=True)
            at = np.arange(len(inner)), place[part]
            chance[part] += np.log(inner[at])
            if learn:
                inner[at] -= 1
                d["unit"][c] += rows[part].T @ inner
                d["unit_bias"][c] += inner.sum(axis=0)
                back[part] += inner @ w["unit"][c].T
        out[real], slope[real] = chance, back
        return out, slope

    def _back(self, steps: list, last: np.ndarray, begins: np.ndarray, slope: np.ndarray) -> None:
        w, d, h = self.w, self.d, self.settings.hidden
        later = np.zeros_like(slope[0])
        read = np.zeros((*last.shape, 3 * h), np.float32)
        for t in range(len(last) - 1, -1, -1):
            before, keep, use, used, new, _ = steps[t]
            later = later + slope[t]
            to_new = later * (1 - keep) * (1 - new * new)
            to_used = to_new @ w["new"].T
            to_gates = np.concatenate([later * (before - new) * keep * (1 - keep),
                                       to_used * before * use * (1 - use)], axis=1)
            d["new"] += used.T @ to_new
            d["gates"] += before.T @ to_gates
            read[t, :, :2 * h], read[t, :, 2 * h:] = to_gates, to_new
            later = later * keep + to_used * use + to_gates @ w["gates"].T
            later[begins[t]] = 0
        units, rows = last.ravel(), read.reshape(-1, 3 * h)
        order = np.argsort(units, kind="stable")
        first = np.flatnonzero(np.r_[True, np.diff(units[order]) != 0])
        d["read"][units[order][first]] += np.add.reduceat(rows[order], first)

    def step(self, tokens: int) -> None:
        """Move the weights against the slopes, by a rate for each."""
        slope = self.slopes / np.float32(max(tokens, 1) ** 0.5)
        self.squares += slope * slope
        self.weights -= np.float32(self.settings.rate) * slope / np.sqrt(self.squares)
        self.slopes[:] = 0


def run(network: Network, units: np.ndarray, sizes: np.ndarray, learn: bool) -> np.ndarray:
    """Read documents side by side; returns the log10 chance of each one's units.

    Each lane reads whole documents one after another, with about as many tokens as
    the other lanes.
    """
    s = network.settings
    lanes = min(s.lanes, len(sizes))
    loads, dealt = [(0, i) for i in range(lanes)], [[] for _ in range(lanes)]
    starts = np.cumsum(sizes) - sizes
    for doc in np.argsort(-sizes, kind="stable").tolist():
        load, lane = heapq.heappop(loads)
        dealt[lane].append(doc)
        heapq.heappush(loads, (load + int(sizes[doc]), lane))
    order = [lane for _, lane in sorted(loads, reverse=True)]
    # All units in the order of reading, lane by lane; windows are cut from these.
    turns = np.array([doc for lane in order for doc in dealt[lane]], np.int32)
    document = np.repeat(turns, sizes[turns])
    first = np.cumsum(sizes[turns]) - sizes[turns]
    wanted = units[np.arange(len(document)) + np.repeat(starts[turns] - first, sizes[turns])]
    begins = np.zeros(len(document), bool)
    begins[first] = True
    # The unit before a document's first is that of an end.
    last = np.where(begins, np.int16(s.words - 1), np.roll(wanted, 1))
    filled = np.array(sorted((load for load, _ in loads), reverse=True), int)
    lane_start = np.cumsum(filled) - filled
    state, sums = np.zeros((lanes, s.hidden), np.float32), np.zeros(len(sizes))
    for at in range(0, int(filled.max(initial=0)), s.window):
        live = int(np.count_nonzero(filled > at))
        step = np.arange(at, min(at + s.window, filled[0]))[:, None]
        inside = step < filled[:live]
        place = np.where(inside, lane_start[:live] + step, 0)
        found, new = network.window(last[place], begins[place] & inside, np.where(inside, wanted[place], -1).astype(int),
                                    state[:live], learn)
        state[:live] = new
        sums += np.bincount(document[place[inside]], found[inside], len(sizes))
        if learn:
            network.step(int(np.count_nonzero(inside)))
    return sums / np.log(10)


def _pools(batches: Iterator[pa.RecordBatch], settings: Settings) -> Iterator[list[pa.RecordBatch]]:
    """Slices of a task's documents, taken together up to a number of bytes."""
    held, size = [], 0
    for batch in slices(batches):
        held.append(batch)
        size += batch.column("text").nbytes
        if size > 5 * settings.pool:
            yield held
            held, size = [], 0
    if held:
        yield held


def train(docs: DataFrame, words: Broadcast, settings: Settings, start: np.ndarray | None,
          passes: int = 1) -> np.ndarray:
    """Train on all documents, a network in each task; returns the mean weights.

    Networks count by the tokens they have read.  ``words`` is a shared Vocabulary.
    """
    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network, tokens = Network(settings, start), 0
        for pool in _pools(batches, settings):
            units, sizes = [], []
            for batch in pool:
                code, begin, size = _tokens(batch.column("text"), settings.shared)
                units.append(_look_up(words.value, code, begin, settings)[0].astype(np.int16))
                sizes.append(size)
            for _ in range(passes):
                run(network, np.concatenate(units), np.concatenate(sizes), learn=True)
            tokens += sum(map(len, units))
        if tokens:
            index = np.arange(-1, len(network.weights), dtype=np.int32)
            value = np.append(1.0, network.weights) * tokens
            yield pa.RecordBatch.from_arrays([pa.array(index), pa.array(value)], ["index", "value"])

    sums = (docs.select("text").mapInArrow(learn, "index int, value double").groupBy("index")
            .agg(F.sum("value").alias("value")).toPandas().sort_values("index"))
    if not len(sums):
        return Network(settings, start).weights
    return (sums["value"].to_numpy()[1:] / sums["value"].iloc[0]).astype(np.float32)


def score_documents(spark: SparkSession, docs: DataFrame, training: DataFrame,
                    settings: Settings = Settings()) -> DataFrame:
    """Score whole documents (doc_id, text) by a model of the training documents.

    Returns doc_id, n_tokens, n_known (seen in training), train_tokens, base_score (log10
    chance by smoothed token counts) and score (by the model).  A null text is empty and
    has only its end.  Without training documents all tokens are unseen.  Rows with a null
    or repeated id are scored each.
    """
    scratch = Scratch(spark, "language-model")
    counts = scratch.table(count_words(training, settings), "counts")
    words = vocabulary(counts, settings)
    shared = spark.sparkContext.broadcast(words)
    sample = training.select("text", F.xxhash64("doc_id").alias("turn")).orderBy("turn").limit(settings.start_documents)
    start = train(sample.repartition(1), shared, settings, None, passes=3)
    weights = spark.sparkContext.broadcast(train(training, shared, settings, start))
    columns = ("doc_id long, n_tokens long, known long, counted double, model double, "
               "rare array<struct<code:bigint,n:int>>")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = Network(settings, weights.value)
        for pool in _pools(batches, settings):
            parts = []
            for batch in pool:
                code, begin, size = _tokens(batch.column("text"), settings.shared)
                unit, count = _look_up(shared.value, code, begin, settings)
                text = np.repeat(np.arange(len(size)), size)
                rare = np.flatnonzero(count == 0)
                order = rare[np.lexsort((code[rare], text[rare]))]
                new = np.flatnonzero(np.r_[True, (np.diff(text[order]) != 0) | (code[order][1:] != code[order][:-1])]
                                     ) if len(order) else order
                lists = pa.ListArray.from_arrays(
                    pa.array(np.searchsorted(text[order][new], np.arange(len(size) + 1)).astype(np.int32)),
                    pa.StructArray.from_arrays([pa.array(code[order][new].view(np.int64)),
                                                pa.array(np.diff(np.r_[new, len(order)]).astype(np.int32))],
                                               ["code", "n"]))
                counted = np.bincount(text, np.where(count > 0, np.log10(count + 0.5), 0), len(size))
                within = np.bincount(text, shared.value.share[unit], len(size))
                parts.append((unit.astype(np.int16), size, within,
                              [batch.column("doc_id"), pa.array(size),
                               pa.array(np.bincount(text, count > 0, len(size)).astype(np.int64)),
                               pa.array(counted)], lists))
            found = run(network, np.concatenate([x[0] for x in parts]), np.concatenate([x[1] for x in parts]),
                        learn=False)
            for _, size, within, plain, lists in parts:
                own, found = found[:len(size)], found[len(size):]
                yield pa.RecordBatch.from_arrays([*plain, pa.array(own - within), lists],
                                                 ["doc_id", "n_tokens", "known", "counted", "model", "rare"])

    scored = scratch.keyed(docs.select("doc_id", "text").mapInArrow(score, columns), "scored")
    rare = scored.select("row_key", F.explode("rare").alias("at")).select("row_key", "at.code", "at.n")
    count = F.coalesce(F.col("count"), F.lit(0))
    found = (rare.join(counts.select("code", F.col("n").alias("count")), "code", "left").groupBy("row_key")
             .agg(F.sum(F.col("n") * F.log10(count + 0.5)).alias("more"),
                  F.sum(F.when(count > 0, F.col("n")).otherwise(0)).alias("seen")))
    counted = F.col("counted") + F.coalesce("more", F.lit(0.0))
    every = float(np.log10(words.tokens + 0.5 * (words.distinct + 1)))
    return scored.drop("rare").join(found, "row_key", "left").select(
        "doc_id", "n_tokens", (F.col("known") + F.coalesce("seen", F.lit(0))).alias("n_known"),
        F.lit(words.tokens).cast("long").alias("train_tokens"),
        (counted - F.col("n_tokens") * every).alias("base_score"), (F.col("model") + counted).alias("score"))
