"""Near-duplicate documents: a similarity join on sets of word 5-grams.

Two documents are linked when the Jaccard similarity of their sets is 0.8 or more.
Candidates come from chosen paths: a set follows tokens sampled from it by shared
hash functions, so that similar sets often meet in the same bucket.  Large buckets
are split by further tokens until they are small, or until splitting no longer
parts their sets; all pairs in a bucket are then compared exactly, large ones in
square blocks.  Several independent runs give the wanted recall.

Documents with equal sets are compared once, as a class.  No table of pairs is
made: blocks return the number of links of each document and which documents they
connect.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sectorlake.llm.arrow_text import distinct, mix, slices, windows, words_of
from sectorlake.llm.spread import joined_by_hot_key, marked, without
from sectorlake.llm.storage import Scratch


SLICE_BYTES = 1 << 20


@dataclass(frozen=True)
class Settings:
    """Similarity of links and how candidates are found.

    In each run a set follows ``branches`` tokens per level; ``runs`` follows from the
    recall wanted for a pair at the threshold.  Buckets of up to ``small`` sets are not
    split, and larger ones at most ``levels`` times.
    """

    words: int = 5
    threshold: float = 0.8
    recall: float = 0.999
    branches: int = 2
    levels: int = 4
    small: int = 400

    @property
    def runs(self) -> int:
        found = self.threshold
        for _ in range(self.levels):
            found = 1 - (1 - self.threshold * found) ** self.branches
        return math.ceil(math.log(1 - self.recall) / math.log(1 - found))

    @property
    def tokens(self) -> int:
        """Number of tokens sampled from each set."""
        return self.runs * self.branches * (self.levels + 1)

    @property
    def least_shared(self) -> int:
        """Sampled tokens that two sets have in common if they are linked.

        Each is common with a chance equal to the similarity; one linked pair in 100,000 has fewer.
        """
        n, p, missed = self.tokens, self.threshold, 0.0
        for shared in range(n + 1):
            missed += math.comb(n, shared) * p**shared * (1 - p)**(n - shared)
            if missed > 1e-5:
                return shared
        return n


def shingles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct word n-grams of each text: 32-bit code and text, by text.

    A text of fewer words has one n-gram, of all its words.
    """
    words = words_of(texts)
    code, text = windows(words, size)
    counts = np.diff(words.bounds)
    for i in np.flatnonzero((counts > 0) & (counts < size)):
        own = np.zeros(1, np.uint64)
        for at in range(words.bounds[i], words.bounds[i + 1]):
            own = mix(own + words.code[at:at + 1])
        code, text = np.append(code, own), np.append(text, i)
    keys = distinct((text.astype(np.uint64) << np.uint64(32)) | (code >> np.uint64(32)))
    return (keys & np.uint64(0xFFFFFFFF)), (keys >> np.uint64(32)).astype(np.int64)


def signatures(docs: DataFrame, settings: Settings) -> DataFrame:
    """Per document with a word: a code of its set, the sampled tokens, and a byte of each."""
    count = settings.tokens
    columns = "row_key long, doc_id long, set_code long, size int, tokens array<int>, sketch binary"

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seeds = mix(np.arange(1, count + 1, dtype=np.uint64)) | np.uint64(1)
        for batch in slices(batches, max_bytes=SLICE_BYTES):
            code, text = shingles(batch.column("text"), settings.words)
            if not len(code):
                continue
            first = np.flatnonzero(np.r_[True, text[1:] != text[:-1]])
            mixed = mix(code + np.uint64(1))
            sizes = np.diff(np.r_[first, len(text)])
            sets = np.add.reduceat(mixed, first) ^ mix(sizes.astype(np.uint64))
            lowest = np.stack([np.minimum.reduceat((mixed * seed) >> np.uint64(32), first) for seed in seeds], 1)
            flat = pa.array(lowest.astype(np.uint32).view(np.int32).ravel())
            sketch = mix(lowest).astype(np.uint8)
            tokens = pa.ListArray.from_arrays(pa.array(np.arange(0, flat.__len__() + 1, count, dtype=np.int32)), flat)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(x).take(pa.array(text[first])) for x in ("row_key", "doc_id")),
                 pa.array(sets.view(np.int64)), pa.array(sizes.astype(np.int32)), tokens,
                 pa.array([x.tobytes() for x in sketch], pa.binary())],
                ["row_key", "doc_id", "set_code", "size", "tokens", "sketch"])

    return docs.select("row_key", "doc_id", "text").mapInArrow(sign, columns)


def _children(rows: DataFrame, sets: DataFrame, level: int, settings: Settings) -> DataFrame:
    """Follow the tokens of a level from each node (node, run, row_key)."""
    width = settings.branches * settings.runs
    branch = F.explode(F.sequence(F.lit(0), F.lit(settings.branches - 1)))
    at = F.lit(level * width) + F.col("run") * settings.branches + F.col("branch")
    return (rows.join(sets.select("row_key", "tokens"), "row_key").withColumnRenamed("node", "parent").withColumn("branch", branch)
            .withColumn("node", F.xxhash64("parent", "run", "branch", F.get("tokens", at))).drop("tokens", "branch"))


def similar_groups(node: np.ndarray, size: np.ndarray, sketch: np.ndarray, settings: Settings) -> np.ndarray:
    """First position that each set is connected to by pairs of its node that may be linked.

    ``node`` is sorted.  Sets without such a pair keep their own position.
    """
    at, step, pairs = np.arange(len(node)), 0, [np.zeros((2, 0), np.int64)]
    while len(at):
        step += 1
        at = at[at + step < len(node)]
        at = at[node[at] == node[at + step]]
        low, high = np.minimum(size[at], size[at + step]), np.maximum(size[at], size[at + step])
        near = at[low >= settings.threshold * high - 1e-3]
        near = near[(sketch[near] == sketch[near + step]).sum(axis=1) >= settings.least_shared]
        pairs.append(np.stack([near, near + step]))
    one, other = np.concatenate(pairs, axis=1)
    label = np.arange(len(node))
    while (label[one] != label[other]).any():
        lowest = np.minimum(label[one], label[other])
        np.minimum.at(label, one, lowest)
        np.minimum.at(label, other, lowest)
        label = label[label]
    return label


def promising(rows: DataFrame, settings: Settings) -> DataFrame:
    """Part small buckets into groups of sets with similar sizes and samples.

    ``rows`` has node, row_key, members, size and sketch.  Most sets that only share a passage
    are alone then and left out, before any text is moved; groups that meet again in other
    buckets are the same there, and so compared once.
    """
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in itertools.chain(batches, [None]):
            if batch is None:
                table, rest = rest, None
            else:
                table = pa.Table.from_batches([batch]) if rest is None else pa.concat_tables([rest, pa.Table.from_batches([batch])])
            if not table:
                continue
            node = table["node"].to_numpy()
            if batch is not None:  # the last bucket may go on in the next batch
                whole = int(np.searchsorted(node, node[-1]))
                table, rest, node = table.slice(0, whole), table.slice(whole), node[:whole]
            sketch = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint8).reshape(-1, settings.tokens)
            group = similar_groups(node, table["size"].to_numpy(), sketch, settings)
            kept = np.bincount(group, minlength=len(node))[group] > 1
            row_key = table["row_key"].to_numpy()
            names = mix(mix(node.view(np.uint64)) + row_key[group].view(np.uint64)).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(x[kept]) for x in (names, row_key, table["members"].to_numpy())], ["node", "row_key", "members"])

    return (rows.select("node", "row_key", "members", "size", "sketch").repartition("node").sortWithinPartitions("node")
            .mapInArrow(task, "node long, row_key long, members long"))


def leaves(scratch: Scratch, sets: DataFrame, settings: Settings) -> DataFrame:
    """Buckets to compare (node, row_key, members), from sets (row_key, tokens, size, sketch)."""
    def sized(rows: DataFrame, name: str) -> DataFrame:
        """Rows of nodes with two sets or more, with their number."""
        sizes = scratch.table(rows.groupBy("node").agg(F.count("*").alias("members"))
                              .where("members > 1"), f"sizes-{name}")
        return scratch.table(rows.join(sizes, "node"), f"nodes-{name}")

    width = settings.branches * settings.runs
    starts = F.transform(F.slice("tokens", 1, width), lambda token, i: F.struct(
        F.floor(i / settings.branches).cast("int").alias("run"),
        F.xxhash64(F.lit(0).cast("long"), F.floor(i / settings.branches), i % settings.branches, token).alias("node")))
    nodes = sized(sets.select("row_key", F.inline(starts)).select("node", "run", "row_key"), "0")
    found = [nodes.where(F.col("members") <= settings.small)]
    for level in range(1, settings.levels + 1):
        large = nodes.where(F.col("members") > settings.small).select("node", "run", "row_key", "members")
        if large.isEmpty():
            break
        children = sized(_children(large.withColumnRenamed("members", "before"), sets, level, settings), str(level))
        # Where half of the sets stay together, they are alike and splitting is no use.
        alike = scratch.table(
            children.groupBy("parent").agg(F.max(F.col("members") / F.col("before")).alias("part"))
            .where("part >= 0.5").select(F.col("parent").alias("node")), f"alike-{level}")
        found.append(large.join(alike, "node", "left_semi"))
        nodes = children.join(alike.withColumnRenamed("node", "parent"), "parent", "left_anti")
        if level < settings.levels:
            found.append(nodes.where(F.col("members") <= settings.small))
        else:
            found.append(nodes)
    every = found[0].select("node", "row_key", "members")
    for rows in found[1:]:
        every = every.union(rows.select("node", "row_key", "members"))
    few = every.where(F.col("members") <= settings.small).join(sets.select("row_key", "size", "sketch"), "row_key")
    every = scratch.table(promising(few, settings).union(
        every.where(F.col("members") > settings.small).select("node", "row_key", "members")), "near")
    # Buckets with the same members are compared once.
    kinds = every.groupBy("node").agg(F.count("*").alias("n"), F.sum(F.xxhash64("row_key") % (1 << 40)).alias("sum"),
                                      F.sum(F.xxhash64("row_key", F.lit(1)) % (1 << 40)).alias("other"))
    kept = scratch.table(kinds.groupBy("n", "sum", "other").agg(F.min("node").alias("node")).select("node"), "kept")
    return scratch.table(every.join(kept, "node", "left_semi"), "leaves")


def overlaps(codes: np.ndarray, member: np.ndarray, count: int) -> np.ndarray:
    """Number of codes that each pair of ``count`` sets shares.

    Codes held by the same sets are taken together, so that many alike sets
    need few columns.
    """
    order = np.argsort(codes, kind="stable")
    codes, member = codes[order], member[order]
    first = np.flatnonzero(np.r_[True, codes[1:] != codes[:-1]])
    holders = mix(np.arange(1, count + 1, dtype=np.uint64))
    _, sample, weight = np.unique(np.add.reduceat(holders[member], first), return_index=True, return_counts=True)
    sizes = np.diff(np.r_[first, len(codes)])
    shared = np.zeros((count, count), np.float32)
    sample, weight = sample[sizes[sample] > 1], weight[sizes[sample] > 1]
    for at in range(0, len(sample), 4096):
        columns = sample[at:at + 4096]
        table = np.zeros((count, len(columns)), np.float32)
        spread = np.repeat(np.arange(len(columns)), sizes[columns])
        inside = np.arange(len(spread)) - np.repeat(np.cumsum(sizes[columns]) - sizes[columns], sizes[columns])
        table[member[first[columns][spread] + inside], spread] = 1
        shared += (table * weight[at:at + 4096].astype(np.float32)) @ table.T
    return shared


def components(links: np.ndarray) -> np.ndarray:
    """Lowest position that each row of a symmetric link table is connected to."""
    label = np.arange(len(links))
    while True:
        reached = np.where(links, label, len(label)).min(axis=1, initial=len(label))
        new = np.minimum(label, reached)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _compare(block: tuple[int, int, int], rows: list[dict], threshold: float) -> pa.RecordBatch:
    """Links among the sets of a block, or between its two sides."""
    node, left, right = block
    size = np.array([len(x["codes"]) for x in rows])
    shared = overlaps(np.concatenate([x["codes"] for x in rows]), np.repeat(np.arange(len(rows)), size), len(rows))
    links = shared >= threshold * (size[:, None] + size[None, :] - shared) - 1e-3
    np.fill_diagonal(links, False)
    if left != right:
        side = np.array([x["side"] for x in rows])
        links &= side[:, None] != side[None, :]
    group = components(links)
    # A pair counts in the first bucket that holds both.
    earlier = [[x for x in row["buckets"] if x < node] for row in rows]
    names = {x: i for i, x in enumerate({x for row in earlier for x in row})}
    if names:
        table = np.zeros((len(rows), len(names)), np.float32)
        for i, row in enumerate(earlier):
            table[i, [names[x] for x in row]] = 1
        links &= (table @ table.T) == 0
    weight = np.array([x["copies"] for x in rows])
    ids = np.array([x["row_key"] for x in rows])
    linked = np.bincount(group, minlength=len(rows))[group] > 1
    key = mix(np.array([node & (2**64 - 1), left * 65536 + right], np.uint64))
    names_of = mix(ids[group].astype(np.uint64) + key[0] ^ key[1]).view(np.int64)
    return pa.RecordBatch.from_arrays(
        [pa.array(ids[linked]), pa.array(names_of[linked]), pa.array((links @ weight)[linked])],
        ["row_key", "group", "links"])


def compared(docs: DataFrame, buckets: DataFrame, settings: Settings) -> DataFrame:
    """Compare all pairs of every bucket: (row_key, group, links) of linked documents.

    ``buckets`` has a row per document: row_key, copies and its nodes with their sizes.
    """
    def codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, max_bytes=SLICE_BYTES):
            code, text = shingles(batch.column("text"), settings.words)
            offsets = np.searchsorted(text, np.arange(batch.num_rows + 1)).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(code.astype(np.uint32).view(np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column("row_key"), lists], ["row_key", "codes"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, rows = None, []
        for batch in batches:
            offsets = batch.column("codes").offsets.to_numpy()
            flat = batch.column("codes").values.to_numpy()
            plain = batch.drop_columns(["codes"]).to_pylist()
            for i, row in enumerate(plain):
                key = (row["node"], row["left"], row["right"])
                if key != block:
                    if len(rows) > 1:
                        yield _compare(block, rows, settings.threshold)
                    block, rows = key, []
                row["codes"] = flat[offsets[i]:offsets[i + 1]].copy()
                rows.append(row)
        if len(rows) > 1:
            yield _compare(block, rows, settings.threshold)

    texts = marked(docs.select("row_key", "text"), buckets, "row_key").where("maybe").drop("maybe")
    # Codes take less room in the join than texts.
    sets = texts.mapInArrow(codes, "row_key long, codes array<int>").join(buckets, "row_key")
    parts = F.ceil(F.col("at.members") / settings.small)
    placed = (sets.withColumn("at", F.explode("nodes"))
              .withColumn("side", F.pmod(F.xxhash64("row_key"), parts).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), (parts - 1).cast("int")))))
    return (placed.select(F.col("at.node").alias("node"), F.least("side", "other").alias("left"),
                          F.greatest("side", "other").alias("right"), "side", "row_key", "copies",
                          F.col("nodes.node").alias("buckets"), "codes")
            .repartition("node", "left", "right").sortWithinPartitions("node", "left", "right")
            .mapInArrow(compare, "row_key long, group long, links long"))


def connected(scratch: Scratch, members: DataFrame, names: DataFrame) -> DataFrame:
    """Lowest label that each document (row_key, group) is connected to through groups.

    ``names`` has the label of each document itself (row_key, label).
    """
    labels = scratch.table(names.join(members.select("row_key").distinct(), "row_key"), "labels-0")
    turn, changed = 0, True
    while changed:
        turn += 1
        groups = scratch.table(members.join(labels, "row_key").groupBy("group")
                               .agg(F.min("label").alias("label")), f"groups-{turn}")
        new = scratch.table(members.join(groups, "group").groupBy("row_key")
                            .agg(F.min("label").alias("label")), f"labels-{turn}")
        changed = not new.join(labels, ["row_key", "label"], "left_anti").isEmpty()
        labels = new
    return labels


def classes(scratch: Scratch, rows: DataFrame, settings: Settings) -> DataFrame:
    """Class and number of links of every row (row_key, doc_id, text).

    Returns row_key, doc_id, first and n_links; ``first`` is the row with the lowest id of the
    class, as (no_id, doc_id, row_key).  Rows without an id come last.
    """
    signed = scratch.table(signatures(rows, settings), "signed")
    own = F.struct(F.col("doc_id").isNull().alias("no_id"), F.coalesce("doc_id", F.lit(0)).alias("doc_id"), "row_key")
    sets = scratch.table(signed.groupBy("set_code").agg(
        F.min(own).alias("label"), F.count("*").alias("copies"), F.min_by("tokens", own).alias("tokens"), F.min("size").alias("size"),
        F.min_by("sketch", own).alias("sketch"))
        .withColumn("row_key", F.col("label.row_key")), "sets")
    found = leaves(scratch, sets.select("row_key", "tokens", "size", "sketch"), settings)
    nodes = found.groupBy("row_key").agg(F.collect_set(F.struct("node", "members")).alias("nodes"))
    buckets = scratch.table(nodes.join(sets.select("row_key", "copies"), "row_key"), "buckets")
    scratch.keep("documents", "signed", "sets", "buckets")
    links = scratch.table(compared(rows, buckets, settings), "links")
    labels = connected(scratch, links.select("row_key", "group"), sets.select("row_key", "label"))
    linked = labels.join(links.groupBy("row_key").agg(F.sum("links").alias("links")), "row_key")
    of_sets = scratch.table(
        sets.select("set_code", "row_key", "copies", F.col("label").alias("own"))
        .join(linked, "row_key", "left").select(
            "set_code", F.coalesce("label", "own").alias("first"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")), "classes")
    per_row = joined_by_hot_key(signed.select("row_key", "set_code"), of_sets, "set_code", "row_key").drop("set_code")
    found = scratch.table(rows.select("row_key", "doc_id", own.alias("own")).join(per_row, "row_key", "left").select(
        "row_key", "doc_id", F.coalesce("first", "own").alias("first"),
        F.coalesce("n_links", F.lit(0)).alias("n_links")), "found")
    scratch.keep("documents", "found")
    return found


def near_duplicates(spark: SparkSession, docs: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Class and number of links of every document (doc_id, text).

    ``class_id`` is the lowest id among the documents connected by links, null if none
    has an id, and ``n_links`` counts the other documents that this one is linked to.
    Case and spacing don't matter.  Texts without a word, null ones too, have no links.
    Repeated rows are documents of their own; other columns are ignored.
    """
    scratch = Scratch(spark, "near-duplicates")
    rows = scratch.keyed(docs.select("doc_id", "text"), "documents")
    class_id = F.when(~F.col("first.no_id"), F.col("first.doc_id"))
    found = classes(scratch, rows, settings)
    scratch.keep("found")
    return found.select("doc_id", class_id.alias("class_id"), "n_links")


def without_near_duplicates(spark: SparkSession, docs: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Keep one document (doc_id, text) of each class, with all columns: that of the lowest id."""
    scratch = Scratch(spark, "near-duplicates")
    rows = scratch.keyed(docs, "documents")
    dropped = classes(scratch, rows, settings).where("first.row_key != row_key").select("row_key")
    return without(rows, dropped, "row_key").drop("row_key")
