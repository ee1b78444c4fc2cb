"""Quality rules: lines that many documents of a host share, and what is left.

Menus, notices and other boilerplate repeat across the documents of a host.  Lines
are compared by a hash of their lower-case text with single spaces.  A line in more
distinct documents of its host than the limit is removed; a document that loses too
much of its text is rejected.  Exact copies of a document count as one.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sectorlake.llm.storage import Scratch

BREAKS = "[\\x20\\x09-\\x0D]+"


@dataclass(frozen=True)
class Settings:
    """A line may be in ``documents`` of a host, or in ``share`` of them if that is more.

    A document must keep ``kept`` of the characters of its lines.
    """

    documents: int = 20
    share: float = 0.01
    kept: float = 0.5


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def text_lines(text: Column) -> Column:
    """Hash and length of every line that isn't blank."""
    plain = F.transform(F.split(text, "\n"), lambda x: F.trim(F.regexp_replace(F.lower(x), BREAKS, " ")))
    return F.transform(F.filter(plain, lambda x: x != ""),
                       lambda x: F.struct(F.xxhash64(x).alias("line"), F.length(x).alias("chars")))


def frequent_lines(lines: DataFrame, settings: Settings) -> DataFrame:
    """Lines over the limit of their host, from (host, copy_code, line)."""
    hosts = (lines.groupBy("host", "copy_code").agg(F.lit(1).alias("one"))
             .groupBy("host").agg(F.count("*").alias("documents")))
    counts = (lines.groupBy("host", "line", "copy_code").agg(F.lit(1).alias("one"))
              .groupBy("host", "line").agg(F.count("*").alias("holders"))
              .where(F.col("holders") > settings.documents))
    limit = F.greatest(F.lit(settings.documents), F.col("documents") * settings.share)
    return counts.join(hosts, "host").where(F.col("holders") > limit).select("host", "line", "holders")


def document_key() -> Column:
    """What tells documents apart: id, host and text; rows equal in all three share a verdict.

    As one value it also joins documents without an id or a host.
    """
    return F.struct("doc_id", F.coalesce("source", F.lit("")).alias("host"), F.xxhash64("text").alias("copy_code"))


def line_verdicts(spark: SparkSession, docs: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Documents that hold frequent lines: (document, doc_id, removed_lines, kept_share, depleted).

    Takes doc_id, text and source (the host; null is a host of its own).  Documents
    without such lines, as those with a null or blank text, aren't returned.  There is one
    row for each ``document_key``, under the name ``document``.
    """
    scratch = Scratch(spark, "lines")
    lines = scratch.table(
        docs.select(document_key().alias("document"), F.explode(text_lines(F.col("text"))).alias("at"))
        .select("document.*", "at.line", "at.chars"), "lines")
    document = F.struct("doc_id", "host", "copy_code").alias("document")
    frequent = scratch.table(frequent_lines(lines, settings), "frequent")
    removed = (lines.join(frequent, ["host", "line"]).groupBy(document)
               .agg(F.sum("chars").alias("removed"), F.collect_set("line").alias("removed_lines")))
    sizes = lines.groupBy(document).agg(F.sum("chars").alias("chars"))
    share = 1 - F.col("removed") / F.col("chars")
    return removed.join(sizes, "document").select(
        "document", "document.doc_id", "removed_lines", share.alias("kept_share"), (share < settings.kept).alias("depleted"))


def without_lines(text: Column, removed_lines: Column) -> Column:
    """The text without the given lines."""
    def stays(line: Column) -> Column:
        plain = F.trim(F.regexp_replace(F.lower(line), BREAKS, " "))
        return ~F.array_contains(removed_lines, F.xxhash64(plain))

    return F.when(F.size(removed_lines) > 0, F.array_join(F.filter(F.split(text, "\n"), stays), "\n")).otherwise(text)


def repeated_words(words: Column) -> Column:
    """Words within a run of three that occurs twice or more in the list."""
    runs = bound(words, lambda w: F.array_sort(F.transform(
        F.sequence(F.lit(0), F.size(w) - 3),
        lambda i: F.struct(F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)).alias("run"), i.alias("at")))))

    def twice(s: Column) -> Column:
        return F.filter(s, lambda x, i: (x["run"] == F.get(s, i - 1)["run"]) | (x["run"] == F.get(s, i + 1)["run"]))

    places = bound(runs, lambda s: F.transform(twice(s), lambda x: x["at"]))
    every = bound(places, lambda p: F.array_distinct(F.concat(
        p, F.transform(p, lambda i: i + 1), F.transform(p, lambda i: i + 2))))
    return F.when(F.size(words) >= 3, F.size(every)).otherwise(0).cast("long")


def text_measures(text: Column) -> Column:
    """Counts of words, their characters, symbols, repeated lines and repeated words."""
    text = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(text, BREAKS), lambda x: x != "")
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike("[^\\x20\\x09-\\x0D]"))
    return F.struct(
        bound(words, lambda w: F.struct(F.size(w).cast("long").alias("n_words"),
                                        repeated_words(w).alias("n_repeat_words"))).alias("of_words"),
        F.length(F.regexp_replace(text, BREAKS, "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(text, "[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        bound(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"))
