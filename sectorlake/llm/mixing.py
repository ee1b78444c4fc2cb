"""Mixing of sources to target weights by a temperature.

The weight of a source is its share of all tokens raised to an exponent from 0
(all alike) to 1 (as they are).  The exponent sought is the lowest at which no source
is repeated more often than allowed, or the mix isn't more even than wanted.
Documents are dealt into blocks.  Each pass over a source takes its blocks in a new
order; the last pass ends where the source's budget does.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sectorlake.llm.storage import Scratch


@dataclass(frozen=True)
class Settings:
    """Limits of the mix.

    The largest source is read once, so every document is used.  A source is read
    ``most_passes`` times at most.  ``entropy``, if given, is the highest entropy of the
    weights, in bits.  A search step tries ``grid`` exponents at once.
    """

    most_passes: float = 2.0
    entropy: float | None = None
    blocks: int = 64
    grid: int = 33
    steps: int = 4
    seed: int = 17


def source_name(source: Column | str = "source") -> Column:
    """Documents of no source form one of their own."""
    return F.coalesce(source if isinstance(source, Column) else F.col(source), F.lit(""))


def token_count(text: Column | str = "text") -> Column:
    """Words of a text, and one for its end."""
    words = F.regexp_count(text, F.lit("[^\\x20\\x09-\\x0D]+"))
    return (F.coalesce(words, F.lit(0)) + 1).cast("long")


def find_exponent(totals: DataFrame, settings: Settings) -> float:
    """The exponent for the sources (source, tokens), narrowed down step by step.

    Each step sums up the sources once for a grid of exponents, and goes on between the
    last that breaks a limit and the first that keeps all.
    """
    size = totals.agg(F.sum("tokens").alias("every"), F.max("tokens").alias("largest"),
                      F.min("tokens").alias("smallest")).first()
    if not size["every"]:
        return 1.0
    low, high = 0.0, 1.0
    for _ in range(settings.steps):
        grid = [low + (high - low) * i / (settings.grid - 1) for i in range(settings.grid)]
        share = F.col("tokens") / F.lit(size["every"])
        weight = F.pow("share", "exponent")
        sums = (totals.select(share.alias("share"), F.explode(F.array(*map(F.lit, grid))).alias("exponent"))
                .groupBy("exponent").agg(F.sum(weight).alias("sum"), F.sum(weight * F.log2("share")).alias("logs")))
        entropy = F.log2("sum") - F.col("exponent") * F.col("logs") / F.col("sum")
        bits = {row["exponent"]: row["bits"] for row in sums.select("exponent", entropy.alias("bits")).collect()}

        def keeps(exponent: float) -> bool:
            passes = (size["smallest"] / size["largest"]) ** (exponent - 1)
            even = settings.entropy is not None and bits[exponent] > settings.entropy
            return passes <= settings.most_passes and not even

        first = next((i for i, x in enumerate(grid) if keeps(x)), len(grid) - 1)
        low, high = grid[max(first - 1, 0)], grid[first]
    return high


def block_plan(blocks: DataFrame, exponent: float, settings: Settings) -> DataFrame:
    """When each block of (source, block, tokens) is read: (source, block, epoch, turn).

    ``turn``, from 0 to 1, is how much of its source's budget was read before.
    """
    whole = Window.partitionBy("source")
    totals = blocks.withColumn("total", F.sum("tokens").over(whole))
    largest = totals.agg(F.max("total")).first()[0]
    passes = F.pow(F.col("total") / F.lit(largest), F.lit(exponent - 1))
    read = totals.withColumn("budget", passes * F.col("total"))
    epochs = F.sequence(F.lit(0), F.ceil(F.col("budget") / F.col("total") - 1e-9).cast("int") - 1)
    order = Window.partitionBy("source").orderBy(
        "epoch", F.xxhash64("source", "epoch", "block", F.lit(settings.seed)), "block")
    before = F.sum("tokens").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("tokens")
    return (read.withColumn("epoch", F.explode(epochs)).withColumn("before", before)
            .where((F.col("epoch") == 0) | (F.col("before") < F.col("budget")))
            .select("source", "block", "epoch", (F.col("before") / F.col("budget")).alias("turn")))


def mix(spark: SparkSession, docs: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Repeat documents (doc_id, text, source) to the weights of the mix.

    Adds ``mix_epoch``, from 0 on, and ``mix_turn``; reading by ``mix_turn`` keeps the
    weights at any point.  Every row is used once or more.  Null and empty texts count
    as one token.
    """
    scratch = Scratch(spark, "mixing")
    block = F.pmod(F.xxhash64("doc_id", F.lit(settings.seed)), F.lit(settings.blocks)).cast("int")
    blocks = scratch.table(docs.groupBy(source_name().alias("source"), block.alias("block"))
                           .agg(F.sum(token_count()).alias("tokens")), "blocks")
    totals = scratch.table(blocks.groupBy("source").agg(F.sum("tokens").alias("tokens")), "sources")
    plan = scratch.table(block_plan(blocks, find_exponent(totals, settings), settings), "plan").select(
        F.col("source").alias("plan_source"), F.col("block").alias("plan_block"),
        F.col("epoch").alias("mix_epoch"), F.col("turn").alias("mix_turn"))
    return (docs.join(plan, (source_name(docs["source"]) == plan["plan_source"]) & (block == plan["plan_block"]))
            .drop("plan_source", "plan_block"))
