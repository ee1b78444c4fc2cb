"""Joins and orders in which one key may hold a large part of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SALTS = 64


def joined_by_hot_key(rows: DataFrame, values: DataFrame, key: str, spread_by: str) -> DataFrame:
    """Left join of ``values``, which has a row per key, where a key may have very many rows.

    The rows of a key are dealt over 64 groups by ``spread_by``, and its value is repeated only
    for the groups that have rows, so no task gets all rows of a key and none is repeated.
    """
    salted = rows.withColumn("salt", F.pmod(F.xxhash64(spread_by), F.lit(SALTS)))
    groups = salted.select(key, "salt").distinct().join(values, key)
    return salted.join(groups, [key, "salt"], "left").drop("salt").select(
        *rows.columns, *(x for x in values.columns if x != key))


def in_order(rows: DataFrame, *order: str) -> DataFrame:
    """Sort rows over all partitions and add ``part``, the partition's number.

    Rows that are equal in ``order`` keep the order they had, and can be dealt over several
    partitions like all others, so a long run of them makes no large task.
    """
    kept = [*order, "row_before"]
    return (rows.withColumn("row_before", F.monotonically_increasing_id())
            .repartitionByRange(*kept).sortWithinPartitions(*kept).drop("row_before")
            .withColumn("part", F.spark_partition_id()))


def marked(rows: DataFrame, keys: DataFrame, key: str, most_bits: int = 1 << 27) -> DataFrame:
    """Add ``maybe``: false if ``key`` is surely not among ``keys``.  Needs no shuffle of ``rows``.

    A set of bits, 16 or more for each key, goes to all tasks.  It has 16 MB at most: with more than
    8 million keys it fills up, and more rows are marked that a later join drops.
    """
    bits = min(most_bits, max(1 << 15, 1 << (16 * keys.count()).bit_length()))
    place = F.pmod(F.xxhash64(key), F.lit(bits)) + 1
    marks = keys.groupBy(F.bitmap_bucket_number(place).alias("block")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("marks"))
    at = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("marks", (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    bit = F.call_function("shiftright", byte, F.pmod(at, F.lit(8)).cast("int")).bitwiseAND(1)
    return rows.withColumn("block", F.bitmap_bucket_number(place)).join(F.broadcast(marks), "block", "left").select(
        *rows.columns, F.coalesce(bit == 1, F.lit(False)).alias("maybe"))


def without(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Drop rows whose ``key`` is among ``keys``; of the others, few are shuffled."""
    known = marked(rows, keys, key)
    checked = known.where("maybe").join(keys.select(key), key, "left_anti")
    return known.where("not maybe").select(*rows.columns).union(checked.select(*rows.columns))
