"""Bitmaps of hashes: a small broadcast that tells most rows apart before a shuffle.

A bitmap has a fixed size, however many hashes it holds. A row whose bit is not set surely has none
of them; one whose bit is set may have one, so it still needs the exact comparison.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Bits of a bitmap; it is sent as at most a 64th as many numbers.
BITS = 1 << 24


def _word(hashed: Column) -> Column:
    return F.floor(F.pmod(hashed, F.lit(BITS)) / 64).cast("int")


def _mask(hashed: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(hashed, F.lit(64)).cast("int"))


def bitmap(df: DataFrame, hashed: Column) -> DataFrame:
    """The bits of all values of `hashed` (long), 64 a row."""
    return df.groupBy(_word(hashed).alias("_word")).agg(F.bit_or(_mask(hashed)).alias("_bits"))


def in_bitmap(df: DataFrame, hashed: Column, bits: DataFrame, flag: str) -> DataFrame:
    """`df` with the boolean column `flag`: whether the bit of `hashed` is set."""
    found = df.withColumn("_word", _word(hashed)).join(F.broadcast(bits), "_word", "left")
    held = F.coalesce(F.col("_bits").bitwiseAND(_mask(hashed)) != 0, F.lit(False))
    return found.select(*df.columns, held.alias(flag))


def likely_matches(df: DataFrame, others: DataFrame, on: list[str]) -> DataFrame:
    """The rows of `df` that may equal one of `others` in the columns `on`: all that do, and few others.

    Put before a join that only needs those, it keeps the rest out of the shuffle.
    """
    hashed = F.xxhash64(*on)
    return in_bitmap(df, hashed, bitmap(others, hashed), "_likely").filter("_likely").drop("_likely")
