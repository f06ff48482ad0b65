"""Telling rows apart by a large set of keys, without moving them.

The keys are hashed to places in one long row of bits. These take 16 MB at most, however many keys
there are, so every task gets them all. A row whose bit is not set surely has another key. A row whose bit is set may have one of the
keys, or in rare cases one that shares its place; so the few rows found are then compared exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PLACES = 1 << 27


def _place(key: str) -> F.Column:
    return F.pmod(F.xxhash64(key), F.lit(PLACES))


def marks_of(keys: DataFrame, key: str) -> DataFrame:
    """The bits of all ``keys``, in parts of 4 KB."""
    place = _place(key)
    return keys.groupBy(F.bitmap_bucket_number(place).alias("_part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("_marks"))


def marked(rows: DataFrame, key: str, marks: DataFrame) -> DataFrame:
    """All rows whose key is among those of ``marks``, and a few others."""
    return rows.join(F.broadcast(marks), _is_marked(key), "left_semi")


def unmarked(rows: DataFrame, key: str, marks: DataFrame) -> DataFrame:
    """The rows that :func:`marked` leaves out; none of them has a key of ``marks``."""
    return rows.join(F.broadcast(marks), _is_marked(key), "left_anti")


def _is_marked(key: str) -> F.Column:
    place = _place(key)
    at = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring(F.col("_marks"), (F.shiftright(at, 3) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    return (F.bitmap_bucket_number(place) == F.col("_part")) & (F.getbit(byte, F.pmod(at, F.lit(8)).cast("int")) == 1)
