"""Telling rows apart, and numbering those of large groups without sorting a group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from checkup_analytics.session import fresh_location

# Rows of one group and order value that a single task numbers.
ROWS_PER_PART = 200_000


def with_row_key(rows: DataFrame) -> DataFrame:
    """(_row, record): a number that no other row has, equal rows included, and the row itself.

    Whatever the rows' columns are called, they don't clash with ours. Written to the shared work folder and read again, so a row keeps its
    number however often the result is computed.
    """
    written = fresh_location(rows.sparkSession, "keyed-rows")
    rows.select(F.monotonically_increasing_id().alias("_row"), F.struct(*rows.columns).alias("record")).write.parquet(written, compression="zstd")
    return rows.sparkSession.read.parquet(written)


def number_rows(
    rows: DataFrame, group: str, order: str, identity: list[Column], rows_per_part: int = ROWS_PER_PART, last: tuple[str, ...] = ()
) -> DataFrame:
    """rows with ``position``: 0, 1, 2, ... within each group, by ascending order.

    group and order are non-NULL columns. Rows with one order value follow
    each other in a random-looking order that the identity columns fix, and
    the columns in last where those are equal. They
    are split by a hash into parts of about rows_per_part rows, numbered part
    by part, and shifted by the rows of the parts before. rows is read three
    times: pass something cheap to recompute or checkpointed.
    """
    cell = [group, order]
    parts = F.ceil(F.count(F.lit(1)) / rows_per_part)
    hashed = F.xxhash64(*identity)
    dealt = (
        rows.join(rows.groupBy(*cell).agg(parts.alias("_parts")), cell)
        .withColumn("_hash", hashed)
        .withColumn("_part", F.pmod("_hash", "_parts"))
        .drop("_parts")
    )
    before = Window.partitionBy(group).orderBy(order, "_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        dealt.groupBy(*cell, "_part").agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_start", F.coalesce(F.sum("_n").over(before), F.lit(0)))
        .drop("_n")
    )
    inside = Window.partitionBy(*cell, "_part").orderBy("_hash", *identity, *last)
    return (
        dealt.join(starts, [*cell, "_part"])
        .withColumn("position", F.col("_start") + F.row_number().over(inside) - 1)
        .drop("_start", "_part", "_hash")
    )
