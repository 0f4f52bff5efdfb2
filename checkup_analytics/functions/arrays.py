"""Expansion of array columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def explode_combinations(rows: DataFrame, items: str, k: int, name: str) -> DataFrame:
    """One row for each k-element combination of the array column items.

    The combination, in array order, becomes column name. One explode adds
    one element, so a row's combinations stream out one by one and are never
    held together.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    chosen = rows.withColumn(name, F.slice(items, 1, 0)).withColumn("_rest", F.col(items))
    for missing in range(k, 0, -1):
        # The last missing - 1 elements can't come next: too few would follow.
        possible = F.slice("_rest", F.lit(1), F.greatest(F.size("_rest") - (missing - 1), F.lit(0)))
        chosen = (
            chosen.select("*", F.posexplode(possible).alias("_at", "_next"))
            .withColumn(name, F.concat(name, F.array("_next")))
            .withColumn("_rest", F.slice("_rest", F.col("_at") + 2, F.size("_rest")))
            .drop("_at", "_next")
        )
    return chosen.drop("_rest")
