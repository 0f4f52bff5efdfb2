"""Stored summaries of lab readings that answer percentiles over any range of periods.

One row per period and item holds the number of numeric readings and a KLL
sketch of them. Sketches merge without losing accuracy, so a range of periods
is answered from its rows alone, however many there are.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from checkup_analytics.functions.text import decimal_value
from checkup_analytics.plans import incremental
from checkup_analytics.plans.loads import clustered

STORE_SCHEMA = "period string, items_name_comm string, n_values bigint, summary binary, month string"

# Values a sketch keeps on its lowest level: ranks are off by about 0.2 percent, and up to this many values are exact.
SKETCH_SIZE = 2000


def summarise_readings(lab: DataFrame, sketch_size: int = SKETCH_SIZE) -> DataFrame:
    """Number and sketch of the numeric readings per period and item; rows without either are left out."""
    readings = lab.select("period", "items_name_comm", decimal_value("results").alias("value")).dropna()
    return readings.groupBy("period", "items_name_comm").agg(
        F.count(F.lit(1)).alias("n_values"), F.kll_sketch_agg_double("value", F.lit(sketch_size)).alias("summary")
    )


def add_periods(lab: DataFrame, table: str, periods: Iterable[str] | None = None) -> None:
    """Summarise the given periods of lab into the catalog table, replacing what it holds of them.

    Without periods, those that the table lacks are added. Readings of other
    periods are not read again. The table is created if there is none.
    """
    spark, schema = lab.sparkSession, StructType.fromDDL(STORE_SCHEMA)
    incremental.create_table(spark, table, schema, "month")
    if periods is None:
        present = lab.select("period").dropna().distinct()
        periods = [r[0] for r in present.join(spark.table(table), "period", "left_anti").collect()]
    chosen = sorted(set(periods))
    if not chosen:
        return
    # Periods of one month share a partition, so its other periods are carried over.
    months = {p[:7] for p in chosen}
    added = summarise_readings(lab.filter(F.col("period").isin(*chosen))).withColumn("month", F.substring("period", 1, 7))
    others = incremental.read_table(spark, table, schema, "month", months).filter(~F.col("period").isin(*chosen))
    incremental.replace_partitions(clustered(others.unionByName(added), "month"), table, "month", months)


def range_percentiles(spark: SparkSession, table: str, ranges: Sequence[tuple[str, str]]) -> DataFrame:
    """5th, 50th and 95th percentile per item over each range (first and last period, both included)."""
    asked = F.array(*[F.struct(F.lit(a).alias("first_period"), F.lit(b).alias("last_period")) for a, b in dict.fromkeys(ranges)])
    holding = F.filter(asked, lambda r: F.col("period").between(r["first_period"], r["last_period"]))
    merged = (
        spark.table(table)
        .select(F.inline(holding), "items_name_comm", "n_values", "summary")
        .groupBy("first_period", "last_period", "items_name_comm")
        .agg(F.sum("n_values").alias("n_values"), F.kll_merge_agg_double("summary").alias("summary"))
    )
    quantiles = F.kll_sketch_get_quantile_double("summary", F.array(F.lit(0.05), F.lit(0.5), F.lit(0.95)))
    return merged.withColumn("q", quantiles).select(
        "first_period", "last_period", "items_name_comm", "n_values",
        F.col("q")[0].alias("p05"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p95"),
    )
