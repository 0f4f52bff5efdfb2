"""Daily intake of raw lab readings: load the good ones, quarantine the bad ones with their reasons."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from checkup_analytics.operators.cleaning import CleaningDictionaries, clean_lab_results
from checkup_analytics.plans import incremental
from checkup_analytics.plans.loads import clustered
from checkup_analytics.session import work_root

NO_READING = "no_reading"
UNMAPPED_ITEM = "unmapped_item"


def checked_readings(raw: DataFrame, items: DataFrame) -> DataFrame:
    """Each different reading once, with its day, number of copies and reasons for quarantine.

    A reading has no_reading if its result is NULL, and unmapped_item if the
    item dictionary has no standard name for the name it carries.
    """
    mapped = items.filter(F.col("field_comm") != "").select("field_comment", F.lit(True).alias("mapped")).distinct()
    readings = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("copies")).join(mapped, "field_comment", "left")
    reasons = F.array_compact(
        F.array(
            F.when(F.col("field_results").isNull(), NO_READING),
            F.when(F.col("field_comment").isNotNull() & F.col("mapped").isNull(), UNMAPPED_ITEM),
        )
    )
    return readings.select(*raw.columns, F.substring("op_datetime", 1, 10).alias("day"), "copies", reasons.alias("reasons"))


def take_in(
    raw: DataFrame, bookings: DataFrame, dicts: CleaningDictionaries, loaded: str, quarantined: str, days: Sequence[str] | None = None
) -> DataFrame:
    """Take the given days' readings (default: all) into two catalog tables and count them per day.

    Good readings go to the table loaded, cleaned; bad ones go to the table
    quarantined as they came, with their reasons. Both are partitioned by day,
    and a day that is taken in again replaces its rows in both.
    """
    spark = raw.sparkSession
    work_root(spark)  # ensures a checkpoint folder is set
    if days is not None:
        raw = raw.filter(F.substring("op_datetime", 1, 10).isin(*days))
    readings = checked_readings(raw, dicts.items).checkpoint()
    good = F.size("reasons") == 0

    cleaned = clean_lab_results(readings.filter(good).select(*raw.columns), bookings, dicts).withColumn("day", F.substring("create_time", 1, 10))
    bad = readings.filter(~good).select(*raw.columns, "reasons", "day")
    for rows, table in ((cleaned, loaded), (bad, quarantined)):
        incremental.create_table(spark, table, rows.schema, "day")
        incremental.replace_partitions(clustered(rows, "day"), table, "day", days)
    return readings.groupBy("day").agg(
        F.sum("copies").alias("n_received"), F.sum(F.col("copies") - 1).alias("n_repeats"),
        F.count_if(good).alias("n_loaded"), F.count_if(~good).alias("n_quarantined"),
    )
