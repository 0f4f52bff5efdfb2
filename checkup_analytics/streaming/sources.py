"""Streaming sources over folders of Parquet files.

A file stream lists its folder on every trigger and reads only files it has
not seen, recording them in the query's checkpoint, so a restarted query
neither loses nor repeats input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from checkup_analytics.sources.tables import SCHEMAS


def table_stream(
    spark: SparkSession,
    folder: str,
    table: str,
    files_per_trigger: int | None = None,
    pattern: str | None = None,
) -> DataFrame:
    """A stream of one table's Parquet files in folder.

    pattern selects the files (default ``<table>.parquet``; use ``*.parquet``
    for a folder holding only that table's files); files_per_trigger bounds
    each micro-batch.
    """
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    # As a pattern the path may name a single file or a folder of part files.
    return reader.parquet(f"{folder.rstrip('/')}/{{{pattern or f'{table}.parquet'}}}")
