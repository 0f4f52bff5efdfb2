"""Relational sources over JDBC.

A table is read in parallel slices of a numeric column: Spark issues one
query per slice, with the first and last slices open-ended, so rows outside
the bounds are still read exactly once. A query with a false predicate
fetches only the column names and types, to declare a matching target.
Connection options (url, user, password, driver) come from the caller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def scan_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    column: str,
    lower_bound: int,
    upper_bound: int,
    num_partitions: int,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """A relational table read in num_partitions parallel slices of column."""
    return spark.read.jdbc(
        url,
        table,
        column=column,
        lowerBound=lower_bound,
        upperBound=upper_bound,
        numPartitions=num_partitions,
        properties=dict(options or {}),
    )


def scan_jdbc_query(spark: SparkSession, url: str, query: str, options: dict[str, str] | None = None) -> DataFrame:
    """The result of a query pushed down to the database."""
    return spark.read.format("jdbc").options(url=url, query=query, **(options or {})).load()


def probe_jdbc_schema(spark: SparkSession, url: str, table: str, options: dict[str, str] | None = None) -> StructType:
    """Column names and types of a table, fetched through a query that returns no rows."""
    return scan_jdbc_query(spark, url, f"SELECT * FROM {table} WHERE 1 = 0", options).schema
