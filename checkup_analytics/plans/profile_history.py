"""Each customer's employer and membership over time, kept in a catalog table.

The registrations behind the history are kept beside it, because a late one
can bring back a value that the history had already merged away. Both tables
are partitioned by a hash of the customer, so new registrations rewrite only
the partitions of their customers, and adding one twice changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from checkup_analytics.plans import incremental
from checkup_analytics.plans.loads import clustered

HISTORY_COLUMNS = ["cid", "valid_from", "valid_to", "company_code", "member_type"]
HISTORY_SCHEMA = ", ".join(f"{c} string" for c in HISTORY_COLUMNS) + ", bucket int"
REGISTRATION_SCHEMA = "cid string, registered string, company_code string, member_type string, bucket int"

# Partitions of both tables. A table keeps the number it was created with.
BUCKETS = 32


def registrations(bookings: DataFrame) -> DataFrame:
    """One row per customer and registration time with the greatest known employer and membership."""

    def known(column: str) -> F.Column:
        return F.max(F.when(F.col(column) != "", F.col(column)))

    return bookings.groupBy("cid", F.col("yydjsj").alias("registered")).agg(
        known("dwdm").alias("company_code"), known("member_type").alias("member_type")
    )


def profile_runs(registered: DataFrame) -> DataFrame:
    """Unbroken runs of equal employer and membership per customer.

    A registration without a value leaves the one before it in force. A run
    ends where the next one starts; the last has no end.
    """
    by_time = Window.partitionBy("cid").orderBy("registered")
    so_far = by_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    in_force = registered.withColumns({c: F.last(c, ignorenulls=True).over(so_far) for c in ("company_code", "member_type")})
    values = F.struct("company_code", "member_type")
    starts = in_force.withColumn("changed", ~values.eqNullSafe(F.lag(values).over(by_time))).filter("changed")
    return starts.select(
        "cid", F.col("registered").alias("valid_from"), F.lead("registered").over(by_time).alias("valid_to"), "company_code", "member_type"
    )


def _bucket(buckets: int) -> F.Column:
    return F.pmod(F.xxhash64("cid"), F.lit(buckets)).cast("int")


def add_registrations(bookings: DataFrame, table: str, buckets: int = BUCKETS) -> DataFrame:
    """Add bookings, late ones included, to the history in the catalog table and return it."""
    spark, kept = bookings.sparkSession, f"{table}_registrations"
    schema = StructType.fromDDL(REGISTRATION_SCHEMA)
    incremental.create_table(spark, table, StructType.fromDDL(HISTORY_SCHEMA), "bucket")
    incremental.create_table(spark, kept, schema, "bucket")
    touched = [r[0] for r in bookings.select(_bucket(buckets)).distinct().collect()]
    if touched:
        new = registrations(bookings).withColumn("bucket", _bucket(buckets))
        known = incremental.read_table(spark, kept, schema, "bucket", touched)
        merged = known.unionByName(new).groupBy("cid", "registered", "bucket").agg(
            F.max("company_code").alias("company_code"), F.max("member_type").alias("member_type")
        )
        incremental.replace_partitions(clustered(merged, "bucket"), kept, "bucket", touched)
        complete = incremental.read_table(spark, kept, schema, "bucket", touched)
        runs = profile_runs(complete).withColumn("bucket", _bucket(buckets))
        incremental.replace_partitions(clustered(runs, "bucket"), table, "bucket", touched)
    return stored_history(spark, table)


def stored_history(spark: SparkSession, table: str) -> DataFrame:
    """The history that add_registrations keeps."""
    return spark.table(table).select(*HISTORY_COLUMNS)
