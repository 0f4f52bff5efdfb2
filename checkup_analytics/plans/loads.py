"""Loading job results into targets.

create: a new table from the result; an existing target is an error and is
left untouched. append: the whole result is added, columns matched by name, so
a rerun holds the result twice. Period reloads replace only the named
partitions of a period-partitioned target. Every load is one Spark write, so
it commits once: a failed run leaves the target as it was.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Field separator and NULL marker of delimited text tables.
TEXT_SEPARATOR = "\x01"
TEXT_NULL = "\\N"


def clustered(df: DataFrame, partition: str) -> DataFrame:
    """Rows grouped by the partition column before a partitioned write.

    A rebalance hint: rows of one period meet in few tasks (few files per
    period), adaptive execution merges small tasks and splits a period that
    is too large for one task into advisory-size pieces.
    """
    return df.hint("rebalance", partition)


def load_table(df: DataFrame, target: str, mode: str, location: str | None = None) -> int:
    """Load df into the catalog table target in 'create' or 'append' mode.

    Returns the target's row count after the load. location, when given,
    makes the table external at that path (a shared folder on a cluster).
    """
    writer = df.write
    if location:
        writer = writer.option("path", location)
    if mode == "create":
        writer.mode("errorifexists").saveAsTable(target)
    elif mode == "append":
        writer.mode("append").saveAsTable(target)
    else:
        raise ValueError(f"unknown load mode {mode!r}; use 'create' or 'append'")
    return df.sparkSession.table(target).count()


def _text_options() -> dict[str, str]:
    """CSV options that round-trip any text: no trimming, doubled quotes,
    quoted fields may span lines."""
    return {
        "sep": TEXT_SEPARATOR,
        "nullValue": TEXT_NULL,
        "escape": '"',
        "multiLine": "true",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    }


def _sql_text(value: str) -> str:
    """A Spark SQL string literal for any text."""
    out = []
    for ch in value:
        if ch == "\\":
            out.append("\\\\")
        elif ch == "'":
            out.append("\\'")
        elif ord(ch) < 0x20:
            out.append(f"\\u{ord(ch):04x}")
        else:
            out.append(ch)
    return "'" + "".join(out) + "'"


def ensure_text_table(spark: SparkSession, name: str, schema: StructType, location: str, partition: str = "period") -> None:
    """Declare a U+0001-delimited text table partitioned by one column, if absent."""
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    opts = ", ".join(f"{_sql_text(k)} {_sql_text(v)}" for k, v in _text_options().items())
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING csv OPTIONS ({opts}) "
        f"PARTITIONED BY (`{partition}`) LOCATION {_sql_text(location)}"
    )


def write_partitioned_text(df: DataFrame, name: str, location: str, partition: str = "period") -> DataFrame:
    """Store df as a U+0001-delimited text table partitioned by one column.

    The table is declared when absent; rows are appended by name and the
    table is read back with its declared schema and df's column order. NULL
    is written as \\N and '' as a quoted empty field, so both survive.
    """
    spark = df.sparkSession
    ensure_text_table(spark, name, df.schema, location, partition)
    table_cols = spark.table(name).columns
    texts = {f.name for f in df.schema if f.dataType.simpleString() == "string"} - {partition}
    marked = F.lit("\\")

    def escaped(c: str) -> Column:
        return F.when(F.col(c).startswith(marked), F.concat(marked, c)).otherwise(F.col(c)).alias(c)

    def restored(c: str) -> Column:
        return F.when(F.col(c).startswith(marked), F.substring(c, 2, 2**31 - 1)).otherwise(F.col(c)).alias(c)

    clustered(df.select(*(escaped(c) if c in texts else c for c in table_cols)), partition).write.insertInto(name)
    spark.catalog.refreshTable(name)
    return spark.table(name).select(*(restored(c) if c in texts else c for c in df.columns))


def overwrite_periods(df: DataFrame, location: str, periods: Sequence[str] | None, partition: str = "period") -> DataFrame:
    """Write df's rows of the given periods over those partitions only.

    With periods None every partition present in df is replaced. Partitions
    of other periods keep their files. Returns rows per reloaded period, read
    back from the target: 0 for a given period without rows.
    """
    rows = df if periods is None else df.filter(F.col(partition).isin(*periods))
    load_partitioned(rows, location, partition, periods)
    counts = df.sparkSession.read.parquet(location).groupBy(F.col(partition).cast("string").alias(partition)).agg(F.count(F.lit(1)).alias("n_rows"))
    if periods is None:
        return counts
    chosen = df.sparkSession.createDataFrame([(p,) for p in dict.fromkeys(periods)], f"{partition} string")
    return chosen.join(counts, partition, "left").select(partition, F.coalesce("n_rows", F.lit(0)).alias("n_rows"))


def read_partitioned(spark: SparkSession, location: str, schema: StructType, partition: str = "period") -> DataFrame:
    """A period-partitioned Parquet target with the partition column as text."""
    return spark.read.schema(schema).parquet(location).select(*schema.fieldNames())


def load_partitioned(df: DataFrame, location: str, partition: str = "period", periods: Sequence[str] | None = None) -> None:
    """Write df into a partitioned Parquet target, replacing the partitions it has.

    Output is staged and the partitions present in df are swapped in at
    commit. periods names partitions that are replaced even if df has no rows
    for them: these are overwritten with an empty file. A rerun gives the same
    table.
    """
    (
        clustered(df, partition)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition)
        .parquet(location)
    )
    if periods:
        written = {r[0] for r in df.select(F.col(partition).cast("string")).distinct().collect()}
        for period in set(periods) - written:
            df.drop(partition).limit(0).write.mode("overwrite").parquet(f"{location.rstrip('/')}/{partition}={period}")
