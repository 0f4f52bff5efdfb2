"""Streaming sinks: exactly-once file appends and per-key change logs.

Append uses the Parquet file sink, whose commit log makes each micro-batch
visible exactly once. Keyed results (flags, maxima, running counts) are kept
by Spark's state store in the query checkpoint; each micro-batch writes only
the keys it changed to its own ``epoch=<id>`` folder of a change log,
replacing that folder if the batch is replayed after a restart. Per-batch
work is proportional to the batch, not to the state. Every value logged this
way only grows (a running maximum, an OR of bits, a running count), so the
current value of a key is the maximum or OR over its log rows.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType


def run_available(writer, checkpoint: str) -> None:
    """Start a stream writer over all available input and wait for it to finish."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def append_files(stream: DataFrame, output: str, checkpoint: str) -> None:
    """Append every micro-batch to a Parquet folder, exactly once."""
    run_available(stream.writeStream.format("parquet").option("path", output).outputMode("append"), checkpoint)


def change_log(updates: DataFrame, log: str, checkpoint: str) -> None:
    """Run a streaming aggregation in update mode, logging each batch's changed keys."""

    def write(batch: DataFrame, epoch_id: int) -> None:
        (
            batch.withColumn("epoch", F.lit(epoch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("epoch")
            .parquet(log)
        )

    run_available(updates.writeStream.outputMode("update").foreachBatch(write), checkpoint)


def read_log(spark: SparkSession, log: str, schema: StructType) -> DataFrame:
    """All rows of a change log (schema without the epoch column); empty if none yet."""
    full = StructType(schema.fields + [StructField("epoch", LongType())])
    try:
        return spark.read.schema(full).parquet(log)
    except AnalysisException:
        return spark.createDataFrame([], full)


def current_values(spark: SparkSession, log: str, schema: StructType, keys: list[str], aggs: list) -> DataFrame:
    """The current value per key. aggs must be maxima or ORs."""
    return read_log(spark, log, schema).groupBy(*keys).agg(*aggs)
