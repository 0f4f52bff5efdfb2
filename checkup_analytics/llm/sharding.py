"""Two-pass external shuffle of a corpus into shards.

The first pass scatters whole records uniformly into buckets that fit in
memory, by a seeded hash. The second puts each bucket's records in random
order (Spark's ``shuffle`` function is a Fisher-Yates shuffle of an array).
The buckets one after the other are a random order of the whole corpus, which
is cut into shards whose row counts differ by one at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

N_SHARDS = 24
# Bytes of text that one bucket holds on average.
BUCKET_BYTES = 32 << 20
ROW_BYTES = 8


def shuffled_shards(documents: DataFrame, n_shards: int = N_SHARDS, seed: int = 0, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """The rows of documents in random order, with their ``shard`` and ``slot``.

    Slots count from 0 without gaps in each shard. Rows are scattered by a
    hash of doc_id and text; only rows equal in both always share a bucket.
    Fewer rows than shards leave some shards empty; an empty table gives an
    empty result. Columns named shard or slot are replaced.
    """
    rest = [c for c in documents.columns if c not in ("shard", "slot")]
    # Maps have no order, so they travel as lists of their entries.
    maps = {f.name for f in documents.schema if isinstance(f.dataType, MapType)}
    fields = [F.array_sort(F.map_entries(F.col(c))).alias(c) if c in maps else F.col(c) for c in rest]
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + ROW_BYTES
    total = documents.agg(F.sum(size)).first()[0] or 0
    n_buckets = -(-total // bucket_bytes) or 1
    scattered = documents.select(
        F.pmod(F.xxhash64(F.lit(seed), "doc_id", F.crc32(F.coalesce("text", F.lit("")))), F.lit(n_buckets)).alias("_bucket"),
        F.struct(*fields).alias("_record"),
    )
    # One short row per bucket, so a few MB even for many TB of text.
    running = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        scattered.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
        .select(
            F.col("_bucket").alias("_of"),
            F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_start"),
            F.sum("_n").over(Window.partitionBy()).alias("_total"),
        )
    )
    # Sorted first, so that a task that runs again finds the same order.
    buckets = (
        scattered.groupBy("_bucket").agg(F.sort_array(F.collect_list("_record")).alias("_records"))
        .sortWithinPartitions("_bucket")
        .select("_bucket", F.shuffle("_records", F.lit(seed)).alias("_records"))
    )
    place = F.col("_start") + F.col("_pos")
    shard = F.floor((F.lit(n_shards) * (place + 1) - 1) / F.col("_total"))
    return (
        buckets.join(F.broadcast(starts), F.col("_bucket") == F.col("_of"))
        .select("_start", "_total", F.posexplode("_records").alias("_pos", "_record"))
        .select("_record.*", shard.cast("int").alias("shard"), place.alias("_place"), "_total")
        .withColumn("slot", F.col("_place") - F.floor(F.col("shard") * F.col("_total") / n_shards))
        .select(*[F.map_from_entries(c).alias(c) if c in maps else F.col(c) for c in rest], "shard", "slot")
    )


def write_shards(documents: DataFrame, path: str, n_shards: int = N_SHARDS, seed: int = 0) -> None:
    """Write the shuffled corpus as Parquet, one folder ``shard=N`` per shard.

    Each bucket is written by the task that shuffled it, in slot order. path
    must not exist.
    """
    shuffled_shards(documents, n_shards, seed).write.partitionBy("shard").parquet(path)
