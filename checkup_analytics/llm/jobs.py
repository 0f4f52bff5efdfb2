"""Jobs over a folder of corpus tables: documents, embeddings, conversations.

Each takes (spark, folder) and applies one operator, with its production
settings, to a whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from checkup_analytics.llm import boilerplate, collocations, divergence, language, minhash, mixing, neighbours, packing, secrets, sharding, simhash


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each tokenized document goes in training sequences."""
    return packing.pack_documents(_table(spark, folder, "documents"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of each document, counted by kind and listed as kind:start:end."""
    found = secrets.scan_secrets(_table(spark, folder, "documents"))

    def count(kind: str):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    by_pattern = F.filter("secrets", lambda s: s["kind"] != "guess")
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"), F.sha2(listed(by_pattern), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"), count("guess"),
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 vectors nearest to every twentieth one."""
    index = neighbours.build_index(_table(spark, folder, "embeddings"))
    return neighbours.nearest(index, index.filter(F.col("vec_id") % 20 == 0))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash fingerprint and group of near duplicates."""
    groups = simhash.near_duplicate_groups(_table(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def shards(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's place in a random order of the corpus, cut into equal shards."""
    text = F.coalesce("text", F.lit(""))
    return sharding.shuffled_shards(_table(spark, folder, "documents")).select(
        "doc_id", (F.octet_length(text) + sharding.ROW_BYTES).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The words that a mix of sources at target weights takes from each document."""
    return mixing.copies_by_source(_table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies"
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language; a quarter of the labels is held out from learning."""
    documents = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    samples = language.labelled_samples(documents.filter(~held_out))
    return language.identify_language(documents.select("doc_id", "text"), samples).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, without the lines that many sites share."""
    return boilerplate.without_boilerplate(_table(spark, folder, "documents"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The most closely bound phrases of each language."""
    return collocations.collocations(_table(spark, folder, "documents"))


def near_duplicates_by_words(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of texts that share most word pairs, and whether it stands for its group."""
    groups = minhash.near_duplicate_groups(_table(spark, folder, "documents"))
    return groups.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)))


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language are apart, and by which terms."""
    return divergence.source_divergence(_table(spark, folder, "documents"))
