"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, folder) and works on all rows that the one
before kept; run() writes every stage's result to the session's shared work
folder and reads it again, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from checkup_analytics.llm import boilerplate, language, mixing, packing, simhash
from checkup_analytics.session import fresh_location


# Rows that go to a Python worker at a time. Texts can be long, and executors hold several stages' workers.
ROWS_PER_BATCH = 1_000


def _bound_batches(spark: SparkSession) -> None:
    """Bound the rows of an Arrow batch for this and later queries of the session."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", ROWS_PER_BATCH)


def identify_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Set lang to the language found; documents without any language go.

    Without any labelled document there is nothing to learn from: all stay as they are.
    """
    _bound_batches(spark)
    samples = language.labelled_samples(docs)
    if not samples:
        return docs
    found = language.identify_language(docs, samples)
    return found.filter(F.col("lang_pred") != language.UNKNOWN).withColumn("lang", F.col("lang_pred")).select(*docs.columns)


def remove_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut lines that many sites share out of the texts."""
    cut = boilerplate.without_boilerplate(docs)
    return cut.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    _bound_batches(spark)
    return simhash.without_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or thin out the documents of each source to its target weight."""
    return mixing.mix_sources(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize the mix and pack it into sequences, token ids included."""
    _bound_batches(spark)
    return packing.pack_documents(docs, with_ids=True)


STAGES = [
    ("language", identify_languages),
    ("line dedup", remove_boilerplate),
    ("near duplicates", remove_near_duplicates),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents table in folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        written = fresh_location(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(written)
        docs = spark.read.parquet(written)
    return docs
