"""Suggests standard items for raw item names that the dictionary doesn't hold.

Names are compared by their runs of three characters. Comparing every name
with every entry would not scale with either, so both go through an inverted
index: two texts can only be similar enough if they share one of their rarest
pieces, and only pairs that do are compared in full.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType


def pieces_of(text: str) -> list[str]:
    """The different runs of three characters in a text's words, two spaces before and one after each.

    Case and width don't matter; everything but letters and numbers separates words.
    """
    folded = unicodedata.normalize("NFKC", text).lower()
    words = "".join(c if unicodedata.category(c)[0] in "LN" else " " for c in folded).split(" ")
    padded = [f"  {w} " for w in words if w]
    return sorted({w[i:i + 3] for w in padded for i in range(len(w) - 2)})


@F.pandas_udf(ArrayType(StringType()))
def _pieces(texts: pd.Series) -> pd.Series:
    return texts.map(pieces_of)


def _rarest_pieces(texts: DataFrame, frequency: DataFrame, min_similarity: float) -> DataFrame:
    """(text, piece) for the pieces of which similar texts share at least one.

    A similar text misses at most size - ceil(min_similarity * size) pieces,
    so it has one of any that are one more. The rarest ones give few pairs.
    """
    ranked = (
        texts.select("text", F.explode("pieces").alias("piece")).join(frequency, "piece", "left")
        .groupBy("text").agg(F.sort_array(F.collect_list(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "piece"))).alias("ranked"))
    )
    # The margin keeps a product such as 0.3 * 10 from counting as more than 3.
    kept = F.size("ranked") - F.ceil(F.size("ranked") * min_similarity - 1e-9).cast("int") + 1
    return ranked.select("text", F.explode(F.slice("ranked", F.lit(1), kept)).alias("one")).select("text", "one.piece")


def _similarity(a: Column | str, b: Column | str) -> Column:
    shared = F.size(F.array_intersect(a, b))
    return shared / (F.size(a) + F.size(b) - shared)


def suggest_items(names: DataFrame, entries: DataFrame, min_similarity: float = 0.3) -> DataFrame:
    """names (item_name, ...) with the suggestion most similar to each, and the similarity.

    entries has (code, code_comm): a raw name and its standard name; the more
    similar of both counts. Ties take the least standard name. Without an
    entry of at least min_similarity, above 0, both new columns are NULL.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError("min_similarity must be above 0 and at most 1")
    known = entries.select("code_comm", F.explode(F.array("code", "code_comm")).alias("text")).distinct()
    # Python runs once for every different text; the written forms are joined below.
    texts = known.select("text").distinct().withColumn("pieces", _pieces("text"))
    asked = names.select(F.col("item_name").alias("text")).distinct().withColumn("pieces", _pieces("text"))
    frequency = texts.select(F.explode("pieces").alias("piece")).groupBy("piece").agg(F.count(F.lit(1)).alias("n"))
    met = (
        _rarest_pieces(asked, frequency, min_similarity).withColumnRenamed("text", "item_name")
        .join(_rarest_pieces(texts, frequency, min_similarity), "piece").select("item_name", "text").distinct()
    )
    similar = (
        met.join(asked.select(F.col("text").alias("item_name"), F.col("pieces").alias("own")), "item_name").join(texts, "text")
        .withColumn("similarity", _similarity("own", "pieces")).filter(F.col("similarity") >= min_similarity)
    )
    best = (
        similar.join(known, "text").groupBy("item_name").agg(F.min(F.struct((-F.col("similarity")).alias("less"), "code_comm")).alias("best"))
        .select("item_name", F.col("best.code_comm").alias("suggestion"), (-F.col("best.less")).alias("similarity"))
    )
    return names.join(best, "item_name", "left")
