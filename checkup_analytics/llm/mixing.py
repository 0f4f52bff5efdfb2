"""Mixing sources to target weights by systematic sampling.

Every source gets a target number of words. Each of its documents is expected
target / size times; the running sum of these expectations, shifted by one
random offset, emits the document once for every whole number it crosses.
Documents are taken in order of size, so short and long ones are sampled
evenly and a source's words miss its target by little more than one document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from checkup_analytics.llm.numbering import number_rows, with_row_key

# A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
# Weights of the sources in their order, repeating.
WEIGHTS = (1, 2, 3)
# No source may give more than this many times its words.
MAX_REPEATS = 3
# The random offset is a multiple of 1 / OFFSETS.
OFFSETS = 1 << 20


def word_count(text: Column) -> Column:
    """Number of words; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """(source, source_size) with ``target``: the words each source should give.

    Sources in code-point order, NULL last, take the weights in turn and share
    the words of all sources by weight. A target ends at max_repeats times the
    source's own words and the excess goes to the others by weight, until none
    is above: in order of words per weight, a source is capped when an equal
    level for it and all later ones would exceed its cap.
    """
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    by_cap = Window.orderBy("_cap_level", F.col("source").isNull(), "source")
    earlier, later = by_cap.rowsBetween(Window.unboundedPreceding, -1), by_cap.rowsBetween(0, Window.unboundedFollowing)
    cap = F.col("source_size") * F.lit(float(max_repeats))
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1).cast("int"))
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("_cap").over(earlier), F.lit(0.0))
    return (
        sizes.withColumn("_weight", weight)
        .withColumn("_cap", cap)
        .withColumn("_cap_level", F.col("_cap") / F.col("_weight"))
        .withColumn("_level", left / F.sum("_weight").over(later))
        # The first source below its cap sets the level; later rows show less.
        .withColumn("_final", F.max(F.when(F.col("_level") <= F.col("_cap_level"), F.col("_level"))).over(everything))
        .withColumn("target", F.least("_cap", F.coalesce(F.col("_final"), F.lit(float("inf"))) * F.col("_weight")))
        .select("source", "source_size", "target")
    )


def copies_by_source(
    documents: DataFrame, seed: int = 0, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS
) -> DataFrame:
    """(doc_id, source, size, source_size, target, copies) for every document.

    size is the number of words of ``text``, copies how often the mix takes
    the document, at most max_repeats. Documents without words follow the
    same rate as the rest of their source; in a source without any words they
    are not taken. Equal rows are separate documents. The result depends only
    on the rows and the seed. If documents has a unique ``_row``, it is kept.
    """
    key = tuple(c for c in documents.columns if c == "_row")
    # A few bytes per document, read several times below; lost parts are computed again.
    sized = documents.select(
        *key, "doc_id", "source", word_count(F.col("text")).alias("size"),
        # Joins need a key that is never NULL.
        F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("_source"),
    ).persist()
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    offset = F.pmod(F.xxhash64(F.lit(seed), F.coalesce("source", F.lit(""))), F.lit(OFFSETS)) / OFFSETS
    rates = source_targets(totals, weights, max_repeats).select(
        F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("_source"), "source_size", "target",
        F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0).alias("_rate"), offset.alias("_offset"),
    )
    numbered = number_rows(sized, "_source", "size", [F.col("doc_id"), F.lit(seed)], last=key).join(rates, "_source")
    crossed = F.floor((F.col("position") + 1) * F.col("_rate") + F.col("_offset")) - F.floor(F.col("position") * F.col("_rate") + F.col("_offset"))
    return numbered.select(*key, "doc_id", "source", "size", "source_size", "target", crossed.cast("long").alias("copies"))


def mix_sources(documents: DataFrame, seed: int = 0, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """The mix itself: the rows of documents, each as often as it is taken.

    Rows that share a doc_id, or have none, are separate documents.
    """
    keyed = with_row_key(documents)
    counted = keyed.select("_row", "record.doc_id", "record.source", "record.text")
    taken = copies_by_source(counted, seed, weights, max_repeats).filter(F.col("copies") > 0).select("_row", F.col("copies").alias("_copies"))
    repeated = keyed.join(taken, "_row")
    return repeated.select("record", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select("record.*")
