"""Removing lines that many sites share.

A line is boilerplate if it occurs on many different sites. The sites of each
line are counted with HyperLogLog sketches, which merge in partial aggregates
and stay small for a line found everywhere. Only lines whose estimate is near
the threshold are counted exactly. Of a boilerplate line the first occurrence
stays, so text that whole groups of copied documents share is not lost.
"""

from __future__ import annotations

from math import ceil, floor

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from checkup_analytics.llm.numbering import with_row_key

# A line on at least this many sites is boilerplate. Low, as most copies of a passage can come from one large site.
MIN_SITES = 5
# Shorter lines recur by chance.
MIN_WORDS = 4
# Scripts without spaces between words, by the usual length of a word: two letters and four.
SHORT_WORDS = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}"
LONG_WORDS = r"\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}\p{IsTibetan}"
# What counts as a word in a line with few spaces; other runs count again every 20 characters.
UNSPACED_WORD = rf"[{SHORT_WORDS}]{{1,2}}|[{LONG_WORDS}\p{{M}}]{{1,4}}|[^\s{SHORT_WORDS}{LONG_WORDS}\p{{M}}]{{1,20}}"
# 2 ** LG_K registers a sketch; estimates within MARGIN of the threshold are checked.
LG_K = 10
MARGIN = 0.15


def line_key(line: Column) -> Column:
    """Hash of a line without surrounding white space."""
    return F.xxhash64(F.btrim(line))


def _lines(keyed: DataFrame, min_words: int) -> DataFrame:
    """(line, site, doc_id, _row, place) for every line of min_words or more, with or without spaces between them."""
    spaced = F.size(F.split(F.btrim("_line"), r"\s+")) >= min_words
    long_enough = spaced | (F.regexp_count("_line", F.lit(UNSPACED_WORD)) >= min_words)
    return (
        keyed.select("record.doc_id", "_row", F.xxhash64("record.source").alias("site"), F.posexplode(F.split("record.text", "\n")).alias("place", "_line"))
        .filter(long_enough)
        .select(line_key(F.col("_line")).alias("line"), "site", "doc_id", "_row", "place")
    )


def widespread_lines(lines: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """(line, sites, exact) for the lines found on at least min_sites sites.

    lines has columns line and site. sites is exact where the estimate was
    within the margin of min_sites.
    """
    # Most lines occur on one site; they need no sketch.
    shared = lines.groupBy("line").agg(F.min("site").alias("_a"), F.max("site").alias("_b")).filter("_a != _b").select("line")
    several = lines.join(shared, "line", "left_semi")
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(LG_K)))
    # Estimates are whole numbers: the margin is one site at least.
    estimated = several.groupBy("line").agg(estimate.alias("sites")).filter(F.col("sites") >= floor(min_sites * (1 - MARGIN)))
    near = F.col("sites") <= ceil(min_sites * (1 + MARGIN))
    counted = several.join(estimated.filter(near), "line", "left_semi").groupBy("line").agg(F.count_distinct("site").alias("sites"))
    return (
        estimated.filter(~near).withColumn("exact", F.lit(False))
        .union(counted.withColumn("exact", F.lit(True)))
        .filter(F.col("sites") >= min_sites)
    )


def _without(text: Column, places: Column) -> Column:
    """A text without the lines at places, in time linear in its length."""

    def rest(lines: Column) -> Column:
        kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), places)
        return F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n")

    # As a lambda's variable the lines are split once, not for every place.
    return F.transform(F.array(F.split(text, "\n")), rest)[0]


def without_boilerplate(documents: DataFrame, min_sites: int = MIN_SITES, min_words: int = MIN_WORDS) -> DataFrame:
    """documents with boilerplate lines cut out of text.

    Adds ``removed_lines``, the numbers of the lines taken out (from 0). The
    site is the document's source, NULL being one too. Of each boilerplate
    line the occurrence with the smallest doc_id, and place in it, stays.
    Rows that share a doc_id, or have none, are separate documents.
    NULL texts and all documents stay; a text of nothing else becomes empty.
    """
    keyed = with_row_key(documents)
    lines = _lines(keyed, min_words)
    found = lines.join(widespread_lines(lines, min_sites), "line").select("line", F.struct("doc_id", "_row", "place").alias("at"))
    kept = found.groupBy("line").agg(F.min("at").alias("first"))
    removed = (
        found.join(kept, "line").filter("at._row != first._row OR at.place != first.place")
        .groupBy("at._row").agg(F.sort_array(F.collect_set("at.place")).alias("removed_lines"))
    )
    text = F.when(F.col("removed_lines").isNull(), F.col("record.text")).otherwise(_without(F.col("record.text"), F.col("removed_lines")))
    return keyed.join(removed, "_row", "left").select(
        *(text.alias(c) if c == "text" else F.col("record")[c].alias(c) for c in documents.columns if c != "removed_lines"),
        F.coalesce("removed_lines", F.array().cast("array<int>")).alias("removed_lines"),
    )
