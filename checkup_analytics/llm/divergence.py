"""How far the vocabularies of a language's sources are apart.

Each source gives every term of its language a share of its words. All pairs
of sources are compared over all terms by cutting the cube (source, source,
term) into cells: a task holds two blocks of sources and one block of terms,
adds up the divergences there, and the sums of one pair are added along the
terms. A slice of counts is copied once for each block of sources it meets, so
no task holds a whole source or a whole vocabulary.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from checkup_analytics.session import fresh_location

# A term is kept if at least this many documents of its language have it.
MIN_DOCUMENTS = 3
# Shares are whole numbers of this part.
UNIT = 1_000_000_000
# Sources and terms of a block, on average.
SOURCES_PER_BLOCK = 32
TERMS_PER_BLOCK = 8_192
# The terms reported of each source.
TOP_TERMS = 200
# Different terms that a task counts before it passes them on.
TERMS_IN_MEMORY = 400_000

# Letters A-Z in lower case, other letters and all bytes beyond ASCII as they are, anything else a space.
_TERM_BYTES = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256)).lower()


def term_counts(documents: DataFrame) -> DataFrame:
    """(lang, source, term, n, docs) for documents (text, lang, source).

    n is how often the source has the term, docs in how many documents. Terms
    are runs of letters and of characters beyond ASCII, A-Z in lower case.
    NULL counts as '' in all three columns. Every source has a row with a NULL
    term and zeros, also one without any terms.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[tuple[str, str], tuple[Counter, Counter]] = {}

        def flush() -> Iterator[pa.RecordBatch]:
            for (lang, source), (occurrences, documents_with) in counts.items():
                size = len(occurrences) + 1
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.repeat(lang, size), pa.repeat(source, size), pa.array([*occurrences, None], pa.binary()).cast(pa.string()),
                        pa.array([*occurrences.values(), 0], pa.int64()), pa.array([*map(documents_with.__getitem__, occurrences), 0], pa.int64()),
                    ],
                    ["lang", "source", "term", "n", "docs"],
                )
            counts.clear()

        held = 0
        for batch in batches:
            for text, lang, source in zip(batch["text"].cast(pa.binary()), batch["lang"].to_pylist(), batch["source"].to_pylist()):
                occurrences, documents_with = counts.setdefault((lang, source), (Counter(), Counter()))
                held -= len(occurrences)
                terms = text.as_py().translate(_TERM_BYTES).split()
                occurrences.update(terms)
                documents_with.update(set(terms))
                held += len(occurrences) + 1
                if held > TERMS_IN_MEMORY:
                    yield from flush()
                    held = 0
        yield from flush()

    read = documents.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("text", "lang", "source")))
    counted = read.mapInArrow(count, "lang string, source string, term string, n long, docs long")
    return counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def _share(n: Column | str, total: str) -> Column:
    """The share of a term found n times, one being added to every term; exact beyond 64 bits."""
    scaled = F.lit(UNIT).cast("decimal(10,0)") * (F.col(n) if isinstance(n, str) else n).cast("decimal(19,0)")
    # No language without kept terms has a share to state.
    return F.call_function("div", scaled, F.greatest(F.col(total), F.lit(1)).cast("decimal(19,0)")) + 1


def _partial_divergences(cell: pd.DataFrame) -> pd.DataFrame:
    """The divergences of all pairs of a cell's two blocks of sources over its terms."""
    heads, rows = cell[cell["term"].isna()], cell[cell["term"].notna()]
    sources, blocks = heads["source"].to_numpy(), heads["block"].to_numpy()
    place, (codes, terms) = {s: i for i, s in enumerate(sources)}, pd.factorize(rows["term"])
    # The last column stands for all terms that none of these sources has.
    shares = np.repeat(heads["share"].to_numpy(np.int64)[:, None], len(terms) + 1, axis=1)
    shares[rows["source"].map(place).to_numpy(np.int64), codes] = rows["share"]
    weights = np.ones(len(terms) + 1, np.int64)
    weights[-1] = cell["block_terms"].iloc[0] - len(terms)
    first, second = cell["low_block"].iloc[0], cell["high_block"].iloc[0]
    found = []
    for i, own in enumerate(shares):
        others = np.flatnonzero((blocks == (second if blocks[i] == first else first)) & (np.arange(len(sources)) != i))
        gaps = own - shares[others]
        sums = (gaps * gaps // shares[others]) @ weights
        found.append(pd.DataFrame({"lang": cell["lang"].iloc[0], "source": sources[i], "item": sources[others], "value": sums}))
    return pd.concat(found)


def source_divergence(
    documents: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS,
    sources_per_block: int = SOURCES_PER_BLOCK, terms_per_block: int = TERMS_PER_BLOCK,
) -> DataFrame:
    """(lang, source, part, item, value, rank): what sets each source apart.

    With p the share that the source gives a term and q the other's, a term
    counts (p - q)^2 / q, rounded down. Part ``pair`` has every other source
    of the language with the sum over all kept terms. Part ``term`` has the
    top_terms terms that the source uses more than its whole language, q being
    the language's share. Equal values go by the item. A NULL lang or source
    is ''; an empty table gives no rows.
    """
    spark = documents.sparkSession
    written = fresh_location(spark, "term-counts")
    term_counts(documents).write.parquet(written)
    counted = spark.read.parquet(written)

    terms = (
        counted.filter("term IS NOT NULL").groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs"))
        .filter(F.col("docs") >= min_documents).drop("docs")
    )
    kept = counted.join(terms, ["lang", "term"])
    languages = terms.groupBy("lang").agg(F.count(F.lit(1)).alias("v"), F.sum("lang_n").alias("lang_size"))
    sizes = kept.groupBy("lang", "source").agg(F.sum("n").alias("size"))
    sources = (
        counted.filter("term IS NULL").select("lang", "source").join(languages, "lang", "left").join(sizes, ["lang", "source"], "left")
        .na.fill(0, ["v", "lang_size", "size"])
        .select("lang", "source", "v", (F.col("size") + F.col("v")).alias("total"), (F.col("lang_size") + F.col("v")).alias("lang_total"))
    )
    blocks = sources.groupBy("lang").agg(
        F.ceil(F.count(F.lit(1)) / sources_per_block).alias("source_blocks"), F.greatest(F.lit(1), F.ceil(F.max("v") / terms_per_block)).alias("term_blocks")
    )
    term_block = F.pmod(F.xxhash64("term"), "term_blocks").alias("term_block")
    block_sizes = terms.join(blocks, "lang").groupBy("lang", term_block).agg(F.count(F.lit(1)).alias("block_terms"))

    placed = sources.join(blocks, "lang").withColumn("block", F.pmod(F.xxhash64("source"), "source_blocks"))
    shared = kept.join(placed, ["lang", "source"]).withColumn("share", _share(F.col("n") + 1, "total"))
    heads = placed.withColumn("term_block", F.explode(F.sequence(F.lit(0), F.col("term_blocks") - 1))).select(
        "lang", "source", F.lit(None).cast("string").alias("term"), _share(F.lit(1), "total").alias("share"), "block", "source_blocks", "term_block"
    )
    slices = heads.unionByName(shared.select("lang", "source", "term", "share", "block", "source_blocks", term_block))
    other = F.explode(F.sequence(F.lit(0), F.col("source_blocks") - 1)).alias("other")
    cells = (
        slices.join(block_sizes, ["lang", "term_block"], "left").na.fill(0, ["block_terms"]).select("*", other)
        .select(
            "lang", F.least("block", "other").alias("low_block"), F.greatest("block", "other").alias("high_block"), "term_block",
            "source", "term", "share", "block", "block_terms",
        )
        .groupBy("lang", "low_block", "high_block", "term_block")
    )
    pairs = (
        cells.applyInPandas(_partial_divergences, "lang string, source string, item string, value long")
        .groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    )
    above = F.col("share") - F.col("lang_share")
    distinctive = (
        shared.withColumn("lang_share", _share(F.col("lang_n") + 1, "lang_total")).filter((F.col("n") > 0) & (above > 0))
        .select("lang", "source", F.col("term").alias("item"), F.call_function("div", above * above, F.col("lang_share")).alias("value"))
    )
    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = pairs.withColumn("part", F.lit("pair")).withColumn("rank", F.row_number().over(by_value)).unionByName(
        distinctive.withColumn("part", F.lit("term")).withColumn("rank", F.row_number().over(by_value)).filter(F.col("rank") <= top_terms)
    )
    return ranked.select("lang", "source", "part", "item", "value", "rank")
