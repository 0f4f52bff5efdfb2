"""Recorded finding summaries: split, classify, match and count.

A summary is one text of terms joined by ',' or '，'. Splitting is a
generator (``explode``) inside the scan's code-generated stage; the taxonomy
is a fixed-size dictionary joined by broadcast after a size check.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from checkup_analytics.functions.arrays import explode_combinations
from checkup_analytics.functions.rules import COHORT_INDICATORS, Indicator
from checkup_analytics.functions.text import finding_terms, split_findings

CLASS_COLUMNS = [
    "first_level_classify", "second_level_classify", "diagnose_result_comm_comm", "severity", "system", "sex",
]


def finding_tokens(findings: DataFrame) -> DataFrame:
    """Every findings row once per token of its summary, as ``token``.

    Tokens are untrimmed; empty tokens stay; a NULL summary gives no row.
    """
    return findings.select("*", F.explode(split_findings("diagnose_result_comm")).alias("token"))


def taxonomy_lookup(taxonomy: DataFrame) -> DataFrame:
    return taxonomy.select(
        F.col("diagnose").alias("sub_diagnose_result_comm"),
        "first_level_classify",
        "second_level_classify",
        F.col("diagnose_comm").alias("diagnose_result_comm_comm"),
        "severity",
        "system",
        "sex",
    )


def classify_findings(findings: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """One row per token of each summary, with its taxonomy classes.

    Keeps every findings column and adds sub_diagnose_result_comm (the token)
    and the taxonomy columns of the entry whose diagnose equals the token
    exactly; a miss gives NULLs, a repeated entry multiplies rows.
    """
    lookup = taxonomy_lookup(taxonomy)
    tokens = findings.select(
        *findings.columns, F.explode(split_findings("diagnose_result_comm")).alias("sub_diagnose_result_comm")
    )
    return tokens.join(lookup, "sub_diagnose_result_comm", "left").select(
        *findings.columns, "sub_diagnose_result_comm", *CLASS_COLUMNS
    )


def unclassified_tokens(findings: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Tokens that no taxonomy entry names, with occurrences and visits."""
    known = taxonomy.select(F.col("diagnose").alias("token")).distinct()
    tokens = finding_tokens(findings.select("vid", "diagnose_result_comm"))
    return (
        tokens.join(known, "token", "left_anti")
        .groupBy("token")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.countDistinct("vid").alias("n_visits"))
    )


def cohort_matrix(
    classified: DataFrame, cohort: DataFrame, indicators: Sequence[Indicator] = COHORT_INDICATORS
) -> DataFrame:
    """0/1 indicator columns per cohort visit from its classified findings.

    A cohort visit without finding rows is absent; one with only other
    findings is all zeros. Rows are reduced per visit (map-side combined)
    before the semi-join with the cohort, so a visit with a large share of
    the finding rows reaches the join as one row, and repeated ids in the
    cohort do not repeat rows.
    """
    members = cohort.select("vid").distinct()
    cols = [
        F.max(
            F.when(
                (F.col("first_level_classify") == ind.first_level_classify)
                & F.col("severity").isin(*ind.severities),
                1,
            ).otherwise(0)
        ).alias(ind.column)
        for ind in indicators
    ]
    return classified.groupBy("vid").agg(*cols).join(members, "vid", "left_semi")


def watchlist_matches(findings: DataFrame, watchlist: Sequence[str], seed: str | None = None) -> DataFrame:
    """Per findings row, the watch-list entries among its tokens, in list order.

    Each entry appears once, joined by ','; a seed, if given, comes first. No
    match gives the seed alone, or '' without one.
    """
    tokens = F.coalesce(split_findings("diagnose_result_comm"), F.array().cast("array<string>"))
    wanted = F.array(*[F.lit(w) for w in watchlist]).cast("array<string>")
    matched = F.filter(wanted, lambda w: F.array_contains(tokens, w))
    if seed is not None:
        matched = F.concat(F.array(F.lit(seed)), matched)
    return findings.select("vid", "period", F.concat_ws(",", matched).alias("matched"))


def visit_terms(findings: DataFrame) -> DataFrame:
    """Each visit's distinct, stripped, non-empty terms as a sorted array ``terms``.

    Tokens are exploded and de-duplicated per (vid, term) before any grouping
    by visit, so the shuffle carries each pair once.
    """
    pairs = findings.select("vid", F.explode(finding_terms("diagnose_result_comm")).alias("term")).distinct()
    return pairs.groupBy("vid").agg(F.array_sort(F.collect_list("term")).alias("terms"))


def finding_cooccurrence(findings: DataFrame, k: int = 3) -> DataFrame:
    """Visits per set of k distinct findings that occur together.

    Every k-subset of each visit's terms is emitted once by that visit
    (within its own row, no join), then counted with map-side partial
    aggregation. Every visit counts in full.
    """
    combos = explode_combinations(visit_terms(findings), "terms", k, "combo")
    return combos.groupBy(F.concat_ws(",", "combo").alias("combination")).agg(
        F.count(F.lit(1)).alias("n_visits")
    )


def frequent_finding_sets(findings: DataFrame, min_visits: int = 100) -> DataFrame:
    """All term sets contained in at least min_visits visits (FP-growth).

    Uses Spark's parallel FP-growth over each visit's distinct terms; the
    support threshold is set so that the count bound is exactly min_visits.
    """
    from pyspark.ml.fpm import FPGrowth

    per_visit = visit_terms(findings).filter(F.size("terms") > 0)
    n = per_visit.count()
    if n == 0 or min_visits > n:
        spark = findings.sparkSession
        return spark.createDataFrame([], "itemset string, size int, n_visits bigint")
    support = (max(min_visits, 1) - 0.5) / n
    model = FPGrowth(itemsCol="terms", minSupport=support, minConfidence=1.0).fit(per_visit)
    sets = model.freqItemsets.filter(F.col("freq") >= min_visits)
    return sets.select(
        F.concat_ws(",", F.array_sort("items")).alias("itemset"),
        F.size("items").cast("int").alias("size"),
        F.col("freq").cast("bigint").alias("n_visits"),
    )
