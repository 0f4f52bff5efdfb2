"""Estimates and samples: percentiles, frequent terms, audit samples.

Each runs as one distributed aggregation; sketches and quantile summaries are
merged across tasks, never gathered row by row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from checkup_analytics.functions.dates import month_of
from checkup_analytics.functions.text import decimal_value, finding_terms

# 2^53: hash values are mapped to [0, 1) with this many steps.
_UNIT_STEPS = 1 << 53


def approx_reading_percentiles(lab: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Median and 90th percentile of numeric readings per standard item name.

    percentile_approx with the given accuracy has a rank error of at most
    n / accuracy.
    """
    values = lab.filter(F.col("items_name_comm").isNotNull()).select("items_name_comm", decimal_value("results").alias("v"))
    q = F.percentile_approx("v", [0.5, 0.9], accuracy)
    return (
        values.filter(F.col("v").isNotNull())
        .groupBy("items_name_comm")
        .agg(F.count(F.lit(1)).alias("n_values"), q.alias("q"))
        .select("items_name_comm", "n_values", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))
    )


def frequent_terms(findings: DataFrame, share: float = 0.01) -> DataFrame:
    """Finding terms making up at least ``share`` of all term occurrences.

    Term counts are combined on the map side, so the shuffle carries one row
    per term and task; only the grand total (one number) reaches the driver.
    """
    terms = findings.select(F.explode(finding_terms("diagnose_result_comm")).alias("token"))
    counts = terms.groupBy("token").agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n")).first()[0] or 0
    return counts.filter(F.col("n") >= F.lit(share * total)).select("token", F.col("n").cast("double").alias("approx_count"))


def uniform_draw(seed: int, *cols) -> F.Column:
    """A reproducible number in [0, 1) from a seed and key columns."""
    h = F.xxhash64(F.lit(seed), *cols)
    return F.pmod(h, F.lit(_UNIT_STEPS)).cast("double") / F.lit(float(_UNIT_STEPS))


def audit_sample_by_month(lab: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Visits drawn independently with probability fraction, per month.

    Each (month, vid) is kept when its seeded hash falls below fraction, so the
    draw does not depend on partitioning or row order and is reproducible.
    """
    # The draw depends only on (month, vid), so filtering before the distinct
    # gives the same rows and shuffles only the chosen visits.
    visits = lab.select(month_of("period").alias("month"), "vid")
    return visits.filter(uniform_draw(seed, F.col("month"), F.col("vid")) < fraction).distinct()
