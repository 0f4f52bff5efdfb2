"""Data-quality reports: unmapped names, duplicate keys, orphans, bad readings.

These explain the surprises in the rule jobs (multiplied rows, text maxima,
visits spread over periods) so they can be fixed at the source.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from checkup_analytics.functions.dates import date_key
from checkup_analytics.functions.rules import CODE_HIGH, CODE_LOW
from checkup_analytics.functions.text import decimal_value
from checkup_analytics.operators.lookups import code_dictionary


def unmapped_item_report(cleaned_lab: DataFrame) -> DataFrame:
    """Raw item names the cleaner flags as unmapped, with rows and visits."""
    return (
        cleaned_lab.filter(F.col("clean_status") == 1)
        .groupBy("item_name")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.countDistinct("vid").alias("n_visits"))
    )


def dictionary_duplicate_keys(code_dict: DataFrame, diagnose_classify: DataFrame, diagnose_dict: DataFrame) -> DataFrame:
    """Keys listed more than once in a dictionary as the jobs filter it."""
    entries = [
        code_dictionary(code_dict, kind).select(F.lit(kind).alias("dictionary"), F.col("code").alias("key"), F.col("code_comm").alias("value"))
        for kind in ("item", "unit", "result")
    ]
    entries.append(
        diagnose_classify.select(F.lit("classify").alias("dictionary"), F.col("diagnose").alias("key"), F.col("diagnose_comm").alias("value"))
    )
    entries.append(
        diagnose_dict.select(
            F.concat(F.lit("dict_"), F.col("dist")).alias("dictionary"), F.col("name").alias("key"), F.col("id").cast("string").alias("value")
        )
    )
    return (
        reduce(DataFrame.unionByName, entries)
        .filter(F.col("key").isNotNull())
        .groupBy("dictionary", "key")
        .agg(F.count(F.lit(1)).alias("n_entries"), F.countDistinct("value").alias("n_values"))
        .filter(F.col("n_entries") > 1)
    )


def orphan_readings(bookings: DataFrame, sources: dict[str, DataFrame]) -> DataFrame:
    """Per source table, visits that have no booking, with their row counts."""
    booked = bookings.select("vid").distinct()
    # Rows are counted per visit before the anti-join, so a visit with a
    # large share of rows reaches the join as one row.
    parts = [
        df.groupBy("vid")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .join(booked, "vid", "left_anti")
        .select(F.lit(name).alias("source"), "vid", "n_rows")
        for name, df in sources.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def registration_quality_report(bookings: DataFrame) -> DataFrame:
    """Per shop: rows, birth dates missing, blank, unreadable or after booking,
    missing booking times, and exact repeats.

    Identical rows are counted once in a grouped pass over all columns (map
    side combined), and every measure is summed from those groups, so the
    whole report is two aggregations.
    """
    groups = bookings.groupBy(*bookings.columns).agg(F.count(F.lit(1)).alias("c"))
    birth, booked = F.col("cust_csrq"), F.col("yysj")
    blank = birth.isNotNull() & ~birth.rlike(r"[^\s\p{Z}\x00-\x20]")
    junk = birth.isNotNull() & ~blank & date_key(birth).isNull()
    after = date_key(birth) > date_key(booked)

    def weighted(cond):
        return F.sum(F.when(cond, F.col("c")).otherwise(0)).cast("bigint")

    return groups.groupBy(F.col("jjzh").alias("shop_no")).agg(
        F.sum("c").cast("bigint").alias("n_rows"),
        weighted(birth.isNull()).alias("n_birth_null"),
        weighted(blank).alias("n_birth_blank"),
        weighted(junk).alias("n_birth_junk"),
        weighted(F.coalesce(after, F.lit(False))).alias("n_birth_after"),
        weighted(booked.isNull()).alias("n_book_null"),
        F.sum(F.col("c") - 1).cast("bigint").alias("n_repeats"),
    )


def out_of_range_readings(lab: DataFrame) -> DataFrame:
    """Numeric readings outside a numeric reference bound, and whether the code agrees."""
    value, low, high = decimal_value("results"), decimal_value("normal_l"), decimal_value("normal_h")
    rows = lab.select(
        "id", "vid", "items_name_comm", value.alias("value"), low.alias("normal_l"), high.alias("normal_h"), "results_discrete"
    ).filter((F.col("value") < F.col("normal_l")) | (F.col("value") > F.col("normal_h")))
    direction = F.when(F.col("value") > F.col("normal_h"), "high").otherwise("low")
    agrees = F.when(direction == "high", F.col("results_discrete") == CODE_HIGH).otherwise(F.col("results_discrete") == CODE_LOW)
    return rows.select(
        "id", "vid", "items_name_comm", "value", "normal_l", "normal_h",
        direction.alias("direction"), F.coalesce(agrees, F.lit(False)).alias("code_agrees"),
    )


def multi_period_visits(lab: DataFrame, exam: DataFrame) -> DataFrame:
    """Visits whose lab or exam readings span more than one period."""
    pairs = lab.select("vid", "period").unionByName(exam.select("vid", "period")).distinct()
    return (
        pairs.groupBy("vid")
        .agg(F.count("period").alias("n_periods"), F.min("period").alias("first_period"), F.max("period").alias("last_period"))
        .filter(F.col("n_periods") > 1)
    )


def text_max_disagreements(exam: DataFrame) -> DataFrame:
    """Exam groups whose greatest reading by text differs from the greatest number."""
    groups = (
        exam.filter(F.col("results").isNotNull())
        .groupBy("vid", "period", "item_name_comm")
        .agg(F.max("results").alias("text_max"), F.max(decimal_value("results")).alias("numeric_max"))
    )
    text_value = decimal_value("text_max")
    return groups.filter(
        F.col("numeric_max").isNotNull() & (text_value.isNull() | (text_value != F.col("numeric_max")))
    )
