"""Serology panels: reduce each visit's marker readings to one flag.

A panel is a group of lab rows (visit, system, class, ...). Each positive
marker contributes one bit; the bits are ORed with ``bit_or``, which Spark
aggregates partially on the map side, so a visit that holds a large share of
all rows (a quality-control pseudo-visit) is pre-reduced in every task before
the shuffle. Flags are derived from the merged mask only: the pattern table is
not monotone, so partial flags must never be merged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from checkup_analytics.functions.dates import month_bounds, month_of
from checkup_analytics.functions.rules import (
    CODE_HIGH,
    CODE_LOW,
    HBV_CLASS,
    HBV_MARKER_WEIGHTS,
    HEPATITIS_CLASS,
    IGM_ITEMS,
    hbv_flag,
    marker_weight,
)
from checkup_analytics.functions.text import strip_controls

PANEL_KEYS = ["vid", "system", "classify", "is_special", "period"]
PANEL_COLUMNS = [*PANEL_KEYS, "eval_result"]


def usable(lab: DataFrame) -> Column:
    return F.col("clean_status") == "0"


def positive_weight(weights: dict[str, int] = HBV_MARKER_WEIGHTS) -> Column:
    """Bit weight of a row that is a positive marker, else 0.

    The name is stripped of edge controls; the code must be exactly '2'.
    """
    w = marker_weight(strip_controls("items_name_comm"), weights)
    return F.when(F.col("results_discrete") == CODE_HIGH, w).otherwise(0)


def marker_masks(lab: DataFrame, keys: Sequence[str], weights: dict[str, int] = HBV_MARKER_WEIGHTS) -> DataFrame:
    """Per group, the OR of the weights of its positive markers as ``mask``."""
    return lab.groupBy(*keys).agg(F.bit_or(positive_weight(weights)).cast("int").alias("mask"))


def hepatitis_b_rows(lab: DataFrame) -> DataFrame:
    """Lab rows of the hepatitis B panel: its class, special, usable."""
    return lab.filter((F.col("classify") == HBV_CLASS) & (F.col("is_special") == 1) & usable(lab))


def hepatitis_b_masks(lab: DataFrame) -> DataFrame:
    """Panel groups with their five-marker mask (vid ... period, mask)."""
    return marker_masks(hepatitis_b_rows(lab), PANEL_KEYS)


def hepatitis_b_panel(lab: DataFrame) -> DataFrame:
    """One flag per hepatitis B panel group from the fixed pattern table."""
    return hepatitis_b_masks(lab).select(*PANEL_KEYS, hbv_flag(F.col("mask")).alias("eval_result"))


def igm_positive(items: Sequence[str] = IGM_ITEMS) -> Column:
    """1 for a row that is a positive result of one of the IgM tests, else 0."""
    hit = (F.col("results_discrete") == CODE_HIGH) & strip_controls("items_name_comm").isin(*items)
    return F.when(hit, 1).otherwise(0)


def igm_rows(lab: DataFrame) -> DataFrame:
    """Special, usable lab rows of every class but hepatitis B (NULL class dropped)."""
    return lab.filter((F.col("classify") != HBV_CLASS) & (F.col("is_special") == 1) & usable(lab))


def igm_panel(lab: DataFrame, keys: Sequence[str] = PANEL_KEYS, items: Sequence[str] = IGM_ITEMS) -> DataFrame:
    """1 per group when any row is a positive IgM test, else 0."""
    return igm_rows(lab).groupBy(*keys).agg(F.max(igm_positive(items)).alias("eval_result"))


def igm_panel_for_month(lab: DataFrame, month: str, items: Sequence[str] = IGM_ITEMS) -> DataFrame:
    """The IgM panel over one month's readings, grouped without the period.

    The period range predicate is pushed to the scan (and prunes partitions
    of a period-partitioned table); the month test keeps the result exact.
    """
    low, high = month_bounds(month, month)
    rows = lab.filter((F.col("period") >= low) & (F.col("period") < high) & (month_of("period") == month))
    keys = ["vid", "system", "classify", "is_special"]
    return igm_panel(rows, keys, items).select(*keys, "eval_result")


def hepatitis_rollup(panels: DataFrame) -> DataFrame:
    """Merge panel flags per (vid, system, is_special, period) into one flag.

    ``panels`` holds panel rows of any classes; no class filter is applied, so
    any positive in the group rolls up as hepatitis.
    """
    keys = ["vid", "system", "is_special", "period"]
    return panels.groupBy(*keys).agg(
        F.when(F.sum("eval_result") > 0, 1).otherwise(0).alias("eval_result")
    ).select("vid", "system", F.lit(HEPATITIS_CLASS).alias("classify"), "is_special", "period", "eval_result")


def hepatitis_rollup_from_lab(lab: DataFrame) -> DataFrame:
    """The roll-up of the hepatitis B and IgM panels in one scan and one shuffle.

    Within a (vid, system, is_special, period) group the hepatitis B panel is
    the rows of its class, so its mask can be aggregated alongside the IgM
    hits of the other classes; the result equals rolling up both panels.
    """
    rows = lab.filter((F.col("is_special") == 1) & usable(lab) & F.col("classify").isNotNull())
    is_hbv = F.col("classify") == HBV_CLASS
    keys = ["vid", "system", "is_special", "period"]
    grouped = rows.groupBy(*keys).agg(
        F.bit_or(F.when(is_hbv, positive_weight()).otherwise(0)).cast("int").alias("mask"),
        F.max(F.when(is_hbv, 1).otherwise(0)).alias("has_hbv"),
        F.max(F.when(~is_hbv, igm_positive()).otherwise(0)).alias("igm_hit"),
    )
    hbv = F.when(F.col("has_hbv") == 1, hbv_flag(F.col("mask"))).otherwise(0)
    flag = F.when((hbv + F.col("igm_hit")) > 0, 1).otherwise(0)
    return grouped.select("vid", "system", F.lit(HEPATITIS_CLASS).alias("classify"), "is_special", "period", flag.alias("eval_result"))


def panel_screen_by_class(lab: DataFrame, special_only: bool = False) -> DataFrame:
    """The five-marker pattern test over every (vid, system, classify) group.

    Usable rows only, and special ones too when special_only. Groups without
    any marker are kept with 0; a NULL class forms its own group.
    """
    rows = lab.filter(usable(lab))
    if special_only:
        rows = rows.filter(F.col("is_special") == 1)
    keys = ["vid", "system", "classify"]
    return marker_masks(rows, keys).select(*keys, hbv_flag(F.col("mask")).alias("eval_result"))


def panel_screen_month_range(lab: DataFrame, first: str, last: str) -> DataFrame:
    """The special-panel pattern screen per month over months first..last.

    One grouped pass with the month as a key gives the same rows as a loop
    over months, with a single scan restricted to the range; first after last
    selects nothing.
    """
    low, high = month_bounds(first, last)
    month = month_of("period")
    rows = lab.filter(
        (F.col("period") >= low) & (F.col("period") < high) & month.between(first, last)
        & (F.col("is_special") == 1) & usable(lab)
    ).withColumn("month", month)
    keys = ["month", "vid", "system", "classify"]
    return marker_masks(rows, keys).select(*keys, hbv_flag(F.col("mask")).alias("eval_result"))


def routine_abnormal_flags(lab: DataFrame, item_classes: DataFrame | None = None) -> DataFrame:
    """1 per (vid, classify) when any routine usable row is high or low, else 0.

    With item_classes (small_category, classify, is_special), class and
    special flag come from that table: each visit's categories are reduced to
    one flag first and count under every routine class of their category.
    """
    hit = F.when(F.col("results_discrete").isin(CODE_HIGH, CODE_LOW), 1).otherwise(0)
    if item_classes is None:
        rows = lab.filter((F.col("is_special") == 0) & usable(lab))
        return rows.groupBy("vid", "classify").agg(F.max(hit).alias("result"))
    by_category = lab.filter(usable(lab)).groupBy("vid", "small_category").agg(F.max(hit).alias("result"))
    routine = item_classes.filter(F.col("is_special") == 0).select("small_category", "classify").distinct()
    return by_category.join(routine, "small_category").groupBy("vid", "classify").agg(F.max("result").alias("result"))


def item_classes(lab: DataFrame) -> DataFrame:
    """The item table that the readings imply: distinct category, class and special flag, all known."""
    return lab.select("small_category", "classify", "is_special").dropna().distinct()


def pattern_distribution(masks: DataFrame) -> DataFrame:
    """Hepatitis B panels per month and mask, with the mask's flag."""
    return (
        masks.withColumn("month", month_of("period"))
        .groupBy("month", "mask")
        .agg(F.count(F.lit(1)).alias("n_panels"))
        .select("month", "mask", hbv_flag(F.col("mask")).alias("eval_result"), "n_panels")
    )
