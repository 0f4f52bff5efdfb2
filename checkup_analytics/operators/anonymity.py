"""Visits that can be shared: each looks like at least k - 1 others in sex, age and month.

Visits are counted per sex, age and month first. The ages and months of one
sex are then divided again and again, where the two sides are most even, for
as long as both keep k visits (Mondrian partitioning). Only these counts, one
per age and calendar month, meet in one task; the visits take their group's
ranges in a join.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from checkup_analytics.functions.dates import date_key
from checkup_analytics.operators.reports import visit_age_profile

GROUP_COLUMNS = ["sex", "age_from", "age_to", "month_from", "month_to"]
CELL_SCHEMA = "sex string, age int, month int, age_from int, age_to int, month_from int, month_to int"


def _even_cut(values: np.ndarray, n: np.ndarray, k: int) -> tuple[int, int] | None:
    """(visits on the smaller side, greatest value below the cut) of the most even cut, if both sides keep k."""
    steps, place = np.unique(values, return_inverse=True)
    below = np.cumsum(np.bincount(place, n))[:-1]
    smaller = np.minimum(below, n.sum() - below)
    if not len(smaller) or smaller.max() < k:
        return None
    return int(smaller.max()), int(steps[smaller.argmax()])


def divide_cells(cells: pd.DataFrame, k: int) -> pd.DataFrame:
    """Give each cell (age, month, n visits) of one sex the ranges of its group; none if there are fewer than k visits."""
    ranges = ["age_from", "age_to", "month_from", "month_to"]
    if cells["n"].sum() < k:
        return cells.iloc[:0].reindex(columns=["sex", "age", "month", *ranges])
    age, month, n = (cells[c].to_numpy() for c in ("age", "month", "n"))
    bounds = np.empty((len(cells), 4), dtype=int)
    undivided = [np.arange(len(cells))]
    while undivided:
        part = undivided.pop()
        cuts = [(*cut, axis) for axis, values in enumerate((age, month)) if (cut := _even_cut(values[part], n[part], k))]
        if cuts:
            _, last, axis = max(cuts)
            below = (age, month)[axis][part] <= last
            undivided += [part[below], part[~below]]
        else:
            bounds[part] = age[part].min(), age[part].max(), month[part].min(), month[part].max()
    return cells[["sex", "age", "month"]].assign(**dict(zip(ranges, bounds.T)))


def anonymous_visits(bookings: DataFrame, diagnoses: DataFrame, k: int) -> DataFrame:
    """Visits with a known age, without ids: sex, ranges of age and month, and their diagnoses.

    Visits of a sex that has fewer than k are left out. An unknown sex counts
    as one of its own.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    sexes = bookings.groupBy("vid").agg(F.min("cust_xb").alias("sex"))
    known = visit_age_profile(bookings).filter(F.col("age").isNotNull())
    month = F.floor(date_key("book_time") / 100).cast("int")
    visits = known.join(sexes, "vid").select("vid", "sex", "age", month.alias("month"))
    cells = visits.groupBy("sex", "age", "month").agg(F.count(F.lit(1)).alias("n"))
    grouped = cells.groupBy("sex").applyInPandas(lambda one_sex: divide_cells(one_sex, k), CELL_SCHEMA)
    same = F.col("v.sex").eqNullSafe(F.col("g.sex")) & (F.col("v.age") == F.col("g.age")) & (F.col("v.month") == F.col("g.month"))
    ranged = visits.alias("v").join(grouped.alias("g"), same).select("v.vid", "v.sex", "age_from", "age_to", "month_from", "month_to")
    labels = diagnoses.groupBy("vid").agg(F.sort_array(F.collect_set("diagnose_name")).alias("diagnoses"))
    return ranged.join(labels, "vid", "left").select(
        "sex", "age_from", "age_to", *(F.lpad(F.col(c).cast("string"), 6, "0").alias(c) for c in ("month_from", "month_to")),
        F.coalesce("diagnoses", F.array().cast("array<string>")).alias("diagnoses"),
    )


def smallest_group(export: DataFrame) -> int | None:
    """Visits in the smallest group of an export; None if it is empty."""
    return export.groupBy(*GROUP_COLUMNS).agg(F.count(F.lit(1)).alias("n")).agg(F.min("n")).first()[0]
