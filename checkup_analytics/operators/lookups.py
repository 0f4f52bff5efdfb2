"""Filtered dictionaries for lookups.

Whether a dictionary is broadcast is the planner's choice: it knows the
measured size of each side, and adaptive execution revises the choice with
run-time sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def code_dictionary(code_dict: DataFrame, kind: str) -> DataFrame:
    """One kind of cleaning dictionary, filtered as the cleaners use it.

    item: live (del_flag 0) and usable (clean_status 0) rows.
    result: rows with both code and standard value.
    unit, test_item: every row of the kind.
    """
    d = code_dict.filter(F.col("kind") == kind)
    if kind == "item":
        d = d.filter((F.col("clean_status") == 0) & (F.col("del_flag") == 0))
    elif kind == "result":
        d = d.filter(F.col("code").isNotNull() & F.col("code_comm").isNotNull())
    return d.select("code", "code_comm")
