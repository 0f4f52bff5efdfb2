"""Erase customers from every table that holds their data."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from checkup_analytics.operators.linking import connected_customers
from checkup_analytics.session import work_root
from checkup_analytics.sources.tables import Tables, read_table

# Tables whose rows name a customer. The cohort names visits only.
CUSTOMER_TABLES = ("bookings", "raw_results", "lab_results", "exam_results", "findings")

# As many ids fit in every executor's memory (about 150 MB).
BROADCAST_IDS = 2_000_000


def ids_of_persons(bookings: DataFrame, requested: DataFrame) -> DataFrame:
    """The requested cids and all others of the same persons, who are linked by shared id cards."""
    people = connected_customers(bookings).select("cid", "person_id")
    persons = people.join(requested, "cid", "left_semi").select("person_id").distinct()
    return requested.select("cid").union(people.join(persons, "person_id", "left_semi").select("cid")).dropna().distinct()


def _sent_whole(ids: DataFrame) -> DataFrame:
    """Stored ids, sent to all tasks unless there are too many, so that the tables they are looked up for aren't shuffled."""
    return F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids


def erase_customers(tables: Tables, requested: DataFrame, location: str) -> DataFrame:
    """Write the tables without the rows of the requested customers (column cid) to a new folder.

    The folder can be read like the one the tables came from, which stays as
    it is. Cohort members go if any row names their visit beside an erased
    customer. Returns the rows removed and kept per table. Raises if the
    written tables still hold an erased customer or visit.
    """
    spark = requested.sparkSession
    work_root(spark)  # ensures a checkpoint folder is set
    erased = ids_of_persons(tables.bookings, requested).checkpoint()
    erased = _sent_whole(erased)
    named = [tables.frames(name)[name].select("cid", "vid").join(erased, "cid", "left_semi").select("vid") for name in CUSTOMER_TABLES]
    visits = _sent_whole(reduce(DataFrame.union, named).dropna().distinct().checkpoint())

    counts, left = [], []
    for name in (*CUSTOMER_TABLES, "cohort"):
        given = tables.frames(name)[name]
        key, gone = ("vid", visits) if name == "cohort" else ("cid", erased)
        given.join(gone, key, "left_anti").select(*given.columns).write.parquet(f"{location}/{name}.parquet")
        written = read_table(spark, location, name)
        left.append(written.join(gone, key, "left_semi").select(F.lit(name).alias("table_name")))
        for rows, kept in ((given, 0), (written, 1)):
            counts.append(rows.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("table_name"), "n", F.lit(kept).alias("kept")))
    if found := {r[0] for r in reduce(DataFrame.union, left).distinct().collect()}:
        raise RuntimeError(f"erased customers are still in {', '.join(sorted(found))} under {location}")
    n_kept = F.sum(F.col("n") * F.col("kept"))
    n_given = F.sum(F.col("n") * (1 - F.col("kept")))
    return reduce(DataFrame.union, counts).groupBy("table_name").agg((n_given - n_kept).alias("n_removed"), n_kept.alias("n_kept"))
