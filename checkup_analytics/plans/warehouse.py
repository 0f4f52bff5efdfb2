"""Build all curated tables from one catalog database in another."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from checkup_analytics.plans import jobs, loads
from checkup_analytics.sources.tables import CATALOG_PREFIX, register_folder

# Each curated table is named after the job that gives its rows.
CURATED = {
    "clean_registrations": jobs.clean_registrations,
    "clean_lab_results": jobs.clean_lab_results,
    "clean_exam_results": jobs.clean_exam_results,
    "hepatitis_b_panel": jobs.hepatitis_b_panel,
    "igm_panel": jobs.igm_panel,
    "hepatitis_rollup": jobs.hepatitis_rollup,
    "classify_findings": jobs.classify_findings,
    "diagnosis_fact": jobs.diagnosis_fact,
}


def build_warehouse(spark: SparkSession, source: str, target: str, mode: str = "create") -> DataFrame:
    """Run every curated job over database source into tables of database target.

    create refuses to start when a target table exists; insert appends whole
    results. Returns each target table's row count after the run.
    """
    if mode not in ("create", "insert"):
        raise ValueError(f"unknown mode {mode!r}; use 'create' or 'insert'")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {target}")
    existing = [name for name in CURATED if spark.catalog.tableExists(f"{target}.{name}")]
    if mode == "create" and existing:
        raise ValueError(f"{target} already holds {', '.join(existing)}; use mode 'insert' to append")
    counts = [
        (name, loads.load_table(job(spark, CATALOG_PREFIX + source), f"{target}.{name}", "append" if mode == "insert" else mode))
        for name, job in CURATED.items()
    ]
    return spark.createDataFrame(counts, "job string, n_rows bigint")


def warehouse_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the curated tables of a folder's tables, in new source and target databases."""
    run = uuid.uuid4().hex[:12]
    register_folder(spark, data_dir, f"source_{run}")
    return build_warehouse(spark, f"source_{run}", f"curated_{run}")
