"""The stored diagnosis table: loads by period and refreshes by arriving readings.

Both keep it in a catalog table that the caller names. Rows are written to a
new folder before the catalog points to them, so a stop at any point leaves
whole periods or batches, and a rerun completes the table.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from checkup_analytics.functions.dates import month_of
from checkup_analytics.operators import diagnosis
from checkup_analytics.plans import incremental
from checkup_analytics.plans.loads import clustered
from checkup_analytics.session import fresh_location

FAMILY = "rule_family"
UNDATED = "undated"
ARRIVAL = "arrival"
VISIT_SCHEMA = "vid string, batch int"
FACT_SCHEMA = (
    "vid string, diagnose_id bigint, diagnose_name string, flag int, period string, source_type int, part string, "
    "small_classify string, middle_classify string, big_classify string, severity int, system string, sex string"
)
BATCH_SCHEMA = f"{FACT_SCHEMA}, batch int"


def _schema(ddl: str) -> StructType:
    return StructType.fromDDL(ddl)


# Loads by period


def load_periods(tagged: DataFrame, table: str, periods: Sequence[str] | None = None) -> DataFrame:
    """Store diagnosis rows, tagged with their rule family, partitioned by period.

    The given periods are replaced and all others stay; one without new rows
    ends up empty. Without periods the whole table is replaced. All families
    are written together, and a period's families count at once. Returns each
    family's rows per loaded period, 0 included.
    """
    spark = tagged.sparkSession
    incremental.create_table(spark, table, tagged.schema, "period")
    rows = tagged if periods is None else tagged.filter(F.col("period").isin(*periods))
    filled = incremental.replace_partitions(clustered(rows, "period"), table, "period", periods)

    loaded = incremental.read_table(spark, table, tagged.schema, "period", filled)
    chosen = spark.createDataFrame([(p,) for p in (filled if periods is None else dict.fromkeys(periods))], "period string")
    families = F.explode(F.array(*[F.lit(name) for name in diagnosis.FAMILY_NAMES]))
    counts = loaded.groupBy(F.col(FAMILY).alias("family"), F.col("period").alias("stored")).agg(F.count(F.lit(1)).alias("n_rows"))
    same = (F.col(FAMILY) == F.col("family")) & F.col("period").eqNullSafe(F.col("stored"))
    return chosen.select(families.alias(FAMILY), "period").join(counts, same, "left").select(
        FAMILY, "period", F.coalesce("n_rows", F.lit(0)).alias("n_rows")
    )


def stored_periods(spark: SparkSession, table: str) -> DataFrame:
    """The diagnosis table that load_periods keeps."""
    return incremental.read_table(spark, table, _schema(FACT_SCHEMA), "period")


# Refreshes by arriving readings


def refresh_visits(
    exam: DataFrame, lab: DataFrame, findings: DataFrame, rules: diagnosis.RuleTables, table: str, time_column: str = "create_time"
) -> DataFrame:
    """Keep the diagnosis table current over monthly arrivals of readings and findings.

    A batch holds the rows of one month of time_column. It redoes the visits
    it has rows for, over all their rows so far, and appends their diagnoses
    under its number; a visit's latest batch holds what is true of it, even if
    that is no diagnosis at all. Applied batches are skipped, so a month must
    be complete before it is applied. The touched visits of each batch are
    kept beside the table, in one named <table>_visits.
    Returns the table after the last batch.
    """
    spark = lab.sparkSession
    arrival = F.coalesce(month_of(F.substring(time_column, 1, 10)), F.lit(UNDATED)).alias(ARRIVAL)
    found = {r[0] for r in reduce(DataFrame.union, [df.select(arrival).distinct() for df in (exam, lab, findings)]).distinct().collect()}

    visit_table = f"{table}_visits"
    incremental.create_table(spark, table, _schema(BATCH_SCHEMA), "batch")
    incremental.create_table(spark, visit_table, _schema(VISIT_SCHEMA), "batch")
    done = incremental.applied_batches(spark, table)
    # Rows without a readable month arrive last.
    batches = sorted(found - done, key=lambda b: (b == UNDATED, b))
    if not batches:
        return refreshed_diagnoses(spark, table)

    # Stored by arrival once, so that a batch reads its own month and those in which its visits came before.
    place = fresh_location(spark, "arrivals")
    read = {"exam": exam.select(*diagnosis.EXAM_COLUMNS, arrival), "lab": lab.select(*diagnosis.LAB_COLUMNS, arrival), "findings": findings.select("*", arrival)}
    exam, lab, findings = (_by_arrival(rows, f"{place}/{name}") for name, rows in read.items())
    came = _by_arrival(reduce(DataFrame.union, [df.select("vid", ARRIVAL).distinct() for df in (exam, lab, findings)]).distinct(), f"{place}/visits")
    for batch_id in batches:
        new, before = F.col(ARRIVAL) == batch_id, F.col(ARRIVAL).isin(*done)
        done.add(batch_id)
        number = len(done)
        visits = came.filter(new).select("vid")
        incremental.replace_partitions(visits.withColumn("batch", F.lit(number)), visit_table, "batch", [number])
        known_before = came.filter(before).join(visits, "vid", "left_semi")
        known_before.write.parquet(f"{place}/known_before_{number}")
        known_before = spark.read.schema(came.schema).parquet(f"{place}/known_before_{number}")
        months = [r[0] for r in known_before.select(ARRIVAL).distinct().collect()]

        def known(rows: DataFrame) -> DataFrame:
            earlier = rows.filter(F.col(ARRIVAL).isin(*months)).join(known_before.select("vid"), "vid", "left_semi")
            return rows.filter(new).unionByName(earlier).drop(ARRIVAL)

        # Several rule families read these: find the visits' earlier readings once.
        known_exam, known_lab, known_findings = known(exam).persist(), known(lab).persist(), known(findings)
        fact = diagnosis.diagnosis_fact(known_exam, known_lab, known_findings, rules)
        incremental.replace_partitions(fact.withColumn("batch", F.lit(number)), table, "batch", [number])
        known_exam.unpersist()
        known_lab.unpersist()
        incremental.record_batch(spark, table, batch_id)
    return refreshed_diagnoses(spark, table)


def _by_arrival(rows: DataFrame, place: str) -> DataFrame:
    """The rows, stored in one folder per arrival."""
    clustered(rows, ARRIVAL).write.partitionBy(ARRIVAL).parquet(place)
    return rows.sparkSession.read.schema(rows.schema).parquet(place)


def refreshed_diagnoses(spark: SparkSession, table: str) -> DataFrame:
    """The diagnosis table that refresh_visits keeps, after its last applied batch."""
    applied = F.col("batch") <= len(incremental.applied_batches(spark, table))
    latest = spark.table(f"{table}_visits").filter(applied).groupBy("vid").agg(F.max("batch").alias("batch"))
    return spark.table(table).filter(applied).join(latest, ["vid", "batch"]).select(*diagnosis.DIAGNOSIS_COLUMNS)
