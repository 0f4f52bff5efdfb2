"""Streaming jobs: clean, flag, grade, de-duplicate and count as rows arrive.

Each job runs a Structured Streaming query over all available input
(``availableNow``) with its progress and keyed state in a checkpoint folder,
then returns the current output as a batch DataFrame. Run again with the
same folders, a job resumes from its checkpoint: input already processed is
not read again, and new files are.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from checkup_analytics.functions.dates import hour_of
from checkup_analytics.functions.rules import CODE_HIGH, CODE_LOW, DIASTOLIC, SYSTOLIC
from checkup_analytics.operators import cleaning, diagnosis
from checkup_analytics.operators.panels import PANEL_KEYS, hbv_flag, hepatitis_b_rows, marker_masks
from checkup_analytics.streaming.sinks import append_files, change_log, current_values


@dataclass(frozen=True)
class StreamFolders:
    """Where a streaming job keeps its output, change log and checkpoint."""

    root: str

    @property
    def output(self) -> str:
        return f"{self.root}/output"

    @property
    def log(self) -> str:
        return f"{self.root}/log"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"


def clean_lab_stream(
    spark: SparkSession, raw: DataFrame, bookings: DataFrame, code_dict: DataFrame, folders: StreamFolders
) -> DataFrame:
    """Raw lab readings cleaned per micro-batch against static tables, appended.

    The stream-static left joins keep every raw row, as the batch cleaner does.
    """
    dicts = cleaning.CleaningDictionaries.from_code_dict(code_dict)
    append_files(cleaning.clean_lab_results(raw, bookings, dicts), folders.output, folders.checkpoint)
    schema = cleaning.clean_lab_results(spark.createDataFrame([], raw.schema), bookings, dicts).schema
    return spark.read.schema(schema).parquet(folders.output)


def panel_flags_stream(spark: SparkSession, lab: DataFrame, folders: StreamFolders) -> DataFrame:
    """Hepatitis B panel flags kept current as lab readings arrive.

    The state store keeps each panel group's OR of positive marker bits; each
    micro-batch logs the groups whose mask changed, and the flag is read from
    the OR of a group's logged masks, never from partial flags.
    """
    masks = marker_masks(hepatitis_b_rows(lab), PANEL_KEYS)
    change_log(masks, folders.log, folders.checkpoint)
    reduce = [F.bit_or("mask").cast("int").alias("mask")]
    current = current_values(spark, folders.log, masks.schema, PANEL_KEYS, reduce)
    return current.select(*PANEL_KEYS, hbv_flag(F.col("mask")).alias("eval_result"))


def blood_pressure_stream(
    spark: SparkSession, exam: DataFrame, rules: diagnosis.RuleTables, folders: StreamFolders
) -> DataFrame:
    """Blood-pressure grades kept current as exam readings arrive.

    The state store keeps the greatest systolic and diastolic reading per
    (vid, period); each micro-batch logs the groups whose maxima changed. The
    grades are computed from the current maxima, so when a later reading
    raises a maximum the visit's earlier grade is replaced, not kept beside
    the new one.
    """
    maxima = diagnosis.exam_maxima(exam, [SYSTOLIC, DIASTOLIC])
    change_log(maxima, folders.log, folders.checkpoint)
    keys, reduce = ["vid", "period"], [F.max("systolic").alias("systolic"), F.max("diastolic").alias("diastolic")]
    return diagnosis.blood_pressure_from_maxima(current_values(spark, folders.log, maxima.schema, keys, reduce), rules)


def registration_stream_dedup(spark: SparkSession, bookings: DataFrame, folders: StreamFolders) -> DataFrame:
    """One current booking per visit: the row with the greatest booking time.

    NULL times rank below any time; exact repeats collapse; among different
    rows with the same visit and time the greatest row is kept, so the pick
    does not depend on arrival order. The state store keeps each visit's best
    row so far; each micro-batch logs the visits whose best row changed.
    """
    columns = bookings.columns
    rank = F.struct(F.col("yysj").isNotNull().alias("has_time"), F.col("yysj"), *[F.col(c) for c in columns if c != "yysj"])
    best = bookings.groupBy("vid").agg(F.max(rank).alias("best"))
    change_log(best, folders.log, folders.checkpoint)
    reduce = [F.max("best").alias("best")]
    current = current_values(spark, folders.log, best.schema, ["vid"], reduce)
    return current.select(*[F.col(f"best.{c}").alias(c) if c != "vid" else F.col("vid") for c in columns])


def abnormal_counts_stream(spark: SparkSession, lab: DataFrame, folders: StreamFolders) -> DataFrame:
    """Rows and abnormal results per hour of result time and lab category.

    A stateful aggregation without a watermark (so late rows still count)
    keeps running totals in the state store; each micro-batch logs the
    totals it changed, and the current total of a key is its greatest logged
    total.
    """
    abnormal = F.when(F.col("results_discrete").isin(CODE_HIGH, CODE_LOW), 1).otherwise(0)
    totals = lab.groupBy(hour_of("create_time").alias("hour"), "small_category").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum(abnormal).cast("long").alias("n_abnormal")
    )
    change_log(totals, folders.log, folders.checkpoint)
    keys, reduce = ["hour", "small_category"], [F.max("n_rows").alias("n_rows"), F.max("n_abnormal").alias("n_abnormal")]
    return current_values(spark, folders.log, totals.schema, keys, reduce)


# Later than any input: the time that ends a stream.
END_OF_TIME = "9999-12-31 00:00:00"


def overdue_results_stream(
    spark: SparkSession, bookings: DataFrame, readings: DataFrame, folders: StreamFolders,
    max_wait: str = "4 hours", max_delay: str = "3650 days", complete: bool = True,
) -> DataFrame:
    """Booked visits (vid, book_time, deadline) without a reading within max_wait of the booking.

    An outer join of both streams: a booking is reported once the watermark,
    max_delay behind the latest times of both, has passed its deadline. Any
    reading counts, also one without a value. Rows without a valid time take
    no part. With complete, all input has arrived: a last tick of the clock
    lets every deadline pass, and rows that come after it are too late.
    """
    clock = f"{folders.root}/clock"
    spark.createDataFrame([], "at string").write.mode("ignore").parquet(clock)
    ticks = spark.readStream.schema("at string").parquet(clock)
    valid = "{0} RLIKE '^[0-9]{{4}}(-[0-9]{{2}}){{2}} [0-9]{{2}}(:[0-9]{{2}}){{2}}$' AND length({0}) = 19 AND try_cast({0} AS timestamp_ntz) IS NOT NULL"

    def timed(stream: DataFrame, time: str, name: str) -> DataFrame:
        """(name_vid, name_text, name_time) with the clock's ticks, whose vid is ''."""
        rows = stream.filter(valid.format(time)).select("vid", F.col(time).alias("text"))
        # Read as UTC, so that no time is skipped or repeated.
        at = F.to_timestamp(F.concat("text", F.lit("+00:00")), "yyyy-MM-dd HH:mm:ssXXX")
        return (
            rows.unionByName(ticks.select(F.lit("").alias("vid"), F.col("at").alias("text")))
            .select(F.col("vid").alias(f"{name}_vid"), F.col("text").alias(f"{name}_text"), at.alias(f"{name}_time"))
            .withWatermark(f"{name}_time", max_delay)
        )

    in_time = F.expr(f"booked_vid = read_vid AND read_time >= booked_time AND read_time <= booked_time + INTERVAL '{max_wait}'")
    overdue = (
        timed(bookings, "yysj", "booked").join(timed(readings, "op_datetime", "read"), in_time, "leftOuter")
        # A condition on the text or vid would take the ticks away before the watermark sees them.
        .filter(f"read_vid IS NULL AND booked_time < TIMESTAMP '{END_OF_TIME}+00:00'")
        .selectExpr("booked_vid AS vid", "booked_text AS book_time", f"CAST(CAST(booked_text AS timestamp_ntz) + INTERVAL '{max_wait}' AS string) AS deadline")
    )
    append_files(overdue, folders.output, folders.checkpoint)
    if complete:
        spark.createDataFrame([(END_OF_TIME,)], "at string").write.mode("append").parquet(clock)
        append_files(overdue, folders.output, folders.checkpoint)
    # A visit that is booked for one time twice is reported once.
    return spark.read.schema("vid string, book_time string, deadline string").parquet(folders.output).distinct()
