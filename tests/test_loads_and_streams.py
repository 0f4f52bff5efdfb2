"""Loads, incremental merges and streams: round trips, reruns and restarts.

Rows are made up for the tests or copied from the sf0.01 tables; every run
writes under a fresh folder of the session's work folder.
"""

import datetime as dt
import decimal
import os
from collections import Counter

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql import types as T

from builders import table
from plan_text import plan_text
from checkup_analytics.operators import panels
from checkup_analytics.plans import jobs, loads
from checkup_analytics.session import fresh_location
from checkup_analytics.sources.conform import conform_source_types
from checkup_analytics.sources.tables import Tables, scan_month_range
from checkup_analytics.streaming import queries as streams
from checkup_analytics.streaming.sources import table_stream


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_create_twice_fails_and_append_doubles(spark):
    df = spark.createDataFrame([("a", 1), ("b", None)], "k string, v int")
    name, loc = "t_create_" + os.urandom(4).hex(), fresh_location(spark, "create")
    assert loads.load_table(df, name, "create", loc) == 2
    with pytest.raises(AnalysisException):
        loads.load_table(df, name, "create", loc)
    assert loads.load_table(df.select("v", "k"), name, "append", loc) == 4
    assert bag(spark.table(name)) == Counter({("a", 1): 2, ("b", None): 2})
    with pytest.raises(ValueError):
        loads.load_table(df, name, "replace", loc)


def test_text_round_trip_keeps_odd_values(spark):
    # made-up values with separators, quotes, padding, line breaks and empty vs NULL
    rows = [("a,b\tc", " pad ", "2016-01-05"), ("", None, "2016-01-05"), ('q"uote', "line\nbreak", "201808"),
            ("\\N", "中文　", "2016-01-06"), ("x\x01y", "", "2016-01-06"), ("\\\\N", "\\", "2016-01-07")]
    df = spark.createDataFrame(rows, "a string, b string, period string")
    name = "t_text_" + os.urandom(4).hex()
    back = loads.write_partitioned_text(df, name, fresh_location(spark, "text"))
    assert back.columns == df.columns
    assert dict(back.dtypes)["period"] == "string"
    assert bag(back) == Counter(rows)


def test_period_overwrite_touches_only_named_periods(spark):
    df = spark.createDataFrame([(i, f"p{i % 3}") for i in range(30)], "i int, period string")
    loc = fresh_location(spark, "periods")
    loads.overwrite_periods(df, loc, None)
    report = loads.overwrite_periods(df.withColumn("i", F.col("i") + 100), loc, ["p1"])
    assert {r["period"]: r["n_rows"] for r in report.collect()} == {"p1": 10}
    back = loads.read_partitioned(spark, loc, df.schema)
    assert sorted(r.i for r in back.filter("period = 'p1'").collect()) == [i + 100 for i in range(1, 30, 3)]
    assert back.filter("period <> 'p1'").count() == 20
    # A rerun without rows for a chosen period leaves it empty.
    report = loads.overwrite_periods(df.filter("period <> 'p1'"), loc, ["p1", "p2"])
    assert {r["period"]: r["n_rows"] for r in report.collect()} == {"p1": 0, "p2": 10}
    back = loads.read_partitioned(spark, loc, df.schema)
    assert {r["period"]: r["count"] for r in back.groupBy("period").count().collect()} == {"p0": 10, "p2": 10}


def test_conform_types(spark):
    schema = T.StructType([
        T.StructField("a", T.DecimalType(9, 0)), T.StructField("b", T.DecimalType(18, 0)), T.StructField("c", T.DecimalType(10, 2)),
        T.StructField("d", T.DoubleType()), T.StructField("e", T.TimestampType()), T.StructField("f", T.DecimalType(30, 0)),
        T.StructField("g", T.StringType()), T.StructField("h", T.DateType()),
    ])
    row = (decimal.Decimal(7), decimal.Decimal(123456789012), decimal.Decimal("1.25"), 2.5,
           dt.datetime(2018, 1, 2, 3, 4, 5), decimal.Decimal(10) ** 25, "x", dt.date(2018, 1, 2))
    out = conform_source_types(spark.createDataFrame([row], schema))
    assert [t for _, t in out.dtypes] == ["int", "bigint", "double", "double", "string", "decimal(30,0)", "string", "string"]
    assert tuple(out.first()) == (7, 123456789012, 1.25, 2.5, "2018-01-02 03:04:05", decimal.Decimal(10) ** 25, "x", "2018-01-02 00:00:00")


def test_month_range_prunes_and_is_exact(spark, sf001):
    lab = Tables(spark, sf001).lab_results
    df = scan_month_range(lab, "201711", "201802")
    months = {r[0] for r in df.select(F.substring("period", 1, 7)).distinct().collect()}
    assert months == {"2017-11", "2017-12", "2018-01", "2018-02"}
    assert scan_month_range(lab, "201802", "201711").count() == 0
    plan = plan_text(df)
    assert "GreaterThanOrEqual(period,2017-11)" in plan and "LessThan(period,2018-03)" in plan


def lab_sample(spark, sf001):
    return Tables(spark, sf001).lab_results.filter(F.col("create_time") < "2016-07")


@pytest.mark.parametrize("job", ["panel_flags_stream", "lab_results_stream_clean", "blood_pressure_stream"])
def test_stream_jobs_read_folders_of_part_files_and_resume(spark, sf0001, job):
    from checkup_analytics.plans import jobs

    parts = fresh_location(spark, "parts")
    for name in ("raw_results", "lab_results", "exam_results", "bookings", "code_dict", "diagnose_dict", "test_category", "basis_group", "judgements"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").repartition(3).write.parquet(f"{parts}/{name}.parquet")
    run, location = getattr(jobs, job), fresh_location(spark, "resumed")
    expected = bag(run(spark, sf0001))
    assert expected and bag(run(spark, parts, location=location)) == expected
    assert bag(run(spark, parts, location=location)) == expected


def split_files(spark, df, n, name):
    """The rows of df written as n Parquet files in a fresh folder."""
    folder = fresh_location(spark, name)
    df.repartition(n).write.parquet(folder)
    return folder


def test_streams_match_batch_over_many_batches(spark, sf001):
    t = Tables(spark, sf001)
    lab_folder = split_files(spark, t.lab_results, 4, "lab_split")
    lab = table_stream(spark, lab_folder, "lab_results", files_per_trigger=1, pattern="*.parquet")
    flags = streams.panel_flags_stream(spark, lab, streams.StreamFolders(fresh_location(spark, "flags")))
    assert bag(flags) == bag(panels.hepatitis_b_panel(t.lab_results))
    counts = streams.abnormal_counts_stream(spark, lab, streams.StreamFolders(fresh_location(spark, "counts")))
    from checkup_analytics.plans import compare, sql
    assert compare.diff(counts, sql.load("abnormal_counts_stream"), sf001) is None


def test_blood_pressure_stream_replaces_rows_and_restarts(spark, sf001):
    t = Tables(spark, sf001)
    exam_folder = fresh_location(spark, "exam_split")
    # readings arrive in two halves; the second half raises some maxima
    t.exam_results.filter("create_time < '2017-06'").repartition(2).write.parquet(exam_folder)
    folders = streams.StreamFolders(fresh_location(spark, "bp"))
    rules = jobs.rule_tables(t)
    stream = lambda: table_stream(spark, exam_folder, "exam_results", files_per_trigger=1, pattern="*.parquet")
    streams.blood_pressure_stream(spark, stream(), rules, folders)
    t.exam_results.filter("create_time >= '2017-06'").repartition(2).write.mode("append").parquet(exam_folder)
    out = streams.blood_pressure_stream(spark, stream(), rules, folders)
    expected = jobs.diagnose_blood_pressure(spark, sf001)
    assert bag(out) == bag(expected)


def test_registration_dedup_stream(spark, sf001):
    t = Tables(spark, sf001)
    folder = split_files(spark, t.bookings, 3, "bookings_split")
    out = streams.registration_stream_dedup(
        spark, table_stream(spark, folder, "bookings", 1, "*.parquet"), streams.StreamFolders(fresh_location(spark, "dedup"))
    )
    rows = out.collect()
    assert len(rows) == len({r["vid"] for r in rows}) == t.bookings.select("vid").distinct().count()
    source = bag(t.bookings)
    assert all(tuple(r) in source for r in rows)
    latest = {r["vid"]: r["m"] for r in t.bookings.groupBy("vid").agg(F.max("yysj").alias("m")).collect()}
    assert all(r["yysj"] == latest[r["vid"]] for r in rows)


def test_clean_stream_matches_batch(spark, sf001):
    t = Tables(spark, sf001)
    folder = split_files(spark, t.raw_results, 3, "raw_split")
    out = streams.clean_lab_stream(spark, table_stream(spark, folder, "raw_results", 1, "*.parquet"), t.bookings, t.code_dict,
                                   streams.StreamFolders(fresh_location(spark, "clean")))
    assert bag(out) == bag(jobs.clean_lab_results(spark, sf001))


def test_keyed_streams_resume_without_loss_or_repeats(spark, sf001):
    t = Tables(spark, sf001)
    folder = fresh_location(spark, "lab_resume")
    # the first files arrive, the stream stops, more files arrive, it resumes
    t.lab_results.filter("create_time < '2017-07'").repartition(2).write.parquet(folder)
    flags_at = streams.StreamFolders(fresh_location(spark, "flags_resume"))
    counts_at = streams.StreamFolders(fresh_location(spark, "counts_resume"))

    def run():
        lab = table_stream(spark, folder, "lab_results", files_per_trigger=1, pattern="*.parquet")
        return streams.panel_flags_stream(spark, lab, flags_at), streams.abnormal_counts_stream(spark, lab, counts_at)

    run()
    t.lab_results.filter("create_time >= '2017-07'").repartition(3).write.mode("append").parquet(folder)
    flags, counts = run()
    flags_again, counts_again = run()  # nothing new: the same answer
    assert bag(flags) == bag(flags_again) == bag(panels.hepatitis_b_panel(t.lab_results))
    from checkup_analytics.plans import compare, sql
    assert compare.diff(counts, sql.load("abnormal_counts_stream"), sf001) is None
    assert bag(counts_again) == bag(counts)
