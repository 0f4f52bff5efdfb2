"""Visit and customer reports on a few made-up rows, worked out by hand."""

import pytest
from builders import table

from checkup_analytics.operators import reports
from checkup_analytics.plans import warehouse
from checkup_analytics.sources.tables import register_folder


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def diagnoses(spark, labels):
    return spark.createDataFrame([(*x, None)[:3] for x in labels], "vid string, diagnose_name string, severity int")


def test_age_is_that_of_the_earliest_booking(spark):
    bookings = table(spark, "bookings", [
        {"vid": "a", "yysj": "2001-02-28 09:00:00", "cust_csrq": "2000-02-29"},
        {"vid": "a", "yysj": "2005-03-01 09:00:00", "cust_csrq": "2000-02-29"},
        {"vid": "b", "yysj": "2018-01-01 09:00:00", "cust_csrq": "0000-00-00"},
        {"vid": "b", "yysj": "2018-01-02 09:00:00", "cust_csrq": "19800101"},
        {"vid": "c", "yysj": None, "cust_csrq": "19800101"},
        {"vid": "d", "yysj": "2018-01-01 09:00:00", "cust_csrq": None},
        {"vid": "d", "yysj": "2018-01-01 09:00:00", "cust_csrq": "1980/01/01 00:00"},
    ])
    assert rows(reports.visit_age_profile(bookings)) == [
        ("a", "2001-02-28 09:00:00", 0), ("b", "2018-01-01 09:00:00", None), ("c", None, None), ("d", "2018-01-01 09:00:00", 38),
    ]


def test_next_visit_crosses_years_and_persistence_counts(spark):
    bookings = table(spark, "bookings", [
        {"cid": "p", "vid": "1", "yysj": "2016-05-01 08:00:00"},
        {"cid": "p", "vid": "2", "yysj": "2016-06-01 08:00:00"},
        {"cid": "p", "vid": "2", "yysj": "2016-06-01 08:00:00"},
        {"cid": "p", "vid": "3", "yysj": "2018-01-01 08:00:00"},
        {"cid": "q", "vid": "3", "yysj": "2018-01-01 08:00:00"},
        {"cid": "q", "vid": "4", "yysj": None},
    ])
    assert rows(reports.next_visits(bookings)) == [("p", "1", "2"), ("p", "2", "3"), ("p", "3", None), ("q", "3", None)]
    carried = diagnoses(spark, [("1", "x"), ("2", "x"), ("2", "x"), ("3", "y"), ("4", "z")])
    assert rows(reports.diagnosis_persistence(bookings, carried)) == [("x", 2, 2, 1, 0.5), ("y", 2, 0, 0, None)]


def test_checkup_report_lists_every_visit_once(spark):
    bookings = table(spark, "bookings", [{"vid": "a", "yysj": "2018-01-01 09:00:00", "cust_csrq": "19800101"}])
    lab = table(spark, "lab_results", [
        {"vid": "a", "items_name_comm": "\tB ", "results_discrete": "2", "clean_status": "0"},
        {"vid": "a", "items_name_comm": "A", "results_discrete": "-2", "clean_status": "0"},
        {"vid": "a", "items_name_comm": "C", "results_discrete": " 2", "clean_status": "0"},
        {"vid": "a", "items_name_comm": "D", "results_discrete": "2", "clean_status": "1"},
        {"vid": "a", "items_name_comm": None, "results_discrete": "2", "clean_status": "0"},
    ])
    exam = table(spark, "exam_results", [{"vid": "b"}])
    findings = table(spark, "findings", [{"vid": "a", "diagnose_result_comm": "y， x,,y"}, {"vid": "c", "diagnose_result_comm": None}])
    found = spark.createDataFrame([("a", "n", 1), ("a", "m", 3), ("a", "m", None)], "vid string, diagnose_name string, severity int")
    assert rows(reports.visit_checkup_report(bookings, lab, exam, findings, found)) == [
        ("a", 38, ["A", "B"], ["x", "y"], ["m", "n"], 3), ("b", None, [], [], [], None), ("c", None, [], [], [], None),
    ]


def test_warehouse_refuses_existing_targets_and_appends(spark, sf0001):
    register_folder(spark, sf0001, "checkup_source")
    created = dict(warehouse.build_warehouse(spark, "checkup_source", "checkup_curated").collect())
    assert set(created) == set(warehouse.CURATED)
    with pytest.raises(ValueError, match="already holds"):
        warehouse.build_warehouse(spark, "checkup_source", "checkup_curated")
    appended = dict(warehouse.build_warehouse(spark, "checkup_source", "checkup_curated", "insert").collect())
    assert appended == {job: 2 * n for job, n in created.items()}
