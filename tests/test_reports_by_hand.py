"""Reports on a few made-up rows, with the results worked out by hand.

The visits: v1 and v2 belong to customer p of employer A, v3 to q without an
employer. v2 is booked twice, once under employer B. v9 has no booking.
"""

import pytest
from builders import table

from checkup_analytics.operators import panels, quality, reports


@pytest.fixture(scope="module")
def bookings(spark):
    return table(spark, "bookings", [
        {"vid": "v1", "cid": "p", "dwdm": "A", "yysj": "2018-01-05 08:00:00", "cust_csrq": "1980-01-05"},
        {"vid": "v2", "cid": "p", "dwdm": "A", "yysj": "2018-03-05 08:00:00", "cust_csrq": "1980-01-05"},
        {"vid": "v2", "cid": "p", "dwdm": "B", "yysj": "2018-03-06 08:00:00", "cust_csrq": "1980-01-05"},
        {"vid": "v3", "cid": "q", "dwdm": None, "yysj": None, "cust_csrq": "1980-01-05"},
    ])


@pytest.fixture(scope="module")
def diagnoses(spark):
    rows = [
        ("v1", "x", "2018-01-05"), ("v1", "x", "2018-01-06"), ("v1", "y", "2018-01-05"), ("v2", "x", "2018-03-05"),
        ("v2", "y", "2018-03-05"), ("v3", "x", "2018-02-01"), ("v9", "x", "2018-02-01"), ("v9", "z", "2018-02-01"),
    ]
    return spark.createDataFrame(rows, "vid string, diagnose_name string, period string")


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_customer_visit_history(bookings, diagnoses):
    assert rows(reports.customer_visit_history(bookings, diagnoses)) == [
        ("p", 2, "2018-01-05 08:00:00", "2018-03-06 08:00:00", 5), ("q", 1, None, None, 1),
    ]


def test_prevalence_by_period(diagnoses):
    assert rows(reports.diagnosis_prevalence_by_period(diagnoses)) == [
        ("201801", "x", 2, 1), ("201801", "y", 1, 1), ("201802", "x", 2, 2), ("201802", "z", 1, 1), ("201803", "x", 1, 1), ("201803", "y", 1, 1),
    ]


def test_prevalence_by_company(bookings, diagnoses):
    assert rows(reports.diagnosis_prevalence_by_company(bookings, diagnoses)) == [
        ("A", "x", 2, 2, 1.0), ("A", "y", 2, 2, 1.0), ("B", "x", 1, 1, 1.0), ("B", "y", 1, 1, 1.0), (None, "x", 1, 1, 1.0),
    ]


def test_bmi_by_age_band(bookings, diagnoses):
    # v1 and v2 are 38 at the booking; v3 has no booking time and v9 no booking.
    assert rows(reports.bmi_by_age_band(bookings, diagnoses)) == [(30, "x", 3), (30, "y", 2), (None, "x", 2), (None, "z", 1)]


def test_cooccurrence_counts_visits_once(diagnoses):
    assert rows(reports.diagnosis_cooccurrence(diagnoses)) == [("x", "y", 2), ("x", "z", 1)]


def test_latest_and_new_diagnoses(bookings, diagnoses):
    assert rows(reports.latest_diagnoses_per_customer(bookings, diagnoses)) == [
        ("p", "x", "2018-03-05", 2), ("p", "y", "2018-03-05", 2), ("q", "x", "2018-02-01", 1),
    ]
    assert rows(reports.diagnosis_incidence(bookings, diagnoses)) == [("201801", "x", 1), ("201801", "y", 1), ("201802", "x", 1)]


def test_serology_rate(spark, bookings):
    flags = spark.createDataFrame([("v1", 1), ("v1", 0), ("v2", 0), ("v3", 1), ("v9", 1)], "vid string, eval_result int")
    assert rows(reports.serology_positive_rate_by_company(bookings, flags)) == [("A", 3, 1, 1 / 3), ("B", 1, 0, 0.0), (None, 1, 1, 1.0)]


def test_top_findings_break_ties_by_code_point(spark, bookings):
    findings = table(spark, "findings", [{"vid": "v1", "diagnose_result_comm": "b, a，，b"}, {"vid": "v2", "diagnose_result_comm": "c,b"}, {"vid": "v9", "diagnose_result_comm": "a"}])
    assert rows(reports.top_findings_per_company(bookings, findings, top=2)) == [("A", 1, "b", 2), ("A", 2, "a", 1), ("B", 1, "b", 1), ("B", 2, "c", 1)]


def test_pattern_distribution(spark):
    masks = spark.createDataFrame([("v1", "2018-01-05", 0), ("v2", "2018-01-06", 0), ("v2", "2018-02-01", 0)], "vid string, period string, mask int")
    assert rows(panels.pattern_distribution(masks)) == [("201801", 0, 0, 2), ("201802", 0, 0, 1)]


def test_unmapped_items_keep_their_spelling(spark):
    cleaned = spark.createDataFrame([("v1", "WBC", 1), ("v1", "WBC", 1), ("v2", "WBC ", 1), ("v2", "RBC", 0)], "vid string, item_name string, clean_status int")
    assert rows(quality.unmapped_item_report(cleaned)) == [("WBC ", 1, 1), ("WBC", 2, 1)]


def test_duplicate_keys_use_dictionaries_as_filtered(spark):
    item = {"kind": "item", "code": "k", "clean_status": 0, "del_flag": 0}
    codes = table(spark, "code_dict", [
        {**item, "code_comm": "a"}, {**item, "code_comm": "b"}, {**item, "code": "deleted"}, {**item, "code": "deleted", "del_flag": 1},
        {"kind": "unit", "code": None}, {"kind": "unit", "code": None}, {"kind": "result", "code": "r", "code_comm": None}, {"kind": "result", "code": "r", "code_comm": "z"},
    ])
    terms = table(spark, "diagnose_classify", [{"diagnose": "t", "diagnose_comm": "T"}] * 2)
    labels = table(spark, "diagnose_dict", [{"dist": "check", "name": "n", "id": 1}, {"dist": "test", "name": "n", "id": 2}])
    assert rows(quality.dictionary_duplicate_keys(codes, terms, labels)) == [("classify", "t", 2, 1), ("item", "k", 2, 2)]


def test_orphans(spark, bookings):
    lab = table(spark, "lab_results", [{"vid": "v1"}, {"vid": "v9"}, {"vid": "v9"}])
    assert rows(quality.orphan_readings(bookings, {"lab_results": lab})) == [("lab_results", "v9", 2)]


def test_registration_quality(spark):
    seen = {"jjzh": "s", "yysj": "2018-01-01 08:00:00"}
    bookings = table(spark, "bookings", [
        {**seen, "cust_csrq": "1980-01-01"}, {**seen, "cust_csrq": "1980-01-01"}, {**seen, "cust_csrq": "　"}, {**seen, "cust_csrq": ""},
        {**seen, "cust_csrq": "0000-00-00"}, {**seen, "cust_csrq": "2019-01-01"}, {"jjzh": None, "yysj": None, "cust_csrq": None},
    ])
    assert rows(quality.registration_quality_report(bookings)) == [("s", 6, 0, 2, 1, 1, 0, 1), (None, 1, 1, 0, 0, 0, 1, 0)]


def test_out_of_range_keeps_repeats_and_skips_text_bounds(spark):
    reading = {"id": 1, "vid": "v", "items_name_comm": "i", "normal_l": "1", "normal_h": "2.5"}
    lab = table(spark, "lab_results", [
        {**reading, "results": " 3 ", "results_discrete": "2"}, {**reading, "results": " 3 ", "results_discrete": "2"},
        {**reading, "results": "0", "results_discrete": None}, {**reading, "results": "9", "normal_h": "high"}, {**reading, "results": ">3"},
    ])
    high, low = (1, "v", "i", 3.0, 1.0, 2.5, "high", True), (1, "v", "i", 0.0, 1.0, 2.5, "low", False)
    assert rows(quality.out_of_range_readings(lab)) == sorted([high, high, low], key=str)


def test_multi_period_visits_and_text_maxima(spark):
    lab = table(spark, "lab_results", [{"vid": "a", "period": "2018-01-01"}, {"vid": "b", "period": "2018-01-01"}])
    exam = table(spark, "exam_results", [
        {"vid": "a", "period": "2018-01-02", "item_name_comm": "i", "results": "95"},
        {"vid": "a", "period": "2018-01-02", "item_name_comm": "i", "results": "150"},
        {"vid": "b", "period": "2018-01-01", "item_name_comm": "i", "results": "9"},
        {"vid": "b", "period": "2018-01-01", "item_name_comm": "j", "results": "n/a"},
    ])
    assert rows(quality.multi_period_visits(lab, exam)) == [("a", 2, "2018-01-01", "2018-01-02")]
    assert rows(quality.text_max_disagreements(exam)) == [("a", "2018-01-02", "i", "95", 150.0)]
