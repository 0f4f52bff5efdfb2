"""Cleaner edge cases on hand-built rows (names, cards and times are made up for the tests)."""

from collections import Counter

from builders import table
from checkup_analytics.operators import cleaning


def dicts(spark):
    code_dict = table(spark, "code_dict", [
        {"kind": "item", "code": "ALT", "code_comm": "谷丙转氨酶", "clean_status": 0, "del_flag": 0},
        {"kind": "item", "code": "HGB", "code_comm": "", "clean_status": 0, "del_flag": 0},
        {"kind": "item", "code": "TG", "code_comm": "甘油三酯", "clean_status": 0, "del_flag": 1},
        {"kind": "item", "code": "CR", "code_comm": "肌酐", "clean_status": 1, "del_flag": 0},
        {"kind": "unit", "code": "mmol/L", "code_comm": "mmol/L"},
        {"kind": "unit", "code": "mmol/L", "code_comm": "mmol/L"},
        {"kind": "result", "code": None, "code_comm": "阴性"},
        {"kind": "result", "code": "+", "code_comm": "阳性"},
        {"kind": "result", "code": "-", "code_comm": None},
    ])
    return cleaning.CleaningDictionaries.from_code_dict(code_dict)


def raw(spark, rows):
    base = {"cid": "C", "item_id": "I", "in_factory": "0", "op_datetime": "2018-01-02 10:00:00"}
    return table(spark, "raw_results", [{**base, **r} for r in rows])


def bookings(spark, rows):
    return table(spark, "bookings", [{"status": "s", "yydjsj": "t", "cid": "C", **r} for r in rows])


def test_item_status_and_lookups(spark):
    rows = [{"vid": "v", "field_comment": name, "dw": "g/L", "init_results": code}
            for name, code in [(None, "+"), ("WBC", "-"), ("HGB", None), ("TG", "+"), ("CR", "+"), ("ALT", "+")]]
    out = cleaning.clean_lab_results(raw(spark, rows), bookings(spark, [{"vid": "v", "yysj": "2018-01-02 08:00:00"}]), dicts(spark))
    got = {r["item_name"]: (r["clean_status"], r["field_comm"], r["init_result_comm"]) for r in out.collect()}
    assert got == {None: (0, None, "阳性"), "WBC": (1, None, None), "HGB": (1, "", None), "TG": (1, None, "阳性"),
                   "CR": (1, None, "阳性"), "ALT": (0, "谷丙转氨酶", "阳性")}


def test_repeated_unit_and_booking_multiply_rows(spark):
    out = cleaning.clean_lab_results(
        raw(spark, [{"vid": "v", "field_comment": "ALT", "dw": "mmol/L"}]),
        bookings(spark, [{"vid": "v", "yysj": "2018-01-02 08:00:00"}, {"vid": "v", "yysj": "2018-01-03 08:00:00"}]),
        dicts(spark),
    )
    assert Counter(r["book_time"] for r in out.collect()) == Counter({"2018-01-02 08:00:00": 2, "2018-01-03 08:00:00": 2})


def test_unbooked_visit_gets_placeholder_time_and_period(spark):
    b = bookings(spark, [{"vid": "other", "yysj": "2018-01-02 08:00:00"}, {"vid": "nulltime", "yysj": None}])
    r = raw(spark, [{"vid": "v", "field_comment": "ALT"}, {"vid": "nulltime", "field_comment": "ALT"}])
    out = {x["vid"]: (x["book_time"], x["period"]) for x in cleaning.clean_exam_results(r, b, dicts(spark)).collect()}
    assert out == {"v": ("1970-01-01 08:00:00", "1970-01-01"), "nulltime": ("1970-01-01 08:00:00", "1970-01-01")}


def test_registration_department_age_status(spark):
    rows = [
        {"vid": "a", "bz_bm1": "", "bz_bm2": "B", "cust_csrq": "1980-06-15", "yysj": "2018-06-14 08:00:00"},
        {"vid": "b", "bz_bm1": None, "bz_bm2": "B", "cust_csrq": None, "yysj": "2018-06-15 08:00:00"},
        {"vid": "c", "bz_bm1": "A", "bz_bm2": "B", "cust_csrq": "", "yysj": "2018-06-15 08:00:00"},
    ]
    out = cleaning.clean_registrations(bookings(spark, rows), "2019-01-01 00:00:00").collect()
    got = {r["vid"]: (r["department"], r["age"], r["clean_status"], r["clean_date"]) for r in out}
    assert got == {"a": ("", 37, 0, "2019-01-01 00:00:00"), "b": ("B", None, 1, "2019-01-01 00:00:00"),
                   "c": ("A", None, 0, "2019-01-01 00:00:00")}
    assert [c for c in cleaning.clean_registrations(bookings(spark, rows)).columns] == cleaning.REGISTRATION_COLUMNS
