"""Column expressions on small hand-built rows (all values made up for the tests)."""

from pyspark.sql import functions as F

from checkup_analytics.functions.arrays import explode_combinations
from checkup_analytics.functions.dates import age_at, date_key, month_bounds, month_of, period_label
from checkup_analytics.functions.text import decimal_value, finding_terms, split_findings, strip_controls


def one(spark, expr, rows, schema="a string, b string"):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr.alias("x")).collect()]


def test_age_cases(spark):
    rows = [
        ("1980-06-15", "2018-06-14 09:00:00"),
        ("1980-06-15", "2018-06-15 09:00:00"),
        ("2000-02-29", "2001-02-28 08:00:00"),
        ("19800615", "2018-06-15 09:00:00"),
        ("1980/06/15", "2018-06-15 09:00:00"),
        ("1980-06-15 00:00:00", "2018-06-15 09:00:00"),
        ("0000-00-00", "2018-06-15 09:00:00"),
        ("不详", "2018-06-15 09:00:00"),
        ("", "2018-06-15 09:00:00"),
        (None, "2018-06-15 09:00:00"),
        ("2019-01-01", "2018-06-15 09:00:00"),
        ("1980-02-30", "2018-06-15 09:00:00"),
        ("1980-06-15", None),
    ]
    assert one(spark, age_at("a", "b"), rows) == [37, 38, 0, 38, 38, 38, None, None, None, None, None, None, None]


def test_date_key_forms(spark):
    rows = [("2018-06-15",), ("2018/06/15",), ("20180615",), ("2018-0615",), (" 2018-06-15",), ("2018-06-15 08:00",)]
    assert one(spark, date_key("a"), rows, "a string") == [20180615, 20180615, 20180615, None, None, 20180615]


def test_strip_controls_keeps_full_width_space(spark):
    rows = [("\t乙肝表面抗原 ",), ("　乙肝表面抗原",), (None,)]
    assert one(spark, strip_controls("a"), rows, "a string") == ["乙肝表面抗原", "　乙肝表面抗原", None]


def test_decimal_value(spark):
    rows = [(" 139.5 ",), ("1e2",), ("-3",), (".5",), ("１49.9",), ("NaN",), ("12d",), ("150/95",), ("",), (None,), ("n/a",)]
    assert one(spark, decimal_value("a"), rows, "a string") == [139.5, 100.0, -3.0, 0.5, None, None, None, None, None, None, None]


def test_split_findings_keeps_empty_tokens(spark):
    rows = [("a, b，,",), ("",), (None,)]
    assert one(spark, split_findings("a"), rows, "a string") == [["a", " b", "", ""], [""], None]


def test_finding_terms_strip_and_drop_empty(spark):
    rows = [("a, b，,",), (None,)]
    assert one(spark, finding_terms("a"), rows, "a string") == [["a", "b"], []]


def test_periods_and_months(spark):
    assert one(spark, period_label("a"), [("2018-06-15 09:10:11",), ("junk",)], "a string") == ["2018-06-15", None]
    assert one(spark, month_of("a"), [("2018-06-15",), ("x",)], "a string") == ["201806", None]
    assert month_bounds("201711", "201802") == ("2017-11", "2018-03")
    assert month_bounds("201812", "201812") == ("2018-12", "2019-01")


def test_combinations_match_itertools(spark):
    import itertools

    items = [["a", "b", "c", "d", "e"], [], ["x"]]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(items)], "i int, t array<string>")
    for k in (1, 2, 3, 5, 6):
        got = sorted((r["i"], r["c"]) for r in explode_combinations(df, "t", k, "c").collect())
        assert got == [(i, list(c)) for i, v in enumerate(items) for c in itertools.combinations(v, k)]
