"""Cleaners: registrations, lab results and exam results.

Each cleaner is one projection over left joins. The fact side (raw readings)
and the bookings both grow with the data and are joined by the planner;
adaptive execution splits the readings of a visit that holds a large share of
them (a quality-control pseudo-visit). Dictionaries are read once.
Misses give NULL and repeated keys multiply rows; nothing is de-duplicated.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from checkup_analytics.functions.dates import UNBOOKED_TIME, age_at, load_stamp, period_label
from checkup_analytics.functions.rules import CODE_HIGH, CODE_LOW, CODE_NORMAL, RESULT_CODES
from checkup_analytics.functions.text import decimal_value
from checkup_analytics.operators.lookups import code_dictionary
from checkup_analytics.session import work_root

REGISTRATION_COLUMNS = [
    "clean_date", "id_card", "department", "company_code", "vid", "cid", "name", "sex", "birth_date",
    "job", "job_industry", "book_time", "book_person", "book_reg_time", "shop_no", "status",
    "other_reg_person", "other_reg_time", "body_check_time", "body_check_org_time", "member_type",
    "print_time", "age", "clean_status",
]

RESULT_COLUMNS = [
    "vid", "cid", "item_id", "item_name", "results", "normal_l", "normal_h", "unit", "init_result",
    "in_factory", "create_time", "init_result_comm", "book_time", "field_comm", "unit_comm", "clean_status",
]


def clean_registrations(bookings: DataFrame, run_ts=None) -> DataFrame:
    """Bookings to registration rows; one row per booking, none dropped.

    department is bz_bm1 unless NULL, else bz_bm2 (an empty bz_bm1 stays).
    age is completed years at the booking date; clean_status is 1 only for a
    NULL birth date.
    """
    c = F.col
    return bookings.select(
        load_stamp(run_ts).alias("clean_date"),
        c("bz_sfzhm").alias("id_card"),
        F.coalesce(c("bz_bm1"), c("bz_bm2")).alias("department"),
        c("dwdm").alias("company_code"),
        "vid",
        "cid",
        c("cust_name").alias("name"),
        c("cust_xb").alias("sex"),
        c("cust_csrq").alias("birth_date"),
        c("cust_zy").alias("job"),
        c("cust_gzhy").alias("job_industry"),
        c("yysj").alias("book_time"),
        c("yydjr").alias("book_person"),
        c("yydjsj").alias("book_reg_time"),
        c("jjzh").alias("shop_no"),
        "status",
        c("qtdjr").alias("other_reg_person"),
        c("qtdjsj").alias("other_reg_time"),
        c("tjsj").alias("body_check_time"),
        c("tjzzsj").alias("body_check_org_time"),
        "member_type",
        "print_time",
        age_at("cust_csrq", "yysj").alias("age"),
        F.when(c("cust_csrq").isNull(), 1).otherwise(0).alias("clean_status"),
    )


@dataclass(frozen=True)
class CleaningDictionaries:
    """The three cleaning lookups, read once and shared by both result cleaners."""

    results: DataFrame
    items: DataFrame
    units: DataFrame

    @classmethod
    def from_code_dict(cls, code_dict: DataFrame) -> "CleaningDictionaries":
        """All three from one pass over code_dict, kept as a checkpoint."""
        work_root(code_dict.sparkSession)  # ensures a checkpoint folder is set
        entries = code_dict.filter(F.col("kind").isin("result", "item", "unit")).checkpoint()

        def lookup(kind: str, key: str, value: str) -> DataFrame:
            return code_dictionary(entries, kind).select(F.col("code").alias(key), F.col("code_comm").alias(value))

        return cls(
            lookup("result", "init_results", "init_result_comm"), lookup("item", "field_comment", "field_comm"), lookup("unit", "dw", "unit_comm")
        )


def _standardised(raw: DataFrame, bookings: DataFrame, dicts: CleaningDictionaries) -> DataFrame:
    booked = bookings.select("vid", "yysj")
    return (
        raw.join(booked, "vid", "left")
        .join(dicts.results, "init_results", "left")
        .join(dicts.items, "field_comment", "left")
        .join(dicts.units, "dw", "left")
    )


def _result_projection(df: DataFrame) -> list:
    c = F.col
    unmapped = c("field_comment").isNotNull() & (c("field_comm").isNull() | (c("field_comm") == ""))
    return [
        "vid",
        "cid",
        "item_id",
        c("field_comment").alias("item_name"),
        c("field_results").alias("results"),
        c("zcz_xx").alias("normal_l"),
        c("zcz_sx").alias("normal_h"),
        c("dw").alias("unit"),
        c("init_results").alias("init_result"),
        "in_factory",
        c("op_datetime").alias("create_time"),
        "init_result_comm",
        F.coalesce(c("yysj"), F.lit(UNBOOKED_TIME)).alias("book_time"),
        "field_comm",
        "unit_comm",
        F.when(unmapped, 1).otherwise(0).alias("clean_status"),
    ]


def clean_lab_results(raw: DataFrame, bookings: DataFrame, dicts: CleaningDictionaries) -> DataFrame:
    """Raw lab readings with booking time and standard result, item and unit.

    clean_status is 1 when an item name is present but maps to nothing or to
    ''; a NULL item name counts as clean.
    """
    return _standardised(raw, bookings, dicts).select(*_result_projection(raw))


def clean_exam_results(raw: DataFrame, bookings: DataFrame, dicts: CleaningDictionaries) -> DataFrame:
    """As clean_lab_results, plus the day of the booking time as ``period``."""
    cleaned = clean_lab_results(raw, bookings, dicts)
    return cleaned.withColumn("period", period_label("book_time"))


CLASS_COLUMNS = ["small_category", "classify", "system", "is_special"]


def item_catalogue(lab: DataFrame) -> DataFrame:
    """The distinct standard items of classified lab rows with their four class columns."""
    return lab.select("items_name_comm", *CLASS_COLUMNS).dropna().distinct()


def rule_ready_results(cleaned: DataFrame, catalogue: DataFrame, codes: dict[str, str] = RESULT_CODES) -> DataFrame:
    """Cleaned readings coded and classified the way panels and diagnosis rules read them.

    A numeric reading with a numeric bound is '2' above its range, '-2' below
    it, else '0'. Any other reading takes the code of its standard result, or
    NULL. Items that the catalogue does not know keep NULL classes; items it
    lists under several classes give a row for each.
    """
    value, low, high = decimal_value("results"), decimal_value("normal_l"), decimal_value("normal_h")
    by_range = F.when(value > high, CODE_HIGH).when(value < low, CODE_LOW).otherwise(CODE_NORMAL)
    by_text = F.lit(None).cast("string")
    for result, code in codes.items():
        by_text = F.when(F.col("init_result_comm") == result, code).otherwise(by_text)
    coded = F.when(value.isNotNull() & (low.isNotNull() | high.isNotNull()), by_range).otherwise(by_text)
    named = cleaned.withColumnRenamed("field_comm", "items_name_comm")
    return named.join(catalogue, "items_name_comm", "left").select(
        "vid", "items_name_comm", "results", coded.alias("results_discrete"), "normal_l", "normal_h",
        F.col("clean_status").cast("string").alias("clean_status"), *CLASS_COLUMNS, "period",
    )
