"""Readers for the check-up tables.

Tables come from a folder of Parquet tables, one ``<name>.parquet`` per table,
or from a database of the catalog, written ``catalog:<database>``. Column pruning and filters reach the Parquet scan because every job
is a lazy DataFrame plan over these readers.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from checkup_analytics.functions.dates import month_bounds, month_of

# Growing fact tables and fixed-size dictionary and rule tables.
FACT_TABLES = ("bookings", "raw_results", "lab_results", "exam_results", "findings", "cohort")
DICTIONARY_TABLES = (
    "code_dict",
    "diagnose_classify",
    "diagnose_dict",
    "test_category",
    "basis_group",
    "judgements",
)


_TEXT = "string"

# Declared schemas of the check-up tables. Reading with a declared schema
# skips footer sampling and fails loudly when a source drifts from it.
SCHEMAS: dict[str, str] = {
    "bookings": ", ".join(
        f"{c} {_TEXT}"
        for c in (
            "vid cid bz_sfzhm bz_bm1 bz_bm2 dwdm cust_name cust_xb cust_csrq cust_zy cust_gzhy yysj yydjr "
            "yydjsj jjzh status qtdjr qtdjsj tjsj tjzzsj member_type print_time"
        ).split()
    ),
    "raw_results": ", ".join(
        f"{c} {_TEXT}"
        for c in "vid cid item_id field_comment field_results zcz_xx zcz_sx dw init_results in_factory op_datetime".split()
    ),
    "lab_results": (
        "id bigint, cid string, vid string, item_id string, item_ft string, big_category string, "
        "small_category string, item_name string, items_name_comm string, unit string, unit_comm string, "
        "results string, results_discrete string, normal_l string, normal_h string, create_time string, "
        "group_id int, clean_status string, book_time string, classify string, system string, "
        "is_special int, period string"
    ),
    "exam_results": ", ".join(
        f"{c} {_TEXT}"
        for c in "vid cid item_id item_name item_name_comm results unit normal_l normal_h create_time period".split()
    ),
    "findings": (
        "detail_id bigint, vid string, cid string, dept string, diagnose_result_comm string, doctor string, "
        "create_time string, period string"
    ),
    "cohort": "vid string",
    "code_dict": "kind string, code string, code_comm string, clean_status int, del_flag int",
    "diagnose_classify": (
        "diagnose string, diagnose_comm string, first_level_classify string, second_level_classify string, "
        "severity int, system string, sex string"
    ),
    "diagnose_dict": (
        "id bigint, dist string, name string, part string, small_classify string, middle_classify string, "
        "big_classify string, severity int, system string, sex string, type string"
    ),
    "test_category": "small_category string, diagnose_small string, type string",
    "basis_group": "group_id int, sort int, basic string, diagnose_name string, is_combination int",
    "judgements": "diagnose_id bigint, diagnose_name string, item_names string, result string",
}


CATALOG_PREFIX = "catalog:"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of a Parquet folder, with its declared schema when it has one,
    or of the database that ``catalog:<database>`` names."""
    if data_dir.startswith(CATALOG_PREFIX):
        return scan_table(spark, name, data_dir.removeprefix(CATALOG_PREFIX))
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def scan_table(spark: SparkSession, name: str, database: str | None = None) -> DataFrame:
    """A catalog table, optionally qualified by database."""
    return spark.table(f"{database}.{name}" if database else name)


def register_folder(spark: SparkSession, data_dir: str, database: str) -> None:
    """Make the tables of a Parquet folder readable as views of a new catalog database."""
    spark.sql(f"CREATE DATABASE {database}")
    for name in FACT_TABLES + DICTIONARY_TABLES:
        path = f"{data_dir.rstrip('/')}/{name}.parquet".replace("`", "``")
        spark.sql(f"CREATE VIEW {database}.{name} AS SELECT * FROM parquet.`{path}`")


def cached_view(df: DataFrame, name: str, level: StorageLevel = StorageLevel.MEMORY_AND_DISK) -> DataFrame:
    """Name a DataFrame for SQL and keep it cached for the queries that reuse it.

    Cache only what several later queries read; call ``unpersist`` after them.
    """
    cached = df.persist(level)
    cached.createOrReplaceTempView(name)
    return cached


def scan_month_range(df: DataFrame, first: str, last: str, period: str = "period") -> DataFrame:
    """Rows whose period falls in months first..last ('yyyyMM'), inclusive.

    The text range on the period column reaches the scan as pushed filters
    (and prunes partitions of a period-partitioned table); the month test
    keeps the result exact. first after last selects nothing.
    """
    low, high = month_bounds(first, last)
    p = F.col(period)
    return df.filter((p >= low) & (p < high) & month_of(p).between(first, last))


class Tables:
    """Lazy access to the tables of one Parquet folder or database by attribute name.

    ``Tables(spark, path).lab_results`` reads ``path/lab_results.parquet`` on
    first use and returns the same DataFrame afterwards, so one job plans each
    table once.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._frames: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, self.data_dir, name)
        return self._frames[name]

    def frames(self, *names: str) -> dict[str, DataFrame]:
        return {n: getattr(self, n) for n in names}
