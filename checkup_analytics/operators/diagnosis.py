"""Diagnosis rules: seven families of rows for one customer diagnosis table.

Every family yields the same thirteen columns. Lab and exam tables are large;
each family first reduces them with a grouped aggregate (partially on the map
side, so a hot visit is pre-reduced per task) and only then joins, and every
dictionary side is a fixed-size table broadcast after a row-count check.

Readings are compared the way the rules are written: the greatest reading of
a group is taken in text order ('95' beats '150'), then read as a number when
it is an ASCII decimal; a non-number fails every comparison.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from checkup_analytics.functions.rules import (
    CODE_HIGH,
    DIASTOLIC,
    HEIGHT,
    PSA_ITEM,
    PSA_LABEL,
    PSA_RATIO_ITEM,
    SOURCE_EXAM,
    SOURCE_LAB,
    SOURCE_RECORDED,
    SPECIAL_TYPE,
    SYSTOLIC,
    WEIGHT,
    blood_pressure_grade,
    bmi_grade,
    bmi_grade_gap_free,
    bmi_value,
)
from checkup_analytics.functions.text import decimal_value
from checkup_analytics.operators.lookups import code_dictionary

DIAGNOSIS_COLUMNS = [
    "vid", "diagnose_id", "diagnose_name", "flag", "period", "source_type", "part", "small_classify",
    "middle_classify", "big_classify", "severity", "system", "sex",
]
DICTIONARY_ATTRIBUTES = ["part", "small_classify", "middle_classify", "big_classify", "severity", "system", "sex"]


# What the rules read of exam and lab readings.
EXAM_COLUMNS = ["vid", "period", "item_name_comm", "results"]
LAB_COLUMNS = ["vid", "period", "small_category", "items_name_comm", "results", "results_discrete", "normal_h"]


@dataclass(frozen=True)
class RuleTables:
    """Dictionary and rule tables of the diagnosis families, size-checked once.

    check, test, test_special, origin: diagnosis dictionary per family.
    categories: lab category to diagnosis, without special-rule categories.
    rule_items: item names that rule tables may use.
    basis: items making up each rule signature. judgements: accepted signatures.
    """

    check: DataFrame
    test: DataFrame
    test_special: DataFrame
    origin: DataFrame
    categories: DataFrame
    rule_items: DataFrame
    basis: DataFrame
    judgements: DataFrame

    @classmethod
    def load(cls, diagnose_dict, test_category, code_dict, basis_group, judgements) -> "RuleTables":
        def dictionary(dist: str, special: bool = False) -> DataFrame:
            d = diagnose_dict.filter(F.col("dist") == dist)
            if special:
                d = d.filter(F.col("type") == SPECIAL_TYPE)
            return d.select(F.col("name").alias("diagnose_name"), F.col("id").alias("diagnose_id"), *DICTIONARY_ATTRIBUTES)

        return cls(
            check=dictionary("check"),
            test=dictionary("test"),
            test_special=dictionary("test", special=True),
            origin=dictionary("origin"),
            # Repeated category rows fall in the same group and cannot change its max.
            categories=test_category.filter(F.col("type") != SPECIAL_TYPE)
            .select("small_category", "diagnose_small")
            .distinct(),
            rule_items=code_dictionary(code_dict, "test_item").select(F.col("code").alias("items_name_comm")).distinct(),
            basis=basis_group.select("group_id", "sort", "basic", "diagnose_name", "is_combination"),
            judgements=judgements.select("diagnose_name", "item_names", "result"),
        )


def attach_dictionary(rows: DataFrame, dictionary: DataFrame, how: str, source_type: int) -> DataFrame:
    """Diagnosis rows from (vid, diagnose_name, period) and a family dictionary."""
    joined = rows.join(dictionary, "diagnose_name", how)
    return joined.select(
        "vid",
        F.col("diagnose_id").cast("bigint"),
        "diagnose_name",
        F.lit(0).alias("flag"),
        "period",
        F.lit(source_type).alias("source_type"),
        *[F.col(c).cast("int") if c == "severity" else F.col(c) for c in DICTIONARY_ATTRIBUTES],
    )


# Body-measure items read from the exam table, and the column each one gets
# in the per-visit maxima.
MEASURES = {SYSTOLIC: "systolic", DIASTOLIC: "diastolic", WEIGHT: "weight", HEIGHT: "height"}


def exam_maxima(exam: DataFrame, items: list[str] | None = None, numeric: bool = False) -> DataFrame:
    """Greatest non-NULL reading per (vid, period), one column per item.

    By default the greatest in text order ('95' beats '150'), as the rules
    are written; with numeric, the greatest ASCII-decimal value (a double,
    NULL when the visit has no numeric reading of the item). One scan and
    one aggregation serve every body-measure rule.
    """
    items = list(MEASURES) if items is None else items
    item = F.col("item_name_comm")
    value = decimal_value("results") if numeric else F.col("results")
    return (
        exam.filter(item.isin(*items))
        .groupBy("vid", "period")
        .agg(*[F.max(F.when(item == it, value)).alias(MEASURES[it]) for it in items])
    )


def _as_number(maxima: DataFrame, column: str):
    return F.col(column) if dict(maxima.dtypes)[column] == "double" else decimal_value(column)


def pair_readings(maxima: DataFrame, first: str, second: str, same_period: bool = False) -> DataFrame:
    """Pair each (vid, period) having the first measure with each having the second, per vid.

    Periods are ignored unless same_period; the period comes from the first
    measure. A visit lacking either measure gives no row. Both sides are
    reduced to one row per visit and period before they meet in a join, which
    adaptive execution can split for a visit with very many periods. Readings
    become numbers (x, y), so the rule afterwards only compares doubles.
    """
    xs = maxima.filter(F.col(first).isNotNull()).select("vid", "period", _as_number(maxima, first).alias("x"))
    ys = maxima.filter(F.col(second).isNotNull()).select("vid", "period", _as_number(maxima, second).alias("y"))
    if same_period:
        return xs.join(ys, ["vid", "period"])
    return xs.join(ys.drop("period"), "vid")


def diagnose_blood_pressure(
    exam: DataFrame,
    rules: RuleTables,
    same_period: bool = False,
    numeric: bool = False,
    ladder: Callable[[Column, Column], Column] = blood_pressure_grade,
) -> DataFrame:
    """Grade systolic and diastolic readings into blood-pressure labels.

    Defaults keep the rule as written: text maxima, pairs across periods and
    the seven-line ladder where the milder grade wins. numeric takes numeric
    maxima, same_period pairs readings of one period only, and ladder
    replaces the grading (a function of systolic and diastolic doubles).
    """
    maxima = exam_maxima(exam, [SYSTOLIC, DIASTOLIC], numeric)
    return blood_pressure_from_maxima(maxima, rules, same_period, ladder)


def blood_pressure_from_maxima(
    maxima: DataFrame,
    rules: RuleTables,
    same_period: bool = False,
    ladder: Callable[[Column, Column], Column] = blood_pressure_grade,
) -> DataFrame:
    """Blood-pressure diagnosis rows from per-visit maxima (systolic, diastolic)."""
    pairs = pair_readings(maxima, "systolic", "diastolic", same_period)
    graded = pairs.select("vid", "period", ladder(F.col("x"), F.col("y")).alias("diagnose_name"))
    return attach_dictionary(graded.filter(F.col("diagnose_name").isNotNull()), rules.check, "left", SOURCE_EXAM)


def diagnose_bmi(
    exam: DataFrame, rules: RuleTables, same_period: bool = False, numeric: bool = False, gap_free: bool = False
) -> DataFrame:
    """Body-mass index from weight (kg) and height (cm), in four labels.

    By default values in the ladder's gaps and NULL are obese, as written;
    gap_free uses half-open bands and leaves a NULL index without a row.
    """
    return bmi_from_maxima(exam_maxima(exam, [WEIGHT, HEIGHT], numeric), rules, same_period, gap_free)


def bmi_from_maxima(maxima: DataFrame, rules: RuleTables, same_period: bool = False, gap_free: bool = False) -> DataFrame:
    """BMI diagnosis rows from per-visit maxima (weight, height)."""
    pairs = pair_readings(maxima, "weight", "height", same_period)
    grade = bmi_grade_gap_free if gap_free else bmi_grade
    graded = pairs.select("vid", "period", grade(bmi_value(F.col("x"), F.col("y"))).alias("diagnose_name"))
    return attach_dictionary(graded.filter(F.col("diagnose_name").isNotNull()), rules.check, "left", SOURCE_EXAM)


def diagnose_psa(lab: DataFrame, rules: RuleTables, numeric: bool = False) -> DataFrame:
    """Abnormal prostate marker: PSA above 10, or at least its limit with a ratio.

    X is the greatest PSA reading per (vid, period, normal_h); Y the greatest
    ratio reading per (vid, period), possibly NULL but present. By default X
    is the greatest in text order and the limit is compared as text, as the
    rule is written ('10.0' is below '4.0'); numeric uses the greatest value
    and compares the limit as a number.
    """
    rows = lab.filter(F.col("items_name_comm").isin(PSA_ITEM, PSA_RATIO_ITEM))
    psa = rows.filter((F.col("items_name_comm") == PSA_ITEM) & F.col("results").isNotNull()).groupBy("vid", "period", "normal_h")
    if numeric:
        x = psa.agg(F.max(decimal_value("results")).alias("xv")).withColumn("at_limit", F.col("xv") >= decimal_value("normal_h"))
    else:
        x = psa.agg(F.max("results").alias("x")).select(
            "vid", "period", "normal_h", decimal_value("x").alias("xv"), (F.col("x") >= F.col("normal_h")).alias("at_limit")
        )
    y = (
        rows.filter(F.col("items_name_comm") == PSA_RATIO_ITEM)
        .groupBy("vid", "period")
        .agg(F.max("results").alias("y"))
        .select("vid", decimal_value("y").alias("yv"))
    )
    # A hit repeats for every ratio group of the visit that completes it, so
    # their numbers are all that is needed of them.
    ratios = y.groupBy("vid").agg(F.count(F.lit(1)).alias("n_all"), F.count("yv").alias("n_numeric"))
    paired = x.join(ratios, "vid")
    xv = F.col("xv")
    repeats = F.when(xv > 10, F.col("n_all")).when(F.col("at_limit") & (xv <= 10), F.col("n_numeric"))
    hits = paired.withColumn("_n", repeats).filter(F.col("_n") > 0).withColumn("_i", F.explode(F.sequence(F.lit(1), F.col("_n").cast("int"))))
    # The label is derived from the rule, not a literal, so the dictionary
    # join stays an equi-join instead of a constant-folded nested loop.
    label = F.when(F.col("_i") > 0, F.lit(PSA_LABEL)).alias("diagnose_name")
    flagged = hits.select("vid", "period", label).filter(F.col("diagnose_name").isNotNull())
    return attach_dictionary(flagged, rules.test_special, "left", SOURCE_LAB)


def diagnose_recorded(findings: DataFrame, rules: RuleTables) -> DataFrame:
    """Finding summaries that, unsplit, name a recorded-finding diagnosis."""
    rows = findings.select("vid", "period", F.col("diagnose_result_comm").alias("diagnose_name"))
    return attach_dictionary(rows, rules.origin, "inner", SOURCE_RECORDED)


def diagnose_any_abnormal(lab: DataFrame, rules: RuleTables) -> DataFrame:
    """A category's diagnosis when its greatest result code (text order) is '2'.

    The code is reduced per (vid, period, small_category) before the category
    join, which gives the same groups with far fewer rows.
    """
    # "The greatest code is exactly '2'" is "some code is '2' and none sorts
    # above it"; two 0/1 maxima say that with a hash aggregate, where a text
    # max would need a sort-based one over every routine reading.
    code = F.col("results_discrete")
    greatest = (
        lab.join(rules.categories.select("small_category").distinct(), "small_category", "left_semi")
        .groupBy("vid", "period", "small_category")
        .agg(
            F.max(F.when(code == CODE_HIGH, 1).otherwise(0)).alias("has_high"),
            F.max(F.when(code > CODE_HIGH, 1).otherwise(0)).alias("has_above"),
        )
        .filter((F.col("has_high") == 1) & (F.col("has_above") == 0))
    )
    kept = greatest.join(rules.categories, "small_category").select(
        "vid", "period", F.col("diagnose_small").alias("diagnose_name")
    )
    return attach_dictionary(kept, rules.test, "inner", SOURCE_LAB)


def rule_signatures(lab: DataFrame, rules: RuleTables, is_combination: int | None) -> DataFrame:
    """Per (vid, period, diagnose_name[, is_combination]) the ordered item and code lists.

    Lab rows are reduced to distinct (vid, period, name, code) first. The list
    order is group_id ascending, sort descending, then name and code, sorted
    inside each group's array so it does not depend on row order or
    partitioning. A NULL code drops from ``result`` while its name stays.
    """
    distinct_codes = (
        lab.join(rules.rule_items, "items_name_comm", "left_semi")
        .select("vid", "period", F.col("items_name_comm").alias("basic"), "results_discrete")
        .distinct()
    )
    basis = rules.basis
    keys = ["vid", "period", "diagnose_name", "is_combination"]
    if is_combination is not None:
        basis = basis.filter(F.col("is_combination") == is_combination)
    entry = F.struct(
        F.col("group_id"), (-F.col("sort")).alias("neg_sort"), F.col("basic"), F.col("results_discrete")
    )
    grouped = distinct_codes.join(basis, "basic").groupBy(*keys).agg(F.array_sort(F.collect_list(entry)).alias("entries"))
    return grouped.select(
        *keys,
        F.concat_ws(",", F.transform("entries", lambda e: e["basic"])).alias("item_names"),
        F.concat_ws(",", F.transform("entries", lambda e: e["results_discrete"])).alias("result"),
    )


def matched_signatures(signatures: DataFrame, rules: RuleTables, is_combination: int) -> DataFrame:
    """Diagnosis rows of one rule family from signatures of all families."""
    sigs = signatures.filter(F.col("is_combination") == is_combination)
    matched = sigs.join(rules.judgements, ["diagnose_name", "item_names", "result"]).select("vid", "period", "diagnose_name")
    return attach_dictionary(matched, rules.test, "inner", SOURCE_LAB)


def diagnose_combination(lab: DataFrame, rules: RuleTables) -> DataFrame:
    """Combination rules (is_combination = 1)."""
    return matched_signatures(rule_signatures(lab, rules, 1), rules, 1)


def diagnose_non_combination(lab: DataFrame, rules: RuleTables) -> DataFrame:
    """Single-item rules (is_combination = 0)."""
    return matched_signatures(rule_signatures(lab, rules, 0), rules, 0)


FAMILY_NAMES = (
    "diagnose_blood_pressure", "diagnose_bmi", "diagnose_psa", "diagnose_recorded", "diagnose_any_abnormal",
    "diagnose_combination", "diagnose_non_combination",
)


def family_rows(exam: DataFrame, lab: DataFrame, findings: DataFrame, rules: RuleTables) -> dict[str, DataFrame]:
    """The seven families' rows. The exam maxima feed both body-measure
    families and one signature aggregate feeds both signature families; equal
    exchanges of them are reused."""
    maxima = exam_maxima(exam)
    signatures = rule_signatures(lab, rules, None)
    return {
        "diagnose_blood_pressure": blood_pressure_from_maxima(maxima, rules),
        "diagnose_bmi": bmi_from_maxima(maxima, rules),
        "diagnose_psa": diagnose_psa(lab, rules),
        "diagnose_recorded": diagnose_recorded(findings, rules),
        "diagnose_any_abnormal": diagnose_any_abnormal(lab, rules),
        "diagnose_combination": matched_signatures(signatures, rules, 1),
        "diagnose_non_combination": matched_signatures(signatures, rules, 0),
    }


def diagnosis_fact(
    exam: DataFrame,
    lab: DataFrame,
    findings: DataFrame,
    rules: RuleTables,
    periods: list[str] | None = None,
    family_column: str | None = None,
) -> DataFrame:
    """The bag union of all seven families.

    periods keeps only rows of those periods; family_column, when given,
    adds a column naming each row's family (for per-family counts).
    """
    parts = []
    for name, df in family_rows(exam, lab, findings, rules).items():
        if periods is not None:
            df = df.filter(F.col("period").isin(*periods))
        if family_column:
            df = df.withColumn(family_column, F.lit(name))
        parts.append(df)
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union
