"""Rule presets: marker names and weights, flagged patterns, grading ladders.

The values here are data that the rule jobs match exactly (Chinese item names
and diagnosis labels). Generic operators take them as parameters; these are
the defaults.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Hepatitis B five-marker panel: standard item name and its bit weight
# (HBsAg 16, anti-HBs 8, HBeAg 4, anti-HBe 2, anti-HBc 1).
HBV_MARKER_WEIGHTS: dict[str, int] = {
    "乙肝表面抗原": 16,
    "乙肝表面抗体": 8,
    "乙肝e抗原": 4,
    "乙肝e抗体": 2,
    "乙肝核心抗体": 1,
}

# Five-marker masks (sum of weights of positive markers) that flag a panel.
# The other eleven masks (0, 2, 6, 9, 10, 14, 15, 22, 28, 30, 31) give 0.
HBV_FLAGGED_MASKS: tuple[int, ...] = (
    1, 3, 4, 5, 7, 8, 11, 12, 13, 16, 17, 18, 19, 20, 21, 23, 24, 25, 26, 27, 29,
)

# Class label of the hepatitis B panel rows in the lab table.
HBV_CLASS = "乙肝"

# Nine IgM antibody tests: hepatitis A, C, E, G, rubella, toxoplasma, CMV,
# HSV-2, HSV-1 (the numerals are U+2161 and U+2160).
IGM_ITEMS: tuple[str, ...] = (
    "甲肝病毒抗体IgM",
    "丙肝病毒抗体IgM",
    "戊肝病毒抗体IgM",
    "庚肝病毒抗体IgM",
    "风疹病毒抗体IgM测定",
    "弓形体抗体IgM测定",
    "巨细胞病毒IgM抗体",
    "单纯疱疹病毒Ⅱ型抗体IgM",
    "单纯疱疹病毒Ⅰ型抗体IgM",
)

# Class given to the merged hepatitis flag.
HEPATITIS_CLASS = "肝炎"

# Result code for a high or positive reading, and for a low one.
CODE_HIGH = "2"
CODE_LOW = "-2"
CODE_NORMAL = "0"

# Codes of standard result texts: positive, negative, normal.
RESULT_CODES = {"阳性": CODE_HIGH, "阴性": CODE_NORMAL, "正常": CODE_NORMAL}

# Exam item names used by the body-measure rules.
SYSTOLIC = "收缩压"
DIASTOLIC = "舒张压"
WEIGHT = "体重"
HEIGHT = "身高"

# Lab item names used by the prostate rule, and its label.
PSA_ITEM = "前列腺特异性抗原"
PSA_RATIO_ITEM = "游离前列腺特异性抗原（F-PSA）/前列腺特异性抗原（PSA）"
PSA_LABEL = "前列腺肿瘤标志物检测异常"

# Dictionary `type` value of labels that have their own rule.
SPECIAL_TYPE = "特殊"

# Diagnosis source codes: recorded finding, lab, exam.
SOURCE_RECORDED, SOURCE_LAB, SOURCE_EXAM = 1, 2, 3


def hbv_flag(mask: Column) -> Column:
    """0/1 flag of a five-marker mask. Not monotone: merge masks, never flags."""
    return F.when(mask.isin(*HBV_FLAGGED_MASKS), 1).otherwise(0)


def marker_weight(name: Column, weights: dict[str, int] = HBV_MARKER_WEIGHTS) -> Column:
    """Weight of a (stripped) item name, 0 for any other name."""
    expr = None
    for item, w in weights.items():
        expr = F.when(name == item, w) if expr is None else expr.when(name == item, w)
    return expr.otherwise(0)


def blood_pressure_grade(s: Column, d: Column) -> Column:
    """Seven-label blood-pressure ladder; the first true line wins, else NULL.

    s and d are numeric (NULL for a non-number). Lines, in order:
    isolated systolic, grade 1, grade 2, grade 3, hypertension (only
    fractional readings reach it), normal, low.
    """
    return (
        F.when((s >= 140) & (d < 90), "单纯收缩期高血压")
        .when(s.between(140, 159) | d.between(90, 99), "1级高血压（轻度）")
        .when(s.between(160, 179) | d.between(100, 109), "2级高血压（中度）")
        .when((s >= 180) | (d >= 110), "3级高血压（重度）")
        .when((s >= 140) | (d >= 90), "高血压")
        .when(s.between(91, 140) | d.between(61, 90), "血压正常")
        .when((s <= 90) | (d <= 60), "低血压")
    )


# Blood-pressure labels ranked from low to high, for following a customer's
# grade across visits: low, normal, then the hypertension labels (isolated
# systolic and unspecified hypertension rank with grade 1).
BLOOD_PRESSURE_RANK: dict[str, int] = {
    "低血压": 0,
    "血压正常": 1,
    "单纯收缩期高血压": 2,
    "高血压": 2,
    "1级高血压（轻度）": 2,
    "2级高血压（中度）": 3,
    "3级高血压（重度）": 4,
}


def bmi_value(weight_kg: Column, height_cm: Column) -> Column:
    """W / (((H * H) * 0.01) * 0.01) in double, NULL for a zero divisor.

    The order of operations is kept as written because it decides boundary
    cases.
    """
    divisor = ((height_cm * height_cm) * F.lit(0.01)) * F.lit(0.01)
    return F.try_divide(weight_kg, F.when(divisor != 0, divisor))


def bmi_grade(bmi: Column) -> Column:
    """Thin below 18.5, standard in [18.5, 23.9], overweight in [24, 27.9],
    obese otherwise (including the gaps and NULL)."""
    return (
        F.when(bmi < 18.5, "偏瘦")
        .when((bmi >= 18.5) & (bmi <= 23.9), "标准身型")
        .when((bmi >= 24) & (bmi <= 27.9), "超重")
        .otherwise("肥胖")
    )


def bmi_grade_gap_free(bmi: Column) -> Column:
    """Half-open bands without gaps: below 18.5 thin, below 24 standard, below
    28 overweight, else obese; NULL stays unlabelled."""
    return (
        F.when(bmi < 18.5, "偏瘦")
        .when(bmi < 24, "标准身型")
        .when(bmi < 28, "超重")
        .when(bmi.isNotNull(), "肥胖")
    )


@dataclass(frozen=True)
class Indicator:
    """One 0/1 column of a cohort matrix: a finding class with severity band."""

    column: str
    first_level_classify: str
    severities: Sequence[int]


# Cohort matrix columns: breast imaging BI-RADS score in bands 0-1, 2-3, 4-5,
# and nasal bone change with severity 0-1.
COHORT_INDICATORS: tuple[Indicator, ...] = (
    Indicator("BI-RADS评分01", "BI-RADS评分", (0, 1)),
    Indicator("BI-RADS评分23", "BI-RADS评分", (2, 3)),
    Indicator("BI-RADS评分45", "BI-RADS评分", (4, 5)),
    Indicator("鼻骨改变01", "鼻骨改变", (0, 1)),
)
