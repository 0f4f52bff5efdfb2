"""Properties over the sf0.01 tables: duplicated input rows and a different
partitioning do not change jobs with set semantics, and the fact table's
row count is the sum of its families."""

from collections import Counter

import pytest

from checkup_analytics.operators import diagnosis, findings, panels
from checkup_analytics.plans import jobs
from checkup_analytics.sources.tables import Tables


def bag(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def tables(spark, sf001):
    return Tables(spark, sf001)


def doubled(df):
    return df.unionByName(df).repartition(5)


def test_panels_ignore_duplicates_and_partitioning(tables):
    lab = tables.lab_results
    assert bag(panels.hepatitis_b_panel(doubled(lab))) == bag(panels.hepatitis_b_panel(lab))
    assert bag(panels.igm_panel(doubled(lab))) == bag(panels.igm_panel(lab))


def test_signatures_ignore_duplicates_and_partitioning(tables):
    rules = jobs.rule_tables(tables)
    lab = tables.lab_results
    assert bag(diagnosis.diagnose_combination(doubled(lab), rules)) == bag(diagnosis.diagnose_combination(lab, rules))


def test_cohort_matrix_ignores_duplicate_findings(tables):
    classified = findings.classify_findings(tables.findings, tables.diagnose_classify)
    again = findings.classify_findings(doubled(tables.findings), tables.diagnose_classify)
    assert bag(findings.cohort_matrix(again, tables.cohort)) == bag(findings.cohort_matrix(classified, tables.cohort))


def test_fact_count_is_sum_of_families(spark, sf001, tables):
    families = ["diagnose_blood_pressure", "diagnose_bmi", "diagnose_psa", "diagnose_recorded", "diagnose_any_abnormal",
                "diagnose_combination", "diagnose_non_combination"]
    assert jobs.diagnosis_fact(spark, sf001).count() == sum(getattr(jobs, f)(spark, sf001).count() for f in families)
