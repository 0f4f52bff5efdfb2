"""Plan shapes: no Python evaluation, no Cartesian products, broadcast
dictionaries, pruned scans and partial aggregation before shuffles."""

import pytest

from checkup_analytics.plans import jobs
from plan_text import plan_text

# Jobs that only plan (nothing is written while the DataFrame is built).
PLAN_ONLY = [
    "clean_registrations", "clean_lab_results", "clean_exam_results", "classify_findings", "hepatitis_b_panel", "igm_panel",
    "igm_panel_single_month", "hepatitis_rollup", "panel_screen_by_class", "panel_screen_month_backfill",
    "routine_abnormal_flags", "diagnose_blood_pressure", "diagnose_bmi", "diagnose_psa", "diagnose_recorded",
    "diagnose_any_abnormal", "diagnose_combination", "diagnose_non_combination", "diagnosis_fact", "watchlist_matches",
    "finding_cooccurrence", "cohort_matrix", "customer_visit_history", "diagnosis_prevalence_by_period",
    "diagnosis_prevalence_by_company", "bmi_by_age_band", "hbv_pattern_distribution", "serology_positive_rate_by_company",
    "diagnosis_cooccurrence", "top_findings_per_company", "latest_diagnoses_per_customer", "diagnosis_incidence",
    "unmapped_item_report", "dictionary_duplicate_keys", "orphan_readings", "registration_quality_report",
    "out_of_range_readings", "multi_period_visits", "text_max_disagreements", "unclassified_findings",
    "approx_distinct_customers_by_diagnosis", "approx_reading_percentiles", "audit_sample_by_month", "month_range_scan",
    "conform_source_types",
]


@pytest.mark.parametrize("name", PLAN_ONLY)
def test_plan_stays_in_the_jvm_without_cartesian_products(spark, sf001, name):
    plan = plan_text(getattr(jobs, name)(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "PythonUDF"):
        assert node not in plan, f"{name} plans {node}"


@pytest.mark.parametrize("name", ["diagnose_recorded", "diagnose_combination", "classify_findings", "clean_lab_results"])
def test_dictionaries_are_broadcast(spark, sf001, name):
    plan = plan_text(getattr(jobs, name)(spark, sf001))
    assert "BroadcastExchange" in plan


def test_panel_aggregates_partially_before_the_shuffle(spark, sf001):
    plan = plan_text(jobs.hepatitis_b_panel(spark, sf001))
    assert "partial_bit_or" in plan
    assert plan.index("partial_bit_or") > plan.index("Exchange")  # formatted plans list the map side after the exchange


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = plan_text(jobs.hepatitis_b_panel(spark, sf001))
    read_schema = [line for line in plan.splitlines() if line.startswith("ReadSchema")][0]
    assert "results_discrete" in read_schema and "create_time" not in read_schema and "normal_h" not in read_schema
    assert "EqualTo(classify,乙肝)" in plan and "EqualTo(is_special,1)" in plan
