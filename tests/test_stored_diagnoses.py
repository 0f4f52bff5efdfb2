"""The stored diagnosis table: period loads, refreshes by arrival, and restarts. All rows are made up."""

import os
import re

import pytest
from builders import table
from plan_text import plan_text

from checkup_analytics.operators import diagnosis
from checkup_analytics.plans import diagnosis_table


@pytest.fixture(scope="module")
def rules(spark):
    label = {"dist": "check", "name": "1级高血压（轻度）", "id": 1, "severity": 2}
    normal = {"dist": "check", "name": "血压正常", "id": 2, "severity": 0}
    return diagnosis.RuleTables.load(
        table(spark, "diagnose_dict", [label, normal]), table(spark, "test_category", []), table(spark, "code_dict", []),
        table(spark, "basis_group", []), table(spark, "judgements", []),
    )


def pressures(spark, rows):
    """(vid, month, systolic, diastolic) as exam readings of the month's first day."""
    readings = [
        {"vid": vid, "item_name_comm": item, "results": value, "create_time": f"2018-{month}-01 08:00:00", "period": f"2018-{month}-01"}
        for vid, month, high, low in rows
        for item, value in (("收缩压", high), ("舒张压", low))
        if value
    ]
    return table(spark, "exam_results", readings)


def labels(df):
    return sorted((r["vid"], r["period"], r["diagnose_name"]) for r in df.collect())


def test_reload_replaces_and_empties_chosen_periods_only(spark, rules):
    def tagged(exam):
        lab, findings = table(spark, "lab_results", []), table(spark, "findings", [])
        return diagnosis.diagnosis_fact(exam, lab, findings, rules, family_column=diagnosis_table.FAMILY)

    place = "t_diagnoses_" + os.urandom(4).hex()
    first = diagnosis_table.load_periods(tagged(pressures(spark, [("a", "01", "145", "95"), ("b", "02", "120", "80"), ("c", "03", "120", "80")])), place)
    assert first.count() == 3 * 7
    assert first.groupBy().sum("n_rows").first()[0] == 3

    again = tagged(pressures(spark, [("a", "01", "120", "80"), ("c", "03", "145", "95")]))
    reloaded = diagnosis_table.load_periods(again, place, ["2018-01-01", "2018-02-01"])
    counts = {r["period"]: r["n_rows"] for r in reloaded.filter("rule_family = 'diagnose_blood_pressure'").collect()}
    assert counts == {"2018-01-01": 1, "2018-02-01": 0}
    assert labels(diagnosis_table.stored_periods(spark, place)) == [("a", "2018-01-01", "血压正常"), ("c", "2018-03-01", "血压正常")]


def test_refresh_reads_only_the_months_its_visits_came_in(spark, rules, monkeypatch):
    came = [("a", "01"), ("b", "02"), ("a", "03")]
    findings = table(spark, "findings", [{"vid": v, "create_time": f"2018-{m}-01 08:00:00", "period": f"2018-{m}-01"} for v, m in came])
    fact, read = diagnosis.diagnosis_fact, []

    def noted(exam, lab, known, rules):
        read.append({month for line in plan_text(known).splitlines() if "PartitionFilters" in line for month in re.findall("20180[123]", line)})
        return fact(exam, lab, known, rules)

    monkeypatch.setattr(diagnosis, "diagnosis_fact", noted)
    exam, lab = table(spark, "exam_results", []), table(spark, "lab_results", [])
    diagnosis_table.refresh_visits(exam, lab, findings, rules, "t_months_" + os.urandom(4).hex())
    assert read == [{"201801"}, {"201802"}, {"201801", "201803"}]
