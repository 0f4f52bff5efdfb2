"""Diagnosis rules on hand-built readings and dictionaries (made up for the tests)."""

import pytest
from pyspark.sql import functions as F

from builders import table
from checkup_analytics.functions.rules import PSA_ITEM, PSA_LABEL, PSA_RATIO_ITEM
from checkup_analytics.operators import diagnosis

BP_LABELS = ["单纯收缩期高血压", "1级高血压（轻度）", "2级高血压（中度）", "3级高血压（重度）", "高血压", "血压正常", "低血压"]


@pytest.fixture(scope="module")
def rules(spark):
    labels = BP_LABELS + ["偏瘦", "标准身型", "超重", "肥胖"]
    dd = [{"id": 100 + i, "dist": "check", "name": n, "severity": 1} for i, n in enumerate(labels) if n != "低血压"]
    dd += [{"id": 200, "dist": "test", "name": PSA_LABEL, "type": "特殊"}, {"id": 201, "dist": "test", "name": PSA_LABEL, "type": "普通"}]
    dd += [{"id": 300, "dist": "origin", "name": "a"}, {"id": 301, "dist": "origin", "name": "b"}]
    dd += [{"id": 400, "dist": "test", "name": "DX"}, {"id": 401, "dist": "test", "name": "LIVER"}]
    return diagnosis.RuleTables.load(
        table(spark, "diagnose_dict", dd),
        table(spark, "test_category", [{"small_category": "liver", "diagnose_small": "LIVER", "type": "普通"}]),
        table(spark, "code_dict", [{"kind": "test_item", "code": "A"}, {"kind": "test_item", "code": "B"}]),
        table(spark, "basis_group", [
            {"group_id": 1, "sort": 2, "basic": "A", "diagnose_name": "DX", "is_combination": 1},
            {"group_id": 1, "sort": 1, "basic": "B", "diagnose_name": "DX", "is_combination": 1},
        ]),
        table(spark, "judgements", [
            {"diagnose_id": 9, "diagnose_name": "DX", "item_names": "A,B", "result": "2,0"},
            {"diagnose_id": 10, "diagnose_name": "DX", "item_names": "A,B", "result": "2"},
            {"diagnose_id": 11, "diagnose_name": "DX", "item_names": "A,A,B", "result": "0,2,0"},
        ]),
    )


def exam(spark, pairs, first="收缩压", second="舒张压", period="2018-01-01"):
    rows = []
    for vid, (a, b) in pairs.items():
        for item, value in ((first, a), (second, b)):
            if value != "-":
                rows.append({"vid": vid, "cid": "C", "item_id": "I", "item_name": item, "item_name_comm": item,
                             "results": value, "create_time": "t", "period": period})
    return table(spark, "exam_results", rows)


def labels(df):
    return {r["vid"]: r["diagnose_name"] for r in df.collect()}


def test_blood_pressure_ladder(spark, rules):
    cases = {"b1": ("150", "85"), "b2": ("150", "95"), "b3": ("165", "105"), "b4": ("185", "115"),
             "b5": ("120", "99.5"), "b6": ("120", "80"), "b7": ("85", "55"), "b8": ("90.5", "60.5"),
             "q5a": ("185", "95"), "q5b": ("85", "70"), "na": ("150", "n/a"), "nana": ("n/a", "n/a"), "half": ("150", "-")}
    out = labels(diagnosis.diagnose_blood_pressure(exam(spark, cases), rules))
    assert out == {"b1": BP_LABELS[0], "b2": BP_LABELS[1], "b3": BP_LABELS[2], "b4": BP_LABELS[3], "b5": BP_LABELS[4],
                   "b6": BP_LABELS[5], "b7": BP_LABELS[6], "q5a": BP_LABELS[1], "q5b": BP_LABELS[5], "na": BP_LABELS[1]}


def test_text_max_and_periods(spark, rules):
    df = exam(spark, {"v": ("95", "80")}).unionByName(exam(spark, {"v": ("150", "-")}))
    assert labels(diagnosis.diagnose_blood_pressure(df, rules)) == {"v": "血压正常"}
    two = exam(spark, {"v": ("120", "80")}, period="p1").unionByName(exam(spark, {"v": ("120", "80")}, period="p2"))
    assert diagnosis.diagnose_blood_pressure(two, rules).count() == 4
    assert diagnosis.diagnose_blood_pressure(two, rules, same_period=True).count() == 2


def test_missing_label_keeps_row(spark, rules):
    out = diagnosis.diagnose_blood_pressure(exam(spark, {"v": ("85", "55")}), rules).collect()
    assert [(r["diagnose_name"], r["diagnose_id"], r["source_type"], r["flag"]) for r in out] == [("低血压", None, 3, 0)]


def test_bmi(spark, rules):
    cases = {"thin": ("50", "170"), "std": ("65", "170"), "over": ("75", "170"), "obese": ("90", "170"),
             "gap1": ("69.2", "170"), "gap2": ("80.8", "170"), "zero": ("60", "0"), "junk": ("n/a", "170")}
    out = labels(diagnosis.diagnose_bmi(exam(spark, cases, "体重", "身高"), rules))
    assert out == {"thin": "偏瘦", "std": "标准身型", "over": "超重", "obese": "肥胖", "gap1": "肥胖", "gap2": "肥胖",
                   "zero": "肥胖", "junk": "肥胖"}


def psa_lab(spark, vid, psa, ratio, normal_h="4.0"):
    rows = [{"id": 1, "vid": vid, "cid": "C", "item_id": "I", "item_name": "n", "items_name_comm": PSA_ITEM, "results": psa,
             "normal_h": normal_h, "period": "2018-01-01", "book_time": "b", "create_time": "c", "is_special": 0}]
    if ratio != "-":
        rows.append({**rows[0], "items_name_comm": PSA_RATIO_ITEM, "results": ratio})
    return table(spark, "lab_results", rows)


def test_psa(spark, rules):
    parts = [psa_lab(spark, "r1", "5.0", "0.1"), psa_lab(spark, "r2", "5.0", "0.3"), psa_lab(spark, "n1", "5.0", None),
             psa_lab(spark, "r3", "11", None), psa_lab(spark, "n2", "11", "-"), psa_lab(spark, "n3", "10.0", "0.3")]
    lab = parts[0]
    for p in parts[1:]:
        lab = lab.unionByName(p)
    out = diagnosis.diagnose_psa(lab, rules).collect()
    assert sorted(r["vid"] for r in out) == ["r1", "r2", "r3"]
    assert {r["diagnose_id"] for r in out} == {200}


def test_recorded_unsplit(spark, rules):
    f = table(spark, "findings", [{"detail_id": 1, "vid": "v", "diagnose_result_comm": "a,b", "period": "p"},
                                  {"detail_id": 2, "vid": "w", "diagnose_result_comm": "a", "period": "p"},
                                  {"detail_id": 2, "vid": "w", "diagnose_result_comm": "a", "period": "p"}])
    out = diagnosis.diagnose_recorded(f, rules).collect()
    assert [(r["vid"], r["diagnose_id"], r["source_type"]) for r in out] == [("w", 300, 1), ("w", 300, 1)]


def test_any_abnormal_greatest_code(spark, rules):
    rows = []
    for vid, codes in {"a": ["0", "2"], "b": ["-2"], "c": ["2", "3"]}.items():
        rows += [{"id": 1, "vid": vid, "small_category": "liver", "results_discrete": c, "period": "p", "is_special": 0} for c in codes]
    out = diagnosis.diagnose_any_abnormal(table(spark, "lab_results", rows), rules).collect()
    assert [(r["vid"], r["diagnose_name"], r["diagnose_id"]) for r in out] == [("a", "LIVER", 401)]


def signature_lab(spark, rows):
    return table(spark, "lab_results", [{"id": 1, "vid": "v", "period": "p", "is_special": 1, "items_name_comm": n,
                                         "results_discrete": c} for n, c in rows])


@pytest.mark.parametrize("rows,expected", [
    ([("A", "2"), ("B", "0")], ("A,B", "2,0")),
    ([("B", "0"), ("A", "2"), ("B", "0")], ("A,B", "2,0")),
    ([("A", "2"), ("B", None)], ("A,B", "2")),
    ([("A", "0"), ("A", "2"), ("B", "0")], ("A,A,B", "0,2,0")),
])
def test_signature_order(spark, rules, rows, expected):
    lab = signature_lab(spark, rows)
    for df in (lab, lab.repartition(3), lab.orderBy(F.rand(3))):
        sig = diagnosis.rule_signatures(df, rules, 1).collect()
        assert [(r["item_names"], r["result"]) for r in sig] == [expected]
        out = diagnosis.diagnose_combination(df, rules).collect()
        assert [(r["diagnose_name"], r["diagnose_id"]) for r in out] == [("DX", 400)]


def test_fact_is_sum_of_families(spark, rules):
    ex = exam(spark, {"v": ("150", "95")}).unionByName(exam(spark, {"v": ("65", "170")}, "体重", "身高"))
    lab = signature_lab(spark, [("A", "2"), ("B", "0")]).unionByName(psa_lab(spark, "r", "11", None))
    f = table(spark, "findings", [{"detail_id": 1, "vid": "w", "diagnose_result_comm": "a", "period": "p"}])
    tagged = diagnosis.diagnosis_fact(ex, lab, f, rules, family_column="family")
    counts = {r["family"]: r["count"] for r in tagged.groupBy("family").count().collect()}
    assert counts == {f"diagnose_{f}": 1 for f in ("blood_pressure", "bmi", "psa", "recorded", "combination")}
    assert diagnosis.diagnosis_fact(ex, lab, f, rules).count() == sum(counts.values())


def test_numeric_option_changes_text_order_cases(spark, rules):
    df = exam(spark, {"v": ("95", "80")}).unionByName(exam(spark, {"v": ("150", "-")}))
    assert labels(diagnosis.diagnose_blood_pressure(df, rules)) == {"v": "血压正常"}
    assert labels(diagnosis.diagnose_blood_pressure(df, rules, numeric=True)) == {"v": "单纯收缩期高血压"}
    psa = psa_lab(spark, "n3", "10.0", "0.3")
    assert diagnosis.diagnose_psa(psa, rules).count() == 0
    assert diagnosis.diagnose_psa(psa, rules, numeric=True).count() == 1


def test_bmi_gap_free_option(spark, rules):
    cases = {"gap1": ("69.2", "170"), "gap2": ("80.8", "170"), "zero": ("60", "0"), "std": ("65", "170")}
    out = labels(diagnosis.diagnose_bmi(exam(spark, cases, "体重", "身高"), rules, gap_free=True))
    # 69.2 / 1.7^2 = 23.94 and 80.8 / 1.7^2 = 27.96 fall below the next band's start
    assert out == {"gap1": "标准身型", "gap2": "超重", "std": "标准身型"}


def test_ladder_is_a_parameter(spark, rules):
    from pyspark.sql import functions as F

    def two_labels(s, d):
        return F.when((s >= 130) | (d >= 80), "高血压").otherwise("血压正常")

    out = labels(diagnosis.diagnose_blood_pressure(exam(spark, {"a": ("135", "70"), "b": ("120", "70")}), rules, ladder=two_labels))
    assert out == {"a": "高血压", "b": "血压正常"}
