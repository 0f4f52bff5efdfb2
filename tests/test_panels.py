"""Panel reductions on hand-built lab rows (made up for the tests)."""

import itertools

from checkup_analytics.functions.rules import HBV_FLAGGED_MASKS, HBV_MARKER_WEIGHTS, IGM_ITEMS
from checkup_analytics.operators import panels
from checkup_analytics.sources.tables import SCHEMAS

LAB_COLS = [f.split()[0] for f in SCHEMAS["lab_results"].split(", ")]


def lab_rows(spark, rows):
    """rows: dicts of the columns that matter; the rest are NULL or defaults."""
    defaults = {"id": 1, "cid": "C1", "clean_status": "0", "is_special": 1, "system": "S", "period": "2018-01-02",
                "book_time": "2018-01-02 08:00:00", "create_time": "2018-01-02 10:00:00", "item_id": "I", "item_name": "n"}
    full = [tuple({**defaults, **r}.get(c) for c in LAB_COLS) for r in rows]
    return spark.createDataFrame(full, SCHEMAS["lab_results"])


def test_all_32_masks(spark):
    names = list(HBV_MARKER_WEIGHTS)
    rows = []
    for mask in range(32):
        for name in names:
            positive = mask & HBV_MARKER_WEIGHTS[name]
            rows.append({"vid": f"V{mask:02d}", "classify": "乙肝", "items_name_comm": name,
                         "results_discrete": "2" if positive else "0"})
    out = {r["vid"]: r["eval_result"] for r in panels.hepatitis_b_panel(lab_rows(spark, rows)).collect()}
    assert out == {f"V{m:02d}": int(m in HBV_FLAGGED_MASKS) for m in range(32)}


def test_padding_codes_status_and_repeats(spark):
    rows = [
        {"vid": "tab", "classify": "乙肝", "items_name_comm": "\t乙肝表面抗原", "results_discrete": "2"},
        {"vid": "space2", "classify": "乙肝", "items_name_comm": "乙肝表面抗原", "results_discrete": " 2"},
        {"vid": "ideo", "classify": "乙肝", "items_name_comm": "　乙肝表面抗原", "results_discrete": "2"},
        {"vid": "unclean", "classify": "乙肝", "items_name_comm": "乙肝表面抗原", "results_discrete": "2", "clean_status": "1"},
        # mask 8 flags, mask 9 does not: the pattern table is not monotone
        {"vid": "rep", "classify": "乙肝", "items_name_comm": "乙肝表面抗体", "results_discrete": "2"},
        {"vid": "rep", "classify": "乙肝", "items_name_comm": "乙肝表面抗体", "results_discrete": "2"},
    ]
    out = {r["vid"]: r["eval_result"] for r in panels.hepatitis_b_panel(lab_rows(spark, rows)).collect()}
    assert out == {"tab": 1, "space2": 0, "ideo": 0, "rep": 1}


def test_igm_each_name_and_null_class(spark):
    rows = [{"vid": f"V{i}", "classify": "c", "items_name_comm": n, "results_discrete": "2"} for i, n in enumerate(IGM_ITEMS)]
    rows.append({"vid": "nullclass", "classify": None, "items_name_comm": IGM_ITEMS[0], "results_discrete": "2"})
    rows.append({"vid": "other", "classify": "c", "items_name_comm": "ALT", "results_discrete": "2"})
    out = {r["vid"]: r["eval_result"] for r in panels.igm_panel(lab_rows(spark, rows)).collect()}
    assert out == {**{f"V{i}": 1 for i in range(9)}, "other": 0}


def test_rollup_counts_rubella_and_matches_union(spark):
    rows = [
        {"vid": "rub", "classify": "rubella", "items_name_comm": "风疹病毒抗体IgM测定", "results_discrete": "2"},
        {"vid": "neg", "classify": "乙肝", "items_name_comm": "乙肝表面抗体", "results_discrete": "0"},
        {"vid": "both", "classify": "乙肝", "items_name_comm": "乙肝核心抗体", "results_discrete": "2"},
        {"vid": "both", "classify": "hcv", "items_name_comm": "丙肝病毒抗体IgM", "results_discrete": "0"},
    ]
    lab = lab_rows(spark, rows)
    fused = sorted(map(tuple, panels.hepatitis_rollup_from_lab(lab).collect()))
    union = panels.hepatitis_b_panel(lab).unionByName(panels.igm_panel(lab))
    assert fused == sorted(map(tuple, panels.hepatitis_rollup(union).collect()))
    assert {r[0]: r[-1] for r in fused} == {"rub": 1, "neg": 0, "both": 1}


def test_screen_keeps_groups_without_markers(spark):
    rows = [{"vid": "V", "classify": "liver", "items_name_comm": "ALT", "results_discrete": "2", "is_special": 0}]
    out = panels.panel_screen_by_class(lab_rows(spark, rows)).collect()
    assert [tuple(r) for r in out] == [("V", "S", "liver", 0)]
    assert panels.panel_screen_by_class(lab_rows(spark, rows), special_only=True).count() == 0


def test_routine_flags_both_directions(spark):
    rows = []
    for vid, codes in {"a": ["0", "2"], "b": ["-2"], "c": ["2", "3"], "d": [" 2", "1", None]}.items():
        rows += [{"vid": vid, "classify": "liver", "is_special": 0, "results_discrete": c} for c in codes]
    out = {r["vid"]: r["result"] for r in panels.routine_abnormal_flags(lab_rows(spark, rows)).collect()}
    assert out == {"a": 1, "b": 1, "c": 1, "d": 0}


def test_results_do_not_depend_on_partitioning(spark):
    names = list(HBV_MARKER_WEIGHTS)
    rows = [{"vid": f"V{m}", "classify": "乙肝", "items_name_comm": n, "results_discrete": "2" if m & HBV_MARKER_WEIGHTS[n] else "0"}
            for m, n in itertools.product(range(32), names)]
    lab = lab_rows(spark, rows)
    a = sorted(map(tuple, panels.hepatitis_b_panel(lab).collect()))
    b = sorted(map(tuple, panels.hepatitis_b_panel(lab.repartition(7).union(lab.limit(50))).collect()))
    assert a == b
