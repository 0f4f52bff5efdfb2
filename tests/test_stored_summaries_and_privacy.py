"""Stored percentiles and profiles, daily intake, erasure and anonymous exports. All rows are made up for the tests."""

import random
import uuid

import pytest
from builders import table
from plan_text import plan_text

from checkup_analytics.operators import anonymity, cleaning
from checkup_analytics.plans import erasure, lab_intake, profile_history, quantile_store
from checkup_analytics.sources.tables import FACT_TABLES, Tables

rng = random.Random(11)


def fresh(name):
    return f"{name}_{uuid.uuid4().hex[:8]}"


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


# Percentiles


def test_percentiles_of_any_range_stay_within_their_rank_bound(spark):
    def readings(days, n):
        return [(f"2018-{m:02d}-{d:02d}", rng.choice(["a", "a", "b"]), round(rng.gauss(50, 20), rng.choice([0, 3]))) for m, d in days for _ in range(n)]

    store = fresh("store")
    first = readings([(1, 1), (1, 2), (2, 1)], 4000)
    later = readings([(1, 31), (3, 1)], 3000)
    odd = [{"period": "2018-01-01", "items_name_comm": "a", "results": r} for r in (None, "", "n/a", "１２")]
    odd += [{"period": "2018-01-01", "results": "1"}, {"period": "2018-02-01", "items_name_comm": "c", "results": " -1e2\t"}]

    def lab(values, more=()):
        return table(spark, "lab_results", [{"period": p, "items_name_comm": i, "results": str(v)} for p, i, v in values] + list(more))

    quantile_store.add_periods(lab(first, odd), store)
    before = ("2018-01-01", "2018-01-02")
    answered = rows(quantile_store.range_percentiles(spark, store, [before]))
    # Only the new periods are given, one of them in a month that is stored already.
    quantile_store.add_periods(lab(later), store)
    assert [r[:4] for r in rows(quantile_store.range_percentiles(spark, store, [before]))] == [r[:4] for r in answered]

    ranges = [before, ("2018-01-02", "2018-02-28"), ("2018-01-01", "2018-12-31"), ("2019-01-01", "2019-12-31")]
    found = {r[:3]: r[3:] for r in rows(quantile_store.range_percentiles(spark, store, ranges))}
    everything = [*first, *later, ("2018-02-01", "c", -100.0)]
    expected = {(a, b, item) for a, b in ranges for p, item, _ in everything if a <= p <= b}
    assert set(found) == expected
    for (a, b, item), (n, *quantiles) in found.items():
        values = [v for p, i, v in everything if i == item and a <= p <= b]
        assert n == len(values)
        for share, q in zip((0.05, 0.5, 0.95), quantiles):
            slack = max(1, 0.01 * n)
            assert q in values and sum(v < q for v in values) - slack <= share * n <= sum(v <= q for v in values) + slack


def test_a_given_period_is_replaced(spark):
    store = fresh("store")

    def lab(*values):
        return table(spark, "lab_results", [{"period": p, "items_name_comm": "a", "results": v} for p, v in values])

    quantile_store.add_periods(lab(("2018-01-01", "1"), ("2018-01-02", "5")), store)
    quantile_store.add_periods(lab(("2018-01-01", "2"), ("2018-01-01", "2"), ("2018-01-02", "9")), store, ["2018-01-01"])
    day = [("2018-01-01", "2018-01-01"), ("2018-01-02", "2018-01-02")]
    assert [(r[0], r[3], r[5]) for r in rows(quantile_store.range_percentiles(spark, store, day))] == [("2018-01-01", 2, 2.0), ("2018-01-02", 1, 5.0)]


# Profiles


def test_late_registrations_bring_back_merged_values(spark):
    def bookings(*registered):
        return table(spark, "bookings", [dict(zip(("cid", "yydjsj", "dwdm", "member_type"), r)) for r in registered])

    history = fresh("history")
    early = [("c", "1", "A", None), ("c", "2", "A", ""), ("c", "5", "B", "vip"), ("c", "5", "A", "gold"), ("c", "6", None, None), ("d", "3", "", None)]
    got = profile_history.add_registrations(bookings(*early, early[0]), history)
    assert rows(got) == [("c", "1", "5", "A", None), ("c", "5", None, "B", "vip"), ("d", "3", None, None, None)]
    late = bookings(("c", "15", "C", None))
    expected = [("c", "1", "15", "A", None), ("c", "15", "2", "C", None), ("c", "2", "5", "A", None), ("c", "5", None, "B", "vip"), ("d", "3", None, None, None)]
    for _ in range(2):
        assert rows(profile_history.add_registrations(late, history)) == expected
    assert rows(profile_history.add_registrations(bookings(), history)) == expected


# Intake


def test_intake_counts_each_reading_once_and_replaces_days(spark):
    codes = table(spark, "code_dict", [
        {"kind": "item", "code": "x", "code_comm": name, "clean_status": 0, "del_flag": 0} for name in ("X", "X2", "")
    ] + [{"kind": "item", "code": "blank", "code_comm": "", "clean_status": 0, "del_flag": 0}])
    dicts = cleaning.CleaningDictionaries.from_code_dict(codes)
    bookings = table(spark, "bookings", [{"vid": "v", "yysj": "t1"}, {"vid": "v", "yysj": "t2"}])

    def raw(*readings):
        return table(spark, "raw_results", [dict(zip(("vid", "field_comment", "field_results", "op_datetime"), r)) for r in readings])

    first, second = "2018-01-01 08:00:00", "2018-01-02 08:00:00"
    given = [("v", "x", "1", first), ("v", "x", "1", first), ("w", None, "", first), ("v", "blank", None, first), ("v", "new", "1", second)]
    loaded, bad = fresh("loaded"), fresh("bad")
    expected = [("2018-01-01", 4, 1, 2, 1), ("2018-01-02", 1, 0, 0, 1)]
    for _ in range(2):
        assert rows(lab_intake.take_in(raw(*given), bookings, dicts, loaded, bad)) == expected
        # Two bookings and three names of the item make six rows of one reading.
        assert spark.table(loaded).count() == 7
        assert rows(spark.table(bad).select("field_comment", "reasons")) == [("blank", ["no_reading", "unmapped_item"]), ("new", ["unmapped_item"])]
    mended = raw(("w", "x", "2", second), *given[:4])
    assert rows(lab_intake.take_in(mended, bookings, dicts, loaded, bad, ["2018-01-02"])) == [("2018-01-02", 1, 0, 1, 0)]
    assert spark.table(loaded).count() == 10 and spark.table(bad).count() == 1


# Erasure


def test_erasure_takes_all_ids_of_a_person_and_leaves_the_rest(spark, tmp_path):
    given = {name: [] for name in FACT_TABLES}
    given["bookings"] = [
        {"cid": "a", "vid": "1", "bz_sfzhm": "card"}, {"cid": "a", "vid": "1", "bz_sfzhm": "card"}, {"cid": "b", "vid": "2", "bz_sfzhm": "card"},
        {"cid": "c", "vid": "3", "bz_sfzhm": ""}, {"cid": None, "vid": "9"},
    ]
    given["lab_results"] = [{"cid": "c", "vid": "1"}, {"cid": "b", "vid": "4"}, {"cid": "unbooked", "vid": "5"}]
    given["findings"] = [{"cid": "c", "vid": "3"}, {"cid": "c", "vid": "3"}]
    given["cohort"] = [{"vid": v} for v in ("1", "4", "4", "3", "5", None)]
    for name, made in given.items():
        table(spark, name, made).write.parquet(f"{tmp_path}/given/{name}.parquet")

    requested = spark.createDataFrame([("a",), ("unbooked",), ("nobody",)], "cid string")
    counts = rows(erasure.erase_customers(Tables(spark, f"{tmp_path}/given"), requested, f"{tmp_path}/kept"))
    assert counts == [("bookings", 3, 2), ("cohort", 4, 2), ("exam_results", 0, 0), ("findings", 0, 2), ("lab_results", 2, 1), ("raw_results", 0, 0)]
    kept = Tables(spark, f"{tmp_path}/kept")
    assert rows(kept.bookings.select("cid", "vid")) == [("c", "3"), (None, "9")]
    assert rows(kept.cohort) == [("3",), (None,)]
    again = erasure.erase_customers(kept, requested, f"{tmp_path}/again")
    assert {r["n_removed"] for r in again.collect()} == {0}


def test_erasing_shuffles_no_table_unless_the_ids_are_too_many(spark, monkeypatch):
    ids, readings = spark.range(5).checkpoint(), spark.range(20)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for most, shuffled in ((5, False), (4, True)):
            monkeypatch.setattr(erasure, "BROADCAST_IDS", most)
            kept = readings.join(erasure._sent_whole(ids), "id", "left_anti")
            assert ("hashpartitioning" in plan_text(kept)) == shuffled
            assert kept.count() == 15
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


# Anonymous exports


@pytest.mark.parametrize("k", [1, 4, 10])
def test_groups_are_large_enough_apart_and_undividable(spark, k):
    visits = [(str(i), rng.choice(["男", "女", "女", None]), rng.choice([30, 31, rng.randint(20, 70)]), rng.randint(1, 12)) for i in range(300)]
    visits += [("x1", "other", 40, 1), ("x2", "other", 41, 1), ("x3", "other", 41, 2)]
    bookings = table(spark, "bookings", [
        {"vid": v, "cust_xb": sex, "cust_csrq": f"{2018 - age}-01-01", "yysj": f"2018-{month:02d}-10 08:00:00"} for v, sex, age, month in visits
    ] + [{"vid": "no age", "cust_xb": "男", "yysj": "2018-01-01 08:00:00"}])
    labels = spark.createDataFrame([(v, name) for v, *_ in visits[:100] for name in ("b", "a", f"only {v}")], "vid string, diagnose_name string")
    export = anonymity.anonymous_visits(bookings, labels, k).collect()
    shared = [v for v in visits if k < 4 or v[1] != "other"]
    assert len(export) == len(shared)
    assert sorted(r["diagnoses"] for r in export if r["diagnoses"]) == sorted(["a", "b", f"only {v}"] for v, *_ in visits[:100])

    groups = {tuple(r)[:5] for r in export}
    members = {}
    for g in groups:
        sex, low, high, start, end = g
        members[g] = [(age, f"2018{m:02d}") for _, s, age, m in shared if s == sex and low <= age <= high and start <= f"2018{m:02d}" <= end]
        assert len(members[g]) == sum(tuple(r)[:5] == g for r in export) >= k
        for axis, (least, most) in enumerate(((low, high), (start, end))):
            values = sorted(m[axis] for m in members[g])
            assert (values[0], values[-1]) == (least, most)
            assert not any(k <= sum(v <= cut for v in values) <= len(values) - k for cut in values)
    assert sum(map(len, members.values())) == len(shared)
