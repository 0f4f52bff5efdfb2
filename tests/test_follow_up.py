"""Follow-up of customers, suggestions and links against plain versions, on made-up rows."""

import random
from itertools import combinations

import pytest
from builders import table

from checkup_analytics.operators import follow_up, record_linkage, suggestions
from checkup_analytics.streaming import queries as streams
from checkup_analytics.streaming.sources import table_stream

rng = random.Random(5)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_suggestions_equal_a_comparison_with_every_entry(spark):
    letters = "abcＡＢ白细胞 -1"
    names = ["WBC ", "ｗｂｃ", "--", "", "白细胞计数", *("".join(rng.choices(letters, k=rng.randint(1, 12))) for _ in range(150))]
    entries = [("wbc", "white"), ("wbc", "blood"), ("白细胞", "白细胞计数"), *(("".join(rng.choices(letters, k=rng.randint(1, 9))), f"item {i % 20} ab") for i in range(60))]

    def similarity(a, b):
        a, b = set(suggestions.pieces_of(a)), set(suggestions.pieces_of(b))
        return len(a & b) / len(a | b) if a | b else 0

    asked, known = spark.createDataFrame([(n, 1) for n in set(names)], "item_name string, n_rows long"), spark.createDataFrame(entries, "code string, code_comm string")
    for least in (0.3, 0.6, 1.0):
        expected = []
        for n in set(names):
            less, best = min((-max(similarity(n, a), similarity(n, b)), b) for a, b in entries)
            expected.append((n, 1, *((best, -less) if -less >= least else (None, None))))
        assert rows(suggestions.suggest_items(asked, known, least)) == sorted(expected, key=str)
    assert suggestions.pieces_of("Ab-ｃ") == ["  a", "  c", " ab", " c ", "ab "]
    with pytest.raises(ValueError):
        suggestions.suggest_items(asked, known, 0)


def test_the_last_pressure_before_a_result(spark):
    def pressure(vid, time, high, low, cid="c"):
        base = {"cid": cid, "vid": vid, "period": "p", "create_time": time}
        return [{**base, "item_name_comm": "收缩压", "results": high}, {**base, "item_name_comm": "舒张压", "results": low}]

    exam = table(spark, "exam_results", [
        *pressure("a", "2018-01-01 08:00:00", "120", "80"), *pressure("b", "2018-01-03 08:00:00", "130", "85"),
        *pressure("b2", "2018-01-03 08:00:00", "130", "90"), *pressure("n", "2018-01-04 08:00:00", "n/a", "80"), *pressure("d", "2018-01-01 08:00:00", "99", "60", "d"),
    ])
    times = {1: "2018-01-01 08:00:00", 2: "2018-01-01 08:00:01", 3: "2018-01-03 08:00:00", 4: "2018-01-03 09:00:00", 5: "2018-02-01 00:00:00"}
    lab = [{"id": i, "cid": "c", "vid": "x", "create_time": t, "clean_status": "0", "results_discrete": "2"} for i, t in times.items()]
    lab += [lab[0], {**lab[0], "id": 6, "results_discrete": "0"}, {**lab[4], "id": 7, "cid": "e"}]
    out = {r["id"]: (r["systolic"], r["diastolic"]) for r in follow_up.nearest_prior_pressure(table(spark, "lab_results", lab), exam).collect()}
    assert out == {1: (None, None), 2: (120, 80), 3: (120, 80), 4: (130, 90), 5: (130, 90), 7: (None, None)}


def test_sequences_equal_all_subsequences(spark):
    bookings, found, customers = [], [], {}
    for c in range(40):
        for v in range(rng.randint(1, 5)):
            names = rng.sample("ABCD", rng.randint(0, 3))
            bookings.append({"cid": f"c{c}", "vid": f"{c}-{v}", "yysj": f"2018-0{v + 1}-01 08:00:00"})
            found += [(f"{c}-{v}", n) for n in names]
            customers.setdefault(c, []).append(names)
    counts = {}
    for visits in customers.values():
        own = set()
        for k in range(2, 6):
            for chosen in combinations(visits, k):
                grown = [()]
                for names in chosen:
                    grown = [g + (n,) for g in grown for n in names]
                own |= set(grown)
        for s in own:
            counts[s] = counts.get(s, 0) + 1
    diagnoses = spark.createDataFrame(found + found[:9], "vid string, diagnose_name string")
    out = follow_up.diagnosis_sequences(table(spark, "bookings", bookings), diagnoses, min_customers=3, min_percent=10)
    assert {tuple(r["sequence"]): r["n_customers"] for r in out.collect()} == {s: n for s, n in counts.items() if n >= 4}


def test_free_share_counts_customers_only_while_followed(spark):
    # p is diagnosed after 31 days, q never in 59 days, r at the first visit, s has a single visit.
    visits = [("p", "p1", "01"), ("p", "p2", "02"), ("q", "q1", "01"), ("q", "q2", "03"), ("r", "r1", "01"), ("r", "r2", "03"), ("s", "s1", "01")]
    bookings = table(spark, "bookings", [{"cid": c, "vid": v, "yysj": f"2018-{m}-01 08:00:00"} for c, v, m in visits])
    diagnoses = spark.createDataFrame([("p2", "x"), ("r1", "x"), ("r2", "x")], "vid string, diagnose_name string")
    assert rows(follow_up.time_to_diagnosis(bookings, diagnoses)) == [("x", 31, 2, 1, 0.5)]


def test_records_of_one_person_are_linked_without_known_pairs(spark):
    # Made-up customers; every fifth record of the second set has a wrong name, every fourth no birth date.
    def person(i):
        return {
            "cid": f"a{i}", "name": f"n{i % 280}", "sex": "男女"[i % 2], "birth": str(19500101 + i * 37 % 250), "company": f"d{i % 9}",
            "job": f"j{rng.randint(0, 6)}", "industry": f"g{rng.randint(0, 6)}",
        }

    first = [person(i) for i in range(300)]
    second = [{**p, "cid": f"b{i}", "name": "?" if i % 5 == 0 else p["name"], "birth": None if i % 4 == 1 else p["birth"]} for i, p in enumerate(first)]
    schema = "cid string, " + ", ".join(f"{f} string" for f in record_linkage.FIELDS)
    a, b = (spark.createDataFrame([tuple(r[c] for c in ("cid", *record_linkage.FIELDS)) for r in x], schema) for x in (first, second))
    model = record_linkage.learn_links(a, b)
    weights = model.weights()
    assert weights["name"][0] > weights["job"][0] > weights["sex"][0] > 0 > weights["birth"][1]
    assert 0.6 < model.same["name"] < 0.95
    links = [(r["cid_a"][1:], r["cid_b"][1:]) for r in record_linkage.probable_links(a, b).collect()]
    true = sum(x == y for x, y in links)
    assert true >= 0.9 * len(links) and true >= 0.9 * len(first)
    assert record_linkage.probable_links(a.limit(0), b).count() == 0


def test_overdue_visits_are_reported_after_their_deadline_only(spark, tmp_path):
    folders = streams.StreamFolders(str(tmp_path / "out"))

    def arrive(n, bookings, readings):
        table(spark, "bookings", [{"vid": v, "yysj": t} for v, t in bookings]).coalesce(1).write.parquet(str(tmp_path / f"in/bookings/{n}"))
        table(spark, "raw_results", [{"vid": v, "op_datetime": t} for v, t in readings]).coalesce(1).write.parquet(str(tmp_path / f"in/raw/{n}"))

    def run(complete):
        sources = [table_stream(spark, str(tmp_path / "in" / name), kind, pattern="*/*.parquet") for name, kind in (("bookings", "bookings"), ("raw", "raw_results"))]
        return rows(streams.overdue_results_stream(spark, *sources, folders, max_delay="1 day", complete=complete))

    day = "2018-05-0{} 08:00:00".format
    arrive(1, [("late", day(1)), ("in time", day(1)), ("open", day(4)), ("late", day(1)), ("junk", "2018-05-01"), ("none", None)], [("in time", "2018-05-01 12:00:00"), ("late", "2018-05-01 12:00:01"), ("x", day(4))])
    assert run(False) == [("late", day(1), "2018-05-01 12:00:00")]
    # Goes on where it stopped: a reading of the second run answers a booking of the first.
    arrive(2, [("new", day(4)), ("open", day(5))], [("open", "2018-05-04 09:00:00")])
    expected = [("late", day(1), "2018-05-01 12:00:00"), ("new", day(4), "2018-05-04 12:00:00"), ("open", day(5), "2018-05-05 12:00:00")]
    assert run(True) == expected
    assert run(True) == expected


def test_sequences_of_a_customer_are_kept_as_numbers(spark, tmp_path, monkeypatch):
    # made-up visits; text and arrays would make the rows that one task adds up many times larger
    monkeypatch.setattr(follow_up, "fresh_location", lambda *_: str(tmp_path / "mined"))
    bookings = spark.createDataFrame([("c", "v2", "2018-02-01"), ("c", "v1", "2018-01-01")], "cid string, vid string, yysj string")
    diagnoses = spark.createDataFrame([("v1", "a"), ("v2", "b")], "vid string, diagnose_name string")
    found = follow_up.diagnosis_sequences(bookings, diagnoses, min_customers=1).collect()
    assert [tuple(r) for r in found] == [(["a", "b"], 1)]
    kept = spark.read.parquet(f"{tmp_path}/mined/length=2/all")
    assert dict(kept.dtypes) == {"cid": "string", "start": "bigint", "name": "bigint", "visit": "int"}
