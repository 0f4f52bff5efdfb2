"""Finding splits, matches and counts on hand-built summaries (made up for the tests)."""

import itertools
from collections import Counter

import duckdb

from builders import table
from checkup_analytics.operators import findings


def summaries(spark, texts):
    return table(spark, "findings", [{"detail_id": i, "vid": v, "cid": "C", "diagnose_result_comm": t, "period": "p"}
                                     for i, (v, t) in enumerate(texts)])


def taxonomy(spark, rows):
    return table(spark, "diagnose_classify", rows)


def test_classify_tokens(spark):
    tax = taxonomy(spark, [{"diagnose": "a", "diagnose_comm": "A", "first_level_classify": "k", "severity": 1},
                           {"diagnose": "a", "diagnose_comm": "A2", "first_level_classify": "k", "severity": 1}])
    out = findings.classify_findings(summaries(spark, [("v", "a, b，,"), ("w", ""), ("x", None)]), tax).collect()
    got = Counter((r["vid"], r["sub_diagnose_result_comm"], r["diagnose_result_comm_comm"]) for r in out)
    assert got == Counter({("v", "a", "A"): 1, ("v", "a", "A2"): 1, ("v", " b", None): 1, ("v", "", None): 2, ("w", "", None): 1})


def test_cohort_matrix(spark):
    tax = taxonomy(spark, [{"diagnose": "b0", "diagnose_comm": "b0", "first_level_classify": "BI-RADS评分", "severity": 0},
                           {"diagnose": "b4", "diagnose_comm": "b4", "first_level_classify": "BI-RADS评分", "severity": 4},
                           {"diagnose": "o", "diagnose_comm": "o", "first_level_classify": "other", "severity": 1}])
    classified = findings.classify_findings(summaries(spark, [("v", "b0,b4"), ("w", "o"), ("z", "b0")]), tax)
    cohort = spark.createDataFrame([("v",), ("v",), ("w",), ("none",)], "vid string")
    out = {r["vid"]: tuple(r)[1:] for r in findings.cohort_matrix(classified, cohort).collect()}
    assert out == {"v": (1, 0, 1, 0), "w": (0, 0, 0, 0)}


def test_watchlist(spark):
    df = summaries(spark, [("v", "c,a,x"), ("w", "y"), ("n", None)])
    plain = {r["vid"]: r["matched"] for r in findings.watchlist_matches(df, ["a", "b", "c"]).collect()}
    seeded = {r["vid"]: r["matched"] for r in findings.watchlist_matches(df, ["a", "b", "c"], "0").collect()}
    assert plain == {"v": "a,c", "w": "", "n": ""}
    assert seeded == {"v": "0,a,c", "w": "0", "n": "0"}


def brute_force_sets(visits, k):
    counts = Counter()
    for terms in visits.values():
        for combo in itertools.combinations(sorted(terms), k):
            counts[",".join(combo)] += 1
    return counts


def test_cooccurrence_brute_force(spark):
    texts = [("v", "a,b,c,d,e"), ("w", " a ,b，c"), ("w", "c,,z"), ("x", "a"), ("y", None)]
    df = summaries(spark, texts)
    visits = {}
    for v, t in texts:
        visits.setdefault(v, set()).update(x.strip() for x in (t or "").replace("，", ",").split(",") if x.strip())
    for k in (1, 2, 3):
        got = {r["combination"]: r["n_visits"] for r in findings.finding_cooccurrence(df, k).collect()}
        assert got == dict(brute_force_sets(visits, k))
    # v has C(5,3) = 10 sets, w has C(4,3) = 4, and they share a,b,c
    assert findings.finding_cooccurrence(df, 3).filter("n_visits = 1").count() == 10 + 4 - 2


def apriori(visits, min_count):
    """Exact frequent itemsets by level-wise search."""
    result, level = {}, {frozenset([t]) for ts in visits for t in ts}
    size = 1
    while level:
        counts = {s: sum(1 for ts in visits if s <= ts) for s in level}
        frequent = {s for s, c in counts.items() if c >= min_count}
        result.update({s: counts[s] for s in frequent})
        size += 1
        level = {a | b for a in frequent for b in frequent if len(a | b) == size}
    return {",".join(sorted(s)): (len(s), c) for s, c in result.items()}


def test_frequent_sets_match_apriori(spark, sf001):
    df = spark.read.parquet(f"{sf001}/findings.parquet")
    rows = duckdb.sql(f"SELECT vid, diagnose_result_comm FROM '{sf001}/findings.parquet'").fetchall()
    visits = {}
    for v, t in rows:
        visits.setdefault(v, set()).update(x.strip(" \t\r\n") for x in (t or "").replace("，", ",").split(",") if x.strip(" \t\r\n"))
    expected = apriori([frozenset(s) for s in visits.values() if s], 20)
    got = {r["itemset"]: (r["size"], r["n_visits"]) for r in findings.frequent_finding_sets(df, 20).collect()}
    assert got == expected
    assert any(size > 1 for size, _ in got.values())


def test_unclassified(spark):
    tax = taxonomy(spark, [{"diagnose": "a", "diagnose_comm": "a", "first_level_classify": "k"}])
    out = {r["token"]: (r["n_rows"], r["n_visits"]) for r in findings.unclassified_tokens(summaries(spark, [("v", "a,b,b"), ("w", "b, a")]), tax).collect()}
    assert out == {"b": (3, 2), " a": (1, 1)}
