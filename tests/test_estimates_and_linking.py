"""Estimates, samples and identity linking against exact answers computed here."""

import bisect
import math
from collections import Counter

import duckdb

from builders import table
from checkup_analytics.operators import linking
from checkup_analytics.plans import jobs


def test_percentiles_within_rank_error(spark, sf001):
    got = {r["items_name_comm"]: r for r in jobs.approx_reading_percentiles(spark, sf001).collect()}
    rows = duckdb.sql(
        "SELECT items_name_comm, TRY_CAST(trim(results, chr(9) || chr(10) || chr(13) || ' ') AS DOUBLE) v "
        f"FROM '{sf001}/lab_results.parquet' WHERE items_name_comm IS NOT NULL AND "
        "regexp_full_match(regexp_replace(results, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g'), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')"
    ).fetchall()
    values = {}
    for name, v in rows:
        values.setdefault(name, []).append(v)
    assert set(got) == set(values)
    for name, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[name]["n_values"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            lo, hi = bisect.bisect_left(vs, got[name][col]), bisect.bisect_right(vs, got[name][col])
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_top_terms_bounds(spark, sf001):
    got = {r["token"]: r["approx_count"] for r in jobs.approx_top_findings(spark, sf001).collect()}
    rows = duckdb.sql(f"SELECT diagnose_result_comm FROM '{sf001}/findings.parquet'").fetchall()
    counts = Counter()
    for (t,) in rows:
        for x in (t or "").replace("，", ",").split(","):
            x = x.strip("".join(chr(c) for c in range(33)))
            if x:
                counts[x] += 1
    total = sum(counts.values())
    assert {t for t, c in counts.items() if c >= 0.01 * total} <= set(got)
    assert all(counts[t] >= 0.009 * total and abs(got[t] - counts[t]) <= 0.001 * total for t in got)


def test_audit_sample(spark, sf001):
    a = jobs.audit_sample_by_month(spark, sf001, fraction=0.2, seed=3)
    b = jobs.audit_sample_by_month(spark, sf001, fraction=0.2, seed=3)
    rows_a, rows_b = sorted(map(tuple, a.collect())), sorted(map(tuple, b.collect()))
    assert rows_a == rows_b and len(set(rows_a)) == len(rows_a)
    visits = duckdb.sql(
        f"SELECT DISTINCT substr(period, 1, 4) || substr(period, 6, 2), vid FROM '{sf001}/lab_results.parquet'"
    ).fetchall()
    assert set(rows_a) <= set(visits)
    per_month = Counter(m for m, _ in visits)
    chosen = Counter(m for m, _ in rows_a)
    for m, n in per_month.items():
        assert abs(chosen[m] - 0.2 * n) <= 4 * math.sqrt(0.2 * n) + 2
    other = sorted(map(tuple, jobs.audit_sample_by_month(spark, sf001, fraction=0.2, seed=4).collect()))
    assert other != rows_a


def test_distinct_customers_within_five_percent(spark, sf001):
    approx = {r["diagnose_name"]: r["approx_customers"] for r in jobs.approx_distinct_customers_by_diagnosis(spark, sf001).collect()}
    from checkup_analytics.sources.tables import Tables
    from pyspark.sql import functions as F

    t = Tables(spark, sf001)
    links = t.bookings.select("vid", "cid").distinct()
    exact = {r[0]: r[1] for r in jobs.diagnosis_rows(t).select("vid", "diagnose_name").distinct().join(links, "vid")
             .groupBy("diagnose_name").agg(F.countDistinct("cid")).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def union_find(pairs, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comp = {n: find(n) for n in nodes}
    sizes = Counter(comp.values())
    return {n: (c, sizes[c]) for n, c in comp.items()}


def test_linking_chain(spark):
    # made-up customer ids and id-card numbers
    rows = [("c1", "X"), ("c2", "X"), ("c2", "Y"), ("c3", "Y"), ("c4", None), ("c5", ""), ("c6", ""), ("c0", "Z"), ("c9", "Z")]
    b = table(spark, "bookings", [{"vid": f"v{i}", "cid": c, "bz_sfzhm": k, "status": "s", "yydjsj": "t"} for i, (c, k) in enumerate(rows)])
    out = {r["cid"]: (r["person_id"], r["component_size"]) for r in linking.connected_customers(b).collect()}
    assert out == {"c1": ("c1", 3), "c2": ("c1", 3), "c3": ("c1", 3), "c4": ("c4", 1), "c5": ("c5", 1), "c6": ("c6", 1),
                   "c0": ("c0", 2), "c9": ("c0", 2)}


def test_linking_matches_union_find(spark, sf001):
    rows = duckdb.sql(f"SELECT cid, bz_sfzhm FROM '{sf001}/bookings.parquet'").fetchall()
    nodes = {c for c, _ in rows}
    by_card = {}
    for c, k in rows:
        if k:
            by_card.setdefault(k, []).append(c)
    pairs = [(cs[0], c) for cs in by_card.values() for c in cs[1:]]
    expected = union_find(pairs, nodes)
    got = {r["cid"]: (r["person_id"], r["component_size"]) for r in jobs.customer_identity_linking(spark, sf001).collect()}
    assert got == expected


def test_linking_long_chain_settles_quickly(spark):
    # made-up chain: customer i shares card k(i) with customer i + 1
    n = 300
    rows = [{"vid": f"v{i}a", "cid": f"c{i:04d}", "bz_sfzhm": f"k{i}", "status": "s", "yydjsj": "t"} for i in range(n)]
    rows += [{"vid": f"v{i}b", "cid": f"c{i + 1:04d}", "bz_sfzhm": f"k{i}", "status": "s", "yydjsj": "t"} for i in range(n - 1)]
    b = table(spark, "bookings", rows)
    out = linking.connected_customers(b).collect()
    assert len(out) == n and {(r["person_id"], r["component_size"]) for r in out} == {("c0000", n)}
