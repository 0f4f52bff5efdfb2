"""Phrase mining and source divergence against plain counts, on made-up rows."""

import random
import re
from collections import Counter, defaultdict

import pytest

from checkup_analytics.llm import collocations, divergence

DOCUMENTS = "doc_id long, text string, lang string, source string, extra string"
rng = random.Random(3)
WORDS = "new york the city of Paris old town é 　x A1 b-c".split(" ") + ["tab\tbed", "end. of", "line\nbreak", "one, two"]


def prose(n):
    return " ".join(rng.choices(WORDS, range(len(WORDS), 0, -1), k=n))


ROWS = [
    (i, prose(rng.randint(1, 60)), rng.choice(["en", "en", "en", "fr", None]), rng.choice(["a", "b", "c", "Z", "", None]), "x") for i in range(160)
]
# Odd rows: NULL and empty texts, white space only, repeated rows, sources without terms, a long text.
ROWS += [(500, None, "en", "a", None), (None, "", None, "only empty", "y"), (501, " \t\n", "xx", "p", "y"), (502, "1 2", "xx", "q", "y"), *ROWS[:5], (503, prose(9000), "en", "b", "x")]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame(ROWS, DOCUMENTS).repartition(3)


def plain_collocations(rows, min_count, top):
    counts, totals = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts[lang].update(tuple(words[i:i + k]) for k in (1, 2, 3, 4) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        found = []
        for p, a in candidates.items():
            if any(len(q) > len(p) and 100 * b >= 80 * a and any(q[i:i + len(p)] == p for i in range(len(q))) for q, b in candidates.items()):
                continue
            score, _, l, r = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, i, p.decode(), -a, l, r, totals[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(found)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize(("entries", "burst"), [(10**6, 4096), (60, 2)])
def test_collocations_equal_plain_counts(documents, monkeypatch, entries, burst):
    # Tries that spill and burst all the time must give the same counts.
    monkeypatch.setattr(collocations, "ENTRIES_IN_MEMORY", entries)
    monkeypatch.setattr(collocations, "BURST_SIZE", burst)
    monkeypatch.setattr(collocations, "WORDS_AT_A_TIME", entries)
    trie = collocations.PhraseTrie(3)
    runs = []
    for word in (b"a b c a b d a b c", b"a", b"b c"):
        trie.add(word.split())
        runs.append(trie.spill(3))
    sums = Counter()
    for run in [*runs, trie.spill()]:
        assert run["phrase"].to_pylist() == sorted(run["phrase"].to_pylist())
        for phrase, n in zip(run["phrase"].to_pylist(), run["n"].to_pylist()):
            sums[phrase] += n
    assert sums == {"a b": 3, "b c": 3, "c a": 1, "b d": 1, "d a": 1, "a b c": 2, "b c a": 1, "c a b": 1, "a b d": 1, "b d a": 1, "d a b": 1}
    out = collocations.collocations(documents, min_count=5, top=40)
    assert sorted(map(tuple, out.collect())) == plain_collocations(ROWS, 5, 40)


def plain_divergence(rows, top):
    counts, seen = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, _ in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        counts[lang or "", source or ""].update(terms)
        seen[lang or ""].update(set(terms))
    out = []
    for lang, docs in seen.items():
        kept = [t for t in docs if docs[t] >= 3]

        def shares(c):
            total = sum(c[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (c[t] + 1) // total for t in kept}

        groups = {s: c for (x, s), c in counts.items() if x == lang}
        p = {s: shares(c) for s, c in groups.items()}
        whole = shares(sum(groups.values(), Counter()))
        for s in groups:
            pairs = [(-sum((p[s][t] - p[o][t]) ** 2 // p[o][t] for t in kept), o) for o in groups if o != s]
            terms = [(-((p[s][t] - whole[t]) ** 2 // whole[t]), t) for t in kept if groups[s][t] and p[s][t] > whole[t]]
            out += [(lang, s, "pair", o, -v, i) for i, (v, o) in enumerate(sorted(pairs), 1)]
            out += [(lang, s, "term", t, -v, i) for i, (v, t) in enumerate(sorted(terms)[:top], 1)]
    return sorted(out)


def test_divergence_equals_plain_sums(documents):
    for blocks in ({}, {"sources_per_block": 2, "terms_per_block": 3}):
        out = divergence.source_divergence(documents, top_terms=4, **blocks)
        assert sorted(map(tuple, out.collect())) == plain_divergence(ROWS, 4)


def test_empty_tables_give_no_rows(spark):
    nothing = spark.createDataFrame([], DOCUMENTS)
    assert collocations.collocations(nothing).count() == 0
    assert divergence.source_divergence(nothing).count() == 0
