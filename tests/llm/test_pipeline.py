"""The corpus pipeline from documents to token sequences, on made-up rows."""

import random

from tokenizers import Tokenizer

import corpus_pipeline
from checkup_analytics.llm import boilerplate, packing

rng = random.Random(2)
WORDS = ["".join(rng.choices("aeioulnrst", k=rng.randint(2, 8))) for _ in range(300)]
NOTICE = "this notice stands below the texts of all sites"


def prose(n):
    return " ".join(rng.choices(WORDS, k=n))


def run(spark, folder, rows):
    # Extra columns may be called as the stages call theirs.
    schema = "doc_id long, text string, lang string, source string, n_chars long, _row string, record string, removed_lines string"
    spark.createDataFrame([(*r, len(r[1] or ""), "a", "b", "c") for r in rows], schema).write.parquet(f"{folder}/documents.parquet")
    return corpus_pipeline.run(spark, str(folder))


def test_documents_become_token_sequences(spark, tmp_path):
    texts = [f"{prose(40)}\n{NOTICE}" for _ in range(30)]
    rows = [(i, t, "xx", f"s{i % 6}") for i, t in enumerate(texts)] + [(100, texts[3], "xx", "s1"), (None, None, None, None), (101, "123", "xx", "s1")]
    out = run(spark, tmp_path / "labelled", rows).collect()
    sequences = {}
    for r in sorted(out, key=lambda r: (r["sequence_id"], r["offset"])):
        ids = sequences.setdefault(r["sequence_id"], [])
        assert len(ids) == r["offset"] and len(r["ids"]) == r["length"]
        ids += r["ids"]
    assert all(len(ids) <= packing.CAPACITY for ids in sequences.values())
    decoded = Tokenizer.from_file(packing.tokenizer_path()).decode([i for ids in sequences.values() for i in ids if i != packing.END_ID])
    assert decoded.count("notice") <= 3 and {r["doc_id"] for r in out} <= set(range(30))


def test_documents_without_labels_stay(spark, tmp_path):
    rows = [(i, prose(30), None, "s") for i in range(12)]
    assert {r["doc_id"] for r in run(spark, tmp_path / "unlabelled", rows).collect()} == set(range(12))


def test_boilerplate_is_cut_by_row_in_linear_time(spark):
    lines = [f"line number {i} of a very long notice" for i in range(100_000)]
    own = "a precious and unique line of text"
    rows = [(i, "\n".join([own + str(i), *lines]), f"s{i}", "x") for i in range(6)] + [(None, f"{lines[0]}\n{own}", "s7", "y"), (None, f"{own}\n{lines[0]}", "s8", "z")] + [(0, f"y\n{own}", "s1", "z")]
    out = boilerplate.without_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string, _id string")).collect()
    kept, shared = [line for r in out for line in r["text"].split("\n")], set(lines)
    # Each boilerplate line stays once, every other line as often as before.
    assert sum(line in shared for line in kept) == len(lines)
    assert kept.count(own) == 3 and kept.count("y") == 1 and all(own + str(i) in kept for i in range(6))
    assert {r["_id"] for r in out} == {"x", "y", "z"}
