"""Finding secrets in text.

Three patterns find keys by their form: values assigned to secret-sounding
names, access keys and long hexadecimal strings. A fourth scan looks at other
values in credential contexts and reports those that would be hard to guess.
Their guess cost is that of the cheapest way to build them from common words,
dates, repeats, keyboard walks and characters tried by brute force, found by
dynamic programming over the value.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from math import inf, log2

import pyarrow as pa
from pyspark.sql import DataFrame

ASSIGN = re.compile(
    r"""(?:(?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII
)
# In their own order, which also orders spans with equal starts.
KINDS = ("assign", "access", "hex", "guess")
MIN_ASSIGNED = 8
# Whole runs only: what ends before the required length fails at any later start too.
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")

# Wider than ASSIGN in its names, separators and values. A name can be part of an identifier (DB_PASS, clientSecret,
# aws_secret_access_key) but not of another word (compass, author, secretary). What follows a name is read once,
# whether or not a value comes after it, so time follows the text's length.
CONTEXT = re.compile(
    r"""(?i:pass(?:word|wd|phrase|code)|(?<!com)(?<!by)(?<!sur)(?<!tres)(?<!over)(?<!under)pass|pwd|credential|secret|token|api[_ -]?key|private[_ -]?key|auth)"""
    r"""(?i:s|(?:access)?keys?)?(?:(?![A-Za-z])|(?<=[a-z])(?=[A-Z]))(?:[A-Za-z0-9_]|-(?=[A-Za-z0-9_]))*+"""
    r"""(?:["']?\s{0,3}(?:[:=]|=>|->|\bis\b)\s{0,3}["']?([^\s"'<>]{6,}))?""",
    re.ASCII,
)
# Values that take fewer guesses (as a power of two) are no secrets worth reporting.
MIN_GUESS_BITS = 30.0

# Words more common in passwords than in text, most frequent first.
PASSWORD_WORDS = (
    "password", "qwerty", "admin", "letmein", "welcome", "login", "secret", "master", "hello", "dragon", "monkey",
    "football", "baseball", "sunshine", "princess", "shadow", "superman", "iloveyou", "trustno", "flower", "summer",
    "winter", "spring", "autumn", "changeme", "default", "guest", "root", "user", "test", "example", "pass", "word",
)
# All other words come from this tokenizer's vocabulary, which lists frequent ones first.
VOCABULARY_FILE = "byte_bpe_50k.json"
WORD_START = "Ġ"
SHORTEST_WORD = 3
# A word, and a repeat or keyboard walk that starts within a run, begin at most this many letters back.
LONGEST_WORD = 20
LOOKS_LIKE = str.maketrans("04@31!$57", "oaaeiisst")
KEYBOARD = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm", "abcdefghijklmnopqrstuvwxyz")
NEXT_KEYS = {pair for row in KEYBOARD for line in (row, row[::-1]) for pair in zip(line, line[1:])}
DATE = re.compile(r"(?:19|20)\d\d[-/.]?(?:0[1-9]|1[0-2])[-/.]?(?:0[1-9]|[12]\d|3[01])|(?:0[1-9]|[12]\d|3[01])[-/.]?(?:0[1-9]|1[0-2])[-/.]?(?:19|20)\d\d|(?:19|20)\d\d")
DATE_LENGTHS = (4, 8, 9, 10)
SHORTEST_RUN = 3
# Where on the keyboard a walk starts, and in which direction it goes.
WALK_BITS = log2(2 * sum(map(len, KEYBOARD)))
# Bits for the choice of what comes next.
SEGMENT_BITS = 2.0


def _brute_force_bits(letter: str) -> float:
    """Bits of one letter among all of its kind."""
    if letter.isdigit():
        return log2(10)
    if letter.isascii() and letter.isalpha():
        return log2(26)
    return log2(33) if letter.isascii() else log2(1000)


@lru_cache(maxsize=4)
def word_bits(vocabulary: str = "") -> dict[str, float]:
    """log2 of the guesses that each word needs, by its rank.

    vocabulary is the path of a byte-level tokenizer file, by default
    byte_bpe_50k.json in $TOKENIZER_DIR.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    with open(path, encoding="utf-8") as file:
        ids = json.load(file)["model"]["vocab"]
    tokens = (t[1:].lower() for t in sorted(ids, key=ids.get) if t.startswith(WORD_START))
    words = (w for w in tokens if SHORTEST_WORD <= len(w) <= LONGEST_WORD and w.isascii() and w.isalpha())
    return {word: log2(2 + rank) for rank, word in enumerate(dict.fromkeys((*PASSWORD_WORDS, *words)))}


def guess_bits(value: str, words: dict[str, float]) -> float:
    """log2 of the guesses that the cheapest segmentation of value needs.

    words has the bits of each known word. Time and memory follow the value's
    length.
    """
    lower = value.lower() if len(value.lower()) == len(value) else value
    plain = lower.translate(LOOKS_LIKE)
    best = [0.0]  # best[i]: bits of the first i letters
    forced = inf  # the same if they end in a brute-force span, which the next letter can join
    walk = repeat = 0  # where the current keyboard walk and repeat began
    for end in range(1, len(value) + 1):
        last = end - 1
        forced = min(forced, best[last] + SEGMENT_BITS) + _brute_force_bits(value[last])
        options = [forced]
        near = range(max(0, end - LONGEST_WORD), end - SHORTEST_WORD + 1)
        for start in near:
            word = words.get(lower[start:end]) or words.get(plain[start:end])
            if word is not None:
                written = value[start:end] != lower[start:end], plain[start:end] != lower[start:end]
                options.append(best[start] + word + sum(written) + SEGMENT_BITS)
        if value[last].isdigit():
            for length in DATE_LENGTHS:
                if length <= end and DATE.fullmatch(value, end - length, end):
                    options.append(best[end - length] + log2(150 if length == 4 else 150 * 365) + SEGMENT_BITS)
        if end > 1 and lower[last] != lower[last - 1]:
            repeat = last
        if end > 1 and (lower[last - 1], lower[last]) not in NEXT_KEYS:
            walk = last
        if end - repeat >= SHORTEST_RUN:
            for start in {repeat, *(s for s in near if s > repeat)}:
                options.append(best[start] + _brute_force_bits(value[start]) + log2(end - start) + SEGMENT_BITS)
        if end - walk >= SHORTEST_RUN:
            for start in {walk, *(s for s in near if s > walk)}:
                options.append(best[start] + WALK_BITS + log2(end - start) + SEGMENT_BITS)
        best.append(min(options))
    return best[-1]


def find_secrets(text: str | None, min_guess_bits: float = MIN_GUESS_BITS, vocabulary: str = "") -> list[tuple[int, int, str]]:
    """(start, end, kind) of all secrets in text, in code points, end exclusive.

    Ordered by start, then kind. The spans of one kind don't overlap. A value
    that a pattern reports whole isn't reported again as hard to guess; one
    that it reports in part is.
    """
    text = text or ""
    found = [(m.start(), m.end(), 0) for m in ASSIGN.finditer(text) if m.end(1) - m.start(1) >= MIN_ASSIGNED]
    found += [(m.start(), m.end(), 1) for m in ACCESS.finditer(text)]
    found += [(m.start(), m.end(), 2) for m in HEX.finditer(text)]
    for match in CONTEXT.finditer(text):
        start, end = match.span(1)
        if start < 0 or any(a <= start and end <= b for a, b, _ in found):
            continue
        if guess_bits(text[start:end], word_bits(vocabulary)) >= min_guess_bits:
            found.append((start, end, 3))
    return [(a, b, KINDS[k]) for a, b, k in sorted(found, key=lambda s: (s[0], s[2]))]


def scan_secrets(documents: DataFrame, min_guess_bits: float = MIN_GUESS_BITS, vocabulary: str = "") -> DataFrame:
    """(doc_id, secrets) for every document: an array of (start, end, kind).

    NULL and empty texts have an empty array. vocabulary is the path of the
    word list, as for word_bits.
    """
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [[dict(zip(("start", "end", "kind"), s)) for s in find_secrets(t.as_py(), min_guess_bits, vocabulary)] for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(spans, kind)], ["doc_id", "secrets"])

    return documents.select("doc_id", "text").mapInArrow(scan, "doc_id long, secrets array<struct<start: long, end: long, kind: string>>")
