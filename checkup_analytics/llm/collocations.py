"""Phrases whose words belong together, mined for each language.

Phrases are counted in two passes, each with a trie in every task: single
words and pairs first, then phrases of three and four words, which only need
counting where each two neighbours are a frequent pair. The trie is shallow:
it branches on the first word, and on the second where many phrases follow,
and keeps the rest in hash tables. When it is full, whole subtrees leave as
sorted runs. The runs of one prefix meet in one partition, which adds them up.
"""

from __future__ import annotations

import gc
import re
from collections.abc import Iterator
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from checkup_analytics.session import fresh_location

# Phrases found less often are no candidates.
MIN_COUNT = 30
# Phrases reported for each language.
TOP_PHRASES = 2_000
# Scores are whole numbers of this part; a phrase whose parts never occur apart reaches half.
SCORE_UNIT = 2_000_000
# The language of texts without one.
UNKNOWN = "und"
# Words, and phrases with their counts, that a task holds before subtrees leave.
ENTRIES_IN_MEMORY = 800_000
# Longer pieces of text are counted in parts of so many words.
WORDS_AT_A_TIME = 100_000
# A hash table with more phrases is divided by their second word.
BURST_SIZE = 4_096
# Size of the filter of frequent pairs, whatever the corpus: a full one only saves less counting.
FILTER_BITS = 1 << 25
# What ends a piece of text; no phrase crosses it.
PIECE_END = re.compile(rb"[.,;:!?\n-\r]")
_ID_BITS = 21
_ID = (1 << _ID_BITS) - 1


class Branch(dict):
    """A subtree's hash tables by the second word."""


class PhraseTrie:
    """Counts the phrases of ``longest`` words of one language, and those one word shorter."""

    def __init__(self, longest: int):
        self.longest = longest
        self.ids: dict[bytes, int] = {}
        self.subtrees: dict[int, dict] = {}
        self.phrases = self.words = 0

    def __len__(self) -> int:
        return self.phrases + len(self.ids)

    def add(self, words: list[bytes], starts: int | None = None) -> None:
        """Count the longest phrase that starts at each word, if it is no more than one word short.

        With starts, only phrases that start at one of so many first words count.
        """
        ids, subtrees, longest = self.ids, self.subtrees, self.longest
        starts = len(words) if starts is None else min(starts, len(words))
        self.words += starts
        coded = [ids.setdefault(w, len(ids) + 1) for w in words]
        following = [*coded[1:], 0]
        for place in range(2, longest):
            shift = _ID_BITS * (place - 1)
            following = [f | w << shift for f, w in zip(following, [*coded[place:], *[0] * place])]
        for first, rest in zip(coded[:min(starts, len(coded) - longest + 2)], following):
            table = subtrees.get(first)
            if table is None:
                table = subtrees[first] = {}
            elif type(table) is Branch:
                table = table.setdefault(rest & _ID, {})
            count = table.get(rest)
            if count is None:
                table[rest] = 1
                self.phrases += 1
                if longest > 2 and len(table) == BURST_SIZE and table is subtrees[first]:
                    self._burst(first)
            else:
                table[rest] = count + 1

    def _burst(self, first: int) -> None:
        branch = Branch()
        for rest, count in self.subtrees[first].items():
            branch.setdefault(rest & _ID, {})[rest] = count
        self.subtrees[first] = branch

    def spill(self, keep: int = 0) -> pa.Table:
        """A sorted run (phrase, n) of the largest subtrees, taken out until at most keep phrases are left.

        Words are forgotten with the last subtree.
        """
        tables = [(self.subtrees, first, first) for first, t in self.subtrees.items() if type(t) is not Branch]
        tables += [(t, second, first) for first, t in self.subtrees.items() if type(t) is Branch for second in t]
        firsts, taken = [], []
        for parent, key, first in sorted(tables, key=lambda t: -len(t[0][t[1]])) if keep else tables:
            if self.phrases <= keep:
                break
            firsts.append(first)
            taken.append(parent.pop(key))
            self.phrases -= len(taken[-1])
        sizes = np.fromiter(map(len, taken), np.int64, len(taken))
        rests, counts = chain.from_iterable(taken), chain.from_iterable(t.values() for t in taken)
        run = self._run(
            np.repeat(np.array(firsts, np.int64), sizes), np.fromiter(rests, np.int64, sizes.sum()), np.fromiter(counts, np.int64, sizes.sum())
        )
        if not self.phrases:
            self.ids, self.subtrees = {}, {}
        return run

    def _run(self, first: np.ndarray, rest: np.ndarray, count: np.ndarray) -> pa.Table:
        words = pa.array(self.ids, pa.binary())

        def text(first: np.ndarray, rest: np.ndarray, n_words: int) -> pa.Array:
            ids = [first, *(rest >> _ID_BITS * i & _ID for i in range(n_words - 1))]
            return pc.binary_join_element_wise(*(words.take(pa.array(i - 1)) for i in ids), b" ").cast(pa.string())

        whole = rest >> _ID_BITS * (self.longest - 2) > 0
        # A phrase one word shorter is found wherever a longer one starts with it.
        start = rest & (1 << _ID_BITS * (self.longest - 2)) - 1
        starts, group = np.unique(start << _ID_BITS | first, return_inverse=True)
        sums = np.zeros(len(starts), np.int64)
        np.add.at(sums, group, count)
        phrases = [text(first[whole], rest[whole], self.longest), text(starts & _ID, starts >> _ID_BITS, self.longest - 1)]
        run = pa.table({"phrase": pa.chunked_array(phrases), "n": np.concatenate([count[whole], sums])})
        return run.sort_by("phrase")


def _frequent_stretches(words: list[bytes], pairs: bytes) -> Iterator[list[bytes]]:
    """The longest stretches of three words or more in which all neighbours are in the filter."""
    start = 0
    for end, pair in enumerate(zip(words, words[1:]), 1):
        slot = crc32(b" ".join(pair)) % FILTER_BITS
        if not pairs[slot >> 3] >> (slot & 7) & 1:
            if end - start > 2:
                yield words[start:end]
            start = end
    if len(words) - start > 2:
        yield words[start:]


def _counted(documents: DataFrame, longest: int, min_count: int, pairs: bytes | None = None) -> DataFrame:
    """(lang, phrase, f) for phrases of longest and longest - 1 words found min_count times or more.

    Without pairs, a row with a NULL phrase has the number of all words.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tries: dict[str, PhraseTrie] = {}

        def rows(lang: str, run: pa.Table) -> Iterator[pa.RecordBatch]:
            for batch in run.to_batches(max_chunksize=50_000):
                yield pa.RecordBatch.from_arrays([pa.repeat(lang, len(batch)), *batch.columns], ["lang", "phrase", "n"])

        # Tries are many small tables without cycles, which the collector would search again and again.
        gc.disable()
        held = 0
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].cast(pa.binary())):
                trie = tries.get(lang) or tries.setdefault(lang, PhraseTrie(longest))
                held -= len(trie)
                for piece in PIECE_END.split(text.as_py().lower()):
                    words = piece.split()
                    for stretch in [words] if pairs is None else _frequent_stretches(words, pairs):
                        for start in range(0, len(stretch), WORDS_AT_A_TIME):
                            trie.add(stretch[start:start + WORDS_AT_A_TIME + longest - 1], WORDS_AT_A_TIME)
                            if len(trie) > ENTRIES_IN_MEMORY:
                                yield from rows(lang, trie.spill(0 if len(trie.ids) * 2 > ENTRIES_IN_MEMORY else trie.phrases // 2))
                held += len(trie)
                while held > ENTRIES_IN_MEMORY:
                    largest = max(tries, key=lambda x: len(tries[x]))
                    held -= len(tries[largest])
                    yield from rows(largest, tries[largest].spill())
        for lang, trie in tries.items():
            yield from rows(lang, trie.spill())
            if pairs is None:
                yield from rows(lang, pa.table({"phrase": pa.array([None], pa.string()), "n": [trie.words]}))
        gc.enable()

    texts = documents.filter("text IS NOT NULL").select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), "text")
    runs = texts.mapInArrow(count, "lang string, phrase string, n long")
    return (
        runs.withColumn("prefix", F.substring_index("phrase", " ", 2)).repartition("lang", "prefix")
        .groupBy("lang", "prefix", "phrase").agg(F.sum("n").alias("f"))
        .filter((F.col("f") >= min_count) | F.col("phrase").isNull()).drop("prefix")
    )


def _pair_filter(phrases: DataFrame) -> bytes:
    """One bit for every hash of a pair of words in phrases; FILTER_BITS bits, however many there are."""
    # Bitmap functions count from 1.
    slot = F.crc32("phrase") % FILTER_BITS + 1
    parts = (
        phrases.filter(F.contains("phrase", F.lit(" "))).select(slot.alias("slot"))
        .groupBy(F.bitmap_bucket_number("slot").alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits"))
    )
    found = bytearray(FILTER_BITS // 8)
    for part, bits in parts.collect():
        found[(part - 1) * len(bits):part * len(bits)] = bits
    return bytes(found)


def frequent_phrases(documents: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """(lang, phrase, f): phrases of one to four words found min_count times or more, and how often.

    A NULL phrase has the number of all words of the language. Counts are exact.
    """
    spark = documents.sparkSession
    short, long = fresh_location(spark, "short-phrases"), fresh_location(spark, "long-phrases")
    _counted(documents, 2, min_count).write.parquet(short)
    _counted(documents, 4, min_count, _pair_filter(spark.read.parquet(short))).write.parquet(long)
    return spark.read.parquet(short, long)


def collocations(documents: DataFrame, min_count: int = MIN_COUNT, top: int = TOP_PHRASES) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): each language's most closely bound phrases.

    A phrase of two to four words found a times is cut in two; with l and r
    the counts of both parts, the cut scores a / (l + r) in SCORE_UNIT, and
    its lowest-scoring cut, the first of equal ones, counts. Phrases mostly
    found inside one longer phrase, at 80 % or more, are left out. Words are
    separated by spaces and tabs, A-Z in lower case; a NULL lang is UNKNOWN.
    NULL and empty texts have no words; an empty table gives no rows.
    """
    counts = frequent_phrases(documents, min_count)
    words = F.split("phrase", " ")
    phrases = counts.filter(F.contains("phrase", F.lit(" "))).select("lang", "phrase", F.col("f").alias("a"), words.alias("words"))

    def part(start: str, length: str):
        return F.expr(f"array_join(slice(words, {start}, {length}), ' ')")

    cut = phrases.withColumn("k", F.explode(F.expr("sequence(1, size(words) - 1)"))).select(
        "lang", "phrase", "a", "k", part("1", "k").alias("left"), part("k + 1", "size(words) - k").alias("right")
    )
    parts = counts.filter("phrase IS NOT NULL")
    # The product can pass 64 bits.
    score = F.call_function("div", F.lit(SCORE_UNIT).cast("decimal(7,0)") * F.col("a").cast("decimal(19,0)"), (F.col("l") + F.col("r")).cast("decimal(19,0)"))
    scored = (
        cut.join(parts.select("lang", F.col("phrase").alias("left"), F.col("f").alias("l")), ["lang", "left"])
        .join(parts.select("lang", F.col("phrase").alias("right"), F.col("f").alias("r")), ["lang", "right"])
        .groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    )
    # Whatever longer phrase holds a phrase, one that is longer by one word does so at least as often.
    inside = (
        phrases.filter(F.size("words") > 2)
        .select("lang", "a", F.explode(F.array(part("1", "size(words) - 1"), part("2", "size(words) - 1"))).alias("phrase"))
        .groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    )
    sizes = counts.filter("phrase IS NULL").groupBy("lang").agg(F.sum("f").alias("n"))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (
        scored.join(inside, ["lang", "phrase"], "left").filter("longer IS NULL OR 5 * longer < 4 * a")
        .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
        .withColumn("rank", F.row_number().over(best).cast("long")).filter(F.col("rank") <= top)
        .join(sizes, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
    )
