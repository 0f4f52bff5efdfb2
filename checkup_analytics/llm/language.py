"""Language identification by cross-parsing entropy.

Text in a language is built from pieces that its other texts hold. Each
language's labelled text goes into a suffix automaton, which finds the longest
piece of it that a word starts with, then the next one, and so on. The
language that needs the fewest phrases for a document's words, per phrase that
its own held-back text needs, wins.

Phrases end with the word, so of each batch of documents only the different
words are parsed, all at once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructType

from checkup_analytics.llm.batches import text_batches
from checkup_analytics.llm.workers import held

# Labelled documents per language, and letters of their words, that are learned from.
SAMPLE_DOCUMENTS = 100
SAMPLE_LETTERS = 30_000
# The language of texts without letters.
UNKNOWN = "und"
# Bytes of text parsed at a time.
BATCH_BYTES = 1_000_000
LETTERS = re.compile(r"[^\W\d_]+")


class SuffixAutomaton:
    """All substrings of a text: next holds each state's steps by letter."""

    def __init__(self, text: str):
        self.next: list[dict[str, int]] = [{}]
        link, length, last = [-1], [0], 0
        for letter in text:
            new = len(self.next)
            self.next.append({})
            length.append(length[last] + 1)
            link.append(0)
            at = last
            while at >= 0 and letter not in self.next[at]:
                self.next[at][letter] = new
                at = link[at]
            if at >= 0:
                target = self.next[at][letter]
                if length[target] == length[at] + 1:
                    link[new] = target
                else:
                    copy = len(self.next)
                    self.next.append(dict(self.next[target]))
                    length.append(length[at] + 1)
                    link.append(link[target])
                    while at >= 0 and self.next[at].get(letter) == target:
                        self.next[at][letter] = copy
                        at = link[at]
                    link[target] = link[new] = copy
            last = new


class CrossParser:
    """Counts the longest matches that words fall into, many words at a time."""

    def __init__(self, text: str):
        steps = SuffixAutomaton(text).next
        letters = sorted(set(text))
        # Codes of the letters; 0 stands for all letters that text doesn't have.
        self.codes = np.zeros(0x110000, np.int16)
        self.codes[[ord(x) for x in letters]] = np.arange(1, len(letters) + 1)
        # Every worker holds one table for each language: two bytes a step are enough for most.
        self.steps = np.zeros((len(steps), len(letters) + 1), np.uint16 if len(steps) <= 1 << 16 else np.int32)
        for state, following in enumerate(steps):
            for letter, to in following.items():
                self.steps[state, self.codes[ord(letter)]] = to

    def phrases(self, words: list[str]) -> np.ndarray:
        """Phrases of each word with its ends marked; an unseen letter is one."""
        lengths = np.array([len(w) + 2 for w in words], int)
        longest_first = np.argsort(-lengths, kind="stable")
        text = "".join(f" {w} " for w in words).encode("utf-32-le", "surrogatepass")
        codes = self.codes[np.frombuffer(text, "<u4")]
        starts = (np.cumsum(lengths) - lengths)[longest_first]
        states, counts = np.zeros(len(words), self.steps.dtype), np.zeros(len(words), np.int64)
        # How many words have a letter at each place.
        active = len(words) - np.searchsorted(np.sort(lengths), np.arange(lengths.max(initial=0)), "right")
        for place, n in enumerate(active.tolist()):
            letter, state = codes[starts[:n] + place], states[:n]
            after = self.steps[state, letter]
            ends = after == 0
            fresh = self.steps[0, letter]
            counts[:n] += ends & (state > 0)
            counts[:n] += fresh == 0
            states[:n] = np.where(ends, fresh, after)
        result = np.empty_like(counts)
        result[longest_first] = counts + (states > 0)
        return result


class LanguageModel:
    """A parser for each language, and the phrases that a word of it usually needs."""

    def __init__(self, samples: tuple[tuple[str, str], ...]):
        self.languages = [language for language, _ in samples]
        self.parsers, usual = [], []
        for _, text in samples:
            words = text.split(" ")
            held_back = words[1::2] or words
            usual.append(CrossParser(f" {' '.join(words[::2])} ").phrases(held_back).mean())
            self.parsers.append(CrossParser(f" {text} "))
        self.usual = np.array(usual)

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """The language of each text and how clearly it wins, 0 to 1."""
        split = [LETTERS.findall((t or "").lower()) for t in texts]
        if not self.languages or not any(split):
            return [UNKNOWN] * len(texts), [0.0] * len(texts)
        words = pa.array([w for s in split for w in s], pa.large_string()).dictionary_encode()
        different = words.dictionary.to_pylist()
        needed = np.stack([p.phrases(different) for p in self.parsers], axis=1) / self.usual
        sums = np.cumsum(np.vstack([np.zeros(len(self.languages)), needed[words.indices.to_numpy()]]), axis=0)
        bounds = np.cumsum([0, *map(len, split)])
        needed = sums[bounds[1:]] - sums[bounds[:-1]]
        best = needed.argmin(axis=1)
        ranked = np.sort(np.column_stack([needed, np.full(len(texts), np.inf)]), axis=1)
        with np.errstate(invalid="ignore"):
            scores = np.clip(1 - ranked[:, 0] / ranked[:, 1], 0, 1)
        return (
            [self.languages[i] if s else UNKNOWN for i, s in zip(best.tolist(), split)],
            [x if s else 0.0 for x, s in zip(scores.tolist(), split)],
        )


def labelled_samples(
    labelled: DataFrame, n_documents: int = SAMPLE_DOCUMENTS, n_letters: int = SAMPLE_LETTERS
) -> tuple[tuple[str, str], ...]:
    """(language, text to learn from) for each language in labelled (doc_id, text, lang).

    The text is made of the different words of n_documents documents, picked
    by a hash of doc_id, the most frequent first, up to n_letters letters. So
    what reaches the driver is bounded for each language.
    """
    first = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    usable = labelled.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    picked = usable.select("lang", "doc_id").withColumn("_n", F.row_number().over(first)).filter(F.col("_n") <= n_documents)
    words = (
        usable.join(F.broadcast(picked.select("lang", "doc_id")), ["lang", "doc_id"])
        .select("lang", F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("word"))
        .filter("word != ''").groupBy("lang", "word").count()
    )
    by_count = Window.partitionBy("lang").orderBy(F.desc("count"), "word")
    letters = F.sum(F.length("word") + 1).over(by_count)
    kept = words.withColumn("_letters", letters).filter(F.col("_letters") <= n_letters)
    rows = kept.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("_letters", "word"))).alias("words")).orderBy("lang").collect()
    return tuple((r["lang"], " ".join(w["word"] for w in r["words"])) for r in rows)


def identify_language(documents: DataFrame, samples: tuple[tuple[str, str], ...]) -> DataFrame:
    """documents (doc_id, text and more) with lang_pred and score.

    Only text decides. A NULL text or one without letters is UNKNOWN with
    score 0, as is every text if there are no samples. Languages that need
    equally few phrases go to the first in name. Columns named like the new
    ones are replaced.
    """
    rest = [c for c in documents.columns if c not in ("lang_pred", "score")]

    # Only texts go to Python, and only predictions come back.
    @F.arrow_udf(StructType().add("lang_pred", StringType()).add("score", DoubleType()))
    def predict(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = held(LanguageModel, samples)
        for column in texts:
            found = [model.predict(batch["text"].to_pylist()) for batch in text_batches([pa.record_batch([column], ["text"])], BATCH_BYTES)]
            languages, scores = pa.array([x for f in found for x in f[0]], pa.string()), pa.array([x for f in found for x in f[1]], pa.float64())
            yield pa.StructArray.from_arrays([languages, scores], ["lang_pred", "score"])
            # Workers are used again: what Arrow no longer needs goes back to the system.
            pa.default_memory_pool().release_unused()

    return documents.select(*rest, predict("text").alias("_found")).select(*rest, "_found.lang_pred", "_found.score")
