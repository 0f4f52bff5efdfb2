"""Token ids of texts for tokenizers that lower-case and mark word ends.

Such a tokenizer splits a text into words before it merges, so a text's ids
are its words' ids in order. Texts hold few different words compared with
their length: only these are encoded, many in one call, and their ids are then
gathered into the texts with array operations. The ids of words that keep
coming back are remembered from one batch of texts to the next.
"""

from __future__ import annotations

import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from checkup_analytics.llm.workers import held

# The tokenizer file's own split pattern.
WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
# The tokenizer needs much memory for each word of a call.
WORDS_PER_CALL = 20_000
# Strings between white space whose ids are remembered.
REMEMBERED = 200_000
CLOSING = ".,;:!?|"
# Special tokens, and separators that only Python takes for white space.
UNUSUAL = ("<|", "\x1c", "\x1d", "\x1e", "\x1f")


def _words(string: str) -> list[str]:
    """The words of a lower-case string without white space."""
    stem = string.rstrip(CLOSING)
    if stem.isalpha():
        return [stem, string[len(stem):]] if len(stem) < len(string) else [stem]
    return WORD.findall(string)


def _gather(values: np.ndarray, stops: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Slices of values, which end at stops, in the order of which; their new stops."""
    lengths = np.diff(stops, prepend=0)[which]
    ends = np.cumsum(lengths)
    total = ends[-1] if len(ends) else 0
    return values[np.repeat(stops[which] - ends, lengths) + np.arange(total)], ends


class WordTokenizer:
    """Encodes texts exactly as the tokenizer file does, without added tokens."""

    def __init__(self, path: str):
        self.whole = Tokenizer.from_file(path)
        # For words that are already lower-cased and split.
        self.single = Tokenizer.from_file(path)
        self.single.normalizer = normalizers.Sequence([])
        self.single.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)]
        )
        self.ends_word = np.zeros(self.whole.get_vocab_size(), bool)
        self.ends_word[[i for token, i in self.whole.get_vocab().items() if token.endswith("</w>")]] = True
        # Numbers of the remembered strings, where the ids of each end, and how often batches had it.
        self.known: dict[str, int] = {}
        self.ids, self.stops, self.uses = np.empty(0, "<u4"), np.empty(0, np.int64), np.empty(0, np.int64)

    def _forget(self, keep: int) -> None:
        """Remember only the keep strings used most."""
        kept = np.sort(np.argsort(-self.uses, kind="stable")[:keep])
        self.ids, self.stops = _gather(self.ids, self.stops, kept)
        # Earlier uses count less and less.
        self.uses = self.uses[kept] // 2
        strings = list(self.known)
        self.known = {strings[i]: n for n, i in enumerate(kept.tolist())}

    def _numbers(self, strings: list[str]) -> np.ndarray:
        """The numbers of different lower-case strings without white space; new ones are encoded."""
        if len(self.known) > REMEMBERED:
            self._forget(REMEMBERED // 2)
        new = [s for s in strings if s not in self.known]
        words = [_words(s) for s in new]
        parts = pa.array([w for ws in words for w in ws], pa.string()).dictionary_encode()
        different = parts.dictionary.to_pylist()
        # Many words are known without the punctuation that now follows them.
        unknown = [w for w in different if w not in self.known]
        calls = (unknown[i:i + WORDS_PER_CALL] for i in range(0, len(unknown), WORDS_PER_CALL))
        ids = np.concatenate([np.empty(0, "<u4"), *(np.array(_ids(self.single, " ".join(c)), "<u4") for c in calls)])
        stops = np.append(self.stops, np.flatnonzero(self.ends_word[ids]) + 1 + len(self.ids))
        place = dict(zip(unknown, range(len(self.known), len(stops))))
        places = np.array([place[w] if w in place else self.known[w] for w in different], np.int64)
        ids, stops = _gather(np.append(self.ids, ids), stops, places[parts.indices.to_numpy()])
        stops = np.append(0, stops)[np.cumsum([len(ws) for ws in words], dtype=int)]
        self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
        self.stops = np.append(self.stops, stops + len(self.ids))
        self.ids = np.append(self.ids, ids)
        self.uses = np.append(self.uses, np.zeros(len(new), np.int64))
        numbers = np.fromiter(map(self.known.__getitem__, strings), np.int64, len(strings))
        self.uses[numbers] += 1
        return numbers

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text, as unsigned 32-bit integers."""
        alone = {i for i, t in enumerate(texts) if any(x in t for x in UNUSUAL)}
        # Lower-casing letter by letter, as the tokenizer does, leaves no final sigma.
        lower = ["" if i in alone else unicodedata.normalize("NFC", t).replace("Σ", "σ").lower() for i, t in enumerate(texts)]
        split = pc.utf8_split_whitespace(pa.array(lower, pa.large_string()))
        strings = split.flatten().dictionary_encode()
        numbers = self._numbers(strings.dictionary.to_pylist())
        ids, stops = _gather(self.ids, self.stops, numbers[strings.indices.to_numpy()])
        bounds = np.append(0, stops)[split.offsets.to_numpy() - split.offsets[0].as_py()]
        return [
            np.array(_ids(self.whole, t), "<u4") if i in alone else ids[bounds[i]:bounds[i + 1]]
            for i, t in enumerate(texts)
        ]


def _ids(tokenizer: Tokenizer, text: str) -> list[int]:
    return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids


def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer per worker."""
    return held(WordTokenizer, path)
