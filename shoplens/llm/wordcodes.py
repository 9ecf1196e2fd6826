"""Token ids of whole texts, merging each distinct word only once.

A tokenizer that never merges across white space gives a text the ids of its
words in order. So only new words go through the merge rules, and whole texts
are put together from remembered words with array operations. Texts and words
with anything unusual go to the tokenizers library itself.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from tokenizers import Tokenizer

#: Distinct words that a coder remembers, the characters of the longest one, and the characters of text it works on at a time.
REMEMBERED = 200_000
LONGEST_REMEMBERED = 64
SLICE_CHARS = 1_000_000
_MARK = "\x01"
_PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
#: Latin letters, digits and signs, without those whose lower case is a sequence.
_PLAIN = re.compile("[!-~¡-įı-ɏ]+")
#: Letters without marks, digits, white space, commas and full stops, as UTF-8.
_SIMPLE = bytes(range(48, 58)) + bytes(range(65, 91)) + bytes(range(97, 123)) + b" \n.," + b"\xc3" + bytes(range(128, 192))
_RUNS = (b"..", b",,", b".,", b",.", b"\xc3\x97", b"\xc3\xb7")


def is_simple(text: str) -> bool:
    """True if A-Z may be lowered at once and every comma and full stop stands for itself."""
    raw = text.encode()
    return not raw.translate(None, _SIMPLE) and not any(run in raw for run in _RUNS)


def distinct_words(texts: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Distinct words, the number of each word of all texts among them, and the number of words per text."""
    simple = pa.array([is_simple(t) for t in texts], pa.bool_())
    array = pa.array(texts, pa.large_string())
    cut = pc.ascii_lower(array)
    for sign in (",", "."):
        cut = pc.replace_substring(cut, sign, f" {sign} ")
    words = pc.ascii_split_whitespace(pc.if_else(simple, cut, array))
    coded = words.flatten().dictionary_encode()
    return coded.dictionary.to_pylist(), coded.indices.to_numpy(), pc.list_value_length(words).to_numpy()


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def slices(texts: Iterable[str | None], chars: int = SLICE_CHARS) -> Iterator[list[str]]:
    """The texts in runs of bounded total length; a null text counts as empty."""
    part, size = [], 0
    for text in texts:
        part.append(text or "")
        size += len(part[-1])
        if size >= chars:
            yield part
            part, size = [], 0
            pa.default_memory_pool().release_unused()  # else workers keep the memory of each slice
    if part:
        yield part
    pa.default_memory_pool().release_unused()


def spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Positions start, start + 1, ... for each (start, count), one after another."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - counts), counts)


class WordCoder:
    """Ids of a lower-casing word-end tokenizer, equal to those of the tokenizers library for the same file."""

    def __init__(self, tokenizer_json: str):
        self.library = Tokenizer.from_str(tokenizer_json)
        self.library.no_padding()
        self.library.no_truncation()
        spec = json.loads(tokenizer_json)
        vocab, letters = spec["model"]["vocab"], byte_letters()
        suffix = spec["model"]["end_of_word_suffix"]
        self.special = [t["content"] for t in spec["added_tokens"]]
        ranks, ends = {}, []
        for token, i in vocab.items():
            last = token.endswith(suffix)
            ranks[bytes(letters[c] for c in token.removesuffix(suffix)) + _MARK.encode() * last] = i
            if last:
                ends.append(i)
        self.merges = tiktoken.Encoding("words", pat_str=f"[^{_MARK}]+{_MARK}", mergeable_ranks=ranks, special_tokens={})
        self.is_end = np.zeros(max(vocab.values()) + 1, dtype=bool)
        self.is_end[ends] = True
        self.memory: dict[str, int] = {}
        self.long_chars = 0
        self.ids = np.zeros(0, dtype=np.uint32)
        self.starts = self.counts = self.uses = np.zeros(0, dtype=np.int64)

    def _forget_rare(self) -> None:
        """Keep the half of the words that was used most, without long ones."""
        words = list(self.memory)
        kept = np.sort(np.argsort(-self.uses, kind="stable")[:REMEMBERED // 2])
        kept = kept[[len(words[i]) <= LONGEST_REMEMBERED for i in kept.tolist()]]
        self.memory = {words[old]: new for new, old in enumerate(kept.tolist())}
        self.ids = self.ids[spread(self.starts[kept], self.counts[kept])]
        self.counts, self.uses = self.counts[kept], self.uses[kept]
        self.starts = np.cumsum(self.counts) - self.counts

    def _learn(self, words: list[str]) -> None:
        """Remember the ids of new words."""
        plain, joined, pieces, other = [], [], [], []
        for word in words:
            if word.isascii() and word.isalpha():
                plain.append(word)
                pieces.append(1)
                joined.append(word.lower())
            elif _PLAIN.fullmatch(word):
                parts = _PIECES.findall(word.lower())
                plain.append(word)
                pieces.append(len(parts))
                joined.extend(parts)
            else:
                other.append(word)
        ids = self.merges.encode_to_numpy(_MARK.join(joined) + _MARK, disallowed_special=()) if joined else self.ids[:0]
        ends = np.r_[0, np.flatnonzero(self.is_end[ids]) + 1][np.r_[0, np.cumsum(pieces, dtype=np.int64)]]
        found = [ids]
        counts = np.diff(ends)
        if other:
            own = [np.array(e.ids, dtype=np.uint32) for e in
                   self.library.encode_batch(other, add_special_tokens=False)]
            found += own
            counts = np.r_[counts, [len(x) for x in own]]
        self.memory.update(zip(plain + other, range(len(self.memory), len(self.memory) + len(words))))
        first = len(self.ids)
        self.ids = np.concatenate([self.ids, *found])
        self.starts = np.r_[self.starts, first + np.cumsum(counts) - counts].astype(np.int64)
        self.counts = np.r_[self.counts, counts].astype(np.int64)
        self.uses = np.r_[self.uses, np.zeros(len(counts), dtype=np.int64)]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids, text after text, and the number of ids of each text."""
        if len(self.memory) > REMEMBERED or self.long_chars > SLICE_CHARS:
            self._forget_rare()
            self.long_chars = 0
        # A special token in a text may contain or touch anything, so such texts are not cut into words.
        whole = {i: np.array(self.library.encode(t, add_special_tokens=False).ids, dtype=np.uint32)
                 for i, t in enumerate(texts) if any(s in t for s in self.special)}
        words, codes, n_words = distinct_words(["" if i in whole else t for i, t in enumerate(texts)])
        new = [w for w in words if w not in self.memory]
        if new:
            self._learn(new)
            self.long_chars += sum(n for n in map(len, new) if n > LONGEST_REMEMBERED)
        codes = np.fromiter(map(self.memory.__getitem__, words), dtype=np.int64, count=len(words))[codes]
        self.uses += np.bincount(codes, minlength=len(self.uses))
        counts = self.counts[codes]
        ids = self.ids[spread(self.starts[codes], counts)]
        ends = np.r_[0, np.cumsum(counts)][np.cumsum(n_words, dtype=np.int64)]
        lengths = np.diff(np.r_[0, ends])
        if whole:
            parts = np.split(ids, ends[:-1])
            for i, own in whole.items():
                parts[i], lengths[i] = own, len(own)
            ids = np.concatenate(parts)
        return ids, lengths
