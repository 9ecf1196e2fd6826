"""Byte-level BPE through a lexicon automaton.

The most frequent words of the corpus are compiled into a minimal acyclic
automaton: words share their beginnings and their endings, and the skips
along a word's path add up to its number, under which its ids are stored. The
automaton is a few flat arrays that each worker maps into memory. All distinct
words of many texts walk through it in step; words that it does not know go
through the merge rules, so every text gets exactly the ids of the tokenizers
library.
"""

from __future__ import annotations

import json
import mmap
import os
import tempfile
from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType
from tokenizers import Tokenizer

from shoplens.llm.storage import stored
from shoplens.llm.wordcodes import byte_letters, slices, spread

#: Words in the lexicon, at most.
LEXICON_WORDS = 50_000
_CUT = "\x01"
_PATTERN = (rf"{_CUT}|'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^\s\p{{L}}\p{{N}}{_CUT}]+|\s+(?!\S)|\s+")
#: Letters, digits, single white space, commas and full stops, as UTF-8, and what makes them belong together.
_SIMPLE = bytes(range(48, 58)) + bytes(range(65, 91)) + bytes(range(97, 123)) + b" \n.," + b"\xc3" + bytes(range(128, 192))
_TOGETHER = (b"..", b",,", b".,", b",.", b" ,", b" .", b"  ", b" \n", b"\n ", b"\n\n", b"\xc3\x97", b"\xc3\xb7")
#: A word as the lexicon has it: with the space before it, if any.
WORD_CUTS = r"(?=[ \n.,])|(?<=\n)"


def compile_words(words: list[bytes], ids: list[list[int]]) -> bytes:
    """The automaton for distinct words, as one block of bytes."""
    order = sorted(range(len(words)), key=words.__getitem__)
    register: dict[tuple, int] = {}
    # A state is (final, ((byte, target), ...)); it is fixed once no later word can pass through it.
    path: list[list] = [[False, []]]
    states: list[tuple] = []

    def close(depth: int) -> None:
        while len(path) > depth + 1:
            final, arcs = path.pop()
            state = (final, tuple(arcs))
            if state not in register:
                register[state] = len(states)
                states.append(state)
            path[-1][1][-1] = (path[-1][1][-1][0], register[state])

    last = b""
    for i in order:
        word = words[i]
        shared = len(os.path.commonprefix([last, word]))
        close(shared)
        for byte in word[shared:]:
            path[-1][1].append((byte, -1))
            path.append([False, []])
        path[-1][0] = True
        last = word
    close(0)
    root = len(states)
    states.append((path[0][0], tuple(path[0][1])))
    sizes = np.zeros(len(states), dtype=np.int64)
    keys, targets, skips = [], [], []
    for state, (final, arcs) in enumerate(states):
        passed = int(final)
        for byte, target in arcs:
            keys.append(state * 256 + byte)
            targets.append(target)
            skips.append(passed)
            passed += int(sizes[target])
        sizes[state] = passed
    own = [ids[i] for i in order]
    parts = [np.array(keys, dtype=np.int64), np.array(targets, dtype=np.int64), np.array(skips, dtype=np.int64),
             np.array([final for final, _ in states], dtype=np.int64),
             np.cumsum([0, *map(len, own)], dtype=np.int64), np.array([x for one in own for x in one], dtype=np.int64)]
    head = np.array([root, *map(len, parts)], dtype=np.int64)
    return b"".join(part.tobytes() for part in [head, *parts])


class Automaton:
    """A compiled lexicon, mapped into memory from an unnamed file."""

    def __init__(self, block: bytes):
        with tempfile.TemporaryFile() as file:
            file.write(block)
            file.flush()
            data = np.frombuffer(mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ), dtype=np.int64)
        self.root = int(data[0])
        ends = 7 + np.cumsum(data[1:7])
        self.keys, self.targets, self.skips, self.final, self.starts, self.ids = np.split(data[7:], ends[:-1] - 7)

    def numbers(self, words: list[bytes]) -> np.ndarray:
        """The number of each word in the lexicon, or -1."""
        lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        letters, firsts = np.frombuffer(b"".join(words), dtype=np.uint8), np.cumsum(lengths) - lengths
        state, number = np.full(len(words), self.root), np.zeros(len(words), dtype=np.int64)
        alive = np.flatnonzero(lengths > 0) if len(self.keys) else np.zeros(0, dtype=np.int64)
        state[lengths == 0] = -1
        if not len(self.keys):
            state[:] = -1
        step = 0
        while len(alive):
            wanted = state[alive] * 256 + letters[firsts[alive] + step]
            at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
            known = self.keys[at] == wanted
            state[alive[~known]] = -1
            alive, at = alive[known], at[known]
            state[alive] = self.targets[at]
            number[alive] += self.skips[at]
            step += 1
            alive = alive[lengths[alive] > step]
        return np.where((state >= 0) & (self.final[state] == 1), number, -1)


class ByteCoder:
    """Encodes and decodes like the tokenizers library with the same byte-level file."""

    def __init__(self, tokenizer_json: str, lexicon: bytes | None = None):
        self.library = Tokenizer.from_str(tokenizer_json)
        self.library.no_padding()
        self.library.no_truncation()
        spec, letters = json.loads(tokenizer_json), byte_letters()
        ranks = {bytes(letters[c] for c in token): i for token, i in spec["model"]["vocab"].items()
                 if all(c in letters for c in token)}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        for content in self.special:
            ranks.pop(content.encode(), None)
        self.merges = tiktoken.Encoding("bytes", pat_str=_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.cut_id = ranks[_CUT.encode()]
        strings = {i: token for token, i in ranks.items()} | {i: content.encode() for content, i in self.special.items()}
        self.pieces = [strings.get(i, b"") for i in range(max(strings) + 1)]
        self.automaton = Automaton(lexicon) if lexicon else None

    def merge(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words by the merge rules, one after another, and how many each has."""
        if not words:
            return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        ids = self.merges.encode_to_numpy(_CUT.join(words) + _CUT, disallowed_special=()).astype(np.int64)
        cuts = np.flatnonzero(ids == self.cut_id)
        return np.delete(ids, cuts), np.diff(np.r_[-1, cuts]) - 1

    def _whole(self, text: str) -> np.ndarray:
        if _CUT in text or any(s in text for s in self.special):
            return np.array(self.library.encode(text, add_special_tokens=False).ids, dtype=np.int64)
        return self.merges.encode_to_numpy(text, disallowed_special=()).astype(np.int64)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids, text after text, and the number of ids of each text."""
        whole = {}
        for i, text in enumerate(texts):
            raw = text.encode()
            if raw.translate(None, _SIMPLE) or any(run in raw for run in _TOGETHER):
                whole[i] = self._whole(text)
        cut = pa.array(["" if i in whole else t for i, t in enumerate(texts)], pa.large_string())
        for sign in (" ", ",", "."):
            cut = pc.replace_substring(cut, sign, _CUT + sign)
        units = pc.split_pattern(pc.replace_substring(cut, "\n", f"{_CUT}\n{_CUT}"), _CUT)
        coded = units.flatten().dictionary_encode()
        words = coded.dictionary.to_pylist()
        numbers = (self.automaton.numbers([w.encode() for w in words]) if self.automaton
                   else np.full(len(words), -1, dtype=np.int64))
        known = numbers >= 0
        merged, merged_counts = self.merge([w for w, k in zip(words, known) if not k])
        starts, counts = np.empty(len(words), dtype=np.int64), np.empty(len(words), dtype=np.int64)
        pool = merged
        if self.automaton:
            pool = np.concatenate([self.automaton.ids, merged])
            starts[known] = self.automaton.starts[numbers[known]]
            counts[known] = self.automaton.starts[numbers[known] + 1] - starts[known]
        counts[~known] = merged_counts
        starts[~known] = len(pool) - len(merged) + np.cumsum(merged_counts) - merged_counts
        codes = coded.indices.to_numpy()
        ids = pool[spread(starts[codes], counts[codes])]
        ends = np.r_[0, np.cumsum(counts[codes])][np.cumsum(pc.list_value_length(units).to_numpy(), dtype=np.int64)]
        lengths = np.diff(np.r_[0, ends])
        if whole:
            parts = np.split(ids, ends[:-1])
            for i, own in whole.items():
                parts[i], lengths[i] = own, len(own)
            ids = np.concatenate(parts)
        return ids, lengths

    def decode(self, ids) -> str:
        return b"".join(map(self.pieces.__getitem__, ids)).decode("utf-8", errors="replace")


def frequent_words(docs: DataFrame, limit: int = LEXICON_WORDS) -> list[str]:
    """The most frequent words of all texts, each with the space before it; none of those that tie for the last places.

    Words are counted everywhere, but only those above the count that leaves at
    most ``limit`` of them come to the driver.
    """
    words = docs.select(F.explode(F.split("text", WORD_CUTS)).alias("word")).where("length(word) between 1 and 40")
    counts = stored(words.groupBy("word").count().where("count > 1"), "lexicon-words")
    # Counts in steps of an eighth of their size: a few hundred steps whatever the corpus.
    step = F.floor(8 * F.log2("count"))
    least, kept = None, 0
    for row in counts.groupBy(step.alias("step")).agg(F.count("*").alias("n")).orderBy(F.desc("step")).collect():
        if kept + row.n > limit:
            break
        least, kept = row.step, kept + row.n
    if least is None:
        return []
    return sorted(row.word for row in counts.where(step >= least).select("word").collect() if _CUT not in row.word)


def read_tokenizer(path: str | None = None) -> str:
    """A byte-level tokenizer file; by default the one in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def build_lexicon(docs: DataFrame, tokenizer_json: str) -> bytes:
    words = frequent_words(docs)
    ids, counts = ByteCoder(tokenizer_json).merge(words)
    return compile_words([w.encode() for w in words], [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])] if words else [])


def encode_texts(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """doc_id and ids (array<int>) for every row of ``docs``; a null text counts as empty and has no ids."""
    tokenizer_json = read_tokenizer(tokenizer_path)
    shared = docs.sparkSession.sparkContext.broadcast((tokenizer_json, build_lexicon(docs, tokenizer_json)))

    def work(batches):
        coder = ByteCoder(*shared.value)
        for batch in batches:
            at = 0
            for texts in slices(text.as_py() for text in batch.column(1)):
                ids, lengths = coder.encode(texts)
                lists = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(lengths)].astype(np.int32)),
                                                 pa.array(ids.astype(np.int32)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(texts)), lists], ["doc_id", "ids"])
                at += len(texts)

    return docs.select("doc_id", "text").mapInArrow(work, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids array<int>")


def decoder(spark: SparkSession, tokenizer_path: str | None = None):
    """A column function from ids back to text."""
    shared = spark.sparkContext.broadcast(read_tokenizer(tokenizer_path))
    made = []

    def decode(ids: pd.Series) -> pd.Series:
        if not made:
            made.append(ByteCoder(shared.value))
        return pd.Series([made[0].decode(own) for own in ids], dtype=object)

    return F.pandas_udf(decode, "string")


@F.pandas_udf(StringType())
def ids_digest(ids: pd.Series) -> pd.Series:
    """SHA-256 of ids as little-endian unsigned 32-bit integers."""
    return pd.Series([sha256(np.asarray(own, dtype="<u4").tobytes()).hexdigest() for own in ids], dtype=object)


def document_ids(spark: SparkSession, base_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Number and digest of every document's ids, and a digest of the text that they decode to."""
    encoded = encode_texts(spark.read.parquet(f"{base_dir}/documents.parquet"), tokenizer_path)
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), ids_digest("ids").alias("ids_sha256"),
                          F.sha2(decoder(spark, tokenizer_path)("ids"), 256).alias("decoded_sha256"))
