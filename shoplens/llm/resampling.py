"""Importance resampling: draw the documents that look most like a target collection.

The features of a text are its runs of one to three words, hashed into buckets.
A bucket gains where the target has it more often than the corpus, and a
document weighs the gains of all its features. Gumbel noise on top makes the
highest scores a random draw in proportion to those weights.

No word spans a line break, so texts are worked on line by line: the features
inside a line are found once for every distinct line of a slice of texts and
count as often as the line occurs; only runs of words that cross from one line
into the next are added for each place. Slices stay within a task. Equal lines
of the whole corpus would only meet by a shuffle of all its text, which costs
more than finding their features again.

The hash of a run of words is put together from the hashes of its words, since
CRC-32 is linear. So no run is ever built as a string.
"""

from __future__ import annotations

import math
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.storage import stored
from shoplens.llm.wordcodes import slices
from shoplens.operators.ranking import asc, desc, global_order

BUCKETS = 10_000
#: Documents with fewer words are never drawn, and the share drawn of all others, in percent.
MIN_WORDS = 20
DRAWN_PERCENT = 5
SEED = 42
#: Characters of text that are worked on at a time.
SLICE_CHARS = 2_000_000

#: A-Z become a-z; line breaks, digits, letters and all that is not ASCII stay; the rest separates words.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if b == 10 or b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def _shift_tables() -> np.ndarray:
    """For each k, the CRC-32 of a message followed by 2**k zero bytes, by the four bytes of its CRC-32."""
    steps = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        steps = np.where(steps & 1, (steps >> 1) ^ np.uint32(0xEDB88320), steps >> 1)
    low = np.arange(256, dtype=np.uint32)
    one = [(low << 8 * i >> 8) ^ steps[(low << 8 * i) & 255] for i in range(4)]
    tables = [np.stack(one)]
    for _ in range(31):
        tables.append(np.stack([_shifted(part, tables[-1]) for part in tables[-1]]))
    return np.stack(tables)


def _shifted(crc: np.ndarray, table: np.ndarray) -> np.ndarray:
    return table[0, crc & 255] ^ table[1, crc >> 8 & 255] ^ table[2, crc >> 16 & 255] ^ table[3, crc >> 24]


_SHIFTS = _shift_tables()


def joined_crc(left: np.ndarray, right: np.ndarray, right_bytes: np.ndarray) -> np.ndarray:
    """CRC-32 of messages made of two parts, from those of the parts and the length of the second."""
    crc = left.copy()
    for k in range(int(right_bytes.max()).bit_length() if len(right_bytes) else 0):
        at = np.flatnonzero(right_bytes >> k & 1)
        crc[at] = _shifted(crc[at], _SHIFTS[k])
    return crc ^ right


class _Words:
    """The words of some lines, one after another, with what their runs are hashed from."""

    def __init__(self, lines: pa.Array):
        split = pc.split_pattern(lines, " ")
        flat, owner = split.flatten(), np.repeat(np.arange(len(lines)), pc.list_value_length(split).to_numpy())
        filled = np.flatnonzero(pc.binary_length(flat).to_numpy() > 0)
        coded = flat.take(pa.array(filled)).dictionary_encode()
        distinct = [word.as_py().encode() for word in coded.dictionary]
        codes = coded.indices.to_numpy()
        self.line = owner[filled]
        self.counts = np.bincount(self.line, minlength=len(lines))
        self.ends = np.cumsum(self.counts)
        self.crc = np.array([crc32(w) for w in distinct], dtype=np.uint32)[codes]
        self.after = np.array([crc32(b" " + w) for w in distinct], dtype=np.uint32)[codes]
        self.bytes = np.array([len(w) + 1 for w in distinct], dtype=np.int64)[codes]

    def runs(self, first: np.ndarray, *more: np.ndarray) -> np.ndarray:
        """Buckets of the runs made of the words at the given places."""
        crc = self.crc[first]
        for places in more:
            crc = joined_crc(crc, self.after[places], self.bytes[places])
        return (crc % BUCKETS).astype(np.int64)


class Slice:
    """The features of a run of texts: once per distinct line, and those between lines."""

    def __init__(self, texts: list[str]):
        raw = [text.encode().translate(_LETTERS) for text in texts]
        ends = np.cumsum([0, *map(len, raw)], dtype=np.int64)
        whole = pa.LargeStringArray.from_buffers(len(raw), pa.py_buffer(ends), pa.py_buffer(b"".join(raw)))
        split = pc.split_pattern(whole, "\n")
        coded = split.flatten().dictionary_encode()
        words = _Words(coded.dictionary)
        line = coded.indices.to_numpy()
        text = np.repeat(np.arange(len(texts)), pc.list_value_length(split).to_numpy())
        self.n_texts, self.text, self.occurring = len(texts), text, line
        self.occurrences = np.bincount(line, minlength=len(words.counts))
        self.n_words = np.bincount(text, words.counts[line], len(texts)).astype(np.int64)
        # Inside lines: the runs that end at each word.
        at = np.arange(len(words.line))
        nth = at - (words.ends - words.counts)[words.line]
        second, third = at[nth >= 1], at[nth >= 2]
        self.inner = np.concatenate([words.runs(at), words.runs(second - 1, second), words.runs(third - 2, third - 1, third)])
        self.inner_line = np.concatenate([words.line, words.line[second], words.line[third]])
        # Between lines: the runs that end at the first or second word of a line and begin before it.
        filled = np.flatnonzero(words.counts[line] > 0)
        line, text = line[filled], text[filled]
        head, last, count = (words.ends - words.counts)[line], words.ends[line] - 1, words.counts[line]
        joint = np.flatnonzero(text[1:] == text[:-1]) + 1
        before = last[joint - 1]
        # The word before that one is in the same line, or ends the line before, if there is one.
        earlier = np.where(count[joint - 1] > 1, before - 1,
                           np.where((joint > 1) & (text[joint - 2] == text[joint]), last[joint - 2], -1))
        three, two = earlier >= 0, count[joint] > 1
        own = head[joint]
        self.crossing = np.concatenate([words.runs(before, own), words.runs(earlier[three], before[three], own[three]),
                                        words.runs(before[two], own[two], own[two] + 1)])
        self.crossing_text = np.concatenate([text[joint], text[joint][three], text[joint][two]])

    def bucket_counts(self) -> np.ndarray:
        """Occurrences of the features of each bucket in all texts."""
        inner = np.bincount(self.inner, self.occurrences[self.inner_line], BUCKETS).astype(np.int64)
        return inner + np.bincount(self.crossing, minlength=BUCKETS)

    def weights(self, gains: np.ndarray) -> np.ndarray:
        """The sum of gains over the features of each text, in whole numbers."""
        lines, texts = np.zeros(len(self.occurrences), dtype=np.int64), np.zeros(self.n_texts, dtype=np.int64)
        np.add.at(lines, self.inner_line, gains[self.inner])
        np.add.at(texts, self.text, lines[self.occurring])
        np.add.at(texts, self.crossing_text, gains[self.crossing])
        return texts


def feature_counts(texts: DataFrame) -> DataFrame:
    """bucket and n, the occurrences of its features in the whole ``text`` column; null texts have none."""

    def count(batches):
        total = np.zeros(BUCKETS, dtype=np.int64)
        for batch in batches:
            for part in slices((text.as_py() for text in batch.column(0)), SLICE_CHARS):
                total += Slice(part).bucket_counts()
        filled = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(total[filled])], ["bucket", "n"])

    return texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))


def bucket_gains(corpus: DataFrame, target: DataFrame) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share of the target and of the corpus, rounded down."""
    def counts(texts: DataFrame) -> list[int]:
        found = dict(map(tuple, feature_counts(texts).collect()))  # one number per bucket
        return [found.get(bucket, 0) for bucket in range(BUCKETS)]

    s, t = counts(corpus), counts(target)
    in_corpus, in_target = float(sum(s) + BUCKETS), float(sum(t) + BUCKETS)
    return np.array([math.floor(1000 * math.log((y + 1) * in_corpus / ((x + 1) * in_target))) for x, y in zip(s, t)], dtype=np.int64)


def weighed(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """doc_id, n_words, n_features and weight for every row of ``docs`` (doc_id, text)."""

    def weigh(batches):
        for batch in batches:
            at = 0
            for part in slices((text.as_py() for text in batch.column(1)), SLICE_CHARS):
                own = Slice(part)
                n = own.n_words
                features = n + np.maximum(n - 1, 0) + np.maximum(n - 2, 0)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(part)), pa.array(n), pa.array(features),
                                                  pa.array(own.weights(gains))], ["doc_id", "n_words", "n_features", "weight"])
                at += len(part)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(weigh, f"doc_id {kind}, n_words long, n_features long, weight long")


def resample(docs: DataFrame, target: DataFrame, percent: int = DRAWN_PERCENT, seed: int = SEED) -> DataFrame:
    """doc_id, n_features, weight, score and rank for every row of ``docs``; drawn rows have a rank, from 1.

    ``percent`` of the documents with at least MIN_WORDS words are drawn, by
    descending score and then ascending doc_id. The noise depends on seed and
    doc_id alone, so a repeated run draws the same documents and rows that
    repeat an id share their noise. Null and empty texts weigh nothing. Other
    columns of ``docs`` are ignored.
    """
    noise = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    gumbel = F.floor(-1000 * F.log(-F.log((noise.cast("double") + 0.5) / 4294967296)))
    scored = stored(weighed(docs, bucket_gains(docs, target)).withColumn("score", F.col("weight") + gumbel), "resampling-scores")
    ordered = global_order(scored.where(F.col("n_words") >= MIN_WORDS), [desc("score"), asc("doc_id")])
    drawn = F.col("position") <= F.floor(percent * F.col("total_rows") / 100)
    columns = ["doc_id", "n_features", "weight", "score"]
    short = scored.where(F.col("n_words") < MIN_WORDS).select(*columns, F.lit(None).cast("long").alias("rank"))
    return ordered.select(*columns, F.when(drawn, F.col("position")).alias("rank")).unionByName(short)


def benchmark_like_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Draw the documents that look most like the benchmark's texts."""
    return resample(spark.read.parquet(f"{base_dir}/documents.parquet"), spark.read.parquet(f"{base_dir}/benchmark.parquet"))
