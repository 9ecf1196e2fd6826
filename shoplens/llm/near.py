"""Near-duplicate documents by a multi-index Hamming join over MinHash signatures.

The signature of a document is one short hash (b bits) per random permutation
of its five-word shingles. It is cut into chunks. If two signatures differ in
few enough places, then by the pigeonhole principle at least one chunk differs
in at most one place. So each chunk is indexed once for every place that may
be wrong, by the other places alone, and every pair of signatures within the
distance shares a key. Pairs that share a key are compared on their full
shingle sets before they count as links.

Equal shingle sets are first folded into one class. Classes that share a key
are not all paired: every class is first tried against the class that its keys
agree on, and only pairs that those links leave in different components are
looked at one by one.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, BooleanType, LongType, StructField, StructType

from shoplens.llm.storage import stored
from shoplens.llm.wordcodes import slices
from shoplens.operators.graph import connect

SHINGLE_WORDS = 5
MIN_PERCENT = 75
#: Signature: CHUNKS x CHUNK_PLACES hashes of BITS bits. All pairs that differ in at most 2 * CHUNKS - 1 places are found;
#: a pair at the similarity threshold is missed with a chance of about 2 in a million.
CHUNKS, CHUNK_PLACES, BITS = 10, 4, 16
PLACES = CHUNKS * CHUNK_PLACES
#: Fewer equal places than this never go with a similarity at the threshold (a chance below 1 in 10 million).
MIN_EQUAL = 15
#: The smallest shingle hashes of a set, kept as a sample that is comparable between sets, and the standard errors
#: allowed for chance when two samples are compared.
SAMPLE, CERTAINTY = 128, 5.2
_PAD = np.uint32(0xFFFFFFFF)
#: Characters of text whose words are held at a time.
SLICE_CHARS = 500_000
#: Size of the bitmap that tells which texts a comparison needs (8 MB).
FILTER_BITS = 1 << 26
#: Classes of one key that are compared in one piece of work.
BLOCK = 1000

_rng = np.random.default_rng(20240229)
_FACTORS = _rng.integers(1, 1 << 62, PLACES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts) -> list[np.ndarray]:
    """Sorted distinct 64-bit shingle hashes of each text; an empty array without words.

    A-Z count as a-z; words end at ASCII white space. A text with fewer than
    five words has its whole word sequence as its only shingle.
    """
    words = [(t or "").encode().lower().split() for t in texts]
    flat = np.array(list(itertools.chain.from_iterable(words)), dtype=object)
    hashed = pd.util.hash_array(flat) if len(flat) else np.zeros(0, dtype=np.uint64)
    sets, at = [], 0
    for own in words:
        h = hashed[at:at + len(own)]
        at += len(own)
        size = min(SHINGLE_WORDS, len(h))
        mixed = np.full(max(len(h) - size + 1, 0) if size else 0, size, dtype=np.uint64)
        for i in range(size):
            mixed = (mixed ^ h[i:i + len(mixed)]) * _MIX
            mixed ^= mixed >> np.uint64(29)
        sets.append(np.unique(mixed))
    return sets


def bounded_sets(texts) -> Iterator[np.ndarray]:
    """The shingle sets one by one, with the words of a bounded run of texts in memory at a time."""
    for part in slices(texts, SLICE_CHARS):
        yield from shingle_sets(part)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest hash under each permutation, cut to BITS bits."""
    least = np.full(PLACES, ~np.uint64(0))
    for at in range(0, len(shingles), 8192):  # bounds the memory of very long texts
        least = np.minimum(least, (shingles[None, at:at + 8192] * _FACTORS[:, None]).min(axis=1))
    return ((least * _MIX) >> np.uint64(64 - BITS)).astype(np.uint16)


def sample(shingles: np.ndarray) -> np.ndarray:
    """The smallest hashes of a sorted set, cut to 32 bits and padded to a fixed length."""
    kept = np.full(SAMPLE, _PAD)
    kept[:len(shingles)] = np.minimum(shingles[:SAMPLE] >> np.uint64(32), _PAD - np.uint32(2))
    return kept


class Samples:
    """Compares the samples of many sets, telling which pairs may reach the threshold.

    Two samples together show the part of both sets below the smaller of their
    last hashes. The less of the union they show, the wider the allowance for
    chance; short sets are shown whole and so compared exactly.
    """

    def __init__(self, rows: pd.Series, sizes: np.ndarray):
        values = np.frombuffer(b"".join(rows), dtype=np.uint32)
        distinct, codes = np.unique(values, return_inverse=True)
        self.codes, self.sizes = codes.reshape(-1, SAMPLE), sizes
        pad = np.searchsorted(distinct, _PAD)
        self.last = np.where(self.codes[:, -1] == pad, pad - 1, self.codes[:, -1])
        self.mark = np.zeros(len(distinct), dtype=bool)

    def may_match(self, one: int, others: np.ndarray) -> np.ndarray:
        last = np.minimum(self.last[others], self.last[one])
        theirs, own = self.codes[others], self.codes[one]
        inside = theirs <= last[:, None]
        self.mark[own] = True
        shared = (self.mark[theirs] & inside).sum(axis=1)
        self.mark[own] = False
        shown = np.maximum(inside.sum(axis=1) + np.searchsorted(own, last, side="right") - shared, 1)
        wanted = MIN_PERCENT / 100
        union = np.maximum((self.sizes[others] + self.sizes[one]) / (1 + wanted), shown)
        doubt = CERTAINTY * np.sqrt(wanted * (1 - wanted) / shown * (1 - shown / union)) + 0.005
        return shared >= (wanted - doubt) * shown


SKETCH = StructType([StructField("n_shingles", LongType()), StructField("class_key", BinaryType()),
                     StructField("signature", BinaryType()), StructField("sample", BinaryType())])


@F.pandas_udf(SKETCH)
def sketch(texts: pd.Series) -> pd.DataFrame:
    """Set size, a 128-bit digest of the set, signature and sample (all three null for an empty set)."""
    rows = []
    for s in bounded_sets(texts):
        rows.append((len(s), hashlib.blake2b(s.tobytes(), digest_size=16).digest(), signature(s).tobytes(),
                     sample(s).tobytes()) if len(s) else (0, None, None, None))
    return pd.DataFrame(rows, columns=SKETCH.names)


@F.pandas_udf(ArrayType(LongType()))
def chunk_keys(signatures: pd.Series) -> pd.Series:
    """The keys of each signature: every chunk without each of its places in turn."""
    places = np.frombuffer(b"".join(signatures), dtype=np.uint16).reshape(-1, CHUNKS, CHUNK_PLACES).astype(np.uint64)
    keys = np.empty((len(places), CHUNKS, CHUNK_PLACES), dtype=np.uint64)
    for wrong in range(CHUNK_PLACES):
        mixed = np.broadcast_to((np.arange(CHUNKS) * CHUNK_PLACES + wrong).astype(np.uint64), places.shape[:2])
        for i in range(CHUNK_PLACES):
            if i != wrong:
                mixed = (mixed ^ places[:, :, i]) * _MIX
                mixed = mixed ^ (mixed >> np.uint64(31))
        keys[:, :, wrong] = mixed
    return pd.Series(list(keys.reshape(len(places), -1).view(np.int64)))


@F.pandas_udf(BooleanType())
def similar(a: pd.Series, b: pd.Series) -> pd.Series:
    """Whether the full shingle sets of two texts reach MIN_PERCENT."""
    distinct = {t: None for t in itertools.chain(a, b)}
    for text, own in zip(list(distinct), bounded_sets(list(distinct))):
        distinct[text] = own
    linked = []
    for left, right in zip(a, b):
        x, y = distinct[left], distinct[right]
        shared = len(np.intersect1d(x, y, assume_unique=True))
        linked.append(100 * shared >= MIN_PERCENT * (len(x) + len(y) - shared))
    return pd.Series(linked)


def mostly_in(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """The ``rows`` whose id is in ``ids``, and a few others, found without moving them.

    The ids mark bits in a bitmap of fixed size, so any number of them is no
    burden; the fuller the bitmap, the more other rows get through.
    """
    place = F.pmod(F.xxhash64("id"), F.lit(FILTER_BITS)) + 1
    marked = np.zeros(FILTER_BITS // 8, dtype=np.uint8)
    for part in (ids.select(place.alias("place")).groupBy(F.bitmap_bucket_number("place").alias("part"))
                 .agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits")).collect()):
        own = np.frombuffer(part.bits, dtype=np.uint8)
        marked[(part.part - 1) * len(own):part.part * len(own)] = own
    shared = rows.sparkSession.sparkContext.broadcast(marked)

    def is_marked(places: pd.Series) -> pd.Series:
        at = places.to_numpy() - 1
        return pd.Series(shared.value[at >> 3] >> (at & 7) & 1 == 1)

    return rows.where(F.pandas_udf(is_marked, BooleanType())(place))


def confirmed(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) of class ids whose full sets are similar enough. ``texts`` has id and text."""
    ends = stored(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "near-compared")
    needed = mostly_in(texts, ends).join(ends, "id", "left_semi")
    left = needed.select(F.col("id").alias("a"), F.col("text").alias("text_a"))
    right = needed.select(F.col("id").alias("b"), F.col("text").alias("text_b"))
    return pairs.join(left, "a").join(right, "b").where(similar("text_a", "text_b")).select("a", "b")


def first_shared(equal: np.ndarray) -> np.ndarray:
    """The first key that each pair shares, from the places where its signatures are equal.

    Pairs share many keys. Each is looked at under this one alone.
    """
    chunks = equal.reshape(-1, CHUNKS, CHUNK_PLACES)
    first = (chunks.sum(axis=2) >= CHUNK_PLACES - 1).argmax(axis=1)
    return first * CHUNK_PLACES + chunks[np.arange(len(chunks)), first].argmin(axis=1)


def _groups(batches):
    """Whole pieces of work from rows sorted by piece, however they are cut into batches."""
    rest = None
    for rows in batches:
        rows = pd.concat([rest, rows], ignore_index=True) if rest is not None else rows
        piece = rows[["key", "low", "high"]].to_numpy()
        starts = np.flatnonzero(np.r_[True, (piece[1:] != piece[:-1]).any(axis=1)]) if len(rows) else [0]
        yield rows, starts[:-1], starts[1:]
        rest = rows.iloc[starts[-1]:]
    if rest is not None:
        yield rest, np.array([0]), np.array([len(rest)])


def _apart_pairs(batches):
    """Pairs inside each piece of work that lie in different components and may be similar enough.

    The sizes of two sets alone rule out many pairs that are not, and the
    signatures and samples nearly all others.
    """
    for rows, starts, ends in _groups(batches):
        if not len(rows):
            continue
        signs = np.frombuffer(b"".join(rows["signature"]), dtype=np.uint16).reshape(-1, PLACES)
        ids, labels, sizes, block = (rows[c].to_numpy() for c in ("id", "label", "n_shingles", "block"))
        samples, slots = Samples(rows["sample"], sizes), rows["slot"].to_numpy()
        lows, highs = rows["low"].to_numpy(), rows["high"].to_numpy()
        found = [np.zeros((0, 2), dtype=np.int64)]
        for start, end in zip(starts, ends):
            inside = np.arange(start, end)
            same = lows[start] == highs[start]
            for i in inside[block[start:end] == lows[start]]:
                others = inside if same else inside[block[start:end] == highs[start]]
                fits = labels[others] != labels[i]
                if same:
                    fits &= ids[others] > ids[i]
                fits &= 100 * np.minimum(sizes[others], sizes[i]) >= MIN_PERCENT * np.maximum(sizes[others], sizes[i])
                others = others[fits]
                equal = signs[others] == signs[i]
                others = others[(equal.sum(axis=1) >= MIN_EQUAL) & (first_shared(equal) == slots[start])]
                others = others[samples.may_match(i, others)]
                if len(others):
                    found.append(np.stack([np.minimum(ids[others], ids[i]), np.maximum(ids[others], ids[i])], axis=1))
        both = np.concatenate(found)
        yield pd.DataFrame({"a": both[:, 0], "b": both[:, 1]})


def shared_keys(classes: DataFrame) -> DataFrame:
    """Every key that several classes have, per class: key, id, slot, the smallest class (``leader``) and the number of classes.

    Each class has many keys, far more than the size of its table suggests to
    Spark. The join is told to merge, so that they never go through one process.
    """
    keys = classes.select("id", F.posexplode(chunk_keys("signature")).alias("slot", "key"))
    leaders = keys.groupBy("key").agg(F.min("id").alias("leader"), F.count("*").alias("n")).where("n > 1")
    return keys.hint("merge").join(leaders, "key")


def _links(classes: DataFrame, texts: DataFrame) -> DataFrame:
    """Component ``label`` of every class ``id`` that is linked to another.

    ``classes`` has id, n_shingles, signature and sample; ``texts`` has id and text.
    """
    shared = stored(shared_keys(classes), "near-keys")
    # First try each class against the one smaller class that most of its keys lead to.
    votes = shared.where("id != leader").groupBy("id", "leader").count()
    best = votes.groupBy("id").agg(F.max(F.struct("count", (-F.col("leader")).alias("leader"))).alias("best"))
    tried = stored(best.select((-F.col("best.leader")).alias("a"), F.col("id").alias("b")), "near-tried")
    first = stored(confirmed(tried, texts), "near-links")
    labels = connect(first).select(F.col("node").alias("id"), "label")
    # Then look at what shares a key and still lies apart.
    members = stored(shared.join(labels, "id", "left").select("key", "slot", "n", "id", F.coalesce("label", "id").alias("label")),
                     "near-members")
    apart = members.groupBy("key").agg(F.min("label").alias("x"), F.max("label").alias("y")).where("x != y")
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    rows = (members.hint("merge").join(apart.select("key"), "key").join(classes, "id")
            .withColumns({"blocks": blocks, "block": F.pmod(F.xxhash64("id"), blocks).cast("int")})
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .select("key", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                    "slot", "id", "label", "n_shingles", "block", "signature", "sample"))
    pairs = (rows.repartition("key", "low", "high").sortWithinPartitions("key", "low", "high")
             .mapInPandas(_apart_pairs, "a long, b long"))
    second = confirmed(stored(pairs, "near-pairs"), texts)
    return connect(first.unionByName(second)).select(F.col("node").alias("id"), "label")


def _row_key():
    return F.xxhash64("doc_id", "text")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, component_id, kept and row_key for every row of ``docs`` (doc_id long, text).

    ``component_id`` is the smallest doc_id that links reach. Texts without
    words, and rows without an id, link to nothing and are kept.
    """
    docs = docs.select("doc_id", "text")
    rows = stored(docs.select("doc_id", _row_key().alias("row_key"), sketch("text").alias("s"))
                  .select("doc_id", "row_key", "s.*"), "near-sketches")
    classes = (rows.where(F.col("class_key").isNotNull() & F.col("doc_id").isNotNull()).groupBy("class_key")
               .agg(F.min("doc_id").alias("id"), F.max("n_shingles").alias("n_shingles"),
                    F.max("signature").alias("signature"), F.max("sample").alias("sample")))
    classes = stored(classes, "near-classes")
    texts = docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").alias("id"), "text")
    labels = _links(classes.drop("class_key"), texts)
    named = classes.join(labels, "id", "left").select("class_key", F.coalesce("label", "id").alias("component"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return (rows.join(named, "class_key", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"),
                    F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"), "row_key"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` without near-duplicates: the row with the smallest id of each group stays, with all its columns."""
    judged = stored(near_duplicates(docs), "near-judged")
    dropped = judged.where("not kept").select("row_key").distinct()
    left = docs.select(F.struct("*").alias("doc"), _row_key().alias("row_key")).join(dropped, "row_key", "left_anti")
    # Rows that repeat both id and text are all kept so far; one of them is enough.
    repeated = judged.where("kept and doc_id is not null").groupBy("row_key").count().where("count > 1").select("row_key")
    once = left.join(repeated, "row_key", "left_semi").dropDuplicates(["row_key"])
    return left.join(repeated, "row_key", "left_anti").unionByName(once).select("doc.*")


def document_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(spark.read.parquet(f"{base_dir}/documents.parquet")).drop("row_key")
