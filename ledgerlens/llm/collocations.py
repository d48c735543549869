"""Frequent phrases of each language, counted in passes over the texts.

Each pass counts phrases that are one word longer than those of the pass before.
A phrase can only be frequent if its first and last words without the other end
are, so only such candidates are counted. Which phrases were frequent is sent to
the workers as a table of bits of a fixed size; two phrases may share a bit, which
lets a rare candidate through to the counting but never drops one. No text and no
occurrence is stored, and the memory of a task doesn't depend on how much it reads.

Only single words are read as text. A longer phrase is counted by two 64-bit
numbers, one for its first words and one for its last word, and is spelt by joining
those once it is known to be frequent.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ledgerlens.llm.documents import read
from ledgerlens.llm.words import _LOWER, Words, chunks, distinct, text_buffer
from ledgerlens.session import work_path

CHUNK, HELD, SENT = 1 << 18, 1 << 18, 1 << 17  # bytes of text at once, phrases counted together, rows of a batch
SPELT = 1 << 17  # words spelt out together
TURN = 13  # bits by which the first words of a phrase are turned before the last one joins them
LONGEST, LEAST, TOP = 5, 100, 2000
SHARED_IDS = 2_000_000  # 16 MB for each worker
_PIECE_END, _SPACE = np.zeros(256, bool), np.zeros(256, bool)
_PIECE_END[list(b".,;:!?\n\v\f\r")] = True
_SPACE[list(b" \t")] = True
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _find(texts: pa.Array, langs: np.ndarray) -> tuple[Words, np.ndarray, np.ndarray]:
    """Words of a chunk, a hash of each with its language, and their places; a place is skipped after each piece."""
    data, offsets = text_buffer(texts)
    data = _LOWER[data]
    solid = ~(_PIECE_END | _SPACE)[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    begins, stops = solid.copy(), solid.copy()
    begins[1:] &= ~solid[:-1] | edge[1:-1]
    stops[:-1] &= ~solid[1:] | edge[1:-1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    words = Words(data, offsets, starts, ends, np.searchsorted(offsets, starts, "right") - 1)
    pieces = np.cumsum(_PIECE_END[data])[starts] if len(starts) else starts
    new = np.ones(len(starts), np.int64)
    new[1:] += (pieces[1:] != pieces[:-1]) | (words.rows[1:] != words.rows[:-1])
    return words, words.byte_hashes(starts, ends) ^ (langs[words.rows] * _STEP), np.cumsum(new)


def hash_name(name: str) -> int:
    """A 64-bit number for a language, the same in every process."""
    data = np.frombuffer(name.encode() or b"\0", np.uint8)
    one = np.array([0]), np.array([len(data)])
    return int(Words(data, one[0], *one, one[0]).byte_hashes(*one)[0])


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, Words, np.ndarray, np.ndarray]]:
    """The languages, words, hashes and places of each chunk that has words."""
    salts: dict[str, int] = {}
    for part in chunks(batches, limit=CHUNK):
        names = part.column("lang").dictionary_encode()
        own = [salts.setdefault(x, hash_name(x)) for x in names.dictionary.to_pylist()]
        found = _find(part.column("text"), np.array(own, np.uint64)[names.indices.to_numpy()])
        if len(found[1]):
            yield part.column("lang"), *found


def _joined(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Ids of phrases from those of their first words and of their last word."""
    return (first << np.uint64(TURN) | first >> np.uint64(64 - TURN)) ^ last


def _joined_column(first: str, last: str) -> Column:
    turned = F.shiftleft(first, TURN).bitwiseOR(F.shiftrightunsigned(first, 64 - TURN))
    return turned.bitwiseXOR(F.col(last))


def _together(places: np.ndarray, size: int) -> np.ndarray:
    """Whether the `size` words from each place on stand in one piece."""
    return places[size - 1 :] - places[: len(places) - size + 1] == size - 1


def _has(bits: np.ndarray, ids: np.ndarray) -> np.ndarray:
    at = ids % np.uint64(8 * len(bits))
    return (bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def _candidates(hashes: np.ndarray, places: np.ndarray, size: int, bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First words and last word of the phrases of a chunk whose two parts of one word less may be frequent."""
    if len(hashes) < size:
        return hashes[:0], hashes[:0]
    ids = hashes
    for shorter in range(2, size):
        ids = _joined(ids[:-1], hashes[shorter - 1 :])
    known = _has(bits, ids)
    at = np.flatnonzero(known[:-1] & known[1:] & _together(places, size))
    return ids[at], hashes[at + size - 1]


def _count(docs: DataFrame, size: int, bits: np.ndarray, least: int) -> DataFrame:
    """The frequent phrases of `size` words: ids of the first words and of the last word, and f.

    Python counts few phrases at once and so needs little memory; Spark adds up the counts of a task before it sends them.
    """
    shared = docs.sparkSession.sparkContext.broadcast(bits)

    def sums(held: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        first, last = map(np.concatenate, zip(*held))
        _, at, counts = np.unique(_joined(first, last), return_index=True, return_counts=True)
        whole = pa.RecordBatch.from_arrays(
            [pa.array(x.view(np.int64)) for x in (first[at], last[at], counts)], ["first", "last", "f"])
        yield from (whole.slice(i, SENT) for i in range(0, len(at), SENT))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []
        for _, _, hashes, places in _chunks(batches):
            held.append(_candidates(hashes, places, size, shared.value))
            if sum(len(first) for first, _ in held) >= HELD:
                yield from sums(held)
                held = []
        if held:
            yield from sums(held)

    counts = docs.mapInArrow(run, "first long, last long, f long").groupBy("first", "last").agg(F.sum("f").alias("f"))
    return counts.where(F.col("f") >= least)


def _bits(ids: DataFrame, shared_ids: int) -> np.ndarray:
    """A table of 64 bits for each of `shared_ids`, with those of the given ids set."""
    size = 64 * max(shared_ids, 1)
    bits = np.zeros(size // 8, np.uint8)
    # An id is read as an unsigned number, as the workers do.
    at = F.pmod(F.pmod("id", F.lit(size)) + F.when(F.col("id") < 0, F.lit(2**64 % size)).otherwise(F.lit(0)), F.lit(size)) + 1
    pages = ids.select(at.alias("at")).groupBy(F.bitmap_bucket_number("at").alias("page")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("at")).alias("bits"))
    for r in pages.toLocalIterator():
        own = np.frombuffer(r.bits, np.uint8)
        start = (r.page - 1) * len(own)
        bits[start : start + len(own)] = own[: len(bits) - start]
    return bits


def _spell(words: Words, at: np.ndarray) -> pa.Array:
    starts, ends = words.starts[at], words.ends[at]
    bounds = np.concatenate([[0], np.cumsum(ends - starts)])
    places = np.repeat(starts - bounds[:-1], ends - starts) + np.arange(bounds[-1])
    return pa.StringArray.from_buffers(len(at), pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(words.data[places]))


def _words(docs: DataFrame, least: int) -> DataFrame:
    """Stores the frequent words of each language: id, lang, phrase, f."""
    def sums(held: list[tuple]) -> Iterator[pa.RecordBatch]:
        ids, first, group = distinct(np.concatenate([h[0] for h in held]))
        counts = np.bincount(group, np.concatenate([h[1] for h in held]), len(ids)).astype(np.int64)
        langs, words = (pa.concat_arrays([h[i] for h in held]).take(pa.array(first)) for i in (2, 3))
        whole = pa.RecordBatch.from_arrays([pa.array(ids.view(np.int64)), langs, words, pa.array(counts)],
                                           ["id", "lang", "phrase", "f"])
        yield from (whole.slice(i, SENT) for i in range(0, len(ids), SENT))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        for langs, words, hashes, _ in _chunks(batches):
            ids, first, group = distinct(hashes)
            held.append((ids, np.bincount(group), langs.take(pa.array(words.rows[first])), _spell(words, first)))
            if sum(len(h[0]) for h in held) >= SPELT:
                yield from sums(held)
                held = []
        if held:
            yield from sums(held)

    counts = docs.mapInArrow(run, "id long, lang string, phrase string, f long").groupBy("id", "lang", "phrase")
    return _store(counts.agg(F.sum("f").alias("f")).where(F.col("f") >= least), "words")


def _spelt(counts: DataFrame, shorter: DataFrame, words: DataFrame) -> DataFrame:
    """Stores counted phrases with their spelling, from the frequent phrases of one word less and the frequent words."""
    first = shorter.select(F.col("id").alias("first"), "lang", F.col("phrase").alias("_first"))
    last = words.select(F.col("id").alias("last"), F.col("phrase").alias("_last"))
    return _store(counts.join(first, "first").join(last, "last").select(
        _joined_column("first", "last").alias("id"), "lang", F.concat_ws(" ", "_first", "_last").alias("phrase"), "f"), "phrases")


def _totals(docs: DataFrame) -> DataFrame:
    """The number of words of each language: lang, n."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for langs, words, _, _ in _chunks(batches):
            yield pa.RecordBatch.from_arrays(
                [langs, pa.array(np.bincount(words.rows, minlength=len(langs)).astype(np.int64))], ["lang", "n"])

    return docs.mapInArrow(run, "lang string, n long").groupBy("lang").agg(F.sum("n").alias("n"))


def _store(frame: DataFrame, name: str) -> DataFrame:
    path = work_path(frame.sparkSession, "phrases", name)
    frame.write.parquet(path)
    return frame.sparkSession.read.parquet(path)


def mine(docs: DataFrame, least: int = LEAST, longest: int = LONGEST,
         shared_ids: int = SHARED_IDS) -> tuple[DataFrame, DataFrame]:
    """All phrases of 1 to `longest` words that occur at least `least` times in their language.

    Returns the phrases (lang, phrase with single spaces, f) and the number of
    words of each language (lang, n). A-Z count as a-z; a null text has no words, a
    null language is 'und'; repeated rows count each time. The texts are read
    `longest` + 1 times. `shared_ids` sets the size of the table of frequent phrases
    that each worker holds, 8 bytes for each; more phrases than that share its bits,
    which costs time but changes no result.
    """
    docs = docs.select("text", F.coalesce("lang", F.lit("und")).alias("lang"))
    words = _words(docs, least)
    found = [words]
    for size in range(2, longest + 1):
        bits = _bits(found[-1], shared_ids)
        if not bits.any():
            break
        found.append(_spelt(_count(docs, size, bits, least), found[-1], words))
    phrases = functools.reduce(DataFrame.union, found).select("lang", "phrase", "f")
    return phrases, _store(_totals(docs), "totals")


def _score(a: str, n: str, l: str, r: str) -> Column:
    """floor(1000 a n / (l r)), exact up to 38 digits."""
    whole = DecimalType(19, 0)
    above = (F.lit(1000) * F.col(a)).cast(whole) * F.col(n).cast(whole)
    return F.call_function("div", above, F.col(l).cast(whole) * F.col(r).cast(whole))


def rank(phrases: DataFrame, totals: DataFrame, top: int = TOP) -> DataFrame:
    """The `top` phrases of each language whose words stand together more often than their parts would by chance.

    A phrase is cut in two where that explains it best: the lowest score of all
    cuts counts. Phrases that only occur inside one longer phrase are left out;
    a phrase that is one word longer shows that already.
    """
    def part(size: Column) -> Column:
        """The first words of a phrase, or the last ones for a negative size."""
        return F.call_function("substring_index", "phrase", F.lit(" "), size)

    sized = phrases.withColumn("size", F.size(F.split("phrase", " ")))
    size = F.col("size")
    longer = sized.where(size > 2).select(
        "lang", F.explode(F.array(part(size - 1), part(1 - size))).alias("phrase"),
        F.col("f").alias("_f")).groupBy("lang", "phrase").agg(F.max("_f").alias("_f"))
    open_ones = (sized.where(size > 1).withColumnRenamed("f", "a").join(longer, ["lang", "phrase"], "left")
                 .where(F.coalesce(F.col("_f") < F.col("a"), F.lit(True))).drop("_f"))

    cuts = open_ones.withColumn("k", F.explode(F.sequence(F.lit(1), size - 1)))
    cuts = cuts.withColumns({"_left": part(F.col("k")), "_right": part(F.col("k") - size)})
    for side, name in (("_left", "l"), ("_right", "r")):
        cuts = cuts.join(phrases.select("lang", F.col("phrase").alias(side), F.col("f").alias(name)), ["lang", side])
    lowest = (cuts.join(F.broadcast(totals), "lang").withColumn("score", _score("a", "n", "l", "r"))
              .groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return (lowest.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))


def language_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest phrases of each language in the documents table."""
    return rank(*mine(read(spark, data_dir, "documents")))
