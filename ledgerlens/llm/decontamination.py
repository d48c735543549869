"""Benchmark passages inside documents, with DataFrame functions only.

  1. A document's five-word shingles are looked up among those of the benchmark.
     A window can only resemble an item if they share one, so each hit gives the
     window, as long as the item, that lines up with it.
  2. These windows get SimHash fingerprints. Items within the radius are found
     by bit blocks: one of radius + 1 blocks must be equal.
  3. The share of common shingles, counted with repeats, decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.documents import read
from ledgerlens.llm.skew import send_small

SHINGLE, SIMILARITY = 5, 0.8
#: At a similarity of 0.8, fingerprints differ in 10 bits on average; over 20 in 1 of 10,000 cases.
RADIUS = 20


def _shingles(text: Column) -> Column:
    """Hashes of all runs of five words in lower case; words are runs of letters and digits."""
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    return F.transform(words, lambda w: F.xxhash64(w))


def _runs(hashes: str) -> Column:
    """Shingles from a column of word hashes; none for fewer than five words."""
    last = f"greatest(size({hashes}) - {SHINGLE - 1}, 0)"
    parts = ", ".join(f"get({hashes}, i + {k})" for k in range(1, SHINGLE))
    return F.expr(f"transform(slice({hashes}, 1, {last}), (h, i) -> xxhash64(h, {parts}))")


def _fingerprint(shingles: str) -> Column:
    """A bit is set if over half the shingles have it."""
    ones = f"size(filter({shingles}, x -> (shiftright(x, b) & 1L) = 1L))"
    return F.expr(f"aggregate(sequence(0, 63), 0L, (a, b) -> a | if(2 * {ones} > size({shingles}), shiftleft(1L, b), 0L))")


def _blocks(bits: str) -> Column:
    edges = [64 * i // (RADIUS + 1) for i in range(RADIUS + 2)]
    return F.array(*(F.struct(F.lit(i).alias("block"), F.expr(
        f"shiftrightunsigned({bits}, {a}) & {(1 << (b - a)) - 1}L").alias("value"))
        for i, (a, b) in enumerate(zip(edges, edges[1:]))))


def _similarity(a: str, b: str) -> Column:
    """Common shingles over all shingles, each as often as it occurs."""
    count = "size(filter({0}, y -> y = x))"
    common = (f"aggregate(array_intersect({a}, {b}), 0, "
              f"(s, x) -> s + least({count.format(a)}, {count.format(b)}))")
    return F.expr(f"{common} / (size({a}) + size({b}) - {common})")


def find_leaks(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Documents with a passage like a benchmark item: the best window for each document and item.

    `first_word` counts from 0. Items of fewer than five words and rows without
    an id take no part, nor do null and empty texts. Repeated rows count once;
    texts that share an id are searched one by one, and `version`, a hash of the
    text, tells them apart.
    """
    items = (benchmark.select("item_id", _shingles(F.col("text")).alias("words")).where("item_id is not null")
             .select("item_id", _runs("words").alias("item")).where("size(item) > 0").distinct())
    items = items.withColumn("n", F.size("item")).withColumn("item_bits", _fingerprint("item")).checkpoint()
    known = send_small(items.select("n", F.posexplode("item").alias("place", "shingle")).distinct())

    rows = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null and text is not null")
    rows = rows.select("doc_id", F.xxhash64("text").alias("version"), _shingles(F.col("text")).alias("words"))
    hits = rows.select("doc_id", "version", F.posexplode(_runs("words")).alias("at", "shingle")).join(known, "shingle")
    windows = hits.groupBy("doc_id", "version").agg(
        F.collect_set(F.struct((F.col("at") - F.col("place")).alias("start"), "n")).alias("windows")).checkpoint()

    spans = rows.join(send_small(windows), ["doc_id", "version"]).select(
        "doc_id", "version", _runs("words").alias("all"), "windows")
    spans = spans.select("doc_id", "version", F.expr(
        "transform(windows, w -> struct(greatest(w.start, 0) as first_word, w.n as n, "
        "slice(all, greatest(w.start, 0) + 1, w.n + least(w.start, 0)) as window))").alias("windows"))
    spans = spans.select("doc_id", "version", F.inline("windows")).withColumn("bits", _fingerprint("window"))
    blocks = items.select("item_id", "n", "item", "item_bits", F.explode(_blocks("item_bits")).alias("key"))
    near = spans.select("*", F.explode(_blocks("bits")).alias("key")).join(
        send_small(blocks), ["n", "key"]).where(F.expr(f"bit_count(bits ^ item_bits) <= {RADIUS}"))
    near = near.dropDuplicates(["doc_id", "version", "item_id", "first_word", "bits"])
    alike = near.withColumn("similarity", _similarity("window", "item")).where(F.col("similarity") >= similarity)
    best = F.max(F.struct("similarity", (-F.col("first_word")).alias("place"), "n")).alias("best")
    return alike.groupBy("doc_id", "version", "item_id").agg(best).select(
        "doc_id", "item_id", "best.similarity", (-F.col("best.place")).alias("first_word"),
        (F.col("best.n") + SHINGLE - 1).alias("n_words"), "version")


def document_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in any document."""
    return find_leaks(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark")).drop("version")
