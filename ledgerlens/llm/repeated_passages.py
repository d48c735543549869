"""Repeated passages across documents: hashed lines and sentences, of which the first stays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.documents import read
from ledgerlens.llm.skew import join_counted
from ledgerlens.llm.words import chunks, find_words, segment_hashes
from ledgerlens.session import work_path

MIN_WORDS = 6
UNITS = "doc_id long, digest long, begin long, end long, word long, words long"


def find_units(texts: pa.Array, least: int = MIN_WORDS) -> tuple[np.ndarray, ...]:
    """Row, digest, first and last character (end exclusive), first word and words of each unit.

    A unit is a whole line of any length, or a run of sentences with at least
    `least` words that has no more of them than it needs from its first sentence
    on, or back from its last. Sentences end at line ends and after words that end
    in a full stop, question or exclamation mark. So a passage is found inside
    longer lines and over several, together with its short sentences, but a short
    sentence alone, which recurs by chance, is not. The digest ignores A-Z case and
    the kind of white space.
    """
    words = find_words(texts)
    data, starts, ends = words.data, words.starts, words.ends
    if not len(starts):
        return (np.zeros(0, np.int64),) * 6
    lines = np.concatenate([[0], np.cumsum(data == 10)])
    line = np.ones(len(starts), bool)
    last = data[ends[:-1] - 1]
    line[1:] = (words.rows[1:] != words.rows[:-1]) | (lines[starts[1:]] > lines[ends[:-1]])
    cut = line.copy()
    cut[1:] |= (last == 46) | (last == 33) | (last == 63)
    first, whole = np.flatnonzero(cut), np.flatnonzero(line)
    stop, row = np.append(first[1:], len(starts)), words.rows[first]
    on = np.searchsorted(stop, first + least)
    back = np.searchsorted(first, stop - least, "right") - 1
    fits = (on < len(first)) & (row[np.minimum(on, len(first) - 1)] == row)
    fits_back = (back >= 0) & (row[np.maximum(back, 0)] == row)
    begins = np.concatenate([first[fits], first[back[fits_back]], whole])
    stops = np.concatenate([stop[on[fits]], stop[fits_back], np.append(whole[1:], len(starts))])
    first, stop = np.divmod(np.unique(begins * (len(starts) + 1) + stops), len(starts) + 1)
    rows, points = words.rows[first], np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    origin = points[words.offsets[rows]]
    return (rows, segment_hashes(words.hashes(), first, stop).view(np.int64), points[starts[first]] - origin,
            points[ends[stop - 1]] - origin, first - words.firsts[rows], stop - first)


def repeated_passages(docs: DataFrame, least: int = MIN_WORDS) -> DataFrame:
    """What to remove so that each unit stays only where it occurs first.

    One row for each document that loses something: `removed` has the character
    range of each unit and the document that keeps it, by position; units side by
    side are separate, and of units that overlap the later has only what the earlier
    leaves. A unit that overlaps its own first place stays. First means the smallest (doc_id, position). Repeated rows
    of a document count once. Rows without an id and null texts take no part.
    """
    spark = docs.sparkSession

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches):
            rows, *units = find_units(part.column("text"), least)
            yield pa.RecordBatch.from_arrays([part.column("doc_id").take(pa.array(rows)), *map(pa.array, units)],
                                             ["doc_id", "digest", "begin", "end", "word", "words"])

    path = work_path(spark, "units")
    docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null").mapInArrow(
        cut, UNITS).write.parquet(path)
    units = spark.read.schema(UNITS).parquet(path)
    firsts = (units.groupBy("digest").agg(F.min(F.struct("doc_id", "begin", "end")).alias("first"), F.count("*").alias("uses"))
              .where("uses > 1").checkpoint())
    later = join_counted(units, firsts, "digest", "uses", units.count()).where(
        (F.col("doc_id") > F.col("first.doc_id")) | (F.col("begin") >= F.col("first.end")))
    before = Window.partitionBy("doc_id").orderBy("begin", "end", "first").rowsBetween(Window.unboundedPreceding, -1)
    stop = F.col("word") + F.col("words")
    later = later.withColumns({"done": F.max("end").over(before), "done_words": F.max(stop).over(before)})
    piece = F.struct(F.greatest("begin", "done").alias("begin"), "end", F.col("first.doc_id").alias("kept_in"),
                     (stop - F.greatest("word", "done_words")).cast("int").alias("words"))
    later = later.where("done is null or end > done")
    return later.groupBy("doc_id").agg(F.sort_array(F.collect_list(piece)).alias("removed")).select(
        "doc_id", F.size("removed").cast("long").alias("n_removed"),
        F.aggregate("removed.words", F.lit(0).cast("long"), lambda a, x: a + x).alias("removed_words"),
        F.array_distinct("removed.kept_in").alias("kept_in"), "removed")


def without_passages(docs: DataFrame, found: DataFrame) -> DataFrame:
    """docs (doc_id, text) with the found ranges taken out of the texts."""
    pieces = F.concat(F.transform("removed", lambda r: r["begin"]), F.array(F.length("text").cast("long")))
    starts = F.concat(F.array(F.lit(0).cast("long")), F.transform("removed", lambda r: r["end"]))
    kept = F.array_join(F.zip_with(starts, pieces, lambda a, b: F.substr("text", (a + 1).cast("int"), (b - a).cast("int"))), "")
    return docs.select("doc_id", "text").join(found.select("doc_id", "removed"), "doc_id", "left").select(
        "doc_id", F.when(F.col("removed").isNull(), F.col("text")).otherwise(kept).alias("text"))


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of all documents that an earlier document or place has already."""
    return repeated_passages(read(spark, data_dir, "documents"))
