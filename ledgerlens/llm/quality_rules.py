"""Quality filter: document statistics, fixed rules, and boosted trees on the statistics."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import boosting
from ledgerlens.llm.documents import LABEL_SAMPLE, label_sample, read
from ledgerlens.llm.words import chunks, find_words, mix, row_sums, segment_hashes

WINDOW = 8
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
FEATURES = ["log_words", "word_length", "symbol_share", "dup_line_share", "repeat_share",
            "upper_share", "digit_share", "mark_share", "distinct_share", "words_per_line"]
#: More symbols, repeated lines or repeated words never raise a document's quality.
MONOTONE = {FEATURES.index(f): -1 for f in ("symbol_share", "dup_line_share", "repeat_share")}
MIN_WORDS, MAX_REPEAT_PERCENT = 20, 30
SCHEMA = "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, " \
         "base_failed boolean, kept boolean, quality double"


def _bytes(chars: str) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(chars.encode())] = True
    return table


_SYMBOL, _DIGIT = _bytes("#*$%&|<>"), _bytes("0123456789")
_UPPER, _MARK = _bytes("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), _bytes("!?;:=/\\_@^~{}[]+\"")


def _again(rows: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each hash: whether its row holds it before, and whether its row holds it twice or more."""
    keys = mix(hashes ^ mix(rows.astype(np.uint64)))
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    before, twice = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    before[order[1:]] = same
    twice[order[1:]] = same
    twice[order[:-1]] |= same
    return before, twice


def statistics(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Counts (rows x COUNTS) and features (rows x FEATURES) of each text."""
    words = find_words(texts)
    data, offsets, firsts = words.data, words.offsets, words.firsts
    hashes, n = words.hashes(lower=False), np.diff(firsts)

    def total(table: np.ndarray) -> np.ndarray:
        return row_sums(table[data], offsets)

    points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    chars = row_sums(points[words.ends] - points[words.starts], firsts)

    cut = np.unique(np.concatenate([offsets[:-1], np.flatnonzero(data == 10) + 1]))
    cut = cut[cut < len(data)]
    stop = np.append(cut[1:], len(data))
    stop = stop - ((stop > cut) & (data[stop - 1] == 10)) if len(cut) else stop
    filled = np.searchsorted(words.starts, stop) > np.searchsorted(words.starts, cut)
    cut, stop = cut[filled], stop[filled]
    line_rows = np.searchsorted(offsets, cut, "right") - 1
    repeated_lines, _ = _again(line_rows, words.byte_hashes(cut, stop))
    lines = np.bincount(line_rows, minlength=len(n))

    covered = np.zeros(len(hashes) + 1, np.int64)
    if len(hashes) >= WINDOW:
        at = np.arange(len(hashes) - WINDOW + 1)
        at = at[words.rows[at] == words.rows[at + WINDOW - 1]]
        _, twice = _again(words.rows[at], segment_hashes(hashes, at, at + WINDOW))
        np.add.at(covered, at[twice], 1)
        np.add.at(covered, at[twice] + WINDOW, -1)
    repeat = row_sums(np.cumsum(covered[:-1]) > 0, firsts)

    known, _ = _again(words.rows, hashes)
    counts = np.stack([n, chars, total(_SYMBOL), np.bincount(line_rows, repeated_lines, len(n)).astype(np.int64),
                       repeat], 1)
    size, some = np.maximum(np.diff(offsets), 1), np.maximum(n, 1)
    features = np.stack([np.log1p(n), chars / some, counts[:, 2] / size, counts[:, 3] / np.maximum(lines, 1),
                         repeat / some, total(_UPPER) / size, total(_DIGIT) / size, total(_MARK) / size,
                         1 - row_sums(known, firsts) / some, n / np.maximum(lines, 1)], 1)
    return counts, features


def fit_quality(docs: DataFrame, labels: DataFrame, limit: int = LABEL_SAMPLE) -> boosting.Trees:
    """Fits the trees to the label `quality` on at most about `limit` labelled documents."""
    sample = F.broadcast(label_sample(labels, "quality", limit))  # bounded by limit

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches):
            _, x = statistics(part.column("text"))
            yield pa.RecordBatch.from_arrays(
                [part.column("label"), *(pa.array(c) for c in x.T)], ["label", *FEATURES])

    rows = docs.select("doc_id", "text").join(sample, "doc_id").select("text", "label")
    table = rows.mapInArrow(measure, "label int, " + ", ".join(f"{f} double" for f in FEATURES)).toPandas()
    table = table.sort_values([*FEATURES, "label"])  # the same fit whatever order tasks end in
    return boosting.fit(table[FEATURES].to_numpy(), table["label"].to_numpy(float), MONOTONE)


def score_quality(docs: DataFrame, trees: boosting.Trees, threshold: float = 0.5) -> DataFrame:
    """Counts, rule verdict and final verdict of each document.

    A document fails the fixed rules if it has fewer than 20 words, or if over 30
    percent of its words lie in repeated 8-word windows. Otherwise it is kept if
    the trees give it at least `threshold`. Null and empty texts have no words
    and fail; repeated rows each get a row.
    """

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches):
            counts, x = statistics(part.column("text"))
            n, repeat = counts[:, 0], counts[:, 4]
            failed = (n < MIN_WORDS) | (100 * repeat > MAX_REPEAT_PERCENT * n)
            quality = trees.score(x)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), *(pa.array(c) for c in counts.T), pa.array(failed),
                 pa.array(~failed & (quality >= threshold)), pa.array(quality)],
                ["doc_id", *COUNTS, "base_failed", "kept", "quality"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(judge, SCHEMA)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality statistics and verdict of every document."""
    docs = read(spark, data_dir, "documents")
    return score_quality(docs, fit_quality(docs, read(spark, data_dir, "labels")))
