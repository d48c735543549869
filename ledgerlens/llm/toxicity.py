"""Toxicity scores: abusive clauses found by a weighted grammar whose insults are learned from labels.

Insults are words, or word beginnings, that stand in toxic texts in several
different contexts, and hardly ever in others. Asking for different contexts keeps
copies of one toxic text from turning its ordinary words into insults.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import clause_grammar as grammar
from ledgerlens.llm.documents import LABEL_SAMPLE, bucket, label_sample, read
from ledgerlens.llm.words import Words, chunks, find_words, mix, segment_hashes
from ledgerlens.llm.words import _BYTE_CODES, _LOWER

FOLDS, HELD_OUT = 3, 1
THRESHOLD = 0.7
MIN_CONTEXTS = 3
MIN_ODDS = 20.0
MIN_VARIED = 0.3  # different contexts for each toxic text that has the word
STEMS = (4, 5)  # bytes of word beginnings
COUNTS = [*grammar.PATTERNS, "insults"]
_EDGE = np.zeros(256, bool)
_EDGE[list(b".,;:!?\"'()[]{}*#|$%&<>-")] = True
_STOP = np.zeros(256, bool)
_STOP[list(b".,;:!?")] = True


@dataclass
class Grammar:
    """Insult keys (sorted hashes of words and beginnings) and the weight of each clause pattern."""

    insults: np.ndarray
    weights: np.ndarray
    bias: float


def _keys(words: Words) -> list[np.ndarray]:
    """Hash of each word without marks around it, and of its beginnings (0 where it is no longer)."""
    data, starts, ends = words.data, words.starts.copy(), words.ends.copy()
    for _ in range(3):
        starts += (starts < ends) & _EDGE[data[np.minimum(starts, len(data) - 1)]]
        ends -= (starts < ends) & _EDGE[data[ends - 1]]
    values = _BYTE_CODES[_LOWER[data]]
    out = [np.where(ends > starts, segment_hashes(values, starts, ends), 0)]
    for stem in STEMS:
        longer = ends - starts > stem
        cut = segment_hashes(values, starts, np.where(longer, starts + stem, ends))
        out.append(np.where(longer, mix(cut ^ np.uint64(stem)), 0))
    return out


def _is_in(sorted_keys: np.ndarray, keys: np.ndarray) -> np.ndarray:
    if not len(sorted_keys):
        return np.zeros(len(keys), bool)
    return sorted_keys[np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)] == keys


def _fixed() -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of the grammar's fixed words, and their symbols."""
    lists = [("H", grammar.THREATS), ("T", grammar.TARGETS), ("N", grammar.NEGATIONS), ("R", grammar.REPORTS)]
    keys = _keys(find_words(pa.array([" ".join(w for _, ws in lists for w in ws)])))[0]
    symbols = np.array([grammar.SYMBOLS.index(s) for s, ws in lists for _ in ws])
    order = np.argsort(keys)
    return keys[order], symbols[order]


def clause_counts(texts: pa.Array, insults: np.ndarray, rows: list, fixed: tuple) -> np.ndarray:
    """Clauses of each text that follow each pattern, and insults in them.

    Only texts with insults or threats are parsed.
    """
    words = find_words(texts)
    out = np.zeros((len(texts), len(COUNTS)), np.int64)
    if not len(words.starts):
        return out
    keys = _keys(words)
    symbols = np.zeros(len(keys[0]), np.int64)
    at = np.minimum(np.searchsorted(fixed[0], keys[0]), len(fixed[0]) - 1)
    named = fixed[0][at] == keys[0]
    symbols[named] = fixed[1][at[named]]
    insult = np.logical_or.reduce([_is_in(insults, k) for k in keys])
    symbols[insult] = grammar.SYMBOLS.index("I")
    loaded = (symbols == grammar.SYMBOLS.index("I")) | (symbols == grammar.SYMBOLS.index("H"))
    lines = np.concatenate([[0], np.cumsum(words.data == 10)])
    stops = _STOP[words.data[words.ends - 1]]
    stops[:-1] |= lines[words.starts[1:]] > lines[words.ends[:-1]]
    clause = np.concatenate([[0], np.cumsum(stops)[:-1]])
    firsts, wanted = words.firsts, np.unique(clause[loaded])
    end = grammar.SYMBOLS.index("|")
    for row in np.unique(words.rows[loaded]).tolist():
        own = slice(firsts[row], firsts[row + 1])
        use = np.flatnonzero(_is_in(wanted, clause[own]))
        sequence = np.stack([symbols[own][use], np.where(stops[own][use], end, 0)], 1).ravel()
        out[row, :-1] = grammar.match(rows, [*sequence.tolist(), end])
    out[:, -1] = np.bincount(words.rows[insult], minlength=len(texts))
    return out


def _features(counts: np.ndarray) -> np.ndarray:
    """How many clauses follow each pattern, on a log scale, and whether there is one insult, or two."""
    insults = counts[:, -1:]
    return np.concatenate([np.log1p(counts), insults > 0, insults > 1], 1).astype(float)


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.05) -> np.ndarray:
    """Weights, bias last, by Newton steps with weight decay on all but the bias."""
    x = np.column_stack([x, np.ones(len(x))])
    decay = np.diag([ridge] * (x.shape[1] - 1) + [1e-3])
    w = np.zeros(x.shape[1])
    for _ in range(40):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + decay, x.T @ (y - p) - decay @ w)
        w += np.clip(step, -2, 2)
        if abs(step).max() < 1e-6:
            break
    return w


def fit(docs: DataFrame, labels: DataFrame, limit: int = LABEL_SAMPLE) -> Grammar:
    """Learns insults and pattern weights from at most about `limit` labelled documents.

    Only `labels.toxic` and texts are used, of ids outside the held-out fold.
    Without labels of both kinds, no word is an insult and scores are constant.
    """
    sample = label_sample(labels.where(bucket(F.col("doc_id"), FOLDS) != HELD_OUT), "toxic", limit)
    known = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", "label").checkpoint()

    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches):
            words = find_words(part.column("text"))
            if not len(words.starts):
                continue
            keys = _keys(words)
            before, after = np.zeros_like(keys[0]), np.zeros_like(keys[0])  # 0 beyond the ends of a text
            inside = words.rows[1:] == words.rows[:-1]
            before[1:][inside], after[:-1][inside] = keys[0][:-1][inside], keys[0][1:][inside]
            around = before * np.uint64(3) + after
            key, seen = np.concatenate(keys), np.tile(around, len(keys))
            pairs = np.unique(np.stack([key, seen], 1)[key != 0], axis=0).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0].copy()), pa.array(pairs[:, 1].copy())], ["key", "seen"])

    often = (known.where("label = 1").mapInArrow(contexts, "key long, seen long").groupBy("key")
             .agg(F.approx_count_distinct("seen", 0.02).alias("n")).where(F.col("n") >= MIN_CONTEXTS).toPandas())
    some = often["key"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(some)
    some, varied = some[order], often["n"].to_numpy(np.int64)[order]

    def holders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """In how many texts of each label each of these keys stands."""
        total = np.zeros((2, len(some) + 1), np.int64)
        for part in chunks(batches):
            words, label = find_words(part.column("text")), part.column("label").to_numpy() > 0
            total[:, -1] += np.bincount(label, minlength=2)
            for key in _keys(words) if len(words.starts) else ():
                own = _is_in(some, key)
                at = np.unique(np.stack([words.rows[own], np.searchsorted(some, key[own])], 1), axis=0)
                np.add.at(total, (label[at[:, 0]].astype(int), at[:, 1]), 1)
        at = np.flatnonzero(total.sum(0))
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[0, at]), pa.array(total[1, at])],
                                         ["at", "clean", "toxic"])

    sums = known.mapInArrow(holders, "at long, clean long, toxic long").groupBy("at").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).toPandas()
    clean, toxic = np.zeros(len(some) + 1), np.zeros(len(some) + 1)
    clean[sums["at"]], toxic[sums["at"]] = sums["clean"], sums["toxic"]
    insults = some[_telling(toxic[:-1], clean[:-1], varied, toxic[-1], clean[-1])]
    rows, fixed = grammar.table(), _fixed()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches):
            x = clause_counts(part.column("text"), insults, rows, fixed)
            yield pa.RecordBatch.from_arrays([part.column("label"), *map(pa.array, x.T)], ["label", *names])

    names = [f"n{i}" for i in range(len(COUNTS))]
    table = known.mapInArrow(count, "label int, " + ", ".join(f"{n} long" for n in names)).toPandas()
    table = table.sort_values(["label", *names])
    weights = _logistic(_features(table[names].to_numpy()), table["label"].to_numpy(float))
    return Grammar(insults, weights[:-1], float(weights[-1]))


def _telling(toxic: np.ndarray, clean: np.ndarray, varied: np.ndarray, all_toxic: float, all_clean: float) -> np.ndarray:
    """Which keys mark toxic texts: high odds, varied contexts, and no chance find among so many keys.

    By Chernoff's bound, a key without meaning is in so large a share of toxic
    texts with a probability of at most exp(-texts * divergence).
    """
    odds = (toxic + 0.5) / (all_toxic + 1) * (all_clean + 1) / (clean + 0.5)
    share = (all_toxic + 0.5) / (all_toxic + all_clean + 1)
    proof = np.minimum(toxic, varied)
    own = np.clip(proof / np.maximum(proof + clean, 1), 1e-9, 1 - 1e-9)
    divergence = own * np.log(own / share) + (1 - own) * np.log((1 - own) / (1 - share))
    chance = (proof + clean) * np.where(own > share, divergence, 0) < np.log(len(toxic) + 1)
    return (odds >= MIN_ODDS) & (varied >= MIN_VARIED * toxic) & ~chance


def scorer(model: Grammar):
    """A function from an Arrow array of texts to their scores, for use inside tasks."""
    rows, fixed = grammar.table(), _fixed()

    def score(texts: pa.Array) -> np.ndarray:
        x = _features(clause_counts(texts, model.insults, rows, fixed))
        return 1 / (1 + np.exp(-np.clip(x @ model.weights + model.bias, -500, 500)))

    return score


def score_toxicity(docs: DataFrame, model: Grammar, threshold: float = THRESHOLD) -> DataFrame:
    """Score and prediction of every document; null and empty texts get that of no abusive clause."""
    score = scorer(model)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches):
            values = score(part.column("text"))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("held_out"), pa.array(values),
                 pa.array((values >= threshold).astype(np.int32))], ["doc_id", "held_out", "score", "predicted"])

    held_out = (bucket(F.col("doc_id"), FOLDS) == HELD_OUT).alias("held_out")
    return docs.select(F.col("doc_id").cast("long"), held_out, "text").mapInArrow(
        judge, "doc_id long, held_out boolean, score double, predicted int")


def without_toxic(docs: DataFrame, model: Grammar, threshold: float = THRESHOLD) -> DataFrame:
    """docs without the rows whose text scores at least `threshold`; all columns stay."""
    score = scorer(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches):
            yield part.filter(pa.array(score(part.column("text")) < threshold))

    return docs.mapInArrow(keep, docs.schema)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document."""
    docs = read(spark, data_dir, "documents")
    return score_toxicity(docs, fit(docs, read(spark, data_dir, "labels")))
