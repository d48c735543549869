"""Interpolated modified Kneser-Ney word-pair model, counted in Spark and scored from mapped files.

Fitting:
  1. Tasks count words by a 64-bit hash; hash ranges are merged into sorted
     arrays, so a word's place in them is its number.
  2. Tasks count pairs (previous word, word) as two numbers in one key; shards
     of keys are merged into sorted arrays. A frequent word's pairs are spread
     over all shards.
  3. For each word, the shards' counts of different neighbours are summed.
Scoring maps these files into memory, read-only and shared by all workers of a
machine, and looks up each batch's different pairs at once.

Files are written below the session's shared folder, which must be mounted on
every machine (a path, or a file: address). A repeated task replaces its file
by an equal one.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.documents import bucket, read
from ledgerlens.llm.words import chunks, distinct, find_words, mix, row_sums
from ledgerlens.session import work_path

END = np.uint64(1)  # hash of the mark that ends every text
SHARD_PAIRS = 4_000_000
FLUSH_PAIRS = 6_000_000
FOLDS = 10
BASE_SHARE = 0.1
_BLOCKS = "shard int, keys binary, counts binary"
SCHEMA = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


def _pack(values: np.ndarray) -> bytes:
    """Bytes grouped by place value, which Spark's block compression shrinks well."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1).T).tobytes()


def _unpack(data: bytes, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(width, -1).T).view(kind).ravel()


def _add_up(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted different keys and the sum of the counts of each."""
    order = np.argsort(keys)
    keys = keys[order]
    at = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    return keys[at], np.add.reduceat(counts[order], at) if len(at) else counts[:0]


def _blocks(shards: np.ndarray, keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    """One row for each shard that has keys."""
    order = np.argsort(shards, kind="stable")
    which, at = np.unique(shards[order], return_index=True)
    parts = np.split(order, at[1:]) if len(which) else []
    return pa.RecordBatch.from_arrays(
        [pa.array(which, pa.int32()), pa.array([_pack(keys[p]) for p in parts], pa.binary()),
         pa.array([_pack(counts[p].astype(np.uint32)) for p in parts], pa.binary())], ["shard", "keys", "counts"])


def _merged(table: pa.Table, kind: type = np.uint64) -> tuple[np.ndarray, np.ndarray]:
    keys = [_unpack(x.as_py(), kind) for x in table.column("keys")]
    counts = [_unpack(x.as_py(), np.uint32) for x in table.column("counts")]
    return _add_up(np.concatenate(keys), np.concatenate(counts).astype(np.int64))


def _save(path: str, values: np.ndarray) -> None:
    """Writes beside the target and renames, so that no reader sees half a file."""
    part = f"{path}.{uuid.uuid4().hex}"
    with open(part, "wb") as out:
        values.tofile(out)
    os.replace(part, path)


def _discounts(sizes: np.ndarray) -> np.ndarray:
    """Discounts of counts 0, 1, 2 and 3 or more, from how many keys have counts 1 to 4."""
    n = np.maximum(sizes.astype(float), 0)
    if (n[:4] <= 0).any():
        return np.array([0, 0.5, 1.0, 1.5])
    y = n[0] / (n[0] + 2 * n[1])
    return np.array([0, *(np.clip(k - (k + 1) * y * n[k] / n[k - 1], 0.05, k - 0.05) for k in (1, 2, 3))])


def _of_counts(counts: np.ndarray) -> np.ndarray:
    return np.bincount(np.minimum(counts, 5), minlength=6)[1:5]


@dataclass
class Model:
    """A fitted model: its folder, shard sizes and corpus-wide numbers."""

    folder: str
    word_shards: int
    word_starts: np.ndarray  # number of the first word of each shard, and of one past the last
    pair_shards: int
    range_size: int
    tokens: int
    texts: int
    pair_kinds: int = 0
    pair_discounts: np.ndarray = field(default_factory=lambda: np.zeros(4))
    word_discounts: np.ndarray = field(default_factory=lambda: np.zeros(4))
    word_spare: float = 1.0  # probability left by the discounts of single words

    @property
    def words(self) -> int:
        return int(self.word_starts[-1])


_maps: dict[str, np.ndarray] = {}


def _mapped(path: str, kind: type) -> np.ndarray:
    if path not in _maps:
        if len(_maps) > 4096:
            _maps.clear()
        empty = not os.path.exists(path) or not os.path.getsize(path)
        _maps[path] = np.zeros(0, kind) if empty else np.memmap(path, kind, "r")
    return _maps[path]


def _find(sorted_keys: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Place of each key, or -1."""
    if not len(sorted_keys):
        return np.full(len(keys), -1)
    at = np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)
    return np.where(sorted_keys[at] == keys, at, -1)


def _hash_range(hashes: np.ndarray, shards: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * np.uint64(shards)) >> np.uint64(32)


def _numbers(model: Model, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and training count of each word; -1 and 0 for unknown words."""
    kinds, _, back = distinct(hashes)
    number, count = np.full(len(kinds), -1), np.zeros(len(kinds), np.int64)
    cuts = np.searchsorted(_hash_range(kinds, model.word_shards), np.arange(model.word_shards + 1))
    for s in np.flatnonzero(np.diff(cuts)):
        part = slice(cuts[s], cuts[s + 1])
        at = _find(_mapped(f"{model.folder}/words-{s}.keys", np.uint64), kinds[part])
        number[part] = np.where(at < 0, -1, at + model.word_starts[s])
        if (at >= 0).any():
            count[part] = np.where(at < 0, 0, _mapped(f"{model.folder}/words-{s}.counts", np.uint32)[at])
    return number[back], count[back]


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes with an end mark after each text; the first token of each text, and one past the last."""
    words = find_words(texts)
    firsts = words.firsts + np.arange(len(texts) + 1)
    out = np.full(firsts[-1], END, np.uint64)
    out[np.arange(len(words.starts)) + words.rows] = np.maximum(words.hashes(), END + np.uint64(1))
    return out, firsts


def _pairs(model: Model, number: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Keys of (previous word, word); the start of a text is the number after the last word."""
    before = np.empty_like(number)
    before[1:] = number[:-1]
    before[firsts[:-1]] = model.words
    return before


def _key(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    return (before.astype(np.uint64) << np.uint64(32)) | word.astype(np.uint64)


def fit(docs: DataFrame) -> Model:
    """Learns from every row of docs (doc_id, text); null texts count as empty."""
    spark = docs.sparkSession
    folder = work_path(spark, "ngrams").removeprefix("file:")
    folder = "/" + folder.lstrip("/")
    os.makedirs(folder, exist_ok=True)
    texts = docs.select("text")
    shards = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")) // 2)

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for part in chunks(batches):
            held.append(np.unique(_tokens(part.column("text"))[0], return_counts=True))
            size += len(held[-1][0])
            if size > FLUSH_PAIRS:
                keys, counts = _add_up(*map(np.concatenate, zip(*held)))
                yield _blocks(_hash_range(keys, shards), keys, counts)
                held, size = [], 0
        if held:
            keys, counts = _add_up(*map(np.concatenate, zip(*held)))
            yield _blocks(_hash_range(keys, shards), keys, counts)

    def merge_words(table: pa.Table) -> pa.Table:
        shard = table.column("shard")[0].as_py()
        keys, counts = _merged(table)
        _save(f"{folder}/words-{shard}.keys", keys)
        _save(f"{folder}/words-{shard}.counts", counts.astype(np.uint32))
        texts = int(counts[0]) if len(keys) and keys[0] == END else 0
        return pa.table({"shard": [shard], "n": [len(keys)], "tokens": [int(counts.sum())], "texts": [texts]})

    sizes = (texts.mapInArrow(count_words, _BLOCKS).groupBy("shard")
             .applyInArrow(merge_words, "shard long, n long, tokens long, texts long").collect())
    starts = np.zeros(shards + 1, np.int64)
    for row in sizes:
        starts[row.shard + 1] = row.n
    tokens = sum(r.tokens for r in sizes)
    starts = np.cumsum(starts)
    if starts[-1] >= 2**32 - 1:
        raise ValueError("more than 2**32 different words")
    pair_shards = 1 + tokens // SHARD_PAIRS
    model = Model(folder, shards, starts, pair_shards, 1 + int(starts[-1]) // max(1, pair_shards // 2), tokens,
                  sum(r.texts for r in sizes))
    return _fit_pairs(spark, texts, model)


def _fit_pairs(spark: SparkSession, texts: DataFrame, model: Model) -> Model:
    folder, shards, size = model.folder, model.pair_shards, model.range_size

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def flush() -> pa.RecordBatch:
            keys, counts = np.unique(np.concatenate(held), return_counts=True)
            return _blocks(mix(keys) % np.uint64(shards), keys, counts)

        held, n = [], 0
        for part in chunks(batches):
            hashes, firsts = _tokens(part.column("text"))
            number, _ = _numbers(model, hashes)
            held.append(_key(_pairs(model, number, firsts), number))
            n += len(number)
            if n > FLUSH_PAIRS:
                yield flush()
                held, n = [], 0
        if held:
            yield flush()

    def merge_pairs(table: pa.Table) -> pa.Table:
        """Stores a shard; returns how many neighbours of each kind its words have, by range of words.

        Kind 0: different words before it. Kinds 1 to 3: words after it in pairs counted once,
        twice, more often. Range -1 has how many pairs have counts 1 to 4.
        """
        shard = table.column("shard")[0].as_py()
        keys, counts = _merged(table)
        _save(f"{folder}/pairs-{shard}.keys", keys)
        _save(f"{folder}/pairs-{shard}.counts", counts.astype(np.uint32))
        out = [pa.table({"kind": pa.array([0], pa.int32()), "range": pa.array([-1], pa.int32()),
                         "keys": [_pack(np.array([len(keys)], np.uint32))],
                         "counts": [_pack(_of_counts(counts).astype(np.uint32))]})]
        for kind in range(4):
            words = keys & np.uint64(2**32 - 1) if not kind else keys[np.minimum(counts, 3) == kind] >> np.uint64(32)
            words, n = np.unique(words, return_counts=True)
            part = _blocks(words // np.uint64(size), words.astype(np.uint32), n)
            out.append(pa.table({"kind": pa.array([kind] * len(part), pa.int32()), "range": part["shard"],
                                 "keys": part["keys"], "counts": part["counts"]}))
        return pa.concat_tables(out)

    held = work_path(spark, "neighbours")
    (texts.mapInArrow(count_pairs, _BLOCKS).groupBy("shard")
     .applyInArrow(merge_pairs, "kind int, range int, keys binary, counts binary").write.parquet(held))
    found = spark.read.schema("kind int, range int, keys binary, counts binary").parquet(held)
    sums = found.where("range = -1").collect()
    model.pair_kinds = sum(int(_unpack(r["keys"], np.uint32)[0]) for r in sums)
    model.pair_discounts = discounts = _discounts(
        sum((_unpack(r["counts"], np.uint32).astype(np.int64) for r in sums), np.zeros(4, np.int64)))

    def merge_neighbours(table: pa.Table) -> pa.Table:
        number = table.column("range")[0].as_py()
        before, spare = np.zeros(size, np.uint32), np.zeros(size, np.float32)
        for row in table.to_pylist():
            at = _unpack(row["keys"], np.uint32) - np.uint32(number * size)
            n = _unpack(row["counts"], np.uint32)
            if row["kind"]:
                spare[at] += discounts[row["kind"]] * n
            else:
                before[at] += n
        _save(f"{folder}/before-{number}", before)
        _save(f"{folder}/spare-{number}", spare)
        known = before[before > 0]
        return pa.table({"sizes": [np.append(_of_counts(known), len(known)).tolist()]})

    sums = found.where("range >= 0").groupBy("range").applyInArrow(merge_neighbours, "sizes array<long>").collect()
    sizes = np.sum([r.sizes for r in sums], 0) if sums else np.zeros(5)
    model.word_discounts = _discounts(sizes[:4])
    if model.pair_kinds:
        often = sizes[4] - sizes[0] - sizes[1]
        model.word_spare = float(model.word_discounts[1:] @ [sizes[0], sizes[1], often]) / model.pair_kinds
    return model


def _by_range(model: Model, name: str, numbers: np.ndarray, kind: type) -> np.ndarray:
    """Stored value of each word number; 0 for unknown words."""
    out = np.zeros(len(numbers), kind)
    ranges = np.where(numbers < 0, -1, numbers // model.range_size)
    for r in np.unique(ranges[ranges >= 0]):
        own = ranges == r
        stored = _mapped(f"{model.folder}/{name}-{r}", kind)
        if len(stored):
            out[own] = stored[numbers[own] - r * model.range_size]
    return out


def log_probabilities(model: Model, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """log10 probability of each token, its training count, and each text's first token."""
    hashes, firsts = _tokens(texts)
    number, count = _numbers(model, hashes)
    before = _pairs(model, number, firsts)
    neighbours = _by_range(model, "before", number, np.uint32).astype(np.int64)
    single = np.maximum(neighbours - model.word_discounts[np.minimum(neighbours, 3)], 0) / max(model.pair_kinds, 1)
    single += model.word_spare / (model.words + 1)

    seen = np.empty(len(count))
    seen[1:] = count[:-1]
    seen[firsts[:-1]] = model.texts
    known = np.flatnonzero((number >= 0) & (before >= 0))
    kinds, _, back = distinct(_key(before[known], number[known]))
    pairs, shard = np.zeros(len(kinds), np.int64), mix(kinds) % np.uint64(model.pair_shards)
    order = np.argsort(shard, kind="stable")
    cuts = np.searchsorted(shard[order], np.arange(model.pair_shards + 1))
    for s in np.flatnonzero(np.diff(cuts)):
        own = order[cuts[s] : cuts[s + 1]]
        at = _find(_mapped(f"{model.folder}/pairs-{s}.keys", np.uint64), kinds[own])
        if (at >= 0).any():
            pairs[own] = np.where(at < 0, 0, _mapped(f"{model.folder}/pairs-{s}.counts", np.uint32)[at])
    together = np.zeros(len(number), np.int64)
    together[known] = pairs[back]
    spare = _by_range(model, "spare", before, np.float32)
    some = np.maximum(seen, 1)
    both = (together - model.pair_discounts[np.minimum(together, 3)]) / some + spare / some * single
    return np.log10(np.where(seen > 0, both, single)), count, firsts


def score(docs: DataFrame, model: Model) -> DataFrame:
    """Log10 probability of every text under the model, beside that of smoothed word shares.

    An empty or null text has one token, its end. Repeated rows each get a row.
    """

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches):
            logs, count, firsts = log_probabilities(model, part.column("text"))
            base = np.log10((count + BASE_SHARE) / (model.tokens + BASE_SHARE * (model.words + 1)))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("held_out"), pa.array(np.diff(firsts)),
                 pa.array(row_sums(count > 0, firsts)), pa.array(np.full(len(part), model.tokens)),
                 pa.array(row_sums(base, firsts)), pa.array(row_sums(logs, firsts))],
                ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    held_out = (bucket(F.col("doc_id"), FOLDS) == 0).alias("held_out")
    return docs.select(F.col("doc_id").cast("long"), held_out, "text").mapInArrow(judge, SCHEMA)


def text_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores every document; documents of fold 0 take no part in the fit."""
    docs = read(spark, data_dir, "documents")
    return score(docs, fit(docs.where(bucket(F.col("doc_id"), FOLDS) != 0)))
