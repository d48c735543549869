"""Packs token sequences: first-fit decreasing in randomised groups of document pieces."""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.documents import read
from ledgerlens.llm.tokenizing import encoder, share_tokenizer, tokenizer_file
from ledgerlens.llm.words import chunks, mix

CAPACITY, END, GROUP_DOCS = 1024, 0, 1000
_PIECE = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"
SCHEMA = _PIECE + ", sequence_id long, offset long"


class FirstFit:
    """Bins of equal capacity under a tournament tree: each node has the most room below it."""

    def __init__(self, capacity: int, bins: int) -> None:
        self.leaves = 1 << max(bins - 1, 0).bit_length()
        self.room = [capacity] * (2 * self.leaves)

    def put(self, size: int) -> tuple[int, int]:
        """Places an item in the first bin with room for it: (bin, room already taken)."""
        room, at = self.room, 1
        while at < self.leaves:
            at = 2 * at if room[2 * at] >= size else 2 * at + 1
        left = room[at]
        room[at] = left - size
        node = at >> 1
        while node:
            most = max(room[2 * node], room[2 * node + 1])
            if room[node] == most:
                break
            room[node] = most
            node >>= 1
        return at - self.leaves, left


def pack_group(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each piece, longest first; ties keep their order."""
    tree = FirstFit(capacity, len(lengths))
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for i in np.argsort(-lengths, kind="stable").tolist():
        bins[i], left = tree.put(int(lengths[i]))
        offsets[i] = capacity - left
    return bins, offsets


def pack(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, end: int = END,
         group_docs: int = GROUP_DOCS) -> DataFrame:
    """Cuts every document into pieces of at most `capacity` ids and packs them into sequences.

    A document is its token ids and one end id; null and empty texts are that id
    alone. Its last piece is what remains after full ones. Pieces are dealt to
    groups at random, each of about `group_docs` documents' pieces however long
    or frequent a document is; a group is packed by one task. Repeated rows are
    packed once each.
    """
    content = share_tokenizer(docs.sparkSession, tokenizer_path)
    groups = 1 + docs.count() // group_docs

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, seen = encoder(content), TaskContext.get().partitionId() << 40
        for part in chunks(batches):
            ids, bounds = own.encode(part.column("text"), end)
            sizes = np.diff(bounds)
            pieces = -(-sizes // capacity)
            rows = np.repeat(np.arange(len(sizes)), pieces)
            start = (np.arange(len(rows)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * capacity
            length = np.minimum(sizes[rows] - start, capacity)
            at = bounds[rows] + start
            sums = [crc32(ids[a:b]) for a, b in zip(at.tolist(), (at + length).tolist())]
            group = mix(np.arange(seen, seen + len(rows), dtype=np.uint64)) % np.uint64(groups)
            seen += len(rows)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").take(pa.array(rows)), pa.array(start), pa.array(length),
                 pa.array(sums, pa.int64()), pa.array(sizes[rows]), pa.array(group.astype(np.int64))],
                ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "group"])

    def place(table: pa.Table) -> pa.Table:
        table = table.sort_by([(c, "ascending") for c in ("doc_id", "start", "ids_crc32", "doc_tokens")])
        bins, offsets = pack_group(table["length"].to_numpy(), capacity)
        sequence = (table["group"][0].as_py() << 32) + bins
        return table.drop_columns(["group"]).append_column("sequence_id", pa.array(sequence)).append_column(
            "offset", pa.array(offsets))

    pieces = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, _PIECE + ", group long")
    return pieces.groupBy("group").applyInArrow(place, SCHEMA)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Packs all documents into sequences of 1024 ids."""
    return pack(read(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
