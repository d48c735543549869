"""Entropy-coded token files: static range asymmetric numeral systems with parallel decoding.

A file holds a run of documents in order. Its layout, all little-endian:

    header      8 numbers: format, scale bits, ids, block count, then the packed sizes of the next four parts
    documents   ids, whether each is null, and lengths in ids
    table       the file's token ids and their frequencies, which sum to 2**scale bits; every block uses it
    blocks      crc32, word count of each
    checkpoints for each 65,536 ids: the states of all lanes and the place in the block's words
    words       the coded 32-bit words of all blocks

Id k of a block belongs to lane k mod 256. A lane's state is a 64-bit number;
every id multiplies it by about 1 / frequency, and full states give off a word.
Blocks are independent, and decoding can start at any checkpoint, so all of
them advance together as one numpy array.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.documents import read
from ledgerlens.llm.tokenizing import encoder, share_tokenizer, tokenizer_file
from ledgerlens.llm.words import chunks
from ledgerlens.session import work_path

FORMAT, SCALE = 1, 20
LANES, STEPS, PARTS = 256, 256, 4  # ids side by side, steps between checkpoints, checkpoints in a block
BLOCK_IDS = LANES * STEPS * PARTS
FILE_IDS = 8 * BLOCK_IDS
LOW, WORD = np.uint64(31), np.uint64(32)
END = 2
FILES = "part int, place int, n_ids long, content binary"


def frequency_table(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Different ids and their frequencies: at least 1 each, 2**SCALE in all."""
    counts = np.bincount(ids)
    kinds = np.flatnonzero(counts)
    counts = counts[kinds]
    if len(kinds) > 1 << (SCALE - 1):
        raise ValueError("too many different ids for one table")
    share = np.maximum(counts * ((1 << SCALE) - len(kinds)) // counts.sum(), 0) + 1
    share[np.argmax(share)] += (1 << SCALE) - share.sum()
    return kinds.astype(np.uint32), share.astype(np.uint32)


def encode_ids(ids: np.ndarray, kinds: np.ndarray, share: np.ndarray) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Words of each block, and the states and word places of all checkpoints."""
    blocks = -(-len(ids) // BLOCK_IDS)
    symbols = np.full(blocks * BLOCK_IDS, np.argmax(share), np.int64)
    number = np.zeros(int(kinds[-1]) + 1, np.int64)
    number[kinds] = np.arange(len(kinds))
    symbols[: len(ids)] = number[ids]
    symbols = symbols.reshape(blocks, PARTS * STEPS, LANES)
    freq, below = share.astype(np.uint64), (np.cumsum(share) - share).astype(np.uint64)
    state = np.full((blocks, LANES), 1 << 31, np.uint64)
    states, made = np.zeros((PARTS, blocks, LANES), np.uint64), np.zeros((PARTS * STEPS, blocks), np.int64)
    words, owner = [], []
    for step in range(PARTS * STEPS - 1, -1, -1):
        at = symbols[:, step]
        f = freq[at]
        full = state >= f << np.uint64(63 - SCALE)
        made[step] = full.sum(1)
        words.append((state[full] & np.uint64(0xFFFFFFFF)).astype(np.uint32))
        owner.append(np.nonzero(full)[0])
        state[full] >>= WORD
        whole = state // f
        state = (whole << np.uint64(SCALE)) + (state - whole * f) + below[at]
        if step % STEPS == 0:
            states[step // STEPS] = state
    order = np.argsort(np.concatenate(owner[::-1]), kind="stable")
    stream = np.split(np.concatenate(words[::-1])[order], np.cumsum(made.sum(0))[:-1])
    places = np.concatenate([np.zeros((1, blocks), np.int64), np.cumsum(made, 0)])[: PARTS * STEPS : STEPS]
    return stream, states.transpose(1, 0, 2), places.T


def decode_ids(n: int, kinds: np.ndarray, share: np.ndarray, words: np.ndarray, begins: np.ndarray,
               states: np.ndarray, places: np.ndarray) -> np.ndarray:
    """The first n ids, decoding from all checkpoints at once. begins: first word of each block."""
    state = states.reshape(-1, LANES).copy()
    at = (begins[:, None] + places).ravel()
    freq, below = share.astype(np.uint64), (np.cumsum(share) - share).astype(np.uint64)
    slots = np.repeat(np.arange(len(kinds), dtype=np.uint32), share)
    words = np.append(words, np.uint32(0)).astype(np.uint64)
    out = np.empty((len(state), STEPS, LANES), np.uint32)
    for step in range(STEPS):
        slot = state & np.uint64((1 << SCALE) - 1)
        symbol = slots[slot]
        out[:, step] = kinds[symbol]
        state = freq[symbol] * (state >> np.uint64(SCALE)) + slot - below[symbol]
        low = state >> LOW == 0
        take = np.cumsum(low, 1)
        state[low] = (state[low] << WORD) | words[(at[:, None] + take - 1)[low]]
        at += take[:, -1]
    return out.reshape(-1)[:n]


def write_file(doc_ids: list[int | None], lengths: np.ndarray, ids: np.ndarray) -> bytes:
    """Content of one file; ids holds those of all documents one after another."""
    kinds, share = frequency_table(ids)
    stream, states, places = encode_ids(ids, kinds, share)
    null = np.array([d is None for d in doc_ids], np.uint8)
    known = np.array([0 if d is None else d for d in doc_ids], np.int64)
    blocks = np.array([(zlib.crc32(w), len(w)) for w in stream], np.uint32)
    parts = [zlib.compress(b"".join(x.tobytes() for x in group), 1) for group in
             ((known, null, lengths.astype(np.int64)), (kinds, share), (blocks,), (states, places.astype(np.int64)))]
    header = np.array([FORMAT, SCALE, len(ids), len(stream), *map(len, parts)], np.int64)
    return b"".join([header.tobytes(), *parts, *(w.tobytes() for w in stream)])


def read_file(content: bytes) -> tuple[list[int | None], np.ndarray, np.ndarray]:
    """Document ids, lengths and token ids of a file; raises ValueError if a block is damaged."""
    version, scale, n, blocks, *sizes = np.frombuffer(content, np.int64, 8).tolist()
    if (version, scale) != (FORMAT, SCALE):
        raise ValueError("not a token file of this format")
    cuts = list(accumulate([64, *sizes]))
    docs, table, checks, points = (zlib.decompress(content[a:b]) for a, b in zip(cuts, cuts[1:]))
    count = len(docs) // 17
    known, null = np.frombuffer(docs, np.int64, count), np.frombuffer(docs, np.uint8, count, 8 * count)
    lengths = np.frombuffer(docs, np.int64, count, 9 * count)
    kinds, share = np.frombuffer(table, np.uint32).reshape(2, -1)
    checks = np.frombuffer(checks, np.uint32).reshape(-1, 2).astype(np.int64)
    words = np.frombuffer(content, np.uint32, offset=cuts[-1]) if len(content) % 4 == cuts[-1] % 4 else \
        np.frombuffer(content[cuts[-1] :], np.uint32)
    ends = np.cumsum(checks[:, 1])
    for block, (a, b) in enumerate(zip(ends - checks[:, 1], ends)):
        if zlib.crc32(words[a:b]) != checks[block, 0]:
            raise ValueError(f"block {block} is damaged")
    states = np.frombuffer(points, np.uint64, blocks * PARTS * LANES)
    places = np.frombuffer(points, np.int64, blocks * PARTS, states.nbytes).reshape(blocks, PARTS)
    ids = decode_ids(n, kinds, share, words, ends - checks[:, 1], states, places)
    return [None if x else d for d, x in zip(known.tolist(), null.tolist())], lengths, ids


def write_tokens(docs: DataFrame, path: str, tokenizer_path: str, end: int = END) -> None:
    """Writes the ids of all documents, each with an end id, in ascending order of doc_id.

    `path` becomes a Parquet table with one file's content a row (part and place
    give their order), so that Spark commits, lists and reads them in any store.
    Null ids come first; equal ids are ordered by a hash of the text; null texts
    count as empty. A document is never divided between files, so memory follows
    the longest document.
    """
    content = share_tokenizer(docs.sparkSession, tokenizer_path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, part, place = encoder(content), TaskContext.get().partitionId(), 0
        doc_ids, lengths, ids, n = [], [], [], 0

        def row() -> pa.RecordBatch:
            packed = write_file(doc_ids, np.concatenate(lengths), np.concatenate(ids))
            return pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([place], pa.int32()), pa.array([n]),
                 pa.array([packed], pa.binary())], ["part", "place", "n_ids", "content"])

        for batch in chunks(batches):
            own_ids, bounds = own.encode(batch.column("text"), end)
            doc_ids += batch.column("doc_id").to_pylist()
            lengths.append(np.diff(bounds))
            ids.append(own_ids)
            n += len(own_ids)
            if n >= FILE_IDS:
                yield row()
                place += 1
                doc_ids, lengths, ids, n = [], [], [], 0
        if n:
            yield row()

    rows = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("tie"))
    rows = rows.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie")
    rows.select("doc_id", "text").mapInArrow(encode, FILES).write.parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Each document of the files: its place among all ids, its length and a crc32 of its ids.

    Only the number of ids in each file goes to the driver: one row for 2 million ids.
    """
    files = spark.read.schema(FILES).parquet(path)
    sizes = sorted(files.select("part", "place", "n_ids").collect())
    starts = accumulate((r.n_ids for r in sizes), initial=0)
    first = spark.createDataFrame([(r.part, r.place, s) for r, s in zip(sizes, starts)],
                                  "part int, place int, first long")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, content in zip(batch.column("first").to_pylist(), batch.column("content")):
                doc_ids, lengths, ids = read_file(content.as_py())
                ends = np.cumsum(lengths)
                sums = [zlib.crc32(ids[a:b]) for a, b in zip((ends - lengths).tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc_ids, pa.int64()), pa.array(start + ends - lengths), pa.array(lengths),
                     pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return files.join(F.broadcast(first), ["part", "place"]).select("first", "content").mapInArrow(
        decode, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all documents as token files and reads them back."""
    path = work_path(spark, "tokens")
    write_tokens(read(spark, data_dir, "documents"), path, tokenizer_file("byte_bpe_50k.json"))
    return read_tokens(spark, path)
