"""Near-duplicate documents by SimHash: exact search within a number of differing bits.

Every pair of fingerprints within the radius agrees in one of radius + 1 bit
blocks (or in two of radius + 2, for very many fingerprints). Fingerprints are
grouped by these blocks, and each group is compared whole: tile against tile
with exclusive-or and bit counts, leaving out tiles whose population counts lie
further apart than the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.components import connected
from ledgerlens.llm.documents import read
from ledgerlens.llm.skew import join_counted
from ledgerlens.llm.words import _LOWER, chunks, find_words
from ledgerlens.session import work_path

SHINGLE, RADIUS, SEED = 4, 4, 42
TILE = 512
BUCKET_ROWS = 4096  # larger groups are cut, and each two parts compared by a task of their own
GROUP_ROWS = 50_000
_SCATTER = np.uint64(0x9E3779B97F4A7C15)  # odd: a one-to-one renumbering in no order


def fingerprints(texts: pa.Array, shingle: int = SHINGLE) -> np.ndarray:
    """64-bit fingerprint of each text; 0 without words.

    Shingles are runs of `shingle` words in lower case, joined by a space; a text
    with fewer words is one shingle. A bit is set if over half the hashes have it.
    """
    words = find_words(texts)
    out, firsts = np.zeros(len(texts), np.uint64), words.firsts
    if not len(words.starts):
        return out
    data = np.append(_LOWER[words.data], np.uint8(32))
    keep = np.zeros(len(data), bool)
    level = np.zeros(len(data) + 1, np.int32)
    level[words.starts] += 1
    np.subtract.at(level, words.ends, 1)
    keep[:] = np.cumsum(level[:-1]) > 0
    gaps = words.ends[~keep[words.ends]]
    keep[gaps], data[gaps] = True, 32
    place = np.cumsum(keep)
    n = np.diff(firsts)
    begin = np.arange(len(words.starts))
    last = begin + shingle - 1
    short = (n > 0) & (n < shingle)
    last[firsts[:-1][short]] = firsts[1:][short] - 1
    ends = firsts[1:][words.rows]
    full = (last < ends) & (~short[words.rows] | (begin == firsts[:-1][words.rows]))
    begin, last = begin[full], last[full]
    joined = data[keep].tobytes()
    spans = zip((place[words.starts[begin]] - 1).tolist(), place[words.ends[last] - 1].tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in spans), np.uint64, len(begin))
    some = np.flatnonzero(n)
    at = np.searchsorted(begin, firsts[:-1][some])
    total = np.diff(np.append(at, len(begin)))
    for bit in range(64):
        ones = np.add.reduceat((hashes >> np.uint64(bit)) & np.uint64(1), at)
        out[some] |= (2 * ones > total).astype(np.uint64) << np.uint64(bit)
    return out


def _masks(count: int, radius: int) -> list[int]:
    """Bit masks of which every pair within the radius agrees in at least one."""
    agree = 1
    while agree < 3 and count >> (64 * agree // (radius + agree)) > 2 * BUCKET_ROWS:
        agree += 1
    blocks = radius + agree
    edges = [64 * i // blocks for i in range(blocks + 1)]
    parts = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [sum(chosen) for chosen in combinations(parts, agree)]


def join_near(prints: np.ndarray, cross: np.ndarray | None, radius: int) -> np.ndarray:
    """For each fingerprint, the place of one fingerprint that stands for its linked group.

    With `cross` (two sides), only pairs between the sides count. Rows pass on
    the smallest place they are linked to until nothing changes.
    """
    ones = np.bitwise_count(prints)
    order = np.argsort(ones, kind="stable")
    x, ones = prints[order], ones[order].astype(np.int64)
    side = cross[order] if cross is not None else None
    group, tiles = np.arange(len(x)), range(0, len(x), TILE)
    pairs = [(i, j) for i in tiles for j in range(i, len(x), TILE)
             if ones[j] - ones[min(i + TILE, len(x)) - 1] <= radius]
    changed = True
    while changed:
        changed, later = False, []
        for i, j in pairs:
            a, b = slice(i, i + TILE), slice(j, j + TILE)
            near = np.bitwise_count(x[a, None] ^ x[None, b]) <= radius
            if side is not None:
                near &= side[a, None] != side[None, b]
            if near.sum() <= (len(near) if i == j and side is None else 0):
                continue
            later.append((i, j))
            least = np.minimum(group[a], np.where(near, group[None, b], len(x)).min(1))
            back = np.minimum(group[b], np.where(near, group[a, None], len(x)).min(0))
            if (least < group[a]).any() or (back < group[b]).any():
                changed = True
                group[a] = least
                group[b] = np.minimum(group[b], back)
        pairs = later
    out = np.empty(len(x), np.int64)
    out[order] = order[group]
    return out


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, radius: int = RADIUS) -> DataFrame:
    """Fingerprint of each document and the smallest doc_id that links lead to.

    Documents are linked if their fingerprints differ in at most `radius` bits;
    links of links count. Texts without words, null ones too, have fingerprint 0
    and are linked like others. Repeated rows each get a row; rows without an id
    take part but name no component, which is null if no row of it has an id.
    """
    return _grouped(docs, shingle, radius).select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), F.col("least.doc_id").alias("component_id"))


def _grouped(docs: DataFrame, shingle: int, radius: int) -> DataFrame:
    """Each row's (doc_id, version, bits) and the `least` (doc_id, version) of its group; version is a hash of the text."""
    spark = docs.sparkSession

    def hash_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches):
            prints = fingerprints(part.column("text"), shingle)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("version"), pa.array(prints.view(np.int64)),
                 pa.array((prints * _SCATTER).view(np.int64))], ["doc_id", "version", "bits", "node"])

    path, schema = work_path(spark, "fingerprints"), "doc_id long, version long, bits long, node long"
    version = F.xxhash64(F.coalesce("text", F.lit("")))
    docs.select(F.col("doc_id").cast("long"), "text", version.alias("version")).mapInArrow(
        hash_texts, schema).write.parquet(path)
    rows = spark.read.schema(schema).parquet(path)
    total = rows.count()
    named_row = F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "version"))
    kinds = rows.groupBy("node", "bits").agg(F.min(named_row).alias("first"), F.count("*").alias("copies")).checkpoint()
    roots = connected(_links(kinds, radius))
    named = kinds.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = named.groupBy("root").agg(F.min("first").alias("least"))
    named = named.join(least, "root").select("node", "copies", "least")
    return join_counted(rows, named, "node", "copies", total).select("doc_id", "version", "bits", "least")


def one_of_each(docs: DataFrame, shingle: int = SHINGLE, radius: int = RADIUS) -> DataFrame:
    """docs with one row, of the smallest doc_id, of each near-duplicate group; all columns stay.

    Different texts that share an id are judged apart. Rows without an id stay,
    since nothing can name them.
    """
    key = ["doc_id", "_version"]
    found = _grouped(docs, shingle, radius).where("doc_id is not null").withColumnRenamed("version", "_version")
    copy = F.struct("doc_id", "_version") != F.struct("least.doc_id", "least.version")
    ids = found.groupBy(*key).agg(F.max(copy).alias("copy"), F.count("*").alias("rows")).checkpoint()
    rows = docs.withColumn("_version", F.xxhash64(F.coalesce("text", F.lit(""))))
    single = rows.join(ids.where("copy or rows > 1").select(*key), key, "left_anti")
    repeated = rows.join(ids.where("not copy and rows > 1").select(*key), key, "left_semi")
    return single.select(*docs.columns).unionByName(repeated.dropDuplicates(key).select(*docs.columns))


def _links(kinds: DataFrame, radius: int) -> DataFrame:
    """Edges (a, b) between nodes that connect all fingerprints within the radius."""
    count = kinds.count()
    masks = _masks(count, radius)
    keys = F.array(*(F.xxhash64(F.lit(i), F.col("bits").bitwiseAND(F.lit(m - (m >> 63 << 64))))
                     for i, m in enumerate(masks)))
    rows = kinds.select("bits", F.explode(keys).alias("key"))
    sizes = rows.groupBy("key").count().where(F.col("count") > 1)
    parts = F.ceil(F.col("count") / BUCKET_ROWS).cast("int")
    rows = rows.join(sizes, "key").withColumn("parts", parts)
    own = F.pmod(F.xxhash64("bits", F.lit(3)), F.col("parts")).cast("int")
    rows = rows.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    pair = F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other"))
    groups = 1 + count * len(masks) // GROUP_ROWS
    # A part meets itself whole; where it meets another one, the two are sides.
    rows = rows.select("bits", pair.alias("key"), F.signum(F.col("own") - F.col("other")).cast("int").alias("side"),
                       F.pmod(pair, F.lit(groups)).alias("group"))

    def compare(table: pa.Table) -> pa.Table:
        key, side = table["key"].to_numpy(), table["side"].to_numpy()
        bits = table["bits"].to_numpy().view(np.uint64)
        order = np.argsort(key, kind="stable")
        cuts = np.flatnonzero(np.append(True, np.diff(key[order]) != 0))
        linked = []
        for at in np.split(order, cuts[1:]):
            sides = side[at] if side[at[0]] else None
            found = join_near(bits[at], sides, radius)
            apart = found != np.arange(len(at))
            linked.append(np.stack([bits[at[apart]], bits[at[found[apart]]]]))
        a, b = (np.concatenate(linked, 1) * _SCATTER).view(np.int64)
        return pa.table({"a": a, "b": b})

    return rows.groupBy("group").applyInArrow(compare, "a long, b long")


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicates(read(spark, data_dir, "documents"))
