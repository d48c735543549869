"""SentencePiece ids of whole documents, each with the bytes of the text that it stands for.

A text is first normalised: at each place the longest prefix that the model's
compiled character map knows is replaced, and every change is recorded beside
its place in the source. Pieces of the normalised text are then projected back
over that record, so that the spans of a text's pieces tile it without gaps.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.documents import read
from ledgerlens.llm.tokenizing import tokenizer_file
from ledgerlens.llm.words import Words, chunks, distinct, text_buffer

SPACE_MARK = "▁"  # how pieces write a space
TABLE_SEGMENTS = 1_000_000  # the table starts anew beyond this size, which bounds a worker's memory
DECODED_IDS = 300_000  # ids decoded at once
CHUNK = 1 << 19  # bytes of text encoded at once; longer texts stand alone
_codecs: dict[int, "PieceCodec"] = {}


def character_map(compiled: bytes) -> dict[bytes, bytes]:
    """All replacements of a compiled map: a double-array trie of prefixes, then their null-ended new texts.

    A unit of the trie holds a label in its low byte, a leaf flag in bit 8, and
    the distance to its children above that.
    """
    if not compiled:
        return {}
    size = int.from_bytes(compiled[:4], "little")
    units, texts, found = np.frombuffer(compiled[4 : 4 + size], "<u4"), compiled[4 + size :], {}
    labels, single = units & np.uint32(0x800000FF), np.arange(1, 256)

    def children(at: int) -> int:
        unit = int(units[at])
        return at ^ ((unit >> 10) << ((unit & 512) >> 6))

    open_nodes = [(children(0), b"")]
    while open_nodes:
        base, prefix = open_nodes.pop()
        places = np.minimum(base ^ single, len(units) - 1)
        for byte in single[labels[places] == single].tolist():
            at, key = base ^ byte, prefix + bytes([byte])
            if units[at] >> 8 & 1:
                start = int(units[children(at)]) & 0x7FFFFFFF
                found[key] = texts[start : texts.index(b"\0", start)]
            open_nodes.append((children(at), key))
    return found


class Alignment:
    """Places in a normalised text and their places in the source, as runs."""

    def __init__(self) -> None:
        self.text = bytearray()
        self.at, self.source, self.copied = [], [], []

    def add(self, text: bytes, source: int, copied: bool) -> None:
        """Appends text that was copied from `source` on, or that replaces what begins there."""
        if text:
            self.at.append(len(self.text))
            self.source.append(source)
            self.copied.append(copied)
            self.text += text

    def cut(self, length: int) -> None:
        """Drops all but the first bytes."""
        while self.at and self.at[-1] >= length:
            del self.at[-1], self.source[-1], self.copied[-1]
        del self.text[length:]


class PieceCodec:
    """Encodes with a SentencePiece BPE model that has byte pieces for unknown characters."""

    def __init__(self, content: bytes) -> None:
        from sentencepiece import SentencePieceProcessor
        from sentencepiece.sentencepiece_model_pb2 import ModelProto

        model = ModelProto.FromString(content)
        spec, trainer = model.normalizer_spec, model.trainer_spec
        if not trainer.byte_fallback or trainer.treat_whitespace_as_suffix or not spec.escape_whitespaces:
            raise ValueError("the model must have byte pieces and mark spaces before words")
        self.prefix, self.squeeze = spec.add_dummy_prefix, spec.remove_extra_whitespaces
        self.rules = character_map(spec.precompiled_charsmap)
        self.longest = max(map(len, self.rules), default=0)
        firsts = {key[:1] for key in self.rules} | {SPACE_MARK.encode()[:1]} | ({b" "} if self.squeeze else set())
        self.first = re.compile(b"[" + b"".join(map(re.escape, sorted(firsts))) + b"]")
        pieces = [p.piece for p in model.pieces]
        self.sizes = np.array([1 if p.type == p.BYTE else len(p.piece.replace(SPACE_MARK, " ").encode())
                               for p in model.pieces], np.int32)
        #: Pieces with a space inside, or symbols that are matched first, can join words.
        self.whole = any(SPACE_MARK in p.lstrip(SPACE_MARK) for p in pieces) or any(
            p.type == p.USER_DEFINED for p in model.pieces)
        self.decoder = SentencePieceProcessor(model_proto=content)
        spec.Clear()
        spec.name, spec.add_dummy_prefix, spec.remove_extra_whitespaces = "identity", False, False
        self.plain = SentencePieceProcessor(model_proto=model.SerializeToString())
        self._clear()

    def _clear(self) -> None:
        self.keys = np.zeros(0, np.uint64)
        self.begins = np.zeros(0, np.int64)
        self.lengths = np.zeros(0, np.int64)
        self.ids = np.zeros(1 << 16, np.int32)
        self.used = 0

    def _replacement(self, text: bytes, at: int) -> tuple[bytes, int]:
        """What the longest known prefix at a place becomes, and its length; one character where none is known."""
        for size in range(min(self.longest, len(text) - at), 0, -1):
            if (new := self.rules.get(text[at : at + size])) is not None:
                return new, size
        lead = text[at]
        size = 1 if lead < 0x80 else 2 if lead < 0xE0 else 3 if lead < 0xF0 else 4
        return text[at : at + size], size

    def normalise(self, text: bytes) -> Alignment:
        """The text as the model sees it, with single bytes for spaces."""
        out, at, spaced = Alignment(), 0, self.squeeze
        mark = SPACE_MARK.encode()
        while at < len(text):
            hit = self.first.search(text, at)
            stop = hit.start() if hit else len(text)
            while hit and text[stop] & 0xC0 == 0x80:  # inside a character
                hit = self.first.search(text, stop + 1)
                stop = hit.start() if hit else len(text)
            if stop > at:
                if not out.text and self.prefix:
                    out.add(b" ", at, False)
                out.add(text[at:stop], at, True)
                spaced = False
            if hit:
                new, size = self._replacement(text, stop)
                if spaced:
                    new = new.lstrip(b" ")
                spaced = self.squeeze and (new.endswith(b" ") if new else spaced)
                new = new.replace(mark, b" ")
                if new and not out.text and self.prefix:
                    out.add(b" ", stop, False)
                out.add(new, stop, new == text[stop : stop + size])
                stop += size
            at = stop
        if self.squeeze:
            out.cut(len(out.text.rstrip(b" ")))
        return out

    def _learn(self, data: np.ndarray, keys: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        """Adds segments, whose sorted keys aren't in the table."""
        texts = [data[a:b].tobytes().decode() for a, b in zip(starts.tolist(), ends.tolist())]
        found = self.plain.encode(texts, num_threads=1)
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        total = int(lengths.sum())
        if self.used + total > len(self.ids):
            self.ids = np.concatenate([self.ids[: self.used], np.zeros(self.used + 2 * total, np.int32)])
        self.ids[self.used : self.used + total] = np.fromiter((i for x in found for i in x), np.int32, total)
        at = np.searchsorted(self.keys, keys)
        self.begins = np.insert(self.begins, at, self.used + np.cumsum(lengths) - lengths)
        self.lengths = np.insert(self.lengths, at, lengths)
        self.keys = np.insert(self.keys, at, keys)
        self.used += total

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all texts, where each id's bytes begin in its text, and where each text's ids begin."""
        raw, offsets = text_buffer(texts)
        raw, parts = raw.tobytes(), []
        for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            parts.append(self.normalise(raw[a:b]))
        data = np.frombuffer(b"".join(p.text for p in parts), np.uint8)
        rows = np.concatenate([[0], np.cumsum([len(p.text) for p in parts])]).astype(np.int64)
        cut = np.zeros(len(data) + 1, bool)
        if not self.whole:
            blank = data == 32
            cut[:-1] = blank
            cut[1:-1] &= ~blank[:-1]
        cut[rows] = True
        cuts = np.flatnonzero(cut)
        starts, ends = cuts[:-1], cuts[1:]
        kinds, first, back = distinct(Words(data, rows, starts, ends, starts).byte_hashes(starts, ends))
        if len(self.keys) > TABLE_SEGMENTS:
            self._clear()
        at = np.minimum(np.searchsorted(self.keys, kinds), max(len(self.keys) - 1, 0))
        new = self.keys[at] != kinds if len(self.keys) else np.ones(len(kinds), bool)
        if new.any():
            self._learn(data, kinds[new], starts[first[new]], ends[first[new]])
            at = np.searchsorted(self.keys, kinds)
        at = at[back]
        lengths = self.lengths[at]
        sums = np.concatenate([[0], np.cumsum(lengths)])
        ids = self.ids[np.repeat(self.begins[at] - sums[:-1], lengths) + np.arange(sums[-1])]
        bounds = sums[np.searchsorted(cuts, rows)]
        places = np.concatenate([[0], np.cumsum(self.sizes[ids], dtype=np.int64)])[:-1]
        return ids, self._project(parts, rows, places), bounds

    @staticmethod
    def _project(parts: list[Alignment], rows: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Places in the source texts of places in the joined normalised texts."""
        if not len(places):
            return places
        counts = [len(p.at) for p in parts]
        run_at = np.fromiter((x for p in parts for x in p.at), np.int64) + np.repeat(rows[:-1], counts)
        source = np.fromiter((x for p in parts for x in p.source), np.int64)
        copied = np.fromiter((x for p in parts for x in p.copied), bool)
        run = np.repeat(np.arange(len(run_at)), np.diff(np.searchsorted(places, np.append(run_at, places[-1] + 1))))
        return source[run] + copied[run] * (places - run_at[run])

    def decode(self, ids: list[list[int]]) -> list[str]:
        return self.decoder.decode(ids, num_threads=1)


def _codec(content: Broadcast) -> PieceCodec:
    key = hash(content.value)
    if key not in _codecs:
        _codecs[key] = PieceCodec(content.value)
    return _codecs[key]


def share_model(spark: SparkSession, path: str) -> Broadcast:
    """Sends a model file's content (under a MB) to the workers."""
    with open(path, "rb") as source:
        return spark.sparkContext.broadcast(source.read())


def encode(docs: DataFrame, model_path: str) -> DataFrame:
    """Pieces of every text: doc_id, ids array<int>, starts array<int>, n_bytes long.

    `starts` are byte offsets in the text's UTF-8 form: a piece ends where the
    next one begins, the last one at n_bytes. A character without a piece of its
    own is written as one id for each byte. Null and empty texts have no ids.
    Every row is encoded, repeated ones and those without an id too; columns
    other than doc_id and text are ignored.
    """
    content = share_model(docs.sparkSession, model_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(content)
        for part in chunks(batches, limit=CHUNK):
            ids, starts, bounds = codec.encode(part.column("text"))
            at = pa.array(bounds, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.ListArray.from_arrays(at, pa.array(ids, pa.int32())),
                 pa.ListArray.from_arrays(at, pa.array(starts, pa.int32())),
                 pa.array(np.diff(text_buffer(part.column("text"))[1]), pa.int64())],
                ["doc_id", "ids", "starts", "n_bytes"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, ids array<int>, starts array<int>, n_bytes long")


def decode(encoded: DataFrame, model_path: str) -> DataFrame:
    """Adds to rows with `ids` the text that they decode to, in a column `decoded`."""
    content = share_model(encoded.sparkSession, model_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(content)
        for batch in batches:
            start = 0
            while start < batch.num_rows:
                ends = batch.column("ids").offsets.to_numpy()
                stop = max(start + 1, int(np.searchsorted(ends, ends[start] + DECODED_IDS, "right")) - 1)
                part = batch.slice(start, min(stop, batch.num_rows) - start)
                texts = codec.decode([x or [] for x in part.column("ids").to_pylist()])
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())],
                                                 [*part.schema.names, "decoded"])
                start = stop

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(run, f"{columns}, decoded string")


def document_pieces(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Number and digest of the ids of every document, and a digest of the text that they decode to."""
    path = model_path or tokenizer_file("piece_bpe_32k.model")
    pieces = decode(encode(read(spark, data_dir, "documents"), path).select("doc_id", "ids"), path)
    return pieces.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                         F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                         F.sha2("decoded", 256).alias("decoded_sha256"))
