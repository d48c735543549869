"""Token ids of text batches with a tokenizers file, encoding each different word once.

The tokenizers used here split a text before each white-space run, and between a
letter and a full stop or the like, and never join what stands on the two sides.
So a batch is cut there, and only pieces not met before by this process go
through the tokenizer; the rest come from a table.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession

from ledgerlens.llm.words import distinct, find_words

TABLE_PIECES = 3_000_000  # the table starts anew beyond this size, which bounds a worker's memory
_LETTER, _MARK = np.zeros(256, bool), np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = True
_MARK[list(b".,;:!?")] = True
_encoders: dict[int, "Encoder"] = {}


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file, by default in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def share_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Sends a tokenizer file's content (a few MB) to the workers."""
    with open(path, encoding="utf-8") as source:
        return spark.sparkContext.broadcast(source.read())


def encoder(content: Broadcast) -> "Encoder":
    """This process's encoder for a shared tokenizer file."""
    key = hash(content.value)
    if key not in _encoders:
        _encoders[key] = Encoder(content.value)
    return _encoders[key]


def _other_blank_ends(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Whether a word ends in a white-space character outside ASCII, or in a separator control."""
    one = data[ends - 1]
    two = np.where(ends > 1, data[ends - 2], 0)
    three = np.where(ends > 2, data[ends - 3], 0)
    found = ((one >= 0x1C) & (one <= 0x1F)) | ((two == 0xC2) & ((one == 0x85) | (one == 0xA0)))
    general = (two == 0x80) & ((one <= 0x8A) | (one == 0xA8) | (one == 0xA9) | (one == 0xAF))
    found |= (three == 0xE2) & (general | ((two == 0x81) & (one == 0x9F)))
    return found | ((one == 0x80) & (((three == 0xE1) & (two == 0x9A)) | ((three == 0xE3) & (two == 0x80))))


class Encoder:
    """Ids or token counts of texts, without begin, end or other added tokens."""

    def __init__(self, content: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task on each core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(content)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self._clear()

    def _clear(self) -> None:
        self.keys = np.zeros(0, np.uint64)  # sorted piece hashes
        self.begins = np.zeros(0, np.int64)  # of each key's ids in self.ids
        self.lengths = np.zeros(0, np.int64)
        self.ids = np.zeros(1 << 16, np.uint32)
        self.used = 0

    def _learn(self, data: np.ndarray, keys: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        """Adds pieces, whose sorted keys aren't in the table."""
        pieces = [data[a:b].tobytes().decode() for a, b in zip(starts.tolist(), ends.tolist())]
        found = [x.ids for x in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        total = int(lengths.sum())
        if self.used + total > len(self.ids):
            self.ids = np.concatenate([self.ids[: self.used], np.zeros(self.used + 2 * total, np.uint32)])
        self.ids[self.used : self.used + total] = np.fromiter((i for x in found for i in x), np.uint32, total)
        at = np.searchsorted(self.keys, keys)
        self.begins = np.insert(self.begins, at, self.used + np.cumsum(lengths) - lengths)
        self.lengths = np.insert(self.lengths, at, lengths)
        self.keys = np.insert(self.keys, at, keys)
        self.used += total

    def _pieces(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Place in the table of every piece, and each text's first piece (and one past the last)."""
        words = find_words(texts)
        ends = words.ends[~_other_blank_ends(words.data, words.ends)] if len(words.ends) else words.ends
        marks = np.flatnonzero(_MARK[words.data[1:]] & _LETTER[words.data[:-1]]) + 1
        cut = np.zeros(len(words.data) + 1, bool)
        cut[words.offsets] = cut[ends] = cut[marks] = True
        cuts = np.flatnonzero(cut)
        starts, ends = cuts[:-1], cuts[1:]
        kinds, first, back = distinct(words.byte_hashes(starts, ends))
        if len(self.keys) > TABLE_PIECES:
            self._clear()
        at = np.minimum(np.searchsorted(self.keys, kinds), max(len(self.keys) - 1, 0))
        new = self.keys[at] != kinds if len(self.keys) else np.ones(len(kinds), bool)
        if new.any():
            self._learn(words.data, kinds[new], starts[first[new]], ends[first[new]])
            at = np.searchsorted(self.keys, kinds)
        return at[back], np.searchsorted(cuts, words.offsets)

    def count(self, texts: pa.Array) -> np.ndarray:
        """Tokens of each text."""
        at, firsts = self._pieces(texts)
        sums = np.concatenate([[0], np.cumsum(self.lengths[at])])
        return np.diff(sums[firsts])

    def encode(self, texts: pa.Array, last: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, with the id `last` after each, and where each text begins."""
        at, firsts = self._pieces(texts)
        lengths = self.lengths[at]
        sums = np.concatenate([[0], np.cumsum(lengths)])
        take = np.repeat(self.begins[at] - sums[:-1], lengths) + np.arange(sums[-1])
        bounds = sums[firsts] + np.arange(len(firsts))
        out = np.full(bounds[-1], last, np.uint32)
        own = np.ones(len(out), bool)
        own[bounds[1:] - 1] = False
        out[own] = self.ids[take]
        return out, bounds
