"""Token counts of whole documents; huge ones are encoded in overlapping chunks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.documents import read
from ledgerlens.llm.tokenizing import encoder, share_tokenizer, tokenizer_file
from ledgerlens.llm.words import chunks

CHUNK_CHARS, OVERLAP_CHARS, TOKEN_LIMIT = 32_768, 256, 2048
_BLANKS = " \t\n\v\f\r"


def _starts(tokenizer, text: str, start: int, stop: int) -> np.ndarray:
    """Where each token of text[start:stop] begins in text."""
    offsets = tokenizer.encode(text[start:stop], add_special_tokens=False).offsets
    return np.fromiter((a for a, _ in offsets), np.int64, len(offsets)) + start


def _common(text: str, left: np.ndarray, right: np.ndarray) -> int | None:
    """Last place where tokens of both encodings begin beside white space.

    The tokenizer starts afresh there, so that the left tokens before it and the
    right tokens from it on are those of the whole text.
    """
    for at in np.intersect1d(left, right)[::-1].tolist():
        if text[at - 1] not in _BLANKS and text[at] in _BLANKS or text[at - 1] in _BLANKS and text[at] not in _BLANKS:
            return at
    return None


def count_in_chunks(tokenizer, text: str, size: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> int:
    """Tokens of a text, from encodings of overlapping chunks spliced where they agree.

    An overlap without such a place is doubled; if it reaches over the whole
    chunk, the chunk grows too. So one endless word is encoded whole.
    """
    total, kept, start, stop = 0, 0, 0, min(size, len(text))
    left = _starts(tokenizer, text, start, stop)
    while stop < len(text):
        width, at = overlap, None
        while at is None:
            begin = stop - width
            if begin <= kept:
                break
            end = min(begin + max(size, 2 * width), len(text))
            right = _starts(tokenizer, text, begin, end)
            at = _common(text, left[left > max(begin, kept)], right[(right > begin) & (right < stop)])
            width *= 2
        if at is None:
            stop = min(kept + 2 * (stop - kept), len(text))
            left = _starts(tokenizer, text, kept, stop)
            continue
        total += int(((left >= kept) & (left < at)).sum())
        left, kept, stop = right[right >= at], at, end
    return total + int((left >= kept).sum())


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = TOKEN_LIMIT, size: int = CHUNK_CHARS,
                 overlap: int = OVERLAP_CHARS) -> DataFrame:
    """Bytes and tokens of each document, and whether it has over `limit` tokens.

    Texts longer than `size` characters are encoded in chunks. Null texts count
    as empty; repeated rows each get a row.
    """
    content = share_tokenizer(docs.sparkSession, tokenizer_path)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(content)
        for part in chunks(batches):
            texts = part.column("text")
            long = pc.fill_null(pc.greater(pc.utf8_length(texts), size), False)
            n = own.count(pc.if_else(long, "", texts))
            for i in np.flatnonzero(long.to_numpy(zero_copy_only=False)):
                n[i] = count_in_chunks(own.tokenizer, texts[i].as_py(), size, overlap)
            n_bytes = pc.fill_null(pc.binary_length(texts), 0).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), n_bytes, pa.array(n), pa.array(n > limit)],
                                             ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        measure, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of all documents with the lower-case word tokenizer."""
    return count_tokens(read(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
