"""Prepares the documents table for training: cleans it in stages and packs the rest into sequences.

Each stage is a function of (spark, docs, data_dir). It gets all that the stage
before kept, reread from Parquet, and returns a DataFrame with the columns of
`documents`; the last one returns the packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import decontamination, packing, personal_data, simhash, toxicity
from ledgerlens.llm.documents import read
from ledgerlens.llm.tokenizing import tokenizer_file
from ledgerlens.session import work_path


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leaves out documents that the toxicity grammar, fitted on the labels, rejects."""
    return toxicity.without_toxic(docs, toxicity.fit(docs, read(spark, data_dir, "labels")))


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document, the one with the smallest id, of each near-duplicate group."""
    return simhash.one_of_each(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leaves out documents that hold a passage of the benchmark."""
    leaks = decontamination.find_leaks(docs, read(spark, data_dir, "benchmark"))
    leaking = leaks.select(F.col("doc_id").alias("_leaking_id"), F.col("version").alias("_leaking_text")).distinct()
    same = (F.col("doc_id") == F.col("_leaking_id")) & (F.xxhash64("text") == F.col("_leaking_text"))
    return docs.join(leaking, same, "left_anti")


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps all documents, with personal data in the texts replaced by its kind."""
    masked = personal_data.mask(docs, personal_data.find_personal_data(docs))
    return masked.withColumns({"n_chars": F.length("text").cast("long")} if "n_chars" in docs.columns else {})


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token sequences of at most 1024 ids."""
    return packing.pack(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_copies),
    ("decontamination", drop_leaks),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table; each result is written below the session's shared folder."""
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = work_path(spark, "corpus", name)
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
