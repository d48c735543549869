"""Reading the document, label and benchmark tables; settings shared by the text jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LABEL_SAMPLE = 20_000  # most labelled rows that a classifier is fitted on


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def bucket(doc_id: Column, n: int) -> Column:
    """Stable fold of a document: crc32 of its id as text, modulo n (null: fold 0)."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % n, F.lit(0))


def label_sample(labels: DataFrame, label: str, limit: int = LABEL_SAMPLE) -> DataFrame:
    """At most about `limit` labelled ids, chosen by a hash of the id: (doc_id, label).

    Rows without id or label are left out; an id with several labels takes the largest.
    """
    known = labels.select("doc_id", F.col(label).cast("int").alias("label")).dropna()
    total = known.count()
    if total > limit:
        share = int(1_000_000 * limit / total)
        known = known.where(F.pmod(F.xxhash64("doc_id", F.lit(11)), F.lit(1_000_000)) < share)
    return known.groupBy("doc_id").agg(F.max("label").alias("label"))
