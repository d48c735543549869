"""Streaming ingestion of raw loads, spends and fees.

``readStream`` with a declared schema feeds ``foreachBatch``.  Each batch:

1. tags every row with the first failed rule (missing key, account, time or
   amount; event time outside the accepted range);
2. writes rejected rows, with the reason, to a quarantine table under a
   ``batch_id`` partition that a retried batch overwrites;
3. drops repeated ids within the batch and anti-joins the target table, read
   only for the event dates the batch touches (partition pruning), so ids
   already stored are never written again;
4. appends the rest to the target, partitioned by event date.

The checkpoint records which files were consumed, so a stopped job resumes
where it left off; steps 2 and 3 make a replayed batch leave the same rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.time import ts_lit
from ledgerlens.sources.sinks import is_directory, path_exists
from ledgerlens.streaming import schemas

VALID_FROM = dt.datetime(2021, 1, 1)
VALID_TO = dt.datetime(2026, 1, 1)  # exclusive: events up to 2025-12-31


def rejection_reason(key: str, valid_from=VALID_FROM, valid_to=VALID_TO):
    return (F.when(F.col(key).isNull(), F.lit(f"missing {key}"))
             .when(F.col("account_id").isNull(), F.lit("missing account_id"))
             .when(F.col("ts").isNull(), F.lit("missing ts"))
             .when(F.col("amount").isNull(), F.lit("missing amount"))
             .when((F.col("ts") < ts_lit(valid_from)) | (F.col("ts") >= ts_lit(valid_to)),
                   F.lit("ts out of range")))


def _process_batch(key: str, target: str, quarantine: str):
    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # The batch feeds two writes; keep it instead of re-reading the source.
        tagged = batch.withColumn("_reason", rejection_reason(key)).persist()
        bad = tagged.where(F.col("_reason").isNotNull())
        (bad.withColumnRenamed("_reason", "reason").withColumn("batch_id", F.lit(batch_id))
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id").parquet(quarantine))
        good = tagged.where(F.col("_reason").isNull()).drop("_reason").dropDuplicates([key]) \
            .withColumn("event_date", F.to_date("ts"))
        if path_exists(spark, target):
            # The valid range bounds the dates; as literals they prune the folders read.
            # With the declared schema, a folder left without files by a stop is an empty table.
            dates = [r["event_date"] for r in good.select("event_date").distinct().collect()]
            stored = spark.read.schema(good.schema).parquet(target).select("event_date", key).where(
                F.col("event_date").isin(dates))
            good = good.join(stored, ["event_date", key], "left_anti")
        # One file per event date and batch instead of one per task and date;
        # an explicit count keeps adaptive execution from funnelling all
        # dates into one writing task.
        n = int(spark.conf.get("spark.sql.shuffle.partitions"))
        (good.repartition(n, "event_date").write.mode("append")
             .partitionBy("event_date").parquet(target))
        tagged.unpersist()
    return run


def open_stream(spark: SparkSession, source: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A table's files as a stream, also where the table is a single file."""
    reader = spark.readStream.schema(schema).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_directory(spark, source):
        return reader.load(source)
    folder, name = source.rstrip("/").rsplit("/", 1)
    return reader.option("pathGlobFilter", name).load(folder)


def ingest(spark: SparkSession, source: str, schema, key: str, target: str,
           quarantine: str, checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    """Consume everything available under ``source`` and stop."""
    stream = open_stream(spark, source, schema, max_files_per_trigger)
    q = (stream.writeStream.foreachBatch(_process_batch(key, target, quarantine))
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()


def _run(spark, source, schema, key, folder=None) -> DataFrame:
    from ledgerlens.session import work_path
    base = folder or work_path(spark, f"ingest_{key}")
    target, quarantine, ckpt = f"{base}/table", f"{base}/quarantine", f"{base}/_checkpoint"
    ingest(spark, source, schema, key, target, quarantine, ckpt)
    from pyspark.sql import types as T
    # Declared schema: no footer sampling across the date folders.
    full = T.StructType(list(schema.fields) + [T.StructField("event_date", T.DateType())])
    return spark.read.schema(full).parquet(target)


def ingest_loads(spark, data_dir, folder: str | None = None) -> DataFrame:
    """Stream raw loads into a clean, de-duplicated table partitioned by event date."""
    return _run(spark, f"{data_dir.rstrip('/')}/loads.parquet", schemas.LOADS, "load_id", folder)


def ingest_spends(spark, data_dir, folder: str | None = None) -> DataFrame:
    """Stream raw spends into a clean, de-duplicated table partitioned by event date."""
    return _run(spark, f"{data_dir.rstrip('/')}/spends.parquet", schemas.SPENDS, "spend_id",
                folder)


def ingest_fees(spark, data_dir, folder: str | None = None) -> DataFrame:
    """Stream raw fee rows into a clean, de-duplicated table partitioned by event date."""
    return _run(spark, f"{data_dir.rstrip('/')}/fees.parquet", schemas.FEES, "fee_id", folder)


def quarantined(spark, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/quarantine")
