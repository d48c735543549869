"""A daily ledger for each account, kept up to date from three streams.

Every batch stores its new events, each id once, in a folder of its own. Once all
streams are read, the months that new batches touch are summed up again from the
stored events and replace the old ones, so a late row corrects its day however old
that is. Batches in the sums get a marker; after a stop, those without one are
summed next time. A batch that is run again writes the same folder.
Months keep the folders few; days would rewrite less, at thirty times as many.
Batches of the three streams follow one another: one job keeps a ledger.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.session import work_path
from ledgerlens.sources.sinks import MARKER, names_in, path_exists, write_marker
from ledgerlens.streaming import schemas
from ledgerlens.streaming.ingest import open_stream

#: For each kind of event: its schema, its id, and the rows that count.
KINDS = {
    "load": (schemas.LOADS, "load_id", "party_type = 1 and status_category = 2 and amount > 1"),
    "spend": (schemas.SPENDS, "spend_id", "party_type = 1 and status_category = 2"),
    "fee": (schemas.FEES, "fee_id", "party_type = 1"),
}
_EVENTS = "event_id long, account_id long, day date, amount decimal(18,2), kind string, batch long, month date"
_LEDGER = ("account_id long, day date, load_count long, load_sum decimal(28,2), spend_count long, spend_sum decimal(28,2), "
           "fee_count long, fee_sum decimal(28,2), month date")


def _stored(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_EVENTS).parquet(f"{folder}/events")


def update(folder: str, kind: str) -> Callable[[DataFrame, int], None]:
    """Stores a batch of raw rows of one kind for the ledger in `folder`; `sum_months` brings them into it."""
    _, key, counted = KINDS[kind]

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new = batch.where(counted).dropDuplicates([key]).select(
            F.col(key).alias("event_id"), "account_id", F.coalesce("amount", F.lit(0)).cast("decimal(18,2)").alias("amount"),
            F.to_date("ts").alias("day"), F.trunc(F.to_date("ts"), "month").alias("month"))
        if path_exists(spark, f"{folder}/events/kind={kind}"):
            months = [r.month for r in new.persist().select("month").distinct().collect()]  # the calendar bounds them
            # Copies of an event have its time, so only the batch's months are searched for them.
            earlier = _stored(spark, folder).where((F.col("kind") == kind) & (F.col("batch") < batch_id)
                                                   & F.col("month").isin(months))
            fresh = new.join(earlier.select("event_id", "month"), ["event_id", "month"], "left_anti")
        else:
            fresh = new
        (fresh.select("event_id", "account_id", "day", "amount", "month").hint("rebalance", "month").write.mode("overwrite")
         .partitionBy("month").parquet(f"{folder}/events/kind={kind}/batch={batch_id}"))
        new.unpersist()

    return run


def sum_months(spark: SparkSession, folder: str) -> None:
    """Sums up again each month of batches that aren't in the ledger yet, once for all of them."""
    batches, months = [], set()
    for kind in KINDS:
        for name in names_in(spark, f"{folder}/events/kind={kind}"):
            batch = f"{folder}/events/kind={kind}/{name}"
            parts = names_in(spark, batch) if name.startswith("batch=") else [MARKER]
            if MARKER not in parts:
                batches.append(batch)
                months |= {p.removeprefix("month=") for p in parts if p.startswith("month=")}
    if not batches:
        return
    days = [dt.date.fromisoformat(m) for m in sorted(months) if m[0].isdigit()]  # events without a time have no month
    sums = []
    for name in KINDS:
        own = F.col("kind") == name
        sums += [F.count(F.when(own, 1)).alias(f"{name}_count"),
                 F.coalesce(F.sum(F.when(own, F.col("amount"))), F.lit(0)).cast("decimal(28,2)").alias(f"{name}_sum")]
    (_stored(spark, folder).where(F.col("month").isin(days)).groupBy("account_id", "day", "month").agg(*sums)
     .hint("rebalance", "month").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("month").parquet(f"{folder}/ledger"))
    for batch in batches:
        write_marker(spark, batch)


def consume(spark: SparkSession, sources: dict[str, str], folder: str, max_files_per_trigger: int | None = None) -> None:
    """Brings the ledger in `folder` up to date with all that lies in the sources, by kind, and stops."""
    for kind, source in sources.items():
        stream = open_stream(spark, source, KINDS[kind][0], max_files_per_trigger)
        (stream.writeStream.foreachBatch(update(folder, kind)).option("checkpointLocation", f"{folder}/progress/{kind}")
         .trigger(availableNow=True).start().awaitTermination())
    sum_months(spark, folder)


def read_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """account_id, day, and the count and exact sum of the day's loads, spends and fees."""
    found = spark.read.schema(_LEDGER).parquet(f"{folder}/ledger")
    return found.select("account_id", "day", *[f"{k}_{m}" for k in KINDS for m in ("count", "sum")])


def account_day_ledger(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """The ledger after all loads, spends and fees; goes on where an earlier call with the same folder ended."""
    folder = folder or work_path(spark, "account_days")
    consume(spark, {k: f"{data_dir.rstrip('/')}/{k}s.parquet" for k in KINDS}, folder)
    return read_ledger(spark, folder)


ACCOUNT_DAY_LEDGER_SQL = """
WITH e AS (
  SELECT DISTINCT 'load' AS kind, load_id AS id, account_id, ts::DATE AS day, amount FROM loads
  WHERE party_type = 1 AND status_category = 2 AND amount > 1
  UNION ALL SELECT DISTINCT 'spend', spend_id, account_id, ts::DATE, coalesce(amount, 0) FROM spends
  WHERE party_type = 1 AND status_category = 2
  UNION ALL SELECT DISTINCT 'fee', fee_id, account_id, ts::DATE, coalesce(amount, 0) FROM fees WHERE party_type = 1)
SELECT account_id, day, count(*) FILTER (kind = 'load') AS load_count,
  coalesce(sum(amount) FILTER (kind = 'load'), 0) AS load_sum, count(*) FILTER (kind = 'spend') AS spend_count,
  coalesce(sum(amount) FILTER (kind = 'spend'), 0) AS spend_sum, count(*) FILTER (kind = 'fee') AS fee_count,
  coalesce(sum(amount) FILTER (kind = 'fee'), 0) AS fee_sum
FROM e GROUP BY account_id, day
"""
