"""Whether the source tables are fit to build a panel from."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.time import days_between
from ledgerlens.sources.tables import SOURCE_TABLES, Sources

#: Column of a table's account and of its time, where they aren't account_id and ts.
ACCOUNTS = {"movements": "payer_id", "opportunities": "parent_id"}
TIMES = {"storefronts": "created_at", "opportunities": "modified_at", "score_history": "scored_at",
         "model_scores": "scored_at"}


def _long_form(src: Sources, table: str) -> DataFrame:
    """Account, time and digest of each row.

    Two seeds give a digest of 128 bits, and null marks tell (null, a) from (a, null).
    Moving it instead of whole rows keeps long texts out of the shuffle.
    """
    rows = src.table(table)
    marked = [x for c in rows.columns for x in (F.col(c), F.col(c).isNull())]
    return rows.select(F.lit(table).alias("table_name"), F.col(ACCOUNTS.get(table, "account_id")).alias("account_id"),
                       F.col(TIMES.get(table, "ts")).alias("at"), F.xxhash64(*marked).alias("digest"),
                       F.xxhash64(F.lit(1), *marked).alias("digest_2"))


def readiness_frame(src: Sources) -> DataFrame:
    tables = [t for t in SOURCE_TABLES if t != "parties"]
    rows = reduce(DataFrame.unionByName, [_long_form(src, t) for t in tables])
    copies = rows.groupBy("table_name", "digest", "digest_2").agg(F.count(F.lit(1)).alias("n")).groupBy(
        "table_name").agg(F.sum("n").alias("row_count"), F.sum(F.col("n") - 1).alias("repeated_rows"))

    # An account is joined once for each of its days, so that one with many rows is no hot key.
    day = F.to_date("at").alias("day")
    parties = src.parties.select("account_id", "registered_at", F.to_date("registered_at").alias("registered_on"))
    daily = rows.groupBy("table_name", "account_id", day).agg(F.count(F.lit(1)).alias("n")).join(
        parties.withColumn("known", F.lit(True)), "account_id", "left")
    days = daily.groupBy("table_name", "day").agg(
        F.sum(F.when(F.col("known").isNull(), F.col("n")).otherwise(0)).alias("unknown"),
        F.sum(F.when(F.col("day") < F.col("registered_on"), F.col("n")).otherwise(0)).alias("early"))
    span = days.groupBy("table_name").agg(
        F.sum("unknown").alias("unknown"), F.sum("early").alias("early"), F.min("day").alias("first_day"),
        F.max("day").alias("last_day"), F.count("day").alias("days"))
    # Only on the day of registration does the time of day matter.
    same_day = rows.select("table_name", "account_id", "at", day).join(
        parties.withColumnRenamed("registered_on", "day"), ["account_id", "day"]).where(
        F.col("at") < F.col("registered_at")).groupBy("table_name").agg(F.count(F.lit(1)).alias("same_day"))

    def number(c):
        return F.coalesce(c, F.lit(0)).cast("long")

    names = src.spark.createDataFrame([(t,) for t in tables], "table_name string")
    found = names.join(copies, "table_name", "left").join(span, "table_name", "left").join(same_day, "table_name", "left")
    return found.select(
        "table_name", number(F.col("row_count")).alias("row_count"), number(F.col("repeated_rows")).alias("repeated_rows"),
        number(F.col("unknown")).alias("unknown_account_rows"),
        (number(F.col("early")) + number(F.col("same_day"))).alias("early_rows"), "first_day", "last_day",
        number(days_between("first_day", "last_day") + 1 - F.col("days")).alias("missing_days"))


def source_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Freshness, missing days, repeated rows and rows without a fitting account, for each source table."""
    return readiness_frame(Sources(spark, data_dir))


def _readiness_sql(table: str) -> str:
    account, at = ACCOUNTS.get(table, "account_id"), TIMES.get(table, "ts")
    return f"""
SELECT '{table}' AS table_name, count(*) AS row_count,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS repeated_rows,
  count(*) FILTER (WHERE p.account_id IS NULL) AS unknown_account_rows,
  count(*) FILTER (WHERE t.{at} < p.registered_at) AS early_rows,
  min(t.{at})::DATE AS first_day, max(t.{at})::DATE AS last_day,
  coalesce(date_diff('day', min(t.{at})::DATE, max(t.{at})::DATE) + 1 - count(DISTINCT t.{at}::DATE), 0) AS missing_days
FROM {table} t LEFT JOIN parties p ON p.account_id = t.{account}"""


SOURCE_READINESS_SQL = " UNION ALL ".join(_readiness_sql(t) for t in SOURCE_TABLES if t != "parties")
