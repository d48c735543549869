"""How long accounts stay active, from all their loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.time import as_datetime, ts_lit
from ledgerlens.plans.population import DEFAULT_NOW
from ledgerlens.sources.tables import Sources

GAP_DAYS = 90
MONTH_DAYS = 30


def spells_frame(src: Sources, end: str = DEFAULT_NOW, gap: int = GAP_DAYS) -> DataFrame:
    """(account_id, first_day, last_day, ended, returned) of each run of load dates at most `gap` days apart.

    An account's loads are reduced to its dates first, so a window holds no more
    rows than the calendar has days, and copies of a load need no other care.
    """
    loads = src.loads.where((F.col("party_type") == 1) & (F.col("status_category") == 2) & (F.col("amount") > 1)
                            & (F.col("ts") < ts_lit(end)))
    dates = loads.select("account_id", F.to_date("ts").alias("day")).distinct()
    in_time = Window.partitionBy("account_id").orderBy("day")
    starts = F.coalesce(F.date_diff("day", F.lag("day").over(in_time)) > gap, F.lit(True)).cast("int")
    spells = dates.withColumn("starts", starts).withColumn("spell", F.sum("starts").over(in_time)).groupBy(
        "account_id", "spell").agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"))
    later = F.lead("spell").over(Window.partitionBy("account_id").orderBy("spell")).isNotNull()
    ended = F.date_diff(F.lit(as_datetime(end).date()), F.col("last_day")) > gap
    return spells.select("account_id", "first_day", "last_day", ended.alias("ended"), later.alias("returned"))


def churn_survival_frame(src: Sources, end: str = DEFAULT_NOW) -> DataFrame:
    receivers = src.parties.where((F.col("party_type") == 1) & F.col("is_receiver")).select(
        "account_id", F.coalesce(F.trim("signup_vertical"), F.lit("Unknown")).alias("vertical"))
    length = F.floor(F.date_diff("last_day", "first_day") / MONTH_DAYS).cast("int").alias("month")
    lengths = spells_frame(src, end).join(receivers, "account_id").select(
        F.explode(F.array(F.lit("All"), "vertical")).alias("group_name"), length, "ended", "returned").groupBy(
        "group_name", "month").agg(F.count(F.lit(1)).alias("spells"), F.count_if("ended").alias("ended"),
                                   F.count_if(F.col("ended") & F.col("returned")).alias("returned"))
    months = lengths.groupBy("group_name").agg(F.max("month").alias("last")).select(
        "group_name", F.explode(F.sequence(F.lit(0), "last")).alias("month"))
    onward = Window.partitionBy("group_name").orderBy(F.desc("month"))
    so_far = Window.partitionBy("group_name").orderBy("month")
    table = months.join(lengths, ["group_name", "month"], "left").fillna(0, ["spells", "ended", "returned"]).withColumn(
        "at_risk", F.sum("spells").over(onward))
    return table.select("group_name", "month", "at_risk", "ended", "returned",
                        F.product(1 - F.col("ended") / F.col("at_risk")).over(so_far).alias("survival"))


def churn_survival(spark: SparkSession, data_dir: str, end: str = DEFAULT_NOW) -> DataFrame:
    """Survival of active spells by length in months, for all accounts and each vertical."""
    return churn_survival_frame(Sources(spark, data_dir), end)


CHURN_SURVIVAL_SQL = """
WITH d AS (SELECT DISTINCT account_id, coalesce(trim(signup_vertical), 'Unknown') AS vertical, ts::DATE AS day
           FROM loads l JOIN parties p USING (account_id)
           WHERE l.party_type = 1 AND status_category = 2 AND amount > 1 AND ts < TIMESTAMP '2026-01-01'
             AND p.party_type = 1 AND p.is_receiver),
e AS (SELECT *, lead(day) OVER (PARTITION BY account_id ORDER BY day) AS next_day,
        lag(day) OVER (PARTITION BY account_id ORDER BY day) AS previous FROM d),
lasts AS (SELECT account_id, vertical, day AS last_day, next_day IS NOT NULL AS returned FROM e
          WHERE next_day IS NULL OR next_day - day > 90),
firsts AS (SELECT account_id, day AS first_day FROM e WHERE previous IS NULL OR day - previous > 90),
s AS (SELECT vertical, (last_day - max(first_day)) // 30 AS months, returned,
        DATE '2026-01-01' - last_day > 90 AS ended
      FROM lasts JOIN firsts USING (account_id) WHERE first_day <= last_day
      GROUP BY account_id, vertical, last_day, returned),
g AS (SELECT 'All' AS group_name, * FROM s UNION ALL SELECT vertical, * FROM s),
m AS (SELECT group_name, unnest(range(max(months) + 1)) AS month FROM g GROUP BY 1),
c AS (SELECT group_name, month, count(*) AS at_risk, count(*) FILTER (WHERE ended AND months = month) AS ended,
        count(*) FILTER (WHERE ended AND returned AND months = month) AS returned
      FROM m JOIN g USING (group_name) WHERE months >= month GROUP BY 1, 2)
SELECT group_name, month::INTEGER AS month, at_risk, ended, returned,
  product(1 - ended / at_risk) OVER (PARTITION BY group_name ORDER BY month) AS survival
FROM c
"""
