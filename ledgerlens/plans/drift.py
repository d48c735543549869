"""How the newest score run differs from the one before it, as a gate before publishing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators.ordered import checkpointed, exact_quantiles, ordered_running
from ledgerlens.sources.tables import Sources

SHARES = {0.1: "p10", 0.5: "p50", 0.9: "p90"}
DECILES = 10


def _current_rows(history: DataFrame) -> DataFrame:
    """One row for each account of the two newest runs: run, account_id, vertical, ltv, churn."""
    day = F.to_date("scored_at")
    days = [r.day for r in history.select(day.alias("day")).distinct().orderBy(F.desc("day")).limit(2).collect()]
    run = F.when(day == F.lit(days[0] if days else None), "new").when(
        day == F.lit(days[1] if len(days) > 1 else None), "previous")
    # Latest update, then greatest ltv and churn, then lowest vertical; nulls last.
    order = F.struct(-F.unix_micros(F.col("updated_at").cast("timestamp")), *[x for c in ("ltv", "churn") for x in (
        F.col(c).isNull(), -F.col(c))], F.col("vertical").isNull(), F.col("vertical"))
    row = F.struct(F.coalesce("vertical", F.lit("Unknown")).alias("vertical"), "ltv", "churn")
    return (history.withColumn("run", run).where("run is not null").groupBy("run", "account_id")
            .agg(F.min_by(row, order).alias("row")).select("run", "account_id", "row.*"))


def score_drift_frame(history: DataFrame) -> DataFrame:
    rows = checkpointed(_current_rows(history))
    grouped = rows.withColumn("vertical", F.explode(F.array(F.lit("All"), "vertical")))
    counts = grouped.groupBy("vertical").agg(*[F.count(F.when(F.col("run") == r, 1)).alias(f"{r}_accounts")
                                               for r in ("new", "previous")])
    # All quantiles come from one ordering of (run, measure, vertical) and value.
    measures = F.explode(F.array(*[F.struct(F.lit(m).alias("m"), F.col(m).alias("v")) for m in ("ltv", "churn")]))
    long = grouped.select("run", "vertical", "account_id", measures.alias("x")).select(
        F.concat_ws("/", "run", "x.m", "vertical").alias("key"), "account_id", F.col("x.v").alias("v"))
    found = exact_quantiles(long, "key", "v", list(SHARES), tiebreak="account_id").withColumn(
        "part", F.split("key", "/", 3))
    quantiles = found.groupBy(F.col("part")[2].alias("vertical")).agg(*[
        F.max(F.when((F.col("part")[0] == r) & (F.col("part")[1] == m) & (F.col("q") == q), F.col("quantile")))
        .alias(f"{r}_{m}_{name}") for m in ("ltv", "churn") for r in ("new", "previous") for q, name in SHARES.items()])

    placed = ordered_running(rows.where("ltv is not null"), "run", [F.asc("ltv"), F.asc("account_id")], [],
                             keep=["account_id", "ltv", "vertical"])
    decile = placed.select("run", "account_id", "vertical", F.floor(DECILES * (F.col("pos") - 1) / F.col("n")).alias("d"))
    moved = (decile.where("run = 'new'").join(decile.where("run = 'previous'").select(
        "account_id", F.col("d").alias("before")), "account_id")
        .withColumn("vertical", F.explode(F.array(F.lit("All"), "vertical"))).groupBy("vertical")
        .agg(F.avg((F.col("d") != F.col("before")).cast("double")).alias("moved_share")))
    return counts.join(quantiles, "vertical", "left").join(moved, "vertical", "left").select(
        *counts.columns, *quantiles.columns[1:], "moved_share")


def score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts, spread of scores and share of accounts that changed decile, for each vertical and all."""
    return score_drift_frame(Sources(spark, data_dir).score_history)


SCORE_DRIFT_SQL = """
WITH d AS (SELECT DISTINCT scored_at::DATE AS day FROM score_history ORDER BY day DESC LIMIT 2),
s AS (SELECT CASE WHEN scored_at::DATE = (SELECT max(day) FROM d) THEN 'new' ELSE 'old' END AS run, *
      FROM score_history WHERE scored_at::DATE IN (SELECT day FROM d)),
r AS (SELECT run, account_id, coalesce(vertical, 'Unknown') AS vertical, ltv, churn FROM s
      QUALIFY row_number() OVER (PARTITION BY run, account_id ORDER BY updated_at DESC, ltv DESC NULLS LAST,
        churn DESC NULLS LAST, vertical NULLS LAST) = 1),
t AS (SELECT run, account_id, vertical, floor(10 * (row_number() OVER w - 1) / count(*) OVER (PARTITION BY run)) AS dec
      FROM r WHERE ltv IS NOT NULL WINDOW w AS (PARTITION BY run ORDER BY ltv, account_id)),
m AS (SELECT n.account_id, n.vertical, (n.dec <> o.dec)::INTEGER AS moved FROM t n JOIN t o USING (account_id)
      WHERE n.run = 'new' AND o.run = 'old'),
v AS (SELECT run, vertical, ltv, churn FROM r UNION ALL SELECT run, 'All', ltv, churn FROM r),
g AS (SELECT vertical, avg(moved) AS moved_share FROM (SELECT vertical, moved FROM m UNION ALL SELECT 'All', moved FROM m)
      GROUP BY 1)
SELECT vertical, count(*) FILTER (run = 'new') AS new_accounts, count(*) FILTER (run = 'old') AS previous_accounts,
  quantile_cont(ltv, 0.1) FILTER (run = 'new') AS new_ltv_p10, quantile_cont(ltv, 0.5) FILTER (run = 'new') AS new_ltv_p50,
  quantile_cont(ltv, 0.9) FILTER (run = 'new') AS new_ltv_p90, quantile_cont(ltv, 0.1) FILTER (run = 'old') AS previous_ltv_p10,
  quantile_cont(ltv, 0.5) FILTER (run = 'old') AS previous_ltv_p50, quantile_cont(ltv, 0.9) FILTER (run = 'old') AS previous_ltv_p90,
  quantile_cont(churn, 0.1) FILTER (run = 'new') AS new_churn_p10, quantile_cont(churn, 0.5) FILTER (run = 'new') AS new_churn_p50,
  quantile_cont(churn, 0.9) FILTER (run = 'new') AS new_churn_p90, quantile_cont(churn, 0.1) FILTER (run = 'old') AS previous_churn_p10,
  quantile_cont(churn, 0.5) FILTER (run = 'old') AS previous_churn_p50, quantile_cont(churn, 0.9) FILTER (run = 'old') AS previous_churn_p90,
  any_value(moved_share) AS moved_share
FROM v LEFT JOIN g USING (vertical) GROUP BY vertical
"""
