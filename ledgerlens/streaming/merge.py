"""Current-state tables merged from append-only logs.

A merge keeps, per key, the version that is greatest under a fixed total
order.  Taking a maximum is associative, commutative and idempotent, so
merging the log in any batches, in any order, any number of times, yields the
same table.  Each merge writes a new committed version of the state table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators.asof import latest_per_key
from ledgerlens.sources.sinks import append_run, committed_runs, time_ordered_id
from ledgerlens.sources.tables import Sources

OPPORTUNITY_ORDER = ["modified_at", "probability", "stage"]
SCORE_ORDER = ["scored_at", "updated_at", "ltv"]
LATEST_SCORE_COLUMNS = ["account_id", "scored_at", "updated_at", "ltv", "churn", "model_label",
                        "vertical", "tenure_days"]


def merge_latest(current: DataFrame | None, changes: DataFrame, key: list[str],
                 order: list[str]) -> DataFrame:
    both = changes if current is None else current.unionByName(changes)
    cols = [c for c in changes.columns if c not in key]
    return latest_per_key(both, key, order, cols).select(*changes.columns)


def latest_version(spark: SparkSession, table: str) -> DataFrame | None:
    runs = committed_runs(spark, table)
    if not runs:
        return None
    return spark.read.parquet(f"{table.rstrip('/')}/run_id={runs[-1]}")


def merge_into(spark: SparkSession, table: str, changes: DataFrame, key: list[str],
               order: list[str]) -> DataFrame:
    """Merge ``changes`` into the state table and return the new state.

    Each merge commits a new version (run ids sort by time); the newest
    committed version is the state and older ones remain for audit.
    """
    current = latest_version(spark, table)
    if current is not None:
        current = current.select(*changes.columns)
    merged = merge_latest(current, changes, key, order)
    run = append_run(merged, table, run_id=time_ordered_id())
    return spark.read.parquet(f"{table.rstrip('/')}/run_id={run}")


def upsert_opportunities(spark, data_dir, table: str | None = None) -> DataFrame:
    """Current state of each opportunity from its change log (latest version wins)."""
    from ledgerlens.session import work_path
    log = Sources(spark, data_dir).opportunities.where(F.col("modified_at").isNotNull())
    target = table or work_path(spark, "opportunities_state")
    return merge_into(spark, target, log, ["opportunity_id"], OPPORTUNITY_ORDER)


def upsert_latest_scores(spark, data_dir, table: str | None = None) -> DataFrame:
    """One current score per account from the append-only score history."""
    from ledgerlens.session import work_path
    hist = Sources(spark, data_dir).score_history.select(*LATEST_SCORE_COLUMNS)
    target = table or work_path(spark, "latest_scores")
    return merge_into(spark, target, hist, ["account_id"], SCORE_ORDER)


# ------------------------------------------------ DuckDB statements
# What the queries above return, stated over the source tables registered
# as views under their own names, at the default parameters.  Tests compare
# the Spark plans with them.
UPSERT_LATEST_SCORES_SQL = """
SELECT account_id, scored_at, updated_at, ltv, churn, model_label, vertical, tenure_days
FROM (SELECT *, row_number() OVER (PARTITION BY account_id
             ORDER BY scored_at DESC, updated_at DESC, ltv DESC NULLS LAST) AS rn
      FROM score_history)
WHERE rn = 1
"""
