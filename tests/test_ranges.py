"""Ranges of next-year revenue: how often they hold, and what they must not depend on."""

import numpy as np
from pyspark.sql import functions as F

from ledgerlens.plans.ranges import apply_ranges, learn_ranges, revenue_ranges


def test_ranges_hold_four_outcomes_in_five(spark, data_root):
    folder = f"{data_root}/sf0.01"
    actual = spark.read.parquet(f"{folder}/training_panel.parquet").select(
        "panel_row_id", F.greatest(F.coalesce(F.col("next_year_revenue").cast("double"), F.lit(0.0)), F.lit(0.0)).alias("a"))
    m = revenue_ranges(spark, folder).join(actual, "panel_row_id").toPandas()
    a, low, high = m.a.to_numpy(), m.low.to_numpy(), m.high.to_numpy()
    assert len(m) >= 3000 and (low >= 0).all() and (low <= high).all()
    assert (a < low).mean() <= 0.13 and (a <= low).mean() >= 0.07
    assert (a < high).mean() <= 0.93 and (a <= high).mean() >= 0.87

    def loss(q):
        return np.where(a >= q, 0.9 * (a - q), 0.1 * (q - a)).sum()

    assert loss(high) < 0.6 * loss(np.quantile(a, 0.9))


SCHEMA = ("panel_row_id long, account_id long, vertical string, trailing_revenue decimal(18,2), "
          "next_year_revenue decimal(18,2)")


def test_outcomes_of_scored_rows_and_odd_rows(spark):
    past = spark.range(1000).select(
        F.col("id").alias("panel_row_id"), F.col("id").alias("account_id"), F.lit("shops").alias("vertical"),
        (F.col("id") % 50).cast("decimal(18,2)").alias("trailing_revenue"),
        ((F.col("id") % 50 + 1) * (F.col("id") % 7)).cast("decimal(18,2)").alias("next_year_revenue"))
    edges, cells = learn_ranges(past)
    rows = [(1, 1, "shops", 10, 5), (2, 1, None, None, None), (3, 2, "never seen", -4, 9), (4, 2, "shops", 10**12, 0)]

    def ranges(of):
        new = spark.createDataFrame(of, "a long, b long, c string, d long, e long").toDF(*past.columns)
        return sorted(apply_ranges(new, edges, cells).collect())

    found = ranges(rows)
    assert [r.panel_row_id for r in found] == [1, 2, 3, 4] and all(0 <= r.low <= r.high for r in found)
    assert found == ranges([(*r[:4], 777) for r in rows])
    assert found[1].high == found[2].high == 6.0  # scale 1, and nine in ten ratios are at most 6


def test_nothing_to_learn_from(spark):
    none = spark.createDataFrame([], SCHEMA)
    edges, cells = learn_ranges(none)
    row = spark.createDataFrame([(1, 1, "shops", None, None)], SCHEMA)
    assert [tuple(r) for r in apply_ranges(row, edges, cells).collect()] == [(1, 1, 0.0, 0.0)]
    assert apply_ranges(none, edges, cells).count() == 0
