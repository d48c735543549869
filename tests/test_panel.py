"""Panels keep every column of every feature block."""

import contextlib
import io
import re

import pytest
from pyspark.sql import functions as F
from ledgerlens.plans import revenue
from ledgerlens.sources.tables import Sources


def plan_of(frame):
    with contextlib.redirect_stdout(io.StringIO()) as out:
        frame.explain()
    return out.getvalue()


def test_events_are_told_from_copies_once_for_all_cuts(spark, tmp_path):
    """A repeated fee counts once at every cut, and no cut looks for copies again."""
    rows = [(1, 7, 1, "2024-03-01", 5), (1, 7, 1, "2024-03-01", 5), (2, 7, 1, "2025-03-01", 3), (3, 8, 2, "2025-03-01", 9)]
    fees = spark.createDataFrame(rows, "fee_id long, account_id long, party_type int, day string, amount int")
    fees.select("fee_id", "account_id", "party_type", F.col("day").cast("timestamp_ntz").alias("ts"),
                F.col("amount").cast("decimal(18,2)").alias("amount")).write.parquet(str(tmp_path / "fees.parquet"))
    src, accounts = Sources(spark, str(tmp_path), memoize=True), spark.createDataFrame([(7,), (8,)], "account_id long")
    for cut, sums in (("2024-01-01", {7: 5.0, 8: 0.0}), ("2025-01-01", {7: 3.0, 8: 0.0})):
        label = revenue.ltv_label_frame(src, cut, 365, accounts)
        assert dict(map(tuple, label.collect())) == sums and "fee_id" not in plan_of(label)
