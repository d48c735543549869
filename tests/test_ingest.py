"""Ingestion goes on after a stop and stores each id once."""

import datetime as dt
import os

from ledgerlens.streaming import ingest

SCHEMA = "load_id long, account_id long, ts timestamp_ntz, amount double"


def _batch(spark, *ids):
    return spark.createDataFrame([(i, 1, dt.datetime(2024, 1, 1 + i % 3), 5.0) for i in ids], SCHEMA)


def test_folder_left_empty_by_a_stop(spark, tmp_path):
    target, quarantine = str(tmp_path / "table"), str(tmp_path / "quarantine")
    os.makedirs(f"{target}/_temporary")
    run = ingest._process_batch("load_id", target, quarantine)
    run(_batch(spark, 1, 2, 2, 3), 0)
    run(_batch(spark, 1, 2, 2, 3), 0)  # the same batch again
    run(_batch(spark, 3, 4), 1)
    assert sorted(r.load_id for r in spark.read.parquet(target).collect()) == [1, 2, 3, 4]


def test_rejected_rows_carry_their_reason(spark, tmp_path):
    bad = spark.createDataFrame([(None, 1, dt.datetime(2024, 1, 1), 5.0), (7, 1, dt.datetime(2030, 1, 1), 5.0)], SCHEMA)
    ingest._process_batch("load_id", str(tmp_path / "t"), str(tmp_path / "q"))(bad, 0)
    assert {r.reason for r in spark.read.parquet(str(tmp_path / "q")).collect()} == {"missing load_id", "ts out of range"}
