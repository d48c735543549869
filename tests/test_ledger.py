"""The daily ledger is the same for any order of arrival, and after a stop in the middle of a batch."""

import datetime as dt
from decimal import Decimal

import pytest

from ledgerlens.streaming import ledger
from ledgerlens.streaming.schemas import FEES, LOADS


def _rows(spark, schema, rows):
    names = schema.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


def _load(i, day, amount=10):
    return {"load_id": i, "account_id": i % 2, "party_type": 1, "status_category": 2, "amount": Decimal(amount),
            "ts": dt.datetime(2024, 1, day)}


def test_late_and_repeated_rows_and_a_restart(spark, tmp_path, monkeypatch):
    source, folder = tmp_path / "loads", str(tmp_path / "kept")
    files = [[_load(1, 1), _load(2, 1), _load(2, 1)], [_load(3, 2), _load(1, 1)], [_load(5, 1), _load(7, 3, 1), _load(9, 2)]]

    def arrive(i):
        _rows(spark, LOADS, files[i]).coalesce(1).write.mode("append").parquet(str(source))

    arrive(0)
    ledger.consume(spark, {"load": str(source)}, folder)
    arrive(1)
    real = ledger._stored
    calls = []

    def stop_after_events(spark, folder):  # the second read is the one that sums up the months
        calls.append(1)
        if len(calls) == 2:
            raise RuntimeError("stopped")
        return real(spark, folder)

    monkeypatch.setattr(ledger, "_stored", stop_after_events)
    with pytest.raises(Exception, match="stopped"):
        ledger.consume(spark, {"load": str(source)}, folder)
    monkeypatch.setattr(ledger, "_stored", real)
    arrive(2)
    ledger.consume(spark, {"load": str(source)}, folder, max_files_per_trigger=1)
    fee = {"fee_id": 1, "account_id": 1, "party_type": 1, "amount": None, "ts": dt.datetime(2024, 1, 9)}
    _rows(spark, FEES, [fee, fee]).write.parquet(str(tmp_path / "fees"))
    ledger.consume(spark, {"fee": str(tmp_path / "fees")}, folder)
    got = {(r.account_id, r.day.day): (r.load_count, int(r.load_sum), r.fee_count, int(r.fee_sum))
           for r in ledger.read_ledger(spark, folder).collect()}
    assert got == {(1, 1): (2, 20, 0, 0), (0, 1): (1, 10, 0, 0), (1, 2): (2, 20, 0, 0), (1, 9): (0, 0, 1, 0)}


def test_months_are_summed_once_for_all_streams(spark, tmp_path, monkeypatch):
    """Stored events are read once for three streams; what a stream stored before another one failed isn't lost."""
    folder, row = str(tmp_path / "kept"), {"party_type": 1, "status_category": 2, "amount": Decimal(5), "account_id": 1}
    sources = {kind: str(tmp_path / kind) for kind in ledger.KINDS}

    def arrive(kind, i, month):
        schema, key, _ = ledger.KINDS[kind]
        new = [row | {key: i, "ts": dt.datetime(2024, month, 1)}, row | {key: i + 1, "ts": None}, row | {key: None, "ts": None}]
        _rows(spark, schema, new).coalesce(1).write.mode("append").parquet(sources[kind])

    def sums():
        return {r.day.month: (r.load_count, r.spend_count, r.fee_count) for r in ledger.read_ledger(spark, folder).collect()}

    for kind in sources:
        arrive(kind, 1, 1)
        arrive(kind, 3, 2)
    reads, real = [], ledger._stored
    monkeypatch.setattr(ledger, "_stored", lambda *a: reads.append(a) or real(*a))
    ledger.consume(spark, sources, folder)
    assert len(reads) == 1 and sums() == {1: (1, 1, 1), 2: (1, 1, 1)}
    arrive("load", 5, 3)
    with pytest.raises(KeyError):
        ledger.consume(spark, {"load": sources["load"], "unknown": sources["fee"]}, folder)
    ledger.consume(spark, {"fee": sources["fee"]}, folder)
    assert sums() == {1: (1, 1, 1), 2: (1, 1, 1), 3: (1, 0, 0)}
