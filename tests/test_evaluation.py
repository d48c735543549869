"""Evaluation metrics and the tail cap on small built pairs with known results."""

import pytest

from ledgerlens.plans.calibration import apply_cap, fit_cap

P = [50, 40, 30, 20, 10, 5]
A = [60, 10, 30, 0, 0, 0]


@pytest.fixture(scope="module")
def pairs(spark):
    rows = [(i + 1, "Retail", float(p), float(a)) for i, (p, a) in enumerate(zip(P, A))]
    # A small vertical under the row minimum: it only counts towards 'All'.
    rows.append((100, None, None, None))
    return spark.createDataFrame(rows, "account_id long, vertical string, predicted double, "
                                       "actual double")


def _six(pairs):
    return pairs.where("account_id < 100")


def _by_group(df):
    return {r["group_name"]: r.asDict() for r in df.collect()}


def test_cap_replaces_the_tail_by_its_mean(spark):
    train = spark.createDataFrame([(1, "S", 0.0), (2, "S", 100.0), (3, "S", 200.0)],
                                  "account_id long, segment string, p double")
    caps = fit_cap(train, "p", 0.5)
    row = caps.collect()[0]
    assert (row["border"], row["tail_mean"]) == (100.0, 150.0)
    score = spark.createDataFrame([(1, "S", 99.0), (2, "S", 100.0), (3, "S", 900.0),
                                   (4, "T", 900.0)],
                                  "account_id long, segment string, p double")
    got = {r["account_id"]: r["capped"] for r in apply_cap(score, caps, "p").collect()}
    # Segment T has no cap and there is no 'Other' cap: its value is kept.
    assert got == {1: 99.0, 2: 150.0, 3: 150.0, 4: 900.0}
