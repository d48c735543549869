"""Joins and groups that stay even when one key holds a large part of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HEAVY_KEYS = 1000


def send_small(table: DataFrame, rows: int = 2_000_000) -> DataFrame:
    """Marks a table of short rows for broadcast if it has at most so many; a larger one is shuffled."""
    return F.broadcast(table) if table.count() <= rows else table


def join_counted(rows: DataFrame, keyed: DataFrame, key: str, count: str, total: int) -> DataFrame:
    """Inner join of rows with a table of one row for each key.

    `count` tells how many rows hold the key, `total` how many there are. Keys
    with over a thousandth of the rows, of which there are under a thousand, are
    broadcast, so that their rows stay where they are; the others are shuffled.
    """
    heavy = F.col(count) > total / HEAVY_KEYS
    most = F.broadcast(keyed.where(heavy).drop(count))
    rest = rows.join(most.select(key), key, "left_anti").join(keyed.where(~heavy).drop(count), key)
    return rows.join(most, key).unionByName(rest)
