"""Latest row per key, with explicit tie-breakers, as one aggregate.

``max_by`` over a struct of (time, tie-breakers...) keeps the newest row per
key with partial aggregation, so no window partition ever holds a whole key.
Null tie-breakers sort lowest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: list[str], order: list[str],
                   columns: list[str] | None = None) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple."""
    cols = columns if columns is not None else [c for c in df.columns if c not in key]
    payload = F.struct(*[F.col(c) for c in cols])
    ordering = F.struct(*[F.col(c) for c in order])
    out = df.groupBy(*key).agg(F.max_by(payload, ordering).alias("_row"))
    return out.select(*key, *[F.col("_row")[c].alias(c) for c in cols])
