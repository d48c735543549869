"""Dominant and most frequent category per key, for several columns at once.

Both are two-level aggregations over a long (unpivoted) form, never a window
over the key: level one sums per (key, column, value) with map-side combine,
level two picks the winner per (key, column) with ``min_by`` on a sort key.
A hot key therefore reaches the second level as one row per distinct value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _long_form(df: DataFrame, key: list[str], columns: dict[str, str],
               measure: Column | None) -> DataFrame:
    """(key..., dim, value, m) rows; ``columns`` maps dimension name -> column."""
    parts = []
    m = measure if measure is not None else F.lit(1)
    for dim, col in columns.items():
        parts.append(F.struct(F.lit(dim).alias("dim"),
                              F.col(col).cast("string").alias("value"),
                              m.alias("m"),
                              F.col(col).isNull().alias("is_null")))
    return df.select(*key, F.explode(F.array(*parts)).alias("_r")).select(
        *key, "_r.dim", "_r.value", "_r.m", "_r.is_null")


def _winner(grouped: DataFrame, key: list[str], score: str) -> DataFrame:
    # Largest score wins; ties go to the lowest value with null last.
    order = F.struct(-F.col(score), F.col("is_null"), F.coalesce(F.col("value"), F.lit("")))
    return grouped.groupBy(*key, "dim").agg(
        F.min_by(F.struct("value", "is_null", F.col(score).alias("top")), order).alias("w"),
        F.sum(score).alias("total"),
        F.count(F.lit(1)).alias("n_values"),
        F.max(F.col("is_null").cast("int")).alias("has_null"))


def dominant_category(df: DataFrame, key: list[str], columns: dict[str, str], amount: str,
                      thresholds: dict[str, float], null_label: dict[str, str] | str,
                      multi_label: str = "Multi") -> DataFrame:
    """Top value by summed amount, its percent share and the value count.

    One output row per key with ``<dim>_label``, ``<dim>_share``, ``<dim>_count``.
    Nulls form their own value.  The label is ``multi_label`` when the share
    is at most the dimension's threshold.
    """
    long = _long_form(df, key, columns, F.col(amount).cast("decimal(38,2)"))
    per_value = long.groupBy(*key, "dim", "value", "is_null").agg(F.sum("m").alias("s"))
    win = _winner(per_value, key, "s")
    share = F.try_divide(100.0 * F.col("w.top").cast("double"), F.col("total").cast("double"))
    nl = null_label if isinstance(null_label, dict) else {d: null_label for d in columns}
    thr = F.create_map(*[x for d in columns for x in (F.lit(d), F.lit(float(thresholds[d])))])
    nlm = F.create_map(*[x for d in columns for x in (F.lit(d), F.lit(nl[d]))])
    labelled = win.select(
        *key, "dim",
        F.when(share <= F.element_at(thr, F.col("dim")), F.lit(multi_label))
         .when(F.col("w.is_null"), F.element_at(nlm, F.col("dim")))
         .otherwise(F.col("w.value")).alias("label"),
        share.alias("share"),
        F.col("n_values").cast("long").alias("count"))
    return _pivot(labelled, key, list(columns), ["label", "share", "count"])


def most_frequent(df: DataFrame, key: list[str], columns: dict[str, str],
                  null_label: str | None = None, null_counts: bool = False) -> DataFrame:
    """Modal value per key and column: ``<dim>_mode``, ``<dim>_freq``, ``<dim>_distinct``.

    Frequencies count non-null rows, so a null value has frequency 0 and only
    wins when every value is null (then ``null_label``).  Ties go to the
    lowest value.  ``_distinct`` counts non-null values, plus one for null
    when ``null_counts``.
    """
    long = _long_form(df, key, columns, None)
    per_value = long.groupBy(*key, "dim", "value", "is_null").agg(
        F.count("value").alias("f"))
    win = _winner(per_value, key, "f")
    distinct = F.col("n_values") - (F.lit(0) if null_counts else F.col("has_null"))
    mode = F.col("w.value")
    if null_label is not None:
        mode = F.coalesce(mode, F.lit(null_label))
    labelled = win.select(*key, "dim", mode.alias("mode"),
                          F.col("w.top").cast("long").alias("freq"),
                          distinct.cast("long").alias("distinct"))
    return _pivot(labelled, key, list(columns), ["mode", "freq", "distinct"])


def _pivot(long: DataFrame, key: list[str], dims: list[str], fields: list[str]) -> DataFrame:
    """Wide form with one aggregate: no Spark pivot (which needs a distinct pass)."""
    aggs = []
    for dim in dims:
        for f in fields:
            aggs.append(F.max(F.when(F.col("dim") == dim, F.col(f))).alias(f"{dim}_{f}"))
    return long.groupBy(*key).agg(*aggs)
