"""Positions, running sums and exact quantiles within groups.

A window ``partitionBy(group).orderBy(...)`` puts a whole group into one task;
an overall ("All") group would be the entire table.  Instead:

1. a global sort on (group, order keys) range-partitions the rows, so any
   group is spread over many evenly sized partitions;
2. an Arrow pass over each sorted partition computes the position and the
   running sums *within that partition*;
3. per (partition, group) row counts and sums (a table of about
   partitions + groups rows) give each partition's offsets by a small window;
4. offsets are joined back.

The mapped rows are checkpointed before steps 3 and 4 so that both read the
same partition layout even if tasks are recomputed.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema


def checkpointed(df: DataFrame) -> DataFrame:
    """Reliable checkpoint into the shared checkpoint folder."""
    return df.checkpoint(eager=True)


def _running_in_partition(group: str, values: list[str], arrow_schema):
    def fn(batches):
        from pyspark import TaskContext

        pid = TaskContext.get().partitionId()
        carry_group = None
        carry_count = 0
        carry_sums = [0.0] * len(values)
        for batch in batches:
            if batch.num_rows == 0:
                continue
            pdf = batch.to_pandas()
            g = pdf[group]
            grp = pdf.groupby(group, sort=False, dropna=False)
            local = grp.cumcount().to_numpy() + 1
            # Nulls count as 0, so a null row carries the running sum before it.
            filled = pdf[values].astype("float64").fillna(0.0)
            fgrp = filled.groupby(g, sort=False, dropna=False)
            cums = []
            for v in values:
                cums.append(fgrp[v].cumsum().to_numpy(dtype="float64"))
            if carry_group is not None:
                first = (g == carry_group).to_numpy()
                local = local + first * carry_count
                cums = [c + first * s for c, s in zip(cums, carry_sums)]
            carry_group = g.iloc[-1]
            carry_count = int(local[-1])
            carry_sums = [float(c[-1]) for c in cums]
            pdf["_pid"] = pid
            pdf["_lpos"] = local
            for v, c in zip(values, cums):
                pdf[f"_lcum_{v}"] = c
            yield pa.RecordBatch.from_pandas(pdf, schema=arrow_schema, preserve_index=False)
    return fn


def ordered_running(df: DataFrame, group: str, order: list[Column], values: list[str],
                    keep: list[str] | None = None) -> DataFrame:
    """Add ``pos`` (1-based position in ``order`` within ``group``), ``n``
    (group size), ``cum_<v>`` (running sum of v up to and including the row)
    and ``tot_<v>`` (group total) for each v in ``values``.

    ``order`` must be a total order (end it with a unique key).  ``values``
    are summed as doubles; nulls count as 0.
    """
    keep = keep if keep is not None else [c for c in df.columns
                                          if c != group and c not in values]
    base = df.select(F.col(group), *[F.col(c) for c in keep],
                     *[F.col(v).cast("double").alias(v) for v in values])
    ordered = base.orderBy(F.col(group).asc(), *order)
    schema = T.StructType(base.schema.fields + [
        T.StructField("_pid", T.IntegerType()), T.StructField("_lpos", T.LongType())]
        + [T.StructField(f"_lcum_{v}", T.DoubleType()) for v in values])
    arrow_schema = to_arrow_schema(schema)
    mapped = checkpointed(ordered.mapInArrow(
        _running_in_partition(group, values, arrow_schema), schema))
    per_part = mapped.groupBy("_pid", group).agg(
        F.count(F.lit(1)).alias("_pn"),
        *[F.coalesce(F.sum(v), F.lit(0.0)).alias(f"_ps_{v}") for v in values])
    w_before = Window.partitionBy(group).orderBy("_pid").rowsBetween(
        Window.unboundedPreceding, -1)
    w_all = Window.partitionBy(group)
    offsets = per_part.select(
        "_pid", group,
        F.coalesce(F.sum("_pn").over(w_before), F.lit(0)).alias("_off_n"),
        F.sum("_pn").over(w_all).alias("n"),
        *[F.coalesce(F.sum(f"_ps_{v}").over(w_before), F.lit(0.0)).alias(f"_off_{v}")
          for v in values],
        *[F.sum(f"_ps_{v}").over(w_all).alias(f"tot_{v}") for v in values])
    out = mapped.join(offsets, ["_pid", group])
    return out.select(
        group, *keep, *values,
        (F.col("_off_n") + F.col("_lpos")).alias("pos"), F.col("n"),
        *[(F.col(f"_off_{v}") + F.col(f"_lcum_{v}")).alias(f"cum_{v}") for v in values],
        *[F.col(f"tot_{v}") for v in values])


def interpolation_points(counts: DataFrame, group: str, probs) -> DataFrame:
    """(group, q, pos, weight) rows for linear-interpolated quantiles.

    ``probs`` is a list of probabilities or a DataFrame (group, q).  Position
    h = (n - 1) q + 1 is split between floor(h) and ceil(h).
    """
    if isinstance(probs, DataFrame):
        qs = counts.join(probs, group)
    else:
        qs = counts.withColumn("q", F.explode(F.array(*[F.lit(float(p)) for p in probs])))
    h = (F.col("n") - 1).cast("double") * F.col("q") + 1.0
    lo = F.floor(h).cast("long")
    frac = h - F.floor(h)
    pts = qs.select(group, "q", lo.alias("lo"), frac.alias("frac"))
    return pts.select(group, "q", F.explode(F.array(
        F.struct(F.col("lo").alias("pos"), (1.0 - F.col("frac")).alias("weight")),
        F.struct((F.col("lo") + 1).alias("pos"), F.col("frac").alias("weight")))).alias("p")
    ).select(group, "q", "p.pos", "p.weight").where(F.col("weight") > 0)


def exact_quantiles(df: DataFrame, group: str, value: str, probs,
                    tiebreak: str | None = None) -> DataFrame:
    """Linear-interpolated quantiles of ``value`` per ``group``: (group, q, quantile).

    Rows with null ``value`` are ignored.  Equal to numpy's default method and
    DuckDB's ``quantile_cont``.
    """
    src = df.where(F.col(value).isNotNull())
    order = [F.col(value).asc()]
    keep = []
    if tiebreak:
        order.append(F.col(tiebreak).asc())
        keep = [tiebreak]
    else:
        src = src.withColumn("_tb", F.monotonically_increasing_id())
        order.append(F.col("_tb").asc())
        keep = ["_tb"]
    pos = ordered_running(src.select(group, value, *keep), group, order, [], keep=keep + [value])
    counts = pos.groupBy(group).agg(F.max("n").alias("n"))
    pts = interpolation_points(counts, group, probs)
    picked = pos.select(group, "pos", F.col(value).cast("double").alias("_v")).join(
        pts, [group, "pos"])
    return picked.groupBy(group, "q").agg(F.sum(F.col("_v") * F.col("weight")).alias("quantile"))
