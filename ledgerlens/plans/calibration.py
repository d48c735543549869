"""Tail capping and bin-wise calibration of predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.bins import assign_bin, edge_arrays, quantile_edges
from ledgerlens.operators.ordered import checkpointed, exact_quantiles
from ledgerlens.plans.population import DEFAULT_CUT, TRAIN_CUT
from ledgerlens.plans.revenue import trailing_revenue_frame
from ledgerlens.plans.segments import (MIN_SEGMENT_ROWS, OTHER, assign_segments_frame,
                                       route_segments_frame)
from ledgerlens.sources.tables import Sources

CAP_QUANTILE = 0.999


def fit_cap(rows: DataFrame, pred: str, q: float = CAP_QUANTILE) -> DataFrame:
    """(segment, border, tail_mean): q-quantile of the prediction and the mean
    of predictions at or above it."""
    border = exact_quantiles(rows.select("segment", F.col(pred).cast("double").alias("_p"),
                                         "account_id"),
                             "segment", "_p", [q], tiebreak="account_id").select(
        "segment", F.col("quantile").alias("border"))
    tail = rows.join(border, "segment").where(F.col(pred) >= F.col("border")).groupBy(
        "segment").agg(F.avg(F.col(pred).cast("double")).alias("tail_mean"))
    return border.join(tail, "segment")


def apply_cap(rows: DataFrame, caps: DataFrame, pred: str, out: str = "capped") -> DataFrame:
    """Capped prediction; a segment without a cap uses 'Other', else no cap."""
    own = caps.select("segment", F.col("border").alias("_b"), F.col("tail_mean").alias("_e"))
    # The fallback cap is one parameter row (one cap per segment): read as literals.
    other = caps.where(F.col("segment") == OTHER).select("border", "tail_mean").collect()
    none = F.lit(None).cast("double")
    ob, oe = (F.lit(other[0][0]), F.lit(other[0][1])) if other else (none, none)
    j = rows.join(own, "segment", "left")
    b = F.coalesce(F.col("_b"), ob)
    e = F.coalesce(F.col("_e"), oe)
    p = F.col(pred).cast("double")
    return j.withColumn(out, F.when(b.isNotNull() & (p >= b), e).otherwise(p)).drop("_b", "_e")


def cap_tail(spark, data_dir, train_cut=TRAIN_CUT, cut=DEFAULT_CUT,
             min_rows=MIN_SEGMENT_ROWS, q=CAP_QUANTILE) -> DataFrame:
    """Trailing revenue as a stand-in prediction, capped at the training tail."""
    src = Sources(spark, data_dir)
    train = checkpointed(assign_segments_frame(src, train_cut, min_rows).select(
        "account_id", "segment").join(trailing_revenue_frame(src, train_cut), "account_id"))
    caps = fit_cap(train, "trailing_revenue", q)
    scored = route_segments_frame(src, train_cut, cut, min_rows).join(
        trailing_revenue_frame(src, cut), "account_id").withColumnRenamed(
        "trailing_revenue", "prediction")
    return apply_cap(scored, caps, "prediction").select("account_id", "segment", "prediction",
                                                        "capped")


def fit_calibration(rows: DataFrame, pred: str = "capped", y: str = "y",
                    split_q: float = 0.9, body_per: int = 700, tail_per: int = 400,
                    body_min: int = 10, tail_min: int = 5) -> tuple[DataFrame, DataFrame]:
    """Calibration bins and factors per segment.

    Predictions (rounded to integers) split at their ``split_q`` quantile into
    a body and a tail; each side gets equal-frequency cuts with its own count
    (max(body_min, round(n/body_per)) and max(tail_min, round(n/tail_per))).
    The union of both sides' cuts, with the split itself dropped so the last
    body bin and the first tail bin merge, defines right-closed bins.
    factor = mean y / mean prediction per bin (1 when not finite); empty
    bins take the segment's median factor.  Returns (edges, factors).
    """
    r = rows.select("account_id", "segment", F.round(F.col(pred).cast("double")).alias("_p"),
                    F.col(pred).cast("double").alias("_raw"), F.col(y).cast("double").alias("_y"))
    split = exact_quantiles(r, "segment", "_p", [split_q], tiebreak="account_id").select(
        "segment", F.col("quantile").alias("_split"))
    sided = r.join(split, "segment").withColumn(
        "side", F.when(F.col("_p") < F.col("_split"), F.lit("body")).otherwise(F.lit("tail")))
    sided = checkpointed(sided.withColumn("key", F.concat_ws("|", "segment", "side")))
    ks = sided.groupBy("key", "side").agg(F.count(F.lit(1)).alias("_n")).select(
        "key", F.when(F.col("side") == "body",
                      F.greatest(F.lit(body_min), F.round(F.col("_n") / body_per).cast("int")))
        .otherwise(F.greatest(F.lit(tail_min), F.round(F.col("_n") / tail_per).cast("int")))
        .alias("k"))
    side_edges = quantile_edges(sided, "key", "_p", ks, tiebreak="account_id")
    edges = checkpointed(side_edges.select(
        F.split("key", r"\|").getItem(0).alias("segment"), "edge").distinct()
        .withColumn("i", F.lit(0)))
    binned = assign_bin(r, edge_arrays(edges, "segment"), "segment", "_raw", "bin_rank")
    per = binned.groupBy("segment", "bin_rank").agg(
        F.count(F.lit(1)).alias("n"), F.avg("_y").alias("mean_y"), F.avg("_raw").alias("mean_p"))
    ratio = F.try_divide(F.col("mean_y"), F.col("mean_p"))
    per = per.withColumn("factor", F.when(ratio.isNull() | F.isnan(ratio), F.lit(1.0))
                         .otherwise(ratio))
    return edges, per


def apply_calibration_frame(rows: DataFrame, edges: DataFrame, factors: DataFrame,
                            pred: str = "capped", out: str = "calibrated") -> DataFrame:
    binned = assign_bin(rows, edge_arrays(edges, "segment"), "segment", pred, "_cal_bin")
    med = factors.groupBy("segment").agg(F.median("factor").alias("_median_factor"))
    f = factors.select("segment", F.col("bin_rank").alias("_cal_bin"), "factor")
    j = binned.join(f, ["segment", "_cal_bin"], "left").join(med, "segment", "left")
    factor = F.coalesce(F.col("factor"), F.col("_median_factor"), F.lit(1.0))
    return j.withColumn(out, F.col(pred).cast("double") * factor).drop(
        "_cal_bin", "factor", "_median_factor")


def _stand_in(src, train_cut, cut, min_rows):
    from ledgerlens.plans.revenue import ltv_label_frame
    train = assign_segments_frame(src, train_cut, min_rows).select("account_id", "segment").join(
        trailing_revenue_frame(src, train_cut), "account_id").join(
        ltv_label_frame(src, train_cut), "account_id")
    train = checkpointed(train)
    caps = checkpointed(fit_cap(train, "trailing_revenue"))
    train = checkpointed(apply_cap(train, caps, "trailing_revenue"))
    return train, caps


def calibration_factors(spark, data_dir, train_cut=TRAIN_CUT, min_rows=MIN_SEGMENT_ROWS):
    """Body and tail calibration bins of capped trailing revenue (a stand-in
    prediction) with their revenue-over-prediction factors."""
    train, _ = _stand_in(Sources(spark, data_dir), train_cut, DEFAULT_CUT, min_rows)
    edges, factors = fit_calibration(train, "capped", "y")
    return factors


def apply_calibration(spark, data_dir, train_cut=TRAIN_CUT, cut=DEFAULT_CUT,
                      min_rows=MIN_SEGMENT_ROWS) -> DataFrame:
    """Capped stand-in predictions at the scoring cut times their bin's factor."""
    src = Sources(spark, data_dir)
    train, caps = _stand_in(src, train_cut, cut, min_rows)
    edges, factors = fit_calibration(train, "capped", "y")
    scored = route_segments_frame(src, train_cut, cut, min_rows).join(
        trailing_revenue_frame(src, cut), "account_id")
    scored = apply_cap(scored, caps, "trailing_revenue")
    return apply_calibration_frame(scored, edges, factors).select(
        "account_id", "segment", F.col("trailing_revenue").alias("prediction"), "capped",
        "calibrated")
