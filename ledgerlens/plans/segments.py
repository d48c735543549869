"""Segmentation of training accounts and routing of scored accounts.

A segment is the most specific of (vertical country band) -> (vertical band)
-> vertical -> 'Other' whose group is large enough.  The back-off runs on the
table of distinct finest keys with their row counts, never on the rows, and
the result is joined back on the key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import measures as M
from ledgerlens.operators.bins import bins_from_edges, edge_arrays, assign_bin, quantile_edges
from ledgerlens.operators.ordered import checkpointed, ordered_running
from ledgerlens.plans.loads import active_load_frame, churn_label_frame, lifetime_load_frame
from ledgerlens.plans.population import (DEFAULT_CUT, SQL_CUT, SQL_CUT_DAY, SQL_TRAIN_CUT,
                                         SQL_TRAIN_DAY, TRAIN_CUT, active_ids,
                                         active_population_sql)
from ledgerlens.plans.profile import tenure_band_frame
from ledgerlens.plans.revenue import ltv_label_frame, trailing_revenue_frame
from ledgerlens.plans.scores import prior_scores_frame
from ledgerlens.plans.usage import recent_usage_rows
from ledgerlens.functions.time import age_window, days_between, ts_lit
from ledgerlens.sources.tables import Sources, distinct_events

MIN_SEGMENT_ROWS = 2000
OTHER = "Other"


def segment_keys(src, cut) -> DataFrame:
    """Active accounts with vertical, country, band and the three back-off keys."""
    tb = tenure_band_frame(src, cut)
    return tb.select("account_id", "vertical", "country", "band", "tenure",
                     F.col("segment_key").alias("key1"),
                     F.concat_ws(" ", "vertical", "band").alias("key2"),
                     F.col("vertical").alias("key3"))


def backoff_table(keys: DataFrame, min_rows: int = MIN_SEGMENT_ROWS) -> DataFrame:
    """(key1, key2, key3, segment) for every finest key, from key counts only."""
    c1 = keys.groupBy("key1", "key2", "key3").agg(F.count(F.lit(1)).alias("n1"))
    l1 = c1.withColumn("kept1", F.col("n1") > min_rows)
    c2 = l1.where(~F.col("kept1")).groupBy("key2").agg(F.sum("n1").alias("n2"))
    l2 = l1.join(c2, "key2", "left").withColumn(
        "kept2", ~F.col("kept1") & F.coalesce(F.col("n2") > min_rows, F.lit(False)))
    c3 = l2.where(~F.col("kept1") & ~F.col("kept2")).groupBy("key3").agg(
        F.sum("n1").alias("n3"))
    l3 = l2.join(c3, "key3", "left").withColumn(
        "kept3", ~F.col("kept1") & ~F.col("kept2")
        & F.coalesce(F.col("n3") > min_rows, F.lit(False)))
    seg = (F.when(F.col("kept1"), F.col("key1")).when(F.col("kept2"), F.col("key2"))
            .when(F.col("kept3"), F.col("key3")).otherwise(F.lit(OTHER)))
    out = l3.select("key1", "key2", "key3", "n1", seg.alias("segment"))
    sizes = out.groupBy("segment").agg(F.sum("n1").alias("segment_rows"))
    return out.join(sizes, "segment").select("key1", "segment", "segment_rows")


def assign_segments_frame(src, cut=TRAIN_CUT, min_rows: int = MIN_SEGMENT_ROWS) -> DataFrame:
    keys = segment_keys(src, cut)
    table = backoff_table(keys, min_rows)
    return keys.join(table, "key1").select(
        "account_id", "segment", F.col("segment_rows").cast("long").alias("segment_rows"))


def assign_segments(spark, data_dir, cut=TRAIN_CUT, min_rows=MIN_SEGMENT_ROWS) -> DataFrame:
    """Training segment of each account active at the training cut (with back-off)."""
    return assign_segments_frame(Sources(spark, data_dir), cut, min_rows)


def route_frame(keys: DataFrame, model_segments: DataFrame) -> DataFrame:
    """Most specific key of each row present in ``model_segments`` (else 'Other')."""
    cand = keys.select("account_id", F.explode(F.array(
        F.struct(F.lit(1).alias("level"), F.col("key1").alias("segment")),
        F.struct(F.lit(2).alias("level"), F.col("key2").alias("segment")),
        F.struct(F.lit(3).alias("level"), F.col("key3").alias("segment")))).alias("c")).select(
        "account_id", "c.level", "c.segment")
    hit = cand.join(model_segments.select("segment").distinct(), "segment").groupBy(
        "account_id").agg(F.min_by("segment", "level").alias("segment"))
    return keys.select("account_id").join(hit, "account_id", "left").select(
        "account_id", F.coalesce("segment", F.lit(OTHER)).alias("segment"))


def route_segments_frame(src, train_cut=TRAIN_CUT, cut=DEFAULT_CUT,
                         min_rows: int = MIN_SEGMENT_ROWS) -> DataFrame:
    model_set = assign_segments_frame(src, train_cut, min_rows).select("segment").distinct()
    return route_frame(segment_keys(src, cut), model_set)


def route_segments(spark, data_dir, train_cut=TRAIN_CUT, cut=DEFAULT_CUT,
                   min_rows=MIN_SEGMENT_ROWS) -> DataFrame:
    """Route each account active at the scoring cut to the most specific trained segment."""
    return route_segments_frame(Sources(spark, data_dir), train_cut, cut, min_rows)


def trainable_segments_frame(src, cut=TRAIN_CUT, min_rows=MIN_SEGMENT_ROWS,
                             min_train: int = 200, min_churners: int = 100) -> DataFrame:
    seg = assign_segments_frame(src, cut, min_rows)
    churn = churn_label_frame(src, cut)
    per = seg.join(churn, "account_id").groupBy("segment").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("churn_90").cast("long").alias("churners"))
    return per.select("segment", "rows", "churners",
                      (F.col("churners") / F.col("rows")).alias("churn_rate"),
                      (F.col("rows") > min_train).alias("trainable"),
                      (F.col("churners") > min_churners).alias("churn_fit"))


def trainable_segments(spark, data_dir, cut=TRAIN_CUT, min_rows=MIN_SEGMENT_ROWS,
                       min_train=200, min_churners=100) -> DataFrame:
    """Rows and churners per segment with the modelling and churn-fit flags."""
    return trainable_segments_frame(Sources(spark, data_dir), cut, min_rows, min_train,
                                    min_churners)


def thin_factor(n, limit: int = 10000, steps=(10, 5, 2)):
    """Total keep-every-k factor of the sequential thinning steps."""
    factor = F.lit(1).cast("long")
    cur = n.cast("long")
    for k in steps:
        apply = cur >= limit
        factor = F.when(apply, factor * k).otherwise(factor)
        cur = F.when(apply, F.floor(cur / k)).otherwise(cur).cast("long")
    return factor


def thin_segments_frame(src, cut=TRAIN_CUT, min_rows=MIN_SEGMENT_ROWS,
                        limit: int = 10000) -> DataFrame:
    seg = assign_segments_frame(src, cut, min_rows)
    # Keeping every k-th row, then every k'-th of those, keeps positions that
    # are multiples of k * k'; positions come from the distributed ordering.
    pos = ordered_running(seg.select("segment", "account_id"), "segment",
                          [F.col("account_id").asc()], [], keep=["account_id"])
    f = thin_factor(F.col("n"), limit)
    return pos.where(F.pmod(F.col("pos"), f) == 0).select("account_id", "segment")


def thin_segments(spark, data_dir, cut=TRAIN_CUT, min_rows=MIN_SEGMENT_ROWS) -> DataFrame:
    """Deterministically thin very large training segments by account order."""
    return thin_segments_frame(Sources(spark, data_dir), cut, min_rows)


def uniform_hash(key, seed: int) -> F.Column:
    """Repeatable uniform [0, 1) value per key and seed."""
    h = F.xxhash64(F.col(key) if isinstance(key, str) else key, F.lit(int(seed)))
    return F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)


def augment_fallback_frame(src, cut=TRAIN_CUT, min_rows=MIN_SEGMENT_ROWS, n: int = 7000,
                           seed: int = 42) -> DataFrame:
    seg = assign_segments_frame(src, cut, min_rows).select("account_id", "segment")
    base = seg.select("account_id", F.lit(1).alias("season"), "segment")
    # A sample of at most n rows: a bounded top-n by a seeded hash.
    sample = seg.orderBy(uniform_hash("account_id", seed), "account_id").limit(n).select(
        "account_id", F.lit(99).alias("season"), F.lit(OTHER).alias("segment"))
    return base.unionByName(sample)


def augment_fallback(spark, data_dir, cut=TRAIN_CUT, min_rows=MIN_SEGMENT_ROWS, n=7000,
                     seed=42) -> DataFrame:
    """All training rows plus a seeded uniform sample copied into 'Other' as season 99."""
    return augment_fallback_frame(Sources(spark, data_dir), cut, min_rows, n, seed)


def training_rows(src, cut=TRAIN_CUT, min_rows=MIN_SEGMENT_ROWS) -> DataFrame:
    seg = assign_segments_frame(src, cut, min_rows).select("account_id", "segment")
    return seg.join(ltv_label_frame(src, cut), "account_id").join(
        trailing_revenue_frame(src, cut), "account_id")


def segment_partition_export(spark, data_dir, cut=TRAIN_CUT, min_rows=MIN_SEGMENT_ROWS,
                             folder: str | None = None) -> DataFrame:
    """Write training rows partitioned by segment, read them back, reconcile counts.

    The smallest segment is read alone, as a fit of one segment would read it.
    """
    from ledgerlens.operators.ordered import checkpointed
    from ledgerlens.session import work_path
    from ledgerlens.sources.sinks import write_by_segment
    rows = checkpointed(training_rows(Sources(spark, data_dir), cut, min_rows))
    target = folder or work_path(spark, "segments")
    write_by_segment(rows, target)
    expected = rows.groupBy("segment").agg(F.count(F.lit(1)).alias("expected_rows"))
    back = spark.read.parquet(target)
    smallest = expected.orderBy("expected_rows", "segment").first()
    if smallest:
        back = back.where(F.col("segment") != smallest["segment"]).unionByName(
            read_segment(spark, target, smallest["segment"]))
    written = back.groupBy("segment").agg(F.count(F.lit(1)).alias("written_rows"))
    out = expected.join(written, "segment", "full")
    return out.select("segment", F.coalesce("expected_rows", F.lit(0)).alias("expected_rows"),
                      F.coalesce("written_rows", F.lit(0)).alias("written_rows")).withColumn(
        "match", F.col("expected_rows") == F.col("written_rows"))


def read_segment(spark, folder: str, segment: str) -> DataFrame:
    """One segment of a segment-partitioned folder (partition pruning)."""
    return spark.read.parquet(folder).where(F.col("segment") == segment)


def jitter_frame(src, cut=TRAIN_CUT, min_rows=MIN_SEGMENT_ROWS, factor: float = 1e-5,
                 seed: int = 42) -> DataFrame:
    seg = assign_segments_frame(src, cut, min_rows).select("account_id", "segment")
    rows = seg.join(trailing_revenue_frame(src, cut), "account_id").select(
        "account_id", "segment", F.col("trailing_revenue").alias("x"))
    span = rows.groupBy("segment").agg(
        (factor * (F.max("x") - F.min("x")) / 50.0).alias("_a"))
    u = uniform_hash("account_id", seed) * 2.0 - 1.0
    return rows.join(span, "segment").select(
        "account_id", "segment", "x", (F.col("x") + F.col("_a") * u).alias("jittered"))


def jitter_feature(spark, data_dir, cut=TRAIN_CUT, min_rows=MIN_SEGMENT_ROWS,
                   factor=1e-5, seed=42) -> DataFrame:
    """Trailing revenue plus seeded uniform noise scaled to its segment's range."""
    return jitter_frame(Sources(spark, data_dir), cut, min_rows, factor, seed)


def quantile_bins_frame(src, cut=TRAIN_CUT, min_rows=MIN_SEGMENT_ROWS, k: int = 10):
    seg = assign_segments_frame(src, cut, min_rows).select("account_id", "segment")
    rows = checkpointed(seg.join(trailing_revenue_frame(src, cut), "account_id"))
    edges = quantile_edges(rows, "segment", "trailing_revenue", k, tiebreak="account_id")
    bins = bins_from_edges(edges, "segment")
    binned = assign_bin(rows, edge_arrays(edges, "segment"), "segment", "trailing_revenue")
    counts = binned.groupBy("segment", "bin_rank").agg(F.count(F.lit(1)).alias("rows_in_bin"))
    return bins.join(counts, ["segment", "bin_rank"], "left").select(
        "segment", "bin_rank", "lower", "upper",
        F.coalesce("rows_in_bin", F.lit(0)).cast("long").alias("rows_in_bin"))


def quantile_bins(spark, data_dir, cut=TRAIN_CUT, min_rows=MIN_SEGMENT_ROWS, k=10):
    """Equal-frequency bins of trailing revenue per segment with row counts."""
    return quantile_bins_frame(Sources(spark, data_dir), cut, min_rows, k)


def volume_and_revenue_frame(src, cut=TRAIN_CUT) -> DataFrame:
    act = active_load_frame(src, cut).select("account_id", "load_count", "load_sum",
                                             "load_geomean", "load_cv")
    return act.join(ltv_label_frame(src, cut), "account_id")


def volume_and_next_year_revenue(spark, data_dir, cut=TRAIN_CUT) -> DataFrame:
    """Recent qualifying volume of each active account and its next-year fee revenue."""
    return volume_and_revenue_frame(Sources(spark, data_dir), cut)


def ratio_inputs(src, cut=DEFAULT_CUT) -> DataFrame:
    act = active_load_frame(src, cut).select("account_id", "hours_since_last")
    lt = lifetime_load_frame(src, cut).select("account_id", F.col("lt_sum").alias("volume_lifetime"))
    tr = trailing_revenue_frame(src, cut)
    prior = prior_scores_frame(src, cut).select("account_id", "prior_ltv")
    from ledgerlens.plans.population import active_accounts
    ten = active_accounts(src, cut).select(
        "account_id", days_between(F.col("first_load_at"), ts_lit(cut)).alias("tenure"))
    fees = distinct_events(src.fees.where((F.col("party_type") == 1)
                                          & (F.col("ts") <= ts_lit(cut))), "fee_id")
    rev = fees.groupBy("account_id").agg(
        M.total("amount").alias("revenue_lifetime"),
        M.total("amount", age_window("ts", cut, 0, 90)).alias("revenue_90d"))
    usage = recent_usage_rows(src, cut).groupBy("account_id").agg(
        M.total("amount").alias("usage_recent"))
    out = act.join(lt, "account_id", "left").join(tr, "account_id", "left") \
        .join(prior, "account_id", "left").join(ten, "account_id", "left") \
        .join(rev, "account_id", "left").join(usage, "account_id", "left")
    return out.select(
        "account_id", "hours_since_last",
        F.coalesce("volume_lifetime", F.lit(0.0)).alias("volume_lifetime"),
        F.coalesce("trailing_revenue", F.lit(0.0)).alias("trailing_revenue"),
        F.coalesce("prior_ltv", F.lit(-1.0)).alias("prior_ltv"), "tenure",
        F.coalesce("revenue_lifetime", F.lit(0.0)).alias("revenue_lifetime"),
        F.coalesce("revenue_90d", F.lit(0.0)).alias("revenue_90d"),
        F.coalesce("usage_recent", F.lit(0.0)).alias("usage_recent"))


def ratio_columns():
    d = M.d
    return [
        (F.col("revenue_lifetime") / d("volume_lifetime")).alias("ratio_revenue_volume"),
        (F.col("usage_recent") / d("revenue_90d")).alias("ratio_usage_revenue"),
        (F.col("hours_since_last") / d("tenure")).alias("ratio_recency_tenure"),
        (d("prior_ltv") / d("trailing_revenue")).alias("ratio_prior_trailing"),
        (F.col("trailing_revenue") / d("tenure")).alias("ratio_trailing_tenure"),
    ]


def ratio_features_frame(src, cut=DEFAULT_CUT) -> DataFrame:
    return ratio_inputs(src, cut).select("account_id", *ratio_columns())


def ratio_features(spark, data_dir, cut=DEFAULT_CUT) -> DataFrame:
    """Five smoothed ratios of revenue, volume, usage, recency, tenure and prior score."""
    return ratio_features_frame(Sources(spark, data_dir), cut)


# ------------------------------------------------ DuckDB statements
# What the queries above return, stated over the source tables registered
# as views under their own names, at the default parameters.  Tests compare
# the Spark plans with them.
VOLUME_AND_NEXT_YEAR_REVENUE_SQL = f"""
WITH {active_population_sql(SQL_TRAIN_CUT, SQL_TRAIN_DAY)},
f AS (SELECT DISTINCT fee_id, account_id, amount FROM fees
      WHERE party_type = 1 AND date_diff('day', {SQL_TRAIN_DAY}, CAST(ts AS DATE)) BETWEEN 1 AND 365),
y AS (SELECT account_id, sum(amount) AS s FROM f GROUP BY account_id)
SELECT r.account_id, count(*) AS load_count, CAST(sum(r.amount) AS DOUBLE) AS load_sum,
  exp(avg(ln(abs(CAST(r.amount AS DOUBLE)) + 1))) AS load_geomean,
  coalesce(stddev_samp(CAST(r.amount AS DOUBLE)) / (abs(avg(CAST(r.amount AS DOUBLE))) + 1), -1)
    AS load_cv,
  greatest(coalesce(CAST(any_value(y.s) AS DOUBLE), 0), 0) AS y
FROM r JOIN act USING (account_id) LEFT JOIN y USING (account_id)
GROUP BY r.account_id
"""


ASSIGN_SEGMENTS_SQL = f"""
WITH {active_population_sql(SQL_TRAIN_CUT, SQL_TRAIN_DAY)},
t AS (
  SELECT account_id, coalesce(trim(signup_vertical), 'Unknown') AS vertical,
    coalesce(country, 'Unknown') AS country,
    date_diff('day', first_load_at, {SQL_TRAIN_CUT}) AS tenure
  FROM act),
k AS (
  SELECT account_id,
    vertical || ' ' || country || ' ' || band AS k1, vertical || ' ' || band AS k2, vertical AS k3
  FROM (SELECT *, CASE WHEN tenure <= 30 THEN 'Seniority_30'
                       WHEN tenure <= 90 THEN 'Seniority_30-90'
                       WHEN tenure <= 180 THEN 'Seniority_90-180'
                       ELSE 'Seniority_180+' END AS band FROM t)),
l1 AS (SELECT k1 FROM k GROUP BY k1 HAVING count(*) > 2000),
r2 AS (SELECT * FROM k WHERE k1 NOT IN (SELECT k1 FROM l1)),
l2 AS (SELECT k2 FROM r2 GROUP BY k2 HAVING count(*) > 2000),
r3 AS (SELECT * FROM r2 WHERE k2 NOT IN (SELECT k2 FROM l2)),
l3 AS (SELECT k3 FROM r3 GROUP BY k3 HAVING count(*) > 2000),
s AS (
  SELECT account_id,
    CASE WHEN k1 IN (SELECT k1 FROM l1) THEN k1
         WHEN k2 IN (SELECT k2 FROM l2) THEN k2
         WHEN k3 IN (SELECT k3 FROM l3) THEN k3
         ELSE 'Other' END AS segment
  FROM k)
SELECT account_id, segment, count(*) OVER (PARTITION BY segment) AS segment_rows FROM s
"""


ROUTE_SEGMENTS_SQL = f"""
WITH {active_population_sql(SQL_CUT, SQL_CUT_DAY)},
ms AS (SELECT DISTINCT segment FROM ({ASSIGN_SEGMENTS_SQL}) trained),
t AS (
  SELECT account_id, coalesce(trim(signup_vertical), 'Unknown') AS vertical,
    coalesce(country, 'Unknown') AS country,
    date_diff('day', first_load_at, {SQL_CUT}) AS tenure
  FROM act),
k AS (
  SELECT account_id,
    vertical || ' ' || country || ' ' || band AS k1, vertical || ' ' || band AS k2, vertical AS k3
  FROM (SELECT *, CASE WHEN tenure <= 30 THEN 'Seniority_30'
                       WHEN tenure <= 90 THEN 'Seniority_30-90'
                       WHEN tenure <= 180 THEN 'Seniority_90-180'
                       ELSE 'Seniority_180+' END AS band FROM t))
SELECT account_id,
  CASE WHEN k1 IN (SELECT segment FROM ms) THEN k1
       WHEN k2 IN (SELECT segment FROM ms) THEN k2
       WHEN k3 IN (SELECT segment FROM ms) THEN k3
       ELSE 'Other' END AS segment
FROM k
"""


TRAINABLE_SEGMENTS_SQL = f"""
WITH a AS ({ASSIGN_SEGMENTS_SQL}),
c AS (
  SELECT a.account_id, a.segment,
    CASE WHEN EXISTS (SELECT 1 FROM loads l WHERE l.account_id = a.account_id
                      AND l.party_type = 1 AND l.status_category = 2 AND l.amount > 1
                      AND date_diff('day', {SQL_TRAIN_DAY}, CAST(l.ts AS DATE)) BETWEEN 1 AND 90)
         THEN 0 ELSE 1 END AS churn_90
  FROM a)
SELECT segment, count(*) AS rows, CAST(sum(churn_90) AS BIGINT) AS churners,
  sum(churn_90) / count(*) AS churn_rate, count(*) > 200 AS trainable,
  sum(churn_90) > 100 AS churn_fit
FROM c GROUP BY segment
"""


QUANTILE_BINS_SQL = f"""
WITH a AS ({ASSIGN_SEGMENTS_SQL}),
f AS (SELECT DISTINCT fee_id, account_id, amount FROM fees
      WHERE party_type = 1
        AND date_diff('day', CAST(ts AS DATE), {SQL_TRAIN_DAY}) BETWEEN 1 AND 365),
t AS (
  SELECT a.account_id, a.segment,
    greatest(coalesce(CAST((SELECT sum(amount) FROM f WHERE f.account_id = a.account_id)
                           AS DOUBLE), 0), 0) AS x
  FROM a),
e AS (
  SELECT segment,
    list_concat(['-inf'::DOUBLE],
                list_transform(quantile_cont(x, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]),
                               lambda v: round(v, 6)),
                ['inf'::DOUBLE]) AS bounds
  FROM t GROUP BY segment),
bb AS (SELECT segment, r, bounds[r] AS lower, bounds[r + 1] AS upper
       FROM e, unnest(range(1, 11)) AS u(r))
SELECT bb.segment, CAST(bb.r AS INTEGER) AS bin_rank, bb.lower, bb.upper,
  (SELECT count(*) FROM t WHERE t.segment = bb.segment AND t.x > bb.lower AND t.x <= bb.upper)
    AS rows_in_bin
FROM bb WHERE bb.lower < bb.upper
"""
