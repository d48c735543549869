"""A range for each account's next-year revenue, learned from past seasons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LOW, HIGH = 0.1, 0.9
MIN_ROWS = 200
BINS = 10
LEVELS = (("vertical", "bin"), ("bin",), ())


def _measured(panel: DataFrame) -> DataFrame:
    """Rows with their vertical and their scale: last year's revenue plus 1."""
    def money(c):
        return F.greatest(F.coalesce(F.col(c).cast("double"), F.lit(0.0)), F.lit(0.0))

    return panel.select("panel_row_id", "account_id", F.coalesce(F.trim("vertical"), F.lit("Unknown")).alias("vertical"),
                        (money("trailing_revenue") + 1).alias("scale"), money("next_year_revenue").alias("actual"))


def _with_bin(rows: DataFrame, edges: list[float]) -> DataFrame:
    return rows.withColumn("bin", sum([(F.col("scale") >= e).cast("int") for e in edges], F.lit(0)))


def learn_ranges(past: DataFrame, min_rows: int = MIN_ROWS) -> tuple[list[float], DataFrame]:
    """Bin edges of the scale, and quantiles of outcome over scale for each vertical and bin.

    Cells with fewer than `min_rows` rows are left to the bin, and small bins to
    all rows; those stand for verticals that were never seen too.
    """
    rows = _measured(past)
    found = rows.agg(F.percentile_approx("scale", [i / BINS for i in range(1, BINS)], 10_000)).first()[0]
    edges = sorted(set(found or []))
    ratio = F.percentile_approx(F.col("actual") / F.col("scale"), [LOW, HIGH], 10_000).alias("ratios")
    cells = None
    for keys in LEVELS:
        level = _with_bin(rows, edges).groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), ratio)
        level = level.where((F.col("n") >= min_rows) | F.lit(not keys) & (F.col("n") > 0)).select(
            *[F.col(k) if k in keys else F.lit(None).cast(t).alias(k) for k, t in (("vertical", "string"), ("bin", "int"))],
            "ratios")
        cells = cells.unionByName(level) if cells else level
    return edges, cells


def apply_ranges(panel: DataFrame, edges: list[float], cells: DataFrame) -> DataFrame:
    """(panel_row_id, account_id, low, high); both 0 where nothing was learned."""
    rows = _with_bin(_measured(panel), edges)
    overall = cells.where("bin is null").select("ratios").first()
    own = cells.where("vertical is not null").withColumnRenamed("ratios", "own")
    binned = cells.where("vertical is null and bin is not null").select("bin", F.col("ratios").alias("binned"))
    fallback = F.array(*[F.lit(float(r)) for r in (overall.ratios if overall else (0.0, 0.0))])
    ratios = F.coalesce("own", "binned", fallback)
    return rows.join(own, ["vertical", "bin"], "left").join(binned, "bin", "left").select(
        "panel_row_id", "account_id", (ratios[0] * F.col("scale")).alias("low"), (ratios[1] * F.col("scale")).alias("high"))


def revenue_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Range of next-year revenue of each account in the newest season, meant to hold four outcomes in five.

    Learns only from seasons whose outcome year was over at the newest cut.
    """
    panel = spark.read.parquet(f"{data_dir}/training_panel.parquet")
    newest = F.lit(panel.agg(F.max("cut_at")).first()[0])
    edges, cells = learn_ranges(panel.where(F.col("cut_at") < newest - F.expr("interval 365 days")))
    return apply_ranges(panel.where(F.col("cut_at") == newest), edges, cells)
