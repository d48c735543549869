"""ledgerlens: customer lifetime-value analytics on Spark.

The package turns payment, engagement and score tables into point-in-time
feature panels, segments accounts, fits per-segment churn and revenue models
as distributed Spark jobs, publishes scores and evaluates them.

Layout:
  functions  column expressions (time boundaries, robust measures, text)
  operators  reusable DataFrame operators (dominant category, as-of latest,
             distributed ordered positions and quantiles, binning, moments)
  plans      the jobs: population, feature blocks, labels, panels, segments,
             encodings, models, calibration, evaluation, scoring
  sources    table readers and sinks (partitioned, atomic appends, exports)
  streaming  incremental ingestion and current-state merges
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
