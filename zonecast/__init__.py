"""zonecast: zone-by-hour taxi demand analytics on Spark.

Raw trip records become a zone-by-hour demand panel; on top of it sit
profiling, calendar and history features, rankings, count regressions,
tree ensembles, per-zone forecasts, clustering and causal estimates.
Every step is a DataFrame job; only parameter-sized results (coefficient
vectors, small Gram matrices) ever reach the Spark driver.
"""

__version__ = "0.1.0"
