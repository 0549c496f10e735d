"""Propensity scoring for collections portfolios on Spark.

The package cleans a debtor-by-month panel, derives each debtor's payment
history with window functions, splits by month, encodes categories, rebalances
the rare payer class, trains MLlib models, evaluates scores overall and per
month, profiles the raw table, and maintains curated tables from streamed
monthly loads.

Sub-packages:

* ``sources``   -- schemas, validated reads, curation and writers.
* ``functions`` -- column expressions (parsing, normalising, binning).
* ``operators`` -- DataFrame-to-DataFrame building blocks (windows, encoders,
  exact quantiles and AUC, oversampling, profiling).
* ``plans``     -- the composed jobs: feature table, model training, scoring,
  evaluation reports and one function per named query.
* ``streaming`` -- Structured Streaming versions of the ingest and report jobs.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
