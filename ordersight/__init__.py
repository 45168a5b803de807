"""ordersight: customer and order analytics on Apache Spark.

The package turns raw customer and order exports into curated tables and reports:

* ``ordersight.functions`` - column expressions for null tokens, lenient parsing and
  name cleaning.
* ``ordersight.sources`` - readers for the raw exports, the curated tables and CSV files,
  plus small file-system helpers used by the jobs.
* ``ordersight.operators`` - DataFrame-in, DataFrame-out building blocks: cleaning,
  integrity audits, constraint checks, the filtered-orders report and its summaries,
  saved-filter batches and the repeat-customer model.
* ``ordersight.plans`` - whole jobs (import, dashboard refresh, model training) and one
  function per named query taking ``(spark, data_dir)``.
* ``ordersight.streaming`` - the incremental import and its running figures.

Every operator is lazy; only writers, validations and model fitting run Spark actions.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
