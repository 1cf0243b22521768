"""tabpredict: predictive analytics on tables and entity-by-period panels, on Spark.

The package takes raw tables through profiling, cleaning, panel features and
forward-looking labels, reproducible sampling and cross-validation, linear,
logistic and tree-ensemble models, cost-sensitive evaluation and model
explanation. Every operator is a function of Spark DataFrames (or Columns);
anything learned from data is fitted by an aggregation and applied as a
projection, so training and scoring share one schema.

Sub-packages:

* ``sources``   -- table readers and writers (Parquet, CSV, versioned tables)
* ``functions`` -- Column -> Column scalar helpers (parsing, clipping, logs)
* ``operators`` -- DataFrame operators (relational, panel, profiling,
  cleaning, sampling, models, evaluation, explanation)
* ``plans``     -- the study jobs composed from the operators
* ``streaming`` -- incremental ingestion and upserts with Structured Streaming
"""

__version__ = "0.1.0"
