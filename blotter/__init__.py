"""blotter: Spark-native analytics for dated incident records.

The package turns raw incident exports (for example a city's crime reports and
another city's arrest records) into clean incident tables, daily series per
category, profiles, statistical diagnostics, seasonal forecasts and regression
models.  Everything is a function from DataFrames (or a folder of Parquet
tables) to DataFrames, so the work runs on Spark executors and grows with the
cluster rather than with one machine.

Layout:

* ``blotter.functions``  - column expressions: strict text parsing, calendar parts.
* ``blotter.sources``    - table loading, single-file CSV publishing, atomic writes.
* ``blotter.operators``  - reusable DataFrame operators (cleaning, series, profiling,
  diagnostics, forecasting, models).
* ``blotter.plans``      - the named jobs, each ``job(spark, tables_dir)``.
* ``blotter.streaming``  - Structured Streaming jobs over the same exports.
"""

__version__ = "0.1.0"
