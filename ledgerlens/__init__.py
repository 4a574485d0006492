"""ledgerlens: sales and student-cohort analytics as Spark DataFrame jobs.

The package turns two flat tables -- an order table of a vehicle-parts
distributor and a table of student outcomes -- into reports: net revenue by
warehouse, product line and month, best and worst sellers, order and payment
mix, month-on-month and year-on-year change, banded means, leaderboards,
percentiles, data-quality checks and simple models.  It also loads raw CSV
deliveries into the typed order table, in batch or as a stream.

Layout:

* ``sources``   -- table schemas, readers, CSV line parsing and CSV export.
* ``functions`` -- column expressions shared by the reports (net revenue,
  exact rounded means, month labels, null-ordered sort keys).
* ``operators`` -- reusable DataFrame -> DataFrame building blocks (ranking,
  trends, profiles, quantiles, quality checks, models).
* ``plans``     -- the named reports and jobs, each a function of
  ``(spark, data_dir)`` or of input DataFrames.
* ``streaming`` -- Structured Streaming versions of the delivery load.

Everything runs on Spark's built-in expressions; nothing collects rows to the
driver except bounded results (a handful of scalars or a top-n).
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
