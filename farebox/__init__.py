"""farebox: Spark-native analytics for city taxi and ride-hail trip records.

The package is organised by role:

* ``farebox.sources``   - readers for trip tables, zone tables and case counts,
  each conforming its input to one canonical typed schema, plus the sinks.
* ``farebox.functions`` - column expressions (durations, speeds, calendar labels,
  rounding, vendor names) built only from ``pyspark.sql.functions``.
* ``farebox.operators`` - ``DataFrame -> DataFrame`` building blocks: cleaning
  filters, size-checked dimension joins, pivots, top-row-per-group, shares.
* ``farebox.plans``     - the jobs: each takes ``(spark, root)`` where ``root`` is a
  folder of tables, reads what it needs and returns the result DataFrame.
* ``farebox.streaming`` - Structured Streaming versions of the ingest and the
  running counters, restartable from their checkpoints.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
