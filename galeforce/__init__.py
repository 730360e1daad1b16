"""Spark jobs that measure how severe weather disrupts rail services and urgent-care calls.

The package turns raw rail delay extracts, station and reason lookups, named storm windows and
two publications of urgent-care call counts into cleaned tables and reports. Every job is a
composition of DataFrame operations, so Spark plans, partitions and shuffles the work.

Layout:

* ``functions`` -- column expressions: text checks, date parsing, labels, reporting calendars.
* ``sources`` -- CSV folders with drifting headers, workbook sheets, typed reloads, finished-output
  detection.
* ``operators`` -- reusable DataFrame to DataFrame steps: lookups, the region filter and quarantine,
  zero-filled grids, storm windows, sketches, graph components, forecasting, text classification.
* ``plans`` -- the named jobs, each taking ``(spark, data_dir)`` and returning a DataFrame.
* ``streaming`` -- incremental versions of the cleaning and call-series jobs.
"""

__version__ = "0.1.0"
