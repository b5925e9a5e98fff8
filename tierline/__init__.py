"""tierline: layered batch analytics on Apache Spark.

Raw report records are landed as bronze, refined into one typed row per
application key (silver), and rolled up into summaries (gold); trip records
are summed and profiled per pickup zone. Every operator is a DataFrame
transformation, so Catalyst plans and Spark executes all of the work.

Sub-packages:

* ``functions`` -- column expressions (JSON fields, ISO timestamps, text).
* ``sources``   -- readers and writers: parquet inputs, landed JSON/CSV
  exports, API responses, HTTP endpoints, a path-based table store.
* ``operators`` -- reusable DataFrame operators (refine, summarize, checks,
  connected components, approximate aggregates, models).
* ``plans``     -- the report and trip jobs built from those operators.
* ``streaming`` -- Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
