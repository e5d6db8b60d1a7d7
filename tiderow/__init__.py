"""tiderow: message-stream jobs and daily-indexed event tables on Spark.

The package re-expresses a keyed line-processing stream job (validate,
split, key, upper-case, keep per-key state with event-time timeouts) and a
JSON indexing flow (parse, decorate, write day-partitioned tables, read time
ranges) as Spark DataFrame and Structured Streaming jobs.

Layout:

* ``sources``   -- readers for topic captures, producer input and stored tables
* ``functions`` -- Column-expression building blocks (decoding, splitting, JSON)
* ``operators`` -- DataFrame -> DataFrame operators and reports
* ``plans``     -- runnable jobs over a folder of tables, one per report or job
* ``streaming`` -- restartable Structured Streaming versions of the jobs
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
