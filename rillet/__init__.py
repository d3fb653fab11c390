"""rillet: event-stream analytics written as Spark DataFrame jobs.

Subpackages:

* ``sources``   - table, text, CSV and message-bus readers and sinks.
* ``functions`` - column-expression helpers (line splitting, number checks, dates).
* ``operators`` - reusable DataFrame -> DataFrame operators (ordered scans,
  windows, lateness, changelogs, distinct counting, routing, joins, timers).
* ``plans``     - the named jobs, one function ``job(spark, root)`` each, that read
  the event tables under ``root`` and return a result DataFrame.
* ``streaming`` - Structured Streaming forms of the jobs (file and Kafka sources,
  checkpointed sinks, per-batch merges, stateful processors).
"""

__version__ = "0.1.0"
