"""saltmarsh: revenue reporting and skew handling as composable Spark DataFrame jobs.

The package is organised by role:

* ``sources``   - readers and writers for the order book, sales files and engine event logs,
                  plus data generators that run on the cluster.
* ``functions`` - column expressions shared by many jobs (exact money, validation, hash draws).
* ``operators`` - DataFrame -> DataFrame building blocks (joins, skew injection, salting,
                  diagnostics, sales cleaning, event-log parsing).
* ``plans``     - end-to-end jobs that take a Spark session and a data root.
* ``streaming`` - Structured Streaming versions of the sales and event-log summaries.
"""

__version__ = "0.1.0"
