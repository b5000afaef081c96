"""tracklens: web and product event analytics as Spark DataFrame jobs.

Given a flat clickstream table, a nested daily-sharded event export or a
subscription app event log, the library discovers which events and parameters
exist, audits how well they are tracked, and computes session and user funnels,
segment drop-off, tracking trends, cohort retention and KPI snapshots.

Every operator is a plain ``DataFrame -> DataFrame`` function built from
``pyspark.sql.functions``; nothing runs row-at-a-time in Python.
"""

__version__ = "0.1.0"
