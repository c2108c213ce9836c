"""salescope: sales, purchasing and CRM pipeline analytics on Apache Spark.

Every report is a function from DataFrames to a DataFrame, built from native
Spark expressions so Catalyst can push filters into the scans, prune columns
and pick join strategies at run time.
"""

from salescope.period import Period

__all__ = ["Period"]
