"""actigrid: sleep-detection feature engineering for wrist accelerometer recordings on Spark.

The package turns regularly sampled recordings (one row per series and step) and a
sparse sleep event log into model-ready, per-sample feature tables.  Every transform is
a DataFrame -> DataFrame function built from Spark's own expressions, so Catalyst plans
the work and any number of recordings and days run in one job.
"""

from actigrid.params import GridParams

__all__ = ["GridParams"]
