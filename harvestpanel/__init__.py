"""Seasonal crop statistics on Spark: ingest, features, series profiles,
models, anomaly verdicts and forecasts over whole tables.

Start with :mod:`harvestpanel.plans.jobs` for ready-to-run jobs, or the
operators in :mod:`harvestpanel.operators` to compose your own plans.
"""

__version__ = "0.1.0"
