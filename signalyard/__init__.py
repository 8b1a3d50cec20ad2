"""Spark-native analytics for marketing attribution, name trends and A/B experiments.

The package is organised by role:

* ``functions`` - column expressions (UTC dates, rounding, normal distribution).
* ``sources``   - reading inputs, writing tables, keyed upserts, workspaces.
* ``operators`` - lazy ``DataFrame -> DataFrame`` transforms per domain.
* ``plans``     - jobs and named reports that read tables from a folder.
* ``streaming`` - Structured Streaming versions of the incremental jobs.

Every transform is lazy and built from Spark's own expressions, so Catalyst
can push filters to the scan, prune columns and pick join strategies.
"""

__version__ = "0.1.0"
