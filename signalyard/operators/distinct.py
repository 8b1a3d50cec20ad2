"""Approximate distinct counts: one fixed-size sketch per group.

The shuffle carries HyperLogLog sketches instead of every distinct value, so
groups of any size cost the same, and small groups are counted almost exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SKETCH_SIZE = 14  # log2 of the sketch's registers: about 0.8% standard error


def approx_distinct_by(df: DataFrame, keys: list[str], value: str, alias: str, sketch_size: int = SKETCH_SIZE) -> DataFrame:
    """Estimated number of distinct non-NULL ``value`` per ``keys`` group, as a double."""
    # Sketches skip empty strings, so every value gets a character in front.
    counted = F.concat(F.lit("="), F.col(value).cast("string"))
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg(counted, sketch_size))
    return df.groupBy(*keys).agg(estimate.cast("double").alias(alias))
