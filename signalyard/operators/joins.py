"""Join helpers.

Group values here include NULL (a NULL channel, sex or segment is a group of
its own), so keyed joins must treat NULL as equal to NULL. Spark plans
``<=>`` keys as ordinary equi-join keys, so these joins still shuffle or
broadcast like any other.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_null_safe(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` with NULL equal to NULL; the result has the keys once, from the left.

    The right side's keys are renamed first, so the two sides may come from
    the same source without ambiguous column references.
    """
    renamed = right.select(
        *[F.col(f"`{c}`").alias(f"_r_{c}") if c in keys else F.col(f"`{c}`") for c in right.columns]
    )
    condition = reduce(lambda a, b: a & b, [left[k].eqNullSafe(renamed[f"_r_{k}"]) for k in keys])
    joined = left.join(renamed, condition, how)
    if how in ("left_semi", "left_anti", "semi", "anti"):
        return joined
    if how in ("full", "full_outer", "outer"):
        keep = [F.coalesce(left[k], renamed[f"_r_{k}"]).alias(k) for k in keys]
    elif how in ("right", "right_outer"):
        keep = [renamed[f"_r_{k}"].alias(k) for k in keys]
    else:
        keep = [left[k] for k in keys]
    others = [left[c] for c in left.columns if c not in keys]
    others += [renamed[c] for c in renamed.columns if not c.startswith("_r_") or c[3:] not in keys]
    return joined.select(*keep, *others)
