"""Watching running experiments without raising their false-positive rate.

Every day with outcomes is a look at the data. A spending function shares the
plan's error rate among the looks, so a test may stop early once its z-score
reaches the boundary of that day (see ``functions.sequential``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from signalyard.functions.dates import utc_date
from signalyard.operators.experiments import ALPHA, arm_summary, pair_with_control, z_score

BOUNDARY_SCHEMA = "experiment_id string, look_date date, information double, alpha_spent double, boundary double"


def planned_information(daily: DataFrame, quotas: DataFrame) -> DataFrame:
    """``experiment_id, look_date, information``: the share of planned users seen by the end of each look.

    ``daily`` counts ``users`` per experiment, arm and ``look_date``. The plan
    is the sum over distinct ``quotas`` rows; without a positive one the share is NULL.
    """
    planned = quotas.distinct().groupBy(F.col("experiment_id").alias("_id")).agg(F.sum("planned_users").alias("planned"))
    looks = daily.groupBy("experiment_id", "look_date").agg(F.sum("users").alias("users"))
    so_far = F.sum("users").over(Window.partitionBy("experiment_id").orderBy("look_date"))
    share = F.when(F.col("planned") > 0, F.least(F.lit(1.0), F.col("so_far") / F.col("planned")))
    return (
        looks.withColumn("so_far", so_far)
        .join(planned, F.col("experiment_id") == F.col("_id"), "left")
        .select("experiment_id", "look_date", share.alias("information"))
    )


def look_boundaries(information: DataFrame, plans: DataFrame, default_alpha: float = ALPHA) -> DataFrame:
    """Add ``alpha_spent`` and ``boundary`` to the looks of each experiment, from its plan's ``alpha``.

    An experiment has one row per day, so its whole sequence of looks fits any task.
    """

    def solved(looks):
        from signalyard.functions.sequential import spending_boundaries

        looks = looks.sort_values("look_date")
        found = spending_boundaries([None if x != x else x for x in looks["information"]], float(looks["alpha"].iloc[0]))
        looks["alpha_spent"] = [spent for spent, _ in found]
        looks["boundary"] = [float("nan") if b is None else b for _, b in found]
        return looks[["experiment_id", "look_date", "information", "alpha_spent", "boundary"]]

    alphas = plans.select(F.col("experiment_id").alias("_id"), F.col("alpha"))
    return (
        information.join(alphas, F.col("experiment_id") == F.col("_id"), "left")
        .select("experiment_id", "look_date", "information", F.coalesce("alpha", F.lit(default_alpha)).alias("alpha"))
        .groupBy("experiment_id")
        .applyInPandas(solved, BOUNDARY_SCHEMA)
        .withColumns({c: F.nanvl(F.col(c), F.lit(None).cast("double")) for c in ("information", "boundary")})
    )


def sequential_boundaries(outcomes: DataFrame, plans: DataFrame, quotas: DataFrame) -> DataFrame:
    """Per comparison and look: information, z-score, the boundary it must reach, and whether it did.

    A look is a UTC assignment day on which the experiment has outcomes; the
    z-score covers all of them up to that day. The log is reduced to counts per
    experiment, arm and day first; everything after works on those.
    """
    comparisons = pair_with_control(arm_summary(outcomes), plans).select("experiment_id", "control_arm", "treatment_arm")
    daily = (
        outcomes.where(F.col("converted").isNotNull())
        .groupBy("experiment_id", "arm", utc_date(F.col("assigned_at")).alias("look_date"))
        .agg(F.count("*").alias("users"), F.sum("converted").alias("conversions"))
    )
    sides = {
        f"{side}_{measure}": F.sum(F.when(F.col("arm") == F.col(f"{side}_arm"), F.col(measure)).otherwise(0))
        for side in ("control", "treatment")
        for measure in ("users", "conversions")
    }
    key = ["experiment_id", "treatment_arm", "look_date"]
    upto = Window.partitionBy("experiment_id", "treatment_arm").orderBy("look_date")
    looks = (
        daily.join(comparisons, "experiment_id").groupBy(*key).agg(*[e.alias(c) for c, e in sides.items()])
        .withColumns({c: F.sum(c).over(upto) for c in sides})
        .select(*key, z_score().alias("z_score"))
    )
    boundaries = look_boundaries(planned_information(daily, quotas), plans)
    return looks.join(boundaries, ["experiment_id", "look_date"]).select(
        *key, "information", "z_score", "alpha_spent", "boundary",
        F.coalesce(F.col("z_score") >= F.col("boundary"), F.lit(False)).alias("crossed"),
    )
