"""A/B experiment analysis for any number of experiments at once.

The outcome log has one row per assigned unit (``experiment_id, unit_id,
arm, segment, converted, assigned_at``). Every inferential result depends on
four counts per comparison, so the log is reduced once (``arm_summary``,
partial aggregation on the executors) and all statistics are column
expressions over the small paired table: no Python on the rows, no
per-experiment loop on the driver.

The control arm of an experiment is its plan's ``control_arm``, else ``A``.
Arm labels compare exactly, so ``b`` and ``B`` are different arms. Every row
counts, repeated rows included. Undefined statistics (a zero denominator,
an empty arm) are NULL, never NaN.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from signalyard.functions.dates import utc_date
from signalyard.functions.numeric import ratio_half_even, safe_ratio
from signalyard.functions.stats import approximate_quantile, normal_cdf, refine_quantile
from signalyard.operators.joins import join_null_safe

DEFAULT_CONTROL = "A"
ALPHA = 0.05
TARGET_POWER = 0.8
CI_Z = 1.96
GRID_START, GRID_STOP, GRID_STEP = 100, 10_000, 400  # stop is exclusive


def z_for_alpha(alpha: float) -> float:
    """One-sided critical value ``Phi^-1(1 - alpha)``."""
    from statistics import NormalDist

    return NormalDist().inv_cdf(1.0 - alpha)


def stack_arms(tables: dict[str, DataFrame]) -> DataFrame:
    """Label per-arm outcome tables with their arm and stack them, duplicates kept."""
    if not tables:
        raise ValueError("no arm tables given")
    labelled = [df.withColumn("arm", F.lit(label)) for label, df in tables.items()]
    stacked = labelled[0]
    for df in labelled[1:]:
        stacked = stacked.unionByName(df)
    return stacked


def plain_label(arm: Column) -> Column:
    """An arm label in lower case without spaces around it."""
    return F.lower(F.trim(arm))


def units_by_arm(outcomes: DataFrame) -> DataFrame:
    """One row per ``experiment_id, unit_id`` of the raw outcome log, ``in_one_arm`` telling whether its rows agree.

    ``arm`` is the plain label, ``converted`` the largest outcome (so a
    conversion logged later replaces a 0), ``assigned_at`` the earliest time,
    and ``segment`` the only one that the rows name, else NULL. Only smallest and
    largest values are kept, so repeats and row order do not matter and a unit
    with very many rows is reduced before the shuffle.
    """
    arm = plain_label(F.col("arm"))
    return outcomes.groupBy("experiment_id", "unit_id").agg(
        F.min(arm).alias("arm"),
        (F.min(arm) == F.max(arm)).alias("in_one_arm"),
        F.when(F.min("segment") == F.max("segment"), F.min("segment")).alias("segment"),
        F.max("converted").alias("converted"),
        F.min("assigned_at").alias("assigned_at"),
    )


def clean_outcomes(units: DataFrame, plans: DataFrame, default_control: str = DEFAULT_CONTROL) -> DataFrame:
    """The units seen in one arm only, with ``is_control`` by their experiment's plan."""
    labels = plans.select("experiment_id", "control_arm")
    control = plain_label(F.coalesce("control_arm", F.lit(default_control)))
    return units.where("in_one_arm").join(labels, "experiment_id", "left").select(
        "experiment_id", "unit_id", "arm", (F.col("arm") == control).alias("is_control"), "segment", "converted", "assigned_at"
    )


def contradictory_outcomes(outcomes: DataFrame, units: DataFrame) -> DataFrame:
    """All rows, unchanged, of units that the log has in several arms."""
    several = units.where(~F.col("in_one_arm")).select("experiment_id", "unit_id")
    return outcomes.join(several, ["experiment_id", "unit_id"], "left_semi").select(*outcomes.columns)


def arm_summary(outcomes: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Per experiment (and ``by`` columns) and arm: users with an outcome, conversions, rounded rate.

    ``conversion_rate`` is rounded to four places with exact halves to even,
    and is NULL for an arm without outcomes.
    """
    users = F.count("converted")
    conversions = F.coalesce(F.sum("converted"), F.lit(0)).cast("bigint")
    return outcomes.groupBy("experiment_id", *by, "arm").agg(
        users.alias("total_users"),
        conversions.alias("conversions"),
        ratio_half_even(conversions, users, 4).alias("conversion_rate"),
    )


def with_control(summary: DataFrame, plans: DataFrame | None, default_control: str = DEFAULT_CONTROL) -> DataFrame:
    """Add ``control_arm``: the plan's control label, else ``default_control``.

    Plans are one row per experiment, so this join is tiny and adaptive
    execution broadcasts it.
    """
    if plans is None:
        return summary.withColumn("control_arm", F.lit(default_control))
    labels = plans.select("experiment_id", F.col("control_arm").alias("_plan_control"))
    joined = summary.join(labels, "experiment_id", "left")
    return joined.withColumn("control_arm", F.coalesce(F.col("_plan_control"), F.lit(default_control))).drop(
        "_plan_control"
    )


def _control_rows(summary: DataFrame, by: tuple[str, ...]) -> DataFrame:
    return summary.where(F.col("arm") == F.col("control_arm")).select(
        "experiment_id",
        *by,
        F.col("total_users").alias("control_users"),
        F.col("conversions").alias("control_conversions"),
        F.col("conversion_rate").alias("control_rate"),
    )


def relative_improvement(summary: DataFrame, plans: DataFrame | None) -> DataFrame:
    """Every arm's rounded rate relative to its control's rounded rate (0 for the control)."""
    labelled = with_control(summary, plans)
    control = _control_rows(labelled, ()).select("experiment_id", "control_rate")
    joined = labelled.join(control, "experiment_id", "left")
    return joined.select(
        "experiment_id",
        "arm",
        "total_users",
        "conversions",
        "conversion_rate",
        (F.try_divide(F.col("conversion_rate"), F.col("control_rate")) - F.lit(1.0)).alias("relative_improvement"),
    )


def lift_decomposition(summary: DataFrame, plans: DataFrame | None) -> DataFrame:
    """Chart data per arm: the control's rate as ``base``, the difference as ``lift``, the rate as ``total``."""
    labelled = with_control(summary, plans)
    control = _control_rows(labelled, ()).select("experiment_id", "control_rate")
    joined = labelled.join(control, "experiment_id", "inner")
    return joined.select(
        "experiment_id",
        "arm",
        F.col("control_rate").alias("base"),
        (F.col("conversion_rate") - F.col("control_rate")).alias("lift"),
        F.col("conversion_rate").alias("total"),
    )


def pair_with_control(
    summary: DataFrame,
    plans: DataFrame | None,
    by: tuple[str, ...] = (),
    default_control: str = DEFAULT_CONTROL,
) -> DataFrame:
    """One row per non-control arm of an experiment whose control has rows, beside the control's counts.

    With ``by`` (for example ``("segment",)``) arms are paired within each
    group, NULL being a group of its own.
    """
    labelled = with_control(summary, plans, default_control)
    control = _control_rows(labelled, by)
    treatment = labelled.where(F.col("arm") != F.col("control_arm")).select(
        "experiment_id",
        *by,
        "control_arm",
        F.col("arm").alias("treatment_arm"),
        F.col("total_users").alias("treatment_users"),
        F.col("conversions").alias("treatment_conversions"),
        F.col("conversion_rate").alias("treatment_rate"),
    )
    paired = join_null_safe(treatment, control, ["experiment_id", *by], "inner")
    return paired.select(
        "experiment_id",
        *by,
        "control_arm",
        "treatment_arm",
        "control_users",
        "control_conversions",
        "control_rate",
        "treatment_users",
        "treatment_conversions",
        "treatment_rate",
    )


# Column expressions over a paired table ------------------------------------------------


def _p_a() -> Column:
    return safe_ratio(F.col("control_conversions"), F.col("control_users"))


def _p_b() -> Column:
    return safe_ratio(F.col("treatment_conversions"), F.col("treatment_users"))


def pooled_rate() -> Column:
    return safe_ratio(
        F.col("control_conversions") + F.col("treatment_conversions"),
        F.col("control_users") + F.col("treatment_users"),
    )


def pooled_se() -> Column:
    p = pooled_rate()
    inv = F.try_divide(F.lit(1.0), F.col("control_users").cast("double")) + F.try_divide(
        F.lit(1.0), F.col("treatment_users").cast("double")
    )
    return F.sqrt(p * (F.lit(1.0) - p) * inv)


def z_score() -> Column:
    return F.try_divide(_p_b() - _p_a(), pooled_se())


def one_sided_p_value(z: Column) -> Column:
    return F.lit(1.0) - normal_cdf(z)


def with_p_value(df: DataFrame, alpha: float = ALPHA) -> DataFrame:
    """Add ``p_value`` (one-sided, from the ``z_score`` column) and ``significant``.

    Two projections, so the distribution function is evaluated once per row.
    """
    staged = df.withColumn("p_value", one_sided_p_value(F.col("z_score")))
    return staged.withColumn("significant", F.col("p_value") < F.lit(alpha))


def margin_of_error(z: float = CI_Z) -> Column:
    pa, pb = _p_a(), _p_b()
    var = pa * (F.lit(1.0) - pa) / F.col("control_users") + pb * (F.lit(1.0) - pb) / F.col("treatment_users")
    return F.lit(z) * F.sqrt(var)


def cohens_h() -> Column:
    """Signed Cohen's h: ``2 asin(sqrt(p_b)) - 2 asin(sqrt(p_a))``."""
    return F.lit(2.0) * F.asin(F.sqrt(_p_b())) - F.lit(2.0) * F.asin(F.sqrt(_p_a()))


def power_at(h: Column, n: Column, z_alpha) -> Column:
    """One-sided power ``Phi(h sqrt(n / 2) - z_alpha)`` with both arms of size ``n``."""
    z_alpha = z_alpha if isinstance(z_alpha, Column) else F.lit(z_alpha)
    return F.when(n > 0, normal_cdf(h * F.sqrt(n.cast("double") / 2.0) - z_alpha))


def _grid(start: int = GRID_START, stop: int = GRID_STOP, step: int = GRID_STEP) -> Column:
    """Per-arm sample sizes ``start, start + step, ...`` below ``stop`` (exclusive)."""
    if step <= 0 or stop <= start:
        raise ValueError(f"empty sample-size grid {start}..{stop} step {step}")
    return F.sequence(F.lit(start), F.lit(stop - 1), F.lit(step))


def min_grid_size(
    h: Column,
    z_alpha: float,
    target: float = TARGET_POWER,
    start: int = GRID_START,
    stop: int = GRID_STOP,
    step: int = GRID_STEP,
) -> Column:
    """Smallest grid size whose power reaches ``target``; NULL when none does."""
    reaching = F.filter(_grid(start, stop, step), lambda n: power_at(h, n, z_alpha) >= F.lit(target))
    return F.when(h.isNotNull(), F.array_min(reaching)).cast("int")


def proportion_ztest(pairs: DataFrame, alpha: float = ALPHA, by: tuple[str, ...] = ()) -> DataFrame:
    """One-sided pooled two-proportion z-test of treatment over control, no continuity correction."""
    staged = pairs.select(
        "experiment_id",
        *by,
        "treatment_arm",
        pooled_rate().alias("p_pooled"),
        pooled_se().alias("se"),
        z_score().alias("z_score"),
    )
    return with_p_value(staged, alpha)


def difference_interval(pairs: DataFrame, z: float = CI_Z, by: tuple[str, ...] = ()) -> DataFrame:
    """Two-sided unpooled interval for ``p_b - p_a`` at a fixed critical value."""
    difference = _p_b() - _p_a()
    margin = margin_of_error(z)
    return pairs.select(
        "experiment_id",
        *by,
        "treatment_arm",
        difference.alias("difference"),
        margin.alias("margin_of_error"),
        (difference - margin).alias("ci_low"),
        (difference + margin).alias("ci_high"),
    )


def _absolute_lift() -> Column:
    return (_p_b() - _p_a()) * F.lit(100.0)


def _relative_lift() -> Column:
    return F.when(
        F.col("treatment_users") > 0, (F.try_divide(_p_b(), _p_a()) - F.lit(1.0)) * F.lit(100.0)
    )


def observed_lift(pairs: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Absolute lift in points and relative lift in percent, from exact rates."""
    return pairs.select(
        "experiment_id",
        *by,
        "treatment_arm",
        _absolute_lift().alias("absolute_lift_points"),
        _relative_lift().alias("relative_lift_percent"),
    )


def effect_size(pairs: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Signed Cohen's h per comparison."""
    return pairs.select("experiment_id", *by, "treatment_arm", cohens_h().alias("effect_size_h"))


def achieved_power(pairs: DataFrame, alpha: float = ALPHA, by: tuple[str, ...] = ()) -> DataFrame:
    """Power of the observed effect at the control's size, arms assumed equal."""
    h = cohens_h()
    return pairs.select(
        "experiment_id",
        *by,
        "treatment_arm",
        h.alias("effect_size_h"),
        power_at(h, F.col("control_users"), z_for_alpha(alpha)).alias("power"),
    )


def power_curve(
    pairs: DataFrame,
    alpha: float = ALPHA,
    start: int = GRID_START,
    stop: int = GRID_STOP,
    step: int = GRID_STEP,
    by: tuple[str, ...] = (),
) -> DataFrame:
    """Power of each comparison's observed effect at per-arm sizes ``start``, ``start + step``, ... below ``stop``."""
    h = cohens_h()
    grid = pairs.select(
        "experiment_id", *by, "treatment_arm", h.alias("_h"), F.explode(_grid(start, stop, step)).alias("sample_size")
    )
    return grid.select(
        "experiment_id",
        *by,
        "treatment_arm",
        F.col("sample_size").cast("int").alias("sample_size"),
        power_at(F.col("_h"), F.col("sample_size"), z_for_alpha(alpha)).alias("power"),
    )


def min_sample_size(
    pairs: DataFrame, alpha: float = ALPHA, target: float = TARGET_POWER, by: tuple[str, ...] = ()
) -> DataFrame:
    """Smallest grid size per arm at which the observed effect reaches ``target`` power."""
    return pairs.select(
        "experiment_id",
        *by,
        "treatment_arm",
        min_grid_size(cohens_h(), z_for_alpha(alpha), target).alias("min_sample_size"),
    )


def required_sample_size(pairs: DataFrame, plans: DataFrame | None, by: tuple[str, ...] = ()) -> DataFrame:
    """Per-arm size at which the observed effect reaches the planned power at the planned alpha.

    Solved in closed form, ``n = 2 ((z_alpha + z_power) / h)^2`` rounded up,
    then the neighbouring integers are checked against the power function
    itself so that rounding in the quantiles cannot move the answer.
    """
    if plans is not None:
        plan_cols = plans.select(
            "experiment_id", F.col("alpha").alias("_alpha"), F.col("target_power").alias("_target")
        )
        pairs = pairs.join(plan_cols, "experiment_id", "left")
    else:
        pairs = pairs.withColumn("_alpha", F.lit(None)).withColumn("_target", F.lit(None))
    alpha = F.coalesce(F.col("_alpha"), F.lit(ALPHA))
    target = F.coalesce(F.col("_target"), F.lit(TARGET_POWER))
    # Staged projections keep each intermediate a column reference, so the
    # quantile and power expressions are not inlined into one another.
    staged = pairs.select("*", alpha.alias("_a"), target.alias("_t"), cohens_h().alias("_h"))
    staged = staged.select(
        "*",
        approximate_quantile(F.lit(1.0) - F.col("_a")).alias("_xa"),
        approximate_quantile(F.col("_t")).alias("_xb"),
    )
    staged = staged.select(
        "*",
        refine_quantile(F.col("_xa"), F.lit(1.0) - F.col("_a")).alias("_za"),
        refine_quantile(F.col("_xb"), F.col("_t")).alias("_zb"),
    )
    estimate = F.ceil(F.lit(2.0) * F.pow((F.col("_za") + F.col("_zb")) / F.col("_h"), 2))
    candidates = F.array(estimate - 1, estimate, estimate + 1)
    reaching = F.filter(
        candidates,
        lambda n: (n >= 2) & (power_at(F.col("_h"), n, F.col("_za")) >= F.col("_t")),
    )
    required = F.when(F.col("_h") > 0, F.greatest(F.lit(2).cast("bigint"), F.array_min(reaching).cast("bigint")))
    return staged.select(
        "experiment_id",
        *by,
        "treatment_arm",
        F.col("_a").alias("alpha"),
        F.col("_t").alias("target_power"),
        F.col("_h").alias("effect_size_h"),
        required.alias("required_n"),
        F.col("control_users").alias("current_n"),
    ).withColumn("enough", F.col("current_n") >= F.col("required_n"))


def experiment_report(pairs: DataFrame, by: tuple[str, ...] = (), alpha: float = ALPHA) -> DataFrame:
    """One row per comparison: rates, test, interval, lifts, effect size, power and grid sample size."""
    difference = _p_b() - _p_a()
    margin = margin_of_error()
    h = cohens_h()
    z_alpha = z_for_alpha(alpha)
    report = pairs.select(
        "experiment_id",
        *by,
        "control_arm",
        "treatment_arm",
        "control_users",
        "control_conversions",
        "control_rate",
        "treatment_users",
        "treatment_conversions",
        "treatment_rate",
        (F.try_divide(F.col("treatment_rate"), F.col("control_rate")) - F.lit(1.0)).alias("relative_improvement"),
        z_score().alias("z_score"),
        (difference - margin).alias("ci_low"),
        (difference + margin).alias("ci_high"),
        _absolute_lift().alias("absolute_lift_points"),
        _relative_lift().alias("relative_lift_percent"),
        h.alias("effect_size_h"),
        power_at(h, F.col("control_users"), z_alpha).alias("power"),
        min_grid_size(h, z_alpha).alias("min_sample_size"),
    )
    columns = report.columns
    at = columns.index("z_score") + 1
    ordered = columns[:at] + ["p_value", "significant"] + columns[at:]
    return with_p_value(report, alpha).select(*ordered)


def outcome_quality(outcomes: DataFrame, plans: DataFrame | None) -> DataFrame:
    """Per experiment: rows, distinct units, repeats, missing outcomes, arms seen, plan presence
    and the control arm's share of rows."""
    arms = outcomes.groupBy("experiment_id", "arm").agg(
        F.count("*").alias("rows"), F.count_if(F.col("converted").isNull()).alias("null_outcomes")
    )
    if plans is not None:
        labels = plans.select("experiment_id", F.col("control_arm").alias("_plan_control"), F.lit(True).alias("_has"))
        arms = arms.join(labels, "experiment_id", "left")
    else:
        arms = arms.withColumns({"_plan_control": F.lit(None).cast("string"), "_has": F.lit(None).cast("boolean")})
    control = F.coalesce(F.col("_plan_control"), F.lit(DEFAULT_CONTROL))
    total = F.sum("rows")
    by_arm = arms.groupBy("experiment_id").agg(
        total.alias("total_rows"),
        F.sum("null_outcomes").alias("null_outcomes"),
        F.count_distinct("arm").alias("arms_seen"),
        F.coalesce(F.max("_has"), F.lit(False)).alias("has_plan"),
        (F.sum(F.when(F.col("arm") == control, F.col("rows")).otherwise(0)) / total).alias("control_share"),
    )
    # Units are counted apart: two distinct counts in one pass would double the rows to shuffle.
    units = outcomes.groupBy(F.col("experiment_id").alias("_id")).agg(F.count_distinct("unit_id").alias("distinct_units"))
    return by_arm.join(units, F.col("experiment_id").eqNullSafe(F.col("_id"))).select(
        "experiment_id",
        "total_rows",
        "distinct_units",
        (F.col("total_rows") - F.col("distinct_units")).alias("repeated_rows"),
        "null_outcomes",
        "arms_seen",
        "has_plan",
        "control_share",
    )


def daily_progress(
    outcomes: DataFrame, plans: DataFrame | None, alpha: float = ALPHA, default_control: str = DEFAULT_CONTROL
) -> DataFrame:
    """Per comparison and UTC assignment day: cumulative counts and the z-test as of that day.

    Shows how a running test evolved. The log is first reduced to counts per
    experiment, arm and day; the control's day counts are set beside each
    treatment arm's (a union, zero-filled), and running sums over days give
    the cumulative counts, so every window holds one row per day, never per
    unit. Each look is an unadjusted one-sided test: repeated looks inflate
    the false-positive rate, so this is for monitoring, not for stopping.
    """
    daily = outcomes.groupBy("experiment_id", "arm", utc_date(F.col("assigned_at")).alias("day")).agg(
        F.count("converted").alias("users"), F.coalesce(F.sum("converted"), F.lit(0)).cast("bigint").alias("conv")
    )
    labelled = with_control(daily, plans, default_control)
    control = labelled.where(F.col("arm") == F.col("control_arm"))
    treatment = labelled.where(F.col("arm") != F.col("control_arm")).withColumnRenamed("arm", "treatment_arm")
    comparisons = treatment.select("experiment_id", "treatment_arm").distinct()
    zero = F.lit(0).cast("bigint")
    control_side = control.join(comparisons, "experiment_id").select(
        "experiment_id", "control_arm", "treatment_arm", "day",
        F.col("users").alias("cu"), F.col("conv").alias("cc"), zero.alias("tu"), zero.alias("tc"),
    )
    treatment_side = treatment.join(control.select("experiment_id").distinct(), "experiment_id", "left_semi").select(
        "experiment_id", "control_arm", "treatment_arm", "day",
        zero.alias("cu"), zero.alias("cc"), F.col("users").alias("tu"), F.col("conv").alias("tc"),
    )
    per_day = (
        control_side.unionByName(treatment_side)
        .groupBy("experiment_id", "control_arm", "treatment_arm", "day")
        .agg(*[F.sum(c).alias(c) for c in ("cu", "cc", "tu", "tc")])
    )
    upto = Window.partitionBy("experiment_id", "treatment_arm").orderBy("day").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    cumulative = per_day.select(
        "experiment_id", "control_arm", "treatment_arm", "day",
        F.sum("cu").over(upto).cast("bigint").alias("control_users"),
        F.sum("cc").over(upto).cast("bigint").alias("control_conversions"),
        F.sum("tu").over(upto).cast("bigint").alias("treatment_users"),
        F.sum("tc").over(upto).cast("bigint").alias("treatment_conversions"),
    )
    with_z = cumulative.withColumn("z_score", z_score())
    return with_p_value(with_z, alpha)
