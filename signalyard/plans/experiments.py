"""Experiment reports over a data folder holding ``ab_outcomes`` and ``experiment_plans``.

The ``*_SQL`` constants restate the reports for DuckDB. Its normal
distribution function is written with the same series as ours; the unit
tests check ours against Python's ``statistics.NormalDist`` as well.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from signalyard.operators import experiments as ex
from signalyard.operators.sequential import sequential_boundaries
from signalyard.sources.tables import overwrite_with_schema_merge, read_input
from signalyard.sources.workspace import new_run_dir, staged

SEGMENT_BY = ("segment",)


def _outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "ab_outcomes")


def _plans(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "experiment_plans")


def _pairs(spark: SparkSession, data_dir: str, by: tuple[str, ...] = ()) -> DataFrame:
    summary = ex.arm_summary(_outcomes(spark, data_dir), by)
    return ex.pair_with_control(summary, _plans(spark, data_dir), by)


# SQL building blocks ---------------------------------------------------------------


def _phi_sql(z: str) -> str:
    """Normal distribution function of the SQL expression ``z`` (DuckDB)."""
    return (
        f"(CASE WHEN ({z}) IS NULL THEN NULL WHEN ({z}) > 8 THEN 1.0 WHEN ({z}) < -8 THEN 0.0 "
        f"ELSE 0.5 + exp(-({z}) * ({z}) / 2) / sqrt(2 * pi()) * ({z}) * "
        f"list_reduce(range(200, 0, -1), lambda acc, k: 1 + acc * ({z}) * ({z}) / (2 * k + 1), 1.0) END)"
    )


def _half_even_sql(c: str, n: str) -> str:
    """``c / n`` rounded to four places, exact halves to even, in integer arithmetic."""
    q = f"(({c}) * 10000 // ({n}))"
    r = f"(({c}) * 10000 % ({n}))"
    return (
        f"(CASE WHEN ({n}) = 0 THEN NULL ELSE CAST("
        f"{q} + CASE WHEN 2 * {r} > ({n}) THEN 1 WHEN 2 * {r} = ({n}) THEN {q} % 2 ELSE 0 END"
        f" AS DOUBLE) / 10000 END)"
    )


_SUMMARY_SQL = f"""
summary AS (
  SELECT experiment_id, arm, COUNT(converted) AS total_users,
         CAST(COALESCE(SUM(converted), 0) AS BIGINT) AS conversions
  FROM ab_outcomes GROUP BY experiment_id, arm),
labelled AS (
  SELECT s.*, {_half_even_sql('s.conversions', 's.total_users')} AS conversion_rate,
         COALESCE(p.control_arm, 'A') AS control_arm
  FROM summary s LEFT JOIN experiment_plans p USING (experiment_id)),
pairs AS (
  SELECT t.experiment_id, t.control_arm, t.arm AS treatment_arm,
         c.total_users AS control_users, c.conversions AS control_conversions, c.conversion_rate AS control_rate,
         t.total_users AS treatment_users, t.conversions AS treatment_conversions,
         t.conversion_rate AS treatment_rate,
         CAST(c.conversions AS DOUBLE) / NULLIF(c.total_users, 0) AS pa,
         CAST(t.conversions AS DOUBLE) / NULLIF(t.total_users, 0) AS pb
  FROM labelled t JOIN labelled c
    ON c.experiment_id = t.experiment_id AND c.arm = c.control_arm
  WHERE t.arm <> t.control_arm)"""

_POOLED = (
    "CAST(control_conversions + treatment_conversions AS DOUBLE) "
    "/ NULLIF(control_users + treatment_users, 0)"
)
_SE = f"sqrt(({_POOLED}) * (1 - ({_POOLED})) * (1.0 / NULLIF(control_users, 0) + 1.0 / NULLIF(treatment_users, 0)))"
_Z = f"(pb - pa) / NULLIF({_SE}, 0)"
_MARGIN = "1.96 * sqrt(pa * (1 - pa) / NULLIF(control_users, 0) + pb * (1 - pb) / NULLIF(treatment_users, 0))"
_H = "(2 * asin(sqrt(pb)) - 2 * asin(sqrt(pa)))"
_Z_ALPHA = "1.6448536269514715"


def _power_sql(n: str) -> str:
    return f"CASE WHEN ({n}) > 0 THEN {_phi_sql(f'{_H} * sqrt(({n}) / 2.0) - {_Z_ALPHA}')} END"


_MIN_GRID = (
    f"CASE WHEN {_H} IS NOT NULL THEN CAST(list_min(list_filter(range(100, 10000, 400), "
    f"lambda n: {_power_sql('n')} >= 0.8)) AS INTEGER) END"
)


# Reports ---------------------------------------------------------------------------


def arm_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return ex.arm_summary(_outcomes(spark, data_dir))


ARM_SUMMARY_SQL = f"""
WITH {_SUMMARY_SQL}
SELECT experiment_id, arm, total_users, conversions, conversion_rate FROM labelled
"""


def relative_improvement(spark: SparkSession, data_dir: str) -> DataFrame:
    return ex.relative_improvement(ex.arm_summary(_outcomes(spark, data_dir)), _plans(spark, data_dir))


RELATIVE_IMPROVEMENT_SQL = f"""
WITH {_SUMMARY_SQL}
SELECT l.experiment_id, l.arm, l.total_users, l.conversions, l.conversion_rate,
       l.conversion_rate / NULLIF(c.conversion_rate, 0) - 1 AS relative_improvement
FROM labelled l LEFT JOIN labelled c ON c.experiment_id = l.experiment_id AND c.arm = c.control_arm
"""


def lift_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    return ex.lift_decomposition(ex.arm_summary(_outcomes(spark, data_dir)), _plans(spark, data_dir))


LIFT_DECOMPOSITION_SQL = f"""
WITH {_SUMMARY_SQL}
SELECT l.experiment_id, l.arm, c.conversion_rate AS base, l.conversion_rate - c.conversion_rate AS lift,
       l.conversion_rate AS total
FROM labelled l JOIN labelled c ON c.experiment_id = l.experiment_id AND c.arm = c.control_arm
"""


def pair_with_control(spark: SparkSession, data_dir: str) -> DataFrame:
    return _pairs(spark, data_dir).select(
        "experiment_id",
        "control_arm",
        "treatment_arm",
        "control_users",
        "control_conversions",
        "treatment_users",
        "treatment_conversions",
    )


PAIR_WITH_CONTROL_SQL = f"""
WITH {_SUMMARY_SQL}
SELECT experiment_id, control_arm, treatment_arm, control_users, control_conversions,
       treatment_users, treatment_conversions FROM pairs
"""


def proportion_ztest(spark: SparkSession, data_dir: str) -> DataFrame:
    return ex.proportion_ztest(_pairs(spark, data_dir))


PROPORTION_ZTEST_SQL = f"""
WITH {_SUMMARY_SQL}
SELECT experiment_id, treatment_arm, {_POOLED} AS p_pooled, {_SE} AS se, {_Z} AS z_score,
       1 - {_phi_sql(_Z)} AS p_value, 1 - {_phi_sql(_Z)} < 0.05 AS significant
FROM pairs
"""


def difference_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    return ex.difference_interval(_pairs(spark, data_dir))


DIFFERENCE_INTERVAL_SQL = f"""
WITH {_SUMMARY_SQL}
SELECT experiment_id, treatment_arm, pb - pa AS difference, {_MARGIN} AS margin_of_error,
       pb - pa - {_MARGIN} AS ci_low, pb - pa + {_MARGIN} AS ci_high
FROM pairs
"""


def observed_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    return ex.observed_lift(_pairs(spark, data_dir))


OBSERVED_LIFT_SQL = f"""
WITH {_SUMMARY_SQL}
SELECT experiment_id, treatment_arm, (pb - pa) * 100 AS absolute_lift_points,
       (pb / NULLIF(pa, 0) - 1) * 100 AS relative_lift_percent
FROM pairs
"""


def effect_size(spark: SparkSession, data_dir: str) -> DataFrame:
    return ex.effect_size(_pairs(spark, data_dir))


EFFECT_SIZE_SQL = f"WITH {_SUMMARY_SQL} SELECT experiment_id, treatment_arm, {_H} AS effect_size_h FROM pairs"


def achieved_power(spark: SparkSession, data_dir: str) -> DataFrame:
    return ex.achieved_power(_pairs(spark, data_dir))


ACHIEVED_POWER_SQL = f"""
WITH {_SUMMARY_SQL}
SELECT experiment_id, treatment_arm, {_H} AS effect_size_h, {_power_sql('control_users')} AS power FROM pairs
"""


def power_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return ex.power_curve(_pairs(spark, data_dir))


POWER_CURVE_SQL = f"""
WITH {_SUMMARY_SQL},
grid AS (SELECT *, unnest(range(100, 10000, 400)) AS sample_size FROM pairs)
SELECT experiment_id, treatment_arm, CAST(sample_size AS INTEGER) AS sample_size,
       {_power_sql('sample_size')} AS power
FROM grid
"""


def min_sample_size(spark: SparkSession, data_dir: str) -> DataFrame:
    return ex.min_sample_size(_pairs(spark, data_dir))


MIN_SAMPLE_SIZE_SQL = f"WITH {_SUMMARY_SQL} SELECT experiment_id, treatment_arm, {_MIN_GRID} AS min_sample_size FROM pairs"


def required_sample_size(spark: SparkSession, data_dir: str) -> DataFrame:
    return ex.required_sample_size(_pairs(spark, data_dir), _plans(spark, data_dir))


def experiment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return ex.experiment_report(_pairs(spark, data_dir))


EXPERIMENT_REPORT_SQL = f"""
WITH {_SUMMARY_SQL}
SELECT experiment_id, control_arm, treatment_arm, control_users, control_conversions, control_rate,
       treatment_users, treatment_conversions, treatment_rate,
       treatment_rate / NULLIF(control_rate, 0) - 1 AS relative_improvement,
       {_Z} AS z_score, 1 - {_phi_sql(_Z)} AS p_value, 1 - {_phi_sql(_Z)} < 0.05 AS significant,
       pb - pa - {_MARGIN} AS ci_low, pb - pa + {_MARGIN} AS ci_high,
       (pb - pa) * 100 AS absolute_lift_points, (pb / NULLIF(pa, 0) - 1) * 100 AS relative_lift_percent,
       {_H} AS effect_size_h, {_power_sql('control_users')} AS power, {_MIN_GRID} AS min_sample_size
FROM pairs
"""


def experiment_report_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    return ex.experiment_report(_pairs(spark, data_dir, SEGMENT_BY), SEGMENT_BY)


_SEGMENT_SUMMARY_SQL = f"""
summary AS (
  SELECT experiment_id, segment, arm, COUNT(converted) AS total_users,
         CAST(COALESCE(SUM(converted), 0) AS BIGINT) AS conversions
  FROM ab_outcomes GROUP BY experiment_id, segment, arm),
labelled AS (
  SELECT s.*, {_half_even_sql('s.conversions', 's.total_users')} AS conversion_rate,
         COALESCE(p.control_arm, 'A') AS control_arm
  FROM summary s LEFT JOIN experiment_plans p USING (experiment_id)),
pairs AS (
  SELECT t.experiment_id, t.segment, t.control_arm, t.arm AS treatment_arm,
         c.total_users AS control_users, c.conversions AS control_conversions, c.conversion_rate AS control_rate,
         t.total_users AS treatment_users, t.conversions AS treatment_conversions,
         t.conversion_rate AS treatment_rate,
         CAST(c.conversions AS DOUBLE) / NULLIF(c.total_users, 0) AS pa,
         CAST(t.conversions AS DOUBLE) / NULLIF(t.total_users, 0) AS pb
  FROM labelled t JOIN labelled c
    ON c.experiment_id = t.experiment_id AND c.segment IS NOT DISTINCT FROM t.segment AND c.arm = c.control_arm
  WHERE t.arm <> t.control_arm)"""

EXPERIMENT_REPORT_BY_SEGMENT_SQL = f"""
WITH {_SEGMENT_SUMMARY_SQL}
SELECT experiment_id, segment, control_arm, treatment_arm, control_users, control_conversions, control_rate,
       treatment_users, treatment_conversions, treatment_rate,
       treatment_rate / NULLIF(control_rate, 0) - 1 AS relative_improvement,
       {_Z} AS z_score, 1 - {_phi_sql(_Z)} AS p_value, 1 - {_phi_sql(_Z)} < 0.05 AS significant,
       pb - pa - {_MARGIN} AS ci_low, pb - pa + {_MARGIN} AS ci_high,
       (pb - pa) * 100 AS absolute_lift_points, (pb / NULLIF(pa, 0) - 1) * 100 AS relative_lift_percent,
       {_H} AS effect_size_h, {_power_sql('control_users')} AS power, {_MIN_GRID} AS min_sample_size
FROM pairs
"""


def write_experiment_report(spark: SparkSession, data_dir: str, report_path: str) -> DataFrame:
    """Compute the experiment report and store it as a Parquet table; returns the stored table."""
    experiment_report(spark, data_dir).write.mode("overwrite").parquet(report_path)
    return spark.read.parquet(report_path)


def experiment_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return write_experiment_report(spark, data_dir, f"{new_run_dir(spark, 'experiment-report')}/report")


def experiment_outcome_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    return ex.outcome_quality(_outcomes(spark, data_dir), _plans(spark, data_dir))


EXPERIMENT_OUTCOME_QUALITY_SQL = """
SELECT o.experiment_id, COUNT(*) AS total_rows, COUNT(DISTINCT unit_id) AS distinct_units,
       COUNT(*) - COUNT(DISTINCT unit_id) AS repeated_rows,
       COUNT(*) FILTER (WHERE converted IS NULL) AS null_outcomes,
       COUNT(DISTINCT arm) AS arms_seen,
       BOOL_OR(p.experiment_id IS NOT NULL) AS has_plan,
       COUNT(*) FILTER (WHERE arm = COALESCE(p.control_arm, 'A')) / COUNT(*) AS control_share
FROM ab_outcomes o LEFT JOIN experiment_plans p USING (experiment_id)
GROUP BY o.experiment_id
"""



def experiment_daily_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    return ex.daily_progress(_outcomes(spark, data_dir), _plans(spark, data_dir))


EXPERIMENT_DAILY_PROGRESS_SQL = f"""
WITH d AS (
  SELECT o.experiment_id, o.arm, CAST(timezone('UTC', o.assigned_at) AS DATE) AS day,
         COUNT(o.converted) AS users, CAST(COALESCE(SUM(o.converted), 0) AS BIGINT) AS conv,
         COALESCE(MAX(p.control_arm), 'A') AS control_arm
  FROM ab_outcomes o LEFT JOIN experiment_plans p USING (experiment_id)
  GROUP BY o.experiment_id, o.arm, day),
cmp AS (SELECT DISTINCT experiment_id, arm AS treatment_arm FROM d WHERE arm <> control_arm),
both_sides AS (
  SELECT c.experiment_id, c.control_arm, k.treatment_arm, c.day, c.users AS cu, c.conv AS cc, 0 AS tu, 0 AS tc
  FROM d c JOIN cmp k ON c.experiment_id = k.experiment_id WHERE c.arm = c.control_arm
  UNION ALL
  SELECT t.experiment_id, t.control_arm, t.arm, t.day, 0, 0, t.users, t.conv
  FROM d t WHERE t.arm <> t.control_arm
    AND t.experiment_id IN (SELECT experiment_id FROM d WHERE arm = control_arm)),
per_day AS (SELECT experiment_id, control_arm, treatment_arm, day,
                   SUM(cu) AS cu, SUM(cc) AS cc, SUM(tu) AS tu, SUM(tc) AS tc
            FROM both_sides GROUP BY ALL),
cum AS (SELECT experiment_id, control_arm, treatment_arm, day,
               CAST(SUM(cu) OVER w AS BIGINT) AS control_users, CAST(SUM(cc) OVER w AS BIGINT) AS control_conversions,
               CAST(SUM(tu) OVER w AS BIGINT) AS treatment_users, CAST(SUM(tc) OVER w AS BIGINT) AS treatment_conversions
        FROM per_day
        WINDOW w AS (PARTITION BY experiment_id, treatment_arm ORDER BY day
                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
pairs AS (SELECT *, CAST(control_conversions AS DOUBLE) / NULLIF(control_users, 0) AS pa,
                    CAST(treatment_conversions AS DOUBLE) / NULLIF(treatment_users, 0) AS pb FROM cum)
SELECT experiment_id, control_arm, treatment_arm, day, control_users, control_conversions,
       treatment_users, treatment_conversions, {_Z} AS z_score, 1 - {_phi_sql(_Z)} AS p_value,
       1 - {_phi_sql(_Z)} < 0.05 AS significant
FROM pairs
"""


def experiment_sequential_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per comparison and day, the boundary its z-score must reach to stop the test early."""
    quotas = read_input(spark, data_dir, "experiment_quotas")
    return sequential_boundaries(_outcomes(spark, data_dir), _plans(spark, data_dir), quotas)


def clean_outcome_log(spark: SparkSession, outcomes: DataFrame, plans: DataFrame, cleaned: str, quarantine: str) -> DataFrame:
    """Silver job: store one row per unit in ``cleaned`` and the rows of units seen in several arms in ``quarantine``.

    The log is grouped once; both tables are written from the staged units.
    Returns the cleaned table.
    """
    with staged(ex.units_by_arm(outcomes), "experiment-units") as units:
        overwrite_with_schema_merge(spark, ex.contradictory_outcomes(outcomes, units), quarantine)
        return overwrite_with_schema_merge(spark, ex.clean_outcomes(units, plans), cleaned)


def clean_experiment_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The outcome log reduced to one row per unit, ready for analysis."""
    folder = new_run_dir(spark, "experiment-outcomes")
    return clean_outcome_log(
        spark, _outcomes(spark, data_dir), _plans(spark, data_dir), f"{folder}/cleaned", f"{folder}/quarantine"
    )


CLEAN_EXPERIMENT_OUTCOMES_SQL = """
SELECT o.experiment_id, o.unit_id, MIN(lower(trim(o.arm))) AS arm,
       MIN(lower(trim(o.arm))) = MIN(lower(trim(COALESCE(p.control_arm, 'a')))) AS is_control,
       CASE WHEN COUNT(DISTINCT o.segment) = 1 THEN MIN(o.segment) END AS segment,
       MAX(o.converted) AS converted, MIN(o.assigned_at) AS assigned_at
FROM ab_outcomes o LEFT JOIN experiment_plans p ON p.experiment_id = o.experiment_id
GROUP BY o.experiment_id, o.unit_id HAVING COUNT(DISTINCT lower(trim(o.arm))) = 1
"""
