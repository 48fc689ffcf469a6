"""Fleet health and size queries over ``drive_days``."""

from pyspark.sql import DataFrame, SparkSession

from spindlecast.operators import features, fleet, spares
from spindlecast.plans.sql_parts import KEYS_NOT_NULL
from spindlecast.sources.tables import load

# CTE ``days``: one row per drive-day, with a failure flag, max(model) and error counter flags.
_DAYS_CTE = f"""days AS (
    SELECT serial_number, date, count(*) FILTER (failure = 1) > 0 AS failed, max(model) AS model,
        count(*) FILTER (smart_5_raw > 0) > 0 AS reallocated,
        count(*) FILTER (smart_187_raw > 0) > 0 AS uncorrectable,
        count(*) FILTER (smart_197_raw > 0) > 0 AS pending
    FROM drive_days WHERE {KEYS_NOT_NULL} GROUP BY 1, 2
)"""


def annualized_failure_rate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute failures per drive-year by model and quarter, including healthy drives' exposure."""
    return fleet.compute_failure_rates(load(spark, sf_dir, "drive_days"))


ANNUALIZED_FAILURE_RATE_SQL = f"""
WITH {_DAYS_CTE}
SELECT model, date_trunc('quarter', date)::DATE AS quarter_start,
    count(DISTINCT serial_number) AS drives, count(*) AS drive_day_count,
    count(*) FILTER (failed) AS failures, 365 * failures / drive_day_count AS annual_rate
FROM days GROUP BY 1, 2
"""


def warning_signs_before_failure(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the share of drive-days with nonzero error counters, by days to the next failure."""
    return features.warning_signs(load(spark, sf_dir, "drive_days"))


WARNING_SIGNS_BEFORE_FAILURE_SQL = f"""
WITH {_DAYS_CTE}, timed AS (
    SELECT *, (
        SELECT min(f.date - d.date)::INT FROM days f
        WHERE f.failed AND f.serial_number = d.serial_number AND f.date - d.date BETWEEN 0 AND 30
    ) AS days_before
    FROM days d
)
SELECT days_before, count(*) AS drive_day_count, avg(reallocated::INT) AS reallocated_share,
    avg(uncorrectable::INT) AS uncorrectable_share, avg(pending::INT) AS pending_share,
    avg((reallocated OR uncorrectable OR pending)::INT) AS any_share
FROM timed GROUP BY 1
"""


def drive_outcome_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each drive's outcome and flag anomalies in its history.

    The training label does not distinguish failed drives from those that stopped reporting.
    """
    return fleet.classify_drive_outcomes(load(spark, sf_dir, "drive_days"))


DRIVE_OUTCOME_AUDIT_SQL = f"""
WITH {_DAYS_CTE}
SELECT * FROM (
    SELECT serial_number, min(date) AS first_date, max(date) AS last_date,
        max(date) - min(date) + 1 - count(*) AS missing_days,
        count(*) FILTER (failed) AS failed_days,
        CASE WHEN arg_max(failed, date) THEN 'failed'
            WHEN max(date) = (SELECT max(date) FROM days) THEN 'running' ELSE 'vanished' END
            AS outcome,
        coalesce(max(date) FILTER (NOT failed) > min(date) FILTER (failed), false) AS returned
    FROM days GROUP BY 1
) JOIN (
    SELECT serial_number, count(DISTINCT model) AS model_count,
        count(DISTINCT capacity_bytes) AS capacity_count
    FROM drive_days WHERE {KEYS_NOT_NULL} GROUP BY 1
) USING (serial_number)
"""


def daily_fleet_movement(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count daily arrivals, failures, departures and drives in service for each model."""
    return fleet.compute_daily_inventory(load(spark, sf_dir, "drive_days"))


DAILY_FLEET_MOVEMENT_SQL = f"""
WITH {_DAYS_CTE}, drives AS (
    SELECT serial_number, arg_min_null(model, date) AS model,
        min(date) AS first_date, max(date) AS last_date
    FROM days GROUP BY 1
), calendar AS (
    SELECT *, unnest(
        (SELECT generate_series(min(date), max(date), INTERVAL 1 DAY) FROM days))::DATE AS date
    FROM drives
)
SELECT calendar.model, date, count(failed) AS reporting, count(*) FILTER (failed) AS failures,
    count(*) FILTER (date = first_date) AS arrivals,
    count(*) FILTER (date = last_date + 1) AS departures,
    count(*) FILTER (date BETWEEN first_date AND last_date) AS in_service
FROM calendar LEFT JOIN days USING (serial_number, date) GROUP BY 1, 2
"""


def spare_stock_plan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the spares each model needs over the next 90 days at a 95% service level."""
    telemetry = load(spark, sf_dir, "drive_days")
    return spares.plan_spares_from_telemetry(
        telemetry, load(spark, sf_dir, "scoring_day")
    )


SPARE_STOCK_PLAN_SQL = f"""
WITH {_DAYS_CTE}, history AS (
    SELECT model, count(*) AS observed, count(*) FILTER (failed) AS failures FROM days GROUP BY 1
), expected AS (
    SELECT *, (sum(failures) OVER () + 0.5) / sum(observed) OVER () AS rate, rate * observed AS due
    FROM history
), prior AS (
    SELECT max(rate) AS rate,
        sum(((failures - due) ** 2 - failures) / (2 + due) ** 2) / sum((due / (2 + due)) ** 2) AS v,
        greatest(0.5, least(1 / greatest(v, 0.1), sum(failures) + 0.5)) AS worth
    FROM expected
), beliefs AS (
    SELECT model, drives, coalesce(observed, 0) AS drive_day_count,
        (SELECT worth FROM prior) + coalesce(failures, 0) AS a,
        (SELECT worth / rate FROM prior) + drive_day_count AS b, 90 * drives AS ahead
    FROM (SELECT model, count(*) AS drives FROM scoring_day WHERE model IS NOT NULL GROUP BY 1)
    LEFT JOIN history USING (model)
), chances AS (
    SELECT *, sum(exp(lgamma(a + k) - lgamma(a) - lgamma(k + 1) + a * ln(b / (b + ahead))
        + k * ln(ahead / (b + ahead)))) OVER (PARTITION BY model ORDER BY k) AS covered
    FROM (SELECT *, unnest(range((20 + 10 * a / b * ahead)::INT)) AS k FROM beliefs)
)
SELECT model, drives, drive_day_count, 365 * a / b AS annual_rate,
    a / b * ahead AS expected_failures, min(k) AS spares
FROM chances WHERE covered >= 0.95 GROUP BY ALL
"""


def approx_fleet_size(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate distinct drive counts by model and month, with subtotals and a grand total."""
    return fleet.estimate_fleet_sizes(load(spark, sf_dir, "drive_days"))
