"""DuckDB SQL fragments shared by the reference queries."""

from collections.abc import Iterable

from spindlecast.functions.horizons import RUSSIAN_LABELS
from spindlecast.schema import ALL_READINGS, SMART_TYPES, COMMON_READINGS

KEYS_NOT_NULL = "serial_number IS NOT NULL AND date IS NOT NULL"


def format_each(
    template: str, names: Iterable[str] = COMMON_READINGS, separator: str = ", "
) -> str:
    """Substitute each name (the common readings by default) for ``{0}`` and join the results."""
    return separator.join(template.format(name) for name in names)


def nan_to_null_sql(table: str, readings: Iterable[str] = COMMON_READINGS) -> str:
    """Build a subquery that replaces a table's NaN readings with null."""
    double_columns = [name for name in readings if SMART_TYPES[name] == "double"]
    replacements = format_each("if(isnan({0}), NULL, {0}) AS {0}", double_columns)
    return f"(SELECT * REPLACE ({replacements}) FROM {table})"


def order_desc_sql(*columns: str) -> str:
    """Build an ORDER BY list that sorts each column descending, with nulls last."""
    return format_each("{0} DESC NULLS LAST", columns)


def quarter_sql(days_expr: str) -> str:
    """Build a CASE expression that buckets days into quarters 1 to 4, or null beyond 360 days."""
    when_clauses = " ".join(
        f"WHEN {days_expr} <= {90 * quarter} THEN {quarter}" for quarter in (1, 2, 3, 4)
    )
    return f"(CASE {when_clauses} END)"


def interval_label_sql(days_expr: str) -> str:
    """Build an expression that maps a number of days to its quarter label."""
    return f"{list(RUSSIAN_LABELS)}[{quarter_sql(days_expr)}]"


# CTE ``kept``: ``drive_days`` deduplicated to one row per drive-day.
DEDUPED_DAYS_CTE = f"""kept AS (
    SELECT * FROM {nan_to_null_sql("drive_days")} WHERE {KEYS_NOT_NULL}
    QUALIFY row_number() OVER (
        PARTITION BY serial_number, date
        ORDER BY {order_desc_sql("failure", "model", "capacity_bytes", *COMMON_READINGS)}) = 1
)"""

# CTE ``saved``: ``drive_state`` deduplicated to one row per drive.
SAVED_DRIVES_CTE = f"""saved AS (
    SELECT * FROM {nan_to_null_sql("drive_state", ALL_READINGS)} WHERE serial_number IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY serial_number
        ORDER BY {order_desc_sql("hard_live_cost", "model", "capacity_bytes", *ALL_READINGS)}) = 1
)"""

# CTEs built on ``kept``: ``first_row`` and ``last_row`` per drive, ``final_day`` and ``labels``.
LABELS_CTE = """first_row AS (
    SELECT * FROM kept QUALIFY date = min(date) OVER (PARTITION BY serial_number)
), last_row AS (
    SELECT * FROM kept QUALIFY date = max(date) OVER (PARTITION BY serial_number)
), final_day AS (
    SELECT max(date) FROM kept
), labels AS (
    SELECT serial_number, f.model, f.capacity_bytes, f.date AS first_date,
        1 + count(*) FILTER (k.failure = 0 AND k.date > f.date AND k.date < (FROM final_day))
          + 2000 * count(*) FILTER (k.failure = 0 AND k.date = (FROM final_day)) AS hard_live_cost
    FROM first_row f JOIN kept k USING (serial_number)
    WHERE f.date < (FROM final_day)
    GROUP BY 1, 2, 3, 4
)"""


def closed_spells_sql(status_subquery: str) -> str:
    """Select the closed spells from a subquery with serial number, date, model and ``failed``."""
    return f"""(
    WITH days AS (
        SELECT serial_number, date, bool_or(failed) AS failed, max(model) FILTER (failed) AS model
        FROM {status_subquery} WHERE {KEYS_NOT_NULL} GROUP BY 1, 2
    ), failures AS (
        SELECT *, lag(date) OVER (PARTITION BY serial_number ORDER BY date) AS previous
        FROM days WHERE failed
    )
    SELECT f.serial_number, f.model, min(d.date) AS start_date, f.date AS failure_date
    FROM failures f JOIN days d ON d.serial_number = f.serial_number AND d.date < f.date
        AND d.date > coalesce(f.previous, '-infinity'::DATE)
    GROUP BY f.serial_number, f.model, f.date
)"""


def telemetry_spells_sql(condition: str = "true") -> str:
    """Select the closed spells from the ``drive_days`` rows that match ``condition``."""
    failed_expr = "failure IS NOT DISTINCT FROM 1 AS failed"
    return closed_spells_sql(
        f"(SELECT *, {failed_expr} FROM drive_days WHERE {condition})"
    )


def trimmed_means_sql(spell_table: str) -> str:
    """Select ``mean_days`` per model over the shortest 90% of all spells in a table."""
    return f"""(
    SELECT model, avg(days) AS mean_days FROM (
        SELECT model, failure_date - start_date AS days FROM {spell_table}
        QUALIFY row_number() OVER (ORDER BY days, model NULLS FIRST) <= count(*) OVER () * 0.9
    ) GROUP BY model
)"""
