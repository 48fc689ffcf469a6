"""Column names and types shared by all tables in the library."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

SERIAL = "serial_number"
LABEL = "hard_live_cost"
PREDICTION = "predicted_days_to_failure"

# Drive attributes. "model" always refers to the product model, never an ML model.
ATTRIBUTES = ("model", "capacity_bytes")
BASE_COLUMNS = ("date", SERIAL, *ATTRIBUTES, "failure")

# Columns that every daily file must contain.
REQUIRED_COLUMNS = (SERIAL, "failure")

# Identifies a scoring run: one predictor scoring the fleet on one day.
RUN_KEY = ("predictor", "scored_on")

REALLOCATED_SECTORS = "smart_5_raw"
POWER_ON_HOURS = "smart_9_raw"
UNCORRECTABLE_ERRORS = "smart_187_raw"
TEMPERATURE = "smart_194_raw"
PENDING_SECTORS = "smart_197_raw"
BLOCKS_WRITTEN = "smart_241_raw"

# SMART attribute IDs that collectors commonly report. Valid IDs range from 1 to 255.
COMMON_SMART_IDS = (
    1,
    3,
    4,
    5,
    9,
    12,
    22,
    187,
    188,
    193,
    194,
    197,
    198,
    199,
    231,
    241,
    242,
    255,
)

_SMART_KINDS = {"normalized": "double", "raw": "bigint"}


def smart_columns(smart_ids: Iterable[int]) -> tuple[str, ...]:
    """Return the normalized and raw column names for each SMART ID, in telemetry column order."""
    return tuple(
        f"smart_{smart_id}_{kind}"
        for smart_id in sorted(smart_ids)
        for kind in _SMART_KINDS
    )


SMART_TYPES = {
    f"smart_{smart_id}_{kind}": sql_type
    for kind, sql_type in _SMART_KINDS.items()
    for smart_id in range(1, 256)
}
SMART_PATTERN = r"^smart_([1-9][0-9]?|1[0-9]{2}|2[0-4][0-9]|25[0-5])_(normalized|raw)\z"
ALL_READINGS = tuple(SMART_TYPES)
COMMON_READINGS = smart_columns(COMMON_SMART_IDS)

LABEL_COLUMNS = (SERIAL, *ATTRIBUTES, LABEL)
STATE_COLUMNS = (*LABEL_COLUMNS, *ALL_READINGS)
COMMON_STATE_COLUMNS = (*LABEL_COLUMNS, *COMMON_READINGS)
TELEMETRY_COLUMNS = (*BASE_COLUMNS, *COMMON_READINGS, "file_date")
SPELL_COLUMNS = (SERIAL, "model", "start_date", "failure_date")
PREDICTION_COLUMNS = (SERIAL, *ATTRIBUTES, PREDICTION)
PREDICTION_LOG_COLUMNS = (*RUN_KEY, *PREDICTION_COLUMNS)
FORECAST_COLUMNS = ("capacity_bytes", "model", "time_interval", "disk_count")

COLUMN_TYPES = {
    "date": "date",
    SERIAL: "string",
    "model": "string",
    "capacity_bytes": "bigint",
    "failure": "int",
    LABEL: "bigint",
    "row_id": "bigint",
    "file_date": "date",
    "file_path": "string",
    "file_day": "date",
    "start_date": "date",
    "failure_date": "date",
    "predictor": "string",
    "scored_on": "date",
    PREDICTION: "double",
    "time_interval": "string",
    "disk_count": "bigint",
    **SMART_TYPES,
}


def quoted(name: str) -> str:
    """Quote a column name for Spark SQL so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def build_schema_ddl(columns: Iterable[str]) -> str:
    """Build a DDL schema string for the given columns. Unknown columns default to ``string``."""
    return ", ".join(
        f"{quoted(name)} {COLUMN_TYPES.get(name, 'string')}" for name in columns
    )


def get_reading_columns(df: DataFrame) -> list[str]:
    """Return the DataFrame's SMART columns in schema order."""
    return [name for name in df.columns if name in SMART_TYPES]


def conform_to_schema(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Select the given columns in order, adding any missing ones as typed nulls."""
    existing_columns = set(df.columns)
    return df.selectExpr(
        *(
            (
                quoted(name)
                if name in existing_columns
                else f"CAST(NULL AS {COLUMN_TYPES[name]}) AS {name}"
            )
            for name in columns
        )
    )


def require_columns(df: DataFrame, columns: Iterable[str], description: str) -> None:
    """Raise ``ValueError`` if the DataFrame is missing any of the given columns."""
    existing_columns = set(df.columns)
    missing = [name for name in columns if name not in existing_columns]
    if missing:
        raise ValueError(f"{description} lacks required columns: {', '.join(missing)}")
