"""Test queries on a small synthetic fleet against hand-computed results."""

import math

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from spindlecast.plans import (
    drive_state,
    files,
    fleet,
    forecasts,
    lifetimes,
    telemetry,
    training_data,
)
from tests.odd_fleet import write_edge_case_fleet
from tests.support import assert_same_rows, day, collect_rows

NAN, TB = math.nan, 10**12
D1, D2, D3, D4 = map(day, (1, 2, 3, 4))
_ = None

FILES = {
    "2023-01-01.csv": ['serial_number,failure,"a,b",failure', "A,0,x,0", "", 'A,"0,1"'],
    "x/2023-01-03.csv": ["smart_9_raw,,failure,serial_number"],
    "x/2023-01-02.csv": ["smart_256_raw,Failure", "serial_number,failure"],
    "2023-02-30.csv": ["serial_number,failure"],
    "2023-01-01.CSV": ["", "A"],
}

TABLES = {
    "drive_days": (
        "date serial_number model capacity_bytes failure smart_5_normalized smart_5_raw "
        "smart_9_raw smart_187_raw smart_194_raw smart_197_raw smart_241_raw file_date",
        (D4, "A", "HD1", 4, 1, _, 5, 96, _, _, _, 400, D4),
        (D1, "A", "HD1", 4, 0, 100, 0, 24, _, 30, 0, 100, D1),
        (D2, "A", "HD1", 4, 0, NAN, 9, 48, _, 32, _, _, D2),
        (D2, "A", "HD1", 4, 0, 90, 2, 48, _, 34, 3, _, D4),
        (D1, "B", "HD2", 8, 1, _, _, _, 1, _, _, _, D1),
        (D2, "B", "HD3", -1, _, _, _, 240, _, 40, _, _, D2),
        (D4, "C", _, _, 0, _, _, _, _, _, _, _, D4),
        (D1, _, "HD1", 4, 0, _, _, _, _, _, _, _, D1),
        (_, "Z", "HD1", 4, 1, _, _, _, _, _, _, _, D1),
    ),
    "scoring_day": (
        "row_id serial_number model smart_9_raw smart_240_raw",
        (0, "A", "HD1", 48, 7),
        (1, "A", "HD1", _, _),
        (2, "a", "HD2", 240, _),
        (5, _, _, 24, _),
        (6, "", "HD1", 240, _),
    ),
    "drive_state": (
        "serial_number model capacity_bytes hard_live_cost smart_9_raw smart_5_normalized",
        ("A", "HD1", 4, 10, 24, NAN),
        ("A", "HD1", 4, 20, 72, 1),
        ("S", "HD1", 4, 10, 24, _),
        (_, _, _, 5, 72, _),
        ("", "", 8, _, _, _),
    ),
    "failure_info": (
        "serial_number model start_date failure_date",
        ("A", "HD1", D1, day(11)),
        ("A", "HD1", D1, day(11)),
        ("B", "HD1", D1, D3),
        ("C", _, D1, day(11)),
        ("D", "HD2", D1, day(101)),
        ("E", "HD2", D1, day(51)),
    ),
    "prediction_log": (
        "predictor scored_on serial_number model capacity_bytes predicted_days_to_failure",
        ("p", D1, "A", "HD1", 4 * TB, 20),
        ("p", D1, "A", "HD1", 4 * TB, -1),
        ("p", D1, "D", "HD1", 4 * TB + 5, 90),
        ("p", D1, "B", "HD1", -1, 90),
        ("p", D1, _, _, TB - 1, NAN),
        ("q", D1, "A", "HD1", 4 * TB, 180),
        ("q", D1, "S", "HD1", 4 * TB, 0),
        ("q", day(12), "A", "HD1", _, _),
    ),
    "submission_template": (
        "row_id serial_number",
        (0, "A"),
        (1, "A"),
        (2, _),
        (3, "a"),
        (4, "D"),
    ),
    "csv_lines": (
        "file_path line_no line_text",
        *(
            (path, *line)
            for path, lines in FILES.items()
            for line in enumerate(lines, len(path))
        ),
    ),
}

# Maps each query to the columns to compare, followed by the expected rows.
EXPECTED_RESULTS = {
    telemetry.chronological_order: (
        "*",
        ("A", D1, 1, _, 1, D1),
        ("A", D2, 2, 1, 2, D2),
        ("A", D4, 3, 2, 1, D4),
        ("B", D1, 1, _, 1, D1),
        ("B", D2, 2, 1, 1, D2),
        ("C", D4, 1, _, 1, D4),
    ),
    telemetry.outer_join_days: (
        "date date_dup serial_number side model model_dup smart_5_raw smart_5_raw_dup",
        (D1, D2, "A", "both", "HD1", "HD1", 0, 2),
        (D1, D2, "B", "both", "HD2", "HD3", _, _),
        (D2, D4, "A", "both", "HD1", "HD1", 2, 5),
        (D2, D4, "B", "earlier", "HD3", _, _, _),
        (D2, D4, "C", "later", _, _, _, _),
    ),
    telemetry.union_drifting_schemas: (
        "source smart_9_raw smart_240_raw",
        *(("drive_days", hours, _) for hours in (24, 48, 48, 96, 240, _, _, _, _)),
        *(("scoring_day", hours, _) for hours in (24, 240, 240, _)),
        ("scoring_day", 48, 7),
    ),
    telemetry.table_shape: (
        "table_name row_count column_count",
        ("drive_days", 9, 42),
        ("drive_state", 5, 514),
        ("scoring_day", 5, 40),
    ),
    telemetry.preview_rows: (
        "position date serial_number smart_5_raw",
        *[
            (1, D1, "A", 0),
            (2, D1, "B", _),
            (3, D1, _, _),
            (4, D2, "A", 2),
            (5, D2, "A", 9),
        ],
    ),
    files.daily_file_audit: (
        "*",
        ("2023-01-01.csv", D1, 4, 3, 2, "ok"),
        ("x/2023-01-03.csv", D3, 4, 0, 0, "empty"),
        ("x/2023-01-02.csv", D2, 2, 1, 0, "missing_columns"),
        ("2023-02-30.csv", _, 2, 0, 0, "bad_name"),
        ("2023-01-01.CSV", _, 1, 1, 0, "not_csv"),
    ),
    files.header_drift_report: (
        "*",
        ("serial_number", "base", 2, 1, D1, D3, 1, 4),
        ("failure", "base", 2, 1, D1, D3, 2, 4),
        ("a,b", "other", 1, 2, D1, D1, 3, 3),
        ("smart_9_raw", "smart", 1, 2, D3, D3, 1, 1),
        ("smart_256_raw", "other", 1, 2, D2, D2, 1, 1),
        ("Failure", "other", 1, 2, D2, D2, 2, 2),
    ),
    drive_state.latest_smart_snapshot: (
        "serial_number last_date smart_5_raw smart_187_raw smart_194_raw",
        *[("A", D4, 5, _, _), ("B", D2, _, _, 40), ("C", D4, _, _, _)],
    ),
    drive_state.split_known_and_new_drives: (
        "row_id status",
        *[(0, "known"), (1, "known"), (2, "new"), (5, "new"), (6, "known")],
    ),
    drive_state.reconcile_serials: (
        "*",
        ("A", "both", 2, 2),
        ("", "both", 1, 1),
        ("S", "state_only", 1, 0),
        ("a", "day_only", 0, 1),
    ),
    training_data.distinct_training_rows: (
        "model capacity_bytes hard_live_cost copies",
        *[
            ("HD1", "4", 10, 2),
            ("HD1", "4", 20, 1),
            ("missing", "missing", 5, 1),
            ("", "8", _, 1),
        ],
    ),
    training_data.label_distribution: ("*", (10, 2, 1), (5, 1, 2), (20, 1, 3)),
    training_data.reading_drift: ("*", ("smart_9_raw", 0.8, 0.8, 48.0, 138.0, 90 / 24)),
    training_data.drive_history_features: (
        "*",
        ("A", 3, 1, 96, 5, _, 3, 32.0, math.sqrt(8), 100.0),
        ("B", 2, 1, 240, _, 1, _, 40.0, _, _),
        ("C", 1, 0, _, _, _, _, _, _, _),
    ),
    training_data.rolling_error_features: (
        "*",
        ("A", D1, 1, 0, 0, 30.0),
        ("A", D2, 2, 2, 3, 32.0),
        ("A", D4, 3, 5, 3, 32.0),
        ("B", D1, 1, _, _, _),
        ("B", D2, 2, _, _, 40.0),
        ("C", D4, 1, _, _, _),
    ),
    fleet.annualized_failure_rate: (
        "*",
        ("HD1", D1, 1, 3, 1, 365 / 3),
        ("HD2", D1, 1, 1, 1, 365.0),
        ("HD3", D1, 1, 1, 0, 0.0),
        (_, D1, 1, 1, 0, 0.0),
    ),
    fleet.warning_signs_before_failure: (
        "*",
        (0, 2, 0.5, 0.5, 0.0, 1.0),
        (2, 1, 1.0, 0.0, 1.0, 1.0),
        (3, 1, 0.0, 0.0, 0.0, 0.0),
        (_, 2, 0.0, 0.0, 0.0, 0.0),
    ),
    fleet.drive_outcome_audit: (
        "*",
        ("A", D1, D4, 1, 1, "failed", False, 1, 1),
        ("B", D1, D2, 0, 1, "vanished", True, 2, 2),
        ("C", D4, D4, 0, 0, "running", False, 0, 0),
    ),
    fleet.daily_fleet_movement: (
        "*",
        ("HD1", D1, 1, 0, 1, 0, 1),
        ("HD1", D2, 1, 0, 0, 0, 1),
        ("HD1", D3, 0, 0, 0, 0, 1),
        ("HD1", D4, 1, 1, 0, 0, 1),
        ("HD2", D1, 1, 1, 1, 0, 1),
        ("HD2", D2, 1, 0, 0, 0, 1),
        ("HD2", D3, 0, 0, 0, 1, 0),
        ("HD2", D4, 0, 0, 0, 0, 0),
        *((_, date, 0, 0, 0, 0, 0) for date in (D1, D2, D3)),
        (_, D4, 1, 0, 1, 0, 1),
    ),
    lifetimes.global_lifetime_rank: (
        "row_num serial_number days total_rows kept",
        (1, "B", 2, 6, True),
        (2, "C", 10, 6, True),
        (3, "A", 10, 6, True),
        (4, "A", 10, 6, True),
        (5, "E", 50, 6, True),
        (6, "D", 100, 6, False),
    ),
    lifetimes.lifetime_percentile_by_model: (
        "*",
        ("HD1", 3, 10.0),
        ("HD2", 2, 95.0),
        (_, 1, 10.0),
    ),
    lifetimes.survival_curve_by_model: ("*", ("HD1", 3, 1, 1, 0.0)),
    lifetimes.statistic_based_forecast: (
        "row_id expected_life_days age_days predicted_days_to_failure",
        (0, 22 / 3, 2.0, 16 / 3),
        (1, 22 / 3, _, _),
        (2, 50.0, 10.0, 40.0),
        (5, _, 1.0, _),
        (6, 22 / 3, 10.0, -8 / 3),
    ),
    forecasts.demand_by_terabytes: (
        "*",
        *(("p", D1, 4, months, 3, 3) for months in (3, 6, 9, 12)),
        *(("p", D1, 0, months, 1, 0) for months in (3, 6, 9, 12)),
        *(
            ("q", D1, 4, months, 2, demand)
            for months, demand in ((3, 1), (6, 2), (9, 2), (12, 2))
        ),
    ),
    forecasts.replacement_worklist: (
        "predictor position serial_number predicted_days_to_failure",
        *[
            ("p", 1, "A", -1.0),
            ("p", 2, "B", 90.0),
            ("p", 3, "D", 90.0),
            ("q", 1, "S", 0.0),
        ],
    ),
    forecasts.attach_predictions: (
        "*",
        (0, "A", 180.0, "q", D1),
        (1, "A", 180.0, "q", D1),
        (2, _, _, _, _),
        (3, "a", _, _, _),
        (4, "D", 90.0, "p", D1),
    ),
    forecasts.negative_prediction_count: (
        "*",
        *[
            ("p", D1, 5, 1, 1, -1.0),
            ("q", D1, 2, 0, 0, 0.0),
            ("q", day(12), 1, 0, 1, _),
        ],
    ),
    forecasts.predictor_leaderboard: (
        "*",
        ("p", 4, 119 / 4, math.sqrt(8065 / 4), 1 - 8065 / 6483, 1, True),
        ("q", 1, 170.0, 170.0, _, 2, False),
    ),
    forecasts.forecast_backtest: (
        "predictor quarter_ahead predicted_count actual_count hits",
        *[("p", 1, 4, 3, 3), ("p", 2, 0, 1, 0), ("q", 1, 1, 1, 0), ("q", 2, 1, 0, 0)],
    ),
    forecasts.predictor_concordance: (
        "*",
        ("p", D1, 3, 3, 3, 1, 1, 0.5),
        ("q", D1, 2, 1, 1, 0, 0, 0.0),
        ("q", day(12), 0, 0, 0, 0, 0, _),
    ),
}


def write_tables(data_dir, tables):
    """Write a fleet dataset containing only the given rows. Unspecified columns are null."""
    write_edge_case_fleet(data_dir, empty=True)
    for name, (columns, *rows) in tables.items():
        path = data_dir / f"{name}.parquet"
        records = [dict(zip(columns.split(), row, strict=True)) for row in rows]
        pq.write_table(pa.Table.from_pylist(records, pq.read_schema(path)), path)
    return str(data_dir)


@pytest.fixture(scope="module")
def tiny(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("tiny-fleet"), TABLES)


@pytest.mark.parametrize("query", EXPECTED_RESULTS, ids=lambda query: query.__name__)
def test_query_returns_expected_rows(spark, tiny, query):
    columns, *expected = EXPECTED_RESULTS[query]
    assert_same_rows(collect_rows(query(spark, tiny).select(columns.split())), expected)


@pytest.mark.parametrize(
    "query",
    [
        q
        for q in EXPECTED_RESULTS
        if q not in (telemetry.table_shape, training_data.reading_drift)
    ],
    ids=lambda query: query.__name__,
)
def test_query_returns_no_rows_for_empty_tables(spark, empty_fleet, query):
    assert query(spark, empty_fleet).collect() == []


def test_null_profile(spark, tiny):
    profile = {
        row[0]: row[1:] for row in collect_rows(training_data.null_profile(spark, tiny))
    }
    assert len(profile) == 514
    assert profile["serial_number"] == (1, 1, 0.2)
    assert profile["smart_5_normalized"] == (9, 4, 0.8)
    assert profile["smart_9_raw"] == (268, 1, 0.2)
    assert profile["smart_255_raw"] == (514, 5, 1.0)


def test_coverage_by_model(spark, tiny):
    rows = collect_rows(telemetry.reading_coverage_by_model(spark, tiny))
    coverage = {row[:2]: row[2:] for row in rows}
    assert len(coverage) == 4 * 36
    assert coverage["HD1", "smart_9_raw"] == (6, 2 / 6, True, True)
    assert coverage["HD1", "smart_194_raw"] == (6, 0.5, False, False)
    assert coverage["HD1", "smart_5_normalized"] == (6, 4 / 6, False, False)
    assert coverage["HD3", "smart_194_raw"] == (1, 0, True, False)
    assert coverage[_, "smart_9_raw"] == (1, 1, False, True)


def test_open_spells_are_censored_at_last_observation(spark, tmp_path):
    rows = [
        (day(day_number), history, "HD1", int(failure_flag))
        for history in ("01", "00", "0001", "00000", "1")
        for day_number, failure_flag in enumerate(history, 1)
    ]
    data_dir = write_tables(
        tmp_path, {"drive_days": ("date serial_number model failure", *rows)}
    )
    curve = collect_rows(lifetimes.survival_curve_by_model(spark, data_dir))
    assert_same_rows(curve, [("HD1", 1, 4, 1, 0.75), ("HD1", 3, 2, 1, 0.375)])


def test_rolling_window_spans_thirty_calendar_days(spark, tmp_path):
    rows = [(day(1), "A", 1), (day(30), "A", 5), (day(31), "A", 6)]
    data_dir = write_tables(
        tmp_path, {"drive_days": ("date serial_number smart_5_raw", *rows)}
    )
    features = sorted(
        collect_rows(training_data.rolling_error_features(spark, data_dir))
    )
    assert [row[2:4] for row in features] == [(1, 0), (2, 4), (2, 1)]
