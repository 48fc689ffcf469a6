"""Check labels and spells against hand-computed cases and a day-by-day reference implementation."""

import itertools

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from spindlecast.operators import labels, lifetimes, spells, state
from spindlecast.schema import BASE_COLUMNS, LABEL, LABEL_COLUMNS, SERIAL
from spindlecast.sources.tables import load_state
from tests.support import (
    assert_same_rows,
    day,
    make_five_day_telemetry,
    collect_as_dict,
    collect_rows,
    make_df,
)

LABELS = {"A": 2004, "B": 2, "C": 1, "E": 3, "F": 1, "G": 2, "H": 2002, "I": 4}

# Days 34 and 35 fall in different bitmask blocks.
REPORTS = st.lists(
    st.tuples(
        st.sampled_from([1, 32, 33, 34, 35, 36, 37, 170]).map(day),
        st.sampled_from("abcdef"),
        st.sampled_from(["HD1", "HD2"]),
        st.just(4),
        st.sampled_from([0, 0, 0, 1, -1, 2]),
    ),
    min_size=15,
    max_size=60,
)


def test_lifetime_labels(spark):
    assert (
        collect_as_dict(
            labels.compute_lifetime_labels(make_five_day_telemetry(spark)),
            SERIAL,
            LABEL,
        )
        == LABELS
    )


def test_single_day_produces_no_labels(spark):
    assert labels.compute_lifetime_labels(
        make_five_day_telemetry(spark).filter(F.col("date") == day(1))
    ).isEmpty()


def test_healthy_day_counts_accumulate_across_batches(spark):
    telemetry_df = make_five_day_telemetry(spark)
    in_first_batch = F.col("date") <= day(2)
    state_df = state.add_healthy_days(
        load_state(spark, None, LABEL_COLUMNS), telemetry_df.filter(in_first_batch)
    )
    counts_df = state.add_healthy_days(state_df, telemetry_df.filter(~in_first_batch))
    assert collect_as_dict(counts_df, SERIAL, LABEL) == LABELS | {
        "A": 5,
        "D": 1,
        "H": 3,
    }


def test_resume_applies_survivor_bonus_once(spark):
    telemetry_df = make_five_day_telemetry(spark)
    in_first_batch = F.col("date") <= day(3)
    resumed_df = state.update_state(
        labels.training_table(telemetry_df.filter(in_first_batch)),
        telemetry_df.filter(~in_first_batch),
    )
    assert collect_as_dict(resumed_df, SERIAL, LABEL) == LABELS
    assert_same_rows(
        collect_rows(resumed_df), collect_rows(labels.training_table(telemetry_df))
    )


def test_daily_merges_match_batch_aggregation(spark):
    telemetry_df, state_rows = make_five_day_telemetry(spark), []
    for day_number in range(1, 6):
        daily_df = telemetry_df.filter(F.col("date") == day(day_number))
        merged_df = state.merge_day(
            make_df(spark, LABEL_COLUMNS, state_rows), daily_df, day_number == 5
        )
        state_rows = collect_rows(merged_df.drop("action"))
    assert {serial: label for serial, _, _, label in state_rows} == LABELS


def test_upsert_overwrites_with_nulls_but_keeps_absent_columns(spark):
    state_df = make_df(
        spark,
        [*LABEL_COLUMNS, "smart_5_raw", "smart_2_raw"],
        [("X", "HD1", 4, 9, 1, 7)],
    )
    daily_df = make_df(
        spark, [SERIAL, "failure", "smart_5_raw"], [("X", 0, None), ("Y", 0, 2)]
    )
    upserted_df = state.upsert_readings(state_df, daily_df).drop("action")
    expected = [("X", "HD1", 4, 9, None, 7), ("Y", None, None, None, 2, None)]
    assert_same_rows(collect_rows(upserted_df), expected)
    assert_same_rows(
        collect_rows(state.upsert_readings(upserted_df, daily_df).drop("action")),
        expected,
    )


def test_only_last_day_snapshot_includes_survivor_bonus(spark):
    survivor_df = labels.build_snapshots(
        make_five_day_telemetry(spark), interval=2
    ).filter(F.col(SERIAL) == "A")
    assert collect_as_dict(survivor_df, "as_of", LABEL) == {
        day(1): 1,
        day(3): 3,
        day(5): 2004,
    }


@pytest.mark.parametrize(
    ("fraction", "expected"),
    [
        (1.0, {"HD1": 2.5, "HD2": 1.5, "HD3": 2.5}),
        (0.9, {"HD1": 2.5, "HD2": 1.5, "HD3": 1.0}),
        (0.5, {"HD1": 2.0, "HD2": 1.0, "HD3": 1.0}),
        (0.2, {"HD2": 1.0}),
        (0.1, {}),
    ],
)
def test_trim_cutoff_is_fleet_wide_and_breaks_ties_by_model(spark, fraction, expected):
    spells_df = spells.find_closed_spells(
        spells.to_status_log(make_five_day_telemetry(spark))
    )
    assert (
        collect_as_dict(
            lifetimes.compute_trimmed_means(spells_df, fraction), "model", "mean_days"
        )
        == expected
    )


@settings(max_examples=8, deadline=None, database=None)
@given(REPORTS)
def test_labels_and_spells_match_reference_implementation(spark, reports):
    last_day = max(report[0] for report in reports)
    expected_labels = {}
    open_spell_starts = {}
    expected_spells = []
    for (date, serial), group in itertools.groupby(
        sorted(reports), lambda report: report[:2]
    ):
        flags = [(flag, model) for _, _, model, _, flag in group]
        if serial in expected_labels:
            expected_labels[serial] += (max(flags)[0] == 0) * (
                2000 if date == last_day else 1
            )
        elif date < last_day:
            expected_labels[serial] = 1
        failed_models = [model for flag, model in flags if flag == 1]
        if not failed_models:
            open_spell_starts.setdefault(serial, date)
        elif serial in open_spell_starts:
            expected_spells.append(
                (serial, max(failed_models), open_spell_starts.pop(serial), date)
            )

    telemetry_df = make_df(spark, BASE_COLUMNS, reports)
    assert (
        collect_as_dict(labels.compute_lifetime_labels(telemetry_df), SERIAL, LABEL)
        == expected_labels
    )
    assert_same_rows(
        collect_rows(spells.find_closed_spells(spells.to_status_log(telemetry_df))),
        expected_spells,
    )
