"""Tests for batch job outputs, recovery after interruption, and idempotent reruns."""

import json
from unittest import mock

import pytest
from pyspark.sql import functions as F

from spindlecast.jobs import (
    drive_state,
    ingestion,
    monitoring,
    preprocessing,
    statistics,
    training,
)
from spindlecast.operators import labels, spells
from spindlecast.schema import (
    LABEL,
    LABEL_COLUMNS,
    PREDICTION_LOG_COLUMNS,
    SERIAL,
    SPELL_COLUMNS,
    STATE_COLUMNS,
)
from spindlecast.sources import tables
from spindlecast.sources.daily_files import DailyFiles
from spindlecast.sources.tables import load
from tests.support import (
    HEADER,
    assert_same_rows,
    day,
    make_five_daily_files,
    make_five_day_telemetry,
    collect_as_dict,
    read_csv_parts,
    collect_rows,
    make_df,
    write_files,
)


@pytest.fixture
def parsed_days(monkeypatch):
    """Record which days each read parses, and interrupt the first read that includes day 4."""
    original_parse = DailyFiles._parsed
    reads = []
    pending_errors = [InterruptedError()]

    def record_and_parse(self, *args):
        reads.append([file_day.day.day for file_day in self.days])
        if 4 in reads[-1] and pending_errors:
            raise pending_errors.pop()
        return original_parse(self, *args)

    monkeypatch.setattr(DailyFiles, "_parsed", record_and_parse)
    return reads


def make_unreadable(path):
    """Write a mismatched .crc sidecar so that Hadoop reads of the file fail with a checksum error."""
    path.with_name(f".{path.name}.crc").write_bytes(
        b"crc\0" + (512).to_bytes(4) + bytes(64)
    )


def test_training_table_handles_schema_drift(spark, tmp_path):
    folder = write_files(
        tmp_path / "in",
        {
            "2023-01-01.csv": [
                f"{HEADER},smart_5_raw,smart_9_raw,smart_7_raw",
                "2023-01-01,X,HD1,4,0,1,10,7",
                "2023-01-01,Y,HD1,4,0,2,20,8",
            ],
            # The last line is a synthetic malformed record.
            "q/2023-01-02.csv": [
                f"{HEADER},smart_9_raw,smart_5_raw",
                ",X,HD9,4,0,11,",
                "?",
            ],
        },
    )
    preprocessing.build_training_table(spark, folder, str(tmp_path / "out"))
    output_rows = read_csv_parts(tmp_path / "out")
    assert list(output_rows[0]) == list(STATE_COLUMNS)
    checked_columns = [*LABEL_COLUMNS, "smart_5_raw", "smart_9_raw", "smart_7_raw"]
    assert sorted(
        ",".join(row[name] for name in checked_columns) for row in output_rows
    ) == [
        "X,HD1,4,2001,,11,7",
        "Y,HD1,4,1,2,20,8",
    ]
    rejects_df = preprocessing.open_rejects_log(
        spark, str(tmp_path / "out.work")
    ).read()
    assert collect_rows(rejects_df) == [("q/2023-01-02.csv", "wrong_field_count", "?")]


def test_preprocessing_resumes_after_interruption_and_detects_late_files(
    spark, tmp_path, parsed_days
):
    folder = write_files(tmp_path / "in", make_five_daily_files())

    def build_labels():
        training_df = preprocessing.build_training_table(
            spark, folder, str(tmp_path / "out"), interval=2
        )
        return collect_as_dict(training_df, SERIAL, LABEL)

    with pytest.raises(InterruptedError):
        build_labels()
    expected = collect_as_dict(
        labels.compute_lifetime_labels(make_five_day_telemetry(spark)), SERIAL, LABEL
    )
    assert build_labels() == expected
    assert parsed_days == [[1], [2, 3], [4, 5], [4, 5]]

    write_files(
        tmp_path / "in", {"late/2023-01-03.csv": [HEADER, "2023-01-03,G,HD3,4,0"]}
    )
    assert build_labels() == expected | {"G": 3}
    assert parsed_days[4:] == [[2, 3], [4, 5]]


@pytest.mark.parametrize("resumed", [False, True])
def test_preprocessing_opens_each_file_once(spark, tmp_path, monkeypatch, resumed):
    folder = write_files(tmp_path / "in", make_five_daily_files())
    output_path = str(tmp_path / "out")
    original_parse = DailyFiles._parsed

    def corrupt_checksums_and_parse(self, *args):
        for file_day in self.days:
            make_unreadable(tmp_path / "in" / f"{file_day.day}.csv")
        return original_parse(self, *args)

    monkeypatch.setattr(DailyFiles, "_parsed", corrupt_checksums_and_parse)
    if resumed:
        training_df = preprocessing.resume_from_files(spark, folder, None, output_path)
    else:
        training_df = preprocessing.build_training_table(spark, folder, output_path)
    expected_df = labels.training_table(make_five_day_telemetry(spark))
    assert_same_rows(
        collect_rows(training_df.select(expected_df.columns)), collect_rows(expected_df)
    )
    assert (
        "subquery" not in training_df._jdf.queryExecution().optimizedPlan().toString()
    )


@pytest.mark.parametrize("interval", [1, 90])
def test_preprocessing_handles_schema_drift_between_checkpoints(
    spark, tmp_path, interval
):
    # Synthetic files with duplicate and missing serials. The last day has no valid row.
    files = {
        "2023-01-01.csv": [
            "serial_number,failure,smart_5_raw",
            "a,0,1",
            "a,0,2",
            "b,0,3",
            ",0,4",
        ],
        "2023-01-02.csv": ["serial_number,failure,smart_7_raw", "a,0,5", "b,0,6"],
        "x/2023-01-02.csv": ["serial_number,failure,smart_5_raw", "a,0,"],
        "2023-01-03.csv": ["serial_number,failure,smart_9_raw", ",0,7"],
    }
    folder = write_files(tmp_path / "in", files)
    output_path = str(tmp_path / "out")
    training_df = preprocessing.build_training_table(
        spark, folder, output_path, interval=interval
    )
    assert_same_rows(
        collect_rows(
            training_df.select(
                SERIAL, LABEL, "smart_5_raw", "smart_7_raw", "smart_9_raw"
            )
        ),
        [("a", 2001, None, None, None), ("b", 2001, 3, 6, None)],
    )


def test_compaction_writes_rows_exactly_once_and_overwrites_stale_output(
    spark, tmp_path, parsed_days
):
    output_path = str(tmp_path / "out")
    old_folder = write_files(
        tmp_path / "older", {"2020-01-09.csv": [HEADER, "2020-01-09,Z,HD0,4,0"]}
    )
    assert ingestion.compact_daily_files(spark, old_folder, output_path).count() == 1

    folder = write_files(tmp_path / "in", make_five_daily_files())
    with pytest.raises(InterruptedError):
        ingestion.compact_daily_files(spark, folder, output_path, days_per_batch=2)
    for _ in range(2):
        compacted_df = ingestion.compact_daily_files(
            spark, folder, output_path, days_per_batch=2
        )
        assert_same_rows(
            collect_rows(compacted_df.drop("file_day")),
            collect_rows(make_five_day_telemetry(spark)),
        )
    assert parsed_days == [[9], [1, 2], [3, 4], [3, 4], [5]]


def test_incremental_run_does_not_reopen_processed_files(spark, tmp_path):
    *old_files, new_file = make_five_daily_files().items()
    folder = write_files(tmp_path / "in", dict(old_files))
    table_path = str(tmp_path / "table")
    compacted_path = str(tmp_path / "compacted")
    preprocessing.build_training_table(spark, folder, table_path)
    ingestion.compact_daily_files(spark, folder, compacted_path)
    for name, _ in old_files:
        make_unreadable(tmp_path / "in" / name)
    with pytest.raises(Exception, match="Checksum"):
        DailyFiles(spark, folder).rows()
    write_files(tmp_path / "in", dict([new_file]))

    resumed_df = preprocessing.resume_from_files(
        spark, folder, table_path, str(tmp_path / "resumed")
    )
    for training_df in (
        resumed_df,
        preprocessing.build_training_table(spark, folder, table_path),
    ):
        assert_same_rows(
            collect_rows(training_df),
            collect_rows(labels.training_table(make_five_day_telemetry(spark))),
        )
    compacted_df = ingestion.compact_daily_files(spark, folder, compacted_path)
    assert_same_rows(
        collect_rows(compacted_df.drop("file_day")),
        collect_rows(make_five_day_telemetry(spark)),
    )


def test_compaction_handles_late_and_emptied_files(spark, tmp_path):
    def compact(files):
        folder = write_files(tmp_path / "in", files)
        compacted_df = ingestion.compact_daily_files(
            spark, folder, str(tmp_path / "out")
        )
        return sorted(row.serial_number for row in compacted_df.collect())

    header = "serial_number,failure"
    assert compact(
        {"2023-01-01.csv": [header, "a,0"], "2023-01-02.csv": [header, "b,0"]}
    )
    assert compact({"late/2023-01-01.csv": [header, "c,0"]}) == ["a", "b", "c"]
    assert compact({"2023-01-02.csv": [header]}) == ["a", "c"]


def test_resume_by_quarter_updates_saved_table(spark, tmp_path):
    saved_lines = [
        "serial_number,model,capacity_bytes,hard_live_cost,smart_5_raw,smart_7_raw"
    ]
    saved_lines += [
        "running,HD1,4,2010,1,2",
        "gone,HD1,4,2005,3,4",
        "unlabelled,,,,5,6",
    ]
    write_files(tmp_path, {"saved.csv": saved_lines})
    files = {
        "q1/2023-03-30.csv": [
            "serial_number,failure,model",
            "running,0,HD9",
            "new,1,HD2",
        ],
        "q1/2023-03-31.csv": [
            "serial_number,failure,smart_5_raw",
            "running,0,",
            "last,0,7",
        ],
        "q2/2023-04-01.csv": [
            "serial_number,failure,smart_9_raw",
            "last,0,8",
            "unlabelled,0,9",
        ],
        "q2/2023-04-02.csv": ["failure,serial_number", "0,running", "0,new"],
    }
    folder = write_files(tmp_path / "in", files)
    preprocessing.resume_by_quarter(
        spark, folder, f"{tmp_path}/saved.csv", str(tmp_path)
    )
    write_files(tmp_path / "in", {"late/2023-03-29.csv": [HEADER, ",late,HD1,4,0"]})
    latest_path = f"{tmp_path}/through-2023-04-02"
    preprocessing.resume_from_files(spark, folder, latest_path, f"{tmp_path}/again")

    checked_columns = [*LABEL_COLUMNS, "smart_5_raw", "smart_7_raw", "smart_9_raw"]
    for output_rows in (
        read_csv_parts(latest_path),
        read_csv_parts(tmp_path / "again"),
    ):
        assert list(output_rows[0]) == list(STATE_COLUMNS)
        assert sorted(
            ",".join(row[name] for name in checked_columns) for row in output_rows
        ) == [
            "gone,HD1,4,6,3,4,",
            "last,,,1,,,8",
            "new,HD2,,2001,,,",
            "running,HD1,4,2013,,2,",
            "unlabelled,,,,5,6,9",
        ]
    rejects_df = preprocessing.open_rejects_log(spark, f"{tmp_path}/again.work").read()
    assert collect_rows(rejects_df) == [
        ("late/2023-03-29.csv", "day_already_closed", None)
    ]
    with pytest.raises(ValueError, match="another path"):
        preprocessing.resume_from_files(spark, folder, latest_path, f"{latest_path}/")


@pytest.fixture
def odd_quarters(tmp_path):
    """Write a synthetic table and three quarters of files with blank, null and duplicate serials."""
    saved_lines = [
        "serial_number,model,capacity_bytes,hard_live_cost,smart_5_normalized,smart_7_raw"
    ]
    saved_lines += [
        '"",HD1,4,9,1,',
        ",HD1,4,9,1,",
        'a,"",4,2010,NaN,7',
        "b,HD1,,3,,",
        "b,HD2,4,,2,",
    ]
    write_files(tmp_path, {"saved.csv": saved_lines})
    files = {
        "2023-03-30.csv": [
            "serial_number,failure,smart_7_raw",
            "a,0,",
            "a,0,",
            ",0,1",
            "c,1,n/a",
        ],
        "2023-03-31.csv": ["serial_number,failure,smart_8_raw", "a,0,8", "d,0,9", "b"],
        "2023-04-01.csv": ["serial_number,failure", ",0"],
        "2023-07-01.csv": ["serial_number,failure,model", 'e,0,"x,""y"""', "b,,"],
        "2023-07-02.csv": ["serial_number,failure", "a,0", "serial_number,failure", ""],
    }
    return write_files(tmp_path / "in", files), f"{tmp_path}/saved.csv"


def test_resume_by_quarter_parses_saved_table_once(spark, tmp_path, odd_quarters):
    folder, saved_path = odd_quarters
    with mock.patch.object(tables, "_csv_text", wraps=tables._csv_text) as parse_spy:
        preprocessing.resume_by_quarter(spark, folder, saved_path, str(tmp_path))
    assert [call.args[1] for call in parse_spy.call_args_list] == [saved_path]


def test_resume_by_quarter_matches_separate_runs(spark, tmp_path, odd_quarters):
    def read_sorted_rows(path):
        return sorted(tuple(row.values()) for row in read_csv_parts(path))

    folder, saved_path = odd_quarters
    final_df = preprocessing.resume_by_quarter(spark, folder, saved_path, str(tmp_path))
    assert collect_as_dict(final_df, SERIAL, LABEL) == {
        "a": 2013,
        "b": 3,
        "c": 1,
        "e": 1,
    }
    for end_date in (day(90), day(91), day(183)):
        output_path = f"{tmp_path}/separate-{end_date}"
        preprocessing.resume_from_files(
            spark, folder, saved_path, output_path, end_date
        )
        assert read_sorted_rows(tmp_path / f"through-{end_date}") == read_sorted_rows(
            output_path
        )
        saved_path = output_path


def test_late_rows_for_processed_day_are_quarantined_once(spark, tmp_path):
    telemetry_df = make_five_day_telemetry(spark)
    state_path = str(tmp_path)
    drive_state.resume_training_table(
        telemetry_df.filter("serial_number != 'C'"), state_path
    )
    for _ in range(2):
        drive_state.resume_training_table(
            telemetry_df.filter("serial_number = 'C'"), state_path
        )
    late_df = drive_state.open_late_rows_table(spark, state_path).read()
    assert collect_rows(late_df.select(SERIAL, "date", "reason")) == [
        ("C", day(1), "day_already_held")
    ]


def test_resume_quarantines_corrections_but_ignores_schema_only_changes(
    spark, tmp_path
):
    telemetry_df = make_five_day_telemetry(spark).withColumn("smart_7_raw", F.lit(1))
    state_path = str(tmp_path)
    drive_state.resume_training_table(telemetry_df, state_path)
    drive_state.resume_training_table(
        telemetry_df.selectExpr(
            "bigint(NULL) AS smart_8_raw", *reversed(telemetry_df.columns)
        ),
        state_path,
    )
    assert not drive_state.open_late_rows_table(spark, state_path).exists()

    corrected_col = F.when(F.col("date") == day(2), 9).otherwise(1)
    drive_state.resume_training_table(
        telemetry_df.withColumn("smart_7_raw", corrected_col), state_path
    )
    late_df = drive_state.open_late_rows_table(spark, state_path).read()
    assert set(collect_rows(late_df.select("date", "smart_7_raw"))) == {(day(2), 9)}


def test_statistics_rerun_does_not_duplicate_spells(spark, tmp_path):
    folder = write_files(tmp_path / "in", make_five_daily_files())
    spells_path = str(tmp_path / "spells")
    for _ in range(2):
        means_df = statistics.compute_failure_statistics(
            spark, folder, spells_path, fraction=0.5
        )
        assert collect_as_dict(means_df, "model", "mean_days") == {
            "HD1": 2.0,
            "HD2": 1.0,
            "HD3": 1.0,
        }
    assert statistics.spell_table(spark, spells_path).read().count() == 6


def test_repair_spells_matches_full_recompute(spark, odd_fleet, tmp_path):
    telemetry_df = load(spark, odd_fleet, "drive_days")
    spell_table = statistics.spell_table(spark, str(tmp_path))
    spell_table.append(
        spells.find_closed_spells(
            spells.to_status_log(telemetry_df.filter("date = file_date"))
        )
    )
    changes_df = statistics.repair_spells(telemetry_df, str(tmp_path))
    assert {row.change for row in changes_df.collect()} == {
        "insert",
        "update",
        "delete",
    }
    assert_same_rows(
        collect_rows(spell_table.read()),
        collect_rows(spells.find_closed_spells(spells.to_status_log(telemetry_df))),
    )
    assert statistics.repair_spells(telemetry_df, str(tmp_path)).isEmpty()


def test_resume_is_idempotent_and_rejects_out_of_order_days(spark, tmp_path):
    telemetry_df = make_five_day_telemetry(spark)
    state_path = str(tmp_path)
    without_day_2_df = telemetry_df.filter(F.col("date") != day(2))
    expected = collect_as_dict(
        labels.compute_lifetime_labels(without_day_2_df), SERIAL, LABEL
    )
    drive_state.resume_training_table(
        without_day_2_df.filter(F.col("date") <= day(3)), state_path
    )
    for _ in range(2):
        updated_df = drive_state.resume_training_table(without_day_2_df, state_path)
        assert updated_df.columns == list(STATE_COLUMNS)
        assert collect_as_dict(updated_df, SERIAL, LABEL) == expected
    with pytest.raises(ValueError, match="cannot take 2023-01-02"):
        drive_state.resume_training_table(telemetry_df, state_path)


def test_summaries_handle_out_of_order_and_duplicate_batches(spark, tmp_path):
    telemetry_df = make_five_day_telemetry(spark)
    for day_number in (5, 2, 2, 4, 1, 3, 5):
        summaries = drive_state.DriveSummaries(spark, str(tmp_path), ["smart_9_raw"])
        summaries.add(telemetry_df.filter(F.col("date") == day(day_number)))
    assert_same_rows(
        collect_rows(summaries.training_table()),
        collect_rows(labels.training_table(telemetry_df)),
    )


def test_snapshot_partition_can_be_read_independently(spark, tmp_path):
    drive_state.write_snapshots(
        make_five_day_telemetry(spark), str(tmp_path), interval=2
    )
    snapshot_df = spark.read.parquet(str(tmp_path / "as_of=2023-01-03"))
    assert collect_as_dict(snapshot_df, SERIAL, "smart_9_raw")["G"] == 2


def test_union_of_clean_and_quarantine_tables_equals_input(spark, odd_fleet, tmp_path):
    telemetry_df = load(spark, odd_fleet, "drive_days")
    ingestion.quarantine_telemetry(telemetry_df, str(tmp_path))
    clean_df, quarantine_df = (
        spark.read.parquet(f"{tmp_path}/table={n}") for n in ("clean", "quarantine")
    )
    assert clean_df.count() == clean_df.select(SERIAL, "date").distinct().count()
    assert quarantine_df.filter("verdict = 'valid'").isEmpty()
    assert_same_rows(
        collect_rows(clean_df.union(quarantine_df).select(telemetry_df.columns)),
        collect_rows(telemetry_df),
    )
    with pytest.raises(ValueError, match="failure"):
        ingestion.quarantine_telemetry(telemetry_df.drop("failure"), str(tmp_path))


def test_pruning_drops_exactly_half_null_columns_but_keeps_label(spark, tmp_path):
    rows = [
        ("a", "", None, 5),
        ("b", "", None, None),
        ("c", "", 4, None),
        ("d", None, 4, None),
    ]
    pruned_df = training.write_pruned(
        make_df(spark, LABEL_COLUMNS, rows), str(tmp_path)
    )
    assert collect_rows(pruned_df) == [("", 5)]
    assert json.loads((tmp_path / training.SELECTED_COLUMNS_FILE).read_text()) == [
        "model",
        LABEL,
    ]


def test_train_and_test_splits_preserve_schema_and_rows(spark, odd_fleet, tmp_path):
    state_df = load(spark, odd_fleet, "drive_state")
    training.write_split(state_df, str(tmp_path))
    train_df, test_df = (
        spark.read.parquet(f"{tmp_path}/split={split}") for split in ("train", "test")
    )
    assert train_df.dtypes == test_df.dtypes == state_df.dtypes
    assert_same_rows(collect_rows(train_df.union(test_df)), collect_rows(state_df))


def test_record_accuracy_upserts_reevaluated_run(spark, tmp_path):
    def record_run(scored_on, failures):
        log_df = make_df(
            spark, PREDICTION_LOG_COLUMNS, [("p", scored_on, "s", "m", 4, 10.0)]
        )
        return monitoring.record_accuracy(
            log_df, make_df(spark, SPELL_COLUMNS, failures), str(tmp_path)
        )

    record_run(day(1), [])
    record_run(day(2), [])
    history_df = record_run(day(1), [("s", "m", day(1), day(8))])
    assert sorted(
        collect_rows(history_df.select("scored_on", "mae", "previous_mae"))
    ) == [
        (day(1), 3.0, None),
        (day(2), None, 3.0),
    ]
