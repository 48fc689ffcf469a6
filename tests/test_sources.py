import math
import os
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from spindlecast.jobs.ingestion import audit_folder
from spindlecast.operators.file_audit import audit_files
from spindlecast.schema import LABEL_COLUMNS, SERIAL, STATE_COLUMNS
from spindlecast.sources import daily_files, renaming, tables, workspace
from spindlecast.sources.commit_table import MAX_SMALL_PARTS, MicroBatch, CommitTable
from spindlecast.sources.daily_files import DailyFiles
from spindlecast.sources.filesystem import Location
from spindlecast.sources.line_archive import unpacked
from spindlecast.sources.workspace import session_settings
from tests.support import assert_same_rows, collect_rows, make_df, write_files

ARCHIVE_SCHEMA = "file_path string, line_no bigint, line_text string"


def test_every_line_is_parsed_or_rejected(spark, tmp_path):
    # Synthetic malformed files.
    folder = write_files(
        tmp_path,
        {
            "2023-01-01.csv": ["serial_number,failure", "a,0", "b", "", "c,0,0"],
            "x/2023-01-02.csv": ["serial_number", "a"],
            "x/copy.csv": ["serial_number,failure", "a,0"],
            "x/notes.txt": ["hello"],
        },
    )
    with DailyFiles(spark, folder).read() as parsed:
        assert [row.serial_number for row in parsed.rows.collect()] == ["a"]
        # Rows and rejects share one scan, so truncating the file now has no effect.
        (tmp_path / "2023-01-01.csv").write_text("")
        rejects = collect_rows(parsed.rejects)
    assert_same_rows(
        rejects,
        [
            *(
                ("2023-01-01.csv", "wrong_field_count", line)
                for line in ("b", "", "c,0,0")
            ),
            ("x/2023-01-02.csv", "missing_columns", None),
            ("x/copy.csv", "bad_name", None),
            ("x/notes.txt", "not_csv", None),
        ],
    )


def test_headers_rows_and_rejects_come_from_one_scan(spark, tmp_path):
    # Synthetic file with duplicate lines, missing serial numbers and malformed quoting.
    header = "serial_number,failure"
    malformed = ["", ",,", '"b,0', '"b,c"', '"b",0,0']
    well_formed = ["a,0", "a,0", ",1", ",", '"b,c",0', header]
    folder = write_files(
        tmp_path, {"2023-01-01.csv": [header, *well_formed, *malformed]}
    )
    with DailyFiles(spark, folder).read([SERIAL, "failure"]) as parsed:
        # Header detection has already scanned the file, so truncating it now has no effect.
        (tmp_path / "2023-01-01.csv").write_text("")
        assert_same_rows(
            collect_rows(parsed.rows.select(SERIAL, "failure")),
            [("a", 0), ("a", 0), (None, 1), (None, None), ("b,c", 0), (SERIAL, None)],
        )
        assert sorted(row.line_text for row in parsed.rejects.collect()) == sorted(
            malformed
        )


def test_byte_order_marks_and_windows_line_endings(spark, tmp_path):
    (tmp_path / "2023-01-01.csv").write_bytes(
        "\ufeffserial_number,failure\r\na,1\r\n".encode()
    )
    df = DailyFiles(spark, str(tmp_path)).rows([SERIAL, "failure"])
    assert collect_rows(df.select(SERIAL, "failure")) == [("a", 1)]


def test_results_are_independent_of_file_splits(spark, odd_fleet, monkeypatch):
    archive_df = tables.load(spark, odd_fleet, "csv_lines")

    def read_all(folder):
        return collect_rows(DailyFiles(spark, folder).rows()), collect_rows(
            daily_files.read_status_log(spark, folder)
        )

    with unpacked(archive_df) as folder:
        expected_rows, expected_status = read_all(folder)
    monkeypatch.setattr(daily_files, "MAX_BROADCAST_BYTES", 0)
    small_partition_conf = {"spark.sql.files.maxPartitionBytes": 400}
    with session_settings(spark, small_partition_conf), unpacked(
        archive_df, lines_per_part=12
    ) as folder:
        split_rows, split_status = read_all(folder)
    assert_same_rows(split_rows, expected_rows)
    assert_same_rows(split_status, expected_status)


def test_folder_audit_matches_archive_audit(spark, odd_fleet):
    archive_df = tables.load(spark, odd_fleet, "csv_lines")
    expected = collect_rows(audit_files(archive_df))
    small_partition_conf = {"spark.sql.files.maxPartitionBytes": 700}
    with unpacked(archive_df) as folder, session_settings(spark, small_partition_conf):
        assert_same_rows(
            collect_rows(audit_files(daily_files.read_lines(spark, folder))), expected
        )
    assert not Location(spark, folder).exists()


def test_hidden_csv_files_are_reported_as_skipped(spark, tmp_path):
    hidden_paths = ["_2023-01-02.csv", "a b/.old/.2023-01-03.csv"]
    paths = [*hidden_paths, "a b/2023-01-01.csv", "a b/_SUCCESS"]
    folder = write_files(
        tmp_path, dict.fromkeys(paths, ["serial_number,failure", "A,0"])
    )
    skipped_df = DailyFiles(spark, folder).skipped_files()
    assert_same_rows(
        collect_rows(skipped_df), [(path, "bad_name", None) for path in hidden_paths]
    )


def test_audit_matches_reader_for_empty_hidden_and_part_files(spark, tmp_path):
    valid_lines = ["serial_number,failure", "A,0"]
    reject_reasons = {
        "a b+%/2023-01-02.csv": "no_content",
        "_resent/2023-01-02.csv": "no_content",
        "copy.csv": "bad_name",
        "READY": "not_csv",
    }
    empty_files = dict.fromkeys(
        [*reject_reasons, "2023-01-01.csv/part-1", "2023-01-01.csv/_SUCCESS"], []
    )
    folder = write_files(
        tmp_path,
        empty_files | {"2023-01-01.csv/part-0": valid_lines, ".day.csv": valid_lines},
    )
    expected = [*reject_reasons.items(), (".day.csv", "bad_name")]

    with DailyFiles(spark, folder).read() as parsed:
        assert collect_rows(parsed.rows.select("file_path", SERIAL)) == [
            ("2023-01-01.csv", "A")
        ]
        assert_same_rows(
            collect_rows(parsed.rejects.select("file_path", "reason")), expected
        )
    statuses = collect_rows(audit_folder(spark, folder).select("file_path", "status"))
    assert_same_rows(statuses, [*expected, ("2023-01-01.csv/part-0", "ok")])


def test_executor_file_moves_match_driver_and_are_idempotent(
    spark, odd_fleet, monkeypatch
):
    archive_df = tables.load(spark, odd_fleet, "csv_lines")

    def read_unpacked_files():
        with unpacked(archive_df, lines_per_part=12) as folder:
            root = Path(Location(spark, folder).absolute_path())
            files = (
                path
                for path in root.rglob("*")
                if path.is_file() and path.suffix != ".crc"
            )
            return {path.relative_to(root): path.read_bytes() for path in files}

    expected = read_unpacked_files()
    move = renaming._move_on_executors
    monkeypatch.setattr(renaming, "FILES_PER_TASK", 10)
    monkeypatch.setattr(renaming, "_move_in_session", None)
    monkeypatch.setattr(
        renaming, "_move_on_executors", lambda *args: move(*args) or move(*args)
    )
    assert read_unpacked_files() == expected


def test_unpacking_rejects_path_traversal(spark):
    with pytest.raises(ValueError, match="leaves the folder"):
        with unpacked(
            make_df(spark, ARCHIVE_SCHEMA, [("../../2023-01-01.csv", 1, "x")])
        ):
            pass


def test_state_csv_round_trips_edge_cases_and_overwrites_old_state(spark, tmp_path):
    path = str(tmp_path / "state")
    columns = [*LABEL_COLUMNS, "smart_7_normalized"]
    edge_cases = [" 007 ", 'a,"b"', '"', "\\", "#1", "ЖД", "two\nlines", "null", "NaN"]
    rows = [(text, text, 2**63 - 1, -1, 0.1 + 0.2) for text in edge_cases]
    tables.save_state(make_df(spark, columns, [("old", None, None, None, None)]), path)
    tables.save_state(
        make_df(spark, columns, [*rows, ("", None, None, None, math.nan)]), path
    )
    loaded_df = tables.load_state(spark, path)
    assert loaded_df.columns == list(STATE_COLUMNS)
    assert_same_rows(collect_rows(loaded_df.select(columns)), [*rows, (None,) * 5])

    empty_df = tables.load_state(spark, str(tmp_path / "absent"))
    assert empty_df.isEmpty() and empty_df.dtypes == loaded_df.dtypes


def test_csv_input_is_typed_by_column_name(spark, tmp_path):
    lines = [
        ",rack.slot,smart_5_raw,serial_number,model",
        '0,01,3.0,007,""',
        "1,A2,n/a,,HD1",
    ]
    folder = write_files(tmp_path, {"day.csv": lines})
    df = tables.read_table(spark, f"{folder}/day.csv")
    assert collect_rows(df) == [
        ("0", "01", 3, "007", ""),
        ("1", "A2", None, None, "HD1"),
    ]
    assert collect_rows(tables.infer_numbers(df))[0] == (0.0, "01", 3, "007", "")


def test_write_csv_does_not_overwrite_unrelated_files(spark, tmp_path):
    tables.write_csv(spark.range(1), f"{tmp_path}/once_ours")
    unrelated_paths = [
        "notes.txt",
        "table/part-00000.csv",
        "tree/site=1/a.csv",
        "once_ours/notes.txt",
    ]
    write_files(tmp_path, dict.fromkeys(unrelated_paths, ["keep me"]))
    for path in unrelated_paths:
        with pytest.raises(FileExistsError):
            tables.write_csv(spark.range(1), f"{tmp_path}/{path.split('/')[0]}")
        assert (tmp_path / path).read_text() == "keep me\n"


def test_commits_are_atomic_and_idempotent(spark, tmp_path):
    table = CommitTable(spark, str(tmp_path), "id bigint")
    assert table.read().isEmpty()
    table.append(spark.range(2), MicroBatch("feed", 0))
    table.append(spark.range(5), MicroBatch("feed", 0))
    with pytest.raises(PySparkException):
        table.replace(spark.range(9).filter(F.assert_true(F.col("id") < 8).isNull()))
    table.append(spark.range(2, 3))
    assert sorted(collect_rows(table.read())) == [(0,), (1,), (2,)]
    assert table.read(list(table.history())[-1]).count() == 2


def test_fold_preserves_total_and_expires_only_its_own_versions(spark, tmp_path):
    def sum_ids(df):
        return df.agg(F.sum("id").alias("id"))

    CommitTable(spark, str(tmp_path)).append(spark.range(100, 101))
    table = CommitTable(spark, str(tmp_path), keep_versions=1)
    for _ in range(4):
        table.fold(spark.range(1, 2), sum_ids, max_parts=2)
    assert collect_rows(table.read()) == [(104,)]
    assert [
        int(name[:10]) for name in sorted(os.listdir(tmp_path)) if name != "_commits"
    ] == [0, 4]
    assert table.unused_folders(1) == [str(min(tmp_path.iterdir()))]


def test_micro_batches_are_deduplicated_per_stream_across_overwrites(spark, tmp_path):
    table = CommitTable(spark, str(tmp_path), "id bigint")
    table.replace(spark.range(1))
    for row_id, batch in enumerate(
        [("a", 0), ("b", 0), ("a", 0), ("a", 1), ("b", 0)], 1
    ):
        table.append(spark.range(row_id, row_id + 1), MicroBatch(*batch))
        table.replace(table.read())
    assert sorted(collect_rows(table.read())) == [(0,), (1,), (2,), (4,)]


def test_repeated_appends_compact_small_parts(spark, tmp_path):
    for version in range(20):
        table = CommitTable(spark, str(tmp_path))
        table.append(spark.range(version, version + 1, numPartitions=1))
        assert (
            table.latest().number == version
            and len(table.latest().parts) <= MAX_SMALL_PARTS
        )
    assert sorted(collect_rows(table.read())) == [(version,) for version in range(20)]


def test_run_folder_is_created_under_configured_checkpoint_dir(spark, tmp_path):
    session = SimpleNamespace(
        conf={"spark.checkpoint.dir": str(tmp_path)}, sparkContext=spark.sparkContext
    )
    assert Path(workspace.new_run_folder(session, "job")).parent == tmp_path


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.configure_shared_folder(
            SimpleNamespace(conf={}, sparkContext=context)
        )
