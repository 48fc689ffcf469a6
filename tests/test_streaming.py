"""Verify that streaming jobs match batch results when a micro-batch fails midway and is retried."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from spindlecast.jobs.drive_state import DriveSummaries
from spindlecast.jobs.statistics import repair_spells
from spindlecast.ml.model import LifetimeModel
from spindlecast.operators.labels import training_table
from spindlecast.operators.spells import find_closed_spells, to_status_log
from spindlecast.plans import drive_state, streams
from spindlecast.schema import PREDICTION, SERIAL
from spindlecast.sources.commit_table import CommitTable
from spindlecast.sources.tables import load
from spindlecast.streaming.backfill import backfill
from spindlecast.streaming.batches import read_parquet_stream
from spindlecast.streaming.ingestion import (
    INGESTED_COLUMNS,
    FileIngestion,
    ObservationCounts,
)
from spindlecast.streaming.predictions import ForecastStream, ScoringStream
from spindlecast.streaming.telemetry import (
    DailyCountStream,
    DriveStateStream,
    SpellStream,
)
from tests.support import (
    HISTORIES,
    assert_same_rows,
    day,
    make_five_daily_files,
    make_five_day_telemetry,
    collect_as_dict,
    collect_rows,
    sql,
    make_df,
    write_files,
)


@pytest.fixture
def restarting(monkeypatch):
    """Inject a failure after the first commit of a job's second micro-batch, then restart it."""
    original_commit = CommitTable._commit
    pending_errors = [InterruptedError()]

    def commit_then_fail_once(self, retained, rows, batch, note):
        original_commit(self, retained, rows, batch, note)
        if batch.number == 1 and pending_errors:
            raise pending_errors.pop()

    def with_restart(start_query):
        def start_with_retry(*args):
            query = start_query(*args)
            try:
                query.awaitTermination()
            except StreamingQueryException:
                return start_query(*args)
            return query

        return start_with_retry

    monkeypatch.setattr(CommitTable, "_commit", commit_then_fail_once)
    yield with_restart
    assert not pending_errors


def test_drive_state_stream_matches_batch(spark, odd_fleet, tmp_path, restarting):
    job = DriveStateStream(spark, str(tmp_path))
    backfill(
        load(spark, odd_fleet, "drive_days"), "file_date", restarting(job.start), 6
    )
    expected = sql(odd_fleet, drive_state.TRAINING_TABLE_SQL).fetchall()
    assert_same_rows(collect_rows(job.training_table()), expected)


def test_spell_stream_matches_batch(spark, odd_fleet, tmp_path, restarting):
    job = SpellStream(spark, str(tmp_path))
    telemetry = load(spark, odd_fleet, "drive_days")
    backfill(telemetry, "file_date", restarting(job.start), 5)
    expected = sql(odd_fleet, streams.ON_TIME_SPELLS_SQL).fetchall()
    assert_same_rows(collect_rows(job.spells()), [row[:-1] for row in expected])
    on_time_count = telemetry.where(
        "serial_number IS NOT NULL AND date = file_date"
    ).count()
    assert job.set_aside().count() == telemetry.count() - on_time_count


def test_redelivered_days_do_not_duplicate_spells(spark, tmp_path):
    original_df = make_five_day_telemetry(spark).withColumns(
        {"file_date": F.col("date"), "file_day": F.lit(day(5))}
    )
    duplicated_df = original_df.union(original_df.withColumn("file_day", F.lit(day(6))))
    job = SpellStream(spark, str(tmp_path))
    backfill(duplicated_df, "file_day", job.start)
    assert_same_rows(
        collect_rows(job.spells()),
        collect_rows(find_closed_spells(to_status_log(original_df))),
    )


def deliver_days(job, landing_dir, telemetry, first_day, last_day):
    batch_df = telemetry.where(F.col("date").between(day(first_day), day(last_day)))
    batch_df.write.mode("append").parquet(str(landing_dir))
    job.start(
        read_parquet_stream(batch_df.sparkSession, str(landing_dir), batch_df.columns)
    ).awaitTermination()


@pytest.mark.parametrize("repaired_through", [2, 3])
def test_spell_stream_resumes_after_repair(spark, tmp_path, repaired_through):
    telemetry = make_five_day_telemetry(spark).withColumn("file_date", F.col("date"))
    job = SpellStream(spark, str(tmp_path / "out"))
    deliver_days(job, tmp_path / "in", telemetry, 1, 2)
    repair_spells(
        telemetry.where(F.col("date") <= day(repaired_through)),
        f"{tmp_path}/out/spells",
    )
    deliver_days(job, tmp_path / "in", telemetry, 3, 5)
    assert_same_rows(
        collect_rows(job.spells()),
        collect_rows(find_closed_spells(to_status_log(telemetry))),
    )


def test_drive_state_stream_resumes_from_seeded_state(spark, tmp_path):
    telemetry = make_five_day_telemetry(spark)
    reading_columns = ["smart_9_raw"]
    seed_df = telemetry.where(F.col("date") <= day(2))
    DriveSummaries(spark, f"{tmp_path}/out/summaries", reading_columns).add(seed_df)
    job = DriveStateStream(spark, str(tmp_path / "out"), reading_columns)
    deliver_days(job, tmp_path / "in", telemetry, 3, 5)
    assert_same_rows(
        collect_rows(job.training_table()), collect_rows(training_table(telemetry))
    )


def test_daily_count_stream_matches_batch(spark, odd_fleet, tmp_path, restarting):
    job = DailyCountStream(spark, str(tmp_path))
    telemetry = load(spark, odd_fleet, "drive_days")
    backfill(telemetry, "file_date", restarting(job.start), 6)
    expected = sql(odd_fleet, streams.DAILY_FAILURE_COUNTS_SQL).fetchall()
    assert_same_rows(collect_rows(job.counts()), expected)
    on_time_filter = (
        "serial_number IS NOT NULL AND datediff(file_date, date) BETWEEN 0 AND 7"
    )
    assert (
        job.set_aside().count()
        == telemetry.count() - telemetry.where(on_time_filter).count()
    )


def test_daily_counts_deduplicate_drives_across_batches(spark, tmp_path):
    reports = [("a", 0, day(1)), ("a", 1, day(8)), ("b", 0, day(8)), ("c", 0, day(9))]
    telemetry = make_df(spark, [SERIAL, "failure", "file_date"], reports).withColumns(
        {"date": F.lit(day(1)), "model": F.lit("HD1")}
    )
    job = DailyCountStream(spark, str(tmp_path))
    backfill(telemetry, "file_date", job.start, 3)
    assert collect_rows(job.counts()) == [(day(1), "HD1", 2, 1)]


def test_forecast_stream_matches_batch(spark, odd_fleet, tmp_path, restarting):
    job = ForecastStream(spark, str(tmp_path))
    backfill(
        load(spark, odd_fleet, "prediction_log"), "scored_on", restarting(job.start), 4
    )
    expected = sql(odd_fleet, streams.STANDING_FORECAST_SQL).fetchall()
    assert_same_rows(collect_rows(job.forecast()), expected)


def test_scoring_stream_matches_batch(spark, fleet, odd_fleet, tmp_path, restarting):
    model = LifetimeModel.fit(
        load(spark, fleet, "drive_state"), ["smart_9_raw", "smart_197_raw"]
    )
    model.save(spark, str(tmp_path / "model"))
    telemetry = load(spark, odd_fleet, "drive_days")
    job = ScoringStream(spark, str(tmp_path / "model"), str(tmp_path))
    backfill(telemetry, "file_date", restarting(job.start), 5)

    scored_pdf = model.predict(telemetry).dropna(subset=[SERIAL, "date"]).toPandas()
    expected = []
    for serial, rows in scored_pdf.groupby(SERIAL):
        predictions = rows[PREDICTION]
        last_date = rows.date.max()
        alert_date = min(rows.date[predictions <= 90], default=None)
        expected.append(
            (
                serial,
                len(rows),
                last_date,
                predictions[rows.date == last_date].min(),
                predictions.min(),
                alert_date,
            )
        )
    assert any(row[-1] for row in expected)
    assert_same_rows(collect_rows(job.scores()), expected)


def deliver_files(landing_dir, start_query):
    """Ingest the five daily files, latest first, and one invalid file across two runs."""
    files = sorted(make_five_daily_files().items(), reverse=True)
    for delivery in (
        files[:3],
        [*files[3:], ("x/2023-01-01.csv", ["serial_number", "A"])],
    ):
        start_query(write_files(landing_dir, dict(delivery)), 2).awaitTermination()


def test_file_ingestion(spark, tmp_path, restarting):
    job = FileIngestion(spark, str(tmp_path / "out"))
    expected_df = make_five_day_telemetry(spark)
    deliver_files(tmp_path / "in", restarting(job.start))
    assert job.rows().columns == list(INGESTED_COLUMNS)
    assert_same_rows(
        collect_rows(job.rows().select(expected_df.columns)), collect_rows(expected_df)
    )
    assert collect_rows(job.rejects()) == [
        ("x/2023-01-01.csv", "missing_columns", None)
    ]


def test_filter_on_unwritten_columns_skips_file_scan(spark, tmp_path):
    job = FileIngestion(spark, str(tmp_path / "out"))
    job.start(write_files(tmp_path / "in", make_five_daily_files())).awaitTermination()
    filtered_df = job.rows().where(
        "smart_7_raw IS NOT NULL OR smart_8_normalized IS NOT NULL"
    )
    assert "FileScan" not in filtered_df._jdf.queryExecution().executedPlan().toString()


def test_drifted_and_empty_batches_conform_to_declared_schema(spark, tmp_path):
    # Synthetic input: an invalid file, then duplicate and null serials under two different headers.
    deliveries = [
        ({"2023-01-01.csv": ["serial_number", "a"]}, []),
        (
            {
                "2023-01-02.csv": [
                    "serial_number,failure,smart_7_raw",
                    "a,0,7",
                    "a,0,7",
                    ",1,",
                ]
            },
            [("a", 7, None), ("a", 7, None), (None, None, None)],
        ),
        (
            {"2023-01-03.csv": ["smart_8_normalized,failure,serial_number", "8,0,a"]},
            [("a", None, 8.0)],
        ),
    ]
    job = FileIngestion(spark, str(tmp_path / "out"))
    expected = []
    expected_dtypes = make_df(spark, INGESTED_COLUMNS, []).dtypes
    assert job.rows().dtypes == expected_dtypes and job.rows().isEmpty()
    for files, new_rows in deliveries:
        job.start(write_files(tmp_path / "in", files)).awaitTermination()
        ingested_df = job.rows()
        expected = expected + new_rows
        assert ingested_df.dtypes == expected_dtypes
        actual_df = ingested_df.select(SERIAL, "smart_7_raw", "smart_8_normalized")
        assert_same_rows(collect_rows(actual_df), expected)


def test_observation_counts(spark, tmp_path, restarting):
    job = ObservationCounts(spark, str(tmp_path / "out"))
    deliver_files(tmp_path / "in", restarting(job.start))
    expected = {
        serial: 5 - history.count("-") for serial, (_, history) in HISTORIES.items()
    }
    assert collect_as_dict(job.counts(), SERIAL, "observations") == expected
    assert collect_rows(job.skipped_files()) == [
        ("x/2023-01-01.csv", "missing_columns")
    ]


@pytest.mark.parametrize(
    ("job", "log"),
    [
        (FileIngestion, FileIngestion.rejects),
        (ObservationCounts, ObservationCounts.skipped_files),
    ],
)
def test_empty_and_hidden_files_are_rejected_once(spark, tmp_path, job, log):
    valid_lines = ["serial_number,failure", "A,0"]
    deliveries = [
        {"2023-01-01.csv": valid_lines, "2023-01-02.csv": []},
        {"_2023-01-03.csv": valid_lines},
        {},
    ]
    for files in deliveries:
        job_instance = job(spark, f"{tmp_path}/out")
        job_instance.start(write_files(tmp_path / "in", files)).awaitTermination()
    assert_same_rows(
        collect_rows(log(job_instance).select("file_path", "reason")),
        [("2023-01-02.csv", "no_content"), ("_2023-01-03.csv", "bad_name")],
    )
