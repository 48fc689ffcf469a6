"""CLI for the jobs. The master, memory and shared directory come from the Spark configuration."""

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from spindlecast.functions.draws import SEED
from spindlecast.functions.horizons import ENGLISH_LABELS, RUSSIAN_LABELS
from spindlecast.jobs import forecasting, ingestion, preprocessing, statistics, training
from spindlecast.ml.ensembles import Layout
from spindlecast.operators.forecast import FORECAST_ORDER
from spindlecast.operators.lifetimes import RETAINED_FRACTION
from spindlecast.operators.profiling import NULL_THRESHOLD
from spindlecast.schema import FORECAST_COLUMNS
from spindlecast.sources.tables import claim_output_path, read_table, write_csv
from spindlecast.sources.workspace import checkpointed, new_run_folder
from spindlecast.streaming.batches import FILES_PER_BATCH
from spindlecast.streaming.ingestion import FileIngestion

_LABELS = {"ru": RUSSIAN_LABELS, "en": ENGLISH_LABELS}
_SHOWN_ROWS = 200

Command = Callable[[SparkSession, argparse.Namespace], DataFrame | None]


def _run_audit(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """List the files of a folder tree that are unusable or have malformed lines."""
    audit_df = ingestion.audit_folder(spark, args.folder)
    return audit_df.filter("status != 'ok' OR malformed_lines > 0").orderBy("file_path")


def _run_compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rewrite a tree of daily CSV files as one Parquet dataset."""
    ingestion.compact_daily_files(spark, args.folder, args.output)


def _run_ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append newly arrived daily files to a typed table."""
    job = FileIngestion(spark, args.output)
    job.start(args.folder, args.files_per_batch, args.every).awaitTermination()


def _run_validate(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Split telemetry into a clean table and a quarantine table."""
    validated_df = ingestion.quarantine_telemetry(
        read_table(spark, args.telemetry), args.output
    )
    return validated_df.groupBy("verdict").count().orderBy("verdict")


def _run_preprocess(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build the CSV training table from a tree of daily files."""
    preprocessing.build_training_table(spark, args.folder, args.output)


def _run_resume(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add new daily files to a saved training table, without the telemetry behind it."""
    preprocessing.resume_from_files(spark, args.folder, args.saved, args.output)


def _run_statistics(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Store the failure spells of a tree of daily files, and show each model's trimmed mean."""
    means_df = statistics.compute_failure_statistics(
        spark, args.folder, args.spell_table, args.fraction
    )
    return means_df.orderBy("model")


def _run_fit(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Save the best of several regressors, and show the leaderboard."""
    return training.fit(
        spark, args.training, args.model, args.time_limit, args.null_threshold
    )


def _run_fit_ensemble(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Save the best blend of bagged and stacked regressors, and show the leaderboard."""
    return training.fit_ensemble(
        spark, args.training, args.model, args.time_limit, args.null_threshold
    ).leaderboard


def _run_fit_history(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Save a model of history features and sampled negatives; show its cross-validated error."""
    settings = args.min_days, args.rate, args.folds, args.seed
    telemetry_df = read_table(spark, args.telemetry)
    return training.fit_on_histories(telemetry_df, args.model, *settings).report


def _run_risk(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write each working drive's daily chance of failing within a month; show the test error."""
    return training.fit_failure_risk(
        read_table(spark, args.telemetry), args.output
    ).report


def _run_search(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Search many settings, and save the best blend."""
    return training.search_hyperparameters(
        spark, args.training, args.model, args.time_limit
    )


def _run_evaluate(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Train on 80% of the drives, and show each candidate's error on the rest."""
    return training.evaluate_candidates(spark, args.training, args.model).report


def _run_boost(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Save boosted trees with early stopping, and show how the test error fell."""
    return training.fit_boosted_trees(spark, args.training, args.model).report


def _run_retrain(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Add new telemetry to a training table, train again, and show the log of updates."""
    training.retrain(read_table(spark, args.telemetry), args.training, args.output)
    return training.open_update_log(spark, args.output).read().orderBy("updated_at")


def _run_predict(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Score one day with a saved model, and write the predictions and the forecast."""
    labels = _LABELS[args.labels]
    return _format_forecast(
        forecasting.predict(spark, args.day, args.model, args.output, labels)
    )


def _run_fit_predict(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Train, score one day and forecast in one run."""
    settings = (
        args.time_limit,
        _LABELS[args.labels],
        args.model,
        args.null_threshold,
        args.ensemble,
    )
    return _format_forecast(
        forecasting.fit_predict(spark, args.training, args.day, args.output, *settings)
    )


def _run_ensemble(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Fit a bagged and stacked ensemble, and fill in a submission template."""
    layout = Layout(args.folds, args.repeats, args.levels)
    paths = args.training, args.day, args.template, args.output
    return forecasting.submit_ensemble(
        spark,
        *paths,
        layout,
        args.time_limit,
        settings_per_family=args.settings_per_family,
    ).leaderboard


def _format_forecast(result: forecasting.Forecast) -> DataFrame:
    return result.demand.orderBy(*FORECAST_ORDER).select(*FORECAST_COLUMNS)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="spindlecast",
        description="Disk-fleet reliability jobs. Input tables are CSV, or Parquet if so named.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Command, *path_args: str, **defaults: float
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__.replace("%", "%%"), description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument(
            "--report", help="CSV folder for the whole report [a shared one]"
        )
        for path_arg in path_args:
            subparser.add_argument(path_arg)
        for option, default in defaults.items():
            flag = "--" + option.replace("_", "-")
            subparser.add_argument(
                flag, type=type(default), default=default, help=f"[{default}]"
            )
        return subparser

    add_command("audit", _run_audit, "folder")
    add_command("compact", _run_compact, "folder", "output")
    ingest_parser = add_command(
        "ingest", _run_ingest, "folder", "output", files_per_batch=FILES_PER_BATCH
    )
    ingest_parser.add_argument(
        "--every", help="keep polling at this interval, such as '10 minutes'"
    )
    add_command("validate", _run_validate, "telemetry", "output")
    add_command("preprocess", _run_preprocess, "folder", "output")
    add_command("resume", _run_resume, "folder", "saved", "output")
    add_command(
        "statistics",
        _run_statistics,
        "folder",
        "spell_table",
        fraction=RETAINED_FRACTION,
    )
    for name, handler in (("fit", _run_fit), ("fit-ensemble", _run_fit_ensemble)):
        add_command(
            name,
            handler,
            "training",
            "model",
            time_limit=30,
            null_threshold=NULL_THRESHOLD,
        )
    sampling_defaults = {"min_days": 730, "rate": 0.5, "folds": 5, "seed": SEED}
    add_command(
        "fit-history", _run_fit_history, "telemetry", "model", **sampling_defaults
    )
    add_command("risk", _run_risk, "telemetry", "output")
    add_command(
        "search", _run_search, "training", "model", time_limit=training.LONG_TIME_LIMIT
    )
    add_command("evaluate", _run_evaluate, "training", "model")
    add_command("boost", _run_boost, "training", "model")
    add_command("retrain", _run_retrain, "training", "telemetry", "output")
    path_args = "training", "day", "output"
    fit_predict_parser = add_command(
        "fit-predict",
        _run_fit_predict,
        *path_args,
        time_limit=600,
        null_threshold=NULL_THRESHOLD,
    )
    fit_predict_parser.add_argument(
        "--model", help="where to save the model [below the output]"
    )
    fit_predict_parser.add_argument(
        "--ensemble", action="store_true", help="fit a blend of stacked bags"
    )
    for subparser in (
        add_command("predict", _run_predict, "day", "model", "output"),
        fit_predict_parser,
    ):
        subparser.add_argument(
            "--labels", choices=_LABELS, default="ru", help="horizon names"
        )
    add_command(
        "ensemble",
        _run_ensemble,
        *("training", "day", "template", "output"),
        time_limit=training.LONG_TIME_LIMIT,
        settings_per_family=1,
        **Layout()._asdict(),
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("spindlecast").setLevel(logging.INFO)
    spark = SparkSession.builder.appName("spindlecast").getOrCreate()
    report_path = args.report or new_run_folder(spark, "report")
    claim_output_path(spark, report_path)
    report_df = args.run(spark, args)
    if report_df is not None:
        report_df = checkpointed(report_df)
        write_csv(report_df, report_path)
        report_df.show(_SHOWN_ROWS, truncate=80)
        print(f"The whole report is at {report_path}")
