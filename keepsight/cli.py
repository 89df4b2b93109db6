"""Command-line interface with one subcommand per job."""

import argparse
import sys
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from keepsight.core.runtime import materialize
from keepsight.modeling.splitting import SEED, SplitPlan, split_overview
from keepsight.operators.quality import validate_tables
from keepsight.plans import feature_tables, ingest, models, refresh, reports
from keepsight.queries.catalog import all_queries
from keepsight.session import build_session
from keepsight.sources.deliveries import open_deliveries, read_csv
from keepsight.sources.tables import read_raw_tables, replace_table
from keepsight.streaming import activity, scores
from keepsight.streaming.ingest import export_ingest
from keepsight.streaming.runner import StreamOptions

Arguments = argparse.Namespace

CHECK_FAILED = 1
BAD_INPUT = 2

STREAMS = {
    "exports": export_ingest,
    "usage-features": activity.usage_features,
    "daily-usage": activity.daily_feature_usage,
    "support-load": activity.support_load,
    "churn-dates": activity.churn_dates,
    "spells": activity.activity_spells,
    "score-monitor": scores.score_monitor,
}

_PATH_HELP = {
    "data": "data folder with the tables as <name>.parquet",
    "source": "drop folder of CSV files, or a .parquet archive of one",
    "output": "where to write, in place of what an earlier run wrote",
}


def _show_dataframe(df: DataFrame, args: Arguments) -> None:
    df.show(args.rows, truncate=70)


def _print_output_summary(output_df: DataFrame, path: str) -> None:
    print(f"{output_df.count()} rows of {len(output_df.columns)} columns are in {path}")


def _verify_checksums(spark: SparkSession, args: Arguments) -> int:
    """Check the files in a folder against a SHA-256 manifest."""
    audit_df, passed = ingest.verify_files(spark, args.manifest, args.folder)
    if not passed:
        _show_dataframe(audit_df.filter("status != 'OK'").orderBy("line_id"), args)
        return CHECK_FAILED
    print(f"All {audit_df.count()} listed files are OK.")
    return 0


def _preview_csv_files(spark: SparkSession, args: Arguments) -> None:
    """Show the first records of every delivered CSV file."""
    preview_df = open_deliveries(spark, args.source).preview()
    _show_dataframe(preview_df.orderBy("file_path", "record_no", "field_no"), args)


def _read_csv(spark: SparkSession, args: Arguments) -> None:
    """Show one delivered CSV file as a table with inferred types."""
    df = read_csv(spark, args.source, args.file)
    df.printSchema()
    _show_dataframe(df, args)


def _load_tables(spark: SparkSession, args: Arguments) -> None:
    """Load delivered CSV files into a data folder of five typed tables."""
    _show_dataframe(
        ingest.load_exports(spark, args.source, args.output, args.file_prefix), args
    )


def _validate_tables(spark: SparkSession, args: Arguments) -> int:
    """Check the keys, links, times and flags of the five tables."""
    checks_df = materialize(validate_tables(read_raw_tables(spark, args.data)))
    _show_dataframe(checks_df.orderBy("passed", "table_name", "column_name"), args)
    return (
        CHECK_FAILED
        if args.strict and not checks_df.filter("NOT passed").isEmpty()
        else 0
    )


def _features(spark: SparkSession, args: Arguments) -> None:
    """Write the account feature table."""
    _print_output_summary(
        feature_tables.build_feature_table(spark, args.data, args.output), args.output
    )


def _build_features_from_csv(spark: SparkSession, args: Arguments) -> None:
    """Write the account feature table straight from delivered CSV files."""
    features_df = feature_tables.build_feature_table_from_exports(
        spark, args.source, args.output, args.file_prefix
    )
    _print_output_summary(features_df, args.output)


def _refresh_feature_store(spark: SparkSession, args: Arguments) -> None:
    """Bring a feature store up to date with newly delivered CSV files."""
    _print_output_summary(
        refresh.refresh_feature_table(
            spark, args.data, args.source, args.store, args.file_prefix
        ),
        args.store,
    )


def _backfill(spark: SparkSession, args: Arguments) -> None:
    """Write the monthly history of the main features for a range of cutoffs."""
    history_df = feature_tables.backfill_monthly_features(
        spark, args.data, args.output, args.first, args.last
    )
    _print_output_summary(history_df, args.output)


def _write_training_set(spark: SparkSession, args: Arguments) -> None:
    """Write the labelled model inputs, one folder per split."""
    training_set_df = feature_tables.export_training_set(
        spark, args.data, args.output, SplitPlan(seed=args.seed)
    )
    _show_dataframe(split_overview(training_set_df), args)


def _train(spark: SparkSession, args: Arguments) -> None:
    """Train both models, and write their bundles and reports."""
    training_run = models.train_models(
        spark, args.data, args.output, plan=SplitPlan(seed=args.seed)
    )
    _show_dataframe(training_run.metrics.orderBy("model_name", "split_name"), args)


def _score(spark: SparkSession, args: Arguments) -> None:
    """Score a feature table with every bundle in a folder of models."""
    _print_output_summary(
        models.score_accounts(spark, args.models, args.features, args.output),
        args.output,
    )


def _write_churn_report(spark: SparkSession, args: Arguments) -> None:
    """Write the churn report: exploration, model comparison and churn drivers."""
    for write_report in (reports.write_exploration_report, reports.write_model_report):
        for name, section_df in write_report(spark, args.data, args.output).items():
            print(name)
            _show_dataframe(section_df, args)


def _write_driver_report(spark: SparkSession, args: Arguments) -> None:
    """Write whether the forest's top churn drivers hold under three methods of explanation."""
    _show_dataframe(
        reports.write_driver_stability_report(spark, args.data, args.output).orderBy(
            "impurity_rank"
        ),
        args,
    )


def _run_stream(spark: SparkSession, args: Arguments) -> None:
    """Run a streaming job from where it last stopped."""
    _show_dataframe(
        STREAMS[args.job](
            spark, args.input, args.store, StreamOptions(args.interval)
        ).result(),
        args,
    )


def _stream_scores(spark: SparkSession, args: Arguments) -> None:
    """Score arriving accounts with one bundle, from where the stream last stopped."""
    job = scores.start_account_scoring(
        spark,
        args.data,
        args.bundle,
        args.features,
        args.store,
        StreamOptions(args.interval),
    )
    _show_dataframe(job.result(), args)


def _run_query(spark: SparkSession, args: Arguments) -> None:
    """Run a ready-made query, and show or store its result."""
    result_df = all_queries()[args.query](spark, args.data)
    if args.output:
        _print_output_summary(replace_table(result_df, args.output), args.output)
    else:
        _show_dataframe(result_df, args)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="keepsight", description="Churn features, models and reports on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master; by default, spark-submit decides"
    )
    parser.add_argument(
        "--rows", type=int, default=40, help="how many result rows to print"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *path_args: str, **choices: Sequence[str]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for arg_name, allowed_values in choices.items():
            subparser.add_argument(
                arg_name,
                choices=allowed_values,
                metavar=arg_name,
                help=", ".join(allowed_values),
            )
        for path_arg in path_args:
            subparser.add_argument(path_arg, help=_PATH_HELP.get(path_arg))
        subparser.set_defaults(run=handler)
        return subparser

    add_command("verify", _verify_checksums, "manifest", "folder")
    add_command("preview", _preview_csv_files, "source")
    add_command("read-csv", _read_csv, "source", "file")
    for csv_parser in (
        add_command("load", _load_tables, "source", "output"),
        add_command("features-from-csv", _build_features_from_csv, "source", "output"),
        add_command("refresh", _refresh_feature_store, "data", "source", "store"),
    ):
        csv_parser.add_argument(
            "--file-prefix",
            default="",
            help="text before the table's name in every file name",
        )
    validate_parser = add_command("validate", _validate_tables, "data")
    validate_parser.add_argument(
        "--strict", action="store_true", help="exit with status 1 if any check fails"
    )
    add_command("features", _features, "data", "output")
    backfill_parser = add_command("backfill", _backfill, "data", "output")
    for cutoff in ("first", "last"):
        backfill_parser.add_argument(
            cutoff,
            type=date.fromisoformat,
            help=f"the {cutoff} cutoff, a month's first day",
        )
    for training_parser in (
        add_command("training-set", _write_training_set, "data", "output"),
        add_command("train", _train, "data", "output"),
    ):
        training_parser.add_argument("--seed", type=int, default=SEED)
    add_command("score", _score, "models", "features", "output")
    add_command("report", _write_churn_report, "data", "output")
    add_command("drivers", _write_driver_report, "data", "output")
    for stream_parser in (
        add_command("stream", _run_stream, "input", "store", job=list(STREAMS)),
        add_command(
            "stream-scores", _stream_scores, "data", "bundle", "features", "store"
        ),
    ):
        stream_parser.add_argument(
            "--interval", help="keep running at this interval, such as '1 minute'"
        )
    add_command("query", _run_query, "data", query=list(all_queries())).add_argument(
        "--output", help=_PATH_HELP["output"]
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    try:
        return args.run(build_session(args.master), args) or 0
    except (FileExistsError, FileNotFoundError, ValueError) as error:
        print(f"keepsight: {error}", file=sys.stderr)
        return BAD_INPUT
