"""Command-line interface for running individual jobs, the full pipeline and streaming queries."""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from forecourt.jobs.analyze import REPORTS
from forecourt.jobs.train import saved_model
from forecourt.jobs.workspace import MAIN_STAGES, RAW_INPUTS, STAGES, Workspace
from forecourt.models.selection import BOOSTING, FOREST, LINEAR
from forecourt.runtime import build_session
from forecourt.sources import inputs
from forecourt.sources.csv import stream_lines
from forecourt.sources.tables import stream_parquet
from forecourt.sources.versions import MissingInput, Output
from forecourt.streaming.categories import CategoryPrices
from forecourt.streaming.errors import ErrorMetrics
from forecourt.streaming.listings import DistinctSales
from forecourt.streaming.requests import DailyRequestQuality, PriceEstimates

MODELS = {"linear": LINEAR, "forest": FOREST, "boosting": BOOSTING}
STREAMS = {
    "sales": lambda w, root: DistinctSales(w.spark, root),
    "estimates": lambda w, root: PriceEstimates(
        w.spark, root, saved_model(w.output("train"))
    ),
    "request-quality": lambda w, root: DailyRequestQuality(w.spark, root),
    "category-prices": lambda w, root: CategoryPrices(w.spark, root, w.read("sales")),
    "error-metrics": lambda w, root: ErrorMetrics(w.spark, root),
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a CLI command. If an input is missing, print an error and return exit code 2."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("forecourt").setLevel(logging.INFO)
    sources = {name: getattr(args, name, None) for name in RAW_INPUTS}
    csv_format = inputs.CsvFormat(args.csv_reading, args.csv_splittable)
    try:
        args.handler(
            Workspace(spark or build_session(), args.workspace, csv_format, **sources),
            args,
        )
    except MissingInput as exc:
        print(exc, file=sys.stderr)
        return 2
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "forecourt", description="Used-vehicle price analytics."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, description: str, handler, dependencies: Sequence[str]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=description, description=description
        )
        subparser.set_defaults(
            handler=handler, csv_reading=inputs.READ_MODES[0], csv_splittable=False
        )
        subparser.add_argument(
            "--workspace", required=True, help="the folder for all stored outputs"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="rows to print of each table"
        )
        for raw_input_name in (dep for dep in dependencies if dep in RAW_INPUTS):
            subparser.add_argument(
                f"--{raw_input_name}",
                help=f"the raw {raw_input_name}: Parquet, CSV or table:<name>",
            )
        if {"sales", "requests"} & set(dependencies):
            subparser.add_argument(
                "--csv-reading",
                choices=inputs.READ_MODES,
                help="marked: NA and empty text are gaps; declared: no value changes; "
                "inferred: as marked, with types found from the files",
            )
            subparser.add_argument(
                "--csv-splittable",
                action="store_true",
                help="no field holds a line break, so several tasks may read one file",
            )
        if name in ("run", "train"):
            subparser.add_argument(
                "--models", nargs="+", choices=MODELS, default=list(MODELS)
            )
            subparser.add_argument(
                "--tuned", action="store_true", help="use the settings of 'tune'"
            )
            subparser.add_argument(
                "--forest-depth", type=int, choices=range(1, 31), metavar="1..30"
            )
        return subparser

    run_parser = add_command(
        "run",
        "Run the seven main jobs, keeping finished ones.",
        _handle_run,
        ["sales", "requests"],
    )
    run_parser.add_argument("--stage", choices=MAIN_STAGES, help="run only this job")
    run_parser.add_argument(
        "--force", action="store_true", help="redo finished jobs too"
    )
    for name, stage in STAGES.items():
        add_command(name, stage.job.__doc__, _handle_run, stage.needs).set_defaults(
            stage=name
        )

    update_parser = add_command(
        "update", "Merge a feed of new and corrected sales.", _handle_update, ["sales"]
    )
    update_parser.add_argument(
        "--updates", required=True, help="the feed: Parquet or table:<name>"
    )
    update_parser.add_argument(
        "--batches",
        type=_parse_positive_int,
        default=1,
        help="merge in this many steps",
    )

    settle_parser = add_command(
        "settle",
        "Choose the sales to use after the raw changed.",
        _handle_settle,
        ["sales"],
    )
    settle_parser.add_argument("--keep", required=True, choices=["merged", "raw"])

    stream_parser = add_command(
        "stream", "Keep a table current while files arrive.", _handle_stream, ["sales"]
    )
    stream_parser.add_argument("table", choices=STREAMS)
    stream_parser.add_argument(
        "--source", required=True, help="the folder in which Parquet files arrive"
    )
    stream_parser.add_argument(
        "--csv", action="store_true", help="for 'sales': the files are headed CSV"
    )
    stream_parser.add_argument(
        "--every", help="keep running, with a batch every, say, '1 minute'"
    )
    return parser


def _parse_positive_int(text: str) -> int:
    if not text.isdigit() or int(text) < 1:
        raise argparse.ArgumentTypeError(f"{text} is not a whole number above 0")
    return int(text)


def _handle_run(workspace: Workspace, args: argparse.Namespace) -> None:
    options = {}
    if "models" in args:
        hyperparams = workspace.output("tune").notes["settings"] if args.tuned else None
        if args.forest_depth:
            hyperparams = dict(hyperparams or {})
            hyperparams[FOREST] = {
                **hyperparams.get(FOREST, {}),
                "depth": args.forest_depth,
            }
        options["train"] = {
            "models": [MODELS[name] for name in args.models],
            "settings": hyperparams,
        }
    if args.stage == "retrain":
        _print_output(workspace.retrain(), args.show)
    elif args.stage:
        _print_output(
            workspace.run(args.stage, **options.get(args.stage, {})), args.show
        )
    else:
        workspace.run_all(args.force, options)
        _print_table(workspace.root, workspace.artifact_counts(), args.show)


def _handle_update(workspace: Workspace, args: argparse.Namespace) -> None:
    updates = inputs.read_table_or_parquet(workspace.spark, args.updates)
    changes = workspace.apply_updates(updates, args.batches)
    _print_table(
        "Changes to the feature table",
        changes.groupBy("change_type").count(),
        args.show,
    )


def _handle_settle(workspace: Workspace, args: argparse.Namespace) -> None:
    workspace.settle_sales(keep_merged=args.keep == "merged")
    print(f"The jobs now read the {args.keep} sales.")


def _handle_stream(workspace: Workspace, args: argparse.Namespace) -> None:
    job = STREAMS[args.table](workspace, f"{workspace.root}/streams/{args.table}")
    if args.csv and isinstance(job, DistinctSales):
        stream_df = stream_lines(workspace.spark, args.source)
    else:
        stream_df = stream_parquet(workspace.spark, args.source, job.input_schema)
    job.start(stream_df, args.every).awaitTermination()
    _print_table(job.root, job.read(), args.show)


def _print_output(output: Output, num_rows: int) -> None:
    for name in sorted(output.tables):
        _print_table(name, output.read(name), num_rows)
    for name in filter(output.has, REPORTS):
        print(output.read_text(name))
    for name, value in output.notes.items():
        if name not in ("inputs", "options"):
            print(f"{name}: {value}")
    print(f"Stored in {output.path}")


def _print_table(title: str, df: DataFrame, num_rows: int) -> None:
    if num_rows:
        print(title)
        df.show(num_rows, truncate=40)
