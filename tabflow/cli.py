"""Command-line interface: run ``python -m tabflow <command>``, or pass the same arguments via ``spark-submit``."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame

from tabflow.passengers.learners import DEFAULT_HYPERPARAMS, ModelHyperparams
from tabflow.plans import (
    ages,
    basic_jobs,
    group_jobs,
    ingestion,
    joint_jobs,
    profiling,
    streams,
    tuning,
)
from tabflow.session import build_session
from tabflow.sources.layout import FORMATS, Input

DEFAULT_COMMAND = "overview"
# Each command's options are derived from its function's parameters, excluding the leading SparkSession.
COMMANDS: dict[str, Callable] = {
    DEFAULT_COMMAND: profiling.survival_by_class_band,
    "profile": profiling.run_profile_report,
    "bagged-scoring": joint_jobs.run_bagged_scoring,
    "joint-scoring": joint_jobs.run_joint_scoring,
    "feature-selection": joint_jobs.run_feature_selection,
    "age-validation": ages.run_age_validation,
    "vote-validation": tuning.run_vote_validation,
    "round-tuning": tuning.run_round_tuning,
    "basic-scoring": basic_jobs.run_basic_scoring,
    "error-analysis": basic_jobs.run_error_analysis,
    "group-forest": group_jobs.run_group_forest,
    "train": basic_jobs.run_training,
    "score": basic_jobs.run_saved_scoring,
    "export": ingestion.run_prediction_export,
    "manifest-scoring": basic_jobs.manifest_to_predictions,
    "load-manifests": ingestion.manifest_merge,
    "merge-feed": ingestion.passenger_upsert,
    "stream-feed": streams.run_feed_stream,
    "stream-manifests": streams.run_manifest_stream,
    "stream-scoring": streams.run_scoring_stream,
}
OPTIONS = {
    "data_dir": {"help": "folder with the Parquet tables"},
    "train": {"help": "labelled passengers: a Parquet table, or CSV with a header"},
    "test": {"help": "passengers to score: a Parquet table, or CSV with a header"},
    "output": {"help": "folder for the results; a rerun replaces them"},
    "store": {"help": "folder of the stored tables; a rerun continues from them"},
    "model": {"help": "path printed by the train command"},
    "predictions": {"help": "a job's folder of CSV predictions"},
    "file": {"help": "the single CSV file to write"},
    "vote": {
        "choices": list(joint_jobs.VOTES),
        "help": "how many models must predict survival",
    },
    "top": {"type": int, "help": "features to take from each model"},
    "expected_rows": {"type": int, "help": "fail unless the input has this many rows"},
    "batches": {"type": int, "help": "batches to load the pending files in"},
    "view": {"choices": list(streams.FEED_VIEWS), "help": "what to keep up to date"},
    "arrivals": {"help": "folder in which Parquet files arrive"},
    "files": {"help": "Parquet table of the announced manifest files"},
    "files_per_batch": {
        "type": int,
        "help": "most arriving files to take in one batch",
    },
    "every": {
        "help": "keep running at this interval, such as '1 minute', instead of stopping once caught up"
    },
    "partitions": {
        "type": int,
        "help": "partitions of the stream's state, fixed by the first run",
    },
    "age_rates": {
        "type": float,
        "nargs": "+",
        "help": "learning rates to try for the age model",
    },
    "survival_rates": {
        "type": float,
        "nargs": "+",
        "help": "learning rates to try for the survival model",
    },
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and print a preview of its result."""
    options = vars(
        _build_parser().parse_args(
            _with_default_command(sys.argv[1:] if argv is None else argv)
        )
    )
    command = options.pop("command")
    if "sizes" in options:
        options["sizes"] = ModelHyperparams(**dict(options["sizes"]))
    if input_format := options.pop("format", None):
        options |= {
            name: Input(options[name], input_format)
            for name in ("train", "test")
            if name in options
        }
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tabflow").setLevel(logging.INFO)
    result = COMMANDS[command](build_session(f"tabflow {command}"), **options)
    if isinstance(result, DataFrame):
        result.show(truncate=40)
    else:
        print(result)


def _with_default_command(argv: Sequence[str]) -> list[str]:
    command_omitted = argv and argv[0].startswith("--") and argv[0] != "--help"
    return [DEFAULT_COMMAND, *argv] if command_omitted else list(argv)


def _parse_model_size(text: str) -> tuple[str, int | float | None]:
    name, _, value = text.partition("=")
    defaults = asdict(DEFAULT_HYPERPARAMS)
    if name not in defaults:
        raise argparse.ArgumentTypeError(f"{name!r} is none of {', '.join(defaults)}")
    return name, (
        None
        if value == "all" and name.endswith("_rows")
        else type(defaults[name])(value)
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tabflow", description=f"Without a command, {DEFAULT_COMMAND} runs."
    )
    subparsers = parser.add_subparsers(dest="command", metavar="command", required=True)
    for name, func in COMMANDS.items():
        description = inspect.getdoc(func).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        parameters = inspect.signature(func).parameters
        if "train" in parameters:
            subparser.add_argument(
                "--format",
                choices=FORMATS,
                help="of the inputs, if not to be told by their content",
            )
        for parameter in list(parameters.values())[1:]:
            if parameter.name == "sizes":
                defaults = ", ".join(
                    f"{name}={value}"
                    for name, value in asdict(DEFAULT_HYPERPARAMS).items()
                )
                kwargs = {
                    "type": _parse_model_size,
                    "nargs": "+",
                    "default": [],
                    "metavar": "NAME=VALUE",
                }
                subparser.add_argument(
                    "--sizes",
                    help=f"change any of {defaults}; rows may be 'all'",
                    **kwargs,
                )
            else:
                required = parameter.default is parameter.empty
                flag = "--" + parameter.name.replace("_", "-")
                subparser.add_argument(
                    flag,
                    required=required,
                    default=argparse.SUPPRESS,
                    **OPTIONS[parameter.name],
                )
    return parser
