"""Command-line interface: ``python -m cabstand JOB ...``, with one subcommand per batch or streaming job.

Each subcommand's arguments are generated from its job's signature, so the two stay in sync.
"""

import argparse
import dataclasses
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from typing import Any, get_args

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cabstand.jobs import (
    daily,
    datasets,
    extracts,
    ingest,
    items,
    messages,
    registry,
    scheduled,
    scoring,
    training,
)
from cabstand.session import build_session
from cabstand.streaming import requests, retraining, trips

JOBS = (
    ingest.audit_trip_files,
    ingest.validate_trip_files,
    ingest.ingest_trip_files,
    ingest.load_keyed_trips,
    scheduled.publish_daily,
    daily.run_daily,
    daily.backfill,
    daily.publish_on_time_means,
    daily.refresh_late_trips,
    items.update_vendor_items,
    items.update_zone_items,
    items.rebuild_zone_items,
    items.catch_up_vendor_items,
    items.export_items_to_folder,
    extracts.publish_trip_extracts,
    extracts.check_extract_calendar,
    extracts.gather_extracts,
    extracts.build_training_table,
    datasets.preprocess,
    training.train_duration_model,
    training.evaluate_models,
    training.run_duration_workflow,
    training.train_from_extracts,
    training.train_from_trips,
    training.train_linear_baseline,
    training.resume_training,
    registry.register_models,
    registry.release_model,
    scoring.score_trips,
    scoring.encode_requests,
    scoring.score_requests,
    messages.save_vocabulary,
    messages.train_spam_classifier,
    messages.classify_requests,
    trips.follow_trip_files,
    trips.follow_daily_results,
    trips.follow_vendor_items,
    trips.follow_zone_activity,
    trips.follow_trip_extract,
    trips.follow_model_error,
    requests.follow_requests,
    retraining.follow_extracts_and_retrain,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job, then preview its batch result or wait for its streaming query to terminate."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("cabstand").setLevel(logging.INFO)
    result = _call_with_options(options["job"], {**options, "spark": build_session()})
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif isinstance(result, DataFrame) and options["show"]:
        result.show(options["show"], truncate=False)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="cabstand", description="Taxi-trip analytics on Spark."
    )
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="rows of the result to print",
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=summary, description=description
        )
        subparser.set_defaults(job=job)
        _add_options(subparser, job)
    return parser


def _add_options(parser: argparse.ArgumentParser, target: Callable) -> None:
    """Add one option per parameter. A dataclass, such as a date range, expands to one option per field."""
    for name, parameter in inspect.signature(target).parameters.items():
        param_type = next(iter(get_args(parameter.annotation)), parameter.annotation)
        flag = f"--{name.replace('_', '-')}"
        if dataclasses.is_dataclass(param_type):
            _add_options(parser, param_type)
        elif param_type is bool:
            parser.add_argument(
                flag, action=argparse.BooleanOptionalAction, default=parameter.default
            )
        elif param_type is not SparkSession:
            required = parameter.default is parameter.empty
            parser.add_argument(
                flag,
                type=date.fromisoformat if param_type is date else param_type,
                required=required,
                default=parameter.default,
                help=(
                    None
                    if required or parameter.default is None
                    else "default: %(default)s"
                ),
            )


def _call_with_options(target: Callable, options: dict[str, Any]) -> Any:
    kwargs = {
        name: (
            _call_with_options(parameter.annotation, options)
            if dataclasses.is_dataclass(parameter.annotation)
            else options[name]
        )
        for name, parameter in inspect.signature(target).parameters.items()
    }
    return target(**kwargs)
