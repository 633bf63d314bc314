"""Command-line interface with one subcommand per job and one option per path parameter."""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from wayrank.errors import WayrankError
from wayrank.jobs import features, ingest, lifecycle, refresh, scoring, training
from wayrank.models.boosting import BoostedTrees
from wayrank.queries import catalog
from wayrank.session import build_session
from wayrank.sources.editions import Edition, get_current_version
from wayrank.streaming import events, requests
from wayrank.streaming.runner import Pace


def show_current(spark: SparkSession, location: str) -> Edition:
    """Print the path and manifest of the current output version at a location."""
    return get_current_version(spark, location)


JOBS = (
    ingest.ingest_users,
    ingest.ingest_sessions,
    ingest.ingest_event_folders,
    features.build_features,
    features.build_features_from_files,
    features.transform_users,
    refresh.refresh_session_stats,
    training.train_with_oversampling,
    training.train_and_submit,
    training.compare_models_and_submit,
    training.train_serving_model,
    training.train_wide_model,
    lifecycle.train_and_promote,
    lifecycle.rank_new_users,
    scoring.validate_requests,
    scoring.score_requests,
    scoring.log_requests,
    scoring.submit_champion,
    events.stream_clean_events,
    events.stream_user_activity,
    events.stream_user_rankings,
    requests.stream_score_requests,
    requests.stream_quota_windows,
    catalog.run_query,
    show_current,
)

_FLAG_HELP = {
    "strict": "fail instead of setting anything aside",
    "lenient": "leave out the features of optional columns that were not delivered",
    "timed": "train one model after the other, and report how long each took",
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="wayrank", description="Rank new users' likely travel destinations."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            _to_kebab_case(job.__name__), help=doc.partition("\n")[0], description=doc
        )
        subparser.set_defaults(job=job)
        _add_options(subparser, job)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job. Print the error and return 1 if its inputs are missing or invalid."""
    args = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("wayrank").setLevel(logging.INFO)
    job = args.pop("job")
    try:
        result = job(
            SparkSession.getActiveSession() or build_session(),
            **_job_arguments(job, args),
        )
    except WayrankError as error:
        print(f"wayrank: {error}", file=sys.stderr)
        return 1
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif isinstance(result, Edition):
        print(
            json.dumps({"path": result.path, **result.manifest}, indent=2, default=str)
        )
    return 0


def _add_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    for name, parameter in inspect.signature(job).parameters.items():
        if name == "query":
            parser.add_argument(
                "query",
                choices=sorted(catalog.named_queries()),
                metavar="query",
                help="%(choices)s",
            )
        elif parameter.annotation is str:
            parser.add_argument(f"--{_to_kebab_case(name)}", required=True)
        elif name in _FLAG_HELP:
            parser.add_argument(f"--{name}", action="store_true", help=_FLAG_HELP[name])
        elif name in ("learner", "learners"):
            parser.add_argument(
                "--rounds", type=int, help="boosting rounds, if not the preset's"
            )
        elif name == "pace":
            parser.add_argument(
                "--interval", help="keep running, with a batch every e.g. '1 minute'"
            )
            parser.add_argument(
                "--files-per-batch", type=int, default=Pace.files_per_batch
            )


def _job_arguments(job: Callable, args: dict) -> dict:
    parameters = inspect.signature(job).parameters
    if "pace" in parameters:
        args["pace"] = Pace(args.pop("files_per_batch"), args.pop("interval"))
    if (rounds := args.pop("rounds", None)) is not None:
        name = "learner" if "learner" in parameters else "learners"
        args[name] = _with_rounds(parameters[name].default, rounds)
    return args


def _with_rounds(preset: object, rounds: int) -> object:
    if isinstance(preset, Mapping):
        return {name: _with_rounds(learner, rounds) for name, learner in preset.items()}
    return (
        replace(preset, rounds=rounds) if isinstance(preset, BoostedTrees) else preset
    )


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")
