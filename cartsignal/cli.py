"""Command-line interface that exposes each job as a subcommand and its parameters as options.

The exit code is 0 on success, 1 for an unexpected error, 2 for a usage error and 3 for a failed check, so
a scheduler can retrain or roll back on a failed check without confusing it with a crashed job.
"""

import argparse
import inspect
import sys
import typing
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta
from types import UnionType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cartsignal.jobs import (
    events,
    features,
    monitoring,
    promotion,
    rollout,
    store,
    training,
)
from cartsignal.sources.frames import cached
from cartsignal.sources.tables import Published, current_folder
from cartsignal.streaming import ingestion, monitors, serving, sessions
from cartsignal.verdicts import CheckFailed, Verdict
from cartsignal.views import VIEWS, FeatureView

CHECK_FAILED = 3

JOBS = (
    ingestion.ingest_events,
    ingestion.archive_records,
    ingestion.consume_records,
    ingestion.deduplicate_events,
    events.quarantine_rejects,
    events.replay_archive,
    events.republish_events,
    events.load_events,
    events.merge_events,
    events.export_events,
    sessions.track_sessions,
    sessions.track_sessions_from_raw,
    sessions.expire_sessions,
    sessions.append_updates,
    sessions.upsert_updates,
    sessions.feed_session_updates,
    features.run_daily_user_features,
    features.backfill_user_features,
    features.update_user_features,
    features.backfill_session_history,
    features.build_training_set,
    features.build_training_set_from_events,
    store.load_online_table,
    store.materialize_view,
    store.check_feature_runs,
    store.publish_feature_runs,
    store.compact_history,
    training.train_model,
    training.compare_settings,
    training.retrain_weekly,
    training.retrain_on_drift,
    training.train_from_events,
    promotion.load_model_table,
    promotion.register_model,
    promotion.evaluate_models,
    promotion.check_models,
    promotion.accept_and_stage,
    serving.serve_requests,
    serving.match_outcomes,
    rollout.serve_and_monitor,
    rollout.label_predictions,
    rollout.report_variant_quality,
    rollout.backfill_scores,
    rollout.build_experiment_results,
    rollout.analyse_experiments,
    rollout.check_canary,
    monitoring.check_examples,
    monitoring.profile_training_data,
    monitoring.check_drift,
    monitors.monitor_drift,
    monitors.monitor_canary,
    current_folder,
)

_MAX_ROWS_SHOWN = 40


def main(argv: Sequence[str] | None = None) -> int:
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    spark = SparkSession.builder.appName(f"cartsignal {job.__name__}").getOrCreate()
    try:
        _report_result(job(spark, **options))
    except CheckFailed as exc:
        print(exc, file=sys.stderr)
        return CHECK_FAILED
    return 0


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="cartsignal", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            _to_kebab_case(job.__name__),
            help=description.splitlines()[0],
            description=description,
        )
        subparser.set_defaults(job=job)
        _add_options(subparser, job)
    return parser


def seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def feature_view(text: str) -> FeatureView:
    name, *locations = text.split(",")
    if name not in VIEWS:
        raise ValueError(name)
    return VIEWS[name].stored_at(
        **dict(location.split("=", 1) for location in locations)
    )


_VIEW_OPTION = {
    "type": feature_view,
    "metavar": f"{'|'.join(VIEWS)},history=PATH,online=PATH",
}
_OPTION_TYPES = {
    str: {},
    bool: {"action": argparse.BooleanOptionalAction},
    int: {"type": int},
    float: {"type": float},
    date: {"type": date.fromisoformat, "metavar": "DATE"},
    datetime: {"type": datetime.fromisoformat, "metavar": "UTC_TIME"},
    timedelta: {"type": seconds, "metavar": "SECONDS"},
    Sequence[str]: {"nargs": "*"},
    FeatureView: _VIEW_OPTION,
    Sequence[FeatureView]: _VIEW_OPTION | {"nargs": "+"},
}


def _add_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    """Add an option for each job parameter of a supported type.

    Parameters of other types, such as rule suites, keep their defaults and can only be set from Python.
    """
    for name, parameter in inspect.signature(job).parameters.items():
        param_type = parameter.annotation
        if isinstance(param_type, UnionType):
            param_type = typing.get_args(param_type)[0]
        is_choice = typing.get_origin(param_type) is typing.Literal
        option_kwargs = (
            {"choices": typing.get_args(param_type)}
            if is_choice
            else _OPTION_TYPES.get(param_type)
        )
        if option_kwargs is not None:
            required = parameter.default is parameter.empty
            help_text = None if required else f"default: {parameter.default}"
            parser.add_argument(
                f"--{_to_kebab_case(name)}",
                required=required,
                default=argparse.SUPPRESS,
                help=help_text,
                **option_kwargs,
            )


def _report_result(
    result: (
        DataFrame
        | Published
        | Verdict
        | StreamingQuery
        | list[StreamingQuery]
        | int
        | str
        | None
    ),
) -> None:
    if isinstance(result, DataFrame):
        result.show(_MAX_ROWS_SHOWN, truncate=False)
    elif isinstance(result, Published):
        _report_result(result.rows)
        print(
            f"published {result.folder}",
            *(f"{name}: {value}" for name, value in result.notes.items()),
            sep="\n",
        )
    elif isinstance(result, Verdict):
        with cached(result.report) as report_df:
            _report_result(report_df)
            result.enforce()
    elif isinstance(result, int | str):
        print(result)
    elif result is not None:
        _monitor_queries(result if isinstance(result, list) else [result])


def _monitor_queries(queries: list[StreamingQuery]) -> None:
    """Print progress for each non-empty micro-batch until all queries terminate. If one fails, stop the others."""
    last_batch_ids = dict.fromkeys((query.id for query in queries), -1)
    try:
        while True:
            terminated = [query.awaitTermination(1) for query in queries]
            for query in queries:
                for progress in query.recentProgress:
                    if (
                        progress.numInputRows
                        and progress.batchId > last_batch_ids[query.id]
                    ):
                        last_batch_ids[query.id] = progress.batchId
                        counts = (
                            f"{count} {name}"
                            for row in progress.observedMetrics.values()
                            for name, count in row.asDict().items()
                        )
                        print(
                            ", ".join(
                                [
                                    f"query {query.id} finished batch {progress.batchId}",
                                    *counts,
                                ]
                            )
                        )
            if all(terminated):
                return
    finally:
        for query in queries:
            query.stop()


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")
