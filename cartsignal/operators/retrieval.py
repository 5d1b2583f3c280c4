"""Feature retrieval: point-in-time joins for training and latest-value lookups for serving.

Each match comes from a single history row, so nulls are never forward-filled from older rows. Unmatched rows
are kept with null features, and duplicate history rows never cause join fan-out.
"""

from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartsignal.functions.times import (
    MICROSECOND,
    as_utc,
    timestamp_literal,
    to_micros,
    seconds_between,
    utc_date,
)
from cartsignal.operators.latest import latest_per_key
from cartsignal.operators.skew import BusyKeys, detect_skewed_keys
from cartsignal.operators.timeline import detect_timeline_skew_by_key, asof_join
from cartsignal.sources.frames import (
    as_struct,
    filter_time_range,
    prefilter_by_join_keys,
)
from cartsignal.views import FeatureView

ViewTables = Mapping[FeatureView, DataFrame]


def conform_to_view(
    features: DataFrame, view: FeatureView, as_of: datetime
) -> DataFrame:
    """Conform a snapshot to the view's schema, setting any missing timestamp columns to ``as_of``."""
    missing_timestamp_cols = [
        name
        for name in ("event_timestamp", "created_timestamp")
        if name not in features.columns
    ]
    timestamped = features.withColumns(
        {name: timestamp_literal(as_of) for name in missing_timestamp_cols}
    )
    return timestamped.select(
        *[F.col(field.name).cast(field.dataType) for field in as_struct(view.schema)]
    )


def entity_key(view: FeatureView) -> Column:
    """Build the key for an entity's row in an online key-value store."""
    return F.concat(F.lit(f"{view.entity}:"), view.entity)


def history_between(
    history: DataFrame, view: FeatureView, start: datetime, end: datetime | None
) -> DataFrame:
    """Return rows with a non-null entity key and an event timestamp between ``start`` and ``end``, inclusive."""
    keyed_history = history.filter(F.col(view.entity).isNotNull())
    return filter_time_range(
        keyed_history,
        "event_timestamp",
        timestamp_literal(start),
        end and timestamp_literal(end),
    )


def valid_at(history: DataFrame, view: FeatureView, as_of: datetime) -> DataFrame:
    """Return the latest unexpired row for each entity at ``as_of``."""
    unexpired = history_between(history, view, as_utc(as_of) - view.ttl, as_of)
    return latest_per_key(unexpired, [view.entity], ["event_timestamp", view.revision])


def point_in_time_join(
    spine: DataFrame, time_col: str, histories: ViewTables
) -> DataFrame:
    """Join each view's features as of ``time_col``, adding the matched event timestamp as ``<view>_timestamp``.

    Each history is read only for the spine's time range, extended backwards by the view's TTL.
    """
    spine_range = spine.agg(
        F.unix_micros(F.min(time_col)), F.unix_micros(F.max(time_col))
    ).first()
    min_micros, max_micros = (F.lit(bound).cast("long") for bound in spine_range)
    pruned_histories = {}
    for view, history in histories.items():
        time_range = F.timestamp_micros(
            min_micros - to_micros(view.ttl)
        ), F.timestamp_micros(max_micros)
        pruned_histories[view] = filter_time_range(
            history, "event_timestamp", *time_range
        )
    skewed_keys = _detect_skewed_entities(spine, time_col, pruned_histories)
    joined = spine
    for view, history in pruned_histories.items():
        joined = asof_join(
            joined,
            time_col,
            history.select(
                view.entity, "event_timestamp", view.revision, *view.features
            ),
            "event_timestamp",
            view.entity,
            "_match",
            tolerance=view.ttl,
            tie_breakers=[view.revision],
            busy=skewed_keys[view.entity],
        ).select(
            *joined.columns,
            F.col("_match.event_timestamp").alias(f"{view.name}_timestamp"),
            *[f"_match.{name}" for name in view.features],
        )
    return joined


def lookup_features(
    requests: DataFrame,
    tables: ViewTables,
    feature_refs: Sequence[str] | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Add the features referenced as ``view:feature`` (all by default) and a ``<view>_found`` flag per view.

    ``tables`` are online tables with one row per entity. If ``as_of`` is set, they are history tables instead,
    and the lookup reconstructs the online state at that time, including TTL expiry.
    """
    features_by_view = _requested_features(list(tables), feature_refs)
    skewed_keys = detect_skewed_keys((requests, _entities(features_by_view), F.lit(0)))
    joined = requests
    for view, features in features_by_view.items():
        online_table = prefilter_by_join_keys(tables[view], requests, view.entity)
        if as_of is not None:
            online_table = valid_at(
                online_table.drop(*set(view.features) - set(features)), view, as_of
            )
        found_col = f"{view.name}_found"
        joined = (
            skewed_keys[view.entity]
            .left_join(
                joined,
                online_table.select(
                    view.entity, F.lit(True).alias(found_col), *features
                ),
            )
            .withColumn(found_col, F.col(found_col).isNotNull())
        )
    return joined


def with_device_flags(requests: DataFrame) -> DataFrame:
    return requests.withColumns(
        {
            f"device_type_{name}": F.col("device_type").eqNullSafe(name).cast("int")
            for name in ("mobile", "desktop")
        }
    )


def feature_coverage(
    requests: DataFrame, time_col: str, histories: ViewTables
) -> DataFrame:
    """Count requests with fresh, expired or missing features per UTC date and view."""
    skewed_keys = _detect_skewed_entities(requests, time_col, histories)

    def compute_view_coverage(view: FeatureView, history: DataFrame) -> DataFrame:
        request_times = requests.select(view.entity, time_col)
        feature_times = history.select(view.entity, "event_timestamp")
        joined = asof_join(
            request_times,
            time_col,
            feature_times,
            "event_timestamp",
            view.entity,
            "_match",
            busy=skewed_keys[view.entity],
        )
        age_seconds = seconds_between("_match.event_timestamp", time_col)
        is_fresh = age_seconds <= view.ttl.total_seconds()
        return joined.groupBy(
            utc_date(time_col).alias("request_date"),
            F.lit(view.name).alias("view_name"),
        ).agg(
            F.count_if(is_fresh).alias("n_fresh"),
            F.count_if(~is_fresh).alias("n_expired"),
            F.count_if(age_seconds.isNull()).alias("n_missing"),
            F.avg(F.when(is_fresh, age_seconds)).alias("mean_age_seconds"),
        )

    return reduce(
        DataFrame.union,
        [compute_view_coverage(view, history) for view, history in histories.items()],
    )


def compact_history(
    history: DataFrame, view: FeatureView, cutoff: datetime
) -> DataFrame:
    """Keep only the rows that a point-in-time lookup at or after the cutoff can still return."""
    after_cutoff = history_between(history, view, as_utc(cutoff) + MICROSECOND, None)
    return valid_at(history, view, cutoff).union(
        latest_per_key(after_cutoff, [view.entity, "event_timestamp"], [view.revision])
    )


def _entities(views: Iterable[FeatureView]) -> list[str]:
    return list(dict.fromkeys(view.entity for view in views))


def _detect_skewed_entities(
    spine: DataFrame, time_col: str, histories: ViewTables
) -> dict[str, BusyKeys]:
    return detect_timeline_skew_by_key(
        (spine, _entities(histories), time_col),
        *[
            (history, [view.entity], "event_timestamp")
            for view, history in histories.items()
        ],
    )


def _requested_features(
    views: Sequence[FeatureView], feature_refs: Sequence[str] | None
) -> dict[FeatureView, list[str]]:
    if feature_refs is None:
        return {view: list(view.features) for view in views}
    views_by_name = {view.name: view for view in views}
    features_by_view: dict[FeatureView, list[str]] = {}
    for feature_ref in dict.fromkeys(feature_refs):
        view_name, _, feature = feature_ref.partition(":")
        if view_name not in views_by_name:
            raise ValueError(
                f"unknown view in {feature_ref!r}; the views are {', '.join(views_by_name)}"
            )
        view = views_by_name[view_name]
        if feature not in view.features:
            raise ValueError(
                f"unknown feature in {feature_ref!r}; the view has {', '.join(view.features)}"
            )
        features_by_view.setdefault(view, []).append(feature)
    return features_by_view
