"""Per-key running aggregates and as-of joins that stay exact under data skew.

Rows are shuffled once. Non-skewed keys use a regular window. Skewed keys are split into time slices that
run in separate tasks, and each slice's result is combined with the aggregate of the preceding slices.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cartsignal.functions.times import to_micros, micros_between
from cartsignal.operators.skew import (
    IS_HOT_COL,
    SALT_COL,
    SLICE_COL,
    BusyKeys,
    detect_skewed_keys,
)

_POSITION_COL = "_position"

_MERGE_FUNCTIONS = {
    F.sum: lambda left, right: F.coalesce(left + right, left, right),
    F.min: F.least,
    F.max: F.greatest,
}


@dataclass(frozen=True, eq=False)
class RunningAggregate:
    """``F.sum``, ``F.min`` or ``F.max`` of a value over a key's rows up to the current position.

    ``backward`` aggregates from the current position to the end instead. ``strict`` excludes rows at the
    current position. ``within`` lists extra partition columns that reset the aggregate; they must change
    only as the position advances.
    """

    aggregate: Callable[[Column], Column]
    value: Column
    backward: bool = False
    strict: bool = False
    within: tuple[str, ...] = ()

    def frame(
        self, partition_cols: Sequence[str], order_col: str, strict: bool
    ) -> WindowSpec:
        return (
            Window.partitionBy(*partition_cols, *self.within)
            .orderBy(F.desc(order_col) if self.backward else F.asc(order_col))
            .rangeBetween(
                Window.unboundedPreceding, -1 if strict else Window.currentRow
            )
        )


def with_running_aggregates(
    df: DataFrame,
    busy: BusyKeys,
    position: Column,
    aggregates: dict[str, RunningAggregate],
    onlookers: DataFrame | None = None,
) -> DataFrame:
    """Add running aggregates partitioned by ``busy.key`` and ordered by a bigint position.

    ``onlookers`` are additional rows that receive the aggregates without contributing to them. They are
    scanned only once, so pass the larger input there. They cannot be combined with ``within``.
    """
    key = busy.key
    source_df = df.withColumns(
        {_POSITION_COL: position}
        | {name: spec.value for name, spec in aggregates.items()}
    )
    df = source_df
    if onlookers is not None:
        df = onlookers.withColumn(_POSITION_COL, position).unionByName(
            source_df, allowMissingColumns=True
        )
    if not busy:
        return df.withColumns(
            {
                name: spec.aggregate(name).over(
                    spec.frame([key], _POSITION_COL, spec.strict)
                )
                for name, spec in aggregates.items()
            }
        ).drop(_POSITION_COL)

    partition_cols = [key, SLICE_COL, SALT_COL]
    slice_aggregates = {
        name: spec.aggregate(F.when(~F.col(IS_HOT_COL), F.col(name))).over(
            spec.frame(partition_cols, _POSITION_COL, spec.strict)
        )
        for name, spec in aggregates.items()
    }
    df = (
        busy.with_slices(df, _POSITION_COL)
        .repartition(*partition_cols)
        .withColumns(slice_aggregates)
    )

    join_keys = [
        key,
        SLICE_COL,
        *dict.fromkeys(name for spec in aggregates.values() for name in spec.within),
    ]
    offsets = _compute_slice_offsets(source_df, busy, join_keys, aggregates)
    join_conditions = [
        F.col(name).eqNullSafe(F.col("_place")[name]) for name in join_keys
    ]
    return (
        df.join(F.broadcast(offsets), join_conditions, "left")
        .withColumns(
            {
                name: _MERGE_FUNCTIONS[spec.aggregate](
                    F.col("_carried")[name], F.col(name)
                )
                for name, spec in aggregates.items()
            }
        )
        .drop(_POSITION_COL, SLICE_COL, IS_HOT_COL, SALT_COL, "_place", "_carried")
    )


def _compute_slice_offsets(
    source_df: DataFrame,
    busy: BusyKeys,
    group_cols: Sequence[str],
    aggregates: dict[str, RunningAggregate],
) -> DataFrame:
    """Compute the initial aggregate values for each slice of a skewed key. The slice limit bounds the result size."""
    slice_totals = (
        busy.with_slices(busy.only_busy(source_df), _POSITION_COL)
        .unionByName(busy.all_slices(source_df), allowMissingColumns=True)
        .groupBy(*group_cols)
        .agg(
            F.bool_or(IS_HOT_COL).alias(IS_HOT_COL),
            *[spec.aggregate(name).alias(name) for name, spec in aggregates.items()],
        )
    )

    def build_offset(name: str, spec: RunningAggregate) -> Column:
        def aggregate_over_slices(strict: bool) -> Column:
            return spec.aggregate(name).over(spec.frame([busy.key], SLICE_COL, strict))

        # All rows in a hot slice share one position, so the offset is already their final value.
        return (
            F.when(F.col(IS_HOT_COL), aggregate_over_slices(spec.strict))
            .otherwise(aggregate_over_slices(True))
            .alias(name)
        )

    return slice_totals.select(
        F.struct(*group_cols).alias("_place"),
        F.struct(
            *[build_offset(name, spec) for name, spec in aggregates.items()]
        ).alias("_carried"),
    )


def detect_timeline_skew(key: str, *timelines: tuple[DataFrame, str]) -> BusyKeys:
    """Detect skewed values of ``key`` across several tables, each passed as ``(df, time_col)``."""
    return detect_timeline_skew_by_key(
        *[(df, [key], time_col) for df, time_col in timelines]
    )[key]


def detect_timeline_skew_by_key(
    *timelines: tuple[DataFrame, Sequence[str], str]
) -> dict[str, BusyKeys]:
    """Detect skew in several key columns, reading each table once. Each input is ``(df, key_cols, time_col)``."""
    position = F.unix_micros("_time")
    return detect_skewed_keys(
        *[
            (df.select(*key_cols, F.col(time_col).alias("_time")), key_cols, position)
            for df, key_cols, time_col in timelines
        ]
    )


def asof_join(
    spine: DataFrame,
    spine_time_col: str,
    history: DataFrame,
    history_time_col: str,
    join_key: str,
    output_col: str,
    *,
    tolerance: timedelta | None = None,
    forward: bool = False,
    strict: bool = False,
    tie_breakers: Sequence[str] = (),
    busy: BusyKeys | None = None,
) -> DataFrame:
    """Join each spine row to its key's latest history row at or before it, as the struct ``output_col``.

    ``forward`` matches the earliest row at or after it instead, and ``strict`` excludes exact timestamp
    matches. Timestamp ties resolve to the last row ordered by ``tie_breakers``, or the first if ``forward``
    is set. The struct is null if there is no row within ``tolerance``; null keys and timestamps never match.
    No candidate pairs are generated, so the cost is that of sorting the union of the inputs. Pass ``busy``
    when the inputs are expensive to compute and a cheaper table has the same skewed keys.
    """
    history = history.filter(
        F.col(join_key).isNotNull() & F.col(history_time_col).isNotNull()
    )
    if busy is None:
        busy = detect_timeline_skew(
            join_key, (spine, spine_time_col), (history, history_time_col)
        )
    sort_cols = dict.fromkeys(
        [history_time_col, *tie_breakers, *history.drop(join_key).columns]
    )
    joined = with_running_aggregates(
        history.select(
            join_key,
            F.col(history_time_col).alias("_time"),
            F.struct(*sort_cols).alias(output_col),
        ),
        busy,
        F.unix_micros("_time"),
        {
            output_col: RunningAggregate(
                F.min if forward else F.max,
                F.col(output_col),
                backward=forward,
                strict=strict,
            )
        },
        onlookers=spine.withColumns(
            {"_time": F.col(spine_time_col), "_is_spine": F.lit(True)}
        ),
    )
    time_diff = F.abs(
        micros_between(F.col(output_col)[history_time_col], spine_time_col)
    )
    within_tolerance = (
        time_diff.isNotNull()
        if tolerance is None
        else time_diff <= to_micros(tolerance)
    )
    return joined.filter("_is_spine").select(
        *spine.columns, F.when(within_tolerance, F.col(output_col)).alias(output_col)
    )
