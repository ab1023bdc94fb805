"""Window aggregations beyond the built-in aggregates: order-dependent reducers and exact medians."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_prepend,
    coalesce,
    col,
    collect_list,
    expr,
    greatest,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from tocsin.operators.sequences import Sequences, last_rows
from tocsin.operators.time_windows import TimeWindows
from tocsin.session import MAX_TASK_ROWS_SETTING, materialize, get_int_setting

_CHUNK_ROWS = 2**16


@dataclass(frozen=True)
class OrderedReducer:
    """A reduction over a window's alarms in arrival order.

    ``start`` defines the summary fields for a single alarm. ``join`` merges the accumulated summary with the next
    alarm's, and ``result`` names the output field. Large windows are folded sequentially in chunks.

    Set ``associative`` if ``join`` can also merge the summaries of two adjacent chunks of any length. The chunks of
    a window are then reduced in parallel.
    """

    start: Mapping[str, Column]
    join: Callable[[Column, Column], Mapping[str, Column]]
    result: str
    associative: bool = False

    def fold(self, summaries: Column) -> Column:
        """Reduce a non-empty array of summaries, in order, to a single summary."""

        def merge(acc: Column, summary: Column) -> Column:
            merged = self.join(acc, summary)
            return struct(*[merged[name].alias(name) for name in self.start])

        return aggregate(F.slice(summaries, 2, size(summaries)), summaries[0], merge)


def exponential_smoothing_reducer(
    value: Column, decay: float = 0.8, alpha: float = 0.2
) -> OrderedReducer:
    """Build a reducer that computes ``level = decay * level + alpha * value``, initialized with the first value."""

    def merge(left: Column, right: Column) -> dict[str, Column]:
        return {
            "level": right.decay * left.level + right.gain,
            "decay": right.decay * left.decay,
            "gain": right.decay * left.gain + right.gain,
        }

    return OrderedReducer(
        {"level": value, "decay": lit(decay), "gain": alpha * value},
        merge,
        "level",
        associative=True,
    )


def longest_rise(value: Column) -> OrderedReducer:
    """Build a reducer for the length of the longest run of consecutive, strictly increasing values."""

    def merge(left: Column, right: Column) -> dict[str, Column]:
        boundary_run = when(left.last < right.first, left.closing + right.opening)
        return {
            "first": left.first,
            "last": right.last,
            "length": left.length + right.length,
            "opening": coalesce(
                when(left.opening == left.length, boundary_run), left.opening
            ),
            "closing": coalesce(
                when(right.closing == right.length, boundary_run), right.closing
            ),
            "longest": greatest(left.longest, right.longest, boundary_run),
        }

    lengths = dict.fromkeys(
        ("length", "opening", "closing", "longest"), lit(1).cast("bigint")
    )
    return OrderedReducer(
        {"first": value, "last": value, **lengths}, merge, "longest", associative=True
    )


def _collect_summaries(
    summaries: DataFrame,
    group_keys: Sequence[str],
    reducers: Mapping[str, OrderedReducer],
) -> DataFrame:
    """Collect each group's summaries into one array column per reducer, ordered by ``seq``."""
    collected = summaries.groupBy(*group_keys).agg(
        F.min("seq").alias("seq"),
        F.sum("alarm_count").alias("alarm_count"),
        sort_array(collect_list(struct("seq", *reducers))).alias("_ordered"),
    )
    return collected.withColumns(
        {name: col("_ordered")[name] for name in reducers}
    ).drop("_ordered")


def _fold_summaries(
    collected: DataFrame, reducers: Mapping[str, OrderedReducer]
) -> DataFrame:
    return collected.withColumns(
        {name: reducer.fold(col(name)) for name, reducer in reducers.items()}
    )


def _merge_in_parallel(
    arrivals: Sequences, reducers: Mapping[str, OrderedReducer], chunk_rows: int
) -> DataFrame:
    """Tree-reduce alarms by chunk, then slice, then window, so array sizes stay bounded for large windows."""
    reduced = arrivals.chunked("_chunk", chunk_rows).sliced
    for group_keys in (
        [*arrivals.slice_keys, "_chunk"],
        arrivals.slice_keys,
        arrivals.keys,
    )[: 2 + arrivals.is_cut]:
        reduced = _fold_summaries(
            _collect_summaries(reduced, group_keys, reducers), reducers
        )
    return reduced


def _fold_sequentially(
    arrivals: Sequences, reducers: Mapping[str, OrderedReducer], chunk_rows: int
) -> DataFrame:
    """Fold one chunk of every window per iteration, using the previous result as the initial accumulator."""
    numbered = arrivals.numbered("_place").rows.withColumn(
        "_chunk", expr(f"(_place - 1) div {chunk_rows}")
    )
    chunks = materialize(
        _collect_summaries(
            numbered, [*arrivals.keys, "_chunk"], reducers
        ).sortWithinPartitions("_chunk")
    )
    partials = [_fold_summaries(chunks.filter("_chunk = 0"), reducers)]
    for chunk_index in range(1, (chunks.select(F.max("_chunk")).first()[0] or 0) + 1):
        accumulator = struct("alarm_count", *reducers).alias("_so_far")
        previous = partials[-1].select(struct(*arrivals.keys).alias("_of"), accumulator)
        current = chunks.filter(f"_chunk = {chunk_index}").join(
            previous, struct(*arrivals.keys) == col("_of")
        )
        arrays = {name: array_prepend(name, col("_so_far")[name]) for name in reducers}
        current = current.withColumns(
            {**arrays, "alarm_count": expr("alarm_count + _so_far.alarm_count")}
        )
        partials.append(
            materialize(_fold_summaries(current.drop("_of", "_so_far"), reducers))
        )
    if len(partials) == 1:
        return partials[0]
    return last_rows(
        reduce(DataFrame.unionByName, partials), arrivals.keys, ["_chunk"], 1
    )


def reduce_windows(
    alarms: DataFrame,
    windows: TimeWindows,
    keys: Sequence[str],
    reducers: Mapping[str, OrderedReducer],
) -> DataFrame:
    """Return one row per key and window, with its ``alarm_count`` and a column for each reducer."""
    window_keys = [*keys, "start_ms"]
    initial_states = [
        struct(*[value.alias(field) for field, value in reducer.start.items()]).alias(
            name
        )
        for name, reducer in reducers.items()
    ]
    summaries = windows.assign(alarms).select(
        *window_keys, "seq", lit(1).alias("alarm_count"), *initial_states
    )
    combine = (
        _merge_in_parallel
        if all(reducer.associative for reducer in reducers.values())
        else _fold_sequentially
    )
    chunk_rows = min(
        _CHUNK_ROWS, get_int_setting(alarms.sparkSession, MAX_TASK_ROWS_SETTING)
    )
    reduced = combine(
        Sequences.of(summaries, window_keys, ["seq"]), reducers, chunk_rows
    )
    results = [
        col(name)[reducer.result].alias(name) for name, reducer in reducers.items()
    ]
    return reduced.select(*window_keys, "alarm_count", *results)


def flag_median_rows(
    df: DataFrame, keys: Sequence[str], value_col: str, flag_col: str
) -> DataFrame:
    """Flag the one or two middle rows of each key, ordered by ``value_col``. Nulls are ranked separately.

    The mean of the flagged values is the exact median. Spark's built-in median collects a group's values in one task.
    """
    marked = df.withColumn("_present", col(value_col).isNotNull())
    ranked = (
        Sequences.of(marked, [*keys, "_present"], [value_col, "seq"])
        .numbered("_rank")
        .sized("_size")
        .rows
    )
    return ranked.withColumn(
        flag_col, expr("2 * _rank BETWEEN _size AND _size + 2")
    ).drop("_present", "_rank", "_size")
