"""Order-dependent streaming operators that persist a few rows of state in a table between batches.

Spark's keyed state would send all of a key's rows in a batch to one task. Instead, the state rows are prepended
to the batch and both go through the batch operator, which splits hot keys. Results therefore match the
batch operator's regardless of batch boundaries, provided that the batches arrive in order.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit, posexplode

from tocsin.functions.values import MAX_LONG
from tocsin.operators.count_windows import sliding_frames
from tocsin.operators.episodes import timer_episodes, with_distinct_values
from tocsin.operators.lookups import join_lookup
from tocsin.operators.sequences import Sequences, last_rows
from tocsin.operators.time_windows import TimeWindows
from tocsin.session import cached, materialize
from tocsin.streaming.job import END_OF_INPUT, StreamJob
from tocsin.streaming.ordering import Step


def union_carried_rows(df: DataFrame, state_df: DataFrame | None) -> DataFrame:
    """Union ``df`` with the state rows from earlier batches, if any."""
    return (
        df if state_df is None else df.unionByName(state_df, allowMissingColumns=True)
    )


class HighWaterMark:
    """Tracks the maximum value seen in the stream so far."""

    def __init__(self, job: StreamJob, name: str) -> None:
        self._marks = job.state(name)

    def advance(
        self, df: DataFrame, value_col: Column, batch_id: int
    ) -> tuple[int | None, int | None]:
        """Update the high-water mark and return its old and new values, each None until a value has been seen."""
        state_df = self._marks.before(batch_id)
        old_mark = None if state_df is None else state_df.collect()[0][0]
        new_mark = df.agg(greatest(F.max(value_col), lit(old_mark))).collect()[0][0]
        self._marks.publish(
            df.sparkSession.sql("SELECT bigint(?) AS mark", [new_mark]), batch_id
        )
        return old_mark, new_mark


class RecentAlarms:
    """Sliding count windows. Stores each key's last frame and alarm count, and supports any number of keys."""

    def __init__(
        self, job: StreamJob, key: str, size: int, columns: Sequence[str]
    ) -> None:
        self._latest = job.keyed_table("state/recent_alarms", [key])
        self._key = key
        self._size = size
        self._columns = columns

    @contextmanager
    def frames(self, alarms_df: DataFrame, batch_id: int) -> Iterator[DataFrame]:
        """Yield the batch's alarms with their ``frame`` and per-key ``position``, then upsert the new state."""
        state_df = self._latest.before(batch_id, keys_of=alarms_df)
        df = alarms_df.selectExpr("*", "1L AS _weight", "true AS _is_new")
        if state_df is not None:
            # Weight the oldest stored alarm so that the running count includes all alarms before it.
            df = union_carried_rows(
                df,
                state_df.select("*", posexplode("frame")).selectExpr(
                    self._key,
                    "col.*",
                    "if(pos = 0, position - size(frame) + 1, 1) AS _weight",
                ),
            )
        framed = sliding_frames(df, [self._key], self._size, self._columns).running_sum(
            "position", col("_weight")
        )
        with cached(
            framed.rows.filter("_is_new").drop("_weight", "_is_new")
        ) as frames_df:
            yield frames_df
            latest_df = last_rows(
                frames_df.select(self._key, "position", "frame"),
                [self._key],
                ["position"],
                1,
            )
            self._latest.upsert(latest_df, batch_id)


class EpisodeTimers:
    """Timer episodes per template. Stores one row per open episode and buffers alarms ahead of the watermark.

    Alarms have ``alarm_id``, ``tick``, ``seq`` and ``duration``. An episode takes any other columns from its first
    alarm, except for the array column ``collect_col``, which collects the distinct values of all its alarms.
    """

    def __init__(self, job: StreamJob, collect_col: str | None = None) -> None:
        self._timers = job.state("open_timers")
        self._gathered = collect_col

    def advance(self, alarms_df: DataFrame, watermark: int, batch_id: int) -> DataFrame:
        """Process a batch and return the expired episodes. Later batches must have no alarms before ``watermark``."""
        df = union_carried_rows(
            alarms_df.withColumn("alarm_count", expr("1L")), self._waiting(batch_id)
        )
        return self._run(df, watermark, batch_id)

    def still_in_time(
        self, late_df: DataFrame, watermark: int, batch_id: int
    ) -> DataFrame:
        """Filter alarms behind the previous batch's ``watermark`` to those in an open episode of the same duration."""
        if (pending_df := self._waiting(batch_id)) is None:
            return late_df
        open_df = pending_df.filter(col("tick") <= watermark)
        open_df = open_df.selectExpr(
            "alarm_id", "duration", "struct(tick, seq) AS opener"
        )
        join_condition = expr("struct(tick, seq) > opener")
        return join_lookup(
            late_df, open_df, ["alarm_id", "duration"], "inner", join_condition
        ).drop("opener")

    def end(self, emit: Step) -> None:
        """Expire all remaining timers and emit their episodes as the final batch."""
        if (pending_df := self._waiting(END_OF_INPUT)) is not None:
            emit(self._run(pending_df, MAX_LONG, END_OF_INPUT), END_OF_INPUT)

    def _waiting(self, batch_id: int) -> DataFrame | None:
        state_df = self._timers.before(batch_id)
        return (
            None if state_df is None else state_df.filter("NOT expired").drop("expired")
        )

    def _run(self, df: DataFrame, watermark: int, batch_id: int) -> DataFrame:
        ready_alarms = Sequences.of(
            df.filter(col("tick") <= watermark), ["alarm_id"], ["tick", "seq"]
        )
        episodes_df = timer_episodes(ready_alarms)
        if self._gathered:
            episodes_df = with_distinct_values(
                materialize(episodes_df), ready_alarms, self._gathered
            )
        is_expired = (col("deadline") <= watermark).alias("expired")
        episodes_df = episodes_df.filter("NOT displaced").select(
            *df.columns, is_expired
        )
        buffered_df = df.filter(col("tick") > watermark).withColumn(
            "expired", lit(False)
        )
        self._timers.publish(episodes_df.union(buffered_df), batch_id)
        return self._timers.before(batch_id + 1).filter("expired").drop("expired")


class OpenWindows:
    """Buffers alarms until their tumbling windows close.

    They cannot be pre-aggregated when a window's first alarm, which may not have arrived yet, sets how many it lists.
    """

    def __init__(self, job: StreamJob, windows: TimeWindows) -> None:
        self._alarms = job.state("open_windows")
        self.window_end = windows.end(windows.last_start(col("test_time")))

    def advance(self, alarms_df: DataFrame, watermark: int, batch_id: int) -> DataFrame:
        """Process a batch and return all alarms in windows that end at or before ``watermark``."""
        df = union_carried_rows(alarms_df, self._alarms.before(batch_id))
        self._alarms.publish(
            df.filter(self.window_end > watermark).hint("rebalance"), batch_id
        )
        return df.filter(self.window_end <= watermark)

    def end(self) -> DataFrame | None:
        """Return the alarms in all windows that are still open, or None if no batch has been processed."""
        return self._alarms.before(END_OF_INPUT)
