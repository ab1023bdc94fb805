"""Streaming jobs that escalate alarms produced by external matchers."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    expr,
    isnull,
    lit,
    timestamp_millis,
)

from tocsin.analysis.sketches import frequent_items, merge_frequent_counts
from tocsin.escalation_settings import FIVE_MINUTES, THRESHOLD, TIMER_MS, TIMER_UNIT_MS
from tocsin.functions.notices import timer_notice
from tocsin.functions.values import (
    MAX_LONG,
    SECOND_MS,
    saturating_add,
    first_items,
    last_items,
)
from tocsin.jobs.definition import stream_job
from tocsin.operators.alarms import with_faults
from tocsin.operators.count_windows import filter_finite_scores, with_mean_score
from tocsin.operators.lateness import was_closed, with_high_water_mark
from tocsin.operators.time_windows import (
    merge_evidence,
    panes_with_evidence,
    threshold_notifications,
)
from tocsin.session import cached
from tocsin.sinks.delivery import Sink
from tocsin.sinks.retention import RetainedAlarms
from tocsin.sinks.tables import UpsertTable, VersionedTable
from tocsin.streaming.carried import (
    EpisodeTimers,
    HighWaterMark,
    OpenWindows,
    RecentAlarms,
    union_carried_rows,
)
from tocsin.streaming.job import Stage, StreamJob
from tocsin.streaming.wall_clock import wall_clock_episodes
from tocsin.streaming.windows import WindowStream

_VALID_KEY_AND_TIME_FILTER = "alarm_id IS NOT NULL AND test_time > 0"


@stream_job("alarm_feed", ordered=True)
def late_drop(job: StreamJob, feed: DataFrame) -> Sink:
    """Fire each five-minute window once when event time passes its end, routing late alarms to the ``late`` table.

    Spark's watermark only advances between batches, so lateness is checked per alarm before windowing. This keeps
    the result independent of batch boundaries.
    """
    notifications = job.output("notifications")
    late_table = job.table("late")
    high_water_mark = HighWaterMark(job, "event_time")
    windows = WindowStream(job, FIVE_MINUTES, "task_id", THRESHOLD)

    def route_by_lateness(batch: DataFrame, batch_id: int) -> None:
        previous_high_ms, _ = high_water_mark.advance(batch, col("test_time"), batch_id)
        is_late = was_closed(FIVE_MINUTES, FIVE_MINUTES.last_start(col("test_time")))
        with cached(with_high_water_mark(batch, previous_high_ms)) as alarms:
            late_table.append(alarms.filter(is_late), batch_id)
            windows.add(alarms.filter(~is_late), batch_id)

    fired_windows = (
        windows.closed()
        .filter(col("alarm_count") >= THRESHOLD)
        .withColumnRenamed("items", "task_ids")
    )
    job.add(
        Stage(
            "judge",
            feed.filter(_VALID_KEY_AND_TIME_FILTER),
            route_by_lateness,
            on_end=windows.end,
            order=col("seq"),
        )
    )
    job.add(Stage("notify", fired_windows, notifications.append))
    return notifications


@stream_job("alarm_feed")
def late_upsert(job: StreamJob, feed: DataFrame) -> UpsertTable:
    """Emit a five-minute window as soon as it has three alarms, then upsert updates with no limit on lateness."""
    window_keys = ["alarm_id", "start_ms"]
    notifications = job.keyed_table("notifications", window_keys)
    window_state = job.keyed_table("state/windows", window_keys)
    updated_at = F.max("updated_at").alias("updated_at")

    def upsert_windows(batch: DataFrame, batch_id: int) -> None:
        new_panes = panes_with_evidence(
            batch,
            FIVE_MINUTES,
            ["alarm_id"],
            "task_id",
            THRESHOLD,
            updated_at,
            with_oldest=True,
        )
        existing_windows = window_state.before(
            batch_id, keys_of=FIVE_MINUTES.assign(batch)
        )
        grouped = union_carried_rows(
            new_panes.withColumnRenamed("pane_ms", "start_ms"), existing_windows
        ).groupBy(*window_keys)
        merged = grouped.agg(
            F.sum("alarm_count").alias("alarm_count"),
            updated_at,
            first_items(merge_evidence("oldest"), THRESHOLD).alias("oldest"),
            last_items(merge_evidence("newest"), THRESHOLD).alias("newest"),
        )
        with cached(merged):
            window_state.upsert(merged, batch_id)
            columns = (
                "alarm_count",
                "array_max(oldest.seq) AS fired_seq",
                "updated_at",
                "newest.task_id AS task_ids",
            )
            fired_windows = merged.filter(col("alarm_count") >= THRESHOLD)
            notifications.upsert(
                fired_windows.selectExpr(*window_keys, *columns), batch_id
            )

    source = feed.selectExpr(
        "seq", "received_at AS updated_at", "alarm_id", "task_id", "test_time"
    )
    source = source.filter(_VALID_KEY_AND_TIME_FILTER)
    job.add(Stage("revise", source, upsert_windows))
    return notifications


@stream_job("alarm_feed", ordered=True)
def moving_score(job: StreamJob, feed: DataFrame, size: int = 5) -> Sink:
    """Compute each alarm's moving average score over its task's latest alarms (five by default)."""
    scores = job.output("scores")
    recent_alarms = RecentAlarms(job, "task_id", size, ["score"])

    def write_moving_averages(batch: DataFrame, batch_id: int) -> None:
        with recent_alarms.frames(batch, batch_id) as frames:
            mean_scores = with_mean_score(frames).select(
                "seq", "task_id", "first_seq", "sample_count", "mean_score"
            )
            scores.append(mean_scores, batch_id)

    job.add(
        Stage(
            "average",
            filter_finite_scores(feed, "task_id"),
            write_moving_averages,
            order=col("seq"),
        )
    )
    return scores


@stream_job("alarm_feed", ordered=True)
def timer_event_time(
    job: StreamJob, feed: DataFrame, allowed_delay_ms: int = SECOND_MS
) -> Sink:
    """Run five-second event-time timers and record the number of late alarms dropped per batch."""
    episodes = job.output("episodes")
    dropped_counts = job.table("dropped_counts")

    def write_episodes(expired_timers: DataFrame, batch_id: int) -> None:
        columns = (
            "tick AS start_ms",
            "seq AS first_seq",
            "alarm_count",
            f"alarm_count >= {THRESHOLD} AS fired",
        )
        episodes.append(expired_timers.selectExpr("alarm_id", *columns), batch_id)

    high_water_mark = HighWaterMark(job, "event_time")
    timers = EpisodeTimers(job)

    def advance_timers(batch: DataFrame, batch_id: int) -> None:
        previous_high_ms, high_ms = high_water_mark.advance(
            batch, col("test_time"), batch_id
        )
        is_late = expr(f"high_ms - test_time > {allowed_delay_ms}").eqNullSafe(True)
        with cached(with_high_water_mark(batch, previous_high_ms)) as alarms:
            dropped_counts.append(
                alarms.agg(count_if(is_late).alias("dropped_alarms")), batch_id
            )
            columns = (
                "alarm_id",
                "test_time AS tick",
                "seq",
                f"{TIMER_MS}L AS duration",
            )
            timer_alarms = alarms.filter(~is_late).selectExpr(*columns)
            write_episodes(
                timers.advance(
                    timer_alarms, (high_ms or 0) - allowed_delay_ms, batch_id
                ),
                batch_id,
            )

    source = feed.filter(_VALID_KEY_AND_TIME_FILTER).select(
        "seq", "alarm_id", "test_time"
    )
    job.add(
        Stage(
            "time",
            source,
            advance_timers,
            on_end=partial(timers.end, write_episodes),
            order=col("seq"),
        )
    )
    return episodes


def _own_policy_notifications(
    expired_timers: DataFrame, window_alarms: DataFrame
) -> DataFrame:
    timer_notifications = expired_timers.filter("alarm_count >= threshold").select(
        lit("timer").alias("kind"),
        "alarm_id",
        col("seq").alias("first_seq"),
        col("tick").alias("start_ms"),
        saturating_add(col("tick"), col("duration")).alias("end_ms"),
        "alarm_count",
        "threshold",
        array().cast("array<string>").alias("task_ids"),
    )
    window_notifications = threshold_notifications(
        window_alarms, FIVE_MINUTES, ["alarm_id"], "task_id"
    ).withColumns(
        {
            "kind": lit("window"),
            "end_ms": FIVE_MINUTES.end(col("start_ms")),
            "task_ids": col("newest.task_id"),
        }
    )
    return timer_notifications.union(
        window_notifications.select(timer_notifications.columns)
    )


@stream_job("alarm_feed")
def own_policy_escalation(
    job: StreamJob, feed: DataFrame, allowed_delay_ms: int = SECOND_MS
) -> Sink:
    """Escalate with timers and five-minute windows, using the duration and threshold of each group's first alarm.

    A group closes when the watermark (maximum event time minus the allowed delay) reaches its end. Alarms that are
    eligible for neither a timer nor a window are written to the ``rejected`` table.
    """
    notifications = job.output("notifications")
    rejected_table = job.table("rejected")
    high_water_mark = HighWaterMark(job, "event_time")
    timers = EpisodeTimers(job)
    windows = OpenWindows(job, FIVE_MINUTES)
    has_timer = expr("sign(interval_min) * sign(window_size) <=> 1")
    has_window = expr("strategy <=> 'time'")
    product_sql = (
        f"try_multiply(try_multiply(interval_min, window_size), {TIMER_UNIT_MS})"
    )
    duration_sql = f"coalesce({product_sql}, {MAX_LONG}) AS duration"
    rejection_rules = {
        "no_key": isnull("alarm_id"),
        "no_time": isnull("test_time"),
        "bad_threshold": expr("threshold IS NULL OR threshold < 1"),
        "no_timer_or_window": ~(has_timer | has_window),
    }

    def escalate(batch: DataFrame, batch_id: int) -> None:
        checked_alarms = with_faults(batch, rejection_rules)
        rejected_table.append(checked_alarms.filter("size(faults) > 0"), batch_id)
        valid_alarms = checked_alarms.filter("size(faults) = 0")
        max_event_times = high_water_mark.advance(
            valid_alarms, col("test_time"), batch_id
        )
        previous_watermark, watermark = (
            ~MAX_LONG if high_ms is None else max(high_ms - allowed_delay_ms, ~MAX_LONG)
            for high_ms in max_event_times
        )
        timer_alarms = valid_alarms.filter(has_timer).selectExpr(
            "alarm_id", "test_time AS tick", "seq", duration_sql, "threshold"
        )
        is_behind_watermark = col("tick") < previous_watermark
        timer_alarms = timer_alarms.filter(~is_behind_watermark).union(
            timers.still_in_time(
                timer_alarms.filter(is_behind_watermark), previous_watermark, batch_id
            )
        )
        window_alarms = valid_alarms.filter(
            has_window & (windows.window_end > previous_watermark)
        )
        window_alarms = window_alarms.select(
            "alarm_id", "test_time", "seq", "threshold", "task_id"
        )
        closed_groups = timers.advance(
            timer_alarms, watermark, batch_id
        ), windows.advance(window_alarms, watermark, batch_id)
        notifications.append(_own_policy_notifications(*closed_groups), batch_id)

    def flush_state(expired_timers: DataFrame, batch_id: int) -> None:
        notifications.append(
            _own_policy_notifications(expired_timers, windows.end()), batch_id
        )

    on_end = partial(timers.end, flush_state)
    job.add(
        Stage(
            "escalate",
            feed,
            escalate,
            on_end=on_end,
            order=col("test_time"),
            takes_late_rows=True,
        )
    )
    return notifications


@stream_job("alarm_feed")
def alarm_retention(
    job: StreamJob, feed: DataFrame, keep_days: int = 3, every_batches: int = 360
) -> RetainedAlarms:
    """Store alarms in daily partitions, periodically rolling up expired partitions and compacting the rest."""
    table = RetainedAlarms(job.spark, job.folder.child("alarm_table").path)

    def write_alarms(batch: DataFrame, batch_id: int) -> None:
        table.add(batch, batch_id)
        if (batch_id + 1) % every_batches == 0:
            table.retain(keep_days)

    job.add(Stage("store", feed, write_alarms, on_end=partial(table.retain, keep_days)))
    return table


@stream_job("alarm_feed")
def timer_wall_clock(
    job: StreamJob, feed: DataFrame, duration_ms: int = TIMER_MS
) -> Sink:
    """Run processing-time timers (five seconds by default), which fire even when the feed is idle."""
    notifications = job.output("notifications")
    episodes = wall_clock_episodes(feed.filter("alarm_id IS NOT NULL"), duration_ms)
    fired_episodes = episodes.filter(col("alarm_count") >= THRESHOLD).select(
        "alarm_id",
        "first_seq",
        timestamp_millis("opened_ms").alias("opened_at"),
        timestamp_millis("expired_ms").alias("expired_at"),
        "alarm_count",
        timer_notice("alarm_id").alias("notice"),
    )

    def write_notifications(batch: DataFrame, batch_id: int) -> None:
        # Most batches only check for timeouts. Write the first one even if it is empty, to create the table.
        with cached(batch):
            if batch.count() or batch_id == 0:
                notifications.append(batch, batch_id)

    job.add(Stage("time", fired_episodes, write_notifications, waits_for_timers=True))
    return notifications


@stream_job("alarm_feed")
def frequent_tasks(
    job: StreamJob, feed: DataFrame, share: float = 0.001
) -> VersionedTable:
    """Track tasks that raise at least a given share of all alarms (0.1% by default), using a fixed-size sketch."""
    sketch_state = job.state("counters")
    output_table = job.replaced_table("frequent_tasks")
    capacity = round(4 / share)

    def update_counts(batch: DataFrame, batch_id: int) -> None:
        sketch_state.publish(
            merge_frequent_counts(
                sketch_state.before(batch_id), batch, "task_id", capacity
            ),
            batch_id,
        )
        heavy_hitters = frequent_items(sketch_state.before(batch_id + 1), share)
        output_table.publish(
            heavy_hitters.toDF("task_id", "estimated_alarms", "total_alarms"), batch_id
        )

    job.add(Stage("count", feed.select("task_id").dropna(), update_counts))
    return output_table
