"""Processing-time timer episodes, which expire even when no further alarm arrives."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

_EPISODE_STATE_SCHEMA = "first_seq bigint, opened_ms bigint, alarm_count bigint"


def _preaggregate_by_template(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Aggregate each Arrow batch to one row per template, so that a hot key shuffles few rows to its task."""
    for batch in batches:
        partial_aggs = (
            pa.table(batch)
            .group_by("alarm_id", use_threads=False)
            .aggregate([("seq", "min"), ("seq", "count")])
        )
        yield from partial_aggs.to_batches()


def wall_clock_episodes(alarms_df: DataFrame, duration_ms: int) -> DataFrame:
    """Stream each template's episodes as they expire, with the processing times ``opened_ms`` and ``expired_ms``.

    All alarms in a batch are treated as arriving at the batch's start time.
    """

    def update_state(
        key: tuple[str], pdf_iter: Iterable[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        now = state.getCurrentProcessingTimeMs()
        first_seq, opened_ms, count = state.getOption or (None, now, 0)
        if opened_ms + duration_ms <= now:
            episode = {
                "first_seq": first_seq,
                "opened_ms": opened_ms,
                "alarm_count": count,
                "expired_ms": now,
            }
            yield pd.DataFrame([{"alarm_id": key[0], **episode}])
            opened_ms, count = now, 0
        for pdf in pdf_iter:
            if not state.hasTimedOut:
                min_seq = int(pdf["seq_min"].min())
                first_seq = min(first_seq, min_seq) if count else min_seq
                count += int(pdf["seq_count"].sum())
        if count:
            state.update((first_seq, opened_ms, count))
            state.setTimeoutDuration(opened_ms + duration_ms - now)
        else:
            state.remove()

    counts_df = alarms_df.select("alarm_id", "seq").mapInArrow(
        _preaggregate_by_template, "alarm_id string, seq_min bigint, seq_count bigint"
    )
    # A restarted query runs no batch until it has input. Heartbeat rows, all filtered out, force it to check timeouts.
    heartbeat_df = (
        alarms_df.sparkSession.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", 1)
        .load(numPartitions=1)
    )
    input_df = counts_df.union(
        heartbeat_df.where("value < 0").selectExpr("'' AS alarm_id", "value", "value")
    )
    return input_df.groupBy("alarm_id").applyInPandasWithState(
        update_state,
        outputStructType=f"alarm_id string, {_EPISODE_STATE_SCHEMA}, expired_ms bigint",
        stateStructType=_EPISODE_STATE_SCHEMA,
        outputMode="append",
        timeoutConf=GroupStateTimeout.ProcessingTimeTimeout,
    )
