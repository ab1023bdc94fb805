"""Timer episodes: a key's first alarm starts a timer, and the first alarm after it expires starts the next one.

Each episode's start depends on all previous episodes, which window functions cannot express, so a Python task
scans the sorted rows. An episode's first row is called its opener. Keys split into slices still run in parallel:

1. each slice builds a transition table from every possible incoming deadline to its last open episode;
2. the transition tables are chained per key to resolve the episode carried into each slice;
3. each slice is scanned starting from that episode, and the partial episodes are aggregated.

A transition table has at most one entry per timestamp within the slice's first timer duration, and usually just one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    size,
    sort_array,
    struct,
)

from tocsin.functions.values import MAX_LONG, saturating_add
from tocsin.operators.sequences import Sequences

_EXITS_SCHEMA = "duration bigint, up_to array<bigint>, exits array<bigint>"


def _change_mask(table: pa.Table, columns: Sequence[str]) -> np.ndarray:
    """Return a mask of the rows that differ from the previous row in any of ``columns``."""
    changed = np.zeros(table.num_rows, dtype=bool)
    for name in columns:
        codes = (
            table[name]
            .combine_chunks()
            .dictionary_encode(null_encoding="encode")
            .indices.to_numpy()
        )
        changed[1:] |= codes[1:] != codes[:-1]
    return changed


@dataclass(frozen=True)
class _EpisodeScanner:
    """The three steps of the episode scan, executed in Python workers."""

    slice_keys: list[str]
    time: str
    tiebreak: str

    @property
    def opener_columns(self) -> list[str]:
        return [self.time, self.tiebreak, "duration", "deadline"]

    def successors(self, table: pa.Table) -> np.ndarray:
        """For each sorted row, return the index of the next opener, assuming that row starts an episode."""
        times = table[self.time].to_numpy()
        unique_times = np.unique(times)
        group_offsets = np.cumsum(
            _change_mask(table, [*self.slice_keys, "duration"])
        ) * (len(unique_times) + 1)
        deadline_ranks = group_offsets + np.searchsorted(
            unique_times, table["deadline"].to_numpy()
        )
        next_indexes = np.searchsorted(
            group_offsets + np.searchsorted(unique_times, times), deadline_ranks
        )
        return np.maximum(next_indexes, np.arange(1, len(times) + 1))

    def list_exits(self, table: pa.Table) -> pa.Table:
        """Step 1: map incoming deadlines of at most ``up_to[i]`` to the slice's last opener, the i-th in ``exits``."""
        table = table.sort_by([(self.time, "ascending"), (self.tiebreak, "ascending")])
        successors = self.successors(table)
        num_rows = table.num_rows
        last = np.where(successors == num_rows, np.arange(num_rows), successors)
        while not np.array_equal(compressed := last[last], last):
            last = compressed
        # A carried-over episode cannot outlast one opened by the first row, so the scan starts no later than
        # that row's successor.
        up_to, starts = np.unique(
            table[self.time].to_numpy()[: successors[0]], return_index=True
        )
        if successors[0] < num_rows:
            up_to, starts = np.append(up_to, MAX_LONG), np.append(starts, successors[0])
        is_run_end = np.append(last[starts][1:] != last[starts][:-1], True)
        exits = np.column_stack(
            [
                table[name].to_numpy()[last[starts][is_run_end]]
                for name in self.opener_columns
            ]
        )
        first_row = {
            name: table[name].slice(0, 1) for name in (*self.slice_keys, "duration")
        }
        return pa.table(
            first_row | {"up_to": [up_to[is_run_end]], "exits": [exits.ravel()]}
        )

    def chain_exits(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Step 2: yield the opener of the preceding episode for every slice except a key's first."""
        current_key, opener = None, None
        for row in (
            batch.slice(index, 1)
            for batch in batches
            for index in range(batch.num_rows)
        ):
            row_key = [row[name][0].as_py() for name in self.slice_keys[:-1]]
            exit_index = 0
            if row_key == current_key:
                carryover = {
                    name: pa.array([value], pa.int64())
                    for name, value in opener.items()
                }
                yield pa.record_batch(
                    {name: row[name] for name in self.slice_keys} | carryover
                )
                if opener["duration"] == row["duration"][0].as_py():
                    exit_index = np.searchsorted(
                        row["up_to"][0].values.to_numpy(), opener["deadline"]
                    )
            exits = (
                row["exits"][0].values.to_numpy().reshape(-1, len(self.opener_columns))
            )
            if exit_index < len(exits):
                current_key, opener = row_key, dict(
                    zip(self.opener_columns, exits[exit_index], strict=True)
                )

    def walk(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Step 3: reduce sorted rows to their openers, buffering only the open episode between batches."""
        open_episode = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            if open_episode is not None:
                table = pa.concat_tables(
                    [open_episode.drop_columns("displaced"), table]
                )
            episodes = self._episodes(table)
            yield from episodes.slice(0, episodes.num_rows - 1).to_batches()
            open_episode = episodes.slice(episodes.num_rows - 1)
        if open_episode is not None:
            yield from open_episode.to_batches()

    def _episodes(self, table: pa.Table) -> pa.Table:
        successors = self.successors(table).tolist()
        opener_indexes = [0]
        while (next_index := successors[opener_indexes[-1]]) < len(successors):
            opener_indexes.append(next_index)
        openers = table.take(opener_indexes)
        counts = np.add.reduceat(table["alarm_count"].to_numpy(), opener_indexes)
        before_deadline = (
            openers[self.time].to_numpy()[1:] < openers["deadline"].to_numpy()[:-1]
        )
        displaced = np.append(
            before_deadline & ~_change_mask(openers, self.slice_keys)[1:], False
        )
        count_index = openers.schema.get_field_index("alarm_count")
        episodes = openers.set_column(
            count_index, openers.field(count_index), pa.array(counts)
        )
        return episodes.append_column("displaced", pa.array(displaced))


def timer_episodes(alarms: Sequences) -> DataFrame:
    """Group alarms into episodes and return the first row of each.

    Alarms are ordered by an integer time and a tiebreaker. Each row has a positive ``duration`` in the same time
    unit and represents ``alarm_count`` alarms. An alarm belongs to the open episode if it occurs before the
    deadline and has the same duration. The result includes each episode's ``alarm_count`` and ``deadline``, plus
    a ``displaced`` flag that is set if an alarm with a different duration ended it early.
    """
    time, tiebreak = alarms.order
    scanner = _EpisodeScanner(alarms.slice_keys, time, tiebreak)
    bigint_columns = {
        name: col(name).cast("bigint") for name in ("duration", "alarm_count")
    }
    deadline = saturating_add(col(time), col("duration"))
    alarms = alarms.transform(
        lambda df: df.withColumns({**bigint_columns, "deadline": deadline})
    )
    sliced_df = alarms.sliced
    if alarms.is_cut:
        sliced_df = sliced_df.unionByName(
            _inherited_episodes(alarms, scanner), allowMissingColumns=True
        )
    sorted_df = sliced_df.repartition(*scanner.slice_keys).sortWithinPartitions(
        *scanner.slice_keys, time, tiebreak
    )
    partial_df = sorted_df.mapInArrow(
        scanner.walk, f"{_ddl(sliced_df)}, displaced boolean"
    )
    if not alarms.is_cut:
        return partial_df
    group_keys = [*alarms.keys, *scanner.opener_columns]
    value_cols = [
        name
        for name in partial_df.columns
        if name not in (*group_keys, *scanner.slice_keys, "alarm_count")
    ]
    return partial_df.groupBy(*group_keys).agg(
        F.sum("alarm_count").alias("alarm_count"),
        *[F.max(name).alias(name) for name in value_cols],
    )


def with_distinct_values(
    episodes: DataFrame, alarms: Sequences, column: str
) -> DataFrame:
    """Replace each episode's array ``column`` with the distinct values from all its ``alarms``, sorted ascending."""
    opener = struct(*alarms.order)
    openers = episodes.select(*alarms.keys, *alarms.order, opener.alias("_opens"))
    non_empty = alarms.rows.filter(size(column) > 0).select(
        *alarms.keys, *alarms.order, column
    )
    with_openers = non_empty.join(openers, [*alarms.keys, *alarms.order], "full")
    labelled = alarms.with_rows(with_openers).running_max("_opener", col("_opens")).rows
    exploded = labelled.select(*alarms.keys, "_opener.*", explode(column).alias(column))
    aggregated = exploded.groupBy(*alarms.keys, *alarms.order).agg(
        sort_array(collect_set(column)).alias(column)
    )
    joined = episodes.drop(column).join(
        aggregated, [*alarms.keys, *alarms.order], "left"
    )
    return joined.withColumn(column, coalesce(column, array()))


def _inherited_episodes(alarms: Sequences, scanner: _EpisodeScanner) -> DataFrame:
    """Return the preceding episode's opener, with an ``alarm_count`` of 0, for each slice after a split key's first."""
    df = alarms.cut_rows.select(*scanner.slice_keys, *scanner.opener_columns)
    exits_schema = f"{_ddl(df.select(*scanner.slice_keys))}, {_EXITS_SCHEMA}"
    exits = df.groupBy(*scanner.slice_keys).applyInArrow(
        lambda table: scanner.list_exits(table), exits_schema
    )
    sorted_exits = exits.repartition(*alarms.keys).sortWithinPartitions(
        *scanner.slice_keys
    )
    return sorted_exits.mapInArrow(scanner.chain_exits, _ddl(df)).withColumn(
        "alarm_count", lit(0)
    )


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"{name} {data_type}" for name, data_type in df.dtypes)
