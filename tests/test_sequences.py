"""Test that ordered operators match standard window functions for any key split, and that slice sizes are bounded."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, row_number

from tests.support import physical_plan, limit_rows_per_task, to_sorted_tuples
from tocsin.operators.episodes import timer_episodes
from tocsin.operators.sequences import Sequences, last_rows
from tocsin.session import overridden


@pytest.fixture(scope="module")
def rows(spark):
    return spark.range(600, numPartitions=3).selectExpr(
        "id AS seq",
        "CASE WHEN id % 2 = 0 THEN 'hot' WHEN id % 3 > 0 THEN string(id % 31) END AS key",
        "nullif(pmod(hash(id), 7), 0) AS time",
        "nullif(pmod(hash(id, 1), 100), 0) AS value",
    )


@pytest.mark.parametrize("keys", [["key"], []])
@pytest.mark.parametrize("task_rows", [1, 2, 70, 10_000])
def test_results_are_independent_of_slice_boundaries(spark, rows, keys, task_rows):
    value = col("value")
    with limit_rows_per_task(spark, task_rows):
        sequences = Sequences.of(rows, keys, ["time", "seq"])
    assert sequences.is_cut == (task_rows < 600)
    result = (
        sequences.look_back(
            3, lambda window: {"third_last": lag(value, 3).over(window)}
        )
        .numbered("place")
        .sized("size")
        .running_max("earlier_high", value, include_own=False)
    )
    reference_window = Window.partitionBy(*keys).orderBy("time", "seq")
    expected_df = rows.select(
        "*",
        lag(value, 3).over(reference_window),
        row_number().over(reference_window),
        F.count("*").over(Window.partitionBy(*keys)),
        F.max(value).over(reference_window.rowsBetween(Window.unboundedPreceding, -1)),
    )
    assert to_sorted_tuples(result.rows) == to_sorted_tuples(expected_df)


def test_hot_key_is_split_even_with_identical_timestamps(spark):
    df = spark.range(90_000).selectExpr(
        "id AS seq", "if(id % 3 = 0, -1, id % 500) AS key", "0 AS time"
    )
    with limit_rows_per_task(spark, 2_000):
        sequences = Sequences.of(df, ["key"], ["time", "seq"])
    assert (
        sequences.sliced.groupBy(*sequences.slice_keys)
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 4_000
    )
    assert sequences.cut_rows.select("key").distinct().collect() == [(-1,)]


def test_last_rows_applies_window_group_limit_before_shuffle(spark, rows):
    latest_df = last_rows(rows, ["key"], ["seq"], 3)
    assert "row_number(), 3, Partial" in physical_plan(latest_df)
    with overridden(spark, {"spark.sql.optimizer.windowGroupLimitThreshold": 2}):
        assert to_sorted_tuples(
            last_rows(rows, ["key"], ["seq"], 3)
        ) == to_sorted_tuples(latest_df)


def reference_episodes(alarms):
    episodes = []
    for key, time, seq, duration, count in sorted(alarms):
        has_open_episode = (
            episodes and episodes[-1]["key"] == key and time < episodes[-1]["deadline"]
        )
        if has_open_episode and episodes[-1]["duration"] == duration:
            episodes[-1]["count"] += count
            continue
        if has_open_episode:
            episodes[-1]["displaced"] = True
        new_episode = {
            "key": key,
            "seq": seq,
            "duration": duration,
            "deadline": time + duration,
        }
        episodes.append(new_episode | {"count": count, "displaced": False})
    return sorted(tuple(episode.values()) for episode in episodes)


@pytest.mark.parametrize(
    ("durations", "task_rows"),
    [([7], 10_000), ([7], 40), ([7], 1), ([90], 5), ([7] * 30 + [3, 40], 16)],
)
def test_timer_episodes_match_sequential_reference(spark, durations, task_rows):
    rng = random.Random(task_rows)
    # The hot key has no inactivity gaps, so each of its episodes depends on all earlier ones.
    alarms = [
        (
            rng.choice("hhhhhhabc"),
            rng.randrange(-100, 200),
            seq,
            rng.choice(durations),
            rng.randrange(1, 3),
        )
        for seq in range(700)
    ]
    alarms_df = spark.createDataFrame(
        alarms, "key string, time bigint, seq bigint, duration int, alarm_count int"
    )
    with limit_rows_per_task(spark, task_rows), overridden(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 13}
    ):
        episodes_df = timer_episodes(Sequences.of(alarms_df, ["key"], ["time", "seq"]))
        actual = to_sorted_tuples(
            episodes_df.select(
                "key", "seq", "duration", "deadline", "alarm_count", "displaced"
            )
        )
    assert actual == reference_episodes(alarms)
