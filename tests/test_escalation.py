"""Tests for window and run boundaries against hand-computed results."""

from functools import reduce

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat

from tests.deployment import alarm
from tests.support import (
    frame,
    physical_plan,
    limit_rows_per_task,
    to_sorted_tuples,
    write_tables,
)
from tocsin.operators.reducers import OrderedReducer, longest_rise, reduce_windows
from tocsin.operators.time_windows import TimeWindows, threshold_notifications
from tocsin.plans.runs import queries as runs
from tocsin.plans.windows.queries import threshold_sliding, window_score_stats
from tocsin.session import overridden


def alarms_at(times, unit_ms=1, **overrides):
    return [
        alarm(seq, time * unit_ms, **overrides)
        for seq, time in enumerate(times, start=1)
    ]


@pytest.mark.parametrize(
    ("windows", "starts"),
    [
        (
            TimeWindows(5000, 3000),
            {0: [-3000, 0], 2000: [0], 3000: [0, 3000], 5000: [3000], -1: [-3000]},
        ),
        (TimeWindows(5000, 3000, -1000), {6000: [2000, 5000]}),
        (TimeWindows(2000, 3000), {1999: [0], 2000: [], -1: []}),
        (TimeWindows.tumbling(300_000), {1536268066000: [1536267900000], -(2**63): []}),
        (TimeWindows(2, 1), {2**63 - 1: [2**63 - 2, 2**63 - 1]}),
    ],
)
def test_window_assignment(spark, windows, starts):
    assigned_df = windows.assign(frame(spark, "alarm_feed", alarms_at(starts))).select(
        "test_time", "start_ms"
    )
    assert to_sorted_tuples(assigned_df) == sorted(
        (time, start) for time in starts for start in starts[time]
    )


@pytest.mark.parametrize("settings", [(0, 3), (-5, 3), (5, 0), (5, 3, 3), (5, 3, -3)])
def test_rejects_invalid_window_settings(settings):
    with pytest.raises(ValueError):
        TimeWindows(*settings)


def test_notification_uses_first_arrival_threshold_and_lists_latest_arrivals(spark):
    rows = [
        alarm(1, 9, threshold=2),
        alarm(2, 1, threshold=9),
        alarm(3, 5, task_id=None),
        alarm(4, 10),
        alarm(5, 11),
    ]
    notifications_df = threshold_notifications(
        frame(spark, "alarm_feed", rows),
        TimeWindows.tumbling(10),
        ["alarm_id"],
        "task_id",
    )
    assert to_sorted_tuples(
        notifications_df.select(
            "start_ms", "alarm_count", "threshold", "newest.task_id"
        )
    ) == [(0, 3, 2, ["2", None])]


@pytest.mark.parametrize(
    ("query", "minutes", "expected"),
    [
        (runs.run_tumbling, [0, 10, 39, 50, 60, 100, 110, 140, 150, 160, 161], ["123"]),
        (runs.run_tumbling, [500, 10, 20, 30, 40], ["123"]),
        (runs.run_sliding, [0, 10, 20, 30, 59, 70], ["12345"]),
    ],
)
def test_run_duration_limit_is_exclusive(spark, tmp_path, query, minutes, expected):
    data_dir = write_tables(
        tmp_path, alarm_feed=alarms_at(minutes, 60_000, strategy="count")
    )
    assert [
        "".join(row.task_ids) for row in query(spark, data_dir).collect()
    ] == expected


def test_alarm_at_deadline_starts_new_episode(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, alarm_feed=alarms_at([0, 1200, 4999, 5000, 9000, 20000])
    )
    episodes_df = runs.timer_episodes_replay(spark, data_dir).select(
        "start_ms", "alarm_count", "fired"
    )
    assert to_sorted_tuples(episodes_df) == [
        (0, 3, True),
        (5000, 2, False),
        (20000, 1, False),
    ]


def test_custom_reducer_preserves_arrival_order_across_slices(spark):
    concat_reducer = OrderedReducer(
        {"text": col("task_id")},
        lambda acc, x: {"text": concat(acc.text, x.text)},
        "text",
    )
    alarms_df = frame(spark, "alarm_feed", reversed(alarms_at(range(9, 0, -1))))
    with limit_rows_per_task(spark, 2):
        reduced_df = reduce_windows(
            alarms_df, TimeWindows.tumbling(10), ["alarm_id"], {"tasks": concat_reducer}
        )
    assert to_sorted_tuples(reduced_df) == [("a", 0, 9, "123456789")]


def test_longest_rise_spans_chunks_of_large_window(spark):
    alarms_df = spark.range(30_000).selectExpr(
        "id AS seq", "'a' AS alarm_id", "0L AS test_time", "id % 9001 AS score"
    )
    with limit_rows_per_task(spark, 4096):
        reduced_df = reduce_windows(
            alarms_df,
            TimeWindows.tumbling(10),
            ["alarm_id"],
            {"rise": longest_rise(col("score"))},
        )
    assert to_sorted_tuples(reduced_df) == [("a", 0, 30_000, 9001)]


@pytest.mark.parametrize("task_rows", [4000, 10**6])
def test_non_associative_reducer_is_exact_for_any_task_size(spark, task_rows):
    alarms_df = spark.range(10_005).selectExpr(
        "id AS seq", "if(id < 5, 'a', NULL) AS alarm_id", "0L AS test_time"
    )
    checksum_reducer = OrderedReducer(
        {"sum": col("seq")},
        lambda acc, x: {"sum": (31 * acc.sum + x.sum) % 1_000_003},
        "sum",
    )
    with limit_rows_per_task(spark, task_rows):
        actual = to_sorted_tuples(
            reduce_windows(
                alarms_df,
                TimeWindows.tumbling(10),
                ["alarm_id"],
                {"checksum": checksum_reducer},
            )
        )
    seqs_by_key = {None: range(5, 10_005), "a": range(5)}
    expected_checksums = {
        key: reduce(lambda acc, x: (31 * acc + x) % 1_000_003, seqs)
        for key, seqs in seqs_by_key.items()
    }
    assert actual == [
        (key, 0, len(seqs), expected_checksums[key])
        for key, seqs in seqs_by_key.items()
    ]


def test_large_threshold_does_not_raise_row_limit_for_other_panes(spark):
    alarms_df = spark.range(3000).selectExpr(
        "id AS seq",
        "'a' AS alarm_id",
        "id AS task_id",
        "id AS test_time",
        "if(id IN (1000, 1500), 900, 3) AS threshold",
    )
    notifications_df = threshold_notifications(
        alarms_df, TimeWindows(2000, 1000), ["alarm_id"], "task_id"
    )
    actual = to_sorted_tuples(
        notifications_df.selectExpr("start_ms", "size(newest)", "newest[0].seq")
    )
    assert actual == [(-1000, 3, 997), (0, 3, 1997), (1000, 900, 2100), (2000, 3, 2997)]
    limit_lines = [
        line
        for line in physical_plan(notifications_df).splitlines()
        if "WindowGroupLimit" in line
    ]
    assert limit_lines and all("row_number(), 3," in line for line in limit_lines)


def test_sliding_windows_do_not_shuffle_exploded_panes(spark, awkward_dir):
    plan = physical_plan(threshold_sliding(spark, awkward_dir))
    downstream_plan, explode_node, _ = plan.partition("Generate explode")
    assert (
        explode_node
        and "Aggregate" in downstream_plan
        and "Exchange" not in downstream_plan
    )


@pytest.mark.parametrize(
    ("size", "slide", "offset"),
    [(6, 1, 0), (5, 3, -1), (2, 3, 1), (1, 70, 0), (4, 4, 1)],
)
def test_windows_are_complete_and_fire_once_across_partition_boundaries(
    spark, size, slide, offset
):
    rows = [
        alarm(
            seq,
            seq * 37 % 499 - 250,
            threshold=(1, 3, 4, 17)[seq % 4],
            task_id=str(seq % 9) if seq % 5 else None,
        )
        for seq in range(1500)
    ]
    rows += rows[::7]
    expected = []
    for start in range(-300 * slide + offset, 300, slide):
        window_rows = sorted(
            (row for row in rows if start <= row["test_time"] < start + size),
            key=lambda row: row["seq"],
        )
        if window_rows and len(window_rows) >= (
            threshold := window_rows[0]["threshold"]
        ):
            expected.append(
                (
                    "a",
                    start,
                    len(window_rows),
                    [row["task_id"] for row in window_rows[-threshold:]],
                )
            )
    invalid_rows = [alarm(-1, None, threshold=1), alarm(-2, alarm_id=None, threshold=1)]
    alarms_df = frame(spark, "alarm_feed", rows + invalid_rows)
    notifications_df = threshold_notifications(
        alarms_df, TimeWindows(size, slide, offset), ["alarm_id"], "task_id"
    )
    assert (
        to_sorted_tuples(
            notifications_df.select(
                "alarm_id", "start_ms", "alarm_count", "newest.task_id"
            )
        )
        == expected
    )


@pytest.mark.parametrize("windows", [TimeWindows(4, 2), TimeWindows.tumbling(4)])
def test_pane_aggregation_matches_direct_grouping_for_null_keys_and_extreme_timestamps(
    spark, windows
):
    times = [*range(-(2**63), -(2**63) + 8), -1, 0, 2**63 - 2, 2**63 - 1]
    alarms_df = frame(
        spark,
        "alarm_feed",
        [*alarms_at(times), *alarms_at(times, alarm_id=None), alarm(0, None)],
    )
    merged_df = windows.group_panes(
        windows.panes(alarms_df, ["alarm_id"]), ["alarm_id"], F.sum("alarm_count")
    )
    assert to_sorted_tuples(merged_df) == to_sorted_tuples(
        windows.group(alarms_df, ["alarm_id"]).count()
    )


@pytest.mark.parametrize(
    "query", [window_score_stats, runs.run_tumbling, runs.timer_episodes_replay]
)
def test_splitting_skewed_keys_scans_input_once(spark, awkward_dir, query):
    with limit_rows_per_task(spark, 50), overridden(
        spark, {"spark.sql.maxMetadataStringLength": 1000}
    ):
        assert physical_plan(query(spark, awkward_dir)).count("alarm_feed.parquet") == 1


def test_mean_and_median_of_large_scores_do_not_overflow(spark, tmp_path):
    data_dir = write_tables(tmp_path, alarm_feed=alarms_at([1, 2], score=1.5e308))
    assert (
        to_sorted_tuples(runs.moving_score(spark, data_dir).select("mean_score"))
        == [(1.5e308,)] * 2
    )
    assert to_sorted_tuples(
        window_score_stats(spark, data_dir).select("mean_score", "median_score")
    ) == [(1.5e308,) * 2]
