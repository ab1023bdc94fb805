"""Test sketches, models and graph algorithms against exact results, brute-force references and held-out error."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tests.deployment import PING_TEMPLATE, Deployment, alarm, message
from tests.support import (
    assert_same_rows,
    at,
    limit_rows_per_task,
    run_sql,
    to_sorted_tuples,
    write_tables,
)
from tocsin.analysis.clipping import compute_sigma_clip_bounds
from tocsin.jobs.alarm_feed import frequent_tasks
from tocsin.operators.incidents import connected_components
from tocsin.plans.estimates import queries
from tocsin.plans.notifications.queries import incident_groups
from tocsin.sinks.tables import VersionedTable

INVALID_VALUES = [None, math.nan, math.inf]


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_quantiles_are_within_rank_error(spark, data_dir):
    exact = run_sql(
        """SELECT alarm_id, metric, list(value ORDER BY value)
           FROM (UNPIVOT probe_messages ON jitter, time_cost, dns_cost INTO NAME metric VALUE value)
           WHERE alarm_id IS NOT NULL AND isfinite(value) GROUP BY ALL ORDER BY 1, 2""",
        data_dir,
    )
    for actual, (*group, values) in zip(
        to_sorted_tuples(queries.approx_metric_quantiles(spark, data_dir)),
        exact,
        strict=True,
    ):
        assert actual[:3] == (*group, len(values))
        for estimate, quantile in zip(actual[3:], (0.5, 0.95, 0.99), strict=True):
            min_rank = math.floor((quantile - 0.002) * len(values))
            max_rank = math.ceil((quantile + 0.002) * len(values))
            assert estimate in values[max(min_rank - 1, 0) : max_rank + 1]


def test_daily_and_weekly_distinct_task_counts_are_within_tolerance(spark, tmp_path):
    daily_counts = {0: 30_000, 1: 3, 6: 500, 7: 1, 20: 1}
    tasks = {
        day: [""] + [f"{day // 2}/{index}" for index in range(1, size)]
        for day, size in daily_counts.items()
    }
    rows = [
        alarm(0, task_id=task, received_at=at(day * 86400 + 86399))
        for day in daily_counts
        for task in tasks[day] * 2
    ]
    rows += [alarm(0, task_id=None), alarm(0, alarm_id=None)]
    estimates = to_sorted_tuples(
        queries.approx_alarming_tasks(spark, write_tables(tmp_path, alarm_feed=rows))
    )
    for (_, date, count, *approx_counts), day in zip(
        estimates, daily_counts, strict=True
    ):
        weekly_tasks = {
            task
            for other_day in daily_counts
            if day - 6 <= other_day <= day
            for task in tasks[other_day]
        }
        assert (date, count) == (at(day * 86400).date(), 2 * daily_counts[day])
        assert approx_counts == pytest.approx(
            [daily_counts[day], len(weekly_tasks)], rel=0.03
        )


def assert_frequent_items(reported, exact_counts, min_support):
    total = sum(exact_counts.values())
    assert {
        task for task, count in exact_counts.items() if count >= min_support * total
    } <= {task for task, _, _ in reported}
    for task, estimate, reported_total in reported:
        assert reported_total == total
        assert (
            exact_counts[task]
            >= min_support / 2 * total
            >= abs(estimate - exact_counts[task])
        )


def test_frequent_tasks_meet_error_bounds_on_sample_data(spark, sample_dir):
    counts = dict(
        run_sql(
            "SELECT task_id, count(*) FROM alarm_feed WHERE task_id IS NOT NULL GROUP BY 1",
            sample_dir,
        )
    )
    assert_frequent_items(
        to_sorted_tuples(queries.approx_frequent_tasks(spark, sample_dir)),
        counts,
        0.001,
    )


def test_frequent_tasks_meet_error_bounds_with_bounded_state_across_restarts(
    spark, tmp_path
):
    job = Deployment(spark, tmp_path, frequent_tasks, share=0.05)
    counts = Counter()
    for batch in range(4):
        tasks = (
            ["steady"] * 45
            + [f"burst {batch}"] * 80 * batch
            + [f"{batch}/{index}" for index in range(200)] * 3
        )
        counts.update(tasks)
        job.send(alarm(0, task_id=task) for task in [*tasks, None])
        assert_frequent_items(to_sorted_tuples(job.catch_up()), counts, 0.05)
    assert len(job.tables.state("counters").read().first().counters) <= 80


def reference_sigma_clip(values):
    inliers, iterations = np.array(values), 0
    while iterations < 30 and inliers.max() > (
        upper_bound := inliers.mean() + 3 * inliers.std() + 1e-9
    ):
        inliers = inliers[inliers <= upper_bound]
        iterations = iterations + 1
    return (
        len(values),
        len(inliers),
        iterations,
        float(inliers.mean()),
        float(inliers.mean() + 3 * inliers.std()),
    )


@pytest.mark.parametrize("cells_per_doubling", [2, 8192])
def test_sigma_clip_is_exact_when_bounds_fall_inside_histogram_bins(
    spark, cells_per_doubling
):
    rng = random.Random(1)
    samples = {
        "constant": [0.1] * 30,
        "endless": [1.0] * 50 + [10.0**power for power in range(1, 41)],
        "smooth": [rng.lognormvariate(0, 0.4) for _ in range(3000)],
    }
    rows = [
        (name, value)
        for name, values in {**samples, "too few": [1.0] * 29}.items()
        for value in values
    ]
    bounds_df = compute_sigma_clip_bounds(
        spark.createDataFrame(rows, "alarm_id string, value double"), cells_per_doubling
    )
    assert_same_rows(
        to_sorted_tuples(bounds_df),
        [(name, *reference_sigma_clip(values)) for name, values in samples.items()],
    )


def test_sigma_clip_scans_dense_input_only_twice(spark):
    scan_count = spark.sparkContext.accumulator(0)
    values = np.random.default_rng(0).lognormal(0, 0.4, 2_000_000)

    def generate_batches(_):
        scan_count.add(1)
        yield pa.record_batch(
            {"value": np.random.default_rng(0).lognormal(0, 0.4, 2_000_000)}
        )

    df = (
        spark.range(1, numPartitions=1)
        .mapInArrow(generate_batches, "value double")
        .selectExpr("'a' AS alarm_id", "value")
    )
    assert_same_rows(
        to_sorted_tuples(compute_sigma_clip_bounds(df)),
        [("a", *reference_sigma_clip(values))],
    )
    assert scan_count.value == 2


def test_anomaly_scores_match_least_squares_fit(spark, data_dir):
    templates = run_sql(
        """SELECT alarm_id, list(seq), list(test_time % 86400000), list(value) FROM ${matched_messages}
           WHERE test_time > 0 AND value > 0 AND isfinite(value)
           GROUP BY 1 HAVING count(DISTINCT test_time % 86400000 // 3600000) >= 6""",
        data_dir,
    )
    expected = []
    for alarm_id, seqs, times, values in templates:
        angle = 2 * np.pi * np.array(times) / 86_400_000
        features = np.column_stack([np.ones_like(angle), np.sin(angle), np.cos(angle)])
        baselines = np.exp(
            features @ np.linalg.lstsq(features, np.log(values), rcond=None)[0]
        ).tolist()
        expected += [
            (seq, alarm_id, baseline, value / baseline)
            for seq, baseline, value in zip(seqs, baselines, values, strict=True)
        ]
    assert_same_rows(
        to_sorted_tuples(queries.learned_anomaly_scores(spark, data_dir)),
        sorted(expected),
    )


def test_anomaly_scores_are_one_for_pure_seasonality_and_exclude_invalid_rows(
    spark, tmp_path
):
    hourly_values = {
        hour: math.exp(1 + 0.5 * math.sin(hour * math.pi / 12)) for hour in range(1, 7)
    }
    rows = [
        message(hour, hour * 3_600_000, jitter=value)
        for hour, value in hourly_values.items()
    ]
    too_few_hours = [row | {"seq": -row["seq"], "alarm_id": "b"} for row in rows[1:]]
    invalid_rows = [
        message(10 + seq, jitter=value)
        for seq, value in enumerate([0.0, -1.0, *INVALID_VALUES])
    ]
    invalid_rows += [message(20, 0), message(21, None)]
    templates = [PING_TEMPLATE, PING_TEMPLATE | {"id": "b"}]
    data_dir = write_tables(
        tmp_path,
        probe_messages=rows + too_few_hours + invalid_rows,
        alarm_templates=templates,
    )
    expected = [(hour, "a", value, 1.0) for hour, value in hourly_values.items()]
    assert_same_rows(
        to_sorted_tuples(queries.learned_anomaly_scores(spark, data_dir)), expected
    )


def test_next_alarm_model_learns_cycle_without_leaking_held_out_data(spark, tmp_path):
    cyclic_rows = [
        message(2 * step, jitter=2.0 if step % 4 < 2 else 1.0) for step in range(4000)
    ]
    invalid_rows = [
        message(2 * step + 1, jitter=value)
        for step, value in enumerate(INVALID_VALUES * 100)
    ]
    held_out_rows = [message(200_000 + step, id="") for step in range(4000)] + [
        message(204_000, id=None)
    ]
    data_dir = write_tables(
        tmp_path,
        probe_messages=cyclic_rows + invalid_rows + held_out_rows,
        alarm_templates=[PING_TEMPLATE],
    )
    predictions = to_sorted_tuples(queries.next_alarm_model(spark, data_dir, data_dir))
    assert len(predictions) == 3999 and all(
        row[4] == pytest.approx(0.5, abs=0.02) for row in predictions
    )
    probs_after_high = (
        VersionedTable(spark, f"{data_dir}/model")
        .read()
        .filter("is_high")
        .first()
        .by_pattern
    )
    assert probs_after_high["001"] > 0.95 and probs_after_high["011"] < 0.05


def test_next_alarm_model_beats_base_rates_on_held_out_day(spark, sample_dir, tmp_path):
    held_out_rows = run_sql(
        """WITH examples AS (
               SELECT seq, id, received_at, value > 1 AS high, lead(value > 1) OVER task AS next_high,
                      lead(received_at) OVER task AS next_at,
                      (SELECT max(received_at) - INTERVAL 24 HOUR FROM probe_messages) AS cutoff
               FROM ${matched_messages} WHERE id IS NOT NULL AND isfinite(value)
               WINDOW task AS (PARTITION BY id ORDER BY seq))
           SELECT seq, id, high, next_high, avg(next_high::INT) FILTER (next_at < cutoff) OVER (PARTITION BY high)
           FROM examples QUALIFY received_at >= cutoff AND next_high IS NOT NULL ORDER BY seq""",
        sample_dir,
    )
    predictions = to_sorted_tuples(
        queries.next_alarm_model(spark, sample_dir, str(tmp_path))
    )
    assert [row[:4] for row in predictions] == [row[:4] for row in held_out_rows]
    assert all(0 <= row[4] <= 1 for row in predictions)
    model_brier, baseline_brier = (
        np.mean([(row[4] - row[3]) ** 2 for row in rows])
        for rows in (predictions, held_out_rows)
    )
    assert model_brier <= baseline_brier
    report = VersionedTable(spark, f"{tmp_path}/held_out_error").read().first()
    assert tuple(report) == pytest.approx(
        (len(held_out_rows), model_brier, baseline_brier)
    )


def test_task_clusters_converge_with_low_inertia(spark, data_dir):
    expected = run_sql(
        """SELECT id, avg(high), avg(abs(high - previous)) FROM (
               SELECT id, (value > 1)::INT AS high, lag(high) OVER (PARTITION BY id ORDER BY seq) AS previous
               FROM ${matched_messages} WHERE id IS NOT NULL AND isfinite(value))
           GROUP BY 1 HAVING count(*) >= 10 ORDER BY 1""",
        data_dir,
    )
    actual = to_sorted_tuples(queries.task_clusters(spark, data_dir))
    assert_same_rows([row[:3] for row in actual], expected)
    points = np.array([row[1:3] for row in actual])
    labels = np.array([row[3] for row in actual])
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(4)])
    assert (
        ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == labels
    ).mean() >= 0.98
    assert ((points - centroids[labels]) ** 2).sum() <= 0.45 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()


def test_fewer_than_four_distinct_points_each_get_a_cluster(spark, tmp_path):
    rows = [
        message(seq, id=str(seq % 3), jitter=2.0 if seq % 3 else 0.5)
        for seq in range(30)
    ]
    rows += [
        message(30 + seq, id="0", jitter=value)
        for seq, value in enumerate(INVALID_VALUES)
    ]
    clusters_df = queries.task_clusters(
        spark,
        write_tables(tmp_path, probe_messages=rows, alarm_templates=[PING_TEMPLATE]),
    )
    assert to_sorted_tuples(clusters_df) == [
        ("0", 0.0, 0.0, 0),
        ("1", 1.0, 0.0, 1),
        ("2", 1.0, 0.0, 1),
    ]


def test_forecast_beats_hourly_means_on_held_out_day(spark, sample_dir):
    counts = defaultdict(Counter)
    hours_sql = "SELECT alarm_id, epoch_ms(received_at) // 3600000 FROM alarm_feed WHERE alarm_id IS NOT NULL"
    for alarm_id, hour in run_sql(hours_sql, sample_dir):
        counts[hour // 24][alarm_id, hour % 24] += 1
    training_days = max(counts) - min(counts)
    actual = counts.pop(max(counts))
    history = sum(counts.values(), Counter())
    keys = [
        (alarm_id, hour)
        for alarm_id in sorted({alarm_id for alarm_id, _ in history})
        for hour in range(24)
    ]
    forecast = to_sorted_tuples(queries.alarm_volume_forecast(spark, sample_dir))
    assert [row[:3] for row in forecast] == [(*key, actual[key]) for key in keys]
    assert all(0 <= row[3] < math.inf for row in forecast)
    baseline_sse = sum(
        (history[key] / training_days - actual[key]) ** 2 for key in keys
    )
    assert sum((row[3] - row[2]) ** 2 for row in forecast) <= baseline_sse


def test_forecast_preserves_daily_seasonality_without_leaking_held_out_data(
    spark, tmp_path
):
    rows = [
        alarm(day * 86400 + hour * 3600, alarm_id=alarm_id)
        for day in range(3)
        for alarm_id, hour in (("a", 3), ("b", 9))
    ]
    rows += [
        alarm(3 * 86400 + second, alarm_id=alarm_id)
        for second in range(50)
        for alarm_id in ("a", "new")
    ]
    rows.append(alarm(9 * 86400, alarm_id=None))
    forecast_df = queries.alarm_volume_forecast(
        spark, write_tables(tmp_path, alarm_feed=rows)
    )
    assert to_sorted_tuples(forecast_df.filter("actual + forecast > 0")) == [
        ("a", 0, 50, 0.0),
        ("a", 3, 0, 1.0),
        ("b", 9, 0, 1.0),
    ]


def reference_connected_components(nodes, neighbours):
    labels = {}
    for root in sorted(nodes):
        stack = [root]
        while stack:
            node = stack.pop()
            if node not in labels:
                labels[node] = root
                stack += neighbours[node]
    return labels


def test_incident_groups_match_brute_force_connected_components(spark, data_dir):
    times = dict(
        run_sql(
            "SELECT seq, test_time FROM alarm_feed WHERE test_time IS NOT NULL",
            data_dir,
        )
    )
    neighbours = defaultdict(list)
    for join_key, max_gap_ms in (("alarm_id", 5000), ("task_id", 1_200_000)):
        edges_sql = f"""SELECT a.seq, b.seq FROM alarm_feed a JOIN alarm_feed b USING ({join_key})
                    WHERE abs(a.test_time - b.test_time) <= {max_gap_ms}"""
        for seq, neighbour in run_sql(edges_sql, data_dir):
            neighbours[seq].append(neighbour)
    labels = reference_connected_components(times, neighbours)
    times_by_incident = defaultdict(list)
    for seq, root in labels.items():
        times_by_incident[root].append(times[seq])
    summary = {
        root: (root, len(alarm_times), min(alarm_times), max(alarm_times))
        for root, alarm_times in times_by_incident.items()
    }
    with limit_rows_per_task(spark, len(times) // 8):
        assert to_sorted_tuples(incident_groups(spark, data_dir)) == [
            (seq, *summary[labels[seq]]) for seq in sorted(times)
        ]


def test_connected_components_on_long_chains_with_random_ids(spark):
    nodes = random.Random(0).sample(range(-(10**12), 10**12), 1500)
    edges = [(nodes[index], nodes[index + 1]) for index in range(1499) if index != 999]
    with limit_rows_per_task(spark, 400):
        labels = dict(
            connected_components(
                spark.createDataFrame(edges, "src bigint, dst bigint")
            ).collect()
        )
    first_labels = {labels[node] for node in nodes[:1000]}
    second_labels = {labels[node] for node in nodes[1000:]}
    assert (
        len(first_labels) == len(second_labels) == 1 and first_labels != second_labels
    )
