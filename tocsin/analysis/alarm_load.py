"""Where alarms and notifications come from."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    bit_count,
    col,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    inline,
    lit,
    pmod,
    struct,
    when,
)

from tocsin.functions.values import MINUTE_MS, floor_div, utc_date
from tocsin.operators.sequences import top_n_per_key
from tocsin.operators.time_windows import TimeWindows
from tocsin.session import materialize

_TILES = 16


def rollup_alarm_rates(matched: DataFrame) -> DataFrame:
    """Messages, alarms, alarming tasks and alarm rate by day and template, by either, and overall."""
    alarming_task = expr("if(is_alarm, id, NULL) AS alarming_task")
    # Rows are reduced to one per task before the cube makes its four copies.
    tasks = matched.groupBy(
        utc_date("received_at").alias("received_day"), "alarm_id", alarming_task
    ).agg(F.count("*").alias("messages"), count_if("is_alarm").alias("alarms"))
    totals = tasks.cube("received_day", "alarm_id").agg(
        expr(
            "elt(int(grouping_id()) + 1, 'day_template', 'day', 'template', 'all') AS grain"
        ),
        F.sum("messages").alias("message_count"),
        F.sum("alarms").alias("alarm_count"),
        count_distinct("alarming_task").alias("alarming_tasks"),
    )
    return totals.selectExpr(
        "grain", "* EXCEPT (grain)", "alarm_count / message_count AS alarm_rate"
    )


def top_tasks_by_alarm_count(
    alarms: DataFrame, tasks: DataFrame, places: int
) -> DataFrame:
    """The tasks with the most alarms under each template, with their share and registered settings."""
    counts = alarms.groupBy("alarm_id", "task_id").agg(
        F.count("*").alias("alarm_count"), F.max("received_at").alias("last_alarm_at")
    )
    leaders = top_n_per_key(
        counts, ["alarm_id"], [desc("alarm_count"), asc("task_id")], places, "place"
    )
    shares = leaders.join(alarms.groupBy("alarm_id").count(), "alarm_id").selectExpr(
        "alarm_id",
        "place",
        "task_id",
        "alarm_count",
        "alarm_count / count AS share",
        "last_alarm_at",
    )
    settings = ("task_type_name", "interval_min")
    return shares.join(tasks.select("task_id", *settings), "task_id", "left").select(
        *shares.columns, *settings
    )


def sweep_escalation(
    alarms: DataFrame,
    keys: Sequence[str],
    sizes_min: Sequence[int],
    thresholds: Sequence[int],
) -> DataFrame:
    """The notification load under every combination of key column, tumbling window size and threshold."""

    def under_each(rows: DataFrame, name: str, choices: Sequence[object]) -> DataFrame:
        return rows.withColumn(name, explode(lit(list(choices))))

    setting = ["keyed_by", "size_min", "threshold"]
    keyed = alarms.unpivot("test_time", list(keys), "keyed_by", "key")
    minutes = TimeWindows.tumbling(math.gcd(*sizes_min) * MINUTE_MS).panes(
        keyed, ["keyed_by", "key"]
    )
    sized = under_each(minutes, "size_min", sizes_min).withColumn(
        "size_ms", col("size_min") * MINUTE_MS
    )
    windows = TimeWindows("size_ms", "size_ms").group(
        sized, ["keyed_by", "key", "size_min"]
    )
    counts = windows.agg(F.sum("alarm_count").alias("alarm_count"))
    count = col("alarm_count")

    # The thresholds are counted side by side, and only become rows once little is left.
    outcomes = [
        struct(
            lit(threshold).alias("threshold"),
            count_if(count >= threshold).alias("keys"),
            F.sum(when(count >= threshold, count)).alias("alarms"),
        )
        for threshold in thresholds
    ]
    per_window = counts.groupBy("keyed_by", "size_min", "start_ms").agg(
        array(*outcomes).alias("outcomes")
    )
    by_setting = per_window.select("*", inline("outcomes")).groupBy(*setting)
    loads = by_setting.agg(
        F.sum("keys").alias("notifications"),
        F.sum("alarms").alias("covered_alarms"),
        F.max("keys").alias("peak_notifications"),
    )
    peaks = counts.groupBy("keyed_by", "size_min", "key").agg(
        F.max(count).alias("peak")
    )
    notified = under_each(peaks, "threshold", thresholds).filter("peak >= threshold")
    reach = notified.groupBy(*setting).agg(F.count("*").alias("notified_keys"))

    grid = alarms.sparkSession.range(1, numPartitions=1)
    for name, choices in zip(setting, (keys, sizes_min, thresholds), strict=True):
        grid = under_each(grid, name, choices)
    filled = grid.join(loads, setting, "left").join(reach, setting, "left").fillna(0)
    return filled.select(
        *setting,
        "notifications",
        "notified_keys",
        "covered_alarms",
        "peak_notifications",
    )


def find_cofiring_templates(
    alarms: DataFrame, windows: TimeWindows, threshold: int
) -> DataFrame:
    """The pairs of templates that fire in the same tumbling windows, with their Jaccard similarity.

    Pairs are never formed per alarm or per window. A template's firings are packed into words of 64 windows, and
    two templates are compared a word at a time. The comparisons of a word are spread over tiles, so that an
    outage in which every template fires does not fall to one task.
    """
    fired = (
        windows.group(alarms, ["alarm_id"]).count().filter(col("count") >= threshold)
    )
    numbered = fired.select(
        "alarm_id", floor_div(col("start_ms"), windows.slide_ms).alias("number")
    )
    words = materialize(
        numbered.groupBy("alarm_id", expr("shiftright(number, 6) AS word")).agg(
            expr("bit_or(shiftleft(1L, int(number & 63))) AS bits")
        )
    )
    totals = words.groupBy("alarm_id").agg(F.sum(bit_count("bits")))
    left = words.toDF("alarm_id_a", "word", "bits_a").withColumn(
        "tile", pmod(F.hash("alarm_id_a"), _TILES)
    )
    right = words.toDF("alarm_id_b", "word", "bits_b").withColumn(
        "tile", explode(lit(list(range(_TILES))))
    )
    pairs = (
        left.join(right.hint("shuffle_hash"), ["word", "tile"])
        .filter("alarm_id_a < alarm_id_b AND bits_a & bits_b <> 0")
        .groupBy("alarm_id_a", "alarm_id_b")
        .agg(expr("sum(bit_count(bits_a & bits_b)) AS shared_windows"))
    )
    for side in ("a", "b"):
        pairs = pairs.join(
            totals.toDF(f"alarm_id_{side}", f"windows_{side}"), f"alarm_id_{side}"
        )
    similarity = (
        "shared_windows / (windows_a + windows_b - shared_windows) AS similarity"
    )
    return pairs.selectExpr(
        "alarm_id_a",
        "alarm_id_b",
        "windows_a",
        "windows_b",
        "shared_windows",
        similarity,
    )
