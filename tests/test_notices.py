"""Test the formatting of operator-facing notification text."""

import random
import struct
from decimal import Decimal

from pyspark.sql.functions import col

from tests.deployment import PING_TEMPLATE, message
from tests.support import to_sorted_tuples, write_tables
from tocsin.functions.notices import format_shortest_decimal
from tocsin.plans.notifications.queries import moving_score_notices


def format_numbers(spark, numbers):
    df = spark.createDataFrame([(number,) for number in numbers], "number double")
    return [
        row[0] for row in df.select(format_shortest_decimal(col("number"))).collect()
    ]


def digit_count(text):
    return len(Decimal(text).normalize().as_tuple().digits)


def test_scores_switch_to_scientific_notation_at_documented_thresholds(spark):
    expected = [
        "2.0",
        "-0.0",
        "0.001",
        "9.99E-4",
        "9999999.0",
        "1.0E7",
        "1.5E7",
        "2.0E23",
        "-8.41E21",
        "NaN",
        "-Infinity",
    ]
    assert format_numbers(spark, map(float, expected)) == expected


def test_scores_use_shortest_round_trip_representation(spark):
    rng = random.Random(0)
    numbers = [
        struct.unpack("d", struct.pack("q", rng.randrange(2**52, 2047 * 2**52)))[0]
        for _ in range(5000)
    ]
    numbers += [2.0**power for power in range(-60, 90)] + [
        rng.uniform(0, 100) for _ in range(5000)
    ]
    for number, text in zip(numbers, format_numbers(spark, numbers), strict=True):
        assert float(text) == number
        assert digit_count(text) == digit_count(repr(number))


def test_moving_score_notices(spark, tmp_path):
    rows = [message(seq, jitter=float(seq)) for seq in range(1, 8)] + [
        message(8, alarm_info_detail="own")
    ]
    notices_df = moving_score_notices(
        spark,
        write_tables(tmp_path, probe_messages=rows, alarm_templates=[PING_TEMPLATE]),
    )
    expected_means = [(1, 2.0), (2, 2.5), (3, 3.0), (4, 3.5), (5, 4.0), (5, 5.0)]
    assert [row[2:] for row in to_sorted_tuples(notices_df)] == [
        (n, mean, f"连续测试{n}条数据得分为{mean}") for n, mean in expected_means
    ]
