"""Formatting for human-readable alarm details, notifications and log lines. Nulls are rendered as ``null``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    ceil,
    coalesce,
    col,
    concat,
    floor,
    get,
    length,
    lit,
    regexp_replace,
    size,
    substring_index,
    transform,
    when,
)

# Format strings for the messages that downstream consoles and pagers expect.
TEMPLATE_DETAIL = "%s告警模板%s数据存在告警"  # task type, template id
ESCALATION = "总数为：%stask_id为==》[%s]alarm_id为==》%s"  # number of listed tasks, their ids, template id
NOT_REACHED = "未达到告警数据不报警~~~~"
DIGEST = "信息统计：;%s"  # details, separated by semicolons
MOVING_SCORE = "连续测试%s条数据得分为%s"  # number of alarms, their mean score
TIMER_EXPIRED = "记录告警(%s)设定时间内告警达到预期数"  # template id
ALARM_LINE = (
    "AlarmMeta{任务id：'%s', 告警id：'%s', 输出告警详情：'%s', 指标额度：%s, 告警策略：'%s', "
    "告警起始指标：%s, 告警跨度指标：%s, 测试时间：%s, 任务间隔：%s}"
)


def to_display_string(value: Column | str) -> Column:
    """Cast a value to a string, rendering null as ``"null"``."""
    column = col(value) if isinstance(value, str) else value
    return coalesce(column.cast("string"), lit("null"))


def _format_template(template: str, *values: Column | str) -> Column:
    """Render a format string by concatenation to avoid parsing it for every row."""
    prefix, *literals = template.split("%s")
    parts = [lit(prefix)]
    for value, literal in zip(values, literals, strict=True):
        parts += [to_display_string(value), lit(literal)]
    return concat(*parts)


def format_shortest_decimal(number: Column) -> Column:
    """Format a double with the fewest digits that round-trip, such as ``2.0``, ``1.5E7`` or ``NaN``.

    Before Java 19, casting some very large or small numbers to string produces extra digits, e.g. 2E23 becomes
    1.9999999999999998E23. These are rounded to 15, 16 and 17 significant digits, both to nearest and away from
    zero, since powers of two can require the latter.
    """
    text = number.cast("string")
    mantissa = substring_index(text, "E", 1).cast("decimal(20, 18)")
    exponent = substring_index(text, "E", -1)
    roundings = []
    for places in (14, 15, 16):
        away_from_zero = when(mantissa > 0, ceil(mantissa, places)).otherwise(
            floor(mantissa, places)
        )
        roundings += [F.round(mantissa, places), away_from_zero]

    def format_scientific(rounded: Column) -> Column:
        return concat(
            regexp_replace(rounded.cast("string"), r"(?<=[0-9])0+$", ""),
            lit("E"),
            exponent,
        )

    exact_matches = F.filter(
        transform(array(*roundings), format_scientific),
        lambda x: x.cast("double") == number,
    )
    return coalesce(
        when(text.contains("E") & (length(text) > 17), get(exact_matches, 0)), text
    )


def template_detail(task_type: Column | str, template_id: Column | str) -> Column:
    """Format the detail message for an alarm raised by a template's own rule."""
    return _format_template(TEMPLATE_DETAIL, task_type, template_id)


def escalation_notice(task_ids: Column | str, alarm_id: Column | str) -> Column:
    """Format a notification listing the tasks that triggered an escalation."""
    return _format_template(
        ESCALATION, size(task_ids), array_join(task_ids, ", ", "null"), alarm_id
    )


def digest_notice(details: Column | str) -> Column:
    """Concatenate a window's alarm details into a single digest message."""
    return _format_template(DIGEST, array_join(details, ";", "null"))


def moving_score_notice(sample_count: Column | str, mean_score: Column) -> Column:
    """Format a notification with the mean score of a key's latest alarms."""
    return _format_template(
        MOVING_SCORE, sample_count, format_shortest_decimal(mean_score)
    )


def timer_notice(alarm_id: Column | str) -> Column:
    """Format a notification for an expired timer whose alarm count reached the threshold."""
    return _format_template(TIMER_EXPIRED, alarm_id)


def alarm_line() -> Column:
    """Format an alarm record as a single log line."""
    score = format_shortest_decimal(col("score"))
    policy_columns = (
        "strategy",
        "window_size",
        "threshold",
        "test_time",
        "interval_min",
    )
    return _format_template(
        ALARM_LINE, "task_id", "alarm_id", "alarm_info_detail", score, *policy_columns
    )
