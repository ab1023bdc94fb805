"""Default windows, thresholds and timers for jobs and queries, used unless an alarm or policy overrides them."""

from tocsin.functions.values import MINUTE_MS, SECOND_MS
from tocsin.operators.alarms import DEFAULT_POLICY
from tocsin.operators.time_windows import TimeWindows

THRESHOLD = DEFAULT_POLICY.threshold

BURST_WINDOWS = TimeWindows(30 * SECOND_MS, SECOND_MS)
DIGEST_WINDOWS = TimeWindows(5 * SECOND_MS, 3 * SECOND_MS)
FIVE_MINUTES = TimeWindows.tumbling(5 * MINUTE_MS)

# Timer duration in milliseconds is the alarm's reporting interval * window size * TIMER_UNIT_MS.
TIMER_UNIT_MS = 100
TIMER_MS = DEFAULT_POLICY.interval_min * DEFAULT_POLICY.window_size * TIMER_UNIT_MS
