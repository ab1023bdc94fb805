"""Small synthetic test tables with a high proportion of edge cases.

The data is skewed: one template and one task account for about half of the rows. Timestamps include ties and
positive and negative window boundaries, and every nullable column contains frequent nulls.
"""

from __future__ import annotations

import json
import random

from tests.support import at

NAN, INF = float("nan"), float("inf")

_TEMPLATE_IDS = ["hot"] * 9 + [
    "dns",
    "dns",
    "http",
    "http",
    "untyped",
    "gone",
    "flagless",
    "HOT",
    "hot ",
    "",
    "😀",
    None,
]
_TASK_IDS = (
    ["2"] * 7
    + ["7"] * 4
    + ["+4", "-3", "008", " 6", "1.0", "", "任务", "9" * 20, "5\n", None]
)
_TASK_TYPES = ["PING", "PING", "DNS", "HTTP", "http", "", None]
_VALUES = [
    0.2,
    0.4,
    0.7,
    1.0,
    1.5,
    1.5,
    2.5,
    4.0,
    9.0,
    70.0,
    0.0,
    -0.0,
    -1.0,
    NAN,
    INF,
    -INF,
    None,
]
_EDGE_CASE_PAYLOADS = [
    None,
    "",
    " \t\r\n",
    "[]",
    " [ {} ] ",
    '[{"id":"2"},',
    '{"id":"2"}',
    "null",
    "<p>",
    "[{}] x",
]
_DETAILS = [None] * 12 + ["", "own; 'text'\n{id} %s"]


def build_threshold_file(
    scope: str, metric: str = "jitter", bound: str = "1", **options: object
) -> str:
    """Return threshold rule file contents. Options: ``field``, ``priority``, ``guarded``, ``text``, ``with_id``."""
    field = options.get("field", "alarm_id")
    guard = (
        ' && (!$j.containsKey("alarm_info_detail"))'
        if options.get("guarded", True)
        else ""
    )
    task_id_suffix = ' + $j.getString("id")' if options.get("with_id", True) else ""
    return f"""package checks
import example.JSONObject
rule "r_0" salience 100 no-loop false when $j : JSONObject({field} != "{scope}") then engine.halt(); end
rule "r_2" salience {options.get("priority", 98)} no-loop false
when $j : JSONObject($j.containsKey("{metric}") && {metric} > {bound} && {field} == "{scope}"{guard})
then $j.put("alarm_info_detail", "{options.get("text", "high ")}"{task_id_suffix}); end
"""


def _test_time(rng: random.Random, index: int) -> int | None:
    if rng.random() < 0.1:
        return rng.choice([None, 0, -1, 1, -300_000, -86_400_001])
    delay = rng.choice([0, 0, 1, 1_000, 1_001, 2_000, 9_000, 300_000])
    return index // 150 * 1_500_000 + index * 1_000 - 60_000 - delay


def _generate_arrivals(rng: random.Random, records: list[dict]) -> list[dict]:
    """Add sequence numbers and arrival times, replace some records with duplicates of earlier ones, and shuffle."""
    rows, seconds = [], -600.0
    for index, record in enumerate(records):
        seconds += (
            rng.choice([0, 0, 0.000001, 1, 2.5, 2.5, 5, 120]) if index % 40 else 3600
        )
        payload = (
            records[max(0, index - rng.choice([1, 2, 50]))]
            if rng.random() < 0.1
            else record
        )
        rows.append({**payload, "seq": 3 * index - 100, "received_at": at(seconds)})
    rng.shuffle(rows)
    return rows


def _random_message(rng: random.Random, index: int) -> dict:
    return {
        "id": rng.choice(_TASK_IDS),
        "task_type_name": rng.choice(_TASK_TYPES),
        "alarm_id": rng.choice(_TEMPLATE_IDS),
        "test_time": _test_time(rng, index),
        **{
            metric: rng.choice(_VALUES)
            for metric in ("jitter", "time_cost", "dns_cost")
        },
        "alarm_info_detail": rng.choice(_DETAILS),
    }


def _random_alarm(rng: random.Random, index: int) -> dict:
    return {
        "task_id": rng.choice(_TASK_IDS),
        "alarm_id": rng.choice(_TEMPLATE_IDS),
        "alarm_info_detail": rng.choice(_DETAILS[-4:]),
        "score": rng.choice(_VALUES),
        "strategy": rng.choice(["time"] * 5 + ["count"] * 5 + ["TIME", None]),
        "window_size": rng.choice([5] * 20 + [10, 0, -5, None]),
        "threshold": rng.choice([3] * 8 + [1, 5, 20, 2**40, 0, -1, None]),
        "interval_min": rng.choice([10] * 20 + [1, 0, -10]),
        "test_time": _test_time(rng, index),
    }


def _random_payload(rng: random.Random, index: int) -> str | None:
    if rng.random() < 0.15:
        return rng.choice(_EDGE_CASE_PAYLOADS)
    elements = []
    for _ in range(rng.randrange(1, 7)):
        if rng.random() < 0.1:
            elements.append(rng.choice(["7", "null", '"{}"', '[{"id":"2"}]', "true"]))
            continue
        fields = [
            ("id", rng.choice([*_TASK_IDS, 2, 4, 2.0, True])),
            ("task_type_name", rng.choice(_TASK_TYPES)),
            ("alarm_id", rng.choice(_TEMPLATE_IDS)),
            (
                "test_time",
                rng.choice(
                    [_test_time(rng, index)] * 6 + [str(index * 1000), 1.5, "soon"]
                ),
            ),
            ("nested", {"id": "inner", "jitter": [99]}),
        ]
        for metric in rng.choices(
            ["jitter", "jitter", "time_cost", "dns_cost", "rtt", "JITTER"], k=4
        ):
            fields.append(
                (
                    metric,
                    rng.choice(
                        [
                            0.5,
                            1,
                            2,
                            2.5,
                            "3.5",
                            "1e1",
                            "NaN",
                            "3,5",
                            " 2",
                            None,
                            True,
                            [2],
                        ]
                    ),
                )
            )
        if rng.random() < 0.1:
            fields.append(("alarm_info_detail", rng.choice([None, 'said "no": \\', 5])))
        elements.append(
            "{"
            + ", ".join(
                f"{json.dumps(key)} : {json.dumps(value)}" for key, value in fields
            )
            + "}"
        )
    return "[" + ",\n".join(elements) + "]"


def _rule_files() -> list[dict]:
    bodies = {
        "hot.drl": build_threshold_file("hot", bound="1.0").replace("\n", "\r\n"),
        "hot.drl.bak": build_threshold_file(
            "hot", bound="-0.5", guarded=False, text="$1 {id} 100% "
        ),
        "dns.drl": build_threshold_file("dns", "time_cost", "2", with_id=False),
        "gone.drl": build_threshold_file("gone"),
        "pings": build_threshold_file(
            "PING", "rtt", field="task_type_name", priority=-7
        ),
        "http.drl": build_threshold_file("http", "dns_cost")[:-30],
        "untyped.drl": " \n",
        "wide.drl": build_threshold_file("hot", priority=2**31),
        "mixed.drl": build_threshold_file("hot").replace('== "hot"', '== "dns"'),
    }
    return [
        {"file_name": name, "modified_at": at(index // 2 * 3000), "body": body}
        for index, (name, body) in enumerate(bodies.items())
    ]


def _rule_edits() -> list[dict]:
    script = 'rule "r" when $j : JSONObject({}) then $j.put("alarm_info_detail", "for " + $j.getString("rtt")); end'
    edits = [
        ("hot.drl", 0, script.format("jitter == rtt")),
        ("_own", 2000, script.format("true == jitter || dns_cost * 2 > time_cost")),
        ("hot.drl", 5000, "half saved"),
        ("hot.drl", 5000, build_threshold_file("hot", bound="3")),
        ("_own", 7000, None),
        ("hot.drl.bak", 7000, None),
        ("never saved", 100, None),
    ]
    return [
        {
            "edit_id": -20 + index,
            "file_name": name,
            "modified_at": at(seconds),
            "body": body,
        }
        for index, (name, seconds, body) in enumerate(edits)
    ]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    uploads = [
        {
            "shard": index % 3 // 2,
            "log_offset": index - 70,
            "received_at": at(index // 2 * 100 - 900),
        }
        | {"payload": _random_payload(rng, index)}
        for index in range(240)
    ]
    scans = [
        {
            "id": name,
            "scanned_at": at(scan * 700),
            "task_type_name": rng.choice(["PING"] * 3 + _TASK_TYPES),
        }
        | {"delete_flag": rng.choice([0] * 7 + [1, 2, None])}
        for scan in range(60)
        for name in ("hot", "dns", "gone", "")
        if rng.random() < 0.9
    ]
    rules = [
        {
            "rule_id": rng.choice(["a", "Z", "é", "😀", "～"]) + str(index),
            "priority": rng.choice([-(2**31), 98, 98, 2**31 - 1]),
            "scope_field": field,
            "scope_value": rng.choice(
                _TASK_TYPES if field == "task_type_name" else _TEMPLATE_IDS
            ),
            "metric": rng.choice(["jitter", "time_cost", "dns_cost", "seq"]),
            "bound": rng.choice([0.0, 1.0, 2.5, -INF, INF, NAN]),
            "keep_existing": rng.random() < 0.5,
            "detail_template": rng.choice(["", "{id}", "{id}/{id} $1 \\ %s", "{ID}"]),
            "rule_version": rng.randrange(3),
        }
        for index, field in enumerate(
            ["alarm_id"] * 30 + ["task_type_name"] * 8 + ["id"] * 2
        )
    ]
    templates = [
        ("hot", "PING", 0),
        ("dns", "DNS", 0),
        ("http", "HTTP", 0),
        ("untyped", None, 0),
        ("", "http", 0),
    ]
    templates += [
        ("😀", "PING", 0),
        ("idle", "PING", 0),
        ("gone", "PING", 1),
        ("flagless", "DNS", None),
    ]
    policies = [
        ("hot", "count", 7, 3, -2, 4),
        ("dns", "time", 40, 15, 14, 2),
        ("http", "time", 2, 7, 0, 1),
        ("untyped", "count", 5, 3, -(2**31), 2**31 - 1),
        ("gone", "time", 2**31 - 1, 2**31 - 1, 0, 18),
        ("flagless", "time", 0, 3, 0, 1),
        ("HOT", "TIME", 5, 3, 3, 1),
        ("", "count", None, None, None, 1),
        ("😀", "time", 60, 60, 0, None),
    ]
    policy_columns = (
        "alarm_id",
        "strategy",
        "size_s",
        "slide_s",
        "offset_s",
        "threshold",
    )
    task_intervals = {"2": 1, "7": 30, "+4": 0, "-3": None, "": 1, "008": -1}
    return {
        "probe_messages": _generate_arrivals(
            rng, [_random_message(rng, index) for index in range(900)]
        ),
        "alarm_feed": _generate_arrivals(
            rng, [_random_alarm(rng, index) for index in range(900)]
        ),
        "upload_batches": uploads + rng.choices(uploads, k=40),
        "probe_tasks": [
            {
                "task_id": task_id,
                "task_type_name": rng.choice(_TASK_TYPES),
                "interval_min": interval,
            }
            for task_id, interval in task_intervals.items()
        ],
        "alarm_templates": [
            dict(zip(("id", "task_type_name", "delete_flag"), row, strict=True))
            for row in templates
        ],
        "template_scans": scans + rng.choices(scans, k=20),
        "rule_files": _rule_files(),
        "rule_edits": _rule_edits(),
        "stored_rules": rules,
        "custom_rules": [
            {"rule_id": "any", "condition_sql": "jitter > 1", "detail_sql": "id"}
        ],
        "alarm_policies": [
            dict(zip(policy_columns, row, strict=True)) for row in policies
        ],
    }
