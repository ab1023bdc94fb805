"""Allow or block URLs by host and path rules, using a sort-merge range join.

Host labels are reversed, so ``www.example.net`` becomes the key ``net.example.www.``. A host and its subdomains then
form one key interval, and any two intervals are either nested or disjoint. URLs and rules are range-partitioned on the
same boundaries and sorted together, and a single pass over each range tracks the active intervals on a stack.

Neither side is broadcast. One host's URLs may span many ranges, and each rule is replicated to every range its
interval overlaps. A task holds only the rules of the current host and its parent domains in memory.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    lit,
    regexp_extract,
    reverse,
    sequence,
    split,
    struct,
    to_json,
    xxhash64,
)

from tocsin.llm.frames import (
    ascii_lower,
    compute_range_boundaries,
    range_partition_id,
    sanitize_text,
)
from tocsin.session import shuffle_partitions

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_VERDICT_COLUMNS = ("row", "host", "path", "rule", "verdict")


def _host_key(suffix: str) -> Column:
    """Reverse the host labels and append ``suffix``: ``.`` for the interval start, ``/`` (next byte) for its end."""
    return concat(array_join(reverse(split("host", r"\.")), "."), lit(suffix))


@dataclass
class _ActiveHostRules:
    """The rules of a host whose interval contains the current key."""

    key: str
    host: str
    verdicts: dict[str, str] = field(default_factory=dict)
    path_lengths: set[int] = field(default_factory=set)

    def add(self, path: str, verdict: str) -> None:
        if self.verdicts.get(path) != "block":
            self.verdicts[path] = verdict
        self.path_lengths.add(len(path))

    def fitting(self, path: str) -> Iterator[tuple[str, str]]:
        for length in self.path_lengths:
            if (prefix := path[:length]) in self.verdicts:
                yield self.host + prefix, self.verdicts[prefix]


def _match_longest_rules(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Scan rules and URLs in key order, assigning each URL the longest active rule that matches its path."""
    stack: list[_ActiveHostRules] = []
    current_range = None
    for batch in batches:
        rules, verdicts = [], []
        columns = [
            batch[name].to_pylist()
            for name in ("range", "key", "host", "path", "verdict")
        ]
        for range_id, key, host, path, verdict in zip(*columns, strict=True):
            while stack and (
                range_id != current_range or not key.startswith(stack[-1].key)
            ):
                stack.pop()
            current_range = range_id
            if verdict is None:
                matches = (
                    match
                    for host_rules in reversed(stack)
                    for match in host_rules.fitting(path)
                )
                rule, verdict = max(
                    matches, key=lambda match: len(match[0]), default=(None, None)
                )
                rules.append(rule)
                verdicts.append(verdict)
                continue
            if not stack or stack[-1].key != key:
                stack.append(_ActiveHostRules(key, host))
            stack[-1].add(path, verdict)
        urls = batch.filter(batch["verdict"].is_null()).select(_VERDICT_COLUMNS[:3])
        match_cols = [pa.array(values, pa.string()) for values in (rules, verdicts)]
        yield pa.record_batch([*urls.columns, *match_cols], [*_VERDICT_COLUMNS])


def _rule_intervals(rules: DataFrame, boundaries: list[str]) -> DataFrame:
    valid = rules.filter(
        col("host").isNotNull() & col("verdict").isin("allow", "block")
    )
    valid = valid.select(
        ascii_lower(sanitize_text("host")).alias("host"),
        sanitize_text("path").alias("path"),
        "verdict",
    )
    intervals = valid.withColumns({"key": _host_key("."), "end": _host_key("/")})
    range_ids = sequence(
        range_partition_id(col("key"), boundaries),
        range_partition_id(col("end"), boundaries),
    )
    return intervals.withColumn("range", explode(range_ids)).drop("end")


def classify_urls(
    pages: DataFrame, rules: DataFrame, default_verdict: str = "allow"
) -> DataFrame:
    """Add ``host``, ``path``, the matched ``rule`` and the ``verdict`` to each row of ``pages`` (url, ...).

    ``rules`` has host, path and verdict (``allow`` or ``block``). A rule matches its host and all subdomains by path
    prefix. The longest rule wins, with ties broken by the longer host, then by ``block``. If no rule matches, ``rule``
    is null and the verdict is ``default_verdict``. A port or user name is treated as part of the host.

    A null URL, or one without ``://``, gets an empty host and path; URLs are never truncated. Rules with a null host or
    an invalid verdict are ignored, and a null rule path matches every path. Rows are not deduplicated, and empty input
    returns no rows. Other columns pass through the shuffle, so select only those needed; any with the same name as an
    output column is overwritten.
    """
    url = sanitize_text("url")
    urls = pages.select(
        struct("*").alias("row"),
        ascii_lower(regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)).alias("host"),
        regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias("path"),
        xxhash64(to_json(struct("*"))).alias("spread"),
    )
    # Salt the key to spread skewed hosts across ranges. Keys contain no slash, so interval membership is unchanged.
    urls = urls.withColumn("key", _host_key(".")).withColumn(
        "place", concat_ws("/", "key", F.hex("spread"))
    )
    boundaries = compute_range_boundaries(
        urls, "place", 4 * shuffle_partitions(pages.sparkSession)
    )
    urls = urls.withColumn("range", range_partition_id(col("place"), boundaries)).drop(
        "place", "spread"
    )
    merged = urls.unionByName(
        _rule_intervals(rules, boundaries), allowMissingColumns=True
    )
    merged = merged.repartition("range").sortWithinPartitions(
        "range", "key", col("verdict").isNull()
    )
    classified = merged.mapInArrow(
        _match_longest_rules,
        merged.withColumn("rule", col("verdict")).select(*_VERDICT_COLUMNS).schema,
    )
    passthrough = [
        col("row")[name].alias(name)
        for name in pages.columns
        if name.lower() not in _VERDICT_COLUMNS[1:]
    ]
    verdict = coalesce("verdict", lit(default_verdict)).alias("verdict")
    return classified.select(*passthrough, "host", "path", "rule", verdict)
