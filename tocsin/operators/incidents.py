"""Incidents: groups of alarms that are transitively linked by a shared template or task."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr

from tocsin.operators.lookups import join_lookup
from tocsin.operators.sequences import Sequences
from tocsin.session import materialize, rows_per_task


def _find_local_roots(
    batches: Iterable[pa.RecordBatch], seed: int
) -> Iterator[pa.RecordBatch]:
    """Map each node in a partition's edges to the root of its local component, chosen by a seeded hash."""
    edges = [
        np.column_stack([column.to_numpy() for column in batch.columns])
        for batch in batches
    ]
    if not edges:
        return
    endpoints = np.concatenate(edges).ravel()
    _, first_indexes, codes = np.unique(
        pd.util.hash_array(endpoints ^ seed), return_index=True, return_inverse=True
    )
    left = codes[0::2]
    right = codes[1::2]
    parent = np.arange(len(first_indexes))
    while (parent[left] != parent[right]).any():
        np.minimum.at(
            parent,
            np.maximum(parent[left], parent[right]),
            np.minimum(parent[left], parent[right]),
        )
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
    yield pa.record_batch(
        {"node": endpoints[first_indexes], "root": endpoints[first_indexes][parent]}
    )


def connected_components(edges: DataFrame, level: int = 0) -> DataFrame:
    """Return (node, component) labels for the undirected graph defined by ``edges`` (src, dst).

    Each task contracts the components in its partition of the edges, and roots that share a node form the next,
    smaller graph. Random roots shrink any graph by a constant factor per level (Lacki, Mirrokni and Wlodarczyk,
    "Connected components at scale via local contractions", 2018). Range partitioning converges much faster when
    adjacent nodes have nearby ids, as they do here.
    """
    directed = edges.where("src <> dst").selectExpr(
        "stack(2, src, dst, dst, src) AS (src, dst)"
    )
    directed = materialize(directed.distinct())
    num_edges = directed.count()
    num_tasks = max(
        1, math.ceil(num_edges / rows_per_task(edges.sparkSession, num_edges))
    )
    partitioned = (
        directed.coalesce(1)
        if num_tasks == 1
        else directed.repartitionByRange(num_tasks, "src", "dst")
    )
    roots = partitioned.mapInArrow(
        partial(_find_local_roots, seed=level), "node bigint, root bigint"
    )
    if num_tasks == 1:
        return roots.withColumnRenamed("root", "component")
    # A node has at most one row per task.
    roots = materialize(
        roots.withColumn("least_root", F.min("root").over(Window.partitionBy("node")))
    )
    root_labels = connected_components(
        roots.selectExpr("root AS src", "least_root AS dst"), level + 1
    )
    labels = roots.select("node", "least_root").distinct()
    labels = labels.join(
        root_labels.withColumnRenamed("node", "least_root"), "least_root", "left"
    )
    return labels.selectExpr("node", "coalesce(component, least_root) AS component")


def _with_session_id(
    alarms: DataFrame, like: DataFrame, key: str, max_gap_ms: int, output_col: str
) -> DataFrame:
    """Sessionize by ``key`` and add each session's first ``seq`` as its id. Null keys use the row's own ``seq``."""
    sessions = Sequences.of(alarms, [key], ["test_time", "seq"], like).sessions(
        output_col, max_gap_ms
    )
    df = sessions.rows.withColumn(
        output_col, expr(f"if({key} IS NULL, seq, {output_col}.seq)")
    ).drop(key)
    return materialize(df)


def group_incidents(
    alarms: DataFrame, template_gap_ms: int, task_gap_ms: int
) -> DataFrame:
    """Label each alarm with the first ``seq``, alarm count and time range of its incident.

    Each alarm is an edge between its template session and its task session. The graph therefore has at most one
    edge per alarm, regardless of how many pairs of alarms are close in time.
    """
    alarms = alarms.select("seq", "test_time", "alarm_id", "task_id")
    edges = _with_session_id(alarms, alarms, "alarm_id", template_gap_ms, "src")
    edges = _with_session_id(edges, alarms, "task_id", task_gap_ms, "dst")
    labels = materialize(
        connected_components(edges.select("src", "dst")).withColumnRenamed(
            "node", "src"
        )
    )
    labelled = join_lookup(edges, labels, ["src"]).withColumn(
        "incident", coalesce("component", "src")
    )
    incidents = labelled.groupBy("incident").agg(
        F.min("seq").alias("incident_seq"),
        count("*").alias("alarm_count"),
        F.min("test_time").alias("start_ms"),
        F.max("test_time").alias("last_ms"),
    )
    return join_lookup(
        labelled.select("seq", "incident"), materialize(incidents), ["incident"]
    ).drop("incident")
