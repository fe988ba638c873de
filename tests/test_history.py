"""Snapshot history: incremental type-2 merges agree with the full rebuild."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from kegline.operators import history
from kegline.spec import API_FIELDS


def test_scd2_merge_snapshot_by_snapshot_equals_full_history(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    if not os.path.isdir(tables):
        pytest.skip("no sf0.001 tables")
    raw = spark.read.parquet(os.path.join(tables, "raw_breweries.parquet"))
    days = [r[0] for r in raw.select("run_day").distinct().orderBy("run_day").collect()][:8]
    raw = raw.where(F.col("run_day").isin(days))
    full = history.brewery_scd2(raw)
    states = history.id_states(raw)
    cols = full.columns
    merged = None
    for day in days:
        snap = states.where(F.col("run_day") == day).drop("run_day")
        if merged is None:
            merged = snap.select(
                "id", F.lit(day).alias("valid_from"), F.lit(None).cast("string").alias("valid_to"),
                F.lit(True).alias("is_current"), *history.SCD2_ATTRIBUTES,
            )
        else:
            merged = history.scd2_merge(merged, snap, day)
        merged = spark.createDataFrame(merged.collect(), merged.schema)
    assert sorted(map(tuple, merged.select(cols).collect()), key=str) == sorted(map(tuple, full.collect()), key=str)


def test_lifespan_gaps(spark):
    rows = [("d1", "a"), ("d2", "a"), ("d4", "a"), ("d1", "b"), ("d2", "c"), ("d3", "c"), ("d4", "b"), ("d3", "x")]
    raw = spark.createDataFrame(rows, "run_day string, id string")
    got = {r.id: (r.first_run_day, r.last_run_day, r.days_listed, r.gaps) for r in history.brewery_lifespans(raw).collect()}
    assert got == {"a": ("d1", "d4", 3, 1), "b": ("d1", "d4", 2, 1), "c": ("d2", "d3", 2, 0), "x": ("d3", "d3", 1, 0)}


def test_snapshots_hold_digests_in_place_of_records(spark):
    rows = [("d1", "a", "One", "x" * 5000), ("d1", "a", "One", "x" * 5000), ("d1", "a", "Two", None), ("d2", "a", "Two", None)]
    raw = spark.createDataFrame(rows, "run_day string, id string, name string, street string")
    raw = raw.withColumns({f: F.lit(None).cast("string") for f in API_FIELDS if f not in raw.columns})
    found = {r.run_day: r.content for r in history.id_snapshots(raw).collect()}
    assert [len(d) for d in found["d1"]] == [32, 32] and found["d2"][0] in found["d1"]
    assert [tuple(r) for r in history.snapshot_diff(raw).collect()] == [("d2", "a", "changed")]
