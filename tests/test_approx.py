"""Estimates and samples, checked against exact counts."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from kegline import queries
from kegline.operators import approx
from tests.conftest import as_multiset


def test_quantiles_within_rank_error(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    scores = queries.completeness_score(spark, tables)
    got = {(r.batch, r.country): (r.p50, r.p90) for r in queries.approx_completeness_quantiles(spark, tables).collect()}
    groups = scores.groupBy("batch", "country").agg(F.sort_array(F.collect_list("completeness")).alias("v")).collect()
    for g in groups:
        values, n = g.v, len(g.v)
        for q, est in zip((0.5, 0.9), got[(g.batch, g.country)]):
            lo = values[max(0, int((q - 0.01) * n) - 1)]
            hi = values[min(n - 1, int((q + 0.01) * n))]
            assert lo <= est <= hi


def test_stratified_sample_sizes(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    silver = spark.read.parquet(os.path.join(tables, "silver_breweries.parquet"))
    sizes = {(r.batch, r.country): r["count"] for r in silver.groupBy("batch", "country").count().collect()}
    sample = approx.stratified_sample(silver, 20, seed=3)
    drawn = {(r.batch, r.country): r["count"] for r in sample.groupBy("batch", "country").count().collect()}
    assert drawn == {k: min(20, n) for k, n in sizes.items()}
    again = approx.stratified_sample(silver, 20, seed=3)
    assert as_multiset(sample.collect()) == as_multiset(again.collect())
