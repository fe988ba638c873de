"""Deduplication laws on the stored tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from kegline import queries


def test_silver_run_identities_match_flagship_counts(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    per_batch = queries.silver_run(spark, tables).groupBy("batch").count()
    gold = queries.raw_to_gold(spark, tables).groupBy("batch").agg(F.sum("count").alias("n"))
    joined = per_batch.join(gold, "batch", "full_outer")
    assert joined.where(~F.col("count").eqNullSafe(F.col("n"))).count() == 0


def test_results_do_not_depend_on_partitioning(spark, data_root):
    from kegline.plans import jobs
    from tests.conftest import as_multiset

    tables = os.path.join(data_root, "odd")
    if not os.path.isdir(tables):
        pytest.skip("no odd tables")
    raw = spark.read.parquet(os.path.join(tables, "raw_breweries.parquet"))
    silver = spark.read.parquet(os.path.join(tables, "silver_breweries.parquet"))
    base_gold = as_multiset(jobs.raw_to_gold(raw).collect())
    base_dedup = as_multiset(jobs.deduplicate(silver).collect())
    for n in (1, 7):
        assert as_multiset(jobs.raw_to_gold(raw.repartition(n)).collect()) == base_gold
        assert as_multiset(jobs.deduplicate(silver.repartition(n, "id")).collect()) == base_dedup
