"""The star schema keeps its keys from load to load and gives the same facts however batches are loaded."""

from __future__ import annotations

import os

import pytest

from kegline.session import read_table
from kegline.sources import warehouse
from kegline.spec import IDENTITY
from tests.conftest import as_multiset


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_loading_step_by_step_equals_loading_at_once(spark, data_root, scratch_dir, folder):
    silver = read_table(spark, os.path.join(data_root, folder), "silver_breweries")
    facts = ["batch", *IDENTITY, "listings"]
    warehouse.load_batches(silver, f"{scratch_dir}/once")
    once = warehouse.read_star(spark, f"{scratch_dir}/once")
    expected = silver.groupBy("batch", *IDENTITY).count().collect()
    assert as_multiset(once.select(facts).collect()) == as_multiset(expected)

    batches = sorted(r.batch for r in silver.select("batch").distinct().collect())
    middle, steps = batches[len(batches) // 2], f"{scratch_dir}/steps"
    warehouse.load_batches(silver.where(silver.batch <= middle), steps)
    before = {tuple(r) for r in warehouse.read_star(spark, steps).collect()}
    warehouse.load_batches(silver.where(silver.batch >= middle), steps)  # the middle batch comes again
    after = warehouse.read_star(spark, steps)
    assert before <= {tuple(r) for r in after.collect()}
    assert as_multiset(after.select(facts).collect()) == as_multiset(expected)
    for columns, key in warehouse.STAR.values():
        pairs = after.select(*columns, key).distinct()
        assert pairs.count() == pairs.select(key).distinct().count() == pairs.select(*columns).distinct().count()
