"""Lineage, response quarantine, batch overlaps and partner sites against plain definitions."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from kegline import queries
from kegline.operators import lineage, overlap
from kegline.plans import jobs
from kegline.session import read_table
from kegline.sources import api
from tests.conftest import duckdb_rows


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


def test_lineage_points_to_one_most_complete_record(spark, tables):
    raw = read_table(spark, tables, "raw_breweries")
    rows = lineage.record_lineage(raw).collect()
    assert len(rows) == len({(r.run_day, r.page, r.pos) for r in rows}) == raw.select("run_day", "page", "pos").distinct().count()
    gold = {tuple(r)[:5]: r["count"] for r in jobs.raw_to_gold(raw).select("batch", "country", "state", "city", "brewery_type", "count").collect()}
    kept, breweries = Counter(), defaultdict(set)
    for r in rows:
        keys = (r.run_day, r.country, r.state, r.city, r.brewery_type)
        if None in (r.name, *keys):
            assert (r.kept_page, r.kept_pos, r["count"]) == (None, None, None)
            continue
        assert r["count"] == gold[keys]
        kept[keys] += (r.page, r.pos) == (r.kept_page, r.kept_pos)
        breweries[(r.name, *keys)].add((r.kept_page, r.kept_pos))
    assert dict(kept) == gold and all(len(k) == 1 for k in breweries.values())


def test_overlaps_are_near_the_exact_numbers(spark, tables):
    exact = {r[:2]: r[2:] for r in duckdb_rows(tables, overlap.EXACT_OVERLAP_SQL)}
    found = {(r.batch, r.other_batch): (r.either, r.shared) for r in queries.batch_overlap(spark, tables).collect()}
    assert found.keys() == exact.keys()
    for key, (either, shared) in exact.items():
        assert found[key] == (pytest.approx(either, abs=0.03 * either), pytest.approx(shared, abs=0.03 * either))


def test_new_batch_leaves_older_summaries_alone(spark, scratch_dir):
    silver = spark.createDataFrame(
        [(b, f"n{k}", "c", None, "t", "m") for b, low in (("1", 0), ("2", 50)) for k in range(low, low + 100)],
        "batch string, name string, country string, state string, city string, brewery_type string",
    )
    root = f"{scratch_dir}/summaries"
    overlap.store_summaries(silver.where("batch = 1"), root)
    older = {f: os.stat(f"{root}/batch=1/{f}").st_mtime_ns for f in os.listdir(f"{root}/batch=1")}
    overlap.store_summaries(silver.where("batch = 2"), root)
    assert older == {f: os.stat(f"{root}/batch=1/{f}").st_mtime_ns for f in os.listdir(f"{root}/batch=1")}
    assert [tuple(r) for r in overlap.batch_overlap(overlap.read_summaries(spark, root)).collect()] == [("1", "2", 150.0, 50.0)]


def test_failed_responses(spark):
    # Made-up responses for this test.
    rows = [(1, 1, 1, 500, None, "x" * 150 + "😀" * 100), (2, 1, 1, 200, None, "[]"), (3, 1, 2, 200, None, None), (4, 1, 2, None, "timeout", None),
            (5, 2, 1, 200, None, '{"a": 1}'), (6, 2, 2, None, None, None)]
    pages = spark.createDataFrame(rows, "fetch_id long, run_id long, page int, http_status int, error string, body string").withColumn("url", F.lit("u"))
    found = {r.fetch_id: (r.kind, r.detail, r.recovered, r.body) for r in api.failed_responses(pages).collect()}
    assert found == {
        1: ("http", "x" * 150 + "😀" * 50, True, rows[0][5]), 3: ("invalid_json", "", False, None), 4: ("network", "timeout", False, None),
        5: ("invalid_json", '{"a": 1}', False, '{"a": 1}'), 6: ("network", None, False, None),
    }


def test_lineage_shuffles_only_what_it_shows(spark, data_root):
    plan = queries.record_lineage(spark, os.path.join(data_root, "sf0.001"))._jdf.queryExecution().toString()
    assert "website_url" not in plan and "kept_page" in plan
