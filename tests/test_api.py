"""Page plans, attempt outcomes and page bodies of the paged API."""

from __future__ import annotations

import datetime as dt
import tracemalloc

import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from kegline.sources import api
from kegline.spec import API_FIELDS


def _meta(spark, bodies):
    t = dt.datetime(2026, 1, 5, 3, 0)
    return spark.createDataFrame([(i, t, b) for i, b in enumerate(bodies)], "run_id bigint, requested_at timestamp, body string")


def test_page_plan_totals(spark):
    bodies = ['{"total": 0}', '{"total": 1}', '{"total": 200}', '{"total": 201}', '{"total": -1}', '{"total": "8"}',
              '{"total": null}', '{"total": 12.5}', '{"other": 3}', "<html>", "[1]"]
    plan = api.page_plan(_meta(spark, bodies)).collect()
    pages = {}
    for r in plan:
        pages.setdefault(r.run_id, []).append(r.page)
    assert pages == {1: [1], 2: [1], 3: [1, 2]}
    assert plan[0].url.endswith("?page=1&per_page=200")
    invalid = sorted(r.run_id for r in api.invalid_runs(_meta(spark, bodies)).collect())
    assert invalid == [4, 5, 6, 7, 8, 9, 10]


def _attempts(spark, rows):
    schema = ("fetch_id bigint, run_id bigint, page int, per_page int, attempt int, url string, "
              "fetched_at timestamp, http_status int, error string, body string")
    return spark.createDataFrame(rows, schema)


def test_attempt_kinds_and_resolution(spark):
    t = dt.datetime(2026, 1, 5, 3, 0)
    later = dt.datetime(2026, 1, 5, 3, 5)
    rows = [
        (1, 7, 1, 200, 1, "u1", t, 404, None, "not found"),
        (2, 7, 1, 200, 2, "u1", later, 200, None, '[{"id": "a"}]'),
        (3, 7, 2, 200, 1, "u2", t, None, "timeout", None),
        (4, 7, 2, 200, 2, "u2", later, 200, None, "<html>oops</html>"),
        (5, 7, 3, 200, 1, "u3", t, 200, None, "[]"),
        (6, 7, 4, 200, 1, "u4", t, 200, None, '[{"id": "x"'),
    ]
    out = {r.page: r for r in api.resolve_pages(_attempts(spark, rows)).collect()}
    assert (out[1].status, out[1].attempts, out[1].last_failure) == ("ok", 2, "http")
    assert out[1].body == '[{"id": "a"}]'
    assert (out[2].status, out[2].last_failure, out[2].body) == ("failed", "invalid_json", None)
    assert (out[3].status, out[3].last_failure) == ("ok", None)
    assert (out[4].status, out[4].last_failure) == ("failed", "invalid_json")
    report = api.fetch_failure_report(_attempts(spark, rows)).collect()[0]
    assert (report.attempts, report.ok, report.http, report.network, report.invalid_json) == (6, 2, 1, 1, 2)
    assert (report.retried_pages, report.failed_pages) == (2, 2)


def test_landing_latest_attempt_wins_and_keeps_literal_numbers(spark):
    t1 = dt.datetime(2026, 1, 5, 3, 0)
    t2 = dt.datetime(2026, 1, 5, 9, 0)
    meta = _meta(spark, ['{"total": 250}', '{"total": 250}'])
    rows = [
        (1, 0, 1, 200, 1, "u", t1, 200, None, '[{"id": "old", "latitude": -4.50}]'),
        (2, 1, 1, 200, 1, "u", t2, 200, None, '[{"id": "new", "latitude": -4.50, "postal_code": "02134", "brewery_code": 1}]'),
        (3, 1, 2, 200, 1, "u", t2, 200, None, '[{"id": "p2"}, {"id": "p2b"}]'),
        (4, 1, 3, 200, 1, "u", t2, 200, None, '[{"id": "beyond plan"}]'),
    ]
    got = sorted((r.run_day, r.page, r.pos, r.id, r.latitude, r.postal_code)
                 for r in api.landed_records(meta, _attempts(spark, rows)).collect())
    assert got == [
        ("2026-01-05", 1, 0, "new", "-4.50", "02134"),
        ("2026-01-05", 2, 0, "p2", None, None),
        ("2026-01-05", 2, 1, "p2b", None, None),
    ]
    scan = api.raw_json_scan(_attempts(spark, rows)).where("fetch_id = 2").collect()[0]
    assert scan.extra_keys == ["brewery_code"] and scan.latitude == "-4.50"


def test_plan_of_a_very_large_listing(spark):
    meta = spark.createDataFrame(
        [(1, "2026-01-05", '{"total": 3000000001}'), (2, "2026-01-05", '{"total": 900000000000}')], "run_id long, requested_at string, body string"
    )
    plan = api.page_plan(meta).groupBy("run_id").agg(F.count("*").alias("n"), F.min("page").alias("low"), F.max("page").alias("high"))
    assert [tuple(r) for r in plan.collect()] == [(1, 15_000_001, 1, 15_000_001)]
    assert [r.run_id for r in api.invalid_runs(meta).collect()] == [2]


def test_large_bodies_are_parsed_a_few_at_a_time():
    body = "[" + " " * (api.PARSED_AT_ONCE // 4) + "]"
    bodies = pd.Series([body, None, body * 9, *[body] * 10])
    parts = list(api.portions(bodies))
    assert pd.concat(parts).equals(bodies)
    assert all(len(p) <= 5 for p in parts)


@pytest.mark.parametrize("parse", ["page_records", "key_counts"])
def test_bodies_stay_in_their_batch_until_they_are_parsed(parse):
    count, size = 200, 100_000
    batch = pa.array(['[{"id": 1}' + " " * size + "]"] * count)
    function = getattr(api, parse).func
    tracemalloc.start()
    parts = function(iter([batch])) if parse == "page_records" else [function(batch)]
    rows = sum(len(p) for p in parts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert rows == count
    assert peak < count * size / 5


def test_drift_counts_keys_of_pages_that_hold_only_objects(spark):
    day = dt.datetime(2026, 1, 5, 3, 0)
    known = ",".join(f'"{f}":null' for f in API_FIELDS)
    bodies = [f'[{{{known}}},{{{known},"x":1}}]', '[{"x":1},2]', "[]", '{"x":1}', None]
    rows = [(i, 1, i, 200, 1, "u", day, 200, None, b) for i, b in enumerate(bodies)]
    drift = api.schema_drift_report(_attempts(spark, rows)).collect()
    assert [tuple(r) for r in drift] == [("2026-01-05", "x", False, 1, 1)]
