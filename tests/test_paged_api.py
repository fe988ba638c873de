"""The paged API data source, driven by a made-up transport."""

from __future__ import annotations

import uuid

import pytest

from kegline.sources import paged_api


def test_pages_resolve_after_retries(spark):
    base = f"https://example.invalid/{uuid.uuid4().hex}/breweries"
    pages = paged_api.fetch_pages(
        spark, base, 5, per_page=1, max_partitions=2,
        retries=3, retry_wait=0, transport="tests.fake_api:transport",
    ).collect()
    out = {r.page: (r.status, r.attempts, r.last_failure) for r in pages}
    assert out == {
        1: ("ok", 1, None),
        2: ("ok", 2, "network"),
        3: ("ok", 2, "http"),
        4: ("failed", 4, "invalid_json"),
        5: ("ok", 1, None),
    }
    details = {r.page: r.detail for r in pages}
    assert details == {1: None, 2: "made-up timeout", 3: "unavailable", 4: "<html>gateway</html>", 5: None}
    with pytest.raises(RuntimeError, match="page=4"):
        paged_api.require_all_pages(spark.createDataFrame(pages))


def test_bodies_are_judged_as_the_landing_reads_them():
    assert paged_api.classify(200, '[{"id": NaN}]') == paged_api.classify(200, None) == paged_api.classify(200, "{}") == "invalid_json"
    assert paged_api.classify(200, "[]") is None


def test_invalid_totals_are_rejected():
    for bad in (-1, "8", None, 12.5, True):
        with pytest.raises((ValueError, TypeError)):
            paged_api.valid_total(bad)


def test_zero_total_plans_no_pages(spark):
    out = paged_api.fetch_pages(spark, "https://example.invalid/b", 0, transport="tests.fake_api:transport").collect()
    assert out == []
