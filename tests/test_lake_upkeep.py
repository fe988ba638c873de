"""Jobs that extend a stored lake: live extraction, single days, quarantine and history."""

from __future__ import annotations

import os
import uuid

import pytest

from kegline.operators.quality import ContractError
from kegline.plans import jobs
from kegline.spec import API_FIELDS

FAST = {"per_page": 1, "retry_wait": 0, "transport": "tests.fake_api:transport"}


def _urls(total: int) -> tuple[str, str]:
    base = f"https://example.invalid/{uuid.uuid4().hex}"
    return f"{base}/total-{total}", f"{base}/breweries"


def _raw(spark, rows):
    fields = ["run_day", "page", "pos", *API_FIELDS]
    schema = ", ".join(f"{c} {'int' if c in ('page', 'pos') else 'string'}" for c in fields)
    return spark.createDataFrame([tuple({"page": 1, "pos": 0, **r}.get(c) for c in fields) for r in rows], schema)


def test_history_job_merges_and_refuses_an_empty_snapshot(spark, scratch_dir):
    path = os.path.join(scratch_dir, "history")
    first = _raw(spark, [{"id": "a", "name": "Alder"}, {"id": "b", "name": "Birch"}]).drop("run_day")
    second = _raw(spark, [{"id": "a", "name": "Alder Tap"}]).drop("run_day")
    jobs.merge_history_job(spark, first, path, "2031-05-05")
    for _ in range(2):
        report = jobs.merge_history_job(spark, second, path, "2031-05-12")
        assert report.rows == {"versions": 3, "open_versions": 1}
    with pytest.raises(ContractError):
        jobs.merge_history_job(spark, second.limit(0), path, "2031-05-19")
    assert spark.read.parquet(path).count() == 3
