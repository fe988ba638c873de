"""Writing jobs: raw landing, silver, dedup in place and gold, on hand-built data."""

from __future__ import annotations

import json
import os

import pytest

from kegline.operators.quality import ContractError
from kegline.plans import jobs
from kegline.spec import SILVER_COLUMNS


def test_deduplicate_missing_or_empty_batch_changes_nothing(spark, scratch_dir):
    report = jobs.deduplicate_batch_job(spark, os.path.join(scratch_dir, "none"), "b1")
    assert report.warnings and not report.written


def test_deduplicate_fails_naming_batch_without_city(spark, scratch_dir):
    root = os.path.join(scratch_dir, "silver")
    placeless = spark.range(25).selectExpr(
        "concat('Taproom ', id % 9) as name", "'nz' as country", "'otago' as state", "'regional' as brewery_type", "cast(id as string) as phone"
    )
    placeless.write.parquet(os.path.join(root, "batch=2031-06-09"))
    with pytest.raises(ContractError, match="2031-06-09"):
        jobs.deduplicate_batch_job(spark, root, "2031-06-09")


def test_gold_job_from_directory_keys(spark, scratch_dir):
    silver, gold = os.path.join(scratch_dir, "silver"), os.path.join(scratch_dir, "gold")
    keys = ["batch", "country", "state", "city", "brewery_type"]
    rows = [("2031-05-05", "cl", "007", "talca", "nano", n) for n in range(7)] + [("2031-05-05", "cl", "7", "talca", "nano", 0)]
    table = spark.createDataFrame(rows, ", ".join(f"{k} string" for k in keys) + ", visit int")
    table.write.partitionBy(*keys).parquet(silver)
    assert jobs.build_gold_job(spark, silver, gold, "2031-05-05").rows == {"groups": 2, "rows": 8}
    batch = os.path.join(gold, "batch=2031-05-05")
    assert len([f for f in os.listdir(batch) if f.endswith(".parquet")]) == 1
    assert [(r.state, r["count"]) for r in spark.read.parquet(batch).collect()] == [("007", 7), ("7", 1)]


def test_gold_job_empty_or_missing_gives_empty_table(spark, scratch_dir):
    gold = os.path.join(scratch_dir, "gold")
    jobs.build_gold_job(spark, os.path.join(scratch_dir, "none"), gold, "2025-01-01")
    out = spark.read.parquet(os.path.join(gold, "batch=2025-01-01"))
    assert out.columns == ["country", "state", "city", "brewery_type", "count"] and out.count() == 0


def test_gold_job_fails_without_keys(spark, scratch_dir):
    silver = os.path.join(scratch_dir, "silver")
    towns = spark.range(40).selectExpr("'nz' as country", "'otago' as state", "concat('town-', id % 6) as city", "id as visits")
    towns.write.parquet(os.path.join(silver, "batch=2031-06-02"))
    with pytest.raises(ContractError, match="brewery_type"):
        jobs.build_gold_job(spark, silver, os.path.join(scratch_dir, "gold"), "2031-06-02")


def _pages(spark, rows):
    return spark.createDataFrame(rows, "run_day string, page int, body string")


def _raw_rows(spark, rows):
    cols = ["run_day", "page", "pos", "id", "name", "brewery_type", "address_1", "address_2", "address_3", "city",
            "state_province", "postal_code", "country", "longitude", "latitude", "phone", "website_url", "state", "street"]
    full = []
    for r in rows:
        d = {c: None for c in cols}
        d.update(r)
        full.append(tuple(d[c] for c in cols))
    schema = ", ".join(f"{c} {'int' if c in ('page', 'pos') else 'string'}" for c in cols)
    return spark.createDataFrame(full, schema)


def test_silver_build_drops_incomplete_rows_without_computing_slugs(spark):
    fields = ["run_day", "page", *(f for f in SILVER_COLUMNS if f not in ("batch", "part"))]
    row = {f: "x" for f in fields} | {"run_day": "2025-01-01", "page": 11, "country": "Österreich", "city": "?"}
    rows = [row, row | {"state": None}, row | {"name": None}]
    schema = ", ".join(f"{f} {'int' if f == 'page' else 'string'}" for f in fields)
    silver = jobs.build_silver_with_slugs(spark.createDataFrame([tuple(r[f] for f in fields) for r in rows], schema))
    assert [(r["country"], r["city"], r["part"]) for r in silver.collect()] == [("osterreich", "", 10)]
    plan = silver._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "Filter" in line and "regexp_replace" in line]
