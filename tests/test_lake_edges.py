"""Cases where stored batches could silently keep old or altered rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from kegline.operators.approx import stratified_sample
from kegline.plans import jobs

RAW = (
    "id string, run_day string, page int, pos int, name string, brewery_type string, address_1 string, address_2 string, "
    "address_3 string, city string, state_province string, postal_code string, country string, longitude string, "
    "latitude string, phone string, website_url string, state string, street string"
)


def record(name, state="007", day="2026-03-02"):
    return ("a1", day, 1, 0, name, "micro", None, None, None, "Oldtown", None, None, "Testland", None, None, None, None, state, None)


def test_every_failed_page_is_listed(spark, scratch_dir):
    meta = spark.createDataFrame([(1, '{"total": 40200}'), (2, '{"total": -3}')], "run_id long, body string")
    meta = meta.withColumn("requested_at", F.lit("2026-03-02 01:00:00").cast("timestamp_ntz"))
    pages = spark.createDataFrame(
        [], "fetch_id long, run_id long, page int, per_page int, attempt int, url string, fetched_at timestamp_ntz, "
            "http_status int, error string, body string"
    )
    report = jobs.ingest_raw_job(spark, meta, pages, scratch_dir)
    failures = spark.read.parquet(report.failures)
    assert failures.where("run_id = 1").select("url").distinct().count() == 201
    assert failures.where("run_id = 2").count() == 1


def test_sample_does_not_depend_on_file_splits(spark, data_root):
    silver = spark.read.parquet(f"{data_root}/sf0.001/silver_breweries.parquet")
    first = stratified_sample(silver, 3).toPandas().astype(str)
    second = stratified_sample(silver.repartition(7, "id"), 3).toPandas().astype(str)
    assert sorted(map(tuple, first.values)) == sorted(map(tuple, second.values))
