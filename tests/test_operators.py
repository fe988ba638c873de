"""Operators on small hand-built tables, including odd rows."""

from __future__ import annotations

import math

import pytest
from kegline.operators.quality import ContractError, conform_schema, require_rows
from kegline.plans import jobs
from kegline.spec import norm_column
from pyspark.sql import functions as F


def _dim(spark, name, pairs):
    return spark.createDataFrame(pairs, f"{name} string, {norm_column(name)} string")


def test_conform_schema(spark):
    df = spark.createDataFrame(
        [(40, "Fjord Tap", " 60.39", "5.32e0"), (41, None, "12d", "")],
        "id bigint, name string, latitude string, longitude string",
    )
    got = [tuple(r) for r in conform_schema(df).collect()]
    assert got == [("40", "Fjord Tap", 60.39, 5.32), ("41", None, None, None)]


def test_require_rows_fails_on_empty(spark):
    with pytest.raises(ContractError):
        require_rows(spark.createDataFrame([], "id string"), "conform")
    with pytest.raises(ContractError):
        require_rows(None, "conform")


def test_silver_build_maps_keys_and_drops_misses(spark):
    place = {"country": "Chile", "state": "Maule", "city": "Talca", "brewery_type": "nano"}
    rows = [
        {**place, "id": "last of its part", "page": 10, "name": "Kettle"},
        {**place, "id": "first of the next", "page": 11, "name": "Kettle", "longitude": "-71.6"},
        {**place, "id": "no name", "page": 11},
        {**place, "id": "two misses", "page": 12, "name": "Cask", "city": "talca", "brewery_type": None},
    ]
    columns = ["id", "page", "name", *place, "address_1", "address_2", "address_3", "state_province", "postal_code",
               "longitude", "latitude", "phone", "website_url", "street"]
    schema = ", ".join(f"{c} {'int' if c == 'page' else 'string'}" for c in columns)
    raw = spark.createDataFrame([tuple(r.get(c) for c in columns) for r in rows], schema)
    raw = raw.withColumns({"run_day": F.lit("2031-05-05"), "pos": F.lit(0)})
    dims = {d: _dim(spark, d, [(v, f"{d}-key")]) for d, v in place.items()}
    got = {r.id: (r.part, r.longitude, r.country, r.brewery_type) for r in jobs.build_silver(raw, dims).collect()}
    keys = ("country-key", "brewery_type-key")
    assert got == {"last of its part": (0, None, *keys), "first of the next": (10, -71.6, *keys)}
    dropped = {r.id: r.missing for r in jobs.incomplete_records(raw, dims).collect()}
    assert dropped == {"no name": ["name"], "two misses": ["city", "brewery_type"]}


def _silver_rows(spark, rows):
    schema = ("name string, country string, state string, city string, brewery_type string, part int, "
              "address_1 string, phone string, website_url string, batch string, id string, latitude double")
    return spark.createDataFrame(rows, schema)


def test_gold_null_key_forms_own_group(spark):
    df = spark.createDataFrame(
        [("b", "US", "CA", None, "micro"), ("b", "US", "CA", None, "micro"), ("b", "US", "CA", "SF", "micro")],
        "batch string, country string, state string, city string, brewery_type string",
    )
    got = sorted((r.city or "", r["count"]) for r in jobs.gold_counts(df).collect())
    assert got == [("", 2), ("SF", 1)]


def test_row_accounting_laws(spark, data_root):
    import os

    tables = os.path.join(data_root, "odd")
    if not os.path.isdir(tables):
        pytest.skip("no odd tables")
    from kegline import queries

    acc = {r.run_day: r for r in queries.row_accounting(spark, tables).collect()}
    gold = queries.raw_to_gold(spark, tables).groupBy("batch").agg(F.sum("count").alias("n")).collect()
    for r in gold:
        a = acc[r.batch]
        assert a.rows_kept == r.n
        assert a.rows_in == a.dropped_incomplete + a.duplicates_removed + a.rows_kept
    assert not any(math.isnan(float(a.rows_in)) for a in acc.values())
