"""Brewery type imputation, scored on labels held out from training."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from kegline.functions.slug import slug
from kegline.operators import imputation


def test_held_out_accuracy(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    if not os.path.isdir(tables):
        pytest.skip("no sf0.01 tables")
    raw = spark.read.parquet(os.path.join(tables, "raw_breweries.parquet")).where(F.col("brewery_type").isNotNull())
    held_out = F.abs(F.xxhash64("run_day", "page", "pos")) % 5 == 0
    train, test = raw.where(~held_out), raw.where(held_out)
    truth = test.select("run_day", "page", "pos", slug("brewery_type").alias("truth"))
    pred = imputation.impute_types(train, test).join(truth, ["run_day", "page", "pos"])
    accuracy = pred.select(F.avg((F.col("predicted_type") == F.col("truth")).cast("double"))).first()[0]
    majority = truth.groupBy("truth").count().agg(F.max("count")).first()[0] / truth.count()
    assert accuracy >= 0.9 and accuracy > majority
    assert imputation.impute_types(train, test).count() == test.count()


def test_name_model_learns_name_words(spark):
    # Made-up records: the type follows the last word of the name.
    rows = []
    for i in range(40):
        rows.append((f"a{i}", f"Alpha{i} Taproom", "x", "y", "z", "taproom"))
        rows.append((f"b{i}", f"Beta{i} Brewpub", "x", "y", "z", "brewpub"))
    labelled = spark.createDataFrame(rows, "id string, name string, country string, state string, city string, brewery_type string")
    missing = spark.createDataFrame(
        [("new1", "Gamma Taproom", "x", "y", "z", None, "d", 1, 0), ("new2", "Delta Brewpub", "x", "y", "z", None, "d", 1, 1)],
        "id string, name string, country string, state string, city string, brewery_type string, run_day string, page int, pos int",
    )
    out = {r.id: (r.predicted_type, r.source) for r in imputation.impute_types(labelled, missing).collect()}
    assert out == {"new1": ("taproom", "name_model"), "new2": ("brewpub", "name_model")}
