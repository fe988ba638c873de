"""Learned text filters by their accuracy on held-out documents, and the whole pipeline."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from kegline.llm import language_id, quality, queries
from kegline.session import read_table


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.01")


def test_held_out_languages(spark, tables):
    found = queries.languages(spark, tables).join(read_table(spark, tables, "documents"), "doc_id").where("held_out and lang is not null")
    rows = found.select("lang", "lang_pred").collect()
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.97 * len(rows)


def test_texts_without_letters(spark):
    model = language_id.fit([(b"the house and the tree", "en"), ("das Haus und der Baum".encode(), "de")])
    docs = spark.createDataFrame([(1, None), (2, "12 !"), (3, "das Haus")], "id int, text string")
    found = {r.id: (r.lang_pred, r.score) for r in language_id.predict_languages(docs, model).collect()}
    assert found[1] == found[2] == ("und", 0.0) and found[3][0] == "de"


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a text", "own"), (1, "a text", "own"), (2, None, None), (3, "", None)], "doc_id int, text string, score string")
    labels = spark.createDataFrame([(1, 1)], "doc_id int, quality int")
    model = language_id.train_language_model(docs.withColumn("lang", F.lit(None).cast("string")))
    assert {(r.lang_pred, r.score) for r in language_id.predict_languages(docs, model).collect()} == {("und", 0.0)}
    for known, score in ((labels, 0.99), (labels.limit(0), 0.5)):
        found = quality.score_quality(docs, quality.train_quality_model(docs, known)).collect()
        assert len(found) == 4 and all(r.score == pytest.approx(score) for r in found)
    assert quality.score_quality(docs.limit(0), quality.train_quality_model(docs.limit(0), labels)).count() == 0


def test_stages_keep_own_columns_and_survive_empty_tables(spark, tables):
    own = {"lang_pred": "a", "score": "b", "secrets": "c"}
    docs = read_table(spark, tables, "documents").limit(200).withColumns({k: F.lit(v) for k, v in own.items()})
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, tables)
        assert kept.columns == docs.columns and {tuple(r) for r in kept.select(*own).distinct().collect()} == {tuple(own.values())}
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), tables).count() == 0


def test_language_stage_rejects_other_scripts(spark, tables):
    docs = read_table(spark, tables, "documents")
    # Made-up texts in scripts that no labelled document has.
    other = ["Это русский текст о погоде и городе", "这是一个关于天气的中文文本"]
    added = spark.createDataFrame([(-1 - n, t) for n, t in enumerate(other)], "doc_id long, text string")
    kept = corpus_pipeline.identify_language(spark, docs.unionByName(added, allowMissingColumns=True), tables)
    assert kept.where("doc_id < 0").isEmpty()
    assert kept.count() == docs.where(F.col("text").rlike("[A-Za-z]")).count()


def test_near_duplicate_stage_with_repeated_ids(spark, tables):
    # Made-up texts: two near copies, one of which shares its id with a text of its own; a repeated row; null ids.
    long = " ".join(f"word{n}" for n in range(200))
    own, third = long.replace("word", "own"), long.replace("word", "third")
    rows = [(1, long), (2, f"{long} end"), (2, own), (3, third), (3, third), (None, third), (None, None), (4, ""), (4, "")]
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), tables)
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(1, long), (2, own), (3, third), (None, None), (4, ""), (4, "")], key=str)


def test_held_out_quality(spark, tables):
    found = queries.quality_scores(spark, tables).join(read_table(spark, tables, "labels"), "doc_id").where("held_out and quality is not null")
    rows = found.select("quality", "predicted").collect()
    assert sum(r.quality == r.predicted for r in rows) >= 0.93 * len(rows)


def test_pipeline(spark, tables):
    packed = corpus_pipeline.run(spark, tables)
    docs = read_table(spark, tables, "documents").count()
    assert 0.5 * docs < packed.select("doc_id").distinct().count() < docs
    assert packed.groupBy("sequence_id").sum("length").where("`sum(length)` > 1024").isEmpty()
    # Sequences can be put together from the result alone.
    assert packed.where("ids is null or size(ids) <> length").isEmpty()
    library = Tokenizer.from_str(queries.tokenizer("byte_bpe_50k.json"))
    assert packed.where("piece = 0 and ids[length - 1] = 2").count() > 0
    text = library.decode(packed.where("piece = 0 and length > 50").first().ids)
    assert len(text.split()) > 10
