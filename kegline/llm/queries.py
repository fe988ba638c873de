"""The text-preparation operators applied to whole stored tables.

Every function takes a session and a folder holding ``<table>.parquet`` files
and returns a DataFrame. Tokenizer files are read from the folder that the
environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kegline.llm import (
    bpe_lexicon, embedding_dedup, language_id, license_scan, metric_search, near_dedup, packing, quality, ranked_search,
    secret_scan, url_filter,
)
from kegline.llm.stored import stored
from kegline.session import read_table

END_ID = 2
GOOD = 0.3


def tokenizer(name: str) -> str:
    """The JSON of a tokenizer file in ``TOKENIZER_DIR``."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def fold(key: str, folds: int) -> Column:
    """A row's fold by the CRC-32 of its key's text."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def joined(spans: str, kinds: list[str] | None = None) -> Column:
    """``kind:start:end`` of the spans, comma-joined."""
    chosen = F.filter(spans, lambda s: s["kind"].isin(kinds)) if kinds else F.col(spans)
    return F.array_join(F.transform(chosen, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count(spans: str, kind: str) -> Column:
    """How many of the spans are of one kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def languages(spark: SparkSession, tables: str) -> DataFrame:
    """The predicted language of every document, learned from two thirds of the labelled ones."""
    docs = read_table(spark, tables, "documents")
    model = language_id.train_language_model(docs.where(fold("doc_id", 3) != 1))
    out = language_id.predict_languages(docs.select("doc_id", "text"), model, keep=["doc_id"])
    return out.select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "lang_pred", "score")


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The ten highest inner products of every hundredth vector with all others."""
    vectors = metric_search.whole_vectors(read_table(spark, tables, "embeddings"), "vec_id", "embedding", 1024)
    return metric_search.top_k(vectors, vectors.where("id % 100 = 0"))


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's place in training sequences of 1,024 tokens."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    return packing.pack_documents(docs, tokenizer("byte_bpe_50k.json"), END_ID, with_ids=False)


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """The quality of every document, learned from four fifths of the labels."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    model = quality.train_quality_model(docs, read_table(spark, tables, "labels").where(fold("doc_id", 5) != 0))
    out = quality.score_quality(docs, model, keep=["doc_id"])
    return out.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))


def secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Secrets in every document, with counts and a digest of the three basic kinds."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    basic = ["assign", "access", "hex"]
    counts = [count("secrets", kind).alias(f"n_{kind}") for kind in basic]
    return secret_scan.find_secrets(docs, keep=["doc_id"]).select(
        "doc_id", *counts, F.sha2(joined("secrets", basic), 256).alias("base_sha256"), joined("secrets").alias("spans")
    )


def encoded_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Digests of every document's word-level BPE ids and of the text they decode to."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    return bpe_lexicon.encode_texts(docs, tokenizer("word_bpe_49k.json"), keep=["doc_id"], with_ids=False)


def url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Whether to keep each page by its URL."""
    model = url_filter.train_url_model(url_filter.labelled_urls(spark))
    judged = url_filter.judge_urls(read_table(spark, tables, "pages").select("page_id", "url"), model)
    return judged.select("page_id", "host", "path", "rule", "verdict", "unwanted")


def licenses(spark: SparkSession, tables: str) -> DataFrame:
    """Licence notices in every document."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    return license_scan.find_licenses(docs, keep=["doc_id"]).select(
        "doc_id", "n_words", "n_base", "first_word", "last_word",
        F.array_join("base_labels", ",").alias("base_labels"), F.array_join("labels", ",").alias("labels"), "score",
    )


def similar_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Every vector with its near duplicates of the same label, from a cosine of 0.98 on."""
    return embedding_dedup.near_duplicate_vectors(read_table(spark, tables, "embeddings"))


def near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with its group of near duplicates, by distinct pairs of neighbouring words."""
    return near_dedup.near_duplicates(read_table(spark, tables, "documents"))


def ranked_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    index = stored(ranked_search.build_index(docs), "index")
    return ranked_search.search_index(index, read_table(spark, tables, "benchmark"), "item_id")
