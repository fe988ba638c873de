"""Turn raw documents into packed training sequences, one stage after another.

Each stage gets the documents that the stage before kept, as a table read back
from shared storage, so a lost executor never repeats earlier stages.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kegline.llm import language_id, near_dedup, packing, quality, secret_scan
from kegline.llm.queries import END_ID, GOOD, tokenizer
from kegline.llm.stored import stored
from kegline.session import ensure_checkpoint_dir, read_table

SHINGLE_WORDS = 5
#: How far from an even guess among the known languages (0) to certainty (1) a text's best language must stand out.
SURE = 0.1


def beside(docs: DataFrame, made: list[str], step: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """What ``step`` makes of ``docs``, whose own columns of the names in ``made`` are set aside meanwhile."""
    aside = {c: f"own_{c}" for c in docs.columns if c in made}
    return step(docs.withColumnsRenamed(aside)).select(*[F.col(aside.get(c, c)).alias(c) for c in docs.columns])


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep texts in one of the languages that documents name as theirs.

    Texts without letters go, and so do those that resemble no language more than the others,
    such as other scripts.
    """
    model = language_id.train_language_model(docs)
    even = 1 / max(1, len(model.languages))
    known = (F.col("lang_pred") != language_id.UNKNOWN) & (F.col("score") >= even + SURE * (1 - even))
    return beside(docs, ["lang_pred", "score"], lambda own: language_id.predict_languages(own, model).where(known))


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep texts whose quality score reaches the threshold. Learns from the table ``labels``."""
    model = quality.train_quality_model(docs, read_table(spark, sf_dir, "labels"))
    return beside(docs, ["score"], lambda own: quality.score_quality(own, model).where(F.col("score") >= GOOD))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares most runs of five words: the one with the smallest doc_id.

    Rows are told apart by a number of their own, as a doc_id may repeat or be null.
    """
    numbered = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*docs.columns).alias("doc")), "numbered")
    rows = numbered.select("row", "doc.doc_id", "doc.text")
    groups = near_dedup.near_duplicates(rows, key="row", words=SHINGLE_WORDS).select("row", "component_id")
    ranked = groups.join(rows.select("row", "doc_id"), "row")
    first = ranked.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("first"))
    return numbered.join(first.select("first.row"), "row", "left_semi").select("doc.*")


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret in a text with the name of its kind."""
    length = F.when(F.col("text").isNull(), F.col("n_chars")).otherwise(F.length("text").cast("long"))
    return beside(docs, ["secrets"], lambda own: secret_scan.redact(secret_scan.find_secrets(own)).withColumn("n_chars", length))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the token ids of every document in training sequences of fixed length."""
    return packing.pack_documents(docs.select("doc_id", "text"), tokenizer("byte_bpe_50k.json"), END_ID)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", identify_language),
    ("quality", keep_good_texts),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; stage results lie in the shared checkpoint folder."""
    folder = os.path.join(ensure_checkpoint_dir(spark), f"corpus-{uuid.uuid4().hex}")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = f"{folder}/{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
