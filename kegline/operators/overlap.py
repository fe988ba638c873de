"""How many breweries do two weekly batches share? Answered from one stored theta sketch per batch."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kegline.spec import IDENTITY

#: A sketch keeps up to 2**LG_ENTRIES hashes, 256 KB; its standard error is about 0.6% of the union.
LG_ENTRIES = 15


def batch_summaries(silver: DataFrame, identity: Sequence[str] = IDENTITY) -> DataFrame:
    """One sketch of the distinct breweries of each batch, merged before the shuffle."""
    # A hash of 64 bits alone would merge values that differ only in where a field ends.
    brewery = F.sha2(F.to_json(F.array(*identity)), 256)
    return silver.groupBy("batch").agg(F.theta_sketch_agg(brewery, LG_ENTRIES).alias("sketch"))


def store_summaries(silver: DataFrame, root: str) -> None:
    """Store the summaries of the batches in ``silver``; those of other batches in ``root`` are not touched."""
    batch_summaries(silver).write.option("partitionOverwriteMode", "dynamic").partitionBy("batch").mode("overwrite").parquet(root)


def read_summaries(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema("sketch binary, batch string").parquet(root)


def batch_overlap(summaries: DataFrame) -> DataFrame:
    """For every two batches the estimated breweries in ``either`` and the ``shared`` ones."""
    other = summaries.select(F.col("batch").alias("other_batch"), F.col("sketch").alias("other"))
    pairs = summaries.join(other, F.col("batch") < F.col("other_batch"))
    return pairs.select(
        "batch", "other_batch",
        F.theta_sketch_estimate(F.theta_union("sketch", "other", F.lit(LG_ENTRIES))).cast("double").alias("either"),
        F.theta_sketch_estimate(F.theta_intersection("sketch", "other")).cast("double").alias("shared"),
    )


# Reference SQL (DuckDB dialect, tables as views under their names) for tests: the exact numbers.

EXACT_OVERLAP_SQL = """
WITH k AS (SELECT DISTINCT batch, name, country, state, city, brewery_type FROM silver_breweries),
n AS (SELECT batch, count(*) AS n FROM k GROUP BY batch),
s AS (SELECT a.batch, b.batch AS other_batch, count(*) AS shared FROM k a
      JOIN k b ON (a.name, a.country, a.state, a.city, a.brewery_type) IS NOT DISTINCT FROM (b.name, b.country, b.state, b.city, b.brewery_type)
      AND a.batch < b.batch GROUP BY ALL)
SELECT x.batch, y.batch AS other_batch, x.n + y.n - coalesce(s.shared, 0) AS either, coalesce(s.shared, 0) AS shared
FROM n x JOIN n y ON x.batch < y.batch LEFT JOIN s ON s.batch = x.batch AND s.other_batch = y.batch
"""
