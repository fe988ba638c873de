"""Cheap estimates and samples for dashboards and manual review."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kegline.functions.score import completeness_score
from kegline.spec import IDENTITY, SCORED_FIELDS, SILVER_COLUMNS


def approx_distinct_breweries(silver: DataFrame, lg_k: int = 14, exact_below: int = 128) -> DataFrame:
    """Estimated distinct identities per batch and country, exact for small groups.

    Sketches are built per (batch, country) with map-side partial merging, so
    the cost is one pass and a tiny shuffle. Groups whose estimate is below
    ``exact_below`` are then counted exactly, in a second pass restricted to
    those groups by a semi-join; the relative error of the sketch (about 0.8%
    at ``lg_k`` 14) keeps every group with fewer than 100 breweries below the
    threshold, so small counts are exact by construction.
    """
    key = F.xxhash64(*IDENTITY)
    sketches = silver.groupBy("batch", "country").agg(F.hll_sketch_agg(key, lg_k).alias("sketch"))
    estimates = sketches.select("batch", "country", F.round(F.hll_sketch_estimate("sketch")).cast("double").alias("estimate"))
    small = estimates.where(F.col("estimate") < exact_below).select("batch", "country")
    exact = (
        silver.join(small, ["batch", "country"], "left_semi")
        .select("batch", *IDENTITY).distinct()
        .groupBy("batch", "country").agg(F.count(F.lit(1)).cast("double").alias("exact"))
    )
    joined = estimates.join(exact, ["batch", "country"], "left")
    return joined.select("batch", "country", F.coalesce(F.col("exact"), F.col("estimate")).alias("breweries"))


def approx_completeness_quantiles(silver: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of completeness per batch and country.

    ``percentile_approx`` returns a value present in the data whose rank is
    within ``1 / accuracy`` of the row count of the exact rank.
    """
    scored = silver.select("batch", "country", completeness_score(silver, SCORED_FIELDS).alias("c"))
    q = scored.groupBy("batch", "country").agg(F.percentile_approx("c", [0.5, 0.9], accuracy).alias("q"))
    return q.select("batch", "country", F.col("q")[0].cast("int").alias("p50"), F.col("q")[1].cast("int").alias("p90"))


def stratified_sample(silver: DataFrame, k: int = 20, seed: int = 7, strata=("batch", "country")) -> DataFrame:
    """``min(k, n)`` rows drawn uniformly without replacement from every stratum.

    Each row gets a hash of the seed, its content and its number among equal
    rows, and the ``k`` smallest hashes of a stratum are kept, so one seed gives
    the same sample however the table is split. The ``row_number() <= k`` filter is planned as a group limit on
    both sides of the shuffle, so a huge stratum ships at most ``k`` rows per
    input partition.
    """
    distinct = silver.groupBy(*silver.columns).agg(F.count(F.lit(1)).alias("__n"))
    copies = distinct.withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__n")))).drop("__n")
    keyed = copies.withColumn("__draw", F.xxhash64(F.lit(seed), *silver.columns, "__copy"))
    w = Window.partitionBy(*strata).orderBy("__draw")
    ranked = keyed.withColumn("__rank", F.row_number().over(w))
    return ranked.where(F.col("__rank") <= k).select(*[c for c in SILVER_COLUMNS if c in silver.columns])
