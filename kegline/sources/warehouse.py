"""A star schema of stored silver: one fact row per batch and brewery, with surrogate keys that never change.

Dimension tables only grow: a load appends members that are not listed yet, so keys
given before stay. Facts are partitioned by batch, and a batch that is loaded again is replaced.
A load that stopped half-way is simply run again.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kegline.spec import IDENTITY

#: Members of each dimension and the name of its key.
STAR = {
    "brewery": (IDENTITY, "brewery_key"),
    "location": (("country", "state", "city"), "location_key"),
    "type": (("brewery_type",), "type_key"),
}


def read_members(spark: SparkSession, root: str, table: str) -> DataFrame:
    """A dimension table; empty before the first load."""
    columns, key = STAR[table]
    schema = ", ".join(f"{c} string" for c in columns) + f", {key} bigint"
    try:
        return spark.read.schema(schema).parquet(f"{root}/dim_{table}")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def add_members(facts: DataFrame, root: str, table: str) -> None:
    """Append the members of ``facts`` that the dimension lacks, with keys above all given ones."""
    columns, key = STAR[table]
    known = read_members(facts.sparkSession, root, table)
    last = known.agg(F.max(key)).first()[0]
    new = facts.select(*columns).distinct().join(known, list(columns), "left_anti")
    # Each task numbers its own range, so no member has to meet all others.
    numbered = new.withColumn(key, F.monotonically_increasing_id() + (0 if last is None else last + 1))
    numbered.write.mode("append").parquet(f"{root}/dim_{table}")


def load_batches(silver: DataFrame, root: str) -> None:
    """Load the batches in ``silver`` into the star schema under ``root``."""
    spark = silver.sparkSession
    facts = silver.groupBy("batch", *IDENTITY).agg(F.count("*").alias("listings"))
    keys = []
    for table, (columns, key) in STAR.items():
        add_members(facts, root, table)
        keys.append(key)
        facts = facts.join(read_members(spark, root, table), list(columns))
    facts.select(*keys, "listings", "batch").write.option("partitionOverwriteMode", "dynamic").partitionBy("batch").mode(
        "overwrite"
    ).parquet(f"{root}/fact_listings")


def read_star(spark: SparkSession, root: str) -> DataFrame:
    """The facts with the members that their keys stand for."""
    keys = [key for _, key in STAR.values()]
    facts = spark.read.schema(", ".join(f"{k} bigint" for k in [*keys, "listings"]) + ", batch string").parquet(f"{root}/fact_listings")
    joined = facts.join(read_members(spark, root, "location"), "location_key").join(read_members(spark, root, "type"), "type_key")
    names = read_members(spark, root, "brewery").select("brewery_key", "name")
    return joined.join(names, "brewery_key").select("batch", *IDENTITY, *keys, "listings")
