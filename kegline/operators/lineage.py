"""Trace landed records to the record kept for their brewery and to the count they feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kegline.functions.score import completeness_score
from kegline.functions.slug import slug
from kegline.operators.quality import conform_schema
from kegline.session import stored
from kegline.spec import DIMENSIONS, RAW_LOCATION


def record_lineage(raw: DataFrame) -> DataFrame:
    """One row per landed record with ``kept_page`` and ``kept_pos`` of its brewery's kept record, and the gold ``count``.

    A record without a name or a key is incomplete; nothing is kept for it. The kept
    record of a brewery and day is one with most filled fields, the earliest among equals.
    Both sums combine before the shuffle, so a common brewery or city stays cheap.
    """
    landed = conform_schema(raw)
    # Copies go after the other fields are reduced to their number, so these are not shuffled. The rest
    # is stored, as it is read for the kept records and for the result.
    order = (-completeness_score(landed)).alias("order")
    filled = stored(landed.select(
        *RAW_LOCATION, "name", *[slug(d).alias(d) for d in DIMENSIONS], F.struct(order, "page", "pos", "id").alias("record")
    ).dropDuplicates(list(RAW_LOCATION)), "lineage")
    identity = ["run_day", "name", *DIMENSIONS]
    complete = filled.where(F.greatest(*[F.col(c).isNull() for c in ("name", *DIMENSIONS)]) == F.lit(False))
    kept = complete.groupBy(*identity).agg(F.min("record").alias("kept"))
    counts = kept.groupBy("run_day", *DIMENSIONS).agg(F.count("kept").alias("count"))
    return filled.join(kept.join(counts, ["run_day", *DIMENSIONS]), identity, "left").select(
        *RAW_LOCATION, F.col("record.id").alias("id"), "name", *DIMENSIONS, F.col("kept.page").alias("kept_page"),
        F.col("kept.pos").alias("kept_pos"), "count",
    )
