"""Table contracts, type conformance and data-quality metrics."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kegline.functions.slug import slug
from kegline.functions.text import cast_text, coerce_numeric, is_blank, parses_as_number
from kegline.spec import API_FIELDS, COORDINATES, IDENTITY


class ContractError(ValueError):
    """A table does not meet the contract an operator needs."""


def require_columns(df: DataFrame, columns: Iterable[str], context: str) -> DataFrame:
    """Fail, naming the context and every missing column; no job runs."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ContractError(f"{context}: missing columns {missing}")
    return df


def require_rows(df: DataFrame | None, context: str) -> DataFrame:
    """Fail on a missing or empty table. Runs a one-row probe job."""
    if df is None or df.isEmpty():
        raise ContractError(f"{context}: input table is missing or empty")
    return df


TEXT_FIELDS = tuple(f for f in API_FIELDS if f not in COORDINATES)


def conform_schema(df: DataFrame) -> DataFrame:
    """Text fields to strings and coordinates to doubles, bad numbers NULL.

    Absent columns are skipped and unknown ones pass through unchanged.
    """
    changes: dict[str, Column] = {}
    for name in TEXT_FIELDS:
        if name in df.columns:
            changes[name] = cast_text(name)
    for name in COORDINATES:
        if name in df.columns:
            changes[name] = coerce_numeric(name)
    return df.withColumns(changes) if changes else df


def drop_incomplete(df: DataFrame, identity: Sequence[str] = IDENTITY) -> DataFrame:
    """Keep rows whose identity columns are all non-null; ``''`` stays."""
    return df.dropna(subset=list(identity))


def null_rate_report(raw: DataFrame, fields: Sequence[str] = API_FIELDS) -> DataFrame:
    """Per run day and field: rows, nulls, blanks and fill rate.

    One pass aggregates every field at once, then ``stack`` unpivots the sums.
    """
    aggs = [F.count(F.lit(1)).alias("rows")]
    for f in fields:
        aggs.append(F.sum(F.col(f).isNull().cast("long")).alias(f"n__{f}"))
        aggs.append(F.sum(is_blank(f).cast("long")).alias(f"b__{f}"))
    wide = raw.groupBy("run_day").agg(*aggs)
    stack = "stack({n}, {items}) as (field, nulls, blanks)".format(
        n=len(fields),
        items=", ".join(f"'{f}', `n__{f}`, `b__{f}`" for f in fields),
    )
    long = wide.selectExpr("run_day", "rows", stack)
    return long.select(
        "run_day",
        "field",
        "rows",
        F.col("nulls").cast("long").alias("nulls"),
        F.col("blanks").cast("long").alias("blanks"),
        ((F.col("rows") - F.col("nulls") - F.col("blanks")) / F.col("rows")).alias("fill_rate"),
    )


def coordinate_status(latitude: Column | str = "latitude", longitude: Column | str = "longitude") -> Column:
    """First matching status: missing, unparsable, non_finite, out_of_range, valid."""
    lat = F.col(latitude) if isinstance(latitude, str) else latitude
    lon = F.col(longitude) if isinstance(longitude, str) else longitude
    lat_d = F.trim(lat).try_cast("double")
    lon_d = F.trim(lon).try_cast("double")
    missing = lat.isNull() | lon.isNull() | is_blank(lat) | is_blank(lon)
    unparsable = ~parses_as_number(lat) | ~parses_as_number(lon)
    infinite = F.abs(lat_d) == float("inf")
    infinite = infinite | (F.abs(lon_d) == float("inf"))
    out = (F.abs(lat_d) > 90) | (F.abs(lon_d) > 180)
    return (
        F.when(missing, "missing")
        .when(unparsable, "unparsable")
        .when(infinite, "non_finite")
        .when(out, "out_of_range")
        .otherwise("valid")
    )


def coordinate_quality(raw: DataFrame) -> DataFrame:
    """Rows per run day, slugged country and coordinate status."""
    return (
        raw.select("run_day", slug("country").alias("country"), coordinate_status().alias("status"))
        .groupBy("run_day", "country", "status")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def country_write_stats(silver: DataFrame) -> DataFrame:
    """Per batch and country partition: rows and distinct states."""
    return silver.groupBy("batch", "country").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("state").alias("states"),
    )


def partition_skew_report(silver: DataFrame) -> DataFrame:
    """Rows per batch, country and state, with share and rank within the batch.

    The per-partition counts are small (one row per partition directory), so
    the batch totals and ranks are windows over the aggregated table.
    """
    from pyspark.sql import Window

    counts = silver.groupBy("batch", "country", "state").agg(F.count(F.lit(1)).alias("rows"))
    batch = Window.partitionBy("batch")
    ranked = Window.partitionBy("batch").orderBy(F.desc("rows"), "country", "state")
    return counts.select(
        "batch",
        "country",
        "state",
        "rows",
        (F.col("rows") / F.sum("rows").over(batch)).alias("share"),
        F.row_number().over(ranked).alias("rank"),
    )


def postal_code_profile(raw: DataFrame) -> DataFrame:
    """Rows and distinct ids per slugged country and postal-code shape."""
    from kegline.functions.text import postal_shape

    return (
        raw.where(F.col("postal_code").isNotNull())
        .select(slug("country").alias("country"), postal_shape("postal_code").alias("shape"), "id")
        .groupBy("country", "shape")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("id").alias("ids"))
    )


def late_landing_report(raw: DataFrame, hours: float = 24.0) -> DataFrame:
    """Raw page files first readable more than ``hours`` after their run day began."""
    files = raw.groupBy("run_day", "page").agg(
        F.min("landed_at").alias("first_landed_at"),
        F.count(F.lit(1)).alias("rows"),
    )
    # Wall-clock arithmetic on TIMESTAMP_NTZ: independent of the session time zone.
    start = F.to_timestamp_ntz(F.col("run_day"), F.lit("yyyy-MM-dd"))
    landed = F.col("first_landed_at").cast("timestamp_ntz")
    late = F.timestamp_diff("MICROSECOND", start, landed) / 3.6e9
    return files.select(
        "run_day",
        "page",
        F.col("first_landed_at"),
        late.alias("hours_late"),
        "rows",
    ).where(F.col("hours_late") > hours)


def is_incomplete_raw(identity: Sequence[str] = IDENTITY) -> Column:
    """A raw row lacking its name or any key."""
    cond = F.lit(False)
    for c in identity:
        cond = cond | F.col(c).isNull()
    return cond


# Reference SQL (DuckDB dialect, tables as views under their names) for tests.

COUNTRY_WRITE_STATS_SQL = """
SELECT batch, country, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT state) AS BIGINT) AS states
FROM silver_breweries GROUP BY batch, country
"""

PARTITION_SKEW_SQL = """
WITH c AS (SELECT batch, country, state, CAST(count(*) AS BIGINT) AS rows FROM silver_breweries GROUP BY ALL)
SELECT batch, country, state, rows, rows / sum(rows) OVER (PARTITION BY batch) AS share,
       CAST(row_number() OVER (PARTITION BY batch ORDER BY rows DESC, country, state) AS INTEGER) AS rank
FROM c
"""

LATE_LANDING_SQL = """
WITH f AS (SELECT run_day, page, min(landed_at) AS first_landed_at, CAST(count(*) AS BIGINT) AS rows
           FROM raw_breweries GROUP BY run_day, page)
SELECT run_day, page, first_landed_at,
       epoch_us(first_landed_at - CAST(run_day AS TIMESTAMP)) / 3.6e9 AS hours_late, rows
FROM f WHERE epoch_us(first_landed_at - CAST(run_day AS TIMESTAMP)) / 3.6e9 > 24
"""

CONFORM_SCHEMA_SQL = """
SELECT run_day, page, pos, id, name, brewery_type, address_1, address_2, address_3, city, state_province,
       postal_code, country,
       CASE WHEN regexp_full_match(longitude, '\\s*[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?\\s*')
              OR regexp_full_match(lower(longitude), '\\s*[+-]?(inf|infinity)\\s*')
            THEN CAST(trim(longitude) AS DOUBLE) END AS longitude,
       CASE WHEN regexp_full_match(latitude, '\\s*[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?\\s*')
              OR regexp_full_match(lower(latitude), '\\s*[+-]?(inf|infinity)\\s*')
            THEN CAST(trim(latitude) AS DOUBLE) END AS latitude,
       phone, website_url, state, street
FROM raw_breweries
"""


def null_rate_sql(fields=API_FIELDS) -> str:
    """Reference SQL of :func:`null_rate_report`, one union branch per field."""
    branches = [
        f"SELECT run_day, '{f}' AS field, CAST(count(*) AS BIGINT) AS rows, "
        f"CAST(count(*) FILTER (WHERE {f} IS NULL) AS BIGINT) AS nulls, "
        f"CAST(count(*) FILTER (WHERE {f} IS NOT NULL AND regexp_full_match({f}, '[ \\t\\n\\r\\f\\v]*')) AS BIGINT) AS blanks "
        f"FROM raw_breweries GROUP BY run_day"
        for f in fields
    ]
    return "SELECT run_day, field, rows, nulls, blanks, (rows - nulls - blanks) / rows AS fill_rate FROM (" + " UNION ALL ".join(branches) + ")"


NULL_RATE_SQL = null_rate_sql()

# The following use ``slug(x)``, the slug of :mod:`kegline.functions.slug`, which
# tests register in DuckDB from its Python definition.

_PARSES = """(regexp_full_match({c}, '\\s*[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?\\s*')
      OR regexp_full_match(lower({c}), '\\s*[+-]?(inf|infinity)\\s*'))"""

COORDINATE_QUALITY_SQL = """
WITH r AS (
  SELECT run_day, slug(country) AS country, latitude AS la, longitude AS lo FROM raw_breweries),
s AS (
  SELECT run_day, country,
         CASE WHEN la IS NULL OR lo IS NULL OR regexp_full_match(la, '\\s*') OR regexp_full_match(lo, '\\s*') THEN 'missing'
              WHEN NOT """ + _PARSES.format(c="la") + """ OR NOT """ + _PARSES.format(c="lo") + """ THEN 'unparsable'
              WHEN isinf(CAST(trim(la) AS DOUBLE)) OR isinf(CAST(trim(lo) AS DOUBLE)) THEN 'non_finite'
              WHEN abs(CAST(trim(la) AS DOUBLE)) > 90 OR abs(CAST(trim(lo) AS DOUBLE)) > 180 THEN 'out_of_range'
              ELSE 'valid' END AS status
  FROM r)
SELECT run_day, country, status, CAST(count(*) AS BIGINT) AS rows FROM s GROUP BY ALL
"""

POSTAL_CODE_PROFILE_SQL = """
SELECT slug(country) AS country,
       regexp_replace(regexp_replace(regexp_replace(postal_code, '^\\s+|\\s+$', '', 'g'), '[0-9]', '9', 'g'), '[A-Za-z]', 'A', 'g') AS shape,
       CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT id) AS BIGINT) AS ids
FROM raw_breweries WHERE postal_code IS NOT NULL GROUP BY ALL
"""
