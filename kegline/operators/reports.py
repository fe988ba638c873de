"""Review reports over raw and silver records: normalization, duplicates, identity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kegline.functions.score import completeness_score
from kegline.functions.slug import slug
from kegline.spec import API_FIELDS, DIMENSIONS, IDENTITY, SCORED_FIELDS


def distinct_text_slugs(raw: DataFrame, columns=("name", "brewery_type", "city", "state", "country", "state_province")) -> DataFrame:
    """Every distinct non-null text of the given columns with its slug.

    Values are made distinct before slugging, so each spelling is normalized once.
    """
    arr = F.array(*[F.col(c) for c in columns])
    values = raw.select(F.explode(arr).alias("value")).where(F.col("value").isNotNull()).distinct()
    return values.select("value", slug("value").alias("slug"))


def _spellings(raw: DataFrame, columns) -> DataFrame:
    """``(dimension, value, rows)`` for every non-null value of the given columns."""
    arr = F.array(*[F.struct(F.lit(c).alias("dimension"), F.col(c).alias("value")) for c in columns])
    return (
        raw.select(F.inline(arr))
        .where(F.col("value").isNotNull())
        .groupBy("dimension", "value")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def slug_collision_report(raw: DataFrame, dims=DIMENSIONS) -> DataFrame:
    """Slugs reached by two or more distinct spellings, per dimension."""
    spellings = _spellings(raw, dims).withColumn("slug", slug("value"))
    grouped = spellings.groupBy("dimension", "slug").agg(
        F.count(F.lit(1)).alias("spellings"),
        F.sort_array(F.collect_list("value")).alias("values"),
        F.sum("rows").cast("long").alias("rows"),
    )
    return grouped.where(F.col("spellings") >= 2)


def empty_slug_report(raw: DataFrame, fields=("name", *DIMENSIONS)) -> DataFrame:
    """Values whose slug is empty, with their rows and distinct ids."""
    arr = F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).alias("value")) for c in fields])
    per_id = (
        raw.select("id", F.inline(arr))
        .where(F.col("value").isNotNull())
        .groupBy("field", "value", "id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_value = per_id.groupBy("field", "value").agg(
        F.sum("n").cast("long").alias("rows"), F.count("id").alias("ids")
    )
    return per_value.where(slug("value") == "")


def slugged_identity(raw: DataFrame) -> DataFrame:
    """Raw rows with complete identity, keys replaced by their slugs."""
    return raw.select(
        "run_day", "id", "name", *[slug(d).alias(d) for d in DIMENSIONS]
    ).dropna(subset=["name", *DIMENSIONS])


def multi_id_breweries(raw: DataFrame) -> DataFrame:
    """Identities listed under several API ids on the same day."""
    pairs = slugged_identity(raw).select("run_day", *IDENTITY, "id").distinct()
    grouped = pairs.groupBy("run_day", *IDENTITY).agg(
        F.count("id").alias("ids"), F.sort_array(F.collect_list("id")).alias("id_list")
    )
    return grouped.where(F.col("ids") >= 2)


def id_identity_conflicts(raw: DataFrame) -> DataFrame:
    """API ids whose rows on one day show two or more identities (NULL is a value)."""
    keyed = raw.select("run_day", "id", "name", *[slug(d).alias(d) for d in DIMENSIONS])
    per_identity = keyed.groupBy("run_day", "id", *IDENTITY).agg(F.count(F.lit(1)).alias("n"))
    per_id = per_identity.groupBy("run_day", "id").agg(
        F.count(F.lit(1)).alias("identities"), F.sum("n").cast("long").alias("rows")
    )
    return per_id.where(F.col("identities") >= 2)


def exact_repeat_records(raw: DataFrame) -> DataFrame:
    """Groups of rows of one day equal on all 16 API fields, with their positions."""
    per_position = raw.groupBy("run_day", *API_FIELDS, "page", "pos").agg(F.count(F.lit(1)).alias("n"))
    groups = per_position.groupBy("run_day", *API_FIELDS).agg(
        F.sum("n").cast("long").alias("rows"), F.count(F.lit(1)).alias("positions")
    )
    return groups.where(F.col("rows") >= 2).select("run_day", "id", "name", "rows", "positions")


def duplicate_group_report(silver: DataFrame) -> DataFrame:
    """Duplicated identities per batch: rows, ids, best score and ties at it.

    Scores are counted per identity first, so ``tied`` is the row count at the
    highest score; distinct ids come from a separate distinct projection.
    """
    scored = silver.select("batch", *IDENTITY, "id", completeness_score(silver, SCORED_FIELDS).alias("score"))
    per_score = scored.groupBy("batch", *IDENTITY, "score").agg(F.count(F.lit(1)).alias("n"))
    best = per_score.groupBy("batch", *IDENTITY).agg(
        F.sum("n").cast("long").alias("rows"),
        F.max("score").alias("best"),
        F.max_by("n", "score").cast("long").alias("tied"),
    ).where(F.col("rows") >= 2)
    ids = scored.select("batch", *IDENTITY, "id").distinct().groupBy("batch", *IDENTITY).agg(
        F.count(F.lit(1)).alias("ids")
    )
    return best.join(ids, ["batch", *IDENTITY]).select(
        "batch", *IDENTITY, "rows", "ids", F.col("best").cast("int").alias("best"), "tied"
    )


def completeness_rows(silver: DataFrame) -> DataFrame:
    """Each silver row with its completeness score."""
    return silver.select(
        "id", "batch", "name", "country", "state", "city", "brewery_type", "part",
        completeness_score(silver, SCORED_FIELDS).alias("completeness"),
    )


def case_variant_names(silver: DataFrame) -> DataFrame:
    """Distinct names of one place and type that share a slug, per batch."""
    per_name = silver.groupBy("batch", "name", *DIMENSIONS).agg(F.count(F.lit(1)).alias("n"))
    keyed = per_name.withColumn("name_slug", slug("name")).where(F.col("name_slug") != "")
    grouped = keyed.groupBy("batch", "name_slug", *DIMENSIONS).agg(
        F.sort_array(F.collect_list("name")).alias("names"),
        F.sum("n").cast("long").alias("rows"),
    )
    return grouped.where(F.size("names") >= 2).select(
        "batch", "name_slug", *DIMENSIONS, "names", "rows"
    )


# Reference SQL (DuckDB dialect, tables as views under their names) for tests.

COMPLETENESS_SQL = """
SELECT id, batch, name, country, state, city, brewery_type, part,
       CAST((id IS NOT NULL)::INT + (address_1 IS NOT NULL)::INT + (address_2 IS NOT NULL)::INT
          + (address_3 IS NOT NULL)::INT + (state_province IS NOT NULL)::INT + (postal_code IS NOT NULL)::INT
          + (longitude IS NOT NULL AND NOT isnan(longitude))::INT + (latitude IS NOT NULL AND NOT isnan(latitude))::INT
          + (phone IS NOT NULL)::INT + (website_url IS NOT NULL)::INT + (street IS NOT NULL)::INT
          + (part IS NOT NULL)::INT AS INTEGER) AS completeness
FROM silver_breweries
"""

DUPLICATE_GROUP_SQL = """
WITH s AS (""" + COMPLETENESS_SQL + """),
g AS (SELECT batch, name, country, state, city, brewery_type, CAST(count(*) AS BIGINT) AS rows,
             CAST(count(DISTINCT id) AS BIGINT) AS ids, max(completeness) AS best
      FROM s GROUP BY ALL HAVING count(*) >= 2)
SELECT g.batch, g.name, g.country, g.state, g.city, g.brewery_type, g.rows, g.ids, g.best,
       CAST((SELECT count(*) FROM s WHERE s.batch = g.batch AND s.name = g.name AND s.country = g.country
              AND s.state = g.state AND s.city = g.city AND s.brewery_type = g.brewery_type
              AND s.completeness = g.best) AS BIGINT) AS tied
FROM g
"""

EXACT_REPEAT_SQL = """
SELECT run_day, id, name, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT (page, pos)) AS BIGINT) AS positions
FROM raw_breweries
GROUP BY run_day, id, name, brewery_type, address_1, address_2, address_3, city, state_province, postal_code,
         country, longitude, latitude, phone, website_url, state, street
HAVING count(*) >= 2
"""

# The following use ``slug(x)``, the slug of :mod:`kegline.functions.slug`, which
# tests register in DuckDB from its Python definition.

SLUGIFY_SQL = """
WITH v AS (
  SELECT name AS value FROM raw_breweries UNION SELECT brewery_type FROM raw_breweries
  UNION SELECT city FROM raw_breweries UNION SELECT state FROM raw_breweries
  UNION SELECT country FROM raw_breweries UNION SELECT state_province FROM raw_breweries)
SELECT value, slug(value) AS slug FROM v WHERE value IS NOT NULL
"""

SLUG_COLLISION_SQL = """
WITH v AS (
  SELECT 'country' AS dimension, country AS value FROM raw_breweries WHERE country IS NOT NULL
  UNION ALL SELECT 'state', state FROM raw_breweries WHERE state IS NOT NULL
  UNION ALL SELECT 'city', city FROM raw_breweries WHERE city IS NOT NULL
  UNION ALL SELECT 'brewery_type', brewery_type FROM raw_breweries WHERE brewery_type IS NOT NULL),
s AS (SELECT dimension, value, count(*) AS n FROM v GROUP BY ALL)
SELECT dimension, slug(value) AS slug, CAST(count(*) AS BIGINT) AS spellings,
       list_sort(list(value)) AS values, CAST(sum(n) AS BIGINT) AS rows
FROM s GROUP BY dimension, slug(value) HAVING count(*) >= 2
"""

EMPTY_SLUG_SQL = """
WITH v AS (
  SELECT 'name' AS field, name AS value, id FROM raw_breweries
  UNION ALL SELECT 'country', country, id FROM raw_breweries
  UNION ALL SELECT 'state', state, id FROM raw_breweries
  UNION ALL SELECT 'city', city, id FROM raw_breweries
  UNION ALL SELECT 'brewery_type', brewery_type, id FROM raw_breweries)
SELECT field, value, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT id) AS BIGINT) AS ids
FROM v WHERE value IS NOT NULL AND slug(value) = '' GROUP BY field, value
"""

MULTI_ID_SQL = """
WITH k AS (
  SELECT DISTINCT run_day, name, slug(country) AS country, slug(state) AS state, slug(city) AS city,
         slug(brewery_type) AS brewery_type, id
  FROM raw_breweries
  WHERE name IS NOT NULL AND country IS NOT NULL AND state IS NOT NULL AND city IS NOT NULL AND brewery_type IS NOT NULL)
SELECT run_day, name, country, state, city, brewery_type, CAST(count(*) AS BIGINT) AS ids, list_sort(list(id)) AS id_list
FROM k GROUP BY ALL HAVING count(*) >= 2
"""

ID_CONFLICTS_SQL = """
WITH k AS (SELECT run_day, id, {'n': name, 'c': slug(country), 's': slug(state), 'ci': slug(city),
                                't': slug(brewery_type)} AS identity
           FROM raw_breweries)
SELECT run_day, id, CAST(count(DISTINCT identity) AS BIGINT) AS identities, CAST(count(*) AS BIGINT) AS rows
FROM k GROUP BY run_day, id HAVING count(DISTINCT identity) >= 2
"""

CASE_VARIANTS_SQL = """
WITH n AS (SELECT batch, name, country, state, city, brewery_type, count(*) AS rows FROM silver_breweries GROUP BY ALL)
SELECT batch, slug(name) AS name_slug, country, state, city, brewery_type, list_sort(list(name)) AS names,
       CAST(sum(rows) AS BIGINT) AS rows
FROM n WHERE slug(name) <> ''
GROUP BY batch, slug(name), country, state, city, brewery_type HAVING count(*) >= 2
"""
