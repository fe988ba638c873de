"""Change history across weekly snapshots of the raw layer.

Every report here first reduces the raw rows to one row per (run day, id), so
an id repeated many times in one snapshot costs one row downstream, and orders
snapshots with a window over the distinct run days (one row per day).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kegline.functions.slug import slug
from kegline.spec import API_FIELDS

SCD2_ATTRIBUTES = ("name", "brewery_type", "address_1", "city", "state", "country", "postal_code", "phone", "website_url")


def day_order(raw: DataFrame) -> DataFrame:
    """Distinct run days with their index, previous and next day."""
    days = raw.select("run_day").distinct()
    w = Window.orderBy("run_day")
    return days.select(
        "run_day",
        F.row_number().over(w).alias("day_index"),
        F.lag("run_day").over(w).alias("prev_day"),
        F.lead("run_day").over(w).alias("next_day"),
    )


def id_snapshots(raw: DataFrame) -> DataFrame:
    """Per run day and id: its content (sorted SHA-256 digests of its distinct records) and country slug.

    Contents are only compared, so digests stand for the records and whole records are never shuffled.
    """
    record = F.to_json(F.struct(*[c for c in API_FIELDS if c != "id"]), {"ignoreNullFields": "false"})
    records = raw.select("run_day", "id", F.unhex(F.sha2(record, 256)).alias("record"), slug("country").alias("country"))
    return records.groupBy("run_day", "id").agg(
        F.array_sort(F.collect_set("record")).alias("content"), F.min("country").alias("country")
    )


def snapshot_changes(raw: DataFrame) -> DataFrame:
    """``run_day, id, change, country`` for ids added, removed or changed.

    ``country`` is the id's smallest country slug on the day it is reported
    from: the current day for added and changed ids, the previous day for
    removed ones.
    """
    order = day_order(raw)
    snaps = id_snapshots(raw)
    cur = snaps.join(order.select("run_day", "prev_day"), "run_day").where(F.col("prev_day").isNotNull())
    prev = snaps.join(order.select("run_day", "next_day"), "run_day").where(F.col("next_day").isNotNull())
    prev = prev.select(
        F.col("next_day").alias("run_day"),
        "id",
        F.col("content").alias("prev_content"),
        F.col("country").alias("prev_country"),
    )
    joined = cur.join(prev, ["run_day", "id"], "full_outer")
    change = (
        F.when(F.col("prev_content").isNull(), "added")
        .when(F.col("content").isNull(), "removed")
        .when(F.col("content") != F.col("prev_content"), "changed")
    )
    country = F.when(F.col("content").isNull(), F.col("prev_country")).otherwise(F.col("country"))
    return joined.select("run_day", "id", change.alias("change"), country.alias("country")).where(
        F.col("change").isNotNull()
    )


def snapshot_diff(raw: DataFrame) -> DataFrame:
    """Ids added, removed or changed between consecutive snapshots."""
    return snapshot_changes(raw).select("run_day", "id", "change")


def churn_by_country(raw: DataFrame) -> DataFrame:
    """Added, removed and changed ids per run day and country slug."""
    return snapshot_changes(raw).groupBy("run_day", "country", "change").agg(F.count(F.lit(1)).alias("ids"))


def id_states(raw: DataFrame, attributes=SCD2_ATTRIBUTES) -> DataFrame:
    """Per run day and id: the attributes of its first row by (page, pos)."""
    first = raw.groupBy("run_day", "id").agg(
        F.min(F.struct("page", "pos", *attributes)).alias("first")
    )
    return first.select("run_day", "id", *[F.col(f"first.{a}").alias(a) for a in attributes])


def brewery_scd2(raw: DataFrame, attributes=SCD2_ATTRIBUTES) -> DataFrame:
    """Type-2 history: one version per maximal run of consecutive identical listings.

    Gaps-and-islands: a version starts where the previous listed day of the id
    is not the previous snapshot, or the state differs (NULL equals NULL).
    """
    order = day_order(raw)
    states = id_states(raw, attributes).join(order.select("run_day", "day_index"), "run_day")
    state = F.struct(*attributes)
    w = Window.partitionBy("id").orderBy("day_index")
    prev_index = F.lag("day_index").over(w)
    prev_state = F.lag(state).over(w)
    starts = (prev_index.isNull() | (prev_index != F.col("day_index") - 1) | ~prev_state.eqNullSafe(state)).cast("int")
    flagged = states.withColumn("start", starts).withColumn("version", F.sum("start").over(w))
    versions = flagged.groupBy("id", "version").agg(
        F.min("run_day").alias("valid_from"),
        F.max("day_index").alias("last_index"),
        F.first(state, ignorenulls=False).alias("attrs"),
    )
    next_day = order.select(F.col("day_index").alias("after"), F.col("run_day").alias("valid_to"))
    joined = versions.join(next_day, versions["last_index"] + 1 == next_day["after"], "left")
    return joined.select(
        "id",
        "valid_from",
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
        *[F.col(f"attrs.{a}").alias(a) for a in attributes],
    )


def scd2_merge(history: DataFrame, snapshot_states: DataFrame, day: str, attributes=SCD2_ATTRIBUTES) -> DataFrame:
    """Merge one new snapshot (``id`` + attributes, one row per id) into a stored history.

    Open versions whose state changed or whose id vanished are closed at
    ``day``; ids without an open version of their listed state get one from
    ``day``; closed versions pass through. Repeated history rows count once,
    and merging the same snapshot again changes nothing.
    """
    state = F.struct(*attributes)
    listed = snapshot_states.select("id", state.alias("listed"))
    # Partitioned by id once, for both the distinct and the joins.
    versions = history.select("id", "valid_from", "valid_to", *attributes).repartition("id").distinct()
    is_open = F.col("valid_to").isNull()
    compared = versions.join(listed, "id", "left").withColumn(
        "same", is_open & F.col("listed").isNotNull() & F.col("listed").eqNullSafe(state)
    )
    stored = compared.select(
        "id", "valid_from", F.when(is_open & ~F.col("same"), F.lit(day)).otherwise(F.col("valid_to")).alias("valid_to"), *attributes
    )
    opened = listed.join(compared.where("same").select("id"), "id", "left_anti").select(
        "id", F.lit(day).alias("valid_from"), F.lit(None).cast("string").alias("valid_to"), *[F.col(f"listed.{c}").alias(c) for c in attributes]
    )
    merged = stored.unionByName(opened)
    return merged.select("id", "valid_from", "valid_to", is_open.alias("is_current"), *attributes)


def brewery_master(raw: DataFrame) -> DataFrame:
    """One current record per id, each field filled with its latest usable value.

    A value is usable when it has a character other than white space. Within a
    day the first row by (page, pos) that has one decides. ``listed`` tells
    whether the id is in the newest snapshot of ``raw``.
    """
    latest = F.struct("run_day", -F.col("page"), -F.col("pos"))
    usable = r"(?U)[^\s\x1C-\x1F]"
    filled = [F.max_by(f, F.when(F.col(f).rlike(usable), latest)).alias(f) for f in API_FIELDS if f != "id"]
    newest = raw.select(F.max("run_day")).scalar()
    per_id = raw.groupBy("id").agg(*filled, F.min("run_day").alias("first_run_day"), F.max("run_day").alias("last_run_day"))
    return per_id.withColumn("listed", F.col("last_run_day") == newest)


def brewery_lifespans(raw: DataFrame) -> DataFrame:
    """First and last listed day, days listed and listing interruptions per id."""
    order = day_order(raw)
    listed = raw.select("run_day", "id").distinct().join(order.select("run_day", "day_index"), "run_day")
    w = Window.partitionBy("id").orderBy("day_index")
    gap = ((F.col("day_index") - F.lag("day_index").over(w)) > 1).cast("int")
    marked = listed.withColumn("gap", gap)
    return marked.groupBy("id").agg(
        F.min("run_day").alias("first_run_day"),
        F.max("run_day").alias("last_run_day"),
        F.count(F.lit(1)).alias("days_listed"),
        F.coalesce(F.sum("gap"), F.lit(0)).cast("long").alias("gaps"),
    )


def type_transitions(versions: DataFrame) -> DataFrame:
    """Moves of breweries from one type to another in a type-2 history, with the median days before the move.

    Successive versions of one slugged type form a stay, also across gaps in the
    listing; a move leads from one stay to the next and lasts from the first day of the one to that of the other.
    """
    typed = versions.select("id", "valid_from", slug("brewery_type").alias("to_type")).where(F.col("to_type") != "").distinct()
    order = Window.partitionBy("id").orderBy("valid_from")
    starts = typed.withColumn("before", F.lag("to_type").over(order)).where(F.col("before").isNull() | (F.col("before") != F.col("to_type")))
    moves = starts.select(
        "id", F.col("before").alias("from_type"), "to_type", F.datediff("valid_from", F.lag("valid_from").over(order)).alias("days")
    ).where("from_type is not null")
    return moves.groupBy("from_type", "to_type").agg(
        F.count("*").alias("moves"), F.count_distinct("id").alias("breweries"), F.median("days").alias("median_days")
    )


# Reference SQL (DuckDB dialect, tables as views under their names) for tests.

LIFESPANS_SQL = """
WITH d AS (SELECT run_day, row_number() OVER (ORDER BY run_day) AS ix FROM (SELECT DISTINCT run_day FROM raw_breweries)),
l AS (SELECT DISTINCT r.id, r.run_day, d.ix FROM raw_breweries r JOIN d USING (run_day)),
g AS (SELECT id, run_day, ix, ix - lag(ix) OVER (PARTITION BY id ORDER BY ix) AS step FROM l)
SELECT id, min(run_day) AS first_run_day, max(run_day) AS last_run_day, CAST(count(*) AS BIGINT) AS days_listed,
       CAST(count(*) FILTER (WHERE step > 1) AS BIGINT) AS gaps
FROM g GROUP BY id
"""

SNAPSHOT_DIFF_SQL = """
WITH d AS (SELECT run_day, lag(run_day) OVER (ORDER BY run_day) AS prev FROM (SELECT DISTINCT run_day FROM raw_breweries)),
c AS (SELECT run_day, id, list_sort(list(DISTINCT [name, brewery_type, address_1, address_2, address_3, city,
                                                   state_province, postal_code, country, longitude, latitude, phone,
                                                   website_url, state, street]::VARCHAR)) AS content
      FROM raw_breweries GROUP BY run_day, id),
cur AS (SELECT c.*, d.prev FROM c JOIN d USING (run_day) WHERE d.prev IS NOT NULL),
prv AS (SELECT d.run_day, c.id, c.content FROM c JOIN d ON c.run_day = d.prev)
SELECT coalesce(cur.run_day, prv.run_day) AS run_day, coalesce(cur.id, prv.id) AS id,
       CASE WHEN prv.id IS NULL THEN 'added' WHEN cur.id IS NULL THEN 'removed' ELSE 'changed' END AS change
FROM cur FULL OUTER JOIN prv ON cur.run_day = prv.run_day AND cur.id = prv.id
WHERE prv.id IS NULL OR cur.id IS NULL OR cur.content <> prv.content
"""

SCD2_SQL = """
WITH d AS (SELECT run_day, row_number() OVER (ORDER BY run_day) AS ix FROM (SELECT DISTINCT run_day FROM raw_breweries)),
f AS (SELECT run_day, id, arg_min({'name': name, 'brewery_type': brewery_type, 'address_1': address_1, 'city': city,
                                   'state': state, 'country': country, 'postal_code': postal_code, 'phone': phone,
                                   'website_url': website_url}, (page, pos)) AS st
      FROM raw_breweries GROUP BY run_day, id),
g AS (SELECT f.*, d.ix, lag(d.ix) OVER w AS pix, lag(st) OVER w AS pst FROM f JOIN d USING (run_day)
      WINDOW w AS (PARTITION BY id ORDER BY d.ix)),
v AS (SELECT *, sum(CASE WHEN pix IS NULL OR pix <> ix - 1 OR pst IS DISTINCT FROM st THEN 1 ELSE 0 END)
                 OVER (PARTITION BY id ORDER BY ix) AS version FROM g),
agg AS (SELECT id, version, min(run_day) AS valid_from, max(ix) AS last_ix, any_value(st) AS st FROM v GROUP BY id, version)
SELECT a.id, a.valid_from, d.run_day AS valid_to, d.run_day IS NULL AS is_current,
       a.st.name, a.st.brewery_type, a.st.address_1, a.st.city, a.st.state, a.st.country, a.st.postal_code,
       a.st.phone, a.st.website_url
FROM agg a LEFT JOIN d ON d.ix = a.last_ix + 1
"""

_STATE_SQL = "[" + ", ".join(SCD2_ATTRIBUTES) + "]"

SCD2_MERGE_SQL = f"""
WITH h AS (SELECT DISTINCT * FROM brewery_history),
n AS (SELECT * FROM next_snapshot QUALIFY row_number() OVER (PARTITION BY id ORDER BY page, pos) = 1),
same AS (SELECT h.id, h.valid_from FROM h JOIN n USING (id)
         WHERE h.valid_to IS NULL AND {_STATE_SQL.replace("[", "[h.").replace(", ", ", h.")} IS NOT DISTINCT FROM
               {_STATE_SQL.replace("[", "[n.").replace(", ", ", n.")}),
m AS (
  SELECT id, valid_from, CASE WHEN valid_to IS NULL AND (id, valid_from) NOT IN (SELECT (id, valid_from) FROM same)
                              THEN '2026-12-28' ELSE valid_to END AS valid_to, {_STATE_SQL.strip("[]")} FROM h
  UNION ALL
  SELECT id, '2026-12-28', NULL, {_STATE_SQL.strip("[]")} FROM n WHERE id NOT IN (SELECT id FROM same))
SELECT id, valid_from, valid_to, valid_to IS NULL AS is_current, {_STATE_SQL.strip("[]")} FROM m
"""

MASTER_SQL = (
    "SELECT id, "
    + ", ".join(
        f"first({f} ORDER BY run_day DESC, page, pos) FILTER (WHERE regexp_matches({f}, '[^\\s]')) AS {f}"
        for f in API_FIELDS if f != "id"
    )
    + ", min(run_day) AS first_run_day, max(run_day) AS last_run_day,"
    " max(run_day) = (SELECT max(run_day) FROM raw_breweries) AS listed FROM raw_breweries GROUP BY id"
)

TRANSITIONS_SQL = """
WITH v AS (SELECT DISTINCT id, valid_from, slug(brewery_type) AS t FROM brewery_history WHERE slug(brewery_type) <> ''),
c AS (SELECT *, lag(t) OVER (PARTITION BY id ORDER BY valid_from) AS p FROM v),
s AS (SELECT *, lag(valid_from) OVER (PARTITION BY id ORDER BY valid_from) AS f FROM c WHERE p IS NULL OR p <> t)
SELECT p AS from_type, t AS to_type, count(*) AS moves, count(DISTINCT id) AS breweries,
       median(date_diff('day', CAST(f AS DATE), CAST(valid_from AS DATE))) AS median_days
FROM s WHERE p IS NOT NULL GROUP BY ALL
"""
