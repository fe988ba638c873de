"""The paged JSON API: page plans, attempt outcomes and page bodies.

An extraction run first reads a metadata object whose ``total`` is the number
of records, plans pages ``1 .. ceil(total / per_page)`` and fetches each one,
retrying failures. The recorded attempts (``api_pages``) and metadata
responses (``api_meta``) are tables; everything here turns them into plans,
outcomes and records with DataFrame operations.

Page bodies are parsed by :func:`page_records`, an Arrow-batched helper around
Python's ``json`` module. Spark's JSON readers re-render numbers through a
double (``-4.50`` becomes ``-4.5``), but the raw layer must keep every field
as the literal text the API sent, so a body is parsed with numbers kept as
their source text. The helper runs on executors, a few bodies at a time, since parsed
records take many times the memory of their text, and only over bodies that the plan has
already narrowed down. Bodies stay in their Arrow batch until their turn comes.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, pandas_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from kegline.session import ship_package
from kegline.spec import API_FIELDS, PER_PAGE

API_BASE = "https://api.brewery-directory.example/v1/breweries"

RECORD_TYPE = StructType(
    [StructField(f, StringType()) for f in API_FIELDS]
    + [
        StructField("extra_keys", ArrayType(StringType())),
        StructField("keys", ArrayType(StringType())),
    ]
)

_FIELD_SET = frozenset(API_FIELDS)


_UNPAIRED = re.compile("[\ud800-\udfff]")
#: Page numbers are 32-bit integers; runs with a larger total count as invalid.
MAX_TOTAL = PER_PAGE * (2**31 - 1)
#: Characters of a failed response that reports show.
SHOWN = 200
#: Pages that are listed in one array while a plan is made.
PLANNED_AT_ONCE = 10_000
#: Characters of page bodies whose records are held in memory together; a longer body is parsed alone.
PARSED_AT_ONCE = 1 << 21
#: Bodies that leave their Arrow batch together.
READ_AT_ONCE = 8

KEY_COUNTS = StructType([
    StructField("objects", LongType()),
    StructField("keys", ArrayType(StructType([StructField("key_name", StringType()), StructField("present", LongType())]))),
])


class _Invalid(ValueError):
    pass


def _reject_constant(name: str):
    raise _Invalid(name)


def _load(body: str):
    """Parse JSON keeping numbers as their literal text; NaN/Infinity rejected."""
    return json.loads(body, parse_float=_Literal, parse_int=_Literal, parse_constant=_reject_constant)


class _Literal(str):
    """A JSON number kept as the text it was written as."""


def _as_text(value) -> str | None:
    if value is None:
        return None
    return _whole_characters(value if isinstance(value, str) else _dump(value))


def _whole_characters(text: str) -> str:
    """``text`` with each half of a surrogate pair, which UTF-8 cannot hold, as U+FFFD."""
    return text if text.isascii() else _UNPAIRED.sub("\ufffd", text)


def parse_array(body) -> list | None:
    if body is None or not isinstance(body, str):
        return None
    try:
        value = _load(body)
    except (ValueError, RecursionError):
        return None
    return value if isinstance(value, list) else None


def _record(element) -> dict:
    if not isinstance(element, dict):
        out = {f: None for f in API_FIELDS}
        out["extra_keys"] = []
        out["keys"] = None
        return out
    out = {f: _as_text(element.get(f)) for f in API_FIELDS}
    out["extra_keys"] = sorted(_whole_characters(k) for k in element if k not in _FIELD_SET)
    out["keys"] = [_whole_characters(k) for k in element]
    return out


@arrow_udf(BooleanType())
def is_json_array(body: pa.Array) -> pa.Array:
    """True when the text parses as a JSON array (``[]`` included)."""
    return pa.array((parse_array(b.as_py()) is not None for b in body), pa.bool_())


@arrow_udf(IntegerType())
def json_array_size(body: pa.Array) -> pa.Array:
    """Elements of a JSON array; NULL for any other text."""

    def size(b):
        arr = parse_array(b)
        return None if arr is None else len(arr)

    return pa.array((size(b.as_py()) for b in body), pa.int32())


@arrow_udf(KEY_COUNTS)
def key_counts(body: pa.Array) -> pa.Array:
    """Objects of a JSON array and how many of them have each key; NULL unless all elements are objects."""

    def count(b):
        arr = parse_array(b)
        if arr is None or not all(isinstance(e, dict) for e in arr):
            return None
        present = Counter()
        for element in arr:
            present.update({_whole_characters(k) for k in element})
        return {"objects": len(arr), "keys": [{"key_name": k, "present": n} for k, n in present.items()]}

    return pa.array((count(b.as_py()) for b in body), to_arrow_type(KEY_COUNTS))


# Keeps Spark from repeating the parse for each filter it derives from its result.
key_counts = key_counts.asNondeterministic()


def portions(body: pd.Series) -> Iterator[pd.Series]:
    """``body`` in consecutive parts of about ``PARSED_AT_ONCE`` characters."""
    ends = body.map(lambda b: len(b) if isinstance(b, str) else 0).cumsum()
    for _, part in body.groupby(ends // PARSED_AT_ONCE):
        yield part


@arrow_udf(ArrayType(RECORD_TYPE))
def page_records(bodies: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Elements of a JSON-array body as records of text; NULL for other bodies.

    Each of the 16 API fields is the literal JSON text (a number as written, a
    string unquoted, JSON null or a missing key as NULL); ``extra_keys`` lists
    the element's other keys, sorted; ``keys`` lists all its keys (NULL when
    the element is not an object).
    """

    def convert(b):
        arr = parse_array(b)
        if arr is None:
            return None
        return [_record(e) for e in arr]

    made = to_arrow_type(ArrayType(RECORD_TYPE))
    for body in bodies:
        for at in range(0, len(body), READ_AT_ONCE):
            for part in portions(body.slice(at, READ_AT_ONCE).to_pandas()):
                yield pa.array(map(convert, part), made)


# Keeps Spark from repeating the parse for each filter it derives from its result.
page_records = page_records.asNondeterministic()


@pandas_udf(StructType([StructField("valid", BooleanType()), StructField("total", LongType())]))
def metadata_total(body: pd.Series) -> pd.DataFrame:
    """``total`` of a metadata body when it is a JSON integer >= 0.

    Text (``"8"``), fractional, negative, null or absent totals, totals over
    ``MAX_TOTAL`` and non-object or non-JSON bodies are invalid.
    """

    def total(b):
        if not isinstance(b, str):
            return None
        try:
            value = json.loads(b, parse_constant=_reject_constant)
        except (ValueError, RecursionError):
            return None
        if not isinstance(value, dict):
            return None
        t = value.get("total")
        if isinstance(t, bool) or not isinstance(t, int) or not 0 <= t <= MAX_TOTAL:
            return None
        return t

    totals = body.map(total)
    return pd.DataFrame({"valid": totals.notna(), "total": totals.astype("Int64")})


def _dump(value) -> str:
    """JSON text of a parsed value, numbers written exactly as they were read."""
    if isinstance(value, _Literal):
        return str(value)
    if isinstance(value, dict):
        return "{" + ",".join(json.dumps(k, ensure_ascii=False) + ":" + _dump(v) for k, v in value.items()) + "}"
    if isinstance(value, list):
        return "[" + ",".join(_dump(v) for v in value) + "]"
    return json.dumps(value, ensure_ascii=False)


def reencode_body(body: str) -> str:
    """A JSON body re-serialized as UTF-8 text with non-ASCII characters unescaped.

    Number tokens keep their original text (``-4.50`` stays ``-4.50``).
    """
    return _whole_characters(_dump(_load(body)))


# ---------------------------------------------------------------------------
# Plans and outcomes
# ---------------------------------------------------------------------------


def run_totals(api_meta: DataFrame) -> DataFrame:
    """``run_id, requested_at, valid, total`` per metadata response."""
    ship_package(api_meta.sparkSession)
    parsed = api_meta.select("run_id", "requested_at", metadata_total("body").alias("m"))
    return parsed.select("run_id", "requested_at", F.col("m.valid").alias("valid"), F.col("m.total").alias("total"))


def planned_pages_count(total: Column, per_page: int = PER_PAGE) -> Column:
    """``ceil(total / per_page)``: pages needed for ``total`` records."""
    return F.ceil(total / F.lit(per_page)).cast("int")


def page_plan(api_meta: DataFrame, per_page: int = PER_PAGE, base: str = API_BASE) -> DataFrame:
    """One request per valid run and page ``1 .. ceil(total / per_page)``.

    Runs with an invalid total yield no rows; see :func:`invalid_runs`.
    """
    if per_page <= 0:
        raise ValueError(f"per_page must be positive, got {per_page}")
    totals = run_totals(api_meta).where("valid")
    planned = totals.where(F.col("total") > 0).select("run_id", planned_pages_count(F.col("total"), per_page).alias("last"))
    starts = planned.select("run_id", "last", F.explode(F.sequence(F.lit(1), F.col("last"), F.lit(PLANNED_AT_ONCE))).alias("first"))
    ends = F.least("last", F.col("first").cast("long") + (PLANNED_AT_ONCE - 1)).cast("int")
    pages = starts.select("run_id", F.explode(F.sequence("first", ends)).alias("page"))
    return pages.select(
        "run_id",
        "page",
        F.concat(F.lit(f"{base}?page="), F.col("page").cast("string"), F.lit(f"&per_page={per_page}")).alias("url"),
    )


def invalid_runs(api_meta: DataFrame) -> DataFrame:
    """Runs whose metadata total is invalid; each such run fails, named here."""
    return run_totals(api_meta).where(~F.col("valid")).select("run_id", "requested_at")


def attempt_outcomes(api_pages: DataFrame) -> DataFrame:
    """Each attempt with ``ok`` and its failure ``kind`` (NULL when ok).

    ok: status 200 and a JSON-array body. Failures: ``http`` (other status),
    ``network`` (no response), ``invalid_json`` (200 without an array body).
    """
    ship_package(api_pages.sparkSession)
    status = F.col("http_status")
    is_array = F.when(status == 200, is_json_array("body")).otherwise(F.lit(False))
    with_flag = api_pages.withColumn("ok", is_array)
    kind = (
        F.when(F.col("ok"), F.lit(None).cast("string"))
        .when(status.isNull(), "network")
        .when(status != 200, "http")
        .otherwise("invalid_json")
    )
    return with_flag.withColumn("kind", kind)


def fetch_failure_report(api_pages: DataFrame) -> DataFrame:
    """Attempts per run by outcome, with retried and failed page counts."""
    outcomes = attempt_outcomes(api_pages)
    per_page = outcomes.groupBy("run_id", "page").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("ok")).alias("oks"),
        F.count_if(F.col("kind") == "http").alias("http"),
        F.count_if(F.col("kind") == "network").alias("network"),
        F.count_if(F.col("kind") == "invalid_json").alias("invalid_json"),
    )
    return per_page.groupBy("run_id").agg(
        F.sum("n").cast("long").alias("attempts"),
        F.sum("oks").cast("long").alias("ok"),
        F.sum("http").cast("long").alias("http"),
        F.sum("network").cast("long").alias("network"),
        F.sum("invalid_json").cast("long").alias("invalid_json"),
        F.count(F.when(F.col("n") > 1, 1)).alias("retried_pages"),
        F.count(F.when(F.col("oks") == 0, 1)).alias("failed_pages"),
    )


def resolve_pages(api_pages: DataFrame) -> DataFrame:
    """Outcome of each requested page after retries.

    ``status`` is ``ok`` when any attempt succeeded; ``last_failure`` is the
    kind of the latest failed attempt; ``body`` that of the latest success.
    """
    outcomes = attempt_outcomes(api_pages)
    order = F.struct("fetched_at", "attempt", "fetch_id")
    resolved = outcomes.groupBy("run_id", "page").agg(
        F.count(F.lit(1)).cast("int").alias("attempts"),
        F.max(F.col("ok").cast("int")).alias("any_ok"),
        F.max_by(F.col("kind"), F.when(F.col("kind").isNotNull(), order)).alias("last_failure"),
        F.max_by(F.col("body"), F.when(F.col("ok"), order)).alias("body"),
    )
    return resolved.select(
        "run_id",
        "page",
        F.when(F.col("any_ok") == 1, "ok").otherwise("failed").alias("status"),
        "attempts",
        "last_failure",
        "body",
    )


def request_log(api_meta: DataFrame, api_pages: DataFrame, tries: int = 4) -> DataFrame:
    """Every page request of each valid run, as an extraction with retries sends them.

    The recorded attempts answer: request ``n`` for a page gets attempt ``n`` of
    the run, or nothing. A page is asked for until an answer is a JSON array,
    at most ``tries`` times; one page's failure does not stop the others.
    """
    ship_package(api_pages.sparkSession)
    answers = (
        api_pages.groupBy("run_id", "page", F.col("attempt").alias("request"))
        .agg(F.min_by(F.struct("http_status", "body"), "fetch_id").alias("a"))
        .select("run_id", "page", "request", "a.http_status", F.when(F.col("a.http_status") == 200, F.col("a.body")).alias("body"))
        .select("run_id", "page", "request", "http_status", json_array_size("body").alias("records"))
    )
    planned = page_plan(api_meta).withColumn("request", F.explode(F.sequence(F.lit(1), F.lit(tries))))
    sent = planned.join(answers, ["run_id", "page", "request"], "left")
    outcome = (
        F.when(F.col("records").isNotNull(), "ok")
        .when(F.col("http_status").isNull(), "network")
        .when(F.col("http_status") != 200, "http")
        .otherwise("invalid_json")
    )
    first_ok = F.min(F.when(F.col("records").isNotNull(), F.col("request"))).over(Window.partitionBy("run_id", "page"))
    numbered = sent.withColumn("first_ok", first_ok).where(F.col("first_ok").isNull() | (F.col("request") <= F.col("first_ok")))
    return numbered.select("run_id", "page", "request", "url", outcome.alias("outcome"), "records")


def landed_pages(api_meta: DataFrame, api_pages: DataFrame, per_page: int = PER_PAGE) -> DataFrame:
    """The page files of the raw layer, one row per landing day and page.

    A planned page of a valid run lands through its latest successful attempt,
    on the UTC date of that attempt. When several runs land the same day and
    page, the latest ``fetched_at`` wins. Returns ``run_day, page, run_id,
    fetch_id, fetched_at, body``.
    """
    ship_package(api_pages.sparkSession)
    totals = run_totals(api_meta).where("valid").select(
        "run_id", planned_pages_count(F.col("total"), per_page).alias("planned")
    )
    candidates = (
        api_pages.where(F.col("http_status") == 200)
        .join(totals, "run_id")
        .where((F.col("page") >= 1) & (F.col("page") <= F.col("planned")))
        .select("run_id", "page", "fetch_id", "fetched_at", "attempt", "body")
    )
    ok = candidates.where(is_json_array("body")).drop("body")
    order = F.struct("fetched_at", "attempt", "fetch_id")
    per_run = ok.groupBy("run_id", "page").agg(F.max(order).alias("best"))
    per_run = per_run.select(
        "run_id",
        "page",
        F.col("best.fetch_id").alias("fetch_id"),
        F.col("best.fetched_at").alias("fetched_at"),
        F.date_format(F.col("best.fetched_at").cast("timestamp_ntz"), "yyyy-MM-dd").alias("run_day"),
    )
    day_order = F.struct("fetched_at", "fetch_id", "run_id")
    winners = per_run.groupBy("run_day", "page").agg(F.max(day_order).alias("w")).select(
        "run_day",
        "page",
        F.col("w.run_id").alias("run_id"),
        F.col("w.fetch_id").alias("fetch_id"),
        F.col("w.fetched_at").alias("fetched_at"),
    )
    bodies = api_pages.where(F.col("http_status") == 200).select("fetch_id", "body")
    return winners.join(bodies, "fetch_id").select("run_day", "page", "run_id", "fetch_id", "fetched_at", "body")


def explode_records(pages: DataFrame, keep: list[str]) -> DataFrame:
    """One row per element of each page body: ``keep`` columns, ``pos`` and the record."""
    ship_package(pages.sparkSession)
    parsed = pages.select(*keep, page_records("body").alias("records"))
    return parsed.select(*keep, F.posexplode("records").alias("pos", "r"))


def landed_records(api_meta: DataFrame, api_pages: DataFrame, per_page: int = PER_PAGE) -> DataFrame:
    """Records of every landed page: ``run_day, page, pos`` and the 16 fields as text."""
    rows = explode_records(landed_pages(api_meta, api_pages, per_page), ["run_day", "page"])
    return rows.select("run_day", "page", F.col("pos").cast("int").alias("pos"), *[F.col(f"r.{f}").alias(f) for f in API_FIELDS])


def raw_json_scan(api_pages: DataFrame) -> DataFrame:
    """Rows of every status-200 JSON-array body, fields as text, extra keys listed."""
    ship_package(api_pages.sparkSession)
    ok = api_pages.where(F.col("http_status") == 200).select("fetch_id", "body")
    rows = explode_records(ok, ["fetch_id"])
    return rows.select(
        "fetch_id",
        F.col("pos").cast("int").alias("pos"),
        *[F.col(f"r.{f}").alias(f) for f in API_FIELDS],
        F.col("r.extra_keys").alias("extra_keys"),
    )


def failed_responses(api_pages: DataFrame) -> DataFrame:
    """Every failed attempt with its ``kind``, the opening text or network error as ``detail``, and the whole ``body``.

    ``recovered`` tells whether another attempt of the same run and page succeeded.
    """
    outcomes = attempt_outcomes(api_pages)
    good = outcomes.where("ok").select("run_id", "page", F.lit(True).alias("recovered")).distinct()
    opening = F.coalesce(F.substring("body", 1, SHOWN), F.lit(""))
    return outcomes.where(~F.col("ok")).join(good, ["run_id", "page"], "left").select(
        "fetch_id", "run_id", "page", "url", "kind", F.when(F.col("kind") == "network", F.col("error")).otherwise(opening).alias("detail"),
        F.coalesce("recovered", F.lit(False)).alias("recovered"), "body",
    )


def run_completeness(api_meta: DataFrame, api_pages: DataFrame, per_page: int = PER_PAGE) -> DataFrame:
    """Planned, landed and missing pages and records received per run."""
    ship_package(api_pages.sparkSession)
    totals = run_totals(api_meta).withColumn(
        "planned", F.when(F.col("valid"), planned_pages_count(F.col("total"), per_page))
    )
    attempts = (
        api_pages.where(F.col("http_status") == 200)
        .join(totals.where("valid").select("run_id", "planned"), "run_id")
        .where((F.col("page") >= 1) & (F.col("page") <= F.col("planned")))
        .select("run_id", "page", "fetched_at", "attempt", "fetch_id", "body")
    )
    ok = attempts.where(is_json_array("body")).select(
        "run_id", "page", F.struct("fetched_at", "attempt", "fetch_id").alias("o"), "body"
    )
    latest = ok.groupBy("run_id", "page").agg(F.max_by("body", "o").alias("body"))
    sizes = latest.select("run_id", F.size(page_records("body")).alias("n"))
    per_run = sizes.groupBy("run_id").agg(
        F.count(F.lit(1)).cast("int").alias("landed"), F.sum("n").cast("long").alias("records")
    )
    joined = totals.join(per_run, "run_id", "left")
    valid = F.col("valid")
    landed = F.coalesce(F.col("landed"), F.lit(0))
    return joined.select(
        "run_id",
        "requested_at",
        F.when(valid, F.col("total")).alias("total"),
        F.when(valid, F.col("planned")).cast("int").alias("planned"),
        F.when(valid, landed).cast("int").alias("landed"),
        F.when(valid, F.coalesce(F.col("records"), F.lit(0))).cast("long").alias("records"),
        F.when(~valid, "invalid").when(landed == F.col("planned"), "complete").otherwise("incomplete").alias("status"),
    )


def schema_drift_report(api_pages: DataFrame, expected: tuple[str, ...] = API_FIELDS) -> DataFrame:
    """Per landing day and key: objects containing it and lacking it.

    Reports unexpected keys present somewhere and expected keys absent
    somewhere, over successful bodies that are arrays of objects.
    """
    ship_package(api_pages.sparkSession)
    ok = api_pages.where(F.col("http_status") == 200).select(
        F.date_format(F.col("fetched_at").cast("timestamp_ntz"), "yyyy-MM-dd").alias("run_day"), key_counts("body").alias("page")
    ).where(F.col("page").isNotNull())
    # Every object also counts under the expected keys, so these have a row each day even where no object has them.
    seen = F.transform("page.keys", lambda k: F.struct(k["key_name"].alias("key_name"), k["present"].alias("present"), F.lit(0).cast("long").alias("n")))
    due = [F.struct(F.lit(k).alias("key_name"), F.lit(0).cast("long").alias("present"), F.col("page.objects").alias("n")) for k in expected]
    counts = ok.select("run_day", F.explode(F.concat(seen, F.array(*due))).alias("k")).groupBy("run_day", "k.key_name").agg(
        F.sum("k.n").alias("n"), F.sum("k.present").alias("present")
    )
    objects_of_day = F.max("n").over(Window.partitionBy("run_day"))
    out = counts.select(
        "run_day",
        "key_name",
        F.col("key_name").isin(*expected).alias("expected"),
        "present",
        (objects_of_day - F.col("present")).alias("absent"),
    )
    return out.where((~F.col("expected") & (F.col("present") > 0)) | (F.col("expected") & (F.col("absent") > 0)))


# Reference SQL (DuckDB dialect, tables as views under their names) for tests.

FETCH_FAILURE_SQL = """
WITH a AS (
  SELECT run_id, page,
         CASE WHEN http_status = 200 AND json_valid(body) AND json_type(body) = 'ARRAY' THEN 'ok'
              WHEN http_status IS NULL THEN 'network'
              WHEN http_status <> 200 THEN 'http'
              ELSE 'invalid_json' END AS kind
  FROM api_pages),
p AS (SELECT run_id, page, count(*) AS n, count(*) FILTER (WHERE kind = 'ok') AS oks FROM a GROUP BY ALL)
SELECT run_id, CAST(count(*) AS BIGINT) AS attempts,
       CAST(count(*) FILTER (WHERE kind = 'ok') AS BIGINT) AS ok,
       CAST(count(*) FILTER (WHERE kind = 'http') AS BIGINT) AS http,
       CAST(count(*) FILTER (WHERE kind = 'network') AS BIGINT) AS network,
       CAST(count(*) FILTER (WHERE kind = 'invalid_json') AS BIGINT) AS invalid_json,
       CAST((SELECT count(*) FROM p WHERE p.run_id = a.run_id AND p.n > 1) AS BIGINT) AS retried_pages,
       CAST((SELECT count(*) FROM p WHERE p.run_id = a.run_id AND p.oks = 0) AS BIGINT) AS failed_pages
FROM a GROUP BY run_id
"""

PAGE_PLAN_SQL = """
WITH m AS (
  SELECT run_id, CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT'
                       AND json_type(body, '$.total') IN ('UBIGINT', 'BIGINT')
                       AND CAST(json_extract(body, '$.total') AS HUGEINT) >= 0
                      THEN CAST(json_extract(body, '$.total') AS BIGINT) END AS total
  FROM api_meta)
SELECT run_id, CAST(p.page AS INTEGER) AS page,
       'https://api.brewery-directory.example/v1/breweries?page=' || p.page || '&per_page=200' AS url
FROM m, LATERAL (SELECT unnest(range(1, CAST(ceil(m.total / 200.0) AS BIGINT) + 1)) AS page) p
WHERE m.total > 0
"""

REQUEST_LOG_SQL = """
WITH plan AS (""" + PAGE_PLAN_SQL + """),
a AS (SELECT run_id, page, attempt, http_status,
             CASE WHEN http_status = 200 AND json_valid(body) AND json_type(body) = 'ARRAY' THEN json_array_length(body) END AS n
      FROM api_pages QUALIFY row_number() OVER (PARTITION BY run_id, page, attempt ORDER BY fetch_id) = 1),
r AS (SELECT p.run_id, p.page, t.request, p.url, a.http_status, a.n,
             min(CASE WHEN a.n IS NOT NULL THEN t.request END) OVER (PARTITION BY p.run_id, p.page) AS first_ok
      FROM plan p CROSS JOIN (SELECT unnest([1, 2, 3, 4]) AS request) t
      LEFT JOIN a ON a.run_id = p.run_id AND a.page = p.page AND a.attempt = t.request)
SELECT run_id, page, request, url,
       CASE WHEN n IS NOT NULL THEN 'ok' WHEN http_status IS NULL THEN 'network' WHEN http_status <> 200 THEN 'http'
            ELSE 'invalid_json' END AS outcome, CAST(n AS INTEGER) AS records
FROM r WHERE request <= coalesce(first_ok, 4)
"""
