"""Fetch a paged JSON API in parallel with a Python data source.

``spark.read.format("paged_api")`` plans pages ``1 .. ceil(total / per_page)``,
or those from ``first_page`` to ``last_page``, splits them into at most ``max_partitions`` contiguous ranges (which bounds the
load on the API), and fetches each range on an executor. Every page is tried
up to ``1 + retries`` times, ``retry_wait`` seconds apart, and resolves to one
row: the outcome after retries, the failure kinds of its failed attempts in order
(``http``, ``network`` or ``invalid_json``), the body of the success and its time.

The HTTP call is pluggable: option ``transport`` names a ``module:function``
taking ``(url, timeout)`` and returning ``(status, body)``, raising
``OSError`` for a network failure. The default uses ``urllib``. Land pages
right after fetching them (see :mod:`kegline.sources.lake`): every action on
this DataFrame fetches again.
"""

from __future__ import annotations

import importlib
import json
import math
import time
from datetime import datetime, timezone
from http.client import HTTPException

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from kegline.sources.api import SHOWN, parse_array

SCHEMA = (
    "page int, url string, attempts int, status string, last_failure string, http_status int, body string,"
    " failures array<string>, fetched_at timestamp, detail string"
)


PER_PAGE = 200
#: Failed URLs that an error message spells out.
SHOWN_URLS = 20


def urllib_transport(url: str, timeout: float) -> tuple[int, str]:
    """GET ``url``; HTTP errors return their status and body."""
    from urllib.error import HTTPError
    from urllib.request import urlopen

    try:
        with urlopen(url, timeout=timeout) as response:
            return response.status, response.read().decode("utf-8", errors="replace")
    except HTTPError as err:
        return err.code, err.read().decode("utf-8", errors="replace")


def load_transport(spec: str | None):
    if not spec:
        return urllib_transport
    module, _, name = spec.partition(":")
    return getattr(importlib.import_module(module), name)


def page_url(base: str, page: int, per_page: int) -> str:
    return f"{base}?page={page}&per_page={per_page}"


def valid_total(value) -> int:
    """A metadata total: a JSON integer >= 0, else ``ValueError``."""
    if isinstance(value, bool) or not isinstance(value, int) or value < 0:
        raise ValueError(f"invalid total: {value!r}")
    return value


def classify(status: int | None, body: str | None) -> str | None:
    """Failure kind of one attempt, None on success."""
    if status is None:
        return "network"
    if status != 200:
        return "http"
    return "invalid_json" if parse_array(body) is None else None


def request(url: str, judge, transport: str | None, timeout: float, retries: int, retry_wait: float):
    """Ask for ``url`` until ``judge`` finds no failure.

    Returns the failure kinds, the last status, the body or None, and what the last failure said: the network error or the start of its body.
    """
    fetch, failures, status, detail = load_transport(transport), [], None, None
    for attempt in range(retries + 1):
        if attempt and retry_wait > 0:
            time.sleep(retry_wait)
        try:
            status, body = fetch(url, timeout)
        except (OSError, HTTPException) as error:  # a truncated response is the latter
            status, body, detail = None, None, str(error)
        kind = judge(status, body)
        if kind is None:
            return failures, status, body, detail
        failures.append(kind)
        if status is not None:
            detail = (body or "")[:SHOWN]
    return failures, status, None, detail


def fetch_total(url: str, transport: str | None = None, timeout: float = 30, retries: int = 3, retry_wait: float = 60, **_) -> int:
    """Records the API lists, from its metadata; a total that is not a JSON integer >= 0 fails."""
    failures, _, body, detail = request(
        url, lambda status, _: "network" if status is None else None if status == 200 else "http", transport, timeout, retries, retry_wait
    )
    if body is None:
        raise RuntimeError(f"no total from {url} ({failures[-1]}: {detail})")
    content = json.loads(body)
    return valid_total(content.get("total") if isinstance(content, dict) else None)


class PageRange(InputPartition):
    def __init__(self, first: int, last: int):
        self.first = first
        self.last = last


class PagedApiReader(DataSourceReader):
    def __init__(self, options: dict):
        self.base = options["base_url"]
        self.total = valid_total(int(options["total"]))
        self.per_page = int(options.get("per_page", PER_PAGE))
        if self.per_page <= 0:
            raise ValueError(f"per_page must be positive, got {self.per_page}")
        pages = math.ceil(self.total / self.per_page)
        self.first, self.last = int(options.get("first_page", 1)), min(pages, int(options.get("last_page", pages)))
        self.max_partitions = max(1, int(options.get("max_partitions", 8)))
        self.timeout = float(options.get("timeout", 30))
        self.retries = int(options.get("retries", 3))
        self.retry_wait = float(options.get("retry_wait", 60))
        self.transport = options.get("transport")

    def partitions(self):
        pages = self.last - self.first + 1
        if pages <= 0:
            return [PageRange(1, 0)]
        step = math.ceil(pages / min(self.max_partitions, pages))
        return [PageRange(first, min(first + step - 1, self.last)) for first in range(self.first, self.last + 1, step)]

    def read(self, partition: PageRange):
        for page in range(partition.first, partition.last + 1):
            url = page_url(self.base, page, self.per_page)
            failures, status, body, detail = request(url, classify, self.transport, self.timeout, self.retries, self.retry_wait)
            ok = body is not None
            yield (
                page, url, len(failures) + ok, "ok" if ok else "failed", failures[-1] if failures else None, status, body,
                failures, datetime.now(timezone.utc), detail,
            )


class PagedApiSource(DataSource):
    """``format("paged_api")``: one row per planned page after retries."""

    @classmethod
    def name(cls) -> str:
        return "paged_api"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return PagedApiReader(dict(self.options))


def fetch_pages(spark: SparkSession, base_url: str, total: int, **options) -> DataFrame:
    """Pages of one extraction run as a DataFrame (lazy; every action fetches)."""
    from kegline.session import ship_package

    ship_package(spark)
    spark.dataSource.register(PagedApiSource)
    reader = spark.read.format("paged_api").option("base_url", base_url).option("total", str(valid_total(total)))
    for key, value in options.items():
        reader = reader.option(key, str(value))
    return reader.load()


def fetch_missing_pages(spark: SparkSession, base_url: str, total: int, log: str, pages_per_step: int = 500, **options) -> DataFrame:
    """Fetch the pages that the table ``log`` does not hold yet; return one row per page, the good answer where there is one.

    Pages are fetched and added to ``log`` in steps of ``pages_per_step``. After a stop, the next call with the same
    ``log`` goes on with the first step that lacks a good page.
    """
    from kegline.sources.lake import list_children

    pages = math.ceil(valid_total(total) / int(options.get("per_page", PER_PAGE)))
    complete = {}
    if list_children(spark, log):
        good = spark.read.schema(SCHEMA).parquet(log).where(F.col("status") == "ok").select("page").distinct()
        step = F.floor((F.col("page") - 1) / pages_per_step).alias("step")
        complete = {r["step"]: r["n"] for r in good.where(F.col("page") <= pages).groupBy(step).agg(F.count("*").alias("n")).collect()}
    for step, first in enumerate(range(1, pages + 1, pages_per_step)):
        last = min(first + pages_per_step - 1, pages)
        if complete.get(step, 0) <= last - first:
            fetch_pages(spark, base_url, total, first_page=first, last_page=last, **options).write.mode("append").parquet(log)
    answers = spark.read.schema(SCHEMA).parquet(log).where(F.col("page") <= pages)
    rank = F.struct(F.col("status") == "ok", "fetched_at")
    return answers.groupBy("page").agg(F.max_by(F.struct(*answers.columns), rank).alias("answer")).select("answer.*")


def require_all_pages(pages: DataFrame, log: str = "") -> None:
    """Fail the run when a page failed, with the number of failed pages and the first URLs; ``log`` names the table of all."""
    failed = pages.where(F.col("status") == "failed")
    first = failed.orderBy("page").select("url", "last_failure").limit(SHOWN_URLS).collect()
    if first:
        detail = ", ".join(f"{r['url']} ({r['last_failure']})" for r in first)
        raise RuntimeError(f"extraction failed for {failed.count()} pages{log and f', all logged in {log}'}: {detail}")
