"""Queries with no SQL form, checked against plain-Python versions on the tables."""

from __future__ import annotations

import datetime as dt
import json
import os
import re
from collections import defaultdict
from zoneinfo import ZoneInfo

import pytest

from kegline import queries
from tests.slug_definition import python_slug
from tests.conftest import as_multiset


def _tables(data_root, folder):
    path = os.path.join(data_root, folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} tables")
    return path


def _clusters(rows):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    by_key = defaultdict(set)
    for r in rows:
        parent.setdefault(r["id"], r["id"])
        digits = re.sub(r"[^0-9]", "", r["phone"] or "")
        if len(digits) >= 7:
            by_key["p" + digits].add(r["id"])
        site = (r["website_url"] or "").strip(" ").lower()
        if r["website_url"] is not None and site:
            by_key["w" + site].add(r["id"])
        if all(r[c] is not None for c in ("name", "country", "state", "city", "brewery_type")):
            key = json.dumps([r["name"]] + [python_slug(r[c]) for c in ("country", "state", "city", "brewery_type")])
            by_key["i" + key].add(r["id"])
    for ids in by_key.values():
        ids = sorted(ids)
        for other in ids[1:]:
            union(ids[0], other)
    comps = defaultdict(list)
    for node in parent:
        comps[find(node)].append(node)
    out = []
    for members in comps.values():
        if len(members) >= 2:
            for m in members:
                out.append((m, min(members), len(members)))
    return out


_ISO = re.compile(r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2})(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?$")


def _batch_day(row, fallback="1900-01-01"):
    first = next((row[c] for c in ("logical_date", "data_interval_start", "execution_date", "ts", "ds") if row[c] is not None), None)
    if first is None:
        return fallback
    if len(first) == 10 and first.count("-") == 2:
        return first
    m = _ISO.match(first)
    if not m:
        return fallback
    text = first.replace("Z", "+00:00")
    if m.group(5) is None:
        text += "+00:00"
    elif len(m.group(5)) == 3:
        text += ":00"
    try:
        stamp = dt.datetime.fromisoformat(text)
    except ValueError:
        return fallback
    if row["tz"]:
        stamp = stamp.astimezone(ZoneInfo(row["tz"]))
    return stamp.strftime("%Y-%m-%d")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_batch_day_matches_python(spark, data_root, folder):
    tables = _tables(data_root, folder)
    ctx = spark.read.parquet(os.path.join(tables, "run_contexts.parquet")).collect()
    want = [(r["context_id"], r["dag_id"], _batch_day(r.asDict())) for r in ctx]
    got = queries.batch_day(spark, tables).collect()
    assert as_multiset(got) == as_multiset(want)


FIELDS = ("id", "name", "brewery_type", "address_1", "address_2", "address_3", "city", "state_province",
          "postal_code", "country", "longitude", "latitude", "phone", "website_url", "state", "street")


class _Num(str):
    pass


def _parse(body):
    try:
        v = json.loads(body, parse_float=_Num, parse_int=_Num, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except (TypeError, ValueError):
        return None
    return v if isinstance(v, list) else None


def _text(v):
    if v is None or isinstance(v, str):
        return None if v is None else str(v)
    if isinstance(v, bool):
        return "true" if v else "false"
    return json.dumps(v, ensure_ascii=False, separators=(",", ":"))


def _kind(a):
    if a["http_status"] is None:
        return "network"
    if a["http_status"] != 200:
        return "http"
    return None if _parse(a["body"]) is not None else "invalid_json"


def _api(spark, tables):
    pages = [r.asDict() for r in spark.read.parquet(os.path.join(tables, "api_pages.parquet")).collect()]
    meta = [r.asDict() for r in spark.read.parquet(os.path.join(tables, "api_meta.parquet")).collect()]
    totals = {}
    for m in meta:
        try:
            v = json.loads(m["body"])
        except ValueError:
            v = None
        t = v.get("total") if isinstance(v, dict) else None
        totals[m["run_id"]] = t if isinstance(t, int) and not isinstance(t, bool) and t >= 0 else None
    return pages, meta, totals


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_api_queries_match_python(spark, data_root, folder):
    tables = _tables(data_root, folder)
    pages, meta, totals = _api(spark, tables)
    order = lambda a: (a["fetched_at"], a["attempt"], a["fetch_id"])

    scan = []
    for a in pages:
        arr = _parse(a["body"]) if a["http_status"] == 200 else None
        for pos, e in enumerate(arr or []):
            e = e if isinstance(e, dict) else {}
            scan.append((a["fetch_id"], pos, *[_text(e.get(f)) for f in FIELDS], sorted(k for k in e if k not in FIELDS)))
    assert as_multiset(queries.raw_json_scan(spark, tables).collect()) == as_multiset(scan)

    groups = defaultdict(list)
    for a in pages:
        groups[(a["run_id"], a["page"])].append(a)
    resolved = []
    for (run, page), atts in groups.items():
        ok = [a for a in atts if _kind(a) is None]
        bad = [a for a in atts if _kind(a) is not None]
        resolved.append((run, page, "ok" if ok else "failed", len(atts),
                         _kind(max(bad, key=order)) if bad else None, max(ok, key=order)["body"] if ok else None))
    assert as_multiset(queries.paged_api_scan(spark, tables).collect()) == as_multiset(resolved)

    landed = {}
    for (run, page), atts in groups.items():
        total = totals.get(run)
        if total is None or not 1 <= page <= -(-total // 200):
            continue
        ok = [a for a in atts if _kind(a) is None]
        if not ok:
            continue
        best = max(ok, key=order)
        day = best["fetched_at"].strftime("%Y-%m-%d")
        cur = landed.get((day, page))
        if cur is None or (best["fetched_at"], best["fetch_id"], run) > (cur["fetched_at"], cur["fetch_id"], cur["run_id"]):
            landed[(day, page)] = best
    records = []
    for (day, page), a in landed.items():
        for pos, e in enumerate(_parse(a["body"])):
            e = e if isinstance(e, dict) else {}
            records.append((day, page, pos, *[_text(e.get(f)) for f in FIELDS]))
    assert as_multiset(queries.ingest_raw(spark, tables).collect()) == as_multiset(records)

    completeness = []
    for m in meta:
        total = totals[m["run_id"]]
        if total is None:
            completeness.append((m["run_id"], m["requested_at"], None, None, None, None, "invalid"))
            continue
        planned = -(-total // 200)
        got_pages = {}
        for (run, page), atts in groups.items():
            ok = [a for a in atts if _kind(a) is None]
            if run == m["run_id"] and 1 <= page <= planned and ok:
                got_pages[page] = len(_parse(max(ok, key=order)["body"]))
        completeness.append((m["run_id"], m["requested_at"], total, planned, len(got_pages), sum(got_pages.values()),
                             "complete" if len(got_pages) == planned else "incomplete"))
    assert as_multiset(queries.run_completeness(spark, tables).collect()) == as_multiset(completeness)

    present, objects = defaultdict(int), defaultdict(int)
    for a in pages:
        arr = _parse(a["body"]) if a["http_status"] == 200 else None
        if arr is None or not all(isinstance(e, dict) for e in arr):
            continue
        day = a["fetched_at"].strftime("%Y-%m-%d")
        for e in arr:
            objects[day] += 1
            for k in e:
                present[(day, k)] += 1
    drift = []
    for day, n in objects.items():
        keys = {k for (d, k) in present if d == day} | set(FIELDS)
        for k in keys:
            p = present.get((day, k), 0)
            expected = k in FIELDS
            if (not expected and p > 0) or (expected and n - p > 0):
                drift.append((day, k, expected, p, n - p))
    assert as_multiset(queries.schema_drift_report(spark, tables).collect()) == as_multiset(drift)
