"""The learned same-brewery matcher, checked on held-out pairs and made-up records."""

from __future__ import annotations

import os

import pytest

from kegline.operators import matching


def _candidates(raw):
    return matching.candidate_pairs(matching.latest_versions(matching.record_versions(raw)))


def test_held_out_auc(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    if not os.path.isdir(tables):
        pytest.skip("no sf0.01 tables")
    raw = spark.read.parquet(os.path.join(tables, "raw_breweries.parquet"))
    assert matching.held_out_auc(raw) >= 0.9


def test_scores_rank_shared_evidence_above_strangers(spark):
    # Made-up listings: ids a1/a2 share name, city and phone; z shares only the phone.
    cols = "id string, run_day string, name string, city string, state string, country string, postal_code string, " \
           "address_1 string, phone string, website_url string, latitude string, longitude string"
    rows = []
    for week, day in enumerate(["2026-01-05", "2026-01-12", "2026-01-19"]):
        for i in range(30):
            rows.append((f"id{i}", day, f"Brewery {i}", f"Town{i % 7}", "S", "C", f"{i:05d}", f"{i} Main St",
                         f"555000{i:04d}{week}", None, None, None))
    rows.append(("a1", "2026-01-19", "Hop House", "Ostmark", "S", "C", "11111", "1 Rua", "5551234567", None, None, None))
    rows.append(("a2", "2026-01-19", "HOP HOUSE!", "ostmark", "S", "C", "11111", "1 Rua", "5551234567", None, None, None))
    rows.append(("z", "2026-01-19", "Quiet Ales", "Elsewhere", "T", "D", "99999", "9 Road", "5551234567", None, None, None))
    raw = spark.createDataFrame(rows, cols)
    scores = {(r.id_a, r.id_b): r.score for r in matching.duplicate_match_model(raw).collect()}
    assert scores[("a1", "a2")] > scores[("a1", "z")]


def test_ids_meet_past_an_unlike_first_id_of_their_phone(spark):
    # Made-up listings: three breweries at one shared phone, two of them alike.
    fields = ("id", "run_day", *matching.RECORD_FIELDS)
    rows = [{"id": i, "run_day": "2026-03-02", "name": n, "phone": "555 010 0200"} for i, n in (("a", "Zinc Bar"), ("b", "Amber Ales"), ("c", "Amber Ale Co"))]
    raw = spark.createDataFrame([tuple(r.get(f) for f in fields) for r in rows], ", ".join(f"{f} string" for f in fields))
    assert {(r.id_a, r.id_b) for r in _candidates(raw).collect()} == {("a", "b"), ("a", "c"), ("b", "c")}


def test_every_pair_of_a_key_meets_once(spark, monkeypatch):
    # Made-up listings: forty ids of one name and city, cut into several blocks.
    monkeypatch.setattr(matching, "BLOCK_IDS", 8)
    fields = ("id", "run_day", *matching.RECORD_FIELDS)
    ids = [f"id{k:02d}" for k in range(40)]
    rows = [{"id": i, "run_day": "2026-03-02", "name": "Hop House", "city": "Ostmark"} for i in ids]
    raw = spark.createDataFrame([tuple(r.get(f) for f in fields) for r in rows], ", ".join(f"{f} string" for f in fields))
    found = [(r.id_a, r.id_b) for r in _candidates(raw).select("id_a", "id_b").collect()]
    assert sorted(found) == [(a, b) for a in ids for b in ids if a < b]


def test_likely_matches_need_not_include_the_first_id(spark, data_root):
    # Made-up listings added to the stored ones: three ids of one name and city, of which the later two share the rest.
    raw = spark.read.parquet(os.path.join(data_root, "sf0.001", "raw_breweries.parquet"))
    same = {"name": "Hop House", "city": "Ostmark", "state": "S", "country": "C", "run_day": "2026-03-02"}
    rest = {"phone": "5550100200", "address_1": "1 Rua", "postal_code": "11111"}
    rows = [same | {"id": "~a", "phone": "5550100999"}, same | rest | {"id": "~b"}, same | rest | {"id": "~c"}]
    fields = ("id", "run_day", *matching.RECORD_FIELDS)
    added = spark.createDataFrame([tuple(r.get(f) for f in fields) for r in rows], ", ".join(f"{f} string" for f in fields))
    found = matching.duplicate_match_model(raw.select(*fields).unionByName(added)).where("id_a = '~b' and id_b = '~c'").collect()
    assert len(found) == 1 and found[0].score >= matching.LIKELY


def test_copies_of_a_listing_are_paired_with_its_first_id_only(spark, data_root):
    # Made-up listings added to the stored ones: thirty ids with one content, one near match and two bare names.
    raw = spark.read.parquet(os.path.join(data_root, "sf0.001", "raw_breweries.parquet"))
    same = {"name": "Hop House", "city": "Ostmark", "state": "S", "country": "C", "run_day": "2026-03-02", "phone": "5550100200"}
    same |= {"address_1": "1 Rua", "postal_code": "11111"}
    rows = [same | {"id": f"~c{k:02d}"} for k in range(30)] + [same | {"id": "~d", "name": "Hop Houses"}]
    rows += [{"id": i, "run_day": "2026-03-02", "name": "Bare"} for i in ("~x", "~y")]
    fields = ("id", "run_day", *matching.RECORD_FIELDS)
    added = spark.createDataFrame([tuple(r.get(f) for f in fields) for r in rows], ", ".join(f"{f} string" for f in fields))
    found = matching.duplicate_match_model(raw.select(*fields).unionByName(added)).where("id_b >= '~'").collect()
    pairs = sorted((r.id_a, r.id_b) for r in found)
    assert pairs == [("~c00", f"~c{k:02d}") for k in range(1, 30)] + [("~c00", "~d")]
    assert all(r.score >= matching.LIKELY for r in found)
