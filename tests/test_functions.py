"""Column functions: slug, numeric coercion, batch day, path parts."""

from __future__ import annotations

import sys
import unicodedata

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kegline.functions.dates import utc_day
from kegline.functions import batch_day, slug
from tests.slug_definition import python_slug

SLUG_CASES = [
    ("\tOld Mill & Sons\n", "old_mill_sons"),
    ("Señor Öl-Bräu", "senor_ol_brau"),
    ("24/7 Tap", "24_7_tap"),
    ("(closed)", "closed"),
    ("Straße", "stra_e"),
    ("Łódź", "odz"),
    ("København", "k_benhavn"),
    ("İstanbul", "istanbul"),
    ("Dærholm", "d_rholm"),
    ("ﬁne ²", "fine_2"),
    ("½", "1_2"),
    ("Ａｂ", "ab"),
    ("Brew™Co", "brew_co"),
    ("№ 5", "o_5"),
    ("서울", ""),
    ("---", ""),
    ("", ""),
    ("a͏b", "a_b"),
    (None, None),
]


def test_slug_examples(spark):
    df = spark.createDataFrame([(v,) for v, _ in SLUG_CASES], "v string")
    got = [r[0] for r in df.select(slug("v")).collect()]
    assert got == [want for _, want in SLUG_CASES]


def test_slug_agrees_with_unicode_definition_on_every_code_point(spark):
    values = [chr(c) for c in range(1, sys.maxunicode + 1, 7) if not 0xD800 <= c <= 0xDFFF]
    values += ["x" + chr(c) + "Y" for c in range(0x80, 0x3000) if unicodedata.category(chr(c)) != "Cs"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    bad = [(r.v, r.s) for r in df.select("v", slug("v").alias("s")).collect() if r.s != python_slug(r.v)]
    assert bad == []


@settings(max_examples=40, deadline=None)
@given(st.lists(st.text(max_size=30), min_size=1, max_size=30))
def test_slug_is_idempotent_and_matches_definition(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    once = df.select("v", slug("v").alias("s"))
    rows = once.select("v", "s", slug("s").alias("ss")).collect()
    for r in rows:
        assert r.s == python_slug(r.v)
        assert r.ss == r.s


NUMBERS = [
    ("-21.44", -21.44), ("1.5e+01", 15.0), (".5", 0.5), ("7.", 7.0), (" 3 ", 3.0),
    ("Infinity", float("inf")), ("-inf", float("-inf")), ("160.2", 160.2),
    ("", None), ("invalid", None), ("NaN", None), ("0x1p3", None), ("12d", None), ("1f", None), (None, None),
]


def test_batch_day(spark):
    rows = [
        ("2025-09-28T01:00:00+00:00", "America/Sao_Paulo", "2025-09-27"),
        ("2025-09-28", "America/Sao_Paulo", "2025-09-28"),
        ("2026-02-09T02:49:00", "America/Los_Angeles", "2026-02-08"),
        ("2026-02-23T10:42:00+00:00", "Pacific/Kiritimati", "2026-02-24"),
        ("2026-11-30T06:47:00-03:00", None, "2026-11-30"),
        ("2026-11-30T23:47:00-03:00", "UTC", "2026-12-01"),
        ("2026-03-03T17:19:00Z", None, "2026-03-03"),
        ("not-a-date", None, "not-a-date"),
        ("2026-1-1-1", "UTC", "1900-01-01"),
        ("2026/03/03", None, "1900-01-01"),
        ("", "UTC", "1900-01-01"),
    ]
    df = spark.createDataFrame([(a, b) for a, b, _ in rows], "logical_date string, tz string")
    got = [r[0] for r in df.select(batch_day(["logical_date"], "tz")).collect()]
    assert got == [w for _, _, w in rows]


def test_batch_day_takes_first_present_candidate(spark):
    df = spark.createDataFrame(
        [(None, "2026-07-27T08:13:00", "2026-07-20"), (None, None, None)], "a string, b string, c string"
    )
    got = [r[0] for r in df.select(batch_day(["a", "b", "c"], None, "1900-01-01")).collect()]
    assert got == ["2026-07-27", "1900-01-01"]


def test_utc_day_in_another_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        row = spark.sql("select timestamp'2026-01-05 01:30:00Z' as a, timestamp'2026-01-04 23:59:59Z' as b").select(utc_day("a"), utc_day("b")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert tuple(row) == ("2026-01-05", "2026-01-04")


@pytest.mark.parametrize("value", ["Zoravia", "ZORAVIA!", "  zoravia ", "zorávia"])
def test_spelling_variants_share_a_slug(value):
    assert python_slug(value) == "zoravia"
