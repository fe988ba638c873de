"""Ranked search against scoring every text for every query."""

from __future__ import annotations

import random
import re
from collections import Counter
from math import floor, log

import pytest

from kegline.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def words(text: str | None) -> list[str]:
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_ranking(docs, queries, k: int) -> list[tuple]:
    counts = [(key, Counter(words(text))) for key, text in docs]
    counts = [(key, c) for key, c in counts if c]
    n, total = len(counts), sum(sum(c.values()) for _, c in counts)
    held = Counter(term for _, c in counts for term in c)
    out = []
    for name, text in queries:
        scored = []
        for key, c in counts:
            m = 25 + 75 * sum(c.values()) * n // total
            score = sum(
                floor(1000 * log((2 * n + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in words(text) if c[t]
            )
            if score > 0:
                scored.append((-score, key))
        out += [(name, rank, key, -score) for rank, (score, key) in enumerate(sorted(scored)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("segment", [7, 200, 1 << 14])
def test_ranking_equals_scoring_everything(spark, segment):
    draw = random.Random(segment)
    common = [f"W{k}" for k in range(40)] + ["é", "ß", "ÉTÉ", "x_y", "a-b"]

    def text(n: int) -> str:
        return " ".join(common[min(int(draw.expovariate(0.08)), len(common) - 1)] for _ in range(n))

    docs = [(k, text(draw.choice([0, 1, 3, 20, 60, 400]))) for k in range(600)]
    docs += [(600, None), (601, "w1 " * 70_000 + "w2"), (602, docs[5][1]), (603, docs[5][1]), (604, "!!")]
    queries = [(k, text(draw.choice([1, 2, 6, 30]))) for k in range(30)] + [(30, None), (31, ""), (32, "unheard of"), (33, docs[3][1])]
    index = ranked_search.build_index(spark.createDataFrame(docs, "doc_id int, text string").repartition(3), segment_texts=segment)
    found = ranked_search.search_index(index, spark.createDataFrame(queries, "item_id int, text string"), "item_id")
    assert sorted(map(tuple, found.collect())) == plain_ranking(docs, queries, 10)


def test_empty_tables_and_repeated_queries(spark):
    docs = spark.createDataFrame([(1, "a b", 0), (2, "b c", 0), (3, "d", 0), (4, "e", 0)], "doc_id int, text string, score int")
    queries = spark.createDataFrame([(1, "a", 5), (1, "a", 5), (1, "c", 5)], "item_id int, text string, rank int")
    index = ranked_search.build_index(docs)
    assert [(r.rank, r.doc_id) for r in ranked_search.search_index(index, queries, "item_id").collect()] == [(1, 1), (2, 2)]
    assert ranked_search.search_index(index, queries.limit(0), "item_id").count() == 0
    assert ranked_search.search_index(ranked_search.build_index(docs.limit(0)), queries, "item_id").count() == 0
