"""Search and near-duplicate operators against comparing everything."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from kegline.llm import embedding_dedup, metric_search, near_dedup
from kegline.llm.components import components, roots


@pytest.mark.parametrize("edges", [
    [(k, k + 1) for k in range(60)], [(5, k) for k in range(6, 60)], [(1, 1), (9, 4), (4, 7), (2, 3)],
])
def test_components(spark, edges):
    nodes = sorted({n for e in edges if e[0] != e[1] for n in e})
    linked = np.array([[(a, b) in edges or (b, a) in edges for b in nodes] for a in nodes])
    expected = {n: nodes[r] for n, r in zip(nodes, roots(linked).tolist(), strict=True)}
    assert {r.node: r.label for r in components(spark.createDataFrame(edges, "src long, dst long")).collect()} == expected


def test_top_k_is_exact_with_ties(spark):
    random = np.random.default_rng(1)
    vectors = random.integers(-40, 40, size=(1500, 6))
    vectors[200:500] = vectors[7]  # a large group of equal vectors
    table = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)], "id long, vector array<long>")
    found = metric_search.top_k(table, table.where("id % 100 = 0")).toPandas().sort_values(["query_id", "rank"])
    for query in range(0, 1500, 100):
        scores = vectors @ vectors[query]
        best = [k for k in np.lexsort((np.arange(1500), -scores)) if k != query][:10]
        own = found[found.query_id == query]
        assert own.vec_id.tolist() == best and own.score.tolist() == scores[best].tolist()
    assert metric_search.top_k(table.limit(0), table.limit(0)).count() == 0


def test_vectors_that_cannot_be_searched(spark):
    rows = [(1, [0.5, -0.5]), (2, None), (3, [float("nan"), 1.0]), (4, [None, 1.0]), (5, []), (6, [float("inf"), 0.0]), (None, [1.0, 1.0])]
    usable = metric_search.whole_vectors(spark.createDataFrame(rows, "k long, v array<float>"), "k", "v", 1024).collect()
    assert [(r.id, r.vector) for r in usable] == [(1, [512, -512])]


def test_near_duplicate_texts_equal_comparing_all(spark):
    random = np.random.default_rng(2)
    words = [f"w{k}" for k in range(500)]
    texts = [None, "", " \n ", "one", "ONE", "one two", "one  two"]
    for _ in range(12):
        base = random.choice(words, 80).tolist()
        for _ in range(12):  # copies with up to six changed words
            own = base.copy()
            for at in random.integers(0, 80, random.integers(0, 7)):
                own[at] = str(random.choice(words))
            texts.append(" ".join(own))
    sets = []
    for text in texts:
        w = (text or "").lower().split()
        sets.append(set(zip(w, w[1:])) if len(w) > 1 else {tuple(w)} if w else set())
    linked = np.array([[bool(a) and bool(b) and 100 * len(a & b) >= 80 * len(a | b) for b in sets] for a in sets])
    docs = spark.createDataFrame([(k, t, 0) for k, t in enumerate(texts)] + [(None, "one", 0)], "doc_id long, text string, n int")
    found = near_dedup.near_duplicates(docs).toPandas()
    assert found[found.doc_id.isna()].kept.tolist() == [True]
    found = found.dropna(subset=["doc_id"]).sort_values("doc_id")
    assert found.component_id.tolist() == roots(linked).tolist()
    assert found.n_shingles.tolist() == [len(s) for s in sets]
    assert near_dedup.near_duplicates(docs.limit(0)).count() == 0


def test_near_duplicate_vectors_equal_comparing_all(spark):
    random = np.random.default_rng(3)
    centres = random.standard_normal((6, 16))
    vectors = np.concatenate([centres[k % 6] + 0.12 * random.standard_normal(16) for k in range(400)]).reshape(-1, 16).astype(np.float32)
    vectors[50:80] = vectors[3]
    labels = [k % 3 for k in range(400)]
    wide = vectors.astype(np.float64)
    size = np.sqrt((wide**2).sum(axis=1))
    linked = ((wide @ wide.T) / size[:, None] / size[None, :] >= 0.98) & (np.array(labels)[:, None] == np.array(labels)[None, :])
    np.fill_diagonal(linked, False)
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, vectors[3].tolist(), None)]
    rows = [(k, v.tolist(), label) for k, (v, label) in enumerate(zip(vectors, labels, strict=True))] + odd
    found = embedding_dedup.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).toPandas()
    found = found.sort_values("vec_id")
    assert found.n_links.tolist() == [*linked.sum(axis=1).tolist(), 0, 0, 0, 0]
    assert found.component_id.tolist() == [*roots(linked).tolist(), 900, 901, 902, 903]


def test_large_groups_are_compared_in_little_memory():
    random = np.random.default_rng(4)
    n = 3000
    kinds = np.arange(n) % 1500  # every row has one copy, far away
    sketches = random.integers(0, 60000, size=(1500, near_dedup.REGISTERS), dtype=np.uint16)[kinds]
    vectors = random.standard_normal((1500, 16)).astype(np.float32)[kinds]
    ids = pa.array(np.arange(n))
    texts = pa.table({"id": ids, "n": pa.array(np.full(n, 100)), "sketch": pa.array([s.tobytes() for s in sketches], pa.binary())})
    sets = pa.table({"id": ids, "hashes": pa.array([[int(k)] for k in kinds], pa.list_(pa.int64()))})
    points = pa.table({
        "id": ids, "table": pa.array(np.zeros(n, dtype=np.int64)), "copies": pa.array(np.ones(n, dtype=np.int64)),
        "vector": pa.array(vectors.tolist(), pa.list_(pa.float32())), "sides": pa.array([[0]] * n, pa.list_(pa.int64())),
    })
    cases = [(near_dedup.by_sketch(0.65), texts), (near_dedup.by_sets(80), sets), (embedding_dedup.by_cosine(0.9999), points)]
    for prepare, table in cases:
        for a, b in [(slice(0, n), slice(0, n)), (slice(0, 1500), slice(1500, n))]:
            compare = prepare(table)
            tracemalloc.start()
            found = compare(table, a, b).to_pydict()
            peak = tracemalloc.get_traced_memory()[1]
            tracemalloc.stop()
            assert {(s, d) for s, d in zip(found["src"], found["dst"], strict=True) if s != d} == {(k + 1500, k) for k in range(1500)}
            assert set(found.get("n", [1])) == {1}
            assert peak < 60_000_000


def test_similar_vectors_still_meet_with_the_most_hyperplanes():
    random = np.random.default_rng(8)
    one, other = random.standard_normal((2, 4000, 32))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    other -= (other * one).sum(axis=1, keepdims=True) * one
    other /= np.linalg.norm(other, axis=1, keepdims=True)
    bits = embedding_dedup.plane_count(1 << 40)
    near = embedding_dedup.sides(0.98 * one + np.sqrt(1 - 0.98**2) * other, bits)
    assert (near == embedding_dedup.sides(one, bits)).any(axis=1).mean() > 0.995
