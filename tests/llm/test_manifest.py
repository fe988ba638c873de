"""The Merkle manifest against a plain recursive construction."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from kegline.llm import manifest


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def plain_leaf(values) -> str:
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def plain_tree(nodes: list[str]) -> tuple[str, list[str]]:
    """The root, and for every leaf the joined siblings on its way up."""
    proofs, at = [""] * len(nodes), list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, place in enumerate(at):
            other = place ^ 1
            proofs[leaf] += nodes[other] if other < len(nodes) else ""
            at[leaf] = place // 2
        nodes = [digest("".join(nodes[k : k + 2])) for k in range(0, len(nodes), 2)]
    return nodes[0], proofs


def plain_manifest(rows: list[tuple]) -> tuple[str, list[tuple]]:
    groups: dict = {}
    for key, group, text in rows:
        groups.setdefault(group, []).append((key, plain_leaf((key, group, text))))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [plain_tree([leaf for _, leaf in sorted(groups[g])]) for g in order]
    root, last = plain_tree([t[0] for t in trees])
    out = []
    for group, (top, proofs), more in zip(order, trees, last, strict=True):
        out += [(k, leaf, top, digest(p + more)) for (k, leaf), p in zip(sorted(groups[group]), proofs, strict=True)]
    return root, sorted(out)


def cases():
    texts = [None, "", "é\n", "x" * 5000, "same"]
    yield [(k, "en" if k % 3 else ["de", None, "", "ß", "z"][k % 5], texts[k % 5]) for k in range(1500)]
    yield [(7, None, None)]
    yield [(1, "en", "a"), (1, "en", "a"), (1, "en", "b"), (2, "fr", "a")]
    yield [(k, "en", "t") for k in range(257)]


@pytest.mark.parametrize("rows", list(cases()))
def test_manifest_equals_plain_construction(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string").withColumn("root", F.lit("clash"))
    recorded, current = manifest.row_digest("doc_id", "lang", "text"), manifest.row_digest("doc_id", "lang", F.concat("text", F.lit("!")))
    out = manifest.check_rows(docs.withColumn("changed", current), recorded, current, "lang", "doc_id", ["doc_id", "root", "changed"]).collect()
    root, expected = plain_manifest(rows)
    assert sorted((r.doc_id, r.leaf, r.subroot, r.proof_sha256) for r in out) == expected
    assert {r.root for r in out} == {root}
    assert all(r.verified == (r.changed == r.leaf) == (r.folded_root == root) for r in out)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, lang string")
    assert manifest.add_proofs(docs, manifest.row_digest("doc_id"), "lang", "doc_id", ["doc_id"]).count() == 0
