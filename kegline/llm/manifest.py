"""A Merkle manifest: one root digest for a dataset, and for each row a proof that the root covers it.

Rows form one tree for each value of a grouping column, in the order of their
ids; the roots of these trees form a last tree above them. A node is the
SHA-256 of its two children's digests, or of its only child's. Proofs come from
pointer jumping: a node first knows the sibling on the way to its parent, then
joins with that ancestor's own segment, which doubles the distance each time.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kegline.llm.stored import stored

#: Levels that are hashed in one grouping; a group holds at most 2**LEVELS nodes.
LEVELS = 8
DIGEST = 32


def row_digest(*columns: str | Column) -> Column:
    """SHA-256 over the columns' texts, each after its length in bytes and a colon; a null counts as ``-``."""
    fields = []
    for column in columns:
        value = (F.col(column) if isinstance(column, str) else column).cast("string")
        fields.append(F.when(value.isNull(), F.lit("-")).otherwise(F.concat(F.octet_length(value), F.lit(":"), value)))
    return F.sha2(F.concat(*fields), 256)


def fold_proof(digest: Column, siblings: Column, turns: Column) -> Column:
    """The root that follows from a row's ``digest`` and its proof."""

    def up(state: Column, turn: Column) -> Column:
        digest, at = state["digest"], state["at"]
        sibling = F.lower(F.hex(F.substring(siblings, at, F.lit(DIGEST))))
        joined = F.when(turn == "L", F.concat(sibling, digest)).when(turn == "R", F.concat(digest, sibling)).otherwise(digest)
        return F.struct(
            F.when(turn == "", digest).otherwise(F.sha2(joined, 256)).alias("digest"),
            F.when(turn.isin("L", "R"), at + DIGEST).otherwise(at).alias("at"),
        )

    return F.aggregate(F.split(turns, ""), F.struct(digest.alias("digest"), F.lit(1).alias("at")), up, lambda s: s["digest"])


@dataclass(frozen=True)
class Forest:
    """Trees over numbered rows.

    ``rows`` have their ``tree`` and ``place`` in it, ``roots`` hold each tree's
    top digest, and ``paths`` the ``siblings`` and ``turns`` from each place to the top.
    """

    rows: DataFrame
    roots: DataFrame
    paths: DataFrame


def numbered(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``rows(group, id, digest, kept)`` with ``tree`` and ``place``, and the ``size`` of each tree.

    Rows are dealt by ranges and sorted, so that a group may span many tasks.
    A running number in each task and the counts of the tasks before give the
    exact place. Trees are numbered in the order of their groups.
    """
    ordered = rows.repartitionByRange("group", "id", "digest").sortWithinPartitions("group", "id", "digest")
    rows = stored(ordered.withColumn("at", F.monotonically_increasing_id()), "leaves")
    task = F.shiftright("at", 33)
    runs = stored(rows.groupBy("group", task.alias("task")).agg(F.min("at").alias("first"), F.count("*").alias("n")), "runs")
    trees = runs.groupBy("group").agg(F.min("first").alias("tree"), F.sum("n").alias("size"))
    earlier = runs.alias("a").join(runs.alias("b"), F.expr("a.group <=> b.group and b.task < a.task"), "left")
    before = earlier.groupBy("a.group", "a.task", "a.first").agg(F.coalesce(F.sum("b.n"), F.lit(0)).alias("before"))
    starts = before.alias("s").join(trees.alias("t"), F.expr("s.group <=> t.group")).select(
        F.col("s.group").alias("of"), "task", "tree", "size", (F.col("before") - F.col("first")).alias("shift")
    )
    starts = stored(starts, "starts")
    placed = rows.join(starts, rows["group"].eqNullSafe(starts["of"]) & (task == starts["task"]))
    return placed.select("tree", "size", (F.col("at") + F.col("shift")).alias("place"), "digest", "kept"), starts.select("tree", "size").distinct()


def hash_up(nodes: DataFrame, level: int) -> DataFrame:
    """Blocks of neighbouring ``nodes(tree, size, place, digest)`` with the digests of the next levels above them."""
    block = F.shiftright("place", LEVELS).alias("block")
    blocks = nodes.groupBy("tree", "size", block).agg(F.array_sort(F.collect_list(F.struct("place", "digest"))).alias("own"))
    blocks = blocks.select("tree", "size", "block", F.lit(level).alias("level"), F.col("own.digest").alias("up0"))
    for k in range(LEVELS):
        blocks = blocks.selectExpr("*", f"""
            if({width(k)} > 1, zip_with(
                filter(up{k}, (digest, i) -> i % 2 = 0), filter(up{k}, (digest, i) -> i % 2 = 1),
                (left, right) -> sha2(concat(left, coalesce(right, '')), 256)
            ), cast(array() as array<string>)) as up{k + 1}""")
    return stored(blocks, "nodes")


def width(k: int) -> str:
    """SQL for how many nodes a tree has ``k`` levels above one with ``size`` nodes."""
    return f"shiftright(size + {(1 << k) - 1}, {k})"


def first_steps(blocks: DataFrame) -> DataFrame:
    """For every node below a root, the step to its parent: the sibling, if any, and the side it is on."""
    steps = [
        f"""if({width(k)} > 1, transform(up{k}, (digest, i) -> named_struct(
            'level', level + {k}, 'place', shiftleft(block, {LEVELS - k}) + i, 'sibling', get(up{k}, i + 1 - 2 * (i % 2))
        )), array())"""
        for k in range(LEVELS)
    ]
    return blocks.selectExpr("tree", f"inline(flatten(array({', '.join(steps)})))").selectExpr(
        "tree", "level", "place", "coalesce(unhex(sibling), X'') as siblings",
        "case when sibling is null then '-' when place % 2 = 1 then 'L' else 'R' end as turns",
    )


def grow(rows: DataFrame) -> Forest:
    """The trees over ``rows(group, id, digest, kept)``."""
    rows, sizes = numbered(rows)
    largest = sizes.agg(F.max("size")).first()[0] or 1
    height, left = (largest - 1).bit_length(), largest
    blocks, roots, nodes = [], [], rows.select("tree", "size", "place", "digest")
    tops = ", ".join(f"if({width(k)} = 1, get(up{k}, 0), null)" for k in range(LEVELS + 1))
    while True:
        made = hash_up(nodes, LEVELS * len(blocks))
        blocks.append(made)
        roots.append(made.where(f"{width(LEVELS)} = 1").selectExpr("tree", f"coalesce({tops}) as top"))
        left = -(-left // (1 << LEVELS))
        if left == 1:
            break
        nodes = made.where(f"{width(LEVELS)} > 1").selectExpr(
            "tree", f"{width(LEVELS)} as size", "block as place", f"get(up{LEVELS}, 0) as digest"
        )
    paths = first_steps(blocks[0])
    for more in blocks[1:]:
        paths = paths.unionByName(first_steps(more))
    distance = 1
    while distance < height:
        paths = stored(double(paths, distance), "paths")
        distance *= 2
    tops = roots[0]
    for more in roots[1:]:
        tops = tops.unionByName(more)
    return Forest(rows, stored(tops, "roots"), paths.where("level = 0"))


def double(paths: DataFrame, distance: int) -> DataFrame:
    """Join each path with that of the ancestor it leads to; paths that reached their root stay.

    Only every second of the levels that still have paths is needed from here on, so
    the ancestors' side shrinks much faster than the number of rows.
    """
    lower = paths.where(F.col("level") % (2 * distance) == 0)
    upper = paths.where(F.col("level") % (2 * distance) == distance).select(
        "tree", (F.col("level") - distance).alias("level"), F.col("place").alias("ancestor"),
        F.col("siblings").alias("more"), F.col("turns").alias("further"),
    )
    joined = lower.withColumn("ancestor", F.shiftright("place", distance)).join(upper, ["tree", "level", "ancestor"], "left")
    return joined.select(
        "tree", "level", "place", F.concat("siblings", F.coalesce("more", F.lit(b""))).alias("siblings"),
        F.concat("turns", F.coalesce("further", F.lit(""))).alias("turns"),
    )


def add_proofs(docs: DataFrame, digest: Column, group: str, order: str, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of ``docs`` with each row's place in the manifest.

    Adds ``leaf`` (the row's ``digest``), ``subroot`` (the top of its group's tree), ``root``
    (the top of all), ``siblings`` (binary digests on the way up) and ``turns`` (for each level
    the sibling's side, ``L`` or ``R``, or ``-`` without one). Existing columns of these names are replaced. Rows are ordered by ``order`` and then
    by digest, so equal rows are leaves of their own next to each other. Null groups form a
    tree that comes first. An empty table gives no rows.
    """
    added = ["leaf", "subroot", "root", "siblings", "turns"]
    own = [F.col(c) for c in keep if c not in added]
    kept = F.struct(*own, F.lit(0).alias("_"))
    lower = grow(docs.select(F.col(group).alias("group"), F.col(order).alias("id"), digest.alias("digest"), kept.alias("kept")))
    upper = grow(lower.roots.select(
        F.lit(0).alias("group"), F.col("tree").alias("id"), F.col("top").alias("digest"), F.col("tree").alias("kept")
    ))
    tops = upper.rows.join(upper.paths, ["tree", "place"], "left").join(upper.roots, "tree").select(
        F.col("kept").alias("tree"), F.col("digest").alias("subroot"), F.col("top").alias("root"),
        F.col("siblings").alias("last_siblings"), F.col("turns").alias("last_turns"),
    )
    rows = lower.rows.join(lower.paths, ["tree", "place"], "left").join(stored(tops, "tops"), "tree")
    return rows.select(
        *[F.col("kept")[c].alias(c) for c in keep if c not in added], F.col("digest").alias("leaf"), "subroot", "root",
        F.concat(F.coalesce("siblings", F.lit(b"")), F.coalesce("last_siblings", F.lit(b""))).alias("siblings"),
        F.concat(F.coalesce("turns", F.lit("")), F.coalesce("last_turns", F.lit(""))).alias("turns"),
    )


def check_rows(docs: DataFrame, recorded: Column, current: Column, group: str, order: str, keep: list[str]) -> DataFrame:
    """Check each row's ``current`` digest against a manifest of the ``recorded`` ones.

    Besides the columns ``keep``, returns ``leaf``, ``subroot`` and ``root`` of the manifest,
    ``proof_sha256`` over the hexadecimal siblings from leaf to root, ``folded_root``, which
    follows from the current digest and the proof, and ``verified``: whether it is the root.
    """
    proven = add_proofs(docs.withColumn("_current", current), recorded, group, order, [*keep, "_current"])
    folded = fold_proof(F.col("_current"), F.col("siblings"), F.col("turns"))
    made = ["leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    return proven.withColumn("proof_sha256", F.sha2(F.lower(F.hex("siblings")), 256)).withColumn("folded_root", folded).withColumn(
        "verified", F.col("folded_root") == F.col("root")
    ).select(*[c for c in keep if c not in made], *made)
