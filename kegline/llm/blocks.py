"""Compare the members of groups with each other, in blocks of bounded size.

A group larger than a block is cut into blocks, and each pair of blocks becomes
a piece of work of its own. So no task ever holds a whole large group, and no
pair of rows is written out unless the comparison reports it. Within a task,
blocks meet in tiles of a few hundred rows, so matrices over pairs of rows stay
small however large the group is.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kegline.llm.components import roots
from kegline.session import ship_package

ROWS = 128
TILE = 256
BLOCKS = 32
WEIGHT = 4_000_000
SPREAD = 8

#: Gets a sorted table and the rows of both sides; a block met with itself has equal sides.
Compare = Callable[[pa.Table, slice, slice], pa.Table | None]


def compare_groups(members: DataFrame, payload: DataFrame, prepare: Callable[[pa.Table], Compare], schema: str) -> DataFrame:
    """Run a comparison over all pairs within each group.

    ``members`` has ``group``, ``id`` and ``weight`` (memory units of the payload);
    ``payload`` has ``id`` and whatever is compared. ``prepare`` unpacks a table of
    joined rows once and returns the comparison of two row ranges of it. Blocks
    have about ``ROWS`` rows; above ``BLOCKS`` blocks they grow until ``WEIGHT``
    bounds them.
    """
    ship_package(members.sparkSession)
    sizes = members.groupBy("group").agg(F.count("*").alias("n"), F.sum("weight").alias("w")).where("n > 1")
    blocks = F.greatest(F.least(F.ceil(F.col("n") / ROWS), F.lit(BLOCKS)), F.ceil(F.col("w") / WEIGHT)).cast("int")
    # A very large group meets its size in several places, not in one.
    sizes = sizes.select("group", blocks.alias("blocks"), F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("part"))
    part = F.pmod(F.xxhash64("id"), F.lit(SPREAD)).cast("int")
    own = F.pmod(F.xxhash64("id", F.lit(1)), F.col("blocks")).cast("int")
    placed = members.drop("weight").withColumn("part", part).join(sizes, ["group", "part"]).drop("part")
    spread = placed.join(payload, "id").withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    work = spread.withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other")).drop("blocks", "other")
    keys = ["group", "low", "high"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in complete(batches, keys):
            compare = prepare(table)
            marks = [table[k].to_numpy() for k in [*keys, "own"]]
            starts = np.flatnonzero(np.any([m[1:] != m[:-1] for m in marks[:3]], axis=0)) + 1
            made = []
            for begin, end in zip([0, *starts.tolist()], [*starts.tolist(), table.num_rows], strict=True):
                middle = begin + int(np.searchsorted(marks[3][begin:end], marks[1][begin], side="right"))
                if marks[1][begin] == marks[2][begin]:
                    found = compare(table, slice(begin, end), slice(begin, end)) if end - begin > 1 else None
                else:
                    found = compare(table, slice(begin, middle), slice(middle, end)) if begin < middle < end else None
                if found is not None and found.num_rows:
                    made.append(found)
            if made:
                yield from pa.concat_tables(made).combine_chunks().to_batches()

    return work.repartition(*keys).sortWithinPartitions(*keys, "own", "id").mapInArrow(run, schema)


def complete(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Tables that end where a key ends, from sorted batches."""
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(k).to_numpy() for k in keys]
        last = [c[-1] for c in columns]
        same = np.all([c == value for c, value in zip(columns, last, strict=True)], axis=0)
        cut = batch.num_rows - int(same.sum())
        if rest and (cut or any(rest[-1].column(k)[-1].as_py() != value for k, value in zip(keys, last, strict=True))):
            yield pa.Table.from_batches([*rest, batch.slice(0, cut)]).combine_chunks()
            rest = []
        elif cut:
            yield pa.Table.from_batches([batch.slice(0, cut)])
        rest.append(batch.slice(cut))
    if rest:
        yield pa.Table.from_batches(rest).combine_chunks()


def tiled_roots(a: slice, b: slice, links: Callable[[slice, slice], np.ndarray], every: bool = False) -> np.ndarray:
    """For each row from the start of ``a`` to the end of ``b``, the first row of its component, counted from that start.

    ``links`` tells which rows of one tile are linked with which of another. Tiles
    that already lie in one component are passed over, unless ``every`` pair is wanted.
    """
    label = np.arange(b.stop - a.start)
    for i in range(a.start, a.stop, TILE):
        for j in range(i if a == b else b.start, b.stop, TILE):
            one, two = slice(i, min(i + TILE, a.stop)), slice(j, min(j + TILE, b.stop))
            left, right = (label[t.start - a.start : t.stop - a.start] for t in (one, two))
            if not every and (left == left[0]).all() and (right == left[0]).all():
                continue
            x, y = np.nonzero(links(one, two))
            if len(x):
                names, at = np.unique(np.concatenate([left, right]), return_inverse=True)
                linked = np.zeros((len(names), len(names)), dtype=bool)
                linked[at[x], at[len(left) + y]] = True
                moved = np.arange(len(label))
                moved[names] = names[roots(linked | linked.T)]
                label = moved[label]
    return label
