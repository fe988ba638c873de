"""Find near-duplicate vectors by random-hyperplane signs and exact cosines.

Each of several tables cuts space with its own random hyperplanes; vectors on
the same sides of all of them meet and are compared exactly. A pair that meets
in several tables counts in the first of them only. The number of hyperplanes grows
with the table, so that the vectors that meet by chance stay few.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kegline.llm.blocks import Compare, compare_groups, tiled_roots
from kegline.llm.components import components
from kegline.llm.text import append_columns
from kegline.session import ensure_checkpoint_dir

TABLES = 28
#: Fewest and most hyperplanes of a table. With the most, two vectors at a cosine of 0.98 still meet in 99.9% of cases.
BITS = 14, 23


def plane_count(rows: int) -> int:
    """Hyperplanes for a table of ``rows`` vectors: about one side pattern for each, within ``BITS``."""
    return min(max(rows.bit_length(), BITS[0]), BITS[1])


def sides(vectors: np.ndarray, bits: int) -> np.ndarray:
    """For each vector and table the signs against the table's ``bits`` hyperplanes, as one number."""
    planes = np.random.default_rng(5).standard_normal((vectors.shape[1], TABLES * bits))
    signs = (vectors @ planes > 0).reshape(len(vectors), TABLES, bits)
    return (signs * (1 << np.arange(bits))).sum(axis=2)


def by_cosine(least: float):
    """Count links and give a spanning set of them for each pair of blocks."""

    def prepare(table: pa.Table) -> Compare:
        ids, table_of, copies = (table[c].to_numpy() for c in ("id", "table", "copies"))
        vectors = table["vector"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1).astype(np.float64)
        signs = table["sides"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        size = np.sqrt((vectors**2).sum(axis=1))

        def compare(_: pa.Table, a: slice, b: slice) -> pa.Table | None:
            n = np.zeros(b.stop - a.start, dtype=np.int64)

            def links(one: slice, two: slice) -> np.ndarray:
                cross = (vectors[one] @ vectors[two].T) / (size[one][:, None] * size[two][None, :]) >= least
                if one == two:
                    cross |= cross.T
                    np.fill_diagonal(cross, False)
                if cross.any():
                    first = cross.copy()
                    for earlier in range(int(table_of[a.start])):
                        first &= signs[one, earlier][:, None] != signs[two, earlier][None, :]
                    n[one.start - a.start : one.stop - a.start] += first @ copies[two]
                    if one != two:
                        n[two.start - a.start : two.stop - a.start] += copies[one] @ first
                return cross

            root, names = tiled_roots(a, b, links, every=True), ids[a.start : b.stop]
            use = np.flatnonzero((n > 0) | (root != np.arange(len(root))))
            return pa.table({"src": names[use], "dst": names[root[use]], "n": n[use]}) if len(use) else None

        return compare

    return prepare


def near_duplicate_vectors(
    rows: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label", least: float = 0.98
) -> DataFrame:
    """One row per vector: its key, ``n_links``, ``component_id`` and whether it is ``kept``.

    Vectors of one label are linked from a cosine of ``least`` on. Vectors that are null, empty, zero or hold a null, NaN or
    infinite component, and rows without label or key, have no links. Equal rows count
    as copies of each other. All usable vectors need one common length. An empty table gives an empty result.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    sound = F.col(key).isNotNull() & F.col(label).isNotNull() & finite & F.exists(vector, lambda x: x != 0)
    usable = rows.where(sound).select(F.col(key).cast("long").alias("id"), F.col(label).alias("label"), F.col(vector).alias("vector"))
    classes = usable.groupBy("label", "vector").agg(F.min("id").alias("id"), F.count("*").alias("copies"))

    bits = plane_count(rows.count())

    def place(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        vectors = batch.column("vector").flatten().to_numpy().reshape(batch.num_rows, -1)
        return {"sides": pa.array(list(sides(vectors.astype(np.float64), bits)), pa.list_(pa.int64()))}

    placed = append_columns(classes, place, "sides array<bigint>").checkpoint()
    members = placed.select("id", "label", F.posexplode("sides").alias("table", "side")).select(
        F.xxhash64("label", "table", "side").alias("group"), "id", "table", F.lit(64).alias("weight")
    )
    links = compare_groups(
        members, placed.select("id", "copies", "vector", "sides"), by_cosine(least), "src bigint, dst bigint, n bigint"
    ).checkpoint()
    labels = components(links.select("src", "dst"))
    counts = links.groupBy(F.col("src").alias("id")).agg(F.sum("n").alias("linked"))
    named = placed.select("id", "label", "vector", "copies").join(counts, "id", "left").join(
        labels.withColumnsRenamed({"node": "id", "label": "component"}), "id", "left"
    ).select(
        F.col("label").alias("_label"), F.col("vector").alias("_vector"),
        (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("component", "id").alias("component"),
    )
    own = rows.select(F.col(key).alias("id"), F.when(F.coalesce(sound, F.lit(False)), F.col(label)).alias("_label"), F.col(vector).alias("_vector"))
    found = own.join(named, ["_label", "_vector"], "left")
    return found.select(
        F.col("id").alias(key), F.coalesce("links", F.lit(0)).alias("n_links"), F.coalesce("component", "id").alias("component_id"),
        F.coalesce(F.coalesce("component", "id") == F.col("id"), F.lit(True)).alias("kept"),
    )
