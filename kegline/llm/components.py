"""Connected components of an undirected graph held as a table of edges."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kegline.session import ensure_checkpoint_dir


def components(edges: DataFrame) -> DataFrame:
    """``(node, label)`` for every node of ``edges(src, dst)``; the label is the component's smallest node.

    Each round moves the edges to the labels of their ends and drops those
    that became loops, offers every node its smallest neighbour, and then takes
    the label of the label, so that long chains shrink quickly. Rounds are checkpointed in the shared
    folder, which keeps the lineage short and survives lost executors.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    open_ = edges.where("src <> dst").select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")).distinct().checkpoint()
    labels = open_.select(F.explode(F.array("src", "dst")).alias("node")).distinct().select("node", F.col("node").alias("label")).checkpoint()
    while True:
        offers = open_.groupBy(F.col("dst").alias("to")).agg(F.min("src").alias("offer"))
        hooked = labels.join(offers, labels["node"] == offers["to"], "left").select(
            "node", F.least("label", "offer").alias("label")
        ).checkpoint()
        above = hooked.select(F.col("node").alias("via"), F.col("label").alias("root"))
        labels = hooked.join(above, hooked["label"] == above["via"]).select(
            "node", F.col("root").alias("label"), (F.col("root") < F.col("label")).alias("moved")
        ).checkpoint()
        first = labels.select(F.col("node").alias("src"), F.col("label").alias("a"))
        second = labels.select(F.col("node").alias("dst"), F.col("label").alias("b"))
        open_ = open_.join(first, "src").join(second, "dst").where("a <> b").select(
            F.least("a", "b").alias("src"), F.greatest("a", "b").alias("dst")
        ).distinct().checkpoint()
        if open_.isEmpty() and labels.where("moved").isEmpty():
            return labels.select("node", "label")
        labels = labels.select("node", "label")


def roots(linked: np.ndarray) -> np.ndarray:
    """For a small symmetric link matrix, the first row of each row's component."""
    n = len(linked)
    label = np.arange(n)
    while True:
        offer = np.where(linked, label[None, :], n).min(axis=1, initial=n)
        better = np.minimum(label, offer)
        better = better[better]
        if (better == label).all():
            return label
        label = better
