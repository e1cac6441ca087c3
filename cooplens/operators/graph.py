"""Groups of rows that are linked with each other, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cooplens.session import ensure_checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` for every node of ``links`` (``a``, ``b``, of any ordered type).

    The component is the smallest node that can be reached.  In each pass a
    node takes the smallest label among its neighbours and then the label
    of that label, so labels travel in doubling steps; the passes end when
    none changes.  Every pass is saved to the shared checkpoint folder, and
    only the number of changes comes back to the driver.
    """
    ensure_checkpoint_dir(links.sparkSession)
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    both = both.where("a IS NOT NULL AND b IS NOT NULL").distinct().checkpoint()
    labels = (both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("near"))
              .select("node", F.least("node", "near").alias("component")).checkpoint())
    changed = True
    while changed:
        heard = (both.join(labels, both["a"] == labels["node"])
                 .groupBy(F.col("b").alias("to")).agg(F.min("component").alias("heard")))
        lower = (labels.join(heard, labels["node"] == heard["to"])
                 .select("node", F.col("component").alias("was"), F.least("component", "heard").alias("now")))
        root = labels.select(F.col("node").alias("root"), F.col("component").alias("beyond"))
        moved = (lower.join(root, F.col("now") == F.col("root"))
                 .select("node", "was", F.least("now", "beyond").alias("component")).checkpoint())
        changed = not moved.where("component < was").isEmpty()
        labels = moved.select("node", "component")
    return labels
