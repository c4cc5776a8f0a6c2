"""Connected components of items linked through shared attributes.

Items (games) and attributes (studio names) form a bipartite graph; two items
are connected when a chain of shared attributes links them.  Components are
found by min-label propagation: every item starts with its own id as label,
each attribute takes the smallest label among its items, each item the
smallest label among its attributes and then the label of its label (pointer
jumping, which shortens long chains), until no label changes.  Every step is
an aggregate with a map-side partial, so an attribute shared by very many
items never gathers them in one place; labels are checkpointed each round to
keep the lineage short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lootlake.session import checkpoint_dir


def connected_components(
    items: DataFrame, memberships: DataFrame, item: str, attribute: str
) -> DataFrame:
    """(item, component) with component = the smallest item id of its component.

    `items` lists every item once (column `item`); `memberships` holds
    distinct (item, attribute) pairs.  An item with no attribute is alone.
    """
    checkpoint_dir(items.sparkSession)
    edges = memberships.select(item, attribute).distinct().checkpoint()
    labels = items.select(item, F.col(item).alias("_label")).checkpoint()
    while True:
        attr_label = edges.join(labels, item).groupBy(attribute).agg(F.min("_label").alias("_label"))
        offered = edges.join(attr_label, attribute).groupBy(item).agg(F.min("_label").alias("_offer"))
        propagated = labels.join(offered, item, "left").select(
            item,
            F.least("_label", F.coalesce("_offer", F.col("_label"))).alias("_label"),
            F.col("_label").alias("_old"),
        )
        # Pointer jumping: a label is an item of the same component, so take its label too.
        hop = propagated.select(F.col(item).alias("_via"), F.col("_label").alias("_hop"))
        updated = (
            propagated.join(hop, propagated["_label"] == hop["_via"], "left")
            .select(
                item,
                F.least("_label", F.coalesce("_hop", F.col("_label"))).alias("_label"),
                "_old",
            )
            .withColumn("_changed", F.col("_label") < F.col("_old"))
            .checkpoint()
        )
        changed = updated.where(F.col("_changed")).limit(1).count()
        labels = updated.select(item, "_label")
        if changed == 0:
            break
    return labels.withColumnRenamed("_label", "component")
