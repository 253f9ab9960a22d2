"""Connected components, and linked record groups over shared vehicle and sale ids.

Components come from alternating star contractions: every node repeatedly hooks
its neighbours onto the smallest node it knows. The number of rounds grows with
the logarithm of the longest chain, not with its length. Each round is a pair
of hash aggregations and joins whose result is checkpointed to the shared
folder, so lineage stays short and a lost executor recomputes one round only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velora.functions.rules import non_blank
from velora.sources.workspace import ensure_checkpoint_dir


def _hook_larger_neighbours(edges: DataFrame) -> DataFrame:
    """Point every neighbour above a node at the smallest node of its neighbourhood."""
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _hook_smaller_neighbours(edges: DataFrame) -> DataFrame:
    """Point a node and its smaller neighbours at the smallest of them (edges run from high to low)."""
    lowest = edges.groupBy("a").agg(F.min("b").alias("m"))
    return (
        edges.join(lowest, "a")
        .where("b <> m")
        .select(F.col("b").alias("a"), F.col("m").alias("b"))
        .union(lowest.select("a", F.col("m").alias("b")))
        .distinct()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for the first two columns of ``edges``, read as undirected links.

    ``component`` is the smallest node reachable. Links with a NULL end are
    ignored; a node linked only with itself is left out, as is every node
    without a link.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    a, b = edges.columns[:2]
    links = (
        edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
        .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
        .distinct()
        .checkpoint()
    )
    state = None
    while True:
        links = _hook_smaller_neighbours(_hook_larger_neighbours(links)).checkpoint()
        found = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        state = found


def linked_record_groups(events: DataFrame) -> DataFrame:
    """Per vehicle id: the lowest vehicle id of its linked group and the group's size.

    Only sale ids used by several vehicles link anything, so only they enter
    the component search; each contributes links from its vehicles to its
    lowest vehicle.
    """
    pairs = events.where(non_blank("vin_number")).select(
        F.col("vin_number").alias("vin"), F.when(non_blank("sale_id"), F.col("sale_id")).alias("sid")
    )
    vehicles = pairs.where("sid IS NOT NULL").select("vin").distinct()
    shared = (
        pairs.where("sid IS NOT NULL")
        .groupBy("sid")
        .agg(F.min("vin").alias("low"), F.max("vin").alias("high"))
        .where("low <> high")
        .select("sid", "low")
    )
    components = connected_components(pairs.join(shared, "sid").select("vin", "low"))
    groups = vehicles.join(components.withColumnRenamed("node", "vin"), "vin", "left").select(
        "vin", F.coalesce("component", "vin").alias("label")
    )
    sizes = groups.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return groups.join(sizes, "label").select(
        F.col("vin").alias("vin_number"), F.col("label").alias("group_vin"), "group_size"
    )
