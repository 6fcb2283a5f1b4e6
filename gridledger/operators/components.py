"""Connected components, and the components of facility keys that denote one physical facility.

Components are found by alternating two star steps on the links (large star,
then small star): each hangs a node's neighbours under the least node it knows,
so chains shorten geometrically instead of by one link a round.  Both steps are
a partial aggregation and an equality join, so a node with a third of all links
never has to fit in one task.  Each round's links are written to the shared
checkpoint folder and the round before is removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridledger.session import Scratch


def _stars(links: DataFrame) -> DataFrame:
    """One large-star and one small-star step over (high, low) links."""
    both = links.union(links.select("low", "high")).toDF("node", "other")
    least = both.groupBy("node").agg(F.min("other").alias("least"))
    large = both.where("other > node").join(least, "node").select(
        F.col("other").alias("high"), F.least("node", "least").alias("low"))
    least = large.groupBy("high").agg(F.min("low").alias("least"))
    lower = large.join(least, "high").where("low != least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return lower.union(least).distinct()


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(high, low))")).first())


def linked_labels(links: DataFrame) -> DataFrame:
    """(node, label) for every node in ``links``, a table of node pairs; label is the component's least node.

    Pairs with a null or with twice the same node link nothing and are left out.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns)
    pairs = links.where(a != b).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct()
    held = Scratch(pairs, "component-links")
    before, now = None, _state(held.rows)
    while now != before:
        after = Scratch(_stars(held.rows), "component-links")
        held.drop()
        held, before, now = after, now, _state(after.rows)
    found = held.rows.select(F.col("high").alias("node"), F.col("low").alias("label"))
    return found.union(found.select("label", "label").distinct())


def component_labels(nodes: DataFrame, memberships: DataFrame) -> DataFrame:
    """(node, label): label is the least node of the node's component.

    ``nodes`` has a comparable ``node`` column; ``memberships`` has (node, hub)
    rows linking nodes that share a hub.  Nodes without hubs are their own
    component.
    """
    first = memberships.groupBy("hub").agg(F.min("node").alias("first"))
    labels = linked_labels(memberships.join(first, "hub").select("node", "first"))
    return nodes.select("node").distinct().join(labels, "node", "left").select(
        "node", F.coalesce("label", "node").alias("label"))


def facility_identity_components(consolidated: DataFrame) -> DataFrame:
    """One row per (facility_name_key, state) with its component key, state and size.

    Nodes sharing a non-empty canonical name in the same state, or a matched
    accreditation code, are linked; component_key/component_state name the
    least (facility_name_key, state) node of the component.
    """
    rows = consolidated.filter(F.col("facility_name_key").isNotNull() & (F.col("facility_name_key") != ""))
    node = F.struct(F.col("facility_name_key").alias("k"), F.col("state").alias("s"))
    nodes = rows.select(node.alias("node")).distinct()
    by_name = rows.filter(F.col("facility_name_canonical").isNotNull() & (F.col("facility_name_canonical") != ""))
    by_name = by_name.select(node.alias("node"), F.struct(
        F.lit("name").alias("kind"), F.col("state").alias("state"),
        F.col("facility_name_canonical").alias("value")).alias("hub"))
    by_station = rows.filter(F.col("matched_accreditation_code").isNotNull()).select(
        node.alias("node"), F.struct(F.lit("station").alias("kind"), F.lit(None).cast("string").alias("state"),
                                     F.col("matched_accreditation_code").cast("string").alias("value")).alias("hub"))
    labels = component_labels(nodes, by_name.unionByName(by_station))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    out = labels.join(sizes, "label")
    return out.select(
        F.col("node.k").alias("facility_name_key"), F.col("node.s").alias("state"),
        F.col("label.k").alias("component_key"), F.col("label.s").alias("component_state"),
        F.col("component_size").cast("long"))
