"""Operator portfolios: listings grouped by shared hosts and shared owners."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgewatch.operators.joins import hot_keys, salted_join
from lodgewatch.sources.versions import cut_lineage, stored


def host_portfolios(listings: DataFrame) -> DataFrame:
    """Per host: listings, listings with a known address and listings with a permit."""
    return (
        listings.filter(F.col("host_id").isNotNull())
        .groupBy("host_id")
        .agg(
            F.count(F.lit(1)).alias("listings"),
            F.count(F.when(F.col("street_number").isNotNull(), F.lit(1))).alias("with_address"),
            F.count(F.when(F.col("approved"), F.lit(1))).alias("approved"),
        )
    )


def owner_portfolios(owned_listings: DataFrame, cleaned_parcels: DataFrame) -> DataFrame:
    """Per cleaned owner name: listings at its parcels and whole parcels it holds."""
    listings = (
        owned_listings.filter(F.col("owner_name").isNotNull())
        .groupBy("owner_name")
        .agg(F.count(F.lit(1)).alias("listings"))
    )
    parcels = (
        cleaned_parcels.filter(F.col("owner_name").isNotNull())
        .groupBy("owner_name")
        .agg(F.count(F.lit(1)).alias("parcels"))
    )
    return listings.join(parcels, "owner_name", "full_outer").select(
        "owner_name",
        F.coalesce("listings", F.lit(0)).cast("long").alias("listings"),
        F.coalesce("parcels", F.lit(0)).cast("long").alias("parcels"),
    )


def connected_components(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connected components of an undirected graph: (node, label) per node,
    the label being the smallest node of its component.

    ``edges`` holds (a, b) pairs, ``nodes`` every node (a column ``node``),
    isolated ones included. Each round gives every node the least label of
    itself and its neighbours, then a pointer-jumping step (a node takes its
    label's label) halves long chains. Rounds repeat until no label changes;
    each round's labels are stored in the shared folder, so the plan stays short
    and a lost executor costs one round. They are written and read, as a checkpoint
    keeps the size estimated for its joins, the product of both sides: over many
    rounds that number alone would fill the driver's memory. Labels never grow, so
    the loop ends. High-degree nodes are split over as many tasks as they need.
    """
    both = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    both = cut_lineage(both.filter(F.col("a") != F.col("b")).distinct())
    degree = both.groupBy("b").agg(F.count(F.lit(1)).alias("_n"))
    hot = cut_lineage(hot_keys(degree, ["b"], "_n"))
    labels = cut_lineage(nodes.select("node").distinct().withColumn("label", F.col("node")))
    while True:
        neighbour_labels = salted_join(
            both, labels.select(F.col("node").alias("b"), "label"), ["b"], "inner", hot=hot
        ).groupBy("a").agg(F.min("label").alias("_nl"))
        stepped = cut_lineage(
            labels.join(neighbour_labels.withColumnRenamed("a", "node"), "node", "left").select(
                "node",
                F.col("label").alias("_old"),
                F.least("label", F.coalesce("_nl", "label")).alias("label"),
            )
        )
        via = stepped.select(F.col("node").alias("_via"), F.col("label").alias("_via_label"))
        jumped = stepped.withColumnRenamed("label", "_via").join(via, "_via", "left").select(
            "node", "_old", F.least("_via", F.coalesce("_via_label", "_via")).alias("label")
        )
        jumped = stored(jumped, "component-labels")
        labels = jumped.select("node", "label")
        if jumped.filter(F.col("label") != F.col("_old")).limit(1).count() == 0:
            return labels


def portfolio_components(listings: DataFrame) -> DataFrame:
    """Group listings into portfolios linked through shared hosts or owners.

    ``listings`` holds one row per id with ``host_id`` and ``owner_name``.
    Each id gets its component (the smallest id in it, compared as text), the
    component's size and its distinct hosts and owners. Unlinked listings
    form components of size one.

    A listing has at most one host and one owner, so components are found on
    the much smaller graph of those link keys, a listing holding both joining
    its host to its owner; each key component then takes the smallest id of
    its listings.
    """
    keyed = listings.select(
        "id",
        "host_id",
        "owner_name",
        F.when(F.col("host_id").isNotNull(), F.concat(F.lit("h:"), "host_id")).alias("_hk"),
        F.when(F.col("owner_name").isNotNull(), F.concat(F.lit("o:"), "owner_name")).alias("_ok"),
    )
    members = cut_lineage(
        keyed.filter(F.col("_hk").isNotNull())
        .select("id", F.col("_hk").alias("key"))
        .unionByName(keyed.filter(F.col("_ok").isNotNull()).select("id", F.col("_ok").alias("key")))
    )
    key_edges = keyed.filter(F.col("_hk").isNotNull() & F.col("_ok").isNotNull()).select(
        F.col("_hk").alias("a"), F.col("_ok").alias("b")
    )
    labels = connected_components(key_edges, members.select(F.col("key").alias("node"))).select(
        F.col("node").alias("key"), "label"
    )
    key_sizes = members.groupBy("key").agg(F.count(F.lit(1)).alias("_n"))
    labelled = salted_join(members, labels, ["key"], "inner", hot=hot_keys(key_sizes, ["key"], "_n"))
    smallest = labelled.groupBy("label").agg(F.min("id").alias("component"), F.count(F.lit(1)).alias("_n"))
    per_id = (
        salted_join(labelled.select("id", "label"), smallest, ["label"], hot=hot_keys(smallest, ["label"], "_n"))
        .groupBy("id")
        .agg(F.min("component").alias("component"))
    )
    assigned = listings.select("id", "host_id", "owner_name").join(per_id, "id", "left").withColumn(
        "component", F.coalesce("component", "id")
    )
    stats = assigned.groupBy("component").agg(
        F.count(F.lit(1)).alias("size"),
        F.count_distinct("host_id").alias("hosts"),
        F.count_distinct("owner_name").alias("owners"),
    )
    hot = hot_keys(stats, ["component"], "size")
    return salted_join(assigned.select("id", "component"), stats, ["component"], hot=hot).select(
        "id", "component", "size", "hosts", "owners"
    )
