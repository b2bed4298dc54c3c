"""Compute connected components and use them to group relisted products."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    least,
    struct,
    when,
)

from linkhealth.operators.skew import skew_join
from linkhealth.sources.scratch import iterate


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `node, root, size` for each node in the `a, b` edges; the root is the smallest node.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components
    in MapReduce and Beyond" (2014). The number of iterations is logarithmic in the component size,
    the number of edges never grows, and no task holds all neighbours of a node. Nodes may be of
    any sortable type. Self-loops and edges with a null endpoint are ignored.
    """
    edges = (
        edges.filter(col("a") != col("b"))
        .select(greatest("a", "b").alias("node"), least("a", "b").alias("parent"))
        .distinct()
    )
    edges = iterate(
        edges,
        step=lambda df: _small_star(_large_star(df)),
        is_final=lambda df: df.filter("moved").isEmpty(),
    )

    members = edges.select("node", col("parent").alias("root"))
    sizes = members.groupBy("root").agg((count("*") + 1).alias("size"))
    roots = sizes.withColumn("node", col("root"))
    return (
        skew_join(members, sizes, "root")
        .unionByName(roots)
        .select("node", "root", "size")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Reparent each node to the smallest neighbour of its parent."""
    grandparents = edges.groupBy("node").agg(F.min("parent").alias("grandparent"))
    joined = skew_join(
        edges, grandparents.withColumnRenamed("node", "parent"), "parent", "left"
    )
    return _deduplicate_edges(
        joined.select(
            "node",
            coalesce("grandparent", "parent").alias("parent"),
            col("grandparent").isNotNull().alias("moved"),
        )
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep only each node's smallest parent, and attach its other parents to that parent."""
    min_parents = edges.groupBy("node").agg(F.min("parent").alias("smallest"))
    is_other_parent = col("parent") != col("smallest")
    return _deduplicate_edges(
        skew_join(edges, min_parents, "node").select(
            when(is_other_parent, col("parent")).otherwise(col("node")).alias("node"),
            col("smallest").alias("parent"),
            (is_other_parent | col("moved")).alias("moved"),
        )
    )


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node", "parent").agg(bool_or("moved").alias("moved"))


def find_relisted_groups(observations: DataFrame) -> DataFrame:
    """Return `domain, productid, group_id, group_size` for products connected by shared handles.

    Each product gets an edge to the smallest product number that ever had the handle. This gives
    the same components as connecting every pair, with only one edge per product and handle.
    """
    handle_key = ["domain", "producthandle"]
    product_handles = (
        observations.select(*handle_key, "productid")
        .dropna()
        .filter(col("producthandle") != "")
        .distinct()
    )
    shared_handles = (
        product_handles.groupBy(*handle_key)
        .agg(F.min("productid").alias("first_owner"), count("*").alias("n_owners"))
        .filter(col("n_owners") > 1)
    )
    edges = skew_join(product_handles, shared_handles, handle_key).select(
        struct("domain", "productid").alias("a"),
        struct("domain", col("first_owner").alias("productid")).alias("b"),
    )
    return connected_components(edges).select(
        "node.domain",
        "node.productid",
        col("root.productid").alias("group_id"),
        col("size").alias("group_size"),
    )
