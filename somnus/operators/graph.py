"""Connected components of large graphs in few rounds.

Alternating star contraction: a round links every node's larger neighbours to
the smallest node it knows, then every node and its smaller neighbours to their
smallest.  Distances shrink by a constant factor each round, so a chain of
thousands of links takes about a dozen rounds, and the result is exact.  A node
with very many neighbours costs one combined minimum per task and a join that
adaptive execution can split.  Each round is checkpointed, so a lost executor
repeats one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from somnus.session import checkpoint_root


def linked_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """(node, component) for every node in ``links``; the component is its smallest node.

    Links with a null end are left out; a node linked to itself only is its own
    component.
    """
    checkpoint_root(links.sparkSession)
    ends = links.select(F.col(left).alias("u"), F.col(right).alias("v")).where("u is not null and v is not null")
    ends = ends.distinct().checkpoint()
    edges = ends.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
    before = None
    while True:
        edges = _small_star(_large_star(edges)).distinct().checkpoint()
        state = edges.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(u, v))"), F.expr("bit_xor(xxhash64(v, u, 1))")).first()
        if state == before:
            break
        before = state
    nodes = ends.select(F.explode(F.array("u", "v")).alias("node")).distinct()
    return (nodes.join(edges.withColumnRenamed("u", "node"), "node", "left")
            .select("node", F.coalesce("v", "node").alias("component")))


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    smallest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.join(smallest, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))


def _small_star(edges: DataFrame) -> DataFrame:
    smallest = edges.groupBy("u").agg(F.min("v").alias("m"))
    return (edges.join(smallest, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
            .unionByName(smallest.select("u", F.col("m").alias("v"))))


def connected_components(edges: DataFrame, node_col: str, key_col: str) -> DataFrame:
    """(node, component) for nodes joined through shared keys, as listed in ``edges``.

    Every node of a key is linked to the key's smallest node, so a key shared by
    very many nodes adds one link for each, not a pair for every two.
    """
    e = edges.select(F.col(node_col).alias("n"), F.col(key_col).alias("k")).where("n is not null").distinct()
    hubs = e.groupBy("k").agg(F.min("n").alias("hub"))
    links = e.join(hubs, "k").select("n", "hub")
    return linked_components(links, "n", "hub").select(F.col("node").alias(node_col), "component")
