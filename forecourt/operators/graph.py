"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.operators.skew import Lookup
from forecourt.workspace import spill


def _choose_representatives(edges: DataFrame, seed: int) -> Lookup:
    """Set each node's `component` for one iteration to the lowest-hash node among it and its neighbours."""
    endpoints = [
        F.struct(F.xxhash64(F.lit(seed), c).alias("draw"), F.col(c).alias("id"))
        for c in "ab"
    ]
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), F.least(*endpoints).alias("offer")
    )
    return Lookup(
        candidates.groupBy("node").agg(F.min("offer")["id"].alias("component")),
        ["node"],
    )


def _contract_edges(edges: DataFrame, representatives: Lookup) -> DataFrame:
    for endpoint in "ab":
        joined = representatives.attach(edges.withColumnRenamed(endpoint, "node"))
        edges = joined.drop("node").withColumnRenamed("component", endpoint)
    return _normalize_edges(edges)


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return ordered.filter("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated `node` in the edges (`a`, `b`) with its `component` representative.

    Each iteration merges nodes into a neighbour and shrinks the graph by a constant factor, so even
    a long chain takes O(log n) iterations. A node's neighbours are never collected in a single task.
    """
    mappings = []
    edges = spill(_normalize_edges(edges))
    while not edges.isEmpty():
        mappings.append(_choose_representatives(edges, seed=len(mappings)))
        edges = spill(_contract_edges(edges, mappings[-1]))
    if not mappings:
        return edges.toDF("node", "component")

    # Propagate labels from the most contracted graph back to the original.
    labels = mappings.pop().table
    for mapping in reversed(mappings):
        label_lookup = Lookup(labels.toDF("component", "merged_into"), ["component"])
        component = F.coalesce("merged_into", "component").alias("component")
        labels = label_lookup.attach(mapping.table, "left").select("node", component)
    return labels
