"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Every node merges into the neighbour with the smallest hash. Each iteration shrinks the graph by a
constant factor regardless of its shape, so even long chains take a logarithmic number of iterations.
"""

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taplake.operators.joins import lookup_join
from taplake.storage.workspace import materialize, pruning_steps


@pruning_steps
def connected_components(edges: DataFrame, remnant_edges: int = 100_000) -> DataFrame:
    """Return the `component` of each `node` in the undirected `edges` (`source`, `target`).

    A component is identified by one of its nodes. Nodes with only self-loops are excluded. The graph
    is contracted until at most `remnant_edges` edges remain, then a single task runs union-find on them.
    """
    edges = materialize(_simple_graph(edges))
    leader_mappings = []
    while True:
        leader_mappings.append(
            materialize(_choose_leaders(edges, seed=len(leader_mappings)))
        )
        edges = materialize(_contract(edges, leader_mappings[-1]))
        if edges.count() <= remnant_edges:
            break

    labels = edges.coalesce(1).mapInPandas(
        _union_find, edges.toDF("node", "component").schema
    )
    for leaders in reversed(leader_mappings):
        labelled = lookup_join(
            leaders,
            labels.withColumnRenamed("node", "leader"),
            ["leader"],
            ["node"],
            "left",
        )
        labels = materialize(
            labelled.select(
                "node", F.coalesce("component", "leader").alias("component")
            )
        )
    return labels


def _simple_graph(edges: DataFrame) -> DataFrame:
    endpoints = ("source", "target")
    non_loops = edges.where(F.col("source") != F.col("target"))
    return non_loops.select(
        F.least(*endpoints).alias("source"), F.greatest(*endpoints).alias("target")
    ).distinct()


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to its leader: the node with the smallest hash among itself and its neighbours."""
    hashes = (
        F.struct(
            F.xxhash64(endpoint, F.lit(seed)).alias("lot"),
            F.col(endpoint).alias("leader"),
        )
        for endpoint in ("source", "target")
    )
    candidates = edges.select(
        F.explode(F.array("source", "target")).alias("node"),
        F.least(*hashes).alias("offer"),
    )
    return candidates.groupBy("node").agg(F.min("offer")["leader"].alias("leader"))


def _contract(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    """Replace both endpoints of every edge with their leaders."""
    for endpoint, other_endpoint in (("source", "target"), ("target", "source")):
        joined = lookup_join(
            edges,
            leaders.withColumnRenamed("node", endpoint),
            [endpoint],
            [other_endpoint],
        )
        edges = joined.select(
            other_endpoint, F.col("leader").alias(endpoint)
        ).distinct()
    return _simple_graph(edges)


def _union_find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    parent = {}

    def find_root(node):
        while parent.setdefault(node, node) != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for batch in batches:
        for source, target in zip(batch["source"], batch["target"]):
            smaller, larger = sorted((find_root(source), find_root(target)))
            parent[larger] = smaller
    if parent:
        yield pd.DataFrame(
            {"node": list(parent), "component": [find_root(node) for node in parent]}
        )
