"""Connected components by alternating star operations (Kiveris et al., SoCC 2014).

One step repoints every edge from its parent to that parent's smallest parent. The other
repartitions the edges by child and contracts each partition into stars rooted at their smallest
nodes. Edges are never grouped by parent, so the hub of a huge component does not cause skew.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pacewright.llm.batches import Columns, map_partitions
from pacewright.operators.frames import aggregate
from pacewright.operators.skew import Lookup
from pacewright.sources.folders import materialize

EDGE_SCHEMA = "node long, parent long"

_MAX_EDGES_IN_MEMORY = 500_000


def with_component_ids(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component_id``, the smallest ``first_id`` in each ``node``'s connected component.

    ``edges`` has two node columns. Edge direction, self-loops and duplicate edges are ignored.
    """
    nodes_with_roots = _find_roots(edges).join(nodes, ["node"], "left", by="node")
    connected_nodes = nodes_with_roots.filter("root IS NOT NULL")
    component_ids = Lookup(
        aggregate(connected_nodes, ["root"], "min(first_id) AS component_id")
    )
    labelled = component_ids.join(nodes_with_roots, ["root"], "left", by="node")
    return labelled.selectExpr(
        *nodes.columns, "coalesce(component_id, first_id) AS component_id"
    )


def contract_to_stars(edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Contract a 2 x n edge array into stars rooted at each component's smallest node."""
    nodes, endpoints = np.unique(edges.ravel(), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_child = roots != np.arange(len(nodes))
    return nodes[is_child], nodes[roots[is_child]]


def _find_roots(edges: DataFrame) -> Lookup:
    """Map each ``node`` in ``edges`` to its ``root``, the smallest node in its component."""
    edges = edges.toDF("a", "b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS parent"
    )
    while True:
        edges_by_child = edges.repartition("node").sortWithinPartitions("node")
        edges = materialize(
            map_partitions(edges_by_child, _contract_partition, EDGE_SCHEMA)
        )
        # Each parent also counts as its own parent, so the graph has converged to a forest of
        # stars exactly when no node has two distinct parents.
        endpoints = edges.selectExpr("explode(array(node, parent)) AS node", "parent")
        parents = Lookup(
            aggregate(
                endpoints,
                ["node"],
                "min(parent) AS root",
                "min(parent) < max(parent) AS torn",
            ),
            "count_if(torn) AS n_torn",
        )
        if not parents.measured["n_torn"]:
            return parents.narrowed("node", "root")
        edges_with_roots = parents.narrowed("node AS parent", "root").join(
            edges, ["parent"], by="node"
        )
        edges = edges_with_roots.selectExpr("node", "root AS parent")


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    edge_buffer = np.empty((2, 0), np.int64)
    for batch in batches:
        if edge_buffer.shape[1] >= _MAX_EDGES_IN_MEMORY:
            yield contract_to_stars(edge_buffer)
            # Retain the last edge so a child's parents are merged even if its edges span a flush.
            edge_buffer = edge_buffer[:, -1:]
        edge_buffer = np.hstack(
            [edge_buffer, [batch["node"].to_numpy(), batch["parent"].to_numpy()]]
        )
    yield contract_to_stars(edge_buffer)
