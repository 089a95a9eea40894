"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014)."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabstand.llm.batches import Columns, map_chunks, columns_to_numpy
from cabstand.llm.scratch import Materializer
from cabstand.llm.skew import with_group_aggregates

# Maximum number of edges that a task contracts at a time.
BLOCK_LINKS = 500_000


def connected_components(links: DataFrame, store: Materializer) -> DataFrame:
    """Reduce (``node``, ``other``) edges to one edge from each node to the minimum node of its component.

    The minimum node itself has no row. Edges produced together tend to share a component, so they are first
    contracted locally within each block. Star steps then merge components that span blocks. No step increases the
    edge count, and the number of steps is logarithmic in the component size.
    """
    links = store(links.select("node", "other").filter("node != other"))
    blocks = links.coalesce(links.count() // BLOCK_LINKS + 1)
    links = store(
        map_chunks(
            blocks,
            _contract_local_components,
            "node long, other long",
            16 * BLOCK_LINKS,
        )
    )
    while not _is_star_forest(links):
        links = store(_small_star_step(_large_star_step(links)))
    return links


def with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    """Set the ``component`` column by joining on ``node``. An isolated node is its own component."""
    return (
        rows.join(components, "node", "left")
        .withColumn("component", F.coalesce("other", "node"))
        .drop("other")
    )


def _contract_local_components(block: pa.RecordBatch) -> Columns:
    nodes, endpoints = np.unique(
        columns_to_numpy(block, "node", "other"), return_inverse=True
    )
    parents = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while ((grandparents := parents[parents]) != parents).any():
            parents = grandparents
        endpoints = parents[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_non_root = nodes[parents] != nodes
    return {"node": nodes[is_non_root], "other": nodes[parents[is_non_root]]}


def _symmetrize_edges(links: DataFrame) -> DataFrame:
    return links.union(links.select("other", "node"))


def _is_star_forest(links: DataFrame) -> bool:
    node_stats = (
        _symmetrize_edges(links)
        .groupBy("node")
        .agg(F.min("other").alias("least"), F.count("*").alias("degree"))
    )
    return node_stats.filter("least < node and degree > 1").count() == 0


def _large_star_step(links: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    edges = with_group_aggregates(
        _symmetrize_edges(links), ["node"], F.col("other"), {"least": F.min("other")}
    )
    return edges.filter("other > node").select(
        F.col("other").alias("node"), F.least("least", "node").alias("other")
    )


def _small_star_step(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    edges = with_group_aggregates(
        links, ["node"], F.col("other"), {"least": F.min("other")}
    )
    source = F.when(F.col("other") == F.col("least"), F.col("node")).otherwise(
        F.col("other")
    )
    return edges.select(source.alias("node"), F.col("least").alias("other")).distinct()
