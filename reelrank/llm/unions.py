"""Connected components of a similarity graph, using per-partition union-find and iterative graph contraction."""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.arrays import mix_bits
from reelrank.llm.workers import prepare_workers
from reelrank.operators.graph.labels import with_endpoint_labels, relabel
from reelrank.operators.graph.structure import with_reverse_links, undirected_pairs
from reelrank.plans.lineage import materialize, snapshot, tidy
from reelrank.plans.settings import choose_partition_count

LINKS_PER_SMALL_TASK = 20_000
LINKS_PER_LARGE_TASK = 1_000_000


@tidy
def components(
    links: DataFrame, links_per_task: int = LINKS_PER_LARGE_TASK
) -> DataFrame:
    """Return each vertex ``id`` in the materialized ``links`` (``src``, ``dst``) with its component ``label``.

    The label is the id of a vertex in the component. Each task runs union-find on its partition, and the links
    between the merged groups form a much smaller graph for the next iteration. Links are range-partitioned by
    (``src``, ``dst``), so high-degree vertices do not cause skew.
    """
    prepare_workers(links.sparkSession)
    label_maps, link_count = [], links.count()
    while link_count:
        num_partitions = choose_partition_count(
            links.sparkSession, 2 * link_count, LINKS_PER_SMALL_TASK, links_per_task
        )
        partitioned = with_reverse_links(links).repartitionByRange(
            num_partitions, "src", "dst"
        )
        local_labels = partitioned.mapInArrow(
            partial(_label_local_components, seed=len(label_maps)),
            "id BIGINT, label BIGINT, lot BIGINT",
        )
        label_maps.append(
            materialize(
                local_labels.groupBy("id")
                .agg(F.min_by("label", "lot").alias("label"))
                .coalesce(num_partitions)
            )
        )
        cross_links = (
            with_endpoint_labels(links, label_maps[-1])
            .selectExpr("src_label AS src", "dst_label AS dst")
            .filter("src != dst")
        )
        contracted = snapshot(undirected_pairs(cross_links).coalesce(num_partitions))
        links = contracted.rows
        link_count = contracted.count
    empty_labels = links.toDF("id", "label")
    return reduce(
        lambda acc, label_map: materialize(relabel(label_map, acc)),
        reversed(label_maps or [empty_labels]),
    )


def find_roots(num_vertices: int, edges: np.ndarray) -> np.ndarray:
    """Return the smallest vertex index in each vertex's component. ``edges`` has shape (2, number of edges)."""
    parents = np.arange(num_vertices)
    while edges.size:
        np.minimum.at(parents, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        edges = parents[edges]
        edges = edges[:, edges[0] != edges[1]]
    return parents


def _label_local_components(
    batches: Iterator[pa.RecordBatch], seed: int
) -> Iterator[pa.RecordBatch]:
    """Label each local component by its vertex with the lowest seeded hash, so every iteration shrinks the graph."""
    edge_chunks = [
        np.stack([batch["src"].to_numpy(), batch["dst"].to_numpy()])
        for batch in batches
    ]
    if edge_chunks:
        edges = np.hstack(edge_chunks)
        hashes = mix_bits(edges.view(np.uint64) + np.uint64(seed)).view(np.int64)
        priorities, first_indices, vertex_indices = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        ids = edges.ravel()[first_indices]
        yield pa.record_batch(
            {
                "id": ids,
                "label": ids[find_roots(len(ids), vertex_indices.reshape(edges.shape))],
                "lot": priorities,
            }
        )
