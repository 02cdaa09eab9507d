"""Near-duplicate embedding clustering: find candidates with a spill forest, verify them and build connected components.

Matching pairs (links) are counted inside tasks and never emitted as rows. Each tile outputs a link count per vector
and one edge connecting it to its component. A pair that shares several leaves is counted only in the first.

Duplicates are cheap to process. Identical vectors collapse into one weighted point. In an oversized leaf, points
within half the threshold angle of a pivot form a clique: the triangle inequality guarantees that they all match, so
their links are counted without pairwise comparison.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from math import acos, ceil, cos

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.spill_forest import SpillForest, unit_vectors
from reelrank.llm.tiles import plan_bucket_splits, replicate_to_tiles, tile_sides
from reelrank.llm.unions import components, find_roots
from reelrank.llm.workers import Columns, make_batched_udf, scan_groups
from reelrank.operators.relational import union_by_name
from reelrank.plans.joins import lookup_join
from reelrank.plans.lineage import materialize, snapshot, tidy

# Approximate number of copies of each vector shuffled per pass. Leaves are compared in passes to bound disk usage.
COPIES_PER_PASS = 3

# Prevents floating-point error from admitting a point just outside a clique.
CLIQUE_MARGIN = 1e-9

IS_COMPARABLE = """exists(embedding, value -> value != 0)
    AND forall(embedding, value -> value IS NOT NULL AND abs(value) < double('Infinity'))"""


@tidy
def similar_vector_groups(
    vectors: DataFrame,
    min_cosine: float = 0.9,
    recall: float = 0.99,
    leaf_size: int = 512,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` (the component's smallest id) and a ``kept`` flag for each row.

    Two rows are linked if the cosine similarity of their ``embedding`` values is at least ``min_cosine`` in double
    precision. A pair exactly at the threshold is found with probability ``recall``, and more similar pairs with higher
    probability. Pairs below the threshold are never linked.

    Vectors of different dimensions are never linked, nor are null vectors, zero vectors or vectors with a null or
    non-finite element. Each row counts regardless of its id, so duplicate rows are linked to each other. A row with a
    null id is kept only if all ids in its component are null. Other columns are ignored. Empty input gives empty
    output.
    """
    if not (0 < min_cosine <= 1 and 0 < recall < 1):
        raise ValueError("min_cosine must lie in (0, 1] and recall in (0, 1)")
    hashes = "struct(xxhash64(embedding) AS low, xxhash64(1, embedding) AS high)"
    rows = vectors.selectExpr(
        "vec_id", "embedding", f"if({IS_COMPARABLE}, {hashes}, NULL) AS fingerprint"
    )
    forest = SpillForest.sized_for(vectors.count(), min_cosine, recall, leaf_size)
    leaves_udf = make_batched_udf(
        vectors.sparkSession, partial(_assign_leaves, forest=forest), "ARRAY<BIGINT>"
    )
    distinct = (
        rows.filter("fingerprint IS NOT NULL")
        .groupBy("fingerprint")
        .agg(
            F.expr("first(embedding) AS embedding"),
            F.expr("count(*) AS copies"),
            F.expr("min(vec_id) AS first_id"),
        )
    )
    # The generated ids are non-deterministic, so materialize them before any downstream use.
    indexed = distinct.withColumns(
        {"id": F.monotonically_increasing_id(), "leaves": leaves_udf("embedding")}
    )
    indexed = snapshot(indexed, leaves=F.expr("coalesce(avg(size(leaves)), 1)"))

    block_rows = 2 * leaf_size
    cliques = _find_cliques(indexed.rows, min_cosine, block_rows)
    points = lookup_join(indexed.rows, cliques, "id", "left").withColumn(
        "label", F.coalesce("label", "id")
    )
    tile_links = _compare_in_tiles(
        points,
        min_cosine,
        block_rows,
        passes=ceil(indexed.metrics["leaves"] / COPIES_PER_PASS),
    )
    edges = (
        tile_links.select("id", "root")
        .union(cliques)
        .toDF("src", "dst")
        .filter("src != dst")
        .distinct()
    )
    summary = _summarise_components(points, tile_links, components(materialize(edges)))
    return lookup_join(
        rows.drop("embedding"), summary, "fingerprint", "left"
    ).selectExpr(
        "vec_id",
        "zeroifnull(n_links) AS n_links",
        "coalesce(component_id, vec_id) AS component_id",
        "vec_id <=> coalesce(component_id, vec_id) AS kept",
    )


def _assign_leaves(vectors: list[list[float]], forest: SpillForest) -> list[np.ndarray]:
    rows_by_dim, leaves = defaultdict(list), {}
    for row, vector in enumerate(vectors):
        rows_by_dim[len(vector)].append(row)
    for rows in rows_by_dim.values():
        leaves.update(
            zip(
                rows,
                forest.leaves(unit_vectors([vectors[row] for row in rows])),
                strict=True,
            )
        )
    return [leaves[row] for row in range(len(vectors))]


def _find_cliques(points: DataFrame, min_cosine: float, block_rows: int) -> DataFrame:
    """Return the ``id`` of each point near an oversized leaf's pivot, with the smallest such pivot id as ``label``."""
    members = points.selectExpr("explode(leaves) AS bucket", "id", "embedding")
    leaves = members.groupBy("bucket").agg(
        F.expr("count(*) AS size"), F.expr("min(id) AS label")
    )
    centres = points.selectExpr("id AS label", "embedding AS centre")
    pivots = materialize(
        lookup_join(leaves.filter(F.col("size") > block_rows), centres, "label")
    )

    def compute_cosines(pairs: list[list[list[float]]]) -> list[float]:
        return [np.dot(*unit_vectors(pair)) for pair in pairs]

    cosine = make_batched_udf(points.sparkSession, compute_cosines, "DOUBLE")(
        F.array("embedding", "centre")
    )
    clique_members = lookup_join(members, pivots, "bucket").filter(
        cosine >= cos(acos(min_cosine) / 2) + CLIQUE_MARGIN
    )
    return materialize(clique_members.groupBy("id").agg(F.min("label").alias("label")))


def _compare_in_tiles(
    points: DataFrame, min_cosine: float, block_rows: int, passes: int
) -> DataFrame:
    """Return the count of ``links`` and the tile-local ``root`` for each ``id`` linked outside its clique in a tile."""
    members = points.selectExpr("posexplode(leaves) AS (turn, bucket)", "*").selectExpr(
        "bucket",
        "id",
        "label",
        "copies",
        "embedding",
        "slice(leaves, 1, turn) AS earlier_leaves",
    )
    split_plan = plan_bucket_splits(members, block_rows)
    find_links = partial(_links_in_tiles, min_cosine=min_cosine)
    schema = "id BIGINT, links BIGINT, root BIGINT"
    shards = (
        members.filter(f"pmod(hash(bucket), {passes}) = {pass_index}")
        for pass_index in range(passes)
    )
    return union_by_name(
        [
            materialize(
                scan_groups(
                    replicate_to_tiles(shard, split_plan),
                    "tile",
                    "side",
                    find_links,
                    schema,
                )
            )
            for shard in shards
        ]
    )


def _links_in_tiles(
    batch: pa.RecordBatch, tiles: list[slice], min_cosine: float
) -> Iterator[Columns]:
    ids, labels, copies = (batch[name].to_numpy() for name in ("id", "label", "copies"))

    def get_unit_vectors(side: slice) -> np.ndarray:
        return unit_vectors(
            batch["embedding"][side]
            .flatten()
            .to_numpy()
            .reshape(side.stop - side.start, -1)
        )

    for left, right in tile_sides(batch, tiles):
        edges = np.argwhere(
            get_unit_vectors(left) @ get_unit_vectors(right).T >= min_cosine
        ).T + [[left.start], [right.start]]
        edges = edges[:, (edges[0] < edges[1]) & (labels[edges[0]] != labels[edges[1]])]
        rows, edges = np.unique(edges, return_inverse=True)
        earlier_leaves = list(map(set, batch["earlier_leaves"].take(rows).to_pylist()))
        edges = edges[
            :,
            np.fromiter(
                (
                    earlier_leaves[a].isdisjoint(earlier_leaves[b])
                    for a, b in zip(*edges, strict=True)
                ),
                bool,
            ),
        ]
        link_counts = np.bincount(
            edges.ravel(), copies[rows][edges[::-1].ravel()], len(rows)
        ).astype(np.int64)
        has_links = link_counts > 0
        yield ids[rows][has_links], link_counts[has_links], ids[rows][
            find_roots(len(rows), edges)
        ][has_links]


def _summarise_components(
    points: DataFrame, tile_links: DataFrame, roots: DataFrame
) -> DataFrame:
    """Return ``n_links`` and ``component_id`` for each ``fingerprint``."""
    with_links = points.join(
        tile_links.groupBy("id").agg(F.sum("links").alias("links")), "id", "left"
    )
    with_roots = with_links.join(roots.toDF("id", "root"), "id", "left").selectExpr(
        "fingerprint",
        "first_id",
        "copies",
        "label",
        "zeroifnull(links) AS links",
        "coalesce(root, id) AS root",
    )
    with_roots = materialize(with_roots)
    clique_sizes = with_roots.groupBy("label").agg(F.sum("copies").alias("clique_size"))
    component_ids = with_roots.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    summary = lookup_join(
        lookup_join(with_roots, clique_sizes, "label"), component_ids, "root"
    )
    return summary.selectExpr(
        "fingerprint", "links + clique_size - 1 AS n_links", "component_id"
    )
