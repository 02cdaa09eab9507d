"""Near-duplicate clustering: generate candidates with MinHash LSH, filter with odd sketches, verify on shingle sets.

Documents with identical shingle sets are first collapsed into one vertex. A large group of near duplicates has far
more similar pairs than are needed to connect it, so edges are then found in two passes:

1. Select each vertex's top few candidates by sketch distance. Verifying these pairs finds nearly all groups.
2. Compare each vertex that still has a candidate in a larger group against that group's members, in tiles that carry
   the full shingle sets. This covers every candidate while emitting rows only for verified edges.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.llm.arrays import segment_sums
from reelrank.llm.corpus import DOCUMENT_KEY, join_document_results, select_keyed_texts
from reelrank.llm.minhash import SIGNATURE_TYPE, MinHashScheme
from reelrank.llm.tiles import (
    plan_bucket_splits,
    assign_blocks,
    replicate_to_tiles,
    tile_sides,
)
from reelrank.llm.unions import components
from reelrank.llm.workers import Columns, make_batched_udf, scan_groups
from reelrank.operators.graph.labels import relabel
from reelrank.operators.graph.structure import undirected_pairs
from reelrank.operators.relational import union_by_name
from reelrank.plans.joins import lookup_join
from reelrank.plans.lineage import materialize, tidy

BLOCK_ROWS = 256
CANDIDATES_PER_VERTEX = 2

# When sizing blocks for tiles that carry full shingle sets, this many shingles count as one row.
SHINGLES_PER_ROW = 2048


@tidy
def near_duplicate_groups(
    docs: DataFrame,
    scheme: MinHashScheme = MinHashScheme(),
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` (its group's smallest id) and ``kept`` flag.

    A null text, or one with no words, forms its own group. Grouping depends only on the text, so a duplicate id may
    appear in several groups and duplicate rows get identical results. A row with a null id is kept only if all ids in
    its group are null. Texts are never truncated, other columns are ignored, and empty input gives empty output.
    ``block_rows`` only limits the work per task.
    """
    return _cluster_documents(docs, scheme, block_rows).select(
        "doc_id", "n_shingles", "component_id", "kept"
    )


@tidy
def drop_near_duplicates(
    docs: DataFrame, scheme: MinHashScheme = MinHashScheme()
) -> DataFrame:
    """Keep exactly one full row per group, the one with the smallest id, even if that id or row is duplicated."""
    kept_counts = (
        _cluster_documents(docs, scheme, BLOCK_ROWS)
        .filter("kept")
        .groupBy("label", *DOCUMENT_KEY)
        .count()
    )
    first_per_group = kept_counts.groupBy("label", "doc_id").agg(
        F.expr("min(struct(text_hash, count)) AS first")
    )
    kept_keys = materialize(first_per_group.select("doc_id", "first.*"))
    duplicates = join_document_results(
        docs, materialize(kept_keys.filter("count > 1")), "semi", are_rare=True
    )
    return join_document_results(docs, kept_keys.filter("count = 1"), "semi").union(
        duplicates.dropDuplicates(["doc_id", "text"])
    )


@tidy
def _cluster_documents(
    docs: DataFrame, scheme: MinHashScheme, block_rows: int
) -> DataFrame:
    signature_udf = make_batched_udf(
        docs.sparkSession,
        lambda texts: list(map(scheme.signature, texts)),
        SIGNATURE_TYPE,
    )
    signatures = materialize(
        select_keyed_texts(docs)
        .withColumn("signature", signature_udf("text"))
        .select(*DOCUMENT_KEY, "signature.*")
    )
    distinct_sets = (
        signatures.filter("n_shingles > 0")
        .groupBy("fingerprint")
        .agg(
            F.expr("min(doc_id) AS first_id"),
            F.expr(
                "first(struct(doc_id, text_hash, n_shingles, buckets, sketch)) AS example"
            ),
        )
    )
    # The generated ids are nondeterministic, so materialize them before any downstream use.
    vertex_id = F.monotonically_increasing_id().alias("id")
    vertices = materialize(
        distinct_sets.select(vertex_id, "fingerprint", "first_id", "example.*")
    )

    labelled = _with_labels(
        vertices, _find_components(docs, vertices, scheme, block_rows)
    )
    labelled = materialize(labelled.select("fingerprint", "first_id", "label"))
    assignments = lookup_join(
        labelled,
        labelled.groupBy("label").agg(F.min("first_id").alias("component_id")),
        "label",
    )
    return lookup_join(signatures, assignments, "fingerprint", "left").selectExpr(
        *DOCUMENT_KEY,
        "coalesce(label, text_hash) AS label",
        "coalesce(n_shingles, 0) AS n_shingles",
        "coalesce(component_id, doc_id) AS component_id",
        "doc_id <=> coalesce(component_id, doc_id) AS kept",
    )


@tidy
def _find_components(
    docs: DataFrame, vertices: DataFrame, scheme: MinHashScheme, block_rows: int
) -> DataFrame:
    """Return the ``id`` and group ``label`` of each vertex that may have a near duplicate."""
    colliding = _filter_to_shared_buckets(vertices.withColumn("label", F.col("id")))
    members = _explode_buckets(colliding.withColumn("shareable", F.col("n_shingles")))
    bucket_splits = plan_bucket_splits(members, block_rows)
    # Comparing only within blocks is enough to connect a very large group of near duplicates, and takes linear time.
    candidate_pairs = _select_candidate_pairs(
        assign_blocks(members, bucket_splits), scheme
    )
    candidate_ids = (
        candidate_pairs.select("src")
        .union(lookup_join(members, bucket_splits, "bucket", "semi").select("id"))
        .distinct()
    )
    candidates = materialize(colliding.join(candidate_ids.toDF("id"), "id"))

    shingle_sets = _build_shingle_sets(docs, candidates, scheme)
    grouped = _with_labels(
        candidates,
        components(_verify_candidate_pairs(candidate_pairs, shingle_sets, scheme)),
    )
    unresolved = _prune_by_overlap_bound(
        materialize(
            _filter_to_shared_buckets(grouped).join(shingle_sets.hint("merge"), "id")
        ),
        scheme,
    )
    return relabel(
        grouped.select("id", "label"),
        components(_link_candidate_groups(unresolved, scheme, block_rows)),
    )


def _build_shingle_sets(
    docs: DataFrame, vertices: DataFrame, scheme: MinHashScheme
) -> DataFrame:
    shingle_udf = make_batched_udf(
        docs.sparkSession,
        lambda texts: list(map(scheme.shingles, texts)),
        "ARRAY<BIGINT>",
    )
    texts = join_document_results(
        docs.select("doc_id", "text"), vertices.select(*DOCUMENT_KEY, "id")
    ).filter("id IS NOT NULL")
    return materialize(
        texts.dropDuplicates(["id"]).select("id", shingle_udf("text").alias("shingles"))
    )


def _with_labels(vertices: DataFrame, labels: DataFrame) -> DataFrame:
    return lookup_join(vertices.drop("label"), labels, "id", "left").withColumn(
        "label", F.coalesce("label", "id")
    )


def _explode_buckets(vertices: DataFrame, *extra_cols: str) -> DataFrame:
    return vertices.selectExpr(
        "explode(buckets) AS bucket",
        "id",
        "label",
        "n_shingles",
        "shareable",
        "sketch",
        *extra_cols,
    )


def _filter_to_shared_buckets(vertices: DataFrame) -> DataFrame:
    """Keep vertices that share a bucket with another group, with only those ``buckets`` and their ``least_size``."""
    members = vertices.selectExpr(
        "explode(buckets) AS bucket", "id", "label", "n_shingles"
    )
    buckets = members.groupBy("bucket").agg(
        F.expr("min(label) != max(label) AS is_mixed"),
        F.expr("min(n_shingles) AS least_size"),
    )
    shared_buckets = (
        lookup_join(
            members.select("bucket", "id"), buckets.filter("is_mixed"), "bucket"
        )
        .groupBy("id")
        .agg(
            F.expr("collect_list(bucket) AS buckets"),
            F.expr("min(least_size) AS least_size"),
        )
    )
    return materialize(
        vertices.drop("buckets", "least_size").join(shared_buckets, "id")
    )


def _prune_by_overlap_bound(vertices: DataFrame, scheme: MinHashScheme) -> DataFrame:
    """Add ``shareable``, the number of shingles also found in another input vertex, and drop vertices with too few.

    The count is a guaranteed upper bound on any overlap. It prunes texts that only share boilerplate from hot buckets.
    """
    shingles = vertices.selectExpr("id", "explode(shingles) AS shingle")
    owners = shingles.groupBy("shingle").agg(
        F.expr("if(count(*) = 1, min(id), NULL) AS id")
    )
    unshared = owners.filter("id IS NOT NULL").groupBy("id").count()
    counted = vertices.join(unshared, "id", "left").withColumn(
        "shareable", F.expr("n_shingles - zeroifnull(count)")
    )
    return materialize(
        counted.filter(
            scheme.is_enough(F.col("shareable"), F.expr("n_shingles + least_size"))
        )
    )


def _screen_candidates(
    batch: pa.RecordBatch, tiles: list[slice], scheme: MinHashScheme
) -> Iterator[Columns]:
    """Yield the row indices and sketch distances of each tile's cross-group candidate pairs, in both directions."""
    labels, sizes, shareable = (
        batch[name].to_numpy() for name in ("label", "n_shingles", "shareable")
    )
    sketches = _decode_sketches(batch, scheme)
    for left, right in tile_sides(batch, tiles):
        distances = scheme.sketch_distances(sketches[left], sketches[right])
        src, dst = np.nonzero(
            (distances <= scheme.max_distance) & (labels[left, None] != labels[right])
        )
        if len(src):
            pairs = np.stack([src + left.start, dst + right.start, distances[src, dst]])
            pairs = pairs[
                :,
                scheme.is_enough(
                    shareable[pairs[:2]].min(axis=0), sizes[pairs[:2]].sum(axis=0)
                ),
            ]
            yield pairs if left == right else np.hstack([pairs, pairs[[1, 0, 2]]])


def _decode_sketches(batch: pa.RecordBatch, scheme: MinHashScheme) -> np.ndarray:
    return np.frombuffer(b"".join(batch["sketch"].to_pylist()), np.uint64).reshape(
        -1, scheme.sketch_words
    )


def _select_candidate_pairs(tiled: DataFrame, scheme: MinHashScheme) -> DataFrame:
    """Return each vertex's nearest candidates by sketch distance as (``src``, ``dst``) pairs."""

    def find_nearest(batch: pa.RecordBatch, tiles: list[slice]) -> Iterator[Columns]:
        ids = batch["id"].to_numpy()
        for pairs in _screen_candidates(batch, tiles, scheme):
            src, dst, distances = pairs[:, np.argsort(pairs[0] << 32 | pairs[2])]
            is_top_k = (
                np.arange(len(src)) - np.searchsorted(src, src) < CANDIDATES_PER_VERTEX
            )
            yield ids[src[is_top_k]], ids[dst[is_top_k]], distances[is_top_k]

    pairs = scan_groups(
        tiled.drop("bucket"),
        "tile",
        "side",
        find_nearest,
        "src BIGINT, dst BIGINT, distance BIGINT",
    )
    ranked = pairs.withColumn(
        "place",
        F.dense_rank().over(Window.partitionBy("src").orderBy("distance", "dst")),
    )
    return materialize(
        ranked.filter(F.col("place") <= CANDIDATES_PER_VERTEX)
        .select("src", "dst")
        .distinct()
    )


def _verify_candidate_pairs(
    candidate_pairs: DataFrame, shingle_sets: DataFrame, scheme: MinHashScheme
) -> DataFrame:
    """Return the candidate pairs whose full shingle sets meet the similarity threshold."""
    pairs = undirected_pairs(candidate_pairs)
    for side in ("src", "dst"):
        pairs = lookup_join(
            pairs,
            shingle_sets.selectExpr(f"id AS {side}", f"shingles AS {side}_set"),
            side,
            "left",
        )
    overlap = F.expr("bigint(size(array_intersect(src_set, dst_set)))")
    is_similar = scheme.is_enough(overlap, F.expr("size(src_set) + size(dst_set)"))
    return materialize(pairs.filter(is_similar).select("src", "dst"))


@tidy
def _link_candidate_groups(
    vertices: DataFrame, scheme: MinHashScheme, block_rows: int
) -> DataFrame:
    """Return edges between groups with a verified match. Comparisons are bucketed by the target group's label."""
    probes = _find_candidate_groups(vertices, scheme, block_rows)
    targets = lookup_join(
        vertices.selectExpr("*", "label AS bucket"),
        probes.drop("id").distinct(),
        "bucket",
        "semi",
    )
    sides = enumerate([targets, lookup_join(probes, vertices, "id")])
    columns = ["bucket", "id", "label AS own_group", "sketch", "shingles"]
    members = materialize(
        union_by_name(
            side.selectExpr(*columns, f"{label} AS label") for label, side in sides
        )
    )
    bucket_splits = plan_bucket_splits(
        members,
        block_rows,
        f"least(0.25 + size(shingles) / {SHINGLES_PER_ROW}, {block_rows})",
    )
    find_matches = partial(_find_first_matches, scheme=scheme)
    return materialize(
        scan_groups(
            replicate_to_tiles(members, bucket_splits),
            "tile",
            "side",
            find_matches,
            "src BIGINT, dst BIGINT",
        )
    )


def _find_candidate_groups(
    vertices: DataFrame, scheme: MinHashScheme, block_rows: int
) -> DataFrame:
    """Pair each ``id`` with the label (as ``bucket``) of every larger group in which it has a candidate."""

    def find_targets(batch: pa.RecordBatch, tiles: list[slice]) -> Iterator[Columns]:
        ids, labels, sizes = (
            batch[name].to_numpy() for name in ("id", "label", "group_size")
        )
        for src, dst, _ in _screen_candidates(batch, tiles, scheme):
            dst_is_larger = np.where(
                sizes[src] == sizes[dst],
                labels[src] < labels[dst],
                sizes[src] < sizes[dst],
            )
            yield np.unique(
                np.stack([ids[src[dst_is_larger]], labels[dst[dst_is_larger]]]), axis=1
            )

    sizes = vertices.groupBy("label").agg(F.count("*").alias("group_size"))
    members = _explode_buckets(lookup_join(vertices, sizes, "label"), "group_size")
    tiled = replicate_to_tiles(
        members, plan_bucket_splits(_explode_buckets(vertices), block_rows)
    )
    return materialize(
        scan_groups(
            tiled, "tile", "side", find_targets, "id BIGINT, bucket BIGINT"
        ).distinct()
    )


def _find_first_matches(
    batch: pa.RecordBatch, tiles: list[slice], scheme: MinHashScheme
) -> Iterator[Columns]:
    """Yield a group edge from each probe row (label 1) in a tile to its first verified target row (label 0)."""
    groups = batch["own_group"].to_numpy()
    labels = batch["label"].to_numpy()
    sketches = _decode_sketches(batch, scheme)
    sets = batch["shingles"].to_numpy(zero_copy_only=False)
    for sides in tile_sides(batch, tiles):
        for probe_side, target_side in {sides, sides[::-1]}:
            targets = target_side.start + np.flatnonzero(labels[target_side] == 0)
            for row in probe_side.start + np.flatnonzero(labels[probe_side]):
                candidates = targets[
                    scheme.sketch_distances(sketches[[row]], sketches[targets])[0]
                    <= scheme.max_distance
                ]
                if len(candidates):
                    shingles = np.concatenate(sets[candidates])
                    sizes = np.array(list(map(len, sets[candidates])))
                    is_shared = (
                        sets[row].take(
                            np.searchsorted(sets[row], shingles), mode="clip"
                        )
                        == shingles
                    )
                    matched = candidates[
                        scheme.is_enough(
                            segment_sums(is_shared, sizes), sizes + len(sets[row])
                        )
                    ][:1]
                    yield np.full(len(matched), groups[row]), groups[matched]
