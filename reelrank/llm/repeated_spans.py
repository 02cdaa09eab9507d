"""Exact substring deduplication using a distributed sparse suffix array.

1. Extract the anchors of each text (see ``suffix_array``) and keep those that occur at least twice.
2. Deduplicate occurrences with identical contexts into one suffix with a count, so its bytes are fetched only once.
3. Sort each anchor's suffixes in Spark. Each task builds the longest common prefix (LCP) array and scans it for
   maximal repeats.
4. Join the results for each suffix back to all of its occurrences.

Texts are processed as UTF-8 bytes throughout, and repeats never cross document boundaries.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_hexdigest

from reelrank.llm.corpus import DOCUMENT_KEY, join_document_results, select_keyed_texts
from reelrank.llm.suffix_array import (
    ANCHOR_FIELDS,
    MAX_WINDOW_BYTES,
    anchor_bytes,
    find_anchors,
    maximal_repeats,
)
from reelrank.llm.workers import Columns, make_batched_udf, flat_map_column, scan_groups
from reelrank.plans.joins import lookup_join
from reelrank.plans.lineage import materialize, snapshot, tidy

SUFFIX_KEY = ("bucket", "context")

# Buckets with more than BUCKET_ROWS distinct suffixes are subdivided by splitting each context into at most
# CONTEXT_SPLITS segments.
BUCKET_ROWS = 2048
CONTEXT_SPLITS = 6

Scan = Callable[[DataFrame], DataFrame]


@tidy
def remove_repeated_spans(
    docs: DataFrame, min_bytes: int = 200, bucket_rows: int = BUCKET_ROWS
) -> DataFrame:
    """Remove repeats of at least ``min_bytes``, adding ``removed_spans`` (``start``, ``end``) and ``kept_bytes``.

    All occurrences are removed, including the first and any that overlap within a text. Spans are maximal byte ranges
    and may end inside a multi-byte character, so ``kept_bytes`` is binary. Each row counts as an occurrence regardless
    of its id, so duplicate rows are treated as repeats of each other.

    A null or empty text gives empty ``kept_bytes``. Long texts are not truncated. Other columns are preserved unless
    an output column overwrites them. Empty input gives empty output. ``bucket_rows`` does not affect the result.
    """
    anchors = _find_repeated_anchors(docs, min_bytes)
    scan = _make_suffix_scan(_repeat_extents, min_bytes, "before INT, after INT")
    spans = _find_covered_spans(
        anchors,
        _scan_distinct_suffixes(docs, anchors, scan, min_bytes, bucket_rows),
        min_bytes,
    )

    return_type = "STRUCT<spans ARRAY<STRUCT<start BIGINT, end BIGINT>>, kept BINARY>"
    remove_udf = make_batched_udf(
        docs.sparkSession,
        lambda rows: [row and _merge_and_remove_spans(**row) for row in rows],
        return_type,
    )
    udf_input = F.expr(
        "if(removed_spans IS NULL, NULL, struct(text, removed_spans AS stretches))"
    )
    return (
        join_document_results(docs, materialize(spans))
        .withColumn("removed_spans", remove_udf(udf_input))
        .withColumns(
            {
                "kept_bytes": F.expr(
                    "coalesce(removed_spans.kept, binary(text), binary(''))"
                ),
                "removed_spans": F.expr("coalesce(removed_spans.spans, array())"),
            }
        )
    )


@tidy
def repeat_groups(
    docs: DataFrame, min_bytes: int = 200, bucket_rows: int = BUCKET_ROWS
) -> DataFrame:
    """Return one row per occurrence (``doc_id``, ``start``) of each repeat (``repeat_id``, ``n_bytes``).

    The scan finds repeats that are maximal within one anchor's context. Overlapping or adjacent repeats with the same
    occurrences are merged, so a passage is split only where additional texts share part of it. Together, the repeats
    cover exactly the bytes that ``remove_repeated_spans`` removes.
    """
    anchors = _find_repeated_anchors(docs, min_bytes)
    scan = _make_suffix_scan(
        _repeat_memberships, min_bytes, "repeat_id STRING, before INT, after INT"
    )
    matches = lookup_join(
        anchors.drop("before", "after"),
        _scan_distinct_suffixes(docs, anchors, scan, min_bytes, bucket_rows),
        SUFFIX_KEY,
    )
    span_exprs = ["position - before AS start", "before + after AS n_bytes"]
    occurrences = materialize(
        matches.selectExpr("repeat_id", *DOCUMENT_KEY, *span_exprs)
    )
    joined = lookup_join(
        occurrences.drop("n_bytes"),
        _merge_overlapping_repeats(occurrences),
        "repeat_id",
    )
    return joined.select("repeat_id", "n_bytes", "doc_id", "start")


def _find_covered_spans(
    sites: DataFrame, extents: DataFrame, min_bytes: int
) -> DataFrame:
    """Collect each document's repeated spans into ``removed_spans``, packing each span into one integer.

    All repeats at an anchor occurrence contain the anchor, so they form one contiguous span. Spans that start in the
    same ``min_bytes`` block overlap and are merged first. This keeps the list short even for periodic text with an
    anchor at every byte.
    """
    max_extents = extents.groupBy(*SUFFIX_KEY).agg(
        F.expr("max(before) AS before"), F.expr("max(after) AS after")
    )
    anchor_extents = lookup_join(sites.drop("before", "after"), max_extents, SUFFIX_KEY)
    packed_span = F.expr(
        "shiftleft(bigint(min(position - before)), 32) + max(position + after) AS stretch"
    )
    merged = anchor_extents.groupBy(
        *DOCUMENT_KEY, F.expr(f"(position - before) DIV {min_bytes}")
    ).agg(packed_span)
    return merged.groupBy(*DOCUMENT_KEY).agg(
        F.collect_list("stretch").alias("removed_spans")
    )


def _merge_overlapping_repeats(occurrences: DataFrame) -> DataFrame:
    """Merge overlapping repeats that always co-occur, returning each run's first ``repeat_id`` and full ``n_bytes``."""
    origins = occurrences.groupBy("repeat_id").agg(F.min("start").alias("origin"))
    pattern_hash = F.expr(
        "sum(CAST(xxhash64(doc_id, text_hash, start - origin) AS DECIMAL(38))) AS pattern"
    )
    repeats = (
        lookup_join(occurrences, origins, "repeat_id")
        .groupBy("repeat_id", "origin", "n_bytes")
        .agg(pattern_hash)
    )
    # Repeats with the same occurrence pattern all appear in one text, which bounds the window partition size.
    window = Window.partitionBy("pattern").orderBy("origin")
    is_run_start = F.col("origin") > F.lag(F.expr("origin + n_bytes"), default=-1).over(
        window
    )
    runs = repeats.withColumn("opens", is_run_start).withColumn(
        "chain", F.count_if("opens").over(window)
    )
    aggs = [
        F.expr("min_by(repeat_id, origin) AS repeat_id"),
        F.expr("max(origin + n_bytes) - min(origin) AS n_bytes"),
    ]
    return runs.groupBy("pattern", "chain").agg(*aggs).drop("pattern", "chain")


@tidy
def _find_repeated_anchors(docs: DataFrame, min_bytes: int) -> DataFrame:
    """Return ``DOCUMENT_KEY`` and ``ANCHOR_FIELDS`` for each occurrence of an anchor that appears more than once."""
    if not 0 < min_bytes <= MAX_WINDOW_BYTES:
        raise ValueError(f"min_bytes must lie between 1 and {MAX_WINDOW_BYTES}")
    anchors = flat_map_column(
        select_keyed_texts(docs),
        "text",
        lambda text: find_anchors(text.encode(), min_bytes),
        ANCHOR_FIELDS,
    )
    anchors = materialize(anchors)
    repeated_buckets = materialize(
        anchors.groupBy("bucket").count().filter("count > 1").select("bucket")
    )
    return materialize(lookup_join(anchors, repeated_buckets, "bucket", "semi"))


@tidy
def _scan_distinct_suffixes(
    docs: DataFrame, sites: DataFrame, scan: Scan, min_bytes: int, bucket_rows: int
) -> DataFrame:
    """Deduplicate the suffixes at ``sites``, fetch their bytes and return the ``scan`` results for each."""
    example = F.expr(
        "min(struct(doc_id, text_hash, position, before, after)) AS example"
    )
    distinct = (
        sites.groupBy(*SUFFIX_KEY)
        .agg(example, F.expr("count(*) AS copies"))
        .select("*", "example.*")
    )
    requests = F.expr(
        "collect_list(array(bucket, context, copies, position, before, after)) AS wanted"
    )
    texts = join_document_results(
        docs.select("doc_id", "text"),
        materialize(distinct.groupBy(*DOCUMENT_KEY).agg(requests)),
    )
    sources = texts.filter("wanted IS NOT NULL").selectExpr(
        "struct(text, wanted) AS source"
    )
    schema = (
        "bucket BIGINT, context BIGINT, copies BIGINT, leftward BINARY, suffix BINARY"
    )
    suffixes = materialize(
        flat_map_column(
            sources, "source", lambda source: _extract_contexts(**source), schema
        )
    )
    num_offsets = min_bytes - anchor_bytes(min_bytes) + 1
    return materialize(
        _scan_buckets(suffixes, scan, min_bytes, num_offsets, bucket_rows)
    )


def _scan_buckets(
    suffixes: DataFrame, scan: Scan, min_bytes: int, num_offsets: int, bucket_rows: int
) -> DataFrame:
    """Scan each bucket, recursively splitting oversized buckets without losing any repeats.

    A context contains up to ``num_offsets`` windows and is split into segments by how far each window starts before
    the anchor. All windows in a segment share a core substring, which serves as a finer bucket key. In the worst case,
    recursion ends when each segment is a single window and each bucket holds one distinct suffix.
    """
    oversized = snapshot(
        suffixes.groupBy("bucket")
        .count()
        .filter(F.col("count") > bucket_rows)
        .select("bucket")
    )
    results = scan(lookup_join(suffixes, oversized.rows, "bucket", "anti"))
    if not oversized.count:
        return results
    width = ceil(num_offsets / CONTEXT_SPLITS)
    offsets = f"sequence(int(({min_bytes} - length(suffix)) DIV {width} * {width}), length(leftward), {width})"
    core = f"substring(leftward, 1, near), substring(suffix, 1, {min_bytes} - near - {width - 1})"
    exploded = (
        lookup_join(suffixes, oversized.rows, "bucket", "semi")
        .selectExpr("*", f"explode({offsets}) AS near")
        .selectExpr(
            "struct(bucket, context) AS whole",
            "copies",
            f"xxhash64(bucket, near, {core}) AS bucket",
            f"substring(leftward, 1, near + {width - 1}) AS leftward",
            f"substring(suffix, 1, {min_bytes} - near) AS suffix",
        )
    )
    segments = materialize(
        exploded.withColumn("context", F.xxhash64("leftward", "suffix"))
    )
    distinct = materialize(
        segments.groupBy(*SUFFIX_KEY, "leftward", "suffix").agg(
            F.sum("copies").alias("copies")
        )
    )
    segment_results = _scan_buckets(distinct, scan, min_bytes, width, bucket_rows)
    parent_results = lookup_join(
        segments.select("whole", *SUFFIX_KEY), segment_results, SUFFIX_KEY
    )
    return results.union(
        parent_results.select("whole.*", *results.columns[len(SUFFIX_KEY) :])
    )


def _make_suffix_scan(
    find_repeats: Callable[..., list[tuple]], min_bytes: int, fields: str
) -> Scan:
    """Build a scan that sorts each bucket into a suffix array and applies ``find_repeats`` to it.

    ``find_repeats`` returns tuples of a suffix array index followed by the values of ``fields``.
    """

    def scan_batch(batch: pa.RecordBatch, buckets: list[slice]) -> Iterator[Columns]:
        columns = batch.to_pydict()
        for bucket in buckets:
            # Two entries are enough to represent any number of duplicate suffixes.
            indices = [
                i
                for i in range(bucket.start, bucket.stop)
                for _ in range(min(columns["copies"][i], 2))
            ]
            repeats = find_repeats(
                [columns["suffix"][i] for i in indices],
                [columns["leftward"][i] for i in indices],
                min_bytes,
            )
            distinct = {
                (columns["bucket"][bucket.start], columns["context"][indices[i]], *rest)
                for i, *rest in repeats
            }
            if distinct:
                yield list(zip(*distinct, strict=True))

    schema = f"bucket BIGINT, context BIGINT, {fields}"
    return partial(
        scan_groups, key="bucket", order="suffix", scan=scan_batch, result=schema
    )


def _repeat_extents(
    suffixes: Sequence[bytes], lefts: Sequence[bytes], min_bytes: int
) -> list[tuple]:
    """Return how many bytes the repeats at each suffix extend before and after its start."""
    max_before, max_after = {}, {}
    for group, before, after in maximal_repeats(suffixes, lefts, min_bytes):
        for i in group:
            # Deeper nodes are visited first, so the first value is the maximum.
            max_after.setdefault(i, after)
            if before >= max_before.get(i, 0):
                max_before[i] = before
    return [(i, max_before[i], after) for i, after in max_after.items()]


def _repeat_memberships(
    suffixes: Sequence[bytes], lefts: Sequence[bytes], min_bytes: int
) -> list[tuple]:
    memberships = []
    for group, before, after in maximal_repeats(suffixes, lefts, min_bytes):
        repeat_id = xxh3_128_hexdigest(
            lefts[group[0]][:before][::-1] + suffixes[group[0]][:after]
        )
        memberships += [(i, repeat_id, before, after) for i in group]
    return memberships


def _extract_contexts(text: str, wanted: list[list[int]]) -> Sequence[Columns]:
    data = text.encode()
    rows = [
        (*key, data[pos - before : pos][::-1], data[pos : pos + after])
        for *key, pos, before, after in wanted
    ]
    return [list(zip(*rows, strict=True))]


def _merge_and_remove_spans(
    text: str, stretches: list[int]
) -> tuple[list[tuple[int, int]], bytes]:
    """Merge overlapping or adjacent packed spans, and return them with the bytes of ``text`` outside them."""
    starts, ends = np.divmod(np.sort(stretches), 1 << 32)
    ends = np.maximum.accumulate(ends)
    has_gap = starts[1:] > ends[:-1]
    starts, ends = (
        starts[np.append(True, has_gap)].tolist(),
        ends[np.append(has_gap, True)].tolist(),
    )
    data = text.encode()
    kept_bytes = b"".join(
        data[low:high]
        for low, high in zip([0, *ends], [*starts, len(data)], strict=True)
    )
    return list(zip(starts, ends, strict=True)), kept_bytes
