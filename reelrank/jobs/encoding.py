"""Dictionary encoding of opaque vertex ids as dense integers, since the rank queries require numeric ids."""

from pyspark.sql import DataFrame, SparkSession

from reelrank.jobs.merges import QUARANTINE_SCHEMA
from reelrank.operators.graph.structure import vertices
from reelrank.plans.joins import lookup_join
from reelrank.plans.lineage import materialize, tidy
from reelrank.plans.ordering import add_row_numbers
from reelrank.sources.filesystem import create_marker, exists
from reelrank.sources.graph_files import (
    get_valid_records,
    parse_edges,
    get_rejected_lines,
)
from reelrank.sources.sinks import write_edge_text
from reelrank.sources.versioned import VersionedTable, compute_content_hash


class VertexDictionary:
    """Persistent mapping from ``id`` to ``code``. Codes are contiguous from 0 and never change once assigned."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = VersionedTable(spark, f"{path}/codes", "id STRING, code BIGINT")
        self.quarantine = VersionedTable(spark, f"{path}/quarantine", QUARANTINE_SCHEMA)

    @tidy
    def extend(self, edges_df: DataFrame) -> None:
        """Assign the next available codes to new vertices, in lexicographic order of id."""
        existing_df = self.table.read()
        new_ids_df = materialize(
            vertices(edges_df)
            .selectExpr("string(id) AS id")
            .join(existing_df, "id", "anti")
        )
        if not new_ids_df.isEmpty():
            next_code = existing_df.count()
            codes_df = add_row_numbers(new_ids_df, [], ["id"]).selectExpr(
                "id", f"{next_code} + position - 1 AS code"
            )
            self.table.add(codes_df, f"from-{next_code}")
            self.table.compact_if_due()

    @tidy
    def encode(self, lines_df: DataFrame, output_path: str) -> DataFrame:
        """Add new ids from a crawl of (``line_no``, ``line``) rows to the dictionary and write the encoded edge list.

        Returns the edges with ``src_code`` and ``dst_code``. Malformed lines are quarantined. Reruns are idempotent.
        """
        label = compute_content_hash(lines_df)
        parsed_df = materialize(parse_edges(lines_df))
        self.quarantine.add(get_rejected_lines(parsed_df, "line_no"), label)
        edges_df = get_valid_records(parsed_df)
        self.extend(edges_df)
        for endpoint in ("src", "dst"):
            edges_df = lookup_join(
                edges_df, self.table.read().toDF(endpoint, f"{endpoint}_code"), endpoint
            )
        edges_df = materialize(edges_df)
        marker_path = f"{output_path}/_finished-{compute_content_hash(edges_df)}"
        if not exists(lines_df.sparkSession, marker_path):
            write_edge_text(
                edges_df.selectExpr("src_code AS src", "dst_code AS dst"), output_path
            )
            create_marker(lines_df.sparkSession, marker_path)
        return edges_df
