"""Streaming jobs that update graph tables from incoming edges, ranks and names.

No job sets a watermark, so late data is never dropped. State therefore grows with the number of vertices;
use the RocksDB state store on a cluster.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.operators.graph.pagerank import (
    ITERATIONS,
    DEFAULT_WEIGHTS,
    Weights,
    rank_links,
)
from reelrank.operators.graph.structure import (
    explode_endpoints,
    drop_null_edges,
    vertex_type,
    weighted_links,
)
from reelrank.operators.relational import union_by_name
from reelrank.plans.joins import lookup_join
from reelrank.plans.lineage import snapshot
from reelrank.sources.graph_files import (
    get_valid_records,
    parse_edges,
    parse_names,
    parse_ranks,
    get_rejected_lines,
)
from reelrank.sources.versioned import FileLayout, VersionedTable
from reelrank.streaming.job import (
    StreamJob,
    append_to_files,
    for_each_batch,
    upsert_changes,
)


def ingest_edges(lines: DataFrame, folder: str) -> StreamJob:
    """Append valid edge-list lines to an edge table, and malformed ones to a quarantine table."""
    parsed = parse_edges(lines)
    edge_writer, edge_reader = append_to_files(
        get_valid_records(parsed), folder, "edges"
    )
    quarantine_writer, quarantine_reader = append_to_files(
        get_rejected_lines(parsed, *lines.drop("line").columns), folder, "quarantine"
    )
    return StreamJob(
        lines.sparkSession,
        [edge_writer, quarantine_writer],
        edge_reader,
        quarantine_reader,
    )


def track_degrees(edges: DataFrame, folder: str) -> StreamJob:
    """Maintain each vertex's in-degree, out-degree, dangling flag and latest edge timestamp."""
    degrees = (
        explode_endpoints(edges)
        .groupBy("id")
        .agg(
            F.expr("count_if(outgoing) AS out_degree"),
            F.expr("count_if(NOT outgoing) AS in_degree"),
            F.expr("count_if(outgoing) = 0 AS is_dangling"),
            F.expr("max(seen_at) AS last_seen"),
        )
    )
    writer, reader = upsert_changes(degrees, ["id"], folder, "degrees")
    return StreamJob(edges.sparkSession, [writer], reader)


def count_daily_inlinks(edges: DataFrame, folder: str) -> StreamJob:
    """Maintain each vertex's counts of inbound ``links`` and exact distinct ``referrers`` per UTC day of ``seen_at``.

    A referrer is counted when its (day, target, source) key is first seen. These keys are nearly as numerous as
    the edges and never expire, so they are stored in a table instead of the state store. Both tables are
    partitioned by day. Each batch is pre-aggregated, scans only the affected partitions, and selects only its own keys.
    """
    spark = edges.sparkSession
    id_type = vertex_type(edges)
    daily_keys = ["link_date", "dst"]
    base_schema = f"link_date DATE, dst {id_type}, links BIGINT"
    layout = FileLayout(["link_date"])
    edge_history = VersionedTable(
        spark,
        f"{folder}/sightings",
        f"{base_schema}, src {id_type}, is_first BOOLEAN",
        (),
        layout,
    )
    daily_counts = VersionedTable(
        spark,
        f"{folder}/daily_inlinks",
        f"{base_schema}, referrers BIGINT",
        daily_keys,
        layout,
    )

    def update_counts(batch_df: DataFrame, label: str) -> None:
        edge_keys = [*daily_keys, "src"]
        edge_counts = batch_df.groupBy(*edge_keys).agg(F.count("*").alias("links"))
        incoming = snapshot(
            edge_counts, days=F.expr("collect_set(unix_date(link_date))")
        )
        date_filter = F.unix_date("link_date").isin(*incoming.metrics["days"])
        seen_edges = lookup_join(
            edge_history.read(date_filter).filter("is_first"),
            incoming.rows.select(*edge_keys),
            edge_keys,
            "semi",
        )
        flagged = incoming.rows.join(
            seen_edges.selectExpr(*edge_keys, "true AS seen"), edge_keys, "left"
        )
        edge_history.add(flagged.withColumn("is_first", F.isnull("seen")), label)

        increments = edge_history.read_commits(edge_history.commits()[-1:]).selectExpr(
            "*", "bigint(is_first) AS referrers"
        )
        existing_counts = lookup_join(
            daily_counts.read(date_filter),
            incoming.rows.select(*daily_keys).distinct(),
            daily_keys,
            "semi",
        )
        sums = [F.sum(name).alias(name) for name in ("links", "referrers")]
        daily_counts.add(
            union_by_name([increments, existing_counts])
            .groupBy(*daily_keys)
            .agg(*sums),
            label,
        )
        edge_history.compact_if_due()
        edge_history.discard_own_versions()
        daily_counts.discard_own_versions()

    utc_date_expr = (
        "date_from_unix_date(int(floor(unix_seconds(seen_at) / 86400))) AS link_date"
    )
    links = (
        drop_null_edges(edges)
        .filter("seen_at IS NOT NULL")
        .selectExpr(utc_date_expr, "dst", "src")
    )
    return StreamJob(
        spark, [for_each_batch(links, folder, update_counts)], daily_counts.read
    )


def join_named_ranks(
    rank_lines: DataFrame, name_lines: DataFrame, folder: str
) -> StreamJob:
    """Maintain the latest name and rank of every id that has both, regardless of arrival order or delay.

    Both streams feed one aggregation with one state row per id. A stream-stream join would keep every line in state.
    """
    parsed = {
        "rank_lines": parse_ranks(rank_lines),
        "name_lines": parse_names(name_lines),
    }
    latest = (
        union_by_name(get_valid_records(lines) for lines in parsed.values())
        .groupBy("id")
        .agg(
            F.expr("max_by(name, nvl2(name, line_no, NULL)) AS name"),
            F.expr(
                "float(max_by(page_rank, nvl2(page_rank, line_no, NULL))) AS page_rank"
            ),
        )
    )
    rejected = union_by_name(
        get_rejected_lines(lines, F.lit(name).alias("table_name"), "line_no")
        for name, lines in parsed.items()
    )
    writer, reader = upsert_changes(latest.dropna(), ["id"], folder, "named_ranks")
    quarantine_writer, quarantine_reader = append_to_files(
        rejected, folder, "quarantine"
    )
    return StreamJob(
        latest.sparkSession, [writer, quarantine_writer], reader, quarantine_reader
    )


def refresh_ranks(
    edges: DataFrame,
    folder: str,
    iterations: int = ITERATIONS,
    weights: Weights = DEFAULT_WEIGHTS,
) -> StreamJob:
    """Append each batch to a stored graph, recompute PageRank on the full graph, and overwrite the ranks table.

    Ranks refresh at the trigger interval. Every refresh starts from uniform ranks, so the result does
    not depend on how the edges were batched.
    """
    spark = edges.sparkSession
    id_type = vertex_type(edges)
    graph = VersionedTable(
        spark, f"{folder}/graph", f"src {id_type}, dst {id_type}, links BIGINT"
    )
    ranks = VersionedTable(spark, f"{folder}/ranks", f"id {id_type}, page_rank DOUBLE")

    def update_ranks(batch_df: DataFrame, label: str) -> None:
        graph.add(weighted_links(batch_df), label)
        if not ranks.has(label):
            ranks.replace(
                rank_links(graph.read(), iterations, weights, stored=True), label
            )
            ranks.discard_own_versions()
        graph.compact_if_due()
        graph.discard_own_versions()

    return StreamJob(
        spark,
        [for_each_batch(edges.select("src", "dst"), folder, update_ranks)],
        ranks.read,
    )
