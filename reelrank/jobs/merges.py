"""Persistent link and rank tables that support incremental merges.

A delivery is a DataFrame of (``line_no``, ``line``) rows, identified by its content hash unless the caller supplies a
label. Merges are idempotent and write only the changed rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.operators.graph.structure import weighted_links
from reelrank.operators.ranks.lookups import max_rank_per_id
from reelrank.operators.relational import keep_last_per_key
from reelrank.plans.lineage import snapshot, tidy
from reelrank.sources.graph_files import (
    get_valid_records,
    parse_numeric_edges,
    parse_ranks,
    get_rejected_lines,
)
from reelrank.sources.versioned import VersionedTable, compute_content_hash

QUARANTINE_SCHEMA = "line_no BIGINT, line STRING, reason STRING"


class LinkTable:
    """Stores one row per (``src``, ``dst``) pair, with its link count in ``links``."""

    def __init__(self, spark: SparkSession, path: str):
        schema = "src BIGINT, dst BIGINT, links BIGINT, change STRING, crawl STRING"
        self.table = VersionedTable(spark, f"{path}/links", schema, ["src", "dst"])
        self.quarantine = VersionedTable(spark, f"{path}/quarantine", QUARANTINE_SCHEMA)

    def replace(self, edges: DataFrame) -> None:
        """Overwrite the table with link counts aggregated from ``edges``."""
        self.table.replace(
            weighted_links(edges).selectExpr(
                "*", "'unchanged' AS change", "'' AS crawl"
            )
        )

    @tidy
    def merge(self, lines_df: DataFrame, label: str | None = None) -> None:
        """Upsert a crawl, inserting new pairs and incrementing the link counts of existing ones."""
        label = label or compute_content_hash(lines_df)
        parsed_df = parse_numeric_edges(lines_df)
        self.quarantine.add(get_rejected_lines(parsed_df, "line_no"), label)
        if self.table.has(label):
            return
        # Spark broadcasts a small crawl, which avoids shuffling the stored pairs.
        crawl = snapshot(weighted_links(get_valid_records(parsed_df)))
        existing_df = (
            self.table.read()
            .selectExpr("src", "dst", "links AS stored")
            .join(crawl.rows, ["src", "dst"], "semi")
        )
        upserts_df = crawl.rows.join(existing_df, ["src", "dst"], "left").selectExpr(
            "src",
            "dst",
            "links + zeroifnull(stored) AS links",
            "nvl2(stored, 'updated', 'inserted') AS change",
        )
        self.table.add(upserts_df.withColumn("crawl", F.lit(label)), label)

    def read(self) -> DataFrame:
        """Return all pairs with their ``change`` status from the latest crawl: 'inserted', 'updated' or 'unchanged'."""
        in_latest_crawl = F.col("crawl").isin(
            [commit.label for commit in self.table.commits()[-1:]]
        )
        change_type = F.when(in_latest_crawl, F.col("change")).otherwise("unchanged")
        return self.table.read().select(
            "src", "dst", "links", change_type.alias("change")
        )


class RankTable:
    """Stores one ``page_rank`` per id, with its ``origin``: 'stored' or 'delivered'."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = VersionedTable(
            spark, f"{path}/ranks", "id BIGINT, page_rank DOUBLE, origin STRING", ["id"]
        )
        self.quarantine = VersionedTable(spark, f"{path}/quarantine", QUARANTINE_SCHEMA)

    def replace(self, ranks: DataFrame) -> None:
        """Overwrite the table from saved ranks, keeping the highest valid rank per id."""
        self.table.replace(
            max_rank_per_id(ranks).selectExpr(
                "bigint(id)", "double(page_rank)", "'stored' AS origin"
            )
        )

    def merge(self, lines_df: DataFrame, label: str | None = None) -> None:
        """Upsert a rank file. The last valid line for each id overwrites the stored rank, even a higher one."""
        label = label or compute_content_hash(lines_df)
        parsed_df = parse_ranks(lines_df)
        self.quarantine.add(get_rejected_lines(parsed_df, "line_no"), label)
        upserts_df = keep_last_per_key(get_valid_records(parsed_df), "id")
        self.table.add(
            upserts_df.selectExpr("bigint(id)", "page_rank", "'delivered' AS origin"),
            label,
        )

    def read(self) -> DataFrame:
        return self.table.read()
