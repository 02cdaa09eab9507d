"""Helpers that prepare a data directory's tables as job inputs: staged files, streams or cleaned data."""

from pyspark.sql import DataFrame, SparkSession

from reelrank.operators.catalog.model import Catalog
from reelrank.operators.ranks.lookups import max_rank_per_id
from reelrank.plans.workspace import create_scratch_path
from reelrank.sources.catalog_files import (
    CatalogFormat,
    parse_catalog_lines,
    write_catalog_folder,
)
from reelrank.sources.graph_files import get_valid_records, parse_edges
from reelrank.sources.tables import read_table
from reelrank.streaming.sources import replay_as_stream


def stage_text_files(spark: SparkSession, data_dir: str, table_name: str) -> str:
    """Stage edge, rank or name lines as text and return the directory. No downstream job depends on line order."""
    path = create_scratch_path(spark, table_name)
    # These formats treat an embedded line feed as ordinary whitespace, so replacing it with a space is safe.
    read_table(spark, data_dir, table_name).selectExpr(
        "replace(line, chr(10), ' ')"
    ).write.text(path)
    return path


def stage_catalog_files(
    spark: SparkSession, data_dir: str
) -> tuple[str, CatalogFormat]:
    """A folder with the five delimited files of the later delivery, and their format."""
    folder = create_scratch_path(spark, "catalog_lines")
    return folder, write_catalog_folder(
        read_table(spark, data_dir, "catalog_lines"), folder
    )


def replay_table_as_stream(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    """Replay an entire table as a stream of several micro-batches."""
    return replay_as_stream(
        read_table(spark, data_dir, table_name), create_scratch_path(spark, table_name)
    )


def read_incoming_catalog(spark: SparkSession, data_dir: str) -> Catalog:
    """The later delivery of the catalog."""
    return parse_catalog_lines(read_table(spark, data_dir, "catalog_lines"))


def read_stored_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the edges of the stored graph."""
    return read_table(spark, data_dir, "edges")


def read_crawled_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the incoming crawl and return its valid edges, with string ids."""
    return get_valid_records(parse_edges(read_table(spark, data_dir, "edge_lines")))


def read_deduplicated_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the saved ranks, keeping the highest rank per id."""
    return max_rank_per_id(read_table(spark, data_dir, "saved_ranks"))
