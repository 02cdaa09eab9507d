"""Full loads, lookups, incremental merges and deletes for the stored movie collection."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.errors import EmptyInputError, MissingInputError, StateMismatchError
from reelrank.jobs.archive import RecordArchive, union_catalog_records, build_tombstones
from reelrank.operators.catalog.documents import (
    MOVIE_DOCUMENT_SCHEMA,
    build_documents,
    find_by_name,
    summarize,
)
from reelrank.operators.catalog.model import Catalog
from reelrank.plans.lineage import materialize, tidy
from reelrank.plans.settings import (
    PARQUET_COMPRESSION_SETTINGS,
    SORT_AGGREGATE_SETTINGS,
    SHUFFLED_HASH_JOIN_SETTINGS,
    session_settings,
)
from reelrank.sources.buckets import BUCKET_COLUMNS, add_bucket_columns, finest_bucket
from reelrank.sources.catalog_files import (
    STANDARD_FORMAT,
    CatalogFormat,
    read_catalog_folder,
)
from reelrank.sources.tables import create_literal_df
from reelrank.sources.versioned import (
    CommitKind,
    FileLayout,
    VersionedTable,
    compute_content_hash,
)

log = logging.getLogger(__name__)

# Commit label prefixes: MERGED marks documents current as of an archive commit; DELETION marks archive tombstones.
MERGED, DELETION = "merged-", "deletion-"

# Including the id in the sort key spreads a heavily skewed name across multiple tasks.
NAME_LOOKUP_LAYOUT = FileLayout(partition_by=BUCKET_COLUMNS, order_by=("name", "_id"))

# Sort credits only once, by movie, when building the documents. Each additional sort could spill them to disk again.
WRITE_SETTINGS = (
    SHUFFLED_HASH_JOIN_SETTINGS | SORT_AGGREGATE_SETTINGS | PARQUET_COMPRESSION_SETTINGS
)


class MovieCollection:
    """Nested movie documents in Parquet, optimized for lookup by name, with an archive of their source records.

    Documents are partitioned by name hash and sorted by name, so a lookup reads one partition and Parquet statistics
    prune all but one row group. Changes are committed to the archive and then to the documents, each atomically. If a
    job fails between the two commits, the next change or a rerun completes the update.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        schema = f"{MOVIE_DOCUMENT_SCHEMA}, buckets INT, bucket INT"
        self.table = VersionedTable(
            spark, f"{path}/documents", schema, ["_id"], NAME_LOOKUP_LAYOUT
        )
        self.archive = RecordArchive(spark, f"{path}/records")

    def documents(self) -> DataFrame:
        """Return all current documents, excluding tombstones (rows with a null name)."""
        return self.table.read().filter("name IS NOT NULL").drop(*BUCKET_COLUMNS)

    def find(self, name: str) -> DataFrame:
        """Return the document with the given name, or an empty DataFrame if there is no match."""
        self._require_documents()
        bucket_df = self.table.read().filter(
            F.col("bucket") == finest_bucket(F.lit(name)) % F.col("buckets")
        )
        return find_by_name(bucket_df.drop(*BUCKET_COLUMNS), name)

    def load(self, catalog: Catalog, needs_movies: bool = False) -> int:
        """Overwrite the archive and documents from ``catalog`` and return the document count."""
        with session_settings(self.table.spark, WRITE_SETTINGS):
            self.archive.replace(catalog, needs_movies)
        return self.replace(
            self.archive.everything(),
            f"{MERGED}{self.archive.table.commits()[-1].number}",
        )

    def replace(self, catalog: Catalog, label: str = "copy") -> int:
        """Overwrite only the documents. Cheaper than ``load``, but without the archive the copy is read-only."""
        with session_settings(self.table.spark, WRITE_SETTINGS):
            return self.table.replace(
                add_bucket_columns(build_documents(catalog), "name"), label
            )["count"]

    def merge(
        self, delivery: Catalog, label: str | None = None, same_files: bool = False
    ) -> None:
        """Merge a delivery incrementally, with the same result as a full load of all deliveries in order.

        Only affected buckets and documents are read and written. The merge is idempotent per ``label``, which defaults
        to a content hash. Set ``same_files`` when deliveries are chunks of the same five files and may arrive out of
        order, so that ``line_no`` alone determines which record is the latest.
        """
        records_df = union_catalog_records(delivery)
        with session_settings(self.table.spark, WRITE_SETTINGS):
            self._apply(
                records_df, label or compute_content_hash(records_df), same_files
            )

    @tidy
    def delete(self, movie_ids_df: DataFrame, person_ids_df: DataFrame) -> None:
        """Delete movies and remove persons from every cast. Each DataFrame has one column; unknown ids are ignored.

        This is a soft delete: records are hidden from reads but remain in old files. A later delivery can restore them.
        """
        self._require_documents()
        tombstones_df = materialize(
            build_tombstones(movies=movie_ids_df, persons=person_ids_df)
        )
        changes = [
            commit
            for commit in self.archive.table.commits()
            if commit.kind != CommitKind.COMPACTION
        ]
        last_delivery = max(
            (
                commit.number
                for commit in changes
                if not commit.label.startswith(DELETION)
            ),
            default=0,
        )
        with session_settings(self.table.spark, WRITE_SETTINGS):
            self._apply(
                tombstones_df,
                f"{DELETION}{compute_content_hash(tombstones_df)}-after-{last_delivery}",
            )

    @tidy
    def _apply(
        self, records_df: DataFrame, label: str, same_files: bool = False
    ) -> None:
        last_merged = self._last_merged()
        self.archive.add(records_df, label, same_files)
        commits = self.archive.table.commits()
        pending = [
            commit
            for commit in commits
            if commit.number > last_merged and commit.kind != CommitKind.COMPACTION
        ]
        merged_label = f"{MERGED}{commits[-1].number}"
        if pending and pending[0].kind == CommitKind.REPLACEMENT:
            self.replace(self.archive.everything(), merged_label)
        elif pending:
            self.table.add(
                add_bucket_columns(
                    build_documents(self.archive.touched_by(pending)), "name"
                ),
                merged_label,
            )
        self.archive.table.compact_if_due()

    def _last_merged(self) -> int:
        """Return the number of the last archive commit merged into the documents."""
        commits = self.table.commits()
        if commits and not commits[-1].label.startswith(MERGED):
            raise StateMismatchError(
                f"{self.path} was stored without its records; load it to change it"
            )
        return int(commits[-1].label.removeprefix(MERGED)) if commits else 0

    def _require_documents(self) -> None:
        if not self.table.commits():
            raise MissingInputError(f"no collection at {self.path}")


def require_movies(catalog: Catalog) -> None:
    """Raise if the catalog has no complete movie records, so a job fails before overwriting its output."""
    if catalog.records("movies").isEmpty():
        raise EmptyInputError("the input holds no complete movie record")


@tidy
def load_collection(
    spark: SparkSession,
    input_folder: str,
    collection_path: str,
    file_format: CatalogFormat = STANDARD_FORMAT,
) -> int:
    """Overwrite the collection from the five delimited catalog files and return the document count."""
    catalog = read_catalog_folder(spark, input_folder, file_format)
    document_count = MovieCollection(spark, collection_path).load(
        catalog, needs_movies=True
    )
    log.info("stored %d movie documents in %s", document_count, collection_path)
    return document_count


@tidy
def merge_delivery(
    spark: SparkSession,
    input_folder: str,
    collection_path: str,
    file_format: CatalogFormat = STANDARD_FORMAT,
) -> None:
    """Merge any subset of the five catalog files into the collection. Only the first delivery requires movies."""
    collection = MovieCollection(spark, collection_path)
    required_tables = () if collection.table.commits() else ("movies",)
    collection.merge(
        read_catalog_folder(
            spark, input_folder, file_format, numbered=True, required=required_tables
        )
    )


def look_up_movie(spark: SparkSession, collection_path: str, name: str) -> DataFrame:
    """Return a summary of the named movie. If there is no match, log a warning and return an empty DataFrame."""
    summary_df = summarize(MovieCollection(spark, collection_path).find(name))
    matches = [row.asDict() for row in summary_df.take(1)]
    if not matches:
        log.warning("no movie is named %r", name)
    return create_literal_df(
        spark, matches, summary_df.schema.toNullable().simpleString()
    )
