"""Streaming jobs that incrementally update catalog tables from out-of-order records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.text import strip
from reelrank.jobs.collection import MovieCollection
from reelrank.operators.catalog.model import (
    ACTING,
    FIELDS,
    Catalog,
    clean_records,
    is_complete,
)
from reelrank.operators.catalog.quality import orphan_reason
from reelrank.operators.relational import keep_last_per_key
from reelrank.plans.joins import lookup_join
from reelrank.plans.lineage import materialize
from reelrank.sources.catalog_files import parse_catalog_lines
from reelrank.sources.versioned import FileLayout, VersionedTable
from reelrank.streaming.job import StreamJob, for_each_batch, upsert_changes

CREDITS_SCHEMA = (
    "line_no BIGINT, mid STRING, pid STRING, role STRING, name STRING, fname STRING, lname STRING, gender STRING, "
    "reason STRING, status STRING"
)


def upsert_persons(records: DataFrame, folder: str) -> StreamJob:
    """Upsert each person's complete record with the highest ``line_no``, regardless of arrival order."""
    latest = keep_last_per_key(clean_records(records, "persons"), "pid").select(
        *FIELDS["persons"], "line_no"
    )
    writer, reader = upsert_changes(latest, ["pid"], folder, "persons")
    return StreamJob(records.sparkSession, [writer], reader)


def enrich_credits(links: DataFrame, catalog: Catalog, folder: str) -> StreamJob:
    """Append cast links enriched with movies and persons from ``catalog``; quarantine incomplete and orphan links.

    Movies and persons are cleaned once, not per batch. Enriched and quarantined rows are two partitions of one
    commit, so each batch is joined once and written to both atomically.
    """
    movies = materialize(catalog.entities("movies").select("mid", "name"))
    persons = materialize(catalog.entities("persons").drop("line_no"))
    table = VersionedTable(
        links.sparkSession,
        f"{folder}/credits",
        CREDITS_SCHEMA,
        layout=FileLayout(["status"]),
    )

    def enrich_batch(batch_df: DataFrame, label: str) -> None:
        joined = lookup_join(
            lookup_join(batch_df, movies, "mid", "left"), persons, "pid", "left"
        )
        reason = F.when(
            is_complete(ACTING.links), orphan_reason(ACTING, "name", "lname")
        ).otherwise("short")
        classified = joined.withColumn("reason", reason)
        table.add(
            classified.withColumn(
                "status", F.expr("nvl2(reason, 'quarantined', 'enriched')")
            ),
            label,
        )

    stripped = links.withColumns({name: strip(name) for name in FIELDS[ACTING.links]})
    return StreamJob(
        links.sparkSession,
        [for_each_batch(stripped, folder, enrich_batch)],
        lambda: table.read().filter("status = 'enriched'").drop("reason", "status"),
        lambda: table.read()
        .filter("status = 'quarantined'")
        .select("line_no", *FIELDS[ACTING.links], "reason"),
    )


def maintain_collection(lines: DataFrame, collection_path: str) -> StreamJob:
    """Merge streamed (``line_no``, ``file_name``, ``line``) rows of the five catalog files into a movie collection.

    A link may arrive before the entities it references, and person updates propagate to every affected document.
    """
    collection = MovieCollection(lines.sparkSession, collection_path)

    def merge_batch(batch_df: DataFrame, label: str) -> None:
        collection.merge(parse_catalog_lines(batch_df), label, same_files=True)
        collection.table.discard_own_versions()
        collection.archive.table.discard_own_versions()

    return StreamJob(
        lines.sparkSession,
        [for_each_batch(lines, collection_path, merge_batch)],
        collection.documents,
    )
