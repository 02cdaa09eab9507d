"""Streaming jobs restarted after a mid-batch failure must produce the same results as the batch queries."""

from datetime import UTC, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from reelrank.queries import streams
from reelrank.queries.shared_sql import NAME_TEXT, RANK_TEXT
from reelrank.sources import versioned
from reelrank.sources.catalog_files import read_catalog_tables
from reelrank.sources.tables import SCHEMAS
from reelrank.streaming import catalog, graph
from reelrank.streaming.job import for_each_batch
from reelrank.streaming.sources import replay_as_stream, watch_folder, watch_text
from tests.awkward_data import generate_edge_case_tables
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    add_line_numbers,
    collect_sorted_rows,
    run_sql,
    fail_before_commit,
)

TABLES = generate_edge_case_tables()


class StreamingSourceDirs:
    """Streaming source directories that receive the edge-case tables in two batches."""

    def __init__(self, spark, root, *tables):
        self.spark = spark
        self.root = root
        self.tables = tables
        self.output = str(root / "output")

    def deliver(self, part):
        for name in self.tables:
            (self.root / name).mkdir(exist_ok=True)
            pq.write_table(
                make_arrow_table(TABLES[name][part::2], SCHEMAS[name]),
                self.root / name / f"{part}.parquet",
            )

    def streams(self):
        return [
            watch_folder(self.spark, str(self.root / name), SCHEMAS[name])
            for name in self.tables
        ]

    def forget_last_batch(self):
        """Simulate a crash after the output is written but before the batch is committed to the checkpoint."""
        commit_files = list(self.root.glob("output/_checkpoints/*/commits/*1*"))
        assert commit_files
        for commit_file in commit_files:
            commit_file.unlink()

    def run_with_stops(self, make_job, sink_table=None):
        self.deliver(0)
        first_batch_rows = collect_sorted_rows(make_job().catch_up())
        self.deliver(1)
        if sink_table:
            with fail_before_commit(f"{sink_table}/_commits"), pytest.raises(
                StreamingQueryException
            ):
                make_job().catch_up()
            assert collect_sorted_rows(make_job().table()) == first_batch_rows
        make_job().catch_up()
        self.forget_last_batch()
        job = make_job()
        job.catch_up()
        return job


@pytest.mark.parametrize(
    ("build", "tables", "commits_to", "statement"),
    [
        (graph.track_degrees, ["edges"], "degrees", streams.STREAM_VERTEX_DEGREES_SQL),
        (
            graph.count_daily_inlinks,
            ["edges"],
            "daily_inlinks",
            streams.STREAM_DAILY_INLINKS_SQL,
        ),
        (graph.refresh_ranks, ["edges"], "ranks", streams.STREAM_PAGERANK_REFRESH_SQL),
        (
            catalog.upsert_persons,
            ["persons"],
            "persons",
            streams.STREAM_PERSON_UPSERT_SQL,
        ),
        (
            catalog.maintain_collection,
            ["catalog_lines"],
            "documents",
            streams.STREAM_MOVIE_COLLECTION_SQL,
        ),
    ],
    ids=["degrees", "daily inlinks", "ranks", "persons", "collection"],
)
def test_processes_input_exactly_once_across_restarts(
    spark, tmp_path, data_folders, build, tables, commits_to, statement
):
    sources = StreamingSourceDirs(spark, tmp_path, *tables)
    job = sources.run_with_stops(
        lambda: build(*sources.streams(), sources.output), commits_to
    )
    assert_matches_sql(job.table(), data_folders["awkward"], statement)


def test_micro_batch_prunes_unaffected_date_partitions(spark, tmp_path):
    def ingest_batch(name, days):
        rows = add_line_numbers(
            (1, 2, datetime(2026, 3, day, tzinfo=UTC)) for day in days
        )
        pq.write_table(
            make_arrow_table(rows, SCHEMAS["edges"]),
            tmp_path / "in" / f"{name}.parquet",
        )
        edges = watch_folder(spark, str(tmp_path / "in"), SCHEMAS["edges"])
        return graph.count_daily_inlinks(edges, str(tmp_path / "out")).catch_up()

    (tmp_path / "in").mkdir()
    ingest_batch("first", [1, 2, 3])
    ingest_batch("second", [2])
    unaffected_files = list(tmp_path.glob("out/*/*/link_date=2026-03-02/*.parquet"))
    for file in unaffected_files:
        file.write_bytes(b"unreadable")
    daily_inlinks = ingest_batch("late", [1, 3]).filter("link_date != '2026-03-02'")
    assert len(unaffected_files) == 4 and collect_sorted_rows(
        daily_inlinks.drop("link_date")
    ) == [(2, 2, 1), (2, 2, 1)]


def test_stream_expires_old_versions_but_retains_those_from_previous_runs(
    spark, tmp_path, monkeypatch
):
    def ingest_batches(src_ids):
        for src in src_ids:
            pq.write_table(
                make_arrow_table([(src, src, 0, None)], SCHEMAS["edges"]),
                tmp_path / "in" / f"{src}.parquet",
            )
        edges = (
            spark.readStream.schema(SCHEMAS["edges"])
            .option("maxFilesPerTrigger", 1)
            .parquet(f"{tmp_path}/in")
        )
        return graph.track_degrees(edges, str(tmp_path)).catch_up(state_partitions=1)

    monkeypatch.setattr(versioned, "UPSERTS_BEFORE_COMPACTION", 1)
    (tmp_path / "in").mkdir()
    ingest_batches([1])
    degrees = ingest_batches(range(2, 7))
    assert collect_sorted_rows(degrees.select("id", "in_degree")) == [
        (0, 6),
        *[(src, 0) for src in range(1, 7)],
    ]
    assert {
        int(folder.name.removeprefix("commit="))
        for folder in tmp_path.glob("degrees/commit=*")
    } == {1, 9, 10, 11}
    assert len(list(tmp_path.glob("degrees/_commits/0*"))) == 4


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (streams.stream_daily_inlinks, streams.STREAM_DAILY_INLINKS_SQL),
        (streams.stream_movie_collection, streams.STREAM_MOVIE_COLLECTION_SQL),
    ],
    ids=["daily inlinks", "collection"],
)
def test_streams_reading_own_tables_do_not_need_expired_versions(
    spark, monkeypatch, data_folders, query, statement
):
    monkeypatch.setattr(versioned, "UPSERTS_BEFORE_COMPACTION", 1)
    assert_matches_sql(
        query(spark, data_folders["awkward"]), data_folders["awkward"], statement
    )


def test_each_edge_line_is_written_or_quarantined_exactly_once(
    spark, tmp_path, data_folders
):
    sources = StreamingSourceDirs(spark, tmp_path, "edge_lines")
    job = sources.run_with_stops(
        lambda: graph.ingest_edges(*sources.streams(), sources.output)
    )
    assert_matches_sql(
        job.table(), data_folders["awkward"], streams.STREAM_EDGE_INGEST_SQL
    )
    assert job.table().count() + job.quarantine().count() == len(TABLES["edge_lines"])


def test_each_credit_is_written_or_quarantined_exactly_once(
    spark, tmp_path, data_folders
):
    sources = StreamingSourceDirs(spark, tmp_path, "cast_links")
    static_tables = read_catalog_tables(spark, data_folders["awkward"])
    job = sources.run_with_stops(
        lambda: catalog.enrich_credits(
            *sources.streams(), static_tables, sources.output
        ),
        "credits",
    )
    assert_matches_sql(
        job.table(), data_folders["awkward"], streams.STREAM_CREDIT_ENRICHMENT_SQL
    )
    assert job.table().count() + job.quarantine().count() == len(TABLES["cast_links"])
    assert {"short", "unknown_movie", "unknown_person"} <= {
        row[-1] for row in collect_sorted_rows(job.quarantine())
    }


def test_joins_ranks_and_names_regardless_of_arrival_order(
    spark, tmp_path, data_folders
):
    sources = StreamingSourceDirs(spark, tmp_path, "rank_lines", "name_lines")
    job = sources.run_with_stops(
        lambda: graph.join_named_ranks(*sources.streams(), sources.output),
        "named_ranks",
    )
    assert_matches_sql(
        job.table(), data_folders["awkward"], streams.STREAM_NAMED_RANKS_SQL
    )
    valid_rows_sql = f"WITH {RANK_TEXT}, {NAME_TEXT} SELECT id FROM text_rank UNION ALL SELECT id FROM text_name"
    line_count = len(TABLES["rank_lines"]) + len(TABLES["name_lines"])
    assert (
        job.quarantine().count()
        == line_count - run_sql(data_folders["awkward"], valid_rows_sql).num_rows
    )


def test_plain_text_files_can_be_ingested(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "crawl.txt").write_text("01 b\nlonely\n")
    job = graph.ingest_edges(
        watch_text(spark, str(tmp_path / "in")), str(tmp_path / "out")
    )
    assert collect_sorted_rows(job.catch_up()) == [("crawl.txt", "01", "b")]
    assert collect_sorted_rows(job.quarantine()) == [("crawl.txt", "lonely", "too_few")]


def test_replay_as_stream_emits_all_rows_across_micro_batches(spark, tmp_path):
    batch_sizes = []
    stream = replay_as_stream(spark.range(0, 900, 1, 5), str(tmp_path / "arrivals"))
    writer = for_each_batch(
        stream, str(tmp_path), lambda batch, _: batch_sizes.append(batch.count())
    )
    writer.trigger(availableNow=True).start().awaitTermination()
    assert len(batch_sizes) == 3 and sum(batch_sizes) == 900
