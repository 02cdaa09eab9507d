"""Tests for text file I/O and versioned tables. The corrupt bytes and malformed lines are synthetic."""

import csv
import gzip
import io
import random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from reelrank.errors import MalformedLineError, MissingInputError
from reelrank.sources import sinks, versioned
from reelrank.sources.catalog_files import scan_records, split_records
from reelrank.sources.filesystem import rename
from reelrank.sources.graph_files import (
    read_edge_list,
    read_names,
    read_rank_listing,
    read_ranks,
    read_weighted_links,
)
from reelrank.sources.lines import number_lines, read_lines
from reelrank.sources.multiline import join_continued_lines
from reelrank.sources.sinks import read_csv, write_csv, write_rank_text
from reelrank.sources.tables import LINES_SCHEMA
from reelrank.sources.versioned import VersionedTable, compute_content_hash
from tests.support import add_line_numbers, collect_sorted_rows, table

ID_VALUE_SCHEMA = "id INT, value STRING"


def test_lines_are_numbered_across_splits_and_files(spark, tmp_path, configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    lines = [f"line {n}" if n % 50 else "" for n in range(900)]
    (tmp_path / "a.txt").write_text("".join(f"{line}\n" for line in lines[:400]))
    (tmp_path / "b.txt.gz").write_bytes(
        gzip.compress("\n".join(lines[400:410]).encode())
    )
    (tmp_path / "c.txt").write_bytes("\r\n".join(lines[410:]).encode())
    assert collect_sorted_rows(
        number_lines(read_lines(spark, str(tmp_path)))
    ) == add_line_numbers(lines)


def test_invalid_bytes_decode_to_replacement_character(spark, tmp_path):
    (tmp_path / "movies.txt").write_bytes(b'1,Caf\xe9,\xff\r\n\n"a,b",\n')
    assert collect_sorted_rows(scan_records(spark, str(tmp_path))) == [
        (1, 3, ["1", "Caf\N{REPLACEMENT CHARACTER}", "\N{REPLACEMENT CHARACTER}"]),
        (2, 0, []),
        (3, 2, ["a,b", ""]),
    ]


@pytest.mark.parametrize("seed", [1, 2])
def test_multiline_records_match_python_csv_reader(spark, like_a_cluster, seed):
    text = "".join(random.Random(seed).choices('ab,,""\n\n', k=4000)) + "z"
    records = split_records(
        join_continued_lines(
            table(spark, add_line_numbers(text.split("\n")), LINES_SCHEMA)
        )
    )
    assert [fields for _, fields in collect_sorted_rows(records)] == list(
        csv.reader(io.StringIO(text))
    )


@pytest.mark.parametrize(
    ("read", "line", "reason"),
    [
        (read_edge_list, "", "blank"),
        (read_edge_list, "a,b", "too_few"),
        (read_edge_list, "# a b", "too_many"),
        (read_ranks, "x 0.1", "bad_id"),
        (read_ranks, "5 n/a", "bad_rank"),
        (read_names, "4294967296 Ann", "bad_id"),
    ],
)
def test_malformed_line_fails_strict_read_and_is_quarantined_otherwise(
    spark, tmp_path, read, line, reason
):
    source_path = tmp_path / "input.txt"
    quarantine_path = str(tmp_path / "quarantine")
    source_path.write_text(f"1 2\n{line}\n3 4\n")
    with pytest.raises(MalformedLineError, match=reason):
        read(spark, str(source_path))
    assert read(spark, str(source_path), quarantine_path).count() == 2
    assert collect_sorted_rows(
        spark.read.parquet(quarantine_path).select("line", "reason")
    ) == [(line, reason)]


def test_read_weighted_links_scans_source_once_and_quarantines_duplicate_malformed_lines(
    spark, tmp_path
):
    source_path = tmp_path / "input.txt"
    quarantine_path = str(tmp_path / "quarantine")
    source_path.write_text("1 2\n1 2 3\n1\t2\n1 2 3\n\n01 2\n")
    with pytest.raises(MalformedLineError):
        read_weighted_links(spark, str(source_path))
    links = read_weighted_links(spark, str(source_path), quarantine_path)
    source_path.write_text("")
    assert collect_sorted_rows(links) == [("01", "2", 1), ("1", "2", 2)]
    assert collect_sorted_rows(spark.read.parquet(quarantine_path).drop("file")) == [
        ("", "blank"),
        *[("1 2 3", "too_many")] * 2,
    ]


def test_missing_file_raises_error(spark, tmp_path):
    with pytest.raises(MissingInputError):
        read_edge_list(spark, str(tmp_path / "absent.txt"))


@pytest.mark.parametrize("parts", [None, 1, 3])
def test_rank_text_is_sorted_lexicographically_and_preserves_precision(
    spark, like_a_cluster, tmp_path, parts
):
    ranks = [(vertex, 1 / (3 + vertex) ** 5) for vertex in range(120)]
    write_rank_text(
        table(spark, ranks, "id BIGINT, page_rank DOUBLE"), str(tmp_path / "out"), parts
    )
    sorted_ranks = sorted((str(vertex), rank) for vertex, rank in ranks)
    assert collect_sorted_rows(read_rank_listing(spark, str(tmp_path / "out"))) == [
        (*row, n) for n, row in enumerate(sorted_ranks, 1)
    ]
    assert len(list(tmp_path.glob("out/part-*"))) == (parts or 7)


def test_export_replaces_target_only_on_success_and_keeps_backup(spark, tmp_path):
    target_path = tmp_path / "export"
    target_path.write_text("a plain file")
    with pytest.raises(PySparkException):
        write_csv(
            spark.range(4).selectExpr("if(id = 3, raise_error('stop'), id)"),
            str(target_path),
        )
    assert target_path.read_text() == "a plain file"
    write_csv(table(spark, [(1, "a")], ID_VALUE_SCHEMA), str(target_path))
    assert collect_sorted_rows(read_csv(spark, str(target_path), ID_VALUE_SCHEMA)) == [
        (1, "a")
    ]
    assert [backup.read_text() for backup in tmp_path.glob("export.replaced-*")] == [
        "a plain file"
    ]


def test_export_interrupted_between_renames_is_recovered_by_next_run(
    spark, tmp_path, monkeypatch
):
    target_path = str(tmp_path / "export")
    failing_df = spark.range(4).selectExpr("if(id = 3, raise_error('stop'), id)")

    def fail_on_rename_to_target(spark, path, new_path):
        if new_path == target_path:
            raise InterruptedError
        rename(spark, path, new_path)

    with pytest.raises(PySparkException):
        write_csv(failing_df, target_path)
    assert not (tmp_path / "export").exists()
    write_csv(table(spark, [(1, "old")], ID_VALUE_SCHEMA), target_path)
    with monkeypatch.context() as patcher, pytest.raises(InterruptedError):
        patcher.setattr(sinks, "rename", fail_on_rename_to_target)
        write_csv(table(spark, [(1, "new")], ID_VALUE_SCHEMA), target_path)
    with pytest.raises(PySparkException):
        write_csv(failing_df, target_path)
    assert collect_sorted_rows(read_csv(spark, target_path, ID_VALUE_SCHEMA)) == [
        (1, "new")
    ]


def test_versioned_table_upsert_is_idempotent_per_label(spark, tmp_path):
    versioned_table = VersionedTable(spark, str(tmp_path), ID_VALUE_SCHEMA, ["id"])
    assert collect_sorted_rows(versioned_table.read()) == []
    versioned_table.replace(table(spark, [(1, "a"), (2, "b")], ID_VALUE_SCHEMA))
    assert versioned_table.add(
        table(spark, [(2, "first"), (3, "c")], ID_VALUE_SCHEMA), "first"
    )
    assert versioned_table.add(table(spark, [(2, None)], ID_VALUE_SCHEMA), "second")
    assert not versioned_table.add(
        table(spark, [(2, "first"), (3, "c")], ID_VALUE_SCHEMA), "first"
    )
    assert collect_sorted_rows(versioned_table.read()) == [
        (1, "a"),
        (2, None),
        (3, "c"),
    ]


def test_replacing_table_resets_applied_labels(spark, tmp_path):
    versioned_table = VersionedTable(spark, str(tmp_path), ID_VALUE_SCHEMA, ["id"])
    versioned_table.add(table(spark, [(1, "delivered")], ID_VALUE_SCHEMA), "delivery")
    versioned_table.replace(table(spark, [(1, "a")], ID_VALUE_SCHEMA))
    assert versioned_table.add(
        table(spark, [(1, "delivered")], ID_VALUE_SCHEMA), "delivery"
    )
    assert collect_sorted_rows(versioned_table.read()) == [(1, "delivered")]


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    versioned_table = VersionedTable(spark, str(tmp_path), ID_VALUE_SCHEMA, ["id"])
    versioned_table.replace(table(spark, [(1, "a")], ID_VALUE_SCHEMA))
    failing_df = spark.range(4).select(
        F.col("id").cast("int"), F.expr("if(id = 3, raise_error('stop'), 'b') AS value")
    )
    with pytest.raises(PySparkException):
        versioned_table.add(failing_df, "delivery")
    assert collect_sorted_rows(versioned_table.read()) == [(1, "a")]
    assert versioned_table.add(table(spark, [(1, "b")], ID_VALUE_SCHEMA), "delivery")
    assert collect_sorted_rows(versioned_table.read()) == [(1, "b")]
    assert versioned_table.unused_folders() == [f"{tmp_path}/commit=2"]


def test_upserts_are_compacted_without_losing_rows_or_labels(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned, "UPSERTS_BEFORE_COMPACTION", 2)
    versioned_table = VersionedTable(spark, str(tmp_path), ID_VALUE_SCHEMA, ["id"])
    for n in range(1, 5):
        versioned_table.add(
            table(spark, [(0, str(n)), (n, "x")], ID_VALUE_SCHEMA), f"batch-{n}"
        )
    assert collect_sorted_rows(versioned_table.read()) == [
        (0, "4"),
        *[(n, "x") for n in range(1, 5)],
    ]
    assert len(versioned_table.unused_folders()) == 3
    assert versioned_table.has("batch-1")


def test_content_hash_ignores_row_order_but_not_duplicates_or_null_positions(spark):
    def hash_rows(*rows):
        return compute_content_hash(table(spark, rows, "a STRING, b STRING"))

    row_a, row_b = ("x", None), (None, "x")
    assert hash_rows(row_a, row_b) == hash_rows(row_b, row_a)
    assert (
        len(
            {
                hash_rows(),
                hash_rows(row_a),
                hash_rows(row_b),
                hash_rows(row_a, row_a),
                hash_rows(row_b, row_b),
            }
        )
        == 5
    )
