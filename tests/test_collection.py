"""Tests for loading, searching and merging the movie collection. The malformed CSV files are synthetic."""

import json

import pyarrow.parquet as pq
import pytest

from reelrank.errors import (
    AmbiguousInputError,
    EmptyInputError,
    MissingInputError,
    StateMismatchError,
)
from reelrank.jobs.catalog_exports import export_documents_as_json, store_typed_movies
from reelrank.jobs.collection import (
    MovieCollection,
    load_collection,
    look_up_movie,
    merge_delivery,
)
from reelrank.jobs.validation import validate_catalog
from reelrank.operators.catalog.documents import build_documents
from reelrank.queries.collection import (
    MOVIE_COLLECTION_UPSERT_SQL,
    movie_collection_load,
    movie_collection_upsert,
)
from reelrank.queries.streams import (
    STREAM_MOVIE_COLLECTION_SQL,
    stream_movie_collection,
)
from reelrank.sources import versioned
from reelrank.sources.catalog_files import CatalogFormat, read_catalog_folder
from reelrank.sources.lines import ANY_LINE_END
from tests.support import (
    assert_matches_sql,
    make_catalog,
    get_executed_plan,
    add_line_numbers,
    collect_sorted_rows,
    fail_before_commit,
    table,
    write_data_folder,
)

FILES = {
    "movies": [
        "id,name,year,rank",
        "1,Ogre (2001),2001,8.1",
        "2,Old Title,1990,5.0",
        '3,"Good, ""Bad""",1966,',
        "10,Twin,2003",
        "5,Too Short",
        "2, Twin ,1991,6.0,extra",
        "6,Hello, World,1999,7.0",
        "1,Ignored",
    ],
    "persons": ["10,Ann,Old,F", "11,Bo,Li,", "12,Cy,Short", "10,Ann,New,F"],
    "directors": ["20,Al,Moor", "21,Dee,Ray", "22,Solo"],
    "cast_links": [
        "11,1,Second",
        "10,1,First",
        "10,1,First",
        "12,1,Gone",
        "10,99,Gone",
        "10,01,Gone",
        "10,2,",
        "11,3",
    ],
    "director_links": ["20,1", "21,1", "22,1", "21,10", "21,10", "20,99"],
}
ANN = ("10", "Ann", "New", "F")
BO = ("11", "Bo", "Li", "")
AL = ("20", "Al", "Moor")
DEE = ("21", "Dee", "Ray")
DOCUMENTS = [
    (
        "1",
        "Ogre (2001)",
        "2001",
        "8.1",
        [(*BO, "Second"), (*ANN, "First"), (*ANN, "First")],
        [AL, DEE],
    ),
    ("10", "Twin", "2003", None, [], [DEE, DEE]),
    ("2", "Twin", "1991", "6.0", [(*ANN, "")], []),
    ("3", 'Good, "Bad"', "1966", "", [], []),
    ("6", "Hello", "World", "1999", [], []),
    ("id", "name", "year", "rank", [], []),
]


def write_csv_files(folder, files):
    folder.mkdir()
    for name, lines in files.items():
        (folder / f"{name}.txt").write_text("".join(f"{line}\n" for line in lines))
    return str(folder)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_csv_files(tmp_path_factory.mktemp("catalog") / "files", FILES)


@pytest.fixture(scope="module")
def loaded(spark, folder, tmp_path_factory):
    path = tmp_path_factory.mktemp("collection")
    assert load_collection(spark, folder, str(path)) == 6
    return path


def test_load_builds_documents_from_malformed_csv(spark, loaded):
    assert (
        collect_sorted_rows(MovieCollection(spark, str(loaded)).documents())
        == DOCUMENTS
    )


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("Ogre (2001)", [("1", "Ogre (2001)", "2001", "8.1", "Al Moor, Dee Ray", 3)]),
        ("Twin", [("10", "Twin", "2003", None, "Dee Ray, Dee Ray", 0)]),
        ("Hello", [("6", "Hello", "World", "1999", "", 0)]),
        ("twin", []),
    ],
)
def test_lookup_returns_exact_match_with_smallest_id(
    spark, loaded, caplog, name, expected
):
    assert collect_sorted_rows(look_up_movie(spark, str(loaded), name)) == expected
    assert ("no movie is named" in caplog.text) == (not expected)


def test_lookup_prunes_other_buckets(spark, folder, tmp_path):
    load_collection(spark, folder, str(tmp_path))
    files = list(tmp_path.rglob("*.parquet"))
    target_bucket = next(
        file.parent for file in files if b"Ogre (2001)" in file.read_bytes()
    )
    other_files = [file for file in files if file.parent != target_bucket]
    for file in other_files:
        file.write_bytes(b"unreadable")
    assert (
        other_files and look_up_movie(spark, str(tmp_path), "Ogre (2001)").count() == 1
    )


def test_bucket_files_are_range_partitioned_by_name(spark, like_a_cluster, tmp_path):
    movies = [
        (str(n), f"title {n * 7919 % 1000}" if n % 3 else "Untitled", "2000", "")
        for n in range(3000)
    ]
    MovieCollection(spark, str(tmp_path)).replace(make_catalog(spark, movies=movies))
    buckets = list(tmp_path.glob("documents/*/*/bucket=*"))
    assert len(buckets) == 8
    for bucket in buckets:
        names_per_file = [
            pq.ParquetFile(file).read()["name"].to_pylist()
            for file in sorted(bucket.glob("*.parquet"))
        ]
        names = [name for names_in_file in names_per_file for name in names_in_file]
        assert names == sorted(names) and max(map(len, names_per_file)) < 700


def test_lookup_raises_when_collection_is_missing(spark, tmp_path):
    with pytest.raises(MissingInputError):
        look_up_movie(spark, str(tmp_path), "Twin")


@pytest.mark.parametrize(
    "missing", [("persons", "director_links"), ("cast_links", "directors")]
)
def test_missing_optional_files_produce_empty_arrays_and_warnings(
    spark, tmp_path, caplog, missing
):
    input_dir = write_csv_files(
        tmp_path / "in",
        {name: lines for name, lines in FILES.items() if name not in missing},
    )
    load_collection(spark, input_dir, str(tmp_path / "out"))
    documents_df = MovieCollection(spark, str(tmp_path / "out")).documents()
    assert collect_sorted_rows(documents_df) == [
        (*row[:4], [], []) for row in DOCUMENTS
    ]
    assert all(f"no {name} file" in caplog.text for name in missing)


def test_load_overwrites_collection_only_when_input_is_valid(spark, folder, tmp_path):
    path = str(tmp_path / "out")
    load_collection(spark, folder, path)
    with pytest.raises(MissingInputError):
        load_collection(
            spark,
            write_csv_files(tmp_path / "none", {"persons": FILES["persons"]}),
            path,
        )
    with pytest.raises(EmptyInputError):
        load_collection(
            spark,
            write_csv_files(tmp_path / "short", {"movies": ["", "5,Too Short"]}),
            path,
        )
    assert collect_sorted_rows(MovieCollection(spark, path).documents()) == DOCUMENTS
    load_collection(
        spark, write_csv_files(tmp_path / "one", {"movies": ["7,Only,2000"]}), path
    )
    assert collect_sorted_rows(MovieCollection(spark, path).documents()) == [
        ("7", "Only", "2000", None, [], [])
    ]


def test_file_names_separator_and_multiline_are_configurable(spark, tmp_path):
    input_dir = write_csv_files(
        tmp_path / "in", {"Films": ['1|"Two', 'lines"|1999', "2|a,b|2000|5"]}
    )
    load_collection(
        spark,
        input_dir,
        str(tmp_path / "out"),
        CatalogFormat({"movies": "Films.txt"}, "|", multiline=True),
    )
    documents = collect_sorted_rows(
        MovieCollection(spark, str(tmp_path / "out")).documents()
    )
    assert [row[:4] for row in documents] == [
        ("1", "Two\nlines", "1999", None),
        ("2", "a,b", "2000", "5"),
    ]


def test_json_export_writes_null_ranks_and_empty_arrays(spark, folder, tmp_path):
    assert (
        collect_sorted_rows(
            export_documents_as_json(read_catalog_folder(spark, folder), str(tmp_path))
        )
        == DOCUMENTS
    )
    documents = [
        json.loads(line)
        for part_file in tmp_path.glob("part-*")
        for line in part_file.read_text().splitlines()
    ]
    unranked_movie = next(document for document in documents if document["_id"] == "10")
    assert (unranked_movie["rank"], unranked_movie["cast"]) == (None, [])


def test_typed_movies_are_repaired_and_flagged_rows_written_for_review(
    spark, folder, tmp_path
):
    typed_df = store_typed_movies(
        read_catalog_folder(spark, folder, numbered=True),
        f"{tmp_path}/t",
        f"{tmp_path}/review",
    )
    assert collect_sorted_rows(typed_df)[-3:] == [
        ("3", 'Good, "Bad"', 1966, None, []),
        ("6", "Hello, World", 1999, None, ["shifted"]),
        ("id", "name", None, None, ["bad_year", "bad_rating"]),
    ]
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/review")) == [
        (1, "id", "name", "year", "rank", ["bad_year", "bad_rating"]),
        (8, "6", "Hello", "World", "1999", ["shifted"]),
    ]


def test_validation_accounts_for_every_row(spark, folder, tmp_path):
    report = validate_catalog(
        read_catalog_folder(spark, folder, numbered=True), str(tmp_path)
    )
    assert report.counts == {
        "movies": (9, 6, 3),
        "persons": (4, 2, 2),
        "directors": (3, 2, 1),
        "cast_links": (8, 4, 4),
        "director_links": (6, 4, 2),
    }
    assert (
        "cast_links",
        6,
        "unknown_movie",
        ["10", "01", "Gone"],
    ) in collect_sorted_rows(report.quarantined)


@pytest.fixture
def deliveries(spark):
    first = make_catalog(
        spark,
        movies=[
            ("1", "A", "1990", None),
            ("2", "B", "1991", "5"),
            ("4", "Untouched", "1993", ""),
        ],
        persons=[("p", "Ann", "Old", "F")],
        cast_links=[
            ("q", "1", "waits for q"),
            ("p", "2", "early"),
            ("p", "3", "waits for 3"),
        ],
    )
    second = make_catalog(
        spark,
        movies=[("3", "C", "1992", None)],
        persons=[("p", "Ann", "New", "F"), ("q", "Bo", "Li", "M")],
        cast_links=[("p", "3", "late")],
    )
    return first, second


MERGED_DOCUMENTS = [
    ("1", "A", "1990", None, [("q", "Bo", "Li", "M", "waits for q")], []),
    ("2", "B", "1991", "5", [("p", "Ann", "New", "F", "early")], []),
    (
        "3",
        "C",
        "1992",
        None,
        [("p", "Ann", "New", "F", "waits for 3"), ("p", "Ann", "New", "F", "late")],
        [],
    ),
    ("4", "Untouched", "1993", "", [], []),
]


def test_merge_is_idempotent_and_rewrites_only_affected_documents(
    spark, tmp_path, deliveries
):
    collection = MovieCollection(spark, str(tmp_path))
    for delivery in (*deliveries, *deliveries):
        collection.merge(delivery)
    assert collect_sorted_rows(collection.documents()) == MERGED_DOCUMENTS
    rewritten_df = collection.table.read_commits(collection.table.commits()[1:])
    assert collect_sorted_rows(rewritten_df.select("_id")) == [("1",), ("2",), ("3",)]


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (movie_collection_upsert, MOVIE_COLLECTION_UPSERT_SQL),
        (stream_movie_collection, STREAM_MOVIE_COLLECTION_SQL),
    ],
    ids=["later delivery", "pieces of the same files"],
)
def test_incremental_upsert_matches_full_load(spark, data_folders, query, statement):
    assert_matches_sql(
        query(spark, data_folders["awkward"]), data_folders["awkward"], statement
    )


def test_interrupted_merge_leaves_documents_unchanged_and_completes_on_retry(
    spark, tmp_path, deliveries
):
    collection = MovieCollection(spark, str(tmp_path))
    collection.merge(deliveries[0])
    documents_before = collect_sorted_rows(collection.documents())
    with fail_before_commit("documents/_commits"), pytest.raises(InterruptedError):
        collection.merge(deliveries[1])
    assert collect_sorted_rows(collection.documents()) == documents_before
    MovieCollection(spark, str(tmp_path)).merge(deliveries[1])
    assert collect_sorted_rows(collection.documents()) == MERGED_DOCUMENTS


def test_renamed_movie_is_found_only_by_new_name(spark, tmp_path):
    collection = MovieCollection(spark, str(tmp_path))
    for name in ("Before", "After"):
        collection.merge(make_catalog(spark, movies=[("1", name, "1990", None)]))
    assert (collection.find("Before").count(), collection.find("After").count()) == (
        0,
        1,
    )


def test_merge_raises_when_collection_has_no_archived_records(
    spark, tmp_path, deliveries
):
    collection = MovieCollection(spark, str(tmp_path))
    collection.replace(deliveries[0])
    with pytest.raises(StateMismatchError):
        collection.merge(deliveries[1])


def test_merge_accepts_persons_only_delivery_after_initial_load(
    spark, folder, tmp_path
):
    path = str(tmp_path / "out")
    delivery_dir = write_csv_files(tmp_path / "later", {"persons": ["12,Cy,Whole,M"]})
    with pytest.raises(MissingInputError):
        merge_delivery(spark, delivery_dir, path)
    load_collection(spark, folder, path)
    merge_delivery(spark, delivery_dir, path)
    updated_movie, *other_movies = collect_sorted_rows(
        MovieCollection(spark, path).documents()
    )
    assert (
        updated_movie[4] == [*DOCUMENTS[0][4], ("12", "Cy", "Whole", "M", "Gone")]
        and other_movies == DOCUMENTS[1:]
    )


def test_merge_prunes_unaffected_buckets(spark, tmp_path):
    ids = [str(n) for n in range(200)]
    collection = MovieCollection(spark, str(tmp_path))
    entities = {
        "movies": [(n, "Title", "2000", None) for n in ids],
        "persons": [(n, "A", "Old", "") for n in ids],
    }
    collection.load(
        make_catalog(spark, **entities, cast_links=[(n, n, "") for n in ids])
    )
    files = list(tmp_path.glob("records/**/*.parquet"))
    unaffected_files = [
        file
        for file in files
        if "7" not in pq.ParquetFile(file).read()["first"].to_pylist()
    ]
    for file in unaffected_files:
        file.write_bytes(b"unreadable")
    collection.merge(make_catalog(spark, persons=[("7", "A", "New", "")]))
    assert (len(files), len(unaffected_files)) == (24, 21)
    assert collect_sorted_rows(
        collection.documents().filter("`cast`[0].lname = 'New'").select("_id")
    ) == [("7",)]


def test_archived_credits_are_not_broadcast_despite_smaller_size_estimate(
    spark, tmp_path
):
    persons = [(str(n), f"First {n}", f"Last {n}", "") for n in range(3000)]
    archive = MovieCollection(spark, str(tmp_path)).archive
    catalog = make_catalog(
        spark,
        movies=[("1", "A", "1990", None)],
        persons=persons,
        cast_links=[("7", "1", "")] * 50,
    )
    archive.replace(catalog, needs_movies=True)
    plan = get_executed_plan(build_documents(archive.everything()))
    assert "BuildRight" in plan and "BuildLeft" not in plan


def test_compaction_preserves_delivery_order(spark, tmp_path, monkeypatch, deliveries):
    monkeypatch.setattr(versioned, "UPSERTS_BEFORE_COMPACTION", 1)
    collection = MovieCollection(spark, str(tmp_path))
    for delivery in (
        *deliveries,
        deliveries[0],
        make_catalog(spark, movies=[("3", "C", "1992", None)]),
    ):
        collection.merge(delivery)
    assert collect_sorted_rows(collection.documents()) == MERGED_DOCUMENTS
    assert (
        collection.archive.table.commits()[-1].kind == versioned.CommitKind.COMPACTION
    )


def test_merge_recovers_load_interrupted_between_archive_and_document_commits(
    spark, tmp_path, deliveries
):
    collection = MovieCollection(spark, str(tmp_path))
    collection.load(make_catalog(spark, movies=[("old", "Gone", "1900", None)]))
    with fail_before_commit("documents/_commits"), pytest.raises(InterruptedError):
        collection.load(deliveries[0])
    collection.merge(deliveries[1])
    assert collect_sorted_rows(collection.documents()) == MERGED_DOCUMENTS


def test_reader_ignores_backup_files_and_rejects_ambiguous_input(spark, tmp_path):
    folder = write_csv_files(tmp_path / "in", {"movies": ["1,Fresh,2000"]})
    (tmp_path / "in" / "movies.txt.bak").write_text("1,Stale,2000\n")
    records_df = read_catalog_folder(spark, folder).records("movies")
    assert collect_sorted_rows(records_df.select("name")) == [("Fresh",)]
    assert dict(records_df.dtypes)["line_no"] == "struct<part:bigint,serial:bigint>"
    (tmp_path / "in" / "movies.csv").write_text("1,Other,2000\n")
    with pytest.raises(AmbiguousInputError):
        read_catalog_folder(spark, folder)


def test_part_files_are_read_in_name_order_with_mixed_line_endings(
    spark, tmp_path, configure
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "100",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    movies_dir = tmp_path / "odd name é%" / "movies"
    movies_dir.mkdir(parents=True)
    for name, movie_ids in {
        "a b": range(5),
        "b": range(5, 90),
        "c": range(90, 99),
    }.items():
        (movies_dir / name).write_bytes(
            "".join(
                f"{n},x,y" + ("\n", "\r\n", "\r")[n % 3] for n in movie_ids
            ).encode()
        )
    catalog = read_catalog_folder(
        spark, str(movies_dir.parent), CatalogFormat(line_end=ANY_LINE_END)
    )
    for records_df in (
        catalog.records("movies"),
        catalog.stacked().selectExpr("line_no", "fields[0] AS mid"),
    ):
        assert [
            int(row.mid) for row in records_df.orderBy("line_no").collect()
        ] == list(range(99))


def test_batch_and_streaming_loads_strip_byte_order_marks(spark, tmp_path):
    lines = ["\ufeff1,First,2000", "1,Second,2000", "\ufeff2,Third,2000"]
    data_dir = write_data_folder(
        tmp_path,
        {"catalog_lines": add_line_numbers(("movies", line) for line in lines)},
    )
    for query in (movie_collection_load, stream_movie_collection):
        assert [row[:2] for row in collect_sorted_rows(query(spark, data_dir))] == [
            ("1", "Second"),
            ("2", "Third"),
        ]


def test_delete_is_retryable_idempotent_and_persists_across_merges(
    spark, folder, tmp_path
):
    load_collection(spark, folder, str(tmp_path))
    collection = MovieCollection(spark, str(tmp_path))
    id_dfs = [
        table(spark, [(existing_id,), (existing_id,), ("20",), (None,)], "id STRING")
        for existing_id in ("2", "10")
    ]
    with fail_before_commit("documents/_commits"), pytest.raises(InterruptedError):
        collection.delete(*id_dfs)
    assert collect_sorted_rows(collection.documents()) == DOCUMENTS
    collection.delete(*id_dfs)
    commits = collection.table.commits()
    collection.delete(*id_dfs)
    assert collection.table.commits() == commits
    collection.merge(
        make_catalog(
            spark, cast_links=[("11", "2", "Too late"), ("10", "1", "Too late")]
        )
    )
    updated_movie = (*DOCUMENTS[0][:4], [(*BO, "Second")], [AL, DEE])
    assert collect_sorted_rows(collection.documents()) == [
        updated_movie,
        DOCUMENTS[1],
        *DOCUMENTS[3:],
    ]
