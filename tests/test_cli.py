"""End-to-end tests for the command-line interface."""

import pyarrow.parquet as pq
import pytest

from reelrank.cli import main
from reelrank.sources.tables import SCHEMAS
from tests.support import make_arrow_table, get_test_data_dir


@pytest.fixture
def run(spark, capsys):
    def run_command(*args):
        assert main([str(arg) for arg in args]) == 0
        return capsys.readouterr().out.replace(" ", "")

    return run_command


def test_load_merge_find_audit_and_check_movies(run, tmp_path):
    (tmp_path / "films.csv").write_text("1,Ogre (2001),2001,8.1\n2,Short\n")
    (tmp_path / "directors.csv").write_text("20,Al,Moor\n")
    (tmp_path / "director_links.csv").write_text("20,1\n")
    assert "1documents" in run(
        "load-movies", tmp_path, tmp_path / "loaded", "--movies", "films.csv"
    )
    run("merge-movies", tmp_path, tmp_path / "merged", "--movies", "films.csv")
    for collection in ("loaded", "merged"):
        assert "|1|Ogre(2001)|2001|8.1|AlMoor|0|" in run(
            "find-movie", tmp_path / collection, "Ogre (2001)"
        )
    assert "|1|0|1|0|0|1|false|" in run("audit-movies", tmp_path / "loaded")
    assert "|movies|2|short|" in run(
        "check-movies", tmp_path, tmp_path / "bad", "--movies", "films.csv"
    )


def test_search_and_delete_movies_without_source_files(run, tmp_path):
    (tmp_path / "movies.csv").write_text(
        "1,Green Ogre,2001\n2,Ogre-OGRE,2002\n3,Other Title,2003\n"
    )
    (tmp_path / "withdrawn").write_text(" 2 \n9\n")
    run("load-movies", tmp_path, tmp_path / "loaded")
    run("index-movies", tmp_path, tmp_path / "index")
    (tmp_path / "movies.csv").unlink()
    output = run("search-movies", tmp_path / "index", "ogre, Ogre!", "nothing", "")
    assert (
        "|1|2|Ogre-OGRE|0.6462" in output
        and "|2|1|GreenOgre|0.4700" in output
        and "2rows" in output
    )
    run("delete-movies", tmp_path / "loaded", "--movie-ids", tmp_path / "withdrawn")
    assert "0rows" in run("find-movie", tmp_path / "loaded", "Ogre-OGRE")


def test_encode_edges_keeps_ids_stable_across_crawls(run, tmp_path):
    def encode(text):
        (tmp_path / "crawl.txt").write_text(text)
        run(
            "encode-edges",
            tmp_path / "crawl.txt",
            tmp_path / "dictionary",
            tmp_path / "coded",
        )
        return sorted(
            line
            for part_file in tmp_path.glob("coded/part-*")
            for line in part_file.read_text().splitlines()
        )

    assert encode("doc/b 2\n10 2\nlonely\n") == ["0 1", "2 1"]
    assert encode("doc/a doc/b\n02 2\n") == ["3 1", "4 2"]
    files_before = set(tmp_path.rglob("*"))
    encode("doc/a doc/b\n02 2\n")
    assert set(tmp_path.rglob("*")) == files_before


def test_pagerank_reads_crlf_edge_list_and_writes_single_file(run, tmp_path):
    (tmp_path / "edges.txt").write_bytes(b"0 1\r\n0 2\r\n2 3")
    run("pagerank", tmp_path / "edges.txt", tmp_path / "ranks", "--parts", 1)
    [part_file] = tmp_path.glob("ranks/part-*")
    prefixes = [line[:10] for line in part_file.read_text().splitlines()]
    assert prefixes == ["0 0.187616", "1 0.209167", "2 0.271550", "3 0.331665"]


def test_query_and_export_rank_text_files(run, tmp_path):
    ranks_path = tmp_path / "ranks.txt"
    names_path = tmp_path / "names.txt"
    ranks_path.write_text("0 0.10\n1 0.20\n2 0.30\n3 0.40\n4 0.40\n")
    names_path.write_text('0 Ada\n1 Lin\n2 Mary Ann\n3 a,"b"\n')
    assert "|0.3|" in run("find-rank", ranks_path, 2)
    assert "|3|0.4|\n1rows" in run("top-vertices", ranks_path)
    assert "|Lin|" in run(
        "sql",
        ranks_path,
        names_path,
        "SELECT name FROM pageranks JOIN names USING (id) WHERE id = 1",
    )
    assert "|edge_lines|3|2MaryAnn|too_many|" in run(
        "check-text", tmp_path / "bad", "--edge-lines", names_path
    )
    run("export-ranks", ranks_path, names_path, tmp_path / "csv")
    [part_file] = tmp_path.glob("csv/part-*")
    header, *lines = part_file.read_text().splitlines()
    assert (header, sorted(lines)) == (
        "id,name,page_rank",
        ["0,Ada,0.1", "1,Lin,0.2", "2,Mary,0.3", '3,"a,""b""",0.4'],
    )


def test_catch_up_processes_each_new_file(run, tmp_path):
    (tmp_path / "edges").mkdir()
    for line_no in (1, 2):
        pq.write_table(
            make_arrow_table([(line_no, 5, 6, None)], SCHEMAS["edges"]),
            tmp_path / f"edges/{line_no}.parquet",
        )
        assert f"|5|{line_no}|0|false|" in run(
            "catch-up", tmp_path, tmp_path / "degrees", "--job", "degrees"
        )


def test_builtin_query_writes_parquet(run, tmp_path):
    run(
        "query",
        "graph_profile",
        get_test_data_dir("sf0.001"),
        "--output",
        tmp_path / "profile",
    )
    assert pq.read_table(tmp_path / "profile").num_rows == 1


def test_reads_cr_line_endings_and_does_not_truncate_large_results(run, tmp_path):
    ranks_path = tmp_path / "ranks.txt"
    names_path = tmp_path / "names.txt"
    ranks_path.write_bytes("".join(f"{n} 0.5\r" for n in range(350)).encode())
    names_path.write_text("0 Ada\n")
    output = run("top-vertices", ranks_path, "--count", 300, "--any-line-end")
    assert output.count("|0.5|") == 300 and "300rows" in output
    options = ("--any-line-end", "--output", tmp_path / "csv", "--format", "csv")
    run("sql", ranks_path, names_path, "SELECT id FROM pageranks", *options)
    [part_file] = tmp_path.glob("csv/part-*")
    assert part_file.read_text().split() == ["id", *map(str, range(350))]


def test_missing_input_prints_error_and_returns_exit_code_one(spark, tmp_path, capsys):
    assert (
        main(["pagerank", str(tmp_path / "absent.txt"), str(tmp_path / "ranks")]) == 1
    )
    assert "no such file" in capsys.readouterr().err
