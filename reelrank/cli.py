"""The command line: one subcommand for each job."""

import argparse
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from reelrank.errors import ReelrankError
from reelrank.functions.text import strip
from reelrank.jobs import ranking
from reelrank.jobs.collection import (
    MovieCollection,
    load_collection,
    look_up_movie,
    merge_delivery,
)
from reelrank.jobs.encoding import VertexDictionary
from reelrank.jobs.search import MovieIndex
from reelrank.jobs.validation import PARSERS, validate_catalog, validate_text_inputs
from reelrank.operators.catalog.documents import audit_documents
from reelrank.operators.catalog.model import FIELDS
from reelrank.operators.graph.pagerank import ITERATIONS, DEFAULT_WEIGHTS, Weights
from reelrank.operators.ranks.lookups import look_up_rank, top_ranks
from reelrank.queries.discovery import discover_queries
from reelrank.session import build_session
from reelrank.sources.catalog_files import CatalogFormat, read_catalog_folder
from reelrank.sources.lines import ANY_LINE_END, number_lines, read_lines
from reelrank.sources.sinks import write_csv, write_json_lines, write_parquet
from reelrank.sources.tables import SCHEMAS, create_empty_df
from reelrank.streaming import catalog as catalog_streams
from reelrank.streaming import graph as graph_streams
from reelrank.streaming.sources import watch_folder

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], DataFrame | None]

WRITERS = {"parquet": write_parquet, "csv": write_csv, "json": write_json_lines}

# Each streaming job, and the tables whose rows it takes as arriving Parquet files.
STREAMS = {
    "edges": (graph_streams.ingest_edges, ["edge_lines"]),
    "degrees": (graph_streams.track_degrees, ["edges"]),
    "daily-inlinks": (graph_streams.count_daily_inlinks, ["edges"]),
    "ranks": (graph_streams.refresh_ranks, ["edges"]),
    "named-ranks": (graph_streams.join_named_ranks, ["rank_lines", "name_lines"]),
    "persons": (catalog_streams.upsert_persons, ["persons"]),
    "movies": (catalog_streams.maintain_collection, ["catalog_lines"]),
}


def load_movies(spark: SparkSession, args: Arguments) -> None:
    """Replace a movie collection by the documents of five delimited files."""
    print(
        f"{load_collection(spark, args.folder, args.collection, _catalog_format(args))} documents"
    )


def merge_movies(spark: SparkSession, args: Arguments) -> None:
    """Merge a delivery of delimited files into a movie collection; the first delivery starts it."""
    merge_delivery(spark, args.folder, args.collection, _catalog_format(args))


def delete_movies(spark: SparkSession, args: Arguments) -> None:
    """Delete movies from a collection and persons from its casts, given files with one id per line."""

    def ids(path: str | None) -> DataFrame:
        lines = (
            read_lines(spark, path, line_end=ANY_LINE_END)
            if path
            else create_empty_df(spark, "line STRING")
        )
        return lines.filter("line != ''").select(strip("line"))

    MovieCollection(spark, args.collection).delete(
        ids(args.movie_ids), ids(args.person_ids)
    )


def index_movies(spark: SparkSession, args: Arguments) -> None:
    """Replace a word index by that of five delimited files."""
    MovieIndex(spark, args.index).build(
        read_catalog_folder(spark, args.folder, _catalog_format(args))
    )


def search_movies(spark: SparkSession, args: Arguments) -> DataFrame:
    """List the movies of a word index that match each search best."""
    return (
        MovieIndex(spark, args.index)
        .search(args.searches)
        .orderBy("search", "position")
    )


def find_movie(spark: SparkSession, args: Arguments) -> DataFrame:
    """Summarise the stored movie with exactly this name."""
    return look_up_movie(spark, args.collection, args.name)


def audit_movies(spark: SparkSession, args: Arguments) -> DataFrame:
    """Check a stored movie collection."""
    return audit_documents(MovieCollection(spark, args.collection).documents())


def check_movies(spark: SparkSession, args: Arguments) -> DataFrame:
    """Quarantine the records of the delimited files that a load would drop."""
    catalog = read_catalog_folder(
        spark, args.folder, _catalog_format(args), numbered=True
    )
    return validate_catalog(catalog, args.quarantine).quarantined


def pagerank(spark: SparkSession, args: Arguments) -> None:
    """Rank the vertices of a text edge list and write sorted rank text."""
    paths = (args.edges, args.ranks, args.quarantine)
    ranking.rank_edge_list(
        spark, *paths, args.iterations, args.weights, args.parts, args.line_end
    )


def encode_edges(spark: SparkSession, args: Arguments) -> None:
    """Rewrite a text edge list with the integer codes of a dictionary, which grows by its new ids."""
    lines = number_lines(read_lines(spark, args.edges, line_end=args.line_end))
    VertexDictionary(spark, args.dictionary).encode(lines, args.coded)


def find_rank(spark: SparkSession, args: Arguments) -> DataFrame:
    """Look up one vertex in rank text."""
    return look_up_rank(
        ranking.register_ranks_view(spark, args.ranks, args.quarantine, args.line_end),
        args.vertex,
    )


def top_vertices(spark: SparkSession, args: Arguments) -> DataFrame:
    """List the highest lines of rank text."""
    return top_ranks(
        ranking.register_ranks_view(spark, args.ranks, args.quarantine, args.line_end),
        args.count,
    )


def sql(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run Spark SQL on the views pageranks and names."""
    return ranking.run_statement(
        spark, args.ranks, args.names, args.statement, args.quarantine, args.line_end
    )


def export_ranks(spark: SparkSession, args: Arguments) -> None:
    """Join rank text to names and write CSV."""
    ranking.export_named_ranks(
        spark, args.ranks, args.names, args.csv, args.quarantine, args.line_end
    )


def rank_and_export(spark: SparkSession, args: Arguments) -> None:
    """Run pagerank and export-ranks in turn, going on from finished rank text."""
    paths = (args.edges, args.names, args.ranks, args.csv, args.quarantine)
    ranking.rank_and_export(spark, *paths, args.iterations, args.weights, args.line_end)


def check_text(spark: SparkSession, args: Arguments) -> DataFrame:
    """Quarantine the lines of edge, rank and name files on which a strict job would fail."""
    paths = {name: path for name in PARSERS if (path := getattr(args, name))}
    inputs = {
        name: number_lines(read_lines(spark, path, line_end=args.line_end))
        for name, path in paths.items()
    }
    return validate_text_inputs(args.quarantine, **inputs).quarantined


def catch_up(spark: SparkSession, args: Arguments) -> DataFrame:
    """Bring a streaming job up to date with the Parquet files that have arrived in <incoming>/<table>/."""
    build, tables = STREAMS[args.job]
    sources = [
        watch_folder(
            spark, f"{args.incoming}/{name}", SCHEMAS[name], args.files_per_batch
        )
        for name in tables
    ]
    return build(*sources, args.folder).catch_up()


def query(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a ready-made query on a folder of Parquet tables."""
    return discover_queries()[args.name](spark, args.data_dir)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="reelrank", description=__doc__)
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        run: Command, operands: str, *options: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = run.__name__.replace("_", "-")
        command = commands.add_parser(
            name, help=run.__doc__, description=run.__doc__, parents=options
        )
        command.set_defaults(run=run)
        for operand in operands.split():
            command.add_argument(operand)
        if run.__annotations__["return"] is DataFrame:
            command.add_argument(
                "--output",
                metavar="FOLDER",
                help="write all rows here instead of printing them",
            )
            command.add_argument(
                "--format", choices=WRITERS, default="parquet", help="of the output"
            )
        return command

    delimited, lenient, walk = (
        argparse.ArgumentParser(add_help=False) for _ in range(3)
    )
    for text_input in (delimited, lenient):
        _add_line_end_option(text_input)
    delimited.add_argument("--separator", default=",")
    delimited.add_argument(
        "--multiline", action="store_true", help="let quoted fields span lines"
    )
    for table in FIELDS:
        delimited.add_argument(
            f"--{table.replace('_', '-')}",
            metavar="FILE",
            help=f"name of the {table} file",
        )
    lenient.add_argument(
        "--quarantine",
        metavar="FOLDER",
        help="set bad lines aside here instead of failing",
    )
    walk.add_argument("--iterations", type=int, default=ITERATIONS)
    walk.add_argument(
        "--weights",
        type=_weights,
        default=DEFAULT_WEIGHTS,
        metavar="STAY,FOLLOW,TELEPORT",
    )

    add(load_movies, "folder collection", delimited)
    add(merge_movies, "folder collection", delimited)
    deleter = add(delete_movies, "collection")
    deleter.add_argument("--movie-ids", metavar="FILE")
    deleter.add_argument("--person-ids", metavar="FILE")
    add(index_movies, "folder index", delimited)
    add(search_movies, "index").add_argument("searches", nargs="+")
    add(find_movie, "collection name")
    add(audit_movies, "collection")
    add(check_movies, "folder quarantine", delimited)
    add(pagerank, "edges ranks", lenient, walk).add_argument(
        "--parts", type=int, help="number of part files"
    )
    _add_line_end_option(add(encode_edges, "edges dictionary coded"))
    add(find_rank, "ranks", lenient).add_argument("vertex", type=int)
    add(top_vertices, "ranks", lenient).add_argument("--count", type=int, default=1)
    add(sql, "ranks names statement", lenient)
    add(export_ranks, "ranks names csv", lenient)
    add(rank_and_export, "edges names ranks csv", lenient, walk)
    checker = add(check_text, "quarantine")
    _add_line_end_option(checker)
    for name in PARSERS:
        checker.add_argument(f"--{name.replace('_', '-')}", metavar="PATH")
    streamer = add(catch_up, "incoming folder")
    streamer.add_argument("--job", choices=STREAMS, required=True)
    streamer.add_argument("--files-per-batch", type=int)
    runner = add(query, "")
    runner.add_argument(
        "name",
        choices=sorted(discover_queries()),
        metavar="name",
        help="one of: %(choices)s",
    )
    runner.add_argument("data_dir")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("reelrank").setLevel(logging.INFO)
    try:
        result = args.run(build_session(args.master), args)
    except ReelrankError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    if result is not None and args.output:
        WRITERS[args.format](result, args.output)
    elif result is not None:
        _print_rows(result)
    return 0


def _print_rows(result: DataFrame) -> None:
    """Print every row, fetching one partition at a time."""
    print("", *result.columns, "", sep=" | ")
    # The result of a statement may have several columns of one name.
    names = [f"column_{number}" for number in range(len(result.columns))]
    count = 0
    for row in (
        result.toDF(*names)
        .selectExpr(*[f"nvl(string({name}), 'NULL')" for name in names])
        .toLocalIterator()
    ):
        print("", *row, "", sep=" | ")
        count += 1
    print(f"{count} rows")


def _add_line_end_option(parser: argparse.ArgumentParser) -> None:
    description = "let a bare CR end a line, too"
    parser.add_argument(
        "--any-line-end",
        dest="line_end",
        action="store_const",
        const=ANY_LINE_END,
        help=description,
    )


def _catalog_format(args: Arguments) -> CatalogFormat:
    file_names = {
        table: getattr(args, table) for table in FIELDS if getattr(args, table)
    }
    return CatalogFormat(file_names, args.separator, args.multiline, args.line_end)


def _weights(text: str) -> Weights:
    try:
        stay, follow, teleport = map(float, text.split(","))
        return Weights(stay, follow, teleport)
    except ValueError as error:
        raise argparse.ArgumentTypeError(str(error)) from error
