"""Read the five catalog tables from delimited files, a table of raw lines, or Parquet."""

import logging
import re
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.errors import AmbiguousInputError, MissingInputError
from reelrank.functions.text import delimited_fields
from reelrank.operators.catalog.model import FIELDS, Catalog
from reelrank.plans.lineage import prevent_inlining
from reelrank.sources.filesystem import list_entry_names, get_qualified_url
from reelrank.sources.lines import (
    LINE_ORDER_TYPE,
    find_unused_line_end,
    number_lines,
    add_line_sort_key,
    read_lines,
    write_lines,
)
from reelrank.sources.multiline import join_continued_lines
from reelrank.sources.tables import SCHEMAS, create_empty_df, read_table

log = logging.getLogger(__name__)

# Matches the extensions of delimited files and of the compression codecs that Spark can read.
EXTENSION_PATTERN = r"(?i:(\.(csv|tsv|txt))?(\.(gz|bz2|deflate|lz4|snappy|zst))?)"

BYTE_ORDER_MARK = "\ufeff"


@dataclass(frozen=True)
class CatalogFormat:
    """File naming and delimiter options for the five catalog files.

    A table's source is a file named after it with a suffix matching ``EXTENSION_PATTERN`` (``movies.txt``,
    ``movies.csv.gz``), a folder of part files (``movies/``, ``file_name=movies/``), or the name set in ``file_names``.
    ``multiline`` lets quoted fields span lines; it costs extra passes, and an unbalanced quote merges subsequent lines
    into one record. The line terminator is LF or CRLF, or ``line_end`` if set, which may be ``lines.ANY_LINE_END``.
    """

    file_names: Mapping[str, str] = field(default_factory=dict)
    separator: str = ","
    multiline: bool = False
    line_end: str | None = None

    def holds(self, entry_name: str, table: str) -> bool:
        if table in self.file_names:
            return entry_name == self.file_names[table]
        return bool(
            re.fullmatch(f"file_name={table}|{table}{EXTENSION_PATTERN}", entry_name)
        )

    def records(self, lines: DataFrame) -> DataFrame:
        return split_records(
            join_continued_lines(lines, self.separator) if self.multiline else lines,
            self.separator,
        )


STANDARD_FORMAT = CatalogFormat()


class _ParsedCatalog(Catalog):
    """A catalog whose five tables can also be parsed together in a single scan."""

    def __init__(
        self,
        read_raw: Callable[[str], DataFrame],
        read_stacked: Callable[[], DataFrame],
    ):
        super().__init__(read_raw)
        self._stacked = read_stacked

    def stacked(self) -> DataFrame:
        return self._stacked()


def split_records(lines: DataFrame, separator: str = ",") -> DataFrame:
    """Replace ``line`` with ``fields``, an array with one element per field in the record.

    Leading byte-order marks (BOMs) are stripped from every record. Spark only strips one at the start of a file, which
    would make the result depend on how the lines were split across files, or on whether they were read from a table.
    """
    line, bom = F.col("line"), F.lit(BYTE_ORDER_MARK)
    without_bom = lines.withColumn(
        "line", F.when(line.startswith(bom), F.ltrim(line, bom)).otherwise(line)
    )
    return without_bom.withColumn(
        "fields", prevent_inlining(delimited_fields(line, separator))
    ).drop("line")


def extract_named_fields(records: DataFrame, names: Sequence[str]) -> DataFrame:
    """Extract the leading fields into named columns.

    Missing fields become null, empty fields stay ``''``, and extra fields are ignored.
    """
    return records.selectExpr(
        "line_no",
        *[f"get(fields, {index}) AS {name}" for index, name in enumerate(names)],
    )


def scan_records(
    spark: SparkSession,
    path: str,
    partition_cols: Sequence[str] = (),
    separator: str = ",",
    line_end: str | None = None,
) -> DataFrame:
    """Read all records from headerless delimited files, untrimmed and numbered from 1 in file order.

    ``partition_cols`` lists partition columns of the folder; numbering restarts in each partition.
    """
    records = split_records(
        number_lines(read_lines(spark, path, partition_cols, line_end), partition_cols),
        separator,
    )
    return records.selectExpr(
        *partition_cols, "line_no AS record_no", "size(fields) AS field_count", "fields"
    )


def read_catalog_folder(
    spark: SparkSession,
    folder: str,
    file_format: CatalogFormat = STANDARD_FORMAT,
    numbered: bool = False,
    required: Collection[str] = ("movies",),
) -> Catalog:
    """Read a folder of up to five delimited files. A missing file yields an empty table unless it is ``required``.

    Other files, such as ``movies.csv.bak``, are ignored; multiple files for one table raise an error. ``line_no`` is
    only a sort key unless ``numbered`` is set, which computes actual line numbers at the cost of an extra pass.
    """
    entries = list_entry_names(spark, folder)
    paths = {
        table: [
            f"{folder}/{entry}" for entry in entries if file_format.holds(entry, table)
        ]
        for table in FIELDS
    }
    for table, matches in paths.items():
        if len(matches) > 1:
            raise AmbiguousInputError(f"several {table} files: {', '.join(matches)}")
        if not matches and (table in required or not any(paths.values())):
            raise MissingInputError(f"no {table} file in {folder}")
        if not matches:
            log.warning("no %s file in %s; going on without it", table, folder)

    def read_raw(table: str) -> DataFrame:
        if not paths[table]:
            return create_empty_df(
                spark,
                SCHEMAS[table].replace(
                    "BIGINT", "BIGINT" if numbered else LINE_ORDER_TYPE
                ),
            )
        lines = read_lines(spark, paths[table], line_end=file_format.line_end)
        lines = number_lines(lines) if numbered else add_line_sort_key(lines)
        return extract_named_fields(file_format.records(lines), FIELDS[table])

    def read_all() -> DataFrame:
        table_by_url = {
            f"{get_qualified_url(spark, path)}/": table
            for table, matches in paths.items()
            for path in matches
        }
        lines = read_lines(
            spark,
            [path for matches in paths.values() for path in matches],
            line_end=file_format.line_end,
        )

        def get_table_name(file_url: str) -> str:
            return next(
                table
                for url, table in table_by_url.items()
                if f"{file_url}/".startswith(url)
            )

        return file_format.records(add_line_sort_key(lines, table_name=get_table_name))

    # Numbered and multiline reads scan each table separately: line numbers restart per table, and an unbalanced
    # quote must not carry over into the next table.
    return (
        Catalog(read_raw)
        if numbered or file_format.multiline
        else _ParsedCatalog(read_raw, read_all)
    )


def write_catalog_folder(lines: DataFrame, folder: str) -> CatalogFormat:
    """Write a table of (``line_no``, ``file_name``, ``line``) back to files and return the format for reading them."""
    line_end = find_unused_line_end(lines)
    write_lines(lines, folder, ["file_name"], line_end)
    return CatalogFormat(line_end=line_end)


def parse_catalog_lines(lines: DataFrame) -> Catalog:
    """Parse a table of (``line_no``, ``file_name``, ``line``), where ``file_name`` identifies the catalog table."""
    records = split_records(lines).withColumnRenamed("file_name", "table_name")

    def read_raw(table: str) -> DataFrame:
        return extract_named_fields(
            records.filter(F.col("table_name") == table), FIELDS[table]
        )

    return _ParsedCatalog(read_raw, lambda: records)


def read_catalog_tables(
    spark: SparkSession, data_dir: str, tables: Collection[str] = tuple(FIELDS)
) -> Catalog:
    """Read the Parquet tables in ``data_dir``, already split into fields. Tables not listed in ``tables`` are empty."""

    def read_raw(table: str) -> DataFrame:
        return (
            read_table(spark, data_dir, table)
            if table in tables
            else create_empty_df(spark, SCHEMAS[table])
        )

    return Catalog(read_raw)
