"""Pre-run input validation: report which records would be dropped or would fail a job, and why."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.errors import MissingInputError
from reelrank.operators.catalog.model import FIELDS, Catalog
from reelrank.operators.catalog.quality import classify_rows
from reelrank.operators.relational import union_by_name
from reelrank.sources.graph_files import (
    parse_edges,
    parse_names,
    parse_ranks,
    get_rejected_lines,
)
from reelrank.sources.sinks import write_parquet

log = logging.getLogger(__name__)

PARSERS = {
    "edge_lines": parse_edges,
    "rank_lines": parse_ranks,
    "name_lines": parse_names,
}


class RowCounts(NamedTuple):
    read: int
    kept: int
    dropped: int


@dataclass(frozen=True)
class ValidationResult:
    """The quarantine table as read back from storage, and the row counts for each input."""

    quarantined: DataFrame
    counts: dict[str, RowCounts]


def validate_catalog(catalog: Catalog, quarantine_path: str) -> ValidationResult:
    """Quarantine incomplete records, superseded entities and orphan links, with their fields and rejection reason."""
    inputs = {table: catalog.raw(table) for table in FIELDS}
    return _quarantine(
        classify_rows(catalog).filter("reason IS NOT NULL"), inputs, quarantine_path
    )


def validate_text_inputs(quarantine_path: str, **inputs: DataFrame) -> ValidationResult:
    """Quarantine every line that would fail a job in strict mode.

    ``inputs`` are DataFrames of (``line_no``, ``line``), passed as ``edge_lines``, ``rank_lines`` or ``name_lines``.
    """
    if not inputs:
        raise MissingInputError("no file to check")
    rejected_df = union_by_name(
        get_rejected_lines(
            PARSERS[name](lines), F.lit(name).alias("table_name"), "line_no"
        )
        for name, lines in inputs.items()
    )
    return _quarantine(rejected_df, inputs, quarantine_path)


def _quarantine(
    rejected_df: DataFrame, inputs: Mapping[str, DataFrame], path: str
) -> ValidationResult:
    write_parquet(rejected_df, path)
    quarantined_df = rejected_df.sparkSession.read.schema(rejected_df.schema).parquet(
        path
    )
    tagged_inputs = {
        name: df.select(F.lit(name).alias("table_name")) for name, df in inputs.items()
    }
    counts_df = (
        union_by_name(
            [*tagged_inputs.values(), quarantined_df.select("table_name", "reason")]
        )
        .groupBy("table_name")
        .agg(F.expr("count_if(reason IS NULL)"), F.count("reason"))
    )
    counts = dict.fromkeys(tagged_inputs, RowCounts(0, 0, 0))
    counts |= {
        name: RowCounts(read, read - dropped, dropped)
        for name, read, dropped in counts_df.collect()
    }
    for name, row_counts in counts.items():
        log.info("%s: %d read, %d kept, %d dropped", name, *row_counts)
    return ValidationResult(quarantined_df, counts)
