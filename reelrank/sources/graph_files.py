"""Parsers and readers for the three whitespace-delimited text formats: edge lists, ranks and vertex names.

Each ``parse_*`` function keeps every line and adds its typed fields and ``reason``, which is null for a valid
line. They support both batch and streaming DataFrames. There is no comment syntax. A carriage return is treated as
whitespace unless a reader is given ``lines.ANY_LINE_END`` as its ``line_end``.
"""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.errors import MalformedLineError
from reelrank.functions.numbers import finite_decimal, int32, unsigned_id
from reelrank.functions.text import tokens
from reelrank.plans.lineage import materialize, tidy
from reelrank.plans.ordering import add_row_numbers
from reelrank.sources.lines import number_lines, add_line_sort_key, read_lines
from reelrank.sources.sinks import write_parquet

log = logging.getLogger(__name__)

# Rejection reasons mapped to their SQL conditions. The first match is reported.
_MIN_TOKEN_CHECKS = {"blank": "token_count = 0", "too_few": "token_count = 1"}
_TOKEN_PAIR_CHECKS = {**_MIN_TOKEN_CHECKS, "too_many": "token_count > 2"}


def parse_edges(lines: DataFrame) -> DataFrame:
    """Parse ``src dst`` lines with opaque string ids, so ``01`` and ``1`` are distinct."""
    return _parse(lines, {"src": _token(0), "dst": _token(1)}, _TOKEN_PAIR_CHECKS)


def parse_numeric_edges(lines: DataFrame) -> DataFrame:
    """Parse ``src dst`` lines with unsigned integer ids (``07`` becomes 7), for adding a crawl to a stored graph."""
    fields = {"src": unsigned_id(_token(0)), "dst": unsigned_id(_token(1))}
    return _parse(
        lines, fields, {**_TOKEN_PAIR_CHECKS, "bad_id": "src IS NULL OR dst IS NULL"}
    )


def parse_ranks(lines: DataFrame) -> DataFrame:
    """Parse ``id page_rank`` lines as a 32-bit integer and a finite double. Extra tokens are ignored."""
    fields = {"id": int32(_token(0)), "page_rank": finite_decimal(_token(1))}
    return _parse(
        lines,
        fields,
        {**_MIN_TOKEN_CHECKS, "bad_id": "id IS NULL", "bad_rank": "page_rank IS NULL"},
    )


def parse_names(lines: DataFrame) -> DataFrame:
    """Parse ``id name`` lines. Extra tokens are ignored, so a multi-word name is truncated to its first word."""
    return _parse(
        lines,
        {"id": int32(_token(0)), "name": _token(1)},
        {**_MIN_TOKEN_CHECKS, "bad_id": "id IS NULL"},
    )


def get_valid_records(parsed_df: DataFrame) -> DataFrame:
    """Return the valid lines as typed records."""
    return parsed_df.filter("reason IS NULL").drop("line", "reason")


def get_rejected_lines(parsed_df: DataFrame, *source_cols: Column | str) -> DataFrame:
    """Return the malformed lines unchanged, with ``source_cols`` and the rejection reason."""
    return parsed_df.filter("reason IS NOT NULL").select(*source_cols, "line", "reason")


def read_edge_list(
    spark: SparkSession,
    path: str,
    quarantine_path: str | None = None,
    line_end: str | None = None,
) -> DataFrame:
    """Read an edge list as (``src``, ``dst``). Fail on malformed lines unless ``quarantine_path`` is set."""
    return _validate_lines(
        parse_edges(read_lines(spark, path, line_end=line_end)), quarantine_path
    ).select("src", "dst")


@tidy
def read_weighted_links(
    spark: SparkSession,
    path: str,
    quarantine_path: str | None = None,
    line_end: str | None = None,
) -> DataFrame:
    """Read edges like ``read_edge_list``, but return one row per pair with its line count as ``links``.

    The text is read and tokenized once. Each malformed line forms its own group, so the aggregation preserves it.
    """
    parsed_df = parse_edges(read_lines(spark, path, line_end=line_end))
    error_details = F.expr("if(reason IS NULL, NULL, struct(place, line)) AS fault")
    link_counts = materialize(
        parsed_df.groupBy("src", "dst", "reason", error_details).agg(
            F.expr("count(*) AS links")
        )
    )
    return _validate_lines(link_counts.select("*", "fault.*"), quarantine_path).select(
        "src", "dst", "links"
    )


def read_ranks(
    spark: SparkSession,
    path: str,
    quarantine_path: str | None = None,
    line_end: str | None = None,
) -> DataFrame:
    """Read rank text as (``id`` INT, ``page_rank`` FLOAT).

    Fail on malformed lines unless ``quarantine_path`` is set.
    """
    valid_df = _validate_lines(
        parse_ranks(read_lines(spark, path, line_end=line_end)), quarantine_path
    )
    return valid_df.selectExpr("id", "float(page_rank) AS page_rank")


def read_names(
    spark: SparkSession,
    path: str,
    quarantine_path: str | None = None,
    line_end: str | None = None,
) -> DataFrame:
    """Read a names file as (``id`` INT, ``name``). Fail on malformed lines unless ``quarantine_path`` is set."""
    return _validate_lines(
        parse_names(read_lines(spark, path, line_end=line_end)), quarantine_path
    ).select("id", "name")


def read_rank_listing(spark: SparkSession, path: str) -> DataFrame:
    """Read ``write_rank_text`` output without downcasting: string ``id``, double ``page_rank``, ``position``."""
    return number_lines(read_lines(spark, path)).selectExpr(
        "split_part(line, ' ', 1) AS id",
        "double(split_part(line, ' ', 2)) AS page_rank",
        "line_no AS position",
    )


def scan_tokens(
    spark: SparkSession,
    path: str,
    partition_cols: Sequence[str] = (),
    line_end: str | None = None,
) -> DataFrame:
    """Return the ``tokens`` of every non-blank line, regardless of format, with its ``position`` among those lines.

    ``partition_cols`` lists partition columns of the folder; numbering restarts in each partition.
    """
    lines = add_line_sort_key(read_lines(spark, path, partition_cols, line_end))
    non_blank_df = lines.select(
        *partition_cols, "line_no", tokens("line").alias("tokens")
    ).filter("size(tokens) > 0")
    return add_row_numbers(non_blank_df, partition_cols, ["line_no"]).select(
        *partition_cols, "position", "tokens"
    )


def _token(index: int) -> Column:
    return F.get("tokens", index)


def _parse(
    lines: DataFrame, fields: dict[str, Column], checks: Mapping[str, str]
) -> DataFrame:
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{reason}'" for reason, condition in checks.items()
    )
    # Emit the fields from a generator so they are parsed once, not re-evaluated in every filter on `reason`.
    parsed_cols = F.inline(F.array(F.struct(F.size("tokens"), *fields.values()))).alias(
        "token_count", *fields
    )
    typed_df = lines.withColumn("tokens", tokens("line")).select("*", parsed_cols)
    return typed_df.selectExpr(
        *lines.columns, *fields, f"CASE {when_clauses} END AS reason"
    )


def _validate_lines(parsed_df: DataFrame, quarantine_path: str | None) -> DataFrame:
    """Quarantine or fail on malformed lines, then return the valid records.

    Runs eagerly, so a job without a ``quarantine_path`` fails before it modifies its output.
    """
    rejected_df = get_rejected_lines(parsed_df, "place.file")
    if quarantine_path is None:
        if example := rejected_df.first():
            raise MalformedLineError(
                f"{example.file} has a bad line ({example.reason}): {example.line!r}"
            )
    elif rejected_count := write_parquet(rejected_df, quarantine_path):
        log.warning("set %d bad lines aside in %s", rejected_count, quarantine_path)
    return get_valid_records(parsed_df)
