"""Parallel reads and writes of text files as DataFrames of lines, preserving file order."""

import uuid
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelrank.errors import MissingInputError
from reelrank.plans.lineage import materialize
from reelrank.plans.ordering import sort_for_write
from reelrank.sources.tables import create_empty_df, create_literal_df

LINE_LOCATION_TYPE = "STRUCT<file: STRING, split: BIGINT, serial: BIGINT>"
LINE_ORDER_TYPE = "STRUCT<part: BIGINT, serial: BIGINT>"

# Pass as `line_end` to accept LF, CRLF and a bare CR as line terminators.
ANY_LINE_END = "any"

# Low bits of the sort key reserved for the split offset. The remaining bits hold the file index.
OFFSET_BITS = 42


def line_separator(line_end: str | None) -> str | None:
    """Return the ``lineSep`` option of Spark's text reader for the given ``line_end``."""
    return None if line_end == ANY_LINE_END else line_end or "\n"


def read_lines(
    spark: SparkSession,
    path: str | list[str],
    partition_columns: Sequence[str] = (),
    line_end: str | None = None,
) -> DataFrame:
    """Read a UTF-8 file or a directory of part files as (``place``, ``line``) plus its partition columns.

    Lines end in LF or CRLF unless ``line_end`` is set, and invalid bytes become U+FFFD. Sorting by ``place``
    orders the lines by file name and position in the file, regardless of how Spark splits and packs the input.
    """
    schema = ", ".join(f"{name} STRING" for name in ("value", *partition_columns))
    try:
        raw_df = spark.read.schema(schema).text(path, lineSep=line_separator(line_end))
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            raise MissingInputError(f"no such file or folder: {path}") from error
        raise
    if partition_columns and not raw_df.inputFiles():
        return create_empty_df(
            spark, f"{schema}, place {LINE_LOCATION_TYPE}"
        ).withColumnRenamed("value", "line")
    location = F.struct(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("serial"),
    )
    decoded = raw_df.withColumns(
        {"place": location, "value": F.make_valid_utf8("value")}
    )
    strip_cr_expr = (
        "if(endswith(value, chr(13)), left(value, length(value) - 1), value)"
    )
    return decoded.withColumn(
        "line", F.expr("value" if line_end else strip_cr_expr)
    ).drop("value")


def add_line_sort_key(
    lines: DataFrame, **file_columns: Callable[[str], str]
) -> DataFrame:
    """Replace ``place`` with ``line_no``, a two-integer key used only for sorting, without scanning the lines.

    ``file_columns`` maps extra column names to functions of the file URL. The broadcast table has one row per
    input file and reuses Spark's existing file listing.
    """
    # Local paths have one slash in the metadata column but three in the file listing.
    paths = sorted(path.replace(":///", ":/", 1) for path in lines.inputFiles())
    file_rows = [
        {
            "file": path,
            "first_part": index << OFFSET_BITS,
            **{column: func(path) for column, func in file_columns.items()},
        }
        for index, path in enumerate(paths)
    ]
    schema = ", ".join(
        [
            "first_part BIGINT",
            *(f"{column} STRING" for column in ("file", *file_columns)),
        ]
    )
    files = F.broadcast(create_literal_df(lines.sparkSession, file_rows, schema))
    part_expr = "coalesce(first_part, raise_error('unlisted input file ' || place.file)) + place.split"
    joined = lines.join(files, F.expr("place.file = file"), "left")
    return joined.selectExpr(
        f"struct({part_expr} AS part, place.serial) AS line_no",
        *file_columns,
        *lines.drop("place").columns,
    )


def number_lines(lines: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Replace ``place`` with a consecutive ``line_no`` that starts at 1 in each ``partition_by`` group.

    No sort of the lines is needed: serials are consecutive within a file split, so a running total of split sizes
    gives each split's offset. The scan is materialized first because a rescan may produce different splits.
    """
    split_keys = ["_file", "_split"]
    location_columns = {
        "_file": F.col("place.file"),
        "_split": F.col("place.split"),
        "_serial": F.col("place.serial"),
    }
    scanned = materialize(lines.withColumns(location_columns).drop("place"))
    # This window runs over one row per file split, not one per line.
    running_window = Window.partitionBy(*partition_by).orderBy(*split_keys)
    offsets = (
        scanned.groupBy(*partition_by, *split_keys)
        .agg(F.count("*").alias("size"), F.max("_serial").alias("last_serial"))
        .select(
            *split_keys,
            (F.sum("size").over(running_window) - F.col("last_serial")).alias("_shift"),
        )
    )
    data_columns = [name for name in lines.columns if name != "place"]
    return scanned.join(materialize(offsets), split_keys).select(
        F.expr("_serial + _shift AS line_no"), *data_columns
    )


def find_unused_line_end(lines: DataFrame) -> str | None:
    """Return a unique line terminator if any line contains a line feed, or None if the default is safe."""
    return (
        None
        if lines.filter(F.col("line").contains("\n")).isEmpty()
        else f"\x1e{uuid.uuid4().hex}\n"
    )


def write_lines(
    lines: DataFrame,
    path: str,
    partition_columns: Sequence[str] = (),
    line_end: str | None = None,
) -> None:
    """Write (``line_no``, ``line``) rows as text part files in line order.

    The default terminator is CRLF, so a trailing carriage return in the data survives ``read_lines``.
    """
    sorted_df = sort_for_write(lines, [*partition_columns, "line_no"])
    sorted_df.select(*partition_columns, "line").write.partitionBy(
        *partition_columns
    ).text(path, lineSep=line_end or "\r\n")
