"""Reassembly of CSV records whose quoted fields span multiple lines.

Spark's ``multiLine`` option reads each file in a single task, whereas this approach keeps files splittable.
Each line is matched independently for both possible start states, outside and inside a quoted field. Running
totals then determine which state applies.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.text import QUOTED_TEXT, separator_pattern
from reelrank.operators.relational import collect_structs
from reelrank.plans.lineage import tidy
from reelrank.plans.ordering import add_running_totals


@tidy
def join_continued_lines(lines: DataFrame, separator: str = ",") -> DataFrame:
    """Merge (``line_no``, ``line``) rows into one row per CSV record, keeping its first line number."""
    delimiter = separator_pattern(separator)
    closed_field_pattern = f'(?:"{QUOTED_TEXT}"|(?!"))[^{delimiter}]*+{delimiter}'
    open_quote_pattern = f'\\A(?:{closed_field_pattern})*+"{QUOTED_TEXT}\\z'
    flagged = lines.withColumns(
        {
            "opens": F.col("line").rlike(open_quote_pattern),
            "keeps_open": F.concat(F.lit('"'), "line").rlike(open_quote_pattern),
        }
    )
    # A line with the same end state in both cases starts a segment, in which each later `opens` toggles the state.
    with_segments = add_running_totals(
        flagged, [], ["line_no"], stretch=F.expr("int(opens = keeps_open)")
    )
    with_toggles = add_running_totals(
        with_segments, ["stretch"], ["line_no"], flips=F.expr("int(opens)")
    )
    # A reverse running count of record ends gives all lines of a record the same id.
    with_record_ids = add_running_totals(
        with_toggles, [], [F.desc("line_no")], record=F.expr("int(flips % 2 = 0)")
    )
    grouped = collect_structs(with_record_ids, "record", ["line_no", "line"], "pieces")
    return grouped.selectExpr(
        "pieces[0].line_no AS line_no", "array_join(pieces.line, chr(10)) AS line"
    )
