"""Boilerplate removal: drop lines that appear in many documents."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from reelrank.llm.corpus import DOCUMENT_KEY, join_document_results, select_keyed_texts
from reelrank.llm.workers import Columns, flat_map_column
from reelrank.plans.joins import lookup_join
from reelrank.plans.lineage import materialize, tidy


@tidy
def drop_repeated_lines(
    docs: DataFrame, min_documents: int = 10, min_chars: int = 1
) -> DataFrame:
    """Remove lines that appear in at least ``min_documents`` documents from ``text``.

    Adds ``n_lines`` (the original line count) and ``dropped_lines`` (the zero-based positions of the removed lines).
    Lines are split on line feeds and compared after stripping ASCII whitespace and lowercasing A-Z. Lines with fewer
    than ``min_chars`` characters after normalisation are always kept.

    Document frequency counts distinct ``doc_id`` values, so duplicate rows count once and all rows with a null id
    count as one document. A null or empty text counts as one empty line and is left unchanged. Long texts are not
    truncated. Other columns are preserved unless an output column overwrites them. Empty input gives empty output.

    Only line hashes are shuffled for counting. Texts are shuffled at most once, to join with the dropped positions.
    """
    schema = "position INT, line_hash BINARY"
    lines = materialize(
        flat_map_column(
            select_keyed_texts(docs),
            "text",
            lambda text: _hash_lines(text, min_chars),
            schema,
        )
    )
    doc_frequencies = (
        lines.select("line_hash", "doc_id").distinct().groupBy("line_hash").count()
    )
    frequent_hashes = materialize(
        doc_frequencies.filter(F.col("count") >= min_documents).select("line_hash")
    )
    positions = F.expr("sort_array(collect_set(position)) AS dropped_lines")
    dropped = materialize(
        lookup_join(lines, frequent_hashes, "line_hash", "semi")
        .groupBy(*DOCUMENT_KEY)
        .agg(positions)
    )

    # The outer `transform` binds the split text to a variable to avoid splitting it again for every position.
    cleaned_text = r"""transform(array(split(text, '\n')), lines -> array_join(
        transform(array_except(sequence(0, size(lines) - 1), dropped_lines), position -> lines[position]), '\n'))[0]"""
    return join_document_results(docs, dropped).withColumns(
        {
            "n_lines": F.expr(
                r"1L + zeroifnull(octet_length(text) - octet_length(replace(text, '\n')))"
            ),
            "text": F.expr(f"if(dropped_lines IS NULL, text, {cleaned_text})"),
            "dropped_lines": F.expr("coalesce(dropped_lines, array())"),
        }
    )


def _hash_lines(text: str, min_chars: int) -> Sequence[Columns]:
    normalised_lines = [line.strip() for line in text.encode().lower().split(b"\n")]
    positions = [
        position
        for position, line in enumerate(normalised_lines)
        if len(line.decode()) >= min_chars
    ]
    return [
        (
            positions,
            [xxh3_128_digest(normalised_lines[position]) for position in positions],
        )
    ]
