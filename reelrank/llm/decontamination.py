"""Detect and remove documents that quote a benchmark, including partial, reformatted or lightly edited quotes."""

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from reelrank.llm.corpus import DOCUMENT_KEY, join_document_results, select_keyed_texts
from reelrank.llm.passage_index import MatchRule, PassageIndex
from reelrank.llm.workers import make_batched_udf
from reelrank.operators.relational import union_by_name
from reelrank.plans.joins import lookup_join
from reelrank.plans.lineage import materialize, tidy

# An index uses up to 80 bytes per character.
BLOCK_CHARS = 900_000


@tidy
def benchmark_quotes(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Return one row per distinct document (``doc_id``, ``text_hash``) and ``item_id`` that it quotes.

    ``start`` and ``end`` are zero-based character offsets spanning all matched passages of the item, and ``edits`` is
    the edit count of the closest match. ``benchmark`` has ``item_id`` and ``text``. Its rows are deduplicated, a null
    ``item_id`` is reported as null, and texts that are null or too short never match.

    The benchmark is indexed and broadcast in blocks of up to ``block_chars`` characters; a longer item gets its own
    block. Each block requires one scan of the documents, which are not shuffled.
    """
    blocks = _iter_benchmark_blocks(
        benchmark.filter(F.length("text") >= rule.min_chars), block_chars
    )
    matches_df = union_by_name(
        [_find_block_matches(docs, items, rule) for items in blocks]
    )
    aggregations = [
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        F.min("edits").alias("edits"),
    ]
    return matches_df.groupBy(*DOCUMENT_KEY, "item_id").agg(*aggregations)


@tidy
def contamination_report(
    docs: DataFrame, benchmark: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Return each row's ``doc_id``, a ``contaminated`` flag and its ``quotes`` sorted by item. No text is shuffled.

    Null or empty text is never contaminated. Each row is checked on its own full text, regardless of length, id or
    duplicates. Other columns are ignored. Empty input produces an empty report, and an empty benchmark flags nothing.
    """
    quotes_agg = F.expr(
        "sort_array(collect_list(struct(item_id, start, end, edits))) AS quotes"
    )
    join_key = F.struct(*DOCUMENT_KEY).alias("document")
    quotes_df = materialize(
        benchmark_quotes(docs, benchmark, rule).groupBy(join_key).agg(quotes_agg)
    )
    return lookup_join(
        select_keyed_texts(docs).select(join_key), quotes_df, "document", "left"
    ).selectExpr(
        "document.doc_id",
        "quotes IS NOT NULL AS contaminated",
        "coalesce(quotes, array()) AS quotes",
    )


@tidy
def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Drop the rows that quote a benchmark item and return the rest unchanged."""
    contaminated_keys = materialize(
        benchmark_quotes(docs, benchmark, rule).select(*DOCUMENT_KEY).distinct()
    )
    return join_document_results(docs, contaminated_keys, "anti", are_rare=True)


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_chars: int
) -> Iterator[list[Row]]:
    """Yield the distinct items in blocks, fetching about one block at a time to the driver. Yields at least once."""
    items = benchmark.select("item_id", "text")
    total_chars = items.agg(F.expr("zeroifnull(sum(length(text)))")).first()[0]
    block, size = [], 0
    for item in (
        items.distinct().repartition(total_chars // block_chars + 1).toLocalIterator()
    ):
        if block and size + len(item.text) > block_chars:
            yield block
            block, size = [], 0
        block.append(item)
        size += len(item.text)
    yield block


def _find_block_matches(
    docs: DataFrame, items: Sequence[Row], rule: MatchRule
) -> DataFrame:
    spark = docs.sparkSession
    index = PassageIndex([item.text for item in items], rule)
    broadcast_index = spark.sparkContext.broadcast(
        (index, [item.item_id for item in items])
    )

    def find_quotes(texts: Sequence[str | None]) -> list[list[tuple]]:
        passage_index, item_ids = broadcast_index.value
        return [
            [(item_ids[item_idx], *span) for item_idx, *span in matches]
            for matches in passage_index.find(texts)
        ]

    find_quotes_udf = make_batched_udf(
        spark,
        find_quotes,
        "ARRAY<STRUCT<item_id BIGINT, start INT, end INT, edits INT>>",
    )
    matches_df = materialize(
        select_keyed_texts(docs).select(
            *DOCUMENT_KEY, F.inline(find_quotes_udf("text"))
        )
    )
    broadcast_index.unpersist()
    return matches_df
