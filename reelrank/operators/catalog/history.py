"""Movie version history within a file, and change detection between deliveries."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.operators.catalog.model import (
    ENTITY_KEYS,
    FIELDS,
    RELATIONS,
    Catalog,
    Relation,
)
from reelrank.operators.relational import union_by_name
from reelrank.plans.joins import lookup_join
from reelrank.plans.ordering import assign_range_blocks

MOVIE_VALUE_COLUMNS = FIELDS["movies"][1:]


def movie_versions(catalog: Catalog) -> DataFrame:
    """Collapse consecutive identical records of a movie into versions, valid from ``from_line`` until ``to_line``.

    The number of records per movie is unbounded, so runs are detected per block and merged across block boundaries.
    """
    records = catalog.records("movies").select(
        "mid", "line_no", F.struct(*MOVIE_VALUE_COLUMNS).alias("content")
    )
    block_keys = ["mid", "block"]
    block_window = Window.partitionBy(*block_keys).orderBy("line_no")
    runs = (
        assign_range_blocks(records, ["mid"], ["line_no"])
        .withColumn(
            "repeats", F.col("content").eqNullSafe(F.lag("content").over(block_window))
        )
        .filter("NOT repeats")
        .withColumns(
            {
                "run": F.row_number().over(block_window),
                "next_line": F.lead("line_no").over(block_window),
            }
        )
    )
    merged_runs = runs.join(_resolve_block_boundaries(runs), block_keys).filter(
        "run > 1 OR NOT continues"
    )
    return merged_runs.selectExpr(
        "mid",
        "int(versions_before + run - int(continues)) AS version",
        "content.*",
        "line_no AS from_line",
        "coalesce(next_line, next_opening) AS to_line",
    )


def _resolve_block_boundaries(runs: DataFrame) -> DataFrame:
    """For each movie and block, flag a continued first run, count prior versions and find the next version's start."""
    block_stats = runs.groupBy("mid", "block").agg(
        F.expr("count(*) AS runs"),
        F.expr("min_by(content, run) AS first_content"),
        F.expr("max_by(content, run) AS last_content"),
        F.expr("min(line_no) AS first_line"),
        F.expr("min(next_line) AS second_line"),
    )
    movie_window = Window.partitionBy("mid").orderBy("block")
    preceding_blocks = movie_window.rowsBetween(Window.unboundedPreceding, -1)
    following_blocks = (
        Window.partitionBy("mid")
        .orderBy(F.desc("block"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    is_continuation = F.col("first_content").eqNullSafe(
        F.lag("last_content").over(movie_window)
    )
    return block_stats.withColumn("continues", is_continuation).select(
        "mid",
        "block",
        "continues",
        F.zeroifnull(
            F.sum(F.expr("runs - int(continues)")).over(preceding_blocks)
        ).alias("versions_before"),
        F.min(F.expr("if(continues, second_line, first_line)"))
        .over(following_blocks)
        .alias("next_opening"),
    )


def document_changes(stored: Catalog, delivery: Catalog) -> DataFrame:
    """Return the documents that a delivery inserts or updates, with their changed fields.

    Changes are detected without building documents. Deliveries only upsert, so an array changes if and only if
    it gains a valid link or the record of one of its people changes.
    """
    movies = _join_before_and_after(stored, delivery, "movies")
    change_conditions = {
        name: f"NOT (before.{name} <=> after.{name})" for name in MOVIE_VALUE_COLUMNS
    }
    for relation in RELATIONS:
        flag_column = f"{relation.array}_differ"
        movies = movies.join(
            _changed_arrays(stored, delivery, relation).withColumn(
                flag_column, F.lit(True)
            ),
            "mid",
            "left",
        )
        change_conditions[relation.array] = flag_column
    fields_sql = ", ".join(
        f"if(before IS NOT NULL AND {cond}, '{name}', NULL)"
        for name, cond in change_conditions.items()
    )
    return movies.selectExpr(
        "mid AS _id",
        "if(before IS NULL, 'inserted', 'updated') AS change",
        f"array_compact(array({fields_sql})) AS changed_fields",
    ).filter("change = 'inserted' OR size(changed_fields) > 0")


def _join_before_and_after(stored: Catalog, delivery: Catalog, table: str) -> DataFrame:
    key = ENTITY_KEYS[table]
    content = F.struct(*FIELDS[table][1:])
    existing = stored.entities(table).select(key, content.alias("before"))
    incoming = delivery.entities(table).select(key, content.alias("delivered"))
    return existing.join(incoming, key, "full").selectExpr(
        key, "before", "coalesce(delivered, before) AS after"
    )


def _changed_arrays(
    stored: Catalog, delivery: Catalog, relation: Relation
) -> DataFrame:
    people = _join_before_and_after(stored, delivery, relation.people)
    links = union_by_name(
        catalog.records(relation.links).select(
            "mid", relation.key, F.lit(is_new).alias("new_link")
        )
        for catalog, is_new in ((stored, False), (delivery, True))
    )
    valid_links = lookup_join(
        links,
        people.selectExpr(relation.key, "NOT (before <=> after) AS rewritten"),
        relation.key,
    )
    return valid_links.filter("new_link OR rewritten").select("mid").distinct()
