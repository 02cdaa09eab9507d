"""Entity resolution for person and director records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.names import fold, delete_char_at
from reelrank.operators.catalog.model import DIRECTING, RELATIONS, Catalog
from reelrank.operators.graph.components import weak_components
from reelrank.operators.relational import union_by_name
from reelrank.plans.joins import lookup_join, tiled_join
from reelrank.plans.lineage import materialize, snapshot, tidy


@tidy
def resolve_identities(
    catalog: Catalog, max_chance: float = 0.02, min_letters_for_typo: int = 10
) -> DataFrame:
    """Return every person and director with an ``identity``: the smallest ``kind:id`` for that individual.

    Two records can match if their names are equal, ignoring case, accents and punctuation, and they share contexts
    (a movie or a director's filmography). Names with at least ``min_letters_for_typo`` letters may also differ by
    one typo; fuzzy matching on shorter names produces too many false positives.

    Each shared context adds evidence, with larger contexts adding less. Records match if the expected number of
    same-name records sharing all those contexts by chance is at most ``max_chance``. To avoid pairwise comparison,
    records are linked to the smallest same-name record in each context. Identities are the connected components.
    """
    records = snapshot(
        union_by_name(
            catalog.entities(relation.people).selectExpr(
                f"'{relation.noun}' AS kind", f"{relation.key} AS id", "fname", "lname"
            )
            for relation in RELATIONS
        ).withColumns(
            {
                "record": F.concat_ws(":", "kind", "id"),
                "folded": fold(F.concat("fname", "lname")),
            }
        )
    )
    variants = materialize(_shared_name_variants(records.rows, min_letters_for_typo))
    occurrences = materialize(
        lookup_join(
            _record_contexts(catalog, variants.select("record").distinct()),
            variants,
            "record",
        )
    )
    matches = (
        _expected_chance_matches(occurrences, records.count)
        .filter(F.col("chance") <= max_chance)
        .select("src", "dst")
    )
    components = weak_components(materialize(matches.distinct())).withColumnRenamed(
        "id", "record"
    )
    return records.rows.join(components, "record", "left").selectExpr(
        "kind",
        "id",
        "fname",
        "lname",
        "coalesce(component, record) AS identity",
        "coalesce(component_size, 1) AS identity_size",
    )


def _expected_chance_matches(occurrences: DataFrame, record_count: int) -> DataFrame:
    """Estimate ``chance`` per pair: how many same-name records would share all its common contexts by coincidence."""
    anchors = occurrences.groupBy("spelling", "setting").agg(
        F.min("record").alias("dst")
    )
    candidate_pairs = lookup_join(
        occurrences.withColumnRenamed("record", "src"), anchors, ["spelling", "setting"]
    ).filter("src != dst")
    pair_keys = ["src", "dst", "spelling", "holders"]
    # A movie and its directors' filmographies are not independent, so use only the smallest shared context per movie.
    smallest_contexts = (
        candidate_pairs.groupBy(*pair_keys, "mid")
        .agg(F.expr("min(struct(crowd, setting)) AS best"))
        .drop("mid")
        .distinct()
    )
    evidence = f"greatest(ln({max(record_count - 1, 1)} / (best.crowd - 1)), 0)"
    return smallest_contexts.groupBy(*pair_keys).agg(
        F.expr(f"(holders - 1) * exp(-sum({evidence})) AS chance")
    )


def _shared_name_variants(records: DataFrame, min_letters_for_typo: int) -> DataFrame:
    """Return (``record``, ``spelling``, ``holders``) for name variants shared by multiple records."""
    # Deleting at position length + 1 is a no-op, which yields the unmodified name.
    positions = f"sequence(if(length(folded) < {min_letters_for_typo}, length(folded) + 1, 1), length(folded) + 1)"
    variant_hashes = F.array_distinct(
        F.transform(
            F.expr(positions), lambda pos: F.xxhash64(delete_char_at("folded", pos))
        )
    )
    variants = records.filter("folded != ''").select(
        "record", F.explode(variant_hashes).alias("spelling")
    )
    variant_stats = variants.groupBy("spelling").agg(
        F.expr("count(*) AS holders"),
        F.expr("min(record) AS first"),
        F.expr("bit_xor(xxhash64(record)) AS digest"),
    )
    # Identical names share all their variants, so keep one variant per set of records.
    deduplicated = (
        variant_stats.filter("holders > 1")
        .groupBy("holders", "first", "digest")
        .agg(F.min("spelling").alias("spelling"))
    )
    return lookup_join(
        variants, materialize(deduplicated.select("spelling", "holders")), "spelling"
    )


def _record_contexts(catalog: Catalog, records: DataFrame) -> DataFrame:
    """Return each record's movies and their directors' filmographies, with each context's credit count as ``crowd``."""
    appearances = union_by_name(
        catalog.valid_links(relation).selectExpr(
            "mid", f"concat('{relation.noun}:', {relation.key}) AS record"
        )
        for relation in RELATIONS
    )
    credit_counts = appearances.groupBy("mid").count()
    director_contexts = catalog.memberships(DIRECTING).selectExpr(
        "mid", "concat('director:', did) AS setting"
    )
    movie_contexts = credit_counts.withColumn(
        "setting", F.expr("concat('movie:', mid)")
    )
    contexts = materialize(
        union_by_name(
            [movie_contexts, lookup_join(director_contexts, credit_counts, "mid")]
        )
    )
    context_sizes = contexts.groupBy("setting").agg(F.sum("count").alias("crowd"))
    record_contexts = tiled_join(
        lookup_join(appearances, records, "record", "semi").distinct(),
        contexts.drop("count"),
        "mid",
    )
    return lookup_join(record_contexts, context_sizes, "setting")
