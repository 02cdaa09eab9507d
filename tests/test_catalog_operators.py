"""Tests that check optimized catalog operators against naive reference implementations."""

import random
from itertools import combinations, groupby

import pytest

from reelrank.operators.catalog.documents import (
    MOVIE_DOCUMENT_SCHEMA,
    audit_documents,
    build_documents,
    paginate_credits,
    flatten,
)
from reelrank.operators.catalog.history import movie_versions
from reelrank.operators.catalog.model import ACTING, RELATIONS
from reelrank.operators.catalog.network import collaborations, separation
from reelrank.operators.catalog.reports import credits_table
from reelrank.operators.catalog.similarity import similar_casts
from reelrank.queries import catalog_stages
from reelrank.sources.catalog_files import read_catalog_tables
from tests.support import assert_same_rows, make_catalog, collect_sorted_rows, table


def make_movie_catalog(spark, casts, director_links=()):
    return make_catalog(
        spark,
        movies=[(mid, mid, "2000", "5") for mid in casts],
        persons=[(pid, "", pid, "") for pid in {"alone"}.union(*casts.values())],
        directors=[(did, "", did) for did in {did for did, _ in director_links}],
        cast_links=[(pid, mid, "") for mid, cast in casts.items() for pid in cast],
        director_links=director_links,
    )


@pytest.mark.parametrize("longest_run", [2, 150])
def test_movie_versions_merge_across_block_boundaries(
    spark, like_a_cluster, longest_run
):
    rng = random.Random(longest_run)
    ranks = [
        rank
        for rank in rng.choices(["1", "", None], k=400)
        for _ in range(rng.randint(1, longest_run))
    ][:400]
    version_starts = [
        next(run) for _, run in groupby(enumerate(ranks, 1), key=lambda row: row[1])
    ]
    version_ends = [line_no for line_no, _ in version_starts[1:]] + [None]
    expected = [
        ("m", n, "a", "2000", rank, line_no, version_ends[n - 1])
        for n, (line_no, rank) in enumerate(version_starts, 1)
    ]
    assert (
        collect_sorted_rows(
            movie_versions(
                make_catalog(spark, movies=[("m", "a", "2000", rank) for rank in ranks])
            )
        )
        == expected
    )


def test_credits_table_matches_flattened_documents(spark, like_a_cluster, data_folders):
    catalog = read_catalog_tables(spark, data_folders["awkward"])
    credits_df = credits_table(catalog)
    for relation in RELATIONS:
        flattened_df = flatten(build_documents(catalog), relation).withColumnRenamed(
            relation.key, "person_id"
        )
        assert collect_sorted_rows(
            credits_df.filter(credits_df.kind == relation.kind).select(
                flattened_df.columns
            )
        ) == collect_sorted_rows(flattened_df)


@pytest.mark.parametrize("threshold", [0.3, 0.5, 1.0])
def test_similar_casts_returns_all_pairs_meeting_jaccard_threshold(spark, threshold):
    rng = random.Random(11)
    casts = {
        f"m{n}": {
            "star",
            *(f"p{rng.randrange(n, n + 9)}" for _ in range(rng.randrange(12))),
        }
        for n in range(150)
    }
    casts |= {"copy": {"a", "b", "c"}, "original": {"a", "b", "c"}}
    scored_pairs = [
        (
            a,
            b,
            len(casts[a] & casts[b]),
            len(casts[a] & casts[b]) / len(casts[a] | casts[b]),
        )
        for a, b in combinations(
            sorted(mid for mid in casts if len(casts[mid]) >= 3), 2
        )
    ]
    result_df = similar_casts(make_movie_catalog(spark, casts), threshold)
    assert_same_rows(
        collect_sorted_rows(result_df),
        [pair for pair in scored_pairs if pair[3] >= threshold],
    )


def test_collaborations_avoid_cartesian_product_for_large_cast_and_crew(spark):
    casts = {
        "epic": {f"p{n}" for n in range(40_000)},
        "small": {"p1", "p2", "outsider"},
    }
    director_links = [(f"d{n}", "epic") for n in range(40_000)] + [("d7", "small")]
    assert collect_sorted_rows(
        collaborations(make_movie_catalog(spark, casts, director_links))
    ) == [("d7", "p1", 2, 5.0), ("d7", "p2", 2, 5.0)]


def test_pagination_preserves_cast_order_and_fills_all_but_last_page(
    spark, like_a_cluster
):
    cast = [f"p{n}" for n in range(50, 0, -1)]
    pages = collect_sorted_rows(
        paginate_credits(make_movie_catalog(spark, {"epic": cast}), ACTING, page_size=7)
    )
    assert [
        (page, [member[0] for member in members]) for _, page, members in pages
    ] == [(start // 7 + 1, cast[start : start + 7]) for start in range(0, 50, 7)]


def test_separation_handles_colliding_movie_and_person_ids(spark):
    catalog = make_movie_catalog(
        spark, {"1": {"1", "2"}, "2": {"2", "3"}, "3": {"4", "5"}}
    )
    assert dict(collect_sorted_rows(separation(catalog, "1"))) == {
        "1": 0,
        "2": 1,
        "3": 2,
        "4": None,
        "5": None,
        "alone": None,
    }
    assert collect_sorted_rows(separation(catalog, "alone").dropna()) == [("alone", 0)]


def test_collaborations_pair_only_shared_people_for_two_large_movies(spark):
    casts = {
        name: {"star", *(f"{name}{n}" for n in range(30_000))}
        for name in ("epic", "sequel")
    }
    director_links = [(f"d{n}", name) for n in range(30_000) for name in casts]
    result_df = collaborations(make_movie_catalog(spark, casts, director_links))
    assert collect_sorted_rows(result_df.groupBy("pid", "joint_movies").count()) == [
        ("star", 2, 30_000)
    ]


def test_audit_fails_on_null_array(spark):
    rows = [
        ("1", "A", "", None, [("p", "", "", "", "")], []),
        ("2", "B", "", None, [], None),
    ]
    assert collect_sorted_rows(
        audit_documents(table(spark, rows, MOVIE_DOCUMENT_SCHEMA))
    ) == [(2, 1, 1, 1, 1, 0, False)]
    assert audit_documents(table(spark, rows[:1], MOVIE_DOCUMENT_SCHEMA)).first().passed


def test_previews_aggregate_cast_only_for_returned_movie(spark, data_folders):
    def get_optimized_plan(query):
        return (
            query(spark, data_folders["supplied"])
            ._jdf.queryExecution()
            .optimizedPlan()
            .toString()
        )

    assert "collect_list" not in get_optimized_plan(catalog_stages.audit_documents)
    assert get_optimized_plan(catalog_stages.movie_summary).count("collect_list") == 1
    movie = catalog_stages.find_by_name(spark, data_folders["supplied"]).first()
    assert (
        get_optimized_plan(catalog_stages.find_by_name).count(f" = {movie['_id']})")
        >= 3
    )
