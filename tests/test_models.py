"""Tests for the ML models on held-out data. The people and their names are synthetic."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from reelrank.models.casting import recommend_performers
from reelrank.models.identity import resolve_identities
from reelrank.models.ratings import estimate_ratings
from reelrank.sources.tables import read_table
from tests.support import make_catalog, collect_sorted_rows, table

TIMESTAMPED_EDGE_SCHEMA = "src BIGINT, dst BIGINT, seen_at TIMESTAMP"


def make_clustered_movie_tables(num_movies=600):
    """Generate 20 clusters, each with its own directors, performers and mean rating. Movie n is on line n."""
    rng = random.Random(8)
    mean_ratings = [rng.uniform(3, 9) for _ in range(20)]
    tables = defaultdict(list)
    for mid in range(1, num_movies + 1):
        cluster = rng.randrange(20)
        rating = rng.choice(
            [f"{mean_ratings[cluster] + rng.uniform(-1, 1):.1f}"] * 6 + ["n/a", None]
        )
        tables["movies"].append(
            (str(mid), "title", rng.choice(["1950", "2001", "????"]), rating)
        )
        if mid % 37:
            tables["director_links"].append(
                (f"d{cluster}-{rng.randrange(8)}", str(mid))
            )
            tables["cast_links"] += [
                (f"p{cluster}-{rng.randrange(40)}", str(mid), "") for _ in range(6)
            ]
    tables["persons"] = [
        (f"p{cluster}-{n}", "", "", "") for cluster in range(20) for n in range(40)
    ]
    tables["directors"] = [
        (f"d{cluster}-{n}", "", "") for cluster in range(20) for n in range(8)
    ]
    return tables


def check_recommendations(result, train_pairs, test_pairs, items, top_k=10):
    """Validate recommendation shape and eligibility, and verify the model and popularity baseline hit counts."""
    recommendations = defaultdict(list)
    popularity = Counter(item for _, item in train_pairs)
    for user, position, item, score in collect_sorted_rows(result.rows):
        recommendations[user].append((position, item, score))
    assert recommendations.keys() == {user for user, _ in train_pairs}
    hits = baseline_hits = 0
    for user, entries in recommendations.items():
        positions, recommended, scores = zip(*entries, strict=True)
        eligible = sorted(
            (i for i in items if i != user and (user, i) not in train_pairs),
            key=lambda i: (-popularity[i], i),
        )
        assert positions == tuple(range(1, min(top_k, len(eligible)) + 1))
        assert len(set(recommended)) == len(recommended) and set(recommended) <= set(
            eligible
        )
        assert (
            list(scores) == sorted(scores, reverse=True) and np.isfinite(scores).all()
        )
        hits += sum((user, item) in test_pairs for item in recommended)
        baseline_hits += sum((user, item) in test_pairs for item in eligible[:top_k])
    assert (result.hits, result.baseline_hits) == (hits, baseline_hits)


def test_rating_model_beats_mean_baseline_without_label_leakage(spark, tmp_path):
    tables = make_clustered_movie_tables()
    estimates = estimate_ratings(make_catalog(spark, **tables), str(tmp_path / "model"))
    rows = collect_sorted_rows(estimates.predictions)
    squared_errors = [
        (rating - predicted) ** 2
        for _, split, rating, predicted in rows
        if split == "test"
    ]
    assert len(rows) == 600 and all(1 <= row[3] <= 10 for row in rows)
    assert estimates.test_error == pytest.approx(np.sqrt(np.mean(squared_errors)))
    assert estimates.test_error < 0.6 * estimates.baseline_error

    test_ids = {mid for mid, split, *_ in rows if split == "test"}
    tables["movies"] = [
        (*row[:3], "1.0" if row[0] in test_ids else row[3]) for row in tables["movies"]
    ]
    rerun_estimates = estimate_ratings(
        make_catalog(spark, **tables), str(tmp_path / "model")
    )
    assert [row[3] for row in collect_sorted_rows(rerun_estimates.predictions)] == [
        row[3] for row in rows
    ]


@pytest.mark.parametrize("rank", [None, "99"])
def test_predicted_ratings_stay_in_range_without_valid_training_data(
    spark, tmp_path, rank
):
    estimates = estimate_ratings(
        make_catalog(spark, movies=[("1", "a", "", rank)]), str(tmp_path)
    )
    assert 1 <= estimates.predictions.first().predicted <= 10
    assert estimates.test_error is None


@pytest.mark.parametrize(
    "epic", ["1", "5"], ids=["epic to learn from", "held-out epic"]
)
def test_cast_recommendations_beat_popularity_baseline(spark, epic):
    tables = make_clustered_movie_tables()
    tables["director_links"] += [(f"d{cluster}-0", epic) for cluster in range(5)]
    tables["cast_links"] += [(pid, epic, "") for pid, *_ in tables["persons"][::3]]
    collaborations = [
        (did, pid, mid)
        for did, directed_mid in tables["director_links"]
        for pid, mid, _ in tables["cast_links"]
        if mid == directed_mid
    ]
    train_pairs, test_pairs = (
        {
            (did, pid)
            for did, pid, mid in collaborations
            if (int(mid) % 5 == 0) == is_test
        }
        for is_test in (False, True)
    )
    result = recommend_performers(make_catalog(spark, **tables))
    check_recommendations(
        result, train_pairs, test_pairs, [row[0] for row in tables["persons"]]
    )
    assert result.hits >= 2 * result.baseline_hits


def test_recommends_all_eligible_persons_when_fewer_than_top_k(spark):
    catalog = make_catalog(
        spark,
        movies=[("m", "", "", "")],
        persons=[(pid, "", "", "") for pid in ("cast", "new", "newer")],
        directors=[("d", "", ""), ("idle", "", "")],
        cast_links=[("cast", "m", "")],
        director_links=[("d", "m")],
    )
    assert [
        row[:3] for row in collect_sorted_rows(recommend_performers(catalog).rows)
    ] == [("d", 1, "new"), ("d", 2, "newer")]


def test_excludes_known_pairs_from_large_movies_without_join_explosion(spark):
    members = {"epic": range(30_000), "sequel": range(5, 30_005)}
    links = [(str(n), mid) for mid, member_ids in members.items() for n in member_ids]
    catalog = make_catalog(
        spark,
        movies=[(mid, "", "", "") for mid in members],
        persons=[(str(pid), "", "", "") for pid in ("new", *range(30_005))],
        directors=[(str(did), "", "") for did in range(30_005)],
        cast_links=[(*link, "") for link in links],
        director_links=links,
    )
    recommendation_counts = dict(
        collect_sorted_rows(recommend_performers(catalog).rows.groupBy("pid").count())
    )
    assert recommendation_counts == {"new": 30_005} | {
        str(pid): 5 for pid in [*range(5), *range(30_000, 30_005)]
    }


def test_largest_movie_contributes_to_recommendation_scores(spark):
    casts = {"largest": "abcd", "small": "a"}
    catalog = make_catalog(
        spark,
        movies=[(mid, "", "", "") for mid in casts],
        persons=[(pid, "", "", "") for pid in "abcde"],
        directors=[(did, "", "") for did in "xyz"],
        cast_links=[(pid, mid, "") for mid, cast in casts.items() for pid in cast],
        director_links=[("x", "largest"), ("y", "largest"), ("z", "small")],
    )
    scores = dict(
        collect_sorted_rows(
            recommend_performers(catalog)
            .rows.filter("did = 'z'")
            .select("pid", "score")
        )
    )
    assert scores == pytest.approx(dict.fromkeys("bcd", 2 + 2 / 3) | {"e": 0})


def test_identity_resolution_requires_similar_name_and_shared_work(spark):
    people = {
        "1": ("Marisol", "Quenneville", "a"),
        "2": ("MARISÓL", "Quenne-ville", "a"),
        "3": ("Marisol", "Queneville", "b"),
        "4": ("Marisol", "Quenneville", "elsewhere"),
        "5": ("Tobias", "Wrenfield", "b"),
        "6": ("Jo", "Li", "a"),
        "7": ("Bo", "Li", "a"),
        "8": ("", "", "a"),
        "9": ("", "", "a"),
        **{f"x{n}": ("", str(n), "uncredited") for n in range(2000)},
    }
    catalog = make_catalog(
        spark,
        movies=[(mid, "", "", "") for mid in ("a", "b", "elsewhere")],
        persons=[(pid, fname, lname, "") for pid, (fname, lname, _) in people.items()],
        directors=[("1", "Tobias", "Wrenfield")],
        cast_links=[(pid, mid, "") for pid, (_, _, mid) in people.items()],
        director_links=[("1", "a"), ("1", "b")],
    )
    resolved = resolve_identities(catalog).collect()
    identities = {
        f"{row.kind}:{row.id}": (row.identity, row.identity_size) for row in resolved
    }
    assert identities == {
        **{f"person:{pid}": ("person:1", 3) for pid in "123"},
        **{record: ("director:1", 2) for record in ("director:1", "person:5")},
        **{
            f"person:{pid}": (f"person:{pid}", 1) for pid in people.keys() - set("1235")
        },
    }


def test_records_with_common_name_in_large_cast_are_not_merged(spark):
    catalog = make_catalog(
        spark,
        movies=[("epic", "", "", "")],
        persons=[(str(pid), "John", "Smithsonian", "") for pid in range(3000)],
        cast_links=[(str(pid), "epic", "") for pid in range(1000)],
    )
    assert resolve_identities(catalog).filter("identity_size > 1").isEmpty()


def are_same_name_records_merged(spark, casts, director_links=()):
    """Return whether two records sharing a rare name among 2,000 people resolve to the same identity."""
    catalog = make_catalog(
        spark,
        movies=[(mid, "", "", "") for mid in casts],
        persons=[
            (str(n), "", "Quenneville" if n < 2 else str(n), "") for n in range(2000)
        ],
        directors=[(did, "", did) for did, _ in director_links],
        cast_links=[(str(n), mid, "") for mid, cast in casts.items() for n in cast],
        director_links=director_links,
    )
    return resolve_identities(catalog).filter("identity_size = 2").count() == 2


def test_shared_director_is_match_evidence_regardless_of_link_order(spark):
    assert are_same_name_records_merged(
        spark,
        {"a": [0], "b": [1]},
        [("x", "a"), ("y", "b"), ("both", "a"), ("both", "b")],
    )


def test_weak_match_evidence_accumulates_across_large_casts(spark):
    assert not are_same_name_records_merged(spark, {"a": range(250)})
    assert are_same_name_records_merged(
        spark, {"a": range(250), "b": [0, 1, *range(1000, 1248)]}
    )
