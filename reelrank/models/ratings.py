"""Movie rating prediction from decade, directors and cast.

Each attribute is target-encoded as an effect: its movies' average deviation from the mean rating, shrunk toward zero
for small samples. A ridge regression then weights the three kinds of effect. Training uses leave-one-out encoding,
since including a movie's own rating would leak the target and overweight the effects.
"""

import logging
from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.operators.catalog.model import RELATIONS, Catalog
from reelrank.operators.relational import union_by_name
from reelrank.plans.joins import lookup_join
from reelrank.plans.lineage import materialize, snapshot, tidy
from reelrank.sources.sinks import write_parquet
from reelrank.sources.tables import create_literal_df

log = logging.getLogger(__name__)

LOWEST_RATING, HIGHEST_RATING = 1.0, 10.0
HOLD_OUT_EVERY = 5
RIDGE = 1.0

# The last feature is an interaction term: the cast is less informative when the directors have more rated movies.
FEATURES = {
    "decade": "decade_effect",
    "director": "director_effect",
    "performers": "cast_effect",
    "performers_of_known_director": "cast_effect * director_trust",
}
EFFECTS_SCHEMA = "kind STRING, value STRING, surplus DOUBLE, movies BIGINT"
WEIGHTS_SCHEMA = ", ".join(f"{name} DOUBLE" for name in ("mean", *FEATURES))


@dataclass(frozen=True)
class RatingModel:
    """``effects`` is a DataFrame with one row per attribute; ``weights`` holds the mean and feature coefficients."""

    effects: DataFrame
    weights: dict[str, float]

    @classmethod
    def fit(cls, ratings: DataFrame, attributes: DataFrame) -> Self:
        """Fit the model on (``mid``, ``rating``) rows and the output of ``movie_attributes``."""
        mean = ratings.agg(
            F.coalesce(F.avg("rating"), F.lit((LOWEST_RATING + HIGHEST_RATING) / 2))
        ).first()[0]
        centred = ratings.select("mid", (F.col("rating") - mean).alias("own"))
        rated_attributes = lookup_join(attributes, centred, "mid")
        effects = materialize(
            rated_attributes.groupBy("kind", "value").agg(
                F.sum("own").alias("surplus"), F.count("*").alias("movies")
            )
        )
        leave_one_out = lookup_join(
            rated_attributes, effects, ["kind", "value"]
        ).selectExpr("mid", "kind", "surplus - own AS surplus", "movies - 1 AS movies")
        products = [
            f"zeroifnull(sum({row} * {column}))"
            for row in FEATURES
            for column in (*FEATURES, "own")
        ]
        moments = np.reshape(
            _with_features(centred, leave_one_out).selectExpr(*products).first(),
            (len(FEATURES), -1),
        )
        coefficients = np.linalg.solve(
            moments[:, :-1] + RIDGE * np.eye(len(FEATURES)), moments[:, -1]
        )
        return cls(
            effects,
            {"mean": mean, **dict(zip(FEATURES, coefficients.tolist(), strict=True))},
        )

    def predict(self, movies: DataFrame, attributes: DataFrame) -> DataFrame:
        """Add ``predicted`` to ``movies`` (one row per ``mid``). Movies with no known attributes get the mean."""
        features = _with_features(
            movies, lookup_join(attributes, self.effects, ["kind", "value"])
        )
        prediction = sum(
            (F.col(name) * self.weights[name] for name in FEATURES),
            F.lit(self.weights["mean"]),
        )
        clipped = F.least(
            F.greatest(prediction, F.lit(LOWEST_RATING)), F.lit(HIGHEST_RATING)
        )
        return features.select(*movies.columns, F.round(clipped, 6).alias("predicted"))

    def save(self, path: str) -> None:
        write_parquet(self.effects, f"{path}/effects")
        write_parquet(
            create_literal_df(
                self.effects.sparkSession, [self.weights], WEIGHTS_SCHEMA
            ),
            f"{path}/weights",
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        weights = (
            spark.read.schema(WEIGHTS_SCHEMA)
            .parquet(f"{path}/weights")
            .first()
            .asDict()
        )
        return cls(
            spark.read.schema(EFFECTS_SCHEMA).parquet(f"{path}/effects"), weights
        )


@dataclass(frozen=True)
class RatingEstimates:
    """Predictions, with the test RMSE of the model and of a baseline that always predicts the training mean."""

    predictions: DataFrame
    test_error: float | None
    baseline_error: float | None


def movie_attributes(catalog: Catalog) -> DataFrame:
    """Return (``mid``, ``kind``, ``value``) for each movie's decade, distinct directors and distinct performers."""
    decades = (
        catalog.typed_movies()
        .selectExpr("mid", "'decade' AS kind", "string(year div 10) AS value")
        .dropna()
    )
    people = [
        catalog.memberships(relation).selectExpr(
            "mid", f"'{relation.kind}' AS kind", f"{relation.key} AS value"
        )
        for relation in RELATIONS
    ]
    return union_by_name([decades, *people])


@tidy
def estimate_ratings(catalog: Catalog, model_path: str) -> RatingEstimates:
    """Train on 80% of the rated movies, save the model, and score every movie with the saved model."""
    split_expr = f"CASE WHEN rating IS NULL THEN 'unrated' WHEN line_no % {HOLD_OUT_EVERY} = 0 THEN 'test' ELSE 'train' END"
    movies = materialize(
        catalog.typed_movies().selectExpr("mid", f"{split_expr} AS split", "rating")
    )
    attributes = materialize(movie_attributes(catalog))
    RatingModel.fit(movies.filter("split = 'train'"), attributes).save(model_path)
    model = RatingModel.load(movies.sparkSession, model_path)
    rmse_exprs = {
        name: F.expr(
            f"sqrt(avg(if(split = 'test', pow(rating - {prediction}, 2), NULL)))"
        )
        for name, prediction in (
            ("model", "predicted"),
            ("baseline", f"{model.weights['mean']}D"),
        )
    }
    scored = snapshot(model.predict(movies, attributes), **rmse_exprs)
    log.info(
        "test error %s; always predicting the train mean gives %s",
        *[scored.metrics[name] for name in rmse_exprs],
    )
    return RatingEstimates(
        scored.rows, scored.metrics["model"], scored.metrics["baseline"]
    )


def _with_features(movies: DataFrame, attribute_stats: DataFrame) -> DataFrame:
    """Aggregate (``mid``, ``kind``, ``surplus``, ``movies``) into features, weighting attributes by movie count."""
    shrinkage_weight = "movies / (movies + 1)"
    effect_exprs = [
        f"sum(if(kind = '{kind}', surplus / (movies + 1), 0)) / greatest(sum(if(kind = '{kind}', {shrinkage_weight}, 0)), 1)"
        f" AS {kind}_effect"
        for kind in ("decade", "director", "cast")
    ]
    movie_effects = attribute_stats.groupBy("mid").agg(
        *map(F.expr, effect_exprs),
        F.expr(f"max(if(kind = 'director', {shrinkage_weight}, 0)) AS director_trust"),
    )
    feature_exprs = [
        f"zeroifnull({formula}) AS {name}" for name, formula in FEATURES.items()
    ]
    return movies.join(movie_effects, "mid", "left").selectExpr(
        *movies.columns, *feature_exprs
    )
