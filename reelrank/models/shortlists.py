"""Exact top-k recommendations without scoring every pair, evaluated against a popularity baseline."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.operators.relational import union_by_name
from reelrank.plans.joins import lookup_join, repartition_for_fanout
from reelrank.plans.lineage import materialize
from reelrank.plans.ordering import add_row_numbers, top_n_per_group

log = logging.getLogger(__name__)

PLACES_PER_PAGE = 10_000


@dataclass(frozen=True)
class Recommendations:
    """Recommended pairs, with hit counts for the model and the popularity baseline."""

    rows: DataFrame
    hits: int
    baseline_hits: int


@dataclass(frozen=True)
class TopKRecommender:
    """Recommends ``count`` items per user. ``who`` and ``item`` name the user and item columns."""

    who: str
    item: str
    count: int

    def first_unknown(
        self, users: DataFrame, candidate_lists: DataFrame, seen_pairs: DataFrame
    ) -> DataFrame:
        """Return at least the top ``count`` unseen items from each user's ``list``, ranked by ``merit``.

        For a user with n seen items (``knows``), only the top n + ``count`` ranks need checking, so the cost is linear
        in the number of seen pairs. Ranks are scanned in pages to bound array sizes for users with many seen items.
        If ``users`` has a ``wants`` column, it overrides ``count``.
        """
        ranked = materialize(
            add_row_numbers(
                candidate_lists, ["list"], [F.desc("merit"), self.item], "place"
            )
        )
        limit = "wants" if "wants" in users.columns else self.count
        search_bounds = users.selectExpr(
            self.who, "list", f"int({limit}) AS wants", f"knows + {limit} AS depth"
        )
        seen_ranks = lookup_join(
            lookup_join(seen_pairs, search_bounds, self.who),
            ranked.select("list", self.item, "place"),
            ["list", self.item],
        )
        page_keys = [self.who, "list", "start"]
        page_rows = union_by_name(
            [
                search_bounds.withColumn(
                    "start", F.expr(f"explode(sequence(1L, depth, {PLACES_PER_PAGE}L))")
                ),
                seen_ranks.filter("place <= depth").withColumn(
                    "start", F.expr(f"place - (place - 1) % {PLACES_PER_PAGE}")
                ),
            ]
        )
        rank_range = f"sequence(start, start + least(count(place) + max(wants), {PLACES_PER_PAGE}) - 1)"
        unseen_ranks = F.expr(
            f"slice(array_except({rank_range}, collect_list(place)), 1, max(wants)) AS free"
        )
        pages = (
            repartition_for_fanout(
                page_rows.select(*page_keys, "place", "wants"), *page_keys
            )
            .groupBy(*page_keys)
            .agg(unseen_ranks)
        )
        selected_ranks = pages.select(
            self.who, "list", F.explode("free").alias("place")
        )
        return lookup_join(selected_ranks, ranked, ["list", "place"]).drop("place")

    def pick_and_evaluate(self, candidates: DataFrame) -> Recommendations:
        """Select the top candidates by ``score`` and compare their ``hit`` count with a ``popularity`` baseline."""
        scored = materialize(candidates)
        # Only users with at least one hit among their candidates can contribute to either count.
        eval_candidates = lookup_join(
            scored, scored.filter("hit").select(self.who).distinct(), self.who, "semi"
        )
        hit_flags = [
            self._best(eval_candidates, score_col).selectExpr(f"hit AS by_{score_col}")
            for score_col in ("score", "popularity")
        ]
        hits, baseline_hits = (
            union_by_name(hit_flags)
            .selectExpr("count(by_score)", "count(by_popularity)")
            .first()
        )
        log.info("%d hits; recommending by popularity gives %d", hits, baseline_hits)
        top_k = self._best(scored, "score").select(
            self.who, "position", self.item, "score"
        )
        return Recommendations(top_k, hits, baseline_hits)

    def _best(self, candidates: DataFrame, score_col: str) -> DataFrame:
        return top_n_per_group(
            candidates, [self.who], [F.desc(score_col), self.item], self.count
        )
