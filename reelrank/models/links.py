"""Link prediction for directed graphs.

New links come from reciprocation (linking back to an in-neighbor) or preferential attachment (choosing a target in
proportion to its popularity). Each vertex's rates are learned from the order in which links appeared.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.models.shortlists import Recommendations, TopKRecommender
from reelrank.operators.graph.structure import with_reverse_links
from reelrank.operators.relational import union_by_name
from reelrank.plans.joins import lookup_join
from reelrank.plans.lineage import materialize, snapshot, tidy

# Prior weight, in links, used to smooth each vertex's reciprocation rate toward the global rate.
PRIOR_LINKS = 20


@tidy
def predict_links(
    edges: DataFrame, cutoff: datetime, count: int = 10
) -> Recommendations:
    """Predict the top ``count`` new targets for each source seen before ``cutoff``. Later links count as hits.

    ``score`` is the expected number of such links over a period as long as the training window. Self-loops and
    rows with a null ``seen_at`` are ignored.
    """
    non_loop_edges = edges.filter("src != dst")
    is_before_cutoff = F.col("seen_at") < F.lit(cutoff)
    pairs = materialize(_link_histories(non_loop_edges.filter(is_before_cutoff)))
    vertex_stats = snapshot(
        pairs.groupBy(F.col("src").alias("id")).agg(
            F.expr("count(*) AS partners"),
            F.expr("count_if(sent) AS targets"),
            F.expr("count_if(received) AS popularity"),
            F.expr("count_if(sent AND NOT answer) AS openings"),
            F.expr("count_if(answered) AS answers_won"),
            F.expr("count_if(answer) AS answers_given"),
        ),
        links=F.sum("targets"),
        openings=F.sum("openings"),
    )
    link_count = vertex_stats.metrics["links"] or 1
    initiated_count = vertex_stats.metrics["openings"] or 1
    prior_reciprocations = (
        PRIOR_LINKS * (link_count - initiated_count) / initiated_count
    )
    sources = vertex_stats.rows.filter("targets > 0").selectExpr(
        "id AS src",
        "partners",
        f"(openings + 1) / {link_count} AS activity",
        f"(answers_given + {prior_reciprocations}D) / (popularity - answers_won + {PRIOR_LINKS}) AS answering",
    )
    targets = vertex_stats.rows.selectExpr(
        "id AS dst",
        "popularity",
        f"(answers_won + {prior_reciprocations}D) / (openings + {PRIOR_LINKS}) AS appeal",
    )
    # Except for unreciprocated incoming links, a source's scores are monotonic in target popularity.
    recommender = TopKRecommender("src", "dst", count)
    popular_candidates = recommender.first_unknown(
        sources.selectExpr("src", "0 AS list", "partners + 1 AS knows"),
        targets.selectExpr("dst", "0 AS list", "popularity AS merit"),
        pairs.select("src", "dst").union(sources.select("src", "src")),
    )
    candidates = union_by_name(
        [
            popular_candidates,
            pairs.filter("NOT sent").selectExpr("src", "dst", "true AS awaits_answer"),
        ]
    )
    scored = lookup_join(
        lookup_join(candidates, sources, "src"), targets, "dst"
    ).selectExpr(
        "src",
        "dst",
        "popularity",
        "activity * popularity + if(awaits_answer, sqrt(answering * appeal), 0) AS score",
    )
    test_links = (
        non_loop_edges.filter(~is_before_cutoff)
        .selectExpr("src", "dst", "true AS hit")
        .distinct()
    )
    return recommender.pick_and_evaluate(
        scored.join(test_links, ["src", "dst"], "left")
    )


def _link_histories(edges: DataFrame) -> DataFrame:
    """Return each linked pair in both directions, flagging links ``src`` sent and received and which came second."""
    first_seen = edges.groupBy(
        F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")
    ).agg(
        F.expr("min(if(src < dst, seen_at, NULL)) AS up"),
        F.expr("min(if(src > dst, seen_at, NULL)) AS down"),
    )
    directed_pairs = with_reverse_links(first_seen).selectExpr(
        "src", "dst", "if(forward, up, down) AS out", "if(forward, down, up) AS back"
    )
    return directed_pairs.selectExpr(
        "src",
        "dst",
        "out IS NOT NULL AS sent",
        "back IS NOT NULL AS received",
        "(out > back) IS TRUE AS answer",
        "(back > out) IS TRUE AS answered",
    )
