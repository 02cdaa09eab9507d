"""PageRank queries on the stored graph, including the individual steps of a single iteration."""

from pyspark.sql import DataFrame, SparkSession

from reelrank.jobs.resumable import rank_resumably
from reelrank.operators.graph import pagerank as ranker
from reelrank.operators.graph import rank_flow
from reelrank.operators.graph.hits import hubs_and_authorities
from reelrank.operators.ranks import audits
from reelrank.operators.ranks.lookups import leaderboard
from reelrank.operators.ranks.statistics import compare_rankings
from reelrank.plans.workspace import create_scratch_path
from reelrank.queries import shared_sql as sql
from reelrank.queries.inputs import read_deduplicated_ranks, read_stored_edges
from reelrank.sources.graph_files import get_valid_records, parse_numeric_edges
from reelrank.sources.tables import read_table

SWEEP_SETTINGS = {
    "standard": ranker.Weights(stay=0.05, follow=0.85, teleport=0.10),
    "no_stay": ranker.Weights(stay=0.0, follow=0.85, teleport=0.15),
    "restless": ranker.Weights(stay=0.05, follow=0.50, teleport=0.45),
}

_PAGERANK_CTES = f"WITH RECURSIVE {sql.STORED_GRAPH}, {sql.walk()}"


def pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vertex's PageRank after ten iterations."""
    return ranker.pagerank(read_stored_edges(spark, data_dir))


PAGERANK_SQL = f"{_PAGERANK_CTES} SELECT * FROM walk_result"


def pagerank_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run PageRank on the current graph and return the top 100 vertices with their names.

    Ranks are cast to 32-bit floats first, so ties are broken by id rather than by floating-point summation error.
    """
    ranks = pagerank(spark, data_dir).selectExpr("id", "float(page_rank) AS page_rank")
    return leaderboard(ranks, read_table(spark, data_dir, "vertex_names"))


PAGERANK_LEADERBOARD_SQL = f"""
{_PAGERANK_CTES}, {sql.DISPLAY_NAMES}
SELECT (row_number() OVER (ORDER BY page_rank DESC, id))::INTEGER AS position, id, name, page_rank
FROM (SELECT id, page_rank::FLOAT AS page_rank FROM walk_result) LEFT JOIN display_name USING (id)
QUALIFY position <= 100"""


def audit_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run PageRank and validate the resulting ranks before downstream use."""
    return audits.audit_ranks(
        pagerank(spark, data_dir), read_stored_edges(spark, data_dir)
    )


AUDIT_RANKS_SQL = f"{_PAGERANK_CTES} {sql.build_rank_audit_sql('walk_result', '0')}"


def rank_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run PageRank on the current graph and compare the result with the saved ranks."""
    return compare_rankings(
        read_deduplicated_ranks(spark, data_dir), pagerank(spark, data_dir)
    )


RANK_DRIFT_SQL = f"""
{_PAGERANK_CTES}, {sql.DEDUPLICATED_RANKS}
SELECT id, o.page_rank AS old_rank, n.page_rank AS new_rank,
       CASE WHEN old_rank IS NULL THEN 'new' WHEN new_rank IS NULL THEN 'gone' ELSE 'kept' END AS status,
       if(old_rank > 0, new_rank / old_rank, NULL) AS ratio
FROM kept_rank o FULL JOIN walk_result n USING (id)"""


def pagerank_resumable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank in two runs: stop after five iterations, then resume from the saved progress."""
    edges = read_stored_edges(spark, data_dir)
    progress_path = create_scratch_path(spark, "progress")
    output_path = create_scratch_path(spark, "ranks")
    rank_resumably(edges, progress_path, output_path, stop_after=5)
    return rank_resumably(edges, progress_path, output_path)


PAGERANK_RESUMABLE_SQL = PAGERANK_SQL


def pagerank_converged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run PageRank until the ranks converge."""
    return ranker.pagerank_until_settled(read_stored_edges(spark, data_dir))


PAGERANK_CONVERGED_SQL = f"""
WITH RECURSIVE {sql.STORED_GRAPH}, {sql.walk(iterations=100)},
settled AS (SELECT step FROM walk GROUP BY step HAVING sum(abs(rank - previous)) / count(*) < 0.0001 OR step = 100)
SELECT id, rank / (FROM size) AS page_rank, step AS rounds FROM walk WHERE step = (SELECT min(step) FROM settled)"""


def pagerank_round_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return convergence metrics for each of ten iterations."""
    return ranker.pagerank_trace(read_stored_edges(spark, data_dir))


PAGERANK_ROUND_TRACE_SQL = f"""
{_PAGERANK_CTES}
SELECT step AS round_no, sum(abs(rank - previous)) / count(*) AS total_change,
       max(abs(rank - previous)) / count(*) AS max_change, max(rank) / count(*) AS max_rank,
       sum(if(out_degree = 0, rank, 0)) / count(*) AS dangling_rank, sum(rank) / count(*) AS rank_sum
FROM walk WHERE step > 0 GROUP BY step"""


def pagerank_warm_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the newly crawled edges to the graph and warm-start PageRank from the saved ranks."""
    crawled_edges = get_valid_records(
        parse_numeric_edges(read_table(spark, data_dir, "edge_lines"))
    )
    edges = (
        read_stored_edges(spark, data_dir)
        .select("src", "dst")
        .union(crawled_edges.select("src", "dst"))
    )
    return ranker.pagerank_from(edges, read_deduplicated_ranks(spark, data_dir))


PAGERANK_WARM_START_SQL = f"""
WITH RECURSIVE {sql.EDGE_TEXT}, {sql.DEDUPLICATED_RANKS},
{sql.graph("(SELECT src, dst FROM edges UNION ALL FROM numeric_edge)")},
weighted AS (
    SELECT id, if(page_rank > 0, page_rank, 1 / (FROM size)) AS weight FROM vertex LEFT JOIN kept_rank USING (id)),
{sql.walk(start="SELECT id, weight / avg(weight) OVER () AS rank, 1 AS home FROM weighted")}
SELECT * FROM walk_result"""


def pagerank_personalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run personalized PageRank seeded with the ten vertices of highest in-degree."""
    return ranker.personalized_pagerank(read_stored_edges(spark, data_dir), home=10)


PAGERANK_PERSONALIZED_SQL = f"""
WITH RECURSIVE {sql.STORED_GRAPH},
homed AS (
    SELECT id, if(row_number() OVER (ORDER BY in_degree DESC, id) <= 10, 1 / least(count(*) OVER (), 10), 0) AS home
    FROM vertex),
{sql.walk(start="SELECT id, home AS rank, home FROM homed")}
SELECT id, home > 0 AS is_home, rank AS page_rank FROM walk WHERE step = 10"""


def pagerank_weight_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run PageRank for each set of transition weights in ``SWEEP_SETTINGS``."""
    return ranker.pagerank_sweep(read_stored_edges(spark, data_dir), SWEEP_SETTINGS)


PAGERANK_WEIGHT_SWEEP_SQL = f"""
{_PAGERANK_CTES}, {sql.walk("no_stay", weights=(0, 0.85, 0.15))}, {sql.walk("restless", weights=(0.05, 0.50, 0.45))}
SELECT 'standard' AS setting, * FROM walk_result
UNION ALL SELECT 'no_stay', * FROM no_stay_result
UNION ALL SELECT 'restless', * FROM restless_result"""


def hub_authority_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vertex's HITS hub and authority scores."""
    return hubs_and_authorities(read_stored_edges(spark, data_dir))


HUB_AUTHORITY_SCORES_SQL = f"""
WITH RECURSIVE {sql.STORED_GRAPH},
arc AS (SELECT src, dst, 0 AS phase FROM edge UNION ALL SELECT dst, src, 1 FROM edge),
scored(half_step, id, score) AS (
    SELECT 0, id, 1::DOUBLE FROM vertex
    UNION ALL
    SELECT half_step + 1, dst, sum(score) / sum(sum(score)) OVER ()
    FROM scored JOIN arc ON src = id AND phase = half_step % 2 WHERE half_step < 20 GROUP BY half_step, dst)
SELECT id, sum(if(half_step = 20, score, 0)) AS hub, sum(if(half_step = 19, score, 0)) AS authority
FROM scored GROUP BY id"""


def init_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize every vertex's rank to 1."""
    return ranker.initialize_ranks(read_stored_edges(spark, data_dir)).toDF(
        "id", "page_rank"
    )


INIT_RANKS_SQL = (
    f"WITH {sql.STORED_GRAPH} SELECT id, 1::DOUBLE AS page_rank FROM vertex"
)


def pagerank_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unnormalized ranks after one iteration, which sum to the vertex count."""
    return ranker.undivided_ranks(
        read_stored_edges(spark, data_dir), iterations=1
    ).toDF("id", "page_rank")


_PAGERANK_STEP_CTES = f"WITH RECURSIVE {sql.STORED_GRAPH}, {sql.walk(iterations=1)}"
PAGERANK_STEP_SQL = (
    f"{_PAGERANK_STEP_CTES} SELECT id, rank AS page_rank FROM walk WHERE step = 1"
)


def normalize_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranks after one iteration, divided by the vertex count so they sum to 1."""
    ranks = ranker.undivided_ranks(read_stored_edges(spark, data_dir), iterations=1)
    return ranker.normalize(ranks, ranks.count())


NORMALIZE_RANKS_SQL = f"{_PAGERANK_STEP_CTES} SELECT * FROM walk_result"

_RANK_FLOW_CTES = f"""
WITH {sql.STORED_GRAPH}, {sql.DEDUPLICATED_RANKS},
flow AS (
    SELECT src, dst, count(*) AS links, out_degree, page_rank, 0.85 * (page_rank * (links / out_degree)) AS amount
    FROM edge JOIN vertex ON id = src JOIN kept_rank USING (id) GROUP BY src, dst, out_degree, page_rank),
contribution AS (
    SELECT id, id AS src, 'stay' AS kind, 0.05 * page_rank AS amount FROM kept_rank
    UNION ALL SELECT dst, src, 'link', amount FROM flow)"""


def ranks_on_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each distinct (``src``, ``dst``) pair with the saved rank and out-degree of its source."""
    return rank_flow.join_source_ranks(
        read_stored_edges(spark, data_dir), read_deduplicated_ranks(spark, data_dir)
    )


RANKS_ON_EDGES_SQL = f"{_RANK_FLOW_CTES} SELECT * EXCLUDE (amount) FROM flow"


def contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how much of its saved rank each vertex retains and how much it contributes along each out-link."""
    return rank_flow.contributions(
        read_stored_edges(spark, data_dir), read_deduplicated_ranks(spark, data_dir)
    )


CONTRIBUTIONS_SQL = f"{_RANK_FLOW_CTES} SELECT * FROM contribution"


def sum_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the rank contributions by destination vertex."""
    return rank_flow.total_contributions(
        read_stored_edges(spark, data_dir), read_deduplicated_ranks(spark, data_dir)
    )


SUM_CONTRIBUTIONS_SQL = (
    f"{_RANK_FLOW_CTES} SELECT id, sum(amount) AS total FROM contribution GROUP BY id"
)


def top_rank_contributors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vertex's top three sources by rank contribution."""
    return rank_flow.top_contributors(
        read_stored_edges(spark, data_dir), read_deduplicated_ranks(spark, data_dir)
    )


TOP_RANK_CONTRIBUTORS_SQL = f"""
{_RANK_FLOW_CTES}
SELECT dst, (row_number() OVER (PARTITION BY dst ORDER BY amount DESC, src))::INTEGER AS position, src, links, amount
FROM flow QUALIFY position <= 3"""


def pagerank_round_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply one iteration to the saved ranks and break it down into stay, link, dangling and teleport terms."""
    return rank_flow.iteration_breakdown(
        read_stored_edges(spark, data_dir), read_deduplicated_ranks(spark, data_dir)
    )


PAGERANK_ROUND_BREAKDOWN_SQL = f"""
WITH {sql.STORED_GRAPH}, {sql.DEDUPLICATED_RANKS},
started AS (
    SELECT id, out_degree, count(*) OVER () AS n, coalesce(page_rank, 1 / n) AS start_rank,
           if(out_degree = 0, start_rank, 0) AS dangling
    FROM vertex LEFT JOIN kept_rank USING (id)),
received AS (SELECT dst AS id, sum(start_rank / out_degree) AS inflow FROM edge JOIN started ON id = src GROUP BY dst)
SELECT id, start_rank, 0.05 * start_rank AS stay, 0.85 * coalesce(inflow, 0) AS link_inflow,
       0.85 * (sum(dangling) OVER () - dangling) / greatest(n - 1, 1) AS dangling_inflow, 0.10 / n AS teleport,
       stay + link_inflow + dangling_inflow + teleport AS next_rank
FROM started LEFT JOIN received USING (id)"""


def dangling_inflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved rank each vertex receives from dangling vertices (no out-links) other than itself."""
    terms = rank_flow.init_iteration_terms(
        read_stored_edges(spark, data_dir), read_deduplicated_ranks(spark, data_dir)
    )
    return terms.select("id", "dangling_inflow")


DANGLING_INFLOW_SQL = (
    f"SELECT id, dangling_inflow FROM ({PAGERANK_ROUND_BREAKDOWN_SQL})"
)
