"""PageRank with a lazy random surfer model: stay in place, follow a link or teleport.

All N vertices start at 1, and each iteration sets

    rank = teleport + stay * own rank + follow * inflow

where every vertex splits its rank equally over its out-edges. A dangling vertex, which has none, splits it
over the *other* N - 1 vertices. Those links are never materialized: each vertex receives the total dangling rank,
excluding its own contribution, divided by N - 1. Results are divided by N and sum to 1.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import astuple, dataclass
from itertools import chain, islice
from math import isclose
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.operators.graph.messaging import LinkGraph
from reelrank.operators.graph.parcels import PackedGraph
from reelrank.operators.graph.structure import vertices, weighted_links
from reelrank.plans.lineage import Snapshot, checkpoint, tidy
from reelrank.sources.tables import create_literal_df

ITERATIONS = 10

TRACE_SCHEMA = "round_no INT, total_change DOUBLE, max_change DOUBLE, max_rank DOUBLE, dangling_rank DOUBLE, rank_sum DOUBLE"


@dataclass(frozen=True)
class Weights:
    """Transition probabilities of the random surfer."""

    stay: float = 0.05
    follow: float = 0.85
    teleport: float = 0.10

    def __post_init__(self) -> None:
        if min(astuple(self)) < 0 or not isclose(sum(astuple(self)), 1, abs_tol=1e-9):
            raise ValueError(f"weights must not be negative and must sum to 1: {self}")


DEFAULT_WEIGHTS = Weights()


class PowerIteration:
    """PageRank power iteration for one or more weight settings, which share each pass over the links.

    A state has ``id``, ``out_degree``, one rank column per setting and optionally ``home``, the vertex's teleport
    weight (default 1). It preserves the graph's ``lane``. Its metrics sum each rank column over the dangling vertices.
    """

    def __init__(self, graph: PackedGraph | LinkGraph, **weights_by_column: Weights):
        self.graph = graph
        self._weights = weights_by_column
        self.dangling_totals = {
            f"dangling_{rank}": F.expr(
                f"zeroifnull(sum(if(out_degree = 0, {rank}, 0)))"
            )
            for rank in self._weights
        }

    def uniform_start(self) -> Snapshot:
        """Return the initial state, with every rank set to 1 and uniform teleport weights."""
        initial_ranks = [f"1D AS {rank}" for rank in self._weights]
        totals = dict.fromkeys(self.dangling_totals, float(self.graph.dangling_count))
        return Snapshot(
            self.graph.vertices.selectExpr(
                *_fixed_columns(self.graph.vertices), *initial_ranks
            ),
            totals,
        )

    def step(self, state: Snapshot, with_previous: bool = False) -> DataFrame:
        """Compute the next state's rows, including the input ranks as ``previous_*`` if ``with_previous`` is set."""
        contributions = state.rows.filter("out_degree > 0").selectExpr(
            *_fixed_columns(state.rows),
            *[f"{rank} / out_degree AS {rank}" for rank in self._weights],
        )
        inflows = [
            F.expr(f"sum(links * {rank}) AS inflow_{rank}") for rank in self._weights
        ]
        with_inflows = self.graph.exchange(state.rows, contributions, *inflows)
        other_vertex_count = max(self.graph.vertex_count - 1, 1)
        columns = _fixed_columns(with_inflows)
        personalization = "home" if "home" in columns else 1
        for rank, weights in self._weights.items():
            dangling_inflow = f"({state.metrics[f'dangling_{rank}']}D - if(out_degree = 0, {rank}, 0)) / {other_vertex_count}"
            inflow = f"coalesce(inflow_{rank}, 0) + {dangling_inflow}"
            next_rank = f"{weights.teleport}D * {personalization} + {weights.stay}D * {rank} + {weights.follow}D * ({inflow})"
            columns += [f"{rank} AS previous_{rank}"] * with_previous + [
                f"{next_rank} AS {rank}"
            ]
        return with_inflows.selectExpr(*columns)

    def iterate(self, state: Snapshot, **metrics: Column) -> Iterator[Snapshot]:
        """Yield the state after each iteration, releasing the previous one. Metrics may reference ``previous_*``."""
        checkpointer = self.graph.states()
        while True:
            state = checkpointer.advance(
                self.step(state, with_previous=bool(metrics)),
                **self.dangling_totals,
                **metrics,
            )
            yield state

    def run(self, initial_state: Snapshot, iterations: int) -> DataFrame:
        """Run the given number of iterations and return the final state's rows."""
        if iterations < 0:
            raise ValueError("iterations must not be negative")
        states = chain([initial_state], self.iterate(initial_state))
        return next(
            islice(states, iterations if self.graph.vertex_count else 0, None)
        ).rows


def _fixed_columns(state: DataFrame) -> list[str]:
    return [
        name for name in ("lane", "id", "out_degree", "home") if name in state.columns
    ]


def initialize_ranks(edges: DataFrame) -> DataFrame:
    """Return (``id``, ``rank``) with every vertex initialized to 1, so the ranks sum to N."""
    return vertices(edges).withColumn("rank", F.lit(1.0))


@tidy
def undivided_ranks(
    edges: DataFrame, iterations: int, weights: Weights = DEFAULT_WEIGHTS
) -> DataFrame:
    """Return the unnormalized (``id``, ``rank``) after the given number of iterations. The ranks sum to N."""
    with PackedGraph(weighted_links(edges)) as graph:
        solver = PowerIteration(graph, rank=weights)
        return solver.run(solver.uniform_start(), iterations).select("id", "rank")


def normalize(state: DataFrame, vertex_count: int) -> DataFrame:
    """Return (``id``, ``page_rank``), dividing the ranks by N rather than by their actual sum."""
    return state.selectExpr("id", f"rank / {max(vertex_count, 1)} AS page_rank")


@tidy
def rank_links(
    links: DataFrame,
    iterations: int = ITERATIONS,
    weights: Weights = DEFAULT_WEIGHTS,
    stored: bool = False,
) -> DataFrame:
    """Compute PageRank on edges weighted by ``links``. Set ``stored`` to skip copying a materialized input."""
    with PackedGraph(links, stored) as graph:
        solver = PowerIteration(graph, rank=weights)
        return normalize(
            solver.run(solver.uniform_start(), iterations), graph.vertex_count
        )


def pagerank(
    edges: DataFrame, iterations: int = ITERATIONS, weights: Weights = DEFAULT_WEIGHTS
) -> DataFrame:
    """Return (``id``, ``page_rank``) for every vertex after a fixed number of iterations."""
    return rank_links(weighted_links(edges), iterations, weights)


@tidy
def pagerank_until_settled(
    edges: DataFrame,
    tolerance: float = 1e-4,
    max_iterations: int = 100,
    weights: Weights = DEFAULT_WEIGHTS,
) -> DataFrame:
    """Iterate until the L1 change is below ``tolerance``, up to ``max_iterations``; ``rounds`` holds the count."""
    with PackedGraph(weighted_links(edges)) as graph:
        solver = PowerIteration(graph, rank=weights)
        states = solver.iterate(
            solver.uniform_start(),
            change=F.expr("zeroifnull(sum(abs(rank - previous_rank)))"),
        )
        iteration_count, final_state = next(
            (iteration, state)
            for iteration, state in enumerate(states, 1)
            if iteration >= max_iterations
            or state.metrics["change"] / max(graph.vertex_count, 1) < tolerance
        )
        return normalize(final_state.rows, graph.vertex_count).withColumn(
            "rounds", F.lit(iteration_count)
        )


@tidy
def pagerank_trace(
    edges: DataFrame, iterations: int = ITERATIONS, weights: Weights = DEFAULT_WEIGHTS
) -> DataFrame:
    """Return convergence metrics per iteration: total and max change, max rank, dangling rank and rank sum."""
    metrics = {
        "total_change": F.expr("sum(abs(rank - previous_rank))"),
        "max_change": F.expr("max(abs(rank - previous_rank))"),
        "max_rank": F.max("rank"),
        "rank_sum": F.sum("rank"),
    }
    with PackedGraph(weighted_links(edges)) as graph:
        solver = PowerIteration(graph, rank=weights)
        states = islice(
            solver.iterate(solver.uniform_start(), **metrics),
            iterations if graph.vertex_count else 0,
        )
        trace = [
            {"round_no": iteration}
            | {
                name: value / graph.vertex_count
                for name, value in state.metrics.items()
            }
            for iteration, state in enumerate(states, 1)
        ]
    return create_literal_df(edges.sparkSession, trace, TRACE_SCHEMA)


@tidy
def pagerank_from(
    edges: DataFrame,
    ranks: DataFrame,
    iterations: int = ITERATIONS,
    weights: Weights = DEFAULT_WEIGHTS,
) -> DataFrame:
    """Warm-start from ``ranks`` (one per id), rescaled to this graph. Missing or non-positive ranks default to 1/N."""
    with PackedGraph(weighted_links(edges)) as graph:
        vertex_count = max(graph.vertex_count, 1)
        solver = PowerIteration(graph, rank=weights)
        prior_ranks = graph.vertices.join(
            ranks.filter("page_rank > 0"), "id", "left"
        ).selectExpr(
            "id", "out_degree", f"coalesce(page_rank, 1 / {vertex_count}) AS rank"
        )
        unscaled = checkpoint(
            prior_ranks, graph.partitions, total=F.sum("rank"), **solver.dangling_totals
        )
        total = unscaled.metrics["total"] or 1.0
        initial_state = Snapshot(
            unscaled.rows.withColumn("rank", F.col("rank") / total * vertex_count),
            {"dangling_rank": unscaled.metrics["dangling_rank"] / total * vertex_count},
        )
        return normalize(solver.run(initial_state, iterations), vertex_count)


@tidy
def personalized_pagerank(
    edges: DataFrame,
    home: Sequence[Any] | int,
    iterations: int = ITERATIONS,
    weights: Weights = DEFAULT_WEIGHTS,
) -> DataFrame:
    """Compute personalized PageRank, starting from and teleporting only to the seed vertices in ``home``.

    ``home`` is either a sequence of ids or an integer k, which selects the top k vertices by in-degree.
    """
    with PackedGraph(weighted_links(edges)) as graph:
        is_seed = F.col("id").isin(
            graph.most_linked(home) if isinstance(home, int) else list(home)
        )
        seed_count, dangling_count = (
            graph.vertices.filter(is_seed)
            .selectExpr("count(*)", "count_if(out_degree = 0)")
            .first()
        )
        if graph.vertex_count and not seed_count:
            raise ValueError("no home vertex is in the graph")
        seed_weight = 1 / max(seed_count, 1)
        initial_ranks = graph.vertices.withColumns(
            dict.fromkeys(("home", "rank"), F.when(is_seed, seed_weight).otherwise(0.0))
        )
        ranked = PowerIteration(graph, rank=weights).run(
            Snapshot(initial_ranks, {"dangling_rank": dangling_count * seed_weight}),
            iterations,
        )
        return ranked.selectExpr("id", "home > 0 AS is_home", "rank AS page_rank")


@tidy
def pagerank_sweep(
    edges: DataFrame, settings: Mapping[str, Weights], iterations: int = ITERATIONS
) -> DataFrame:
    """Return (``setting``, ``id``, ``page_rank``) for several named weight settings at about the cost of one run."""
    if not settings:
        raise ValueError("at least one setting is needed")
    rank_cols = {name: f"rank_{index}" for index, name in enumerate(settings)}
    with PackedGraph(weighted_links(edges)) as graph:
        solver = PowerIteration(
            graph, **{rank_cols[name]: weights for name, weights in settings.items()}
        )
        ranked = solver.run(solver.uniform_start(), iterations)
        results = [
            F.struct(
                F.lit(name).alias("setting"),
                "id",
                (F.col(rank) / max(graph.vertex_count, 1)).alias("page_rank"),
            )
            for name, rank in rank_cols.items()
        ]
        return ranked.select(F.inline(F.array(*results)))
