"""Checkpointed PageRank: a new Spark application resumes from the last saved iteration."""

import logging

from pyspark.sql import DataFrame

from reelrank.errors import StateMismatchError
from reelrank.jobs.ranking import build_run_id
from reelrank.operators.graph.pagerank import (
    ITERATIONS,
    DEFAULT_WEIGHTS,
    PowerIteration,
    Weights,
    normalize,
)
from reelrank.operators.graph.parcels import PackedGraph
from reelrank.operators.graph.structure import vertex_type, weighted_links
from reelrank.plans.lineage import Snapshot, tidy
from reelrank.plans.settings import fixed_partitioning
from reelrank.sources.versioned import VersionedTable

log = logging.getLogger(__name__)


@tidy
def rank_resumably(
    edges: DataFrame,
    progress_path: str,
    output_path: str,
    iterations: int = ITERATIONS,
    weights: Weights = DEFAULT_WEIGHTS,
    stop_after: int | None = None,
) -> DataFrame | None:
    """Run PageRank on ``edges``, checkpointing each iteration, and publish the rank table on completion.

    Returns the published table, or None if ``stop_after`` ended the run early, for example at the end of a
    maintenance window. Raises ``StateMismatchError`` if the checkpoint was written for different edges or parameters.
    """
    spark = edges.sparkSession
    id_field = f"id {vertex_type(edges)}"
    checkpoints = VersionedTable(
        spark, progress_path, f"{id_field}, out_degree BIGINT, rank DOUBLE"
    )
    with PackedGraph(weighted_links(edges)) as graph:
        run_id = build_run_id(graph.links, iterations, weights)
        solver = PowerIteration(graph, rank=weights)
        iteration, state = _load_latest_checkpoint(checkpoints, run_id, solver)
        while iteration < iterations:
            if stop_after is not None and iteration >= stop_after:
                return None
            iteration += 1
            with fixed_partitioning(spark, graph.partitions):
                totals = checkpoints.replace(
                    solver.step(state),
                    f"{run_id}-{iteration}",
                    **solver.dangling_totals,
                )
            state = Snapshot(checkpoints.read(), totals)
            checkpoints.discard_own_versions()
    output_table = VersionedTable(spark, output_path, f"{id_field}, page_rank DOUBLE")
    output_table.replace(normalize(state.rows, graph.vertex_count), run_id)
    return output_table.read()


def _load_latest_checkpoint(
    checkpoints: VersionedTable, run_id: str, solver: PowerIteration
) -> tuple[int, Snapshot]:
    commits = checkpoints.commits()
    if not commits:
        return 0, solver.uniform_start()
    saved_run_id, _, iteration = commits[-1].label.partition("-")
    if saved_run_id != run_id:
        raise StateMismatchError(
            f"{checkpoints.path} holds progress for other edges or other parameters"
        )
    log.info("going on after iteration %s", iteration)
    state_df = checkpoints.read()
    totals = state_df.agg(
        *[total.alias(name) for name, total in solver.dangling_totals.items()]
    ).first()
    return int(iteration), Snapshot(state_df, totals.asDict())
