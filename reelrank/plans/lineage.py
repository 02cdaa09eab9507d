"""Lineage truncation that survives executor loss.

Snapshots and checkpoints collect metrics during the write, so aggregates used for control flow need no second pass.
"""

from collections.abc import Callable, Iterator
from contextvars import ContextVar
from dataclasses import dataclass, is_dataclass
from functools import wraps
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from reelrank.plans.settings import (
    SHUFFLE_CLEANUP_SETTINGS,
    fixed_partitioning,
    session_settings,
)
from reelrank.plans.workspace import (
    ScratchFolder,
    register_cleanup,
    ensure_checkpoint_dir,
)
from reelrank.sources.filesystem import resolve_hadoop_path

# A checkpoint inherits its plan's size estimate, and a join multiplies estimates, so their digit count doubles with
# each step until planning stalls. Periodically writing a table resets the estimate to the actual size.
STEPS_BETWEEN_TABLES = 12

Step = Callable[[DataFrame], DataFrame]

# Cleanup callbacks for the snapshots and checkpoints of the innermost active `tidy` call, keyed by folder name.
_checkpoint_cleanups: ContextVar[dict[str, Callable[[], None]]] = ContextVar("cuts")


@dataclass(frozen=True)
class Snapshot:
    """A DataFrame persisted to shared storage, with the metrics observed during the write."""

    rows: DataFrame
    metrics: dict[str, Any]
    release: Callable[[], None] = lambda: None

    @property
    def count(self) -> int:
        return self.metrics["count"]


def tidy[**P, R](function: Callable[P, R]) -> Callable[P, R]:
    """Decorate ``function`` to delete its snapshots and checkpoints on exit, except those its result depends on.

    Dependencies are only detected for a DataFrame returned directly or as a dataclass field.
    """

    @wraps(function)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> R:
        cleanups, result = {}, None
        token = _checkpoint_cleanups.set(cleanups)
        try:
            result = function(*args, **kwargs)
            return result
        finally:
            _checkpoint_cleanups.reset(token)
            outputs = vars(result).values() if is_dataclass(result) else [result]
            referenced = {
                name
                for out in outputs
                if cleanups and isinstance(out, DataFrame)
                for name in _get_input_folders(out)
            }
            for name, release in cleanups.items():
                if name in referenced:
                    _checkpoint_cleanups.get({})[name] = release
                else:
                    release()

    return wrapper


def _get_input_folders(rows: DataFrame) -> set[str]:
    plan = rows._jdf.queryExecution().analyzed()
    plans = plan.subqueriesAll().prepended(plan).iterator()
    names = set()
    while plans.hasNext():
        leaves = plans.next().collectLeaves().iterator()
        while leaves.hasNext():
            leaf = leaves.next()
            if leaf.nodeName() == "LogicalRelation":
                names.update(
                    leaf.relation().location().rootPaths().mkString("/").split("/")
                )
            elif leaf.nodeName() == "LogicalRDD":
                names.update(
                    leaf.rdd().getCheckpointFile().toList().mkString().split("/")
                )
    return names


def measured(rows: DataFrame, **metrics: Column) -> tuple[DataFrame, Observation]:
    """Attach an observation that collects ``count`` and the given metrics during the next action.

    Write the result directly: only the final stage of a job avoids double-counting retried tasks.
    """
    observation = Observation()
    metric_cols = [metric.alias(name) for name, metric in metrics.items()]
    return (
        rows.observe(observation, F.expr("count(1) AS count"), *metric_cols),
        observation,
    )


def snapshot(rows: DataFrame, **metrics: Column) -> Snapshot:
    """Write the rows to Parquet and read them back, giving Spark accurate size statistics for join planning."""
    spark = rows.sparkSession
    folder = ScratchFolder(spark, "table")
    _checkpoint_cleanups.get({})[folder.path.rpartition("/")[2]] = folder.remove
    observed, observation = measured(rows, **metrics)
    with session_settings(spark, SHUFFLE_CLEANUP_SETTINGS):
        observed.write.parquet(folder.path)
    return Snapshot(
        spark.read.schema(rows.schema).parquet(folder.path),
        observation.get,
        folder.remove,
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Persist the rows to Parquet so they can be reused without recomputation."""
    return snapshot(rows).rows


def prevent_inlining(value: Column) -> Column:
    """Prevent Catalyst from inlining an expensive expression into every filter that references its column."""
    return F.explode(F.array(value))


def checkpoint(rows: DataFrame, num_partitions: int, **metrics: Column) -> Snapshot:
    """Write a reliable checkpoint that preserves hash partitioning for the next join."""
    spark = rows.sparkSession
    ensure_checkpoint_dir(spark)
    with fixed_partitioning(spark, num_partitions):
        observed, observation = measured(rows, **metrics)
        saved = observed.checkpoint()
    filesystem, path = resolve_hadoop_path(
        spark, saved._jdf.queryExecution().logical().rdd().getCheckpointFile().get()
    )
    release = _checkpoint_cleanups.get({})[path.getName()] = register_cleanup(
        lambda: filesystem.delete(path, True)
    )
    return Snapshot(saved, observation.get, release)


class IterationCheckpointer:
    """Durably checkpoint each state of an iterative algorithm, then delete the previous one."""

    def __init__(self, num_partitions: int):
        self._partitions = num_partitions
        self._latest: Snapshot | None = None
        self._steps = 0

    def advance(self, rows: DataFrame, **metrics: Column) -> Snapshot:
        self._steps += 1
        if self._steps % STEPS_BETWEEN_TABLES == 0:
            state = snapshot(rows, **metrics)
        else:
            state = checkpoint(rows, self._partitions, **metrics)
        if self._latest:
            self._latest.release()
        self._latest = state
        return state

    def iterate(
        self, rows: DataFrame, step: Step, **metrics: Column
    ) -> Iterator[Snapshot]:
        """Apply ``step`` indefinitely, yielding the state after each iteration."""
        while True:
            state = self.advance(step(rows), **metrics)
            yield state
            rows = state.rows

    def settle(self, rows: DataFrame, step: Step, active_condition: str) -> DataFrame:
        """Apply ``step`` until convergence, when no row matches ``active_condition``."""
        states = self.iterate(
            rows, step, active=F.expr(f"count_if({active_condition})")
        )
        return next(state.rows for state in states if not state.metrics["active"])
