"""Temporary files on storage shared by all executors.

Each process gets its own folder under ``spark.checkpoint.dir``. Only folders allocated by this module are
deleted, either on request or at process exit.
"""

import atexit
import re
import tempfile
import uuid
from collections.abc import Callable
from contextlib import suppress

from py4j.protocol import Py4JError
from pyspark.sql import SparkSession

from reelrank.errors import ConfigurationError
from reelrank.sources.filesystem import resolve_hadoop_path, remove

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

_run_folders: dict[str, str] = {}


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's shared checkpoint directory, configuring it for ``DataFrame.checkpoint`` if needed.

    It may be left unset only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir and not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise ConfigurationError(
            f"set {CHECKPOINT_DIR_SETTING} to a folder that every executor can reach"
        )
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="reelrank-"))
    return (checkpoint_dir or sc.getCheckpointDir()).rstrip("/")


class ScratchFolder:
    """A uniquely named temporary folder, deleted at process exit unless removed earlier."""

    def __init__(self, spark: SparkSession, prefix: str):
        self._spark = spark
        self._path = f"{_get_run_folder(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"

    @property
    def path(self) -> str:
        return self._path

    def remove(self) -> None:
        remove(self._spark, self._path)


def create_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return the path of a new scratch folder that is retained until process exit."""
    return ScratchFolder(spark, prefix).path


def register_cleanup(callback: Callable[[], object]) -> Callable[[], None]:
    """Register ``callback`` to run at process exit, and return a function that runs it immediately instead."""

    def on_exit() -> None:
        with suppress(Py4JError, OSError):
            callback()

    def run_now() -> None:
        atexit.unregister(on_exit)
        callback()

    atexit.register(on_exit)
    return run_now


def _get_run_folder(spark: SparkSession) -> str:
    checkpoint_dir = ensure_checkpoint_dir(spark)
    if checkpoint_dir not in _run_folders:
        _run_folders[checkpoint_dir] = f"{checkpoint_dir}/reelrank-{uuid.uuid4().hex}"
        filesystem, run_path = resolve_hadoop_path(spark, _run_folders[checkpoint_dir])
        filesystem.mkdirs(run_path)
        register_cleanup(lambda: filesystem.delete(run_path, True))
    return _run_folders[checkpoint_dir]
