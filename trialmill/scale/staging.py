"""Checkpointing and staging of intermediate results so that they survive executor loss.

Results are written to the shared folder configured by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import partial
from pathlib import Path
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from trialmill.folders import Location, escape_glob
from trialmill.scale.memory import release_driver_memory

SHARED_FOLDER = "spark.checkpoint.dir"
MAX_CONCURRENT_ACTIONS = 12

T = TypeVar("T")

_workspace_folders: ContextVar[list[Location] | None] = ContextVar(
    "short_lived", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's shared checkpoint folder, which may be left unset only in local mode."""
    context = spark.sparkContext
    checkpoint_dir = context.getCheckpointDir()
    folder = spark.conf.get(SHARED_FOLDER, None) or checkpoint_dir
    if not folder:
        if not context.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER} to a folder that every executor can reach"
            )
        folder = _create_temp_folder(spark, Path(tempfile.gettempdir()).as_uri()).uri
    if not (
        checkpoint_dir
        and checkpoint_dir.startswith(Location(spark, folder).qualified())
    ):
        context.setCheckpointDir(folder)
    return folder


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a folder under the shared folder, kept until its ``workspace`` or the application exits."""
    folder = _create_temp_folder(spark, get_shared_folder(spark))
    if (scratch_folders := _workspace_folders.get()) is not None:
        scratch_folders.append(folder)
    return folder.uri


@contextmanager
def workspace() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """On exit, delete the scratch folders and staged tables created within the block.

    Yields a ``stage`` function for results that must outlive the block.
    """
    scratch_folders: list[Location] = []
    outer_context = copy_context()
    token = _workspace_folders.set(scratch_folders)
    try:
        yield partial(outer_context.run, stage)
    finally:
        _workspace_folders.reset(token)
        for folder in scratch_folders:
            folder.remove_temporary()


def _create_temp_folder(spark: SparkSession, parent: str) -> Location:
    folder = Location(spark, parent) / f"trialmill-{uuid.uuid4().hex}"
    folder.make_temporary()
    return folder


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize a narrow table and truncate its lineage."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def stage(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Materialize a wide table as Parquet, so that later reads can prune columns and partitions."""
    spark = rows.sparkSession
    folder = f"{create_scratch_folder(spark)}/rows"
    rows.write.partitionBy(*partition_by).parquet(folder)
    release_driver_memory(spark)
    return spark.read.schema(rows.schema).parquet(escape_glob(folder))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache rows for multiple writes, preserving partitioning. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent actions concurrently, so that small jobs do not leave the cluster idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
