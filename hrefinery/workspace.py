"""Checkpointing and materialization of intermediate results so that they survive executor loss.

Results are stored in the shared folder configured by ``spark.checkpoint.dir``.
"""

import math
import re
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any, NamedTuple, TypeVar
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from hrefinery import filesystem

SHARED_FOLDER_CONFIG_KEY = "spark.checkpoint.dir"

T = TypeVar("T")

_temporary_stages: ContextVar[list["Stage"]] = ContextVar("temporary_stages")


def runs_in_one_process(spark: SparkSession) -> bool:
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def compute_num_partitions(spark: SparkSession, rows: int, rows_per_task: int) -> int:
    """Return a partition count that uses every core and respects ``rows_per_task``, regardless of shuffle settings."""
    return max(spark.sparkContext.defaultParallelism, math.ceil(rows / rows_per_task))


def get_application_folder(spark: SparkSession) -> str:
    """Return this application's subfolder of ``spark.checkpoint.dir``. The setting is optional only in local mode."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_CONFIG_KEY, None)
    checkpoint_dir = sc.getCheckpointDir()
    if checkpoint_dir and (
        not shared_dir
        or checkpoint_dir.startswith(filesystem.qualify_path(spark, shared_dir))
    ):
        return checkpoint_dir
    if not shared_dir and not runs_in_one_process(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_CONFIG_KEY} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(shared_dir or tempfile.mkdtemp(prefix="hrefinery-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_application_folder(spark)}/{prefix}-{uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage. Cheaper than :func:`materialize` for narrow aggregates."""
    get_application_folder(rows.sparkSession)
    return rows.checkpoint()


class Stage(NamedTuple):
    """A DataFrame materialized by this run and a callback that deletes its files."""

    rows: DataFrame
    release: Callable[[], None]


def write_stage(rows: DataFrame) -> Stage:
    """Like :func:`materialize`, but return a :class:`Stage` that the caller can release when done."""
    folder = new_folder(rows.sparkSession, "stage")
    rows.write.parquet(folder)
    fs, path = filesystem.resolve_path(rows.sparkSession, folder)
    stage = Stage(
        rows.sparkSession.read.schema(rows.schema).parquet(folder),
        lambda: fs.delete(path, True),
    )
    _temporary_stages.get([]).append(stage)
    return stage


def materialize(rows: DataFrame) -> DataFrame:
    """Compute a DataFrame once by writing it to Parquet and reading it back.

    Unlike a checkpoint, the result is compressed, supports column pruning and gives the planner accurate size statistics.
    """
    return write_stage(rows).rows


@contextmanager
def temporary_stages() -> Iterator[None]:
    """On exit, delete only the data that :func:`materialize` wrote within this context."""
    stages: list[Stage] = []
    token = _temporary_stages.set(stages)
    try:
        yield
    finally:
        _temporary_stages.reset(token)
        for stage in stages:
            stage.release()


def run_with_metrics(
    action: Callable[[DataFrame], T], rows: DataFrame, /, **figures: Column
) -> tuple[T, dict[str, Any]]:
    """Run an action on a DataFrame and collect the named aggregate metrics in the same pass."""
    observation = Observation()
    result = action(
        rows.observe(
            observation, *(metric.alias(name) for name, metric in figures.items())
        )
    )
    return result, observation.get


def materialize_and_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """:func:`materialize` the rows and count them in the same pass."""
    materialized_df, metrics = run_with_metrics(materialize, rows, count=F.count("*"))
    return materialized_df, metrics["count"]
