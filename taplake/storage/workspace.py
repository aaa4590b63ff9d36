"""Working directories and intermediate tables on storage shared across the cluster."""

import os
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from typing import ParamSpec
from weakref import WeakSet

from pyspark.sql import DataFrame, SparkSession

from taplake.session import changed_setting
from taplake.storage.paths import StoragePath

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
LOCAL_FOLDER_VARIABLE = "TAPLAKE_WORK_DIR"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_Arguments = ParamSpec("_Arguments")

# Paths of the intermediate tables tracked by the innermost cleanup scope, if any.
_steps: ContextVar[list[str]] = ContextVar("steps")

# DataFrames already returned by `materialize`.
_step_scans: WeakSet[DataFrame] = WeakSet()


def shared_folder(spark: SparkSession) -> str:
    """The folder that `spark.checkpoint.dir` names, or else the context's checkpoint folder.

    A cluster must have one of them. A session on a single machine falls back on the folder in
    `TAPLAKE_WORK_DIR`, or on one inside its warehouse.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach."
        )
    return (
        os.environ.get(LOCAL_FOLDER_VARIABLE)
        or f"{spark.conf.get('spark.sql.warehouse.dir')}/work"
    )


def new_folder(spark: SparkSession, label: str) -> str:
    """Return a unique folder path under the shared folder."""
    return f"{shared_folder(spark)}/taplake-{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write `rows` to an intermediate table in the shared folder and return a DataFrame that reads it.

    This truncates the lineage, survives executor loss and gives the optimizer accurate size statistics,
    so the data is broadcast only if it is small. The result is bound to `spark`, which defaults to
    the session of `rows`. A DataFrame already returned by this function is passed through unchanged.
    """
    if rows in _step_scans:
        return rows
    spark = spark or rows.sparkSession
    path = new_folder(spark, "step")
    rows.write.mode("errorifexists").parquet(path)
    _steps.get([]).append(path)
    materialized = spark.read.schema(rows.schema).parquet(path)
    _step_scans.add(materialized)
    return materialized


def materialize_and_release(rows: DataFrame) -> DataFrame:
    """Materialize `rows` and clean up the shuffle files, which Spark would otherwise keep for up to 30 minutes."""
    with changed_setting(rows.sparkSession, _SHUFFLE_CLEANUP_SETTING, "true"):
        return materialize(rows)


@contextmanager
def discarding_steps(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the intermediate tables that `materialize` created within the block.

    Use this around jobs that write out their results. DataFrames created in the block are invalid after it exits.
    """
    temp_paths: list[str] = []
    token = _steps.set(temp_paths)
    try:
        yield
    finally:
        _steps.reset(token)
        for path in temp_paths:
            StoragePath(spark, path).remove()


def pruning_steps(
    job: Callable[_Arguments, DataFrame],
) -> Callable[_Arguments, DataFrame]:
    """Decorate `job` to delete any of its intermediate tables that the returned DataFrame does not read."""

    @wraps(job)
    def wrapper(*args: _Arguments.args, **kwargs: _Arguments.kwargs) -> DataFrame:
        temp_paths: list[str] = []
        token = _steps.set(temp_paths)
        try:
            result = job(*args, **kwargs)
            scanned_folders = _get_scanned_folder_names(result) if temp_paths else set()
            for path in [
                path
                for path in temp_paths
                if path.split("/")[-1] not in scanned_folders
            ]:
                StoragePath(result.sparkSession, path).remove()
                temp_paths.remove(path)
            return result
        finally:
            _steps.reset(token)
            _steps.get([]).extend(temp_paths)

    return wrapper


def _get_scanned_folder_names(rows: DataFrame) -> set[str]:
    """Return the basename of each path that `rows` scans. Unlike `inputFiles`, this includes subqueries."""

    def to_list(scala_seq) -> list:
        return [scala_seq.apply(index) for index in range(scala_seq.size())]

    plan = rows._jdf.queryExecution().analyzed()
    leaves = (
        leaf
        for subplan in [plan, *to_list(plan.subqueriesAll())]
        for leaf in to_list(subplan.collectLeaves())
    )
    relations = (
        leaf.relation() for leaf in leaves if leaf.nodeName() == "LogicalRelation"
    )
    file_scans = (
        relation
        for relation in relations
        if relation.getClass().getSimpleName() == "HadoopFsRelation"
    )
    return {
        path.getName()
        for scan in file_scans
        for path in to_list(scan.location().rootPaths())
    }
