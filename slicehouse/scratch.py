"""Working space in the shared folder that the cluster names in `spark.checkpoint.dir`."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from slicehouse.sources import files

_scope_folder: ContextVar[str | None] = ContextVar("scratch_scope_folder", default=None)
_materialized_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="slicehouse-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the active scratch scope, or else the shared folder."""
    return (
        f"{_scope_folder.get() or get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"
    )


def materialize(rows: DataFrame, **options: str) -> DataFrame:
    """Write `rows` to scratch storage with the given Parquet `options` and read them back.

    This truncates the lineage in a way that survives executor loss. Unlike `checkpoint()`, it
    also gives the planner accurate size statistics and allows column pruning downstream.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "rows")
    # Dictionary encoding slows the write and can make large, repetitive data look broadcastable.
    rows.write.option("parquet.enable.dictionary", False).options(**options).parquet(
        path
    )
    materialized_df = spark.read.schema(rows.schema).parquet(path)
    _materialized_folders[materialized_df] = path
    return materialized_df


def materialize_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `rows` and compute the named aggregate `metrics` in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    )
    return materialized_df, observation.get


def release(*dfs: DataFrame) -> None:
    """Delete the files behind `dfs`, which must be the exact objects `materialize` returned."""
    for df in dfs:
        fs, hadoop_path = files.resolve_hadoop_path(
            df.sparkSession, _materialized_folders.pop(df)
        )
        fs.delete(hadoop_path, True)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Write the block's scratch files to a dedicated folder and delete it on exit.

    DataFrames materialized inside the block can't be used after it.
    """
    scope_path = new_scratch_path(spark, "scope")
    files.make_folder(spark, scope_path)
    token = _scope_folder.set(scope_path)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        fs, hadoop_path = files.resolve_hadoop_path(spark, scope_path)
        fs.delete(hadoop_path, True)
