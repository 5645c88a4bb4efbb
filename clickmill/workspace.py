"""Materialize intermediate tables in shared storage so that they survive executor loss."""

import posixpath
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from clickmill.sources.filesystem import resolve_hadoop_path

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scratch_scope: ContextVar[list[str] | None] = ContextVar(
    "scratch_folders", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="clickmill-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and read it back.

    This truncates lineage like a checkpoint, and also enables column pruning and lets Spark
    choose join strategies from the actual table size. The table is deleted when the enclosing
    ``scratch_scope`` exits, or at application exit if there is no active scope.
    """
    spark = rows.sparkSession
    scratch_dir = new_scratch_path(spark, "scratch")
    rows.write.parquet(scratch_dir)
    _register_for_cleanup(spark, scratch_dir)
    return spark.read.schema(rows.schema).parquet(scratch_dir)


def scratch_copy(spark: SparkSession, file: str) -> str:
    """Copy a file to scratch storage and return its path. It is cleaned up like a scratch table."""
    scratch_dir = new_scratch_path(spark, "scratch")
    copy_path = f"{scratch_dir}/copy{posixpath.splitext(file)[1]}"
    source = resolve_hadoop_path(spark, file)
    target = resolve_hadoop_path(spark, copy_path)
    spark._jvm.org.apache.hadoop.fs.FileUtil.copy(
        *source, *target, False, source[0].getConf()
    )
    _register_for_cleanup(spark, scratch_dir)
    return copy_path


def _register_for_cleanup(spark: SparkSession, scratch_dir: str) -> None:
    scope_dirs = _scratch_scope.get()
    if scope_dirs is None:
        filesystem, path = resolve_hadoop_path(spark, scratch_dir)
        filesystem.deleteOnExit(path)
    else:
        scope_dirs.append(scratch_dir)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the scratch tables created by ``materialize`` in this context when it exits.

    Yields a ``materialize`` bound to the parent scope, for results that must outlive this one.
    """
    materialize_in_parent = partial(copy_context().run, materialize)
    scope_dirs: list[str] = []
    token = _scratch_scope.set(scope_dirs)
    try:
        yield materialize_in_parent
    finally:
        _scratch_scope.reset(token)
        for scratch_dir in scope_dirs:
            filesystem, path = resolve_hadoop_path(spark, scratch_dir)
            filesystem.delete(path, True)
