"""Store intermediate results in the shared checkpoint directory so they survive executor loss."""

from __future__ import annotations

import atexit
import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager, suppress
from contextvars import ContextVar

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from tripwake.storage.files import ManagedDirectory

_current_scope: ContextVar[ManagedDirectory | None] = ContextVar(
    "scratch_scope", default=None
)
_exit_cleanup_dirs: dict[str, ManagedDirectory] = {}


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named in `spark.checkpoint.dir`; only a local session may do without one."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tripwake-"))
    return sc.getCheckpointDir()


def _get_application_dir(spark: SparkSession) -> ManagedDirectory:
    return ManagedDirectory(
        spark,
        f"{get_checkpoint_dir(spark)}/tripwake-{spark.sparkContext.applicationId}",
    )


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    scratch_dir = _current_scope.get() or _get_application_dir(spark)
    return f"{scratch_dir.path}/{scratch_dir.new_name(prefix)}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Track the scratch paths created within the context and delete them on exit."""
    scratch_dir = _get_application_dir(spark)
    token = _current_scope.set(scratch_dir)
    try:
        yield
    finally:
        _current_scope.reset(token)
        scratch_dir.release_all()


@atexit.register
def _cleanup_at_exit() -> None:
    with suppress(Py4JError, ConnectionError):
        for scratch_dir in _exit_cleanup_dirs.values():
            scratch_dir.release_all()


def materialize(
    rows: DataFrame, prefix: str, folders: Sequence[str] = (), codec: str | None = None
) -> DataFrame:
    """Materialize `rows` as Parquet to truncate lineage and provide size statistics.

    `folders` lists the partition columns, which come last in the schema and support pruning.
    The files are deleted when the enclosing `scratch_scope` exits, or else at interpreter exit.
    """
    spark = rows.sparkSession
    scratch_dir = _current_scope.get() or _exit_cleanup_dirs.setdefault(
        spark.sparkContext.applicationId, _get_application_dir(spark)
    )
    path = f"{scratch_dir.path}/{scratch_dir.new_name(prefix)}"
    rows.write.partitionBy(list(folders)).parquet(path, compression=codec)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of the context; lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
