"""Working space in the shared folder that ``spark.checkpoint.dir`` names."""

from __future__ import annotations

import atexit
import shutil
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from footfall.session import default_settings, is_local_mode
from footfall.storage.files import ManagedDirectory

# A materialized table no longer needs its upstream shuffles, so their files can be deleted
# without waiting for garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory.

    It may be unset only in local mode, which falls back to a temporary
    directory that is deleted when the process exits.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local_mode(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="footfall-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty scratch directory. It is retained so that results can be read lazily."""
    return ManagedDirectory(
        spark, get_checkpoint_dir(spark), f"footfall-{purpose}"
    ).path


def _materialize_to_parquet(rows: DataFrame, path: str) -> DataFrame:
    with default_settings(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        rows.write.parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write the DataFrame to a new scratch directory and read it back.

    This truncates its lineage in a way that survives executor loss, and gives the
    optimizer accurate size statistics.
    """
    return _materialize_to_parquet(
        rows, f"{new_folder(rows.sparkSession, purpose)}/rows"
    )


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function like ``materialize`` whose tables are deleted on exit."""
    temp_dir = ManagedDirectory(spark, get_checkpoint_dir(spark), "footfall-temporary")
    try:
        yield lambda rows: _materialize_to_parquet(
            rows, f"{temp_dir.path}/{uuid4().hex}"
        )
    finally:
        temp_dir.remove()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache the DataFrame within the context so that several actions can reuse it."""
    if rows.is_cached:
        yield rows
        return
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
