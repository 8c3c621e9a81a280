"""Directory and small-file utilities for any Hadoop-compatible file system.

Outputs are written to a hidden staging directory and renamed into place, so readers
never see partial output and writes are idempotent. This requires a file system
with atomic renames, such as HDFS.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from footfall.session import create_empty_df


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a regular file."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.isFile(hadoop_path)


def list_names(spark: SparkSession, directory: str, prefix: str = "") -> list[str]:
    """Return the sorted entry names that start with ``prefix``; empty if the directory is missing."""
    fs, hadoop_path = _resolve_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if name.startswith(prefix))


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _resolve_path(spark, path)
    fs.mkdirs(hadoop_path)


def read_text(spark: SparkSession, path: str) -> str:
    """Return the contents of a small UTF-8 file."""
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small UTF-8 file, failing if it already exists."""
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


class ManagedDirectory:
    """A new, uniquely named directory. These are the only directories the library ever deletes."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self._spark = spark
        self.path = f"{parent}/{prefix}-{uuid4().hex}"
        make_dirs(spark, self.path)

    def move_to(self, target: str) -> None:
        """Rename the directory to ``target``, which must not exist."""
        _rename(self._spark, self.path, target)
        self.path = target

    def remove(self) -> None:
        """Delete the directory recursively."""
        fs, hadoop_path = _resolve_path(self._spark, self.path)
        fs.delete(hadoop_path, True)


def _rename(spark: SparkSession, source: str, target: str) -> None:
    fs, target_path = _resolve_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(_resolve_path(spark, source)[1], target_path):
        raise OSError(f"could not rename {source} to {target}")


@contextmanager
def _staging_dir(spark: SparkSession, parent: str) -> Iterator[str]:
    directory = ManagedDirectory(spark, parent, "_staging")
    try:
        yield f"{directory.path}/content"
    finally:
        directory.remove()


def write_text_if_absent(
    spark: SparkSession, directory: str, name: str, text: str
) -> None:
    """Atomically create a small file if it does not exist."""
    if not exists(spark, f"{directory}/{name}"):
        with _staging_dir(spark, directory) as staging_path:
            write_text(spark, staging_path, text)
            _rename(spark, staging_path, f"{directory}/{name}")


def _commit_staged(spark: SparkSession, staging_path: str, target: str) -> None:
    """Move staged output to ``target``, unless an earlier attempt already committed it."""
    if not exists(spark, target):
        _rename(spark, staging_path, target)


def format_batch_name(stream_id: str, batch_number: int) -> str:
    """Return a micro-batch name. Names within a stream sort by batch number."""
    return f"{stream_id}-{batch_number:010d}"


def parse_batch_stream(batch_name: str) -> str:
    """Extract the stream ID from a name built by ``format_batch_name``."""
    return batch_name.rpartition("-")[0]


def parse_batch_number(batch_name: str) -> int:
    """Extract the batch number from a name built by ``format_batch_name``."""
    return int(batch_name.rpartition("-")[2])


def write_batch(
    df: DataFrame, root: str, batch_name: str, file_format: str = "parquet"
) -> None:
    """Write ``df`` to ``root/batch=<batch_name>``, unless that batch already exists.

    The DataFrame is always evaluated, because a stateful stream commits its state
    only when its batch is consumed.
    """
    spark = df.sparkSession
    with _staging_dir(spark, root) as staging_path:
        df.write.format(file_format).save(staging_path)
        _commit_staged(spark, staging_path, f"{root}/batch={batch_name}")


def write_partitioned_batch(
    df: DataFrame,
    root: str,
    column: str,
    batch_name: str,
    file_format: str = "parquet",
    elsewhere: Mapping[str, str] | None = None,
) -> None:
    """Like ``write_batch``, but write to ``root/<column>=<value>/batch=<batch_name>``.

    ``elsewhere`` maps partition values to directories that override their default location.
    """
    spark = df.sparkSession
    with _staging_dir(spark, root) as staging_path:
        df.write.format(file_format).partitionBy(column).save(staging_path)
        for name in list_names(spark, staging_path, f"{column}="):
            target_dir = (elsewhere or {}).get(
                name.removeprefix(f"{column}="), f"{root}/{name}"
            )
            _commit_staged(
                spark, f"{staging_path}/{name}", f"{target_dir}/batch={batch_name}"
            )


def read_batches(
    spark: SparkSession,
    root: str,
    schema: str,
    file_format: str = "parquet",
    **options: str,
) -> DataFrame:
    """Read all batches under ``root``, or return an empty DataFrame if there are none."""
    if not list_names(spark, root, "batch="):
        return create_empty_df(spark, schema)
    return spark.read.load(root, file_format, schema, **options).drop("batch")
