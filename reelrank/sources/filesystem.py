"""Path utilities for any file system that Spark can read: local, HDFS or an object store."""

from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def get_qualified_url(spark: SparkSession, path: str) -> str:
    """Return ``path`` as the fully qualified, escaped URL used in Spark's file metadata."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    return (
        filesystem.makeQualified(hadoop_path)
        .toUri()
        .toString()
        .replace(":///", ":/", 1)
    )


def exists(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    return filesystem.exists(hadoop_path)


def list_entry_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the files and folders directly in ``folder``, or an empty list if it is missing."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, folder)
    if not filesystem.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in filesystem.listStatus(hadoop_path)
    )


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file. It cannot be partially written, so it is an atomic flag on any file system."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    filesystem.create(hadoop_path, False).close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write ``content`` to a new file. Intended for small files."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(filesystem.create(hadoop_path, False)) as stream:
        stream.write(content)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    if not filesystem.rename(hadoop_path, resolve_hadoop_path(spark, new_path)[1]):
        raise OSError(f"could not rename {path} to {new_path}")


def remove(spark: SparkSession, path: str) -> None:
    """Delete a file or folder recursively. Callers must only pass paths they created in the current run."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    filesystem.delete(hadoop_path, True)
