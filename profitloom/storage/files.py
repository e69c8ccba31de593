"""Path utilities for any Hadoop-compatible file system."""

from pyspark.sql import SparkSession


def join_path(folder: str, *segments: str) -> str:
    """Join path segments, preserving any URI scheme."""
    return "/".join([str(folder).rstrip("/"), *segments])


def hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return a fully qualified URI that resolves consistently across machines and libraries."""
    file_system, jvm_path = hadoop_path(spark, path)
    return file_system.makeQualified(jvm_path).toUri().toASCIIString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    file_system, jvm_path = hadoop_path(spark, path)
    return file_system.exists(jvm_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it doesn't exist."""
    file_system, jvm_path = hadoop_path(spark, folder)
    if not file_system.exists(jvm_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(jvm_path)
    )


def create_marker(spark: SparkSession, path: str) -> None:
    """Create a marker file, failing if it exists. It is empty, so it can't be partially written."""
    file_system, jvm_path = hadoop_path(spark, path)
    file_system.create(jvm_path, False).close()
