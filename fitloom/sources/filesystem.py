"""Small-file access using Spark's configured file systems and credentials.

PySpark has no Python API for Hadoop's ``FileSystem``, so the JVM calls to it are centralized here.
"""

from collections.abc import Sequence

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def resolve_path(spark: SparkSession, path: str) -> str:
    """Resolve an existing path to its physical location, following mount tables such as ``viewfs``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.resolvePath(hadoop_path).toString()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and any missing parents."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"could not create {path}")


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def rename(spark: SparkSession, path: str, unused_path: str) -> None:
    """Rename a file or directory to ``unused_path``, which must not already exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.rename(hadoop_path, _get_fs_and_path(spark, unused_path)[1]):
        raise OSError(f"could not rename {path} to {unused_path}")


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a Hadoop glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read the entire contents of a small file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a new file atomically by writing to a staging path and renaming it."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    staging_path = hadoop_path.suffix(".draft")
    stream = fs.create(staging_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if not fs.rename(staging_path, hadoop_path):
        raise OSError(f"could not create {path}")


def can_concatenate(spark: SparkSession, folder: str) -> bool:
    """Return whether an existing directory supports native file concatenation, as on HDFS outside encryption zones."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    supports_concat = fs.hasPathCapability(hadoop_path, "fs.capability.paths.concat")
    return supports_concat and not fs.getFileStatus(hadoop_path).isEncrypted()


def concatenate(
    spark: SparkSession, own_parts: Sequence[str], unused_path: str
) -> None:
    """Natively concatenate non-empty scratch files, in order, into a new sibling file. The inputs may be deleted."""
    fs, hadoop_path = _get_fs_and_path(spark, unused_path)
    source_paths = spark.sparkContext._gateway.new_array(
        getattr(spark._jvm, "org.apache.hadoop.fs.Path"), len(own_parts)
    )
    for index, part in enumerate(own_parts):
        source_paths[index] = _get_fs_and_path(spark, part)[1]
    fs.create(hadoop_path, False).close()
    fs.concat(hadoop_path, source_paths)


def drop(spark: SparkSession, own_folder: str) -> None:
    """Recursively delete a scratch directory created by this application."""
    fs, hadoop_path = _get_fs_and_path(spark, own_folder)
    fs.delete(hadoop_path, True)


def delete_on_exit(spark: SparkSession, own_folder: str) -> None:
    """Mark a scratch directory that this application has just created for deletion on exit."""
    fs, hadoop_path = _get_fs_and_path(spark, own_folder)
    fs.deleteOnExit(hadoop_path)
