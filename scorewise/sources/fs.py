"""Small file-system checks through Hadoop's FileSystem API.

Jobs check their input and output folders before writing and list the
versions of the tables they maintain. Going through Hadoop's FileSystem
keeps this working for any URI Spark reads (local, HDFS, object stores).
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def make_folder(spark: SparkSession, path: str) -> None:
    fs, p = _fs_and_path(spark, path)
    fs.mkdirs(p)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder the caller created itself."""
    fs, p = _fs_and_path(spark, path)
    fs.delete(p, True)


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside ``path``; empty when it does not exist."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` as a full URI, without a slash at its end."""
    fs, p = _fs_and_path(spark, path)
    return fs.makeQualified(p).toString().rstrip("/")


def child_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly inside ``path``."""
    fs, p = _fs_and_path(spark, path)
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def require_folders(spark: SparkSession, *paths: str) -> None:
    """Raise ``FileNotFoundError`` naming the first path that is not an existing folder."""
    for path in paths:
        if not is_folder(spark, path):
            raise FileNotFoundError(f"folder does not exist: {path}")
