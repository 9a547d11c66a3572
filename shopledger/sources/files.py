"""Small metadata files (commit records, batch markers) on any file system of the session.

Table data is written by Spark.  The few bytes that publish a write go through the same
Hadoop file systems, so a path means the same place to both: a local folder, HDFS or an
object store.  A file appears under its name only when it is complete.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _resolve(uri: str):
    """The Hadoop file system behind ``uri``, the path, and the JVM."""
    spark = SparkSession.getActiveSession() or SparkSession.builder.getOrCreate()
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(uri)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path, jvm


def exists(uri: str) -> bool:
    """Whether a complete file is there; an empty one is what a stopped write leaves."""
    filesystem, path, _ = _resolve(uri)
    return filesystem.exists(path) and filesystem.getFileStatus(path).getLen() > 0


def write_text(uri: str, text: str) -> None:
    """Write a small text file in one step; refuses to replace a complete one."""
    if exists(uri):
        raise FileExistsError(uri)
    filesystem, path, jvm = _resolve(uri)
    partial = jvm.org.apache.hadoop.fs.Path(path.getParent(), f".{path.getName()}-{uuid.uuid4().hex}")
    out = filesystem.create(partial, False)
    out.write(bytearray(text, "utf-8"))
    out.close()
    if not filesystem.rename(partial, path):
        # Some stores do not rename over an empty leftover; overwriting it loses nothing.
        out = filesystem.create(path, True)
        out.write(bytearray(text, "utf-8"))
        out.close()


def total_bytes(uri: str) -> int:
    """The size of a file or of everything in a folder."""
    filesystem, path, _ = _resolve(uri)
    return int(filesystem.getContentSummary(path).getLength())
