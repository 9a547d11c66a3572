"""The order-line feed as a stream.

Feed files (Parquet, schema of the raw line table) land in a folder; the
file source picks up new files in each micro-batch.  A single file can be
streamed too: its name is turned into a one-file glob pattern, because the
file source otherwise insists on a folder.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from shopledger.sources.tables import LINE_SCHEMA_DDL

# Size of the files that one micro-batch takes: seconds to minutes of work for a cluster.
BYTES_PER_TRIGGER = 64 << 30

_GLOB_CHARS = re.compile(r"[*?\[\]{}]")


def stream_path(path: str) -> str:
    """``path`` usable by the file stream source, whether a folder or one file.

    A path without glob characters becomes a pattern matching exactly itself
    (the first character of its last segment in brackets).
    """
    if _GLOB_CHARS.search(path):
        return path
    head, _, last = path.rstrip("/").rpartition("/")
    if not last:
        return path
    return f"{head}/[{last[0]}]{last[1:]}"


def line_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                schema: str = LINE_SCHEMA_DDL, max_bytes_per_trigger: int = BYTES_PER_TRIGGER) -> DataFrame:
    """Streaming DataFrame of delivered lines under ``path``.

    A micro-batch takes new files up to ``max_files_per_trigger`` if given, else up to
    ``max_bytes_per_trigger``; the others follow in the next ones.  So a long backlog is
    worked off in steps, and a failure repeats one step only.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    return reader.parquet(stream_path(path))
