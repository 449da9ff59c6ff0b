"""Tables that are replaced as a whole: readers find the newest complete version below one path.

A version is a folder of its own. It counts from the moment its last file, a marker, exists; until then readers
get the version before. Nothing is deleted, so readers of an older version can finish. The owner of the
table may remove versions that nobody reads any more.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

MARKER = "complete"


def matching_files(spark: SparkSession, pattern: str) -> list[tuple[str, int]]:
    """Path and size of each file or folder that matches a pattern, in the order of their paths."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path) or []
    return sorted((f.getPath().toString(), f.getLen()) for f in found)


def newest_version(spark: SparkSession, table: str) -> str | None:
    """The folder of the newest complete version, or None."""
    complete = matching_files(spark, f"{table}/version=*/{MARKER}")
    return complete[-1][0].rsplit("/", 1)[0] if complete else None


def write_version(spark: SparkSession, table: str, write: Callable[[str], None]) -> str:
    """Let ``write`` fill a new folder, then make it the newest version. If ``write`` fails, the version before stays.

    Of two writers at the same time, the one with the greater folder name wins; both versions are complete.
    """
    before = newest_version(spark, table)
    number = int(before.rsplit("version=", 1)[1].split("-")[0]) + 1 if before else 0
    folder = f"{table}/version={number:09d}-{uuid.uuid4().hex[:8]}"
    write(folder)
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/{MARKER}")
    marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(marker, False).close()
    return folder
