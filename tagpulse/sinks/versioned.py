"""Publishing outputs as versions, so that readers never see a partial file.

A snapshot or table lives in a root folder. Each write goes to a new folder ``v=<version>`` under
it, and Spark's output committer marks the folder complete with ``_SUCCESS`` only after every file
is in place. Readers take the greatest complete version. Writing again therefore replaces the
output for every reader at once, and nothing that a reader may hold open is ever deleted.
Versions sort as text, so they are zero-padded numbers (a batch id or a time in milliseconds).
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import Column, DataFrame, SparkSession

VERSION_PREFIX = "v="
VERSION_DIGITS = 15


def time_version() -> str:
    """A version named by the time in milliseconds, with a random suffix against collisions."""
    return f"{int(time.time() * 1000):0{VERSION_DIGITS}d}-{uuid.uuid4().hex[:8]}"


def batch_version(batch_id: int) -> str:
    return f"{batch_id:0{VERSION_DIGITS}d}"


def version_path(root: str, version: str) -> str:
    return f"{root.rstrip('/')}/{VERSION_PREFIX}{version}"


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath


def is_complete(spark: SparkSession, root: str, version: str) -> bool:
    """Whether the write of one version has committed."""
    fs, marker = _fs(spark, f"{version_path(root, version)}/_SUCCESS")
    return fs.exists(marker)


def complete_versions(spark: SparkSession, root: str) -> list[str]:
    """Versions under ``root`` whose write has committed, in ascending order."""
    fs, jroot = _fs(spark, root)
    if not fs.exists(jroot):
        return []
    found = []
    for status in fs.listStatus(jroot):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(VERSION_PREFIX):
            marker = spark._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(marker):
                found.append(name[len(VERSION_PREFIX):])
    return sorted(found)


def latest_version(spark: SparkSession, root: str) -> str | None:
    versions = complete_versions(spark, root)
    return versions[-1] if versions else None


def publish_table(df: DataFrame, root: str, version: str | None = None) -> str:
    """Write ``df`` as a Parquet version of the table at ``root``; returns the version folder.

    A version that is already complete stays as it is, since readers may hold its files: a batch that
    a stream replays after a restart has the same rows.
    """
    version = version or time_version()
    path = version_path(root, version)
    if is_complete(df.sparkSession, root, version):
        return path
    df.write.mode("overwrite").parquet(path)
    return path


def publish_text(lines: DataFrame, root: str, order: list[Column | str], line: Column | str = "line",
                 version: str | None = None, single_file: bool = True) -> str:
    """Write the ``line`` column as a text snapshot, each line ended by LF, in ``order``. An expression for it is
    computed after sorting, so that long lines need not be sorted.

    ``single_file`` writes one file and suits snapshots with a small, bounded number of lines.
    Otherwise the lines are range-partitioned and sorted, and the part files, read in name order,
    hold the lines in order. A version that is already complete stays as it is.
    """
    version = version or time_version()
    path = version_path(root, version)
    if is_complete(lines.sparkSession, root, version):
        return path
    if single_file:
        out = lines.orderBy(*order).coalesce(1)
    else:
        out = lines.repartitionByRange(*order).sortWithinPartitions(*order)
    out.select(line).write.mode("overwrite").text(path)
    return path


def read_latest_table(spark: SparkSession, root: str) -> DataFrame:
    version = latest_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"no complete version under {root}")
    return spark.read.parquet(version_path(root, version))


def read_latest_text(spark: SparkSession, root: str) -> DataFrame:
    """The lines of the latest complete text snapshot, with their position: ``line_no, line``."""
    from pyspark.sql import functions as F

    version = latest_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"no complete version under {root}")
    text = spark.read.text(version_path(root, version)).select(
        F.input_file_name().alias("_file"), F.monotonically_increasing_id().alias("_i"), F.col("value").alias("line")
    )
    from tagpulse.sinks.numbering import number_rows

    return number_rows(text, ["_file", "_i"]).select("line_no", "line")
