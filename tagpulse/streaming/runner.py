"""Running jobs as Structured Streaming queries.

Sources are folders of Parquet files (an archive that grows by files) or a single Parquet file.
Every query keeps its offsets and keyed state in a checkpoint folder, so a stopped job resumes
where it left off: a micro-batch that was planned but not committed runs again with the same
rows, and the sinks below write each batch to a folder named by its batch id, so a replayed batch
lands in the same place instead of being added twice.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tagpulse.sinks.versioned import batch_version, complete_versions, is_complete, version_path

log = logging.getLogger(__name__)

# The trigger interval of the live jobs.
DEFAULT_INTERVAL = "2 seconds"


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory()


def read_parquet_stream(spark: SparkSession, path: str, schema: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream over the Parquet files of a folder, or over one Parquet file.

    Each micro-batch takes the files that appeared since the last one; ``max_files_per_trigger``
    caps the files per batch, so that a backlog is worked off in several batches.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_dir(spark, path):
        return reader.parquet(path)
    parent, _, name = path.rstrip("/").rpartition("/")
    return reader.option("pathGlobFilter", name).parquet(parent)


@contextmanager
def held(df: DataFrame) -> Iterator[DataFrame]:
    """Keeps the rows of a micro-batch while they are published, and lets go of them even if that fails."""
    df = df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def each_snapshot(fn: Callable[[DataFrame, int], None], on_error: str = "raise") -> Callable[[DataFrame, int], None]:
    """Wrap a per-batch callback; ``on_error="log"`` logs a failing batch and carries on, as a
    best-effort live job would, while ``"raise"`` stops the query. Log only in complete mode, where
    the next batch holds the whole result again; in other modes the failed batch's rows would be lost."""
    if on_error not in ("raise", "log"):
        raise ValueError("on_error must be 'raise' or 'log'")

    def run(batch: DataFrame, batch_id: int) -> None:
        try:
            fn(batch, batch_id)
        except Exception:
            if on_error == "raise":
                raise
            log.exception("batch %s failed", batch_id)

    return run


def start_stream(df: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint: str,
                 output_mode: str = "append", interval: str | None = DEFAULT_INTERVAL,
                 available_now: bool = False, name: str | None = None) -> StreamingQuery:
    """Start ``df`` with a per-batch sink and a checkpoint; ``available_now`` processes what is
    there now, in as many batches as the source limits allow, and stops (tests and backfills)."""
    writer = df.writeStream.outputMode(output_mode).foreachBatch(sink).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif interval:
        writer = writer.trigger(processingTime=interval)
    return writer.start()


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an ``available_now`` query and re-raise its failure, if any."""
    query.awaitTermination()
    failure = query.exception()
    if failure is not None:
        raise RuntimeError(f"streaming query failed: {failure}")


def write_batch_once(df: DataFrame, root: str, batch_id: int, fmt: str = "parquet") -> str:
    """Write one micro-batch's rows to its own folder under ``root``.

    A batch whose folder is already complete was written before a restart and is skipped; an
    incomplete folder left by a failed attempt of the same batch is written again.
    """
    version = batch_version(batch_id)
    path = version_path(root, version)
    if is_complete(df.sparkSession, root, version):
        return path
    df.write.mode("overwrite").format(fmt).save(path)
    return path


def read_all_batches(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """The rows of every complete batch folder under ``root``."""
    versions = complete_versions(spark, root)
    if not versions:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[version_path(root, v) for v in versions])
