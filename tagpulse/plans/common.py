"""Shared plumbing of the batch jobs: inputs, the run folder and materialised results."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession

from tagpulse.config import job_dir
from tagpulse.functions.sentiment import SentimentModel
from tagpulse.operators.tagging import Taxonomy, watchlist_tags
from tagpulse.sinks.snapshots import publish_snapshot
from tagpulse.sinks.versioned import publish_table, publish_text, time_version
from tagpulse.sources import tables
from tagpulse.sources.repeats import later_copies, without_copies


# Lookup tables already read, by application, table paths and their modification times.
_LOOKUPS: dict[tuple, object] = {}


def _stamp(spark: SparkSession, path: str) -> tuple[int, ...]:
    """Changes when files are replaced, added or removed."""
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(jpath):
        return ()
    summary = fs.getContentSummary(jpath)
    return fs.getFileStatus(jpath).getModificationTime(), summary.getFileCount(), summary.getLength()


class Inputs:
    """The tables of one data folder, loaded on first use.

    The small lookup tables (watchlist, taxonomy, lexicon with modifiers) are read to the driver
    and inlined into plans; what was read is kept for the application and read again only when a
    table's files change.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def posts(self) -> DataFrame:
        return tables.read_posts(self.spark, self.data_dir)

    def distinct_posts(self) -> DataFrame:
        """Each post once; the list of repeated deliveries is made once per state of the table's files."""
        copies = self._lookup(("posts",), lambda: later_copies(self.posts(), "post_id"))
        return without_copies(self.posts(), copies, "post_id")

    def feed(self) -> DataFrame:
        return tables.read_feed(self.spark, self.data_dir)

    def snapshot_lines(self, file_name: str | None = None) -> DataFrame:
        return tables.read_snapshot_lines(self.spark, self.data_dir, file_name)

    def _lookup(self, names: tuple[str, ...], build):
        paths = tuple(tables.table_path(self.data_dir, n) for n in names)
        key = (self.spark.sparkContext.applicationId, paths, tuple(_stamp(self.spark, p) for p in paths))
        if key not in _LOOKUPS:
            _LOOKUPS[key] = build()
        return _LOOKUPS[key]

    @cached_property
    def watchlist(self) -> list[str]:
        return self._lookup(("watchlist",), lambda: watchlist_tags(tables.read_watchlist(self.spark, self.data_dir)))

    @cached_property
    def taxonomy(self) -> Taxonomy:
        return self._lookup(("taxonomy",), lambda: Taxonomy.from_table(tables.read_taxonomy(self.spark, self.data_dir)))

    @cached_property
    def model(self) -> SentimentModel:
        return self._lookup(("lexicon", "modifiers"), lambda: SentimentModel.from_tables(
            tables.read_lexicon(self.spark, self.data_dir), tables.read_modifiers(self.spark, self.data_dir)
        ))


class Run:
    """One run of a batch job. Its tables and snapshots live in the job's stable folder, each
    under its own name, and the run publishes one new version of each: a rerun replaces the
    outputs for every reader, and no earlier version is touched."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.root = job_dir(spark, job)
        self.version = time_version()

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def table(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as this run's version of the table ``name`` and read it back.

        Later steps and the caller read the written rows, so nothing is computed twice and the
        lineage stops here.
        """
        path = publish_table(df, self.path(name), self.version)
        return self.spark.read.parquet(path)

    def snapshot(self, lines: DataFrame, name: str, single_file: bool = True) -> str:
        """Publish ``line_no, line`` rows as this run's version of the text snapshot ``name``."""
        return publish_snapshot(lines, self.path(name), self.version, single_file=single_file)

    def ordered_snapshot(self, rows: DataFrame, name: str, order: list, line: Column | str = "line") -> str:
        """Publish the column or expression ``line`` of a large snapshot in ``order`` (unique keys) as
        range-partitioned, sorted part files, without numbering the lines first."""
        return publish_text(rows, self.path(name), order, line=line, version=self.version, single_file=False)
