"""Loading the Parquet tables the jobs read.

A data folder holds one Parquet file or folder per table, named ``<table>.parquet``:
``posts``, ``feed_messages``, ``snapshot_lines``, ``watchlist``, ``taxonomy``, ``lexicon`` and
``modifiers``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

POSTS_SCHEMA = (
    "post_id BIGINT, created_at TIMESTAMP, received_at TIMESTAMP, user_id BIGINT, lang STRING, "
    "lon DOUBLE, lat DOUBLE, text STRING"
)
FEED_SCHEMA = "msg_id BIGINT, received_at TIMESTAMP, value STRING"
SNAPSHOT_LINES_SCHEMA = "run_id BIGINT, path STRING, line_no INT, value STRING"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The archived posts, one row per delivery (repeated deliveries are exact copies), read with
    the declared schema."""
    return spark.read.schema(POSTS_SCHEMA).parquet(table_path(data_dir, "posts"))


def one_row_per_key(df: DataFrame, key: str | list[str]) -> DataFrame:
    """One row per key of a table whose rows with equal keys are exact copies.

    In batch the copies are equal as whole rows, so ``distinct`` removes them: it plans as a hash
    aggregation combined inside each task (and spilled when large), where keeping one row per key
    with ``dropDuplicates`` plans as a sort of every row. A stream keeps ``dropDuplicates`` on the
    key, whose state then holds only the keys seen.
    """
    keys = [key] if isinstance(key, str) else list(key)
    if df.isStreaming:
        return df.dropDuplicates(keys)
    return df.distinct()


def unique_posts(posts: DataFrame, *columns: str) -> DataFrame:
    """One row per post_id, keeping only the columns a job needs.

    Repeated deliveries are exact copies, so any copy may stand for the post. Selecting the
    columns first keeps the de-duplication shuffle as narrow as possible; copies within one
    input split are merged before the shuffle.
    """
    keep = ["post_id"] + [c for c in columns if c != "post_id"]
    return one_row_per_key(posts.select(*keep), "post_id")


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw feed messages as landed, read with the declared schema."""
    return spark.read.schema(FEED_SCHEMA).parquet(table_path(data_dir, "feed_messages"))


def read_snapshot_lines(spark: SparkSession, data_dir: str, file_name: str | None = None) -> DataFrame:
    """Lines of saved snapshot files; ``file_name`` keeps files whose path ends in that name."""
    lines = spark.read.schema(SNAPSHOT_LINES_SCHEMA).parquet(table_path(data_dir, "snapshot_lines"))
    if file_name is not None:
        lines = lines.where(F.col("path").endswith(file_name))
    return lines


def read_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "watchlist")


def read_taxonomy(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "taxonomy")


def read_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "lexicon")


def read_modifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "modifiers")
