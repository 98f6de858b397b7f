"""Removing repeated deliveries without shuffling the posts.

Few deliveries are repeated, so comparing whole posts sends nearly all of them over the network for nothing.
Instead, a first pass over the ids alone lists the places (file and row) of the copies after the first one. The
list is saved, and jobs leave out those rows while they scan. It serves every job over the same files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagpulse.config import new_run_dir

# The largest number of ids or places sent to every task, about 100 MB. Longer lists are joined by a shuffle.
BROADCAST_ROWS = 5_000_000
PLACE = "_place"


def _place() -> Column:
    return F.xxhash64("_metadata.file_path", "_metadata.row_index")


def _saved(df: DataFrame, path: str) -> DataFrame:
    """Writes a list of ids or places and reads it back, marked for broadcast if it is short enough."""
    df.write.parquet(path)
    rows = df.sparkSession.read.schema(df.schema).parquet(path)
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


def later_copies(table: DataFrame, key: str) -> DataFrame:
    """``(key, place)`` of each row of a Parquet table that repeats the key of another row, except one row per key.

    Rows with equal keys must be exact copies, so any of them may stay.
    """
    folder = new_run_dir(table.sparkSession, "repeated_rows")
    repeated = _saved(table.groupBy(key).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(key), f"{folder}/keys")
    places = table.select(key, _place().alias(PLACE)).join(repeated, key, "left_semi")
    first = places.groupBy(key).agg(F.min(PLACE).alias("first"))
    return _saved(places.join(first, key).where(F.col(PLACE) != F.col("first")).select(key, PLACE), f"{folder}/copies")


def without_copies(table: DataFrame, copies: DataFrame, key: str) -> DataFrame:
    """The rows of a Parquet table, without those listed by ``later_copies``."""
    return table.withColumn(PLACE, _place()).join(copies, [key, PLACE], "left_anti").drop(PLACE)
