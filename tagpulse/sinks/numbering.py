"""Consecutive line numbers in a global order, without gathering the rows in one task.

The rows are range-partitioned and sorted on the order, and written once with their partition and their
position in it (``monotonically_increasing_id`` keeps the partition in its upper bits and the position in the
lower 33 bits). The written rows give each partition's size, and a running sum of those gives its offset.
Range boundaries are sampled anew whenever a plan runs, so sizes and positions must come from one run. The
order must be unique, so that ties cannot be numbered differently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagpulse.config import new_run_dir

LOW_BITS = (1 << 33) - 1


def number_rows(df: DataFrame, order: list[Column | str], name: str = "line_no", bounded: bool = False) -> DataFrame:
    """Adds ``name``: the position of each row in ``order``, from 1.

    ``bounded=True`` is for results whose size is bounded by a small fixed table (a watchlist, a
    taxonomy): they are numbered with one ordered window in a single task.
    """
    if bounded:
        return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    ids = ranged.withColumn("_rid", F.monotonically_increasing_id())
    path = new_run_dir(df.sparkSession, "numbered_rows")
    ids.write.parquet(path)
    ids = df.sparkSession.read.schema(ids.schema).parquet(path)
    ids = ids.withColumn("_part", F.shiftright("_rid", 33)).withColumn("_pos", F.col("_rid").bitwiseAND(F.lit(LOW_BITS)))
    sizes = ids.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_part",
        (F.sum("_size").over(Window.orderBy("_part")) - F.col("_size")).alias("_offset"),
    )
    numbered = ids.join(F.broadcast(offsets), "_part")
    return numbered.withColumn(name, (F.col("_offset") + F.col("_pos") + 1).cast("int")).drop(
        "_rid", "_part", "_pos", "_offset"
    )
