"""Reading the document tables, and keeping intermediate tables in the shared folder.

An operator that reads a derived table more than once saves it first. Saved tables survive the
loss of executors and cut the lineage, and they lie in the folder the cluster shares
(``spark.checkpoint.dir``, see ``tagpulse.config``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagpulse.config import new_run_dir


def read_documents(spark: SparkSession, data_dir: str, table: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def saved(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` as a Parquet table of this run and returns the table."""
    path = f"{new_run_dir(df.sparkSession, 'llm')}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
