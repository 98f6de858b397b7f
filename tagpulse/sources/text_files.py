"""Newline-delimited text as a source of lines: files in batch or as a stream, or a socket
stream from a relay that serves one line per message."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# One string column per line.
LINES_SCHEMA = "line STRING"


def read_lines(spark: SparkSession, path: str | None = None, streaming: bool = False,
               max_files_per_trigger: int | None = None, fmt: str = "text", **options: str) -> DataFrame:
    """One row per line: ``line``.

    With ``fmt="text"`` the lines of the text files at ``path``: a line ends at LF, CR or CRLF
    and the terminator is not kept; the terminator after the last line adds no row. Files are read
    in parallel by byte ranges, and a stream takes the files that appear in the folder.

    With ``fmt="socket"`` (streams only) the lines sent by a relay at ``options["host"]`` and
    ``options["port"]``; a socket is a single, unreplayable connection, so prefer landing the
    feed in files when the job must resume after a restart.
    """
    if fmt == "socket":
        if not streaming:
            raise ValueError("a socket source is a stream")
        return spark.readStream.format("socket").options(**options).load().withColumnRenamed("value", "line")
    if streaming:
        reader = spark.readStream.schema(LINES_SCHEMA).options(**options)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.text(path)
    return spark.read.schema(LINES_SCHEMA).options(**options).text(path)
