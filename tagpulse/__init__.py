"""tagpulse: hashtag and sentiment analytics over short text posts, on Spark.

The library is a set of functions from DataFrame to DataFrame. The same operators run on batch
tables and on Structured Streaming inputs:

* ``tagpulse.functions`` - column expressions: line and token splitting, the lexicon scorer,
  rounding and number formatting.
* ``tagpulse.operators`` - filters, tag lookups, counts, peaks, rankings and sketches.
* ``tagpulse.sources`` / ``tagpulse.sinks`` - posts tables, raw feed messages, text files and
  the text snapshots that jobs write and read back.
* ``tagpulse.plans`` - the batch jobs, one function of ``(spark, data_dir)`` per job.
* ``tagpulse.streaming`` - the same jobs over streams, with checkpointed state.
"""

__all__ = ["functions", "operators", "sources", "sinks", "plans", "streaming"]
