"""Allow and block lists for web pages, matched by hashes of parts of their addresses.

A rule is a host and a path, such as ``example.org/private/``. It holds for the host and all its subdomains, on
paths that start with its own. An address is expanded into every pair of a suffix of its host and a prefix of
its path that some rule could equal. The first eight digits of their SHA-256 digests are joined with those of the
rules, which decides nearly all of them; the whole digests confirm the few that are left. So a rule list of any
length costs one equi-join, and addresses never meet rules that they do not share a digest prefix with.

The longest rule that holds wins. It is remembered as one number, which is combined within each task, so that
an address crosses the network once however many of its parts match.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.llm.storage import read_documents

PREFIX_DIGITS = 8
LENGTH_BITS = 24

# The lists that pages are judged by: host and path, and what becomes of the pages there.
PAGE_RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]


def host_and_path(url: str) -> tuple[Column, Column]:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z in lower case, and then up to ``?`` or ``#``.

    Both are empty for a null address and for one without ``://``.
    """
    rest = F.when(F.contains(url, F.lit("://")), F.substr(url, F.instr(F.col(url), "://") + 3)).otherwise("")
    host = F.regexp_extract(rest, r"\A[^/?#]*", 0)
    path = F.regexp_extract(rest, r"\A[^/?#]*([^?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def _with_digest(df: DataFrame, expression: str) -> DataFrame:
    df = df.withColumn("digest", F.sha2(expression, 256))
    return df.withColumn("short", F.substring("digest", 1, PREFIX_DIGITS))


def judged_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """``(page_id, host, path, rule, verdict)`` for each row of ``pages (page_id, url)``.

    ``rules (rule, verdict)`` holds hosts with paths, and ``allow`` or ``block``. Of the rules that hold for an address the longest decides, then the one
    with the longer host; a rule listed as both blocks. Without such a rule, ``rule`` is null and the verdict is ``otherwise``.
    Rules without a slash or with a null are left out. Null, empty and odd addresses have an empty host and path, and
    hold to no rule. Repeated rows of pages are judged each, and other columns are ignored. No pages give no rows, and no rules leave every page to ``otherwise``.
    """
    rules = rules.where("contains(rule, '/') and verdict in ('allow', 'block')").select("rule", "verdict").distinct()
    host_size = F.instr(F.col("rule"), "/") - 1
    path = F.substr("rule", host_size + 1)
    shapes = rules.select(F.size(F.split(F.substring_index("rule", "/", 1), r"\.")).alias("labels"), F.struct(F.length(path).alias("size"), F.endswith(path, F.lit("/")).alias("whole")).alias("path"))
    # As many numbers as the longest rule has characters, at most, however many rules there are.
    labels, paths = shapes.agg(F.coalesce(F.max("labels"), F.lit(0)), F.sort_array(F.collect_set("path"))).first()

    # One number orders the rules: whole length, then length of the host, then block before allow.
    weight = F.shiftleft(F.length("rule").cast("long"), LENGTH_BITS + 1) + F.shiftleft(host_size.cast("long"), 1) + (F.col("verdict") == "block").cast("long")
    known = _with_digest(rules.select("rule", weight.alias("weight")), "rule").groupBy("short", "digest").agg(F.max("weight").alias("weight"))

    host, path = host_and_path("url")
    # Equal rows of one task are counted, not repeated, so no group grows with the number of copies.
    rows = pages.select(F.col("page_id"), F.col("url").cast("string").alias("url")).select("page_id", host.alias("host"), path.alias("path"), F.spark_partition_id().alias("task"))
    parts = F.split("host", r"\.")
    n = F.size(parts)
    suffixes = F.transform(F.sequence(F.lit(1), F.least(n, F.lit(max(labels, 1)))), lambda i: F.array_join(F.slice(parts, n - i + 1, i), "."))
    sizes = F.array(*[F.struct(F.lit(p["size"]).alias("size"), F.lit(p["whole"]).alias("whole")) for p in paths]) if paths else F.expr("array()").cast("array<struct<size:int,whole:boolean>>")
    fitting = F.filter(sizes, lambda p: (p["size"] <= F.length("path")) & (~p["whole"] | (F.substr("path", p["size"], F.lit(1)) == "/")))
    prefixes = F.transform(fitting, lambda p: F.substr("path", F.lit(1), p["size"]))
    pairs = F.flatten(F.transform(suffixes, lambda h: F.transform(F.array_distinct(prefixes), lambda p: F.concat(h, p))))
    # A null stands for the address itself, which stays when none of its parts matches.
    asked = rows.withColumn("part", F.explode(F.concat(F.array(F.lit(None).cast("string")), pairs)))
    found = _with_digest(asked, "part").join(known.withColumnRenamed("digest", "whole"), "short", "left")
    best = F.max(F.when(F.col("digest") == F.col("whole"), F.col("weight")))
    judged = found.groupBy("page_id", "host", "path", "task").agg(best.alias("weight"), F.count(F.when(F.col("part").isNull(), 1)).alias("copies"))

    host_size = F.shiftright("weight", 1).bitwiseAND(F.lit((1 << LENGTH_BITS) - 1)).cast("int")
    path_size = (F.shiftright("weight", LENGTH_BITS + 1) - host_size).cast("int")
    rule = F.concat(F.substr("host", F.length("host") - host_size + 1), F.substr("path", F.lit(1), path_size))
    verdict = F.when(F.col("weight").isNull(), F.lit(otherwise)).when(F.col("weight").bitwiseAND(F.lit(1)) == 1, F.lit("block")).otherwise(F.lit("allow"))
    return judged.select("page_id", "host", "path", rule.alias("rule"), verdict.alias("verdict"), F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy")).drop("copy")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page may be used, by the host and path of its address."""
    rules = spark.createDataFrame(PAGE_RULES, "rule string, verdict string")
    return judged_urls(read_documents(spark, data_dir, "pages"), rules)
