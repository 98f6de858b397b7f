"""Document fingerprints by winnowing (Schleimer, Wilkerson and Aiken, SIGMOD 2003).

Every run of four words is hashed. Of each window of 8 consecutive hashes the smallest one is kept, the
rightmost one if there are several, with its position. Two texts that share 11 words in a row therefore
share a kept hash, and shorter chance matches of under four words never count. Capitals do not matter, and
a word of more than 16 characters counts as several, so that texts without spaces have fingerprints too.

All steps are built-in array functions on each row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagpulse.llm.storage import read_documents

UNIT = r"[^\x20\x09-\x0D]{1,16}"
RUN = 4
WINDOW = 8
PLACE_BITS = 31  # as many as an array can have places
SAMPLED_IDS = 100  # for each range of ids


def with_fingerprint(df: DataFrame, text: str, name: str) -> DataFrame:
    """Adds ``name``: the fingerprint of column ``text`` as an array of ``(position, hash)``.

    Positions count words from 0. A text of fewer than four words has the hash of all its words, and a text
    with fewer than 8 runs has one window. Null texts and texts without words have an empty fingerprint.
    """
    step = "_w_"
    mask = (1 << PLACE_BITS) - 1
    units = F.regexp_extract_all(F.lower(F.coalesce(F.col(text), F.lit(""))), F.lit(UNIT), F.lit(0))
    df = df.withColumn(step, F.transform(units, lambda w: F.xxhash64(w)))
    runs = F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(step) - RUN, F.lit(0))),
        lambda i: F.xxhash64(*[F.get(F.col(step), i + j) for j in range(RUN)]),
    )
    df = df.withColumn(step, F.when(F.size(step) > 0, runs).otherwise(F.expr("array()").cast("array<bigint>")))
    # The position takes the low bits, counted down: of hashes with equal upper bits the rightmost is the smallest. Texts that share
    # a window agree on it, since they have the same hashes there in the same order.
    ranked = F.transform(step, lambda h, i: h.bitwiseAND(F.lit(~mask)).bitwiseOR(F.lit(mask) - i.bitwiseAND(F.lit(mask))))
    df = df.withColumn("_least_", ranked)
    width = 1
    while width < WINDOW:  # minima of windows of 2, 4 and 8 hashes
        df = df.withColumn("_least_", F.zip_with("_least_", F.slice("_least_", width + 1, F.greatest(F.size("_least_"), F.lit(1))), lambda a, b: F.least(a, b)))
        width *= 2
    kept = F.array_distinct(F.slice("_least_", 1, F.greatest(F.size("_least_") - WINDOW + 1, F.lit(1))))
    df = df.withColumn("_least_", F.transform(kept, lambda v: (F.lit(mask) - v.bitwiseAND(F.lit(mask))).cast("int")))
    found = F.transform("_least_", lambda p: F.struct(p.alias("position"), F.get(F.col(step), p).alias("hash")))
    return df.withColumn(name, found).drop(step, "_least_")


def likeness(a: str, b: str) -> Column:
    """The share of kept hashes that two fingerprints have in common; 1 for two empty ones."""
    x, y = F.col(a)["hash"], F.col(b)["hash"]
    every = F.size(F.array_union(x, y))
    return F.when(every == 0, F.lit(1.0)).otherwise(F.size(F.array_intersect(x, y)) / every)


def with_next(docs: DataFrame, columns: list[str], derive: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> DataFrame:
    """Adds ``next``: the named columns of the row with the next smaller doc_id; the last row gets the first.

    Rows are dealt to ranges of ids. The largest id of a range also goes, as a guest, to the range above
    it, whose last row it follows. So each range finds its own neighbours. ``derive`` may add columns to the
    rows once they are in their range, which saves moving those columns.
    """
    parts = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    top, n = docs.agg(F.max("doc_id"), F.count("doc_id")).first()
    some = sorted(r[0] for r in docs.where("doc_id is not null").select("doc_id").sample(min(1.0, SAMPLED_IDS * parts / max(n, 1)), seed=1).collect())
    bounds = sorted({some[len(some) * i // parts] for i in range(parts)} | {top}) if some else [top or 0]
    edges = F.array(*[F.lit(b).cast("long") for b in bounds])
    home = F.size(F.filter(edges, lambda b: b < F.coalesce(F.col("doc_id"), F.lit(bounds[0]))))
    above = F.when(F.array_contains(edges, F.coalesce("doc_id", F.lit(bounds[0] - 1))), F.pmod(home + 1, F.lit(len(bounds))))
    places = F.array_compact(F.array(F.struct(F.lit(False).alias("guest"), home.alias("range")), F.when(above.isNotNull(), F.struct(F.lit(True).alias("guest"), above.alias("range")))))
    order = Window.partitionBy("_range").orderBy("_guest", F.col("doc_id").desc_nulls_last(), F.xxhash64("text"))
    rows = docs.withColumn("_place", F.explode(places))
    rows = rows.withColumns({"_range": F.col("_place.range"), "_guest": F.col("_place.guest")}).drop("_place")
    rows = derive(rows.repartition("_range"))
    return rows.withColumn("next", F.lead(F.struct(*columns)).over(order)).where("not _guest").drop("_range", "_guest")


def fingerprint_text(column: str) -> Column:
    return F.array_join(F.transform(column, lambda x: F.concat(x["position"].cast("string"), F.lit(":"), F.lower(F.hex(x["hash"])))), " ")


def edited_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """How fingerprints respond to an edit: each document against a copy whose second half is its neighbour's.

    The last half of each text is replaced by as many leading characters of the document with the next
    smaller id. The result has both fingerprints, their likeness, and that of the two neighbours.
    """
    docs = read_documents(spark, data_dir).select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    rows = with_next(docs, ["text", "own"], lambda rows: with_fingerprint(rows, "text", "own"))
    n = F.length("text")
    half = F.floor(n / 2).cast("int")
    edited = F.concat(F.substring(F.col("text"), F.lit(1), n - half), F.substring(F.col("next.text"), F.lit(1), half))
    rows = rows.select("doc_id", n.cast("long").alias("n_chars"), "own", F.col("next.own").alias("of_next"), edited.alias("edited"))
    rows = with_fingerprint(rows, "edited", "of_edited")
    return rows.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), fingerprint_text("own").alias("fingerprint"),
        fingerprint_text("of_edited").alias("edited_fingerprint"), likeness("own", "of_edited").alias("near_edited"), likeness("own", "of_next").alias("near_next"),
    )
