"""Mixes the sources of a collection to target weights, as a curriculum over the course of training.

Each source gets a number of words to contribute. Targets follow the sources' weights, and no target passes
a fixed number of repeats of its source; what a full source cannot take goes to the others by weight. A
source's weight may change while training goes on. Its schedule is integrated to a cumulative demand, and
the inverse of that curve gives the time at which each document is due. Documents sorted by that time are
the training order.

Running totals within a source are taken in two steps, over hash buckets and inside each bucket, so that a
source with a third of all rows is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagpulse.llm.storage import read_documents

WORD = r"[^\x20\x09-\x0D]+"
WORD_END = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"
BUCKETS = 1024


def word_count() -> Column:
    return F.coalesce(F.regexp_count(F.col("text"), F.lit(WORD)), F.lit(0)).cast("long")


def _by_turn(values: Sequence[float], turn: Column) -> Column:
    return F.element_at(F.array(*[F.lit(float(v)) for v in values]), (F.pmod(turn - 1, F.lit(len(values))) + 1).cast("int"))


def source_targets(sizes: DataFrame, weights: Sequence[float], ramps: Sequence[float], share: float, repeats: int) -> DataFrame:
    """``(source, source_size, target, ramp)`` from the sources' sizes: one row for each source.

    Sources fill in the order of capacity to weight. Up to the first one that its weighted share does not
    fill, all get their capacity; that one and those after it share the rest by weight.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    caps = sizes.withColumn("turn", turn).select(
        "source", "source_size", _by_turn(weights, F.col("turn")).alias("weight"), _by_turn(ramps, F.col("turn")).alias("ramp"),
        (F.col("source_size") * repeats).alias("cap"), (F.sum("source_size").over(Window.partitionBy()) * share).alias("total"),
    )
    fill = Window.orderBy(F.col("cap") / F.col("weight"), "turn")
    caps = caps.withColumn("turn", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
    levels = caps.withColumn(
        "level",
        (F.col("total") - F.sum("cap").over(fill) + F.col("cap")) / (F.sum("weight").over(Window.partitionBy()) - F.sum("weight").over(fill) + F.col("weight")),
    )
    open_level = F.min(F.when(F.col("cap") / F.col("weight") > F.col("level"), F.struct(F.col("cap") / F.col("weight"), "turn", "level"))).over(Window.partitionBy())
    target = F.least(F.col("cap").cast("double"), F.col("weight") * open_level["level"])
    return levels.select("source", "source_size", target.alias("target"), "ramp")


def training_copies(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), ramps: Sequence[float] = (-0.5, 0.0, 0.5), share: float = 1.5, repeats: int = 2, size: Column | None = None) -> DataFrame:
    """Which words of each document the mix takes, and when.

    ``docs (doc_id, text, source)`` may have more columns. The result has one row for each of its rows:
    ``doc`` (all its columns), ``size`` (words), ``source_size``, ``target`` and ``copies``. Each copy has
    ``due`` (0 is the start of training, 1 the end) and ``words``, the number of leading words that it takes.
    Only the last document that a source contributes is cut.

    The sources in code point order, the null source last, take ``weights`` and ``ramps`` in turn. A ramp of
    -1 lets a source's weight fall to nothing over the training, 1 lets it grow from nothing, 0 keeps it. The
    mix takes ``share`` times all words. Null and empty texts have size 0 and no copies. Repeated rows count
    as documents of their own. Without rows there is no result. ``size`` replaces the count of words in
    ``text``, which then need not be there.
    """
    size = word_count() if size is None else size
    order = F.xxhash64(F.col("doc_id"))
    rows = docs.select(F.struct("*").alias("doc"), F.col("source").alias("source"), size.alias("size"), order.alias("order"), F.pmod(F.shiftright(order, 20), F.lit(BUCKETS)).alias("bucket"))
    narrow = docs.select("source", size.alias("size"), F.pmod(F.shiftright(order, 20), F.lit(BUCKETS)).alias("bucket"))
    buckets = narrow.groupBy("source", "bucket").agg(F.sum("size").alias("bucket_size"))
    targets = source_targets(buckets.groupBy("source").agg(F.sum("bucket_size").alias("source_size")), weights, ramps, share, repeats)
    earlier = F.sum("bucket_size").over(Window.partitionBy("source").orderBy("bucket")) - F.col("bucket_size")
    starts = buckets.select("source", "bucket", earlier.alias("earlier")).alias("b").join(
        targets.alias("t"), F.expr("b.source <=> t.source")
    ).select(F.col("b.source").alias("of"), F.col("bucket").alias("in"), "earlier", "source_size", "target", "ramp")
    inside = Window.partitionBy("source", "bucket").orderBy("order", "doc.doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    placed = rows.join(starts, F.expr("source <=> of and bucket = in")).withColumn("before", F.col("earlier") + F.sum("size").over(inside) - F.col("size"))

    goal = F.round("target").cast("long")
    copies = []
    for turn in range(repeats):
        begin = F.col("before") + F.col("source_size") * turn
        demand, ramp = begin / goal, F.col("ramp")
        due = 2 * demand / (1 - ramp + F.sqrt((1 - ramp) * (1 - ramp) + 4 * ramp * demand))
        taken = F.greatest(F.least(goal - begin, F.col("size")), F.lit(0))
        copies.append(F.when(taken > 0, F.struct(F.coalesce(due, F.lit(0.0)).alias("due"), taken.alias("words"))))
    return placed.select("doc", "size", "source_size", "target", F.array_compact(F.array(*copies)).alias("copies"))


def document_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix of all documents takes from each, in training order."""
    rows = training_copies(read_documents(spark, data_dir).select("doc_id", "source", word_count().alias("size")), size=F.col("size"))
    taken = F.aggregate("copies", F.lit(0).cast("long"), lambda total, c: total + c["words"])
    return rows.select(F.col("doc.doc_id").alias("doc_id"), "size", "source_size", "target", taken.alias("taken"), F.get("copies", F.lit(0))["due"].alias("due")).orderBy(F.col("due").asc_nulls_last(), "doc_id")


def mixed_documents(docs: DataFrame, **settings) -> DataFrame:
    """The documents of the mix in training order, with the columns of ``docs``.

    A document that the mix takes twice comes twice, and one that it takes in part keeps its leading words.
    """
    rows = training_copies(docs, **settings).select("doc", "size", F.explode("copies").alias("copy"))
    cut = F.array_join(F.slice(F.split("doc.text", WORD_END), 1, F.col("copy.words").cast("int")), "")
    text = F.when(F.col("copy.words") < F.col("size"), cut).otherwise(F.col("doc.text"))
    own = {"text": F.col("new_text"), "n_chars": F.length("new_text").cast("long")}
    rows = rows.select("doc", "copy", text.alias("new_text")).orderBy("copy.due", "doc.doc_id")
    return rows.select(*[own.get(c, F.col("doc")[c]).alias(c) for c in docs.columns])
