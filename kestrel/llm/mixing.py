"""Mixing text sources to target weights.

Every source gets a share of a word budget in proportion to its weight, but no
source is repeated more than ``max_epochs`` times: a source whose share would
exceed that is clamped, and what it cannot take is shared again among the
others by weight, until no target is above its limit.  Documents are then
repeated whole, and a seeded choice of them once more, so that each source
comes as near to its target as whole documents allow.

Everything runs as DataFrame operations.  The choice needs no sort of a whole
source: the order keys of a source are counted in ``2 ** BIN_BITS`` bins, and only the
bin in which the source reaches its target is looked at row by row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.operators.materialize import materialize
from kestrel.operators.ranking import global_row_number

BIN_BITS = 12
KEY_BITS = 63
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words (runs of anything but ASCII white space); 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cycled_weights(sources: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """Give the sources, in code point order with null last, ``weights`` in turn."""
    ranked = global_row_number(sources, [F.col("source").asc_nulls_last()], "_rank")
    turn = ((F.col("_rank") - 1) % len(weights) + 1).cast("int")
    return (ranked.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                                                     turn))
                  .drop("_rank"))


def water_fill(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Add ``target`` to rows of (source, source_size, weight).

    One aggregate per round finds the level that the unclamped sources share;
    a round clamps at least one more source, or it is the last.  A budget above
    the sum of all limits leaves every source at its limit.
    """
    limit = F.col("source_size") * float(max_epochs)
    level, clamped = None, -1
    while True:
        full = F.lit(False) if level is None else F.col("weight") * level >= limit
        row = sources.agg(F.sum(F.when(full, limit)).alias("held"),
                          F.sum(F.when(~full, F.col("weight"))).alias("free"),
                          F.count(F.when(full, 1)).alias("clamped")).first()
        if row["clamped"] == clamped or not row["free"]:
            break
        clamped, level = row["clamped"], (budget - (row["held"] or 0.0)) / row["free"]
    share = limit if not row["free"] else F.least(F.col("weight") * F.lit(level or 0.0), limit)
    return sources.withColumn("target", share.cast("double"))


def _cuts(rows: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source: how often every document is taken, and up to which key once more."""
    whole = F.floor(F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size"))
                    .otherwise(0.0))
    quota = (targets.withColumn("whole", whole)
                    .withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size")))
    bin_of_key = F.shiftright("key", KEY_BITS - BIN_BITS)
    upto = Window.partitionBy("source").orderBy("bin")
    bins = (rows.groupBy("source", bin_of_key.alias("bin")).agg(F.sum("size").alias("bin_size"))
                .withColumn("end", F.sum("bin_size").over(upto))
                .join(quota.select(F.col("source").alias("s"), "rest"),
                      F.col("source").eqNullSafe(F.col("s")))
                .withColumn("left", F.col("rest") - F.col("end") + F.col("bin_size"))
                .where((F.col("end") > F.col("rest")) & (F.col("left") >= 0))
                .select("s", "bin", "left"))
    inside = Window.partitionBy("source").orderBy("key")
    edge = (rows.join(bins, F.col("source").eqNullSafe(F.col("s")) & (bin_of_key == F.col("bin")))
                .withColumn("before", F.sum("size").over(inside) - F.col("size"))
                # A document on the edge is taken if at least half of it fits.
                .where(F.col("before") + F.col("size") / 2 <= F.col("left"))
                .groupBy("source").agg(F.max("key").alias("last")))
    start = F.shiftleft(F.col("bin"), KEY_BITS - BIN_BITS)
    cut = (bins.join(edge, F.col("s").eqNullSafe(F.col("source")), "left")
               .select("s", F.coalesce(F.col("last"), start - 1).alias("cut")))
    return (quota.withColumnRenamed("source", "q")
                 .join(cut, F.col("q").eqNullSafe(F.col("s")), "left")
                 .select(F.col("q").alias("s"), "source_size", "target", "whole", "cut"))


def measured(docs: DataFrame, seed: int = 17, text: str = "text", source: str = "source",
             key: str = "doc_id") -> DataFrame:
    """Add the struct ``mix`` (source, size in words, seeded order key) to every document."""
    return docs.withColumn("mix", F.struct(
        docs[source].cast("string").alias("source"), word_count(docs[text]).alias("size"),
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), docs[key], docs[text]), 1).alias("key")))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5,
                max_epochs: float = 2.0) -> DataFrame:
    """Decide how often each document of :func:`measured` is taken.

    Returns all rows and columns of ``docs``; the struct ``mix`` then holds
    size, source_size, target (words its source should give), repeats and taken
    (words it gives).  A column ``mix`` that the documents had before is
    replaced.  Null is a source like any other.  Empty documents have size 0
    and give nothing.  Rows equal in id, text and source share one decision.
    An empty table gives an empty result.
    """
    rows = materialize(docs.select("mix.*"), "mixing")
    sizes = materialize(rows.groupBy("source").agg(F.sum("size").alias("source_size")), "sources")
    budget = share * (sizes.agg(F.sum("source_size")).first()[0] or 0)
    targets = materialize(water_fill(materialize(cycled_weights(sizes, weights), "weights"),
                                     budget, max_epochs), "targets")
    cuts = materialize(_cuts(rows, targets), "cuts")
    repeats = F.col("whole") + F.coalesce(
        (F.col("mix.key") <= F.col("cut")).cast("long"), F.lit(0))
    return (docs.join(cuts, F.col("mix.source").eqNullSafe(F.col("s")))
                .withColumn("mix", F.struct("mix.size", "source_size", "target",
                                            repeats.alias("repeats"),
                                            (repeats * F.col("mix.size")).alias("taken")))
                .select(*docs.columns))


def repeated(mixed: DataFrame) -> DataFrame:
    """The documents of :func:`mix_sources`, each as often as the mix takes it."""
    times = F.col("mix.repeats").cast("int")
    return (mixed.where(times > 0)
                 .withColumn("mix", F.explode(F.array_repeat(F.lit(0), times)))
                 .drop("mix"))
