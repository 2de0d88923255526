"""Mixing of document sources to target weights by weighted fair queueing.

Every source is a queue of its documents in shuffled order, repeated up to ``max_repeats`` times.
A document's virtual finish time is the number of words its source has sent up to its end, divided
by the source's weight.  Serving all queues in order of virtual finish time, up to a total budget
of words, gives every source its weighted share; what a source cannot fill goes to the others.

Within a source the running count is taken in hash buckets, about as many as the square root of
the number of documents, so one source that holds most of the corpus still spreads evenly.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridsleuth.session import cut_lineage

WORD = "[^\\x20\\x09-\\x0D]+"
WEIGHT_CYCLE = (5, 2, 1)
MAX_REPEATS = 3


def n_words(text: Column) -> Column:
    """Words of a text, cut at ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cycled_weights(sources: DataFrame, cycle: tuple = WEIGHT_CYCLE) -> DataFrame:
    """Weights for sources (source, source_size): the cycle's values in code-point order, null last."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    at = (F.row_number().over(order) - 1) % len(cycle)
    return sources.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in cycle]), at + 1))


def share_targets(sources: DataFrame, budget: float | None = None, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Adds each source's target: its weighted share of the budget, at most ``max_repeats`` times its size.

    What capped sources leave is shared by the others in proportion to weight until none is above
    its cap: in order of cap per weight, the level of the rest is known from running sums.
    ``budget``: words in total; all words of the corpus by default.
    """
    fill = max_repeats * F.col("source_size") / F.col("weight")
    order = Window.orderBy(fill, F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    rest = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    total = F.lit(float(budget)) if budget is not None else F.sum("source_size").over(everything)
    left = total - F.coalesce(F.sum(max_repeats * F.col("source_size")).over(before), F.lit(0))
    level = left / F.sum("weight").over(rest)
    return (sources.withColumn("_fill", fill).withColumn("_level", level)
            .withColumn("_level", F.min(F.when(F.col("_level") < F.col("_fill"), F.struct("_fill", "_level")))
                        .over(everything)["_level"])
            .withColumn("target", F.least(max_repeats * F.col("source_size").cast("double"),
                                          F.coalesce(F.col("weight") * F.col("_level"),
                                                     max_repeats * F.col("source_size").cast("double"))))
            .drop("_fill", "_level"))


def mix_sources(docs: DataFrame, size: Column, source: str = "source", key: str = "doc_id",
                weights: DataFrame | None = None, budget: float | None = None,
                max_repeats: int = MAX_REPEATS, seed: int = 0) -> DataFrame:
    """All rows of ``docs`` with a struct ``mix``: size, source_size, target, repeats.

    ``repeats`` says how often the mix takes the document, from 0 to ``max_repeats``.
    ``weights``: (source, weight), one row for each source; without it, weights cycle by
    ``cycled_weights``, and a source without a weight takes no part.

    Rows with a null source form a source of their own.  Empty documents have size 0 and are taken
    with the documents around them.  Rows that repeat a doc_id count as documents of their own.
    An empty table gives an empty result.  Other columns pass through, whatever their names
    (``mix`` itself is replaced).  Equal input gives an equal result.
    """
    buckets = 1 << max(0, math.ceil(math.log2(max(1, docs.count())) / 2))
    place = F.xxhash64(F.lit(seed), F.col(key).cast("string"))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "mix"]).alias("row"),
                       F.col(source).alias("source"), size.alias("size"), place.alias("place"),
                       F.shiftrightunsigned(place, 64 - int(math.log2(buckets))).alias("bucket")
                       if buckets > 1 else F.lit(0).cast("long").alias("bucket"))

    filled = cut_lineage(rows.groupBy("source", "bucket").agg(F.sum("size").alias("bucket_size")))
    sources = filled.groupBy("source").agg(F.sum("bucket_size").alias("source_size"))
    if weights is None:
        sources = cycled_weights(sources)
    else:
        given = weights.select(F.col("source").alias("_source"), F.col("weight").cast("double").alias("weight"))
        sources = sources.join(given, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    sources = share_targets(sources, budget, max_repeats)

    upto = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = filled.withColumn("bucket_start", F.coalesce(F.sum("bucket_size").over(upto), F.lit(0)))
    offsets = cut_lineage(
        offsets.select(F.col("source").alias("_s"), F.col("bucket").alias("_b"), "bucket_start")
        .join(sources.withColumnRenamed("source", "_t"), F.col("_s").eqNullSafe(F.col("_t"))).drop("_t"))

    inside = (Window.partitionBy("source", "bucket").orderBy("place", "size")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    queued = (rows.withColumn("sent", F.sum("size").over(inside))
              .join(offsets, F.col("source").eqNullSafe(F.col("_s")) & (F.col("bucket") == F.col("_b")), "left")
              .withColumn("sent", F.col("sent") + F.col("bucket_start")))
    finish = [(F.col("sent") + e * F.col("source_size")) / F.col("weight") for e in range(max_repeats)]

    total = budget if budget is not None else filled.agg(F.sum("bucket_size")).first()[0] or 0
    runs = queued.where("weight > 0 and size > 0").select("size", "place", F.explode(F.array(*finish)).alias("finish"))
    last = last_served(runs, total)
    if last is None:
        taken = F.lit(0)
    else:
        taken = sum(((f < last[0]) | ((f == last[0]) & (F.col("place") <= last[1]))).cast("int") for f in finish)
    mix = F.struct(F.col("size"), F.col("source_size"), F.col("target"),
                   F.coalesce(taken, F.lit(0)).alias("repeats"))
    return queued.select("row.*", mix.alias("mix"))


def last_served(runs: DataFrame, budget: float) -> tuple[float, int] | None:
    """(finish, place) of the last run within the budget when all are served in that order.

    The runs are range-sorted over the cluster.  Sums by partition tell in which one the budget
    ends; only there is a running sum taken.
    """
    ordered = cut_lineage(runs.repartitionByRange("finish", "place").withColumn("part", F.spark_partition_id()))
    upto = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    parts = ordered.groupBy("part").agg(F.sum("size").alias("words")).withColumn("upto", F.sum("words").over(upto))
    end = parts.where(F.col("upto") > budget).orderBy("part").first()
    if end is None:
        last = ordered.agg(F.max(F.struct("finish", "place"))).first()[0]
        return last and tuple(last)
    running = Window.orderBy("finish", "place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last = (ordered.where(F.col("part") == end["part"])
            .withColumn("upto", F.sum("size").over(running) + (end["upto"] - end["words"]))
            .where(F.col("upto") <= budget).agg(F.max(F.struct("finish", "place"))).first()[0])
    if last is None:
        last = ordered.where(F.col("part") < end["part"]).agg(F.max(F.struct("finish", "place"))).first()[0]
    return last and tuple(last)


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, weights cycling 5, 2, 1."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    # only the size of a text goes through the shuffles
    mixed = mix_sources(docs.select("doc_id", "source", n_words(F.col("text")).alias("words")), F.col("words"))
    return mixed.select("doc_id", "mix.size", "mix.source_size", "mix.target",
                        (F.col("mix.size") * F.col("mix.repeats")).alias("taken"), "source")
