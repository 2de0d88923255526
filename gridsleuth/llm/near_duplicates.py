"""Near-duplicate texts by ProbMinHash over weighted word shingles.

Every distinct run of five words is an element that weighs 1 + ln(times it stands in the text).  Its
arrivals form a Poisson process with that rate, each at a random one of SLOTS places of the signature;
a place keeps the element that came first.  Two texts agree in a place with their probability Jaccard
similarity.  An element stops as soon as it comes later than all that the signature holds.

Texts that agree in a band of the signature are candidates.  In each bucket of a band all texts are
compared with its most connected one, by the exact Jaccard similarity of their shingles.  That makes
most buckets one class.  In the others, the texts outside the class of that text are compared with all
texts of the bucket, in blocks, so no link between candidates is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridsleuth.llm.columns import unused_name
from gridsleuth.llm.components import connected_components
from gridsleuth.llm.words import grams, mix, split_words, whole_grams
from gridsleuth.session import cut_lineage, new_run_dir

SHINGLE = 5
SIMILARITY = 0.8
BANDS, ROWS = 20, 4
SLOTS = BANDS * ROWS
#: Texts of a bucket that are compared with as many others at a time.
BLOCK = 512

_STEP = 0x9E3779B97F4A7C15
_SEED = np.uint64(_STEP)


def signatures(row: np.ndarray, elements: np.ndarray, weights: np.ndarray, n: int) -> np.ndarray:
    """The n x SLOTS elements that came first; ``row`` tells the text of each weighted element."""
    first, kept = np.full(n * SLOTS, np.inf), np.zeros(n * SLOTS, np.uint64)
    time, turn = np.zeros(len(row)), 0
    while len(row):
        turn += 1
        drawn = mix(elements + np.uint64(turn * _STEP % (1 << 64)))
        time = time - np.log(((drawn >> np.uint64(12)).astype(float) + 0.5) * 2.0 ** -52) / weights
        slot = row * SLOTS + (mix(drawn) % np.uint64(SLOTS)).astype(np.int64)
        np.minimum.at(first, slot, time)
        won = time == first[slot]
        kept[slot[won]] = elements[won]
        latest = first.reshape(n, SLOTS).max(axis=1)
        early = time < latest[row]
        row, elements, weights, time = row[early], elements[early], weights[early], time[early]
    return kept.reshape(n, SLOTS)


def band_hashes(docs: DataFrame) -> DataFrame:
    """(band, node) of ``docs`` (node, text); texts under five words have none."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes = batch.column(0).to_numpy()
            for words in split_words(batch.column(1)):
                within = whole_grams(words.bounds, SHINGLE)
                row, runs = words.rows()[:len(within)][within], grams(words.hashes, SHINGLE)[within]
                if not len(row):
                    continue
                order = np.lexsort((runs, row))
                row, runs = row[order], runs[order]
                fresh = np.ones(len(row), bool)
                fresh[1:] = (row[1:] != row[:-1]) | (runs[1:] != runs[:-1])
                at = np.flatnonzero(fresh)
                weights = 1 + np.log(np.diff(np.append(at, len(row))))
                texts, row = np.unique(row[at], return_inverse=True)
                kept = signatures(row, runs[at], weights, len(texts)).reshape(len(texts), BANDS, ROWS)
                bands = np.zeros((len(texts), BANDS), np.uint64) + np.arange(1, BANDS + 1, dtype=np.uint64) * _SEED
                for k in range(ROWS):
                    bands = mix(bands ^ kept[:, :, k])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(bands.view(np.int64).ravel()), pa.array(np.repeat(nodes[words.first + texts], BANDS))],
                    ["band", "node"])

    return docs.mapInArrow(sign, "band long, node long")


def shingle_set(text: str) -> np.ndarray:
    words = next(split_words(pa.array([text])))
    return np.unique(grams(words.hashes, SHINGLE))


def similar(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """The ``pairs`` (a, b) whose ``texts`` (node, text) share enough of their shingles."""
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, known = None, None
        for batch in batches:
            a, b = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            good = np.zeros(len(batch), bool)
            for i, (x, y) in enumerate(zip(batch.column(2), batch.column(3))):
                if a[i] != last:
                    last, known = a[i], shingle_set(x.as_py())
                other = shingle_set(y.as_py())
                both = len(np.intersect1d(known, other, assume_unique=True))
                good[i] = both >= similarity * (len(known) + len(other) - both)
            yield batch.select(["a", "b"]).filter(pa.array(good))

    first = texts.select(F.col("node").alias("a"), F.col("text").alias("text_a"))
    second = texts.select(F.col("node").alias("b"), F.col("text").alias("text_b"))
    return (pairs.join(second, "b").join(first, "a").select("a", "b", "text_a", "text_b")
            .mapInArrow(verify, "a long, b long"))


def block_links(others: list[tuple], everyone: list[tuple], similarity: float) -> list[tuple[int, int]]:
    """Links between texts (node, root, shingles) of two blocks whose roots differ."""
    texts = [*others, *everyone]
    size = np.array([len(t[2]) for t in texts])
    shared, column, n = np.unique(np.concatenate([t[2] for t in texts]), return_inverse=True, return_counts=True)
    # a shingle that only one text has is in no intersection
    place = np.cumsum(n > 1) - 1
    useful = n[column] > 1
    table = np.zeros((len(texts), int((n > 1).sum())), np.float32)
    table[np.repeat(np.arange(len(texts)), size)[useful], place[column[useful]]] = 1
    cut = len(others)
    both = table[:cut] @ table[cut:].T
    roots = np.array([t[1] for t in texts])
    good = (both >= similarity * (size[:cut, None] + size[None, cut:] - both)) & (roots[:cut, None] != roots[None, cut:])
    return [(others[i][0], everyone[j][0]) for i, j in zip(*np.nonzero(good))]


def compare_rest(left: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """Links (a, b) in the buckets ``left`` (band, node, root, main): texts whose root is not ``main`` with all."""
    sizes = left.groupBy("band").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"),
                                     F.ceil(F.count(F.when(F.col("root") != F.col("main"), 1)) / BLOCK).alias("other_blocks"))
    rows = left.join(sizes.where("other_blocks > 0"), "band")
    block = F.xxhash64("node")
    each = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    everyone = rows.select("band", "node", "root", F.pmod(block, F.col("blocks")).alias("j"), each("other_blocks").alias("i"),
                           F.lit(False).alias("other"))
    others = rows.where("root != main").select("band", "node", "root", each("blocks").alias("j"),
                                               F.pmod(block, F.col("other_blocks")).alias("i"), F.lit(True).alias("other"))
    met = everyone.unionByName(others).withColumn("pair", F.xxhash64("band", "i", "j")).select("pair", "other", "node", "root")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, sides = None, ([], [])
        for batch in batches:
            found = []
            for pair, other, node, root, text in zip(*(c.to_pylist() for c in batch.columns)):
                if pair != last:
                    found += block_links(*sides, similarity) if all(sides) else []
                    last, sides = pair, ([], [])
                sides[not other].append((node, root, shingle_set(text)))
            yield as_links(found)
        yield as_links(block_links(*sides, similarity) if all(sides) else [])

    def as_links(found: list[tuple[int, int]]) -> pa.RecordBatch:
        a, b = zip(*found) if found else ((), ())
        return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return (met.join(texts, "node").select("pair", "other", "node", "root", "text")
            .repartition("pair").sortWithinPartitions("pair").mapInArrow(compare, "a long, b long"))


def duplicate_classes(docs: DataFrame, text: str = "text", key: str = "doc_id",
                      similarity: float = SIMILARITY) -> DataFrame:
    """(key, node, root, class_id) for each row of ``docs``: texts linked by similarity share a class.

    ``class_id`` is the least key of the class, ``node`` a hash of the text, ``root`` the least of them in the class.  Equal texts are one
    class, null and empty ones too; texts under five words are like equal ones only.  Rows with a null
    key take part; a class of none but those has a null id.  An empty table gives an empty result.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    rows = rows.withColumn("node", F.xxhash64("text"))
    folder = new_run_dir(spark, "near-duplicates")

    def staged(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.schema(frame.schema).parquet(f"{folder}/{name}")

    bands = staged(band_hashes(rows.select("node", "text")), "bands")
    shared = bands.groupBy("band").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high")
    met = staged(bands.join(shared.select("band"), "band").distinct(), "buckets")
    # a text that many others are copies of meets more texts than each of those
    sizes = met.groupBy("band").agg(F.count("*").alias("n"))
    popular = met.join(sizes, "band").groupBy("node").agg(F.sum("n").alias("met"))
    centres = staged(met.join(popular, "node").groupBy("band").agg(F.max(F.struct("met", "node"))["node"].alias("centre")),
                     "centres")

    needed = met.select("node").distinct().join(rows.groupBy("node").agg(F.min("key").alias("key")), "node")
    texts = staged(rows.join(needed, (rows["node"] == needed["node"]) & rows["key"].eqNullSafe(needed["key"]), "left_semi")
                   .select("node", "text").dropDuplicates(["node"]), "texts")

    tried = met.join(centres, "band").where("node != centre").select(F.col("centre").alias("a"), F.col("node").alias("b"))
    links = staged(similar(tried.distinct(), texts, similarity), "links")
    roots = connected_components(links)
    root = roots.select(F.col("node").alias("linked"), "root")
    main = (centres.join(root, F.col("centre") == F.col("linked"), "left")
            .select("band", F.coalesce("root", "centre").alias("main")))
    left = (met.join(root, F.col("node") == F.col("linked"), "left").select("band", "node", F.coalesce("root", "node").alias("root"))
            .join(main, "band"))
    # in a bucket of two, or of one class, nothing is left to compare
    open_ = (left.groupBy("band").agg(F.count("*").alias("n"), F.max((F.col("root") != F.col("main")).cast("int")).alias("apart"))
             .where("n > 2 and apart = 1").select("band"))
    more = staged(compare_rest(left.join(open_, "band"), texts, similarity), "more-links")
    if not more.isEmpty():
        roots = connected_components(links.union(more))

    placed = (rows.select("key", "node").join(roots.withColumnRenamed("node", "linked"), F.col("node") == F.col("linked"), "left")
              .select("key", "node", F.coalesce("root", "node").alias("root")))
    classes = placed.groupBy("root").agg(F.min("key").alias("class_id"))
    return placed.join(classes, "root").select(F.col("key").alias(key), "node", "root", "class_id")


def keep_one(docs: DataFrame, text: str = "text", key: str = "doc_id", similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` with one row of each class of near-duplicates: one with the least key.

    Texts of rows without a key are told apart like all others.  Other columns may have any names.
    """
    node, kept_key, kept_node = (unused_name(docs, n) for n in ("_node", "_kept_key", "_kept_node"))
    classes = duplicate_classes(docs, text, key, similarity)
    kept = (classes.groupBy("root").agg(F.min(F.struct(F.col(key).isNull().alias("no_key"), F.col(key).alias("key"),
                                                           F.col("node").alias("node"))).alias("kept"))
            .select(F.col("kept.key").alias(kept_key), F.col("kept.node").alias(kept_node)))
    named = docs.withColumn(node, F.xxhash64(F.coalesce(F.col(text), F.lit(""))))
    return (named.join(kept, F.col(key).eqNullSafe(F.col(kept_key)) & (F.col(node) == F.col(kept_node)), "left_semi")
            .dropDuplicates([key, node]).drop(node))


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near-duplicates of every document, named by its least document id."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return duplicate_classes(docs).select("doc_id", "class_id")
