"""Links between texts that share most of their word shingles, found by parity sketches.

A sketch deals the shingles of a text to cells; a cell holds the XOR of the hashes of its shingles.  A shingle that
only one of two texts has changes one cell, so the number of cells that differ (their Hamming distance) never exceeds
the number of shingles that only one of them has.  The similarity and the sizes bound that number by D.  So of any
D + 1 filled cells of one text, the other has at least one just the same (pigeonhole principle), and that also holds
for the first D + 1 in any common order.  Cells stand in the order of how often their rarest shingle occurs in the
corpus: passages that many texts share come last and hardly ever bring unlike texts together.

Texts are compared within bands of sizes that have equally many cells; those near the upper end of a band meet the
next one too.  Texts with the same shingles are one node.  Texts that share a cell are first compared by a short sketch
with cells of one bit each, whose distance has the same bound.  Only pairs within it are compared by their texts, and
the exact similarity decides.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridsleuth.llm.components import connected_components
from gridsleuth.llm.near_duplicates import similar
from gridsleuth.llm.words import grams, mix, split_words, whole_grams
from gridsleuth.session import cut_lineage, new_run_dir

SHINGLE = 5
PERCENT = 80
#: Counters of the table that orders shingles by frequency; it has this size for every corpus.
COUNTERS = 1 << 18
#: Texts of a bucket that are compared with as many others at a time.
BLOCK = 512
#: Texts of a bucket that are compared with all others first.
CENTRES = 8
#: Most texts (16 bytes each) whose list is sent to all executors.
BROADCAST_ROWS = 1 << 20

_CELL, _NODE, _BAND = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93), np.uint64(0xA0761D6478BD642F)


def shingles(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(rows, row of each shingle, shingle) of a text column, slice by slice; each text's shingles are distinct and sorted.

    A text with fewer than SHINGLE words has all its words as one shingle.
    """
    for words in split_words(column, lower=True):
        within = whole_grams(words.bounds, SHINGLE)
        row, runs = words.rows()[:len(within)][within], grams(words.hashes, SHINGLE)[within]
        size = np.diff(words.bounds)
        for n in range(1, SHINGLE):
            short = np.flatnonzero(size == n)
            start = words.bounds[short]
            whole = np.full(len(short), n, np.uint64)
            for k in range(n):
                whole = mix(whole ^ words.hashes[start + k]) if len(short) else whole
            row, runs = np.concatenate([row, short]), np.concatenate([runs, whole])
        runs = mix(runs ^ _CELL)
        order = np.argsort(runs)
        order = order[np.argsort(row[order].astype(np.uint16 if len(size) <= 1 << 16 else np.int64), kind="stable")]
        row, runs = row[order], runs[order]
        fresh = np.ones(len(row), bool)
        fresh[1:] = (row[1:] != row[:-1]) | (runs[1:] != runs[:-1])
        yield words.first + np.arange(len(size)), row[fresh], runs[fresh]


def nodes_of(row: np.ndarray, runs: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The number of shingles and a hash of them all for each of ``n`` texts."""
    node = np.zeros(n, np.uint64)
    np.add.at(node, row, mix(runs ^ _NODE))
    size = np.bincount(row, minlength=n)
    return size, mix(node ^ size.astype(np.uint64)).view(np.int64)


def bands_of(size: np.ndarray) -> np.ndarray:
    """The size band of each text: how often 4 goes into its number of shingles."""
    return np.searchsorted(4 ** np.arange(1, 31), size, side="right")


def bit_sketches(row: np.ndarray, runs: np.ndarray, size: np.ndarray) -> pa.Array:
    """For each text the parity of its shingles in 4 ** (band + 1) cells, 256 at least, as bits.

    There are more cells than shingles, so texts with half of their shingles in common are told apart.
    """
    bits = np.maximum(4 ** (bands_of(size) + 1), 256)
    start = np.concatenate([[0], np.cumsum(bits)])
    held = np.bincount(start[row] + (runs & (bits[row] - 1).astype(np.uint64)).astype(np.int64), minlength=start[-1])
    packed = np.packbits((held & 1).astype(np.uint8))
    return pa.Array.from_buffers(pa.binary(), len(size), [None, pa.py_buffer((start // 8).astype(np.int32)), pa.py_buffer(packed)])


def distances(one: np.ndarray, others: np.ndarray) -> np.ndarray:
    """How many bits of the sketch ``one`` differ from each of ``others``; the longer ones are folded to equal lengths."""
    while len(one) < others.shape[1]:
        others = np.bitwise_xor.reduce(others.reshape(len(others), 4, -1), axis=1)
    if len(one) > others.shape[1]:
        one = np.bitwise_xor.reduce(one.reshape(-1, others.shape[1]), axis=0)
    return np.bitwise_count(others ^ one).sum(axis=1, dtype=np.int64)


def near_pairs(first: list[tuple], second: list[tuple], percent: int, most: int | None = None) -> list[tuple[int, int]]:
    """Pairs of texts (node, root, size, sketch) with different roots whose sketches are no further apart than linked ones;
    if ``most`` is given, only with so many of the nearest texts of each length of sketch."""
    found, lengths = [], {}
    for text in second:
        lengths.setdefault(len(text[3]), []).append(text)
    for group in lengths.values():
        nodes, roots, sizes = (np.array([t[k] for t in group]) for k in range(3))
        sketches = np.frombuffer(b"".join(t[3] for t in group), np.uint64).reshape(len(group), -1)
        for node, root, size, sketch in first:
            bound = (100 - percent) * (sizes + size) // (100 + percent)
            apart = distances(np.frombuffer(sketch, np.uint64), sketches)
            near = np.flatnonzero((apart <= bound) & (roots != root))
            if most and len(near) > most:
                near = near[np.argsort(apart[near], kind="stable")[:most]]
            found += [(node, n) for n in nodes[near].tolist()]
    return found


def sketch_keys(row: np.ndarray, runs: np.ndarray, size: np.ndarray, counts: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, key) of the cells that another text of similarity ``percent`` must share one of."""
    rows, keys, small = [], [], np.uint16 if len(size) <= 1 << 16 else np.int64
    largest = size * 100 // percent                       # a linked text has no more shingles
    band = bands_of(size)
    for step in (0, 1):
        # texts of few shingles are linked with equal ones only
        lower, upper = 4 ** (band + step), 4 ** (band + step + 1)
        meets = (largest > size) & (largest >= lower)
        differ = (100 - percent) * (size + np.minimum(largest, upper - 1)) // (100 + percent)
        chosen = meets[row]
        r, x = row[chosen], runs[chosen]
        if not len(r):
            continue
        # shingles are sorted by their hash, whose first bits name the cell
        bits = np.minimum(2 * (band + step + 1) + 2, 62).astype(np.uint64)
        cell = x >> (np.uint64(64) - bits[r])
        begins = np.flatnonzero(np.concatenate([[True], (r[1:] != r[:-1]) | (cell[1:] != cell[:-1])]))
        r, kind = r[begins], mix(cell[begins] ^ (_BAND * bits[r[begins]]))
        key = mix(np.bitwise_xor.reduceat(mix(x), begins) ^ kind)
        rare = np.minimum.reduceat(counts[(x % np.uint64(len(counts))).astype(np.int64)], begins)
        order = np.argsort(key)
        order = order[np.argsort(rare[order], kind="stable")]
        order = order[np.argsort(r[order].astype(small), kind="stable")]
        r, key = r[order], key[order]
        filled = np.bincount(r, minlength=len(size))
        rank = np.arange(len(r)) - (np.cumsum(filled) - filled)[r]
        first = rank <= differ[r]
        # with no more filled cells than may differ, none need be shared: such texts meet each other
        sparse = np.flatnonzero((filled > 0) & (filled <= differ))
        rows += [r[first], sparse]
        keys += [key[first], mix(_BAND ^ bits[sparse])]
    if not rows:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    return np.concatenate(rows), np.concatenate(keys)


def _count_table(texts: DataFrame) -> np.ndarray:
    """How many texts have shingles of each counter, over all ``texts`` (text), on a scale of short numbers."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for _, _, runs in shingles(batch.column(0)):
                total += np.bincount((runs % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["counts"])

    rows = texts.mapInArrow(count, "counts binary").rdd.map(lambda r: np.frombuffer(r[0], np.int64))
    total = rows.treeAggregate(np.zeros(COUNTERS, np.int64), np.add, np.add, depth=3)
    return (1000 * np.log2(1 + total)).astype(np.uint16)


def _near(pairs: DataFrame, known: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (a, b) whose sketches are near enough."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b, size_a, size_b, x, y = (c.to_pylist() for c in batch.columns)
            near = [bool(near_pairs([(a[i], 0, size_a[i], x[i])], [(b[i], 1, size_b[i], y[i])], percent)) for i in range(len(a))]
            yield batch.select(["a", "b"]).filter(pa.array(near, pa.bool_()))

    side = lambda n: known.select(F.col("node").alias(n), F.col("size").alias(f"size_{n}"), F.col("sketch").alias(f"sketch_{n}"))
    return (pairs.join(side("b"), "b").join(side("a"), "a").select("a", "b", "size_a", "size_b", "sketch_a", "sketch_b")
            .mapInArrow(run, "a long, b long"))


def _near_rest(left: DataFrame, known: DataFrame, percent: int, most: int | None) -> DataFrame:
    """Near pairs in the buckets ``left`` (band, node, root, main) of texts whose root is not ``main`` with all others,
    or with the nearest ``most`` of each block.

    Both sides are cut into blocks, and every two blocks meet in a task.  The result (a, b, band) also has a row with
    only the ``band`` for each bucket in which a text may have more near ones than ``most``.
    """
    apart = F.count(F.when(F.col("root") != F.col("main"), 1))
    sizes = left.groupBy("band").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"), F.ceil(apart / BLOCK).alias("apart_blocks"))
    rows = left.join(sizes.where("apart_blocks > 0"), "band")
    each = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    own = lambda n: F.pmod(F.xxhash64("node"), F.col(n))
    everyone = rows.select("band", "node", "root", own("blocks").alias("j"), each("apart_blocks").alias("i"), F.lit(False).alias("apart"))
    others = rows.where("root != main").select("band", "node", "root", each("blocks").alias("j"), own("apart_blocks").alias("i"),
                                               F.lit(True).alias("apart"))
    met = everyone.unionByName(others).select(F.xxhash64("band", "i", "j").alias("meeting"), "apart", "band", "node", "root")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def meet() -> pa.RecordBatch:
            near = near_pairs(*sides, percent, most) if all(sides) else []
            found = [(min(p), max(p), None) for p in near]
            if most and near and max(Counter(a for a, _ in near).values()) >= most:
                found.append((None, None, bucket))
            return pa.RecordBatch.from_arrays([pa.array([p[k] for p in found], pa.int64()) for k in range(3)], ["a", "b", "band"])

        last, bucket, sides = None, None, ([], [])
        for batch in batches:
            for meeting, apart, band, *text in zip(*(c.to_pylist() for c in batch.columns)):
                if meeting != last:
                    yield meet()
                    last, bucket, sides = meeting, band, ([], [])
                sides[not apart].append(text)
        yield meet()

    return (met.join(known, "node").select("meeting", "apart", "band", "node", "root", "size", "sketch")
            .repartition("meeting").sortWithinPartitions("meeting").mapInArrow(run, "a long, b long, band long").distinct())


def _exact(pairs: DataFrame, hashed: DataFrame, known: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (a, b) that are linked by the texts of ``hashed`` (digest, text)."""
    pairs = cut_lineage(pairs)
    needed = cut_lineage(known.join(pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct(), "node")
                         .select("node", "digest"))
    # few texts are near another one: while their list is small, the others need not be shuffled
    chosen = F.broadcast(needed) if needed.count() <= BROADCAST_ROWS else needed
    folded = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz").alias("text")
    texts = cut_lineage(hashed.select("digest", "text").join(chosen, "digest").dropDuplicates(["node"]).select("node", folded))
    return similar(pairs, texts, percent / 100)


def similar_texts(docs: DataFrame, text: str = "text", key: str = "doc_id", percent: int = PERCENT) -> DataFrame:
    """For each row of ``docs`` its ``key``, ``n_shingles`` and ``component_id``, the least key of all texts that links lead to.

    Two texts are linked if the shingles both have are ``percent`` of those that either has, or more.  Null texts and
    those without words have no shingles and no links, not even to each other.  Texts with the same shingles are linked,
    repeated rows too.  Rows with a null key take part; a component of none but those has a null id.  Other columns don't
    matter, whatever they are called.  An empty table gives an empty result.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "jaccard-join")

    def staged(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.schema(frame.schema).parquet(f"{folder}/{name}")

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    counts = spark.sparkContext.broadcast(_count_table(rows.select("text")))

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, row, runs in shingles(batch.column(1)):
                size, node = nodes_of(row, runs, len(at))
                part = batch.slice(int(at[0]), len(at))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(2), pa.array(size), pa.array(node), bit_sketches(row, runs, size)],
                    ["key", "digest", "n_shingles", "node", "sketch"])

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()      # copies within a task are told once
        for batch in batches:
            for at, row, runs in shingles(batch.column(0)):
                size, node = nodes_of(row, runs, len(at))
                fresh = np.zeros(len(at), bool)
                for i, x in enumerate(node.tolist()):
                    if x not in seen:
                        seen.add(x)
                        fresh[i] = True
                new = fresh[row]
                r, keys = sketch_keys(row[new], runs[new], np.where(fresh, size, 0), counts.value, percent)
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(node[r])], ["band", "node"])

    key_type = rows.schema["key"].dataType.simpleString()
    hashed = rows.withColumn("digest", F.xxhash64("text"))
    sets = staged(hashed.select("key", "text", "digest").mapInArrow(
        summarise, f"key {key_type}, digest long, n_shingles long, node long, sketch binary"), "sets")
    keys = rows.select("text").mapInArrow(sketch, "band long, node long")

    # most keys belong to one text: they are told from the others by their number alone
    shared = staged(keys.groupBy("band").agg(F.count("*").alias("n")).where("n > 1").select("band"), "shared")
    met = staged(keys.join(shared, "band").distinct(), "met")
    # buckets of the same texts count once
    members = (met.groupBy("band").agg(F.count("*").alias("n"), F.sum(F.xxhash64("node").cast("decimal(38,0)")).alias("all"),
                                       F.min("node").alias("least")).where("n > 1"))
    buckets = staged(members.groupBy("n", "all", "least").agg(F.min("band").alias("band")), "buckets")
    met = staged(met.join(buckets.select("band", "least", "n"), "band"), "members")
    known = staged(sets.join(met.select("node").distinct(), "node").groupBy("node").agg(
        F.first("n_shingles").alias("size"), F.first("sketch").alias("sketch"), F.min("digest").alias("digest")), "known")

    # first all texts of a bucket with a few of them, which makes most buckets one component
    centres = (met.select("band", F.col("node").alias("centre"), F.row_number().over(Window.partitionBy("band").orderBy("node")).alias("k"))
               .where(F.col("k") <= CENTRES).select("band", "centre"))
    tried = (met.join(centres, "band").where("node != centre")
             .select(F.least("node", "centre").alias("a"), F.greatest("node", "centre").alias("b")).distinct())
    sizes = lambda n: known.select(F.col("node").alias(n), F.col("size").alias(f"size_{n}"))
    tried = (tried.join(sizes("a"), "a").join(sizes("b"), "b")
             .where(F.least("size_a", "size_b") * 100 >= F.greatest("size_a", "size_b") * percent).select("a", "b"))
    links = staged(_exact(_near(tried, known, percent), hashed, known, percent), "links")
    roots = connected_components(links)
    # then those outside the component with the nearest others, and with all where that may have left some out
    for most in (CENTRES, None):
        root = roots.select(F.col("node").alias("linked"), "root")
        main = buckets.join(root, F.col("least") == F.col("linked"), "left").select("band", F.coalesce("root", "least").alias("main"))
        left = (met.where(F.col("n") > CENTRES + 1).join(root, F.col("node") == F.col("linked"), "left")
                .select("band", "node", F.coalesce("root", "node").alias("root")).join(main, "band"))
        near = staged(_near_rest(left, known, percent, most), f"near-{most or 'all'}")
        more = staged(_exact(near.where("a is not null").select("a", "b"), hashed, known, percent), f"more-links-{most or 'all'}")
        if not more.isEmpty():
            links = links.union(more)
            roots = connected_components(links)
        unfinished = near.where("a is null").select("band")
        if unfinished.isEmpty():
            break
        met = met.join(unfinished, "band", "left_semi")

    alone = F.when(F.col("n_shingles") > 0, F.col("node"))
    placed = (sets.select("key", "n_shingles", alone.alias("node")).join(roots.withColumnRenamed("node", "linked"), F.col("node") == F.col("linked"), "left")
              .select("key", "n_shingles", F.coalesce("root", "node").alias("root")))
    least = placed.where("root is not null").groupBy("root").agg(F.min("key").alias("component_id"))
    full = placed.where("root is not null").join(least, "root").select("key", "n_shingles", "component_id")
    empty = placed.where("root is null").select("key", "n_shingles", F.col("key").alias("component_id"))
    return full.union(empty).withColumnRenamed("key", key)


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """The component of similar texts of every document, named by its least document id."""
    return similar_texts(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
