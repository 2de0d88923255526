"""Passages that stand in an earlier document, removed word for word.

A window is a run of WINDOW words.  Its minimiser is the least hash among the runs of ANCHOR words
in it, so equal windows have equal minimisers, and consecutive windows mostly share theirs:

1. Count in how many documents each minimiser occurs.  A window whose minimiser occurs in one
   document only stands nowhere else.
2. For the other minimisers, consecutive windows travel together as one packed string of 64-bit
   window hashes to the minimiser's bucket.  Equal strings meet before that and travel once.
3. In a bucket, sorting brings equal windows together and gives each its smallest document id.
4. The words of windows whose smallest document is another one are left out.

Two windows are equal if window hash and minimiser, 128 bits, agree.  A minimiser of very many
documents is dealt over several buckets by window hash, so no bucket grows with a passage's copies.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridsleuth.llm.words import Words, grams, mix, split_words

WINDOW = 50
ANCHOR = 16
#: Most windows in one packed string; their offsets take a byte each.
PACKED = 200
#: Runs of windows with one minimiser that a bucket takes before it is split.
BUCKET_RUNS = 2000


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` consecutive values."""
    n, done = len(values) - width + 1, 1
    if n <= 0:
        return values[:0]
    while done * 2 <= width:
        values = np.minimum(values[:-done], values[done:])
        done *= 2
    return np.minimum(values[:n], values[width - done:width - done + n])


def windows(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, word position, minimiser) of each window of some texts."""
    n = len(words.hashes) - WINDOW + 1
    if n <= 0:
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),)
    row = words.rows()
    at = np.flatnonzero(row[:n] == row[WINDOW - 1:])
    least = sliding_min(grams(words.hashes, ANCHOR), WINDOW - ANCHOR + 1)
    return row[at], at, least[at]


def _runs(*keys: np.ndarray) -> np.ndarray:
    """Where a new run of equal keys begins."""
    new = np.ones(len(keys[0]), bool)
    if len(new):
        new[1:] = np.logical_or.reduce([k[1:] != k[:-1] for k in keys])
    return np.flatnonzero(new)


def minimisers(docs: DataFrame) -> DataFrame:
    """(minimiser, id, row) for each run of windows that share one; ``docs`` has id, row and text."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in split_words(batch.column(2)):
                row, _, least = windows(words)
                first = _runs(row, least)
                place = pa.array(words.first + row[first])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(least[first].view(np.int64)), batch.column(0).take(place), batch.column(1).take(place)],
                    ["minimiser", "id", "row"])

    return docs.mapInArrow(find, "minimiser long, id long, row long")


def packed_windows(docs: DataFrame) -> DataFrame:
    """(bucket, packed, id, row, first, offsets) for the windows of ``docs`` (id, row, text, shared).

    ``shared``: the minimisers to look at, with the number of buckets of each.  ``packed`` holds window
    hashes; the windows begin at ``first`` + offsets, or one after another where offsets is empty.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(3)
            for words in split_words(batch.column(2)):
                here = lists.slice(words.first, len(words.bounds) - 1).flatten()
                known, place = np.unique(here.field(0).to_numpy().view(np.uint64), return_index=True)
                parts = here.field(1).to_numpy()[place].astype(np.uint64)
                row, at, least = windows(words)
                if not len(known) or not len(at):
                    continue
                found = np.minimum(np.searchsorted(known, least), len(known) - 1)
                some = np.flatnonzero(known[found] == least)
                row, at, least, parts = row[some], at[some], least[some], parts[found[some]]
                hashes = grams(words.hashes, WINDOW)[at]
                starts = _runs(row, least, at - np.arange(len(at)))
                length = np.diff(np.append(starts, len(at)))
                run = np.repeat(np.arange(len(starts)), length)
                offset = np.arange(len(at)) - starts[run]
                part = hashes % np.maximum(parts, np.uint64(1))
                order = np.lexsort((offset, part, offset // PACKED, run)) if part.any() else np.arange(len(at))
                run, offset, part, hashes = run[order], offset[order], part[order], hashes[order]
                cut = _runs(run, offset // PACKED, part)
                least, parts, block = least[order][cut], parts[order][cut], offset[cut] // PACKED * PACKED
                bucket = np.where(parts > 1, mix(least + part[cut] + np.uint64(1)), least)
                ends = np.append(cut, len(at))
                inside = (offset - np.repeat(block, np.diff(ends))).astype(np.uint8)
                split = np.repeat(parts > 1, np.diff(ends))
                kept = np.append(0, np.cumsum(split))[ends]
                place = pa.array(words.first + row[order][cut])
                first = at[starts[run[cut]]] - words.bounds[row[order][cut]] + block
                yield pa.RecordBatch.from_arrays(
                    [pa.array(bucket.view(np.int64)), _binary(hashes, ends * 8), batch.column(0).take(place),
                     batch.column(1).take(place), pa.array(first.astype(np.int64)), _binary(inside[split], kept)],
                    ["bucket", "packed", "id", "row", "first", "offsets"])

    return docs.mapInArrow(pack, "bucket long, packed binary, id long, row long, first long, offsets binary")


def _binary(data: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Byte strings that lie one after another in ``data``."""
    return pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer(ends.astype(np.int32)),
                                                              pa.py_buffer(np.ascontiguousarray(data))])


def smallest_documents(variants: DataFrame) -> DataFrame:
    """(bucket, variant, smallest): for each packed string, the smallest document id of each window.

    ``variants`` has bucket, variant, packed, low and high (the least and greatest id with that string).
    Strings without a window from a smaller document than ``high`` are left out.
    """
    def settle(rows: pa.Table) -> pa.RecordBatch:
        bucket, packed = rows["bucket"].to_numpy(), rows["packed"].combine_chunks()
        size = pc.binary_length(packed).to_numpy() // 8
        ends = np.append(0, np.cumsum(size))
        hashes = np.frombuffer(b"".join(packed.to_pylist()), np.uint64)
        of = np.repeat(np.arange(len(size)), size)
        order = np.lexsort((hashes, bucket[of]))
        first = _runs(hashes[order], bucket[of][order])
        least = np.minimum.reduceat(rows["low"].to_numpy()[of][order], first)
        smallest = np.empty(len(hashes), np.int64)
        smallest[order] = np.repeat(least, np.diff(np.append(first, len(order))))
        told = np.minimum.reduceat(smallest, ends[:-1]) < rows["high"].to_numpy()
        kept = pa.array(told)
        return pa.RecordBatch.from_arrays(
            [pa.array(bucket).filter(kept), rows["variant"].combine_chunks().filter(kept),
             _binary(smallest, ends * 8).filter(kept)], ["bucket", "variant", "smallest"])

    def by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None     # rows of the last bucket, which may go on in the next batch
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            held = rows if held is None else pa.concat_tables([held, rows])
            bucket = held["bucket"].to_numpy()
            whole = int(np.searchsorted(bucket, bucket[-1])) if len(bucket) else 0
            if whole:
                yield settle(held.slice(0, whole))
                held = held.slice(whole)
        if held is not None and len(held):
            yield settle(held)

    return (variants.repartition("bucket").sortWithinPartitions("bucket")
            .mapInArrow(by_bucket, "bucket long, variant long, smallest binary"))


def remove_repeats(docs: DataFrame, text: str = "text", key: str = "doc_id",
                   bucket_runs: int = BUCKET_RUNS) -> DataFrame:
    """(key, n_words, n_removed, kept) for each row of ``docs``.

    ``kept`` are the words, joined by single blanks, that no window covers which also starts in a
    document with a smaller key; windows are judged on the input.  Texts under 50 words lose
    nothing; null and empty texts have no words.  Rows with a null key lose nothing and take
    nothing from others.  Rows that repeat a key take nothing from each other.
    """
    rows = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"),
                       F.xxhash64(key, text).alias("row"))
    keyed = rows.where("id is not null and text is not null")
    runs = minimisers(keyed.select("id", "row", "text"))
    shared = (runs.groupBy("minimiser").agg(F.min("id").alias("low"), F.max("id").alias("high"), F.count("*").alias("n"))
              .where("low < high").select("minimiser", F.ceil(F.col("n") / bucket_runs).alias("buckets")))
    wanted = (runs.select("minimiser", "row").join(shared, "minimiser")
              .groupBy("row").agg(F.collect_set(F.struct("minimiser", "buckets")).alias("shared")))
    packed = packed_windows(keyed.join(wanted, "row").select("id", "row", "text", "shared"))
    packed = packed.withColumn("variant", F.xxhash64("packed"))

    variants = packed.groupBy("bucket", "variant", "packed").agg(F.min("id").alias("low"), F.max("id").alias("high"))
    found = (packed.select("bucket", "variant", "id", "row", "first", "offsets")
             .join(smallest_documents(variants), ["bucket", "variant"])
             .groupBy("row").agg(F.collect_set(F.struct("first", "offsets", "smallest")).alias("found")))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, len(batch), 1000):
                part = batch.slice(i, 1000)
                out = []
                for id_, content, repeats in zip(*(c.to_pylist() for c in part.columns[:3])):
                    words = (content or "").encode().split()
                    n = len(words)
                    if repeats:
                        mask = ~covered(n, id_, repeats)
                        words = list(compress(words, mask))
                    out.append((n, n - len(words), b" ".join(words)))
                n, removed, kept = zip(*out)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(n, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary())],
                    ["id", "n_words", "n_removed", "kept"])

    return (rows.join(found, "row", "left").select("id", "text", "found")
            .mapInArrow(keep, "id long, n_words long, n_removed long, kept binary")
            .select(F.col("id").alias(key), "n_words", "n_removed", F.col("kept").cast("string").alias("kept")))


def covered(n: int, id_: int, repeats: list[dict]) -> np.ndarray:
    """Which of n words stand in a window that a smaller document than ``id_`` has as well."""
    change = np.zeros(n + 1, np.int64)
    for r in repeats:
        smallest = np.frombuffer(r["smallest"], np.int64)
        offsets = np.frombuffer(r["offsets"], np.uint8).astype(np.int64) if r["offsets"] else np.arange(len(smallest))
        at = r["first"] + offsets[smallest < id_]
        change[at] += 1
        np.add.at(change, at + WINDOW, -1)
    return np.cumsum(change[:-1]) > 0


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document earlier documents have already, and a digest of the rest."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
