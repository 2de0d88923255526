"""Benchmark items in training texts, found by the q-gram lemma.

A text region within ``e`` edits of an item of ``n`` bytes shares at least ``n - q + 1 - q * e`` of the
item's runs of ``q`` bytes with it, all on at most ``e + 1`` neighbouring diagonals.  So the shared runs
are counted in overlapping bands of diagonals, only bands that reach the bound are kept, and a banded
alignment of neighbouring ones decides.  Texts and items are compared in lower case with single blanks.

Long items also count when a text has only a part of them, or the whole with more edits: any stretch of
STRETCH bytes within STRETCH_EDITS edits will do.  The same lemma holds for each stretch, so those with
enough shared runs are found by one pass over the runs in order; runs that the item repeats don't count there.

Each task holds the index of one bounded block of benchmark items; no text leaves its task.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridsleuth.llm.columns import unused_name, with_text_columns

Q = 12
#: Edits allowed for each byte of an item.
EDIT_RATE = 0.05
#: Bytes of an item that are enough by themselves, and the edits allowed there: a word of six letters.
STRETCH, STRETCH_EDITS = 100, 6
#: Candidate spans this close are aligned together, up to so many bytes at a time.
REGION_GAP, REGION_BYTES = 4096, 1 << 20
#: Text of the benchmark items that tasks hold at a time; more items are searched in further passes.
BLOCK_BYTES = 16 << 20
_PRESENT_BITS = 22


class ItemIndex(NamedTuple):
    ids: list[int]
    texts: list[bytes]
    edits: np.ndarray
    needed: np.ndarray     # runs that a band must share with the item; under 1 if any shared run will do
    grams: np.ndarray      # sorted hashes of the indexed runs of all items
    item: np.ndarray       # the item of each
    at: np.ndarray         # its position there
    once: np.ndarray       # whether it stands there only once
    present: np.ndarray    # whether any run's hash begins with these bits


def normalized(text: str | None) -> bytes:
    return " ".join((text or "").lower().split()).encode("utf-8", "replace")


def byte_runs(data: bytes) -> np.ndarray:
    """A hash of each run of Q bytes."""
    n = len(data) - Q + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    eight = np.ndarray(shape=(n + 4,), dtype="<u8", buffer=data, strides=(1,))
    return ((eight[:n] ^ (eight[4:] >> np.uint64(32) << np.uint64(7))) * np.uint64(0x9E3779B97F4A7C15)
            + (eight[4:] >> np.uint64(32)) * np.uint64(0xC2B2AE3D27D4EB4F))


def index_items(items: list[tuple[int, str]]) -> ItemIndex:
    """Index the runs that stand once in their item.

    Repeated runs, as in a line of dashes, would meet every position of a like text.  The bound on shared
    runs falls by their number instead.  An item with hardly any other runs has each distinct one indexed.
    """
    kept = [(i, t) for i, t in ((i, normalized(t)) for i, t in items) if len(t) >= Q]
    edits = np.array([min(int(len(t) * EDIT_RATE), (len(t) - Q) // Q) for _, t in kept], dtype=np.int64)
    needed, grams, at, once = np.zeros(len(kept), np.int64), [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, bool)]
    for k, (_, t) in enumerate(kept):
        runs, first, n = np.unique(byte_runs(t), return_index=True, return_counts=True)
        needed[k] = (n == 1).sum() - Q * edits[k]
        indexed = (n == 1) | (needed[k] < 1)
        grams.append(runs[indexed])
        at.append(first[indexed])
        once.append(n[indexed] == 1)
    item = np.repeat(np.arange(len(kept)), [len(g) for g in grams[1:]])
    grams = np.concatenate(grams)
    order = np.argsort(grams, kind="stable")
    present = np.zeros(1 << _PRESENT_BITS, bool)
    present[grams >> np.uint64(64 - _PRESENT_BITS)] = True
    return ItemIndex([i for i, _ in kept], [t for _, t in kept], edits, needed, grams[order], item[order],
                     np.concatenate(at)[order], np.concatenate(once)[order], present)


def best_alignment(item: bytes, region: bytes, most: int) -> tuple[int, int]:
    """(edits, begin) of the stretch of the region that is nearest to the item; ``most + 1`` edits if there are more.

    ``begin`` may be off by the number of edits.
    """
    a, b = np.frombuffer(item, np.uint8), np.frombuffer(region, np.uint8)
    width = max(len(b) - len(a), 0) + 2 * most + 1
    padded = np.concatenate([np.zeros(most, np.int16) - 1, b.astype(np.int16), np.zeros(width + most, np.int16) - 1])
    steps = np.arange(width, dtype=np.int32)
    row = np.zeros(width, np.int32)     # a stretch may begin anywhere in the band
    for i, c in enumerate(a):
        changed = row + (padded[i:i + width] != c)
        np.minimum(changed[:-1], row[1:] + 1, out=changed[:-1])
        changed[-1] = min(changed[-1], most + 2)
        row = np.minimum.accumulate(changed - steps) + steps
        if row.min() > most:
            return most + 1, 0
    return int(row.min()), max(0, int(row.argmin()) - most)


def stretch_edits(item: bytes, first: int, last: int, data: bytes, diagonal: int, width: int) -> np.ndarray:
    """Edits between each stretch of the item that begins at ``first`` to ``last`` and the text, on ``width`` diagonals."""
    a, n = np.frombuffer(item, np.uint8), last - first + 1
    begin, end = first + diagonal, last + diagonal + STRETCH + width
    text = np.frombuffer(data[max(begin, 0):max(end, 0)], np.uint8).astype(np.int16)
    before = min(max(-begin, 0), end - begin)
    text = np.pad(text, (before, end - begin - before - len(text)), constant_values=-1)
    windows = np.lib.stride_tricks.sliding_window_view(text, width)
    steps, row = np.arange(width), np.zeros((n, width), np.int64)
    for i in range(STRETCH):
        dropped = np.pad(row[:, 1:], ((0, 0), (0, 1)), constant_values=STRETCH) + 1
        row = np.minimum(row + (windows[i:i + n] != a[first + i:first + i + n, None]), dropped)
        row = np.minimum.accumulate(row - steps, axis=1) + steps
    return row.min(axis=1)


def banded_runs(item: np.ndarray, diagonal: np.ndarray, at: np.ndarray, step: np.ndarray | int) -> np.ndarray:
    """Rows (item, band, position) of shared runs in order, each once; a band covers two steps of diagonals."""
    band = np.floor_divide(diagonal, step)
    return np.unique(np.stack([np.tile(item, 2), np.concatenate([band, band - 1]), np.tile(at, 2)], axis=1), axis=0)


def find_stretches(data: bytes, index: ItemIndex, item: np.ndarray, diagonal: np.ndarray,
                   at: np.ndarray) -> dict[int, tuple[int, int]]:
    """(byte position, edits) of a stretch of each item that has one in the text, by the runs they share."""
    shared, step = STRETCH - Q + 1 - Q * STRETCH_EDITS, STRETCH_EDITS + 1
    found: dict[int, tuple[int, int]] = {}
    if len(item) < shared:
        return found
    runs = banded_runs(item, diagonal, at, step)
    low, high = runs[:max(len(runs) - shared + 1, 0)], runs[shared - 1:]
    close = (low[:, :2] == high[:, :2]).all(axis=1) & (high[:, 2] - low[:, 2] <= STRETCH - Q)
    low, high = low[close], high[close]
    groups = np.flatnonzero(np.append(True, (low[1:, :2] != low[:-1, :2]).any(axis=1))) if len(low) else []
    for g, end in zip(groups, [*groups[1:], len(low)]):
        k, b = low[g, :2].tolist()
        text = index.texts[k]
        if k in found or len(text) < STRETCH:
            continue
        first = max(0, int(high[g, 2]) + Q - STRETCH)
        last = min(len(text) - STRETCH, int(low[end - 1, 2]))
        whole = next((s for s in range(first, last + 1)
                      if text[s:s + STRETCH] in data[max(0, s + b * step):max(0, s + (b + 2) * step + STRETCH)]), None)
        if whole is not None:
            found[k] = (max(0, whole + b * step), 0)
            continue
        edits = stretch_edits(text, first, last, data, b * step, 2 * step)
        if edits.min() <= STRETCH_EDITS:
            found[k] = (max(0, first + int(edits.argmin()) + b * step), int(edits.min()))
    return found


def regions(begin: np.ndarray, end: np.ndarray) -> list[tuple[int, int]]:
    """Neighbouring spans as one, so that a text full of candidates is aligned about once; ``begin`` ascends."""
    merged: list[tuple[int, int]] = []
    for a, b in zip(begin.tolist(), end.tolist()):
        if merged and a <= merged[-1][1] + REGION_GAP and b - merged[-1][0] <= REGION_BYTES:
            merged[-1] = (merged[-1][0], max(b, merged[-1][1]))
        else:
            merged.append((a, b))
    return merged


def find_items(data: bytes, index: ItemIndex) -> list[tuple[int, int, int]]:
    """(item id, byte position, edits) of each benchmark item that stands in a normalised text, whole or in part."""
    runs = byte_runs(data)
    near = np.flatnonzero(index.present[runs >> np.uint64(64 - _PRESENT_BITS)])
    if not len(near):
        return []
    low, high = (np.searchsorted(index.grams, runs[near], side=s) for s in ("left", "right"))
    n = high - low
    if not n.any():
        return []
    entry = np.repeat(low - np.append(0, np.cumsum(n)[:-1]), n) + np.arange(n.sum())
    item, at, place = index.item[entry], index.at[entry], np.repeat(near, n)
    size = np.array([len(t) for t in index.texts])

    # (item, begin, end) of the spans that may hold an item
    counted = index.needed[item] > 0
    votes = banded_runs(item[counted], (place - at)[counted], at[counted], index.edits[item[counted]] + 1)
    bands, shared = np.unique(votes[:, :2], axis=0, return_counts=True)
    k, band = bands[shared >= index.needed[bands[:, 0]]].T
    step = index.edits[k] + 1
    spans = [np.stack([k, band * step, (band + 2) * step + size[k] + index.edits[k]], axis=1)]
    k, reach = item[~counted], (size + index.edits)[item[~counted]]
    spans.append(np.stack([k, place[~counted] - reach, place[~counted] + reach], axis=1))
    spans = np.concatenate(spans)
    spans = spans[np.lexsort((spans[:, 1], spans[:, 0]))]

    found: dict[int, tuple[int, int]] = {}
    cuts = np.flatnonzero(np.append(True, spans[1:, 0] != spans[:-1, 0])) if len(spans) else []
    for first, last in zip(cuts, [*cuts[1:], len(spans)]):
        k = int(spans[first, 0])
        text, edits = index.texts[k], int(index.edits[k])
        if (whole := data.find(text)) >= 0:
            found[k] = (whole, 0)
            continue
        for begin, end in regions(np.maximum(spans[first:last, 1], 0), spans[first:last, 2]) if edits else ():
            needed, offset = best_alignment(text, data[begin:end], edits)
            if needed <= edits and (k not in found or needed < found[k][1]):
                found[k] = (begin + offset, needed)
    rest = index.once[entry] & ~np.isin(item, list(found)) & (size[item] >= STRETCH)
    found |= find_stretches(data, index, item[rest], (place - at)[rest], at[rest])
    return [(index.ids[k], at, edits) for k, (at, edits) in sorted(found.items())]


def short_items(items: list[tuple[int, str]]) -> dict[bytes, list[int]]:
    """The ids of the items without a run of Q bytes, by their normalised text: "yes" would be found by chance."""
    found: dict[bytes, list[int]] = {}
    for i, text in items:
        if 0 < len(t := normalized(text)) < Q:
            found.setdefault(t, []).append(i)
    return found


def find_lines(text: str | None, data: bytes, short: dict[bytes, list[int]]) -> list[tuple[int, int, int]]:
    """(item id, byte position, 0) of each short item that is a whole line of a text or all of it; ``data``: normalised."""
    found, at = {i: 0 for i in short.get(data, ())}, 0
    for line in (text or "").splitlines():
        if t := normalized(line):
            for i in short.get(t, ()):
                found.setdefault(i, at)
            at += len(t) + 1
    return [(i, at, 0) for i, at in sorted(found.items())]


def mark_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``leaks``: an array of (item_id, position, edits), empty for clean texts.

    ``benchmark``: (item_id, text).  ``position`` is where, in the lower-case text with single blanks,
    the region with the item begins.  A text that has only a stretch of an item gets the position and edits
    of that stretch.  An item found several times in a text is listed once.  Null
    and empty texts and items match nothing.  Items under 12 bytes match, without edits, where they are a
    whole line or text; from 24 bytes on an edit is allowed.  Repeated rows get equal
    answers; an empty benchmark marks nothing.  Other columns pass through.
    """
    items = benchmark.select("item_id", F.col("text").alias("text")).where("text is not null").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES) or 1
    kind = "array<struct<item_id: long, position: long, edits: int>>"
    arrow = pa.list_(pa.struct([("item_id", pa.int64()), ("position", pa.int64()), ("edits", pa.int32())]))
    marked, more = docs.withColumn("leaks", F.expr(f"cast(array() as {kind})")), unused_name(docs, "more_leaks")
    for k in range(blocks):
        block = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == k).collect()
        block = sorted((r["item_id"], r["text"]) for r in block if r["item_id"] is not None)
        index, short = index_items(block), short_items(block)

        def search(column: pa.Array, index: ItemIndex = index, short: dict[bytes, list[int]] = short) -> list[pa.Array]:
            leaks = []
            for t in column.to_pylist():
                data = normalized(t)
                found = find_items(data, index) + (find_lines(t, data, short) if short else [])
                leaks.append([dict(zip(("item_id", "position", "edits"), x)) for x in found])
            return [pa.array(leaks, arrow)]

        if index.ids or short:
            marked = (with_text_columns(marked, text, {more: kind}, search)
                      .withColumn("leaks", F.concat("leaks", more)).drop(more)) if blocks > 1 else \
                with_text_columns(docs, text, {"leaks": kind}, search)
    return marked


def leaked_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in a document: doc_id, item_id, position, edits."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    marked = mark_leaks(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return marked.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")
