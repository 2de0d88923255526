"""Columns that are computed from a text column in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def unused_name(docs: DataFrame, name: str) -> str:
    """``name``, with as many ``_`` before it as it takes to be none of the columns of ``docs``."""
    taken = {c.lower() for c in docs.columns}
    while name.lower() in taken:
        name = "_" + name
    return name


def with_text_columns(docs: DataFrame, text: str, added: dict[str, str],
                      compute: Callable[[pa.Array], list[pa.Array]]) -> DataFrame:
    """``docs`` with the ``added`` columns (name: type), which ``compute`` makes from a batch of texts.

    All columns of the input pass through unchanged, whatever they are called, but for those named
    like an added one, which are replaced.  No row moves to another task.
    """
    kept = [f for f in docs.schema if f.name not in added]
    names = [f"c{i}" for i in range(len(kept))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *compute(batch.column(len(kept)))],
                                             [*names, *added])

    types = [f"{n} {f.dataType.simpleString()}" for n, f in zip(names, kept)]
    out = docs.select(*[F.col(f"`{f.name}`").alias(n) for n, f in zip(names, kept)], F.col(f"`{text}`").alias("_text"))
    out = out.mapInArrow(run, ", ".join([*types, *(f"{k} {v}" for k, v in added.items())]))
    return out.select(*[F.col(n).alias(f.name) for n, f in zip(names, kept)], *added)
