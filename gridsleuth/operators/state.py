"""Fitted state (vocabularies, means, scalers, thresholds) saved as small JSON files.

State is written through Spark so it lands on the cluster's shared file
system; it is always small (a handful of numbers or a bounded vocabulary).
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import SparkSession


def save_state(spark: SparkSession, path: str, state: dict) -> str:
    (spark.createDataFrame([(json.dumps(state, sort_keys=True),)], "state string")
     .coalesce(1).write.mode("errorifexists").text(path))
    return path


def load_state(spark: SparkSession, path: str) -> dict:
    rows = spark.read.text(path).collect()
    if len(rows) != 1:
        raise ValueError(f"fitted state at {path} has {len(rows)} records, expected 1")
    return json.loads(rows[0][0])


def _map_codes(state, change: Callable[[str], str]):
    """``state`` with the folder of every table of category codes changed."""
    if not isinstance(state, dict):
        return state
    return {k: change(v) if k == "codes" and v else _map_codes(v, change) for k, v in state.items()}


def save_fitted(spark: SparkSession, path: str, state: dict) -> str:
    """Save a preparer's state with its tables of category codes, so that ``path`` may be moved or copied as a whole."""
    names = iter(range(1 << 30))

    def copy(codes: str) -> str:
        name = f"codes-{next(names)}"
        spark.read.parquet(codes).write.mode("errorifexists").parquet(f"{path}/{name}")
        return name

    save_state(spark, f"{path}/state", _map_codes(state, copy))
    return path


def load_fitted(spark: SparkSession, path: str) -> dict:
    """The state that ``save_fitted`` wrote to ``path``, wherever that is now."""
    return _map_codes(load_state(spark, f"{path}/state"), lambda name: f"{path}/{name}")
