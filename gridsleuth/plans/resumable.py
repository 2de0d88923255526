"""Readings preparation that survives a stop between stages.

Stage 1 fits the preparation state and saves it; stage 2 writes the prepared
table into a fresh attempt folder and then writes a commit marker naming it.
A rerun skips every stage whose marker exists: saved state is loaded, never
refitted, and an uncommitted attempt left by a stopped run is ignored (not
deleted), so readers only ever see one complete output.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession

from ..operators.state import load_state, save_state
from ..session import cut_lineage
from ..sources import tables as T
from .prepare import ReadingsPrep, parse_readings


def _mark_done(spark: SparkSession, out_dir: str, stage: str, path: str) -> None:
    """Commit a stage: name the folder with its result in a marker of its own."""
    (spark.createDataFrame([(json.dumps({"stage": stage, "path": path}),)], "c string").coalesce(1)
     .write.text(f"{out_dir}/{stage}.done/{uuid.uuid4().hex[:12]}"))


def finished(spark: SparkSession, out_dir: str, stage: str) -> str | None:
    """The result folder of a finished stage; markers that a stop left incomplete don't count."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{out_dir}/{stage}.done/*/_SUCCESS")
    done = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    if not done:
        return None
    marker = min(str(d.getPath().getParent()) for d in done)
    return json.loads(spark.read.text(marker).first()[0])["path"]


def fit_stage(spark: SparkSession, data_dir: str, out_dir: str) -> tuple[ReadingsPrep, str]:
    """Load the saved state if stage 1 finished, else fit and save it. Returns (state, 'reused'|'fitted')."""
    saved = finished(spark, out_dir, "state")
    if saved:
        return ReadingsPrep.from_state(load_state(spark, saved)), "reused"
    prep = ReadingsPrep().fit(T.read_table(spark, data_dir, T.READINGS))
    saved = f"{out_dir}/attempts/state-{uuid.uuid4().hex[:12]}"
    save_state(spark, saved, prep.to_state())
    _mark_done(spark, out_dir, "state", saved)
    return prep, "fitted"


def write_stage(spark: SparkSession, data_dir: str, out_dir: str, prep: ReadingsPrep) -> str:
    attempt = f"{out_dir}/attempts/attempt-{uuid.uuid4().hex[:12]}"
    # Table and quarantine both come from the parsed rows: parse the text once.
    parsed = cut_lineage(parse_readings(T.read_table(spark, data_dir, T.READINGS)))
    prepared, quarantine = prep.transform_parsed(parsed)
    quarantine.write.mode("errorifexists").parquet(f"{attempt}/quarantine")
    prepared.write.mode("errorifexists").parquet(f"{attempt}/table")
    _mark_done(spark, out_dir, "output", f"{attempt}/table")
    return f"{attempt}/table"


def prepare_readings_resumable(spark: SparkSession, data_dir: str, out_dir: str) -> tuple[DataFrame, dict]:
    """Run or resume readings preparation under ``out_dir``; returns (table, what each stage did)."""
    report = {}
    done = finished(spark, out_dir, "output")
    if done:
        return spark.read.parquet(done), {"state": "skipped", "output": "reused"}
    prep, report["state"] = fit_stage(spark, data_dir, out_dir)
    report["output"] = "written"
    return spark.read.parquet(write_stage(spark, data_dir, out_dir, prep)), report
