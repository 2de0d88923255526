"""Resuming the readings preparation after a stop at each of its steps."""

from __future__ import annotations

import pytest

from gridsleuth.plans import resumable
from gridsleuth.session import new_run_dir


@pytest.mark.parametrize("stop", ["after the state", "within a marker", "within the output"])
def test_restart_gives_the_whole_table(spark, sf_small, monkeypatch, stop):
    out_dir = new_run_dir(spark, "resumable-test")
    mark = resumable._mark_done

    def stopped(spark, out, stage, path):
        if stop == "within a marker":
            spark.range(1).selectExpr("'{' c").write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").text(
                f"{out}/{stage}.done/half-written")
        if stop != "within the output" or stage == "output":
            raise InterruptedError
        mark(spark, out, stage, path)

    monkeypatch.setattr(resumable, "_mark_done", stopped)
    with pytest.raises(InterruptedError):
        resumable.prepare_readings_resumable(spark, sf_small, out_dir)
    monkeypatch.setattr(resumable, "_mark_done", mark)
    table, report = resumable.prepare_readings_resumable(spark, sf_small, out_dir)
    assert report == {"state": "reused" if stop == "within the output" else "fitted", "output": "written"}
    whole, _ = resumable.prepare_readings_resumable(spark, sf_small, new_run_dir(spark, "resumable-test"))
    assert table.count() == whole.count() and table.exceptAll(whole).isEmpty()
    assert resumable.prepare_readings_resumable(spark, sf_small, out_dir)[1]["output"] == "reused"
