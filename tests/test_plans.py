"""Physical plans: no row-at-a-time Python UDF, no window that gathers a whole
table into one partition, and scans that read only the columns they need."""

import pytest

from gridsleuth.operators.sequences import first_rows, large_keys
from gridsleuth.plans import cleaning, profile, sequencing
from gridsleuth.plans.prepare import ReadingsPrep, parse_readings
from gridsleuth.sources import tables as T


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [cleaning.supply_keys, cleaning.filled_contract_power, profile.rows_per_entity,
                                 profile.attach_labels, sequencing.truncate_sequences_job])
def test_no_python_udf_and_no_single_partition(spark, sf_small, job):
    plan = _plan(job(spark, sf_small))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "SinglePartition" not in plan


def test_scan_reads_only_needed_columns(spark, sf_small):
    plan = cleaning.supply_keys(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<line_no:bigint,supply_id:string>" in plan


def test_top_rows_limit_before_shuffle(spark, sf_small):
    raw = T.read_table(spark, sf_small, T.READINGS)
    steps = ReadingsPrep.kept(parse_readings(raw))
    plan = _plan(first_rows(steps, 10, order=sequencing.TIME_ORDER))
    assert plan.count("WindowGroupLimit") >= 2


def test_only_large_keys_are_sorted_before_the_shuffle(spark):
    # Made-up readings: key 7 has 1500 rows, a null key and 20 others have 50 each; times repeat and may be null.
    rows = spark.range(2550).selectExpr("CASE WHEN id < 1500 THEN 7 WHEN id % 21 > 0 THEN 100 + id % 21 END AS supply_key",
                                        "CASE WHEN id % 11 > 0 THEN id * 7 % 13 END AS slot", "id AS line_no").repartition(3)
    large = large_keys(rows, 20)
    assert [r.supply_key for r in large.collect()] == [7]
    every, some = (first_rows(rows, 20, order=("slot", "line_no"), large=known) for known in (None, large))
    assert some.count() == 22 * 20 and sorted(some.select("line_no", "pos").collect()) == sorted(every.select("line_no", "pos").collect())
    # all rows that are not of large keys reach the shuffle by key as they are
    small = _plan(some).split("Union", 1)[1].split("Filter (pos#", 1)[0]
    assert "LeftAnti" in small and "Sort" not in small and "WindowGroupLimit" not in small


@pytest.mark.parametrize("errors", [sequencing.profile_errors, sequencing.screen_errors])
def test_stored_readings_are_cut_with_the_large_keys_known(spark, sf_small, monkeypatch, errors):
    given, seen = sequencing.first_rows, []
    monkeypatch.setattr(sequencing, "first_rows", lambda *a, **k: (seen.append(k.get("large")), given(*a, **k))[1])
    errors(spark, sf_small)
    assert len(seen) == 1 and seen[0] is not None


def test_patterns_only_choose_the_readings(spark, sf_small):
    # chosen rows are read by plain casts, and the text of the value is matched as it is
    casts, chosen = _plan(sequencing.parsed_steps(T.read_table(spark, sf_small, T.READINGS))).split("Filter", 1)
    assert "RLIKE" not in casts and "RLIKE" in chosen and "replace(" not in chosen
