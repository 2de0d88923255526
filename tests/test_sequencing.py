"""Sequence jobs and the prepared readings against their SQL statements."""

import pytest
from pyspark.sql import functions as F

from gridsleuth.plans import prepare as PP
from gridsleuth.plans import sequencing as S

from .conftest import spark_vs_sql

CASES = [
    (PP.prepare_readings_job, S.PREPARED_READINGS_SQL, ["line_no"]),
    (S.sequence_length_job, S.SEQUENCE_LENGTH_SQL, ["L"]),
    (S.truncate_sequences_job, S.TRUNCATE_SEQUENCES_SQL, ["supply_key", "pos"]),
    (S.build_sequences_job, S.BUILD_SEQUENCES_SQL, ["supply_key"]),
    (S.reconstruction_error_job, S.RECONSTRUCTION_ERROR_SQL, ["supply_key"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf_small, job, sql, key):
    spark_vs_sql(spark, sf_small, job(spark, sf_small), sql, key, rtol=1e-7, atol=1e-9)


def test_readings_screen_matches_sql(spark, sf_small):
    spark_vs_sql(spark, sf_small, S.readings_threshold_screen(spark, sf_small),
                 S.READINGS_THRESHOLD_SCREEN_SQL, ["supply_key"], rtol=1e-7, atol=1e-9)


@pytest.mark.parametrize("job,sql,key", [(S.detect_single_source_job, S.DETECT_SINGLE_SOURCE_SQL, ["supply_key"]),
                                         (S.threshold_evaluation, S.THRESHOLD_EVALUATION_SQL, ["tp"])],
                         ids=["detect_single_source", "threshold_evaluation"])
def test_flags_and_their_evaluation_match_sql(spark, sf_small, job, sql, key):
    spark_vs_sql(spark, sf_small, job(spark, sf_small), sql, key, rtol=1e-7, atol=1e-9)


# The reconstruction statement builds a dense key x L x 9 grid: checked on the small tables only.
ODD_CASES = [c for c in CASES if c[0] is not S.reconstruction_error_job]


@pytest.mark.parametrize("job,sql,key", ODD_CASES, ids=[c[0].__name__ for c in ODD_CASES])
def test_job_matches_sql_on_odd_rows(spark, odd_dir, job, sql, key):
    spark_vs_sql(spark, odd_dir, job(spark, odd_dir), sql, key, rtol=1e-7, atol=1e-9)


def test_screen_errors_by_class_matches_sql(spark, sf_small):
    spark_vs_sql(spark, sf_small, S.screen_errors_by_class(spark, sf_small), S.SCREEN_ERRORS_BY_CLASS_SQL,
                 ["cluster"], rtol=1e-7, atol=1e-9)


def test_staged_fit_gives_the_same_steps_as_given_state(spark, odd_dir):
    # Fitting preparation and L inside the job (parsed rows staged once) or passing them in
    # must give the same first-L step rows, odd rows (nulls, repeats, bad keys) included.
    fitted, L, prep = S.fitted_sequence_table(spark, odd_dir)
    given, L2, _ = S.fitted_sequence_table(spark, odd_dir, prep=prep, L=L)
    assert L == L2 == S.fitted_length(spark, odd_dir).first()["L"]
    rows = lambda df: sorted((r.supply_key, r.pos, r.line_no, tuple(r.x)) for r in df.collect())
    assert rows(fitted) == rows(given)
    assert fitted.groupBy("supply_key").agg(F.max("pos").alias("p")).where(F.col("p") > L).count() == 0


@pytest.mark.parametrize("errors", [S.profile_errors, S.screen_errors])
def test_readings_are_moved_and_stored_before_they_grow_to_vectors(spark, sf_small, monkeypatch, errors):
    seen = []

    def noting(name):
        given = getattr(S, name)
        monkeypatch.setattr(S, name, lambda df, *a, **k: (seen.append(dict(df.dtypes)), given(df, *a, **k))[1])

    noting("stage")
    noting("first_rows")
    errors(spark, sf_small)
    assert len(seen) == 3 and not any(t.startswith("array") for columns in seen for t in columns.values())
