"""Cleaning and profiling jobs against their SQL statements, on the delivered tables."""

import pytest

from gridsleuth.plans import cleaning as C
from gridsleuth.plans import profile as PR

from .conftest import spark_vs_sql

CASES = [
    (C.supply_keys, C.SUPPLY_KEYS_SQL, ["line_no"]),
    (C.reading_values, C.READING_VALUES_SQL, ["line_no"]),
    (C.reading_periods, C.READING_PERIODS_SQL, ["line_no"]),
    (C.contract_timestamps, C.CONTRACT_TIMESTAMPS_SQL, ["line_no"]),
    (C.complete_work_orders, C.COMPLETE_WORK_ORDERS_SQL, ["line_no"]),
    (C.work_order_blanks, C.WORK_ORDER_BLANKS_SQL, ["line_no"]),
    (C.suspect_targets, C.SUSPECT_TARGETS_SQL, ["supply_key"]),
    (C.interruption_dates, C.INTERRUPTION_DATES_SQL, ["line_no"]),
    (C.status_word_times, C.STATUS_WORD_TIMES_SQL, ["line_no"]),
    (C.reading_slots, C.READING_SLOTS_SQL, ["line_no"]),
    (C.mean_filled_values, C.MEAN_FILLED_VALUES_SQL, ["line_no"]),
    (C.filled_contract_power, C.FILLED_CONTRACT_POWER_SQL, ["line_no"]),
    (C.filled_work_subtypes, C.FILLED_WORK_SUBTYPES_SQL, ["line_no"]),
    (C.contract_status_codes, C.CONTRACT_STATUS_CODES_SQL, ["line_no"]),
    (C.magnitude_codes, C.MAGNITUDE_CODES_SQL, ["line_no"]),
    (C.status_word_flags, C.STATUS_WORD_FLAGS_SQL, ["line_no", "word"]),
    (C.standardized_durations, C.STANDARDIZED_DURATIONS_SQL, ["line_no"]),
    (PR.table_preview, PR.TABLE_PREVIEW_SQL, ["source", "rank"]),
    (PR.class_distribution, PR.CLASS_DISTRIBUTION_SQL, ["cluster"]),
    (PR.rows_per_entity, PR.ROWS_PER_ENTITY_SQL, ["source", "supply_key"]),
    (PR.quarantine_invalid_ids, PR.QUARANTINE_INVALID_IDS_SQL, ["source", "line_no"]),
    (PR.keep_normal_entities, PR.KEEP_NORMAL_ENTITIES_SQL, ["line_no"]),
    (PR.attach_labels, PR.ATTACH_LABELS_SQL, ["supply_key"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf_small, job, sql, key):
    spark_vs_sql(spark, sf_small, job(spark, sf_small), sql, key)


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql_on_odd_rows(spark, odd_dir, job, sql, key):
    spark_vs_sql(spark, odd_dir, job(spark, odd_dir), sql, key)


def test_source_coverage_matches_sql(spark, sf_small):
    spark_vs_sql(spark, sf_small, PR.source_coverage(spark, sf_small), PR.SOURCE_COVERAGE_SQL, ["source"])
