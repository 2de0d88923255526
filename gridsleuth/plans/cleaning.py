"""Row-level cleaning jobs: keys, numbers, periods, timestamps, blanks.

Each job is one projection over a raw table (no shuffle) and returns one row
per input row, keyed by ``line_no``.  The ``*_SQL`` constants state the same
result in plain SQL over views named like the raw tables; tests compare them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import parse as P
from ..functions.cyclic import date_features, datetime_features, slot_features
from ..operators.encoders import FirstSeenCodes, MultiHot, SortedCodes, split_words
from ..operators.fill import fill_forward_backward
from ..operators.labels import binarize, prepare_labels
from ..operators.scaling import Standardizer, fit_mode
from ..operators.state import save_state
from ..session import new_run_dir
from ..sources import tables as T

# A key is the integer written after the first six characters of supply_id.
KEY_SQL = ("CASE WHEN regexp_full_match(substr({c}, 7), '[0-9]+') "
           "THEN TRY_CAST(substr({c}, 7) AS BIGINT) END")


def supply_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Supply key of every readings row, null where the text carries no valid key."""
    r = T.read_table(spark, data_dir, T.READINGS, ["line_no", "supply_id"])
    return r.select("line_no", P.supply_key("supply_id").alias("supply_key"))


SUPPLY_KEYS_SQL = f"SELECT line_no, {KEY_SQL.format(c='supply_id')} AS supply_key FROM meter_readings"


def reading_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reading values with a decimal comma parsed; malformed text flagged, not guessed."""
    r = T.read_table(spark, data_dir, T.READINGS, ["line_no", "val"])
    return r.select("line_no", P.decimal_comma("val").alias("val"),
                    P.decimal_comma_malformed("val").alias("malformed"))


READING_VALUES_SQL = """
SELECT line_no,
  CASE WHEN regexp_full_match(replace(val, ',', '.'), '-?[0-9]+(\\.[0-9]+)?')
       THEN CAST(replace(val, ',', '.') AS DOUBLE) END AS val,
  CASE WHEN val IS NULL OR val = '' THEN false
       ELSE NOT regexp_full_match(replace(val, ',', '.'), '-?[0-9]+(\\.[0-9]+)?') END AS malformed
FROM meter_readings
"""


def reading_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year, month, day and quarter-hour slot of every reading, as integers."""
    r = T.read_table(spark, data_dir, T.READINGS, ["line_no", "meas_ym", "meas_dd", "id"])
    return r.select("line_no", P.period_year("meas_ym").alias("year"),
                    P.period_month("meas_ym").alias("month"),
                    P.to_int("meas_dd").alias("day"), P.to_int("id").alias("slot"))


READING_PERIODS_SQL = """
SELECT line_no, TRY_CAST(substr(meas_ym, 1, 4) AS INTEGER) AS year,
  TRY_CAST(substr(meas_ym, 5, 2) AS INTEGER) AS month,
  TRY_CAST(meas_dd AS INTEGER) AS day, TRY_CAST(id AS INTEGER) AS slot
FROM meter_readings
"""


def contract_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contract begin and end as TIMESTAMP_NTZ; impossible or malformed text gives null."""
    c = T.read_table(spark, data_dir, T.CONTRACTS, ["line_no", "begin_date_ref", "end_date_ref"])
    return c.select("line_no", P.parse_timestamp("begin_date_ref").alias("begin_ts"),
                    P.parse_timestamp("end_date_ref").alias("end_ts"))


_TS_RE = "'([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})'"


def ts_sql(c: str) -> str:
    """SQL for a day-first timestamp, null when malformed or impossible."""
    parts = [f"CAST(regexp_extract({c}, {_TS_RE}, {i}) AS INTEGER)" for i in range(1, 7)]
    d, m, y, hh, mi, ss = parts
    return (f"CASE WHEN regexp_full_match({c}, {_TS_RE}) AND {hh} < 24 AND {mi} < 60 AND {ss} < 60 "
            f"AND {m} BETWEEN 1 AND 12 AND {d} BETWEEN 1 AND "
            f"day(last_day(make_date({y}, {m}, 1))) "
            f"THEN make_timestamp({y}, {m}, {d}, {hh}, {mi}, {ss}) END")


CONTRACT_TIMESTAMPS_SQL = f"""
SELECT line_no, {ts_sql('begin_date_ref')} AS begin_ts, {ts_sql('end_date_ref')} AS end_ts
FROM supply_contracts
"""


def complete_work_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Work orders with both an execution timestamp and an activity type (non-empty)."""
    w = T.read_table(spark, data_dir, T.WORKS)
    return w.where(~P.is_missing("woe_dt_execution") & ~P.is_missing("woa_activity_type"))


COMPLETE_WORK_ORDERS_SQL = """
SELECT line_no, supply_id, woe_dt_execution, woa_activity_type, woa_activity_subtype
FROM work_orders
WHERE woe_dt_execution IS NOT NULL AND woe_dt_execution <> ''
  AND woa_activity_type IS NOT NULL AND woa_activity_type <> ''
"""


def work_order_blanks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Work orders with empty text as null (no trimming) and the count of missing fields."""
    w = T.read_table(spark, data_dir, T.WORKS)
    cols = ["woe_dt_execution", "woa_activity_type", "woa_activity_subtype"]
    n_missing = sum(P.is_missing(c).cast("int") for c in cols)
    return w.select("line_no", *[P.blank_to_null(c).alias(c) for c in cols],
                    n_missing.cast("int").alias("n_missing"))


WORK_ORDER_BLANKS_SQL = """
SELECT line_no, nullif(woe_dt_execution, '') AS woe_dt_execution,
  nullif(woa_activity_type, '') AS woa_activity_type,
  nullif(woa_activity_subtype, '') AS woa_activity_subtype,
  CAST((coalesce(woe_dt_execution, '') = '')::INT + (coalesce(woa_activity_type, '') = '')::INT
       + (coalesce(woa_activity_subtype, '') = '')::INT AS INTEGER) AS n_missing
FROM work_orders
"""

# Labels in SQL: one class per key, conflicting keys dropped.
LABELS_SQL = f"""
SELECT supply_key, min(code) AS cluster FROM (
  SELECT {KEY_SQL.format(c='supply_id')} AS supply_key,
    CASE cluster WHEN 'Anomalia' THEN 0 WHEN 'Frode' THEN 1 WHEN 'Regolare' THEN 2 END AS code
  FROM meter_classes)
WHERE supply_key IS NOT NULL AND code IS NOT NULL
GROUP BY supply_key HAVING min(code) = max(code)
"""


def suspect_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """0/1 target per labelled supply point: 1 for anomaly or fraud, 0 for regular."""
    labels, _ = prepare_labels(T.read_table(spark, data_dir, T.CLASSES))
    return labels.select("supply_key", binarize(F.col("cluster")).alias("suspect"))


SUSPECT_TARGETS_SQL = f"""
SELECT supply_key, CAST(cluster <> 2 AS INTEGER) AS suspect FROM ({LABELS_SQL})
"""


def interruption_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interruption start dates as day, month and weekday on the circle, plus the year."""
    o = T.read_table(spark, data_dir, T.OUTAGES, ["line_no", "start_date"])
    d = o.select("line_no", P.parse_date_prefix("start_date").alias("d")).where(F.col("d").isNotNull())
    return d.select("line_no", *date_features(F.col("d"), ""))


def status_word_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status-word timestamps as fifteen cyclic and calendar features."""
    s = T.read_table(spark, data_dir, T.ALARMS, ["line_no", "meas_ts"])
    t = s.select("line_no", P.parse_timestamp("meas_ts").alias("ts")).where(F.col("ts").isNotNull())
    return t.select("line_no", *datetime_features(F.col("ts"), ""))


def reading_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month, day and quarter-hour slot of each reading on the circle."""
    r = reading_periods(spark, data_dir)
    return r.select("line_no", *slot_features(F.col("month"), F.col("day"), F.col("slot")))


def _cyc_sql(x: str, p: float, name: str) -> str:
    return f"sin(2*pi()*({x})/{p}) AS {name}_sin, cos(2*pi()*({x})/{p}) AS {name}_cos"


def _date7_sql(d: str) -> str:
    return ", ".join([_cyc_sql(f"day({d}) - 1", 31, "day"), _cyc_sql(f"month({d}) - 1", 12, "month"),
                      _cyc_sql(f"isodow({d}) - 1", 7, "dayofweek"), f"CAST(year({d}) AS INTEGER) AS year"])


_DATE_RE = "'([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})'"


def date_prefix_sql(c: str) -> str:
    """SQL for the day-first date before the first space, null when impossible."""
    h = f"split_part({c}, ' ', 1)"
    d, m, y = [f"CAST(regexp_extract({h}, {_DATE_RE}, {i}) AS INTEGER)" for i in (1, 2, 3)]
    return (f"CASE WHEN regexp_full_match({h}, {_DATE_RE}) AND {m} BETWEEN 1 AND 12 AND {d} "
            f"BETWEEN 1 AND day(last_day(make_date({y}, {m}, 1))) THEN make_date({y}, {m}, {d}) END")


INTERRUPTION_DATES_SQL = f"""
SELECT line_no, {_date7_sql('d')} FROM (
  SELECT line_no, {date_prefix_sql('start_date')} AS d FROM interruptions) WHERE d IS NOT NULL
"""

STATUS_WORD_TIMES_SQL = f"""
SELECT line_no, {_date7_sql('ts')},
  {_cyc_sql('hour(ts)', 24, 'hour')}, {_cyc_sql('minute(ts)', 60, 'minute')},
  {_cyc_sql('second(ts)', 60, 'second')},
  {_cyc_sql('60*hour(ts) + minute(ts) + second(ts)/60.0', 1440, 'minutes_day')}
FROM (SELECT line_no, {ts_sql('meas_ts')} AS ts FROM status_words) WHERE ts IS NOT NULL
"""

READING_SLOTS_SQL = f"""
SELECT line_no, {_cyc_sql('month - 1', 12, 'month')}, {_cyc_sql('day - 1', 31, 'day')},
  {_cyc_sql('slot - 1', 96, 'time')}
FROM ({READING_PERIODS_SQL})
"""


def mean_filled_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reading values with missing ones set to the mean of all parsed values (malformed rows left out)."""
    r = T.read_table(spark, data_dir, T.READINGS, ["line_no", "val"]).where(
        ~P.decimal_comma_malformed("val")).select("line_no", P.decimal_comma("val").alias("v"))
    mean = r.agg(F.avg("v")).first()[0]
    return r.select("line_no", F.coalesce("v", F.lit(mean).cast("double")).alias("val_filled"))


MEAN_FILLED_VALUES_SQL = f"""
WITH v AS (SELECT line_no, val, malformed FROM ({READING_VALUES_SQL}) WHERE NOT malformed)
SELECT line_no, coalesce(val, (SELECT avg(val) FROM v)) AS val_filled FROM v
"""


def filled_contract_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing contract power from the key's previous value in file order, else its next one."""
    c = T.read_table(spark, data_dir, T.CONTRACTS, ["line_no", "supply_id", "available_power"])
    c = c.select("line_no", P.supply_key("supply_id").alias("supply_key"),
                 P.blank_to_null("available_power").alias("p")).where(F.col("supply_key").isNotNull())
    f = fill_forward_backward(c, "supply_key", "line_no", "p", "p_filled")
    return f.select("line_no", "supply_key", P.decimal_comma("p_filled").alias("power_filled"))


FILLED_CONTRACT_POWER_SQL = f"""
WITH c AS (
  SELECT line_no, {KEY_SQL.format(c='supply_id')} AS supply_key, nullif(available_power, '') AS p
  FROM supply_contracts),
f AS (
  SELECT line_no, supply_key, coalesce(p,
    last_value(p IGNORE NULLS) OVER (PARTITION BY supply_key ORDER BY line_no
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
    first_value(p IGNORE NULLS) OVER (PARTITION BY supply_key ORDER BY line_no
      ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS pf
  FROM c WHERE supply_key IS NOT NULL)
SELECT line_no, supply_key,
  CASE WHEN regexp_full_match(replace(pf, ',', '.'), '-?[0-9]+(\\.[0-9]+)?')
       THEN CAST(replace(pf, ',', '.') AS DOUBLE) END AS power_filled
FROM f
"""


def filled_work_subtypes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing work subtype set to the most frequent subtype of complete work orders."""
    w = complete_work_orders(spark, data_dir).select(
        "line_no", P.blank_to_null("woa_activity_subtype").alias("s"))
    mode = fit_mode(w, "s")
    return w.select("line_no", F.coalesce("s", F.lit(mode)).alias("subtype"))


FILLED_WORK_SUBTYPES_SQL = f"""
WITH w AS (SELECT line_no, nullif(woa_activity_subtype, '') AS s FROM ({COMPLETE_WORK_ORDERS_SQL})),
m AS (SELECT s FROM w WHERE s IS NOT NULL GROUP BY s ORDER BY count(*) DESC, s LIMIT 1)
SELECT line_no, coalesce(w.s, (SELECT s FROM m)) AS subtype FROM w
"""


def _fit_and_save(spark, job: str, state: dict) -> None:
    save_state(spark, new_run_dir(spark, job) + "/state", state)


def contract_status_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contract status as its rank among the distinct status texts in code-point order."""
    c = T.read_table(spark, data_dir, T.CONTRACTS, ["line_no", "supply_status"])
    enc = SortedCodes.fit(c, "supply_status")
    _fit_and_save(spark, "encode_sorted", enc.to_state())
    return enc.encode(c, "code").select("line_no", "code")


CONTRACT_STATUS_CODES_SQL = """
WITH v AS (SELECT DISTINCT supply_status AS s FROM supply_contracts WHERE supply_status IS NOT NULL),
r AS (SELECT s, CAST(row_number() OVER (ORDER BY s COLLATE "C" ASC) - 1 AS INTEGER) AS code FROM v)
SELECT c.line_no, coalesce(r.code, -1) AS code
FROM supply_contracts c LEFT JOIN r ON c.supply_status = r.s
"""


def magnitude_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reading magnitude coded by order of first appearance in the file."""
    r = T.read_table(spark, data_dir, T.READINGS, ["line_no", "magnitude"])
    enc = FirstSeenCodes.fit(r, "magnitude", order="line_no")
    _fit_and_save(spark, "encode_first_seen", enc.to_state())
    return enc.encode(r, "code").select("line_no", "code")


MAGNITUDE_CODES_SQL = """
WITH f AS (SELECT magnitude, min(line_no) AS first FROM meter_readings
           WHERE magnitude IS NOT NULL GROUP BY magnitude),
r AS (SELECT magnitude, CAST(row_number() OVER (ORDER BY first) - 1 AS INTEGER) AS code FROM f)
SELECT m.line_no, r.code FROM meter_readings m LEFT JOIN r ON m.magnitude = r.magnitude
"""


def status_word_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (status-words row, vocabulary word) with a 0/1 flag."""
    s = T.read_table(spark, data_dir, T.ALARMS, ["line_no", "lista_parole"])
    enc = MultiHot.fit(s, "lista_parole")
    _fit_and_save(spark, "multi_hot", enc.to_state())
    vocab = F.array(*[F.lit(w) for w in enc.vocabulary])
    return s.select("line_no", F.arrays_zip(vocab.alias("word"), enc.flags().alias("flag")).alias("z")) \
        .select("line_no", F.explode("z").alias("z")).select("line_no", "z.word", "z.flag")


STATUS_WORD_FLAGS_SQL = """
WITH v AS (SELECT DISTINCT unnest(string_split(lista_parole, ',')) AS word FROM status_words)
SELECT s.line_no, v.word,
  CAST(coalesce(list_contains(string_split(s.lista_parole, ','), v.word), false) AS INTEGER) AS flag
FROM status_words s, v
"""


def standardized_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interruption durations standardised with the population mean and std."""
    o = T.read_table(spark, data_dir, T.OUTAGES, ["line_no", "durata_netta"]).select(
        "line_no", P.plain_number("durata_netta").alias("x"))
    sc = Standardizer.fit(o, ["x"])
    _fit_and_save(spark, "standardize", sc.to_state())
    return o.select("line_no", sc.scaled("x").alias("z"))


STANDARDIZED_DURATIONS_SQL = """
WITH o AS (SELECT line_no, CASE WHEN regexp_full_match(durata_netta, '-?[0-9]+(\\.[0-9]+)?')
                  THEN CAST(durata_netta AS DOUBLE) END AS x FROM interruptions),
s AS (SELECT avg(x) AS m, stddev_pop(x) AS sd FROM o)
SELECT line_no, CASE WHEN x IS NULL THEN NULL WHEN sd = 0 THEN 0.0 ELSE (x - m) / sd END AS z
FROM o, s
"""
