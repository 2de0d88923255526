"""Sequence jobs on the readings: length, truncation, matrices, the mean-profile
reconstruction error, and the readings-only threshold screen.

A key's readings are ordered by year, month, day, slot and then line_no.  The
sequence length L is fitted on regular supply points and saved, so a key's
sequence never depends on which other keys are scored with it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import parse as P
from ..operators.labels import NORMAL_CLASS, prepare_labels
from ..operators.metrics import confusion_summary, roc_auc
from ..operators.sequences import DEFAULT_CAP, MeanProfile, first_rows, large_keys, sequence_length, sequences
from ..operators.state import save_state
from ..operators.threshold import calibration, flag_at_least
from ..session import cut_lineage, new_run_dir, stage
from ..sources import tables as T
from .cleaning import KEY_SQL, LABELS_SQL
from .prepare import READING_FEATURES, ReadingsPrep, parse_readings

TIME_ORDER = ("y", "m", "d", "slot", "line_no")


# Parsed columns the prepared features are computed from.
PARSED_STEP_COLUMNS = ("supply_key", "line_no", *TIME_ORDER[:-1], "val_num", "magnitude")


def parsed_steps(raw: DataFrame) -> DataFrame:
    """Kept readings as narrow parsed rows: key, time-order parts, parsed value, magnitude text."""
    usable = raw.where(P.supply_key("supply_id").isNotNull() & ~P.decimal_comma_malformed("val"))
    return parse_readings(usable, value=P.valid_decimal_comma, key=P.valid_supply_key).select(*PARSED_STEP_COLUMNS)


def feature_vector() -> Column:
    """The prepared features of a reading as one array, nulls as 0."""
    return F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in READING_FEATURES])


def step_vectors(prep: ReadingsPrep, parsed: DataFrame, keep=()) -> DataFrame:
    """Add ``x``, the 9 prepared features of each parsed row (row-wise, no shuffle)."""
    feats = prep.features(parsed, keep=(*TIME_ORDER[:-1], *keep))
    return feats.select("supply_key", "line_no", *TIME_ORDER[:-1], feature_vector().alias("x"), *keep)


def reading_steps(spark: SparkSession, data_dir: str, prep: ReadingsPrep | None = None) -> DataFrame:
    """Kept readings with their time-order parts and the 9 prepared features as ``x``."""
    raw = T.read_table(spark, data_dir, T.READINGS)
    prep = prep or ReadingsPrep().fit(raw)
    return step_vectors(prep, parsed_steps(raw))


def _labels(spark, data_dir):
    return prepare_labels(T.read_table(spark, data_dir, T.CLASSES))[0]


def _regular(spark, data_dir):
    return _labels(spark, data_dir).where(F.col("cluster") == NORMAL_CLASS).select("supply_key")


def fitted_length(spark: SparkSession, data_dir: str, cap: int = DEFAULT_CAP) -> DataFrame:
    """``n_keys, n_rows, L`` over regular supply points' kept readings."""
    steps = ReadingsPrep.kept(parse_readings(T.read_table(spark, data_dir, T.READINGS)))
    return sequence_length(steps, _regular(spark, data_dir), cap=cap)


def sequence_length_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit L from regular supply points and save it as state."""
    row = fitted_length(spark, data_dir).first()
    save_state(spark, new_run_dir(spark, "sequence_length") + "/state", row.asDict())
    return spark.createDataFrame([tuple(row)], "n_keys long, n_rows long, L int")


def truncate_sequences_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each supply point's first L readings in time order: ``supply_key, pos, line_no``."""
    L = fitted_length(spark, data_dir).first()["L"]
    steps = ReadingsPrep.kept(parse_readings(T.read_table(spark, data_dir, T.READINGS)))
    return first_rows(steps, L, order=TIME_ORDER).select("supply_key", "pos", "line_no")


def first_readings(spark: SparkSession, data_dir: str, prep: ReadingsPrep | None = None,
                   L: int | None = None) -> tuple[DataFrame, int, ReadingsPrep]:
    """(first-L parsed rows with ``pos``, L, preparation); fits what is not given.

    When the preparation or L must be fitted, the text is parsed once and the narrow
    parsed rows are staged in the shared folder for the fits and the truncation.  Rows
    are truncated while still narrow and the feature vector is built afterwards, so the
    two shuffles of the truncation move less data and features are computed only for
    kept rows."""
    parsed = parsed_steps(T.read_table(spark, data_dir, T.READINGS))
    stored = prep is None or L is None
    if stored:
        parsed = stage(parsed, "parsed_readings")
    prep = prep or ReadingsPrep().fit_kept(parsed)
    if L is None:
        L = sequence_length(parsed, _regular(spark, data_dir)).first()["L"]
    return first_rows(parsed, L, order=TIME_ORDER, large=large_keys(parsed, L) if stored else None), L, prep


def fitted_sequence_table(spark: SparkSession, data_dir: str, prep: ReadingsPrep | None = None,
                          L: int | None = None) -> tuple[DataFrame, int, ReadingsPrep]:
    """(first-L step rows with ``pos`` and ``x``, L, preparation); fits what is not given."""
    top, L, prep = first_readings(spark, data_dir, prep, L)
    return step_vectors(prep, top, keep=("pos",)), L, prep


def build_sequence_table(spark: SparkSession, data_dir: str, prep: ReadingsPrep | None = None,
                         L: int | None = None) -> tuple[DataFrame, int]:
    """(first-L step rows with ``pos`` and ``x``, L)."""
    steps, L, _ = fitted_sequence_table(spark, data_dir, prep, L)
    return steps, L


def build_sequences_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One L x 9 matrix per supply point, zero-padded; written as a table and read back."""
    steps, L = build_sequence_table(spark, data_dir)
    out = new_run_dir(spark, "build_sequences") + "/sequences"
    sequences(steps, L, len(READING_FEATURES)).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def profile_errors(spark: SparkSession, data_dir: str) -> tuple[DataFrame, MeanProfile]:
    """Per-key error against the mean regular sequence, and the fitted profile."""
    top, L, prep = first_readings(spark, data_dir)
    # The first-L rows feed both the profile fit and the errors: materialise them once, before they grow to vectors.
    top = stage(top.drop("line_no"), "first_readings")
    steps = prep.features(top, keep=("pos",)).select("supply_key", "pos", feature_vector().alias("x"))
    model = MeanProfile.fit(steps, _regular(spark, data_dir), L, len(READING_FEATURES))
    return model.errors(steps), model


def reconstruction_error_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean absolute difference between each sequence and the mean regular sequence."""
    errors, _ = profile_errors(spark, data_dir)
    return errors.select("supply_key", "n_steps", "rec_error")


def detect_single_source_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag keys whose readings error reaches mean + 1 std of the regular keys' errors."""
    errors, _ = profile_errors(spark, data_dir)
    regular = _regular(spark, data_dir)
    t = (errors.join(regular, "supply_key", "left_semi")
         .agg((F.avg("rec_error") + F.stddev_pop("rec_error")).alias("t")).first()["t"])
    return flag_at_least(errors.select("supply_key", "rec_error"), "rec_error", t)


# ---------------------------------------------------------------- readings-only screen
def screen_errors(spark: SparkSession, data_dir: str, cap: int = DEFAULT_CAP) -> DataFrame:
    """``supply_key, error``: distance of each key's value sequence to the mean regular one.

    Only the standardised value is used; L is the average readings per key over
    all keys (capped)."""
    # The fits and the truncation all read the parsed rows: parse the text once.
    parsed = stage(parsed_steps(T.read_table(spark, data_dir, T.READINGS)), "parsed_readings")
    prep = ReadingsPrep().fit_kept(parsed)
    L = sequence_length(parsed, parsed.select("supply_key").distinct(), cap=cap).first()["L"]
    values = prep.features(parsed, keep=TIME_ORDER[:-1]).select("supply_key", *TIME_ORDER, F.coalesce("val", F.lit(0.0)).alias("value"))
    top = stage(first_rows(values, L, order=TIME_ORDER, large=large_keys(parsed, L)).select("supply_key", "pos", "value"), "first_values") \
        .select("supply_key", "pos", F.array("value").alias("x"))
    model = MeanProfile.fit(top, _regular(spark, data_dir), L, 1)
    return model.errors(top).select("supply_key", F.col("rec_error").alias("error"))


def readings_threshold_screen(spark: SparkSession, data_dir: str, alpha: float = 0.5) -> DataFrame:
    """Flag keys whose value sequence is far from the typical regular sequence
    (error non-zero and >= mean + alpha * std of regular keys' non-zero errors)."""
    errors = cut_lineage(screen_errors(spark, data_dir))
    cal = calibration(errors, _regular(spark, data_dir), alpha).first()
    save_state(spark, new_run_dir(spark, "readings_threshold_screen") + "/threshold", cal.asDict())
    return flag_at_least(errors, "error", cal["threshold"], nonzero=True)


def threshold_evaluation(spark: SparkSession, data_dir: str, alpha: float = 0.5) -> DataFrame:
    """Binary metrics and ROC area of the readings screen against the inspection classes."""
    screen = readings_threshold_screen(spark, data_dir, alpha)
    labelled = screen.join(_labels(spark, data_dir), "supply_key").withColumn(
        "truth", (F.col("cluster") != NORMAL_CLASS).cast("int"))
    summary = confusion_summary(labelled, "truth", "flag")
    auc = roc_auc(labelled, "error", "truth").select("auc")
    return _attach_scalar(summary, auc)


def _attach_scalar(left: DataFrame, one_row: DataFrame) -> DataFrame:
    """Append the columns of a one-row frame to every row of ``left`` (as literals)."""
    r = one_row.first()
    return left.select("*", *[F.lit(r[c]).cast(t).alias(c) for c, t in one_row.dtypes])


# ---------------------------------------------------------------- reference SQL
_PARSED_READINGS_SQL = f"""
SELECT line_no, {KEY_SQL.format(c='supply_id')} AS supply_key,
  TRY_CAST(substr(meas_ym, 1, 4) AS INTEGER) AS y, TRY_CAST(substr(meas_ym, 5, 2) AS INTEGER) AS m,
  TRY_CAST(meas_dd AS INTEGER) AS d, TRY_CAST(id AS INTEGER) AS slot,
  CASE WHEN regexp_full_match(replace(val, ',', '.'), '-?[0-9]+(\\.[0-9]+)?')
       THEN CAST(replace(val, ',', '.') AS DOUBLE) END AS v,
  (val IS NULL OR val = '') AS missing, magnitude
FROM meter_readings
"""


def _cyc(x, p, n):
    return f"sin(2*pi()*({x})/{p}) AS {n}_sin, cos(2*pi()*({x})/{p}) AS {n}_cos"


def _std(x, m, s):
    return f"CASE WHEN {x} IS NULL OR {s} IS NULL THEN NULL WHEN {s} = 0 THEN 0.0 ELSE ({x} - {m}) / {s} END"


PREPARED_READINGS_SQL = f"""
WITH k AS (SELECT * FROM ({_PARSED_READINGS_SQL}) WHERE supply_key IS NOT NULL AND (missing OR v IS NOT NULL)),
f AS (SELECT *, coalesce(v, (SELECT avg(v) FROM k)) AS vf FROM k),
s AS (SELECT avg(vf) AS mv, stddev_pop(vf) AS sv, avg(y) AS my, stddev_pop(y) AS sy FROM f),
mag AS (SELECT magnitude, CAST(row_number() OVER (ORDER BY min(line_no)) - 1 AS INTEGER) AS code
        FROM k WHERE magnitude IS NOT NULL GROUP BY magnitude)
SELECT f.supply_key, f.line_no, {_std('f.y', 'my', 'sy')} AS year,
  {_cyc('f.m - 1', 12, 'month')}, {_cyc('f.d - 1', 31, 'day')}, {_cyc('f.slot - 1', 96, 'time')},
  {_std('f.vf', 'mv', 'sv')} AS val, mag.code AS magnitude
FROM f CROSS JOIN s LEFT JOIN mag ON f.magnitude = mag.magnitude
"""

_STEPS_SQL = f"""
WITH pr AS ({PREPARED_READINGS_SQL}),
p AS (SELECT line_no, y, m, d, slot FROM ({_PARSED_READINGS_SQL}))
SELECT pr.*, p.y, p.m, p.d, p.slot,
  row_number() OVER (PARTITION BY pr.supply_key
    ORDER BY p.y ASC NULLS LAST, p.m ASC NULLS LAST, p.d ASC NULLS LAST, p.slot ASC NULLS LAST, pr.line_no) AS pos
FROM pr JOIN p USING (line_no)
"""

SEQUENCE_LENGTH_SQL = f"""
WITH r AS (SELECT supply_key, count(*) AS n FROM ({_STEPS_SQL})
           WHERE supply_key IN (SELECT supply_key FROM ({LABELS_SQL}) WHERE cluster = 2) GROUP BY supply_key)
SELECT count(*) AS n_keys, CAST(coalesce(sum(n), 0) AS BIGINT) AS n_rows,
  CAST(CASE WHEN count(*) = 0 THEN 0 ELSE least(floor(sum(n) / count(*)), {DEFAULT_CAP}) END AS INTEGER) AS L
FROM r
"""

TRUNCATE_SEQUENCES_SQL = f"""
SELECT supply_key, CAST(pos AS INTEGER) AS pos, line_no FROM ({_STEPS_SQL})
WHERE pos <= (SELECT L FROM ({SEQUENCE_LENGTH_SQL}))
"""

_X_SQL = ("[coalesce(year, 0.0), coalesce(month_sin, 0.0), coalesce(month_cos, 0.0), coalesce(day_sin, 0.0), "
          "coalesce(day_cos, 0.0), coalesce(time_sin, 0.0), coalesce(time_cos, 0.0), coalesce(val, 0.0), "
          "coalesce(CAST(magnitude AS DOUBLE), 0.0)]")

BUILD_SEQUENCES_SQL = f"""
WITH lim AS (SELECT L FROM ({SEQUENCE_LENGTH_SQL})),
s AS (SELECT supply_key, pos, {_X_SQL} AS x FROM ({_STEPS_SQL}) WHERE pos <= (SELECT L FROM lim))
SELECT supply_key, CAST(count(*) AS INTEGER) AS n_steps,
  list_resize(list(x ORDER BY pos), (SELECT L FROM lim), [0.0,0.0,0.0,0.0,0.0,0.0,0.0,0.0,0.0]) AS sequence
FROM s GROUP BY supply_key
"""

RECONSTRUCTION_ERROR_SQL = f"""
WITH lim AS (SELECT L FROM ({SEQUENCE_LENGTH_SQL})),
s AS (SELECT supply_key, pos, {_X_SQL} AS x FROM ({_STEPS_SQL}) WHERE pos <= (SELECT L FROM lim)),
reg AS (SELECT DISTINCT supply_key FROM s
        WHERE supply_key IN (SELECT supply_key FROM ({LABELS_SQL}) WHERE cluster = 2)),
cells AS (SELECT s.supply_key, s.pos, i, s.x[i] AS v FROM s, range(1, 10) t(i)),
grid AS (SELECT k.supply_key, p.pos, i FROM (SELECT DISTINCT supply_key FROM s) k,
         range(1, (SELECT L FROM lim) + 1) p(pos), range(1, 10) t(i)),
full_cells AS (SELECT g.supply_key, g.pos, g.i, coalesce(c.v, 0.0) AS v FROM grid g
               LEFT JOIN cells c USING (supply_key, pos, i)),
prof AS (SELECT pos, i, sum(v) / (SELECT count(*) FROM reg) AS m FROM full_cells
         WHERE supply_key IN (SELECT supply_key FROM reg) GROUP BY pos, i)
SELECT fc.supply_key, CAST((SELECT count(*) FROM s WHERE s.supply_key = fc.supply_key) AS INTEGER) AS n_steps,
  avg(abs(fc.v - prof.m)) AS rec_error
FROM full_cells fc JOIN prof USING (pos, i) GROUP BY fc.supply_key
"""

READINGS_THRESHOLD_SCREEN_SQL = f"""
WITH st AS ({_STEPS_SQL}),
lim AS (SELECT CAST(least(floor(count(*) / count(DISTINCT supply_key)), {DEFAULT_CAP}) AS INTEGER) AS L FROM st),
s AS (SELECT supply_key, pos, coalesce(val, 0.0) AS v FROM st WHERE pos <= (SELECT L FROM lim)),
keys AS (SELECT DISTINCT supply_key FROM st),
reg AS (SELECT supply_key FROM keys WHERE supply_key IN (SELECT supply_key FROM ({LABELS_SQL}) WHERE cluster = 2)),
grid AS (SELECT k.supply_key, p.pos FROM keys k, range(1, (SELECT L FROM lim) + 1) p(pos)),
cells AS (SELECT g.supply_key, g.pos, coalesce(s.v, 0.0) AS v FROM grid g LEFT JOIN s USING (supply_key, pos)),
prof AS (SELECT pos, sum(v) / (SELECT count(*) FROM reg) AS m FROM cells
         WHERE supply_key IN (SELECT supply_key FROM reg) GROUP BY pos),
err AS (SELECT supply_key, avg(abs(v - m)) AS error FROM cells JOIN prof USING (pos) GROUP BY supply_key),
t AS (SELECT avg(error) + 0.5 * stddev_pop(error) AS threshold FROM err
      WHERE error <> 0 AND supply_key IN (SELECT supply_key FROM reg))
SELECT supply_key, error, threshold, CAST(coalesce(error <> 0 AND error >= threshold, false) AS INTEGER) AS flag
FROM err, t
"""


DETECT_SINGLE_SOURCE_SQL = f"""
WITH e AS ({RECONSTRUCTION_ERROR_SQL}),
t AS (SELECT avg(rec_error) + stddev_pop(rec_error) AS threshold FROM e
      WHERE supply_key IN (SELECT supply_key FROM ({LABELS_SQL}) WHERE cluster = 2))
SELECT supply_key, rec_error, threshold, CAST(coalesce(rec_error >= threshold, false) AS INTEGER) AS flag FROM e, t
"""

THRESHOLD_EVALUATION_SQL = f"""
WITH s AS (SELECT error, flag, CAST(cluster <> 2 AS INTEGER) AS truth
           FROM ({READINGS_THRESHOLD_SCREEN_SQL}) JOIN ({LABELS_SQL}) USING (supply_key)),
c AS (SELECT count(*) FILTER (truth = 1 AND flag = 1) AS tp, count(*) FILTER (truth = 0 AND flag = 1) AS fp,
             count(*) FILTER (truth = 1 AND flag = 0) AS fn, count(*) FILTER (truth = 0 AND flag = 0) AS tn FROM s),
a AS (SELECT avg(CASE WHEN p.error > n.error THEN 1.0 WHEN p.error = n.error THEN 0.5 ELSE 0.0 END) AS auc
      FROM s p, s n WHERE p.truth = 1 AND n.truth = 0)
SELECT tp, fp, fn, tn, coalesce((tp + tn) / nullif(tp + fp + fn + tn, 0), 0) AS accuracy,
  coalesce(tp / nullif(tp + fp, 0), 0) AS precision, coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
  coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1, auc
FROM c, a
"""


def screen_errors_by_class(spark: SparkSession, data_dir: str, alpha: float = 0.5) -> DataFrame:
    """The readings screen summarised per inspection class: keys, error mean, std, min, max and
    flagged keys -- how well the screen separates suspects from regular points."""
    from ..operators.labels import class_name
    screen = readings_threshold_screen(spark, data_dir, alpha)
    j = screen.join(_labels(spark, data_dir), "supply_key")
    return j.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("n_keys"), F.avg("error").alias("mean_error"),
        F.stddev_pop("error").alias("std_error"), F.min("error").alias("min_error"),
        F.max("error").alias("max_error"), F.sum("flag").alias("n_flagged"),
    ).select("cluster", class_name(F.col("cluster")).alias("name"), "n_keys", "mean_error", "std_error",
             "min_error", "max_error", "n_flagged")


SCREEN_ERRORS_BY_CLASS_SQL = f"""
SELECT l.cluster, ['Anomalia', 'Frode', 'Regolare'][l.cluster + 1] AS name, count(*) AS n_keys,
  avg(s.error) AS mean_error, stddev_pop(s.error) AS std_error, min(s.error) AS min_error,
  max(s.error) AS max_error, sum(s.flag) AS n_flagged
FROM ({READINGS_THRESHOLD_SCREEN_SQL}) s JOIN ({LABELS_SQL}) l USING (supply_key) GROUP BY l.cluster
"""
