"""Clean and encode the six raw tables into numeric feature tables.

Each source has a preparer with ``fit`` (aggregates on the executors: means,
scalers, vocabularies), ``transform`` (a projection, joined with the codes of category texts) and a
JSON state, so new deliveries are scored with the statistics of the training run.
``transform`` returns ``(prepared, quarantine)``; quarantined rows carry a
reason and never reach the features.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import parse as P
from ..functions.cyclic import date_features, datetime_features, slot_features
from ..operators.encoders import FirstSeenCodes, MultiHot, SortedCodes
from ..operators.fill import fill_forward_backward
from ..operators.labels import prepare_labels
from ..operators.scaling import Standardizer, fit_mode
from ..operators.state import load_state, save_state
from ..session import cut_lineage, new_run_dir
from ..sources import tables as T

# Passed through on request so sequences can follow event time.
EVENT_TIME = "event_time"

READING_FEATURES = ["year", "month_sin", "month_cos", "day_sin", "day_cos", "time_sin",
                    "time_cos", "val", "magnitude"]


def _quarantine(df: DataFrame, reason) -> DataFrame:
    return df.select("line_no", "supply_id", reason.alias("reason"))


def _ts_names(prefix: str) -> list[str]:
    return [f"{prefix}_{p}_{s}" for p in ("day", "month", "dayofweek") for s in ("sin", "cos")] + \
        [f"{prefix}_year"] + \
        [f"{prefix}_{p}_{s}" for p in ("hour", "minute", "second", "minutes_day") for s in ("sin", "cos")]


def _date_names(prefix: str) -> list[str]:
    return [f"{prefix}_{p}_{s}" for p in ("day", "month", "dayofweek") for s in ("sin", "cos")] + \
        [f"{prefix}_year"]


def _pooled(groups: DataFrame, n: str, mean: str, var: str) -> tuple[float | None, float | None, int]:
    """Mean, population variance and size of the union of groups (exact parallel combination)."""
    some = groups.where(F.col(n) > 0)
    total = some.agg(F.sum(n).alias("n"), F.sum(F.col(n) * F.col(mean)).alias("sum")).first()
    if not total["n"]:
        return None, None, 0
    mu = total["sum"] / total["n"]
    squares = some.agg(F.sum(F.col(n) * (F.col(var) + (F.col(mean) - mu) ** 2))).first()[0]
    return mu, squares / total["n"], total["n"]


# ---------------------------------------------------------------- readings
def parse_readings(raw: DataFrame, value=P.decimal_comma, key=P.supply_key) -> DataFrame:
    """Typed readings: key parsed by ``key``, period parts, value parsed by ``value`` and flags; no row dropped."""
    return raw.select(
        "line_no", "supply_id",
        key("supply_id").alias("supply_key"),
        P.period_year("meas_ym").alias("y"), P.period_month("meas_ym").alias("m"),
        P.to_int("meas_dd").alias("d"), P.to_int("id").alias("slot"),
        value("val").alias("val_num"),
        P.is_missing("val").alias("val_missing"),
        P.decimal_comma_malformed("val").alias("val_malformed"),
        "magnitude",
    )


@dataclass
class ReadingsPrep:
    val_mean: float | None = None
    scaler: Standardizer = field(default_factory=Standardizer)
    magnitude: FirstSeenCodes = field(default_factory=lambda: FirstSeenCodes("magnitude"))

    @staticmethod
    def kept(parsed: DataFrame) -> DataFrame:
        return parsed.where(F.col("supply_key").isNotNull() & ~F.col("val_malformed"))

    def fit(self, raw: DataFrame) -> "ReadingsPrep":
        """Fit on raw readings (see ``fit_kept``)."""
        return self.fit_kept(self.kept(parse_readings(raw)))

    def fit_kept(self, kept: DataFrame) -> "ReadingsPrep":
        """One pass over kept parsed rows (``line_no, y, val_num, magnitude``) gives statistics per
        magnitude text, from which all else is combined.  The mean fill leaves
        the mean unchanged and scales the population variance by (parsed rows / all rows)."""
        groups = cut_lineage(kept.groupBy("magnitude").agg(
            F.min("line_no").alias("first"), F.count(F.lit(1)).alias("n"),
            F.count("val_num").alias("nv"), F.avg("val_num").alias("mv"), F.var_pop("val_num").alias("vv"),
            F.count("y").alias("ny"), F.avg("y").alias("my"), F.var_pop("y").alias("vy"),
        ))
        mu, var, n_val = _pooled(groups, "nv", "mv", "vv")
        my, vy, _ = _pooled(groups, "ny", "my", "vy")
        n = groups.agg(F.sum("n")).first()[0]
        self.val_mean = mu
        std_val = None if var is None else (var * n_val / n) ** 0.5
        self.scaler = Standardizer({"val": mu, "year": my},
                                   {"val": std_val, "year": None if vy is None else vy ** 0.5})
        self.magnitude = FirstSeenCodes.fit(groups, "magnitude", order="first")
        return self

    def features(self, parsed: DataFrame, keep=()) -> DataFrame:
        """Prepared feature columns; ``keep`` names parsed columns passed through."""
        filled = F.coalesce(F.col("val_num"), F.lit(self.val_mean).cast("double"))
        return self.magnitude.encode(parsed, "_magnitude").select(*keep,
            *[c for c in ("supply_key", "line_no") if c in parsed.columns],
            self.scaler.scaled("year", F.col("y").cast("double")).alias("year"),
            *slot_features(F.col("m"), F.col("d"), F.col("slot")),
            self.scaler.scaled("val", filled).alias("val"),
            F.col("_magnitude").alias("magnitude"),
        )

    def transform(self, raw: DataFrame) -> tuple[DataFrame, DataFrame]:
        return self.transform_parsed(parse_readings(raw))

    def transform_parsed(self, parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
        """(prepared rows, quarantine) from the output of ``parse_readings``."""
        out = self.features(self.kept(parsed))
        bad = parsed.where(F.col("supply_key").isNull() | F.col("val_malformed"))
        q = _quarantine(bad, F.when(F.col("supply_key").isNull(), F.lit("invalid supply_id"))
                        .otherwise(F.lit("malformed val")))
        return out, q

    def to_state(self) -> dict:
        return {"val_mean": self.val_mean, "scaler": self.scaler.to_state(),
                "magnitude": self.magnitude.to_state()}

    @classmethod
    def from_state(cls, s: dict) -> "ReadingsPrep":
        return cls(s["val_mean"], Standardizer.from_state(s["scaler"]),
                   FirstSeenCodes.from_state(s["magnitude"]))


# ---------------------------------------------------------------- contracts
@dataclass
class ContractsPrep:
    status: SortedCodes = field(default_factory=lambda: SortedCodes("supply_status"))
    scaler: Standardizer = field(default_factory=Standardizer)

    @staticmethod
    def parsed(raw: DataFrame) -> DataFrame:
        return raw.select("*", P.supply_key("supply_id").alias("supply_key"),
                          P.parse_timestamp("begin_date_ref").alias("begin_ts"),
                          P.parse_timestamp("end_date_ref").alias("end_ts"))

    @staticmethod
    def _ok() -> F.Column:
        return F.col("supply_key").isNotNull() & F.col("begin_ts").isNotNull() & F.col("end_ts").isNotNull()

    def _base(self, raw: DataFrame) -> DataFrame:
        kept = self.parsed(raw).where(self._ok()).withColumn(
            "_power_text", P.blank_to_null("available_power"))
        filled = fill_forward_backward(kept, "supply_key", "line_no", "_power_text", "_power_filled")
        return filled.select(
            "supply_key", "line_no", "supply_status", F.col("begin_ts").alias(EVENT_TIME),
            P.decimal_comma("_power_filled").alias("available_power"),
            *datetime_features(F.col("begin_ts"), "begin_date_ref_", year_as_double=True),
            *datetime_features(F.col("end_ts"), "end_date_ref_", year_as_double=True),
        )

    SCALED = ["available_power", "begin_date_ref_year", "end_date_ref_year"]

    def fit(self, raw: DataFrame) -> "ContractsPrep":
        kept = self.parsed(raw).where(self._ok())
        self.status = SortedCodes.fit(kept, "supply_status")
        self.scaler = Standardizer.fit(self._base(raw), self.SCALED)
        return self

    def transform(self, raw: DataFrame, with_time: bool = False) -> tuple[DataFrame, DataFrame]:
        base = self._base(raw)
        cols = ["supply_key", "line_no", "supply_status", "available_power"] + \
            _ts_names("begin_date_ref") + _ts_names("end_date_ref") + ([EVENT_TIME] if with_time else [])
        out = (self.status.encode(base)
               .transform(lambda d: self.scaler.transform(d, self.SCALED)).select(*cols))
        p = self.parsed(raw)
        q = _quarantine(p.where(~self._ok()),
                        F.when(F.col("supply_key").isNull(), F.lit("invalid supply_id"))
                        .otherwise(F.lit("invalid date")))
        return out, q

    def to_state(self) -> dict:
        return {"status": self.status.to_state(), "scaler": self.scaler.to_state()}

    @classmethod
    def from_state(cls, s: dict) -> "ContractsPrep":
        return cls(SortedCodes.from_state(s["status"]), Standardizer.from_state(s["scaler"]))


# ---------------------------------------------------------------- works
@dataclass
class WorksPrep:
    subtype_mode: str | None = None
    kind: SortedCodes = field(default_factory=lambda: SortedCodes("woa_activity_type"))
    subtype: SortedCodes = field(default_factory=lambda: SortedCodes("woa_activity_subtype"))
    scaler: Standardizer = field(default_factory=Standardizer)

    @staticmethod
    def parsed(raw: DataFrame) -> DataFrame:
        return raw.select(
            "line_no", "supply_id", P.supply_key("supply_id").alias("supply_key"),
            P.blank_to_null("woe_dt_execution").alias("when_text"),
            P.blank_to_null("woa_activity_type").alias("woa_activity_type"),
            P.blank_to_null("woa_activity_subtype").alias("woa_activity_subtype"),
            P.parse_timestamp(P.blank_to_null("woe_dt_execution")).alias("ts"))

    @staticmethod
    def complete() -> F.Column:
        return F.col("when_text").isNotNull() & F.col("woa_activity_type").isNotNull()

    def kept(self, raw: DataFrame) -> DataFrame:
        return self.parsed(raw).where(F.col("supply_key").isNotNull() & self.complete()
                                      & F.col("ts").isNotNull())

    def fit(self, raw: DataFrame) -> "WorksPrep":
        kept = self.kept(raw)
        self.subtype_mode = fit_mode(kept, "woa_activity_subtype")
        filled = kept.withColumn("woa_activity_subtype",
                                 F.coalesce("woa_activity_subtype", F.lit(self.subtype_mode)))
        self.kind = SortedCodes.fit(filled, "woa_activity_type")
        self.subtype = SortedCodes.fit(filled, "woa_activity_subtype")
        self.scaler = Standardizer.fit(filled.select(F.year("ts").cast("double").alias("y")), ["y"])
        return self

    def transform(self, raw: DataFrame, with_time: bool = False) -> tuple[DataFrame, DataFrame]:
        kept = self.kept(raw).withColumn(
            "woa_activity_subtype", F.coalesce("woa_activity_subtype", F.lit(self.subtype_mode)))
        out = self.subtype.encode(self.kind.encode(kept)).select(
            "supply_key", "line_no", *([F.col("ts").alias(EVENT_TIME)] if with_time else []),
            "woa_activity_type", "woa_activity_subtype",
            *datetime_features(F.col("ts"), "woe_dt_execution_", year_as_double=True),
        ).withColumn("woe_dt_execution_year", self.scaler.scaled("y", F.col("woe_dt_execution_year")))
        p = self.parsed(raw)
        bad = p.where(F.col("supply_key").isNull() | (self.complete() & F.col("ts").isNull()))
        q = _quarantine(bad, F.when(F.col("supply_key").isNull(), F.lit("invalid supply_id"))
                        .otherwise(F.lit("invalid date")))
        return out, q

    def to_state(self) -> dict:
        return {"subtype_mode": self.subtype_mode, "kind": self.kind.to_state(),
                "subtype": self.subtype.to_state(), "scaler": self.scaler.to_state()}

    @classmethod
    def from_state(cls, s: dict) -> "WorksPrep":
        return cls(s["subtype_mode"], SortedCodes.from_state(s["kind"]),
                   SortedCodes.from_state(s["subtype"]), Standardizer.from_state(s["scaler"]))


# ---------------------------------------------------------------- outages
@dataclass
class OutagesPrep:
    kind: SortedCodes = field(default_factory=lambda: SortedCodes("tipologia_interruzione"))
    scaler: Standardizer = field(default_factory=Standardizer)

    SCALED = ["durata_netta", "start_date_year", "end_date_year"]

    @staticmethod
    def parsed(raw: DataFrame) -> DataFrame:
        return raw.select("*", P.supply_key("supply_id").alias("supply_key"),
                          P.parse_date_prefix("start_date").alias("start_d"),
                          P.parse_date_prefix("end_date").alias("end_d"))

    @staticmethod
    def _ok() -> F.Column:
        return F.col("supply_key").isNotNull() & F.col("start_d").isNotNull() & F.col("end_d").isNotNull()

    def _base(self, raw: DataFrame) -> DataFrame:
        return self.parsed(raw).where(self._ok()).select(
            "supply_key", "line_no", "tipologia_interruzione", F.col("start_d").cast("timestamp_ntz").alias(EVENT_TIME),
            P.plain_number("durata_netta").alias("durata_netta"),
            *date_features(F.col("start_d"), "start_date_", year_as_double=True),
            *date_features(F.col("end_d"), "end_date_", year_as_double=True))

    def fit(self, raw: DataFrame) -> "OutagesPrep":
        self.kind = SortedCodes.fit(self.parsed(raw).where(self._ok()), "tipologia_interruzione")
        self.scaler = Standardizer.fit(self._base(raw), self.SCALED)
        return self

    def transform(self, raw: DataFrame, with_time: bool = False) -> tuple[DataFrame, DataFrame]:
        cols = ["supply_key", "line_no", "tipologia_interruzione", "durata_netta"] + \
            _date_names("start_date") + _date_names("end_date") + ([EVENT_TIME] if with_time else [])
        out = (self.kind.encode(self._base(raw))
               .transform(lambda d: self.scaler.transform(d, self.SCALED)).select(*cols))
        p = self.parsed(raw)
        q = _quarantine(p.where(~self._ok()),
                        F.when(F.col("supply_key").isNull(), F.lit("invalid supply_id"))
                        .otherwise(F.lit("invalid date")))
        return out, q

    def to_state(self) -> dict:
        return {"kind": self.kind.to_state(), "scaler": self.scaler.to_state()}

    @classmethod
    def from_state(cls, s: dict) -> "OutagesPrep":
        return cls(SortedCodes.from_state(s["kind"]), Standardizer.from_state(s["scaler"]))


# ---------------------------------------------------------------- status words
@dataclass
class AlarmsPrep:
    words: MultiHot = field(default_factory=lambda: MultiHot("lista_parole"))
    scaler: Standardizer = field(default_factory=Standardizer)

    @staticmethod
    def parsed(raw: DataFrame) -> DataFrame:
        return raw.select("*", P.supply_key("supply_id").alias("supply_key"),
                          P.parse_timestamp("meas_ts").alias("ts"))

    @staticmethod
    def _ok() -> F.Column:
        return F.col("supply_key").isNotNull() & F.col("ts").isNotNull()

    def fit(self, raw: DataFrame) -> "AlarmsPrep":
        kept = self.parsed(raw).where(self._ok())
        self.words = MultiHot.fit(kept, "lista_parole")
        self.scaler = Standardizer.fit(kept.select(F.year("ts").cast("double").alias("meas_ts_year")),
                                       ["meas_ts_year"])
        return self

    def transform(self, raw: DataFrame, with_time: bool = False) -> tuple[DataFrame, DataFrame]:
        kept = self.parsed(raw).where(self._ok())
        out = kept.select(
            "supply_key", "line_no", *([F.col("ts").alias(EVENT_TIME)] if with_time else []),
            *datetime_features(F.col("ts"), "meas_ts_", year_as_double=True),
            self.words.flags().alias("word_flags"),
        ).withColumn("meas_ts_year", self.scaler.scaled("meas_ts_year"))
        p = self.parsed(raw)
        q = _quarantine(p.where(~self._ok()),
                        F.when(F.col("supply_key").isNull(), F.lit("invalid supply_id"))
                        .otherwise(F.lit("invalid timestamp")))
        return out, q

    def to_state(self) -> dict:
        return {"words": self.words.to_state(), "scaler": self.scaler.to_state()}

    @classmethod
    def from_state(cls, s: dict) -> "AlarmsPrep":
        return cls(MultiHot.from_state(s["words"]), Standardizer.from_state(s["scaler"]))


PREPARERS = {T.READINGS: ReadingsPrep, T.CONTRACTS: ContractsPrep, T.WORKS: WorksPrep,
             T.OUTAGES: OutagesPrep, T.ALARMS: AlarmsPrep}


# ---------------------------------------------------------------- jobs
def write_prepared(spark: SparkSession, out_dir: str, prepared: DataFrame, quarantine: DataFrame,
                   state: dict | None) -> DataFrame:
    """Write state, quarantine and table under ``out_dir``; return the written table."""
    if state is not None:
        save_state(spark, f"{out_dir}/state", state)
    quarantine.write.mode("errorifexists").parquet(f"{out_dir}/quarantine")
    prepared.write.mode("errorifexists").parquet(f"{out_dir}/table")
    return spark.read.parquet(f"{out_dir}/table")


def prepare_source(spark: SparkSession, data_dir: str, table: str, out_dir: str | None = None,
                   state_path: str | None = None) -> DataFrame:
    """Fit (or load) one source's preparer, then write its prepared table and quarantine."""
    raw = T.read_table(spark, data_dir, table)
    cls = PREPARERS[table]
    out_dir = out_dir or new_run_dir(spark, f"prepare/{table}")
    if table == T.READINGS:
        # The largest table: parse its text once and stage the parsed rows, which the fit,
        # the prepared table and the quarantine all read.
        parsed = cut_lineage(parse_readings(raw))
        prep = cls.from_state(load_state(spark, state_path)) if state_path else cls().fit_kept(cls.kept(parsed))
        prepared, quarantine = prep.transform_parsed(parsed)
    else:
        prep = cls.from_state(load_state(spark, state_path)) if state_path else cls().fit(raw)
        prepared, quarantine = prep.transform(raw)
    return write_prepared(spark, out_dir, prepared, quarantine, None if state_path else prep.to_state())


def prepare_readings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings as standardised numeric features per reading row (written, then read back)."""
    return prepare_source(spark, data_dir, T.READINGS)


def prepare_contracts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contract history rows: status code, filled and scaled power, both timestamps encoded."""
    return prepare_source(spark, data_dir, T.CONTRACTS)


def prepare_works_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Work orders: complete rows only, subtype filled by mode, codes, execution time encoded."""
    return prepare_source(spark, data_dir, T.WORKS)


def prepare_outages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interruptions: kind code, scaled duration, start and end dates encoded."""
    return prepare_source(spark, data_dir, T.OUTAGES)


def prepare_alarms_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status words: timestamp encoded, one 0/1 flag per word of the fitted vocabulary."""
    return prepare_source(spark, data_dir, T.ALARMS)


def prepare_labels_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One class per supply point; invalid and conflicting labels written to quarantine."""
    labels, quarantine = prepare_labels(T.read_table(spark, data_dir, T.CLASSES))
    out_dir = out_dir or new_run_dir(spark, "prepare/meter_classes")
    return write_prepared(spark, out_dir, labels, quarantine, None)


def prepare_all_sources_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Prepare all six tables under one folder; one summary row per table."""
    out_dir = out_dir or new_run_dir(spark, "prepare_all")
    rows = []
    for table in T.SOURCES:
        prepare_source(spark, data_dir, table, out_dir=f"{out_dir}/{table}")
        rows.append(table)
    prepare_labels_job(spark, data_dir, out_dir=f"{out_dir}/{T.CLASSES}")
    rows.append(T.CLASSES)
    parts = []
    for table in rows:
        t = spark.read.parquet(f"{out_dir}/{table}/table")
        q = spark.read.parquet(f"{out_dir}/{table}/quarantine")
        parts.append(t.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(table).alias("source"), "n_rows",
            F.lit(len(t.columns)).alias("n_columns"), F.lit(f"{out_dir}/{table}").alias("path"))
            .join(q.agg(F.count(F.lit(1)).alias("n_quarantined")).withColumn("source", F.lit(table)),
                  "source"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
