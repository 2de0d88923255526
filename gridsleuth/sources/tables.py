"""The six raw tables of a delivery, read from Parquet.

Every field but ``line_no`` is text exactly as delivered.  Readers select
only the columns a job needs, so Parquet scans prune columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

READINGS = "meter_readings"
CONTRACTS = "supply_contracts"
WORKS = "work_orders"
OUTAGES = "interruptions"
ALARMS = "status_words"
CLASSES = "meter_classes"

# Source tables in fusion order: block s of a fused vector belongs to SOURCES[s].
SOURCES = (READINGS, CONTRACTS, WORKS, OUTAGES, ALARMS)
ALL_TABLES = SOURCES + (CLASSES,)

# Short source names used in embedding tables and reports, in the same order.
SOURCE_NAMES = {
    READINGS: "readings",
    CONTRACTS: "contracts",
    WORKS: "works",
    OUTAGES: "interruptions",
    ALARMS: "status_words",
}

COLUMNS = {
    READINGS: ["line_no", "supply_id", "meas_ym", "meas_dd", "id", "val", "magnitude"],
    CONTRACTS: ["line_no", "supply_id", "begin_date_ref", "end_date_ref", "supply_status",
                "available_power"],
    WORKS: ["line_no", "supply_id", "woe_dt_execution", "woa_activity_type",
            "woa_activity_subtype"],
    OUTAGES: ["line_no", "supply_id", "start_date", "end_date", "tipologia_interruzione",
              "durata_netta"],
    ALARMS: ["line_no", "supply_id", "meas_ts", "lista_parole"],
    CLASSES: ["line_no", "supply_id", "cluster"],
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, columns=None) -> DataFrame:
    """Read one raw table, keeping only ``columns`` (default: all known columns)."""
    return spark.read.parquet(table_path(data_dir, name)).select(*(columns or COLUMNS[name]))
